"""Row comparison between Spark results and DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd

from cargolens.schemas import TABLES


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def norm(v):
    """A hashable, engine-neutral form of one value."""
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (Decimal, float, np.floating)):
        return round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        items = list(v)
        if items and all(isinstance(x, tuple) and len(x) == 2 for x in items):
            return tuple(sorted((k, norm(x)) for k, x in items))
        return tuple(norm(x) for x in items)
    if isinstance(v, str) and v.startswith("{") and v.endswith("}"):
        try:
            return ("json", norm(json.loads(v, parse_float=Decimal)))
        except ValueError:
            return v
    return v


def rows_of(pdf: pd.DataFrame, columns, ignore=()) -> list[tuple]:
    keep = [c for c in columns if c not in ignore]
    return [tuple(norm(r[c]) for c in keep) for r in pdf.to_dict("records")]


def spark_rows(df, ignore=()):
    pdf = pd.DataFrame([r.asDict(recursive=True) for r in df.collect()], columns=df.columns)
    return df.columns, rows_of(pdf, df.columns, ignore)


def sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same_rows(got, want, ordered=False):
    if not ordered:
        got, want = sorted(got, key=sort_key), sorted(want, key=sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"
