"""Helpers shared by the corpus operations: stored intermediates and text columns."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import cargolens
from cargolens.sources.workspace import run_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A word is a run of characters other than the space and the five ASCII controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return the written rows.

    This cuts the lineage: later reads, also after an executor is lost, come
    from the shared files and never repeat the work.
    """
    path = f"{run_dir(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def share_code(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, for tasks that run Python."""
    context = spark.sparkContext
    archive = f"{cargolens.__name__}-code.zip"
    if archive not in context._python_includes:
        root = Path(cargolens.__file__).resolve().parent.parent
        base = Path(tempfile.mkdtemp(prefix=f"{cargolens.__name__}-")).resolve() / archive.removesuffix(".zip")
        context.addPyFile(shutil.make_archive(str(base), "zip", root, cargolens.__name__))


def shuffle_width(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ascii_lower(column: Column) -> Column:
    """Lower-case A-Z only, whatever the locale."""
    return F.translate(column, UPPER, LOWER)


def fold(column: str, folds: int) -> Column:
    """A stable fold from 0 to ``folds - 1``: the CRC-32 of the id's text."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(0)) % folds


def rows_of(schema: str, *columns: Sequence) -> pa.RecordBatch:
    """Rows for Arrow steps; ``schema`` names string, long and binary columns as Spark does."""
    types = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(columns, fields)], [name for name, _ in fields])


def by_size(frames: Iterator[pd.DataFrame], column: str, limit: int) -> Iterator[pd.DataFrame]:
    """Cut each frame into runs of rows whose texts hold about ``limit`` characters.

    Keeps the memory of vectorised steps level when texts are long; a longer
    single text is a run of its own.
    """
    for frame in frames:
        if len(frame) == 0:
            continue
        run = frame[column].str.len().fillna(0).to_numpy().cumsum() // limit
        for _, part in frame.groupby(run, sort=False):
            yield part.reset_index(drop=True)


def cut_by_size(rows: pa.Array | pa.RecordBatch, texts: pa.Array, limit: int) -> Iterator[pa.Array | pa.RecordBatch]:
    """Cut Arrow rows into runs whose ``texts`` hold about ``limit`` bytes, without copying them.

    Only the run at hand then needs to be turned into Python strings.
    """
    run = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // limit
    edges = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(run)]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield rows.slice(a, b - a)
