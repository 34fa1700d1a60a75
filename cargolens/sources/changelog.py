"""Tables kept as a log of changed rows, whose small batches are merged as it grows.

Every batch is a folder ``level=0/batch=<n>``.  After each ``FANOUT`` batches they
are merged into one folder of the next level that holds each key's newest row,
and so are ``FANOUT`` folders of that level.  A reader takes the largest complete
folders that together hold all batches, so it reads a few for each level however
long the log is.  Merged folders stay, as a reader may still be using them; they
are yours to remove.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.sources.sinks import write_parquet
from cargolens.sources.tables import folder_names, path_exists

FANOUT = 10


def live_folders(spark: SparkSession, table_dir: str, below: int = 64) -> list[tuple[int, int]]:
    """``(level, batch)`` of the folders of levels under ``below`` that together hold every batch once."""
    found: list[tuple[int, int]] = []
    levels = sorted((int(n.removeprefix("level=")) for n in folder_names(spark, table_dir) if n.startswith("level=")), reverse=True)
    for level in (n for n in levels if n < below):
        for batch in sorted(int(n.removeprefix("batch=")) for n in folder_names(spark, f"{table_dir}/level={level}") if n.startswith("batch=")):
            held = any(b - FANOUT**other < batch <= b for other, b in found)
            if not held and (level == 0 or path_exists(spark, f"{table_dir}/level={level}/batch={batch}/_SUCCESS")):
                found.append((level, batch))
    return found


def _read(spark: SparkSession, table_dir: str, folders: Sequence[tuple[int, int]], schema: str | None) -> DataFrame:
    reader = spark.read.option("basePath", table_dir)
    if schema:
        reader = reader.schema(f"{schema}, level int, batch long")
    return reader.parquet(*(f"{table_dir}/level={level}/batch={batch}" for level, batch in folders))


def newest_rows(log: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Each key's row from its latest batch."""
    latest = log.groupBy(key).agg(F.max_by(F.struct(*(c for c in columns if c != key)), "batch").alias("_r"))
    return latest.select(*(key if c == key else f"_r.{c}" for c in columns))


def append_changes(rows: DataFrame, table_dir: str, batch_id: int, key: str) -> None:
    """Write one batch's changed rows, at most one for each key; a replayed batch overwrites its own.

    Merges the folders that this batch, or a number left out before it, completes.
    """
    spark = rows.sparkSession
    write_parquet(rows, f"{table_dir}/level=0/batch={batch_id}")
    level = 1
    while (size := FANOUT**level) <= batch_id + 1:
        end = (batch_id + 1) // size * size - 1
        if end == batch_id or not path_exists(spark, f"{table_dir}/level={level}/batch={end}/_SUCCESS"):
            parts = [(k, b) for k, b in live_folders(spark, table_dir, below=level) if end - size < b <= end]
            if parts:
                write_parquet(newest_rows(_read(spark, table_dir, parts, None), key, rows.columns), f"{table_dir}/level={level}/batch={end}")
        level += 1


def read_changes(spark: SparkSession, table_dir: str, key: str, columns: Sequence[str], schema: str | None = None) -> DataFrame:
    """The table's current rows.  With ``schema`` it may still be without any batch."""
    folders = live_folders(spark, table_dir)
    if not folders and schema:
        return spark.createDataFrame([], schema).select(*columns)
    return newest_rows(_read(spark, table_dir, folders, schema), key, columns)
