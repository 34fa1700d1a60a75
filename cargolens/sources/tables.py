"""Scans of the stored tables with their declared schemas.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of parts).  Reading with the declared schema keeps types
stable and lets Catalyst push filters and column pruning into the scan.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession

from cargolens.schemas import EVENT_COLUMNS, TABLES

# A compacted event log (one row per event, written by the compaction job)
# carries this marker file; readers then skip compaction.
COMPACTED_MARKER = "_ONE_ROW_PER_EVENT"
# Column metadata flag saying a frame holds one row per ``event_seq``.
ONE_ROW_PER_EVENT = "cargolens.one_row_per_event"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system Hadoop can reach."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder (and parents) if missing, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hadoop_path)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Sorted names in a folder, none if it is missing, on any file system Hadoop can reach."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []


def mark_one_row_per_event(events: DataFrame) -> DataFrame:
    """Tag ``event_seq`` so compaction knows the frame is already compacted."""
    return events.withMetadata("event_seq", {ONE_ROW_PER_EVENT: True})


def write_compacted_marker(spark: SparkSession, folder: str) -> None:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{COMPACTED_MARKER}")
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(hadoop_path, True).close()


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read a stored table by name, optionally projecting ``columns``.

    A compacted event log (see :func:`write_compacted_marker`) is read with
    its date partitions and tagged as one row per event, so jobs over it
    skip the compaction shuffle.
    """
    path = table_path(data_dir, name)
    if name == "shipment_events" and path_exists(spark, f"{path}/{COMPACTED_MARKER}"):
        df = mark_one_row_per_event(spark.read.schema(TABLES[name]).parquet(path).select(*EVENT_COLUMNS))
    else:
        df = spark.read.schema(TABLES[name]).parquet(path)
    return df.select(*columns) if columns else df
