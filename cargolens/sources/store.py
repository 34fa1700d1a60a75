"""Job outputs under the shared work folder.

Each run writes to its own fresh folder (see :func:`run_dir`), so a job never
overwrites its input or another run's output, and a re-run is a new folder.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.sources.sinks import export_csv, write_parquet
from cargolens.sources.tables import folder_names, path_exists
from cargolens.sources.workspace import run_dir


def store_table(spark: SparkSession, job: str, table: str, df: DataFrame,
                partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet for one run of ``job`` and return the stored rows.

    Returning the read-back cuts the lineage: consumers read the written
    files instead of recomputing the plan.
    """
    path = write_parquet(df, f"{run_dir(spark, job)}/{table}", partition_by)
    return spark.read.parquet(path)


def append_new(spark: SparkSession, job: str, base: DataFrame, table: str, tables_dir: str | None,
               choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Append rows to ``<tables_dir>/<table>`` and return those that this run appended.

    ``choose`` gets all rows known so far, those of ``base`` and those that
    earlier runs appended to the folder, and returns what is new.  The rows
    are stored with the types of ``base``, so they read back as that table.
    Without ``tables_dir`` the folder is one of this run alone.
    """
    folder = f"{tables_dir or run_dir(spark, job)}/{table}"
    known = base
    if path_exists(spark, folder):
        known = base.unionByName(spark.read.schema(base.schema).parquet(folder))
    fresh = choose(known)
    typed = {f.name: F.col(f.name).cast(f.dataType) for f in base.schema if f.name in fresh.columns}
    missing = {f.name: F.lit(None).cast(f.dataType) for f in base.schema if f.name not in fresh.columns}
    chosen = store_table(spark, job, f"{table}_appended", fresh)
    chosen.withColumns(typed | missing).select(*base.columns).write.mode("append").parquet(folder)
    return chosen


def latest_version(spark: SparkSession, folder: str) -> tuple[int, DataFrame | None]:
    """Number and rows of a table's newest complete version; 0 and None at first."""
    for number in sorted((int(n.removeprefix("version=")) for n in folder_names(spark, folder) if n.startswith("version=")), reverse=True):
        if path_exists(spark, f"{folder}/version={number}/_SUCCESS"):
            return number, spark.read.parquet(f"{folder}/version={number}")
    return 0, None


def store_version(spark: SparkSession, job: str, table: str, tables_dir: str | None,
                  merge: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
    """Write the next version of ``<tables_dir>/<table>`` and return its rows.

    ``merge`` gets the newest version's rows, or None at first.  Older versions
    stay, so a reader never finds its files gone.  Without ``tables_dir`` the
    folder is one of this run alone.
    """
    folder = f"{tables_dir or run_dir(spark, job)}/{table}"
    version, current = latest_version(spark, folder)
    return spark.read.parquet(write_parquet(merge(current), f"{folder}/version={version + 1}"))


def store_csv(spark: SparkSession, job: str, report: str, df: DataFrame) -> str:
    """Export ``df`` as a CSV report for one run of ``job``; returns its folder."""
    return export_csv(df, f"{run_dir(spark, job)}/{report}")
