"""Writing results: Parquet tables, per-batch appends, snapshots and CSV exports.

There is no table format with MERGE here, so merges are pure functions
(:mod:`cargolens.operators.state`) and writes follow two idempotent shapes:

- an append goes to its own folder named by batch id, so replaying a batch
  overwrites its own output and never duplicates rows;
- a snapshot is written as a new version folder, never over its input.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                  mode: str = "overwrite") -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_batch(df: DataFrame, table_dir: str, batch_id: int,
                 partition_by: Sequence[str] | None = None, skip_empty: bool = True) -> str:
    """Append one batch's rows as ``<table_dir>/batch_id=<n>``; replays overwrite it.

    With ``skip_empty`` an empty batch writes nothing; the check is one more
    action, so callers use it on persisted batches.  Without it the batch is
    written in a single action (an empty batch leaves an empty part).
    """
    if skip_empty and df.isEmpty():
        return table_dir
    return write_parquet(df, f"{table_dir}/batch_id={batch_id}", partition_by)


def export_csv(df: DataFrame, path: str) -> str:
    """Export as CSV with one header row and no index column.

    The rows are written in parallel as parts without a header.  The header is
    a file of its own whose name sorts first, so the files joined in the order
    of their names are one CSV.  Timestamps are ISO-8601 UTC.
    """
    spark = df.sparkSession
    df.write.mode("overwrite").option("timestampFormat", CSV_TIMESTAMP_FORMAT).csv(path)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/header.csv")
    out = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hadoop_path, True)
    out.write(bytearray(",".join(df.columns) + "\n", "utf-8"))
    out.close()
    return path


def publish_records(records: DataFrame, fmt: str = "kafka", options: dict | None = None,
                    path: str | None = None) -> None:
    """Write keyed records (``key``, ``value``) to the event topic or to files.

    ``fmt="kafka"`` needs ``kafka.bootstrap.servers`` and ``topic`` in
    ``options``; any file format writes the records under ``path``.
    """
    writer = records.write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("overwrite").save(path)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 1000) -> None:
    """Append rows to a database table over JDBC, ``batch_size`` rows per round trip.

    A replayed batch appends again, so callers pair it with
    :func:`cargolens.operators.state.insert_if_absent` when rows must not repeat.
    """
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.mode("append").jdbc(url, table, properties=props)
