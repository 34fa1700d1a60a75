"""Stored results: tables that later runs see, and CSV reports of several parts."""

from __future__ import annotations

import csv
import tempfile
from datetime import timedelta
from pathlib import Path

from pyspark.sql import functions as F

from builders import AS_OF
from cargolens.plans import jobs
from cargolens.sources.sinks import export_csv
from cargolens.sources.tables import read_table


def test_a_second_run_appends_nothing(spark, small_dir):
    tables = tempfile.mkdtemp(prefix="cargolens-tables-")
    for job, name in ((jobs.violation_store_dedup, "violation_log"), (jobs.alert_store_dedup, "alert_log"), (jobs.delivery_metrics, "delivery_records")):
        job(spark, small_dir, tables_dir=tables)
        schema = read_table(spark, small_dir, name).schema
        first = spark.read.schema(schema).parquet(f"{tables}/{name}").count()
        assert first > 0
        job(spark, small_dir, tables_dir=tables)
        assert len(spark.read.schema(schema).parquet(f"{tables}/{name}").collect()) == first


def _joined(folder: str) -> list[list[str]]:
    files = sorted(p for p in Path(folder).iterdir() if p.suffix == ".csv" and not p.name.startswith((".", "_")))
    return list(csv.reader("".join(p.read_text() for p in files).splitlines()))


def test_report_parts_join_to_one_csv(spark):
    folder = tempfile.mkdtemp(prefix="cargolens-csv-")
    rows = spark.range(10).repartition(3).selectExpr("id", "concat('a,', id) AS name")
    found = _joined(export_csv(rows, f"{folder}/full"))
    assert found[0] == ["id", "name"] and sorted(found[1:]) == [[str(i), f"a,{i}"] for i in range(10)]
    assert _joined(export_csv(rows.where("id < 0"), f"{folder}/empty")) == [["id", "name"]]


def test_health_table_keeps_idle_warehouses_and_capacities(spark, small_dir):
    tables = tempfile.mkdtemp(prefix="cargolens-tables-")
    rebuilt = tempfile.mkdtemp(prefix="cargolens-data-")  # the same tables after every warehouse changed its capacity
    read_table(spark, small_dir, "shipment_events").write.parquet(f"{rebuilt}/shipment_events.parquet")
    read_table(spark, small_dir, "warehouses").selectExpr("* EXCEPT (capacity)", "7 AS capacity").write.parquet(f"{rebuilt}/warehouses.parquet")
    first = {r.warehouse_id: r for r in jobs.warehouse_health(spark, small_dir, AS_OF - timedelta(days=5), tables).collect()}
    later = {r.warehouse_id: r for r in jobs.warehouse_health(spark, rebuilt, AS_OF, tables).collect()}
    stored = {r.warehouse_id: r for r in spark.read.parquet(f"{tables}/warehouse_health/version=2").collect()}
    assert 0 < len(later) < len(first) and set(stored) == set(first)
    assert any(r.capacity == 7 for r in later.values())
    assert all(r.capacity == first[w].capacity and r.total_shipments == (later.get(w) or first[w]).total_shipments for w, r in stored.items())


def test_later_runs_continue_from_stored_tables(spark, small_dir, tmp_path):
    tables = {"tables_dir": str(tmp_path)}
    later = AS_OF + timedelta(minutes=30)
    for as_of in (AS_OF, AS_OF, later):
        jobs.region_performance(spark, small_dir, as_of, **tables)
        jobs.executive_summary_snapshot(spark, small_dir, as_of, **tables)
    snapshots = spark.read.parquet(f"{tmp_path}/region_snapshots")
    assert snapshots.groupBy("region", "calculated_at").count().where("count > 1").count() == 0
    assert {r.trend for r in snapshots.where(F.col("calculated_at") == F.lit(later)).collect()} == {"stable"}  # compared with half an hour before
    assert spark.read.parquet(f"{tmp_path}/executive_summary").count() == 2
    first = jobs.delivery_metrics_backfill(spark, small_dir, **tables).count()
    assert jobs.delivery_metrics_backfill(spark, small_dir, **tables).count() == first
    jobs.risk_snapshot_merge(spark, small_dir, AS_OF, **tables)
    again = jobs.risk_snapshot_merge(spark, small_dir, later, **tables)
    new = again.join(read_table(spark, small_dir, "risk_scores"), "shipment_id", "left_anti")
    assert new.count() > 0 and new.where(F.col("created_at") != F.lit(AS_OF)).count() == 0  # created by the first run
