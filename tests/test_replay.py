"""Replays against running every refresh by itself, in order."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from builders import AS_OF, event, events_df
from cargolens.operators import alerts, regions, risk, sla, state, warehouses
from cargolens.plans import jobs
from cargolens.sources.tables import read_table

DAY = timedelta(days=1)
FIRST, LAST = AS_OF - 3 * DAY, AS_OF


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Made-up events of five days: busy and idle warehouses, late writes, repeats and odd values."""
    pick, rows = random.Random(3), []
    for n in range(700):
        begin = pick.uniform(0, 120)
        for k in range(pick.randint(1, 4)):
            age = max(0.0, begin - k * pick.uniform(0, 20))
            site = pick.choice(["WH-A", "WH-A", "WH-B", "WH-C" if begin > 80 else "WH-A", None])
            rows.append(event(0, f"S{n}", age, created_at=pick.choice([AS_OF - timedelta(hours=begin), AS_OF - timedelta(hours=begin), None]),
                              warehouse_id=site, region=pick.choice(["north", "North", "south", None]), distance_km=pick.choice([100, 900, 2000]),
                              status=pick.choice(["in_transit", "delivered" if age > 60 else "delayed", "delayed"]), is_delayed=pick.random() < age / 150,
                              estimated_delivery_hours=pick.choice([0, 3, 10, None]), actual_delivery_hours=pick.choice([None, 4, 9, 30])))
    rows.sort(key=lambda r: r["processed_at"])
    for seq, row in enumerate(rows):
        row["event_seq"] = seq
    rows += [dict(r, processed_at=r["processed_at"] + timedelta(hours=30), status="created") for r in rows[::20]] + rows[:5]
    folder = str(tmp_path_factory.mktemp("replay"))
    events_df(spark, rows).repartition(3).write.parquet(f"{folder}/shipment_events.parquet")
    spark.createDataFrame([("WH-A", 40), ("WH-B", None)], "warehouse_id string, capacity int").write.parquet(f"{folder}/warehouses.parquet")
    return folder


def refresh(spark, data_dir, at, stored):
    """One refresh over the tables in ``stored``, which it updates."""
    events = read_table(spark, data_dir, "shipment_events").filter(F.col("processed_at") <= F.lit(at))
    current = state.upsert_shipments(events).cache()
    health = warehouses.warehouse_health(current, read_table(spark, data_dir, "warehouses"), at)
    performance = regions.region_performance(current, at)
    before = {r.region: r.on_time_rate for r in stored["regions"].values()}
    stored["health"].update({r.warehouse_id: r for r in health.collect()})
    stored["regions"].update({r.region: r for r in performance.collect()})
    kept = spark.createDataFrame(list(stored["health"].values()), health.schema), spark.createDataFrame(list(stored["regions"].values()), performance.schema)
    scores = risk.shipment_risk(events, *kept)
    snapshots = spark.createDataFrame([(k, v, at - DAY) for k, v in before.items()], "region string, on_time_rate decimal(5,2), calculated_at timestamp")
    for row in alerts.generate_alerts(current, health, scores, performance, snapshots, at).collect():
        stored["alerts"].setdefault(tuple(row[c] for c in alerts.ALERT_SUBJECT), row)
    for row in sla.sla_violations(current, at).collect():
        stored["violations"].setdefault(row.shipment_id, (*row, at))
    current.unpersist()


def test_replay_equals_refreshes_in_order(spark, data_dir, tmp_path):
    stored = {"health": {}, "regions": {}, "alerts": {}, "violations": {}}
    for day in range(4):
        refresh(spark, data_dir, FIRST + day * DAY, stored)
    want = sorted(map(str, stored["alerts"].values()))
    assert {r.type for r in stored["alerts"].values()} == {"delayed_shipment", "warehouse_bottleneck", "critical_risk", "region_performance"}

    once, parts = str(tmp_path / "once"), str(tmp_path / "parts")
    assert sorted(map(str, jobs.intelligence_replay(spark, data_dir, FIRST, LAST, tables_dir=once).collect())) == want
    jobs.intelligence_replay(spark, data_dir, FIRST, FIRST + DAY, tables_dir=parts)
    assert sorted(map(str, jobs.intelligence_replay(spark, data_dir, FIRST + 2 * DAY, LAST, tables_dir=parts).collect())) == want
    for tables in (once, parts):
        assert sorted(map(str, jobs.intelligence_replay(spark, data_dir, LAST, LAST, tables_dir=tables).collect())) == want  # again: nothing new
        health = spark.read.parquet(f"{tables}/warehouse_health").where("version = 2" if tables == once else "version = 3")
        assert sorted(map(str, health.select(*warehouses.HEALTH_COLUMNS).collect())) == sorted(map(str, stored["health"].values()))
        performance = spark.read.parquet(f"{tables}/region_performance").where("version = 2" if tables == once else "version = 3")
        assert sorted(map(str, performance.select(*regions.PERFORMANCE_COLUMNS).collect())) == sorted(map(str, stored["regions"].values()))
        found = {r.shipment_id: r for r in spark.read.parquet(f"{tables}/violation_log").collect()}
        assert {k: (r.severity, r.actual_hours, r.created_at.astimezone(timezone.utc)) for k, r in found.items()} == {k: (v[6], v[4], v[7]) for k, v in stored["violations"].items()}


def test_history_scores_against_statistics_of_the_time(spark, data_dir):
    every = timedelta(hours=13)
    got = {r.event_seq: r for r in jobs.risk_score_history(spark, data_dir, every).collect()}
    events = read_table(spark, data_dir, "shipment_events")
    distinct = state.distinct_events(events).cache()
    assert len(got) == distinct.count()
    begin = datetime.fromtimestamp(0, timezone.utc)
    last = max(r.processed_at for r in distinct.select("processed_at").collect()).astimezone(timezone.utc)
    kept, at = {"health": {}, "regions": {}}, begin + ((FIRST - 4 * DAY - begin) // every) * every
    while at < last:
        seen = events.filter(F.col("processed_at") <= F.lit(at))
        current = state.upsert_shipments(seen)
        health, performance = warehouses.warehouse_health(current, None, at), regions.region_performance(current, at)
        kept["health"].update({r.warehouse_id: r for r in health.collect()})
        kept["regions"].update({r.region: r for r in performance.collect()})
        rows = distinct.filter((F.col("processed_at") > F.lit(at)) & (F.col("processed_at") <= F.lit(at + every))).withColumn("shipment_id", F.col("event_seq").cast("string"))
        scored = risk.score_events(rows, spark.createDataFrame(list(kept["health"].values()), health.schema), spark.createDataFrame(list(kept["regions"].values()), performance.schema))
        for r in scored.collect():
            assert tuple(r)[1:] == tuple(got.pop(int(r.shipment_id)))[2:]
        at += every
    assert not got
