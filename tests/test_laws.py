"""Laws the jobs promise: round trips, partitions of the input, idempotency."""

from __future__ import annotations

from cargolens.operators import alerts, delivery, events as ev_ops, state
from cargolens.plans import jobs
from cargolens.sources.tables import read_table
from compare import assert_same_rows, spark_rows


def test_compaction_is_idempotent(spark, odd_dir):
    events = read_table(spark, odd_dir, "shipment_events")
    once = ev_ops.distinct_events(events)
    twice = ev_ops.distinct_events(once)
    assert once.count() == events.select("event_seq").distinct().count()
    assert_same_rows(spark_rows(twice)[1], spark_rows(once)[1])


def test_state_ignores_repeated_events(spark, odd_dir):
    events = read_table(spark, odd_dir, "shipment_events")
    once = state.upsert_shipments(events)
    again = state.upsert_shipments(events.unionByName(events))
    assert_same_rows(spark_rows(again)[1], spark_rows(once)[1])


def test_backfill_twice_adds_nothing(spark, odd_dir):
    st = state.upsert_shipments(read_table(spark, odd_dir, "shipment_events"))
    stored = read_table(spark, odd_dir, "delivery_records")
    first = delivery.delivery_metrics_backfill(st, stored)
    second = delivery.delivery_metrics_backfill(st, first)
    assert first.count() == st.select("shipment_id").unionByName(stored.select("shipment_id")).distinct().count()
    assert_same_rows(spark_rows(second)[1], spark_rows(first)[1])


def test_risk_merge_twice_is_the_same(spark, medium_dir):
    merged = jobs.risk_snapshot_merge(spark, medium_dir)
    updates = jobs.shipment_risk(spark, medium_dir)
    from cargolens.functions.exprs import instant
    from cargolens.config import DEFAULT_AS_OF
    upd = updates.withColumns({"created_at": instant(DEFAULT_AS_OF), "updated_at": instant(DEFAULT_AS_OF)})
    again = state.upsert_snapshot(merged, upd, "shipment_id", keep=["created_at"])
    assert_same_rows(spark_rows(again)[1], spark_rows(merged)[1])


def test_stored_alerts_are_not_stored_again(spark, medium_dir):
    log = read_table(spark, medium_dir, "alert_log")
    fresh = jobs.alert_store_dedup(spark, medium_dir)
    appended = log.unionByName(fresh)
    new_alerts = fresh.drop("resolved_at")
    assert alerts.alerts_to_store(new_alerts, appended).count() == 0


def test_stored_violations_are_not_stored_again(spark, medium_dir):
    fresh = jobs.violation_store_dedup(spark, medium_dir)
    log = read_table(spark, medium_dir, "violation_log").unionByName(fresh)
    again = state.insert_if_absent(log, fresh, ["shipment_id"])
    assert again.count() == 0


def test_dedupe_job_writes_one_row_per_event(spark, odd_dir):
    out = jobs.dedupe_event_log(spark, odd_dir)
    events = read_table(spark, odd_dir, "shipment_events")
    assert out.count() == events.select("event_seq").distinct().count()


def test_refresh_schedule_runs_on_the_trigger_clock(spark, tmp_path):
    import time
    from cargolens.plans.streams import start_refresh_schedule
    seen = []
    query = start_refresh_schedule(spark, seen.append, str(tmp_path / "ck"), interval="1 second")
    try:
        deadline = time.time() + 60
        while len(seen) < 2 and time.time() < deadline:
            time.sleep(0.5)
    finally:
        query.stop()
    assert seen[:2] == [0, 1]
