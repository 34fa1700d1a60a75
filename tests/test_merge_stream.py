"""The topic merged into the stored shipment table, and changelogs that are merged as they grow (records are made up)."""

from __future__ import annotations

import random
from datetime import timedelta, timezone

import pytest

from builders import AS_OF, event, events_df
from cargolens.operators.conform import conform_shipments
from cargolens.operators.state import upsert_shipments
from cargolens.plans import jobs, streams
from cargolens.sources import changelog
from cargolens.sources.tables import read_table
from test_streaming import T0, record, write_batches

UPDATED = ["status", "is_delayed", "actual_delivery_hours"]


def applied_in_order(spark, data_dir):
    """The shipment table after applying the accepted records one by one."""
    table = {r.shipment_id: r.asDict() for r in upsert_shipments(read_table(spark, data_dir, "shipment_events")).collect()}
    decoded = jobs.decode_events(spark, data_dir)
    rows = conform_shipments(decoded, AS_OF, keep=["record_time"]).where("reject_reason is null").orderBy("record_time", "partition", "offset").collect()
    for r in rows:
        actual, estimated = r.actual_delivery_hours, r.estimated_delivery_hours
        new = r.asDict() | {"is_delayed": actual is not None and bool(estimated) and actual - estimated > 2}
        old = table.get(r.shipment_id)
        table[r.shipment_id] = new if old is None else old | {c: new[c] for c in [*UPDATED, "processed_at"]}
    return table


def assert_equals_table(found, want):
    rows = found.collect()
    assert len(rows) == len(want)
    for r in rows:
        assert r.asDict() == {c: want[r.shipment_id][c] for c in found.columns}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_topic_updates_the_stored_shipments(spark, folder, request, tmp_path):
    data_dir = request.getfixturevalue(folder)
    want = applied_in_order(spark, data_dir)
    run = {"tables_dir": str(tmp_path / "tables")}
    assert_equals_table(streams.stream_into_shipments(spark, data_dir, checkpoint_dir=str(tmp_path / "a"), **run), want)
    refused = spark.read.parquet(f"{run['tables_dir']}/refused")
    reasons = refused.groupBy("reason").count().collect()
    rejected = jobs.rejected_messages(spark, data_dir).groupBy("reason").count().union(
        jobs.conform_shipments(spark, data_dir).where("reject_reason is not null").groupBy("reject_reason").count())
    assert sorted(map(tuple, reasons)) == sorted(map(tuple, rejected.collect()))
    for checkpoint in ("a", "b"):  # a restart, and the same records again over the new table
        assert_equals_table(streams.stream_into_shipments(spark, data_dir, checkpoint_dir=str(tmp_path / checkpoint), **run), want)
    assert spark.read.parquet(f"{run['tables_dir']}/refused").count() == refused.count()


def test_late_records_count_in_their_order(spark, tmp_path):
    data_dir = tmp_path / "data"
    events_df(spark, [event(1, "OLD", 50), event(2, "OTHER", 50)]).write.parquet(f"{data_dir}/shipment_events.parquet")
    batches = [[record(0, 5, "OLD", "delivered", actual_delivery_hours=13), record(0, 6, "NEW", "in_transit", record_time=T0 + timedelta(hours=1))],
               [record(0, 1, "OLD", "created", record_time=T0 - timedelta(hours=5)), record(0, 2, "NEW", "created", weight_kg=7, region="south"), record(0, 6, "NEW", record_time=T0 + timedelta(hours=1))]]
    topic = write_batches(batches[:1])
    spark.read.parquet(topic).write.parquet(f"{data_dir}/shipment_messages.parquet")
    run = {"tables_dir": str(tmp_path / "tables"), "checkpoint_dir": str(tmp_path / "checkpoint")}
    streams.stream_into_shipments(spark, str(data_dir), **run)
    spark.read.parquet(write_batches(batches[1:])).write.mode("append").parquet(f"{data_dir}/shipment_messages.parquet")
    found = {r.shipment_id: r for r in streams.stream_into_shipments(spark, str(data_dir), **run).collect()}
    assert (found["OLD"].status, found["OLD"].is_delayed, found["OLD"].region) == ("delivered", True, "north")
    assert (found["NEW"].status, found["NEW"].weight_kg, found["NEW"].region) == ("in_transit", 7, "south")
    assert found["OTHER"].processed_at.astimezone(timezone.utc) == AS_OF - timedelta(hours=50) + timedelta(seconds=5)


def test_changelog_stays_small_and_keeps_the_newest_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(changelog, "FANOUT", 3)
    pick, newest, folder = random.Random(1), {}, str(tmp_path / "log")
    for batch in range(60):
        if batch % 7 == 5:
            continue  # no batch of this number was written
        rows = {pick.randrange(20): batch * 100 + k for k in range(4)}
        newest |= rows
        changelog.append_changes(spark.createDataFrame(list(rows.items()), "key int, value int").coalesce(1), folder, batch, "key")
        assert len(changelog.live_folders(spark, folder)) <= 2 * 4
    changelog.append_changes(spark.createDataFrame(list(rows.items()), "key int, value int"), folder, 59, "key")  # replayed
    assert dict(map(tuple, changelog.read_changes(spark, folder, "key", ["key", "value"]).collect())) == newest
    empty = changelog.read_changes(spark, str(tmp_path / "none"), "key", ["key", "value"], "key int, value int")
    assert empty.count() == 0


def test_routes_survive_absurd_distances(spark, tmp_path):
    rows = [record(0, i, f"S{i}", distance_km=1e16) for i in range(1000)]
    rows += [record(0, 2000, "LATER", event_time=T0 + timedelta(hours=2))]
    folder = write_batches([rows, [record(0, 2001, "END", event_time=T0 + timedelta(hours=4))]])
    spark.read.parquet(folder).write.parquet(f"{tmp_path}/shipment_messages.parquet")
    routes = streams.stream_route_performance(spark, str(tmp_path)).orderBy("window_start").first()
    assert routes.total_shipments == 1000 and routes.avg_distance_km is None
    running = streams.stream_route_performance(spark, str(tmp_path), trigger="1 second")
    for query in spark.streams.active:
        query.stop()
    assert running.columns[0] == "region"
