"""Stream jobs: restarts, replays, late data and arrival order (records are made up)."""

from __future__ import annotations

import json
import os
import tempfile
import time
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cargolens.plans import jobs, streams
from cargolens.schemas import REGION_SNAPSHOTS, SHIPMENT_MESSAGES, WAREHOUSES
from cargolens.streaming import ingest
from compare import assert_same_rows, spark_rows

T0 = datetime(2026, 5, 30, 1, 0, tzinfo=timezone.utc)

ARROW_SCHEMA = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                          ("partition", pa.int32()), ("offset", pa.int64()),
                          ("timestamp", pa.timestamp("us", tz="UTC")), ("timestamp_type", pa.int32())])


def record(partition, offset, shipment, status="in_transit", event_time=T0, record_time=None, **fields):
    payload = {"shipment_id": shipment, "vehicle_id": "VH-00001", "warehouse_id": "WH-AAA", "region": "north",
               "latitude": 40.0, "longitude": -75.0, "status": status, "weight_kg": 10.5, "distance_km": 100.25,
               "created_at": "2026-05-29T10:00:00Z", "estimated_delivery_hours": 10, "actual_delivery_hours": None,
               "timestamp": event_time.strftime("%Y-%m-%dT%H:%M:%SZ")}
    payload.update(fields)
    return {"key": shipment.encode(), "value": json.dumps(payload).encode(), "topic": "shipments",
            "partition": partition, "offset": offset, "timestamp": record_time or event_time, "timestamp_type": 0}


def write_batches(batches):
    """One Parquet file per micro-batch, in order of modification time."""
    folder = tempfile.mkdtemp(prefix="cargolens-stream-in-")
    for i, rows in enumerate(batches):
        path = f"{folder}/batch{i:03d}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, schema=ARROW_SCHEMA), path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
    return folder


def stream_of(spark, folder):
    return spark.readStream.schema(SHIPMENT_MESSAGES).option("maxFilesPerTrigger", 1).parquet(folder)


def run(query):
    query.awaitTermination()


def test_stream_etl_restart_neither_loses_nor_repeats(spark, small_dir):
    out = tempfile.mkdtemp(prefix="cargolens-stream-out-")
    first = streams.stream_etl(spark, small_dir, output_dir=f"{out}/t", checkpoint_dir=f"{out}/c")
    rows_before = spark_rows(first)[1]
    again = streams.stream_etl(spark, small_dir, output_dir=f"{out}/t", checkpoint_dir=f"{out}/c")
    assert_same_rows(spark_rows(again)[1], rows_before)
    keys = again.select("partition", "offset")
    assert keys.count() == keys.distinct().count()


def test_repeated_delivery_in_a_later_batch_counts_once(spark):
    batch = [record(0, i, f"S{i}", record_time=T0 + timedelta(seconds=i)) for i in range(5)]
    folder = write_batches([batch, batch])
    out = tempfile.mkdtemp(prefix="cargolens-stream-out-")
    run(ingest.start_event_log(ingest.parsed_stream(stream_of(spark, folder)), out, f"{out}/ck", trigger=None))
    events = spark.read.parquet(f"{out}/events")
    assert events.count() == 5


def test_first_terminal_record_never_changes(spark):
    later_seen = [record(0, 10, "A", status="delivered", actual_delivery_hours=14)]
    lower_offset = [record(0, 5, "A", status="delayed", actual_delivery_hours=20),
                    record(1, 7, "B", status="delayed"), record(0, 8, "B", status="delivered")]
    folder = write_batches([later_seen, lower_offset])
    out = tempfile.mkdtemp(prefix="cargolens-stream-out-")
    events = ingest.accepted_events(ingest.parsed_stream(stream_of(spark, folder)))
    run(ingest.start_delivery_metrics(events, out, f"{out}/ck", trigger=None))
    got = {r.shipment_id: (r.status, r.actual_delivery_hours, r.delay_hours, r.is_delayed)
           for r in spark.read.parquet(f"{out}/delivery_metrics").collect()}
    assert got == {"A": ("delivered", 14, 4, True), "B": ("delivered", None, None, False)}


def test_late_events_are_dropped_by_the_watermark(spark):
    # Late input is judged against the watermark reached by the previous batch,
    # so a window that has been emitted can never receive more rows.
    batches = [[record(0, 1, "A", event_time=T0)],
               [record(0, 2, "C", event_time=T0 + timedelta(minutes=20))],
               [record(0, 3, "B", event_time=T0 - timedelta(hours=1))]]
    folder = write_batches(batches)
    out = tempfile.mkdtemp(prefix="cargolens-stream-out-")
    run(ingest.start_route_performance(stream_of(spark, folder), out, f"{out}/ck", trigger=None))
    got = [(r.window_start, r.total_shipments) for r in spark.read.parquet(f"{out}/route_performance").collect()]
    assert got == [(T0.replace(tzinfo=None), 1)]


def test_shipment_state_does_not_depend_on_arrival_order(spark):
    first = record(0, 1, "A", status="in_transit", record_time=T0, latitude=1.0, estimated_delivery_hours=10)
    last = record(0, 2, "A", status="delivered", record_time=T0 + timedelta(hours=1), latitude=2.0,
                  actual_delivery_hours=13, estimated_delivery_hours=10)
    folder = write_batches([[last], [first]])
    out = tempfile.mkdtemp(prefix="cargolens-stream-out-")
    run(ingest.start_shipment_state(ingest.parsed_stream(stream_of(spark, folder)), out, f"{out}/ck", trigger=None))
    st = ingest.read_changelog(spark, f"{out}/shipment_state", "shipment_id", ingest.STREAM_STATE_COLUMNS).first()
    assert (st.latitude, st.status, st.actual_delivery_hours, st.is_delayed) == (1.0, "delivered", 13, True)


def test_delivery_metrics_and_state_survive_a_restart(spark, small_dir):
    out = tempfile.mkdtemp(prefix="cargolens-stream-out-")
    first = spark_rows(streams.stream_delivery_metrics(spark, small_dir, output_dir=f"{out}/t",
                                                       checkpoint_dir=f"{out}/c"), ("processed_at",))[1]
    again = spark_rows(streams.stream_delivery_metrics(spark, small_dir, output_dir=f"{out}/t",
                                                       checkpoint_dir=f"{out}/c"), ("processed_at",))[1]
    assert_same_rows(again, first)
    state_first = spark_rows(streams.stream_shipment_state(spark, small_dir, output_dir=f"{out}/s",
                                                           checkpoint_dir=f"{out}/sc"))[1]
    state_again = spark_rows(streams.stream_shipment_state(spark, small_dir, output_dir=f"{out}/s",
                                                           checkpoint_dir=f"{out}/sc"))[1]
    assert_same_rows(state_again, state_first)
    assert len({r[0] for r in state_first}) == len(state_first)


def test_first_deliveries_are_kept_however_late_they_come(spark):
    late = [record(0, 20, "B", record_time=T0 - timedelta(hours=3)), record(0, 21, "C", record_time=T0 - timedelta(days=3))]
    broken = {**record(1, 5, "X", record_time=T0 - timedelta(days=3)), "value": b"{"}  # deliberately not JSON
    folder = write_batches([[record(0, 1, "A")], [*late, broken], [late[0], record(0, 1, "A"), broken]])
    out = tempfile.mkdtemp(prefix="cargolens-stream-out-")
    for _ in range(2):  # the second run is a restart
        run(ingest.start_event_log(ingest.parsed_stream(stream_of(spark, folder)), out, f"{out}/ck", trigger=None))
        events = [(r.offset, r.shipment_id) for r in spark.read.parquet(f"{out}/events").collect()]
        assert sorted(events) == [(1, "A"), (20, "B"), (21, "C")]
        assert [r.offset for r in spark.read.parquet(f"{out}/rejects").collect()] == [5]
    run(ingest.start_shipment_state(ingest.parsed_stream(stream_of(spark, folder)), out, f"{out}/ck-state", trigger=None))
    state = ingest.read_changelog(spark, f"{out}/shipment_state", "shipment_id", ingest.STREAM_STATE_COLUMNS)
    assert {r.shipment_id for r in state.collect()} == {"A", "B", "C"}


def test_a_topic_stored_as_parts_gives_the_same_rows_as_one_file(spark, small_dir):
    parts = tempfile.mkdtemp(prefix="cargolens-stream-in-")
    spark.read.parquet(f"{small_dir}/shipment_messages.parquet").repartition(3).write.parquet(f"{parts}/shipment_messages.parquet")
    for job, ignored in ((streams.stream_etl, ()), (streams.stream_shipment_state, ())):
        rows = spark_rows(job(spark, small_dir), ignored)[1]
        assert rows
        assert_same_rows(spark_rows(job(spark, parts), ignored)[1], rows)


def test_an_absurd_value_gives_null_and_the_stream_goes_on(spark):
    rows = [record(0, 1, "A", distance_km=1e12), record(0, 2, "B", event_time=T0 + timedelta(minutes=30)),
            record(0, 3, "C", event_time=T0 + timedelta(minutes=60))]
    folder = write_batches([[r] for r in rows])
    out = tempfile.mkdtemp(prefix="cargolens-stream-out-")
    run(ingest.start_route_performance(stream_of(spark, folder), out, f"{out}/ck", trigger=None))
    got = {r.window_start: r.avg_distance_km for r in spark.read.parquet(f"{out}/route_performance").collect()}
    assert got[T0.replace(tzinfo=None)] is None and len(got) == 2


def test_stream_etl_keeps_running_and_takes_up_new_records(spark):
    folder = write_batches([[record(0, 1, "A")]])
    out = tempfile.mkdtemp(prefix="cargolens-stream-out-")
    queries = streams.start_stream_etl(spark, stream_of(spark, folder), f"{out}/t", f"{out}/c", "1 second")
    try:
        queries[0].processAllAvailable()
        more = write_batches([[record(0, 2, "B", status="delivered")]])
        os.rename(f"{more}/batch000.parquet", f"{folder}/more.parquet")
        queries[0].processAllAvailable()
        assert {r.shipment_id for r in spark.read.parquet(f"{out}/t/events").collect()} == {"A", "B"}
    finally:
        for query in queries:
            query.stop()


def test_the_quarantine_holds_each_rejected_record_once(spark, small_dir):
    out = tempfile.mkdtemp(prefix="cargolens-stream-out-")
    rejected = spark_rows(jobs.rejected_messages(spark, small_dir).select("partition", "offset", "payload", "reason"))[1]
    for _ in range(2):  # the second run is a restart
        found = streams.stream_rejected_messages(spark, small_dir, output_dir=f"{out}/t", checkpoint_dir=f"{out}/c")
        assert_same_rows(spark_rows(found)[1], rejected)


def test_intelligence_tables_follow_the_topic(spark):
    folder = write_batches([[record(0, 1, "A")]])
    out = tempfile.mkdtemp(prefix="cargolens-stream-out-")
    started = time.time()
    queries = streams.start_intelligence(
        spark, stream_of(spark, folder), spark.createDataFrame([], WAREHOUSES), spark.createDataFrame([], REGION_SNAPSHOTS), f"{out}/t", f"{out}/c",
        trigger="1 second", interval="1 second", clock=lambda: T0 + timedelta(seconds=time.time() - started))

    def wait_for(shipments):
        for _ in range(120):
            assert all(q.exception() is None for q in queries)
            regions = spark.read.parquet(f"{streams.latest_refresh(spark, f'{out}/t')}/region_performance").collect()
            if [r.total_shipments for r in regions] == [shipments]:
                return regions[0]
            time.sleep(0.5)
        raise AssertionError(f"no refresh holds {shipments} shipments")

    try:
        assert wait_for(1).on_time_rate == 0
        more = write_batches([[record(0, 2, "B", status="delivered", actual_delivery_hours=9)]])
        os.rename(f"{more}/batch000.parquet", f"{folder}/more.parquet")
        assert wait_for(2).on_time_rate == 50
        third = write_batches([[record(0, 3, "C", warehouse_id="WH-CCC", actual_delivery_hours=30)]])
        os.rename(f"{third}/batch000.parquet", f"{folder}/third.parquet")
        wait_for(3)
        time.sleep(3)
        trends = [r.trend for r in spark.read.parquet(f"{out}/t/refreshes/*/region_performance").where("total_shipments = 2").orderBy("calculated_at").collect()]
        assert trends[0] == "improving" and set(trends[1:]) <= {"stable"}
        queries[3].processAllAvailable()
        late = spark.read.parquet(f"{out}/t/violation_log").collect()
        assert [(r.shipment_id, r.actual_hours) for r in late] == [("C", 30)]  # by several refreshes, stored once
        assert {r.shipment_id for r in spark.read.parquet(f"{out}/t/shipment_risk").collect()} == {"A", "B", "C"}
    finally:
        for query in queries:
            query.stop()
