"""Streaming jobs over the event topic, and the periodic intelligence refresh.

The registered forms replay the stored topic records (``shipment_messages``)
through Structured Streaming with an ``availableNow`` trigger: every record is
processed through the same streaming plan, checkpoints are written, and the
job returns what its sink holds.  Passing ``trigger="10 seconds"`` runs the
same plan continuously; ``event_source`` also subscribes to Kafka.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cargolens.config import DEFAULT_AS_OF, DEFAULT_RULES
from cargolens.functions.exprs import instant
from cargolens.operators import alerts, delivery, regions, risk, sla, state, warehouses
from cargolens.plans.jobs import job
from cargolens.schemas import DELIVERY_RECORDS, SHIPMENT_STATE_COLUMNS, TABLES
from cargolens.sources.changelog import append_changes
from cargolens.sources.messages import DECODED_COLUMNS, decode_events, event_source
from cargolens.sources.sinks import append_batch, write_parquet
from cargolens.sources.store import append_new, latest_version, store_version
from cargolens.sources.tables import folder_names, make_dirs, path_exists, read_table, table_path
from cargolens.sources.workspace import run_dir
from cargolens.streaming import ingest

RISK_TABLE_COLUMNS = risk.RISK_COLUMNS + ["updated_at"]


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_source(spark, "parquet", path=table_path(data_dir, "shipment_messages"))


def _dirs(spark: SparkSession, name: str, output_dir: str | None, checkpoint_dir: str | None):
    base = run_dir(spark, name)
    return output_dir or f"{base}/tables", checkpoint_dir or f"{base}/checkpoints"


def _await(queries, trigger) -> None:
    if trigger is None:
        for q in queries:
            q.awaitTermination()


def _read_or_empty(spark: SparkSession, path: str, schema, columns) -> DataFrame:
    """A sink's rows, or no rows when no micro-batch has written any yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path).select(*columns)
    return spark.createDataFrame([], schema).select(*columns)


_DELIVERY_SCHEMA = ("shipment_id string, region string, status string, estimated_delivery_hours int, "
                    "actual_delivery_hours int, delay_hours int, is_delayed boolean, on_time boolean, "
                    "processed_at timestamp")
_ROUTE_SCHEMA = ("region string, window_start timestamp, window_end timestamp, total_shipments long, delayed_shipments long, "
                 "delivered_shipments long, avg_delivery_hours decimal(10,2), avg_distance_km decimal(10,2), on_time_rate decimal(5,2)")
_STATE_SCHEMA = ("shipment_id string, vehicle_id string, warehouse_id string, region string, latitude double, "
                 "longitude double, status string, weight_kg double, distance_km double, is_delayed boolean, "
                 "created_at timestamp, estimated_delivery_hours int, actual_delivery_hours int, "
                 "event_timestamp timestamp")


@job
def stream_etl(spark: SparkSession, data_dir: str, output_dir: str | None = None,
               checkpoint_dir: str | None = None, trigger: str | None = None) -> DataFrame:
    """Topic records into the event log, delivery metrics and route performance.

    The topic is parsed once: one query appends accepted events to a Parquet
    log and rejects to a quarantine; delivery metrics and route windows then
    stream from the log.  Each query has its own checkpoint.  With a trigger
    the queries keep running, and the log is returned as far as it is written.  Returns the event log: decoded accepted events with delay
    flags.
    """
    out, ck = _dirs(spark, "stream_etl", output_dir, checkpoint_dir)
    start_stream_etl(spark, _records(spark, data_dir), out, ck, trigger)
    return _read_or_empty(spark, f"{out}/events", ingest.EVENT_LOG_SCHEMA, ingest.EVENT_LOG_COLUMNS)


@job
def stream_rejected_messages(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                             checkpoint_dir: str | None = None, trigger: str | None = None) -> DataFrame:
    """The quarantine that the streaming event log writes: each rejected record once, with payload and reason."""
    out, ck = _dirs(spark, "stream_rejected_messages", output_dir, checkpoint_dir)
    _await([ingest.start_event_log(ingest.parsed_stream(_records(spark, data_dir)), out, ck, trigger)], trigger)
    return _read_or_empty(spark, f"{out}/rejects", "partition int, offset long, payload string, reason string",
                          ["partition", "offset", "payload", "reason"])


def start_stream_etl(spark: SparkSession, records: DataFrame, out: str, ck: str, trigger: str | None) -> list[StreamingQuery]:
    """Start the event log and the two queries that read it; returns all three.

    Without a trigger each processes what there is before the next starts.
    """
    make_dirs(spark, f"{out}/events")
    log = ingest.start_event_log(ingest.parsed_stream(records), out, ck, trigger)
    _await([log], trigger)
    readers = [ingest.start_delivery_metrics(ingest.event_log_stream(spark, out), out, ck, trigger),
               ingest.start_route_performance_from_log(ingest.event_log_stream(spark, out), out, ck, trigger=trigger)]
    _await(readers, trigger)
    return [log, *readers]


@job
def stream_delivery_metrics(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                            checkpoint_dir: str | None = None, trigger: str | None = None) -> DataFrame:
    """First terminal record per shipment across micro-batches, never changed once written."""
    out, ck = _dirs(spark, "stream_delivery_metrics", output_dir, checkpoint_dir)
    events = ingest.accepted_events(ingest.parsed_stream(_records(spark, data_dir)))
    q = ingest.start_delivery_metrics(events, out, ck, trigger)
    _await([q], trigger)
    return _read_or_empty(spark, f"{out}/delivery_metrics", _DELIVERY_SCHEMA, ingest.DELIVERY_COLUMNS)


@job
def stream_route_performance(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                             checkpoint_dir: str | None = None, trigger: str | None = None) -> DataFrame:
    """Five-minute route windows emitted as the ten-minute watermark closes them."""
    out, ck = _dirs(spark, "stream_route_performance", output_dir, checkpoint_dir)
    q = ingest.start_route_performance(_records(spark, data_dir), out, ck, trigger=trigger)
    _await([q], trigger)
    return _read_or_empty(spark, f"{out}/route_performance", _ROUTE_SCHEMA, [field.split()[0] for field in _ROUTE_SCHEMA.split(", ")])


@job
def stream_shipment_state(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                          checkpoint_dir: str | None = None, trigger: str | None = None) -> DataFrame:
    """Current shipment state maintained from the stream (first row fixes, last row updates)."""
    out, ck = _dirs(spark, "stream_shipment_state", output_dir, checkpoint_dir)
    q = ingest.start_shipment_state(ingest.parsed_stream(_records(spark, data_dir)), out, ck, trigger)
    _await([q], trigger)
    return _current_state(spark, out)


def _current_state(spark: SparkSession, out: str) -> DataFrame:
    return ingest.read_changelog(spark, f"{out}/shipment_state", "shipment_id", ingest.STREAM_STATE_COLUMNS, _STATE_SCHEMA)


@job
def stream_into_shipments(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, tables_dir: str | None = None,
                          checkpoint_dir: str | None = None) -> DataFrame:
    """The stored shipment table brought up to date from the topic.

    Known shipments take status, delay flag and actual hours of their last
    record, new ones are inserted, and all others stay as they are.  The
    table under ``tables_dir`` starts as the state of the stored event log;
    each run adds a version, from which a run with a new checkpoint starts.
    Refused records go to ``refused`` there.
    """
    out, ck = _dirs(spark, "stream_into_shipments", tables_dir, checkpoint_dir)
    # The table as it was at the checkpoint's start: late records may still change what the topic inserted since.
    start = f"{ck}/shipments_at_start"
    if not path_exists(spark, f"{start}/_SUCCESS"):
        _, table = latest_version(spark, f"{out}/shipments")
        write_parquet(table if table is not None else state.upsert_shipments(read_table(spark, data_dir, "shipment_events")), start)
    _await(ingest.start_shipment_updates(ingest.parsed_stream(_records(spark, data_dir)), out, ck, as_of, None), None)
    shipments = spark.read.parquet(start)
    changes = ingest.read_changelog(spark, f"{ck}/changes", "shipment_id", SHIPMENT_STATE_COLUMNS, shipments.selectExpr(*SHIPMENT_STATE_COLUMNS).schema.toDDL())
    fixed = [c for c in SHIPMENT_STATE_COLUMNS if c not in state.STATE_UPDATE_COLUMNS]
    return store_version(spark, "stream_into_shipments", "shipments", out, lambda _: state.upsert_snapshot(shipments, changes, "shipment_id", keep=fixed))


def refresh_tables(spark: SparkSession, shipment_state: DataFrame, decoded: DataFrame, warehouse_dim: DataFrame,
                   snapshots: DataFrame, out: str, as_of=DEFAULT_AS_OF, rules=DEFAULT_RULES, before: str | None = None) -> DataFrame:
    """One intelligence refresh: warehouse health, regions with trend, SLA violations, alerts.

    Computed from current shipment state in that order and written under
    ``out``; returns the alerts of this refresh.  Warehouses and regions without
    recent shipments keep their rows of the refresh in the folder ``before``.
    """
    def kept(rows: DataFrame, table: str, key: str, keep: Sequence[str] = ()) -> DataFrame:
        return state.upsert_snapshot(spark.read.parquet(f"{before}/{table}"), rows, key, keep) if before else rows

    stamp = instant(as_of)
    health = warehouses.warehouse_health(shipment_state, warehouse_dim, as_of, rules.bottleneck)
    health = write_and_read(spark, kept(health.withColumn("last_checked", stamp), "warehouse_health", "warehouse_id", ["capacity"]), f"{out}/warehouse_health")
    perf = regions.region_performance(shipment_state, as_of)
    previous = regions.latest_snapshot_rate(snapshots, as_of)
    perf_rows = (perf.join(previous, "region", "left")
                     .withColumn("trend", regions.trend_label(F.col("on_time_rate") - F.col("previous_rate")))
                     .withColumn("calculated_at", stamp).drop("previous_rate"))
    perf = write_and_read(spark, kept(perf_rows, "region_performance", "region"), f"{out}/region_performance")
    violations = sla.sla_violations(shipment_state, as_of, rules.sla).withColumn("created_at", stamp)
    write_and_read(spark, violations, f"{out}/sla_violations")
    last = ingest.last_decoded_events(decoded, risk.RULE_INPUT_COLUMNS)
    scores = risk.score_events(last, health, perf, rules.risk, rules.bands)
    new_alerts = alerts.generate_alerts(shipment_state, health, scores, perf, snapshots, as_of, rules.alerts)
    return write_and_read(spark, new_alerts, f"{out}/alerts")


def write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_parquet(df, path)
    return spark.read.parquet(path)


@job
def intelligence_refresh(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                         output_dir: str | None = None) -> DataFrame:
    """Recompute health, regions, violations and alerts from the topic's shipment state."""
    out = output_dir or f"{run_dir(spark, 'intelligence_refresh')}/tables"
    # Decoded events and the state are written once and read back, so the four
    # refresh tables do not each recompute the decoding and the state fold.
    decoded = write_and_read(spark, decode_events(read_table(spark, data_dir, "shipment_messages")),
                             f"{out}/decoded_events")
    shipment_state = write_and_read(spark, ingest.shipment_state_updates(decoded), f"{out}/shipment_state")
    return refresh_tables(spark, shipment_state, decoded, read_table(spark, data_dir, "warehouses"),
                          read_table(spark, data_dir, "region_snapshots"), out, as_of)


def start_refresh_schedule(spark: SparkSession, refresh, checkpoint_dir: str, interval: str = "30 seconds"):
    """Run ``refresh(batch_id)`` every ``interval`` on Spark's own trigger clock."""
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    return (ticks.writeStream.foreachBatch(lambda _df, batch_id: refresh(batch_id))
                 .option("checkpointLocation", checkpoint_dir)
                 .trigger(processingTime=interval).start())


def _now() -> datetime:
    return datetime.now(timezone.utc)


def start_risk_scoring(parsed: DataFrame, stats_dir: Callable[[], str], out: str, ck: str,
                       clock: Callable[[], datetime] = _now, trigger: str | None = None, rules=DEFAULT_RULES) -> StreamingQuery:
    """Score each batch's events against the stats stored by the latest refresh.

    ``stats_dir`` gives the folder of that refresh at each batch, and ``clock``
    the time that its scores are stamped with.  Each shipment's last event in
    the batch is scored; the scores are appended to the risk changelog, whose
    newest row per shipment is the current score.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, stats = batch.sparkSession, stats_dir()
        ev = batch.filter("accepted").select(*DECODED_COLUMNS)
        last = ingest.last_decoded_events(ev, risk.RULE_INPUT_COLUMNS)
        health = spark.read.parquet(f"{stats}/warehouse_health")
        perf = spark.read.parquet(f"{stats}/region_performance")
        scores = risk.score_events(last, health, perf, rules.risk, rules.bands)
        append_changes(scores.withColumn("updated_at", instant(clock())), f"{out}/shipment_risk", batch_id, "shipment_id")

    writer = parsed.writeStream.foreachBatch(ingest.for_each_batch(write)).option("checkpointLocation",
                                                                                 f"{ck}/risk_scoring")
    return ingest.with_trigger(writer, trigger).start()


def latest_refresh(spark: SparkSession, out: str) -> str | None:
    """Folder of the newest complete refresh that :func:`start_intelligence` wrote; its alerts are written last."""
    for name in reversed(folder_names(spark, f"{out}/refreshes")):
        if path_exists(spark, f"{out}/refreshes/{name}/alerts/_SUCCESS"):
            return f"{out}/refreshes/{name}"
    return None


def start_intelligence(spark: SparkSession, records: DataFrame, warehouse_dim: DataFrame, snapshots: DataFrame, out: str, ck: str,
                       trigger: str = ingest.DEFAULT_TRIGGER, interval: str = "30 seconds",
                       clock: Callable[[], datetime] = _now) -> list[StreamingQuery]:
    """Keep shipment state, risk scores and the intelligence tables up to date until stopped.

    The topic is parsed once, into the event log; state and scores stream from
    it.  Every ``interval`` the tables are refreshed as of ``clock()``.  Each
    refresh is a folder of its own, so readers never find files gone, and
    starts from the one before.  Alerts and violations are appended once, to
    ``alert_log`` and ``violation_log``.  Returns the queries of event
    log, state, refresh and scores.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    make_dirs(spark, f"{out}/events")
    log = ingest.start_event_log(ingest.parsed_stream(records), out, ck, trigger)
    events = ingest.event_log_stream(spark, out).withColumn("accepted", F.lit(True))
    state_query = ingest.start_shipment_state(events, out, ck, trigger)
    rates = ["region", "on_time_rate", "calculated_at"]

    def refresh(_batch_id: int) -> None:
        now, before, known = clock(), latest_refresh(spark, out), snapshots.select(*rates)
        if before:
            known = known.unionByName(spark.read.parquet(f"{before}/region_performance").select(*rates))
        decoded = spark.read.schema(f"{ingest.EVENT_LOG_SCHEMA}, batch_id long").parquet(f"{out}/events")
        folder = f"{out}/refreshes/{now:%Y%m%dT%H%M%S%f}"
        raised = refresh_tables(spark, _current_state(spark, out), decoded, warehouse_dim, known, folder, now, before=before)
        append_new(spark, "intelligence", spark.createDataFrame([], TABLES["alert_log"]), "alert_log", out, lambda log: alerts.alerts_to_store(raised, log))
        found = spark.read.parquet(f"{folder}/sla_violations")
        append_new(spark, "intelligence", spark.createDataFrame([], TABLES["violation_log"]), "violation_log", out,
                   lambda log: state.insert_if_absent(log, found, ["shipment_id"]))

    if latest_refresh(spark, out) is None:
        refresh(0)  # scores need a first one
    schedule = start_refresh_schedule(spark, refresh, f"{ck}/refreshes", interval)
    return [log, state_query, schedule, start_risk_scoring(events, lambda: latest_refresh(spark, out), out, ck, clock, trigger)]


def _current_risk(spark: SparkSession, out: str) -> DataFrame:
    return ingest.read_changelog(spark, f"{out}/shipment_risk", "shipment_id", RISK_TABLE_COLUMNS)


@job
def stream_risk_scoring(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, output_dir: str | None = None,
                        checkpoint_dir: str | None = None) -> DataFrame:
    """Keep shipment state and score arriving events against the latest stored stats."""
    out, ck = _dirs(spark, "stream_risk_scoring", output_dir, checkpoint_dir)
    _await([ingest.start_shipment_state(ingest.parsed_stream(_records(spark, data_dir)), out, ck, None)], None)
    decoded = write_and_read(spark, decode_events(read_table(spark, data_dir, "shipment_messages")),
                             f"{out}/decoded_events")
    refresh_tables(spark, _current_state(spark, out), decoded, read_table(spark, data_dir, "warehouses"),
                   read_table(spark, data_dir, "region_snapshots"), f"{out}/stats", as_of)
    _await([start_risk_scoring(ingest.parsed_stream(_records(spark, data_dir)), lambda: f"{out}/stats", out, ck, lambda: as_of)], None)
    return _current_risk(spark, out)


@job
def intelligence_etl(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, output_dir: str | None = None,
                     checkpoint_dir: str | None = None) -> DataFrame:
    """Shipment state and risk from the stream, with a refresh of the four intelligence tables.

    Returns the refresh's alerts; the state, risk and refresh tables
    (``stats/``) stay under the job's output folder.
    """
    out, ck = _dirs(spark, "intelligence_etl", output_dir, checkpoint_dir)
    stream_risk_scoring(spark, data_dir, as_of, out, ck)
    # The refresh that produced the scoring stats ran on the same state and
    # instant, so its tables are this run's refresh; its alerts are returned.
    return spark.read.parquet(f"{out}/stats/alerts")


@job
def simple_etl(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, output_dir: str | None = None,
               checkpoint_dir: str | None = None, trigger: str | None = None) -> DataFrame:
    """Shipment state from the stream, backfilling delivery metrics for unseen shipments.

    After each batch, every shipment of the current state without a
    delivery record gets one; recorded rows never change.  Returns the
    delivery metrics table (stored records plus appended ones).
    """
    out, ck = _dirs(spark, "simple_etl", output_dir, checkpoint_dir)
    stored = read_table(spark, data_dir, "delivery_records")
    appended_dir = f"{out}/delivery_records_appends"

    def backfill(session: SparkSession, _changed: DataFrame, batch_id: int) -> None:
        current = _current_state(session, out).select(
            "shipment_id", "region", "status", "estimated_delivery_hours", "actual_delivery_hours", "is_delayed")
        table = stored.unionByName(_read_or_empty(session, appended_dir, DELIVERY_RECORDS,
                                                  delivery.METRIC_COLUMNS))
        append_batch(delivery.new_delivery_records(current, table, as_of), appended_dir, batch_id)

    q = ingest.start_shipment_state(ingest.parsed_stream(_records(spark, data_dir)), out, ck, trigger,
                                    on_batch=backfill)
    _await([q], trigger)
    return stored.unionByName(_read_or_empty(spark, appended_dir, DELIVERY_RECORDS,
                                             delivery.METRIC_COLUMNS))
