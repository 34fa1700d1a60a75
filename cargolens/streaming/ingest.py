"""Structured Streaming jobs over the event topic.

Each sink is its own streaming query with its own checkpoint, so a restart
resumes every sink exactly where it stopped:

- ``start_event_log``: decode records once, leave out records stored before,
  add delay flags, and append accepted events to a Parquet log and rejects to
  a quarantine; downstream streams read the log instead of parsing the topic
  again;
- ``start_delivery_metrics``: the first terminal record per shipment, kept
  in keyed state (a streaming aggregation) so it is written once and never
  changes;
- ``start_route_performance``: five-minute event-time windows per region,
  emitted once the ten-minute watermark closes them (late events dropped);
- ``start_shipment_state``: current shipment state as a streaming
  aggregation; each batch appends the changed rows to a changelog.

Per-batch writes go to folders named by batch id, so a replayed batch
overwrites its own output instead of duplicating it.
"""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cargolens.config import TERMINAL_STATUSES
from cargolens.functions.exprs import instant
from cargolens.operators.conform import conform_shipments
from cargolens.operators.events import HOURS_ONLY, STATUS_OR_HOURS, enrich_delay, is_delayed_expr
from cargolens.operators.routes import finish_routes, route_aggregates
from cargolens.operators.state import fold_state
from cargolens.sources.changelog import append_changes, read_changes
from cargolens.sources.messages import DECODED_COLUMNS, parse_records
from cargolens.sources.sinks import append_batch
from cargolens.sources.tables import path_exists

DEFAULT_TRIGGER = "10 seconds"
EVENT_LOG_COLUMNS = DECODED_COLUMNS + ["delay_hours", "is_delayed", "on_time"]
EVENT_LOG_SCHEMA = ("partition int, offset long, record_time timestamp, shipment_id string, vehicle_id string, "
                    "warehouse_id string, region string, latitude double, longitude double, status string, "
                    "weight_kg double, distance_km double, created_at timestamp, estimated_delivery_hours int, "
                    "actual_delivery_hours int, event_timestamp timestamp, delay_hours int, is_delayed boolean, "
                    "on_time boolean")
STREAM_STATE_COLUMNS = ["shipment_id", "vehicle_id", "warehouse_id", "region", "latitude", "longitude", "status",
                        "weight_kg", "distance_km", "is_delayed", "created_at", "estimated_delivery_hours",
                        "actual_delivery_hours", "event_timestamp"]
STREAM_STATE_UPDATES = ("status", "actual_delivery_hours", "is_delayed")
DELIVERY_COLUMNS = ["shipment_id", "region", "status", "estimated_delivery_hours", "actual_delivery_hours",
                    "delay_hours", "is_delayed", "on_time", "processed_at"]


def for_each_batch(write):
    """Wrap a batch writer so the micro-batch is computed once for all its actions.

    Without persisting, every action on the batch would re-run its plan,
    stateful operators included.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write(batch, batch_id)
        finally:
            batch.unpersist()

    return run


def with_trigger(writer, trigger: str | None):
    """``None`` processes what is available and stops; otherwise a processing-time trigger."""
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


RECORD_IDENTITY = ["topic", "partition", "offset"]


def spread(records: DataFrame) -> DataFrame:
    """Hash-distribute raw records by their identity to the shuffle width.

    Parsing JSON is the CPU-heavy step; a topic has fewer partitions (and a
    replayed file fewer splits) than the cluster has cores, so records are
    spread before parsing.  The deduplication that follows needs exactly
    this distribution, so no further exchange is planned.
    """
    width = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return records.repartition(width, *RECORD_IDENTITY)


def parsed_stream(records: DataFrame) -> DataFrame:
    """Parsed records, however late they come.

    A record may be delivered again.  Folds by shipment ignore repeats, and the
    event log leaves out records that it holds already, so no record is ever
    dropped for its age.
    """
    return parse_records(spread(records))


def accepted_events(parsed: DataFrame) -> DataFrame:
    """Accepted records as events with delay flags by status or hours."""
    return enrich_delay(parsed.filter("accepted").select(*DECODED_COLUMNS), STATUS_OR_HOURS)


def not_yet_stored(batch: DataFrame, output_dir: str, batch_id: int) -> DataFrame:
    """The batch's records, each once, without those that earlier batches stored.

    Only stored rows in the offset ranges that the batch touches are read.
    """
    spark = batch.sparkSession
    once = batch.dropDuplicates(RECORD_IDENTITY)
    ranges = batch.groupBy("partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high")).collect()
    touched = F.lit(False)
    for r in ranges:
        touched = touched | ((F.col("partition") == r["partition"]) & F.col("offset").between(r["low"], r["high"]))
    for table in ("events", "rejects"):
        if path_exists(spark, f"{output_dir}/{table}"):
            stored = spark.read.schema("partition int, offset long, batch_id long").parquet(f"{output_dir}/{table}")
            stored = stored.where(touched & (F.col("batch_id") != batch_id)).select("partition", "offset")
            once = once.join(stored, ["partition", "offset"], "left_anti")
    return once


def start_event_log(parsed: DataFrame, output_dir: str, checkpoint_dir: str,
                    trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Append each record once, to ``<output_dir>/events`` or ``<output_dir>/rejects``.

    Events carry delay flags; records that cannot become events keep their
    payload and the reason.  The topic is parsed once for both.  A replayed
    batch leaves a folder that was written completely as it is, so a stream
    that reads the log sees no row twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        new = not_yet_stored(batch, output_dir, batch_id)
        tables = {"events": accepted_events(new).select(*EVENT_LOG_COLUMNS),
                  "rejects": new.filter(~F.col("accepted")).select("partition", "offset", "payload", "reason")}
        for table, rows in tables.items():
            if not path_exists(batch.sparkSession, f"{output_dir}/{table}/batch_id={batch_id}/_SUCCESS"):
                append_batch(rows, f"{output_dir}/{table}", batch_id, skip_empty=False)

    writer = (parsed.writeStream.foreachBatch(for_each_batch(write))
                    .option("checkpointLocation", f"{checkpoint_dir}/event_log"))
    return with_trigger(writer, trigger).start()


def event_log_stream(spark: SparkSession, output_dir: str) -> DataFrame:
    """The event log written by :func:`start_event_log`, read as a stream."""
    return spark.readStream.schema(f"{EVENT_LOG_SCHEMA}, batch_id long").parquet(f"{output_dir}/events").drop("batch_id")


def first_terminal_records(events: DataFrame) -> DataFrame:
    """Per shipment, its first terminal (delivered or delayed) record, never changed.

    A streaming aggregation keyed by shipment keeps the record of the first
    micro-batch that saw one, with the lowest partition and offset within
    that batch; records of later batches never win, because the batch time
    (stored in the offset log, so replays reuse it) comes first in the
    ordering key.  ``new`` marks rows recorded by the current batch: their
    first and latest batch times coincide.  The state is one row per
    shipment in the JVM state store; no Python runs in the tasks.
    """
    cols = ["partition", "offset", "region", "status", "estimated_delivery_hours",
            "actual_delivery_hours", "delay_hours", "is_delayed", "on_time"]
    terminal = (events.filter(F.col("status").isin(*TERMINAL_STATUSES))
                      .withColumn("_batch_time", F.current_timestamp()))
    agg = terminal.groupBy("shipment_id").agg(
        F.min_by(F.struct(*cols), F.struct("_batch_time", "partition", "offset")).alias("_first"),
        F.min("_batch_time").alias("_first_batch"), F.max("_batch_time").alias("_latest_batch"))
    return agg.select("shipment_id", *[F.col(f"_first.{c}").alias(c) for c in cols],
                      (F.col("_first_batch") == F.col("_latest_batch")).alias("new"))


def start_delivery_metrics(events: DataFrame, output_dir: str, checkpoint_dir: str,
                           trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Append each shipment's first terminal record to ``<output_dir>/delivery_metrics``.

    ``events`` are accepted events with delay flags: :func:`accepted_events`
    of a parsed stream, or the event log read back as a stream.
    """
    records = first_terminal_records(events)

    # One action per micro-batch: the batch plan holds the stateful aggregation,
    # so it is written directly rather than checked for rows first.
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter("new").withColumn("processed_at", F.current_timestamp()).select(*DELIVERY_COLUMNS)
        append_batch(rows, f"{output_dir}/delivery_metrics", batch_id, skip_empty=False)

    writer = (records.writeStream.outputMode("update").foreachBatch(write)
                     .option("checkpointLocation", f"{checkpoint_dir}/delivery_metrics"))
    return with_trigger(writer, trigger).start()


def start_route_performance_from_log(events: DataFrame, output_dir: str, checkpoint_dir: str,
                                     watermark: str = "10 minutes", width: str = "5 minutes",
                                     trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Windowed route performance over the event log stream (already deduplicated)."""
    ev = events.filter(F.col("event_timestamp").isNotNull()).withWatermark("event_timestamp", watermark)
    return _start_routes(ev, output_dir, checkpoint_dir, width, trigger)


def _start_routes(events: DataFrame, output_dir: str, checkpoint_dir: str, width: str,
                  trigger: str | None) -> StreamingQuery:
    routes = finish_routes(route_aggregates(events, width))
    writer = (routes.writeStream.outputMode("append").format("parquet")
                    .option("path", f"{output_dir}/route_performance")
                    .option("checkpointLocation", f"{checkpoint_dir}/route_performance"))
    return with_trigger(writer, trigger).start()


def start_route_performance(records: DataFrame, output_dir: str, checkpoint_dir: str,
                            watermark: str = "10 minutes", width: str = "5 minutes",
                            trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Windowed route performance to ``<output_dir>/route_performance`` (append mode).

    Takes the raw record stream.  The only watermark is the event-time one:
    a window is written once it passes the window's end, and events later
    than it are dropped.  Repeated deliveries of a record carry the same
    event time, so they are dropped within that same watermark.  The Parquet
    sink commits through its own log, so output is exactly once.
    """
    parsed = parse_records(spread(records)).filter(F.col("accepted") & F.col("event_timestamp").isNotNull())
    parsed = (parsed.withWatermark("event_timestamp", watermark)
                    .dropDuplicatesWithinWatermark(RECORD_IDENTITY))
    return _start_routes(accepted_events(parsed), output_dir, checkpoint_dir, width, trigger)


def shipment_state_updates(events: DataFrame) -> DataFrame:
    """Current state per shipment from decoded events, in any arrival order.

    Rows are ordered by record time, partition and offset.  The first row
    supplies every column; the last replaces status, actual hours and the
    delay flag (judged by hours alone on that row).  Min/max are idempotent,
    so replays and repeated records change nothing.
    """
    rows = events.withColumn("is_delayed", is_delayed_expr(HOURS_ONLY))
    order = [F.col("record_time"), F.col("partition"), F.col("offset")]
    return fold_state(rows, "shipment_id", order, STREAM_STATE_COLUMNS, STREAM_STATE_UPDATES)


def last_decoded_events(events: DataFrame, columns) -> DataFrame:
    """Each shipment's last decoded record, by record time, partition and offset."""
    cols = [c for c in columns if c != "shipment_id"]
    order = F.struct("record_time", "partition", "offset")
    picked = events.groupBy("shipment_id").agg(F.max_by(F.struct(*cols), order).alias("_e"))
    return picked.select("shipment_id", *[F.col(f"_e.{c}").alias(c) for c in cols])


def start_shipment_state(parsed: DataFrame, output_dir: str, checkpoint_dir: str,
                         trigger: str | None = DEFAULT_TRIGGER, on_batch=None) -> StreamingQuery:
    """Maintain shipment state; each batch appends changed rows to a changelog.

    ``on_batch(spark, batch_rows, batch_id)`` runs after each batch's write,
    for jobs that score or backfill from the new state.
    """
    events = parsed.filter("accepted").select(*DECODED_COLUMNS)
    updates = shipment_state_updates(events)

    # Alone, the write is the batch's only action, so nothing has to be persisted.
    def write(batch: DataFrame, batch_id: int) -> None:
        append_changes(batch, f"{output_dir}/shipment_state", batch_id, "shipment_id")
        if on_batch is not None:
            on_batch(batch.sparkSession, batch, batch_id)

    writer = (updates.writeStream.outputMode("update").foreachBatch(for_each_batch(write) if on_batch else write)
                     .option("checkpointLocation", f"{checkpoint_dir}/shipment_state"))
    return with_trigger(writer, trigger).start()


def read_changelog(spark: SparkSession, table_dir: str, key: str, schema_columns, schema: str | None = None) -> DataFrame:
    """Current rows of a per-batch changelog: each key's row from its latest batch.

    With ``schema`` the log can be read while its first batch is still being written.
    """
    return read_changes(spark, table_dir, key, schema_columns, schema)


def start_shipment_updates(parsed: DataFrame, output_dir: str, checkpoint_dir: str, as_of, trigger: str | None = DEFAULT_TRIGGER) -> list[StreamingQuery]:
    """What the topic changes in the shipment table, and a quarantine of the records that it cannot take.

    ``<checkpoint_dir>/changes`` keeps one row for each shipment with an
    accepted record: the first fixes all columns, the last sets status, delay
    flag and actual hours.  ``<output_dir>/refused`` holds every other record
    once, with its payload and the reason.
    """
    conformed = conform_shipments(parsed, as_of, keep=["topic", "record_time", "payload", "reason"])
    conformed = conformed.withColumn("reason", F.coalesce("reason", "reject_reason"))
    folded = shipment_state_updates(conformed.filter(F.col("reason").isNull())).withColumn("processed_at", instant(as_of))

    checkpoint = crc32(checkpoint_dir.encode())  # batches of another checkpoint have the same numbers

    def keep_changes(batch: DataFrame, batch_id: int) -> None:
        append_changes(batch, f"{checkpoint_dir}/changes", batch_id, "shipment_id")

    refused = conformed.filter(F.col("reason").isNotNull()).select(*RECORD_IDENTITY, "payload", "reason")

    def keep_refused(batch: DataFrame, batch_id: int) -> None:
        once, folder = batch.dropDuplicates(RECORD_IDENTITY), f"{output_dir}/refused"
        if path_exists(batch.sparkSession, folder):
            known = batch.sparkSession.read.parquet(folder).where((F.col("checkpoint") != checkpoint) | (F.col("batch_id") != batch_id))
            once = once.join(known, RECORD_IDENTITY, "left_anti")
        append_batch(once, f"{folder}/checkpoint={checkpoint}", batch_id)

    writers = {"shipment_changes": folded.writeStream.outputMode("update").foreachBatch(keep_changes),
               "refused": refused.writeStream.foreachBatch(for_each_batch(keep_refused))}
    return [with_trigger(writer.option("checkpointLocation", f"{checkpoint_dir}/{name}"), trigger).start() for name, writer in writers.items()]

