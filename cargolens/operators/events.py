"""Event-level operators: compaction of the log and delay flags.

The stored log may hold exact repeats and replayed writes of an event (same
``event_seq``, later ``processed_at``).  Every analytic counts an event once,
taking the earliest write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.config import DELAY_GRACE_HOURS, STATUS_DELAYED
from cargolens.sources.tables import ONE_ROW_PER_EVENT

STATUS_OR_HOURS = "status_or_hours"
HOURS_ONLY = "hours_only"
STATUSES = ("created", "in_transit", "delivered", "delayed")


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per ``event_seq``: the write with the earliest ``processed_at``.

    Writes of one event at the same instant are interchangeable; among them
    the row with the smallest remaining columns (in column order, nulls
    last) is kept, so the choice is reproducible whatever the partitioning.
    Expressed as ``row_number() = 1`` over ``event_seq``, so Spark plans a
    partial group limit before the shuffle; callers project only the columns
    they need first, which keeps the shuffle narrow.  A frame read from a
    compacted log (``event_seq`` tagged one row per event) is returned as
    it is, with no shuffle.
    """
    if events.schema["event_seq"].metadata.get(ONE_ROW_PER_EVENT):
        return events
    ties = [F.col(c).asc_nulls_last() for c in events.columns if c not in ("event_seq", "processed_at")]
    w = Window.partitionBy("event_seq").orderBy(F.col("processed_at").asc_nulls_last(), *ties)
    return (events.withColumn("_first_write", F.row_number().over(w))
                  .filter(F.col("_first_write") == 1)
                  .drop("_first_write"))


def keep_touched(events: DataFrame, key: str, condition: Column) -> DataFrame:
    """All rows of the keys that have at least one row meeting ``condition``.

    The condition reaches the scan that finds the keys, so what follows
    (compaction, state) shuffles the history of those keys alone.
    """
    touched = events.filter(condition).select(F.col(key).alias("_touched"))
    return events.join(touched, F.col(key) == F.col("_touched"), "left_semi")


def distinct_events_where(events: DataFrame, condition: Column) -> DataFrame:
    """The distinct events that meet ``condition``, without compacting the others."""
    if not events.schema["event_seq"].metadata.get(ONE_ROW_PER_EVENT):
        events = keep_touched(events, "event_seq", condition)
    return distinct_events(events).filter(condition)


#: White space of any Unicode kind at either end of a text.
OUTER_SPACE = r"^[\x09-\x0D\x85\p{Z}]+|[\x09-\x0D\x85\p{Z}]+$"


def _trimmed(column: str) -> Column:
    return F.regexp_replace(column, OUTER_SPACE, "")


def clean_status() -> Column:
    """The status in its one spelling; null if empty."""
    return F.nullif(F.translate(F.lower(_trimmed("status")), "-", "_"), F.lit(""))


def has_known_status() -> Column:
    """Whether the cleaned status is one that shipments can have; never null."""
    return F.coalesce(clean_status().isin(*STATUSES), F.lit(False))


def clean_events(events: DataFrame) -> DataFrame:
    """One spelling per warehouse, region and status; a position of 0, 0 is no position.

    Texts that are empty after trimming become null.  Cleaning again changes nothing.
    """
    no_position = (F.col("latitude") == 0) & (F.col("longitude") == 0)
    cleaned = {
        "warehouse_id": F.nullif(F.upper(_trimmed("warehouse_id")), F.lit("")),
        "region": F.nullif(F.lower(_trimmed("region")), F.lit("")),
        "status": clean_status(),
        "latitude": F.when(~F.coalesce(no_position, F.lit(False)), F.col("latitude")),
        "longitude": F.when(~F.coalesce(no_position, F.lit(False)), F.col("longitude")),
    }
    return events.withColumns(cleaned)


def delay_gap(actual: Column | str = "actual_delivery_hours",
              estimated: Column | str = "estimated_delivery_hours") -> Column:
    """Actual minus estimated hours as a long; null if either is null."""
    a = F.col(actual) if isinstance(actual, str) else actual
    e = F.col(estimated) if isinstance(estimated, str) else estimated
    return a.cast("long") - e.cast("long")


def is_delayed_expr(policy: str = STATUS_OR_HOURS, grace: int = DELAY_GRACE_HOURS) -> Column:
    """The delayed flag of an event under one of the two delay policies.

    ``status_or_hours``: status is exactly ``delayed`` or the gap exceeds the
    grace.  ``hours_only``: the status is ignored; actual hours must be present
    and the estimate neither null nor 0.  Never null.
    """
    gap = delay_gap()
    if policy == STATUS_OR_HOURS:
        return (F.coalesce(F.col("status") == F.lit(STATUS_DELAYED), F.lit(False))
                | F.coalesce(gap > F.lit(grace), F.lit(False)))
    if policy == HOURS_ONLY:
        est = F.col("estimated_delivery_hours")
        return F.coalesce(F.col("actual_delivery_hours").isNotNull() & est.isNotNull()
                          & (est != 0) & (gap > F.lit(grace)), F.lit(False))
    raise ValueError(f"unknown delay policy {policy!r}")


def enrich_delay(events: DataFrame, policy: str = STATUS_OR_HOURS,
                 grace: int = DELAY_GRACE_HOURS) -> DataFrame:
    """Add ``delay_hours`` (int), ``is_delayed`` and ``on_time`` to events."""
    flag = is_delayed_expr(policy, grace)
    return events.withColumns({
        "delay_hours": delay_gap().try_cast("int"),
        "is_delayed": flag,
        "on_time": ~flag,
    })


def delay_enrichment(events: DataFrame, policy: str = STATUS_OR_HOURS) -> DataFrame:
    """Per distinct event: its own delay hours and flags (stored flag ignored)."""
    ev = distinct_events(events.select("event_seq", "shipment_id", "status", "processed_at",
                                       "estimated_delivery_hours", "actual_delivery_hours"))
    return enrich_delay(ev, policy).select("event_seq", "shipment_id", "delay_hours",
                                           "is_delayed", "on_time")


def event_date_column(ts: str = "event_timestamp") -> Column:
    """UTC calendar date of a timestamp (sessions run in UTC)."""
    return F.to_date(F.col(ts))
