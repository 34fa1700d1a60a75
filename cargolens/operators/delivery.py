"""Delivery metrics: one terminal record per shipment, and backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.config import DEFAULT_AS_OF, TERMINAL_STATUSES
from cargolens.functions.exprs import instant
from cargolens.operators.events import STATUS_OR_HOURS, delay_gap, distinct_events, enrich_delay

METRIC_COLUMNS = ["shipment_id", "region", "status", "estimated_delivery_hours", "actual_delivery_hours",
                  "delay_hours", "is_delayed", "on_time", "processed_at"]
_SOURCE_COLUMNS = ["region", "status", "estimated_delivery_hours", "actual_delivery_hours", "processed_at"]


def delivery_metrics(events: DataFrame) -> DataFrame:
    """First terminal (delivered or delayed) event per shipment, with delay flags.

    The record is the terminal event with the lowest ``event_seq``; later
    terminal events never replace it.
    """
    ev = distinct_events(events.select("event_seq", "shipment_id", *_SOURCE_COLUMNS))
    terminal = ev.filter(F.col("status").isin(*TERMINAL_STATUSES))
    first = terminal.groupBy("shipment_id").agg(
        F.min_by(F.struct(*_SOURCE_COLUMNS), "event_seq").alias("_e"))
    flat = first.select("shipment_id", *[F.col(f"_e.{c}").alias(c) for c in _SOURCE_COLUMNS])
    return enrich_delay(flat, STATUS_OR_HOURS).select(*METRIC_COLUMNS)


def new_delivery_records(state: DataFrame, existing: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Metrics rows for shipments of the state not yet recorded, in any status.

    The delay flag is the state's; ``processed_at`` is ``as_of``.
    """
    unseen = state.join(existing.select("shipment_id"), "shipment_id", "left_anti")
    return unseen.select(
        "shipment_id", "region", "status", "estimated_delivery_hours", "actual_delivery_hours",
        delay_gap().try_cast("decimal(10,2)").alias("delay_hours"),
        F.col("is_delayed"), (~F.col("is_delayed")).alias("on_time"),
        instant(as_of).alias("processed_at"),
    )


def delivery_metrics_backfill(state: DataFrame, existing: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recorded rows unchanged plus new rows for every unrecorded shipment."""
    return existing.select(*METRIC_COLUMNS).unionByName(new_delivery_records(state, existing, as_of))
