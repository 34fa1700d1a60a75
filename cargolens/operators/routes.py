"""Route performance in tumbling event-time windows, per region.

The same aggregation serves batch (whole windows over the input) and
streaming (with a watermark, see :mod:`cargolens.streaming`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.config import STATUS_DELIVERED
from cargolens.functions.exprs import count_where, hundredths, percent, rounded_mean, rounded_mean_decimal
from cargolens.operators.events import STATUS_OR_HOURS, distinct_events, is_delayed_expr


def route_aggregates(events: DataFrame, width: str = "5 minutes", time_col: str = "event_timestamp") -> DataFrame:
    """Raw per-(region, window) sums; shared by the batch and streaming forms.

    Delayed counts the event's own delay rule (status or hours), delivered
    counts the exact status, so an event can count in both.
    """
    ev = events.filter(F.col(time_col).isNotNull())
    return ev.groupBy("region", F.window(time_col, width).alias("_w")).agg(
        F.count(F.lit(1)).alias("total_shipments"),
        count_where(is_delayed_expr(STATUS_OR_HOURS)).alias("delayed_shipments"),
        count_where(F.col("status") == STATUS_DELIVERED).alias("delivered_shipments"),
        F.sum(F.col("actual_delivery_hours").cast("long")).alias("_h_sum"),
        F.count("actual_delivery_hours").alias("_h_n"),
        F.sum(hundredths("distance_km").cast("decimal(20,0)")).alias("_km_sum"),
        F.count("distance_km").alias("_km_n"),
    )


def finish_routes(agg: DataFrame) -> DataFrame:
    """Rounded means and the on-time rate ``100 * (1 - delayed / total)``."""
    return agg.select(
        "region", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
        "total_shipments", "delayed_shipments", "delivered_shipments",
        rounded_mean("_h_sum", "_h_n").alias("avg_delivery_hours"),
        rounded_mean_decimal("_km_sum", "_km_n").alias("avg_distance_km"),
        percent(F.col("total_shipments") - F.col("delayed_shipments"), "total_shipments").alias("on_time_rate"),
    )


def route_performance(events: DataFrame, width: str = "5 minutes") -> DataFrame:
    """Per region and tumbling window: volume, delays, deliveries, means, on-time rate."""
    ev = distinct_events(events.select("event_seq", "processed_at", "region", "event_timestamp", "status",
                                       "estimated_delivery_hours", "actual_delivery_hours", "distance_km"))
    return finish_routes(route_aggregates(ev, width))


def latest_route_performance(routes: DataFrame) -> DataFrame:
    """Each region's on-time rate in its newest window (an aggregate, no window function)."""
    return routes.groupBy("region").agg(F.max_by("on_time_rate", "window_start").alias("on_time_rate"))
