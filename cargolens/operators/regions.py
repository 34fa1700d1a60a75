"""Region performance, trends, best/worst regions and region alerts.

Region statistics are aggregates of current shipment state over a trailing
24-hour window of creation time.  Trend and drop detection compare each
region's row with its previous one; those comparisons run on aggregated
rows (one per region and cut), never on raw events.
"""

from __future__ import annotations

from decimal import Decimal
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.config import (
    DEFAULT_AS_OF,
    STATUS_DELAYED,
    STATUS_DELIVERED,
    STATUS_IN_TRANSIT,
    AlertRules,
    TrendRules,
)
from cargolens.functions.exprs import format_2dp, instant, percent, rounded_mean
from cargolens.operators.warehouses import daily_cut
from cargolens.operators.windows import trailing_window

PERFORMANCE_COLUMNS = ["region", "total_shipments", "delivered", "delayed", "in_transit",
                       "on_time_rate", "avg_delivery_hours"]
STATE_COLUMNS_NEEDED = ["region", "status", "actual_delivery_hours", "created_at"]


def region_counts() -> dict[str, Column]:
    """What a shipment adds to its region's sums: itself, its exact status and its hours, unless null or zero."""
    hours = F.coalesce("actual_delivery_hours", F.lit(0))
    statuses = {"delivered": STATUS_DELIVERED, "delayed": STATUS_DELAYED, "in_transit": STATUS_IN_TRANSIT}
    return {"total_shipments": F.lit(1)} | {name: F.coalesce(F.col("status") == status, F.lit(False)).cast("int") for name, status in statuses.items()} | {
        "_h_sum": hours, "_h_n": (hours != 0).cast("int")}


def region_stats(state: DataFrame, keys: Sequence[str] = ("region",)) -> DataFrame:
    """Per key: counts by exact status, delivered share, mean delivery hours."""
    return finish_region_stats(state.groupBy(*keys).agg(*(F.sum(v.cast("long")).alias(name) for name, v in region_counts().items())), keys)


def finish_region_stats(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rates and means from the sums of :func:`region_counts`.

    The mean is 0 when no hours remain (negatives count).  Both round half away
    from zero.
    """
    return sums.select(
        *keys, "total_shipments", "delivered", "delayed", "in_transit",
        percent("delivered", "total_shipments").alias("on_time_rate"),
        F.when(F.col("_h_n") > 0, rounded_mean("_h_sum", "_h_n"))
         .otherwise(F.lit(Decimal("0.00")).cast("decimal(10,2)")).alias("avg_delivery_hours"),
    )


def region_performance(state: DataFrame, as_of=DEFAULT_AS_OF, hours: int = 24) -> DataFrame:
    """Region performance over shipments created after ``as_of - hours``."""
    recent = state.filter(trailing_window("created_at", as_of, hours))
    return region_stats(recent).select(*PERFORMANCE_COLUMNS)


def trend_label(change: Column, rules: TrendRules = TrendRules()) -> Column:
    """``improving`` above +points, ``declining`` below -points, else ``stable``."""
    pts = F.lit(Decimal(str(rules.change_points)))
    return (F.when(change > pts, F.lit("improving"))
             .when(change < -pts, F.lit("declining"))
             .otherwise(F.lit("stable")))


def _with_previous_day(day: DataFrame) -> DataFrame:
    """Add the same region's on-time rate of the day before, when that day has a row.

    Runs over the aggregated rows (one per region and day), ordering each
    region's days; no self-join, so the upstream fold is computed once.
    """
    w = Window.partitionBy("region").orderBy("as_of")
    prev_day = F.lag("as_of").over(w)
    prev_rate = F.lag("on_time_rate").over(w)
    is_previous_day = prev_day == F.col("as_of") - F.expr("INTERVAL 1 DAY")
    return day.withColumns({"_p_rate": F.when(is_previous_day, prev_rate),
                            "_has_prev_day": F.coalesce(is_previous_day, F.lit(False))})


def daily_region_history(state: DataFrame, first_cut, last_cut,
                         rules: TrendRules = TrendRules()) -> DataFrame:
    """Region performance at every UTC midnight cut, with trend against the previous day.

    A shipment created in ``(cut - 24h, cut]`` belongs to exactly one cut, so
    all days come from one aggregation; the previous day's rate comes from
    the same region's preceding row when it is exactly one day earlier.
    """
    rows = state.withColumn("as_of", daily_cut()).filter(
        (F.col("as_of") >= instant(first_cut)) & (F.col("as_of") <= instant(last_cut)))
    day = _with_previous_day(region_stats(rows, ("as_of", "region")))
    return day.select("as_of", *PERFORMANCE_COLUMNS,
                      trend_label(F.col("on_time_rate") - F.col("_p_rate"), rules).alias("trend"))


def best_worst_regions(performance: DataFrame) -> DataFrame:
    """The regions with the highest and lowest on-time rate (one row).

    Ties go to the region that sorts first; all null without input rows.
    """
    p = performance.filter(F.col("region").isNotNull())
    pair = F.struct("region", "on_time_rate")
    agg = p.agg(F.min_by(pair, F.struct(-F.col("on_time_rate"), F.col("region"))).alias("_best"),
                F.min_by(pair, F.struct(F.col("on_time_rate"), F.col("region"))).alias("_worst"))
    return agg.select(F.col("_best.region").alias("best_region"),
                      F.col("_best.on_time_rate").alias("best_rate"),
                      F.col("_worst.region").alias("worst_region"),
                      F.col("_worst.on_time_rate").alias("worst_rate"))


def with_previous_snapshot(snapshots: DataFrame, baseline: str = "previous") -> DataFrame:
    """Each distinct snapshot row with the rate of its region's baseline snapshot.

    With ``baseline="previous"`` the baseline is the snapshot at the greatest
    ``calculated_at`` strictly below the row's own (same exact region); with
    ``"first"`` it is the region's earliest snapshot with a rate, for every later row.
    Rows sharing an instant are never each other's baseline; when several
    rows share the baseline instant, the highest rate among them counts.
    The ordering runs over one row per region and instant (snapshots are
    already aggregated rows), then joins back to the snapshots.
    """
    s = snapshots.distinct()
    timed = s.filter(F.col("calculated_at").isNotNull())
    instants = timed.groupBy("region", "calculated_at").agg(F.max("on_time_rate").alias("_rate_at"))
    w = Window.partitionBy("region").orderBy("calculated_at")
    if baseline == "previous":
        prev_rate = F.lag("_rate_at").over(w)
    elif baseline == "first":
        prev_rate = F.first("_rate_at", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    else:
        raise ValueError(f"unknown baseline {baseline!r}")
    has_prev = F.lag(F.lit(True)).over(w).isNotNull()
    instants = instants.select("region", "calculated_at", has_prev.alias("_has_prev"),
                               F.when(has_prev, prev_rate).alias("_prev_rate"))
    timed = timed.join(instants, ["region", "calculated_at"])
    untimed = (s.filter(F.col("calculated_at").isNull())
                .withColumns({"_has_prev": F.lit(False), "_prev_rate": F.lit(None).cast("decimal(5,2)")}))
    return timed.unionByName(untimed)


def region_trend(snapshots: DataFrame, rules: TrendRules = TrendRules(), baseline: str = "previous") -> DataFrame:
    """Label every stored snapshot against its region's previous (or first) snapshot."""
    s = with_previous_snapshot(snapshots, baseline)
    return s.select("region", "calculated_at", "on_time_rate",
                    trend_label(F.col("on_time_rate") - F.col("_prev_rate"), rules).alias("trend"))


def drop_message(region: Column, previous: Column, current: Column) -> Column:
    return F.format_string("Region %s on-time rate dropped from %s%% to %s%%",
                           region, format_2dp(previous), format_2dp(current))


def region_drop_alerts(snapshots: DataFrame, rules: AlertRules = AlertRules()) -> DataFrame:
    """Snapshots whose on-time rate fell more than 15 points since the previous one."""
    s = with_previous_snapshot(snapshots)
    fired = s.filter(F.col("_has_prev") & F.col("_prev_rate").isNotNull()
                     & F.col("on_time_rate").isNotNull()
                     & (F.col("_prev_rate") - F.col("on_time_rate") > F.lit(Decimal(str(rules.region_drop_points)))))
    return fired.select(
        "region", "calculated_at",
        F.col("_prev_rate").cast("decimal(5,2)").alias("previous_rate"),
        F.col("on_time_rate").cast("decimal(5,2)").alias("current_rate"),
        F.lit("High").alias("severity"),
        drop_message(F.col("region"), F.col("_prev_rate"), F.col("on_time_rate")).alias("message"),
    )


def daily_region_drop_alerts(history: DataFrame, rules: AlertRules = AlertRules()) -> DataFrame:
    """Days on which a region's delivered share fell more than 15 points below the day before."""
    h = _with_previous_day(history.filter(F.col("region").isNotNull()))
    fired = h.filter(F.col("_has_prev_day")
                     & (F.col("_p_rate") - F.col("on_time_rate") > F.lit(Decimal(str(rules.region_drop_points)))))
    return fired.select(
        "as_of", "region", F.col("_p_rate").cast("decimal(5,2)").alias("previous_rate"),
        F.col("on_time_rate").cast("decimal(5,2)").alias("current_rate"),
        F.lit("region_performance").alias("type"), F.lit("High").alias("severity"),
        drop_message(F.col("region"), F.col("_p_rate"), F.col("on_time_rate")).alias("message"),
    )


def latest_snapshot_rate(snapshots: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per exact region: the rate of its newest snapshot before ``as_of`` with a rate.

    Rows sharing the newest instant resolve to the highest rate.
    """
    s = snapshots.filter((F.col("calculated_at") < instant(as_of)) & F.col("on_time_rate").isNotNull())
    newest = F.max_by("on_time_rate", F.struct("calculated_at", "on_time_rate"))
    return s.groupBy("region").agg(newest.alias("previous_rate"))


def regional_report(snapshots: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each region's newest snapshot at ``as_of``, worst on-time rate first."""
    cols = ["total_shipments", "delivered", "delayed", "on_time_rate", "trend"]
    s = snapshots.distinct().filter(F.col("calculated_at") <= instant(as_of))
    latest = s.groupBy("region").agg(
        F.max_by(F.struct(*cols), F.struct("calculated_at", *cols)).alias("_s"))
    return (latest.select("region", *[F.col(f"_s.{c}").alias(c) for c in cols])
                  .orderBy(F.col("on_time_rate").asc_nulls_last(), F.col("region").asc_nulls_last()))
