"""Warehouse load, delay rate, bottleneck detection, tiers and rankings.

Warehouse statistics are grouped aggregates (partial then final), so a hub
that carries a large share of all events costs no more than any other key.
The capacity dimension joins the aggregated rows, one per warehouse, so
Spark broadcasts it only when its measured size is small.
"""

from __future__ import annotations

from decimal import Decimal
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolens.config import DEFAULT_AS_OF, BottleneckRules, DelayTiers
from cargolens.functions.exprs import (
    band,
    exact_ratio,
    format_2dp,
    instant,
    int_div,
    percent,
    rounded_mean,
)
from cargolens.operators.windows import trailing_window

HEALTH_COLUMNS = ["warehouse_id", "total_shipments", "delay_rate", "avg_processing_hours",
                  "capacity", "volume_ratio", "bottleneck", "severity", "reason"]


def _dec(x) -> Column:
    return F.lit(Decimal(str(x)))


def warehouse_counts() -> dict[str, Column]:
    """What a shipment adds to its warehouse's sums: itself, a delay (stored flag) and its estimate."""
    estimate = F.col("estimated_delivery_hours")
    return {"total_shipments": F.lit(1), "_delayed": F.coalesce(F.col("is_delayed"), F.lit(False)).cast("int"),
            "_est_sum": F.coalesce(estimate, F.lit(0)), "_est_count": estimate.isNotNull().cast("int")}


def warehouse_stats(state: DataFrame, keys: Sequence[str] = ("warehouse_id",)) -> DataFrame:
    """Per key: shipments, delayed shipments and estimate sums."""
    return state.groupBy(*keys).agg(*(F.sum(v.cast("long")).alias(name) for name, v in warehouse_counts().items()))


def detect_bottlenecks(stats: DataFrame, warehouses: DataFrame | None,
                       rules: BottleneckRules = BottleneckRules()) -> DataFrame:
    """Apply the three bottleneck rules to warehouse statistics.

    Rules compare unrounded values exactly (on integers); outputs are rounded
    half away from zero.  Severity is the worst rule fired: Critical (delay
    rate) over High (processing hours) over Medium (volume), else Low.
    """
    if warehouses is not None:
        caps = warehouses.select("warehouse_id", F.col("capacity").alias("_capacity"))
        stats = stats.join(caps, "warehouse_id", "left")
    else:
        stats = stats.withColumn("_capacity", F.lit(None).cast("int"))
    capacity = F.coalesce(F.col("_capacity"), F.lit(rules.default_capacity)).cast("int")
    total = F.col("total_shipments")
    est_sum, est_count, delayed = F.col("_est_sum"), F.col("_est_count"), F.col("_delayed")
    df = stats.withColumns({
        "capacity": capacity,
        "delay_rate": percent(delayed, total),
        "avg_processing_hours": F.when(est_count > 0, rounded_mean(est_sum, est_count))
                                 .otherwise(F.lit(Decimal("0.00")).cast("decimal(10,2)")),
    })
    cap = F.col("capacity")
    df = df.withColumn("volume_ratio", F.when(cap > 0, exact_ratio(total, cap, 2, 18))
                       .otherwise(F.lit(Decimal("0.00")).cast("decimal(18,2)")))
    hours_fired = (est_count > 0) & (est_sum > _dec(rules.max_avg_processing_hours) * est_count)
    rate_fired = delayed * F.lit(100) > _dec(rules.max_delay_rate) * total
    volume_fired = (cap > 0) & (total > _dec(rules.max_volume_ratio) * cap)
    hours_text = F.format_string(f"Avg processing time %sh exceeds {_fmt(rules.max_avg_processing_hours)}h",
                                 format_2dp("avg_processing_hours"))
    rate_text = F.format_string(f"Delay rate %s%% exceeds {_fmt(rules.max_delay_rate)}%%",
                                format_2dp("delay_rate"))
    volume_text = F.format_string("Volume %d at %d%% capacity", total,
                                  int_div(total * F.lit(100), F.when(cap > 0, cap)))
    reasons = F.concat_ws("; ", F.when(hours_fired, hours_text), F.when(rate_fired, rate_text),
                          F.when(volume_fired, volume_text))
    any_fired = hours_fired | rate_fired | volume_fired
    severity = (F.when(rate_fired, F.lit("Critical")).when(hours_fired, F.lit("High"))
                 .when(volume_fired, F.lit("Medium")).otherwise(F.lit("Low")))
    return df.withColumns({
        "bottleneck": any_fired,
        "severity": severity,
        "reason": F.when(any_fired, reasons).otherwise(F.lit(rules.normal_reason)),
    })


def _fmt(x) -> str:
    return str(int(x)) if float(x).is_integer() else str(x)


def warehouse_health(state: DataFrame, warehouses: DataFrame | None, as_of=DEFAULT_AS_OF,
                     rules: BottleneckRules = BottleneckRules(), hours: int = 24) -> DataFrame:
    """Trailing-24-hour warehouse health with bottleneck flag, severity and reason.

    Input is current shipment state; a shipment counts when its creation time
    lies after ``as_of - hours`` (no upper bound).
    """
    recent = state.filter(trailing_window("created_at", as_of, hours))
    return detect_bottlenecks(warehouse_stats(recent), warehouses, rules).select(*HEALTH_COLUMNS)


def daily_cut(ts: str = "created_at") -> Column:
    """The first UTC midnight at or after ``ts``: the daily cut a row falls in.

    A row belongs to the cut ``as_of`` when ``as_of - 24h < ts <= as_of``.
    """
    day = F.date_trunc("day", F.col(ts))
    return F.when(day == F.col(ts), day).otherwise(day + F.expr("INTERVAL 1 DAY"))


def warehouse_health_history(state: DataFrame, warehouses: DataFrame | None, first_cut, last_cut,
                             rules: BottleneckRules = BottleneckRules()) -> DataFrame:
    """Warehouse health replayed at every UTC midnight from ``first_cut`` to ``last_cut``.

    Each shipment falls in exactly one daily cut, so all days come from one
    aggregation instead of one job per day.
    """
    cut = daily_cut()
    rows = state.withColumn("as_of", cut).filter(
        (F.col("as_of") >= instant(first_cut)) & (F.col("as_of") <= instant(last_cut)))
    stats = warehouse_stats(rows, ("as_of", "warehouse_id"))
    return detect_bottlenecks(stats, warehouses, rules).select("as_of", *HEALTH_COLUMNS)


def capacity_forecast(daily: DataFrame, warehouses: DataFrame, rules: BottleneckRules = BottleneckRules()) -> DataFrame:
    """Each warehouse's daily shipments against its capacity; ``near_limit`` above the bottleneck ratio.

    ``daily`` has ``day, warehouse_id, shipments``; rows without a warehouse are left out.
    """
    known = warehouses.select("warehouse_id", F.col("capacity").alias("_capacity"))
    capacity = F.coalesce("_capacity", F.lit(rules.default_capacity)).cast("int")
    load = F.when(F.col("capacity") > 0, F.col("shipments") / F.col("capacity")).otherwise(0.0)
    return (daily.filter(F.col("warehouse_id").isNotNull()).join(known, "warehouse_id", "left").withColumn("capacity", capacity).withColumn("load", load)
                 .select("day", "warehouse_id", "shipments", "capacity", "load", (F.col("load") > rules.max_volume_ratio).alias("near_limit")))


def performance_tier(rate, tiers: DelayTiers = DelayTiers()) -> Column:
    return band(rate, [(Decimal(str(tiers.critical_above)), "Critical"),
                       (Decimal(str(tiers.high_above)), "High"),
                       (Decimal(str(tiers.medium_above)), "Medium")], "Good")


def warehouse_ranking(health: DataFrame, tiers: DelayTiers = DelayTiers()) -> DataFrame:
    """Tier warehouses by their stored two-decimal delay rate, worst first."""
    return (health.select("warehouse_id", "total_shipments", "delay_rate",
                          performance_tier("delay_rate", tiers).alias("performance_tier"))
                  .orderBy(F.col("delay_rate").desc_nulls_last(), F.col("warehouse_id").asc_nulls_last()))


def top_delay_warehouses(health: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` warehouses with the highest delay rate (ties by id, null id last)."""
    return (health.select("warehouse_id", "delay_rate")
                  .orderBy(F.col("delay_rate").desc_nulls_last(), F.col("warehouse_id").asc_nulls_last())
                  .limit(n))


def warehouse_report(health: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Full warehouse health export with the check time."""
    return health.select(*HEALTH_COLUMNS, instant(as_of).alias("last_checked"))

