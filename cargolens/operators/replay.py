"""What refresh after refresh would have stored, worked out for all of them at once.

Alerts and violations are stored by the first refresh that finds them, so only
the refreshes matter at which something changes: a shipment gets a new version,
or the statistics that rules look up cross a threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargolens.config import DEFAULT_RULES, Rules
from cargolens.operators import alerts, regions, sla, warehouses
from cargolens.operators.risk import event_scores
from cargolens.operators.timeline import Schedule, histories, recent_states, running_totals, value_at


def first_critical_risks(versions: DataFrame, health: DataFrame, performance: DataFrame, schedule: Schedule, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each shipment's first critical score: ``shipment_id, refresh, risk_score``.

    ``health`` and ``performance`` have the stored delay rates and volumes with the
    ``refresh`` that stored them, -1 for what was stored before.
    """
    def crossings(timeline: DataFrame, key: str, value: str, limit: float) -> DataFrame:
        above = F.col(value) > limit
        changed = ~above.eqNullSafe(F.lag(above).over(Window.partitionBy(key).orderBy("refresh")))
        return histories(timeline.withColumn("_changed", changed).filter("_changed"), key, value, schedule, schedule.count).drop("slice")

    slow = crossings(health, "warehouse_id", "delay_rate", rules.risk.warehouse_delay_rate).withColumnRenamed("history", "_rates")
    busy = crossings(performance.filter(F.col("region") == rules.risk.busy_region), "region", "total_shipments", rules.risk.busy_region_volume)
    score = event_scores(F.lit(2 * rules.risk.warehouse_delay_rate), F.lit(True), rules.risk, rules.bands)["risk_score"]
    able = versions.select("shipment_id", "start", "end", "last.*").filter(score >= rules.alerts.critical_risk_min)
    known = (able.join(slow, "warehouse_id", "left").withColumn("_busy_key", F.when(F.lower("region") == rules.risk.busy_region, F.lit(rules.risk.busy_region)))
                 .join(F.broadcast(busy.select(F.col("region").alias("_busy_key"), F.col("history").alias("_volumes"))), "_busy_key", "left"))  # one region, so one row at most
    none = "array()"
    instants = F.expr(f"filter(concat(transform(coalesce(_rates, {none}), h -> h.refresh), transform(coalesce(_volumes, {none}), h -> h.refresh)), t -> t > start and t < end)")
    tried = known.withColumn("refresh", F.explode(F.array_distinct(F.concat(F.array("start"), instants))))
    scored = tried.withColumn("risk_score", event_scores(value_at("_rates", "refresh"), value_at("_volumes", "refresh") > rules.risk.busy_region_volume, rules.risk, rules.bands)["risk_score"])
    critical = scored.filter(F.col("risk_score") >= rules.alerts.critical_risk_min)
    return critical.groupBy("shipment_id").agg(F.min(F.struct("refresh", "risk_score")).alias("_first")).select("shipment_id", "_first.*")


def with_stored(timeline: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The timeline and, as refresh -1, what the table held before."""
    if stored is None:
        return timeline
    return timeline.unionByName(stored.withColumns({"refresh": F.lit(-1).cast("long"), "until": F.lit(0).cast("long")}).select(*timeline.columns))


def with_previous_rate(performance: DataFrame) -> DataFrame:
    """Adds the rate that the region's row had before each change."""
    return performance.withColumn("previous_rate", F.lag("on_time_rate").over(Window.partitionBy("region").orderBy("refresh")))


def first_alerts(versions: DataFrame, health: DataFrame, performance: DataFrame, schedule: Schedule, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The alerts that the refreshes raise, each as its first refresh worded it."""
    at = schedule.at("refresh")
    delayed = F.coalesce(F.col("last.is_delayed"), F.lit(False)).cast("int")
    counts = running_totals(versions, [], {"_rows": F.lit(1), "_d": delayed}, schedule)
    fell = with_previous_rate(performance).filter("region is not null and refresh >= 0")
    raised = (alerts.volume_alerts(counts, at, rules.alerts)
              .unionByName(alerts.bottleneck_alerts(health.filter("refresh >= 0"), at, rules.alerts))
              .unionByName(alerts.critical_risk_alerts(first_critical_risks(versions, health, performance, schedule, rules), at, rules.alerts))
              .unionByName(alerts.region_fall_alerts(fell, at, rules.alerts)))
    first = raised.groupBy(*alerts.ALERT_SUBJECT).agg(F.min(F.struct("created_at", "message", "resolved")).alias("_first"))
    return first.select(*alerts.ALERT_SUBJECT, "_first.*").select(*alerts.ALERT_COLUMNS)


def first_violations(versions: DataFrame, schedule: Schedule, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each shipment's first SLA violation, as the refresh that found it stored it."""
    found = sla.find_violations(recent_states(versions, schedule).filter("actual_delivery_hours is not null"), rules.sla, keep=["start"])
    columns = [c for c in found.columns if c not in ("shipment_id", "start")]
    first = found.groupBy("shipment_id").agg(F.min(F.struct("start", *columns)).alias("_first")).select("shipment_id", "_first.*")
    return first.select("shipment_id", *columns, schedule.at("start").alias("created_at"))


def final_health(health: DataFrame, schedule: Schedule) -> DataFrame:
    """Each warehouse's row of the last refresh that had one, and when that was."""
    columns = [c for c in warehouses.HEALTH_COLUMNS if c != "warehouse_id"]
    last = health.filter("refresh >= 0").groupBy("warehouse_id").agg(F.max(F.struct("until", *columns)).alias("_last")).select("warehouse_id", "_last.*")
    return last.select("warehouse_id", *columns, schedule.at("until - 1").alias("last_checked"))


def final_performance(performance: DataFrame, schedule: Schedule) -> DataFrame:
    """Each region's row of the last refresh that had one, with the trend against the refresh before."""
    columns = [c for c in regions.PERFORMANCE_COLUMNS if c != "region"]
    before = F.when(F.col("until") - 1 > F.col("refresh"), F.col("on_time_rate")).otherwise(F.col("previous_rate"))  # unchanged since
    rows = with_previous_rate(performance).filter("refresh >= 0").withColumn("previous_rate", before)
    last = rows.groupBy("region").agg(F.max(F.struct("until", *columns, "previous_rate")).alias("_last")).select("region", "_last.*")
    trend = regions.trend_label(F.col("on_time_rate") - F.col("previous_rate"))
    return last.select("region", *columns, trend.alias("trend"), "previous_rate", schedule.at("until - 1").alias("calculated_at"))


#: Refreshes whose stored values a busy warehouse's events look up together: an hour of half-minutes.
SLICE = 120


def score_history(events: DataFrame, health: DataFrame, performance: DataFrame, schedule: Schedule, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Risk of each distinct event against what was stored by the last refresh before it was processed."""
    rates = histories(health, "warehouse_id", "delay_rate", schedule, SLICE).withColumnRenamed("history", "_rates")
    busy = histories(performance.filter(F.col("region") == rules.risk.busy_region), "region", "total_shipments", schedule, SLICE)
    busy = busy.select(F.col("region").alias("_busy_key"), "slice", F.col("history").alias("_volumes"))
    timed = events.withColumn("refresh", schedule.before("processed_at")).withColumns({
        "slice": F.expr(f"greatest(refresh, 0) div {SLICE}"), "_busy_key": F.when(F.lower("region") == rules.risk.busy_region, F.lit(rules.risk.busy_region))})
    known = timed.join(rates, ["warehouse_id", "slice"], "left").join(busy, ["_busy_key", "slice"], "left")
    scores = event_scores(value_at("_rates", "refresh"), value_at("_volumes", "refresh") > rules.risk.busy_region_volume, rules.risk, rules.bands)
    return known.select("event_seq", "shipment_id", *(column.alias(name) for name, column in scores.items()))
