"""Operational alerts: generation, deduplicated storage and alert views."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.config import DEFAULT_AS_OF, AlertRules
from cargolens.functions.exprs import count_where, instant, severity_rank
from cargolens.operators.frames import side_by_side
from cargolens.operators.regions import drop_message, latest_snapshot_rate
from cargolens.operators.state import insert_if_absent

ALERT_COLUMNS = ["type", "severity", "message", "shipment_id", "warehouse_id", "region",
                 "created_at", "resolved"]
ALERT_SUBJECT = ["type", "severity", "shipment_id", "warehouse_id", "region"]


def _alert(df: DataFrame, type_: str, severity: Column, message: Column, as_of,
           shipment_id: Column | None = None, warehouse_id: Column | None = None,
           region: Column | None = None) -> DataFrame:
    none = F.lit(None).cast("string")
    return df.select(
        F.lit(type_).alias("type"), severity.alias("severity"), message.alias("message"),
        (shipment_id if shipment_id is not None else none).alias("shipment_id"),
        (warehouse_id if warehouse_id is not None else none).alias("warehouse_id"),
        (region if region is not None else none).alias("region"),
        instant(as_of).alias("created_at"), F.lit(False).alias("resolved"),
    )


def delayed_volume_alert(state: DataFrame, as_of=DEFAULT_AS_OF,
                         rules: AlertRules = AlertRules()) -> DataFrame:
    """One alert when more than 10 shipments are delayed (stored flag), else none.

    Severity by delayed share: above 20% Critical, above 10% High, else Medium.
    """
    return volume_alerts(state.agg(F.count(F.lit(1)).alias("_rows"), count_where(F.col("is_delayed")).alias("_d")), as_of, rules)


def volume_alerts(counts: DataFrame, as_of, rules: AlertRules = AlertRules()) -> DataFrame:
    """The delayed-volume alert of each row of ``_rows`` shipments, ``_d`` of them delayed, if it has one."""
    fired = counts.filter(F.col("_d") > rules.delayed_count_threshold)
    share = F.col("_d") * F.lit(100)
    severity = (F.when(share > F.lit(Decimal(str(rules.delayed_critical_pct))) * F.col("_rows"), F.lit("Critical"))
                 .when(share > F.lit(Decimal(str(rules.delayed_high_pct))) * F.col("_rows"), F.lit("High"))
                 .otherwise(F.lit("Medium")))
    message = F.format_string(f"Delayed shipments (%d) exceed threshold ({rules.delayed_count_threshold})",
                              F.col("_d"))
    return _alert(fired, "delayed_shipment", severity, message, as_of)


def bottleneck_alerts(health: DataFrame, as_of=DEFAULT_AS_OF, rules: AlertRules = AlertRules()) -> DataFrame:
    """One alert per warehouse whose bottleneck severity is High or Critical."""
    fired = health.filter(F.col("severity").isin(*rules.bottleneck_severities))
    message = F.format_string("Warehouse %s has bottleneck: %s severity", F.col("warehouse_id"), F.col("severity"))
    return _alert(fired, "warehouse_bottleneck", F.col("severity"), message, as_of,
                  warehouse_id=F.col("warehouse_id"))


def critical_risk_alerts(risk: DataFrame, as_of=DEFAULT_AS_OF, rules: AlertRules = AlertRules()) -> DataFrame:
    """One Critical alert per shipment scoring at least 80."""
    fired = risk.filter(F.col("risk_score") >= rules.critical_risk_min)
    message = F.format_string("Shipment %s has critical risk score: %d", F.col("shipment_id"), F.col("risk_score"))
    return _alert(fired, "critical_risk", F.lit("Critical"), message, as_of, shipment_id=F.col("shipment_id"))


def region_performance_alerts(performance: DataFrame, snapshots: DataFrame, as_of=DEFAULT_AS_OF,
                              rules: AlertRules = AlertRules()) -> DataFrame:
    """Regions whose on-time rate fell more than 15 points below their last snapshot.

    The previous rate is the newest stored snapshot of the exact region
    before ``as_of`` that has a rate; regions without one are skipped.
    """
    prev = latest_snapshot_rate(snapshots, as_of)
    return region_fall_alerts(performance.join(prev, "region"), as_of, rules)


def region_fall_alerts(performance: DataFrame, as_of, rules: AlertRules = AlertRules()) -> DataFrame:
    """Rows of region performance whose rate is more than 15 points below their ``previous_rate``."""
    fired = performance.filter(F.col("previous_rate") - F.col("on_time_rate")
                          > F.lit(Decimal(str(rules.region_drop_points))))
    return _alert(fired, "region_performance", F.lit("High"),
                  drop_message(F.col("region"), F.col("previous_rate"), F.col("on_time_rate")),
                  as_of, region=F.col("region"))


def generate_alerts(state: DataFrame, health: DataFrame, risk: DataFrame, performance: DataFrame,
                    snapshots: DataFrame, as_of=DEFAULT_AS_OF, rules: AlertRules = AlertRules()) -> DataFrame:
    """All four alert kinds for one refresh at ``as_of``, concatenated."""
    parts = [delayed_volume_alert(state, as_of, rules), bottleneck_alerts(health, as_of, rules),
             critical_risk_alerts(risk, as_of, rules),
             region_performance_alerts(performance, snapshots, as_of, rules)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def open_alerts(alert_log: DataFrame) -> DataFrame:
    """Stored alerts not resolved (a null flag is not false)."""
    return alert_log.filter(F.col("resolved") == F.lit(False))


def alerts_to_store(new_alerts: DataFrame, alert_log: DataFrame) -> DataFrame:
    """New alerts not already open for the same type, severity and subject.

    Two null subjects count as equal.  Appending the result and running
    again adds nothing.
    """
    fresh = insert_if_absent(open_alerts(alert_log), new_alerts, ALERT_SUBJECT, null_safe=True)
    return fresh.select(*ALERT_COLUMNS, F.lit(None).cast("timestamp").alias("resolved_at"))


def active_alerts(alert_log: DataFrame) -> DataFrame:
    """Unresolved stored alerts by type and severity, most severe first."""
    return (open_alerts(alert_log).groupBy("type", "severity")
            .agg(F.count(F.lit(1)).alias("count"), F.max("created_at").alias("latest"))
            .orderBy(severity_rank("severity"), F.col("type").asc_nulls_last(),
                     F.col("severity").asc_nulls_last()))


def attention_counts(risk_scores: DataFrame, health: DataFrame, alert_log: DataFrame,
                     rules: AlertRules = AlertRules()) -> DataFrame:
    """Critical-risk shipments, bottleneck warehouses and unresolved alerts (one row)."""
    return side_by_side(
        risk_scores.agg(count_where(F.col("risk_score") >= rules.critical_risk_min).alias("critical_risk")),
        health.agg(count_where(F.col("bottleneck")).alias("bottlenecks")),
        alert_log.agg(count_where(F.col("resolved") == F.lit(False)).alias("active_alerts")),
    )


def alert_incidents(alert_log: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Alerts raised again and again about one subject, as incidents.

    An incident ends when the alert isn't raised for more than ``gap_seconds``.
    Rows without a creation time are left out.  Repeats are merged before a
    subject's instants are put in order, so that one subject's share of a task
    is bounded by the number of refreshes.
    """
    raised = alert_log.filter(F.col("created_at").isNotNull()).groupBy(*ALERT_SUBJECT, "created_at").agg(
        F.max(F.when(F.col("resolved"), F.col("resolved_at"))).alias("resolved_at"))
    order = Window.partitionBy(*ALERT_SUBJECT).orderBy("created_at")
    pause = F.unix_micros("created_at") - F.unix_micros(F.lag("created_at").over(order))
    begins = raised.withColumn("_begins", F.coalesce(pause > gap_seconds * 1_000_000, F.lit(True)).cast("long"))
    incidents = begins.withColumn("_incident", F.sum("_begins").over(order)).groupBy(*ALERT_SUBJECT, "_incident")
    return incidents.agg(F.min("created_at").alias("first_raised"), F.max("created_at").alias("last_raised"), F.count(F.lit(1)).alias("times_raised"),
                         F.max("resolved_at").alias("resolved_at")).drop("_incident")
