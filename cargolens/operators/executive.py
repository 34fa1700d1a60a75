"""Executive KPIs: summary endpoint, dashboard overview, snapshot and PDF data.

Each KPI is a global aggregate of one row; they are combined with
:func:`side_by_side`, so no join is planned between them.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.config import DEFAULT_AS_OF, AlertRules
from cargolens.functions.exprs import count_where, instant, percent, severity_rank
from cargolens.operators.alerts import open_alerts
from cargolens.operators.events import distinct_events
from cargolens.operators.frames import side_by_side
from cargolens.operators.metrics import kpi_aggregates
from cargolens.operators.sla import recorded_violations

SNAPSHOT_COLUMNS = ["total_shipments", "delayed_shipments", "on_time_rate", "critical_risk_shipments",
                    "bottleneck_warehouses", "worst_region", "top_warehouse", "sla_violations",
                    "active_alerts", "calculated_at"]
OVERVIEW_KEYS = ["total_shipments", "delayed", "on_time_rate", "critical_risk", "bottlenecks",
                 "sla_violations"]


def _violations_24h(violation_log: DataFrame, as_of, name: str) -> DataFrame:
    return recorded_violations(violation_log, as_of).agg(F.count(F.lit(1)).alias(name))


def executive_summary(events: DataFrame, violation_log: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All-time event KPIs beside violations recorded in the trailing 24 hours.

    On an empty log the delayed count and the rate are null.
    """
    k = kpi_aggregates(events)
    kpis = k.select("total_shipments",
                    F.when(F.col("total_shipments") > 0, F.col("delayed_shipments")).alias("delayed_shipments"),
                    percent("_on_time", "total_shipments").alias("on_time_rate"))
    return side_by_side(kpis, _violations_24h(violation_log, as_of, "sla_violations_24h"))


def executive_overview(events: DataFrame, risk_scores: DataFrame, health: DataFrame,
                       violation_log: DataFrame, as_of=DEFAULT_AS_OF,
                       rules: AlertRules = AlertRules()) -> DataFrame:
    """Six KPIs with nulls as zero, plus the same as one JSON object."""
    k = kpi_aggregates(events).select(
        "total_shipments", F.col("delayed_shipments").alias("delayed"),
        percent("_on_time", "total_shipments").alias("on_time_rate"))
    combined = side_by_side(
        k,
        risk_scores.agg(count_where(F.col("risk_score") >= rules.critical_risk_min).alias("critical_risk")),
        health.agg(count_where(F.col("bottleneck")).alias("bottlenecks")),
        _violations_24h(violation_log, as_of, "sla_violations"),
    )
    zero_rate = F.lit(Decimal("0.00")).cast("decimal(5,2)")
    filled = combined.select(
        F.coalesce("total_shipments", F.lit(0)).cast("long").alias("total_shipments"),
        F.coalesce("delayed", F.lit(0)).cast("long").alias("delayed"),
        F.coalesce("on_time_rate", zero_rate).alias("on_time_rate"),
        F.coalesce("critical_risk", F.lit(0)).cast("long").alias("critical_risk"),
        F.coalesce("bottlenecks", F.lit(0)).cast("long").alias("bottlenecks"),
        F.coalesce("sla_violations", F.lit(0)).cast("long").alias("sla_violations"),
    )
    return filled.withColumn("summary_json", F.to_json(F.struct(*OVERVIEW_KEYS)))


def busiest_warehouse(events: DataFrame) -> DataFrame:
    """The warehouse with most events (ties by id ascending, null id last), one row."""
    ev = distinct_events(events.select("event_seq", "processed_at", "warehouse_id"))
    counts = ev.groupBy("warehouse_id").agg(F.count(F.lit(1)).alias("_n"))
    key = F.struct(-F.col("_n"), F.col("warehouse_id").isNull(), F.col("warehouse_id"))
    return counts.agg(F.min_by("warehouse_id", key).alias("top_warehouse"))


def executive_summary_snapshot(overview: DataFrame, attention: DataFrame, best_worst: DataFrame,
                               busiest: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row of the executive summary table at ``as_of``."""
    combined = side_by_side(
        overview.select("total_shipments", F.col("delayed").alias("delayed_shipments"), "on_time_rate",
                        "sla_violations"),
        attention.select(F.col("critical_risk").alias("critical_risk_shipments"),
                         F.col("bottlenecks").alias("bottleneck_warehouses"), "active_alerts"),
        best_worst.select("worst_region"),
        busiest.select("top_warehouse"),
    )
    return combined.select(*SNAPSHOT_COLUMNS[:-1], instant(as_of).alias("calculated_at"))


def executive_report(snapshot: DataFrame, alert_log: DataFrame, n: int = 5) -> DataFrame:
    """The snapshot beside the ``n`` most severe unresolved alerts (exact repeats once).

    Most severe first, then newest, then type and message.  Without such
    alerts there is one row with null alert columns.  Both sides are bounded
    (one row and ``n`` rows), joined on a constant key.
    """
    order = [severity_rank("severity"), F.col("created_at").desc_nulls_last(),
             F.col("type").asc_nulls_last(), F.col("message").asc_nulls_last()]
    top = (open_alerts(alert_log).distinct()
           .select("type", "severity", "message", "created_at", severity_rank("severity").alias("_rank"))
           .orderBy(*order).limit(n)
           .withColumn("_k", F.lit(1)))
    joined = snapshot.withColumn("_k", F.lit(1)).join(top, "_k", "left")
    return (joined.orderBy(F.col("_rank").asc_nulls_last(), F.col("created_at").desc_nulls_last(),
                           F.col("type").asc_nulls_last(), F.col("message").asc_nulls_last())
                  .select(*SNAPSHOT_COLUMNS, "type", "severity", "message", "created_at"))
