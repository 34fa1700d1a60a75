"""Delay-risk scoring, risk bands and risk views.

The scorer is a list of ``(label, predicate, points)`` rules evaluated as
Column expressions, so scoring stays inside whole-stage code generation.
Two rules look up statistics: warehouse health (one row per warehouse) and
the busy-region volume (at most one row).  Both lookups join aggregated
frames whose size is bounded by the number of warehouses and regions, so
adaptive execution broadcasts them; the events are never shuffled for them.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolens.config import STATUS_IN_TRANSIT, RiskBands, RiskRules
from cargolens.functions.exprs import format_2dp, risk_level
from cargolens.operators.events import HOURS_ONLY, distinct_events, is_delayed_expr
from cargolens.operators.state import upsert_shipments

RISK_COLUMNS = ["shipment_id", "risk_score", "risk_level", "reason", "rules_triggered"]
RULE_INPUT_COLUMNS = ["shipment_id", "warehouse_id", "region", "status", "distance_km",
                      "estimated_delivery_hours", "actual_delivery_hours"]


def score_rules(rules: Sequence[tuple[Column, Column, int]], bands: RiskBands = RiskBands(),
                max_score: int = 100, no_risk_reason: str = RiskRules.no_risk_reason) -> dict[str, Column]:
    """Score, level, fired labels and reason from ``(label, predicate, points)`` rules.

    A rule whose predicate is null does not fire.  Labels keep rule order.
    """
    points = sum((F.when(F.coalesce(pred, F.lit(False)), F.lit(pts)).otherwise(F.lit(0))
                  for _, pred, pts in rules), F.lit(0))
    score = F.least(points, F.lit(max_score)).cast("int")
    fired = F.array_compact(F.array(*[F.when(F.coalesce(pred, F.lit(False)), label)
                                      for label, pred, _ in rules]))
    reason = F.when(F.size(fired) > 0, F.array_join(fired, "; ")).otherwise(F.lit(no_risk_reason))
    return {"risk_score": score, "risk_level": risk_level(score, bands),
            "reason": reason, "rules_triggered": fired}


def long_distance_rule(r: RiskRules) -> tuple:
    return (F.lit(r.long_distance_label),
            (F.col("distance_km") > F.lit(r.long_distance_km)) & (F.col("status") == STATUS_IN_TRANSIT),
            r.long_distance_points)


def short_sla_rule(r: RiskRules) -> tuple:
    return (F.lit(r.short_sla_label),
            (F.col("estimated_delivery_hours") < F.lit(r.short_sla_hours))
            & (F.col("distance_km") > F.lit(r.short_sla_km)),
            r.short_sla_points)


def last_events(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each shipment's last event (highest ``event_seq``; its earliest write).

    One aggregation on ``shipment_id`` whose ordering key is the highest
    ``event_seq``, then the earliest write, then the same tie-break as
    :func:`distinct_events`; this equals compacting the log first and taking
    the highest ``event_seq``, without a separate shuffle for the compaction.
    """
    cols = [c for c in columns if c != "shipment_id"]
    ties = [x for c in cols for x in (F.col(c).isNull(), F.col(c))]
    order = F.struct(-F.col("event_seq"), F.col("processed_at").isNull(), F.col("processed_at"), *ties)
    picked = events.groupBy("shipment_id").agg(F.min_by(F.struct(*cols), order).alias("_e"))
    return picked.select("shipment_id", *[F.col(f"_e.{c}").alias(c) for c in cols])


def event_scores(warehouse_rate: Column, busy: Column, rules: RiskRules = RiskRules(), bands: RiskBands = RiskBands()) -> dict[str, Column]:
    """The five rules on an event's own columns, its warehouse's delay rate and whether the busy region has high volume."""
    rate_label = F.format_string("Warehouse %s delay rate %s%%", F.col("warehouse_id"), format_2dp(warehouse_rate))
    rule_list = [
        long_distance_rule(rules),
        (rate_label, warehouse_rate > F.lit(rules.warehouse_delay_rate), rules.warehouse_points),
        (F.lit(rules.busy_region_label),
         (F.lower("region") == F.lit(rules.busy_region)) & busy, rules.busy_region_points),
        (F.lit(rules.delayed_label), is_delayed_expr(HOURS_ONLY), rules.delayed_points),
        short_sla_rule(rules),
    ]
    return score_rules(rule_list, bands, rules.max_score, rules.no_risk_reason)


def score_events(last: DataFrame, health: DataFrame, regions: DataFrame,
                 rules: RiskRules = RiskRules(), bands: RiskBands = RiskBands()) -> DataFrame:
    """Five-rule delay risk of one event per shipment.

    ``health`` is warehouse health (``warehouse_id``, rounded ``delay_rate``);
    ``regions`` is region performance (``region``, ``total_shipments``).
    A missing stats row never fires its rule.
    """
    wh = health.select(F.col("warehouse_id").alias("_wh_id"), F.col("delay_rate").alias("_wh_rate"))
    busy = regions.filter(F.col("region") == F.lit(rules.busy_region)).select(
        F.col("region").alias("_busy_key"),
        (F.col("total_shipments") > F.lit(rules.busy_region_volume)).alias("_busy"))
    scored = (last.join(wh, F.col("warehouse_id") == F.col("_wh_id"), "left")
                  .withColumn("_busy_key", F.when(F.lower("region") == F.lit(rules.busy_region),
                                                  F.lit(rules.busy_region)))
                  .join(F.broadcast(busy), "_busy_key", "left"))  # one region, so one row at most
    out = event_scores(F.col("_wh_rate"), F.col("_busy"), rules, bands)
    return scored.select("shipment_id", *[out[c].alias(c) for c in RISK_COLUMNS[1:]])


def shipment_risk(events: DataFrame, health: DataFrame, regions: DataFrame,
                  rules: RiskRules = RiskRules(), bands: RiskBands = RiskBands()) -> DataFrame:
    """Five-rule delay risk per shipment, scoring its last event in the log."""
    return score_events(last_events(events, RULE_INPUT_COLUMNS), health, regions, rules, bands)


def risk_score_basic(events: DataFrame, rules: RiskRules = RiskRules(),
                     bands: RiskBands = RiskBands()) -> DataFrame:
    """The three-rule score without lookups, per distinct event (at most 90)."""
    ev = distinct_events(events.select("event_seq", "processed_at", "shipment_id", "status",
                                       "distance_km", "is_delayed", "estimated_delivery_hours"))
    rule_list = [
        long_distance_rule(rules),
        (F.lit(rules.delayed_label), F.col("is_delayed"), rules.delayed_points),
        short_sla_rule(rules),
    ]
    out = score_rules(rule_list, bands, rules.max_score, rules.no_risk_reason)
    return ev.select("event_seq", "shipment_id", out["risk_score"].alias("risk_score"),
                     out["risk_level"].alias("risk_level"))


def risk_level_bands(risk_scores: DataFrame, bands: RiskBands = RiskBands()) -> DataFrame:
    """Recomputed band of every stored score beside the stored band."""
    level = risk_level("risk_score", bands)
    return risk_scores.select(
        "shipment_id", "risk_score", level.alias("risk_level"),
        F.col("risk_level").alias("stored_level"),
        F.coalesce(F.col("risk_level") == level, F.lit(False)).alias("matches"))


def risk_distribution(risk_scores: DataFrame) -> DataFrame:
    """Stored assessments per stored level, Critical, High, Medium, then the rest."""
    from cargolens.functions.exprs import severity_rank
    return (risk_scores.groupBy("risk_level").agg(F.count(F.lit(1)).alias("count"))
                       .orderBy(severity_rank("risk_level"), F.col("risk_level").asc_nulls_last()))


def high_risk_shipments(risk_scores: DataFrame, events: DataFrame, n: int = 20,
                        min_score: int = 60) -> DataFrame:
    """The ``n`` highest stored scores of at least ``min_score``, with region and warehouse.

    The ranking needs only the risk table, so the top ``n`` are taken first
    and only their events are folded into shipment state.
    """
    order = [F.col("risk_score").desc(), F.col("shipment_id").asc()]
    top = (risk_scores.filter(F.col("risk_score") >= min_score)
                      .select("shipment_id", "risk_score", "risk_level", "reason")
                      .orderBy(*order).limit(n))
    state = upsert_shipments(events.join(top.select("shipment_id"), "shipment_id", "left_semi"),
                             columns=["region", "warehouse_id"])
    return (top.join(state.select("shipment_id", "region", "warehouse_id"), "shipment_id", "left")
               .select("shipment_id", "risk_score", "risk_level", "reason", "region", "warehouse_id")
               .orderBy(*order))
