"""Service-level agreement violations and their summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.config import DEFAULT_AS_OF, SlaRules
from cargolens.functions.exprs import band
from cargolens.operators.frames import side_by_side
from cargolens.operators.windows import trailing_window

STATE_COLUMNS_NEEDED = ["warehouse_id", "region", "estimated_delivery_hours",
                        "actual_delivery_hours", "created_at"]


def sla_inputs(state: DataFrame, as_of=DEFAULT_AS_OF, hours: int = 24) -> DataFrame:
    """Shipments with actual hours created in the trailing window."""
    return state.filter(F.col("actual_delivery_hours").isNotNull()
                        & trailing_window("created_at", as_of, hours))


def find_violations(inputs: DataFrame, rules: SlaRules = SlaRules(), keep: Sequence[str] = ()) -> DataFrame:
    """Rows whose actual hours exceed the estimate plus grace, with a severity band.

    Status is ignored; a null estimate never violates.  Columns in ``keep`` pass through.
    """
    over = (F.col("actual_delivery_hours").cast("long") - F.col("estimated_delivery_hours").cast("long")
            - F.lit(rules.grace_hours))
    v = inputs.withColumn("_over", over).filter(F.col("_over") > 0)
    severity = band("_over", [(rules.critical_above, "Critical"), (rules.high_above, "High"),
                              (rules.medium_above, "Medium")], "Low")
    return v.select(
        "shipment_id", "warehouse_id", "region",
        F.col("estimated_delivery_hours").alias("estimated_hours"),
        F.col("actual_delivery_hours").alias("actual_hours"),
        F.col("_over").try_cast("decimal(10,2)").alias("violation_hours"),
        severity.alias("severity"), *keep,
    )


def sla_violations(state: DataFrame, as_of=DEFAULT_AS_OF, rules: SlaRules = SlaRules()) -> DataFrame:
    """SLA violations among shipments of the trailing 24 hours."""
    return find_violations(sla_inputs(state, as_of), rules)


def _count_map_and_worst(violations: DataFrame, key: str, prefix: str) -> DataFrame:
    """Violations per non-null ``key`` as a map, plus the key with the most.

    Ties go to the key holding the smallest violating shipment id.  The map
    has one entry per distinct key value (bounded by the dimension's size).
    """
    per_key = (violations.filter(F.col(key).isNotNull())
                         .groupBy(key)
                         .agg(F.count(F.lit(1)).alias("_n"), F.min("shipment_id").alias("_first")))
    entries = F.array_sort(F.collect_list(F.struct(F.col(key), F.col("_n"))))
    return per_key.agg(
        F.map_from_entries(entries).alias(f"violations_by_{prefix}"),
        F.min_by(key, F.struct(-F.col("_n"), F.col("_first"))).alias(f"worst_{prefix}"),
    )


def sla_metrics(state: DataFrame, as_of=DEFAULT_AS_OF, rules: SlaRules = SlaRules()) -> DataFrame:
    """One-row SLA compliance summary over the trailing 24 hours.

    The rate is an unrounded percentage of all input rows (0 without input);
    the mean overrun is 0 without violations; maps are empty then.
    """
    inputs = sla_inputs(state, as_of)
    violations = find_violations(inputs, rules)
    n_inputs = inputs.agg(F.count(F.lit(1)).alias("_inputs"))
    totals = violations.agg(F.count(F.lit(1)).alias("total_violations"),
                            F.sum(F.col("violation_hours").cast("double")).alias("_hours"))
    combined = side_by_side(n_inputs, totals, _count_map_and_worst(violations, "warehouse_id", "warehouse"),
                            _count_map_and_worst(violations, "region", "region"))
    total = F.col("total_violations")
    return combined.select(
        total.alias("total_violations"),
        F.when(F.col("_inputs") > 0, total * F.lit(100.0) / F.col("_inputs")).otherwise(F.lit(0.0))
         .alias("violation_rate"),
        "worst_warehouse", "worst_region",
        F.when(total > 0, F.col("_hours") / total).otherwise(F.lit(0.0)).alias("avg_violation_hours"),
        "violations_by_warehouse", "violations_by_region",
    )


def recorded_violations(violation_log: DataFrame, as_of=DEFAULT_AS_OF, hours: int = 24) -> DataFrame:
    """Stored violation rows inserted after ``as_of - hours`` (every row counts)."""
    return violation_log.filter(trailing_window("created_at", as_of, hours))


def sla_summary(violation_log: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Count, mean and maximum of violations recorded in the trailing 24 hours."""
    v = recorded_violations(violation_log, as_of)
    return v.agg(
        F.count(F.lit(1)).alias("total_violations"),
        (F.sum(F.col("violation_hours").cast("double")) / F.count("violation_hours")).alias("avg_violation_hours"),
        F.max("violation_hours").alias("max_violation_hours"),
    )


def top_sla_warehouses(violation_log: DataFrame, as_of=DEFAULT_AS_OF, n: int = 10) -> DataFrame:
    """The ``n`` warehouses with the most violations recorded in the trailing 24 hours."""
    v = recorded_violations(violation_log, as_of)
    return (v.groupBy("warehouse_id").agg(F.count(F.lit(1)).alias("violations"))
             .orderBy(F.col("violations").desc(), F.col("warehouse_id").asc_nulls_last())
             .limit(n))
