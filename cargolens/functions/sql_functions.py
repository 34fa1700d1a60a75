"""The risk band and the three-rule risk score as SQL functions.

``register_sql_functions(spark)`` creates session functions usable from
``spark.sql``:

- ``risk_level(score INT)``: Critical (>= 80), High (>= 60), Medium (>= 30),
  otherwise Low; a null score is Low;
- ``risk_score_basic(distance_km DECIMAL(10,2), status STRING, is_delayed
  BOOLEAN, estimated_delivery_hours INT)``: 30 for a long distance in
  transit, 35 when delayed, 25 for a short estimate over a long distance,
  at most 100; a rule with a null operand adds nothing.

They are SQL-bodied functions, so Catalyst inlines them like built-ins; no
Python runs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from cargolens.config import RiskBands, RiskRules


def register_sql_functions(spark: SparkSession, rules: RiskRules = RiskRules(),
                           bands: RiskBands = RiskBands()) -> None:
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION risk_level(score INT)
        RETURNS STRING
        RETURN CASE WHEN score >= {bands.critical_min} THEN 'Critical'
                    WHEN score >= {bands.high_min} THEN 'High'
                    WHEN score >= {bands.medium_min} THEN 'Medium'
                    ELSE 'Low' END""")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION risk_score_basic(
            distance_km DECIMAL(10,2), status STRING, is_delayed BOOLEAN, estimated_delivery_hours INT)
        RETURNS INT
        RETURN CAST(LEAST({rules.max_score},
            CASE WHEN COALESCE(distance_km > {rules.long_distance_km} AND status = 'in_transit', FALSE)
                 THEN {rules.long_distance_points} ELSE 0 END
          + CASE WHEN COALESCE(is_delayed, FALSE) THEN {rules.delayed_points} ELSE 0 END
          + CASE WHEN COALESCE(estimated_delivery_hours < {rules.short_sla_hours}
                               AND distance_km > {rules.short_sla_km}, FALSE)
                 THEN {rules.short_sla_points} ELSE 0 END) AS INT)""")
