"""Column-level helpers shared by the operators (all JVM-side expressions)."""

from cargolens.functions.exprs import (
    band,
    count_where,
    exact_ratio,
    format_2dp,
    percent,
    risk_level,
    rounded_mean,
    rounded_mean_decimal,
    severity_rank,
    to_utc,
)

__all__ = [
    "band", "count_where", "exact_ratio", "format_2dp", "percent", "risk_level",
    "rounded_mean", "rounded_mean_decimal", "severity_rank", "to_utc",
]
