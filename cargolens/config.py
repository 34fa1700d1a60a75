"""Thresholds, labels and defaults of the shipment analytics.

All rules compare strictly unless a name says ``min`` (meaning ``>=``).
The values are the business rules of the logistics application; they are
kept together here so a deployment can override them in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

# Reference instant used when a job is not given one: the end of the span the
# stored tables cover.  Jobs never read the wall clock.
DEFAULT_AS_OF = datetime(2026, 5, 31, 0, 0, 0, tzinfo=timezone.utc)

# Shipment status values written by the producers.
STATUS_IN_TRANSIT = "in_transit"
STATUS_DELIVERED = "delivered"
STATUS_DELAYED = "delayed"
TERMINAL_STATUSES = (STATUS_DELIVERED, STATUS_DELAYED)

# Severity / risk level labels, most severe first.
SEVERITY_ORDER = ("Critical", "High", "Medium")

# Hours beyond the estimate after which a shipment counts as delayed.
DELAY_GRACE_HOURS = 2


@dataclass(frozen=True)
class RiskRules:
    """Weighted delay-risk rules, in the order their labels are listed."""

    long_distance_km: float = 1000
    long_distance_points: int = 30
    long_distance_label: str = "Long-distance shipment in transit"
    warehouse_delay_rate: float = 20
    warehouse_points: int = 25
    busy_region: str = "north"
    busy_region_volume: int = 100
    busy_region_points: int = 20
    busy_region_label: str = "High volume in north region"
    delayed_points: int = 35
    delayed_label: str = "Shipment already delayed"
    short_sla_hours: int = 5
    short_sla_km: float = 800
    short_sla_points: int = 25
    short_sla_label: str = "Unrealistic SLA (short time, long distance)"
    max_score: int = 100
    no_risk_reason: str = "No risk factors detected"


@dataclass(frozen=True)
class RiskBands:
    """Score bands (``>=``) for risk levels; anything lower is Low."""

    critical_min: int = 80
    high_min: int = 60
    medium_min: int = 30


@dataclass(frozen=True)
class BottleneckRules:
    """Warehouse bottleneck detection over the trailing 24 hours."""

    max_avg_processing_hours: float = 4
    max_delay_rate: float = 15
    max_volume_ratio: float = 0.85
    default_capacity: int = 100
    normal_reason: str = "Operating normally"


@dataclass(frozen=True)
class DelayTiers:
    """Warehouse performance tiers by delay rate (strictly above)."""

    critical_above: float = 20
    high_above: float = 15
    medium_above: float = 10


@dataclass(frozen=True)
class SlaRules:
    """SLA violation bands on hours beyond estimate plus grace."""

    grace_hours: int = 2
    critical_above: int = 24
    high_above: int = 12
    medium_above: int = 6


@dataclass(frozen=True)
class AlertRules:
    """Alert thresholds."""

    delayed_count_threshold: int = 10
    delayed_critical_pct: float = 20
    delayed_high_pct: float = 10
    critical_risk_min: int = 80
    region_drop_points: float = 15
    bottleneck_severities: tuple = ("High", "Critical")


@dataclass(frozen=True)
class TrendRules:
    """Region trend labels by change in on-time rate (strictly beyond)."""

    change_points: float = 5


@dataclass(frozen=True)
class Rules:
    """All rule sets in one object, so a job can take a single override."""

    risk: RiskRules = field(default_factory=RiskRules)
    bands: RiskBands = field(default_factory=RiskBands)
    bottleneck: BottleneckRules = field(default_factory=BottleneckRules)
    tiers: DelayTiers = field(default_factory=DelayTiers)
    sla: SlaRules = field(default_factory=SlaRules)
    alerts: AlertRules = field(default_factory=AlertRules)
    trend: TrendRules = field(default_factory=TrendRules)


DEFAULT_RULES = Rules()
