"""The stored shipment table's contract, applied to decoded events.

Each row gets the table's defaults and two-decimal numerics, and
``reject_reason`` names the first check it fails (or null), so a loader can
route refused rows to a quarantine instead of failing the whole batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolens.config import DEFAULT_AS_OF
from cargolens.functions.exprs import instant
from cargolens.operators.events import STATUS_OR_HOURS, is_delayed_expr

# Longest text each column of the shipment table holds (characters).
MAX_LENGTHS = {"shipment_id": 20, "vehicle_id": 20, "warehouse_id": 20, "status": 20, "region": 50}
# Digits a decimal(10, 2) column holds before the point.
MAX_INTEGER_DIGITS = 8

REJECT_TOO_LONG = "too_long"
REJECT_OUT_OF_RANGE = "out_of_range"

CONFORMED_COLUMNS = ["partition", "offset", "shipment_id", "vehicle_id", "warehouse_id", "region",
                     "latitude", "longitude", "status", "weight_kg", "distance_km", "is_delayed",
                     "created_at", "estimated_delivery_hours", "actual_delivery_hours", "event_timestamp",
                     "processed_at", "reject_reason"]


def _two_decimals(c: str) -> tuple[Column, Column]:
    """The value rounded half away from zero to 2 decimals, and whether it fits."""
    rounded = F.round(F.col(c), 2).try_cast("decimal(38,2)")
    fits = rounded.isNotNull() & (F.abs(rounded) < F.lit(Decimal(10) ** MAX_INTEGER_DIGITS))
    ok = F.col(c).isNull() | fits
    return F.when(fits, rounded.cast("decimal(10,2)")), ok


def conform_shipments(decoded: DataFrame, as_of=DEFAULT_AS_OF, keep: Sequence[str] = ()) -> DataFrame:
    """Decoded events shaped for the shipment table, with the first failed check.

    Checks, in order: ``too_long`` (text over its column's length, in code
    points, untrimmed), ``out_of_range`` (weight or distance with more than
    8 digits before the point after rounding).  Rejected rows keep their
    other values.  Columns in ``keep`` pass through.
    """
    too_long = None
    for c, n in MAX_LENGTHS.items():
        cond = F.coalesce(F.length(c) > n, F.lit(False))
        too_long = cond if too_long is None else too_long | cond
    weight, weight_ok = _two_decimals("weight_kg")
    distance, distance_ok = _two_decimals("distance_km")
    reason = (F.when(too_long, F.lit(REJECT_TOO_LONG))
               .when(~(weight_ok & distance_ok), F.lit(REJECT_OUT_OF_RANGE)))
    return decoded.withColumns({
        "weight_kg": weight, "distance_km": distance, "is_delayed": is_delayed_expr(STATUS_OR_HOURS),
        "processed_at": instant(as_of), "reject_reason": reason,
    }).select(*CONFORMED_COLUMNS, *keep)
