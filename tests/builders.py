"""Small hand-made tables for tests (all rows are made up for the tests)."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from cargolens.schemas import SHIPMENT_EVENTS

AS_OF = datetime(2026, 5, 31, tzinfo=timezone.utc)

_DEFAULTS = {
    "vehicle_id": "VH-00001", "warehouse_id": "WH-AAA", "region": "north", "latitude": 40.0, "longitude": -75.0,
    "status": "in_transit", "weight_kg": Decimal("10.00"), "distance_km": Decimal("100.00"), "is_delayed": False,
    "estimated_delivery_hours": 10, "actual_delivery_hours": None,
}


def hours_ago(h: float) -> datetime:
    return AS_OF - timedelta(hours=h)


def event(seq: int, shipment_id: str, age_hours: float = 1.0, **overrides) -> dict:
    row = dict(_DEFAULTS)
    row.update({"event_seq": seq, "shipment_id": shipment_id, "created_at": hours_ago(age_hours),
                "event_timestamp": hours_ago(age_hours), "processed_at": hours_ago(age_hours) + timedelta(seconds=5)})
    for k in ("weight_kg", "distance_km"):
        if k in overrides and overrides[k] is not None and not isinstance(overrides[k], Decimal):
            overrides[k] = Decimal(str(overrides[k])).quantize(Decimal("0.01"))
    row.update(overrides)
    return row


def events_df(spark, rows):
    names = SHIPMENT_EVENTS.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SHIPMENT_EVENTS)
