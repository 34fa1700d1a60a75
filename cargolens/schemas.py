"""Declared schemas of the stored tables and of the event wire format.

Tables are always read with these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _L, _D, _B, _TS = (T.StringType(), T.IntegerType(), T.LongType(),
                           T.DoubleType(), T.BooleanType(), T.TimestampType())
_DEC = T.DecimalType(10, 2)
_PCT = T.DecimalType(5, 2)


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The stored event log: one row per processed event.
SHIPMENT_EVENTS = _struct(
    ("event_seq", _L), ("shipment_id", _S), ("vehicle_id", _S), ("warehouse_id", _S),
    ("region", _S), ("latitude", _D), ("longitude", _D), ("status", _S),
    ("weight_kg", _DEC), ("distance_km", _DEC), ("is_delayed", _B),
    ("created_at", _TS), ("estimated_delivery_hours", _I), ("actual_delivery_hours", _I),
    ("event_timestamp", _TS), ("processed_at", _TS),
)
EVENT_COLUMNS = SHIPMENT_EVENTS.fieldNames()

# Raw records of the event topic, as a Kafka source delivers them.
SHIPMENT_MESSAGES = _struct(
    ("key", T.BinaryType()), ("value", T.BinaryType()), ("topic", _S), ("partition", _I),
    ("offset", _L), ("timestamp", _TS), ("timestamp_type", _I),
)

WAREHOUSES = _struct(
    ("warehouse_id", _S), ("name", _S), ("region", _S), ("capacity", _I),
    ("latitude", _D), ("longitude", _D), ("opened_on", T.DateType()),
)

DELIVERY_RECORDS = _struct(
    ("shipment_id", _S), ("region", _S), ("status", _S), ("estimated_delivery_hours", _I),
    ("actual_delivery_hours", _I), ("delay_hours", _DEC), ("is_delayed", _B),
    ("on_time", _B), ("processed_at", _TS),
)

RISK_SCORES = _struct(
    ("shipment_id", _S), ("risk_score", _I), ("risk_level", _S), ("reason", _S),
    ("rules_triggered", T.ArrayType(_S)), ("created_at", _TS), ("updated_at", _TS),
)

ALERT_LOG = _struct(
    ("type", _S), ("severity", _S), ("message", _S), ("shipment_id", _S),
    ("warehouse_id", _S), ("region", _S), ("created_at", _TS), ("resolved", _B),
    ("resolved_at", _TS),
)

VIOLATION_LOG = _struct(
    ("shipment_id", _S), ("warehouse_id", _S), ("region", _S), ("estimated_hours", _I),
    ("actual_hours", _I), ("violation_hours", _DEC), ("severity", _S), ("created_at", _TS),
)

REGION_SNAPSHOTS = _struct(
    ("region", _S), ("total_shipments", _I), ("delivered", _I), ("delayed", _I),
    ("in_transit", _I), ("on_time_rate", _PCT), ("avg_delivery_hours", _DEC),
    ("trend", _S), ("calculated_at", _TS),
)

TABLES = {
    "shipment_events": SHIPMENT_EVENTS,
    "shipment_messages": SHIPMENT_MESSAGES,
    "warehouses": WAREHOUSES,
    "delivery_records": DELIVERY_RECORDS,
    "risk_scores": RISK_SCORES,
    "alert_log": ALERT_LOG,
    "violation_log": VIOLATION_LOG,
    "region_snapshots": REGION_SNAPSHOTS,
}

# The 13 fields of an event on the wire, in their published order.  The last
# one, ``timestamp``, is the event time.
WIRE_FIELDS = (
    "shipment_id", "vehicle_id", "warehouse_id", "region", "latitude", "longitude",
    "status", "weight_kg", "distance_km", "created_at", "estimated_delivery_hours",
    "actual_delivery_hours", "timestamp",
)
WIRE_STRING_FIELDS = ("shipment_id", "vehicle_id", "warehouse_id", "region", "status")
WIRE_DOUBLE_FIELDS = ("latitude", "longitude", "weight_kg", "distance_km")
WIRE_INT_FIELDS = ("estimated_delivery_hours", "actual_delivery_hours")
# Fields an event cannot be stored without.
WIRE_REQUIRED_FIELDS = ("shipment_id", "vehicle_id", "status")

# Column lists of derived tables, in output order.
SHIPMENT_STATE_COLUMNS = [c for c in EVENT_COLUMNS if c != "event_seq"]
