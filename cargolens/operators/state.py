"""Keyed state: current shipment state, latest events, merges and inserts.

All of these are aggregations or joins on the key, so Spark shuffles once by
the key and aggregates partially before the shuffle; nothing is collected.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolens.operators.events import distinct_events
from cargolens.schemas import SHIPMENT_STATE_COLUMNS

# Columns a later event may change in the shipment state; the first event
# fixes all the others.
STATE_UPDATE_COLUMNS = ("status", "is_delayed", "actual_delivery_hours", "processed_at")

LATEST_STATE_COLUMNS = ["shipment_id", "latitude", "longitude", "status", "region",
                        "warehouse_id", "distance_km", "is_delayed"]


def fold_state(rows: DataFrame, key: str, order: Column | list[Column],
               columns: Sequence[str], updates: Sequence[str]) -> DataFrame:
    """First row per key supplies ``columns``; the last row replaces ``updates``.

    ``order`` is the ordering key (a column or a list of columns compared in
    turn).  Updates replace even with null.
    """
    order_key = F.struct(*order) if isinstance(order, list) else order
    first = F.min_by(F.struct(*[F.col(c) for c in columns]), order_key)
    last = F.max_by(F.struct(*[F.col(c) for c in updates]), order_key)
    folded = rows.groupBy(key).agg(first.alias("_first"), last.alias("_last"))
    return folded.select(*[
        F.col(f"_last.{c}").alias(c) if c in updates else
        (F.col(key) if c == key else F.col(f"_first.{c}").alias(c))
        for c in columns
    ])


def upsert_shipments(events: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current state per shipment, as a keyed upsert leaves it after all events.

    Events are ordered by ``event_seq`` after compaction.  The first supplies
    every column; the last replaces status, delay flag, actual hours and
    processing time, even with null.  Idempotent: repeated events change
    nothing.  ``columns`` limits the state to the columns a consumer needs,
    which keeps the shuffle narrow (``shipment_id`` is always kept).
    """
    wanted = [c for c in SHIPMENT_STATE_COLUMNS
              if columns is None or c in columns or c == "shipment_id"]
    ev = distinct_events(events.select("event_seq", "processed_at",
                                       *[c for c in wanted if c != "processed_at"]))
    updates = [c for c in STATE_UPDATE_COLUMNS if c in wanted]
    return fold_state(ev, "shipment_id", F.col("event_seq"), wanted, updates)


def latest_events(events: DataFrame, key: str = "shipment_id") -> DataFrame:
    """Each key's newest row by ``event_timestamp``; a null time counts as newest.

    Ties go to the highest ``event_seq``.  Uses ``max_by`` on a struct key
    instead of a window, so the skewed keys aggregate partially.
    """
    cols = [c for c in events.columns if c != key]
    order = F.struct(F.col("event_timestamp").isNull(), F.col("event_timestamp"), F.col("event_seq"))
    picked = events.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_e"))
    return picked.select(F.col(key), *[F.col(f"_e.{c}").alias(c) for c in cols])


def latest_shipment_state(events: DataFrame) -> DataFrame:
    """Newest event per shipment by event time, for the live map."""
    ev = distinct_events(events.select("event_seq", "event_timestamp", "processed_at",
                                       *LATEST_STATE_COLUMNS))
    return latest_events(ev).select(*LATEST_STATE_COLUMNS)


def _null_safe_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def insert_if_absent(current: DataFrame, new: DataFrame, keys: Sequence[str],
                     null_safe: bool = False) -> DataFrame:
    """Rows of ``new`` whose key has no row in ``current`` (to be appended).

    With ``null_safe`` two nulls count as equal.  A left anti join: Spark
    broadcasts ``current``'s keys only when their measured size allows.
    """
    existing = current.select(*keys).distinct()
    if null_safe:
        return new.join(existing, _null_safe_keys(new, existing, keys), "left_anti")
    return new.join(existing, list(keys), "left_anti")


def upsert_snapshot(current: DataFrame, updates: DataFrame, key: str,
                    keep: Sequence[str] = ()) -> DataFrame:
    """Replace rows of ``current`` by key with ``updates``; other keys survive.  A null key is a key.

    Columns in ``keep`` are insert-only: an existing row keeps its value.
    Presence flags (not ``coalesce``) decide, so an update may set nulls.
    """
    cols = current.columns
    cur = current.select(*[F.col(c).alias(f"_c_{c}") for c in cols]).withColumn("_c_present", F.lit(True))
    upd = updates.select(*[F.col(c).alias(f"_u_{c}") for c in cols]).withColumn("_u_present", F.lit(True))
    joined = cur.join(upd, F.col(f"_c_{key}").eqNullSafe(F.col(f"_u_{key}")), "full_outer")
    in_upd = F.col("_u_present").isNotNull()
    in_cur = F.col("_c_present").isNotNull()
    out = []
    for c in cols:
        if c == key:
            out.append(F.coalesce(F.col(f"_u_{c}"), F.col(f"_c_{c}")).alias(c))
        elif c in keep:
            out.append(F.when(in_cur, F.col(f"_c_{c}")).otherwise(F.col(f"_u_{c}")).alias(c))
        else:
            out.append(F.when(in_upd, F.col(f"_u_{c}")).otherwise(F.col(f"_c_{c}")).alias(c))
    return joined.select(*out)
