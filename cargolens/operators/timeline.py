"""Shipment state and its statistics at many refreshes, from one pass over the log.

Refreshes run at fixed intervals, and each sees the events processed by then.
Instead of folding the log again for each of them, every shipment's state is cut
into versions, each in force from one refresh to another.  Statistics are sums
over the versions in force: a version adds its values where it begins and takes
them back where it ends, so running totals over these changes give the
statistics at every refresh where they differ from the one before.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.config import BottleneckRules
from cargolens.functions.exprs import int_div, to_utc
from cargolens.operators.events import distinct_events
from cargolens.operators.regions import finish_region_stats, region_counts
from cargolens.operators.risk import RULE_INPUT_COLUMNS
from cargolens.operators.warehouses import detect_bottlenecks, warehouse_counts
from cargolens.schemas import EVENT_COLUMNS

_DAY = 24 * 3600 * 1_000_000
FIXED_COLUMNS = ["warehouse_id", "region", "created_at", "estimated_delivery_hours"]
LAST_COLUMNS = ["is_delayed", *(c for c in RULE_INPUT_COLUMNS if c != "shipment_id")]


@dataclass(frozen=True)
class Schedule:
    """``count`` refreshes, numbered from 0, the first at ``first`` and one ``every`` so long."""

    first: datetime
    every: timedelta
    count: int

    @property
    def _begin(self) -> int:
        return round(to_utc(self.first).timestamp() * 1_000_000)

    @property
    def _step(self) -> int:
        return self.every // timedelta(microseconds=1)

    def reached(self, micros: Column) -> Column:
        """Number of the first refresh at or after an instant, given in microseconds."""
        past = micros - F.lit(self._begin)
        return F.when(past > 0, int_div(past + F.lit(self._step - 1), F.lit(self._step))).when(past.isNotNull(), 0).cast("long")

    def before(self, instant: str) -> Column:
        """Number of the last refresh before an instant; -1 if there was none."""
        return self.reached(F.unix_micros(instant)) - 1

    def at(self, number: str) -> Column:
        """The instant of a refresh, given by an expression of its number."""
        return F.timestamp_micros(F.lit(self._begin) + F.expr(number) * F.lit(self._step))


def shipment_versions(events: DataFrame, schedule: Schedule) -> DataFrame:
    """Each shipment's states: ``shipment_id, start, end, fixed, last``.

    A version is in force at the refreshes from ``start`` up to, but without,
    ``end``.  ``fixed`` holds what its first event settled, ``last`` the columns
    of its last event by then.  Events after the last refresh are not seen.
    """
    seen = distinct_events(events.select(*EVENT_COLUMNS)).withColumn("start", schedule.reached(F.unix_micros("processed_at"))).filter(F.col("start") < schedule.count)
    arrived = seen.groupBy("shipment_id", "start").agg(F.min(F.struct("event_seq", *FIXED_COLUMNS)).alias("fixed"), F.max(F.struct("event_seq", *LAST_COLUMNS)).alias("last"))
    so_far = Window.partitionBy("shipment_id").orderBy("start")
    return arrived.select("shipment_id", "start", F.lead("start", 1, schedule.count).over(so_far).alias("end"), F.min("fixed").over(so_far).alias("fixed"), F.max("last").over(so_far).alias("last"))


def states(versions: DataFrame) -> DataFrame:
    """The versions as rows of shipment state with ``start`` and ``end``."""
    updated = ["status", "is_delayed", "actual_delivery_hours"]
    return versions.select("shipment_id", "start", "end", *(f"fixed.{c}" for c in FIXED_COLUMNS), *(f"last.{c}" for c in updated))


def recent_states(versions: DataFrame, schedule: Schedule) -> DataFrame:
    """States while their shipment was created within the 24 hours before the refresh."""
    expiry = schedule.reached(F.unix_micros("created_at") + _DAY)
    return states(versions).withColumn("end", F.least("end", expiry)).filter(expiry.isNotNull() & (F.col("start") < F.col("end")))


def running_totals(rows: DataFrame, keys: Sequence[str], values: Mapping[str, Column], schedule: Schedule) -> DataFrame:
    """Sums of ``values`` over the rows in force, at each ``refresh`` where one of the key's rows begins or ends.

    They hold up to, but without, the refresh ``until``.  The ordered rows are at most one for each key and refresh.
    """
    begins, ends = (F.struct(F.col(c).cast("long").alias("refresh"), F.lit(sign).alias("sign")) for c, sign in (("start", 1), ("end", -1)))
    changes = rows.select(*keys, *(v.cast("long").alias(n) for n, v in values.items()), F.explode(F.array(begins, ends)).alias("_change"))
    changes = changes.filter(F.col("_change.refresh") < schedule.count).groupBy(*keys, F.col("_change.refresh").alias("refresh")).agg(
        *(F.sum(F.col(n) * F.col("_change.sign")).alias(n) for n in values))
    order = Window.partitionBy(*keys).orderBy("refresh")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select(*keys, "refresh", F.lead("refresh", 1, schedule.count).over(order).alias("until"), *(F.coalesce(F.sum(n).over(so_far), F.lit(0)).alias(n) for n in values))


def health_timeline(versions: DataFrame, warehouses: DataFrame | None, schedule: Schedule, rules: BottleneckRules = BottleneckRules()) -> DataFrame:
    """Warehouse health with ``refresh``, where it changes; refreshes without recent shipments leave no row."""
    totals = running_totals(recent_states(versions, schedule), ["warehouse_id"], warehouse_counts(), schedule)
    return detect_bottlenecks(totals.filter("total_shipments > 0"), warehouses, rules)


def region_timeline(versions: DataFrame, schedule: Schedule) -> DataFrame:
    """Region performance with ``refresh``, where it changes; refreshes without recent shipments leave no row."""
    totals = running_totals(recent_states(versions, schedule), ["region"], region_counts(), schedule)
    return finish_region_stats(totals.filter("total_shipments > 0"), ["region", "refresh", "until"])


def histories(timeline: DataFrame, key: str, value: str, schedule: Schedule, width: int) -> DataFrame:
    """What was stored for each key over time: ``key, slice, history``.

    A slice is ``width`` refreshes, and ``history`` lists the changes that hold in
    it, so that rows of a busy key look up their own slice only.
    """
    following = F.lead("refresh", 1, schedule.count).over(Window.partitionBy(key).orderBy("refresh"))
    spans = F.expr(f"sequence(greatest(refresh, 0) div {width}, greatest(_following - 1, 0) div {width})")
    held = timeline.select(key, "refresh", F.col(value).alias("value"), following.alias("_following")).withColumn("slice", F.explode(spans))
    return held.groupBy(key, "slice").agg(F.sort_array(F.collect_list(F.struct("refresh", "value"))).alias("history"))


def value_at(history: str, refresh: str) -> Column:
    """The value stored by a refresh or the last one before it that had any."""
    return F.expr(f"try_element_at(filter({history}, h -> h.refresh <= {refresh}), -1).value")
