"""Ready-made batch jobs: each reads the stored tables from a data folder and
runs one analytic with its default parameters.

Every job has the signature ``job(spark, data_dir, **params) -> DataFrame``.
Jobs that persist something (a report, a table version) write it under the
shared work folder and return the result rows.  All of them are lazy up to
their own writes; nothing is collected to the driver.
"""

from __future__ import annotations

import functools
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.config import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from cargolens.functions.exprs import instant
from cargolens.operators import (
    alerts,
    conform,
    delivery,
    events as ev_ops,
    executive,
    metrics,
    regions,
    replay,
    risk,
    routes,
    shipments,
    sla,
    state,
    timeline,
    warehouses,
)
from cargolens.operators.windows import trailing_window
from cargolens.schemas import EVENT_COLUMNS, TABLES
from cargolens.sources import messages
from cargolens.sources.store import append_new, latest_version, store_csv, store_table, store_version
from cargolens.sources.sinks import write_parquet
from cargolens.sources.tables import mark_one_row_per_event, read_table, write_compacted_marker
from cargolens.sources.workspace import run_dir


def job(fn):
    """Mark a job: it plans in UTC, since day buckets and hour labels are UTC."""
    @functools.wraps(fn)
    def run(spark: SparkSession, data_dir: str, *args, **kwargs):
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        return fn(spark, data_dir, *args, **kwargs)
    return run


# Daily replays cover the UTC midnights of the stored span.
HISTORY_FIRST_CUT = datetime(2026, 5, 2, tzinfo=timezone.utc)
HISTORY_LAST_CUT = datetime(2026, 5, 31, tzinfo=timezone.utc)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shipment_events")


def _state(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return state.upsert_shipments(_events(spark, data_dir), columns)


# State columns the 24-hour refresh analytics (warehouse health, regions, SLA,
# alerts) read.  They all use this one projection, so every job keeps the same
# write of an event and their results agree with each other.
HEALTH_STATE = ["warehouse_id", "is_delayed", "estimated_delivery_hours", "created_at"]
REFRESH_STATE = sorted(set(HEALTH_STATE + regions.STATE_COLUMNS_NEEDED + sla.STATE_COLUMNS_NEEDED))


def _refresh_state(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """State of all shipments, or with ``as_of`` of those that its trailing 24 hours can hold.

    A shipment's creation time is that of one of its events, so shipments
    without a recent one are left out before any shuffle.
    """
    events = _events(spark, data_dir)
    if as_of is not None:
        events = ev_ops.keep_touched(events, "shipment_id", trailing_window("created_at", as_of))
    return state.upsert_shipments(events, REFRESH_STATE)


def _stored_refresh_state(spark: SparkSession, data_dir: str, job_name: str, as_of=None) -> DataFrame:
    """The refresh state written once for a job that feeds it to several analytics.

    Reading the written table back cuts the lineage, so the compaction and
    fold shuffles run once per job and a lost executor does not redo them.
    """
    return store_table(spark, job_name, "shipment_state", _refresh_state(spark, data_dir, as_of))


def _health(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES,
            shipment_state: DataFrame | None = None) -> DataFrame:
    st = shipment_state if shipment_state is not None else _refresh_state(spark, data_dir, as_of)
    return warehouses.warehouse_health(st, read_table(spark, data_dir, "warehouses"), as_of, rules.bottleneck)


def _region_performance(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                        shipment_state: DataFrame | None = None) -> DataFrame:
    st = shipment_state if shipment_state is not None else _refresh_state(spark, data_dir, as_of)
    return regions.region_performance(st, as_of)


def _shipment_risk(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES,
                   shipment_state: DataFrame | None = None) -> DataFrame:
    st = shipment_state if shipment_state is not None else _stored_refresh_state(spark, data_dir, "shipment_risk", as_of)
    return risk.shipment_risk(_events(spark, data_dir), _health(spark, data_dir, as_of, rules, st),
                              _region_performance(spark, data_dir, as_of, st), rules.risk, rules.bands)


# ---------------------------------------------------------------- topic records

@job
def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted topic records decoded into typed events."""
    return messages.decode_events(read_table(spark, data_dir, "shipment_messages"))


@job
def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records that cannot become events, with payload and reason."""
    return messages.rejected_messages(read_table(spark, data_dir, "shipment_messages"))


@job
def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events as keyed JSON records for republishing."""
    return messages.encode_events(ev_ops.distinct_events(_events(spark, data_dir)))


@job
def conform_shipments(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Decoded events checked against the shipment table's contract."""
    return conform.conform_shipments(decode_events(spark, data_dir), as_of)


# ---------------------------------------------------------------- event log and state

@job
def dedupe_event_log(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Compact the log to one row per event and store it by UTC event date.

    The compacted log is written as ``<output_dir>/shipment_events.parquet``
    (default: a fresh folder under the work folder) with a marker file, so a
    data folder holding it serves every other job without the compaction
    shuffle, and trailing windows read only recent date partitions' row
    groups.
    """
    compact = ev_ops.distinct_events(_events(spark, data_dir))
    folder = f"{output_dir or run_dir(spark, 'dedupe_event_log')}/shipment_events.parquet"
    write_parquet(compact.withColumn("event_date", ev_ops.event_date_column()), folder, ["event_date"])
    write_compacted_marker(spark, folder)
    return read_table(spark, folder.rsplit("/", 1)[0], "shipment_events")


@job
def clean_event_log(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Events in one spelling, one row each; events of unknown status go to a quarantine as they were."""
    out = output_dir or run_dir(spark, "clean_event_log")
    compact = store_table(spark, "clean_event_log", "distinct_events", ev_ops.distinct_events(_events(spark, data_dir)).select(*EVENT_COLUMNS))
    write_parquet(compact.filter(~ev_ops.has_known_status()), f"{out}/quarantine")
    return spark.read.parquet(write_parquet(ev_ops.clean_events(compact.filter(ev_ops.has_known_status())), f"{out}/events"))


@job
def shipment_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each shipment departed, was delayed and arrived, with hours waited and travelled."""
    return shipments.shipment_milestones(_events(spark, data_dir))


@job
def delay_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's delay flag by status or hours."""
    return ev_ops.delay_enrichment(_events(spark, data_dir), ev_ops.STATUS_OR_HOURS)


@job
def delay_enrichment_hours_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's delay flag by hours alone."""
    return ev_ops.delay_enrichment(_events(spark, data_dir), ev_ops.HOURS_ONLY)


@job
def upsert_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every shipment."""
    return _state(spark, data_dir)


@job
def latest_shipment_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest event per shipment for the live map."""
    return state.latest_shipment_state(_events(spark, data_dir))


@job
def fleet_map(spark: SparkSession, data_dir: str, status: str = "", region: str = "",
              warehouse: str = "") -> DataFrame:
    """Filtered fleet map with stored risk levels."""
    return shipments.fleet_map(_events(spark, data_dir), read_table(spark, data_dir, "risk_scores"),
                               status, region, warehouse)


@job
def recent_shipments(spark: SparkSession, data_dir: str, status: str = "", region: str = "",
                     limit: int = 100) -> DataFrame:
    """Newest matching stored events."""
    return shipments.recent_shipments(_events(spark, data_dir), status, region, limit)


# ---------------------------------------------------------------- delivery metrics

@job
def delivery_metrics(spark: SparkSession, data_dir: str, tables_dir: str | None = None) -> DataFrame:
    """First terminal record per shipment; inserts unseen shipments into the table."""
    records = store_table(spark, "delivery_metrics", "records", delivery.delivery_metrics(_events(spark, data_dir)))
    append_new(spark, "delivery_metrics", read_table(spark, data_dir, "delivery_records"), "delivery_records", tables_dir,
               lambda known: state.insert_if_absent(known, records, ["shipment_id"]))
    return records


@job
def delivery_metrics_backfill(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, tables_dir: str | None = None) -> DataFrame:
    """Recorded metrics plus new rows for every unrecorded shipment, which are appended to the table."""
    name, tables = "delivery_metrics_backfill", tables_dir or run_dir(spark, "delivery_metrics_backfill")
    recorded = read_table(spark, data_dir, "delivery_records")
    append_new(spark, name, recorded, "delivery_records", tables, lambda known: delivery.new_delivery_records(_state(spark, data_dir), known, as_of))
    return recorded.unionByName(spark.read.schema(recorded.schema).parquet(f"{tables}/delivery_records"))


# ---------------------------------------------------------------- warehouses

@job
def warehouse_health(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, tables_dir: str | None = None) -> DataFrame:
    """Trailing-24-hour warehouse health; merged into the stored table, which keeps its capacities and idle warehouses."""
    checked = store_table(spark, "warehouse_health", "checked", _health(spark, data_dir, as_of).withColumn("last_checked", instant(as_of)))
    store_version(spark, "warehouse_health", "warehouse_health", tables_dir,
                  lambda current: checked if current is None else state.upsert_snapshot(current, checked, "warehouse_id", keep=["capacity"]))
    return checked.select(*warehouses.HEALTH_COLUMNS)


@job
def warehouse_health_history(spark: SparkSession, data_dir: str, first_cut=HISTORY_FIRST_CUT,
                             last_cut=HISTORY_LAST_CUT) -> DataFrame:
    """Warehouse health replayed at every midnight of the span."""
    st = _refresh_state(spark, data_dir)
    return warehouses.warehouse_health_history(st, read_table(spark, data_dir, "warehouses"), first_cut, last_cut)


@job
def warehouse_capacity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily shipments of each warehouse against its capacity."""
    return warehouses.capacity_forecast(approx_daily_shipments(spark, data_dir), read_table(spark, data_dir, "warehouses"))


@job
def warehouse_ranking(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Warehouses tiered by delay rate, worst first."""
    return warehouses.warehouse_ranking(_health(spark, data_dir, as_of))


@job
def top_delay_warehouses(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, n: int = 10) -> DataFrame:
    """Warehouses with the highest delay rate."""
    return warehouses.top_delay_warehouses(_health(spark, data_dir, as_of), n)


@job
def warehouse_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Warehouse health export; writes the CSV report."""
    report = warehouses.warehouse_report(_health(spark, data_dir, as_of), as_of)
    store_csv(spark, "warehouse_report", "warehouse_report.csv", report)
    return report


# ---------------------------------------------------------------- regions

@job
def region_performance(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, tables_dir: str | None = None) -> DataFrame:
    """Region performance of the trailing 24 hours; appended to the region snapshots, whose newest rate gives the trend."""
    perf = store_table(spark, "region_performance", "regions", _region_performance(spark, data_dir, as_of))

    def snapshot(known: DataFrame) -> DataFrame:
        rated = perf.join(regions.latest_snapshot_rate(known, as_of), "region", "left").withColumns({
            "trend": regions.trend_label(F.col("on_time_rate") - F.col("previous_rate")), "calculated_at": instant(as_of)})
        return state.insert_if_absent(known, rated.drop("previous_rate"), ["region", "calculated_at"], null_safe=True)

    append_new(spark, "region_performance", read_table(spark, data_dir, "region_snapshots"), "region_snapshots", tables_dir, snapshot)
    return perf


@job
def best_worst_regions(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Highest and lowest delivered share of the trailing 24 hours."""
    return regions.best_worst_regions(_region_performance(spark, data_dir, as_of))


@job
def region_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored region snapshot labelled against the previous one."""
    return regions.region_trend(read_table(spark, data_dir, "region_snapshots"))


@job
def region_trend_first_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored region snapshot labelled against the region's first one with a rate."""
    return regions.region_trend(read_table(spark, data_dir, "region_snapshots"), baseline="first")


@job
def region_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored snapshots whose rate fell more than 15 points."""
    return regions.region_drop_alerts(read_table(spark, data_dir, "region_snapshots"))


@job
def daily_region_history(spark: SparkSession, data_dir: str, first_cut=HISTORY_FIRST_CUT,
                         last_cut=HISTORY_LAST_CUT) -> DataFrame:
    """Region performance replayed at every midnight with day-over-day trend."""
    return regions.daily_region_history(_refresh_state(spark, data_dir), first_cut, last_cut)


@job
def daily_region_drop_alerts(spark: SparkSession, data_dir: str, first_cut=HISTORY_FIRST_CUT,
                             last_cut=HISTORY_LAST_CUT) -> DataFrame:
    """Days on which a region's delivered share fell more than 15 points."""
    return regions.daily_region_drop_alerts(daily_region_history(spark, data_dir, first_cut, last_cut))


@job
def regional_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Newest stored snapshot per region, worst first; writes the CSV report."""
    report = regions.regional_report(read_table(spark, data_dir, "region_snapshots"), as_of)
    store_csv(spark, "regional_report", "regional_report.csv", report)
    return report


# ---------------------------------------------------------------- SLA

@job
def sla_violations(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, tables_dir: str | None = None) -> DataFrame:
    """SLA violations of the trailing 24 hours; stores new ones once per shipment."""
    found = store_table(spark, "sla_violations", "found", sla.sla_violations(_refresh_state(spark, data_dir, as_of), as_of))
    _append_violations(spark, "sla_violations", data_dir, found, as_of, tables_dir)
    return found


@job
def violation_store_dedup(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, tables_dir: str | None = None) -> DataFrame:
    """Violations that this run appends: those of shipments without any stored violation."""
    found = sla.sla_violations(_refresh_state(spark, data_dir, as_of), as_of)
    return _append_violations(spark, "violation_store_dedup", data_dir, found, as_of, tables_dir)


def _append_violations(spark: SparkSession, name: str, data_dir: str, found: DataFrame, as_of, tables_dir: str | None) -> DataFrame:
    return append_new(spark, name, read_table(spark, data_dir, "violation_log"), "violation_log", tables_dir,
                      lambda known: state.insert_if_absent(known, found, ["shipment_id"]).withColumn("created_at", instant(as_of)))


@job
def sla_metrics(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One-row SLA compliance summary."""
    # Four one-row aggregates read the state; it is written once so the fold runs once.
    return sla.sla_metrics(_stored_refresh_state(spark, data_dir, "sla_metrics", as_of), as_of)


@job
def sla_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Violations recorded in the trailing 24 hours."""
    return sla.sla_summary(read_table(spark, data_dir, "violation_log"), as_of)


@job
def top_sla_warehouses(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, n: int = 10) -> DataFrame:
    """Warehouses with the most recorded violations."""
    return sla.top_sla_warehouses(read_table(spark, data_dir, "violation_log"), as_of, n)


# ---------------------------------------------------------------- risk

@job
def shipment_risk(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Five-rule delay risk per shipment against current stats."""
    return _shipment_risk(spark, data_dir, as_of)


@job
def risk_snapshot_merge(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, tables_dir: str | None = None) -> DataFrame:
    """Fresh scores merged into the newest version of the risk table, as its next one."""
    updates = _shipment_risk(spark, data_dir, as_of).withColumns(
        {"created_at": instant(as_of), "updated_at": instant(as_of)})
    return store_version(spark, "risk_snapshot_merge", "risk_scores", tables_dir, lambda current: state.upsert_snapshot(
        read_table(spark, data_dir, "risk_scores") if current is None else current, updates, "shipment_id", keep=["created_at"]))


@job
def risk_score_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-rule score of every stored event."""
    return risk.risk_score_basic(_events(spark, data_dir))


@job
def risk_score_history(spark: SparkSession, data_dir: str, every: timedelta = timedelta(seconds=30), rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every event's risk by the statistics that the last refresh before it had stored."""
    events = _events(spark, data_dir)
    span = events.agg(F.min(F.unix_micros("processed_at")).alias("first"), F.max(F.unix_micros("processed_at")).alias("last")).first()
    step = every // timedelta(microseconds=1)
    first = (span["first"] or 0) // step  # refreshes run at multiples of the interval
    schedule = timeline.Schedule(datetime.fromtimestamp(first * every.total_seconds(), timezone.utc), every, (span["last"] or 0) // step - first + 1)
    versions = store_table(spark, "risk_score_history", "shipment_versions", timeline.shipment_versions(events, schedule))
    return replay.score_history(ev_ops.distinct_events(events.select(*EVENT_COLUMNS)), timeline.health_timeline(versions, None, schedule, rules.bottleneck),
                                timeline.region_timeline(versions, schedule), schedule, rules)


@job
def risk_level_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputed band of every stored score."""
    return risk.risk_level_bands(read_table(spark, data_dir, "risk_scores"))


@job
def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored assessments per level."""
    return risk.risk_distribution(read_table(spark, data_dir, "risk_scores"))


@job
def high_risk_shipments(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Highest stored scores with shipment attributes."""
    return risk.high_risk_shipments(read_table(spark, data_dir, "risk_scores"), _events(spark, data_dir), n)


# ---------------------------------------------------------------- alerts

def _generate_alerts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    st = _stored_refresh_state(spark, data_dir, "alerts")
    return alerts.generate_alerts(st, _health(spark, data_dir, as_of, shipment_state=st),
                                  _shipment_risk(spark, data_dir, as_of, shipment_state=st),
                                  _region_performance(spark, data_dir, as_of, st),
                                  read_table(spark, data_dir, "region_snapshots"), as_of)


@job
def generate_alerts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, tables_dir: str | None = None) -> DataFrame:
    """The four alert kinds for one refresh; appends those not already open."""
    stored = store_table(spark, "generate_alerts", "alerts", _generate_alerts(spark, data_dir, as_of))
    append_new(spark, "generate_alerts", read_table(spark, data_dir, "alert_log"), "alert_log", tables_dir,
               lambda known: alerts.alerts_to_store(stored, known))
    return stored


@job
def alert_store_dedup(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, tables_dir: str | None = None) -> DataFrame:
    """Alerts that this run appends: those not already open for the same type, severity and subject."""
    raised = _generate_alerts(spark, data_dir, as_of)
    return append_new(spark, "alert_store_dedup", read_table(spark, data_dir, "alert_log"), "alert_log", tables_dir,
                      lambda known: alerts.alerts_to_store(raised, known))


@job
def intelligence_replay(spark: SparkSession, data_dir: str, first_cut=HISTORY_FIRST_CUT, last_cut=HISTORY_LAST_CUT,
                        every: timedelta = timedelta(days=1), tables_dir: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The alert table after refreshes at regular instants, each over the tables that the one before left.

    Also keeps the tables of warehouse health, region performance and SLA
    violations.  A run over existing ``tables_dir`` continues from them.
    """
    name, tables = "intelligence_replay", tables_dir or run_dir(spark, "intelligence_replay")
    schedule = timeline.Schedule(first_cut, every, (last_cut - first_cut) // every + 1)
    versions = store_table(spark, name, "shipment_versions", timeline.shipment_versions(_events(spark, data_dir), schedule))
    old_health, old_regions = (latest_version(spark, f"{tables}/{t}")[1] for t in ("warehouse_health", "region_performance"))
    if old_regions is not None:  # a repeated refresh compares with the one before it, not with itself
        repeated = F.col("calculated_at") >= instant(first_cut)
        old_regions = old_regions.withColumn("on_time_rate", F.when(repeated, F.col("previous_rate")).otherwise(F.col("on_time_rate")))
    health = timeline.health_timeline(versions, read_table(spark, data_dir, "warehouses"), schedule, rules.bottleneck)
    health = store_table(spark, name, "health_timeline", replay.with_stored(health.select(*warehouses.HEALTH_COLUMNS, "refresh", "until"), old_health))
    performance = store_table(spark, name, "region_timeline", replay.with_stored(timeline.region_timeline(versions, schedule), old_regions))

    append_new(spark, name, spark.createDataFrame([], TABLES["alert_log"]), "alert_log", tables,
               lambda known: alerts.alerts_to_store(replay.first_alerts(versions, health, performance, schedule, rules), known))
    append_new(spark, name, spark.createDataFrame([], TABLES["violation_log"]), "violation_log", tables,
               lambda known: state.insert_if_absent(known, replay.first_violations(versions, schedule, rules), ["shipment_id"]))
    for table, key, keep, rows in (("warehouse_health", "warehouse_id", ["capacity"], replay.final_health(health, schedule)),
                                   ("region_performance", "region", [], replay.final_performance(performance, schedule))):
        store_version(spark, name, table, tables, lambda current: rows if current is None else state.upsert_snapshot(current, rows, key, keep=keep))
    return spark.read.schema(TABLES["alert_log"]).parquet(f"{tables}/alert_log").select(*alerts.ALERT_COLUMNS)


@job
def active_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unresolved alerts by type and severity."""
    return alerts.active_alerts(read_table(spark, data_dir, "alert_log"))


@job
def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each problem arose, how long it lasted and when it was resolved."""
    return alerts.alert_incidents(read_table(spark, data_dir, "alert_log"))


@job
def attention_counts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Critical risks, bottlenecks and unresolved alerts."""
    return alerts.attention_counts(read_table(spark, data_dir, "risk_scores"), _health(spark, data_dir, as_of),
                                   read_table(spark, data_dir, "alert_log"))


# ---------------------------------------------------------------- routes and dashboards

@job
def route_performance(spark: SparkSession, data_dir: str, width: str = "5 minutes") -> DataFrame:
    """Five-minute regional route performance over the whole log."""
    return routes.route_performance(_events(spark, data_dir), width)


@job
def latest_route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's rate in its newest window."""
    return routes.latest_route_performance(route_performance(spark, data_dir))


@job
def shipment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, delayed events, on-time rate and mean delivery hours."""
    return metrics.shipment_kpis(_events(spark, data_dir))


@job
def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per exact status value."""
    return metrics.status_distribution(_events(spark, data_dir))


@job
def volume_by_minute(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Events and delayed events per minute of event time."""
    return metrics.volume_by_minute(_events(spark, data_dir), start, end)


@job
def volume_by_hour(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Events of the trailing 24 hours by hour-of-day label."""
    return metrics.volume_by_hour(_events(spark, data_dir), as_of)


@job
def delivery_time_trend(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Mean actual delivery hours per minute of event time."""
    return metrics.delivery_time_trend(_events(spark, data_dir), start, end)


@job
def delivery_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean actual and estimated hours of delivered events per region."""
    return metrics.delivery_trends(_events(spark, data_dir))


@job
def region_on_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per region split by the stored delay flag."""
    return metrics.region_on_time_split(_events(spark, data_dir))


@job
def warehouse_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time warehouse scorecard, busiest first."""
    return metrics.warehouse_analytics(_events(spark, data_dir))


@job
def approx_daily_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct shipments per warehouse and UTC day."""
    return metrics.approx_daily_shipments(_events(spark, data_dir))


@job
def delivery_hours_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median, 90th and 99th percentile of actual hours per region."""
    return metrics.delivery_hours_percentiles(_events(spark, data_dir))


# ---------------------------------------------------------------- executive views and reports

@job
def executive_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All-time event KPIs beside violations recorded in the trailing 24 hours."""
    return executive.executive_summary(_events(spark, data_dir), read_table(spark, data_dir, "violation_log"), as_of)


@job
def executive_overview(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Six executive KPIs with nulls as zero, also as one JSON object."""
    return executive.executive_overview(_events(spark, data_dir), read_table(spark, data_dir, "risk_scores"),
                                        _health(spark, data_dir, as_of),
                                        read_table(spark, data_dir, "violation_log"), as_of)


def _snapshot(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    st = _stored_refresh_state(spark, data_dir, "executive_summary", as_of)
    health = _health(spark, data_dir, as_of, shipment_state=st)
    # One compaction serves both the event KPIs and the busiest warehouse.
    events = mark_one_row_per_event(ev_ops.distinct_events(_events(spark, data_dir).select(
        "event_seq", "processed_at", "is_delayed", "actual_delivery_hours", "warehouse_id")))
    overview = executive.executive_overview(events, read_table(spark, data_dir, "risk_scores"),
                                            health, read_table(spark, data_dir, "violation_log"), as_of)
    attention = alerts.attention_counts(read_table(spark, data_dir, "risk_scores"), health,
                                        read_table(spark, data_dir, "alert_log"))
    best_worst = regions.best_worst_regions(_region_performance(spark, data_dir, as_of, st))
    return executive.executive_summary_snapshot(overview, attention, best_worst,
                                                executive.busiest_warehouse(events), as_of)


@job
def executive_summary_snapshot(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, tables_dir: str | None = None) -> DataFrame:
    """One executive summary row; appends it to the executive summary table, once for each instant."""
    row = store_table(spark, "executive_summary_snapshot", "row", _snapshot(spark, data_dir, as_of))
    append_new(spark, "executive_summary_snapshot", spark.createDataFrame([], row.schema), "executive_summary", tables_dir,
               lambda known: state.insert_if_absent(known, row, ["calculated_at"]))
    return row


@job
def executive_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, n: int = 5) -> DataFrame:
    """The executive PDF's data: snapshot beside the most severe open alerts."""
    return executive.executive_report(_snapshot(spark, data_dir, as_of), read_table(spark, data_dir, "alert_log"), n)


@job
def daily_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Events of the trailing 24 hours; writes the daily CSV report."""
    report = shipments.daily_report(_events(spark, data_dir), as_of)
    store_csv(spark, "daily_report", "daily_report.csv", report)
    return report


@job
def delay_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Delayed events of the trailing seven days; writes the delay CSV report."""
    report = shipments.delay_report(_events(spark, data_dir), as_of)
    store_csv(spark, "delay_report", "delay_report.csv", report)
    return report


@job
def daily_digest(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, n: int = 50) -> DataFrame:
    """The newest events of the trailing 24 hours, fifty by default."""
    return shipments.daily_digest(_events(spark, data_dir), as_of, n)


# ---------------------------------------------------------------- delay classifier

@job
def delay_classifier(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train the delay classifier, keep the model, and score every shipment."""
    from cargolens.operators import model as delay_model

    base = run_dir(spark, "delay_classifier")
    # The feature table is written once; fitting and scoring read it back
    # instead of recomputing shipment state for every pass.
    features = store_table(spark, "delay_classifier", "features", delay_model.labelled_features(
        _state(spark, data_dir), read_table(spark, data_dir, "warehouses")))
    fitted = delay_model.train_delay_model(features)
    fitted.write().overwrite().save(model_dir or f"{base}/model")
    return delay_model.score_delay(fitted, features)
