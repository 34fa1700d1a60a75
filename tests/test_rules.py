"""Boundary and hand-worked cases of the rules, on small made-up tables."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from builders import AS_OF, event, events_df
from cargolens.operators import alerts, events as ev_ops, regions, risk, routes, sla, state
from cargolens.operators import warehouses


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_delay_policies(spark):
    ev = events_df(spark, [
        event(1, "A", actual_delivery_hours=12, estimated_delivery_hours=10),
        event(2, "B", actual_delivery_hours=13, estimated_delivery_hours=10),
        event(3, "C", status="delayed", actual_delivery_hours=None),
        event(4, "D", estimated_delivery_hours=0, actual_delivery_hours=9),
    ])
    both = ev_ops.delay_enrichment(ev, ev_ops.STATUS_OR_HOURS).orderBy("event_seq")
    hours = ev_ops.delay_enrichment(ev, ev_ops.HOURS_ONLY).orderBy("event_seq")
    assert rows(both, "is_delayed") == [(False,), (True,), (True,), (True,)]
    assert rows(hours, "is_delayed") == [(False,), (True,), (False,), (False,)]
    assert rows(both, "delay_hours") == [(2,), (3,), (None,), (9,)]


def test_upsert_keeps_first_attributes_and_takes_last_updates(spark):
    ev = events_df(spark, [
        event(1, "A", latitude=1.0, actual_delivery_hours=5, status="in_transit"),
        event(2, "A", latitude=2.0, actual_delivery_hours=None, status="delivered", is_delayed=True),
        event(2, "A", latitude=2.0, actual_delivery_hours=None, status="delivered", is_delayed=True),
    ])
    st = state.upsert_shipments(ev).first()
    assert (st.latitude, st.actual_delivery_hours, st.status, st.is_delayed) == (1.0, None, "delivered", True)
    again = state.upsert_shipments(ev.unionByName(ev)).first()
    assert again == st


def _stats(spark, rate, north_total):
    health = spark.createDataFrame([("WH-AAA", Decimal(rate))], "warehouse_id string, delay_rate decimal(5,2)")
    perf = spark.createDataFrame([("north", north_total)], "region string, total_shipments long")
    return health, perf


def test_risk_boundaries_do_not_fire(spark):
    ev = events_df(spark, [
        event(1, "A", distance_km=1000, status="in_transit", estimated_delivery_hours=5),
        event(2, "B", distance_km=801, estimated_delivery_hours=5),
        event(3, "C", distance_km=None, estimated_delivery_hours=None, region=None, warehouse_id=None),
    ])
    health, perf = _stats(spark, "20.00", 100)
    got = dict(rows(risk.shipment_risk(ev, health, perf), "shipment_id", "risk_score"))
    assert got == {"A": 0, "B": 0, "C": 0}


def test_risk_all_rules(spark):
    ev = events_df(spark, [event(1, "A", distance_km=1200, status="in_transit", estimated_delivery_hours=4,
                                 actual_delivery_hours=7, region="North")])
    health, perf = _stats(spark, "20.01", 101)
    r = risk.shipment_risk(ev, health, perf).first()
    assert r.risk_score == 100 and r.risk_level == "Critical"
    assert r.rules_triggered == ["Long-distance shipment in transit", "Warehouse WH-AAA delay rate 20.01%",
                                 "High volume in north region", "Shipment already delayed",
                                 "Unrealistic SLA (short time, long distance)"]
    assert r.reason == "; ".join(r.rules_triggered)


def test_risk_demo_without_stats(spark):
    ev = events_df(spark, [event(1, "SHP-001", distance_km=1200, status="in_transit", warehouse_id="WH-NYC",
                                 estimated_delivery_hours=4)])
    empty_h = spark.createDataFrame([], "warehouse_id string, delay_rate decimal(5,2)")
    empty_p = spark.createDataFrame([], "region string, total_shipments long")
    r = risk.shipment_risk(ev, empty_h, empty_p).first()
    assert (r.risk_score, r.risk_level) == (55, "Medium")
    assert r.reason == "Long-distance shipment in transit; Unrealistic SLA (short time, long distance)"
    none = risk.shipment_risk(events_df(spark, [event(2, "X")]), empty_h, empty_p).first()
    assert none.reason == "No risk factors detected" and none.rules_triggered == []


def _wh_stats(spark, rows_):
    return spark.createDataFrame(rows_, "warehouse_id string, total_shipments long, _delayed long, _est_sum long, _est_count long")


def test_bottleneck_demo(spark):
    stats = _wh_stats(spark, [("WH-NYC", 120, 30, 600, 120), ("WH-LAX", 80, 8, 200, 100), ("WH-CHI", 95, 12, 300, 100)])
    wh = spark.createDataFrame([("WH-NYC", 100), ("WH-LAX", 100), ("WH-CHI", 100)], "warehouse_id string, capacity int")
    got = {r.warehouse_id: r for r in warehouses.detect_bottlenecks(stats, wh).collect()}
    assert got["WH-NYC"].severity == "Critical" and got["WH-NYC"].reason == (
        "Avg processing time 5.00h exceeds 4h; Delay rate 25.00% exceeds 15%; Volume 120 at 120% capacity")
    assert (got["WH-LAX"].bottleneck, got["WH-LAX"].severity, got["WH-LAX"].reason) == (False, "Low", "Operating normally")
    assert (got["WH-CHI"].severity, got["WH-CHI"].reason) == ("Medium", "Volume 95 at 95% capacity")


def test_bottleneck_boundaries(spark):
    stats = _wh_stats(spark, [("A", 85, 0, 340, 85), ("B", 20, 3, 80, 20), ("C", 50, 0, 0, 0)])
    wh = spark.createDataFrame([("A", 100), ("B", 100), ("C", 0)], "warehouse_id string, capacity int")
    got = {r.warehouse_id: r for r in warehouses.detect_bottlenecks(stats, wh).collect()}
    assert [got[k].bottleneck for k in "ABC"] == [False, False, False]
    assert got["C"].volume_ratio == Decimal("0.00") and got["C"].avg_processing_hours == Decimal("0.00")


def test_volume_percent_is_truncated(spark):
    stats = _wh_stats(spark, [("A", 115, 0, 0, 0)])
    r = warehouses.detect_bottlenecks(stats, None).first()
    assert r.reason == "Volume 115 at 115% capacity" and r.volume_ratio == Decimal("1.15")


def test_sla_demo_and_bands(spark):
    demo = [("SHP-001", "WH-NYC", "north", 10, 15), ("SHP-002", "WH-LAX", "south", 8, 12),
            ("SHP-003", "WH-NYC", "north", 12, 14), ("SHP-004", "WH-CHI", "east", 6, 7)]
    ev = events_df(spark, [event(i, s, warehouse_id=w, region=r, estimated_delivery_hours=e, actual_delivery_hours=a)
                           for i, (s, w, r, e, a) in enumerate(demo)])
    st = state.upsert_shipments(ev)
    v = sla.sla_violations(st, AS_OF).orderBy("shipment_id").collect()
    assert [(r.shipment_id, r.violation_hours, r.severity) for r in v] == [
        ("SHP-001", Decimal("3.00"), "Low"), ("SHP-002", Decimal("2.00"), "Low")]
    m = sla.sla_metrics(st, AS_OF).first()
    assert (m.total_violations, m.violation_rate, m.avg_violation_hours) == (2, 50.0, 2.5)
    assert (m.worst_warehouse, m.worst_region) == ("WH-NYC", "north")
    over = [0, 1, 6, 7, 12, 13, 24, 25]
    ev2 = events_df(spark, [event(i, f"S{i}", estimated_delivery_hours=10, actual_delivery_hours=12 + h)
                            for i, h in enumerate(over)])
    got = dict(rows(sla.sla_violations(state.upsert_shipments(ev2), AS_OF), "shipment_id", "severity"))
    assert [got.get(f"S{i}") for i in range(8)] == [None, "Low", "Low", "Medium", "Medium", "High", "High", "Critical"]


def test_sla_metrics_empty(spark):
    st = state.upsert_shipments(events_df(spark, [event(1, "A")]))
    m = sla.sla_metrics(st, AS_OF).first()
    assert (m.total_violations, m.violation_rate, m.avg_violation_hours) == (0, 0.0, 0.0)
    assert (m.worst_warehouse, m.violations_by_warehouse, m.violations_by_region) == (None, {}, {})


def test_delayed_volume_alert_bands(spark):
    def alert_for(delayed, total):
        ev = events_df(spark, [event(i, f"S{i}", is_delayed=i < delayed) for i in range(total)])
        got = alerts.delayed_volume_alert(state.upsert_shipments(ev)).collect()
        return got[0].severity if got else None
    assert [alert_for(10, 20), alert_for(11, 110), alert_for(11, 55), alert_for(11, 54)] == [
        None, "Medium", "High", "Critical"]


def test_region_demo(spark):
    demo = [("north", "delivered", 10), ("north", "delivered", 12), ("north", "delayed", 24), ("south", "delivered", 8),
            ("south", "in_transit", None), ("east", "delivered", 15), ("east", "delayed", 30)]
    ev = events_df(spark, [event(i, f"S{i}", region=r, status=s, actual_delivery_hours=h) for i, (r, s, h) in enumerate(demo)])
    perf = regions.region_performance(state.upsert_shipments(ev), AS_OF)
    got = {r.region: (r.total_shipments, r.delivered, r.delayed, r.in_transit, r.on_time_rate, r.avg_delivery_hours)
           for r in perf.collect()}
    assert got["north"] == (3, 2, 1, 0, Decimal("66.67"), Decimal("15.33"))
    assert got["south"] == (2, 1, 0, 1, Decimal("50.00"), Decimal("8.00"))
    assert got["east"] == (2, 1, 1, 0, Decimal("50.00"), Decimal("22.50"))
    bw = regions.best_worst_regions(perf).first()
    assert (bw.best_region, bw.worst_region) == ("north", "east")


def test_region_mean_skips_zero_keeps_negative(spark):
    ev = events_df(spark, [event(i, f"S{i}", actual_delivery_hours=h) for i, h in enumerate([0, -2, 8, None])])
    assert regions.region_performance(state.upsert_shipments(ev), AS_OF).first().avg_delivery_hours == Decimal("3.00")


def test_best_worst_empty(spark):
    empty = spark.createDataFrame([], "region string, on_time_rate decimal(5,2)")
    assert tuple(regions.best_worst_regions(empty).first()) == (None, None, None, None)


def test_region_trend_against_previous(spark):
    snaps = spark.createDataFrame(
        [("north", Decimal(r), datetime(2026, 5, d, tzinfo=timezone.utc)) for r, d in (("50", 1), ("54", 2), ("58", 3))]
        + [("west", Decimal("90"), datetime(2026, 5, 1, tzinfo=timezone.utc)),
           ("west", Decimal("75"), datetime(2026, 5, 2, tzinfo=timezone.utc)),
           ("west", Decimal("74.99"), datetime(2026, 5, 3, tzinfo=timezone.utc))],
        "region string, on_time_rate decimal(5,2), calculated_at timestamp")
    trend = dict(((r.region, r.calculated_at.day), r.trend) for r in regions.region_trend(snaps).collect())
    assert [trend[("north", d)] for d in (1, 2, 3)] == ["stable"] * 3
    assert trend[("west", 2)] == "declining"
    drops = regions.region_drop_alerts(snaps).collect()
    assert drops == []  # a drop of exactly 15 does not fire
    first = dict(((r.region, r.calculated_at.day), r.trend)
                 for r in regions.region_trend(snaps, baseline="first").collect())
    assert [first[("north", d)] for d in (1, 2, 3)] == ["stable", "stable", "improving"]


def test_sql_functions(spark):
    from cargolens.functions.sql_functions import register_sql_functions
    register_sql_functions(spark)
    got = spark.sql("SELECT risk_level(29), risk_level(80), risk_level(NULL), "
                    "risk_score_basic(1200.00, 'in_transit', true, 4), risk_score_basic(1000.00, 'in_transit', NULL, 5)"
                    ).first()
    assert tuple(got) == ("Low", "Critical", "Low", 90, 0)


def test_route_windows_split_at_boundary(spark):
    base = datetime(2026, 5, 30, 0, 0, tzinfo=timezone.utc)
    a, b = event(1, "A"), event(2, "B")
    a["event_timestamp"] = base.replace(minute=4, second=59)
    b["event_timestamp"] = base.replace(minute=5)
    got = routes.route_performance(events_df(spark, [a, b])).orderBy("window_start").collect()
    assert [(r.window_start.minute, r.total_shipments) for r in got] == [(0, 1), (5, 1)]


def test_conform_checks_in_order(spark):
    from cargolens.operators.conform import conform_shipments
    cols = ("partition int, offset long, shipment_id string, vehicle_id string, warehouse_id string, region string, "
            "latitude double, longitude double, status string, weight_kg double, distance_km double, "
            "created_at timestamp, estimated_delivery_hours int, actual_delivery_hours int, event_timestamp timestamp")
    # Made-up decoded rows: a 21-character id, an 8-digit weight, a 9-digit weight, both problems, a region of
    # 50 non-ASCII letters (50 code points, more bytes), and 1.005 km which rounds half away to 1.01.
    rows = [(0, 1, "S" * 21, "V", "W", "north", None, None, "delayed", 1.0, 1.0, None, 1, 1, None),
            (0, 2, "S", "V", "W", "north", None, None, "in_transit", 99999999.994, 1.0, None, 1, 1, None),
            (0, 3, "S", "V", "W", "north", None, None, "in_transit", 99999999.995, 1.0, None, 1, 1, None),
            (0, 4, "S" * 21, "V", "W", "north", None, None, "in_transit", 1e12, 1.0, None, 1, 1, None),
            (0, 5, "S", "V", "W", "ö" * 50, None, None, "in_transit", 1.0, 1.005, None, 10, 13, None)]
    out = {r.offset: r for r in conform_shipments(spark.createDataFrame(rows, cols)).collect()}
    assert [out[i].reject_reason for i in range(1, 6)] == ["too_long", None, "out_of_range", "too_long", None]
    assert out[2].weight_kg == Decimal("99999999.99") and out[3].weight_kg is None
    assert out[5].distance_km == Decimal("1.01") and out[5].is_delayed is True and out[1].is_delayed is True
