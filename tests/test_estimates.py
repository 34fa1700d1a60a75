"""Approximate and learned outputs, checked against exact counts and held-out labels."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from cargolens.operators.warehouses import capacity_forecast
from cargolens.operators.model import delay_label, held_out
from cargolens.plans import jobs
from compare import duck


def test_approx_daily_shipments_within_tolerance(spark, medium_dir):
    got = {(r.day, r.warehouse_id): r.shipments for r in jobs.approx_daily_shipments(spark, medium_dir).collect()}
    exact = duck(medium_dir).execute(
        "SELECT CAST(timezone('UTC', event_timestamp) AS DATE) AS day, warehouse_id, count(DISTINCT shipment_id) AS n "
        "FROM shipment_events WHERE event_timestamp IS NOT NULL GROUP BY 1, 2").fetchall()
    assert set(got) == {(d, w) for d, w, _ in exact}
    for d, w, n in exact:
        assert abs(got[(d, w)] - n) <= (2 if n < 40 else 0.05 * n), (d, w, n, got[(d, w)])


def test_held_out_rule(spark):
    df = spark.createDataFrame([("SHP-000000000010",), ("SHP-000000000015",), ("SHP-000000000012",), ("X",)], "s string")
    assert [r[0] for r in df.select(held_out(F.col("s"))).collect()] == [True, True, False, False]


def test_delay_classifier_ranks_held_out_shipments(spark, large_dir):
    data_dir = large_dir
    predictions = jobs.delay_classifier(spark, data_dir)
    labelled = (jobs.upsert_shipments(spark, data_dir).withColumn("label", delay_label())
                .filter(F.col("label").isNotNull() & held_out(F.col("shipment_id"))))
    scored = labelled.join(predictions, "shipment_id")
    assert scored.count() >= 2000
    auc = BinaryClassificationEvaluator(rawPredictionCol="delay_probability", labelCol="label").evaluate(scored)
    assert auc >= 0.62
    assert predictions.count() == jobs.upsert_shipments(spark, data_dir).count()
    bounds = predictions.agg(F.min("delay_probability"), F.max("delay_probability")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0


def test_capacity_forecast_flags_busy_days(spark):
    daily = spark.createDataFrame([(1, "A", 90.0), (2, "A", 85.0), (1, "B", 5.0), (1, "C", 86.0), (1, None, 99.0)], "day int, warehouse_id string, shipments double")
    sites = spark.createDataFrame([("A", 100), ("B", 0), ("C", None)], "warehouse_id string, capacity int")
    got = {(r.day, r.warehouse_id): (r.capacity, r.load, r.near_limit) for r in capacity_forecast(daily, sites).collect()}
    assert got == {(1, "A"): (100, 0.9, True), (2, "A"): (100, 0.85, False), (1, "B"): (0, 0.0, False), (1, "C"): (100, 0.86, True)}
