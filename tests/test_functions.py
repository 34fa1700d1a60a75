"""Column helpers: exact rounding, bands and timestamp parsing."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from cargolens.functions.exprs import band, exact_ratio, percent, risk_level, rounded_mean
from cargolens.operators.warehouses import performance_tier


def test_exact_ratio_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(25, 8), (-25, 8), (1, 3), (2, 3), (7, 0), (5, None)], "n long, d long")
    got = [r[0] for r in df.select(exact_ratio("n", "d")).collect()]
    assert got == [Decimal("3.13"), Decimal("-3.13"), Decimal("0.33"), Decimal("0.67"), None, None]


def test_percent_and_mean(spark):
    df = spark.createDataFrame([(1, 3, 20, 3)], "a long, b long, s long, n long")
    row = df.select(percent("a", "b").alias("p"), rounded_mean("s", "n").alias("m")).first()
    assert row.p == Decimal("33.33") and row.m == Decimal("6.67")


def test_risk_level_bands(spark):
    df = spark.createDataFrame([(v,) for v in (29, 30, 59, 60, 79, 80, None)], "s int")
    got = [r[0] for r in df.select(risk_level("s")).collect()]
    assert got == ["Low", "Medium", "Medium", "High", "High", "Critical", "Low"]


def test_performance_tiers(spark):
    rates = ["10", "10.01", "15", "15.01", "20", "20.01"]
    df = spark.createDataFrame([(Decimal(r),) for r in rates], "r decimal(5,2)")
    got = [r[0] for r in df.select(performance_tier("r")).collect()]
    assert got == ["Good", "Medium", "Medium", "High", "High", "Critical"]


def test_band_strict(spark):
    df = spark.createDataFrame([(v,) for v in (0, 6, 7, 12, 13, 24, 25)], "v int")
    got = [r[0] for r in df.select(band("v", [(24, "Critical"), (12, "High"), (6, "Medium")], "Low")).collect()]
    assert got == ["Low", "Low", "Medium", "Medium", "High", "High", "Critical"]
