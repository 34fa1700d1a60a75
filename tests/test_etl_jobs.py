"""Properties of the end-to-end jobs whose output is not fixed row by row."""

from __future__ import annotations

from pyspark.sql import functions as F
from cargolens.operators import alerts
from cargolens.plans import streams
from cargolens.streaming.ingest import shipment_state_updates


def test_intelligence_etl_runs_stream_then_refresh(spark, small_dir):
    got = streams.intelligence_etl(spark, small_dir)
    assert set(got.columns) >= {"type", "severity", "message", "created_at", "resolved"}
    assert got.filter(F.col("resolved")).count() == 0
