"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from cargolens.plans import jobs, streams
from cargolens.plans.reference_sql import reference_sql
from compare import assert_same_rows, duck, rows_of, spark_rows

REFERENCE = reference_sql()
# Columns whose value is the write time and so cannot be stated.
IGNORED = {"stream_delivery_metrics": ("processed_at",)}
# Jobs whose row order is part of the result.
ORDERED = {"region_on_time_split", "warehouse_analytics", "risk_distribution", "active_alerts", "volume_by_hour",
           "high_risk_shipments", "recent_shipments", "daily_digest", "regional_report", "warehouse_ranking",
           "top_delay_warehouses", "top_sla_warehouses"}


def job_for(name):
    return getattr(jobs, name, None) or getattr(streams, name)


def check(spark, data_dir, name):
    df = job_for(name)(spark, data_dir)
    columns, got = spark_rows(df, IGNORED.get(name, ()))
    want_pdf = duck(data_dir).execute(REFERENCE[name]).df()
    assert list(want_pdf.columns) == columns
    want = rows_of(want_pdf, columns, IGNORED.get(name, ()))
    assert_same_rows(got, want, ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference_sql(spark, medium_dir, name):
    check(spark, medium_dir, name)


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    check(spark, odd_dir, name)
