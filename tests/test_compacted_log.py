"""Jobs over the compacted event log: same results, no compaction shuffle."""

from __future__ import annotations

import pytest

from cargolens.plans import jobs
from compare import assert_same_rows, spark_rows

EVENT_ONLY_JOBS = ["status_distribution", "warehouse_analytics", "route_performance", "upsert_shipments",
                   "latest_shipment_state", "delay_enrichment", "shipment_kpis", "daily_report"]


@pytest.fixture(scope="module")
def compacted_dir(spark, medium_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("compacted"))
    jobs.dedupe_event_log(spark, medium_dir, output_dir=folder)
    return folder


@pytest.mark.parametrize("name", EVENT_ONLY_JOBS)
def test_same_rows_without_compaction(spark, medium_dir, compacted_dir, name):
    raw = getattr(jobs, name)(spark, medium_dir)
    compacted = getattr(jobs, name)(spark, compacted_dir)
    assert_same_rows(spark_rows(compacted)[1], spark_rows(raw)[1])
    plan = compacted._jdf.queryExecution().executedPlan().toString()
    assert "row_number()" not in plan
