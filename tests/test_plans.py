"""Physical plans: no Python in the tasks, filters and projections reach the scans,
small lookups are broadcast."""

from __future__ import annotations

import inspect

import pytest

from cargolens.operators.conform import conform_shipments
from cargolens.plans import jobs

BATCH_JOBS = [n for n, f in inspect.getmembers(jobs, inspect.isfunction)
              if not n.startswith("_") and f.__module__ == jobs.__name__ and n not in ("job", "delay_classifier")]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_runs_in_tasks(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES), name


def test_time_filter_reaches_the_scan(spark, small_dir):
    text = plan_text(jobs.sla_summary(spark, small_dir))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThan(created_at," in text


def test_scan_reads_only_used_columns(spark, small_dir):
    text = plan_text(jobs.status_distribution(spark, small_dir))
    assert "ReadSchema: struct<event_seq:bigint,status:string,processed_at:timestamp>" in text


def test_capacity_lookup_is_broadcast(spark, small_dir):
    df = jobs.warehouse_ranking(spark, small_dir)
    df.collect()
    assert "BroadcastHashJoin" in plan_text(df)


def test_recent_questions_push_their_time_filter_to_the_scan(spark, small_dir):
    for job, column in ((jobs.volume_by_hour, "event_timestamp"), (jobs.daily_report, "event_timestamp"), (jobs.warehouse_ranking, "created_at")):
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert f"GreaterThan({column}," in plan
