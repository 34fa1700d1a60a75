"""The command-line runner, and scoring with a saved delay model."""

from __future__ import annotations

from cargolens.__main__ import main
from cargolens.operators import model, state
from cargolens.plans import jobs
from cargolens.sources.tables import read_table
from compare import assert_same_rows, spark_rows


def test_cli_lists_jobs(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert "warehouse_health" in listed and "stream_etl" in listed


def test_cli_writes_a_job_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "ranking")
    main(["warehouse_ranking", small_dir, "--out", out, "--as-of", "2026-05-30T00:00:00Z"])
    written = spark.read.parquet(out)
    want = jobs.warehouse_ranking(spark, small_dir, as_of="2026-05-30T00:00:00Z")
    assert_same_rows(spark_rows(written)[1], spark_rows(want)[1])


def test_saved_model_scores_new_shipments(spark, small_dir, tmp_path):
    path = str(tmp_path / "model")
    scored = jobs.delay_classifier(spark, small_dir, model_dir=path)
    shipments = state.upsert_shipments(read_table(spark, small_dir, "shipment_events"))
    again = model.score_new_shipments(model.load_delay_model(path), shipments,
                                      read_table(spark, small_dir, "warehouses"))
    assert_same_rows(spark_rows(again)[1], spark_rows(scored)[1])
