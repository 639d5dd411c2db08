"""Test the month-end run, recovery from interruptions, and scoring with the saved model."""

import logging

import pytest

from duebook.plans import etl, monthly, training
from duebook.plans.etl import ExportValidationError
from duebook.reporting import read_result
from duebook.sources.exports import export_path
from tests.support import assert_same_rows, run_sql


def stop(*arguments):
    raise InterruptedError


def test_interrupted_run_resumes_without_repeating_completed_steps(
    spark, odd_dir, odd_extracts, tmp_path, monkeypatch, caplog
):
    def run_pipeline():
        return monthly.run_month(spark, odd_extracts, str(tmp_path)).first()

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(monthly, "check_row_count", stop)
        run_pipeline()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(training, "fit_logistic", stop)
        run_pipeline()
    monkeypatch.setattr(monthly, "publish_portfolio", stop)
    with caplog.at_level(logging.INFO, "duebook"):
        summary = run_pipeline()
    monkeypatch.setattr(monthly, "run_training", stop)
    assert run_pipeline() == summary

    expected_sql = """
        SELECT count(*), sum(target_pago), count(num_fijos), count(*) FILTER (complete),
               sum(total_pagos)
        FROM {portfolio} LEFT JOIN {contacts} USING (identificacion)
    """
    assert summary[:5] == run_sql(expected_sql, odd_dir).fetchone()
    for title in (
        "rows_set_aside",
        "First rows",
        "Labels",
        "Confusion matrix",
        "precision",
    ):
        assert title in caplog.text

    model_dir = str(tmp_path / "model")
    predictions_df = read_result(spark, model_dir, "predictions")
    test_pdf = predictions_df.where("split_name = 'test'").toPandas()
    confusion_counts = [
        sum((test_pdf.target_pago == y) & (test_pdf.prediction == p))
        for y in (0, 1)
        for p in (0, 1)
    ]
    split_counts = (
        summary.complete_rows - len(test_pdf),
        len(test_pdf),
        test_pdf.target_pago.sum(),
    )
    assert summary[5:] == (*split_counts, *confusion_counts, test_pdf.test_auc[0])

    rescored_df = training.score_export(
        spark, export_path(str(tmp_path), "pipe"), model_dir
    )
    columns = ["row_id", "probability", "prediction"]
    assert rescored_df.count() == summary.obligation_rows
    complete_df = rescored_df.select(columns).dropna()
    assert_same_rows(complete_df.collect(), predictions_df.select(columns).collect())


def test_export_row_count_mismatch_prevents_training(
    spark, odd_extracts, tmp_path, monkeypatch
):
    enrich = etl.enrich_portfolio
    monkeypatch.setattr(
        etl, "enrich_portfolio", lambda *args: enrich(*args).where("row_id != 0")
    )
    with pytest.raises(ExportValidationError, match="199 rows for 200 obligations"):
        monthly.run_month(spark, odd_extracts, str(tmp_path))
    assert not (tmp_path / "model").exists()
