"""Tests that CLI commands run their jobs with the given paths."""

import logging

import pytest

from duebook.cli import main
from duebook.operators.frames import cast_decimals_to_double
from duebook.plans.account_master import get_master_table
from duebook.plans.payment_loads import get_compliance_table
from duebook.queries.sql import get_query_sql
from duebook.sources.exports import read_portfolio
from duebook.sources.versioned import VersionedTable
from tests.support import assert_matches_sql, run_sql


@pytest.fixture
def run(spark, odd_dir, odd_extracts, tmp_path, caplog):
    # The CLI changes the library's log level; set it through caplog so that pytest restores it.
    caplog.set_level(logging.INFO, "duebook")
    paths = {"data": odd_dir, "extracts": odd_extracts, "out": tmp_path}
    return lambda command: main([arg.format(**paths) for arg in command.split()])


def test_etl_train_and_score(spark, run, odd_dir, tmp_path):
    run("etl --input {extracts} --output {out}")
    run("train --export {out}/portfolio_pipe --models {out}/models")
    run(
        "score --export {out}/portfolio_pipe --models {out}/models --output {out}/scores"
    )

    reference_sql = get_query_sql("enrich_tables")
    columns = [column[0] for column in run_sql(reference_sql, odd_dir).description]
    exported_df = read_portfolio(spark, str(tmp_path), "comma").select(columns)
    assert_matches_sql(cast_decimals_to_double(exported_df), reference_sql, odd_dir)
    assert spark.read.parquet(str(tmp_path / "scores")).count() == exported_df.count()


def test_merge_payments_is_idempotent(spark, run, tmp_path):
    common_args = "--table {out} --payments {extracts}/PAGOS.txt"
    run(f"start-compliance {common_args} --obligations {{extracts}}/EVOLUCION.txt")
    table = get_compliance_table(spark, str(tmp_path))
    initial_count = table.read().groupBy().sum("num_pagos").first()[0]
    for _ in range(2):
        run(f"merge-payments {common_args} --load july")
    assert table.read().groupBy().sum("num_pagos").first()[0] == 2 * initial_count > 0


def test_backfill_and_upsert_master(spark, run, odd_dir, tmp_path):
    run("backfill --data {data} --table {out}/history --first 2025-05-01")
    assert [path.name for path in tmp_path.glob("history/fecha*")] == [
        "fecha_corte=2025-05-31"
    ]

    run("upsert-master --data {data} --table {out}/master --cut 2025-06-30")
    master_df = (
        get_master_table(spark, str(tmp_path / "master")).read().drop("last_cut")
    )
    assert_matches_sql(
        cast_decimals_to_double(master_df),
        get_query_sql("upsert_account_master"),
        odd_dir,
    )


def test_stream_and_query(spark, run, odd_dir, tmp_path):
    run("stream compliance --data {data} --table {out}/live")
    sink_df = VersionedTable(spark, str(tmp_path / "live" / "table"), ["row_id"]).read()
    assert_matches_sql(
        cast_decimals_to_double(sink_df),
        get_query_sql("stream_minimum_compliance"),
        odd_dir,
    )

    run("query payment_totals --data {data} --output {out}/totals")
    totals_df = spark.read.parquet(str(tmp_path / "totals"))
    assert_matches_sql(totals_df, get_query_sql("payment_totals"), odd_dir)


def test_deliveries_and_watch_payments(spark, run, odd_dir, tmp_path):
    run("deliveries --data {data} --output {out}")
    expected_count = run_sql(
        "SELECT count(*) FROM {delivered_obligations}", odd_dir
    ).fetchone()[0]
    assert read_portfolio(spark, str(tmp_path)).count() == expected_count

    run("watch-payments --inbox {extracts}/PAGOS* --table {out}/live")
    sink_df = VersionedTable(spark, str(tmp_path / "live" / "table"), ["cuenta"]).read()
    totals_df = cast_decimals_to_double(sink_df.drop("last_received"))
    assert_matches_sql(totals_df, get_query_sql("payment_totals"), odd_dir)


def test_rejects_unknown_query(run):
    with pytest.raises(SystemExit):
        run("query no_such_query --data {data}")
