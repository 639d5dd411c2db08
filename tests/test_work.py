"""Test that jobs avoid redundant scans and keep reads and shuffles proportional to input size."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from duebook.layouts import LAYOUTS
from duebook.operators.obligations import clean_obligations
from duebook.plans.etl import run_etl
from duebook.queries import audits, deliveries, history
from duebook.sources.tables import stream_table
from duebook.streaming import payments, scores, sessions
from tests.books import (
    make_arrow_table,
    generate_edge_case_tables,
    make_raw_df,
    write_raw_tables,
)
from tests.work import recorded


def test_etl_parses_each_extract_once(spread_spark, odd_extracts, tmp_path):
    with recorded(spread_spark, tmp_path) as metrics:
        run_etl(spread_spark, odd_extracts, str(tmp_path / "out"))
    for layout in LAYOUTS:
        with open(f"{odd_extracts}/{layout.file_name}", "rb") as extract_file:
            assert (
                metrics.rows_read(layout.file_name) == len(extract_file.readlines()) + 1
            )


@pytest.mark.parametrize(
    ("query", "passes"),
    [
        (deliveries.enrich_deliveries, {"extract_lines": 2}),
        (
            history.backfill_monthly_cuts,
            {"obligation_history": 2, "payments": 1, "phones": 1},
        ),
    ],
)
def test_raw_tables_are_scanned_at_most_twice(
    spread_spark, odd_dir, tmp_path, query, passes
):
    with recorded(spread_spark, tmp_path) as metrics:
        query(spread_spark, odd_dir).collect()
    tables = generate_edge_case_tables()
    for name, expected_scans in passes.items():
        assert metrics.rows_read(f"{name}.parquet") == expected_scans * len(
            tables[name]
        )


def test_very_long_keys_are_matched_without_a_large_shuffle(spread_spark, tmp_path):
    known_key, mistyped_key = (
        "1234567890" * 1000 + digit + "9" * 9999 for digit in "56"
    )
    data_dir = write_raw_tables(
        tmp_path / "book",
        obligations=[{"row_id": 1, "obligacion": known_key}],
        payments=[{"cuenta": mistyped_key, "pagos": "5", "estado_pago": "APROBADO"}],
    )
    with recorded(spread_spark, tmp_path) as metrics:
        rows = audits.orphan_match_suggestions(spread_spark, data_dir).collect()
    assert rows == [(mistyped_key, known_key, "ONE_DIGIT", 5.0, 1)]
    assert metrics.shuffled_bytes < 2_000_000


@pytest.mark.parametrize(
    ("source", "build"),
    [
        ("obligation_history", scores.live_scores),
        ("payments", sessions.live_sessions),
        ("payments", payments.live_compliance),
    ],
)
def test_single_row_micro_batch_avoids_full_table_scan(spark, tmp_path, source, build):
    def make_row(row_id):
        return {
            **dict.fromkeys(
                ["identificacion", "obligacion", "cuenta"], str(row_id % 2000)
            ),
            **dict.fromkeys(
                ["saldo_capital_mes", "pago_minimo", "dias_mora", "pagos"], "1"
            ),
            "row_id": row_id,
            "estado_pago": "APROBADO",
            "fecha_corte": date(2025, 1, 31),
            "fecha_pago": datetime(2025, 2, 1),
        }

    input_dir = tmp_path / f"{source}.parquet"
    rows = list(map(make_row, range(2000)))
    input_dir.mkdir()
    obligations_df = clean_obligations(make_raw_df(spark, "obligations", rows))
    static_dfs = [obligations_df] if build is payments.live_compliance else []
    table = build(stream_table(spark, str(tmp_path), source), *static_dfs)
    pq.write_table(make_arrow_table(source, rows), input_dir / "many.parquet")
    assert table.catch_up(str(tmp_path / "live")).count() == 2000

    pq.write_table(
        make_arrow_table(source, [make_row(2000)]), input_dir / "one.parquet"
    )
    with recorded(spark, tmp_path) as metrics:
        table.catch_up(str(tmp_path / "live"))
    assert 1 < metrics.rows_read() < 2000 / 4
