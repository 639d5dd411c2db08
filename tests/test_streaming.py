"""Test that live tables converge to their batch results regardless of arrival order or batching."""

import random
from datetime import datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from duebook.layouts import PAYMENTS
from duebook.operators.frames import cast_decimals_to_double
from duebook.operators.obligations import AMOUNTS
from duebook.sources.extracts import stream_extract_lines
from duebook.sources.tables import stream_table
from duebook.sources.versioned import VersionedTable
from duebook.streaming import live_table, payments, phones
from tests.books import make_arrow_table, generate_edge_case_tables, write_extract
from tests.support import assert_matches_sql
from tests.work import recorded


def split_randomly(table_name, num_batches=3):
    rows = generate_edge_case_tables()[table_name]
    random.Random(6).shuffle(rows)
    return [rows[offset::num_batches] for offset in range(num_batches)]


def test_payment_attempts_are_deduplicated_by_raw_values_without_stream_state(
    spark, tmp_path
):
    def make_payment(pago_id, cuenta, pagos, estado_pago="APROBADO", day=2):
        fields = {
            "pago_id": pago_id,
            "cuenta": cuenta,
            "pagos": pagos,
            "estado_pago": estado_pago,
        }
        return {**fields, "recibido_en": datetime(2025, 1, day)}

    retained_rows, superseded_rows = zip(
        (make_payment(1, "10", "1"), make_payment(1, "009", "2")),
        (make_payment(2, "7", "10"), make_payment(2, "7", "$ 90")),
        (make_payment(3, "7", "s/d"), make_payment(3, "7", "5")),
        (make_payment(4, "7", "1", "NULL"), make_payment(4, "8", "2", "PENDIENTE")),
        (
            make_payment(None, "N/A", "1", "PENDIENTE"),
            make_payment(None, "8", "2", day=1),
        ),
    )
    for name, batches in {
        "early": (retained_rows, superseded_rows),
        "late": (superseded_rows, retained_rows),
    }.items():
        input_dir, output_dir = tmp_path / name / "payments.parquet", str(
            tmp_path / name / "live"
        )
        input_dir.mkdir(parents=True)
        table = payments.live_attempts(
            stream_table(spark, str(input_dir.parent), "payments")
        )
        for i, rows in enumerate(batches):
            pq.write_table(
                make_arrow_table("payments", list(rows)), input_dir / f"{i}.parquet"
            )
            query = table.start(output_dir)
            query.awaitTermination()
            assert not query.lastProgress.stateOperators
        assert {
            row[0]: row[1:]
            for row in table.read(output_dir).drop("recibido_en").collect()
        } == {
            1: ("10", 1, "APROBADO"),
            2: ("7", 10, "APROBADO"),
            3: ("7", None, "APROBADO"),
            4: ("7", 1, None),
            None: (None, 1, "PENDIENTE"),
        }


def test_stateful_stream_writes_one_file_per_bucket(spark, tmp_path):
    rows = [
        {"cuenta": str(n), "pagos": "1", "estado_pago": "APROBADO"} for n in range(1000)
    ]
    pq.write_table(make_arrow_table("payments", rows), tmp_path / "payments.parquet")
    table = payments.live_totals(stream_table(spark, str(tmp_path), "payments"))
    assert table.catch_up(str(tmp_path / "live")).count() == 1000
    bucket_dirs = tmp_path.glob("live/table/*/rows/_bucket=*")
    assert {len(list(bucket_dir.glob("*.parquet"))) for bucket_dir in bucket_dirs} == {
        1
    }


def test_streaming_totals_match_batch_after_restart(
    spread_spark, odd_dir, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "live")
    input_dir.mkdir()
    first_batch, *later_batches = split_randomly("payments")
    table = payments.stream_totals_from_files(
        stream_extract_lines(spread_spark, str(input_dir), 1)
    )

    def fail_before_write(self, version_name, changes_df):
        changes_df.collect()
        raise InterruptedError

    monkeypatch.setattr(
        live_table, "VersionedTable", partial(VersionedTable, max_changes=1)
    )
    assert table.catch_up(output_dir).isEmpty()
    write_extract(input_dir / "first.txt", PAYMENTS, first_batch)
    first_batch_totals = sorted(table.catch_up(output_dir).collect())
    for i, rows in enumerate(later_batches):
        write_extract(input_dir / f"later-{i}.txt", PAYMENTS, rows)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "upsert", fail_before_write)
        table.catch_up(output_dir)
    assert (
        first_batch_totals
        and sorted(table.read(output_dir).collect()) == first_batch_totals
    )

    expected_sql = """
        SELECT cuenta, {double:total_pagos} AS total_pagos, num_pagos,
               max(recibido_en) AS last_received
        FROM {totals} JOIN {approved} USING (cuenta)
        GROUP BY ALL
    """
    assert_matches_sql(
        cast_decimals_to_double(table.catch_up(output_dir)), expected_sql, odd_dir
    )


def test_every_payment_line_is_aggregated_or_reported_as_rejected(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "live")
    session = spark.newSession()
    input_dir.mkdir()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    header = "Pago Id|cuenta|pagos|estado_pago|canal|fecha_pago|recibido_en"
    valid_line = "1|7|1|APROBADO|WEB||2025-01-02 03:04:05"
    # Some of these lines are intentionally malformed.
    malformed_lines = {3: '2|7|"1|APROBADO', 5: f"{valid_line}|surplus"}
    files = {
        "large.txt": "\r\n".join([header, *[valid_line] * 1000, '3|7|"1\n"|APROBADO']),
        "damaged.txt": "\n".join(
            [header, *(malformed_lines.get(n, valid_line) for n in range(2, 102))]
        ),
        "headless.txt": valid_line,
    }
    for file_name, content in files.items():
        (input_dir / file_name).write_bytes(content.encode())

    table = payments.stream_totals_from_files(
        stream_extract_lines(session, str(input_dir))
    )
    with recorded(session, tmp_path) as metrics:
        totals_df = table.catch_up(output_dir)
    assert [row[:3] for row in totals_df.collect()] == [("7", 1001 + 98, 1001 + 98)]
    assert max(metrics.rows_by_task(str(input_dir))) < 120
    rejected_rows = session.read.parquet(f"{output_dir}/rejected/*/*").collect()
    assert sorted((row.file.rpartition("/")[2], *row[1:]) for row in rejected_rows) == [
        ("damaged.txt", 3, "UNCLOSED_QUOTE", malformed_lines[3]),
        ("damaged.txt", 5, "TOO_MANY_FIELDS", malformed_lines[5]),
        ("headless.txt", 1, "BAD_HEADER", valid_line),
    ]
