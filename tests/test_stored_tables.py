"""Tests that stored tables apply changes idempotently and ignore incomplete writes."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from duebook.operators.frames import cast_decimals_to_double, create_small_dataframe
from duebook.plans import account_master, backfill, payment_loads
from duebook.queries.book import Book
from duebook.queries.sql import get_query_sql
from duebook.sources.versioned import DELETED, VersionedTable
from tests.books import CUTOFF_DATES, make_raw_df
from tests.support import assert_matches_sql, assert_same_rows


def changes(spark, *rows):
    return create_small_dataframe(
        spark, rows, f"key string, value int, {DELETED} boolean"
    )


@pytest.mark.parametrize("max_changes", [0, 2, 24])
def test_upserts_insert_update_and_delete(spark, tmp_path, max_changes):
    table = VersionedTable(spark, str(tmp_path), ["key"], max_changes)
    table.upsert(
        "first", changes(spark, ("a", 1, False), (None, 1, False), ("never", 1, True))
    )
    table.upsert("second", changes(spark, ("a", 2, True), ("b", 2, False)))
    table.upsert("third", changes(spark, (None, 3, False), ("b", 3, False)))
    table.upsert("second", changes(spark, ("b", 9, False)))
    table.upsert("fourth", changes(spark, ("a", 4, False), ("b", 4, True)))

    assert_same_rows(table.read().collect(), [("a", 4), (None, 3)])
    assert_same_rows(table.read(through="third").collect(), [("b", 3), (None, 3)])
    assert_same_rows(table.read(before="second").collect(), [("a", 1), (None, 1)])
    snapshot_names = [
        version.name for version in table.versions() if version.kind != "changes"
    ]
    assert snapshot_names == ["first", "second", "third", "fourth"][:: max_changes + 1]


def test_compacts_only_buckets_over_max_changes_even_if_result_is_empty(
    spark, tmp_path
):
    table = VersionedTable(
        spark, str(tmp_path), ["key"], max_changes=1, bucket_by=["key"]
    )
    table.upsert("first", changes(spark, ("a", 1, False), ("b", 1, False)))
    table.upsert("second", changes(spark, ("a", 2, False)))
    table.upsert("third", changes(spark, ("a", 3, True), ("b", 3, False)))

    merged = table.versions()[-1]
    assert (
        merged.kind == "merged"
        and len(list(Path(merged.path).glob("rows/_bucket=*"))) == 1
    )
    assert table.read().collect() == [("b", 3)]
    assert table.read(touching=changes(spark, ("a", 0, False))).collect() == []


def test_incomplete_write_is_ignored_and_can_be_retried(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"])
    table.upsert("first", changes(spark, ("a", 1, False)))
    table.upsert("second", changes(spark, ("a", 2, False), ("b", 2, False)))
    Path(table.versions()[-1].path, "_SUCCESS").unlink()

    assert table.read().collect() == [("a", 1)]
    table.upsert("second", changes(spark, ("a", 3, False)))
    assert table.read().collect() == [("a", 3)]


def test_rejects_path_traversal_in_version_name(spark, tmp_path):
    with pytest.raises(ValueError, match="version name"):
        VersionedTable(spark, str(tmp_path), ["key"]).upsert("../x", changes(spark))


def test_incremental_loads_are_idempotent_and_match_full_rebuild(
    spark, odd_dir, tmp_path
):
    book = Book(spark, odd_dir)
    period = sum(
        (col("recibido_en") >= datetime(2025, m, 1)).cast("int") for m in (2, 4)
    )
    initial_df, spring_df, summer_df = (
        book.raw("payments").filter(period == n) for n in range(3)
    )

    table = payment_loads.get_compliance_table(spark, str(tmp_path))
    for load_name, load_df in [
        ("spring", spring_df),
        ("summer", summer_df),
        ("spring", spring_df),
    ]:
        payment_loads.initialize_compliance(table, book.raw("obligations"), initial_df)
        payment_loads.merge_payments(table, load_name, load_df)
    assert_matches_sql(
        cast_decimals_to_double(table.read()),
        get_query_sql("minimum_payment_compliance"),
        odd_dir,
    )


def test_account_master_tracks_changes_across_cutoff_dates(spark, tmp_path):
    january = date(2025, 1, 31)
    february = date(2025, 2, 28)
    march = date(2025, 3, 31)

    def make_snapshot_df(table_name, balances):
        rows = [
            dict(
                row_id=n,
                fecha_corte=january,
                obligacion=account,
                saldo_capital_mes=balance,
            )
            for n, (account, balance) in enumerate(balances.items())
        ]
        return make_raw_df(spark, table_name, rows)

    def collect_master_rows():
        columns = [
            "cuenta",
            "saldo_capital_mes",
            "merge_action",
            "first_cut",
            "previous_cut",
        ]
        return table.read().select(columns).orderBy("cuenta").collect()

    table = account_master.get_master_table(spark, str(tmp_path))
    account_master.initialize_master(
        table, make_snapshot_df("obligation_history", {"1": "1000", "2": "5", "3": "7"})
    )
    for _ in range(2):
        february_df = make_snapshot_df(
            "obligations", {"CX-01": "$ 1.000", "2": None, "4": "8"}
        )
        account_master.upsert_cut(table, february, february_df)
        assert collect_master_rows() == [
            ("1", 1000, "UNCHANGED", january, january),
            ("2", None, "UPDATED", january, january),
            ("3", 7, "CLOSED", january, january),
            ("4", 8, "INSERTED", None, None),
        ]

    account_master.upsert_cut(
        table, march, make_snapshot_df("obligations", {"2": None, "3": "6", "4": "8"})
    )
    assert collect_master_rows() == [
        ("1", 1000, "CLOSED", january, february),
        ("2", None, "UNCHANGED", january, february),
        ("3", 6, "UPDATED", january, january),
        ("4", 8, "UNCHANGED", february, february),
    ]
    with pytest.raises(ValueError, match="older than the master"):
        account_master.upsert_cut(table, date(2025, 3, 15), february_df)


def test_backfill_resumes_and_reruns_individual_partitions(
    spark, odd_dir, tmp_path, monkeypatch
):
    book = Book(spark, odd_dir)
    tables = [book.raw(name) for name in ("obligation_history", "payments", "phones")]
    mark_finished = backfill.mark_finished

    def run(**options):
        return backfill.run_backfill(*tables, str(tmp_path), **options)

    def list_partition_files():
        return [
            set(tmp_path.glob(f"fecha_corte={cutoff_date}/*.parquet"))
            for cutoff_date in CUTOFF_DATES
        ]

    def get_unchanged_flags(previous_files):
        return [
            before == after
            for before, after in zip(
                previous_files, list_partition_files(), strict=True
            )
        ]

    def fail_on_second_partition(session, partition_dir):
        if partition_dir.endswith(str(CUTOFF_DATES[1])):
            raise InterruptedError
        mark_finished(session, partition_dir)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(backfill, "mark_finished", fail_on_second_partition)
        run(cuts_per_pass=2)
    files_after_failure = list_partition_files()
    run()
    assert get_unchanged_flags(files_after_failure) == [
        True,
        False,
        False,
        False,
        False,
    ]

    files_after_resume = list_partition_files()
    rerun_df = run(first=CUTOFF_DATES[2], last=CUTOFF_DATES[2], rerun=True)
    assert {row.fecha_corte for row in rerun_df.collect()} == {CUTOFF_DATES[2]}
    result_df = run().drop("estado_cliente", "producto", "obligacion_num")
    assert get_unchanged_flags(files_after_resume) == [True, True, False, True, True]
    assert_matches_sql(
        cast_decimals_to_double(result_df),
        get_query_sql("backfill_monthly_cuts"),
        odd_dir,
    )
