"""Test compliance timestamps on hand-built payment timelines. All data is synthetic."""

from datetime import datetime

from duebook.queries import reports
from duebook.queries.sql import get_query_sql
from tests.books import write_raw_tables
from tests.support import assert_matches_sql


def day(day_of_month):
    return datetime(2025, 3, day_of_month)


def payment(account, amount, day_of_month):
    return dict(
        cuenta=account,
        pagos=amount,
        estado_pago="APROBADO",
        fecha_pago=day(day_of_month),
    )


def test_simultaneous_payments_are_netted_and_reversals_preserve_timestamps(
    spread_spark, tmp_path
):
    minimums = {1: "10", 2: "100", 3: "99,999999", 4: "1000", 5: "0"}
    obligations = [
        {"row_id": n, "obligacion": "5", "pago_minimo": m} for n, m in minimums.items()
    ]
    timeline = [("900", 1), ("-880", 1), ("50", 2), ("30", 3), ("-100", 4)]
    payments = [payment("5", amount, day_of_month) for amount, day_of_month in timeline]
    data_dir = write_raw_tables(tmp_path, obligations=obligations, payments=payments)

    assert sorted(reports.minimum_reached_at(spread_spark, data_dir).collect()) == [
        (1, "5", day(1), day(1), day(1)),
        (2, "5", day(1), day(2), None),
        (3, "5", day(1), day(2), day(3)),
        (4, "5", day(1), None, None),
    ]


def test_seventy_percent_boundary_matches_compliance_rule(spark, tmp_path):
    cents = range(1, 3000)
    obligations = [
        {"row_id": n, "obligacion": str(n), "pago_minimo": f"{n}e-2"} for n in cents
    ]
    payments = [payment(str(n), f"{7 * n}e-3", 1) for n in cents]
    data_dir = write_raw_tables(tmp_path, obligations=obligations, payments=payments)

    result_df = reports.minimum_reached_at(spark, data_dir)
    assert {row.partial_at for row in result_df.collect()} == {day(1), None}
    assert_matches_sql(result_df, get_query_sql("minimum_reached_at"), data_dir)
