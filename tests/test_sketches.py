"""Test sketch-based estimates against exact results."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import coalesce, col, when

from duebook.operators.obligations import AMOUNTS
from duebook.operators.sketches import PERCENTILES, find_heavy_hitters
from duebook.queries import audits, reports
from tests.support import run_sql


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    sql = """
        SELECT product_family, {double:saldo_capital_mes}, {double:pago_minimo}, {double:dias_mora}
        FROM {cleaned:obligations} JOIN {families} USING (row_id)
    """
    wide_pdf = run_sql(sql, data_dir).df().set_axis(["family", *AMOUNTS], axis=1)
    long_pdf = (
        pd.concat([wide_pdf, wide_pdf.assign(family="ALL")]).melt("family").dropna()
    )
    groups = {
        key: group.value.to_numpy()
        for key, group in long_pdf.groupby(["family", "variable"])
    }

    estimates = reports.approx_feature_quantiles(spark, data_dir).collect()
    expected_keys = [(*group, pct) for group in groups for pct in PERCENTILES]
    assert sorted(row[:3] for row in estimates) == expected_keys
    for family, feature, pct, value_count, estimate in estimates:
        values = groups[family, feature]
        assert value_count == len(values) and estimate in values
        assert (values <= estimate).sum() >= np.floor((pct / 100 - 0.001) * len(values))
        assert (values < estimate).sum() <= np.ceil((pct / 100 + 0.001) * len(values))


def test_approx_distinct_payers_are_within_tolerance_at_every_grouping_level(
    spark, data_dir
):
    expected_sql = """
        SELECT ['MONTH_CHANNEL', 'MONTH', 'CHANNEL', 'ALL'][grouping(month, canal) + 1],
               month, canal, count(*), count(DISTINCT cuenta)
        FROM (SELECT *, CAST(date_trunc('month', fecha_pago) AS DATE) AS month FROM {approved})
        WHERE cuenta IS NOT NULL AND pagos IS NOT NULL AND month IS NOT NULL
        GROUP BY CUBE (month, canal)
        HAVING count(*) > 0
    """
    exact = {row[:3]: row[3:] for row in run_sql(expected_sql, data_dir).fetchall()}
    estimates = reports.approx_distinct_payers(spark, data_dir).collect()
    assert Counter(row[:3] for row in estimates) == Counter(list(exact))
    for row in estimates:
        payment_count, account_count = exact[row[:3]]
        assert row.num_pagos == payment_count
        assert row.paying_accounts == pytest.approx(account_count, rel=0.03)


def test_heavy_hitters_are_detected_in_all_three_tables(spark, data_dir):
    expected_sql = """
        SELECT kind, key, count(*), sum(count(*)) OVER (PARTITION BY kind)
        FROM (
          SELECT 'ACCOUNT' AS kind, cuenta AS key FROM {notices}
          UNION ALL SELECT 'CUSTOMER', identificacion FROM {cleaned:obligations}
          UNION ALL SELECT 'PHONE', telefono_limpio FROM {valid_phones}
        )
        WHERE key IS NOT NULL
        GROUP BY kind, key
    """
    exact = {row[:2]: row[2:] for row in run_sql(expected_sql, data_dir).fetchall()}
    estimates = {
        row[:2]: row[2:] for row in audits.approx_heavy_keys(spark, data_dir).collect()
    }
    assert {
        key for key, (count, total) in exact.items() if count > 0.005 * total
    } <= set(estimates)
    for key, (estimate, total) in estimates.items():
        assert total == exact[key][1] and exact[key][0] >= 0.004 * total
        assert abs(estimate - exact[key][0]) <= 0.001 * total


def test_heavy_hitters_stay_accurate_when_sketch_capacity_is_exceeded(spark):
    per_mille = col("id") % 10_000 / 10
    key = when(per_mille < 5.1, "heavy").when(per_mille < 9, "light")
    df = spark.range(400_000, numPartitions=6).select(
        coalesce(key, col("id").cast("string"))
    )
    (heavy_hitter,) = find_heavy_hitters({"KEY": df}).collect()
    assert heavy_hitter.key_value == "heavy"
    assert abs(heavy_hitter.estimated_rows - 2_040) <= 400
