"""Single-pass approximate aggregations using mergeable sketches of bounded size."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from duebook.functions.business import ALL
from duebook.operators.frames import (
    cast_decimals_to_double,
    filter_without_pushdown,
    union_all,
)
from duebook.operators.obligations import AMOUNTS, with_product_family
from duebook.operators.recoveries import payment_month

PERCENTILES = (1, 25, 50, 75, 90, 99)


def estimate_feature_quantiles(
    obligations: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 5_000,
) -> DataFrame:
    """Estimate amount quantiles per product family and overall, with rank error <= 1 / accuracy."""
    feature_values = (
        cast_decimals_to_double(with_product_family(obligations))
        .unpivot("product_family", list(AMOUNTS), "feature", "value")
        .withColumn("product_family", explode(array("product_family", lit(ALL))))
    )
    estimates = percentile_approx("value", [pct / 100 for pct in percentiles], accuracy)
    return (
        feature_values.groupBy("product_family", "feature")
        .agg(count("value").alias("value_count"), estimates.alias("estimate"))
        .withColumn("pct", lit(list(percentiles)))
        .withColumn("quantile", explode(arrays_zip("pct", "estimate")))
        .select(
            "product_family",
            "feature",
            "quantile.pct",
            "value_count",
            "quantile.estimate",
        )
    )


def estimate_distinct_payers(
    approved_payments: DataFrame, lg_config_k: int = 14
) -> DataFrame:
    """Estimate distinct paying accounts by month and channel, with subtotals and a grand total.

    HyperLogLog sketches are built once at the finest grain and merged for the coarser grains.
    The default sketch size has a standard error of 0.8%.
    """
    sketches = (
        filter_without_pushdown(
            approved_payments, col("pagos").isNotNull() & col("cuenta").isNotNull()
        )
        .filter(col("fecha_pago").isNotNull())
        .groupBy(payment_month(), "canal")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("cuenta", lg_config_k).alias("accounts"),
        )
    )
    grain = lit(["MONTH_CHANNEL", "MONTH", "CHANNEL", ALL])[grouping_id()]
    return (
        sketches.cube("payment_month", "canal")
        .agg(
            grain.alias("grain"),
            F.sum("rows").alias("num_pagos"),
            hll_sketch_estimate(hll_union_agg("accounts")).alias("paying_accounts"),
        )
        .select("grain", "payment_month", "canal", "num_pagos", "paying_accounts")
    )


def find_heavy_hitters(
    keys_by_kind: Mapping[str, DataFrame], min_share: float = 0.005
) -> DataFrame:
    """Find the values that exceed ``min_share`` of the non-null rows in each single-column table.

    The frequent-items sketch is sized for an error below 0.1 * min_share, and the cutoff is lowered
    by that margin, so no heavy hitter is missed and no key below 0.8 * min_share is reported.
    """
    cutoff = 0.9 * min_share
    keys = union_all(
        df.toDF("key").dropna().withColumn("key_kind", lit(kind))
        for kind, df in keys_by_kind.items()
    )
    frequent_items = expr(
        f"approx_top_k(key, {math.ceil(1 / cutoff)}, {math.ceil(40 / min_share)})"
    )
    return (
        keys.groupBy("key_kind")
        .agg(frequent_items.alias("frequent"), count("*").alias("total_rows"))
        .select(
            "key_kind",
            inline("frequent").alias("key_value", "estimated_rows"),
            "total_rows",
        )
        .filter(col("estimated_rows") > cutoff * col("total_rows"))
    )
