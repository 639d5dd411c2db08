"""Feature diagnostics: target leakage and drift detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    count_if,
    covar_pop,
    expr,
    first,
    lit,
    ln,
    stddev_pop,
    when,
    zip_with,
)

from duebook.functions.numbers import safe_divide
from duebook.models.metrics import roc_auc
from duebook.operators.frames import create_small_dataframe, fill_missing_groups
from duebook.operators.ordering import with_running_aggregate
from duebook.storage import checkpoint

_NUM_BINS = 10
# Additive smoothing for bin counts, to avoid log(0) on empty bins.
_SMOOTHING = 0.5


def check_target_leakage(
    df: DataFrame, features: Sequence[str], label_column: str
) -> DataFrame:
    """Measure how well each feature alone predicts the label. An ``auc`` near 0 or 1 signals leakage."""
    unpivoted = checkpoint(df.select(label_column, *features)).unpivot(
        label_column, list(features), "feature", "value"
    )
    value = col("value").cast("double")
    label = col(label_column)
    correlation = safe_divide(
        covar_pop(value, label), stddev_pop(value) * stddev_pop(label)
    )
    has_variance = (F.min(value) < F.max(value)) & (F.min(label) < F.max(label))
    feature_stats = (
        unpivoted.dropna()
        .groupBy("feature")
        .agg(
            F.count("*").alias("rows_used"),
            avg(when(label == 1, value)).alias("mean_paid"),
            avg(when(label == 0, value)).alias("mean_unpaid"),
            when(has_variance, correlation).alias("correlation"),
        )
    )
    feature_auc = roc_auc(unpivoted, "value", label_column, ["feature"]).select(
        "feature", "auc"
    )
    all_features = create_small_dataframe(
        df.sparkSession, zip(features), "feature string"
    )
    return fill_missing_groups(
        feature_stats.join(feature_auc, "feature"), all_features, ["rows_used"]
    )


def compute_decile_edges(df: DataFrame, features: Sequence[str]) -> dict[str, list]:
    """Return the nine exact deciles of each feature's non-null values, or ``[]`` if it has none."""
    unpivoted = df.unpivot([], list(features), "feature", "value").dropna()
    value_counts = checkpoint(unpivoted.groupBy("feature", "value").count())
    totals = value_counts.groupBy("feature").agg(F.sum("count").alias("size"))
    cumulative_counts = with_running_aggregate(
        value_counts,
        "through",
        F.sum,
        "count",
        partition_by=["feature"],
        order_by=["value"],
    )
    # The k-th decile is the first value whose cumulative count reaches k/10 of the total.
    deciles_crossed = expr(
        f"through * {_NUM_BINS} div size - (through - count) * {_NUM_BINS} div size"
    )
    decile_values = (
        cumulative_counts.join(broadcast(totals), "feature")
        .select("feature", "value", deciles_crossed.alias("deciles"))
        .filter(col("deciles") > 0)
    )
    edges = {name: [] for name in features}
    for feature, value, num_deciles in sorted(decile_values.collect()):
        edges[feature] += [value] * num_deciles
    return {
        name: feature_edges[: _NUM_BINS - 1] for name, feature_edges in edges.items()
    }


def feature_drift(snapshots: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the population stability index (PSI) for each feature and cutoff date.

    The earliest snapshot is the baseline. Its deciles define ten bins, with an eleventh for nulls.
    """
    baseline_date = snapshots.agg(F.min("fecha_corte")).first()[0]
    edges = compute_decile_edges(
        snapshots.filter(col("fecha_corte") == baseline_date), features
    )

    def assign_bin(feature: str) -> Column:
        value = col(feature)
        edges_below = sum(
            ((value > edge).cast("int") for edge in edges[feature]), lit(0)
        )
        return when(value.isNull(), _NUM_BINS).otherwise(edges_below).alias(feature)

    bin_counts = [
        count_if(col("bin") == bin_index) for bin_index in range(_NUM_BINS + 1)
    ]
    smoothed_total = F.count("*") + _SMOOTHING * len(bin_counts)
    histograms = (
        snapshots.select("fecha_corte", *map(assign_bin, features))
        .unpivot("fecha_corte", list(features), "feature", "bin")
        .groupBy("fecha_corte", "feature")
        .agg(
            F.count("*").alias("accounts"),
            bin_counts[_NUM_BINS].alias("null_values"),
            array(
                *((count + _SMOOTHING) / smoothed_total for count in bin_counts)
            ).alias("shares"),
        )
    )
    baseline_shares = first("shares").over(
        Window.partitionBy("feature").orderBy("fecha_corte")
    )
    psi_terms = zip_with(
        "shares",
        "base",
        lambda share, baseline: (share - baseline) * ln(share / baseline),
    )
    return (
        histograms.withColumn("base", baseline_shares)
        .withColumn("psi", aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term))
        .drop("shares", "base")
    )
