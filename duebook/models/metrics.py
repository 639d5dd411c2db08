"""Evaluation metrics for binary classification. All metrics are unweighted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    percentile_approx,
    rint,
    row_number,
    size,
    struct,
    when,
)

from duebook.functions.business import ALL
from duebook.functions.numbers import zero_if_null, safe_divide, sum_or_zero
from duebook.operators.frames import create_small_dataframe, fill_missing_groups
from duebook.operators.ordering import (
    RANGE_PARTITION_ID,
    one_slice_per_task,
    with_range_partition_id,
    with_ntile,
)
from duebook.storage import checkpoint

# The cells of the confusion matrix, as (label, prediction).
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def confusion_counts(label_col: str) -> list[Column]:
    """Return ``tn``, ``fp``, ``fn`` and ``tp`` aggregates, ignoring null predictions."""
    return [
        count_if((col(label_col) == actual) & (col("prediction") == predicted)).alias(
            cell
        )
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def confusion_matrix(counts_df: DataFrame, label_col: str) -> DataFrame:
    """Unpivot a row of ``confusion_counts`` into four rows, by actual and predicted class."""
    cells = (
        struct(
            lit(actual).alias(label_col),
            lit(predicted).alias("prediction"),
            col(cell).alias("obligation_rows"),
        )
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return counts_df.select(inline(array(*cells)))


def classification_report(counts_df: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and support from ``confusion_counts``.

    Returns one row per class, plus the macro and weighted averages.
    """
    columns = ["report_row", "precision", "recall", "f1", "support", "accuracy"]
    return classification_report_with_counts(counts_df).select(columns)


def classification_report_with_counts(counts_df: DataFrame) -> DataFrame:
    """Return the ``classification_report`` with counts of 0 and 1 predictions for each row."""
    tn, fp, fn, tp = map(col, CONFUSION_CELLS)
    negatives, positives = tn + fp, fn + tp
    total = negatives + positives
    neg_metrics = _class_metrics(tn, fn, fp)
    pos_metrics = _class_metrics(tp, fp, fn)
    macro = {name: (neg_metrics[name] + pos_metrics[name]) / 2 for name in neg_metrics}
    weighted = {
        name: _ratio_or_zero(
            neg_metrics[name] * negatives + pos_metrics[name] * positives, total
        )
        for name in neg_metrics
    }

    def build_report_row(
        title: str, metrics: dict[str, Column], predicted_0: Column, predicted_1: Column
    ) -> Column:
        return struct(
            lit(title).alias("report_row"),
            (predicted_0 + predicted_1).alias("support"),
            predicted_0.alias("predicted_0"),
            predicted_1.alias("predicted_1"),
            *(value.alias(name) for name, value in metrics.items()),
        )

    report_rows = array(
        build_report_row("0", neg_metrics, tn, fp),
        build_report_row("1", pos_metrics, fn, tp),
        build_report_row("macro", macro, tn + fn, fp + tp),
        build_report_row("weighted", weighted, tn + fn, fp + tp),
    )
    return counts_df.select(
        inline(report_rows), _ratio_or_zero(tn + tp, total).alias("accuracy")
    )


def roc_auc(
    scored_df: DataFrame, score_col: str, label_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ROC AUC per group, or null if a class is absent.

    AUC is the fraction of (positive, negative) pairs in which the positive scores higher, with ties
    counting half. To avoid materialising the pairs, rows are counted per distinct score and
    range-partitioned by score. Concordant pairs are counted within each partition, then added to
    the pairs between its positives and the negatives in all lower partitions.
    """
    positives = col("positives")
    negatives = col("negatives")

    def count_preceding_negatives(
        partition_by: Sequence[str], *order_by: Column | str
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return (
            F.sum(negatives).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - negatives
        )

    def sum_counts(df: DataFrame, *keys: str) -> DataFrame:
        measures = (
            sum_or_zero(name).alias(name) for name in ("positives", "negatives", "wins")
        )
        return df.groupBy(*keys).agg(*measures)

    score_counts = (
        scored_df.groupBy(*group_cols, score_col)
        .agg(*_class_counts(label_col))
        .dropna(subset=score_col)
    )
    partitioned_df = one_slice_per_task(
        with_range_partition_id(score_counts, *group_cols, score_col)
    )
    # Decimal comparisons are slow, so sort as doubles and use the exact score only to break ties.
    negatives_below = count_preceding_negatives(
        [*group_cols, RANGE_PARTITION_ID], col(score_col).cast("double"), score_col
    )
    partition_totals = sum_counts(
        partitioned_df.withColumn(
            "wins", positives * (negatives_below + negatives / 2)
        ),
        *group_cols,
        RANGE_PARTITION_ID,
    )
    cross_partition_pairs = positives.cast("double") * count_preceding_negatives(
        group_cols, RANGE_PARTITION_ID
    )
    group_totals = sum_counts(
        partition_totals.withColumn("wins", col("wins") + cross_partition_pairs),
        *group_cols,
    )
    auc = safe_divide(col("wins"), positives.cast("double") * negatives)
    return group_totals.select(*group_cols, positives, negatives, auc.alias("auc"))


def roc_auc_with_total(
    scored_df: DataFrame, score_col: str, label_col: str, group_col: str
) -> DataFrame:
    """Compute ``roc_auc`` per value of the string column ``group_col``, plus an ``ALL`` total."""
    exploded_df = scored_df.withColumn(group_col, explode(array(group_col, lit(ALL))))
    total_group_df = create_small_dataframe(
        scored_df.sparkSession, [(ALL,)], f"{group_col} string"
    )
    auc_df = roc_auc(exploded_df, score_col, label_col, [group_col])
    return fill_missing_groups(auc_df, total_group_df, ["positives", "negatives"])


def compute_threshold_metrics(scored_df: DataFrame, label_col: str) -> DataFrame:
    """Compute metrics at each ``probability`` threshold from 1% to 99% and flag the best by F1.

    A single scan buckets rows by the highest threshold they strictly exceed. The remaining steps
    run on that histogram of about 100 rows.
    """
    probability = col("probability")
    nearest_pct = rint(probability * 100)
    threshold_bucket = (
        nearest_pct - (probability <= nearest_pct / 100).cast("int")
    ).cast("int")
    histogram = (
        scored_df.groupBy(threshold_bucket.alias("threshold_pct"))
        .agg(*_class_counts(label_col))
        .dropna(subset="threshold_pct")
    )
    thresholds = create_small_dataframe(
        scored_df.sparkSession, zip(range(1, 100)), "threshold_pct int"
    )

    threshold_window = Window.orderBy("threshold_pct")
    predicted_positive_window = threshold_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    predicted_negative_window = threshold_window.rowsBetween(
        Window.unboundedPreceding, -1
    )
    f1_rank_window = Window.orderBy(desc("f1"), "threshold_pct")
    return (
        fill_missing_groups(histogram, thresholds, ["positives", "negatives"])
        .select(
            "threshold_pct",
            F.sum("positives").over(predicted_positive_window).alias("tp"),
            F.sum("negatives").over(predicted_positive_window).alias("fp"),
            zero_if_null(F.sum("positives").over(predicted_negative_window)).alias(
                "fn"
            ),
            zero_if_null(F.sum("negatives").over(predicted_negative_window)).alias(
                "tn"
            ),
        )
        .filter(col("threshold_pct") >= 1)
        .withColumns(_class_metrics(col("tp"), col("fp"), col("fn")))
        .withColumn("is_best", row_number().over(f1_rank_window) == 1)
    )


def gains_by_decile(
    scored_df: DataFrame, score_col: str, label_col: str, key_col: str = "row_id"
) -> DataFrame:
    """Compute paid counts, lift and mean ``probability`` per score decile, highest scores first."""
    required_cols = dict.fromkeys([key_col, score_col, label_col, "probability"])
    valid_df = scored_df.select(*required_cols).dropna(subset=score_col)
    deciles = (
        with_ntile(valid_df, "decile", 10, desc(score_col), key_col)
        .groupBy("decile")
        .agg(
            count("*").alias("obligation_rows"),
            F.sum(label_col).alias("paid_rows"),
            avg(label_col).alias("paid_rate"),
            avg("probability").alias("mean_probability"),
        )
    )
    global_window = Window.partitionBy()
    total_paid = F.sum("paid_rows").over(global_window)
    cumulative_paid = F.sum("paid_rows").over(global_window.orderBy("decile"))
    return deciles.withColumns(
        {
            "lift": safe_divide(
                col("paid_rate"),
                total_paid / F.sum("obligation_rows").over(global_window),
            ),
            "cumulative_capture": safe_divide(cumulative_paid, total_paid),
        }
    )


def roc_curve(
    scored_df: DataFrame, score_col: str, label_col: str, accuracy: int = 10_000
) -> DataFrame:
    """Compute the true-positive rate at false-positive rates from 1% to 100%.

    Thresholds are approximate percentiles of the negative-class scores, which avoids a sort and
    keeps each false-positive rate accurate to 1 / accuracy. Returns no rows if a class is absent.
    """
    score = col(score_col)
    valid_df = checkpoint(scored_df.select(score.cast("double"), label_col).dropna())
    # Subtract an epsilon so floating-point error does not round up a rank such as 0.07 * 100.
    percentiles = [pct / 100 - 1e-12 for pct in range(99, 0, -1)]
    thresholds_expr = percentile_approx(
        when(col(label_col) == 0, score), percentiles, accuracy
    )
    positives, negatives, thresholds = valid_df.agg(
        *_class_counts(label_col), thresholds_expr
    ).first()

    points = []
    if positives and negatives:
        min_fpr_pct = (
            size(F.filter(lit(thresholds), lambda threshold: score <= threshold)) + 1
        )
        positives_by_fpr = dict(
            valid_df.filter(col(label_col) == 1).groupBy(min_fpr_pct).count().collect()
        )
        true_positives = 0
        for pct in range(1, 101):
            true_positives += positives_by_fpr.get(pct, 0)
            points.append((pct, true_positives / positives, positives, negatives))
    schema = "fpr_pct int, tpr double, positives bigint, negatives bigint"
    return create_small_dataframe(scored_df.sparkSession, points, schema)


def _class_counts(label_col: str) -> list[Column]:
    return [
        count_if(col(label_col) == 1).alias("positives"),
        count_if(col(label_col) == 0).alias("negatives"),
    ]


def _class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": _ratio_or_zero(tp, tp + fp),
        "recall": _ratio_or_zero(tp, tp + fn),
        "f1": _ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def _ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return zero_if_null(safe_divide(numerator, denominator))
