"""Test model metrics against hand-calculated values and brute-force references."""

import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col

from duebook.models import metrics
from duebook.models.diagnostics import compute_decile_edges
from duebook.models.features import OBLIGATION_PAYMENT_TASK
from duebook.models.scorecard import PAYMENT_SCORECARD
from duebook.operators.frames import create_small_dataframe
from duebook.queries import scores
from tests.support import assert_same_rows, pairwise_auc, run_sql


@pytest.fixture(scope="module")
def worked(spark):
    """Eight scored rows, including a cross-class tie and one at the threshold, plus a null."""
    rows = [(1, p) for p in (0.9, 0.6, 0.4)] + [
        (0, p) for p in (0.7, 0.6, 0.5, 0.2, 0.1)
    ]
    df = create_small_dataframe(
        spark, [*rows, (1, None)], "paid int, probability double"
    )
    return df.withColumn("prediction", (col("probability") > 0.5).cast("int"))


def test_confusion_matrix_and_report_match_hand_calculated_values(worked):
    counts_df = worked.agg(*metrics.confusion_counts("paid"))
    matrix_df = metrics.confusion_matrix(counts_df, "paid")
    assert_same_rows(matrix_df.collect(), [(0, 0, 3), (0, 1, 2), (1, 0, 1), (1, 1, 2)])
    expected_report = [
        ("0", 0.75, 0.6, 2 / 3, 5, 0.625),
        ("1", 0.5, 2 / 3, 4 / 7, 3, 0.625),
        ("macro", 0.625, 19 / 30, 13 / 21, 8, 0.625),
        ("weighted", 0.65625, 0.625, 53 / 84, 8, 0.625),
    ]
    assert_same_rows(
        metrics.classification_report(counts_df).collect(), expected_report
    )


def test_roc_auc_matches_hand_calculated_value(worked):
    assert_same_rows(
        metrics.roc_auc(worked, "probability", "paid").collect(), [(3, 5, 0.7)]
    )
    single_class_df = worked.where("paid = 1")
    assert metrics.roc_auc(single_class_df, "probability", "paid").collect() == [
        (3, 0, None)
    ]


def test_grouped_roc_auc_matches_pairwise_auc(spread_spark):
    rng = random.Random(2)
    rows = [
        (rng.choice("aaab"), rng.randrange(60), rng.randrange(2)) for _ in range(500)
    ]
    df = create_small_dataframe(spread_spark, rows, "name string, score int, paid int")
    aucs = dict(
        metrics.roc_auc(df, "score", "paid", ["name"]).select("name", "auc").collect()
    )
    groups = df.toPandas().groupby("name")
    assert aucs == pytest.approx(
        {name: pairwise_auc(g.score, g.paid) for name, g in groups}
    )


def test_probability_equal_to_threshold_is_classified_as_negative(spark):
    at_threshold = [pct / 100 for pct in range(101)]
    above_threshold = [float(np.nextafter(p, 1)) for p in at_threshold]
    rows = [(0, p) for p in at_threshold] + [(1, p) for p in above_threshold]
    scored_df = create_small_dataframe(spark, rows, "paid int, probability double")
    metrics_df = metrics.compute_threshold_metrics(scored_df, "paid")
    expected = [(pct, 101 - pct, 100 - pct, pct == 1) for pct in range(1, 100)]
    assert_same_rows(
        metrics_df.select("threshold_pct", "tp", "fp", "is_best").collect(), expected
    )


@pytest.mark.parametrize("book", ["sample_dir", "odd_dir"])
def test_approx_roc_curve_is_within_tolerance_of_exact_curve(spark, request, book):
    data_dir = request.getfixturevalue(book)
    scored_pdf = run_sql(
        "SELECT score, target_pago FROM {scored} WHERE complete", data_dir
    ).df()
    unpaid, paid = (
        group.score.to_numpy() for _, group in scored_pdf.groupby("target_pago")
    )
    thresholds = np.append(scored_pdf.score.unique(), -np.inf)[:, None]
    fpr = (unpaid > thresholds).mean(axis=1)
    tpr = (paid > thresholds).mean(axis=1)

    curve = sorted(scores.approx_roc_curve(spark, data_dir).collect())
    assert [point.fpr_pct for point in curve] == list(range(1, 101))
    assert curve[-1][1:] == (1.0, len(paid), len(unpaid))
    for point in curve:
        low, high = (
            tpr[fpr <= point.fpr_pct / 100 + offset].max() for offset in (-0.001, 0.001)
        )
        assert low <= point.tpr <= high


def test_roc_curve_is_empty_for_single_class(worked):
    assert metrics.roc_curve(worked.where("paid = 0"), "probability", "paid").isEmpty()


def test_scorecard_points_preserve_differences_below_double_precision(spark):
    schema = ", ".join(
        f"{name} decimal(34,6)" for name in OBLIGATION_PAYMENT_TASK.features
    )
    epsilon = Decimal("0.000001")
    rows = [(0, 0, 240, 0), (0, 0, 240, -epsilon), (0, 0, 0, 0), (0, 0, 0, epsilon)]
    at_threshold, above_threshold, higher, lower = PAYMENT_SCORECARD.apply(
        create_small_dataframe(spark, [map(Decimal, row) for row in rows], schema)
    ).collect()
    assert (at_threshold.score, at_threshold.probability, at_threshold.prediction) == (
        0,
        0.5,
        0,
    )
    assert above_threshold.prediction == 1
    assert lower.points < higher.points and lower.score == higher.score == 1.2


def test_decile_edges_repeat_for_low_cardinality_columns(spark):
    df = create_small_dataframe(
        spark, [(5, None), (7, None), (9, None)], "few int, none int"
    )
    assert compute_decile_edges(df, ["few", "none"]) == {
        "few": [5, 5, 5, 7, 7, 7, 9, 9, 9],
        "none": [],
    }
