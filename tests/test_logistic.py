"""Tests for data splits, scaling and logistic regression, using a Newton solver as the reference."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from duebook.models.features import OBLIGATION_PAYMENT_TASK, Task
from duebook.models.logistic import LogisticModel, fit_logistic
from duebook.models.scaling import scale_and_weight
from duebook.models.splits import (
    stratified_folds,
    stratified_split,
    compute_train_sizes,
)
from duebook.operators.frames import create_small_dataframe
from duebook.queries import features, training
from duebook.queries.sql import get_query_sql
from duebook.reporting import read_result
from tests.support import (
    NewtonLogisticRegression,
    assert_reports_match_predictions,
    pairwise_auc,
    run_sql,
)

TOY_TASK = Task(("id",), ("x", "constant"), "paid")


def make_toy_df(spark, num_rows, num_positives):
    paid = (col("id") < num_positives).cast("int")
    columns = {"x": col("id") % 7, "constant": lit(0.1), "paid": paid}
    return spark.range(num_rows).withColumns(columns)


def join_features(result_df, data_dir):
    """Convert a result to pandas and join it one-to-one to the features of complete obligations."""
    inputs_pdf = run_sql(get_query_sql("model_input"), data_dir).df().query("complete")
    result_pdf = result_df.toPandas()
    joined_pdf = result_pdf.merge(
        inputs_pdf, on=["row_id", "target_pago"], validate="1:1"
    )
    assert len(joined_pdf) == len(result_pdf) == len(inputs_pdf)
    return joined_pdf


def assert_exact_holdout(scored_pdf, feature_names, label_col):
    train_pdf = scored_pdf.query("split_name == 'train'")
    test_pdf = scored_pdf.query("split_name == 'test'")
    assert len(test_pdf) == -(-3 * len(scored_pdf) // 10)
    expected_probs = NewtonLogisticRegression(
        train_pdf, feature_names, label_col
    ).probability(scored_pdf)
    np.testing.assert_allclose(scored_pdf.probability, expected_probs, atol=1e-4)
    assert (scored_pdf.prediction == (scored_pdf.probability > 0.5)).all()
    np.testing.assert_allclose(
        scored_pdf.test_auc, pairwise_auc(test_pdf.probability, test_pdf[label_col])
    )


def test_train_sizes_use_largest_remainder_method():
    assert compute_train_sizes((88, 12)) == (62, 8)
    for class_sizes in ((a, b) for a in range(2, 40) for b in range(2, 40)):
        num_rows = sum(class_sizes)
        train_size = 7 * num_rows // 10
        (neg_count, neg_remainder), (pos_count, pos_remainder) = (
            divmod(train_size * size, num_rows) for size in class_sizes
        )
        unallocated = train_size - neg_count - pos_count
        expected = (
            (neg_count + unallocated, pos_count)
            if neg_remainder >= pos_remainder
            else (neg_count, pos_count + unallocated)
        )
        assert compute_train_sizes(class_sizes) == expected


def test_split_has_exact_sizes_and_depends_only_on_keys_and_seed(spark, spread_spark):
    def run_split(df, **options):
        return (
            stratified_split(df, TOY_TASK, **options)
            .toPandas()
            .set_index("id")
            .sort_index()
        )

    baseline_pdf = run_split(make_toy_df(spark, 100, 12))
    sizes = baseline_pdf.groupby(["split_name", "paid"]).size().to_dict()
    assert sizes == {("train", 0): 62, ("train", 1): 8, ("test", 0): 26, ("test", 1): 4}
    assert baseline_pdf.equals(
        run_split(make_toy_df(spread_spark, 100, 12).repartition(7))
    )
    assert not baseline_pdf.equals(run_split(make_toy_df(spark, 100, 12), seed=1))


def test_split_is_uncorrelated_with_row_order_and_features(spark, sample_dir):
    split_pdf = join_features(features.stratified_split(spark, sample_dir), sample_dir)
    ranks = split_pdf[["row_id", *OBLIGATION_PAYMENT_TASK.features]].rank()
    assert ranks.corrwith(split_pdf.split_name == "test").abs().max() < 4 / np.sqrt(
        len(split_pdf)
    )


@pytest.mark.parametrize(
    ("step", "positives"),
    [(fit_logistic, 0), (stratified_split, 1), (stratified_folds, 4)],
)
def test_class_with_too_few_rows_raises(spark, step, positives):
    with pytest.raises(ValueError, match=f"at least {positives + 1} rows"):
        step(make_toy_df(spark, 20, positives), TOY_TASK)


def test_scaling_uses_population_stddev_and_unit_scale_for_constants(spread_spark):
    rows = [(n, x, 0.1, int(x > 5)) for n, x in enumerate([2, 4, 4, 4, 5, 5, 7, 9])]
    examples_df = create_small_dataframe(
        spread_spark, rows, "id int, x int, constant double, paid int"
    )
    scaled_df, scaler = scale_and_weight(examples_df.repartition(3), TOY_TASK)
    assert scaler.means == pytest.approx({"x": 5, "constant": 0.1})
    assert scaler.scales == pytest.approx({"x": 2, "constant": 1})
    first, *_, last = sorted(scaled_df.collect())
    assert tuple(first) == pytest.approx((0, 0, -1.5, 0, 2 / 3))
    assert tuple(last) == pytest.approx((7, 1, 2, 0, 2))


def test_fit_converges_with_separable_classes_and_constant_feature(spark):
    train_df = make_toy_df(spark, 40, 6).withColumn("x", col("id"))
    model = fit_logistic(train_df, TOY_TASK)
    reference = NewtonLogisticRegression(
        train_df.toPandas(), TOY_TASK.features, TOY_TASK.label
    )
    terms = [*model.coefficients.values(), model.intercept]
    np.testing.assert_allclose(terms, reference.terms, atol=1e-6)
    assert LogisticModel.from_frame(model.to_frame(spark)) == model


@pytest.mark.parametrize("book", ["sample_dir", "odd_dir"])
def test_fitted_coefficients_match_reference(spark, request, book):
    data_dir = request.getfixturevalue(book)
    inputs_pdf = run_sql(get_query_sql("model_input"), data_dir).df().query("complete")
    reference = NewtonLogisticRegression(
        inputs_pdf, OBLIGATION_PAYMENT_TASK.features, "target_pago"
    )
    terms_pdf = training.fit_logistic(spark, data_dir).toPandas()
    assert list(terms_pdf.term) == [*OBLIGATION_PAYMENT_TASK.features, "intercept"]
    np.testing.assert_allclose(terms_pdf.coefficient, reference.terms, atol=1e-6)
    np.testing.assert_allclose(terms_pdf.feature_mean, [*reference.means, np.nan])
    np.testing.assert_allclose(terms_pdf.feature_scale, [*reference.scales, np.nan])


@pytest.mark.parametrize("book", ["sample_dir", "odd_dir"])
def test_payment_model_is_fitted_on_training_split_only(spark, request, book, tmp_path):
    data_dir = request.getfixturevalue(book)
    scored_pdf = join_features(
        training.payment_propensity(spark, data_dir, str(tmp_path)), data_dir
    )
    assert_exact_holdout(scored_pdf, OBLIGATION_PAYMENT_TASK.features, "target_pago")
    split_df = features.stratified_split(spark, data_dir).select("row_id", "split_name")
    assert dict(zip(scored_pdf.row_id, scored_pdf.split_name)) == dict(
        split_df.collect()
    )

    assert_reports_match_predictions(
        spark, str(tmp_path), scored_pdf.query("split_name == 'test'")
    )
    inputs_pdf = run_sql(get_query_sql("model_input"), data_dir).df()
    shape, first_rows, label_counts = (
        read_result(spark, str(tmp_path), name).collect()
        for name in ("export_shape", "first_rows", "labels")
    )
    expected_shape = run_sql(get_query_sql("table_shape"), data_dir).fetchone()
    assert shape == [(*expected_shape, len(inputs_pdf) - len(scored_pdf))]
    assert sorted(row.row_id for row in first_rows) == sorted(inputs_pdf.row_id)[:5]
    assert {
        row[0]: row[1] for row in label_counts
    } == inputs_pdf.target_pago.value_counts().to_dict()


def test_holdout_report_matches_payment_model_predictions(spark, odd_dir, tmp_path):
    report_df = training.holdout_report(spark, odd_dir, str(tmp_path))
    predictions_pdf = read_result(spark, str(tmp_path), "predictions").toPandas()
    assert (
        report_df.collect()
        == read_result(spark, str(tmp_path), "holdout_report").collect()
    )
    assert_reports_match_predictions(
        spark, str(tmp_path), predictions_pdf.query("split_name == 'test'")
    )


def test_score_export_uses_model_trained_on_earlier_snapshots(spark, odd_dir):
    feature_names = list(OBLIGATION_PAYMENT_TASK.features)
    history_pdf = (
        run_sql(get_query_sql("backfill_monthly_cuts"), odd_dir)
        .df()
        .dropna(subset=feature_names)
    )
    reference = NewtonLogisticRegression(
        history_pdf.assign(paid=history_pdf.num_pagos > 0), feature_names, "paid"
    )
    current_pdf = run_sql(get_query_sql("enrich_tables"), odd_dir).df()
    result_pdf = training.score_export(spark, odd_dir).toPandas()
    scored_pdf = current_pdf.merge(result_pdf, on="row_id", validate="1:1")

    assert len(scored_pdf) == len(current_pdf) == len(result_pdf)
    np.testing.assert_allclose(
        scored_pdf.probability, reference.probability(scored_pdf), rtol=1e-4
    )
    assert (
        scored_pdf.prediction.isna() == scored_pdf[feature_names].isna().any(axis=1)
    ).all()


def test_cross_validation_returns_out_of_fold_predictions(
    spread_spark, odd_dir, tmp_path
):
    result_df = training.cross_validated_logistic(spread_spark, odd_dir, str(tmp_path))
    scored_pdf = join_features(result_df, odd_dir)

    sizes = scored_pdf.groupby(["fold", "target_pago"]).size().unstack()
    assert list(sizes.index) == [0, 1, 2, 3, 4]
    assert (sizes.max() - sizes.min() <= 1).all()
    for fold, holdout_pdf in scored_pdf.groupby("fold"):
        reference = NewtonLogisticRegression(
            scored_pdf[scored_pdf.fold != fold],
            OBLIGATION_PAYMENT_TASK.features,
            "target_pago",
        )
        np.testing.assert_allclose(
            holdout_pdf.probability, reference.probability(holdout_pdf), atol=1e-4
        )
        expected_auc = pairwise_auc(holdout_pdf.probability, holdout_pdf.target_pago)
        np.testing.assert_allclose(holdout_pdf.fold_auc, expected_auc)
    aucs = scored_pdf.groupby("fold").fold_auc.first()
    summary = read_result(spread_spark, str(tmp_path), "fold_summary").first()
    assert summary == pytest.approx(
        (5, aucs.mean(), aucs.std(ddof=0), aucs.min(), aucs.max())
    )


def test_customer_model_matches_reference(spread_spark, odd_dir):
    statement = """
        SELECT identificacion, num_productos, c.saldo_total_cliente, max_dias_mora,
               coalesce(sum(pago_minimo), 0) AS minimums, max(target_pago) AS target_cliente
        FROM {customers} c JOIN {portfolio} USING (identificacion)
        WHERE max_dias_mora IS NOT NULL
        GROUP BY ALL
    """
    inputs_pdf = run_sql(statement, odd_dir).df()
    result_pdf = training.customer_propensity(spread_spark, odd_dir).toPandas()
    scored_pdf = result_pdf.merge(
        inputs_pdf, on=["identificacion", "target_cliente"], validate="1:1"
    )
    assert len(scored_pdf) == len(result_pdf) == len(inputs_pdf)
    assert_exact_holdout(scored_pdf, inputs_pdf.columns[1:5], "target_cliente")


@pytest.mark.parametrize("book", ["sample_dir", "odd_dir"])
def test_next_month_model_is_trained_on_earlier_snapshots_only(
    spread_spark, request, book
):
    data_dir = request.getfixturevalue(book)
    statement = f"""
        SELECT cuenta, fecha_corte, saldo_capital_mes, pago_minimo, dias_mora,
               ln(1 + paid_count_30d), ln(1 + paid_count_90d), ln(1 + rejected_count_30d),
               CAST(EXISTS (
                 FROM {{approved}} p
                 WHERE p.cuenta = c.cuenta AND pagos IS NOT NULL
                   AND date_diff('month', fecha_corte, fecha_pago) = 1
               ) AS INT) AS pays_next_month
        FROM {{cuts}} c JOIN ({get_query_sql("rolling_account_features")}) USING (cuenta, fecha_corte)
        WHERE saldo_capital_mes + pago_minimo + dias_mora IS NOT NULL
    """
    inputs_pdf = run_sql(statement, data_dir).df()
    is_latest = inputs_pdf.fecha_corte == inputs_pdf.fecha_corte.max()
    result_pdf = training.next_month_propensity(spread_spark, data_dir).toPandas()
    scored_pdf = result_pdf.merge(
        inputs_pdf[is_latest], on=["cuenta", "pays_next_month"], validate="1:1"
    )

    assert len(scored_pdf) == len(result_pdf) == is_latest.sum()
    reference = NewtonLogisticRegression(
        inputs_pdf[~is_latest], inputs_pdf.columns[2:8], "pays_next_month"
    )
    np.testing.assert_allclose(
        scored_pdf.probability, reference.probability(scored_pdf), atol=1e-4
    )
    np.testing.assert_allclose(
        scored_pdf.test_auc,
        pairwise_auc(scored_pdf.probability, scored_pdf.pays_next_month),
    )
