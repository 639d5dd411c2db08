"""Test tree ensembles on holdout data, SHAP values against brute force, and customer clustering."""

from functools import partial
from itertools import combinations, permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from duebook.models.explain import with_boosted_tree_shap_values
from duebook.models.features import Task
from duebook.models.segments import CLUSTER_FEATURES, cluster_customers
from duebook.models.trees import fit_boosted_trees, fit_random_forest
from duebook.models.validation import validate_holdout
from duebook.operators.frames import create_small_dataframe
from duebook.queries import training
from duebook.queries.sql import get_query_sql
from tests.support import assert_reports_match_predictions, pairwise_auc, run_sql

TOY_TASK = Task(("id",), ("a", "b", "c"), "paid")


def make_toy_table(num_rows):
    """Generate data whose label depends jointly on correlated features a and b, but not on c."""
    rng = np.random.default_rng(4)
    a, noise, c = rng.integers(0, 6, (3, num_rows)).astype(float)
    paid = ((a > 1) & (a + noise > 5)) ^ (rng.random(num_rows) < 0.1)
    return pd.DataFrame(
        dict(id=range(num_rows), a=a, b=a + noise, c=c, paid=paid.astype(int))
    )


def log_odds(probability):
    return np.log(probability / (1 - probability))


@pytest.mark.parametrize(
    "query", [training.random_forest_propensity, training.boosted_trees_propensity]
)
def test_tree_holdout_auc_exceeds_days_past_due_baseline(
    spark, sample_dir, query, tmp_path
):
    features_pdf = (
        run_sql(get_query_sql("model_input"), sample_dir).df().query("complete")
    )
    predictions_pdf = query(spark, sample_dir, str(tmp_path)).toPandas()
    joined_pdf = predictions_pdf.merge(features_pdf, on=["row_id", "target_pago"])
    test_pdf = joined_pdf.query("split_name == 'test'")
    assert_reports_match_predictions(spark, str(tmp_path), test_pdf)

    assert sorted(joined_pdf.row_id) == sorted(features_pdf.row_id)
    assert joined_pdf.probability.between(0, 1).all()
    assert (joined_pdf.prediction == (joined_pdf.probability > 0.5)).all()
    auc = pairwise_auc(test_pdf.probability, test_pdf.target_pago)
    np.testing.assert_allclose(joined_pdf.test_auc, auc)
    assert auc > pairwise_auc(-test_pdf.dias_mora, test_pdf.target_pago)


def test_random_forest_is_independent_of_test_rows_and_partitioning(
    spark, spread_spark
):
    def fit_predict(df):
        result = validate_holdout(
            df, TOY_TASK, partial(fit_random_forest, trees=5, depth=3)
        )
        return result.predictions.toPandas().set_index("id").sort_index()

    toy_pdf = make_toy_table(200)
    baseline_pdf = fit_predict(spark.createDataFrame(toy_pdf))
    is_test = baseline_pdf.split_name == "test"
    toy_pdf.loc[is_test, list(TOY_TASK.features)] = 99.0
    perturbed_pdf = fit_predict(spread_spark.createDataFrame(toy_pdf).repartition(7))
    assert baseline_pdf.probability[~is_test].equals(
        perturbed_pdf.probability[~is_test]
    )


def test_tree_shap_values_match_brute_force_shapley_values(spark):
    toy_pdf = make_toy_table(40)
    features = list(TOY_TASK.features)
    toy_df = spark.createDataFrame(toy_pdf)
    model = fit_boosted_trees(toy_df, TOY_TASK, trees=3, depth=3)
    shap_pdf = (
        with_boosted_tree_shap_values(toy_df, model)
        .toPandas()
        .set_index("id")
        .sort_index()
    )

    coalitions = [
        "".join(subset) for size in range(4) for subset in combinations(features, size)
    ]
    masked_pdf = pd.concat(
        toy_pdf.assign(
            coalition=coalition, **{name: row[name] for name in ["id", *coalition]}
        )
        for row in toy_pdf.to_dict("records")
        for coalition in coalitions
    )
    scored_pdf = model.with_probability(spark.createDataFrame(masked_pdf)).toPandas()
    coalition_values = (
        log_odds(scored_pdf.probability)
        .groupby([scored_pdf.id, scored_pdf.coalition])
        .mean()
        .unstack()
    )
    for name in features:
        prefixes = [order[: order.index(name)] for order in permutations(features)]
        marginal_contributions = [
            coalition_values["".join(sorted([*prefix, name]))]
            - coalition_values["".join(sorted(prefix))]
            for prefix in prefixes
        ]
        np.testing.assert_allclose(
            shap_pdf[f"shap_{name}"], np.mean(marginal_contributions, axis=0), atol=1e-9
        )
    np.testing.assert_allclose(shap_pdf.base_score, coalition_values[""])


def test_base_score_and_shap_values_sum_to_log_odds(spark, odd_dir):
    result_pdf = training.tree_score_contributions(spark, odd_dir).toPandas()
    shap_pdf = result_pdf.filter(like="shap_")
    assert len(result_pdf) == len(
        run_sql(get_query_sql("model_input"), odd_dir).df().query("complete")
    )
    np.testing.assert_allclose(
        result_pdf.base_score + shap_pdf.sum(axis=1), log_odds(result_pdf.probability)
    )
    assert ("shap_" + result_pdf.main_driver == shap_pdf.abs().idxmax(axis=1)).all()


@pytest.mark.parametrize("book", ["sample_dir", "odd_dir"])
def test_segments_are_compact_clusters_of_standardized_log_features(
    spark, request, book
):
    data_dir = request.getfixturevalue(book)
    customers_pdf = (
        run_sql(get_query_sql("customer_rollup"), data_dir)
        .df()
        .dropna(subset="max_dias_mora")
    )
    segments_pdf = (
        training.customer_segments(spark, data_dir)
        .toPandas()
        .merge(customers_pdf, validate="1:1")
    )
    log_features = np.log1p(
        segments_pdf[list(CLUSTER_FEATURES.values())].clip(lower=0).to_numpy(float)
    )
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)

    assert len(segments_pdf) == len(customers_pdf)
    np.testing.assert_allclose(segments_pdf[list(CLUSTER_FEATURES)], points, atol=1e-9)
    assert set(segments_pdf.segment) == set(range(6))
    centroids = pd.DataFrame(points).groupby(segments_pdf.segment).mean().to_numpy()
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).mean() > 0.98
    assert (
        squared_distances[np.arange(len(segments_pdf)), segments_pdf.segment].sum()
        < 0.35 * (points**2).sum()
    )


def test_clustering_handles_fewer_distinct_customers_than_segments(spark):
    schema = "identificacion string, saldo_total_cliente int, max_dias_mora int, num_productos int"
    customers_df = create_small_dataframe(
        spark, [("1", -5, 0, 1), ("2", -5, 0, 1), ("3", 9, None, 1)], schema
    )
    assert sorted(cluster_customers(customers_df).collect()) == [
        ("1", 0, 0, 0, 0),
        ("2", 0, 0, 0, 0),
    ]
    assert cluster_customers(customers_df.where(lit(False))).isEmpty()
