"""Probability calibration of model scores against observed outcome rates."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from duebook.storage import materialize

_CALIBRATED_COLUMN = "calibrated_probability"
_FEATURE_COLUMN = "_calibration_score"


def calibrate(df: DataFrame, score_column: str, label_column: str) -> DataFrame:
    """Add ``calibrated_probability`` by fitting an isotonic regression of the label on the score.

    Scores are neither binned nor rounded, and a null score gives null. Rows are first aggregated by
    score, so tied scores become one weighted point. MLlib runs pool adjacent violators on each range
    partition independently, and only the pool boundaries are collected to the driver.
    """
    scores = materialize(
        df.withColumn(_FEATURE_COLUMN, coalesce(score_column, lit(0.0))), "scores"
    )
    non_null_scores = scores.dropna(subset=score_column)
    if non_null_scores.isEmpty():
        return scores.drop(_FEATURE_COLUMN).withColumn(
            _CALIBRATED_COLUMN, lit(None).cast("double")
        )
    weighted_points = non_null_scores.groupBy(_FEATURE_COLUMN).agg(
        avg(label_column).alias("label"), count("*").alias("weight")
    )
    regression = IsotonicRegression(
        featuresCol=_FEATURE_COLUMN,
        weightCol="weight",
        predictionCol=_CALIBRATED_COLUMN,
    )
    calibrated = regression.fit(weighted_points).transform(scores).drop(_FEATURE_COLUMN)
    return calibrated.withColumn(
        _CALIBRATED_COLUMN, when(col(score_column).isNotNull(), col(_CALIBRATED_COLUMN))
    )
