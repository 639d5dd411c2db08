"""Scoring with a predefined logistic model using exact decimal arithmetic."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from duebook.functions.numbers import sigmoid
from duebook.operators.frames import compute_once


@dataclass(frozen=True)
class Scorecard:
    """A logistic model defined by decimal coefficients on unscaled features."""

    intercept: Decimal
    coefficients: Mapping[str, Decimal]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``points``, ``score``, ``probability`` and ``prediction``; null if a feature is null.

        ``score`` is the log-odds as a double. ``points`` is the same score multiplied by the power
        of ten that makes every coefficient an integer. Use ``points`` for ranking: it is an exact
        decimal, so rounding cannot introduce ties.
        """
        terms = (self.intercept, *self.coefficients.values())
        scale_factor = 10 ** max(0, *(-term.as_tuple().exponent for term in terms))
        points = sum(
            (
                col(name) * int(value * scale_factor)
                for name, value in self.coefficients.items()
            ),
            lit(int(self.intercept * scale_factor)),
        )
        return (
            compute_once(df, points=points)
            .withColumn("score", col("points").cast("double") / scale_factor)
            .withColumn("probability", sigmoid(col("score")))
            .withColumn("prediction", (col("points") > 0).cast("int"))
        )


# The predefined scorecard for an obligation's payment probability.
PAYMENT_SCORECARD = Scorecard(
    intercept=Decimal("1.2"),
    coefficients={
        "saldo_capital_mes": Decimal("-3e-8"),
        "pago_minimo": Decimal("-2e-7"),
        "dias_mora": Decimal("-0.005"),
        "saldo_total_cliente": Decimal("-1e-11"),
    },
)
