"""Customer-level aggregates and categories used to enrich obligation rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit
from pyspark.sql.group import GroupedData

from duebook.functions.business import customer_type, delinquency_band
from duebook.functions.numbers import sum_or_zero


def group_by_customer(
    obligations: DataFrame, extra_keys: Sequence[str] = ()
) -> GroupedData:
    """Group rows by ``extra_keys`` and customer, excluding rows with a null customer key."""
    return obligations.filter(col("identificacion").isNotNull()).groupBy(
        *extra_keys, "identificacion"
    )


def customer_aggregates() -> list[Column]:
    """Return the aggregate expressions for a customer's cleaned obligations."""
    # Count null obligation numbers as one product. "" is a safe sentinel because cleaning nulls it.
    product_count = count_distinct(coalesce(col("obligacion").cast("string"), lit("")))
    return [
        count("*").alias("obligation_rows"),
        product_count.alias("num_productos"),
        sum_or_zero("saldo_capital_mes").alias("saldo_total_cliente"),
        F.max("dias_mora").alias("max_dias_mora"),
    ]


def aggregate_by_customer(
    obligations: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``customer_aggregates`` grouped by ``extra_keys`` and customer."""
    return group_by_customer(obligations, extra_keys).agg(*customer_aggregates())


def customer_rollup(obligations: DataFrame) -> DataFrame:
    """Return one row per customer with product count, total balance and worst delinquency."""
    return with_customer_categories(aggregate_by_customer(obligations)).select(
        "identificacion",
        "obligation_rows",
        "num_productos",
        "tipo_cliente",
        "saldo_total_cliente",
        "max_dias_mora",
        "rango_mora_cliente",
    )


def with_customer_categories(frame: DataFrame) -> DataFrame:
    """Add the customer type and worst delinquency band from the ``customer_aggregates`` columns.

    Rows without a customer have null aggregates, which map to ``MULTIPRODUCTO`` and the worst band.
    """
    return frame.withColumns(
        {
            "tipo_cliente": customer_type(col("num_productos")),
            "rango_mora_cliente": delinquency_band(col("max_dias_mora")),
        }
    )
