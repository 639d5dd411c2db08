"""Feature and label tables for model training."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    log1p,
    when,
)

from duebook.functions.numbers import zero_if_null, sum_or_zero
from duebook.operators.customers import group_by_customer, customer_aggregates
from duebook.operators.frames import filter_without_pushdown
from duebook.operators.joins import find_hot_keys, salted_join
from duebook.operators.obligations import AMOUNTS
from duebook.operators.payments import (
    APPROVED,
    REJECTED,
    get_approved_payments,
    clean_payments,
    has_status,
    is_paid,
    with_payments,
)
from duebook.operators.recoveries import (
    aggregate_by_account_period,
    month_after_cut,
    payment_day,
    payment_month,
)


@dataclass(frozen=True)
class Task:
    """The ``key``, ``features`` and 0/1 ``label`` columns of a binary classification task."""

    key: tuple[str, ...]
    features: tuple[str, ...]
    label: str


_BEHAVIOUR_COUNTS = ("paid_count_30d", "paid_count_90d", "rejected_count_30d")

# Exclude total_pagos and num_pagos to avoid target leakage: the label is derived from them.
OBLIGATION_PAYMENT_TASK = Task(
    ("row_id",), (*AMOUNTS, "saldo_total_cliente"), "target_pago"
)
CUSTOMER_PAYMENT_TASK = Task(
    ("identificacion",),
    ("num_productos", "saldo_total_cliente", "max_dias_mora", "pago_minimo_total"),
    "target_cliente",
)
NEXT_MONTH_PAYMENT_TASK = Task(
    ("cuenta", "fecha_corte"),
    (*AMOUNTS, *(f"log_{name}" for name in _BEHAVIOUR_COUNTS)),
    "pays_next_month",
)


def has_all_features(features: Sequence[str]) -> Column:
    """Return whether all features are non-null. Missing values are not imputed."""
    return reduce(and_, (col(name).isNotNull() for name in features))


def with_payment_label(portfolio: DataFrame) -> DataFrame:
    """Add ``target_pago``: 1 for an obligation with at least one payment, else 0."""
    return portfolio.withColumn(
        OBLIGATION_PAYMENT_TASK.label, when(is_paid(), 1).otherwise(0)
    )


def model_input(portfolio: DataFrame) -> DataFrame:
    """Return each obligation's four features, label and ``complete`` flag (no null features)."""
    task = OBLIGATION_PAYMENT_TASK
    return with_payment_label(portfolio).select(
        *task.key,
        *task.features,
        task.label,
        has_all_features(task.features).alias("complete"),
    )


def select_complete_examples(df: DataFrame, task: Task) -> DataFrame:
    """Select the key, features (cast to double) and label of rows with no null features."""
    features = [col(name).cast("double") for name in task.features]
    examples = df.select(*task.key, *features, task.label)
    return filter_without_pushdown(examples, has_all_features(task.features))


def label_distribution(examples: DataFrame) -> DataFrame:
    """Return the row count, share and complete row count for each label.

    Expects the output of ``model_input``.
    """
    label_counts = examples.groupBy(OBLIGATION_PAYMENT_TASK.label).agg(
        count("*").alias("obligation_rows"), count_if("complete").alias("complete_rows")
    )
    total_rows = F.sum("obligation_rows").over(Window.partitionBy())
    share = (col("obligation_rows") / total_rows).alias("share")
    return label_counts.select(
        OBLIGATION_PAYMENT_TASK.label, "obligation_rows", share, "complete_rows"
    )


def build_customer_labels(
    obligations: DataFrame, payment_totals: DataFrame
) -> DataFrame:
    """Label each obligation by whether it was paid and whether its customer paid any obligation."""
    label = CUSTOMER_PAYMENT_TASK.label
    labelled_df = with_payment_label(with_payments(obligations, payment_totals))
    paying_customers = group_by_customer(labelled_df.filter(is_paid())).agg(
        lit(1).alias(label)
    )
    hot_keys = find_hot_keys(obligations, ["identificacion"])
    return salted_join(
        labelled_df, paying_customers, ["identificacion"], hot_keys=hot_keys
    ).select(
        "row_id",
        "identificacion",
        OBLIGATION_PAYMENT_TASK.label,
        zero_if_null(label).alias(label),
    )


def build_customer_features(portfolio: DataFrame) -> DataFrame:
    """Build the ``CUSTOMER_PAYMENT_TASK`` features and label, one row per customer."""
    return group_by_customer(with_payment_label(portfolio)).agg(
        *customer_aggregates(),
        sum_or_zero("pago_minimo").alias("pago_minimo_total"),
        F.max(OBLIGATION_PAYMENT_TASK.label).alias(CUSTOMER_PAYMENT_TASK.label),
    )


def with_rolling_features(snapshots: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Add 30- and 90-day rolling payment features for each account as of each cutoff date.

    To keep the features point-in-time correct, a payment event counts only if it both occurred and
    was received by the cutoff date. Events are pre-aggregated by day before the join.
    """
    amount = when(has_status(APPROVED), col("pagos"))
    available_date = (
        greatest("fecha_pago", "recibido_en").cast("date").alias("known_on")
    )
    is_relevant = (
        col("estado_pago").isin(APPROVED, REJECTED) & col("fecha_pago").isNotNull()
    )
    daily_payments = (
        clean_payments(raw_payments.filter(is_relevant))
        .withColumn("pagos", amount)
        .groupBy(col("cuenta").alias("payer"), payment_day(), available_date)
        .agg(
            count("pagos").alias("paid"),
            F.sum("pagos").alias("amount"),
            count_if(has_status(REJECTED)).alias("rejected"),
        )
    )
    join_condition = (col("cuenta") == col("payer")) & (
        col("known_on") <= col("fecha_corte")
    )
    age_days = datediff("fecha_corte", "payment_day")

    def rolling_sum(window_days: int, measure: str) -> Column:
        return sum_or_zero(when(age_days < window_days, col(measure)))

    return (
        snapshots.join(daily_payments, join_condition, "left")
        .groupBy(*snapshots.columns)
        .agg(
            rolling_sum(30, "paid").alias("paid_count_30d"),
            rolling_sum(90, "paid").alias("paid_count_90d"),
            rolling_sum(30, "amount").alias("paid_amount_30d"),
            rolling_sum(90, "amount").alias("paid_amount_90d"),
            rolling_sum(30, "rejected").alias("rejected_count_30d"),
            F.min(when(col("paid") > 0, age_days)).alias("days_since_payment"),
        )
    )


def build_next_month_features(
    snapshots: DataFrame, raw_payments: DataFrame
) -> DataFrame:
    """Build the ``NEXT_MONTH_PAYMENT_TASK`` features and label per account and cutoff date."""
    task = NEXT_MONTH_PAYMENT_TASK
    monthly_payments = aggregate_by_account_period(
        get_approved_payments(raw_payments), payment_month()
    )
    return (
        with_rolling_features(snapshots.select(*task.key, *AMOUNTS), raw_payments)
        .withColumns({f"log_{name}": log1p(name) for name in _BEHAVIOUR_COUNTS})
        .withColumn("payment_month", month_after_cut())
        .join(monthly_payments, ["cuenta", "payment_month"], "left")
        .select(
            *task.key, *task.features, when(is_paid(), 1).otherwise(0).alias(task.label)
        )
    )
