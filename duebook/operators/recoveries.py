"""Money collected over time: by day, by band, by vintage and against each minimum.

Payments are reduced to an account's days or months before they meet its cuts, so a pooled account
with a large share of all payments weighs no more in a join than the calendar allows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    last_day,
    lead,
    min_by,
    posexplode,
    trunc,
    unix_date,
    when,
    year,
)

from duebook.functions.business import NO_COMPLIANCE, PARTIAL_COMPLIANCE_RATIO
from duebook.functions.numbers import safe_divide, sum_or_zero
from duebook.operators.frames import filter_without_pushdown, union_all
from duebook.operators.joins import find_hot_keys, salted_join
from duebook.operators.obligations import (
    filter_with_account,
    with_band_and_agreement_status,
)
from duebook.operators.ordering import with_running_aggregate
from duebook.operators.payments import (
    is_paid,
    payment_aggregates,
    payment_totals,
    with_payments,
)
from duebook.storage import checkpoint

# Multiplying a positive double by this gives the double before it, dividing the one after it.
_MAX_DOUBLE_BELOW_ONE = math.nextafter(1.0, 0.0)


def aggregate_by_account_period(approved: DataFrame, period: Column) -> DataFrame:
    """Totals per account and ``period``, for periods with a dated payment of a readable amount."""
    return (
        approved.filter(col("fecha_pago").isNotNull())
        .groupBy("cuenta", period)
        .agg(*payment_aggregates())
        .filter(col("num_pagos") > 0)
    )


def payment_day() -> Column:
    """The day on which a payment was made."""
    return col("fecha_pago").cast("date").alias("payment_day")


def payment_month() -> Column:
    """The first day of the month in which a payment was made."""
    return trunc(col("fecha_pago").cast("date"), "month").alias("payment_month")


def month_after_cut() -> Column:
    """The first day of the month that follows a row's cut."""
    return date_add(last_day("fecha_corte"), 1)


def daily_collections(approved: DataFrame) -> DataFrame:
    """Collections per channel and day, with month-to-date and trailing seven-day totals."""
    days = (
        approved.filter(col("fecha_pago").isNotNull())
        .groupBy("canal", payment_day())
        .agg(*payment_aggregates(), count_distinct("cuenta").alias("accounts"))
    )
    day_number = unix_date("payment_day")
    week = Window.partitionBy("canal").orderBy(day_number).rangeBetween(-6, 0)
    month = Window.partitionBy("canal", trunc("payment_day", "month")).orderBy(
        day_number
    )
    return days.select(
        "canal",
        "payment_day",
        "num_pagos",
        "accounts",
        "total_pagos",
        F.sum("total_pagos").over(month).alias("month_to_date"),
        F.sum("total_pagos").over(week).alias("last_7_days"),
    )


def collections_by_band_as_of(approved: DataFrame, cuts: DataFrame) -> DataFrame:
    """Monthly collections by the band that the account had at its last cut before each payment."""
    timeline = Window.partitionBy("cuenta").orderBy("fecha_corte")
    bands = cuts.select(
        col("cuenta").alias("banded_account"),
        "rango_dias_mora",
        col("fecha_corte").alias("known_after"),
        lead("fecha_corte").over(timeline).alias("known_through"),
    )
    day = col("payment_day")
    in_force = (
        (col("cuenta") == col("banded_account"))
        & (day > col("known_after"))
        & (col("known_through").isNull() | (day <= col("known_through")))
    )
    return (
        aggregate_by_account_period(approved, payment_day())
        .join(bands, in_force, "left")
        .fillna("UNKNOWN", "rango_dias_mora")
        .groupBy(trunc(day, "month").alias("payment_month"), "rango_dias_mora")
        .agg(
            F.sum("num_pagos").alias("num_pagos"),
            F.sum("total_pagos").alias("total_pagos"),
            count_distinct("cuenta").alias("accounts"),
        )
    )


def vintage_recovery(approved: DataFrame, cuts: DataFrame) -> DataFrame:
    """How much of each monthly intake's starting balance came back, by months since the intake."""
    intakes = checkpoint(
        cuts.groupBy("cuenta").agg(
            F.min("fecha_corte").alias("vintage"),
            min_by("saldo_capital_mes", "fecha_corte").alias("balance"),
        )
    )
    vintages = intakes.groupBy("vintage").agg(
        count("*").alias("vintage_accounts"),
        sum_or_zero("balance").alias("starting_balance"),
    )
    months_on_book = _month_index("payment_month") - _month_index("vintage")
    collected = (
        aggregate_by_account_period(approved, payment_month())
        .join(intakes, "cuenta")
        .filter(months_on_book >= 0)
        .groupBy("vintage", months_on_book.alias("months_on_book"))
        .agg(
            F.sum("total_pagos").alias("collected"), count("*").alias("paying_accounts")
        )
    )
    so_far = F.sum("collected").over(
        Window.partitionBy("vintage").orderBy("months_on_book")
    )
    return collected.join(vintages, "vintage").select(
        "vintage",
        "months_on_book",
        "vintage_accounts",
        "starting_balance",
        "collected",
        "paying_accounts",
        safe_divide(so_far, col("starting_balance")).alias("cumulative_recovery"),
    )


def agreement_outcomes(history: DataFrame, approved: DataFrame) -> DataFrame:
    """How often minimums were met in the month after each cut, with and without an agreement.

    Only the cleaned history rows with a positive minimum count; the others have nothing to meet.
    """
    scope = ["payment_month"]
    totals = payment_totals(
        approved.withColumn("payment_month", payment_month()), scope
    )
    due = history.withColumn("payment_month", month_after_cut())
    owing = filter_without_pushdown(
        with_payments(due, totals, scope), col("pago_minimo") > 0
    )
    is_met = col("cumple_pago_minimo") != NO_COMPLIANCE
    return (
        with_band_and_agreement_status(owing)
        .groupBy("fecha_corte", "estado_origen")
        .agg(
            count("*").alias("obligation_rows"),
            count_if(is_paid()).alias("paid_rows"),
            count_if(is_met).alias("met_rows"),
        )
        .withColumn("met_rate", col("met_rows") / col("obligation_rows"))
    )


def minimum_reached_at(obligations: DataFrame, approved: DataFrame) -> DataFrame:
    """When each obligation's running total of payments first reached partial and full compliance.

    Obligations are never paired with payments, since one account can have very many of both.
    Instead, an account's running totals and the levels that its obligations need are sorted into
    one descending list. A level was first reached at the earliest time listed above it.
    """
    steps = aggregate_by_account_period(
        approved.filter(col("cuenta").isNotNull()), col("fecha_pago")
    )
    reached = with_running_aggregate(
        steps.drop("num_pagos"),
        "level",
        F.sum,
        "total_pagos",
        partition_by=["cuenta"],
        order_by=["fecha_pago"],
    ).select("cuenta", "fecha_pago", col("level").cast("double"))

    first_payments = reached.groupBy("cuenta").agg(
        F.min("fecha_pago").alias("first_payment_at")
    )
    owing = filter_without_pushdown(
        filter_with_account(obligations), col("pago_minimo") > 0
    )
    hot_accounts = find_hot_keys(obligations, ["cuenta"])
    paying = salted_join(
        owing, first_payments, ["cuenta"], "inner", hot_keys=hot_accounts
    )
    minimum = col("pago_minimo").cast("double")
    levels = array(
        _min_amount_for_ratio(minimum, PARTIAL_COMPLIANCE_RATIO),
        minimum / _MAX_DOUBLE_BELOW_ONE,
    )
    needed = paying.select(
        "cuenta",
        "row_id",
        "first_payment_at",
        posexplode(levels).alias("goal", "level"),
    )

    answered = with_running_aggregate(
        union_all([reached, needed]),
        "reached_at",
        F.min,
        "fecha_pago",
        partition_by=["cuenta"],
        order_by=[desc("level"), asc_nulls_last("fecha_pago"), "row_id"],
    )
    return (
        answered.filter(col("goal").isNotNull())
        .groupBy("row_id", "cuenta", "first_payment_at")
        .agg(
            F.min(when(col("goal") == 0, col("reached_at"))).alias("partial_at"),
            F.min(when(col("goal") == 1, col("reached_at"))).alias("total_at"),
        )
    )


def _min_amount_for_ratio(minimum: Column, share: float) -> Column:
    """The smallest double whose ratio to ``minimum`` reaches ``share`` in floating point.

    It is the product or one of its two neighbours; ``compliance_level`` divides, so a payment right
    on the edge must be judged by that same division.
    """
    product = minimum * share
    candidates = (
        product * _MAX_DOUBLE_BELOW_ONE,
        product,
        product / _MAX_DOUBLE_BELOW_ONE,
    )
    return coalesce(*(when(amount / minimum >= share, amount) for amount in candidates))


def _month_index(day: str) -> Column:
    return year(day) * 12 + F.month(day)
