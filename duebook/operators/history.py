"""Account transitions between monthly cuts (portfolio snapshots).

``build_account_cuts`` deduplicates the extracts to one row per account and cut, so the size of each
account's window partition is bounded by the number of cuts.
"""

from __future__ import annotations

from datetime import date
from itertools import zip_longest

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lag,
    lead,
    max_by,
    when,
)
from pyspark.sql.window import WindowSpec

from duebook.functions.business import band_names, delinquency_band
from duebook.functions.numbers import zero_if_null, sum_or_zero
from duebook.operators.frames import create_small_dataframe
from duebook.operators.obligations import AMOUNTS, filter_with_account

# The state of an account that is absent from the next cut.
EXIT = "EXIT"

ACCOUNT_VALUE_COLUMNS = ("identificacion", *AMOUNTS)


def deduplicate_accounts(obligations: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate by account and ``extra_keys``, taking all values from the last row loaded."""
    return (
        filter_with_account(obligations)
        .groupBy("cuenta", *extra_keys)
        .agg(
            F.max("row_id").alias("row_id"),
            *(max_by(name, "row_id").alias(name) for name in ACCOUNT_VALUE_COLUMNS),
        )
    )


def build_account_cuts(history: DataFrame) -> DataFrame:
    """Deduplicate cleaned monthly extracts by account and cut, and add the delinquency band."""
    band = delinquency_band(col("dias_mora"))
    return deduplicate_accounts(history, "fecha_corte").withColumn(
        "rango_dias_mora", band
    )


def collect_cut_dates(cuts: DataFrame) -> list[date]:
    """Return the sorted distinct cut dates. There is one per month, so collecting them is safe."""
    return sorted(
        row.fecha_corte for row in cuts.select("fecha_corte").distinct().collect()
    )


def with_adjacent_cuts(cuts: DataFrame) -> DataFrame:
    """Add the portfolio's ``next_cut`` and flag whether the account is in each adjacent cut."""
    dates = collect_cut_dates(cuts)
    calendar = create_small_dataframe(
        cuts.sparkSession,
        [(index, *pair) for index, pair in enumerate(zip_longest(dates, dates[1:]))],
        "cut_number int, fecha_corte date, next_cut date",
    )
    cut_number = col("cut_number")
    return cuts.join(broadcast(calendar), "fecha_corte").withColumns(
        {
            "in_previous": lag(cut_number)
            .over(_account_history_window())
            .eqNullSafe(cut_number - 1),
            "in_next": lead(cut_number)
            .over(_account_history_window())
            .eqNullSafe(cut_number + 1),
        }
    )


def aggregate_band_transitions(cuts: DataFrame) -> DataFrame:
    """Aggregate account counts and balances by cut, band and next band (null in the latest cut)."""
    to_band = when(
        col("in_next"), lead("rango_dias_mora").over(_account_history_window())
    ).when(col("next_cut").isNotNull(), EXIT)
    return (
        with_adjacent_cuts(cuts)
        .withColumn("to_band", to_band)
        .groupBy("fecha_corte", col("rango_dias_mora").alias("from_band"), "to_band")
        .agg(
            count("*").alias("accounts"),
            sum_or_zero("saldo_capital_mes").alias("saldo_capital"),
        )
    )


def roll_rate_matrix(cuts: DataFrame) -> DataFrame:
    """Compute the share of each band's accounts that roll to each band or exit at the next cut."""
    band_total = F.sum("accounts").over(Window.partitionBy("fecha_corte", "from_band"))
    transitions = aggregate_band_transitions(cuts).filter(col("to_band").isNotNull())
    return transitions.withColumn("roll_rate", col("accounts") / band_total)


def delinquency_projection(cuts: DataFrame, months: int = 12) -> DataFrame:
    """Forecast monthly account counts per band from the latest cut, using pooled roll rates.

    Spark aggregates the history into transition counts between ten states. The resulting small
    matrix is applied once per month. States with no observed outgoing transitions are absorbing.
    """
    states = [*band_names(), EXIT]
    transition_counts = np.zeros((len(states), len(states)))
    account_counts = np.zeros(len(states))
    pooled = (
        aggregate_band_transitions(cuts).groupBy("from_band", "to_band").sum("accounts")
    )
    for from_band, to_band, num_accounts in pooled.collect():
        if to_band is None:
            account_counts[states.index(from_band)] = num_accounts
        else:
            transition_counts[states.index(from_band), states.index(to_band)] = (
                num_accounts
            )
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)

    rows = []
    for month in range(months + 1):
        rows += [
            (month, *pair) for pair in zip(states, account_counts.tolist(), strict=True)
        ]
        account_counts = account_counts @ transition_matrix
    schema = "months_ahead int, state string, expected_accounts double"
    return create_small_dataframe(cuts.sparkSession, rows, schema)


def balance_bridge(cuts: DataFrame) -> DataFrame:
    """Split the principal change between consecutive cuts into entries, exits and movements."""
    balance = zero_if_null("saldo_capital_mes")
    change = col("change")
    is_entry = ~col("in_previous")
    is_exit = ~col("in_next")
    cut_totals = (
        with_adjacent_cuts(cuts)
        .withColumn(
            "change",
            when(~is_entry, balance - lag(balance).over(_account_history_window())),
        )
        .groupBy("fecha_corte")
        .agg(
            count_if(is_entry).alias("entered_accounts"),
            sum_or_zero(when(is_entry, balance)).alias("entered_balance"),
            count_if(is_exit).alias("leaving_accounts"),
            sum_or_zero(when(is_exit, balance)).alias("leaving_balance"),
            sum_or_zero(when(change > 0, change)).alias("increases"),
            sum_or_zero(when(change < 0, -change)).alias("decreases"),
            sum_or_zero(balance).alias("closing_balance"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per cut.
    date_window = Window.orderBy("fecha_corte")
    return cut_totals.select(
        "fecha_corte",
        lag("closing_balance").over(date_window).alias("opening_balance"),
        "entered_accounts",
        "entered_balance",
        lag("leaving_accounts").over(date_window).alias("left_accounts"),
        lag("leaving_balance").over(date_window).alias("left_balance"),
        "increases",
        "decreases",
        "closing_balance",
    ).filter(col("opening_balance").isNotNull())


def delinquency_spells(cuts: DataFrame) -> DataFrame:
    """Merge consecutive cuts in the same band into intervals ending at the next cut (exclusive)."""
    band = col("rango_dias_mora")
    is_same_spell = col("in_previous") & (
        lag(band).over(_account_history_window()) == band
    )
    valid_to = max_by("next_cut", "fecha_corte")
    end_reason = (
        when(valid_to.isNull(), "OPEN")
        .when(max_by("in_next", "fecha_corte"), "CHANGED")
        .otherwise("ABSENT")
    )
    return (
        with_adjacent_cuts(cuts)
        .withColumn("opens_at", when(~is_same_spell, col("fecha_corte")))
        .withColumn("valid_from", F.max("opens_at").over(_account_history_window()))
        .groupBy("cuenta", "valid_from", band)
        .agg(
            valid_to.alias("valid_to"),
            count("*").alias("num_cuts"),
            end_reason.alias("end_reason"),
        )
        .select("cuenta", "valid_from", "valid_to", band, "num_cuts", "end_reason")
    )


def _account_history_window() -> WindowSpec:
    return Window.partitionBy("cuenta").orderBy("fecha_corte")
