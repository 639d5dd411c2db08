"""Streaming payment scores for monthly obligation snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame

from duebook.functions.numbers import sum_or_zero
from duebook.models.scorecard import PAYMENT_SCORECARD, Scorecard
from duebook.operators.customers import group_by_customer
from duebook.operators.joins import salted_join
from duebook.operators.obligations import AMOUNTS, clean_obligations
from duebook.storage import checkpoint
from duebook.streaming.live_table import LiveTable

_CUSTOMER_SNAPSHOT_KEYS = ["fecha_corte", "identificacion"]


def live_scores(
    history: DataFrame, scorecard: Scorecard = PAYMENT_SCORECARD
) -> LiveTable:
    """Score each obligation in a stream of raw snapshots.

    One feature is the customer's total balance in the snapshot, so a new row also triggers
    rescoring of stored rows, limited to the same customer and snapshot.
    """

    def score_batch(df: DataFrame, stored: DataFrame | None) -> DataFrame:
        if stored is not None:
            affected_keys = df.select(_CUSTOMER_SNAPSHOT_KEYS).distinct()
            existing = salted_join(
                stored.select(df.columns),
                affected_keys,
                _CUSTOMER_SNAPSHOT_KEYS,
                "left_semi",
            )
            df = checkpoint(df.unionByName(existing))
        balances = group_by_customer(df, ["fecha_corte"]).agg(
            sum_or_zero("saldo_capital_mes").alias("saldo_total_cliente")
        )
        return scorecard.apply(salted_join(df, balances, _CUSTOMER_SNAPSHOT_KEYS)).drop(
            "points", "score"
        )

    obligations = clean_obligations(history).select(
        "row_id", *_CUSTOMER_SNAPSHOT_KEYS, *AMOUNTS
    )
    return LiveTable(
        obligations, ["row_id"], score_batch, related=_CUSTOMER_SNAPSHOT_KEYS
    )
