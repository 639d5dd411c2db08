"""Sessionize payment attempts by account.

Spark's ``session_window`` needs a watermark to run incrementally, which would drop late notices.
Instead, each batch is merged with stored sessions within the session gap of its time range.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from duebook.functions.numbers import TOTAL_TYPE
from duebook.operators.frames import union_all
from duebook.operators.payments import APPROVED, clean_payments, has_status
from duebook.sources.versioned import DELETED
from duebook.streaming.live_table import LiveTable
from duebook.streaming.payments import notice_aggregates

SESSION_GAP = timedelta(minutes=30)

_SESSION_KEYS = ["cuenta", "first_attempt"]


def live_sessions(payments: DataFrame, gap: timedelta = SESSION_GAP) -> LiveTable:
    """Aggregate each account's consecutive attempts at most ``gap`` apart into sessions."""
    approved_amount = when(has_status(APPROVED), col("pagos")).alias("pagos")
    attempts = clean_payments(payments).select(
        "cuenta", "fecha_pago", "estado_pago", approved_amount
    )
    valid_attempts = attempts.dropna(subset=["cuenta", "fecha_pago"])
    return LiveTable(
        valid_attempts,
        _SESSION_KEYS,
        partial(_compute_session_changes, gap=gap),
        related=["cuenta"],
    )


def _compute_session_changes(
    attempts: DataFrame, stored: DataFrame | None, gap: timedelta
) -> DataFrame:
    # Attempts in the same gap-sized tumbling window always share a session. Pre-aggregating limits
    # even a hot key, such as a pooled account, to one row per window.
    tumbling_window = F.window(
        "fecha_pago", f"{gap // timedelta(microseconds=1)} microseconds"
    )
    intervals = (
        attempts.groupBy("cuenta", tumbling_window)
        .agg(
            F.min("fecha_pago").alias("first_attempt"),
            F.max("fecha_pago").alias("last_attempt"),
            *notice_aggregates(),
        )
        .drop("window")
    )
    if stored is None:
        return _merge_intervals(intervals, gap)

    batch_bounds = intervals.groupBy(col("cuenta").alias("account")).agg(
        (F.min("first_attempt") - lit(gap)).alias("since"),
        (F.max("last_attempt") + lit(gap)).alias("until"),
    )
    overlaps_batch = (
        (col("cuenta") == col("account"))
        & (col("last_attempt") >= col("since"))
        & (col("first_attempt") <= col("until"))
    )
    affected = stored.join(batch_bounds, overlaps_batch, "left_semi")
    sessions = _merge_intervals(intervals.unionByName(affected), gap)
    superseded = affected.join(sessions, _SESSION_KEYS, "left_anti")
    return union_all(
        [
            sessions.withColumn(DELETED, lit(False)),
            superseded.withColumn(DELETED, lit(True)),
        ]
    )


def _merge_intervals(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each account's attempt intervals that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy("cuenta").orderBy("first_attempt")
    previous_end = F.max("last_attempt").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("opens", col("first_attempt") - previous_end > lit(gap))
        .withColumn("session", count_if("opens").over(window))
        .groupBy("cuenta", "session")
        .agg(
            F.min("first_attempt").alias("first_attempt"),
            F.max("last_attempt").alias("last_attempt"),
            *(F.sum(name).alias(name) for name in ("notices", "approved", "rejected")),
            F.sum("approved_amount").cast(TOTAL_TYPE).alias("approved_amount"),
        )
        .drop("session")
    )
