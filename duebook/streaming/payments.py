"""Streaming tables built from raw payment notices.

Spark keeps running aggregates in the state store and emits only the groups updated by each batch.
Payment attempts and file-based totals are stateless: each batch is merged with the stored rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, equal_null, lit, when, window

from duebook.functions.business import NO_COMPLIANCE
from duebook.functions.numbers import sum_or_zero
from duebook.layouts import PAYMENTS
from duebook.operators.joins import salted_join
from duebook.operators.obligations import filter_with_account
from duebook.operators.payments import (
    APPROVED,
    RAW_COLUMN_NAMES,
    REJECTED,
    get_approved_payments,
    clean_payments,
    has_status,
    get_latest_notices,
    payment_aggregates,
    payment_totals,
    with_compliance,
)
from duebook.sources.extracts import parse_extract_batch
from duebook.sources.versioned import DELETED, VersionedTable
from duebook.storage import new_scratch_folder
from duebook.streaming.live_table import LiveTable

LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)


def notice_aggregates() -> list[Column]:
    """Return total, approved and rejected counts and the approved amount for cleaned notices."""
    return [
        count("*").alias("notices"),
        count_if(has_status(APPROVED)).alias("approved"),
        count_if(has_status(REJECTED)).alias("rejected"),
        sum_or_zero(when(has_status(APPROVED), col("pagos"))).alias("approved_amount"),
    ]


def live_totals(payments: DataFrame) -> LiveTable:
    """Track the total, count and latest arrival time of approved payments per account."""
    return LiveTable(_aggregate_payment_totals(payments), ["cuenta"])


def stream_totals_from_files(lines: DataFrame) -> LiveTable:
    """Compute ``live_totals`` from pipe-delimited payment files read by ``stream_extract_lines``.

    Each line is either processed or quarantined with its file, line number and rejection reason.
    Records can span lines, so each batch is parsed as a whole and then added to the stored totals.
    """

    def parse_batch(batch_df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        payments, rejected_df = parse_extract_batch(batch_df, PAYMENTS)
        return _aggregate_payment_totals(payments), rejected_df

    def merge_totals(totals: DataFrame, stored: DataFrame | None) -> DataFrame:
        if stored is None:
            return totals
        combined_totals = totals.unionByName(stored.join(totals, "cuenta", "left_semi"))
        return combined_totals.groupBy("cuenta").agg(
            F.sum("total_pagos")
            .cast(totals.schema["total_pagos"].dataType)
            .alias("total_pagos"),
            F.sum("num_pagos").alias("num_pagos"),
            F.max("last_received").alias("last_received"),
        )

    return LiveTable(
        lines, ["cuenta"], merge_totals, related=["cuenta"], intake=parse_batch
    )


def _aggregate_payment_totals(payments: DataFrame) -> DataFrame:
    return (
        get_approved_payments(payments)
        .filter(col("cuenta").isNotNull())
        .groupBy("cuenta")
        .agg(*payment_aggregates(), F.max("recibido_en").alias("last_received"))
    )


def live_compliance(payments: DataFrame, obligations: DataFrame) -> LiveTable:
    """Track cleaned obligations whose minimum payment is partially or fully met.

    An obligation is deleted if negative amounts bring it back below the threshold. Obligations are
    cleaned once, at call time, and bucketed by account so each batch reads only affected buckets.
    """
    spark = obligations.sparkSession
    folder = new_scratch_folder(spark, "minimums")
    minimums_table = VersionedTable(spark, folder, ["row_id"], bucket_by=["cuenta"])
    minimums = filter_with_account(obligations).select(
        "row_id", "identificacion", "cuenta", "pago_minimo"
    )
    minimums_table.replace("cut", minimums)

    def update_compliance(
        changed_totals: DataFrame, stored: DataFrame | None
    ) -> DataFrame:
        affected = minimums_table.read(touching=changed_totals)
        compliance = with_compliance(
            salted_join(affected, changed_totals, ["cuenta"], "inner")
        )
        return compliance.withColumn(
            DELETED, col("cumple_pago_minimo") == NO_COMPLIANCE
        )

    totals = payment_totals(get_approved_payments(payments)).drop("num_pagos")
    return LiveTable(totals, ["row_id"], update_compliance)


def live_hourly_collections(
    payments: DataFrame, late_after: timedelta = LATE_ARRIVAL_THRESHOLD
) -> LiveTable:
    """Aggregate notices by channel and payment hour. Late data updates its event-time window."""
    is_late = col("recibido_en") - col("fecha_pago") > lit(late_after)
    hourly_totals = (
        clean_payments(payments)
        .withColumn("hour_start", window("fecha_pago", "1 hour")["start"])
        .groupBy("hour_start", "canal")
        .agg(*notice_aggregates(), count_if(is_late).alias("late_notices"))
    )
    return LiveTable(hourly_totals, ["hour_start", "canal"])


def live_attempts(payments: DataFrame) -> LiveTable:
    """Track the latest status of each payment attempt, regardless of notice arrival order.

    There are nearly as many attempts as notices, too many for the state store. Instead, each batch
    is deduplicated against the latest stored notices for the same attempts.
    """

    def merge_notices(notices: DataFrame, stored: DataFrame | None) -> DataFrame:
        if stored is not None:
            attempt_ids = notices.select(col("pago_id").alias("attempt")).distinct()
            existing = stored.join(
                attempt_ids, equal_null("pago_id", "attempt"), "left_semi"
            )
            existing_raw = existing.withColumns(
                {name: col(raw) for name, raw in RAW_COLUMN_NAMES.items()}
            )
            notices = notices.unionByName(existing_raw.select(notices.columns))
        return get_latest_notices(notices, keep_raw=True)

    notices = payments.select(
        "pago_id", "cuenta", "pagos", "estado_pago", "recibido_en"
    )
    raw_columns = list(RAW_COLUMN_NAMES.values())
    # Only the IDs are read more than once, which is cheaper than caching the batch.
    return LiveTable(
        notices,
        ["pago_id"],
        merge_notices,
        related=["pago_id"],
        hidden=raw_columns,
        cached=False,
    )
