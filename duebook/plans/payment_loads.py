"""Incrementally update the compliance table by merging new payment loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duebook.functions.numbers import TOTAL_TYPE
from duebook.operators.joins import salted_join
from duebook.operators.obligations import clean_obligations
from duebook.operators.payments import (
    get_approved_payments,
    payment_totals,
    with_compliance,
    with_payments,
)
from duebook.sources.versioned import VersionedTable
from duebook.storage import materialize


def get_compliance_table(spark: SparkSession, table_dir: str) -> VersionedTable:
    """Return the versioned table of payment totals and compliance per obligation."""
    return VersionedTable(spark, table_dir, ["row_id"], bucket_by=["cuenta"])


def initialize_compliance(
    table: VersionedTable, obligations: DataFrame, payments: DataFrame
) -> None:
    """Write the initial snapshot from the raw obligations and the payments received so far."""
    minimums = clean_obligations(obligations).select("row_id", "cuenta", "pago_minimo")
    snapshot = with_payments(minimums, payment_totals(get_approved_payments(payments)))
    table.replace(
        "start", snapshot.withColumn("total_pagos", col("total_pagos").cast(TOTAL_TYPE))
    )


def merge_payments(table: VersionedTable, load_id: str, payments: DataFrame) -> None:
    """Merge a load of raw payments into the totals. Merging the same ``load_id`` again is a no-op.

    Earlier payments are not reread, and only obligations with payments in this load are upserted.
    """
    load_totals = materialize(payment_totals(get_approved_payments(payments)), "load")
    new_totals = load_totals.withColumnsRenamed(
        {"total_pagos": "new_total", "num_pagos": "new_count"}
    )
    update_exprs = {
        "total_pagos": (col("total_pagos") + col("new_total")).cast(TOTAL_TYPE),
        "num_pagos": col("num_pagos") + col("new_count"),
    }
    updated = salted_join(
        table.read(touching=load_totals), new_totals, ["cuenta"], "inner"
    ).withColumns(update_exprs)
    table.upsert(
        _version_name(load_id), with_compliance(updated).drop("new_total", "new_count")
    )


def get_merge_diff(table: VersionedTable, load_id: str) -> DataFrame:
    """Return each obligation's totals and compliance immediately before and after a merged load."""
    before = table.read(before=_version_name(load_id)).select(
        "row_id",
        col("total_pagos").alias("previous_total_pagos"),
        col("cumple_pago_minimo").alias("previous_compliance"),
        col("num_pagos").alias("previous_count"),
    )
    return before.join(table.read(through=_version_name(load_id)), "row_id").select(
        "row_id",
        "previous_total_pagos",
        "previous_compliance",
        (col("num_pagos") - col("previous_count")).alias("new_payments"),
        "total_pagos",
        "num_pagos",
        "cumple_pago_minimo",
    )


def _version_name(load_id: str) -> str:
    return f"load-{load_id}"
