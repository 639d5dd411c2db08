"""Backfill enriched monthly cuts into a history table partitioned by cut date."""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, broadcast, col, explode, lit

from duebook.operators.frames import create_small_dataframe
from duebook.operators.history import collect_cut_dates
from duebook.operators.obligations import clean_obligations
from duebook.operators.payments import get_approved_payments
from duebook.operators.phones import clean_phones, count_phone_occurrences
from duebook.operators.portfolio import join_portfolio
from duebook.operators.recoveries import payment_month
from duebook.session import run_concurrently
from duebook.storage import is_finished, mark_finished, materialize

log = logging.getLogger(__name__)


def enrich_cuts(
    history: DataFrame,
    payments: DataFrame,
    phones: DataFrame,
    cut_dates: Sequence[date],
) -> DataFrame:
    """Enrich each cut independently with its month's payments and the phones known as of its date.

    Each raw table is scanned and cleaned once for all cuts.
    """
    cut_months = create_small_dataframe(
        history.sparkSession,
        [(cut, cut.replace(day=1)) for cut in cut_dates],
        "fecha_corte date, payment_month date",
    )
    approved_payments = (
        get_approved_payments(payments)
        .select("cuenta", "pagos", payment_month())
        .join(broadcast(cut_months), "payment_month")
    )
    obligations = clean_obligations(history.filter(col("fecha_corte").isin(*cut_dates)))
    obligations, known_phones = run_concurrently(
        history.sparkSession,
        lambda: materialize(obligations, "cuts"),
        lambda: _phones_by_cut(phones, cut_dates),
    )
    return join_portfolio(
        obligations, approved_payments, known_phones, scope=["fecha_corte"]
    )


def _phones_by_cut(phones: DataFrame, cut_dates: Sequence[date]) -> DataFrame:
    """Return the phones known as of each cut, pre-aggregating by first cut before exploding."""

    def cuts_on_or_after(day: Column) -> Column:
        return F.filter(
            lit(list(cut_dates)).cast("array<date>"), lambda cut: cut >= day
        )

    first_cut = array_min(cuts_on_or_after(col("recibido_en").cast("date")))
    phone_counts = count_phone_occurrences(
        clean_phones(phones).withColumn("first_cut", first_cut), ["first_cut"]
    )
    applicable_cuts = explode(cuts_on_or_after(col("first_cut")))
    return materialize(phone_counts, "numbers").withColumn(
        "fecha_corte", applicable_cuts
    )


def run_backfill(
    history: DataFrame,
    payments: DataFrame,
    phones: DataFrame,
    table_dir: str,
    *,
    first: date = date.min,
    last: date = date.max,
    rerun: bool = False,
    cuts_per_pass: int = 6,
) -> DataFrame:
    """Write the enriched cuts from ``first`` to ``last`` inclusive and read them back.

    Completed partitions are skipped, so an interrupted backfill loses at most one batch. With
    ``rerun`` they are overwritten instead. Partitions outside the range are never modified.
    """
    spark = history.sparkSession
    partition_dirs = {
        cut: posixpath.join(table_dir, f"fecha_corte={cut.isoformat()}")
        for cut in collect_cut_dates(history)
        if first <= cut <= last
    }
    pending = [
        cut
        for cut, path in partition_dirs.items()
        if rerun or not is_finished(spark, path)
    ]
    for start in range(0, len(pending), cuts_per_pass):
        batch = pending[start : start + cuts_per_pass]
        writer = enrich_cuts(history, payments, phones, batch).write.partitionBy(
            "fecha_corte"
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            table_dir, mode="overwrite"
        )
        for cut in batch:
            mark_finished(spark, partition_dirs[cut])
        log.info("Stored the cuts from %s to %s", batch[0], batch[-1])

    if partition_dirs:
        result = spark.read.option("basePath", table_dir).parquet(
            *partition_dirs.values()
        )
    else:
        result = enrich_cuts(history, payments, phones, [])
    return result.select(*dict.fromkeys(["row_id", "fecha_corte", *result.columns]))
