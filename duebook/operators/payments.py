"""Aggregate payment notices into account totals and evaluate minimum payment compliance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from duebook.functions.business import compliance_level
from duebook.functions.keys import as_key
from duebook.functions.numbers import zero_if_null, sum_or_zero
from duebook.functions.text import null_if_missing
from duebook.operators.joins import HotKeys, salted_join
from duebook.operators.obligations import parse_amounts

# Statuses must match these values exactly.
APPROVED = "APROBADO"
REJECTED = "RECHAZADO"
PENDING = "PENDIENTE"

# Maps the columns that cleaning overwrites to the optional columns that preserve their raw values.
RAW_COLUMN_NAMES = {"cuenta": "raw_cuenta", "pagos": "raw_pagos"}


def has_status(status: str) -> Column:
    """Check whether a notice's status matches ``status`` exactly."""
    return col("estado_pago") == status


def is_paid() -> Column:
    """Check whether an obligation's account has an approved payment with a parseable amount."""
    return col("num_pagos") > 0


def clean_payments(raw: DataFrame) -> DataFrame:
    """Normalize ``cuenta`` to an account key and parse ``pagos``, regardless of payment status."""
    cleaned_cols = {"cuenta": as_key(col("cuenta").cast("string"))}
    if "canal" in raw.columns:
        cleaned_cols["canal"] = null_if_missing(col("canal"))
    return parse_amounts(raw, ["pagos"]).withColumns(cleaned_cols)


def get_approved_payments(raw: DataFrame, status: str = APPROVED) -> DataFrame:
    """Return cleaned approved notices, without deduplicating or applying later reversals."""
    return clean_payments(raw.filter(has_status(status))).drop("estado_pago")


def payment_aggregates() -> list[Column]:
    """Return aggregate expressions for the sum and count of non-null payment amounts."""
    return [
        sum_or_zero("pagos").alias("total_pagos"),
        count("pagos").alias("num_pagos"),
    ]


def payment_totals(approved: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Compute the payment total and count, grouped by ``extra_keys`` and account."""
    with_account = approved.filter(col("cuenta").isNotNull())
    return with_account.groupBy(*extra_keys, "cuenta").agg(*payment_aggregates())


def with_payments(
    obligations: DataFrame,
    totals: DataFrame,
    extra_keys: Sequence[str] = (),
    hot_accounts: HotKeys | None = None,
) -> DataFrame:
    """Add the account's payment totals (0 if unpaid) and the compliance level to each obligation.

    Obligations that share an account each get its full total.
    """
    return with_compliance(
        salted_join(
            obligations, totals, [*extra_keys, "cuenta"], hot_keys=hot_accounts
        ).withColumns(
            {
                "total_pagos": zero_if_null("total_pagos"),
                "num_pagos": zero_if_null("num_pagos"),
            }
        )
    )


def with_compliance(obligations: DataFrame) -> DataFrame:
    """Set ``cumple_pago_minimo`` from ``total_pagos`` and ``pago_minimo``."""
    level = compliance_level(col("total_pagos"), col("pago_minimo"))
    return obligations.withColumn("cumple_pago_minimo", level)


def get_latest_notices(raw: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Return the latest notice for each payment attempt, cleaned. Supports batch and streaming.

    Notices are ordered by receipt time. Ties prefer non-pending notices and are then broken by raw
    status, account and amount, so the result is independent of row order. ``keep_raw`` adds the
    ``RAW_COLUMN_NAMES`` columns, which are needed to break ties with notices that arrive later.
    """
    precedence = struct(
        "recibido_en",
        (~col("estado_pago").eqNullSafe(PENDING)).alias("is_decided"),
        *(
            null_if_missing(col(name)).alias(name)
            for name in ("estado_pago", "cuenta", "pagos")
        ),
    )
    latest = raw.groupBy("pago_id").agg(F.max(precedence).alias("winner"))
    raw_cols = (
        {alias: col(name) for name, alias in RAW_COLUMN_NAMES.items()}
        if keep_raw
        else {}
    )
    notices = clean_payments(latest.select("pago_id", "winner.*").withColumns(raw_cols))
    return notices.select(
        "pago_id", "cuenta", "pagos", "estado_pago", "recibido_en", *raw_cols
    )


def compute_settled_totals(raw: DataFrame) -> DataFrame:
    """Compare each account's totals for all approved notices and for attempts still approved."""
    settled = payment_totals(
        get_latest_notices(raw).filter(has_status(APPROVED))
    ).withColumnsRenamed({"total_pagos": "settled_total", "num_pagos": "settled_count"})
    return (
        payment_totals(get_approved_payments(raw))
        .join(settled, "cuenta", "left")
        .withColumns(
            {name: zero_if_null(name) for name in ("settled_total", "settled_count")}
        )
        .withColumn("overstated", col("total_pagos") - col("settled_total"))
    )
