"""Build the enriched portfolio: obligations with their payments, phones and business categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, count_if, lit, row_number

from duebook.operators.customers import aggregate_by_customer, with_customer_categories
from duebook.operators.frames import quoted, union_all
from duebook.operators.joins import find_hot_keys_per_join, find_hot_keys, salted_join
from duebook.operators.obligations import (
    clean_obligations,
    with_band_and_agreement_status,
)
from duebook.operators.payments import (
    get_approved_payments,
    is_paid,
    payment_totals,
    with_payments,
)
from duebook.operators.phones import (
    LIST_COLUMNS,
    clean_phones,
    build_contact_lists,
    get_slot_columns,
)

BUSINESS_COLUMNS = (
    "tipo_cliente",
    "estado_origen",
    "saldo_total_cliente",
    "rango_dias_mora",
    "rango_mora_cliente",
    "cumple_pago_minimo",
)
ADDED_COLUMNS = (
    "obligacion_num",
    "total_pagos",
    "num_pagos",
    *LIST_COLUMNS.values(),
    *BUSINESS_COLUMNS,
)
_INTERMEDIATE_COLUMNS = ("cuenta", "obligation_rows", "num_productos", "max_dias_mora")


def enrich_portfolio(
    obligations: DataFrame, payments: DataFrame, phones: DataFrame
) -> DataFrame:
    """Clean and join the three raw tables, adding ``ADDED_COLUMNS`` to each obligation row.

    ``obligations`` must have a ``row_id`` in addition to the columns its layout requires.
    """
    reserved = [*ADDED_COLUMNS, *_INTERMEDIATE_COLUMNS, *get_slot_columns(obligations)]
    conflicts = [name for name in obligations.columns if name in reserved]
    if conflicts:
        raise ValueError(
            f"obligation columns {conflicts} would be overwritten; rename them"
        )
    return join_portfolio(
        clean_obligations(obligations),
        get_approved_payments(payments),
        clean_phones(phones),
    )


def join_portfolio(
    obligations: DataFrame,
    approved_payments: DataFrame,
    phones: DataFrame,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Build the enriched portfolio from the three cleaned tables.

    Payments and phones are pre-aggregated to one row per join key to avoid fan-out, and all
    customer attributes are added to the obligations in a single join.

    ``scope`` lists columns shared by all three tables, such as a cut date, that partition the data
    into independently enriched portfolios.
    """
    customer_keys = [*scope, "identificacion"]
    if find_hot_keys(phones.dropna(subset=customer_keys), customer_keys):
        # A placeholder ID can have more numbers than fit in a row, so only build lists for debtors.
        debtors = obligations.select(customer_keys).distinct()
        phones = salted_join(
            phones, debtors, customer_keys, "left_semi", spread_by="telefono_limpio"
        )
    contacts = build_contact_lists(phones, scope).select(
        *customer_keys, *LIST_COLUMNS.values()
    )
    customers = aggregate_by_customer(obligations, scope).join(
        contacts, customer_keys, "left"
    )
    source_columns = obligations.drop("obligacion_num", "cuenta").columns
    enriched = enrich_obligations(
        obligations, payment_totals(approved_payments, scope), customers, scope
    )
    return with_band_and_agreement_status(enriched).select(
        *map(quoted, source_columns), *ADDED_COLUMNS
    )


def enrich_obligations(
    obligations: DataFrame,
    payment_totals: DataFrame,
    customers: DataFrame,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add account-level and customer-level metrics and categories to each cleaned obligation."""
    customer_keys = [*scope, "identificacion"]
    hot_accounts, hot_customers = find_hot_keys_per_join(
        obligations, [*scope, "cuenta"], customer_keys
    )
    with_totals = with_payments(obligations, payment_totals, scope, hot_accounts)
    return with_customer_categories(
        salted_join(with_totals, customers, customer_keys, hot_keys=hot_customers)
    )


def summarize_payment_matches(portfolio: DataFrame) -> DataFrame:
    """Return one row with the total row count and the count of rows that matched a payment."""
    return portfolio.agg(
        count("*").alias("obligation_rows"), count_if(is_paid()).alias("paid_rows")
    )


def select_paid_obligations(portfolio: DataFrame) -> DataFrame:
    """Select the customer, obligation, payment count and total for rows that matched a payment."""
    paid = portfolio.filter(is_paid())
    return paid.select(
        "row_id", "identificacion", "obligacion", "num_pagos", "total_pagos"
    )


def select_business_columns(portfolio: DataFrame) -> DataFrame:
    """Select ``row_id`` and the six business columns."""
    return portfolio.select("row_id", *BUSINESS_COLUMNS)


def preview_rows(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first rows by ``row_id``. Each task keeps only its top N, avoiding a full sort."""
    return df.orderBy("row_id").limit(num_rows)


def build_portfolio_previews(portfolio: DataFrame, num_rows: int = 5) -> DataFrame:
    """Union the ``portfolio`` and ``paid`` previews, numbering the rows of each from 1."""
    position = row_number().over(Window.partitionBy("preview").orderBy("row_id"))
    previews = union_all(
        preview_rows(df, num_rows).withColumn("preview", lit(name))
        for name, df in {
            "portfolio": portfolio,
            "paid": portfolio.filter(is_paid()),
        }.items()
    )
    return previews.select(
        "preview", position.alias("position"), *map(quoted, portfolio.columns)
    )
