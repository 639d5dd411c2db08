"""Management reports and work lists for the current portfolio."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bool_or,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    lit,
    row_number,
    struct,
    when,
)

from duebook.functions.business import (
    ALL,
    FULL_COMPLIANCE,
    NO_COMPLIANCE,
    PARTIAL_COMPLIANCE,
)
from duebook.functions.numbers import safe_divide, sum_or_zero
from duebook.functions.phones import LANDLINE, MOBILE
from duebook.operators.customers import group_by_customer
from duebook.operators.frames import (
    filter_without_pushdown,
    create_small_dataframe,
    fill_missing_groups,
)
from duebook.operators.obligations import with_product_family
from duebook.operators.ordering import with_global_row_number, with_ntile
from duebook.operators.payments import is_paid
from duebook.operators.phones import classify_phones, select_preferred_phones
from duebook.storage import checkpoint


def aging_report(portfolio: DataFrame) -> DataFrame:
    """Report balance, customers and recovery by product family and band; subtotals use ``ALL``."""
    dimensions = ["product_family", "rango_dias_mora"]
    report = (
        with_product_family(portfolio)
        .cube(*dimensions)
        .agg(
            count("*").alias("obligation_rows"),
            count_if(is_paid()).alias("paid_rows"),
            count_distinct("identificacion").alias("customers"),
            sum_or_zero("saldo_capital_mes").alias("saldo_capital"),
            sum_or_zero("total_pagos").alias("total_pagos"),
        )
        .fillna(ALL, dimensions)
    )
    grand_total = create_small_dataframe(
        report.sparkSession,
        [(ALL, ALL)],
        "product_family string, rango_dias_mora string",
    )
    return fill_missing_groups(report, grand_total, report.columns[2:]).withColumn(
        "recovery_rate", safe_divide(col("total_pagos"), col("saldo_capital"))
    )


def compliance_by_segment(portfolio: DataFrame) -> DataFrame:
    """Summarize compliance and shortfall by customer type, agreement status and worst band."""
    compliance = col("cumple_pago_minimo")
    return portfolio.groupBy("tipo_cliente", "estado_origen", "rango_mora_cliente").agg(
        count("*").alias("obligation_rows"),
        count_if(compliance == FULL_COMPLIANCE).alias("cumple_total"),
        count_if(compliance == PARTIAL_COMPLIANCE).alias("cumple_parcial"),
        count_if(compliance == NO_COMPLIANCE).alias("no_cumple"),
        avg(is_paid().cast("int")).alias("paid_share"),
        sum_or_zero(greatest(_shortfall(), lit(0))).alias("shortfall"),
    )


def contact_coverage(customers: DataFrame, raw_phones: DataFrame) -> DataFrame:
    """Aggregate customer counts and balances by delinquency band and best available phone type."""
    phone_type = col("tipo_telefono")
    reachability = group_by_customer(classify_phones(raw_phones)).agg(
        when(bool_or(phone_type == MOBILE), MOBILE)
        .when(bool_or(phone_type == LANDLINE), LANDLINE)
        .otherwise("INVALID_ONLY")
        .alias("reach")
    )
    band_customers = F.sum("customers").over(Window.partitionBy("rango_mora_cliente"))
    return (
        customers.join(reachability, "identificacion", "left")
        .fillna("NO_RECORD", "reach")
        .groupBy("rango_mora_cliente", "reach")
        .agg(
            count("*").alias("customers"),
            F.sum("saldo_total_cliente").alias("saldo_total"),
        )
        .withColumn("share_of_band", col("customers") / band_customers)
    )


def rank_top_debtors(customers: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` customers by balance in each band, numbered by ``band_rank``.

    Spark also applies the limit before the shuffle, so each task emits at most ``k`` rows per
    band. This holds for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    band_window = Window.partitionBy("rango_mora_cliente").orderBy(
        *_balance_desc_order()
    )
    ranked = customers.withColumn("band_rank", row_number().over(band_window))
    return ranked.filter(col("band_rank") <= k)


def build_top_debtors_report(
    customers: DataFrame, phones: DataFrame, k: int = 100
) -> DataFrame:
    """Return the customers from ``rank_top_debtors`` with their preferred phone number, if any."""
    top_debtors = checkpoint(rank_top_debtors(customers, k))
    # At most k rows per band, so broadcast them to filter the phones during the scan.
    debtor_phones = phones.join(broadcast(top_debtors), "identificacion", "left_semi")
    return top_debtors.join(
        select_preferred_phones(debtor_phones), "identificacion", "left"
    ).select(
        "rango_mora_cliente",
        "band_rank",
        "identificacion",
        "saldo_total_cliente",
        "num_productos",
        "telefono",
    )


def balance_concentration(customers: DataFrame) -> DataFrame:
    """Compute the balance and cumulative share per customer percentile, largest debtors first."""
    balances = customers.select("identificacion", "saldo_total_cliente")
    percentile_totals = (
        with_ntile(balances, "top_percent", 100, *_balance_desc_order())
        .groupBy("top_percent")
        .agg(
            count("*").alias("customers"),
            F.sum("saldo_total_cliente").alias("saldo_total"),
            F.min("saldo_total_cliente").alias("min_saldo"),
        )
    )
    # Unpartitioned windows are safe here: there are at most 100 summary rows.
    running_total = F.sum("saldo_total").over(Window.orderBy("top_percent"))
    grand_total = F.sum("saldo_total").over(Window.partitionBy())
    return percentile_totals.withColumn(
        "cumulative_share", safe_divide(running_total, grand_total)
    )


def call_list(scored: DataFrame, phones: DataFrame) -> DataFrame:
    """Rank reachable customers with an overdue minimum payment by descending payment probability.

    ``scored`` is the portfolio after ``Scorecard.apply``. Each customer is represented by their
    highest-scoring overdue obligation.
    """
    is_eligible = (
        (col("dias_mora") > 0)
        & (col("pago_minimo") > 0)
        & (col("cumple_pago_minimo") == NO_COMPLIANCE)
        & col("points").isNotNull()
    )
    top_obligation = F.min(
        struct(
            (-col("points")).alias("call_order"), "row_id", "obligacion", "probability"
        )
    )
    customers = (
        group_by_customer(filter_without_pushdown(scored, is_eligible))
        .agg(top_obligation.alias("lead"), F.sum(_shortfall()).alias("shortfall"))
        .join(select_preferred_phones(phones), "identificacion")
        .select("identificacion", "lead.*", "shortfall", "telefono")
    )
    ranked, _ = with_global_row_number(
        customers, "call_rank", "call_order", "identificacion"
    )
    return ranked.select(
        "identificacion",
        "call_rank",
        "row_id",
        "obligacion",
        "probability",
        "shortfall",
        "telefono",
    )


def _shortfall() -> Column:
    return col("pago_minimo") - col("total_pagos")


def _balance_desc_order() -> list[Column]:
    return [desc("saldo_total_cliente"), asc("identificacion")]
