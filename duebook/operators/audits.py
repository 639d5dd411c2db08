"""Data quality audits for values lost in cleaning, unmatched join keys and double counting."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    array_remove,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    length,
    lit,
    max_by,
    posexplode,
    size,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from duebook.functions.keys import embedded_key, first_digit_run, is_all_digits
from duebook.functions.numbers import zero_if_null, parse_amount, sum_or_zero
from duebook.functions.phones import VALID_LENGTHS, extract_phone_digits, phone_type
from duebook.functions.text import null_if_missing
from duebook.layouts import OBLIGATIONS, PAYMENTS
from duebook.operators.frames import (
    create_small_dataframe,
    union_all,
    fill_missing_groups,
)
from duebook.operators.obligations import filter_with_account
from duebook.operators.payments import APPROVED, clean_payments, has_status
from duebook.operators.phones import classify_phones

MATCH_CLASSES = ("BOTH", "OBLIGATIONS_ONLY", "SOURCE_ONLY", "NULL_KEY")
PAYMENT_OUTCOMES = (
    "NOT_APPROVED",
    "NO_AMOUNT",
    "NO_ACCOUNT",
    "ORPHAN",
    "MATCHED_ONCE",
    "MATCHED_MANY",
)
SOURCE_FIELDS = {
    "obligations": OBLIGATIONS.required,
    "payments": PAYMENTS.required,
    "phones": ("identificacion", "telefono_1"),
}


def count_by_status(raw_payments: DataFrame) -> DataFrame:
    """Count payment rows by raw status, grouping all missing statuses under null."""
    status = null_if_missing(col("estado_pago")).alias("estado_pago")
    return raw_payments.groupBy(status).agg(count("*").alias("payment_rows"))


def join_key_audit(
    obligations: DataFrame, approved: DataFrame, phones: DataFrame
) -> DataFrame:
    """Count matched, unmatched and null keys and their rows for the payment and phone joins.

    Both sides are unioned and counted per key instead of joined, so hot keys cause no skew.
    """
    joins = {"payments": ("cuenta", approved), "phones": ("identificacion", phones)}
    key_rows = union_all(
        side.select(
            lit(join_name).alias("join_name"),
            col(join_key).alias("key"),
            lit(is_source).alias("is_source"),
        )
        for join_name, (join_key, source) in joins.items()
        for side, is_source in ((obligations, False), (source, True))
    )
    key_counts = key_rows.groupBy("join_name", "key").agg(
        count_if(~col("is_source")).alias("obligation_rows"),
        count_if("is_source").alias("source_rows"),
    )
    match_class = (
        when(col("key").isNull(), "NULL_KEY")
        .when(col("source_rows") == 0, "OBLIGATIONS_ONLY")
        .when(col("obligation_rows") == 0, "SOURCE_ONLY")
        .otherwise("BOTH")
    )
    report = key_counts.groupBy("join_name", match_class.alias("match_class")).agg(
        count("key").alias("distinct_keys"),
        F.sum("obligation_rows").alias("obligation_rows"),
        F.sum("source_rows").alias("source_rows"),
    )
    groups = create_small_dataframe(
        report.sparkSession,
        product(joins, MATCH_CLASSES),
        "join_name string, match_class string",
    )
    return fill_missing_groups(
        report, groups, ["distinct_keys", "obligation_rows", "source_rows"]
    )


def payment_reconciliation(
    obligations: DataFrame, raw_payments: DataFrame
) -> DataFrame:
    """Summarize payment rows by outcome, including the amount credited to the portfolio."""
    drop_reason = (
        when(~coalesce(has_status(APPROVED), lit(False)), "NOT_APPROVED")
        .when(col("pagos").isNull(), "NO_AMOUNT")
        .when(col("cuenta").isNull(), "NO_ACCOUNT")
    )
    # Null the account of dropped rows so partial aggregation combines them before the shuffle.
    payments = (
        clean_payments(raw_payments)
        .withColumn("lost_as", drop_reason)
        .groupBy(
            "lost_as", when(col("lost_as").isNull(), col("cuenta")).alias("cuenta")
        )
        .agg(count("*").alias("payment_rows"), sum_or_zero("pagos").alias("amount"))
    )
    obligation_counts = obligations.groupBy("cuenta").agg(count("*").alias("matches"))
    matches = col("matches")
    outcome = coalesce(
        "lost_as",
        when(matches == 1, "MATCHED_ONCE")
        .when(matches > 1, "MATCHED_MANY")
        .otherwise("ORPHAN"),
    )
    report = (
        payments.join(obligation_counts, "cuenta", "left")
        .groupBy(outcome.alias("outcome"))
        .agg(
            F.sum("payment_rows").alias("payment_rows"),
            sum_or_zero("amount").alias("amount"),
            sum_or_zero(col("amount") * matches).alias("credited_amount"),
        )
    )
    groups = create_small_dataframe(
        report.sparkSession, zip(PAYMENT_OUTCOMES), "outcome string"
    )
    return fill_missing_groups(
        report, groups, ["payment_rows", "amount", "credited_amount"]
    )


def get_known_accounts(obligations: DataFrame) -> DataFrame:
    """Return the distinct accounts that have an obligation."""
    return filter_with_account(obligations).select("cuenta").distinct()


def find_orphan_totals(totals: DataFrame, obligations: DataFrame) -> DataFrame:
    """Return the rows from ``payment_totals`` whose account has no obligation."""
    return totals.join(get_known_accounts(obligations), "cuenta", "left_anti")


def orphan_payments(
    totals: DataFrame, obligations: DataFrame, cuts: DataFrame
) -> DataFrame:
    """Return unmatched payment totals with each account's latest historical cut and customer."""
    last_seen = cuts.groupBy("cuenta").agg(
        F.max("fecha_corte").alias("last_cut"),
        max_by("identificacion", "fecha_corte").alias("identificacion"),
    )
    return find_orphan_totals(totals, obligations).join(last_seen, "cuenta", "left")


def orphan_match_suggestions(totals: DataFrame, obligations: DataFrame) -> DataFrame:
    """Suggest known accounts for unmatched keys that have one wrong digit or surrounding text.

    Two distinct keys differ in one position if and only if they are equal with that position
    masked, so candidates come from an equi-join on masked key hashes. At most ten accounts share a
    masked key. Only fixed-width hashes are exploded per digit; the key strings are joined back
    afterwards to verify each match.
    """
    account = col("cuenta")
    suggested = col("suggested_cuenta")
    is_numeric = is_all_digits(account)
    orphans = find_orphan_totals(totals, obligations).withColumns(
        {"orphan_id": xxhash64(account), "digits": embedded_key(account)}
    )
    known_accounts = get_known_accounts(obligations).toDF("suggested_cuenta")
    known_accounts = known_accounts.withColumn("known_id", xxhash64(suggested))

    orphan_hashes = _compute_masked_hashes(
        orphans, "orphan_id", col("digits"), is_numeric
    )
    known_hashes = _compute_masked_hashes(
        known_accounts, "known_id", suggested, lit(True)
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so a broadcast is unsafe.
    pairs = (
        orphan_hashes.join(known_hashes.hint("merge"), "pattern")
        .select("orphan_id", "known_id")
        .distinct()
    )

    mismatches = zip_with(
        split("digits", ""), split(suggested, ""), lambda a, b: a != b
    )
    is_match = (length("digits") == length(suggested)) & (
        size(array_remove(mismatches, False)) == is_numeric.cast("int")
    )
    matches = (
        pairs.join(known_accounts, "known_id")
        .join(orphans, "orphan_id")
        .filter(is_match)
    )
    return matches.select(
        "cuenta",
        "suggested_cuenta",
        when(is_numeric, "ONE_DIGIT").otherwise("EMBEDDED").alias("match_rule"),
        "total_pagos",
        count("*").over(Window.partitionBy("cuenta")).alias("candidates"),
    )


def _compute_masked_hashes(
    frame: DataFrame, id_col: str, key: Column, should_mask: Column
) -> DataFrame:
    """Pair each row's id with its key hash and, if ``should_mask``, one hash per masked digit.

    The hash is the XOR of per-digit hashes, so masking a digit takes a single XOR.
    """
    digit_hashes = transform(split(key, ""), lambda digit, pos: xxhash64(digit, pos))
    key_hash = aggregate(
        "terms", xxhash64(size("terms")), lambda acc, x: acc.bitwiseXOR(x)
    )
    mask_terms = array_prepend(when(col("masks"), col("terms")).otherwise(array()), 0)
    return (
        frame.filter(key.isNotNull())
        .select(id_col, digit_hashes.alias("terms"), should_mask.alias("masks"))
        .select(id_col, key_hash.alias("whole"), mask_terms.alias("taken_out"))
        .select(id_col, "whole", posexplode("taken_out").alias("place", "term"))
        .select(id_col, xxhash64("place", expr("whole ^ term")).alias("pattern"))
    )


def account_key_collisions(obligations: DataFrame, totals: DataFrame) -> DataFrame:
    """Find accounts shared by multiple obligation rows and the amount overcredited as a result."""
    collisions = (
        filter_with_account(obligations)
        .groupBy("cuenta")
        .agg(
            count("*").alias("obligation_rows"),
            count_distinct("obligacion").alias("distinct_obligations"),
            count_distinct("identificacion").alias("distinct_customers"),
            sum_or_zero("saldo_capital_mes").alias("saldo_capital"),
        )
        .filter(col("obligation_rows") > 1)
    )
    collision_kind = (
        when(col("distinct_customers") > 1, "SEVERAL_CUSTOMERS")
        .when(col("distinct_obligations") > 1, "SEVERAL_OBLIGATIONS")
        .otherwise("REPEATED")
    )
    return collisions.join(totals, "cuenta", "left").select(
        "cuenta",
        "obligation_rows",
        "distinct_obligations",
        "distinct_customers",
        collision_kind.alias("collision_kind"),
        "saldo_capital",
        (zero_if_null("total_pagos") * (col("obligation_rows") - 1)).alias(
            "overcredited"
        ),
    )


def repeated_obligation_lines(obligations: DataFrame) -> DataFrame:
    """Find duplicate obligation rows and the amount by which they overstate the principal.

    Duplicates have the same customer, obligation number and all three amounts after cleaning.
    Rows without an obligation number are excluded because they cannot be distinguished.
    """
    row_count = col("copies")
    return (
        obligations.filter(col("obligacion").isNotNull())
        .groupBy("identificacion", "obligacion", *OBLIGATIONS.amounts)
        .agg(F.min("row_id").alias("first_row_id"), count("*").alias("copies"))
        .filter(row_count > 1)
        .withColumn(
            "overstated_balance", zero_if_null("saldo_capital_mes") * (row_count - 1)
        )
        .select(
            "first_row_id",
            "identificacion",
            "obligacion",
            row_count,
            "overstated_balance",
        )
    )


def raw_field_profile(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count missing, distinct and invalid values for every field in ``SOURCE_FIELDS``.

    Values are counted first, so the cleaning rules run once per distinct value.
    """
    unpivoted = union_all(
        raw_tables[table]
        .unpivot([], list(fields), "column_name", "value")
        .withColumn("table_name", lit(table))
        for table, fields in SOURCE_FIELDS.items()
    )
    field = col("column_name")
    value = col("value")
    row_count = col("count")
    value_counts = unpivoted.groupBy("table_name", "column_name", "value").count()
    is_invalid = (
        when(
            field.isin(*OBLIGATIONS.amounts, *PAYMENTS.amounts),
            parse_amount(value).isNull(),
        )
        .when(field == "obligacion", first_digit_run(value).isNull())
        .when(field == "telefono_1", phone_type(extract_phone_digits(value)).isNull())
    )
    report = (
        value_counts.withColumn("value", null_if_missing(value))
        .groupBy("table_name", "column_name")
        .agg(
            F.sum(row_count).alias("total_rows"),
            sum_or_zero(when(value.isNull(), row_count)).alias("missing_rows"),
            count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            sum_or_zero(when(value.isNotNull() & is_invalid, row_count)).alias(
                "unusable_rows"
            ),
        )
    )
    groups = create_small_dataframe(
        report.sparkSession,
        [(table, name) for table, fields in SOURCE_FIELDS.items() for name in fields],
        "table_name string, column_name string",
    )
    metric_cols = ["total_rows", "missing_rows", "distinct_values", "unusable_rows"]
    return fill_missing_groups(report, groups, metric_cols)


def phone_quality_by_source(raw_phones: DataFrame) -> DataFrame:
    """Count each source's valid phone numbers by type and invalid ones by failure reason."""
    digit_count = length("telefono_limpio")
    outcome = coalesce(
        "tipo_telefono",
        when(col("telefono").isNull(), "MISSING")
        .when(digit_count.isNull(), "NO_DIGITS")
        .when(digit_count.isin(*VALID_LENGTHS), "BAD_PREFIX")
        .otherwise("BAD_LENGTH"),
    )
    source_total = F.sum("phone_rows").over(Window.partitionBy("fuente"))
    return (
        classify_phones(raw_phones)
        .groupBy(
            null_if_missing(col("fuente")).alias("fuente"), outcome.alias("outcome")
        )
        .agg(
            count("*").alias("phone_rows"),
            count_distinct("identificacion").alias("customers"),
        )
        .withColumn("share_of_source", col("phone_rows") / source_total)
    )
