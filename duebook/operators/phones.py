"""Clean raw phone numbers and aggregate them into one contact row per customer."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    lit,
    nullif,
    sequence,
    sort_array,
    substring,
    when,
)

from duebook.functions.keys import as_key
from duebook.functions.numbers import sum_or_zero
from duebook.functions.phones import LANDLINE, MOBILE, extract_phone_digits, phone_type
from duebook.functions.text import null_if_missing
from duebook.operators.frames import compute_once
from duebook.operators.ordering import with_running_aggregate

# Maps each phone type to the column that lists a customer's numbers of that type.
LIST_COLUMNS = {MOBILE: "celulares", LANDLINE: "fijos"}

# Maps each list column to the slot columns it is split into on export.
Slots = Mapping[str, list[str]]

_OCCURRENCES = "_copies"
_CHUNK_DIGITS = 4


def classify_phones(raw_phones: DataFrame) -> DataFrame:
    """Normalize the customer key and add each number's digits and type (null if invalid).

    The input column may be ``telefono_1`` or ``telefono``; the output column is ``telefono``.
    """
    normalized = raw_phones.withColumnRenamed("telefono_1", "telefono").withColumns(
        {
            "identificacion": as_key(col("identificacion").cast("string")),
            "telefono": null_if_missing(col("telefono").cast("string")),
        }
    )
    with_digits = compute_once(
        normalized, telefono_limpio=extract_phone_digits(col("telefono"))
    )
    return with_digits.withColumn("tipo_telefono", phone_type(col("telefono_limpio")))


def clean_phones(raw_phones: DataFrame) -> DataFrame:
    """Return the rows with a valid mobile or landline number, keeping duplicates."""
    return classify_phones(raw_phones).filter(col("tipo_telefono").isNotNull())


def count_phone_occurrences(phones: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Aggregate to one row per customer and distinct number, with its occurrence count.

    The functions below accept either these pre-aggregated rows or cleaned phone rows.
    """
    return (
        phones.filter(col("identificacion").isNotNull())
        .groupBy(*scope, "identificacion", "tipo_telefono", "telefono_limpio")
        .agg(F.sum(_occurrence_count(phones)).alias(_OCCURRENCES))
    )


def build_contact_lists(phones: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return one row per customer, with mobiles and landlines as sorted comma-separated lists.

    A number appears once per source row, but duplicates are reduced to counts before any shuffle.
    Numbers are then sorted and concatenated in chunks by prefix, which spreads a hot customer key
    across many tasks and leaves only the chunks for the final task to concatenate.
    """
    customer_keys = [*scope, "identificacion"]
    repeated = array_join(
        array_repeat("telefono_limpio", col(_OCCURRENCES).cast("int")), ","
    )
    chunks = (
        count_phone_occurrences(phones, scope)
        .groupBy(
            *customer_keys,
            "tipo_telefono",
            substring("telefono_limpio", 1, _CHUNK_DIGITS),
        )
        .agg(
            _concat_sorted(repeated).alias("piece"),
            F.sum(_OCCURRENCES).alias(_OCCURRENCES),
        )
    )
    list_exprs, count_exprs = [], []
    for kind, name in LIST_COLUMNS.items():
        list_exprs.append(
            nullif(_concat_sorted(_when_phone_type(kind, col("piece"))), lit("")).alias(
                name
            )
        )
        count_exprs.append(
            sum_or_zero(_when_phone_type(kind, col(_OCCURRENCES))).alias(f"num_{name}")
        )
    return chunks.groupBy(customer_keys).agg(*list_exprs, *count_exprs)


def assign_phone_slots(phones: DataFrame) -> DataFrame:
    """Return contacts in long format: one row per phone occurrence, with its slot and slot name.

    Unlike the wide format, this never collects all of a customer's numbers in one row or task.
    """
    running_counts = with_running_aggregate(
        count_phone_occurrences(phones),
        "last_slot",
        F.sum,
        _OCCURRENCES,
        partition_by=["identificacion", "tipo_telefono"],
        order_by=["telefono_limpio"],
    )
    slots = sequence(col("last_slot") - col(_OCCURRENCES) + 1, "last_slot")
    prefix = coalesce(
        *(_when_phone_type(kind, lit(kind.lower())) for kind in LIST_COLUMNS)
    )
    return running_counts.select(
        "identificacion",
        "tipo_telefono",
        "telefono_limpio",
        explode(slots).alias("slot"),
    ).withColumn("slot_name", concat_ws("_", prefix, "slot"))


def select_preferred_phones(phones: DataFrame) -> DataFrame:
    """Select each customer's lowest mobile number, falling back to the lowest landline."""
    min_by_type = [
        F.min(_when_phone_type(kind, col("telefono_limpio")))
        for kind in (MOBILE, LANDLINE)
    ]
    return (
        phones.filter(col("identificacion").isNotNull())
        .groupBy("identificacion")
        .agg(coalesce(*min_by_type).alias("telefono"))
    )


def compute_slot_names(phones: DataFrame) -> Slots:
    """Return the slot columns each phone list needs to fit any customer's cleaned numbers.

    The names are ``celular_1..n`` and ``fijo_1..m``, sorted lexicographically, with no upper limit.
    """
    count_exprs = (
        F.sum(_when_phone_type(kind, _occurrence_count(phones))).alias(kind)
        for kind in LIST_COLUMNS
    )
    customer_counts = (
        phones.dropna(subset="identificacion")
        .groupBy("identificacion")
        .agg(*count_exprs)
    )
    max_counts = customer_counts.agg(*map(F.max, LIST_COLUMNS)).first()
    return {
        name: sorted(f"{kind.lower()}_{slot + 1}" for slot in range(size or 0))
        for (kind, name), size in zip(LIST_COLUMNS.items(), max_counts, strict=True)
    }


def get_slot_columns(
    df: DataFrame, phone_types: Sequence[str] = tuple(LIST_COLUMNS)
) -> list[str]:
    """Return the names of the slot columns for the given phone types, in slot order."""
    pattern = re.compile(rf"(?:{'|'.join(phone_types).lower()})_([0-9]+)")
    slot_numbers = {
        name: int(match[1]) for name in df.columns if (match := pattern.fullmatch(name))
    }
    return sorted(slot_numbers, key=slot_numbers.get)


def collapse_slots_to_lists(df: DataFrame) -> DataFrame:
    """Replace an export's slot columns with the two phone list columns, appended last."""
    list_exprs = {}
    for kind, name in LIST_COLUMNS.items():
        slots = get_slot_columns(df, [kind])
        list_exprs[name] = nullif(
            expr(f"concat_ws(',', array({', '.join(slots)}))"), lit("")
        )
    return df.withColumns(list_exprs).drop(*get_slot_columns(df))


def _occurrence_count(phones: DataFrame) -> Column:
    return col(_OCCURRENCES) if _OCCURRENCES in phones.columns else lit(1)


def _concat_sorted(values: Column) -> Column:
    return array_join(sort_array(collect_list(values)), ",")


def _when_phone_type(kind: str, value: Column) -> Column:
    return when(col("tipo_telefono") == kind, value)
