"""Delimited UTF-8 exports of the enriched portfolio and the contact table, for use outside Spark.

An export is a folder of part files, and every non-empty part starts with the header. There is one
column per phone slot. The decimal separator is a dot, nulls are empty, and quotes are escaped by
doubling.
"""

from __future__ import annotations

import csv
import io
import posixpath
from collections.abc import Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    monotonically_increasing_id,
    repeat,
    replace,
    rtrim,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from duebook.functions.numbers import AMOUNT_TYPE, TOTAL_TYPE
from duebook.operators.frames import compute_once, create_small_dataframe, quoted
from duebook.operators.phones import Slots, collapse_slots_to_lists
from duebook.session import run_concurrently
from duebook.sources.delimited import read_header, build_reader_options

EXPORT_ENCODING = "UTF-8"
SEPARATORS = {"comma": ",", "pipe": "|"}

# All other columns are strings, so identifiers and phone numbers keep their leading zeros.
_NUMERIC_COLUMNS = {
    "row_id": "bigint",
    "saldo_capital_mes": AMOUNT_TYPE,
    "pago_minimo": AMOUNT_TYPE,
    "dias_mora": AMOUNT_TYPE,
    "total_pagos": TOTAL_TYPE,
    "num_pagos": "bigint",
    "saldo_total_cliente": TOTAL_TYPE,
}
# The low 33 bits of monotonically_increasing_id hold the row offset within a partition.
_PARTITION_OFFSET_MASK = (1 << 33) - 1


def export_path(output_dir: str, export_format: str) -> str:
    """Return the path of the ``comma`` or ``pipe`` export within a job's output folder."""
    return posixpath.join(output_dir, f"portfolio_{export_format}")


def write_exports(
    portfolio: DataFrame,
    slots: Slots,
    output_dir: str,
    formats: Sequence[str] = tuple(SEPARATORS),
) -> None:
    """Overwrite the exports. Materialise ``portfolio`` first, as it is read several times."""

    def write_export(export_format: str) -> None:
        writer = _build_line_writer(portfolio, slots, SEPARATORS[export_format])
        writer.mode("overwrite").text(export_path(output_dir, export_format))

    run_concurrently(
        portfolio.sparkSession, *(partial(write_export, name) for name in formats)
    )


def write_contacts(contacts: DataFrame, slots: Slots, path: str) -> None:
    """Write materialised ``build_contact_lists`` output to a new folder as CSV for a dialler."""
    _build_line_writer(
        contacts.select("identificacion", *slots), slots, SEPARATORS["comma"]
    ).text(path)


def read_export(
    spark: SparkSession, path: str, export_format: str = "pipe"
) -> DataFrame:
    """Read an export with an explicit schema, keeping one column per phone slot."""
    separator = SEPARATORS[export_format]
    header = read_header(spark, path, separator, EXPORT_ENCODING)
    fields = (
        f"{quoted(name)} {_NUMERIC_COLUMNS.get(name, 'string')}"
        for name in header.titles
    )
    return (
        spark.read.schema(", ".join(fields))
        .options(**build_reader_options(header, separator, EXPORT_ENCODING))
        .csv(path, mode="FAILFAST")
    )


def read_portfolio(
    spark: SparkSession, output_dir: str, export_format: str = "pipe"
) -> DataFrame:
    """Read the enriched portfolio back from the output of ``write_exports``."""
    return collapse_slots_to_lists(
        read_export(spark, export_path(output_dir, export_format), export_format)
    )


def _build_line_writer(df: DataFrame, slots: Slots, separator: str) -> DataFrameWriter:
    """Build a writer that serialises each row as one line of delimited text.

    Spark's CSV writer would need a column per slot, so a single customer with thousands of phone
    numbers would make the generated code too large to run efficiently. This writer uses one
    expression per phone list instead.
    """

    def format_field(name: str, data_type: str) -> Column:
        value = col(quoted(name))
        if name in slots:
            return _format_slot_fields(value, len(slots[name]), separator)
        text = (
            _format_decimal_field(value)
            if "decimal" in data_type
            else _format_text_field(value, separator)
        )
        return coalesce(text, lit(""))

    output_columns = [
        column for name in df.columns for column in slots.get(name, [name])
    ]
    header = _format_header(output_columns, separator)
    if df.isEmpty():
        return create_small_dataframe(
            df.sparkSession, [(header,)], "value string"
        ).write

    phone_lists = {
        name: _phones_with_positions(name, columns) for name, columns in slots.items()
    }
    rows = compute_once(df, **phone_lists).drop(
        *(name for name in slots if not slots[name])
    )
    line = concat_ws(
        separator, *(format_field(name, dtype) for name, dtype in rows.dtypes)
    )
    # Each task writes one part file, so prepend the header to the first row of each partition.
    is_first_row = monotonically_increasing_id().bitwiseAND(_PARTITION_OFFSET_MASK) == 0
    lines = rows.select(concat_ws("\n", when(is_first_row, header), line))
    return lines.write.option("maxRecordsPerFile", 0)


def _format_header(columns: Sequence[str], separator: str) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator, lineterminator="").writerow(columns)
    return buffer.getvalue()


def _phones_with_positions(list_column: str, columns: Sequence[str]) -> Column:
    """Pair each phone number with its column position (``place``) and sort by that position."""
    slot_order = sorted(
        range(len(columns)), key=lambda i: int(columns[i].rpartition("_")[2])
    )
    positions = split(lit(",".join(map(str, slot_order))), ",").try_cast("array<int>")
    phones = transform(
        split(list_column, ","),
        lambda number, slot: struct(
            positions[slot].alias("place"), number.alias("number")
        ),
    )
    return sort_array(phones)


def _format_slot_fields(phones: Column, num_slots: int, separator: str) -> Column:
    """Format all slot fields. Empty slots are written as runs of separators, which is cheap."""

    def pad(prev_idx: Column, end: Column | int) -> Column:
        return repeat(
            lit(separator), end - coalesce(get(phones, prev_idx).place, lit(0))
        )

    fields = transform(
        phones, lambda phone, i: concat(pad(i - 1, phone.place), phone.number)
    )
    return concat_ws("", fields, pad(array_size(phones) - 1, num_slots - 1))


def _format_decimal_field(value: Column) -> Column:
    fixed_scale_text = value.cast(TOTAL_TYPE).cast("string")
    return rtrim(rtrim(fixed_scale_text, lit("0")), lit("."))


def _format_text_field(value: Column, separator: str) -> Column:
    text = value.cast("string")
    needs_quotes = reduce(
        or_, (text.contains(char) for char in (separator, '"', "\n", "\r"))
    )
    quote = lit('"')
    quoted_text = concat(quote, replace(text, quote, lit('""')), quote)
    return when(needs_quotes, quoted_text).otherwise(text)
