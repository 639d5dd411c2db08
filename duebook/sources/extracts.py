"""Readers for the lender's Latin-1 extracts: single files, or part files with the same header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from duebook.functions.text import null_if_missing
from duebook.layouts import EXTRACT_ENCODING, OBLIGATIONS, FileLayout, column_names
from duebook.sources import records
from duebook.sources.delimited import read_header
from duebook.sources.records import (
    RecordFormat,
    ParsedRecords,
    decode_lines_with_metadata,
)
from duebook.sources.tables import SCHEMAS

_ERROR_MESSAGES = {
    records.BAD_HEADER: "the header differs from that of another part",
    records.BAD_QUOTING: "a quoted field does not end right before a separator or line end",
    records.UNCLOSED_QUOTE: "a quote is opened and not properly closed",
    records.TOO_MANY_FIELDS: "there are more fields than the header has",
}


class ExtractError(ValueError):
    """An extract holds a record that cannot be read with certainty."""


def load_extract(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Load any extract as string columns, preceded by a ``record_no`` assigned in file order.

    Column names are normalised and missing values are null. See ``read_extract`` for errors.
    """
    names = column_names(read_header(spark, path, separator, EXTRACT_ENCODING).titles)
    df = _read_fail_fast(spark, path, RecordFormat(separator, names), numbered=True)
    values = (null_if_missing(col(field)) for field in df.columns[1:])
    return df.select("record_no", *values).toDF("record_no", *names)


def read_extract(spark: SparkSession, path: str, layout: FileLayout) -> DataFrame:
    """Read an extract with normalised column names and every field as a string.

    Schema inference would drop leading zeros from keys and misread ``1.500``, so it is not used.
    The files are parsed eagerly, once and in parallel, into a table in the shared folder. Bad
    quoting or too many fields raise an ``ExtractError`` with the file and line number. Obligations
    are identified by a numeric ``row_id``, which defaults to the record number if the file has no
    such column.
    """
    titles = read_header(spark, path, layout.separator, EXTRACT_ENCODING).titles
    names = layout.bind(titles)
    needs_row_id = layout is OBLIGATIONS and "row_id" not in names
    record_format = RecordFormat(layout.separator, column_names(titles))
    df = _read_fail_fast(spark, path, record_format, numbered=needs_row_id)
    if needs_row_id:
        return df.toDF("row_id", *names)
    df = df.toDF(*names)
    return (
        df.withColumn("row_id", df.row_id.cast("bigint"))
        if layout is OBLIGATIONS
        else df
    )


def stream_extract_lines(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the lines of extracts as they arrive in a folder; see ``parse_extract_batch``."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return decode_lines_with_metadata(reader.text(folder, lineSep="\n"))


def parse_extract_batch(lines: DataFrame, layout: FileLayout) -> ParsedRecords:
    """Parse one micro-batch from ``stream_extract_lines`` into the raw table's schema.

    Each header must list the schema's columns in order. Unparseable IDs and timestamps become null.
    """
    schema = StructType.fromDDL(SCHEMAS[layout.kind])
    accepted, rejected = RecordFormat(layout.separator, schema.names).parse(lines)
    typed_cols = {
        field.name: col(field.name).try_cast(field.dataType) for field in schema
    }
    return ParsedRecords(accepted.toDF(*schema.names).withColumns(typed_cols), rejected)


def _read_fail_fast(
    spark: SparkSession, path: str, record_format: RecordFormat, numbered: bool
) -> DataFrame:
    lines = decode_lines_with_metadata(spark.read.text(path, lineSep="\n"))
    accepted, rejected = record_format.parse(lines, numbered)
    if rejected is not None and (error := rejected.orderBy("file", "line_no").first()):
        raise ExtractError(
            f"{error.file}, line {error.line_no}: {_ERROR_MESSAGES[error.reason]}"
        )
    return accepted
