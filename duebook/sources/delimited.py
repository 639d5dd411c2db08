"""CSV reader helpers for extracts and exports: header row, doubled quotes, empty fields as null."""

from __future__ import annotations

import csv
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from duebook.layouts import HeaderError

_SPARK_MAX_COLUMNS = 20_480


@dataclass(frozen=True)
class Header:
    """The column names and line terminator of a delimited file's header."""

    titles: list[str]
    line_end: str = "\n"


def read_header(
    spark: SparkSession, path: str, separator: str, encoding: str
) -> Header:
    """Read the header of a file, or of one part file in a folder."""
    lines = spark.read.text(path, lineSep="\n").filter(~col("value").isin("", "\r"))
    first_row = lines.select(col("value").cast("binary")).first()
    if first_row is None:
        raise HeaderError(f"{path} has no header")
    line = bytes(first_row.value).decode(encoding)
    try:
        titles = next(csv.reader([line], delimiter=separator, strict=True))
    except csv.Error as error:
        raise HeaderError(
            f"the header line of {path} cannot be read: {error}"
        ) from error
    return Header(titles, "\r\n" if line.endswith("\r") else "\n")


def build_reader_options(
    header: Header, separator: str, encoding: str
) -> dict[str, str | int | bool]:
    """Build Spark CSV reader options that preserve every character of every field."""
    return {
        "sep": separator,
        "encoding": encoding,
        "header": True,
        # Fail on a part file with a different header instead of mapping its columns by position.
        "enforceSchema": False,
        "multiLine": True,
        # With line separator auto-detection, the reader rewrites line breaks inside quoted text.
        "lineSep": header.line_end,
        "escape": '"',
        # The default is NUL, which the reader would then drop from quoted text.
        "charToEscapeQuoteEscaping": '"',
        "maxColumns": max(_SPARK_MAX_COLUMNS, 2 * len(header.titles)),
    }
