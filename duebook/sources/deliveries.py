"""Branch deliveries: many delimited files, each with its own header, stored as a table of lines.

The table has the columns ``line_id`` (increasing in file order), ``delivery_id``, ``file_kind`` and
``raw_line`` (Latin-1 bytes). Lines are parsed without grouping them by file, so even a single very
large file is processed in parallel.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    count_if,
    decode,
    get,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nvl2,
    regexp_extract,
    size,
    transform,
    when,
)

from duebook.functions.delimited import header_name, split_fields
from duebook.functions.numbers import parse_amount
from duebook.functions.text import null_if_missing
from duebook.layouts import EXTRACT_ENCODING, LAYOUTS, FileLayout
from duebook.operators.frames import compute_once
from duebook.operators.joins import salted_join
from duebook.operators.ordering import with_global_row_number
from duebook.sources.records import BAD_HEADER, BAD_QUOTING, TOO_MANY_FIELDS
from duebook.storage import checkpoint, new_scratch_folder

FILE_KEY = ["delivery_id", "file_kind"]

# Header metadata takes about 150 bytes per file, so this caps the broadcast at about 30 MB.
MAX_BROADCAST_FILES = 200_000

_QUARANTINE = "quarantine"


def read_delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files at ``<folder>/<delivery number>/<extract name>`` into a table of lines.

    An unrecognised file name is used as the ``file_kind``, so its lines are later quarantined.
    """
    text_df = spark.read.text(posixpath.join(folder, "*", "*"))
    path = col("_metadata.file_path")
    name = col("_metadata.file_name")
    kind_exprs = (when(name == layout.file_name, layout.kind) for layout in LAYOUTS)
    lines = text_df.select(
        regexp_extract(path, "([^/]+)/[^/]+$", 1).cast("bigint").alias("delivery_id"),
        coalesce(*kind_exprs, name).alias("file_kind"),
        col("value").cast("binary").alias("raw_line"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
    )
    numbered_lines, _ = with_global_row_number(
        lines, "line_id", *FILE_KEY, "block", "place"
    )
    return numbered_lines.select("line_id", *FILE_KEY, "raw_line")


def validate_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its normalised column names and header validation result.

    ``verdict`` is ``UNREADABLE``, ``DUPLICATE_COLUMN``, ``MISSING_COLUMN`` or ``OK``.
    """
    return _parse_headers(lines).select(
        *FILE_KEY,
        array_join("names", ",").alias("column_names"),
        when(size("absent") > 0, array_join("absent", ",")).alias("missing_columns"),
        "verdict",
        "data_lines",
    )


def parse_and_validate_lines(
    lines: DataFrame, max_broadcast_files: int = MAX_BROADCAST_FILES
) -> DataFrame:
    """Split each data line into fields and validate it against its file's header.

    Adds ``line_text``, ``fields``, ``positions`` (the field index of each layout column),
    ``reason`` (the rejection reason, null for valid lines) and ``destination``.
    """
    header_metadata = checkpoint(
        _parse_headers(lines).select(
            *FILE_KEY,
            "header_line",
            (col("verdict") == "OK").alias("loadable"),
            size("names").alias("width"),
            _dispatch_by_layout(_column_positions).alias("positions"),
        )
    )
    non_empty = lines.filter(length("raw_line") > 0)
    if header_metadata.count() <= max_broadcast_files:
        joined = non_empty.join(broadcast(header_metadata), FILE_KEY)
    else:
        joined = salted_join(
            non_empty, header_metadata, FILE_KEY, "inner", spread_by="line_id"
        )
    line_text = decode("raw_line", EXTRACT_ENCODING)
    fields = _dispatch_by_layout(
        lambda layout: split_fields(col("line_text"), layout.separator)
    )
    reason = (
        when(~col("loadable"), BAD_HEADER)
        .when(col("fields").isNull(), BAD_QUOTING)
        .when(size("fields") > col("width"), TOO_MANY_FIELDS)
    )
    return (
        joined.filter(col("line_id") != col("header_line"))
        .withColumn("line_text", line_text)
        .transform(compute_once, fields=fields)
        .withColumn("reason", reason)
        .withColumn("destination", nvl2("reason", lit(_QUARANTINE), "file_kind"))
        .drop("header_line", "loadable", "width")
    )


def store_lines(parsed: DataFrame) -> DataFrame:
    """Materialise parsed lines, partitioned by ``destination`` to allow partition pruning."""
    is_rejected = col("reason").isNotNull()
    raw_cols = {
        name: when(is_rejected, col(name)) for name in ("line_text", "raw_line")
    }
    df = parsed.withColumns(raw_cols)
    path = new_scratch_folder(parsed.sparkSession, "delivered")
    df.write.partitionBy("destination").parquet(path)
    return parsed.sparkSession.read.schema(df.schema).parquet(path)


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return lines rejected by ``parse_and_validate_lines``, with their reason and raw bytes."""
    rejected = parsed.filter(col("destination") == _QUARANTINE)
    return rejected.select("line_id", *FILE_KEY, "reason", "line_text", "raw_line")


def get_valid_records(parsed: DataFrame, layout: FileLayout) -> DataFrame:
    """Return the valid lines of one file kind as a typed DataFrame with the layout's columns."""
    accepted = parsed.filter(col("destination") == layout.kind)

    def parse_field(index: int, name: str) -> Column:
        text = get("fields", get("positions", index))
        return (
            parse_amount(text) if name in layout.amounts else null_if_missing(text)
        ).alias(name)

    typed_cols = (parse_field(index, name) for index, name in enumerate(layout.columns))
    return accepted.select("line_id", "delivery_id", *typed_cols)


def _parse_headers(lines: DataFrame) -> DataFrame:
    files = lines.groupBy(FILE_KEY).agg(
        F.min("line_id").alias("header_line"),
        decode(min_by("raw_line", "line_id"), EXTRACT_ENCODING).alias("header"),
        count_if(length("raw_line") > 0).alias("filled_lines"),
    )
    has_header = length("header") > 0
    required_columns = _dispatch_by_layout(lambda layout: lit(sorted(layout.required)))
    header_status = (
        when(col("names").isNull(), "UNREADABLE")
        .when(size(array_distinct("names")) < size("names"), "DUPLICATE_COLUMN")
        .when(size("absent") > 0, "MISSING_COLUMN")
        .otherwise("OK")
    )
    return (
        files.withColumn("names", when(has_header, _dispatch_by_layout(_header_names)))
        .withColumn("absent", array_except(required_columns, "names"))
        .withColumn("verdict", header_status)
        .withColumn("data_lines", col("filled_lines") - has_header.cast("int"))
    )


def _header_names(layout: FileLayout) -> Column:
    def normalize_name(field: Column) -> Column:
        name = header_name(field)
        for alias, canonical_name in layout.aliases.items():
            name = when(name == alias, canonical_name).otherwise(name)
        return name

    return transform(split_fields(col("header"), layout.separator), normalize_name)


def _column_positions(layout: FileLayout) -> Column:
    return array(
        *((array_position("names", name) - 1).cast("int") for name in layout.columns)
    )


def _dispatch_by_layout(build_expr: Callable[[FileLayout], Column]) -> Column:
    """Return the expression for the layout matching ``file_kind``, or null for an unknown kind."""
    kind = col("file_kind")
    return coalesce(
        *(when(kind == layout.kind, build_expr(layout)) for layout in LAYOUTS)
    )
