"""Parse the physical lines of delimited files into records, in parallel and without data loss.

Files are split into blocks at line feeds, and each line is first parsed as a complete record. If
that succeeds for every line, parsing is done. Otherwise the parser must determine which lines start
inside a quoted field. It computes this per block for both possible initial quote states, then scans
one summary row per block on the driver to resolve the actual state.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    decode,
    get,
    last,
    left,
    length,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    nullif,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from duebook.functions.delimited import (
    header_name,
    is_well_quoted,
    has_unclosed_quote,
    split_fields,
)
from duebook.layouts import EXTRACT_ENCODING
from duebook.operators.frames import create_small_dataframe
from duebook.storage import materialize

# Rejection reason codes.
BAD_HEADER = "BAD_HEADER"
BAD_QUOTING = "BAD_QUOTING"
UNCLOSED_QUOTE = "UNCLOSED_QUOTE"
TOO_MANY_FIELDS = "TOO_MANY_FIELDS"

_BLOCK_KEY = ["file", "block"]
_RECORD_KEY = ["file", "record_no"]
_BLOCK_OFFSETS_SCHEMA = (
    "file string, block bigint, has_header boolean, starts_inside boolean, line_shift bigint, "
    "records_in_file bigint, records_before_file bigint"
)


class ParsedRecords(NamedTuple):
    """Valid records, and rejected ones with ``file``, ``line_no``, ``reason`` and ``line_text``.

    ``rejected`` is None when the single-line fast path has established that every record is valid.
    """

    accepted: DataFrame
    rejected: DataFrame | None


def decode_lines_with_metadata(text_df: DataFrame) -> DataFrame:
    """Decode lines from a batch or streaming text source, adding the file path and block offset."""
    return text_df.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        decode(col("value").cast("binary"), EXTRACT_ENCODING).alias("text"),
    )


@dataclass(frozen=True)
class RecordFormat:
    """A delimited format with normalised column names ``titles``. LF and CRLF may be mixed."""

    separator: str
    titles: Sequence[str]

    def parse(self, lines: DataFrame, numbered: bool = False) -> ParsedRecords:
        """Parse the output of ``decode_lines_with_metadata`` into one string column per title.

        The input is read once. Empty lines between records are skipped, short records are padded,
        and empty fields are null. With ``numbered``, a leading ``record_no`` column numbers the
        records from 1, ordered by file name and line. A line with an improperly closed quote is
        rejected, and the lines after it are validated individually.
        """
        indexed = lines.withColumn("place", monotonically_increasing_id())
        parsed = materialize(self._split(indexed), "lines")
        values = [nullif(name, lit("")).alias(name) for name in self._fields]
        if not numbered and _are_valid_single_line_records(parsed):
            is_record = ~col("is_blank") & ~col("is_header")
            return ParsedRecords(parsed.filter(is_record).select(values), None)

        records = self._assemble(
            materialize(_with_record_numbers(parsed), "record-lines")
        )
        reason = when(col("has_header"), col("reason")).otherwise(BAD_HEADER)
        rejected = records.filter(reason.isNotNull()).select(
            "file",
            "line_no",
            reason.alias("reason"),
            self._original_text().alias("line_text"),
        )
        accepted = records.filter(col("has_header") & col("reason").isNull())
        return ParsedRecords(
            accepted.select(*(["record_no"] if numbered else []), *values), rejected
        )

    @property
    def _fields(self) -> list[str]:
        return [f"field_{index}" for index in range(len(self.titles))]

    def _split(self, df: DataFrame) -> DataFrame:
        """Parse each ``text`` as a complete record and flag its effect on the quote state."""
        text = col("text")
        stripped = col("bare")
        fields = col("fields")
        ends_with_cr = text.endswith("\r")
        has_quote = text.contains('"')
        continuation = concat(lit('"'), stripped)
        reason = (
            when(col("opens"), UNCLOSED_QUOTE)
            .when(fields.isNull(), BAD_QUOTING)
            .when(size(fields) > len(self.titles), TOO_MANY_FIELDS)
        )
        may_be_header = fields[0].rlike(
            "(?iu)" + re.escape(self.titles[0].split("_")[0])
        )
        is_header = may_be_header & (
            transform(fields, header_name) == lit(list(self.titles))
        )
        without_cr = when(ends_with_cr, left(text, length(text) - 1)).otherwise(text)
        return (
            df.withColumn("bare", without_cr)
            .withColumn("fields", split_fields(stripped, self.separator))
            .withColumn(
                "opens", fields.isNull() & has_unclosed_quote(stripped, self.separator)
            )
            .withColumns(
                {
                    "reason": reason,
                    "stays_open": ~has_quote
                    | has_unclosed_quote(continuation, self.separator),
                    "closes": has_quote & is_well_quoted(continuation, self.separator),
                    "is_blank": stripped == "",
                    "is_header": coalesce(is_header, lit(False)),
                    "has_return": ends_with_cr,
                    # Valid lines without quotes can be reconstructed from their fields.
                    "text": when(has_quote | reason.isNotNull(), text),
                    **{
                        name: get(fields, index)
                        for index, name in enumerate(self._fields)
                    },
                }
            )
            .drop("bare", "fields")
        )

    def _original_text(self) -> Column:
        line_end = when(col("has_return"), "\r").otherwise("")
        return coalesce(
            "text", concat(concat_ws(self.separator, *self._fields), line_end)
        )

    def _assemble(self, lines: DataFrame) -> DataFrame:
        """Reassemble multi-line records. Lines of an unterminated record remain separate rows."""
        is_multiline = col("inside") | col("opens")
        fragments = lines.filter(is_multiline)
        closed_keys = lines.filter(col("inside") & col("closes")).select(_RECORD_KEY)
        ordered = sort_array(collect_list(struct("line_no", "text")))
        merged = (
            fragments.withColumn("text", self._original_text())
            .join(closed_keys, _RECORD_KEY, "left_semi")
            .groupBy(*_RECORD_KEY, "has_header")
            .agg(
                F.min("line_no").alias("line_no"),
                array_join(ordered.text, "\n").alias("text"),
            )
        )
        unclosed = fragments.filter(~col("is_blank")).join(
            closed_keys, _RECORD_KEY, "left_anti"
        )
        cols = [
            *_RECORD_KEY,
            "has_header",
            "line_no",
            "reason",
            "has_return",
            "text",
            *self._fields,
        ]
        reassembled = self._split(merged).select(cols).union(unclosed.select(cols))
        single_line_records = lines.filter(~is_multiline & ~col("is_blank")).select(
            cols
        )
        return single_line_records.union(materialize(reassembled, "long-records"))


def _are_valid_single_line_records(lines: DataFrame) -> bool:
    """Return whether every file starts with its header, never repeats it and has no bad lines."""
    position = when(col("block") == 0, col("place"))
    header_first = F.min(position) == F.min(when(col("is_header"), position))
    num_flagged = count_if(col("is_header") | col("reason").isNotNull())
    files = lines.groupBy("file").agg(
        (header_first & (num_flagged == 1)).alias("is_plain")
    )
    return files.filter(~col("is_plain").eqNullSafe(True)).isEmpty()


def _with_record_numbers(lines: DataFrame) -> DataFrame:
    """Return the data lines with ``line_no``, ``record_no`` and ``inside`` (starts in quotes)."""
    start_states = [
        _is_inside_quotes(lit(starts_inside)) for starts_inside in (False, True)
    ]
    end_states = (
        when(s, col("stays_open")).otherwise(col("opens")) for s in start_states
    )
    # Safe to collect: one row per input block, and Spark's planner already holds a list of those.
    blocks = _with_quote_state(lines).groupBy(_BLOCK_KEY)
    summaries = blocks.agg(
        F.min("place").alias("first_place"),
        count("*").alias("lines"),
        min_by("is_header", when(~col("is_blank"), col("place"))).alias("has_header"),
        array(*(count_if(_starts_record(state)) for state in start_states)).alias(
            "records"
        ),
        array(*(max_by(state, "place") for state in end_states)).alias("ends_inside"),
    )
    offsets = create_small_dataframe(
        lines.sparkSession,
        _compute_block_offsets(summaries.collect()),
        _BLOCK_OFFSETS_SCHEMA,
    )

    window = _block_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordinal = col("records_in_file") + count_if(_starts_record(col("inside"))).over(
        window
    )
    return (
        _with_quote_state(lines.join(offsets, _BLOCK_KEY))
        .withColumn("inside", _is_inside_quotes(col("starts_inside")))
        .withColumn("after_header", ordinal - col("has_header").cast("int"))
        .filter(col("after_header") > 0)
        .select(
            *lines.columns,
            "has_header",
            "inside",
            (col("place") + col("line_shift")).alias("line_no"),
            (col("records_before_file") + col("after_header")).alias("record_no"),
        )
    )


def _compute_block_offsets(summaries: list[Row]) -> Iterator[tuple]:
    """Yield each block's initial quote state and its line and record offsets."""
    record_offset = 0
    for file, group in groupby(
        sorted(summaries, key=attrgetter(*_BLOCK_KEY)), attrgetter("file")
    ):
        blocks = list(group)
        has_header = next(
            (b.has_header for b in blocks if b.has_header is not None), False
        )
        in_quotes, num_lines, num_records = False, 0, 0
        for block in blocks:
            line_offset = num_lines + 1 - block.first_place
            yield file, block.block, has_header, in_quotes, line_offset, num_records, record_offset
            num_lines = num_lines + block.lines
            num_records = num_records + block.records[in_quotes]
            in_quotes = block.ends_inside[in_quotes]
        record_offset += num_records - has_header


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """Add the cumulative effect of the preceding lines in each block on the quote state.

    A line either preserves the state, toggles it, or resets it to a fixed value. The current state
    therefore depends only on the last reset and the parity of the toggles since then.
    """
    opens_quote = col("opens")
    stays_open = col("stays_open")
    preceding_window = _block_window().rowsBetween(Window.unboundedPreceding, -1)
    is_toggled = count_if(opens_quote & ~stays_open).over(preceding_window) % 2 == 1
    reset_state = when(opens_quote == stays_open, opens_quote != col("flipped"))
    return lines.withColumn("flipped", is_toggled).withColumn(
        "settled", last(reset_state, ignorenulls=True).over(preceding_window)
    )


def _is_inside_quotes(block_starts_in_quotes: Column) -> Column:
    return coalesce("settled", block_starts_in_quotes) != col("flipped")


def _starts_record(in_quotes: Column) -> Column:
    return ~in_quotes & ~col("is_blank")


def _block_window() -> WindowSpec:
    return Window.partitionBy(_BLOCK_KEY).orderBy("place")
