"""Column expressions for parsing delimited lines."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    translate,
    when,
)

from duebook.functions.text import LATIN_1

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_UNCLOSED_FIELD_PATTERN = '"(?:[^"]++|"")*+'


def split_fields(line: Column, separator: str) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed.

    A field that starts with a quote must end with one, right before a separator or the end of the
    line. Any other quote is literal text. Spark's ``from_csv`` would silently repair malformed
    lines.
    """
    pattern = lit(f"({_field_pattern(separator)}){_hex_escape(separator)}")
    terminated_line = concat(line, lit(separator))
    fields = transform(regexp_extract_all(terminated_line, pattern, 1), _unquote)
    plain_fields = split(line, re.escape(separator), -1)
    return when(~line.contains('"'), plain_fields).when(
        is_well_quoted(line, separator), fields
    )


def is_well_quoted(line: Column, separator: str) -> Column:
    """Check whether every quoted field closes right before a separator or the end of the line."""
    return line.rlike(
        rf"{_complete_fields_pattern(separator)}(?>{_field_pattern(separator)})\z"
    )


def has_unclosed_quote(line: Column, separator: str) -> Column:
    """Check whether an otherwise well-formed line ends inside a quoted field."""
    return line.rlike(
        rf"{_complete_fields_pattern(separator)}{_UNCLOSED_FIELD_PATTERN}\z"
    )


def header_name(text: Column) -> Column:
    """Normalize a Latin-1 header field: trim, lowercase and replace spaces with underscores."""
    whitespace = _hex_escape("".join(filter(str.isspace, LATIN_1)))
    uppercase = "".join(filter(str.isupper, LATIN_1))
    trimmed = regexp_replace(text, rf"^[{whitespace}]+|[{whitespace}]+\z", "")
    return translate(trimmed, uppercase + " ", uppercase.lower() + "_")


def _field_pattern(separator: str) -> str:
    return f'{_UNCLOSED_FIELD_PATTERN}"|(?!")[^{_hex_escape(separator)}]*+'


def _complete_fields_pattern(separator: str) -> str:
    return f"^(?:(?>{_field_pattern(separator)}){_hex_escape(separator)})*+"


def _hex_escape(chars: str) -> str:
    return "".join(rf"\x{ord(char):02x}" for char in chars)


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
