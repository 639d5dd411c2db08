"""Missing-value handling and accent-insensitive text normalization."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    lit,
    regexp_replace,
    replace,
    split,
    translate,
    trim,
    when,
)

# Placeholders that spreadsheets and databases export for nulls. Matched against the whole field.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

LATIN_1 = "".join(map(chr, range(0x100)))


def null_if_missing(text: Column) -> Column:
    """Replace values listed in ``MISSING_MARKERS`` with null."""
    # Spark constant-folds this into one array; a literal per marker is far slower to build.
    markers = split(lit(",".join(MISSING_MARKERS)), ",")
    return when(~array_contains(markers, text), text)


def _fold_to_ascii(char: str) -> str:
    decomposed = unicodedata.normalize("NFKD", char)
    return "".join(filter(str.isascii, decomposed)).lower()


def fold_text(text: Column, alphabet: str = LATIN_1) -> Column:
    """Normalize text to lowercase ASCII words: ``¡CRÉDITO Nº 2!`` becomes ``credito no 2``.

    Spark has no Unicode decomposition, so the ASCII form of each character in ``alphabet`` is
    precomputed and applied with ``translate``. Other non-ASCII characters are removed.
    """
    char_map = {}
    for char in alphabet:
        ascii_form = _fold_to_ascii(char)
        if len(ascii_form) > 1:
            text = replace(text, lit(char), lit(ascii_form))
        elif ascii_form and ascii_form != char:
            char_map[char] = ascii_form
    translated = translate(text, "".join(char_map), "".join(char_map.values()))
    ascii_only = regexp_replace(translated, r"[^\x00-\x7f]+", "")
    return trim(regexp_replace(ascii_only, "[^a-z0-9]+", " "))
