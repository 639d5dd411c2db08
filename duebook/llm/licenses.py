"""Sentence-based licence detection using only built-in Spark functions.

Follows German et al., "A Sentence-Matching Method for Automatic License Identification of Source
Code Files" (2010): sentences are normalised and mapped to identifiers, and the sequence of
identifiers is matched against ordered rules. All processing is per row, so a scan is a single
projection with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

from duebook.llm import license_catalog as catalog
from duebook.llm.license_catalog import LicenseRule, SentencePattern

UNRECOGNISED = "NOASSERTION"
NO_LICENSE = "none"

# Notices are line-wrapped, so a single newline does not end a sentence; nor does the dot in "v. 2.0".
_SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.)\s|\n[ \t\r]*+\n"

# Replacements that normalise a lowercase sentence to the form the catalog's patterns expect.
_NORMALISATION_REPLACEMENTS = (
    (r"licenc", "licens"),
    (r"©|\(c\)", " copyright "),
    (r"(?<=[0-9])\+", " or later "),
    (r"(?<![0-9])\.|\.(?![0-9])", " "),
    (r"[^a-z0-9.]+", " "),
    (r"(?:(?<=gpl)| )(?:version|ver|v) ?(?=[0-9])", " "),
)

_CAPTURING_GROUP = re.compile(r"\((?!\?)")

# Matches the tags between a licence's title and its ending. The longest licence has a few dozen.
_LICENSE_BODY_PATTERN = r"[^\[]{0,2000}?"
# Collapse consecutive "all rights reserved" notices from multiple copyright holders into one tag.
_RIGHTS_RESERVED_REPLACEMENT = (
    "(<RIGHTS_RESERVED:>)(?:<COPYRIGHT:>|<RIGHTS_RESERVED:>)++",
    "$1",
)


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] = catalog.RULES
) -> DataFrame:
    """Detect licences in ``text`` and add the results as columns.

    ``license_sentences`` lists the licence sentence identifiers in order, and ``licenses`` the
    distinct SPDX names matched by ``rules``. Licensing sentences that match no rule yield
    ``NOASSERTION``. ``license_category`` is the most restrictive category found, even if the text
    offers a choice of licences. Text without licence sentences, including null or empty text,
    gets empty arrays and ``none``. Each row is processed independently.
    """
    lowered = lower(coalesce(col("text").cast("string"), lit("")))
    tags = col("license_sentences")
    matches = col("licenses")
    categories = (
        when(matches.contains(f"|{name}]"), name) for name in catalog.CATEGORIES
    )
    return (
        docs.withColumn(
            "license_sentences", _evaluate_once(lowered, _identifier_sequence)
        )
        .withColumn("licenses", when(tags == "", "").otherwise(_apply(rules, tags)))
        .withColumns(
            {
                "license_sentences": _extract_all(tags, r"<([^:]+):"),
                "licenses": array_distinct(_extract_all(matches, r"\[([^|]+?)-?\|")),
                "license_category": coalesce(*categories, lit(NO_LICENSE)),
            }
        )
    )


def _identifier_sequence(lowered: Column) -> Column:
    """Convert a text's licence sentences to a string of ``<IDENTIFIER:version>`` tags."""
    sentences = F.filter(split(lowered, _SENTENCE_END_PATTERN), _has_license_keyword)
    tags = array_join(transform(sentences, _tag_sentence), "")
    return when(_has_license_keyword(lowered), tags).otherwise("")


def _has_license_keyword(lowered: Column) -> Column:
    return reduce(or_, map(lowered.contains, catalog.LICENSE_KEYWORDS))


def _tag_sentence(sentence: Column) -> Column:
    """Return a sentence's tags. There may be several, as notices often lack a full stop."""
    clauses = map(_tag_replacement, catalog.CLAUSES)
    grants = map(_tag_replacement, catalog.GRANTS)
    for pattern, replacement in (
        *_NORMALISATION_REPLACEMENTS,
        *clauses,
        catalog.LIST_SPLIT_REPLACEMENT,
        *grants,
    ):
        sentence = regexp_replace(sentence, pattern, replacement)

    def extract_tags(tagged: Column) -> Column:
        known_tags = array_join(_extract_all(tagged, "(<[^>]+>)"), "")
        has_legal_terms = tagged.rlike(catalog.LEGAL_TERMS_PATTERN)
        return when(tagged.contains("<"), known_tags).when(
            has_legal_terms, f"<{catalog.UNKNOWN_SENTENCE}:>"
        )

    return _evaluate_once(sentence, extract_tags)


def _tag_replacement(sentence: SentencePattern) -> tuple[str, str]:
    version = "$1" if _CAPTURING_GROUP.search(sentence.pattern) else ""
    return (
        f"(?<![^ ])(?:{sentence.pattern})(?![^ ])",
        f"<{sentence.identifier}:{version}>",
    )


def _apply(rules: Sequence[LicenseRule], tags: Column) -> Column:
    """Apply the rules in order, replacing matched tags with ``[licence|category]``."""
    tags = regexp_replace(tags, *_RIGHTS_RESERVED_REPLACEMENT)
    for rule in rules:
        replacement = f"[{rule.license.format(version='$1')}|{rule.category}]"
        tags = regexp_replace(
            tags, "".join(map(_rule_step_pattern, rule.sequence.split())), replacement
        )
    unmatched_pattern = f"<(?!(?:{'|'.join(catalog.NEUTRAL_IDENTIFIERS)}):)[^>]+>"
    return regexp_replace(tags, unmatched_pattern, f"[{UNRECOGNISED}|unknown]")


def _rule_step_pattern(step: str) -> str:
    if step == "...":
        return _LICENSE_BODY_PATTERN
    return (
        f"(?:<{re.escape(step.removesuffix('?'))}:([^>]*)>){'?' * step.endswith('?')}"
    )


def _extract_all(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 1)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]
