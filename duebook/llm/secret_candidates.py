"""Regex-based detection of candidate credentials in text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from duebook.llm.charnet import Snippet

CONTEXT_LENGTH = 24


class SecretPattern(NamedTuple):
    """A pattern that detects one kind of candidate.

    A match's ``value`` group must have at least ``least_length`` characters and match ``is_odd``.
    ``cue`` is a cheap prefilter regex that matches every text containing such a candidate.
    """

    kind: str
    cue: str
    expression: re.Pattern
    least_length: int
    is_odd: re.Pattern = re.compile("")


class Candidate(NamedTuple):
    """A value's span in code points (end exclusive) and the start offset of the full match.

    Candidates sort by start and then by pattern.
    """

    start: int
    rank: int
    end: int
    kind: str
    match_start: int

    def snippet(self, text: str) -> Snippet:
        """Return the candidate's left context, value and right context."""
        before = text[max(0, self.start - CONTEXT_LENGTH) : self.start]
        return (
            before,
            text[self.start : self.end],
            text[self.end : self.end + CONTEXT_LENGTH],
        )


_CREDENTIAL_NAME_PATTERN = "(?i:password|passwd|secret|token|api_?key)"
_EXTENDED_NAME_PATTERN = (
    "(?i:pass(?:word|wd|phrase)?|pwd|secret|token|key|credentials?|auth)"
)
# The prefix before a value: an assignment, a command-line option, a tag or an HTTP auth scheme.
_VALUE_PREFIX_PATTERN = (
    rf"""{_EXTENDED_NAME_PATTERN}["']?\]?(?: *(?::=|[:=]>?)| is ) *["']?"""
    rf"""|-{_EXTENDED_NAME_PATTERN} +["']?|{_EXTENDED_NAME_PATTERN}>|(?:Bearer|Basic) """
)
_URL_USER_PATTERN = r"://[\w.%+-]*:"
_KEY_HEADER_PATTERN = "PRIVATE KEY(?: BLOCK)?-----"
_KEY_BODY_PATTERN = r"\s*+(?P<value>(?:\s*+(?:[^\s-]++|-(?!----)))++)\s*-----END"
# Require letters mixed with digits, or an internal capital, to exclude plain words and numbers.
_MIXED_CHARS_PATTERN = "[0-9][+/_.-]?[A-Za-z]|[A-Za-z][+/_.-]?[0-9]|[a-z][A-Z]"

# Rule matches always count as secrets, regardless of the model's score.
RULE_PATTERNS = (
    SecretPattern(
        "assign",
        _CREDENTIAL_NAME_PATTERN,
        re.compile(
            rf"""{_CREDENTIAL_NAME_PATTERN}["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
            re.ASCII,
        ),
        6,
    ),
    SecretPattern("access", "AKIA", re.compile("(?P<value>AKIA[A-Z0-9]+)"), 20),
    SecretPattern("hex", "[0-9a-f]{24}", re.compile("(?P<value>[0-9a-f]{24,})"), 24),
)
# Heuristic matches count as secrets only if the model accepts them: values after a credential
# keyword, URL passwords, private key bodies and long tokens.
HEURISTIC_PATTERNS = (
    SecretPattern(
        "keyed",
        _VALUE_PREFIX_PATTERN,
        re.compile(
            rf"""(?:{_VALUE_PREFIX_PATTERN})(?P<value>(?:[^\s"'<]++|<(?!/))++)""",
            re.ASCII,
        ),
        6,
    ),
    SecretPattern(
        "keyed",
        _URL_USER_PATTERN,
        re.compile(rf"""{_URL_USER_PATTERN}(?P<value>[^\s"'/]+)@""", re.ASCII),
        6,
    ),
    SecretPattern(
        "keyed",
        _KEY_HEADER_PATTERN,
        re.compile(_KEY_HEADER_PATTERN + _KEY_BODY_PATTERN, re.ASCII),
        32,
    ),
    SecretPattern(
        "token",
        _MIXED_CHARS_PATTERN,
        re.compile(r"(?P<value>[\w+/][\w+/.-]{14,}[\w+/]={0,2})", re.ASCII),
        16,
        re.compile(_MIXED_CHARS_PATTERN),
    ),
)
RULE_KINDS = tuple(pattern.kind for pattern in RULE_PATTERNS)


def find_candidates(texts: pa.Array) -> Iterator[tuple[int, str, list[Candidate]]]:
    """Yield the row index, text and sorted candidates for each text that contains candidates.

    Matches of one pattern are leftmost and do not overlap; those of different patterns may.
    """
    patterns = RULE_PATTERNS + HEURISTIC_PATTERNS
    rows = np.flatnonzero(
        _match_mask(texts, "|".join(pattern.cue for pattern in patterns))
    )
    texts = texts.take(rows)
    prefilter_masks = [_match_mask(texts, pattern.cue) for pattern in patterns]
    for index, (row, text) in enumerate(
        zip(rows.tolist(), texts.to_pylist(), strict=True)
    ):
        candidates = [
            Candidate(
                match.start("value"),
                rank,
                match.end("value"),
                pattern.kind,
                match.start(),
            )
            for rank, pattern in enumerate(patterns)
            if prefilter_masks[rank][index]
            for match in pattern.expression.finditer(text)
            if len(match["value"]) >= pattern.least_length
            and pattern.is_odd.search(match["value"])
        ]
        if candidates:
            yield row, text, sorted(candidates)


def _match_mask(texts: pa.Array, pattern: str) -> np.ndarray:
    return np.asarray(pc.fill_null(pc.match_substring_regex(texts, pattern), False))
