"""Catalog of licence sentence patterns and the rules that map their sequences to licences.

Patterns apply to normalised sentences: lowercase words and version numbers separated by single
spaces, with ``license`` in that spelling and without the word ``version`` before a number.
"""

from __future__ import annotations

from typing import NamedTuple

# Ordered from most to least restrictive.
CATEGORIES = (
    "proprietary",
    "non-commercial",
    "no-derivatives",
    "unknown",
    "copyleft",
    "weak-copyleft",
    "permissive",
    "public-domain",
)

# Identifier for a sentence that contains licensing terms but matches no known pattern.
UNKNOWN_SENTENCE = "UNKNOWN"
LEGAL_TERMS_PATTERN = (
    r"\b(?:licensed|sublicense|redistribut\w+|hereby granted|license identifier)\b"
)

# Prefilter: every lowercased licence sentence contains one of these; the rest skip normalisation.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "(c)",
    "reserved",
    "under",
    "granted",
    "permission",
    "redistribut",
    "advertising",
    "warrant",
    "liable",
    "domain",
    "commons",
    "cc0",
    "cc-by",
    "cc by",
    "end of terms",
)


class SentencePattern(NamedTuple):
    """A known sentence's identifier and regex. An optional capturing group extracts the version."""

    identifier: str
    pattern: str


class LicenseRule(NamedTuple):
    """Maps a sequence of sentence identifiers to a licence; ``?`` marks an optional identifier.

    ``...`` matches the body of a licence text, whose sentences do not count as separate grants.
    ``{version}`` in the name is replaced with the version captured by the first identifier.
    """

    license: str
    category: str
    sequence: str


def _word_gap_pattern(max_words: int) -> str:
    return rf"(?: [a-z0-9.]+){{0,{max_words}}}? "


def _title_pattern(pattern: str) -> str:
    """Build a regex that matches a licence title unless it is quoted in a grant ("under ...")."""
    return f"(?={pattern})(?<!under [a-z ]{{0,45}}){pattern}"


_GRANT_PATTERN = r"(?:under(?: the terms(?: and conditions)? of)?|license(?: identifier)?) (?:the |an? )?"
_GRANT_VERB_PATTERN = (
    "(?:licensed|released|distributed|published|provided|offered|available)"
)

# Licences granted by name in a single sentence: SPDX name, category and name pattern.
_NAMED_LICENSES = (
    ("Apache-2.0", "permissive", r"apache(?: software)?(?: license)? 2(?:\.0)?"),
    ("MIT", "permissive", r"(?:mit|expat)"),
    ("BSD-3-Clause", "permissive", r"(?:bsd 3 clause|(?:3 clause|new|modified) bsd)"),
    ("BSD-2-Clause", "permissive", r"(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
    ("ISC", "permissive", r"isc"),
    ("Zlib", "permissive", r"zlib"),
    ("BSL-1.0", "permissive", r"(?:boost software license|bsl) 1\.0"),
    ("MPL-2.0", "weak-copyleft", r"(?:mozilla public license|mpl) 2(?:\.0)?"),
    ("EPL-2.0", "weak-copyleft", r"(?:eclipse public license|epl) 2(?:\.0)?"),
    ("EPL-1.0", "weak-copyleft", r"(?:eclipse public license|epl) 1(?:\.0)?"),
    ("Unlicense", "public-domain", r"unlicense"),
)
# These names have other meanings, so "under" alone does not indicate a grant.
_AMBIGUOUS_LICENSES = ("MIT", "ISC", "Zlib")

# GNU licences: SPDX prefix, category, full name and versions.
_GNU_LICENSES = (
    ("AGPL", "copyleft", "affero general public license", ("3.0",)),
    (
        "LGPL",
        "weak-copyleft",
        "(?:lesser|library) general public license",
        ("3.0", "2.1", "2.0"),
    ),
    ("GPL", "copyleft", "general public license", ("3.0", "2.0")),
    ("GFDL", "copyleft", "free documentation license", ("1.3", "1.2")),
)

# Creative Commons condition patterns, and the licences ordered longest first.
_CC_ATTRIBUTION_PATTERN = (
    "(?:cc|creative commons|creativecommons org licenses) (?:by|attribution)"
)
_CC_CONDITIONS = {
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
    "SA": "(?:sa|share ?alike)",
}
_CC_LICENSES = (
    ("CC-BY-NC-ND", "non-commercial"),
    ("CC-BY-NC-SA", "non-commercial"),
    ("CC-BY-NC", "non-commercial"),
    ("CC-BY-ND", "no-derivatives"),
    ("CC-BY-SA", "copyleft"),
    ("CC-BY", "permissive"),
)

# Long-form licences: SPDX name, category, title and possible closing sentences. Sample notices
# in an appendix are part of the licence text, so the later ending is tried first.
_GNU_ENDINGS = ("GNU_APPENDIX_END", "END_OF_TERMS")
_LONG_FORM_LICENSES = (
    ("Apache-2.0", "permissive", r"apache license 2\.0 january 2004", ("APACHE_END",)),
    (
        "AGPL-3.0-only",
        "copyleft",
        "affero general public license 3 19 november 2007",
        _GNU_ENDINGS,
    ),
    (
        "GPL-3.0-only",
        "copyleft",
        "gnu general public license 3 29 june 2007",
        _GNU_ENDINGS,
    ),
    (
        "GPL-2.0-only",
        "copyleft",
        "gnu general public license 2 june 1991",
        _GNU_ENDINGS,
    ),
    (
        "LGPL-3.0-only",
        "weak-copyleft",
        "lesser general public license 3 29 june",
        ("LGPL_END",),
    ),
    (
        "LGPL-2.1-only",
        "weak-copyleft",
        r"general public license 2\.1 february 1999",
        _GNU_ENDINGS,
    ),
    (
        "LGPL-2.0-only",
        "weak-copyleft",
        "library general public license 2 june 1991",
        _GNU_ENDINGS,
    ),
    (
        "GFDL-1.3-only",
        "copyleft",
        r"documentation license 1\.3 3 november 2008",
        ("GFDL_END",),
    ),
    (
        "GFDL-1.2-only",
        "copyleft",
        r"documentation license 1\.2 november 2002",
        ("GFDL_END",),
    ),
    ("MPL-2.0", "weak-copyleft", r"^ ?mozilla public license 2\.0", ("MPL_END",)),
    ("MPL-1.1", "weak-copyleft", r"^ ?mozilla public license 1\.1", ("MPL_END",)),
)

# Sentences from full licence texts, and notices shared by many licences.
CLAUSES = (
    SentencePattern(
        "DENIAL", r"(?:not|never|no longer) (?:[a-z]+ ){1,2}under(?: [a-z0-9.]+){0,4}"
    ),
    *(
        SentencePattern(f"{name}_TITLE", _title_pattern(title))
        for name, _, title, _ in _LONG_FORM_LICENSES
    ),
    SentencePattern(
        "APACHE_END", "accepting any such warranty or additional liability"
    ),
    SentencePattern("END_OF_TERMS", "end of terms and conditions"),
    SentencePattern("GNU_APPENDIX_END", "to sign a copyright disclaimer for the"),
    SentencePattern("LGPL_END", "for you to choose that version for the library"),
    SentencePattern("GFDL_END", "to permit their use in free software"),
    SentencePattern(
        "MPL_END",
        "secondary licenses as defined by the mozilla|file under either the mpl",
    ),
    SentencePattern(
        "CONTRIBUTED",
        f"licensed to{_word_gap_pattern(8)}under one or more contributor license",
    ),
    SentencePattern(
        "MIT_PERMISSION",
        f"permission is hereby granted free of charge{_word_gap_pattern(20)}to deal in",
    ),
    SentencePattern(
        "MIT_NOTICE",
        f"notice and this permission notice{_word_gap_pattern(4)}shall be included",
    ),
    SentencePattern(
        "ISC_PERMISSION",
        f"permission to use copy modify{_word_gap_pattern(10)}with or without fee",
    ),
    SentencePattern(
        "BSD_PERMISSION",
        f"redistribution and use in source and binary{_word_gap_pattern(6)}permitted",
    ),
    SentencePattern("BSD_SOURCE", "redistributions of source code must retain"),
    SentencePattern("BSD_BINARY", "redistributions in binary form must reproduce"),
    SentencePattern(
        "BSD_ADVERTISING", "all advertising materials mentioning features or use"
    ),
    SentencePattern(
        "BSD_ENDORSEMENT",
        f"used to endorse or promote products{_word_gap_pattern(10)}permission",
    ),
    SentencePattern(
        "UNENCUMBERED", "free and unencumbered software released into the public domain"
    ),
    SentencePattern(
        "CC0", r"(?:cc0|creative commons zero|creativecommons org publicdomain zero)"
    ),
    SentencePattern(
        "PUBLIC_DOMAIN",
        r"(?:released|placed|dedicated|is) (?:in|into|to) the public domain",
    ),
    SentencePattern(
        "NO_WARRANTY",
        f"(?:as is{_word_gap_pattern(6)}warrant(?:y|ies)|without any warranty)",
    ),
    SentencePattern(
        "NO_LIABILITY", f"in no event (?:shall|will){_word_gap_pattern(10)}liable"
    ),
    SentencePattern("RIGHTS_RESERVED", "all rights reserved"),
    SentencePattern("COPYRIGHT", r"copyright (?:19|20)[0-9]{2}"),
)

_BSD_OPENING = "RIGHTS_RESERVED? BSD_PERMISSION BSD_SOURCE BSD_BINARY"
_FULL_TEXT_RULES = (
    LicenseRule(
        "BSD-4-Clause", "permissive", f"{_BSD_OPENING} BSD_ADVERTISING BSD_ENDORSEMENT"
    ),
    LicenseRule("BSD-3-Clause", "permissive", f"{_BSD_OPENING} BSD_ENDORSEMENT"),
    LicenseRule("BSD-2-Clause", "permissive", f"{_BSD_OPENING} NO_WARRANTY"),
    LicenseRule("MIT", "permissive", "RIGHTS_RESERVED? MIT_PERMISSION MIT_NOTICE"),
    LicenseRule("MIT-0", "permissive", "RIGHTS_RESERVED? MIT_PERMISSION NO_WARRANTY"),
    LicenseRule("ISC", "permissive", "RIGHTS_RESERVED? ISC_PERMISSION NO_WARRANTY"),
    LicenseRule("Unlicense", "public-domain", "UNENCUMBERED"),
    LicenseRule("CC0-1.0", "public-domain", "CC0"),
)

# Identifiers that neither grant nor restrict rights, and are ignored if no rule consumes them.
NEUTRAL_IDENTIFIERS = (
    "COPYRIGHT",
    "NO_WARRANTY",
    "NO_LIABILITY",
    "LATER_VERSIONS",
    "DENIAL",
    "CONTRIBUTED",
    "END_OF_TERMS",
)


def _build_list_split_replacement() -> tuple[str, str]:
    gnu_pattern = "|".join(
        f"{full_name}|{prefix.lower()}" for prefix, _, full_name, _ in _GNU_LICENSES
    )
    cc_pattern = f"{_CC_ATTRIBUTION_PATTERN}(?: (?:{'|'.join(_CC_CONDITIONS.values())})){{0,2}}|cc0"
    named_pattern = "|".join(pattern for _, _, pattern in _NAMED_LICENSES)
    license_pattern = (
        f"(?:the )?(?:(?:gnu )?(?:{gnu_pattern})|{cc_pattern}|{named_pattern})(?![^ ])"
    )
    suffix_pattern = "(?: (?:[0-9.]+|only|or later|license)(?![^ ])){0,3}+"
    # The \G anchor continues a list where the previous match ended.
    list_pattern = rf"((?:{_GRANT_PATTERN}|\G(?!^)){license_pattern}{suffix_pattern}) (?:and |or ){{0,2}}(?={license_pattern})"
    return list_pattern, "$1 ; license "


def _named_grant_pattern(name: str, name_pattern: str) -> str:
    grant = _GRANT_PATTERN + name_pattern
    if name in _AMBIGUOUS_LICENSES:
        explicit_grant = (
            f"(?:{_GRANT_VERB_PATTERN} |(?=license|under the terms)){grant}"
        )
        grant = f"{explicit_grant}|{grant}(?= ;|{_word_gap_pattern(2)}licens)"
    return f"{grant}|(?<!not ){name_pattern} licensed"


def _build_catalog() -> tuple[tuple[SentencePattern, ...], tuple[LicenseRule, ...]]:
    sentences = []
    rules = [
        LicenseRule(name, category, f"{name}_TITLE ... {ending}")
        for name, category, _, endings in _LONG_FORM_LICENSES
        for ending in endings
    ]
    rules += _FULL_TEXT_RULES
    for prefix, category, full_name, versions in _GNU_LICENSES:
        grant = f"{_GRANT_PATTERN}(?:gnu )?(?:{full_name}|{prefix.lower()})"
        for version in versions:
            name, version_pattern = f"{prefix}-{version}", version.replace(
                ".0", "(?:.0)?"
            ).replace(".", r"\.")
            version_suffix = f"(?: [a-z]+){{0,9}}? {version_pattern}"
            versioned_grant = f"{grant}{version_suffix}|under {version_pattern} of the gnu {full_name}"
            sentences.append(SentencePattern(f"{name}_GRANT", versioned_grant))
            rules.append(
                LicenseRule(
                    f"{name}-or-later", category, f"{name}_GRANT LATER_VERSIONS"
                )
            )
            rules.append(LicenseRule(f"{name}-only", category, f"{name}_GRANT"))
        sentences.append(SentencePattern(f"{prefix}_GRANT", grant))
        rules.append(LicenseRule(prefix, category, f"{prefix}_GRANT"))
    for name, category in _CC_LICENSES:
        conditions = "".join(f" {_CC_CONDITIONS[part]}" for part in name.split("-")[2:])
        name_pattern = _CC_ATTRIBUTION_PATTERN + conditions
        sentences.append(
            SentencePattern(
                f"{name}_GRANT", rf"{name_pattern}(?: license)?(?: ([1-4]\.[05]))?"
            )
        )
        rules.append(LicenseRule(f"{name}-{{version}}", category, f"{name}_GRANT"))
    for name, category, name_pattern in _NAMED_LICENSES:
        sentences.append(
            SentencePattern(f"{name}_GRANT", _named_grant_pattern(name, name_pattern))
        )
        rules.append(LicenseRule(name, category, f"{name}_GRANT"))
    sentences.append(SentencePattern("LATER_VERSIONS", "any later version|or later"))
    rules.append(
        LicenseRule("LicenseRef-Public-Domain", "public-domain", "PUBLIC_DOMAIN")
    )
    rules.append(
        LicenseRule("LicenseRef-All-Rights-Reserved", "proprietary", "RIGHTS_RESERVED")
    )
    return tuple(sentences), tuple(rules)


# A (pattern, replacement) pair that splits "under A or B" into one grant per licence.
LIST_SPLIT_REPLACEMENT = _build_list_split_replacement()

# Order matters: each entry consumes its matches, so later entries cannot match them again.
GRANTS, RULES = _build_catalog()
