"""Synthetic credentials and hard negatives, for training before reviewed findings are available.

All values are randomly generated; none is a real credential.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from random import Random
from typing import NamedTuple

# The template field {x:m-n} expands to m to n characters of alphabet x; {w}, {W} and {U} are words.
_ALPHABETS = {
    "d": string.digits,
    "h": string.digits + "abcdef",
    "H": string.digits + "ABCDEF",
    "l": string.digits + string.ascii_lowercase,
    "L": string.digits + string.ascii_uppercase,
    "a": string.digits + string.ascii_letters,
    "b": string.digits + string.ascii_letters + "+/",
    "u": string.digits + string.ascii_letters + "-_",
    "p": string.digits + string.ascii_letters + "!#$%&*?@^",
    "s": "!#$%&*?@",
}
_TEMPLATE_FIELD_PATTERN = re.compile(r"\{(\w)(?::(\d+)(?:-(\d+))?)?\}")

# Common source-code words. Without them, the model would mistake every long identifier for a key.
_CODE_WORDS = """
    abstract account adapter address argument array async attribute background base binary block
    buffer builder byte cache callback check class client column config connection context count
    create data default dict directory element encoding entry error event exception execute factory
    field file filter format frame function get group handler header http implemented index input
    instance invalid item java json key length list local manager mapping max message method model
    module name network node not null number object option output param parser path pool process
    property proxy query queue reader request resource response result row runtime schema server
    service session set size socket sql state stream string struct system table test text thread
    timeout to type unknown update url user util value vector view warning window writer xml
""".split()

_KEY_TEMPLATES = (
    "{a:20-64}",
    "{b:26-86}==",
    "{b:40}",
    "{u:24-64}",
    "{h:32-64}",
    "{H:32-64}",
    "{l:24-40}",
    "{L:20-40}",
    "{w}_{a:24-40}",
    "{w}_{w}_{a:24-32}",
    "{w}-{d:10-13}-{d:10-13}-{a:24}",
    "eyJ{u:17-33}.eyJ{u:30-80}.{u:43}",
)
_PASSWORD_TEMPLATES = (
    "{p:10-20}",
    "{W}{d:2-4}{s:1-2}",
    "{w}{s:1}{W}{d:1-4}",
    "{a:10-16}",
)
_KEY_BODY_TEMPLATES = (
    "{b:64}",
    "{b:64}\n{b:64}\n{b:2-62}==",
    "{b:70}\n{b:3-67}=",
    "{b:64}\\n{b:4-60}\\n",
)
_HARD_NEGATIVE_TEMPLATES = (
    "{h:8}-{h:4}-{h:4}-{h:4}-{h:12}",
    "{d:14-19}{w}",
    "{U}-{d:4}-{d:4}-{d:4}",
    "{d:1-3}.{d:1-3}.{d:1-3}.{d:1-3}{w}",
    "20{d:2}-{d:2}-{d:2}T{d:6}Z",
    "{w}-{w}-{d:1}.{d:1-2}.{d:1-2}.tar.gz",
    "/{w}/{w}{d:1}/{w}/{w}.{w}",
    "https://{w}.{w}.org/{w}/{d:2-6}",
    "{w}{w}.{d:2}@{w}{d:1}.{w}.com",
    "{U}{U}.{d:2}@{U}{d:1}.{U}.COM",
    "{w}{W}{W}{W}",
    "{W}{W}{W}{d:1-2}",
    "{w}{w}.{W}{W}",
    "{w}_{w}_{w}_{d:1-4}",
    "{U}_{U}_{U}_{d:1-2}",
    "{w}-{w}-{w}-20{d:2}",
    "{W}{W}",
    "{W}{W}{W}",
    "{W}{U}{W}",
    "{w}{W}{W}",
    "{w}.{w}.{W}{W}",
    "{W}{W}.{w}{W}",
    "{w}._{w}{d:1}{w}",
    "{w}{d:1}.{w}{W}",
    "{W}{d:1-2}{W}{W}",
    "{w}.{U}_{U}{d:1-3}_{U}",
)
_PLACEHOLDER_TEMPLATES = (
    "${U}_{U}",
    "<{w}-{w}>",
    "********",
    "{w}.{w}({w})",
    "{w}{w}",
    "{w}.",
    "%({w})s",
)
_DIGEST_TEMPLATES = ("{H:32-64}", "{b:43}=", "{b:86}==")

# Context templates. The asterisk marks where the value is inserted.
_GENERIC_CONTEXTS = ("*", '"*"', "(*)", "{w} = *", "{w}: '*'", "*.")
_CREDENTIAL_CONTEXTS = (
    'password = "*"',
    "pwd: *",
    "{U}_PASS='*'",
    '"{w}_key": "*",',
    "the passphrase is *",
    "credentials => '*'",
    "secret: *",
    'TOKEN = "*"',
    "Authorization: Bearer *",
    "{w}://{w}:*@{w}.example.com/{w}",
    "{w}://:*@{w}:{d:4}",
    "{w} --password * -{l:1}",
    "<password>*</password>",
    '{w}Key := "*"',
    '{w}["{U}_PASSWORD"] = "*"',
)
_PEM_CONTEXTS = ("-----BEGIN {U} PRIVATE KEY-----\n*\n-----END {U} PRIVATE KEY-----",)
_CODE_CONTEXTS = (
    "        *(",
    "    {w} *:",
    "{w}(*, {w})",
    "[*]",
    "`*`",
    "        *,\n        ",
    "'*',",
)
_CHECKSUM_CONTEXTS = (
    "sha256: *",
    "checksum *",
    "commit *",
    "md5 = *",
    "digest '*'",
    "ETag: *",
)

# Each spec is (is_secret, value templates, context templates, sampling weight).
_EXAMPLE_SPECS = (
    (True, _KEY_TEMPLATES, _GENERIC_CONTEXTS + _CODE_CONTEXTS, 5),
    (True, _KEY_TEMPLATES, _CREDENTIAL_CONTEXTS, 2),
    (True, _PASSWORD_TEMPLATES, _CREDENTIAL_CONTEXTS, 3),
    (True, _KEY_BODY_TEMPLATES, _PEM_CONTEXTS, 0.3),
    (False, _HARD_NEGATIVE_TEMPLATES, _GENERIC_CONTEXTS + _CODE_CONTEXTS, 11),
    (False, _PLACEHOLDER_TEMPLATES, _CREDENTIAL_CONTEXTS, 3),
    (False, _DIGEST_TEMPLATES, _CHECKSUM_CONTEXTS, 1),
)


class Example(NamedTuple):
    """A synthetic text with the span and label of its embedded value."""

    text: str
    start: int
    end: int
    is_secret: bool


def generate_synthetic_examples(count: int, seed: int) -> Iterator[Example]:
    """Yield ``count`` random texts, each containing one synthetic credential or hard negative."""
    rng = Random(seed)
    for _ in range(count):
        is_secret, templates, contexts, _ = rng.choices(
            _EXAMPLE_SPECS, [spec[-1] for spec in _EXAMPLE_SPECS]
        )[0]
        prefix, suffix = rng.choice(contexts).split("*")
        before = _fill_template(
            _random_filler(rng) + rng.choice(" \n") + prefix, rng
        ).lstrip()
        value = _fill_template(rng.choice(templates), rng)
        after = _fill_template(
            suffix + rng.choice(" \n") + _random_filler(rng), rng
        ).rstrip()
        yield Example(
            before + value + after, len(before), len(before) + len(value), is_secret
        )


def _random_filler(rng: Random) -> str:
    weights = {
        "{w}": 10,
        "{W}": 3,
        "{w},": 2,
        "{w}.": 2,
        "{U}": 2,
        "{w}é": 1,
        "{d:1-9}": 1,
    }
    return " ".join(
        rng.choices(list(weights), list(weights.values()), k=rng.randint(0, 5))
    )


def _fill_template(template: str, rng: Random) -> str:
    def expand_field(match: re.Match) -> str:
        name, min_length, max_length = match.groups()
        if min_length is None:
            return {"w": str.lower, "W": str.title, "U": str.upper}[name](
                _random_word(rng)
            )
        length = rng.randint(int(min_length), int(max_length or min_length))
        return "".join(rng.choices(_ALPHABETS[name], k=length))

    return _TEMPLATE_FIELD_PATTERN.sub(expand_field, template)


def _random_word(rng: Random) -> str:
    if rng.random() < 0.5:
        return rng.choice(_CODE_WORDS)
    onsets = (*"bcdfghklmnprstvw", "ch", "st", "th", "tr", "")
    syllables = (
        rng.choice(onsets) + rng.choice("aeeiou") + rng.choice(("", "", *"lnrst", "ng"))
        for _ in range(rng.randint(1, 3))
    )
    return "".join(syllables)
