"""URL allowlists and blocklists, matched through hashed host-suffix and path-prefix expressions.

A rule is a host and a path. Every URL is expanded into the few expressions that a rule could equal,
so matching is an equi-join whose cost does not depend on the number of rules. The join key is the
first four bytes of an expression's SHA-256 digest, and matches are verified against the full digest.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    conv,
    explode_outer,
    flatten,
    left,
    lit,
    octet_length,
    raise_error,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from duebook.operators.frames import compute_once
from duebook.operators.joins import salted_join

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

_ENTRY_BYTES = 160


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    *,
    prefix_bytes: int = 4,
    max_broadcast_bytes: int = 64_000_000,
) -> DataFrame:
    """Return ``host``, ``path``, best matching ``rule`` and ``verdict`` per ``page_id`` and ``url``.

    The host follows the first ``://`` and has A-Z lowercased; the path ends before ``?`` or ``#``.
    Both are empty for a null URL or one without ``://``. A rule (see ``RULE_SCHEMA``) matches its
    host and all subdomains if its path is a prefix of the URL's path. The longest rule takes
    precedence; ties go to block rules, then to the lexicographically last rule. If no rule matches,
    ``rule`` is null and the verdict is ``default``.

    A rule with a null path matches every path, and a rule without a host or verdict is ignored. Rows
    are deduplicated by id and URL. The rules are broadcast only if their estimated size is at most
    ``max_broadcast_bytes``; larger rule sets use a shuffle join that salts hot keys.
    """
    entries = _prepare_rules(rules)
    estimated_bytes, host_depths, path_lengths = entries.agg(
        F.sum(octet_length("rule") + _ENTRY_BYTES),
        collect_set("host_depth"),
        collect_set("path_length"),
    ).first()
    rules_by_prefix = entries.groupBy(
        _digest_prefix(col("digest"), prefix_bytes).alias("prefix")
    ).agg(collect_list(struct("length", "blocks", "rule", "digest")).alias("entries"))

    url = col("url").cast("string")
    parsed_urls = compute_once(
        pages.select("page_id", url), host=url_host(url), path=url_path(url)
    )
    exploded = parsed_urls.withColumn(
        "expression", explode_outer(_lookup_expressions(host_depths, path_lengths))
    )
    hashed = exploded.withColumn("digest", _digest(col("expression"))).drop(
        "expression"
    )
    hashed = hashed.withColumn("prefix", _digest_prefix(col("digest"), prefix_bytes))
    if (estimated_bytes or 0) <= max_broadcast_bytes:
        candidates = hashed.join(broadcast(rules_by_prefix), "prefix", "left")
    else:
        candidates = salted_join(
            hashed, rules_by_prefix, ["prefix"], spread_by="page_id"
        )

    verified_matches = F.filter(
        "entries", lambda entry: entry["digest"] == col("digest")
    )
    best_matches = candidates.groupBy(parsed_urls.columns).agg(
        F.max(array_max(verified_matches)).alias("winner")
    )
    is_blocked = col("winner.blocks")
    verdict = when(is_blocked, BLOCK).when(~is_blocked, ALLOW).otherwise(default)
    return best_matches.select(
        *parsed_urls.columns, "winner.rule", verdict.alias("verdict")
    )


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased."""
    return _ascii_lower(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def _prepare_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    verdict = col("verdict")
    verdict_error = raise_error(
        concat(lit("a rule must allow or block, not "), verdict)
    )
    valid_rules = rules.filter((F.length("host") > 0) & verdict.isNotNull())
    return valid_rules.select(
        concat(host, path).alias("rule"),
        (F.length(host) + F.length(path)).alias("length"),
        when(verdict.isin(ALLOW, BLOCK), verdict == BLOCK)
        .otherwise(verdict_error)
        .alias("blocks"),
        _digest(_host_path_expression(host, path)).alias("digest"),
        size(split(host, r"\.")).alias("host_depth"),
        F.length(path).alias("path_length"),
    ).distinct()


def _lookup_expressions(host_depths: list[int], path_lengths: list[int]) -> Column:
    """Pair every host suffix with every path prefix, at the label counts and lengths rules use."""
    host, path = col("host"), col("path")
    suffixes = transform(
        lit(host_depths).cast("array<int>"),
        lambda depth: call_function("substring_index", host, lit("."), -depth),
    )
    valid_lengths = F.filter(
        lit(path_lengths).cast("array<int>"), lambda length: length <= F.length(path)
    )

    def append_path_prefixes(suffix: Column) -> Column:
        return transform(
            valid_lengths,
            lambda length: _host_path_expression(suffix, left(path, length)),
        )

    return flatten(transform(array_distinct(suffixes), append_path_prefixes))


def _host_path_expression(host: Column, path: Column) -> Column:
    # A URL's host and path never contain "#", so distinct pairs cannot collide with this delimiter.
    return concat(host, lit("#"), path)


def _digest(expression: Column) -> Column:
    return unhex(sha2(expression, 256))


def _digest_prefix(digest: Column, num_bytes: int) -> Column:
    return conv(F.hex(substring(digest, 1, num_bytes)), 16, -10).cast("bigint")


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
