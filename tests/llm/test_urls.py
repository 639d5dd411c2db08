from random import Random

import pytest

from duebook.llm import queries
from duebook.llm.definitions import URL_VERDICTS_SQL
from duebook.llm.urls import RULE_SCHEMA, apply_url_rules
from duebook.operators.frames import create_small_dataframe
from tests.llm.support import assert_matches_sql, add_conflicting_columns

LONG_PATH = "/de/" + "x/" * 50_000
CASES = [
    (None, "", "", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    (
        "HTTP://WWW.Example.ORG/es/A",
        "www.example.org",
        "/es/A",
        "example.org/es/",
        "block",
    ),
    (
        "http://example.org/en/18.htm?x#y",
        "example.org",
        "/en/18.htm",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://example.org", "example.org", "", None, "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
    ("http://É.com/DE/", "É.com", "/DE/", None, "allow"),
    ("x://com/fr/http://b.com/de/", "com", "/fr/http://b.com/de/", "com/fr/", "allow"),
    (
        f"://{'a.' * 500}com{LONG_PATH}",
        f"{'a.' * 500}com",
        LONG_PATH,
        "com/de/",
        "block",
    ),
]


def make_pages_df(spark, urls):
    return create_small_dataframe(spark, enumerate(urls), "page_id bigint, url string")


def test_url_parsing_and_rule_precedence(spark):
    pages_df = make_pages_df(spark, [case[0] for case in CASES])
    pages_df = add_conflicting_columns(
        pages_df.union(pages_df), "host", "rule", "prefix", "digest"
    )
    result_df = apply_url_rules(
        pages_df, create_small_dataframe(spark, queries.URL_RULES, RULE_SCHEMA)
    )
    assert [tuple(row[1:]) for row in sorted(result_df.collect())] == CASES


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6])
def test_hash_prefix_collisions_do_not_affect_verdicts(
    spread_spark, max_broadcast_bytes
):
    rng = Random(3)

    def generate_host_and_path():
        host = ".".join(rng.choices("abcd", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(300)
    ]
    urls = [generate_host_and_path() for _ in range(400)] + [("a.b", "/x")] * 200
    result_df = apply_url_rules(
        make_pages_df(spread_spark, [f"http://{host}{path}" for host, path in urls]),
        create_small_dataframe(
            spread_spark, [*rules, ("block", None, "/"), (None, "a", "")], RULE_SCHEMA
        ),
        "review",
        prefix_bytes=1,
        max_broadcast_bytes=max_broadcast_bytes,
    )
    for row, (host, path) in zip(sorted(result_df.collect()), urls, strict=True):
        matching_rules = [
            (len(host_suffix + path_prefix), verdict, host_suffix + path_prefix)
            for verdict, host_suffix, path_prefix in rules
            if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
        ]
        assert (row.verdict, row.rule) == max(
            matching_rules, default=(0, "review", None)
        )[1:]


def test_handles_empty_inputs_and_rejects_unknown_verdicts(spark):
    pages_df = make_pages_df(spark, ["http://a/"])
    empty_rules_df = create_small_dataframe(spark, [], RULE_SCHEMA)
    assert apply_url_rules(pages_df, empty_rules_df, "block").first()[-2:] == (
        None,
        "block",
    )
    assert apply_url_rules(pages_df.limit(0), empty_rules_df).collect() == []
    with pytest.raises(Exception, match="allow or block"):
        apply_url_rules(
            pages_df, create_small_dataframe(spark, [("deny", "a", "/")], RULE_SCHEMA)
        )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.url_filter(spark, sample_dir), URL_VERDICTS_SQL, sample_dir
    )
