"""Helpers for generating synthetic corpora and checking queries against reference SQL."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from duebook.operators.frames import create_small_dataframe
from tests.support import assert_same_rows

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu ñé".split()


def generate_words(rng: Random, count: int) -> list[str]:
    """Generate synthetic words from random syllables."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(rng: Random, num_sentences: int) -> str:
    sentences = (
        " ".join(generate_words(rng, rng.randint(4, 18))) for _ in range(num_sentences)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_small_dataframe(spark, enumerate(texts), "doc_id bigint, text string")


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, plus one that needs quoting."""
    return df.withColumns({name: lit("mine") for name in (*names, "dotted.name")})


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [
        row[1]
        for row in sorted(df.select("doc_id", column).collect(), key=lambda r: r[0])
    ]


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    connection = duckdb.connect()
    for name in ("documents", "pages", "benchmark"):
        connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
            name
        )
    expected = connection.execute(sql)
    assert result.columns == [column[0] for column in expected.description]
    assert_same_rows(result.collect(), expected.fetchall())
