"""Lossless reduction of oversized MinHash buckets.

Pages generated from the same template differ in words that appear on no other page, such as a date,
name or session id. These *unique* n-grams increase the set size but never an intersection size.
Documents with the same set size and the same remaining n-grams are therefore *equivalent*: they are
equally similar to any third document, so only one representative needs to be compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, count_if, explode, lit, xxhash64

from duebook.llm.batches import to_list_array, map_texts
from duebook.llm.jaccard_tiles import is_oversized_bucket
from duebook.llm.words import Words
from duebook.operators.joins import salted_join
from duebook.storage import materialize_with_shuffle_cleanup

_PROFILE_COLUMNS = ["size", "shared", "high", "low"]


def find_equivalent_docs(
    postings: DataFrame, leaders: DataFrame, texts: DataFrame, width: int
) -> DataFrame:
    """Return one row per ``leader`` in an oversized bucket, describing its equivalence group.

    ``first_twin`` is the group's smallest id, ``twin_copies`` is the number of documents it
    represents, and ``twin_similarity`` is the similarity between any two of its leaders.
    ``best_similarity`` is an upper bound on the leader's similarity to any of its candidates.
    """
    candidates = materialize_with_shuffle_cleanup(
        _oversized_bucket_candidates(postings, leaders), "jaccard-crowds"
    )
    profiles = _compute_profiles(
        texts.join(candidates, ["doc_id", "version"], "left_semi"), width
    )
    oversized_bucket_docs = candidates.filter("crowded").select("doc_id", "copies")
    profiles = materialize_with_shuffle_cleanup(
        profiles.join(oversized_bucket_docs, "doc_id"), "jaccard-profiles"
    )
    groups = profiles.groupBy(_PROFILE_COLUMNS).agg(
        F.min("doc_id").alias("first_twin"), F.sum("copies").alias("twin_copies")
    )
    size, shared = col("size"), col("shared")
    return salted_join(profiles, groups, _PROFILE_COLUMNS, spread_by="doc_id").select(
        col("doc_id").alias("leader"),
        "first_twin",
        "twin_copies",
        (shared / (2 * size - shared)).alias("twin_similarity"),
        (shared / size).alias("best_similarity"),
    )


def _oversized_bucket_candidates(postings: DataFrame, leaders: DataFrame) -> DataFrame:
    """Return leaders in oversized buckets (``crowded``) and their candidates from all buckets.

    N-gram uniqueness is evaluated over this set of documents.
    """
    oversized_bucket_docs = (
        postings.filter(is_oversized_bucket()).select("doc_id").distinct()
    )
    buckets = (
        postings.join(oversized_bucket_docs, "doc_id", "left_semi")
        .select("bucket")
        .distinct()
    )
    return (
        salted_join(postings, buckets, ["bucket"], "inner", spread_by="doc_id")
        .groupBy("doc_id")
        .agg(F.max(is_oversized_bucket()).alias("crowded"))
        .join(leaders.select("doc_id", "version", "copies"), "doc_id")
    )


def _compute_profiles(texts: DataFrame, width: int) -> DataFrame:
    """Compute each set's ``size`` and the count and 128-bit digest of its ``shared`` n-grams."""

    def extract_shingles(column: pa.Array) -> pa.Array:
        shingle_sets = Words.of(column).shingle_sets(width)
        return to_list_array(
            np.concatenate(shingle_sets).view(np.int64), list(map(len, shingle_sets))
        )

    shingles = map_texts(extract_shingles, pa.list_(pa.int64()), col("text"))
    doc_shingles = texts.select(
        "doc_id", explode(shingles).alias("shingle"), lit(1).alias("sign")
    )
    # Partial aggregation reduces each template n-gram to one row per task before the shuffle.
    unique_shingles = (
        doc_shingles.groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("holders"))
        .filter(col("holders") == 1)
        .select("doc_id", "shingle", lit(-1).alias("sign"))
    )
    # Unique n-grams appear twice in the union, so they cancel out of the XOR digest.
    by_document = doc_shingles.union(unique_shingles).groupBy("doc_id")
    return by_document.agg(
        count_if(col("sign") > 0).alias("size"),
        F.sum("sign").alias("shared"),
        bit_xor("shingle").alias("high"),
        bit_xor(xxhash64("shingle")).alias("low"),
    )
