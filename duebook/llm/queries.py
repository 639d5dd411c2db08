"""Queries that run each operator, with production settings, on a full corpus table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    array_size,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from duebook.llm import corpus
from duebook.llm.corpus import read_corpus_table
from duebook.llm.decontamination import find_benchmark_items
from duebook.llm.jaccard import similarity_classes
from duebook.llm.licenses import scan_licenses
from duebook.llm.neighbours import find_nearest_neighbours
from duebook.llm.pieces import encode_pieces
from duebook.llm.quality import score_quality
from duebook.llm.secret_candidates import RULE_KINDS
from duebook.llm.secret_scan import scan_secrets
from duebook.llm.substrings import remove_repeated_passages
from duebook.llm.urls import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from duebook.llm.warc import WebArchive
from duebook.operators.frames import create_small_dataframe
from duebook.storage import new_scratch_folder

URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)
QUERY_ID_STEP = 50


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's strictest category and comma-joined licences and licence sentences."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    license_cols = (
        array_join(name, ",").alias(name) for name in ("licenses", "license_sentences")
    )
    return scanned.select("doc_id", "license_category", *license_cols)


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest match in ``URL_RULES`` and filter decision."""
    rules = create_small_dataframe(spark, URL_RULES, RULE_SCHEMA)
    return apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules).drop(
        "url"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a hash of rule matches.

    A rule's span covers its whole match, so an assignment's span starts at the credential name.
    """
    docs = read_corpus_table(spark, data_dir, "documents")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def to_sortable_span(secret: Column) -> Column:
        kind = secret["kind"]
        rule_rank = array_position(lit(list(RULE_KINDS)), kind)
        return struct(
            when(rule_rank > 0, secret["match_start"])
            .otherwise(secret["start"])
            .alias("start"),
            when(rule_rank > 0, rule_rank).otherwise(len(RULE_KINDS) + 1).alias("rank"),
            kind.alias("kind"),
            secret["end"].alias("end"),
        )

    def format_spans(secrets: Column) -> Column:
        ordered = sort_array(transform(secrets, to_sortable_span))
        spans = transform(
            ordered, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    return scan_secrets(docs, corpus.train_secret_model(docs)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in RULE_KINDS
        ),
        sha2(format_spans(filter_by_kind(*RULE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def neighbour_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest other vectors, by cosine, for each id that is a multiple of 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_ID_STEP == 0)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_quality(docs, corpus.train_quality_model(docs, data_dir))
    held_out = corpus.is_held_out(col("doc_id")).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents linked to it."""
    return similarity_classes(read_corpus_table(spark, data_dir, "documents"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicate 35-word sequences and hash the remaining text."""
    deduped = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, token count and round-trip check result."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = encode_pieces(docs, corpus.load_piece_model(), check=True)
    return encoded.select(
        "doc_id", array_size("ids").alias("n_tokens"), "round_trip", "ids"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back via the URL index and return record metadata."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archive = WebArchive.write(pages, new_scratch_folder(spark, "web-archive"))
    payload_bytes = length("payload").cast("bigint").alias("payload_bytes")
    records = archive.read(archive.captures(pages))
    return records.select(
        "page_id", payload_bytes, "payload_digest", "record_type", "refers_to"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark matches and maximum containment."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scanned = find_benchmark_items(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    return scanned.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("bigint").alias("n_items"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("containment"),
        array_join(col("matches.item_id").cast("array<string>"), ",").alias("items"),
    )
