"""Web archives: indexed WARC files with deduplicated payloads.

An archive is a folder. ``records`` holds WARC files with one gzip member per record, and ``index``
holds a ``CaptureIndex`` with one line per page: its URL key, id and record location.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    expr,
    from_json,
    inline,
    length,
    lit,
    sha2,
    split,
    struct,
    to_json,
    unhex,
)

from duebook.llm import warc_records as warc
from duebook.llm.batches import map_to_rows, iter_rows
from duebook.llm.capture_index import CaptureIndex, IndexReader, url_key
from duebook.llm.task_files import GzipMember, SharedFolder
from duebook.operators.joins import salted_join
from duebook.session import shuffle_partitions
from duebook.storage import materialize, qualify_path, store_table

# JSON fields of an index line. For a revisit, ``original`` is its response's index line prefix.
_RECORD_DETAILS_SCHEMA = "page_id bigint, url string, file string, offset bigint, length bigint, original string"
_PAGES_PER_BATCH = 128


@dataclass(frozen=True)
class WebArchive:
    """A fully written WARC archive and its index."""

    records_folder: str
    index: CaptureIndex

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        folder: str,
        *,
        revisit_from_bytes: int = 0,
        captured_at: datetime | None = None,
        block_lines: int = 1_000,
    ) -> WebArchive:
        """Archive each ``page_id``, ``url`` and ``html`` in a new folder shared by all executors.

        The payload is the UTF-8 encoded HTML, or empty for null. Payloads of at least
        ``revisit_from_bytes`` are deduplicated: the page with the largest id gets a response record
        and its duplicates get revisit records. Smaller payloads always get response records. A null
        URL is archived as ``about:blank``. Rows with a null id cannot be referenced and are dropped;
        duplicate rows are each written.
        """
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        writer = _WarcWriter(
            _records_folder(pages.sparkSession, folder), uuid.uuid4().hex, date
        )
        # Sort deterministically so that every task attempt writes an identical file.
        records = _with_revisit_targets(pages, revisit_from_bytes).select(
            *_Page._fields
        )
        sorted_records = records.sortWithinPartitions("page_id", "url", "payload")
        schema = "page_id bigint, url string, refers_to bigint, refers_to_url string"
        record_locations = map_to_rows(
            sorted_records,
            writer.write_file,
            f"{schema}, file string, offset bigint, length bigint",
        )
        captures = store_table(record_locations, posixpath.join(folder, "captures"))

        original = _index_line_prefix("refers_to_url", "refers_to").alias("original")
        details = to_json(struct("page_id", "url", *GzipMember._fields, original))
        lines = captures.select(
            concat(_index_line_prefix("url", "page_id"), details).alias("line")
        )
        index = CaptureIndex.build(lines, posixpath.join(folder, "index"), block_lines)
        return cls(writer.folder, index)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> WebArchive:
        """Open an archive created by a completed call to ``write``."""
        index = CaptureIndex.open(spark, posixpath.join(folder, "index"))
        return cls(_records_folder(spark, folder), index)

    def captures(self, urls: DataFrame, below: bool = False) -> DataFrame:
        """Look up index entries by the key of each ``url``, matching by prefix if ``below`` is set."""
        prefix = concat(url_key(col("url")), lit("" if below else " "))
        lines = self.index.search(urls.select(prefix.alias("prefix"))).select("line")
        details = from_json(split("line", " ", 3)[2], _RECORD_DETAILS_SCHEMA)
        return (lines.distinct() if below else lines).select(inline(array(details)))

    def read(self, captures: DataFrame, range_bytes: int = 1 << 21) -> DataFrame:
        """Fetch the records of ``captures`` with range reads and verify their payload digests.

        Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload`` and
        ``payload_digest``. A revisit resolves to the payload of its response. Records in the same
        ``range_bytes`` chunk of a file are read by one task, in offset order.
        """
        range_id = expr(f"offset div {range_bytes}")
        record_locations = captures.select("url", "original", *GzipMember._fields)
        # Set the partition count explicitly, or AQE would coalesce partitions of these small rows.
        partitioned = record_locations.repartition(
            shuffle_partitions(captures.sparkSession), "file", range_id
        )
        return map_to_rows(
            partitioned.sortWithinPartitions("file", "offset"),
            self._read_records,
            "page_id bigint, url string, record_type string, refers_to bigint, payload binary, "
            "payload_digest string",
            _PAGES_PER_BATCH,
        )

    def _read_records(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        folder = SharedFolder(self.records_folder)
        index_reader = IndexReader(self.index)

        @lru_cache(32)
        def read_response_block(line_prefix: str) -> bytes:
            for line in index_reader.find(line_prefix):
                details = json.loads(line.removeprefix(line_prefix))
                return warc.parse_record(
                    folder.read(GzipMember(*map(details.get, GzipMember._fields)))
                )[1]
            raise warc.CorruptRecordError(
                f"the index lacks the revisited capture {line_prefix}"
            )

        for url, original, *member in iter_rows(batches):
            fields, block = warc.parse_record(folder.read(GzipMember(*member)))
            record_id = fields["WARC-Record-ID"]
            record_type = fields["WARC-Type"]
            payload = warc.extract_http_payload(
                read_response_block(original) if record_type == warc.REVISIT else block
            )
            digest = warc.payload_digest(payload)
            if fields["WARC-Payload-Digest"] != f"sha1:{digest}":
                raise warc.CorruptRecordError(
                    f"the payload of {record_id} does not match its digest"
                )
            refers_to = (
                _parse_page_id(fields["WARC-Refers-To"])
                if record_type == warc.REVISIT
                else None
            )
            yield _parse_page_id(
                record_id
            ), url, record_type, refers_to, payload, digest


class _Page(NamedTuple):
    page_id: int
    url: str | None
    refers_to: int | None
    refers_to_url: str | None
    payload: bytes


@dataclass(frozen=True)
class _WarcWriter:
    folder: str
    archive_id: str
    date: str

    def write_file(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Write a partition as one WARC file, yielding each page's metadata and record location."""
        pages = map(_Page._make, iter_rows(batches, _PAGES_PER_BATCH))
        first_page = next(pages, None)
        if first_page is None:
            return
        file_name = f"{self.archive_id}-{TaskContext.get().partitionId():05d}.warc.gz"
        with SharedFolder(self.folder).create(file_name) as writer:
            writer.append(self._file_record(file_name))
            for page in chain([first_page], pages):
                yield *page[:-1], *writer.append(self._page_record(page))

    def _file_record(self, file_name: str) -> bytes:
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": self._record_id(file_name),
            "WARC-Date": self.date,
            "WARC-Filename": file_name,
            "Content-Type": "application/warc-fields",
        }
        return warc.render_record(
            fields, b"software: duebook\r\nformat: WARC File Format 1.1\r\n"
        )

    def _page_record(self, page: _Page) -> bytes:
        fields = {
            "WARC-Type": warc.RESPONSE,
            "WARC-Record-ID": self._record_id(page.page_id),
            "WARC-Date": self.date,
            "WARC-Target-URI": warc.target_uri(page.url),
            "WARC-Payload-Digest": f"sha1:{warc.payload_digest(page.payload)}",
            "Content-Type": "application/http;msgtype=response",
        }
        if page.refers_to is None:
            return warc.render_record(
                fields, warc.render_http_headers(page.payload) + page.payload
            )
        revisit_fields = {
            "WARC-Type": warc.REVISIT,
            "WARC-Profile": warc.IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": self._record_id(page.refers_to),
            "WARC-Refers-To-Target-URI": warc.target_uri(page.refers_to_url),
            "WARC-Refers-To-Date": self.date,
        }
        return warc.render_record(
            fields | revisit_fields, warc.render_http_headers(page.payload)
        )

    def _record_id(self, identifier: int | str) -> str:
        return f"<urn:duebook:{self.archive_id}:{identifier}>"


def _parse_page_id(record_id: str) -> int:
    return int(record_id.removesuffix(">").rpartition(":")[2])


def _with_revisit_targets(pages: DataFrame, revisit_from_bytes: int) -> DataFrame:
    """Add the referenced response's id and URL to each page that will be written as a revisit.

    Payloads are compared by SHA-256 because SHA-1 is vulnerable to collision attacks. Only digests
    are aggregated; the results are joined back to the payloads on page id and digest, so large
    groups of duplicates cannot skew the join.
    """
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    records = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        payload.alias("payload"),
    )
    records = records.dropna(subset="page_id").withColumn(
        "content", unhex(sha2("payload", 256))
    )
    eligible = records.filter(length("payload") >= revisit_from_bytes).drop("payload")
    digests = materialize(eligible, "payload-digests")
    responses = (
        digests.groupBy("content")
        .agg(F.max(struct("page_id", "url")).alias("last"), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .select("content", "last.*")
        .toDF("content", "refers_to", "refers_to_url")
    )
    duplicates = salted_join(
        digests.drop("url"), responses, ["content"], "inner", spread_by="page_id"
    )
    revisits = duplicates.filter(col("page_id") != col("refers_to")).distinct()
    return records.join(
        materialize(revisits, "revisits"), ["page_id", "content"], "left"
    )


def _index_line_prefix(url_column: str, id_column: str) -> Column:
    return concat(
        url_key(col(url_column)), lit(" "), col(id_column).cast("string"), lit(" ")
    )


def _records_folder(spark: SparkSession, folder: str) -> str:
    return qualify_path(spark, posixpath.join(folder, "records"))
