"""A two-level index of text lines that start with a reversed-host URL key.

The lines are sorted across shards and compressed in blocks. Each shard ends in a sparse directory
with the first key of each block, and a small table stores the first key of each shard. A prefix
lookup binary-searches the shards, then a directory, and reads only the blocks that may match.
"""

from __future__ import annotations

import json
import posixpath
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
)

from duebook.llm.batches import map_to_rows, iter_rows
from duebook.llm.task_files import GzipMember, SharedFolder
from duebook.storage import qualify_path

_MEMBER_SCHEMA = "file string, offset bigint, length bigint"
_SHARD_SCHEMA = f"first_key string, {_MEMBER_SCHEMA}"


def url_key(url: Column) -> Column:
    """Build a URL's sort key: ``https://www.Example.org/a?b#c`` becomes ``org,example)/a?b``.

    Reversing the host sorts the pages of a site and its subdomains together. Scheme, user info,
    ``www.``, default port and fragment are dropped. A URL that is null or has no host gives ``)/``.
    """
    url = coalesce(url, lit(""))
    host = lower(regexp_extract(url, r"://(?:[^/?#]*@)?([^/?#]*)", 1))
    labels = split(regexp_replace(host, r"^www\.|:[0-9]*\z", ""), r"\.")
    port = regexp_extract(host, r"(:(?!80\z|443\z)[0-9]+)\z", 1)
    path_and_query = regexp_extract(url, r"://[^/?#]*/?([^#]*)", 1)
    key = concat(array_join(reverse(labels), ","), port, lit(")/"), path_and_query)
    return regexp_replace(key, r"[\x00-\x20]", "%20")


@dataclass(frozen=True)
class CaptureIndex:
    """Metadata of a persisted index: its folder, and each shard's first key and block directory.

    There is at most one shard per shuffle partition of the job that built it.
    """

    folder: str
    first_keys: Sequence[str]
    directories: Sequence[GzipMember]

    @classmethod
    def build(
        cls, lines_df: DataFrame, folder: str, block_lines: int = 1_000
    ) -> CaptureIndex:
        """Index a ``line`` column of the form ``<URL key> <id> <details>`` in a new folder.

        The id is part of the sort key, so even captures of a single URL can spread across shards.
        """
        sorted_df = (
            lines_df.select("line")
            .repartitionByRange("line")
            .sortWithinPartitions("line")
        )
        write = partial(
            _write_shard, qualify_path(lines_df.sparkSession, folder), block_lines
        )
        map_to_rows(sorted_df, write, _SHARD_SCHEMA).write.parquet(
            _shard_table_path(folder)
        )
        return cls.open(lines_df.sparkSession, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> CaptureIndex:
        """Load the shard metadata of a completed index."""
        shards = sorted(
            spark.read.schema(_SHARD_SCHEMA)
            .parquet(_shard_table_path(folder))
            .collect()
        )
        members = [GzipMember(*shard[1:]) for shard in shards]
        return cls(
            qualify_path(spark, folder), [shard.first_key for shard in shards], members
        )

    def search(self, prefixes_df: DataFrame) -> DataFrame:
        """Return each distinct ``prefix`` paired with every ``line`` that starts with it.

        Prefixes are sorted so that each task loads few directories. Candidates are then
        repartitioned by block, so each block is read once and a prefix that spans many blocks is
        scanned in parallel.
        """
        distinct_df = prefixes_df.select("prefix").dropna().distinct()
        sorted_df = distinct_df.repartitionByRange("prefix").sortWithinPartitions(
            "prefix"
        )
        blocks_df = map_to_rows(
            sorted_df, self._locate, f"prefix string, {_MEMBER_SCHEMA}"
        )
        by_block_df = blocks_df.repartition("file", "offset").sortWithinPartitions(
            "file", "offset"
        )
        return map_to_rows(by_block_df, self._scan, "prefix string, line string")

    def _locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        reader = IndexReader(self)
        for (prefix,) in iter_rows(batches):
            yield from ((prefix, *block) for block in reader.blocks(prefix))

    def _scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        reader = IndexReader(self)
        for prefix, *block in iter_rows(batches):
            yield from (
                (prefix, line) for line in reader.lines(prefix, GzipMember(*block))
            )


class IndexReader:
    """Per-task reader that binary-searches the index and LRU-caches directories and blocks."""

    def __init__(self, index: CaptureIndex) -> None:
        self._index = index
        self._files = SharedFolder(index.folder)
        self._directory = lru_cache(16)(
            lambda member: json.loads(self._files.read(member))
        )
        self._block = lru_cache(16)(
            lambda member: self._files.read(member).decode().split("\n")
        )

    def blocks(self, prefix: str) -> Iterator[GzipMember]:
        """Yield the blocks that may contain lines starting with ``prefix``."""
        for directory in self._index.directories[
            _covering_slice(self._index.first_keys, prefix)
        ]:
            first_keys, blocks = self._directory(directory)
            yield from (
                GzipMember(*block)
                for block in blocks[_covering_slice(first_keys, prefix)]
            )

    def lines(self, prefix: str, block: GzipMember) -> list[str]:
        """Return the lines in ``block`` that start with ``prefix``."""
        lines = self._block(block)
        return lines[_prefix_slice(lines, prefix)]

    def find(self, prefix: str) -> Iterator[str]:
        """Iterate over all lines in the index that start with ``prefix``."""
        return chain.from_iterable(
            self.lines(prefix, block) for block in self.blocks(prefix)
        )


def _prefix_slice(keys: Sequence[str], prefix: str) -> slice:
    end = bisect_right(keys, prefix, key=lambda key: key[: len(prefix)])
    return slice(bisect_left(keys, prefix), end)


def _covering_slice(first_keys: Sequence[str], prefix: str) -> slice:
    """Return the slice of shards or blocks that may contain ``prefix``.

    This covers those whose first key matches, plus the preceding one, whose last keys may match.
    """
    matches = _prefix_slice(first_keys, prefix)
    return slice(max(0, matches.start - 1), matches.stop)


def _write_shard(
    folder: str, block_lines: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    lines = (line for (line,) in iter_rows(batches))
    block = list(islice(lines, block_lines))
    if not block:
        return
    first_keys, blocks = [], []
    with SharedFolder(folder).create(
        f"part-{TaskContext.get().partitionId():05d}.gz"
    ) as shard:
        while block:
            key, capture_id, _ = block[0].split(" ", 2)
            first_keys.append(f"{key} {capture_id} ")
            blocks.append(shard.append("\n".join(block).encode()))
            block = list(islice(lines, block_lines))
        directory = shard.append(json.dumps([first_keys, blocks]).encode())
    yield first_keys[0], *directory


def _shard_table_path(folder: str) -> str:
    return posixpath.join(folder, "shards")
