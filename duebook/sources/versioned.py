"""A versioned, keyed Parquet table with idempotent upserts identified by version name."""

from __future__ import annotations

import json
import posixpath
import re
import uuid
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from duebook import storage
from duebook.session import shuffle_partitions

# Tombstone flag: a change with this column set to true deletes its key from the table.
DELETED = "_deleted"

_VERSION = "_version"
_BUCKET = "_bucket"
_MIN_BUCKETS = 16
_LAYOUT_FILE = "_layout.json"
_VERSION_NAME_PATTERN = r"[A-Za-z0-9_-]+"
_VERSION_FOLDER_PATTERN = re.compile(
    rf"([0-9]+)\.(snapshot|changes|merged)\.({_VERSION_NAME_PATTERN})\.[0-9a-f]+"
)


@dataclass(frozen=True)
class Version:
    """A commit: a full ``snapshot``, incremental ``changes``, or compacted (``merged``) buckets."""

    number: int
    kind: str
    name: str
    path: str


@dataclass
class _BucketFolders:
    """The folders that make up one bucket: at most one base, plus the changes to apply to it."""

    bases: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table stored as a folder of versions, each hash-bucketed on ``bucket_by``.

    Writes are atomic: each goes to a new subfolder and becomes visible only once it is marked
    finished. The cost of an upsert is proportional to its changes, and a bucket with more than
    ``max_changes`` change sets is compacted independently. Old versions are never deleted.
    Concurrent writers are not supported.

    A key's ``bucket_by`` values must never change. The table is created with one bucket per shuffle
    partition and keeps that count; without ``bucket_by`` it has a single bucket.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    max_changes: int = 24
    bucket_by: Sequence[str] = ()

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        matches = map(
            _VERSION_FOLDER_PATTERN.fullmatch,
            storage.list_finished_subfolders(self.spark, self.folder),
        )
        return [
            Version(int(m[1]), m[2], m[3], posixpath.join(self.folder, m[0]))
            for m in matches
            if m
        ]

    def read(
        self,
        *,
        before: str | None = None,
        through: str | None = None,
        touching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current rows, or time travel to a named version.

        ``before`` excludes that version and ``through`` includes it. With ``touching``, the scan is
        pruned to the buckets that those rows hash to.
        """
        versions = self.versions()
        names = [version.name for version in versions]
        if before is not None:
            versions = versions[: names.index(before)]
        if through is not None:
            versions = versions[: names.index(through) + 1]
        if not versions:
            raise LookupError(f"{self.folder} has no finished version")
        schema, num_buckets = self._layout(versions)
        buckets = range(num_buckets)
        if touching is not None:
            buckets = [
                row[0]
                for row in touching.select(self._bucket(num_buckets))
                .distinct()
                .collect()
            ]
        return self._resolve(schema, self._layers(versions, buckets).values())

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``, unless a version with this name exists."""
        versions = self.versions()
        if all(version.name != name for version in versions):
            self._write(versions, "snapshot", name, df)

    def upsert(self, name: str, changes: DataFrame) -> None:
        """Insert, update or delete one row per key, unless a version with this name exists."""
        versions = self.versions()
        if all(version.name != name for version in versions):
            kind = "changes" if versions else "snapshot"
            versions.append(self._write(versions, kind, name, changes))
            if len(versions) > self.max_changes:
                self._merge_crowded_buckets(versions)

    def _merge_crowded_buckets(self, versions: list[Version]) -> None:
        updated_buckets = self._layers(
            versions, self._bucket_folders(versions[-1])
        ).values()
        to_compact = [b for b in updated_buckets if len(b.changes) > self.max_changes]
        if to_compact:
            schema, _ = self._layout(versions)
            # Keep the latest tombstones so a bucket they emptied still gets a partition folder.
            tombstones = self._scan(schema, [b.changes[0] for b in to_compact]).filter(
                DELETED
            )
            live_rows = self._resolve(schema, to_compact).withColumn(
                DELETED, lit(False)
            )
            compacted = live_rows.unionByName(tombstones.drop(_VERSION))
            self._write(versions, "merged", versions[-1].name, compacted)

    def _layers(
        self, versions: list[Version], buckets: Iterable[int]
    ) -> dict[int, _BucketFolders]:
        folders_by_bucket = {bucket: _BucketFolders() for bucket in buckets}
        pending_buckets = set(folders_by_bucket)
        for version in reversed(versions):
            for bucket, path in self._bucket_folders(version).items():
                if bucket in pending_buckets and version.kind == "changes":
                    folders_by_bucket[bucket].changes.append(path)
                elif bucket in pending_buckets:
                    folders_by_bucket[bucket].bases.append(path)
                    pending_buckets.remove(bucket)
            if version.kind == "snapshot" or not pending_buckets:
                break
        return folders_by_bucket

    def _resolve(
        self, schema: StructType, buckets: Collection[_BucketFolders]
    ) -> DataFrame:
        base = _drop_tombstones(
            self._scan(schema, [path for b in buckets for path in b.bases])
        )
        change_paths = [path for b in buckets for path in b.changes]
        if not change_paths:
            return base
        changes = self._scan(schema, change_paths)
        latest_row = max_by(struct(*changes.columns), _VERSION).alias("newest")
        latest_df = changes.groupBy(*self.keys).agg(latest_row).select("newest.*")
        join_cond = [base[key].eqNullSafe(changes[key]) for key in self.keys]
        return base.join(changes, join_cond, "left_anti").unionByName(
            _drop_tombstones(latest_df)
        )

    def _scan(self, schema: StructType, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(
        self, versions: list[Version], kind: str, name: str, df: DataFrame
    ) -> Version:
        if not re.fullmatch(_VERSION_NAME_PATTERN, name):
            raise ValueError(
                f"a version name takes letters, digits, '-' and '_', not {name!r}"
            )
        number = versions[-1].number + 1 if versions else 0
        # The random suffix stops a retry from colliding with partial output from a failed attempt.
        path = posixpath.join(
            self.folder, f"{number:09d}.{kind}.{name}.{uuid.uuid4().hex[:12]}"
        )
        is_deleted = col(DELETED) if DELETED in df.columns else lit(False)
        df = df.withColumns({DELETED: is_deleted, _VERSION: lit(number)})
        if kind == "snapshot":
            num_buckets = (
                max(_MIN_BUCKETS, shuffle_partitions(self.spark))
                if self.bucket_by
                else 1
            )
            layout = json.dumps(
                {"schema": df.schema.jsonValue(), "buckets": num_buckets}
            )
            storage.write_file(
                self.spark, posixpath.join(path, _LAYOUT_FILE), layout.encode()
            )
        else:
            _, num_buckets = self._layout(versions)
        df = df.withColumn(_BUCKET, self._bucket(num_buckets))
        repartitioned = (
            _repartition_by_bucket(df, num_buckets) if num_buckets > 1 else df
        )
        repartitioned.write.partitionBy(_BUCKET).parquet(posixpath.join(path, "rows"))
        storage.mark_finished(self.spark, path)
        return Version(number, kind, name, path)

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(*(self.bucket_by or self.keys)), lit(num_buckets))

    def _bucket_folders(self, version: Version) -> dict[int, str]:
        data_dir = posixpath.join(version.path, "rows")
        names = storage.glob_names(self.spark, posixpath.join(data_dir, f"{_BUCKET}=*"))
        return {
            int(name.partition("=")[2]): posixpath.join(data_dir, name)
            for name in names
        }

    def _layout(self, versions: list[Version]) -> tuple[StructType, int]:
        """Return the schema and bucket count recorded by the latest snapshot."""
        snapshot = next(
            version for version in reversed(versions) if version.kind == "snapshot"
        )
        path = posixpath.join(snapshot.path, _LAYOUT_FILE)
        layout = json.loads(storage.read_file(self.spark, path))
        return StructType.fromJson(layout["schema"]), layout["buckets"]


def _repartition_by_bucket(df: DataFrame, num_buckets: int) -> DataFrame:
    """Repartition by bucket to avoid every task writing a small file to every bucket."""
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        # Rebalancing produces few files per bucket while splitting skewed buckets across tasks.
        return df.hint("rebalance", _BUCKET)
    # The rebalance hint requires AQE, which Spark disables for stateful streaming queries.
    return df.repartitionById(num_buckets, col(_BUCKET).cast("int"))


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~col(DELETED)).drop(DELETED, _VERSION)
