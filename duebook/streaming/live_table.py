"""Write a stream to a versioned table, applying each micro-batch exactly once."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from duebook.operators.frames import create_small_dataframe
from duebook.sources.versioned import VersionedTable
from duebook.storage import find_latest_run_folder, new_run_folder

# Parses a micro-batch into rows to apply and rejected rows to quarantine, if any.
BatchParser = Callable[[DataFrame], tuple[DataFrame, DataFrame | None]]
# Computes the changes to upsert from incoming rows and related stored rows (initially None).
MergeFunction = Callable[[DataFrame, DataFrame | None], DataFrame]


@dataclass(frozen=True)
class LiveTable:
    """A stream and the logic for merging its micro-batches into a table keyed by ``keys``.

    ``rule`` is an optional merge function; without it, each batch is upserted as is. If it needs
    stored rows, set ``related`` to the columns that match them to incoming rows. The table is
    bucketed by these columns, and only buckets affected by the batch are passed to ``rule``.
    ``hidden`` lists internal columns to drop on read. ``cached`` persists the batch before merging
    and may be disabled only for stateless streams.

    The ``folder`` passed to each method holds the table, the streaming checkpoint and, under
    ``rejected``, the rows rejected by ``intake``. On restart, Spark replays the incomplete batch
    with the same batch ID. Table versions are named by batch ID, which makes replays idempotent.
    """

    stream: DataFrame
    keys: Sequence[str]
    rule: MergeFunction | None = None
    related: Sequence[str] = ()
    intake: BatchParser | None = None
    hidden: Sequence[str] = ()
    cached: bool = True

    def start(self, folder: str, interval: str | None = None) -> StreamingQuery:
        """Trigger a batch every ``interval``; if omitted, process the available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.stream.writeStream.outputMode("update")
            .option("checkpointLocation", posixpath.join(folder, "progress"))
            .foreachBatch(
                lambda df, batch_id: self._apply(df, f"batch-{batch_id}", folder)
            )
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, folder: str) -> DataFrame:
        """Process all data that has arrived since the last call and return the table."""
        self.start(folder).awaitTermination()
        spark = self.stream.sparkSession
        table = self._table(spark, folder)
        if not table.versions():
            # No input files yet, so apply an empty batch to initialize the table schema.
            self._apply(
                create_small_dataframe(spark, [], self.stream.schema.toDDL()),
                "empty",
                folder,
            )
        return self.read(folder)

    def read(self, folder: str) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._table(self.stream.sparkSession, folder).read().drop(*self.hidden)

    def _table(self, spark: SparkSession, folder: str) -> VersionedTable:
        path = posixpath.join(folder, "table")
        return VersionedTable(
            spark, path, self.keys, bucket_by=self.related or self.keys
        )

    def _apply(self, batch_df: DataFrame, name: str, folder: str) -> None:
        table = self._table(batch_df.sparkSession, folder)
        applied_batches = [version.name for version in table.versions()]
        if name in applied_batches:
            # Spark commits streaming state only after the entire batch has been consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        if self.intake is not None:
            batch_df, rejected_df = self.intake(batch_df)
            _quarantine_rejected(rejected_df, posixpath.join(folder, "rejected", name))
        if self.rule is None:
            table.upsert(name, batch_df)
            return
        if self.cached:
            # The merge may read the batch twice or not at all, but state must update exactly once.
            batch_df.persist().count()
        try:
            stored = (
                table.read(touching=batch_df)
                if applied_batches and self.related
                else None
            )
            table.upsert(name, self.rule(batch_df, stored))
        finally:
            batch_df.unpersist()


def _quarantine_rejected(rejected_df: DataFrame | None, folder: str) -> None:
    """Write a batch's rejected rows, unless a previous attempt already wrote them."""
    if (
        rejected_df is not None
        and find_latest_run_folder(rejected_df.sparkSession, folder) is None
    ):
        rejected_df.write.parquet(new_run_folder(folder))
