"""Exact ranks and running aggregates without shuffling a whole table or skewed group to one task.

Rows are split into range partitions of similar size. Each partition is processed independently,
and only one aggregate per partition is propagated to later partitions. Rows with equal sort keys
share a partition, so the sort order should end in a unique column.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from duebook.operators.frames import create_small_dataframe, union_all
from duebook.session import shuffle_partitions
from duebook.storage import checkpoint

RANGE_PARTITION_ID = "_slice"

_SEQUENCE_ID = "_serial"
_OFFSET = "_shift"
_PREFIX_AGGREGATE = "_carried"


def with_range_partition_id(frame: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition by ``order_by`` and add ``RANGE_PARTITION_ID``, non-decreasing in that order.

    Partition boundaries are sampled, so the result must be consumed once or checkpointed.
    """
    return frame.repartitionByRange(*order_by).withColumn(
        RANGE_PARTITION_ID, spark_partition_id()
    )


def one_slice_per_task(sliced: DataFrame) -> DataFrame:
    """Repartition directly by ``RANGE_PARTITION_ID`` to avoid hash collision skew in a window."""
    return sliced.repartitionById(
        shuffle_partitions(sliced.sparkSession), RANGE_PARTITION_ID
    )


def with_global_row_number(
    frame: DataFrame, output_col: str, *order_by: Column | str
) -> tuple[DataFrame, int]:
    """Add a 1-based row number by ``order_by`` and return the checkpointed rows and their count."""
    sorted_rows = with_range_partition_id(frame, *order_by).sortWithinPartitions(
        *order_by
    )
    numbered = checkpoint(
        sorted_rows.withColumn(_SEQUENCE_ID, monotonically_increasing_id())
    )

    # One row per shuffle partition, which bounds both the collect and the broadcast.
    partition_stats = (
        numbered.groupBy(RANGE_PARTITION_ID)
        .agg(F.min(_SEQUENCE_ID), count("*"))
        .collect()
    )
    offsets, row_count = [], 0
    for partition_id, min_sequence_id, partition_size in sorted(partition_stats):
        offsets.append((partition_id, row_count + 1 - min_sequence_id))
        row_count += partition_size
    offset_lookup = create_small_dataframe(
        frame.sparkSession, offsets, f"{RANGE_PARTITION_ID} int, {_OFFSET} bigint"
    )

    ranked = numbered.join(broadcast(offset_lookup), RANGE_PARTITION_ID)
    return (
        ranked.select(
            *frame.columns, (col(_SEQUENCE_ID) + col(_OFFSET)).alias(output_col)
        ),
        row_count,
    )


def with_ntile(
    frame: DataFrame, output_col: str, num_buckets: int, *order_by: Column | str
) -> DataFrame:
    """Assign rows, sorted by ``order_by``, to ``num_buckets`` equal buckets numbered from 1."""
    ranked, row_count = with_global_row_number(frame, output_col, *order_by)
    bucket = expr(f"({output_col} - 1) * {num_buckets} div {max(row_count, 1)} + 1")
    return ranked.withColumn(output_col, bucket.cast("int"))


def with_running_aggregate(
    frame: DataFrame,
    output_col: str,
    agg_func: Callable[[str], Column],
    value_col: str,
    *,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add a running ``agg_func`` (``F.sum``, ``F.min`` or ``F.max``) of ``value_col``.

    Equivalent to a cumulative window over ``partition_by``, but a large group can span many range
    partitions. The group's aggregate over preceding partitions is prepended to each later partition
    as a temporary row.
    """
    partitioned = checkpoint(with_range_partition_id(frame, *partition_by, *order_by))
    prefix_window = (
        Window.partitionBy(*partition_by)
        .orderBy(RANGE_PARTITION_ID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_rows = (
        partitioned.groupBy(*partition_by, RANGE_PARTITION_ID)
        .agg(agg_func(value_col).alias(output_col))
        .withColumns(
            {
                output_col: agg_func(output_col).over(prefix_window),
                _PREFIX_AGGREGATE: lit(True),
            }
        )
        .filter(col(output_col).isNotNull())
    )
    data_rows = partitioned.withColumns(
        {output_col: col(value_col), _PREFIX_AGGREGATE: lit(False)}
    )
    running_window = (
        Window.partitionBy(*partition_by, RANGE_PARTITION_ID)
        .orderBy(desc(_PREFIX_AGGREGATE), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        one_slice_per_task(union_all([data_rows, prefix_rows]))
        .withColumn(output_col, agg_func(output_col).over(running_window))
        .filter(~col(_PREFIX_AGGREGATE))
        .drop(RANGE_PARTITION_ID, _PREFIX_AGGREGATE)
    )
