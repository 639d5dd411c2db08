"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType


def quoted(name: str) -> str:
    """Quote a column name with backticks to escape dots and other special characters."""
    return "`" + name.replace("`", "``") + "`"


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its size and starts no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda acc, frame: acc.unionByName(frame, allowMissingColumns=True), frames
    )


def compute_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns like ``withColumns``, but prevent later filters from recomputing them.

    Predicate pushdown through a projection copies the projected expression into every reference
    in the filter. A generator, such as a one-row ``inline``, blocks that pushdown.
    """
    projected = frame.withColumns(columns)
    passthrough_cols = [quoted(name) for name in frame.columns if name not in columns]
    generated = projected.select(*passthrough_cols, inline(array(F.struct(*columns))))
    return generated.select(*map(quoted, projected.columns))


def filter_without_pushdown(frame: DataFrame, condition: Column) -> DataFrame:
    """Filter rows without predicate pushdown, to avoid parsing columns again for the condition."""
    return compute_once(frame, _keep=condition).where(col("_keep")).drop("_keep")


def fill_missing_groups(
    report: DataFrame, groups: DataFrame, metric_cols: Sequence[str]
) -> DataFrame:
    """Add any missing ``groups`` to a small report and fill nulls in ``metric_cols`` with 0."""
    return report.join(groups, groups.columns, "full").fillna(0, list(metric_cols))


def cast_decimals_to_double(frame: DataFrame) -> DataFrame:
    """Cast all decimal columns to double, as the final step before output."""
    decimal_cols = [
        field.name for field in frame.schema if isinstance(field.dataType, DecimalType)
    ]
    return frame.withColumns(
        {name: col(quoted(name)).cast("double") for name in decimal_cols}
    )
