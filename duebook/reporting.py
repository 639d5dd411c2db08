"""Write small report tables alongside a job's output and display them in its log."""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Mapping
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from duebook.operators.frames import cast_decimals_to_double
from duebook.session import run_concurrently
from duebook.storage import (
    find_latest_run_folder,
    mark_finished,
    new_run_folder,
    store_table,
)

log = logging.getLogger(__name__)

_MAX_ROWS = 20
_MAX_COLUMNS = 30
_MAX_CELL_WIDTH = 40


class ReportRun:
    """Context manager that writes tables to a new run directory, marking it finished on success."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._spark = spark
        self._folder = new_run_folder(base_dir)

    def __enter__(self) -> ReportRun:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        if exc_type is None:
            mark_finished(self._spark, self._folder)
            log.info("Results written to %s", self._folder)

    def publish(
        self, reports: Mapping[str, DataFrame], **unlogged_tables: DataFrame
    ) -> None:
        """Write all tables concurrently and log previews of ``reports`` at INFO level."""

        def write_and_format(name: str, df: DataFrame) -> str | None:
            stored = store_table(df, posixpath.join(self._folder, name))
            return (
                _format_table(stored)
                if name in reports and log.isEnabledFor(logging.INFO)
                else None
            )

        tables = {**reports, **unlogged_tables}
        previews = run_concurrently(
            self._spark, *(partial(write_and_format, *item) for item in tables.items())
        )
        for name, preview in zip(reports, previews):
            log.info("%s\n%s", name.replace("_", " ").capitalize(), preview)


def read_result(spark: SparkSession, base_dir: str, table_name: str) -> DataFrame:
    """Read a table from the latest finished ``ReportRun`` under ``base_dir``."""
    run_dir = find_latest_run_folder(spark, base_dir)
    if run_dir is None:
        raise LookupError(f"{base_dir} holds no finished run")
    return spark.read.parquet(posixpath.join(run_dir, table_name))


def _format_table(df: DataFrame) -> str:
    pandas_df = pd.DataFrame(
        cast_decimals_to_double(df).take(_MAX_ROWS), columns=df.columns
    )
    return pandas_df.to_string(
        index=False, max_cols=_MAX_COLUMNS, max_colwidth=_MAX_CELL_WIDTH
    )
