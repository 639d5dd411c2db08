"""Maintain the account master table, with one row per account seen in any cut."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, struct, when

from duebook.operators.history import (
    ACCOUNT_VALUE_COLUMNS,
    build_account_cuts,
    deduplicate_accounts,
)
from duebook.operators.obligations import clean_obligations
from duebook.sources.versioned import VersionedTable

_INITIAL_VERSION = "start"


def get_master_table(spark: SparkSession, table_dir: str) -> VersionedTable:
    """Return the versioned account master table.

    Each row holds the account's values as of ``last_cut`` and its latest merge action.
    ``first_cut`` and ``previous_cut`` are the account's first and last cuts before that merge.
    """
    return VersionedTable(spark, table_dir, ["cuenta"])


def initialize_master(table: VersionedTable, history: DataFrame) -> None:
    """Initialize the master from raw historical cuts, keeping each account's latest values."""
    cuts = build_account_cuts(clean_obligations(history))
    accounts = cuts.groupBy("cuenta").agg(
        *(max_by(name, "fecha_corte").alias(name) for name in ACCOUNT_VALUE_COLUMNS),
        F.min("fecha_corte").alias("first_cut"),
        F.max("fecha_corte").alias("last_cut"),
    )
    table.replace(_INITIAL_VERSION, accounts)


def upsert_cut(table: VersionedTable, cut_date: date, obligations: DataFrame) -> None:
    """Upsert a raw cut into the master. Merging the same cut again is a no-op.

    Each account is marked ``INSERTED``, ``UPDATED``, ``UNCHANGED`` or, if missing from the cut,
    ``CLOSED``. This affects every row, so the result is written as a full snapshot.
    """
    version_name = cut_date.isoformat()
    merged_versions = [
        version.name for version in table.versions() if version.name != _INITIAL_VERSION
    ]
    if version_name not in merged_versions and any(
        version_name < existing for existing in merged_versions
    ):
        raise ValueError(
            f"the cut of {version_name} is older than the master, which is at {max(merged_versions)}"
        )

    values = struct(*ACCOUNT_VALUE_COLUMNS)
    target = table.read().select("cuenta", values.alias("old"), "first_cut", "last_cut")
    source = deduplicate_accounts(clean_obligations(obligations)).select(
        "cuenta", values.alias("new")
    )
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "INSERTED")
        .when(new.isNull(), "CLOSED")
        .when(old.eqNullSafe(new), "UNCHANGED")
        .otherwise("UPDATED")
    )
    master = target.join(source, "cuenta", "full").select(
        "cuenta",
        *(coalesce(new, old)[name].alias(name) for name in ACCOUNT_VALUE_COLUMNS),
        action.alias("merge_action"),
        coalesce("first_cut", "last_cut").alias("first_cut"),
        col("last_cut").alias("previous_cut"),
        when(new.isNull(), col("last_cut")).otherwise(cut_date).alias("last_cut"),
    )
    table.replace(version_name, master)
