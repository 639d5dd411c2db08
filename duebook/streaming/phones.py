"""Streaming directory of customer phone numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from duebook.operators.phones import clean_phones
from duebook.streaming.live_table import LiveTable


def live_directory(phones: DataFrame) -> LiveTable:
    """Track distinct valid numbers per customer, with first/last seen times and report counts."""
    keys = ["identificacion", "telefono_limpio"]
    entries = (
        clean_phones(phones)
        .filter(col("identificacion").isNotNull())
        .groupBy(*keys, "tipo_telefono")
        .agg(
            F.min("recibido_en").alias("first_seen"),
            F.max("recibido_en").alias("last_seen"),
            count("*").alias("times_reported"),
        )
    )
    return LiveTable(entries, keys)
