"""Raw table schemas and readers: extracts loaded into Parquet with source fields as strings."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

_OBLIGATION_FIELDS = (
    "identificacion string, obligacion string, saldo_capital_mes string, pago_minimo string, "
    "dias_mora string, estado_cliente string, producto string"
)

# Timestamps use timestamp_ntz, so results do not depend on the session time zone.
SCHEMAS = {
    "obligations": f"row_id bigint, {_OBLIGATION_FIELDS}, observacion string",
    "obligation_history": f"row_id bigint, fecha_corte date, {_OBLIGATION_FIELDS}",
    "payments": (
        "pago_id bigint, cuenta string, pagos string, estado_pago string, canal string, "
        "fecha_pago timestamp_ntz, recibido_en timestamp_ntz"
    ),
    "phones": "identificacion string, telefono_1 string, fuente string, recibido_en timestamp_ntz",
    "extract_lines": "line_id bigint, delivery_id bigint, file_kind string, raw_line binary",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        posixpath.join(data_dir, f"{name}.parquet")
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a raw table as a stream that picks up its files as they arrive."""
    # A streaming source needs a glob to read a single file; this one matches a file or a folder.
    pattern = posixpath.join(data_dir, f"{{{name}.parquet}}")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(pattern)
