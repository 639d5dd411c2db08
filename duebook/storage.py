"""Hadoop file system utilities and durable storage for intermediate results."""

from __future__ import annotations

import io
import posixpath
import tempfile
import uuid
import zipfile
from contextlib import closing
from datetime import UTC, datetime
from pathlib import Path
from threading import Lock

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Marker file that Spark creates once all output files of a write are committed.
SUCCESS_MARKER = "_SUCCESS"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LIBRARY_ARCHIVE = "duebook-library.zip"
_DISTRIBUTION_LOCK = Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder, reachable from every executor, that ``spark.checkpoint.dir`` names.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="duebook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return posixpath.join(shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder so it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame to Parquet and read it back. The path must not already exist."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Like ``checkpoint``, but use Parquet to get size statistics and column pruning."""
    return store_table(df, new_scratch_folder(df.sparkSession, prefix))


def materialize_with_shuffle_cleanup(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize the result of a large shuffle and clean up its shuffle files immediately.

    This temporarily changes a session-level setting, so calls must not run concurrently.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, prefix)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def distribute_library(spark: SparkSession) -> None:
    """Ship this package to executors via the shared folder, in case it is not installed there."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _DISTRIBUTION_LOCK:
        # If the package is not a directory, it came from an archive that Spark already distributes.
        if not package_dir.is_dir() or any(
            _LIBRARY_ARCHIVE in name for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        archive_path = posixpath.join(
            new_scratch_folder(spark, "library"), _LIBRARY_ARCHIVE
        )
        write_file(spark, archive_path, buffer.getvalue())
        sc.addPyFile(qualify_path(spark, archive_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI that resolves identically on all nodes and outside the JVM."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the base names of the paths matching a glob pattern."""
    fs, hadoop_path = _locate(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or []]


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains a success marker."""
    fs, marker = _locate(spark, posixpath.join(folder, SUCCESS_MARKER))
    return fs.exists(marker)


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Write a success marker to the folder."""
    fs, marker = _locate(spark, posixpath.join(folder, SUCCESS_MARKER))
    fs.create(marker).close()


def list_finished_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return sorted names of direct subfolders with a success marker. ``folder`` need not exist."""
    fs, pattern = _locate(spark, posixpath.join(folder, "*", SUCCESS_MARKER))
    markers = fs.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def new_run_folder(folder: str) -> str:
    """Return a unique subfolder path for a run's output. Paths sort chronologically."""
    return posixpath.join(
        folder, f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
    )


def find_latest_run_folder(spark: SparkSession, folder: str) -> str | None:
    """Return the latest ``new_run_folder`` path with a success marker, or None."""
    runs = list_finished_subfolders(spark, folder)
    return posixpath.join(folder, runs[-1]) if runs else None


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
