"""Collect scan and shuffle metrics from a Spark event log."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    """Per-task file scan row counts by location, and total shuffle bytes written."""

    scans: list[tuple[str, int]] = field(default_factory=list)
    shuffled_bytes: int = 0

    def rows_by_task(self, location: str) -> list[int]:
        return [
            row_count
            for scan_location, row_count in self.scans
            if location in scan_location
        ]

    def rows_read(self, location: str = "") -> int:
        return sum(self.rows_by_task(location))


@contextmanager
def recorded(spark: SparkSession, folder: Path) -> Iterator[ExecutionMetrics]:
    """Log Spark events to `folder` and yield metrics that are populated when the context exits."""
    jvm = spark._jvm
    spark_context = spark.sparkContext._jsc.sc()
    metrics = ExecutionMetrics()
    conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    spark.conf.set("spark.sql.maxMetadataStringLength", "500")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    spark_context.listenerBus().waitUntilEmpty()
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()

    events = list(map(json.loads, (folder / "events").read_text().splitlines()))
    plans = (event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event)
    locations = dict(
        metric for plan in plans for metric in _iter_row_count_metrics(plan)
    )
    for event in (event for event in events if "Task Metrics" in event):
        shuffle_metrics = event["Task Metrics"]["Shuffle Write Metrics"]
        metrics.shuffled_bytes += shuffle_metrics["Shuffle Bytes Written"]
        for accumulator in event["Task Info"]["Accumulables"]:
            if accumulator["ID"] in locations:
                metrics.scans.append(
                    (locations[accumulator["ID"]], int(accumulator["Update"]))
                )


def _iter_row_count_metrics(node: dict) -> Iterator[tuple[int, str]]:
    for metric in node["metrics"]:
        if "Location" in node["metadata"] and metric["name"] == "number of output rows":
            yield metric["accumulatorId"], node["metadata"]["Location"]
    for child in node["children"]:
        yield from _iter_row_count_metrics(child)
