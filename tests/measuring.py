"""Collect scan metrics from the SQL status store for actions run inside a ``with`` block."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass
class ScanMetrics:
    """Locations and row counts of Parquet scans that read any column, plus the plans' Sort nodes."""

    locations: list[str] = field(default_factory=list)
    counts: list[int] = field(default_factory=list)
    sorts: list[str] = field(default_factory=list)

    @property
    def rows(self) -> int:
        return sum(self.counts)

    def rows_of(self, folder: str) -> int:
        return sum(
            n for location, n in zip(self.locations, self.counts) if folder in location
        )

    def scans_of(self, table_name: str) -> int:
        return sum(f"{table_name}.parquet" in location for location in self.locations)


@contextmanager
def measured_reading(spark: SparkSession) -> Iterator[ScanMetrics]:
    """Yield a ``ScanMetrics`` that is populated when the block exits."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    scan_metrics = ScanMetrics()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_latest_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()

    previous_id = get_latest_execution_id()
    yield scan_metrics
    for execution_id in range(previous_id + 1, get_latest_execution_id() + 1):
        raw_metrics = status_store.executionMetrics(execution_id).mkString(";")
        accumulator_values = dict(re.findall(r"(\d+) -> ([\d,]+)(?:;|$)", raw_metrics))
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            if node.name() == "Sort":
                scan_metrics.sorts.append(node.desc())
            if node.name().startswith("Scan parquet") and "struct<>" not in node.desc():
                scan_metrics.locations.append(
                    re.search(r"Location: (.*?), Partition", node.desc())[1]
                )
                rows_metric = {m.name(): m for m in as_java(node.metrics())}[
                    "number of output rows"
                ]
                count = accumulator_values.get(str(rows_metric.accumulatorId()), "0")
                scan_metrics.counts.append(int(count.replace(",", "")))
