"""Collect execution metrics for a block of code from the Spark event log."""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    """Physical operators in all executed plans and the maximum number of shuffle records read by a single task."""

    operators: set[str] = field(default_factory=set)
    most_rows_in_a_task: int = 0


@contextmanager
def recorded_work(spark: SparkSession, folder: Path) -> Iterator[ExecutionMetrics]:
    """Record Spark events for the enclosed block. The yielded metrics are populated only when the block exits."""
    folder.mkdir()
    jvm = spark._jvm
    sc = spark._jsc.sc()
    metrics = ExecutionMetrics()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield metrics
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_bytes().splitlines()):
        metrics.operators.update(
            re.findall(r"(?m)^\(\d+\) (\w+)", event.get("physicalPlanDescription", ""))
        )
        if task_metrics := event.get("Task Metrics"):
            records_read = task_metrics["Shuffle Read Metrics"]["Total Records Read"]
            metrics.most_rows_in_a_task = max(metrics.most_rows_in_a_task, records_read)
