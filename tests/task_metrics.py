"""Helpers for collecting task shuffle metrics and generating synthetic ratings to measure them on."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import DataFrame, SparkSession


@dataclass
class TaskMetrics:
    shuffled_bytes: int = 0
    shuffled_rows: int = 0
    most_rows_read: int = 0
    most_rows_written: int = 0
    most_rows_between_shuffles: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[TaskMetrics]:
    """Yield shuffle metrics for the jobs run inside the block. They are populated from the event log on exit."""
    metrics = TaskMetrics()
    with TemporaryDirectory() as folder:
        with _capture_event_log(spark, Path(folder)):
            yield metrics
        lines = Path(folder, "events").read_text().splitlines()
    for task_metrics in filter(
        None, (json.loads(line).get("Task Metrics") for line in lines)
    ):
        metrics.shuffled_bytes += task_metrics["Shuffle Write Metrics"][
            "Shuffle Bytes Written"
        ]
        metrics.shuffled_rows += task_metrics["Shuffle Write Metrics"][
            "Shuffle Records Written"
        ]
        metrics.most_rows_read = max(
            metrics.most_rows_read,
            task_metrics["Shuffle Read Metrics"]["Total Records Read"],
        )
        rows_written = task_metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        metrics.most_rows_written = max(metrics.most_rows_written, rows_written)
        if task_metrics["Shuffle Read Metrics"]["Total Records Read"]:
            metrics.most_rows_between_shuffles = max(
                metrics.most_rows_between_shuffles, rows_written
            )
    assert metrics.shuffled_rows, "no task was measured"


@contextmanager
def _capture_event_log(spark: SparkSession, folder: Path) -> Iterator[None]:
    """Enable event logging only inside the block, since the shared session would otherwise log gigabytes."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()


def make_synthetic_ratings(
    spark: SparkSession, n_rows: int, n_users: int, n_items: int, hot: bool = False
) -> DataFrame:
    """Generate uniformly distributed ratings. If ``hot``, skew a third to one user and another third to one item."""
    return spark.range(n_rows, numPartitions=4).selectExpr(
        f"if({hot} AND id % 3 = 0, 0, pmod(xxhash64(id), {n_users})) AS user_id",
        f"if({hot} AND id % 3 = 1, 0, pmod(xxhash64(id, 1), {n_items})) AS item_id",
        "(pmod(hash(id), 10) + 1) / 2 AS rating",
        "id AS ts",
    )
