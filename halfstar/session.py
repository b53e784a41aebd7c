"""SparkSession configuration, and a helper for running independent jobs concurrently."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# These settings do not affect query results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Cap Arrow batches: wide rows, such as whole documents, would otherwise take hundreds of MB in a Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# Size the code cache and metaspace for generated code up front, and cap the young generation so it reuses memory.
LOCAL_JVM_OPTIONS = (
    "-XX:+UseParallelGC",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:MetaspaceSize=512m",
    "-XX:MaxNewSize=512m",
)

TASK_COUNT_SETTINGS = (
    "spark.sql.files.minPartitionNum",
    "spark.sql.shuffle.partitions",
)
COALESCING_SETTING = "spark.sql.adaptive.coalescePartitions.enabled"

_task_counts_lock = Lock()
_active_scopes: list[SparkSession] = []
_task_count_overrides: dict[SparkSession, ExitStack] = {}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session; master, memory and shared directory come from ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName("halfstar")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def local_session(
    cores: int = 8, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session, with partitions sized for small files and a few cores."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "1m",
        "spark.ui.showConsoleProgress": "false",
        # On small data, query planning and code generation take longer than execution.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.driver.extraJavaOptions": " ".join(LOCAL_JVM_OPTIONS),
        # Every sort and aggregate in every task first zeroes a memory page, which is up to 64 MB by default.
        "spark.buffer.pageSize": "2m",
    }
    return build_session({**local_settings, **(settings or {})})


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


@contextmanager
def overridden_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Temporarily apply the entries of ``settings`` that are not already set on the session."""
    return overridden_settings(
        spark,
        {key: settings[key] for key in settings if spark.conf.get(key, None) is None},
    )


@contextmanager
def at_least_tasks(spark: SparkSession, n_tasks: int) -> Iterator[None]:
    """Temporarily use at least ``n_tasks`` partitions for shuffles and for all but very small file scans.

    AQE partition coalescing is disabled because it sizes partitions by compressed bytes, not by group count.
    Contexts may overlap across threads. The session's original settings are restored when the last one exits.
    """
    try:
        with _task_counts_lock:
            _active_scopes.append(spark)
            override_stack = _task_count_overrides.setdefault(spark, ExitStack())
            keys_below_min = (
                key
                for key in TASK_COUNT_SETTINGS
                if int(spark.conf.get(key) or 0) < n_tasks
            )
            settings = {
                **dict.fromkeys(keys_below_min, str(n_tasks)),
                COALESCING_SETTING: "false",
            }
            override_stack.enter_context(overridden_settings(spark, settings))
        yield
    finally:
        with _task_counts_lock:
            _active_scopes.remove(spark)
            if spark not in _active_scopes:
                _task_count_overrides.pop(spark).close()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, delete a query's shuffle files when it finishes instead of at a later garbage collection.

    Useful for pipelines that materialize each step, where shuffle files would otherwise accumulate on disk.
    """
    return default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on each item in a thread pool, so that one job's straggler tasks do not leave the cluster idle.

    The jobs inherit the caller's job group and tags. Results are returned in the order of ``items``.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
