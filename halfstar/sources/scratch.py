"""Materialize intermediate tables in the cluster's shared storage."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from halfstar.session import is_local
from halfstar.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_folders: dict[str, str] = {}
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_temporary_tables: ContextVar[set[DataFrame]] = ContextVar("temporaries")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="halfstar-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/halfstar/{prefix}-{uuid4().hex}"


def materialize(
    rows: DataFrame,
    reader: SparkSession | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``rows`` to a scratch table, which is kept until it is released or the application exits.

    This truncates the lineage and survives executor loss. It also makes ``rows`` a safe lookup
    table: Spark knows the file sizes, so it broadcasts the table only below the broadcast threshold.
    Above it, both sides of the join are shuffled, which lets adaptive query execution split skewed keys.
    The table is read back with the ``reader`` session if given, otherwise with the session of ``rows``.
    """
    spark = reader or rows.sparkSession
    parent = f"{get_shared_folder(spark)}/halfstar"
    if parent not in _scratch_folders:
        _scratch_folders[parent] = files.make_scratch_folder(spark, parent)
    path = f"{_scratch_folders[parent]}/{uuid4().hex}"
    rows.write.partitionBy(*partition_by).parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _table_paths[materialized_df] = path
    _temporary_tables.get(set()).add(materialized_df)
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and also return the values of ``aggregates``, observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized_df, observation.get


@contextmanager
def temporary_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, release the tables this thread materialized in the block, except those passed to the yielded function."""
    tables: set[DataFrame] = set()

    def keep(table: DataFrame) -> DataFrame:
        tables.discard(table)
        return table

    token = _temporary_tables.set(tables)
    try:
        yield keep
    finally:
        _temporary_tables.reset(token)
        release(*tables)


def release(*tables: DataFrame) -> None:
    """Delete scratch tables that will not be read again. DataFrames not returned by ``materialize`` are ignored."""
    for table in tables:
        if path := _table_paths.pop(table, None):
            fs, hadoop_path = files.resolve_hadoop_path(table.sparkSession, path)
            fs.delete(hadoop_path, True)
