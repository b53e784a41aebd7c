"""Versioned job output that is published atomically.

Each run writes plain Parquet tables into a new version folder, then commits it with a marker file::

    report/v000001/_FINISHED
    report/v000001/most_rated_items/part-...parquet
    report/v000002/most_rated_items/...          (an interrupted run: ignored)

Readers use the latest committed version. Nothing is overwritten or deleted, so a rerun never
duplicates rows and an interrupted run never exposes partial output.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.session import run_concurrently
from halfstar.sources import files

FINISHED_MARKER = "_FINISHED"
PROPERTIES_FILE = "properties.json"
SCHEMA_FILE = "_schema.json"


@dataclass(frozen=True)
class Version:
    """The output tables of one run, and the ``properties`` that the run was started with."""

    spark: SparkSession
    path: str
    properties: Mapping[str, Any]

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and return a DataFrame that reads the written files."""
        df.write.partitionBy(*partition_by).parquet(f"{self.path}/{name}")
        # Save the schema, since an empty partitioned table has no Parquet file to infer it from.
        files.write_json(
            self.spark, f"{self.path}/{name}/{SCHEMA_FILE}", df.schema.jsonValue()
        )
        return self.read(name)

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write several tables concurrently."""
        run_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )

    def read(self, name: str) -> DataFrame:
        """Read a table, preserving its original column order."""
        schema = StructType.fromJson(
            files.read_json(self.spark, f"{self.path}/{name}/{SCHEMA_FILE}")
        )
        df = self.spark.read.schema(schema).parquet(f"{self.path}/{name}")
        return df if df.columns == schema.names else df.select(*schema.names)

    def part(self, name: str) -> "Version":
        """Return this version scoped to a subfolder, for one of several outputs that are published together."""
        return replace(self, path=f"{self.path}/{name}")

    def write_values(self, name: str, **values: Any) -> None:
        """Write scalar values to a single-line JSON file."""
        files.write_json(self.spark, f"{self.path}/{name}.json", values)

    def read_values(self, name: str) -> dict[str, Any]:
        """Read the values written by :meth:`write_values`."""
        return files.read_json(self.spark, f"{self.path}/{name}.json")


@contextmanager
def publish(spark: SparkSession, folder: str, **properties: Any) -> Iterator[Version]:
    """Open a new version of ``folder``, and commit it as the current version if the block succeeds.

    A folder supports one writer at a time; if two claim the same version number, the second fails.
    """
    path = _version_path(
        folder, max(_list_version_numbers(spark, folder), default=0) + 1
    )
    files.write_json(spark, f"{path}/{PROPERTIES_FILE}", properties)
    yield Version(spark, path, properties)
    files.touch(spark, f"{path}/{FINISHED_MARKER}")


def publish_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish a version with a single table, and return a DataFrame that reads the written files."""
    with publish(df.sparkSession, folder) as version:
        return version.write(name, df, partition_by)


def publish_if_changed(
    spark: SparkSession, folder: str, build: Callable[[Version], object], **inputs: Any
) -> Version:
    """Return the current version if it was built from the same ``inputs``; otherwise build a new one."""
    version = next(history(spark, folder), None)
    if version is None or version.properties != inputs:
        with publish(spark, folder, **inputs) as version:
            build(version)
    return version


def publish_reference(folder: str, target: Version) -> None:
    """Point the current version of ``folder`` at ``target``, a version of another folder, without copying data."""
    publish_if_changed(
        target.spark, folder, lambda version: None, refers_to=target.path
    )


def history(spark: SparkSession, folder: str) -> Iterator[Version]:
    """Yield the committed versions of ``folder``, newest first."""
    for version_number in sorted(_list_version_numbers(spark, folder), reverse=True):
        path = _version_path(folder, version_number)
        if files.exists(spark, f"{path}/{FINISHED_MARKER}"):
            yield _open(spark, path)


def current(spark: SparkSession, folder: str) -> Version:
    """Return the latest committed version of ``folder``, or its target if it is a reference."""
    version = next(history(spark, folder), None)
    if version is None:
        raise FileNotFoundError(f"nothing has been published in {folder}")
    if target_path := version.properties.get("refers_to"):
        return _open(spark, target_path)
    return version


def _open(spark: SparkSession, path: str) -> Version:
    return Version(spark, path, files.read_json(spark, f"{path}/{PROPERTIES_FILE}"))


def _list_version_numbers(spark: SparkSession, folder: str) -> list[int]:
    return [
        int(name[1:])
        for name in files.list_names(spark, folder)
        if re.fullmatch(r"v[0-9]+", name)
    ]


def _version_path(folder: str, version_number: int) -> str:
    return f"{folder}/v{version_number:06d}"
