"""Distributed recursive file listing into a DataFrame.

Spark's file index holds every path of a folder on the driver. Here tasks traverse the tree instead: each
lists a bounded number of folders and emits the rest as rows, which the next iteration repartitions.
Only the count of pending folders is sent to the driver. Each folder is listed by a single task.
"""

import math
from collections import deque
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count_if, xxhash64, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.sources import files
from halfstar.sources.ranges import Storage
from halfstar.sources.scratch import materialize_with_metrics
from halfstar.sources.tables import create_local_table

FOLDERS_PER_TASK = 64
ROWS_PER_BATCH = 256

ENTRY_SCHEMA = (
    "file_name string, uri string, length bigint, modified bigint, is_folder boolean"
)

# Together, these columns identify a specific version of a file.
FILE_METADATA_COLUMNS = ["file_name", "length", "modified"]


def list_files_recursive(
    spark: SparkSession, folder: str, folders_per_task: int = FOLDERS_PER_TASK
) -> DataFrame:
    """Return ``file_name`` (relative to ``folder``), ``uri``, ``length`` and ``modified`` of every file, even if empty.

    The result is materialized, so all readers see the same snapshot even while new files arrive. As in Spark's
    file sources, names that start with a dot or an underscore are skipped, and so are in-progress uploads.
    """
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"there is no folder {folder}")
    pending_df = create_local_table(
        spark, [("", files.uri(spark, folder))], "file_name string, uri string"
    )
    listings = []
    while True:
        entries_df = flat_map(
            pending_df, partial(_list_folders, budget=folders_per_task), ENTRY_SCHEMA
        )
        entries_df, metrics = materialize_with_metrics(
            entries_df, n_folders=count_if("is_folder")
        )
        listings.append(entries_df.where("NOT is_folder").drop("is_folder"))
        if not (n_folders := metrics["n_folders"]):
            return reduce(DataFrame.union, listings)
        parallelism = spark.sparkContext.defaultParallelism
        n_tasks = max(
            min(n_folders, parallelism), math.ceil(2 * n_folders / folders_per_task)
        )
        pending_df = entries_df.where("is_folder").repartition(n_tasks, "uri")


def listing_digest(listing_df: DataFrame) -> int:
    """Return a hash of ``listing_df`` that changes when a file is added, removed, renamed or rewritten."""
    return listing_df.agg(
        zeroifnull(bit_xor(xxhash64("uri", *FILE_METADATA_COLUMNS)))
    ).first()[0]


def flat_map(
    df: DataFrame, partition_fn: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply ``partition_fn`` to the rows of each partition, streaming its output in small Arrow batches."""
    struct_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct_type)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(
            partition_fn(row for batch in batches for row in batch.to_pylist()),
            ROWS_PER_BATCH,
        ):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(map_batches, struct_type)


def _list_folders(folders: Iterator[dict], budget: int) -> Iterator[dict]:
    """Yield the files of up to ``budget`` folders, breadth-first, followed by all folders not yet listed."""
    storage, queue = Storage(), deque(folders)
    while queue and budget:
        folder, budget = queue.popleft(), budget - 1
        for child in storage.list(folder["uri"]):
            if child.type in (FileType.File, FileType.Directory) and not _is_hidden(
                child.base_name
            ):
                entry = {
                    "file_name": f"{folder['file_name']}/{child.base_name}".lstrip("/"),
                    "uri": f"{folder['uri'].rstrip('/')}/{quote(child.base_name)}",
                    "length": child.size,
                    "modified": child.mtime_ns,
                    "is_folder": not child.is_file,
                }
                if child.is_file:
                    yield entry
                else:
                    queue.append(entry)
    yield from queue


def _is_hidden(name: str) -> bool:
    return (
        name.startswith(".")
        or name.startswith("_")
        and "=" not in name
        or name.endswith("._COPYING_")
    )
