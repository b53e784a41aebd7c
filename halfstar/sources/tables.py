"""Schemas and loaders for the input tables of a rating service. Schemas are declared, never inferred."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RATING_COLUMNS = ("user_id", "item_id", "rating", "ts")

_RATING_SCHEMA = "user_id bigint, item_id bigint, rating double, ts bigint"
_LINE_SCHEMA = "line_id bigint, file_name string, line string"

SCHEMAS = {
    "ratings": _RATING_SCHEMA,
    "probe_ratings": _RATING_SCHEMA,
    "movies": "item_id bigint, title string, genres string",
    "rating_feed": f"event_id bigint, {_RATING_SCHEMA}, received_at timestamp",
    "score_requests": "request_id bigint, user_id bigint, item_id bigint, ts bigint",
    "rating_lines": _LINE_SCHEMA,
    "movie_lines": _LINE_SCHEMA,
    "rating_archives": "archive_id bigint, file_name string, content binary",
}

STREAM_OPTIONS = {
    # Split a large backlog into several micro-batches, so that an interruption loses little work.
    "maxBytesPerTrigger": str(2 * 1024**3),
    # By default, a file that arrives with a modification time over a week old would be skipped.
    "maxFileAge": "36500d",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream that picks up new files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(**STREAM_OPTIONS)
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation in the query plan, so reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
