"""Helpers for comparing Spark results with DuckDB results or expected rows, and for inspecting query plans."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from halfstar.sources.tables import SCHEMAS, create_local_table

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Thresholds at which a few hundred thousand rows behave like a table too large to broadcast.
LARGE_TABLE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128k",
}


def get_final_plan(df, capsys) -> str:
    df.toArrow()
    df.explain()
    return capsys.readouterr().out


def table(spark: SparkSession, name: str, rows) -> DataFrame:
    """Create a DataFrame from ``rows`` with the schema of the input table ``name``."""
    return create_local_table(spark, rows, SCHEMAS[name])


def write_parquet(path: Path, name: str, rows) -> None:
    """Write ``rows`` to a single Parquet file with the schema of the input table ``name``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        (column, ARROW_TYPES[data_type])
        for column, data_type in map(str.split, SCHEMAS[name].split(","))
    )
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_lines(path: Path, lines) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if name in sql:
                # Avoid a view: DuckDB would evaluate range predicates using Parquet statistics, which exclude NaN.
                connection.execute(f"CREATE TABLE {name} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual`` has the same columns, types and rows as the result of ``sql``, ignoring row order."""
    assert_same_table(actual.toArrow(), run_sql(sql, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    actual, expected = _normalize_for_comparison(actual), _normalize_for_comparison(
        expected
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    pandas_dfs = (
        arrow_table.to_pandas(integer_object_nulls=True)
        for arrow_table in (actual, expected)
    )
    pd.testing.assert_frame_equal(*pandas_dfs, rtol=1e-12, atol=1e-8)


def _normalize_for_comparison(arrow_table: pa.Table) -> pa.Table:
    """Cast timestamps to microseconds and sort the rows, using floating-point columns as the last sort keys."""
    fields = [
        field.with_type(pa.int64()) if pa.types.is_timestamp(field.type) else field
        for field in arrow_table.schema
    ]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field.type))
    return arrow_table.cast(pa.schema(fields)).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )
