"""Table exports for downstream consumers."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from halfstar.functions.dates import epoch_to_timestamp
from halfstar.operators.pivot import Matrix
from halfstar.operators.quality import with_time_features
from halfstar.sources.csv_files import read_csv, write_csv
from halfstar.sources.store import publish, publish_table


def export_table(df: DataFrame, output: str) -> DataFrame:
    """Publish ``df`` as both ``parquet`` and ``csv``, and return the data read back from the CSV files."""
    with publish(df.sparkSession, output) as version:
        write_csv(version.write("parquet", df), f"{version.path}/csv")
    return read_csv(df.sparkSession, f"{version.path}/csv", df.schema)


def export_matrix(matrix: Matrix, output: str) -> Matrix:
    """Publish ``matrix`` as a wide table with one column per label, and return it as read back."""
    return replace(
        matrix,
        rows=publish_table(matrix.wide(), output, "matrix").toDF(*matrix.rows.columns),
    )


def write_partitioned_by_year(ratings: DataFrame, output: str) -> DataFrame:
    """Publish all ``ratings`` with ``rated_at`` and time features, partitioned by ``year_idx``, and return them.

    The rebalance hint produces a few well-sized files per year and splits skewed years across tasks.
    """
    df = with_time_features(
        ratings.withColumn("rated_at", epoch_to_timestamp(col("ts")))
    )
    return publish_table(
        df.hint("rebalance", "year_idx"), output, "ratings", ["year_idx"]
    )
