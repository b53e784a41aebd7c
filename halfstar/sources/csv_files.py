"""Read and write CSV files with lossless round trips."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Quotes are escaped by doubling (RFC 4180), backslashes are literal, and surrounding whitespace is preserved.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header. Null is written as an empty field and the empty string as ``""``."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read files written by :func:`write_csv`."""
    # Spark reads unquoted empty fields as this marker and then as null; by default "" would become null too.
    null_marker = uuid4().hex
    reader = spark.read.options(
        multiLine="true", nullValue=null_marker, mode="FAILFAST", **_CSV_OPTIONS
    )
    return reader.schema(schema).csv(path)
