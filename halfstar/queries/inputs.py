"""Loaders for the input tables shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.quality import filter_dated_ratings, valid_rows
from halfstar.sources.tables import load


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the item catalog."""
    return load(spark, data_dir, "movies")


def load_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of the rating log."""
    return valid_rows(load(spark, data_dir, "ratings"))


def load_valid_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of the probe set (the ratings held out for model evaluation)."""
    return valid_rows(load(spark, data_dir, "probe_ratings"))


def load_dated_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of the rating log that have a calendar date, and add time features."""
    return filter_dated_ratings(load(spark, data_dir, "ratings"))


def load_dated_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of the probe set that have a calendar date, and add time features."""
    return filter_dated_ratings(load(spark, data_dir, "probe_ratings"))
