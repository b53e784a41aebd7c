"""Write all tables for the exploratory report in a single run."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from halfstar.models.effects import fit_effects
from halfstar.operators import profile
from halfstar.operators.distributions import (
    active_user_histogram,
    stack_histograms,
    star_histogram,
)
from halfstar.operators.histogram import histogram
from halfstar.operators.quality import is_valid_rating, valid_rows
from halfstar.session import run_concurrently
from halfstar.sources.scratch import materialize
from halfstar.sources.store import Version, publish

# Report tables whose column n sums to a control total that can be reconciled against the rating log.
COUNTED_TABLES = (
    "rating_distribution",
    "item_popularity_histogram",
    "item_popularity_log_histogram",
    "user_activity_histogram",
    "user_activity_log_histogram",
    "active_user_mean_histogram",
    "most_rated_items",
    "most_active_users",
    "top_items_with_ties",
    "least_rated_items",
)

DIAGNOSTIC_CHARTS = ("dev_rating", "validation_rating", "item_effect", "user_effect")


def publish_report(ratings: DataFrame, catalog: DataFrame, output: str) -> DataFrame:
    """Replace the report in ``output`` and return its :func:`control_totals`."""
    with publish(ratings.sparkSession, output) as version:
        write_report(version, ratings, catalog)
    return control_totals(version)


def write_report(version: Version, ratings: DataFrame, catalog: DataFrame) -> None:
    """Write the 14 report tables to ``version``. Item and user aggregates are computed once and reused."""
    valid_ratings = valid_rows(ratings)
    item_stats = profile.rating_stats(
        ratings.withColumn("valid", is_valid_rating()), "item_id", "valid"
    )
    item_stats, user_stats = run_concurrently(
        version.spark,
        materialize,
        [item_stats, profile.rating_stats(valid_ratings, "user_id")],
    )
    valid_item_stats = item_stats.filter("valid").drop("valid")
    top_items = profile.most_rated_with_ties(valid_item_stats)
    table_builders = {
        "column_summary": lambda: profile.summarise_log(ratings, catalog, item_stats),
        "user_item_matrix": lambda: profile.title_matrix(
            valid_ratings, top_items, catalog
        ).wide(),
        "distinct_counts": lambda: profile.sparsity_from_totals(
            valid_ratings, user_stats, valid_item_stats
        ),
        "preview_rows": lambda: profile.preview(valid_ratings, catalog),
        "rating_distribution": lambda: star_histogram(valid_ratings),
        "item_popularity_histogram": lambda: histogram(valid_item_stats, "n"),
        "item_popularity_log_histogram": lambda: histogram(
            valid_item_stats, "n", log10=True
        ),
        "user_activity_histogram": lambda: histogram(user_stats, "n"),
        "user_activity_log_histogram": lambda: histogram(user_stats, "n", log10=True),
        "active_user_mean_histogram": lambda: active_user_histogram(
            user_stats, "avg_rating"
        ),
        "most_rated_items": lambda: profile.most_rated(valid_item_stats, catalog),
        "most_active_users": lambda: profile.most_active(user_stats),
        "top_items_with_ties": lambda: top_items,
        "least_rated_items": lambda: profile.least_rated(
            valid_ratings, valid_item_stats, catalog
        ),
    }
    run_concurrently(
        version.spark,
        lambda name: version.write(name, table_builders[name]()),
        table_builders,
    )


def write_diagnostics(version: Version, splits: DataFrame) -> None:
    """Write ``DIAGNOSTIC_CHARTS``: histograms of ratings (``validation`` vs. the rest) and of ``train`` effects."""
    split_col = col("split")
    effect_tables = fit_effects(
        splits.filter(split_col == "train"), "item_user", shrinkage=0.0
    ).tables
    histograms = [
        star_histogram(splits.filter(split_col != "validation")),
        star_histogram(splits.filter(split_col == "validation")),
        histogram(effect_tables["item"], "b_item"),
        active_user_histogram(effect_tables["user"], "b_user"),
    ]
    version.write_all(dict(zip(DIAGNOSTIC_CHARTS, histograms)))


def publish_diagnostics(splits: DataFrame, output: str) -> DataFrame:
    """Replace the diagnostics in ``output`` and return them as one table, with each bin's share of its ``chart``."""
    with publish(splits.sparkSession, output) as version:
        write_diagnostics(version, splits)
    return stack_histograms(
        {name: version.read(name) for name in DIAGNOSTIC_CHARTS}, "chart"
    )


def control_totals(report: Version) -> DataFrame:
    """Read back each table in ``COUNTED_TABLES`` and return its ``table_name`` and ``total`` (the sum of ``n``)."""
    counts = (report.read(name).select(col("n").alias(name)) for name in COUNTED_TABLES)
    wide_counts = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), counts
    )
    totals = wide_counts.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in COUNTED_TABLES)
    )
    return totals.unpivot([], list(COUNTED_TABLES), "table_name", "total")
