"""Profiling statistics for a ratings table. Functions expect valid ratings unless stated otherwise."""

from collections.abc import Collection

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode_outer,
    floor,
    lit,
    nanvl,
    pmod,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from halfstar.functions.catalog import genre_list
from halfstar.functions.stars import HALF_STARS, nearest_half_star
from halfstar.operators.joins import (
    count_by,
    repartition_by_row_count,
    skew_aware_join,
    with_catalog_for_top_k,
    with_catalog,
)
from halfstar.operators.pivot import Matrix, spread
from halfstar.operators.quantiles import QUARTILES, exact_quantiles
from halfstar.operators.ranking import top_k, top_with_ties
from halfstar.sources.scratch import materialize, materialize_with_metrics
from halfstar.sources.tables import create_local_table

PREVIEW_ROWS = 6
DEFAULT_TOP_K = 20
TOP_ITEMS = 5

# Sample user IDs used to illustrate the sparsity of the rating matrix.
EXAMPLE_USERS = range(13, 21)


def preview(ratings: DataFrame, catalog: DataFrame, k: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``k`` ratings ordered by user, item, timestamp and rating, with title and genres."""
    return with_catalog_for_top_k(
        top_k(ratings, k, "user_id", "item_id", "ts", "rating"), catalog
    )


def summarise_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its missing count and, if numeric, its min, max, exact quartiles and mean."""
    agg_exprs = []
    for field in df.schema:
        if isinstance(field.dataType, NumericType):
            count_col = numeric_col = nanvl(col(field.name).cast("double"), lit(None))
        else:
            count_col = col(field.name)
            numeric_col = lit(None).cast("double")
        agg_exprs.append(
            struct(
                count(count_col),
                F.min(numeric_col),
                avg(numeric_col),
                F.max(numeric_col),
            )
        )
    n, *column_stats = df.agg(count("*"), *agg_exprs).collect()[0]
    ranges = {
        name: (low, high)
        for name, (_, low, _, high) in zip(df.columns, column_stats)
        if low is not None
    }
    quartiles = exact_quantiles(df, ranges, QUARTILES)

    summary = []
    for name, (n_non_null, low, mean, high) in zip(df.columns, column_stats):
        q1, median, q3 = quartiles.get(name, (None, None, None))
        summary.append((name, n, n - n_non_null, low, q1, median, mean, q3, high))
    schema = (
        "column_name string, n bigint, n_missing bigint, "
        "minimum double, q1 double, median double, mean double, q3 double, maximum double"
    )
    return create_local_table(df.sparkSession, summary, schema)


def summarise_log(
    ratings: DataFrame, catalog: DataFrame, item_counts: DataFrame | None = None
) -> DataFrame:
    """Return :func:`summarise_columns` statistics for ratings, valid or not, plus title and genres.

    The text columns are profiled from per-item counts to avoid joining the full ratings table. Pass
    ``item_counts`` (``item_id`` and ``n``, counted over all rows) to reuse precomputed counts.
    """
    items = with_catalog(
        count_by(ratings, "item_id") if item_counts is None else item_counts, catalog
    )
    text_cols = ["title", "genres"]
    null_counts = (
        zeroifnull(F.sum(when(col(name).isNull(), col("n")))).alias(name)
        for name in text_cols
    )
    totals = items.agg(zeroifnull(F.sum("n")).alias("n"), *null_counts).unpivot(
        "n", text_cols, "column_name", "n_missing"
    )
    return summarise_columns(ratings).unionByName(totals, allowMissingColumns=True)


def sparsity(ratings: DataFrame) -> DataFrame:
    """Return one row with exact counts of ratings, users, items and user-item pairs, and the matrix density."""
    counts = count_by(ratings, "user_id", "item_id").agg(
        zeroifnull(F.sum("n")).alias("n_ratings"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("item_id").alias("n_items"),
        count("*").alias("n_pairs"),
    )
    return _with_density(counts)


def sparsity_from_totals(
    ratings: DataFrame, users: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute :func:`sparsity` using existing tables with one row per user and one row per item."""
    n_users, n_items = (df.groupBy().count().scalar() for df in (users, items))
    pairs = count_by(ratings, "user_id", "item_id").agg(
        zeroifnull(F.sum("n")).alias("n_ratings"), count("*").alias("n_pairs")
    )
    return _with_density(
        pairs.select(
            "n_ratings", n_users.alias("n_users"), n_items.alias("n_items"), "n_pairs"
        )
    )


def _with_density(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "density", try_divide("n_pairs", col("n_users").cast("double") * col("n_items"))
    )


def rating_stats(ratings: DataFrame, *keys: str) -> DataFrame:
    """Return the rating count ``n`` and ``avg_rating``, grouped by ``keys``."""
    return ratings.groupBy(*keys).agg(
        count("*").alias("n"), avg("rating").alias("avg_rating")
    )


def item_stats(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each rated item with its title, genres, ``n`` and ``avg_rating``."""
    items = with_catalog(rating_stats(ratings, "item_id"), catalog)
    return items.select("item_id", "title", "genres", "n", "avg_rating")


def user_profiles(ratings: DataFrame) -> DataFrame:
    """Return each user's rating count, distinct item count, mean, exact median, and first and last timestamp.

    The median is computed from a per-user histogram of rating values, which stays small regardless
    of how many ratings the user has.
    """
    histogram = ratings.groupBy("user_id", "rating").agg(
        count("*").alias("copies"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    user_window = Window.partitionBy("user_id")
    cumulative_count = F.sum("copies").over(user_window.orderBy("rating"))
    total_count = F.sum("copies").over(user_window)
    histogram = histogram.withColumn("past_half", 2 * cumulative_count - total_count)
    rating = col("rating")
    median_offset = col("past_half")
    profiles = histogram.groupBy("user_id").agg(
        F.sum("copies").alias("n"),
        (F.sum(rating * col("copies")) / F.sum("copies")).alias("avg_rating"),
        (
            (
                F.min(when(median_offset >= 0, rating))
                + F.min(when(median_offset > 0, rating))
            )
            / 2
        ).alias("median_rating"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    items_per_user = ratings.groupBy("user_id").agg(
        count_distinct("item_id").alias("n_items")
    )
    return profiles.join(items_per_user, "user_id").select(
        "user_id", "n", "n_items", *profiles.columns[2:]
    )


def most_active(user_counts: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` users by ``n``, breaking ties by ascending ID."""
    return top_k(user_counts.select("user_id", "n"), k, desc("n"), "user_id")


def most_rated(
    item_totals: DataFrame, catalog: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` items of :func:`rating_stats` by ``n``, with titles, breaking ties by ascending ID."""
    top_items = with_catalog_for_top_k(
        top_k(item_totals, k, desc("n"), "item_id"), catalog, ["title"]
    )
    return top_items.select("position", "item_id", "title", "n", "avg_rating")


def most_rated_with_ties(item_counts: DataFrame, k: int = TOP_ITEMS) -> DataFrame:
    """Return the top ``k`` items by ``n``, including ties, with their ``rank``."""
    return top_with_ties(item_counts.select("item_id", "n"), "n", k)


def least_rated(
    ratings: DataFrame,
    item_counts: DataFrame,
    catalog: DataFrame,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the first ``k`` individual ratings, ordered by their item's rating count ascending."""
    # Every item has at least one rating, so the first k ratings belong to the first k items.
    bottom_items = item_counts.select("item_id", "n").orderBy("n", "item_id").limit(k)
    ranked = top_k(
        ratings.join(broadcast(bottom_items), "item_id"), k, "n", "item_id", "rating"
    )
    return with_catalog_for_top_k(ranked, catalog, ["title"]).select(
        "position", "item_id", "title", "n", "rating"
    )


def title_matrix(
    ratings: DataFrame,
    top_items: DataFrame,
    catalog: DataFrame,
    user_ids: Collection[int] | None = EXAMPLE_USERS,
) -> Matrix:
    """Pivot mean ratings of ``top_items`` into a user-by-title matrix for ``user_ids`` (None for all users)."""
    user_ratings = (
        ratings
        if user_ids is None
        else ratings.filter(col("user_id").isin(list(user_ids)))
    )
    item_ids = materialize(top_items.select("item_id"))
    titles = with_catalog(
        item_ids, materialize(catalog.join(item_ids, "item_id", "left_semi")), ["title"]
    )
    return spread(
        user_ratings.join(titles, "item_id"), "user_id", "title", "rating", avg
    )


def position_matrix(ratings: DataFrame, k: int = TOP_ITEMS) -> DataFrame:
    """Pivot each user's mean rating of the ``k`` most-rated items into columns ``rating_1`` to ``rating_<k>``."""
    top_items = top_k(count_by(ratings, "item_id"), k, desc("n"), "item_id")
    positions = list(range(1, k + 1))
    pivoted = (
        ratings.join(broadcast(top_items), "item_id")
        .groupBy("user_id")
        .pivot("position", positions)
        .agg(avg("rating"))
    )
    return pivoted.toDF("user_id", *(f"rating_{position}" for position in positions))


def star_matrix(ratings: DataFrame) -> DataFrame:
    """Count each item's ratings per half star (``n_05`` to ``n_50``) and in total (``n``)."""
    rounded = ratings.select("item_id", nearest_half_star(col("rating")).alias("stars"))
    star_counts = (
        count_if(col("stars") == stars).alias(f"n_{stars * 10:02.0f}")
        for stars in HALF_STARS
    )
    return rounded.groupBy("item_id").agg(*star_counts, count("*").alias("n"))


def genre_years(dated_ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return rating count, distinct users, distinct items and mean per genre and year; a missing genre is null."""
    genres = catalog.select("item_id", genre_list(col("genres")).alias("labels"))
    items = count_by(dated_ratings, "item_id").join(genres, "item_id", "left")
    items, metrics = materialize_with_metrics(items, n=zeroifnull(F.sum("n")))

    def group_by_genre_year(df: DataFrame) -> GroupedData:
        return df.withColumn("genre", explode_outer("labels")).groupBy(
            "genre", "year_idx"
        )

    item_years = repartition_by_row_count(
        dated_ratings, metrics["n"], "item_id", "year_idx"
    ).groupBy("item_id", "year_idx")
    item_years = item_years.agg(count("*").alias("n"), F.sum("rating").alias("total"))
    genre_stats = group_by_genre_year(
        item_years.join(items.drop("n"), "item_id", "left")
    ).agg(
        F.sum("n").alias("n"),
        count("*").alias("n_items"),
        (F.sum("total") / F.sum("n")).alias("avg_rating"),
    )
    interactions = skew_aware_join(
        dated_ratings.select("user_id", "item_id", "year_idx"),
        items,
        "item_id",
        metrics["n"],
        "left",
    )
    # Partition by user and year so each task deduplicates genres locally and only shuffles partial counts.
    interactions = repartition_by_row_count(
        interactions, metrics["n"], "user_id", "year_idx"
    )
    user_counts = group_by_genre_year(interactions).agg(
        count_distinct("user_id").alias("n_users")
    )
    combined = genre_stats.unionByName(user_counts, allowMissingColumns=True).groupBy(
        "genre", "year_idx"
    )
    return combined.agg(
        *(F.max(name).alias(name) for name in ("n", "n_users", "n_items", "avg_rating"))
    )


def monthly_trend(dated_ratings: DataFrame) -> DataFrame:
    """Return rating count, active users, new users and items, mean and running mean per calendar month.

    Both windows are bounded: they hold one row per month, and the calendar has fewer than 120,000 months.
    """
    df = dated_ratings.withColumn("month", col("year_idx") * 12 + col("month_idx") - 1)
    user_months = df.groupBy("user_id", "month").agg(
        count("*").alias("n"), F.sum("rating").alias("total")
    )
    is_first_month = col("month") == F.min("month").over(Window.partitionBy("user_id"))
    months = user_months.withColumn("is_first", is_first_month).groupBy("month")
    months = months.agg(
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        count("*").alias("n_users"),
        count_if("is_first").alias("new_users"),
    )
    item_first_months = df.groupBy("item_id").agg(F.min("month").alias("month"))
    months = months.join(
        item_first_months.groupBy("month").agg(count("*").alias("new_items")),
        "month",
        "left",
    )
    running_window = Window.orderBy("month")
    return months.select(
        floor(col("month") / 12).cast("int").alias("year_idx"),
        (pmod("month", 12) + 1).alias("month_idx"),
        "n",
        "n_users",
        "new_users",
        zeroifnull("new_items").alias("new_items"),
        (col("total") / col("n")).alias("avg_rating"),
        (F.sum("total").over(running_window) / F.sum("n").over(running_window)).alias(
            "running_avg"
        ),
    )
