"""Expanding-window backtest of the item-user model: predict each year from all earlier years.

All years are fitted together, with the target year as a column. A rating is only needed for the years
in which its user is active, so it is replicated for those years only, and only after the last join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    sqrt,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from halfstar.functions.arrays import literal_array
from halfstar.functions.stars import squared_error_delta, shrunk_mean
from halfstar.models.effects import DEFAULT_SHRINKAGE
from halfstar.operators.joins import join_before_grouping, repartition_across_cores
from halfstar.session import run_concurrently
from halfstar.sources.scratch import materialize


def backtest_by_year(
    dated_ratings: DataFrame, shrinkage: float = DEFAULT_SHRINKAGE
) -> DataFrame:
    """Return ``n_train``, ``n``, ``n_cold``, ``mu``, ``rmse_mean`` and ``rmse`` for every year except the first.

    A user or item with no earlier ratings gets an effect of 0, and its ratings count as cold-start.
    """
    item_years = dated_ratings.groupBy("item_id", "year_idx").agg(
        count("*").alias("n"), F.sum("rating").alias("total")
    )
    active_years = collect_list("year_idx").alias("active")
    user_years = (
        dated_ratings.select("user_id", "year_idx")
        .distinct()
        .groupBy("user_id")
        .agg(active_years)
    )
    item_years, user_years = run_concurrently(
        dated_ratings.sparkSession, materialize, [item_years, user_years]
    )

    years, train_sizes, means = _build_yearly_history(item_years)
    item_effects = materialize(
        _compute_item_effects(item_years, years, means, shrinkage)
    )
    target_idx = array_position(years, col("target")).cast("int") - 1

    expanded = join_before_grouping(dated_ratings, user_years, "user_id").join(
        item_effects, "item_id"
    )
    expanded = expanded.withColumn("target", explode("active"))
    expanded = expanded.where(
        (col("target") >= col("year_idx")) & (col("target") > array_min(years))
    )
    expanded = expanded.withColumns(
        {"mu": means[target_idx], "b_item": col("effects")[target_idx]}
    )
    errors = _aggregate_yearly_errors(expanded, shrinkage).withColumns(
        {"n_train": train_sizes[target_idx], "mu": means[target_idx]}
    )
    return errors.select(
        col("target").alias("year_idx"),
        "n_train",
        "n",
        "n_cold",
        "mu",
        "rmse_mean",
        "rmse",
    )


def _build_yearly_history(item_years: DataFrame) -> tuple[Column, Column, Column]:
    """Return literal arrays of the years with ratings (at most 9,999) and the rating count and mean before each."""
    totals = item_years.groupBy("year_idx").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )
    prior_totals = (
        totals.toArrow()
        .to_pandas()
        .set_index("year_idx")
        .sort_index()
        .cumsum()
        .shift(fill_value=0)
    )
    means = prior_totals["total"] / prior_totals["n"]
    return (
        literal_array(prior_totals.index, "int"),
        literal_array(prior_totals["n"], "bigint"),
        literal_array(means),
    )


def _compute_item_effects(
    item_years: DataFrame, years: Column, means: Column, shrinkage: float
) -> DataFrame:
    """Compute each item's ``effects`` as of the start of each of ``years``; null until the item has been rated."""

    def effect_as_of(year: Column, mu: Column) -> Column:
        def sum_prior_years(field: str) -> Column:
            prior_entries = F.filter("history", lambda entry: entry["year_idx"] < year)
            return aggregate(prior_entries[field], lit(0.0), lambda acc, x: acc + x)

        n = sum_prior_years("n")
        return when(
            col("first_year") < year,
            shrunk_mean(sum_prior_years("total") - n * mu, n, shrinkage),
        )

    history = collect_list(struct("year_idx", "n", "total")).alias("history")
    by_item = repartition_across_cores(
        item_years, item_years.count(), "item_id"
    ).groupBy("item_id")
    item_histories = by_item.agg(history, F.min("year_idx").alias("first_year"))
    return item_histories.select(
        "item_id", zip_with(years, means, effect_as_of).alias("effects")
    )


def _aggregate_yearly_errors(expanded: DataFrame, shrinkage: float) -> DataFrame:
    """Compute errors per target year. One aggregation yields both a user's effect and its impact on their errors."""
    is_holdout = col("year_idx") == col("target")
    deviation = col("rating") - col("mu")
    residual = deviation - zeroifnull("b_item")
    user_totals = expanded.groupBy("user_id", "target").agg(
        count_if(~is_holdout).alias("n_before"),
        F.sum(when(~is_holdout, residual)).alias("left_before"),
        count_if(is_holdout).alias("n"),
        count_if(is_holdout & col("b_item").isNull()).alias("n_new_items"),
        F.sum(when(is_holdout, residual)).alias("left"),
        F.sum(when(is_holdout, residual * residual)).alias("left_squares"),
        F.sum(when(is_holdout, deviation * deviation)).alias("mean_squares"),
    )
    b_user = zeroifnull(shrunk_mean(col("left_before"), col("n_before"), shrinkage))
    sse = col("left_squares") + squared_error_delta(b_user, col("n"), col("left"))
    return user_totals.groupBy("target").agg(
        F.sum("n").alias("n"),
        F.sum(when(col("n_before") == 0, col("n")).otherwise(col("n_new_items"))).alias(
            "n_cold"
        ),
        sqrt(F.sum("mean_squares") / F.sum("n")).alias("rmse_mean"),
        sqrt(F.abs(F.sum(sse)) / F.sum("n")).alias("rmse"),
    )
