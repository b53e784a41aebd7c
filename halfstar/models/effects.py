"""Additive models: ``rating = mu + item + user + year + month``.

The effects are fitted once, in that order. A key's effect is the sum of its residuals (its ratings
minus the mean and the earlier effects), divided by its rating count plus the shrinkage.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expr,
    grouping,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from halfstar.functions.stars import shrunk_mean
from halfstar.operators.joins import PERIOD_KEYS, bounded_tasks, skew_aware_join
from halfstar.sources.scratch import materialize, materialize_with_metrics
from halfstar.sources.store import Version, current, publish
from halfstar.sources.tables import create_local_table

EFFECT_KEYS = {
    "item": "item_id",
    "user": "user_id",
    "year": "year_idx",
    "month": "month_idx",
}

# Nested models: each adds one effect to the previous model.
MODEL_EFFECTS = {
    "mean": (),
    "item": ("item",),
    "item_user": ("item", "user"),
    "item_user_year": ("item", "user", "year"),
    "all": ("item", "user", "year", "month"),
}

DEFAULT_SHRINKAGE = 5.0


@dataclass(frozen=True)
class EffectsModel:
    """A fitted additive model: the global mean ``mu`` and, per effect, a table of its key, ``n`` and ``b_<effect>``.

    ``mu`` is None if there were no ratings. ``n_ratings`` is the training row count, if known, and is
    only used to size the tasks of lookup joins.
    """

    spark: SparkSession
    mu: float | None
    shrinkage: float
    tables: Mapping[str, DataFrame]
    n_ratings: int = 0

    @property
    def mean(self) -> Column:
        """``mu`` as a literal column."""
        return lit(self.mu).cast("double")

    def with_effects(
        self, df: DataFrame, how: Literal["left", "inner"] = "left"
    ) -> DataFrame:
        """Add every ``b_<effect>`` column. An unseen key gives null or, with ``inner``, drops the row."""
        joined = df
        for effect, table in self.tables.items():
            key = EFFECT_KEYS[effect]
            if key in PERIOD_KEYS:
                joined = joined.join(broadcast(table.drop("n")), key, how)
            else:
                joined = skew_aware_join(joined, table, key, self.n_ratings, how)
        return joined.select(*df.columns, *(f"b_{effect}" for effect in self.tables))

    def prediction(
        self, effects: Iterable[str] | None = None, unseen_as_zero: bool = False
    ) -> Column:
        """Return ``mu`` plus ``effects`` (default: all), unclipped, over the columns added by :meth:`with_effects`."""
        to_column = zeroifnull if unseen_as_zero else col
        return sum(
            (
                to_column(f"b_{effect}")
                for effect in (self.tables if effects is None else effects)
            ),
            self.mean,
        )

    def predict(
        self, df: DataFrame, unseen: Literal["null", "zero", "drop"] = "null"
    ) -> DataFrame:
        """Add the effect columns and ``prediction``.

        ``unseen`` controls how keys missing from the training data are handled: ``null`` makes the
        prediction null, ``zero`` treats the effect as 0, and ``drop`` removes the row.
        """
        joined = self.with_effects(df, "inner" if unseen == "drop" else "left")
        return joined.withColumn(
            "prediction", self.prediction(unseen_as_zero=unseen == "zero")
        )

    def with_residuals(self, ratings: DataFrame) -> DataFrame:
        """Return the ratings the model can score, adding ``residual`` (rating minus prediction)."""
        return self.with_effects(ratings, "inner").withColumn(
            "residual", col("rating") - self.prediction()
        )

    def stacked(self, effects: Iterable[str] | None = None) -> DataFrame:
        """Union the tables of ``effects`` (default: all) into the columns ``effect``, ``key_id``, ``n`` and ``b``."""
        effect_dfs = (
            self.tables[effect].select(
                lit(effect), col(EFFECT_KEYS[effect]).cast("bigint"), "n", f"b_{effect}"
            )
            for effect in (self.tables if effects is None else effects)
        )
        return reduce(DataFrame.union, effect_dfs).toDF("effect", "key_id", "n", "b")

    def extended(self, **tables: DataFrame) -> "EffectsModel":
        """Return a copy of this model with the given effect tables added or replaced."""
        return replace(self, tables={**self.tables, **tables})

    def write(self, version: Version) -> None:
        """Write the model to a version that is being published."""
        with bounded_tasks(self.spark, self.n_ratings):
            version.write_all(
                {f"{effect}_effects": table for effect, table in self.tables.items()}
            )
        parameters = {
            "mu": self.mu,
            "shrinkage": self.shrinkage,
            "n_ratings": self.n_ratings,
        }
        version.write_values("parameters", **parameters, effects=list(self.tables))

    @classmethod
    def read(cls, version: Version) -> "EffectsModel":
        """Read the model stored in ``version``."""
        parameters = version.read_values("parameters")
        tables = {
            effect: version.read(f"{effect}_effects")
            for effect in parameters["effects"]
        }
        return cls(
            version.spark,
            parameters["mu"],
            parameters["shrinkage"],
            tables,
            parameters.get("n_ratings", 0),
        )

    def save(self, folder: str) -> "EffectsModel":
        """Atomically publish this model as the current version in ``folder`` and return the reloaded model."""
        with publish(self.spark, folder) as version:
            self.write(version)
        return self.load(self.spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "EffectsModel":
        """Load the current model version from ``folder``."""
        return cls.read(current(spark, folder))


def fit_effects(
    ratings: DataFrame,
    model_name: str = "all",
    shrinkage: float = DEFAULT_SHRINKAGE,
    mu: float | None = None,
) -> EffectsModel:
    """Fit one of ``MODEL_EFFECTS`` in at most three scans, after an initial count used to size the tasks.

    Year and month effects require dated ratings. Pass ``mu`` to reuse the mean from an earlier fit.
    """
    if shrinkage < 0:
        raise ValueError(f"shrinkage must not be negative, but is {shrinkage}")
    effects = MODEL_EFFECTS[model_name]
    n_ratings = ratings.count()
    with bounded_tasks(ratings.sparkSession, n_ratings):
        totals, observed_mean = store_item_totals(ratings)
        model = EffectsModel(
            ratings.sparkSession,
            observed_mean if mu is None else mu,
            shrinkage,
            {},
            n_ratings,
        )
        if "item" in effects:
            model = model.extended(
                item=totals.select("item_id", "n", item_effect(model.mean, shrinkage))
            )
        if "user" in effects:
            joined = skew_aware_join(
                ratings, model.tables["item"], "item_id", n_ratings, regrouped=True
            )
            residuals = joined.withColumn(
                "residual", col("rating") - model.prediction()
            )
            user_totals, month_totals = _store_residual_totals(
                residuals, by_month="year" in effects
            )
            b_user = shrunk_mean(col("left"), col("n"), shrinkage).alias("b_user")
            model = model.extended(user=user_totals.select("user_id", "n", b_user))
            if month_totals is not None:
                month_totals = _subtract_user_effects(month_totals, ratings, model)
                model = model.extended(
                    **_fit_calendar_effects(month_totals, effects[2:], shrinkage)
                )
    return model


def mean_rating(ratings: DataFrame) -> float | None:
    """Return the mean rating."""
    return ratings.agg(avg("rating")).collect()[0][0]


def item_totals(ratings: DataFrame) -> DataFrame:
    """Compute the rating count ``n`` and sum ``total`` per ``item_id``.

    These are sufficient statistics for the mean and the item effects, and are additive across batches.
    """
    return ratings.groupBy("item_id").agg(
        count("*").alias("n"), F.sum("rating").alias("total")
    )


def store_item_totals(ratings: DataFrame) -> tuple[DataFrame, float | None]:
    """Materialize :func:`item_totals` and compute the mean rating in a single scan."""
    totals, metrics = materialize_with_metrics(
        item_totals(ratings), mu=expr("try_divide(sum(total), sum(n))")
    )
    return totals, metrics["mu"]


def overall_mean(totals: DataFrame) -> float | None:
    """Compute the mean rating from pre-aggregated ``n`` and ``total`` columns."""
    return totals.agg(try_divide(F.sum("total"), F.sum("n"))).collect()[0][0]


def item_effect(mu: Column, shrinkage: Column | float) -> Column:
    """Build the ``b_item`` expression from the ``n`` and ``total`` columns."""
    return shrunk_mean(col("total") - col("n") * mu, col("n"), shrinkage).alias(
        "b_item"
    )


def with_item_effects(totals: DataFrame, shrinkage: float) -> DataFrame:
    """Add ``mu`` and ``b_item`` to :func:`item_totals` in a single query plan, without materializing."""
    mu = totals.agg(try_divide(F.sum("total"), F.sum("n"))).scalar()
    return totals.withColumn("mu", mu).select("*", item_effect(col("mu"), shrinkage))


def _store_residual_totals(
    residuals: DataFrame, by_month: bool
) -> tuple[DataFrame, DataFrame | None]:
    """Materialize ``n`` and the residual sum ``left`` per user and, optionally, per calendar month in the same pass."""
    agg_exprs = count("*").alias("n"), F.sum("residual").alias("left")
    if not by_month:
        return materialize(residuals.groupBy("user_id").agg(*agg_exprs)), None
    dated = residuals.withColumns(
        {key: when(col("user_id").isNotNull(), col(key)) for key in PERIOD_KEYS}
    )
    grouped = dated.groupingSets([["user_id"], PERIOD_KEYS], "user_id", *PERIOD_KEYS)
    totals = materialize(
        grouped.agg((grouping("user_id") == 1).alias("is_month"), *agg_exprs)
    )
    return totals.where("NOT is_month"), totals.where("is_month").select(
        *PERIOD_KEYS, "left"
    )


def _subtract_user_effects(
    month_totals: DataFrame, ratings: DataFrame, model: EffectsModel
) -> DataFrame:
    """Return ``n`` and the residual sum ``left`` per calendar month, after subtracting each rating's user effect."""
    joined = skew_aware_join(
        ratings.dropna(subset="item_id"),
        model.tables["user"],
        "user_id",
        model.n_ratings,
    )
    b_user_sum = F.sum(when(col("rating").isNotNull(), col("b_user"))).alias("taken")
    totals = (
        joined.groupBy(*PERIOD_KEYS)
        .agg(count("*").alias("n"), b_user_sum)
        .join(broadcast(month_totals), list(PERIOD_KEYS))
    )
    return totals.select(*PERIOD_KEYS, "n", (col("left") - col("taken")).alias("left"))


def _fit_calendar_effects(
    month_totals: DataFrame, effects: Iterable[str], shrinkage: float
) -> dict[str, DataFrame]:
    """Fit year and month effects on the driver from one total per calendar month (fewer than 120,000 rows)."""
    months_pdf = month_totals.toArrow().to_pandas()
    tables = {}
    for effect in effects:
        key = EFFECT_KEYS[effect]
        sums = months_pdf.groupby(key)[["n", "left"]].sum()
        b = sums["left"] / (sums["n"] + shrinkage)
        months_pdf = months_pdf.assign(
            left=months_pdf["left"] - months_pdf["n"] * months_pdf[key].map(b)
        )
        rows = zip(sums.index, sums["n"], b)
        schema = f"{key} int, n bigint, b_{effect} double"
        tables[effect] = create_local_table(
            month_totals.sparkSession, rows, schema
        ).coalesce(1)
    return tables
