"""Ridge regression of ratings on genres, which can also score items that have no ratings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    explode_outer,
    lit,
    sort_array,
    sqrt,
    zeroifnull,
)

from halfstar.functions.catalog import genre_list
from halfstar.models.effects import DEFAULT_SHRINKAGE, item_totals, overall_mean
from halfstar.operators.joins import with_catalog
from halfstar.operators.solver import conjugate_gradient
from halfstar.sources.scratch import materialize
from halfstar.sources.store import current, publish

# Maximum absolute difference between any weight and the exact solution.
MAX_ERROR = 1e-3


@dataclass(frozen=True)
class GenreModel:
    """A fitted genre model: the global mean ``mu`` and a table of ``genre``, ``n`` (rating count) and ``weight``."""

    mu: float | None
    weights: DataFrame

    def estimate(self, catalog: DataFrame) -> DataFrame:
        """Return a ``prediction`` per ``item_id``: ``mu`` plus the item's genre weights, ignoring unseen genres."""
        item_genres = catalog.select(
            "item_id", explode_outer(genre_list(col("genres"))).alias("genre")
        )
        prediction = lit(self.mu).cast("double") + zeroifnull(F.sum("weight"))
        return (
            item_genres.join(self.weights, "genre", "left")
            .groupBy("item_id")
            .agg(prediction.alias("prediction"))
        )

    def save(self, folder: str) -> "GenreModel":
        """Publish this model as the current version in ``folder`` and return the reloaded model."""
        with publish(self.weights.sparkSession, folder) as version:
            version.write("weights", self.weights)
            version.write_values("parameters", mu=self.mu)
        return self.load(version.spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "GenreModel":
        """Load the current model version from ``folder``."""
        version = current(spark, folder)
        return cls(version.read_values("parameters")["mu"], version.read("weights"))


def fit_genres(
    ratings: DataFrame,
    catalog: DataFrame,
    shrinkage: float = DEFAULT_SHRINKAGE,
    max_error: float = MAX_ERROR,
) -> GenreModel:
    """Minimise the squared errors plus ``shrinkage`` times the squared weights, with ``mu`` held fixed.

    The ratings are scanned once and aggregated to one row per distinct genre combination, on which the
    conjugate gradient solver runs. Genre pairs are never generated, so this scales to any number of genres.
    """
    if shrinkage <= 0:
        raise ValueError("without positive shrinkage the weights are not unique")
    items = with_catalog(item_totals(ratings), catalog, ["genres"])
    genre_sets = items.groupBy(sort_array(genre_list(col("genres"))).alias("labels"))
    genre_sets = materialize(
        genre_sets.agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    )
    mu = overall_mean(genre_sets)
    deviation = col("total") - col("n") * lit(mu).cast("double")
    exploded = genre_sets.select(
        "labels", "n", deviation.alias("deviation"), explode("labels").alias("genre")
    )

    system = exploded.groupBy("genre").agg(
        F.sum("n").alias("n"), F.sum("deviation").alias("rhs")
    )
    system = system.withColumns(
        {"own": lit(float(shrinkage)), "diagonal": col("n") + shrinkage}
    )

    def apply_gram_matrix(vector: DataFrame) -> DataFrame:
        sums = (
            exploded.join(vector, "genre")
            .groupBy("labels")
            .agg(F.sum(col("n") * col("value")).alias("sum"))
        )
        return (
            sums.withColumn("genre", explode("labels"))
            .groupBy("genre")
            .agg(F.sum("sum").alias("product"))
        )

    # The error is bounded by the residual norm / shrinkage, and each residual is an update times its diagonal entry.
    diagonal_norm = (
        system.agg(sqrt(F.sum(F.pow("diagonal", 2)))).first()[0] or shrinkage
    )
    solution = conjugate_gradient(
        system, "genre", apply_gram_matrix, max_error * shrinkage / diagonal_norm
    )
    return GenreModel(
        mu, solution.values.select("genre", "n", col("x").alias("weight"))
    )
