"""Command-line interface. Run jobs with ``python -m halfstar <job> ...`` or through ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.effects import DEFAULT_SHRINKAGE
from halfstar.models.genre_taste import fit_genre_tastes
from halfstar.operators.split import DEFAULT_SEED
from halfstar.plans import archive_sync, ingest
from halfstar.plans.blending import publish_blend
from halfstar.plans.merge import CurrentRatings, StoredCatalog
from halfstar.plans.promotion import refresh_and_promote
from halfstar.plans.report import publish_report
from halfstar.plans.splits import publish_three_way
from halfstar.plans.study import compare_models, run_archive_study, run_study
from halfstar.plans.training import publish_model, publish_tuning, score_requests
from halfstar.queries import all_queries
from halfstar.queries.inputs import (
    load_dated_ratings,
    load_dated_probe,
    load_valid_ratings,
)
from halfstar.session import build_session
from halfstar.sources.store import publish_table
from halfstar.sources.tables import load, load_stream
from halfstar.streaming import feed, serving

MAX_DISPLAY_ROWS = 50


def study(
    spark: SparkSession, folder: str, output: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run the end-to-end study on the rating and catalog files in a folder."""
    return run_study(spark, folder, output, seed)


def archive_study(
    spark: SparkSession, folder: str, output: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run the end-to-end study on the zip archives in a folder."""
    return run_archive_study(spark, folder, output, seed)


def sync_archives(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Incrementally load new or modified zip archives from a folder, and drop the data of deleted ones."""
    return archive_sync.sync_archives(spark, folder, output).changes()


def merge_ratings(spark: SparkSession, data: str, output: str) -> DataFrame:
    """Merge the rating feed into the current ratings table, which is initialised from the rating log."""
    ratings = CurrentRatings(spark, output)
    ratings.start(load(spark, data, "ratings"))
    ratings.merge_feed(load(spark, data, "rating_feed"))
    return ratings.read()


def merge_catalog(spark: SparkSession, data: str, output: str) -> DataFrame:
    """Merge incoming catalog lines into the stored catalog."""
    catalog = StoredCatalog(spark, output)
    catalog.start(load(spark, data, "movies"))
    catalog.merge_lines(load(spark, data, "movie_lines"))
    return catalog.read().groupBy("change").count()


def report(spark: SparkSession, data: str, output: str) -> DataFrame:
    """Write the exploratory report tables."""
    return publish_report(
        load(spark, data, "ratings"), load(spark, data, "movies"), output
    )


def split(
    spark: SparkSession, data: str, output: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split the rating log into train, test and validation sets."""
    return (
        publish_three_way(load(spark, data, "ratings"), output, seed)
        .read("ratings")
        .groupBy("split")
        .count()
    )


def leaderboard(
    spark: SparkSession, data: str, output: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split the rating log, then fit, tune and compare all models."""
    return compare_models(load(spark, data, "ratings"), output, seed)


def tune(spark: SparkSession, data: str, output: str) -> DataFrame:
    """Tune each model's shrinkage on the probe ratings."""
    return publish_tuning(
        load_dated_ratings(spark, data), load_dated_probe(spark, data), output
    )


def train(
    spark: SparkSession, data: str, output: str, shrinkage: float = DEFAULT_SHRINKAGE
) -> DataFrame:
    """Train the four-effect model, save it to <output>/model and evaluate it on the probe ratings."""
    return publish_model(
        load_dated_ratings(spark, data),
        load_dated_probe(spark, data),
        output,
        shrinkage,
    )


def refresh(spark: SparkSession, data: str, output: str) -> DataFrame:
    """Retrain with the rating feed and promote the result to <output>/model if it beats the log-only model."""
    tables = (
        load(spark, data, name) for name in ("ratings", "rating_feed", "probe_ratings")
    )
    return refresh_and_promote(*tables, output)


def blend(spark: SparkSession, data: str, output: str) -> DataFrame:
    """Save a blend of effect, neighbour and factor models to <output>/model; evaluate it and each model on the feed."""
    tables = (
        load(spark, data, name) for name in ("ratings", "probe_ratings", "rating_feed")
    )
    return publish_blend(*tables, output).read("errors")


def genre_tastes(
    spark: SparkSession, data: str, output: str, shrinkage: float = DEFAULT_SHRINKAGE
) -> DataFrame:
    """Fit and save a model of each user's genre preferences."""
    return (
        fit_genre_tastes(
            load_valid_ratings(spark, data), load(spark, data, "movies"), shrinkage
        )
        .save(output)
        .weights
    )


def score(spark: SparkSession, data: str, model: str, output: str) -> DataFrame:
    """Batch-score requests with a saved model."""
    return score_requests(load(spark, data, "score_requests"), model, output)


def query(spark: SparkSession, name: str, data: str, output: str) -> DataFrame:
    """Run a predefined query and save its result."""
    return publish_table(all_queries()[name](spark, data), output, name)


def watch_files(
    spark: SparkSession, folder: str, output: str, interval: str = ""
) -> DataFrame:
    """Ingest rating files as they arrive."""
    return ingest.summarise_files(
        feed.ingest_rating_files(spark, folder, output, interval).result()
    )


def track_items(
    spark: SparkSession, data: str, output: str, interval: str = "", partitions: int = 0
) -> DataFrame:
    """Maintain each item's rating count and mean from the rating feed."""
    events = load_stream(spark, data, "rating_feed")
    return feed.track_item_stats(
        events, load(spark, data, "movies"), output, interval, partitions
    ).result()


def track_days(
    spark: SparkSession, data: str, output: str, interval: str = "", partitions: int = 0
) -> DataFrame:
    """Maintain the daily rating distribution from the rating feed."""
    return feed.track_daily_rating_counts(
        load_stream(spark, data, "rating_feed"), output, interval, partitions
    ).result()


def track_users(
    spark: SparkSession,
    data: str,
    model: str,
    output: str,
    interval: str = "",
    partitions: int = 0,
) -> DataFrame:
    """Incrementally update a saved model's user effects from the rating feed."""
    return serving.track_users(
        load_stream(spark, data, "rating_feed"), model, output, interval, partitions
    ).result()


def match_outcomes(
    spark: SparkSession, data: str, output: str, interval: str = "", partitions: int = 0
) -> DataFrame:
    """Join scoring requests to the ratings that follow within one day."""
    requests = load_stream(spark, data, "score_requests")
    events = load_stream(spark, data, "rating_feed")
    return serving.join_request_outcomes(
        requests, events, output, interval, partitions
    ).result()


def serve(
    spark: SparkSession, data: str, model: str, output: str, interval: str = ""
) -> DataFrame:
    """Score the request stream with a saved model."""
    return serving.answer_requests(
        load_stream(spark, data, "score_requests"), model, output, interval
    ).result()


def monitor(
    spark: SparkSession,
    data: str,
    model: str,
    output: str,
    interval: str = "",
    partitions: int = 0,
) -> DataFrame:
    """Monitor a saved model's daily error on the rating feed."""
    return serving.monitor_error(
        load_stream(spark, data, "rating_feed"), model, output, interval, partitions
    ).result()


JOBS = (
    study,
    archive_study,
    ingest.ingest_ratings,
    ingest.ingest_catalog,
    ingest.ingest_archives,
    sync_archives,
    ingest.extract_member,
    merge_ratings,
    merge_catalog,
    report,
    split,
    leaderboard,
    tune,
    train,
    refresh,
    blend,
    genre_tastes,
    score,
    query,
    watch_files,
    track_items,
    track_days,
    track_users,
    match_outcomes,
    serve,
    monitor,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Parameters with defaults become options; the rest are positional."""
    parser = argparse.ArgumentParser(
        prog="halfstar", description="Rating analytics and baseline recommenders."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        summary = inspect.getdoc(job).splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(job=job)
        for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
            if parameter.default is not parameter.empty:
                subparser.add_argument(
                    f"--{name}", type=parameter.annotation, default=parameter.default
                )
            elif job is query and name == "name":
                subparser.add_argument(
                    name,
                    choices=sorted(all_queries()),
                    metavar=name,
                    help="one of: %(choices)s",
                )
            else:
                subparser.add_argument(name)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in ``argv`` and show the first rows of its result."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig()
    logging.getLogger("halfstar").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    args.pop("job")(spark, **args).show(MAX_DISPLAY_ROWS, truncate=60)
