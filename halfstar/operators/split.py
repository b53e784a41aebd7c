"""Exact, deterministic holdout splits, stratified by rating.

Each row gets a sample key, a seeded hash of its values and its copy index, and the rows with the lowest
keys in each stratum are sampled. The threshold key is found by counting (see ``quantiles``), so strata
are never sorted, and the sample is unaffected by row order or task retries.

The ratings are read and shuffled once to index duplicates, then materialized. Each sampling step scans that
table to find the thresholds, to detect cold-start keys that occur only in sampled rows, and to output its rows.
"""

import math
from collections import Counter
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from halfstar.functions.arrays import array_sql
from halfstar.functions.stars import HALF_STARS, MAX_RATING, MIN_RATING
from halfstar.operators.joins import flag_known
from halfstar.operators.quality import with_time_features
from halfstar.operators.quantiles import (
    QUARTILES,
    exact_quantiles,
    order_statistics,
    quantiles_of_tally,
)
from halfstar.operators.ranking import with_copy_index, with_copy_index_and_total
from halfstar.sources.scratch import materialize_with_metrics
from halfstar.sources.tables import RATING_COLUMNS

DEFAULT_SEED = 1
VALIDATION_SHARE = Fraction(1, 10)
TEST_SHARE = Fraction(1, 5)

# A holdout row's values in these columns must also occur in the remaining rows.
VALIDATION_KEYS = ("user_id", "item_id")
TEST_KEYS = ("user_id", "item_id", "year_idx", "month_idx")

# Sample keys are integers that a double can represent exactly.
TICKET_BITS = 53

# Sample keys are uniform, so the threshold search starts in an interval around the sampling fraction.
# Its half-width, TICKET_MARGIN / sqrt(n_rows), is five standard deviations for a stratum with 1/16 of the rows.
TICKET_MARGIN = 8
TICKET_BUCKETS = 16_384

# Rating histogram bins, counted during materialization: one per half star and one per open interval between them.
SPANS = (*((star, star) for star in HALF_STARS), *pairwise(HALF_STARS))

SpanCounts = Counter[tuple[float, float]]


def flag_stratified_sample(
    ratings: DataFrame, share: Fraction = TEST_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``stratum`` and ``drawn`` to valid ``ratings``, flagging ``share`` of each stratum, rounded up.

    A row's stratum is the number of distinct inner rating quartiles strictly below its rating.
    """
    indexed, tally = _prepare_for_sampling(ratings)
    return _flag_sample(indexed, tally, share, f"{seed}").drop("copy")


def move_cold_start_to_train(
    train: DataFrame, holdout: DataFrame, keys: Sequence[str] = TEST_KEYS
) -> DataFrame:
    """Union both tables with ``split`` and ``moved``, reassigning holdout rows with unseen keys to training.

    Keys are checked once against the original ``train``, so moved rows do not add to the known keys.
    """
    combined = train.selectExpr("*", "false AS held").unionByName(
        holdout.selectExpr("*", "true AS held")
    )
    split_exprs = ["if(known, 'test', 'train') AS split", "held AND NOT known AS moved"]
    return flag_known(combined, "held", keys).selectExpr(*train.columns, *split_exprs)


def split_dev_validation(
    ratings: DataFrame, seed: int = DEFAULT_SEED, share: Fraction = VALIDATION_SHARE
) -> DataFrame:
    """Add ``stratum``, ``drawn`` and ``split`` (``dev`` or ``validation``) to valid ``ratings``.

    A sampled row stays in ``dev`` if its user or item does not occur in any unsampled row.
    """
    flagged = flag_known(
        _flag_sample(*_prepare_for_sampling(ratings), share, f"{seed}:outer"),
        "drawn",
        VALIDATION_KEYS,
    )
    return flagged.selectExpr(
        *RATING_COLUMNS, "stratum", "drawn", "if(known, 'validation', 'dev') AS split"
    )


def split_train_test_validation(
    ratings: DataFrame,
    seed: int = DEFAULT_SEED,
    validation_share: Fraction = VALIDATION_SHARE,
    test_share: Fraction = TEST_SHARE,
) -> DataFrame:
    """Add time features, ``drawn_outer``, ``drawn_inner`` and ``split`` to valid, dated ``ratings``.

    ``validation`` is sampled as in :func:`split_dev_validation`. ``test`` is sampled from the rest, with
    recomputed strata, and keeps only rows whose item, user, year and month also occur in ``train``.
    """
    indexed, tally = _prepare_for_sampling(ratings)
    outer_split = _flag_sample(indexed, tally, validation_share, f"{seed}:outer").drop(
        "stratum"
    )
    sampled = flag_known(outer_split, "drawn", VALIDATION_KEYS).filter("drawn")
    sampled, metrics = materialize_with_metrics(
        sampled, validation=_count_spans("int(known)")
    )
    validation = sampled.filter("known")
    cold_start = sampled.filter("NOT known").drop("known")

    dev = (
        outer_split.filter("NOT drawn")
        .union(cold_start)
        .withColumnRenamed("drawn", "drawn_outer")
    )
    inner_split = _flag_sample(
        with_time_features(dev),
        tally - _to_span_counts(metrics["validation"]),
        test_share,
        f"{seed}:inner",
    )

    columns = [*RATING_COLUMNS, "year_idx", "month_idx"]
    split_exprs = [
        "drawn_outer",
        "drawn AS drawn_inner",
        "if(known, 'test', 'train') AS split",
    ]
    train_and_test = flag_known(inner_split, "drawn", TEST_KEYS).selectExpr(
        *columns, *split_exprs
    )
    return train_and_test.union(
        with_time_features(validation).selectExpr(
            *columns, "true", "false", "'validation'"
        )
    )


def assign_folds(
    ratings: DataFrame, n_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a seeded hash ``ticket`` and a 0-based ``fold`` to valid ``ratings``, assigning duplicates independently."""
    indexed = with_copy_index(ratings.select(*RATING_COLUMNS))
    hashed = indexed.selectExpr(
        *RATING_COLUMNS, f"{_sample_key_expr(f'{seed}:folds')} AS ticket"
    )
    return hashed.selectExpr("*", f"int(ticket % {n_folds}) AS fold")


def _count_spans(weight: str) -> Column:
    """Build an aggregate expression that sums ``weight`` for each rating bin in ``SPANS``."""
    predicates = (
        f"rating = {low}D" if low == high else f"rating > {low}D AND rating < {high}D"
        for low, high in SPANS
    )
    return expr(
        f"array({', '.join(f'sum(if({predicate}, {weight}, 0))' for predicate in predicates)})"
    )


def _to_span_counts(counts: Sequence[int | None]) -> SpanCounts:
    return Counter({span: n for span, n in zip(SPANS, counts) if n})


def _prepare_for_sampling(ratings: DataFrame) -> tuple[DataFrame, SpanCounts]:
    indexed, counts = with_copy_index_and_total(
        ratings.select(*RATING_COLUMNS), _count_spans("weight")
    )
    return indexed, _to_span_counts(counts)


def _quartiles(rows: DataFrame, tally: SpanCounts) -> list[float]:
    """Return the min, quartiles and max rating, scanning ``rows`` only if one depends on an off-step rating."""
    probabilities = (0.0, *QUARTILES, 1.0)
    rounded_down = Counter()
    rounded_up = Counter()
    for (low, high), n in tally.items():
        rounded_down[low] += n
        rounded_up[high] += n
    if (
        quartiles := quantiles_of_tally(rounded_down, probabilities)
    ) == quantiles_of_tally(rounded_up, probabilities):
        return quartiles
    return exact_quantiles(rows, {"rating": (MIN_RATING, MAX_RATING)}, probabilities)[
        "rating"
    ]


def _flag_sample(
    rows: DataFrame, tally: SpanCounts, share: Fraction, salt: str
) -> DataFrame:
    """Add ``stratum`` and ``drawn`` to unique ``rows``, given their rating histogram ``tally``."""
    if not 0 < share <= 1:
        raise ValueError(f"the share must lie above 0 and not above 1, but is {share}")
    exact_share = Fraction(share).limit_denominator()
    n_rows = tally.total()
    boundaries = sorted(set(_quartiles(rows, tally)))[1:-1]
    stratum_expr = " + ".join(
        ["0", *(f"int(rating > {boundary}D)" for boundary in boundaries)]
    )
    rows = rows.selectExpr("*", f"{stratum_expr} AS stratum")
    while (
        thresholds := _find_sample_thresholds(
            rows, n_rows, len(boundaries) + 1, exact_share, salt
        )
    ) is None:
        salt += "+"
    return rows.selectExpr(
        "*",
        f"{_sample_key_expr(salt)} <= {array_sql(thresholds, 'bigint')}[stratum] AS drawn",
    )


def _find_sample_thresholds(
    rows: DataFrame, n_rows: int, n_strata: int, share: Fraction, salt: str
) -> list[int] | None:
    """Return each stratum's highest sampled key, or None in the rare case of a hash collision at a threshold."""

    def get_boundary_ranks(n: int) -> tuple[int, int]:
        return math.ceil(n * share) - 1, math.ceil(n * share)

    sample_keys = rows.selectExpr(
        "stratum AS `group`", f"double({_sample_key_expr(salt)}) AS value"
    )
    margin = TICKET_MARGIN / math.sqrt(n_rows + 1)
    initial_bounds = (
        (share - margin) * 2**TICKET_BITS,
        (share + margin) * 2**TICKET_BITS,
    )
    thresholds = [-1] * n_strata
    stats_by_stratum = order_statistics(
        sample_keys, [initial_bounds] * n_strata, get_boundary_ranks, TICKET_BUCKETS
    )
    for stratum, stats in stats_by_stratum.items():
        last_included, first_excluded = map(stats.at.get, get_boundary_ranks(stats.n))
        if last_included == first_excluded:
            return None
        thresholds[stratum] = int(last_included)
    return thresholds


def _sample_key_expr(salt: str) -> str:
    return f"shiftrightunsigned(xxhash64('{salt}', {', '.join(RATING_COLUMNS)}, copy), {64 - TICKET_BITS})"
