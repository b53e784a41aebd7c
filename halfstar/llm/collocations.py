"""Collocation extraction: find phrases whose words occur together far more often than apart.

Every subphrase of a frequent phrase is also frequent, so the output of ``find_frequent_phrases`` contains all the
counts needed for scoring. It is materialized, and Spark splits the skewed keys in joins against it.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    call_function,
    col,
    desc,
    explode,
    floor,
    lit,
    log2,
    pmod,
    row_number,
    sequence,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from halfstar.llm.corpus import SHUFFLE_CLEANUP_CONFIG
from halfstar.llm.frequent_phrases import MAX_WORDS, MIN_COUNT, find_frequent_phrases
from halfstar.session import default_settings
from halfstar.sources.scratch import materialize, release

TOP_K_PER_LANGUAGE = 2000
SCORE_SCALE = 1_000_000
SUBSUMPTION_PERCENT = 50
ROWS_PER_LANE = 250_000
BANDS_PER_DOUBLING = 16


def find_collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    subsumption_percent: int = SUBSUMPTION_PERCENT,
) -> DataFrame:
    """Return ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score`` for frequent phrases of two or more words.

    ``a`` is the phrase count and ``n`` the total word count of its language. Each split point gives left and right
    subphrase counts ``l`` and ``r`` and the score ``floor(SCORE_SCALE * a * a / (l * r))``, computed exactly.
    The lowest score is used, with ties broken by the earliest split. A phrase is dropped if a single longer
    frequent phrase containing it has at least ``subsumption_percent`` percent of its count.

    Words, nulls and duplicate rows are handled as in ``find_frequent_phrases``. The result is empty if none qualify.
    """
    with default_settings(docs.sparkSession, SHUFFLE_CLEANUP_CONFIG):
        counts = materialize(find_frequent_phrases(docs, min_count, max_words))
    scored = materialize(score_phrases(counts, max_words, subsumption_percent))
    release(counts)
    return scored


def score_phrases(
    counts: DataFrame,
    max_words: int = MAX_WORDS,
    subsumption_percent: int = SUBSUMPTION_PERCENT,
) -> DataFrame:
    """Compute the result of :func:`find_collocations` from the materialized output of ``find_frequent_phrases``."""

    def join_count(df: DataFrame, phrase_col: str, count_col: str) -> DataFrame:
        return df.join(
            counts.select(
                "lang", col("phrase").alias(phrase_col), col("count").alias(count_col)
            ),
            ["lang", phrase_col],
        )

    n_words, split_pos = size("words"), col("cut")
    candidates = counts.filter(col("phrase").contains(" ")).withColumnRenamed(
        "count", "a"
    )
    candidates = candidates.withColumn("words", split("phrase", " "))

    subphrases = candidates.select(
        "lang", explode(_subphrases(max_words)).alias("phrase"), "a"
    )
    superphrase_counts = subphrases.groupBy("lang", "phrase").agg(
        F.max("a").alias("longer")
    )
    is_subsumed = 100 * col("longer") >= subsumption_percent * col("a")
    unsubsumed = candidates.join(superphrase_counts, ["lang", "phrase"], "left").filter(
        ~is_subsumed.eqNullSafe(True)
    )

    splits = unsubsumed.withColumn("cut", explode(sequence(lit(1), n_words - 1)))
    splits = splits.withColumns(
        {"first": _part(1, split_pos), "rest": _part(split_pos + 1, n_words)}
    )
    # With 38-digit decimals, these products do not overflow for counts up to 10**16.
    a, left, right = (col(name).cast("decimal(19, 0)") for name in "alr")
    score = call_function("div", a * a * SCORE_SCALE, left * right).alias("score")
    splits_by_phrase = join_count(
        join_count(splits, "first", "l"), "rest", "r"
    ).groupBy("lang", "phrase", "a")
    min_scores = splits_by_phrase.agg(
        F.min(struct(score, split_pos, "l", "r")).alias("weakest")
    )

    totals = counts.filter(col("phrase") == "").select("lang", col("count").alias("n"))
    return min_scores.join(totals, "lang").select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )


def top_k_per_language(
    collocations: DataFrame,
    k: int = TOP_K_PER_LANGUAGE,
    rows_per_bucket: int = ROWS_PER_LANE,
) -> DataFrame:
    """Return each language's top ``k`` by descending score, descending count, then phrase bytes, with 1-based ``rank``.

    To avoid sorting a whole language in one task, a score histogram first prunes rows that cannot reach the top ``k``.
    If ties leave many rows, they are hashed into buckets and each bucket's top ``k`` is merged into ever fewer buckets.
    """

    def select_top_k(df: DataFrame, *bucket_cols: Column) -> DataFrame:
        window = Window.partitionBy("lang", *bucket_cols).orderBy(
            desc("score"), desc("a"), "phrase"
        )
        return df.withColumn("rank", row_number().over(window).cast("bigint")).filter(
            col("rank") <= k
        )

    candidates = _prune_top_k_candidates(collocations, k)
    max_rows = candidates.count()
    while (n_buckets := math.ceil(max_rows / max(rows_per_bucket, 2 * k))) > 1:
        candidates = select_top_k(candidates, pmod(xxhash64("phrase"), n_buckets))
        max_rows = n_buckets * k
    return select_top_k(candidates).select(
        "lang", "rank", *collocations.drop("lang").columns
    )


def _prune_top_k_candidates(collocations: DataFrame, k: int) -> DataFrame:
    """Keep rows in log-scale score bands with fewer than ``k`` rows above them. A language has a few hundred bands."""
    banded = collocations.withColumn(
        "band", floor(BANDS_PER_DOUBLING * log2(col("score") + 1))
    )
    n_above = F.sum("count").over(
        Window.partitionBy("lang").orderBy(desc("band"))
    ) - col("count")
    top_bands = (
        banded.groupBy("lang", "band")
        .count()
        .withColumn("n_above", n_above)
        .filter(col("n_above") < k)
    )
    return banded.join(materialize(top_bands), ["lang", "band"], "left_semi")


def _part(start: Column | int, length: Column | int) -> Column:
    return array_join(F.slice("words", start, length), " ")


def _subphrases(max_words: int) -> Column:
    """Return the n-grams of ``words`` that have at least two words and are shorter than the full phrase."""
    n_words = size("words")
    ngrams = [
        when(
            (length < n_words) & (offset + length <= n_words), _part(offset + 1, length)
        )
        for length in range(2, max_words)
        for offset in range(max_words - length + 1)
    ]
    return array_compact(array(*ngrams).cast("array<string>"))
