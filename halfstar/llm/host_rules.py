"""Document-level quality rules and host-level blocking.

If most of a host's documents fail the rules, its remaining documents are rejected too. Raw failure
rates would block a small host after one bad page, so each rate is shrunk towards the mean host
rate using a beta prior estimated from all hosts.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    regexp_extract,
    size,
    trim,
    var_samp,
    when,
)

from halfstar.llm.corpus import (
    select_document_texts,
    compute_text_metrics,
    deduplicate_by_key,
    exclude_doc_ids,
)
from halfstar.llm.lookups import look_up
from halfstar.sources.scratch import materialize

SYMBOLS = b"#*$%&|<>"
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
UNKNOWN_HOST = ""

# Lower and upper bounds on the prior's weight, as an equivalent number of documents.
PRIOR_WEIGHT_RANGE = (2.0, 1_000.0)


@dataclass(frozen=True)
class Thresholds:
    """Quality rule thresholds. A host is blocked only if its smoothed failure rate exceeds both host limits."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.25
    max_dup_line_share: float = 0.7
    max_mean_word_chars: float = 20.0
    max_host_rate: float = 0.5
    max_host_excess: float = 0.2


@dataclass(frozen=True)
class BetaPrior:
    """A beta distribution over host failure rates, parameterised by ``mean`` and ``weight`` (alpha + beta)."""

    mean: float
    weight: float


def evaluate_documents(
    docs: DataFrame, thresholds: Thresholds = Thresholds(), source_col: str = "source"
) -> DataFrame:
    """Return one row per document with its statistics, failed rules, host status and ``kept`` flag.

    ``source_col`` names a column of URLs or host names. A document is kept if it passes every rule and its
    host is not blocked. ``base_failed`` flags documents that are too short (including null and empty texts)
    or too repetitive. Documents with a null or empty source are evaluated on their text alone. Rows with a
    null id are ignored, and duplicate ids count once.
    """
    texts = select_document_texts(docs, source_col).select(
        "doc_id", "text", extract_host(col(source_col)).alias("host")
    )
    metrics = compute_text_metrics(
        texts,
        _compute_text_statistics,
        ", ".join(f"{name} bigint" for name in STATISTICS),
    )
    rules = _build_rule_conditions(thresholds)
    failure_cols = {
        "base_failed": rules["too_short"] | rules["repetitive"],
        "failed_rules": array_compact(
            array(*(when(condition, name) for name, condition in rules.items()))
        ),
    }
    rule_results = materialize(metrics.withColumns(failure_cols))
    with_host_status = look_up(
        rule_results, evaluate_hosts(rule_results, thresholds), "host", "host_documents"
    )
    is_kept = (size("failed_rules") == 0) & ~col("host_blocked")
    return with_host_status.select(
        *rule_results.columns,
        "host_documents",
        "host_rate",
        "host_blocked",
        is_kept.alias("kept"),
    )


def drop_rejected(
    docs: DataFrame, thresholds: Thresholds = Thresholds(), source_col: str = "source"
) -> DataFrame:
    """Return the documents that ``evaluate_documents`` marks as kept, with all their columns."""
    docs = deduplicate_by_key(docs)
    return exclude_doc_ids(
        docs, evaluate_documents(docs, thresholds, source_col).filter(~col("kept"))
    )


def evaluate_hosts(
    rule_results: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Aggregate ``failed_rules`` by ``host`` into counts, a smoothed ``host_rate`` and a ``host_blocked`` flag."""
    counts = [
        count("*").alias("host_documents"),
        count_if(size("failed_rules") > 0).alias("host_failures"),
    ]
    hosts = materialize(rule_results.groupBy("host").agg(*counts))
    is_known_host = col("host") != UNKNOWN_HOST
    prior = fit_prior(hosts.filter(is_known_host))
    smoothed_rate = (col("host_failures") + prior.mean * prior.weight) / (
        col("host_documents") + prior.weight
    )
    max_rate = max(thresholds.max_host_rate, prior.mean + thresholds.max_host_excess)
    return hosts.withColumns(
        {
            "host_rate": smoothed_rate,
            "host_blocked": is_known_host & (smoothed_rate > max_rate),
        }
    )


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta-binomial model to ``host_failures`` out of ``host_documents`` by the method of moments.

    Hosts are weighted equally so that a very large host cannot dominate the prior it is evaluated against.
    Only variance in excess of sampling noise is attributed to real differences between hosts.
    """
    min_weight, max_weight = PRIOR_WEIGHT_RANGE
    rate = col("host_failures") / col("host_documents")
    mean, variance, mean_inverse_size = hosts.agg(
        avg(rate), var_samp(rate), avg(1 / col("host_documents"))
    ).first()
    if not variance or mean_inverse_size == 1:
        return BetaPrior(mean or 0.0, max_weight)
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    return BetaPrior(
        mean,
        (
            min(max(1 / correlation - 1, min_weight), max_weight)
            if correlation > 0
            else max_weight
        ),
    )


def extract_host(source: Column) -> Column:
    """Extract the lower-cased domain from a URL or host name, dropping the scheme, user, ``www.``, port and path."""
    pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
    return coalesce(
        regexp_extract(lower(trim(source.cast("string"))), pattern, 1),
        lit(UNKNOWN_HOST),
    )


def _build_rule_conditions(thresholds: Thresholds) -> dict[str, Column]:
    n_words = col("n_words")
    return {
        "too_short": n_words < thresholds.min_words,
        "repetitive": 100 * col("n_repeat_words")
        > thresholds.max_repeat_percent * n_words,
        "symbols": col("n_symbols") > thresholds.max_symbols_per_word * n_words,
        "repeated_lines": col("n_dup_lines")
        > thresholds.max_dup_line_share * col("n_lines"),
        "long_words": col("word_chars") > thresholds.max_mean_word_chars * n_words,
    }


def _compute_text_statistics(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_chars = len(b"".join(words).decode())
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by a trigram that occurs more than once."""
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    is_repeated = (
        np.fromiter(map(counts.__getitem__, trigrams), np.int64, len(trigrams)) > 1
    )
    return int(np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])))
