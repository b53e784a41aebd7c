"""Tests for the quality and toxicity classifiers. All low-quality and abusive samples are synthetic."""

import math
import zlib

import numpy as np
import pytest

from halfstar.llm.corpus import read_table
from halfstar.llm.quality_model import (
    FactorisationMachine,
    _describe,
    fit_quality_model,
    score_quality,
)
from halfstar.llm.queries import quality_scores, toxicity_scores
from halfstar.llm.toxicity import (
    TrainingSettings,
    fit_toxicity_model,
    learn_lexicons,
    score_toxicity,
)
from halfstar.llm.toxicity_features import (
    FEATURE_NAMES,
    LearnedLexicon,
    extract_features,
)
from halfstar.sources.tables import create_local_table

SAMPLE_SCHEMA = "doc_id bigint, text binary, label int"
FOLD_SAMPLE_SCHEMA = f"{SAMPLE_SCHEMA}, fold int, weight double"


def make_labels_df(spark, rows):
    return create_local_table(spark, rows, "doc_id bigint, label int")


def fit_few_trees(docs, labels):
    return fit_toxicity_model(docs, labels, TrainingSettings(trees=3))


parametrize_classifiers = pytest.mark.parametrize(
    "fit, score",
    [(fit_quality_model, score_quality), (fit_few_trees, score_toxicity)],
    ids=["quality", "toxicity"],
)


def test_factorisation_machine_margin_matches_pairwise_sum():
    rng = np.random.default_rng(1)
    model = FactorisationMachine(0.3, rng.normal(size=9), rng.normal(size=(9, 4)))
    features = np.array([1, 4, 5, 8])
    values = rng.normal(size=4)
    terms = model.vectors[features] * values[:, None]
    expected = (
        0.3 + model.weights[features] @ values + np.triu(terms @ terms.T, 1).sum()
    )
    assert model.margins(features, values, np.array([0]))[0] == pytest.approx(
        [expected]
    )


def test_toxicity_features_match_expected_values():
    features = dict(
        zip(
            FEATURE_NAMES,
            extract_features(
                b"YOU are an idiot, a st00pid m0ron!", LearnedLexicon({"stoo-": 2.0})
            ),
        )
    )
    assert features["insult_density"] == features["second_person_density"] == 1 / 7
    assert (features["second_person_proximity"], features["addressed_share"]) == (
        1 / 4,
        1,
    )
    assert (features["capital_rate"], features["punctuation_rate"]) == (3 / 34, 2 / 34)
    assert (
        features["obfuscation_rate"],
        features["obfuscated_hits"],
        features["strongest_term"],
    ) == (2 / 7, 2, 2.0)


def test_german_article_die_is_not_flagged_as_threat():
    features = dict(
        zip(
            FEATURE_NAMES,
            extract_features(b"Hast du die Katze gesehen?", LearnedLexicon({})),
        )
    )
    assert (
        features["threat_density"]
        == features["flagged_words"]
        == features["second_person_proximity"]
        == 0
    )


def test_lexicon_includes_all_discriminative_terms(spark):
    words = [
        f"{chr(0x4E00 + index // 200)}{chr(0x4E00 + index % 200)}"
        for index in range(25_000)
    ]
    rows = [(doc_id, " ".join(words).encode(), 1, doc_id, 1.0) for doc_id in range(3)]
    assert set(
        learn_lexicons(create_local_table(spark, rows, FOLD_SAMPLE_SCHEMA))[
            -1
        ].strengths
    ) == set(words)


def reference_isotonic_fit(points):
    """Fit an isotonic regression to ordered ``(total, weight)`` points by pooling adjacent violators."""
    pools = []
    for total, weight in points:
        pools.append(np.array([total, weight, 1]))
        while (
            len(pools) > 1
            and pools[-2][0] / pools[-2][1] >= pools[-1][0] / pools[-1][1]
        ):
            pools.append(pools.pop() + pools.pop())
    return [total / weight for total, weight, size in pools for _ in range(int(size))]
