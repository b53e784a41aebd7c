"""Document quality classifier: a factorisation machine over hashed words, structural statistics and metadata.

Each feature has a linear weight and a latent vector, and each pair of features contributes the dot
product of their vectors. The pairwise sum equals half of (the square of the sum minus the sum of the
squares), so scoring a document takes time linear in its number of features.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from operator import eq
from typing import Self
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from halfstar.llm.corpus import select_document_texts, compute_text_metrics
from halfstar.llm.training_sample import sample_labelled_documents
from halfstar.sources.store import current, publish
from halfstar.sources.tables import create_local_table

# The fraction of a text in each of these character classes is used as a feature.
CHARACTER_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"#*$%&|<>{}[]=_~^\\",
    b"\n",
)
WORD_STRIP_CHARS = b".,;:!?\"'()"
SENTENCE_END = re.compile(rb"[.!?]\s*$")
MAX_Z_SCORE = 5.0


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. At most ``max_rows`` labelled documents are used, which bounds memory usage."""

    max_rows: int = 12_000
    word_buckets: int = 2**15
    rank: int = 8
    steps: int = 600
    batch_rows: int = 64
    learning_rate: float = 0.1
    penalty: float = 1e-3
    seed: int = 1


@dataclass
class FactorisationMachine:
    """Linear weights and latent vectors, with the word buckets first and the dense features after them."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margins(
        self, features: np.ndarray, values: np.ndarray, row_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the logit and the weighted sum of latent vectors for the sparse rows starting at ``row_offsets``."""
        terms = self.vectors[features] * values[:, None]
        sums = np.add.reduceat(terms, row_offsets)
        unary_terms = np.add.reduceat(
            self.weights[features] * values - np.einsum("ij,ij->i", terms, terms) / 2,
            row_offsets,
        )
        return self.bias + unary_terms + np.einsum("ij,ij->i", sums, sums) / 2, sums


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine, its dense feature scaling and the names of its numeric metadata columns."""

    machine: FactorisationMachine
    word_buckets: int
    centre: np.ndarray
    spread: np.ndarray
    metadata: tuple[str, ...]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Publish the model as a new version in ``folder``."""
        machine = self.machine
        features = zip(
            range(len(machine.weights)),
            machine.weights.tolist(),
            machine.vectors.tolist(),
        )
        properties = {"word_buckets": self.word_buckets, "metadata": self.metadata}
        with publish(spark, folder, bias=float(machine.bias), **properties) as version:
            version.write(
                "features",
                create_local_table(
                    spark, features, "feature int, weight double, vector array<double>"
                ),
            )
            version.write_values(
                "scaling", centre=self.centre.tolist(), spread=self.spread.tolist()
            )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the latest model version from ``folder``."""
        version = current(spark, folder)
        properties = version.properties
        scaling = version.read_values("scaling")
        features = version.read("features").toArrow().sort_by("feature")
        weights = features["weight"].to_numpy()
        vectors = np.vstack(features["vector"].to_numpy())
        machine = FactorisationMachine(properties["bias"], weights, vectors)
        centre = np.array(scaling["centre"])
        spread = np.array(scaling["spread"])
        return cls(
            machine,
            properties["word_buckets"],
            centre,
            spread,
            tuple(properties["metadata"]),
        )

    def sparse_rows(
        self, doc_features: Sequence[tuple[np.ndarray, np.ndarray]]
    ) -> tuple[np.ndarray, ...]:
        """Return CSR-style feature indices, values and row offsets. Each document's word features are L2-normalised."""
        dense_indices = self.word_buckets + np.arange(len(self.centre))
        features, values = [], []
        for buckets, dense in doc_features:
            scaled = np.clip(
                (dense - self.centre) / self.spread, -MAX_Z_SCORE, MAX_Z_SCORE
            )
            features.append(np.concatenate([buckets, dense_indices]))
            values.append(
                np.concatenate(
                    [np.full(len(buckets), 1 / math.sqrt(len(buckets) or 1)), scaled]
                )
            )
        return (
            np.concatenate(features),
            np.concatenate(values),
            np.cumsum([0, *map(len, features[:-1])]),
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    training: TrainingSettings = TrainingSettings(),
) -> QualityModel:
    """Fit a model that predicts ``labels`` (``doc_id``, ``label``) from the text and numeric ``metadata`` columns.

    Null labels are ignored. If there are no labelled documents, the model scores every document 0.5.
    """
    sample = sample_labelled_documents(
        _select_model_inputs(docs, metadata), labels, training.max_rows
    )
    features_df = compute_text_metrics(
        sample,
        lambda text, values: _describe(text, values, training.word_buckets),
        "buckets array<int>, dense array<double>",
        "metadata",
    )
    table = (
        features_df.select("doc_id", "label", "buckets", "dense")
        .toArrow()
        .sort_by("doc_id")
    )

    n_dense = len(_describe(b"", [0.0] * len(metadata), 1)[1])
    dense = (
        np.vstack(table["dense"].to_numpy()) if len(table) else np.zeros((1, n_dense))
    )
    n_features = training.word_buckets + n_dense
    machine = FactorisationMachine(
        0.0, np.zeros(n_features), np.zeros((n_features, training.rank))
    )
    model = QualityModel(
        machine,
        training.word_buckets,
        dense.mean(axis=0),
        dense.std(axis=0) + 0.01,
        tuple(metadata),
    )
    if len(table):
        _fit_adagrad(model, table, training)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the predicted probability of label 1, for each document.

    Null text is treated as empty, and null or non-finite metadata as zero. Rows with a null id are
    dropped and ids are deduplicated.
    """

    def predict_probability(text: bytes, metadata: list[float]) -> tuple[float]:
        logits, _ = model.machine.margins(
            *model.sparse_rows([_describe(text, metadata, model.word_buckets)])
        )
        return (_sigmoid(logits).item(),)

    return compute_text_metrics(
        _select_model_inputs(docs, model.metadata),
        predict_probability,
        "score double",
        "metadata",
    ).drop("metadata")


def _select_model_inputs(docs: DataFrame, metadata: Sequence[str]) -> DataFrame:
    values = array(*(col(name).cast("double") for name in metadata)).cast(
        "array<double>"
    )
    return select_document_texts(docs, *metadata).select(
        "doc_id", "text", values.alias("metadata")
    )


def _describe(
    text: bytes, metadata: list[float | None], word_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Extract a document's features: the hash buckets of its distinct words and its dense feature vector."""
    words = text.lower().translate(None, WORD_STRIP_CHARS).split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    unique_words = set(words)
    n_words = len(words) or 1
    n_lines = len(lines) or 1
    ratios = [
        *(
            (len(text) - len(text.translate(None, chars))) / (len(text) or 1)
            for chars in CHARACTER_CLASSES
        ),
        1 - len(unique_words) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        (len(words[2:]) - len(set(zip(words, words[1:], words[2:])))) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        sum(1 for line in lines if not SENTENCE_END.search(line[-4:])) / n_lines,
    ]
    length_stats = [len(words), len(words) / n_lines, sum(map(len, words)) / n_words]
    numeric_features = np.nan_to_num(
        np.array([*length_stats, *metadata], float), posinf=0, neginf=0
    )
    buckets = np.unique(
        np.fromiter(map(crc32, unique_words), np.int64, len(unique_words))
        % word_buckets
    ).astype(np.int32)
    return buckets, np.concatenate([np.sqrt(ratios), np.arcsinh(numeric_features)])


def _fit_adagrad(
    model: QualityModel, sample: pa.Table, training: TrainingSettings
) -> None:
    """Train the model in place, minimising the L2-regularised logistic loss with mini-batch AdaGrad."""
    machine = model.machine
    rng = np.random.default_rng(training.seed)
    rows = list(zip(sample["buckets"].to_numpy(), sample["dense"].to_numpy()))
    labels = sample["label"].to_numpy()
    machine.bias = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    machine.vectors = rng.normal(0, 0.01, machine.vectors.shape)
    squared_grad_sum = np.ones((len(machine.weights), 1 + training.rank))
    for _ in range(training.steps):
        batch = rng.integers(len(rows), size=training.batch_rows)
        features, values, row_offsets = model.sparse_rows([rows[row] for row in batch])
        logits, sums = machine.margins(features, values, row_offsets)
        errors = _sigmoid(logits) - labels[batch]

        row_indices = np.repeat(
            np.arange(len(batch)), np.diff(row_offsets, append=len(features))
        )
        sums_excluding_self = (
            sums[row_indices] - machine.vectors[features] * values[:, None]
        )
        partials = (errors[row_indices] * values) * np.vstack(
            [np.ones(len(features)), sums_excluding_self.T]
        )
        active_features, inverse = np.unique(features, return_inverse=True)
        params = np.column_stack(
            [machine.weights[active_features], machine.vectors[active_features]]
        )
        gradient = np.column_stack(
            [np.bincount(inverse, partial) for partial in partials]
        )
        gradient += training.penalty * len(batch) * params

        squared_grad_sum[active_features] += gradient**2
        updated = params - training.learning_rate * gradient / np.sqrt(
            squared_grad_sum[active_features]
        )
        machine.weights[active_features], machine.vectors[active_features] = (
            updated[:, 0],
            updated[:, 1:],
        )
        machine.bias -= training.learning_rate * errors.mean()


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
