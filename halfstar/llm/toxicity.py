"""A toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration.

Some features use a lexicon learned from the labels. To avoid target leakage, these are computed out of
fold: the sample is split into folds, and each fold's features use a lexicon learned from the other
folds. One fold is held out from tree training and used for calibration. Every sampled document is
used, but each group of near-duplicates is assigned to a single fold and shares the weight of one document.
"""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain
from typing import Self

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    log,
    posexplode,
    sort_array,
    struct,
    when,
)

from halfstar.llm.corpus import select_document_texts, compute_text_metrics
from halfstar.llm.toxicity_features import (
    FEATURE_NAMES,
    STEM_SUFFIX,
    LearnedLexicon,
    extract_features,
    compute_minhash,
    terms_of,
    tokenize_words,
)
from halfstar.llm.training_sample import sample_labelled_documents
from halfstar.sources.scratch import materialize, release
from halfstar.sources.store import current, publish
from halfstar.sources.tables import create_local_table

FOLDS = 5
CALIBRATION_FOLD = 0
ROWS_PER_TASK = 10_000
FEATURES_SCHEMA = "features array<double>"

# Weights are quantized to multiples of a power of two, so floating-point sums are exact in any order.
WEIGHT_STEPS = 2**20


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. The model is fitted on at most ``max_rows`` labelled documents.

    A term is added to the lexicon if it occurs in at least ``min_support`` toxic documents and these account for at
    least ``min_precision`` of its occurrences, both weighted. All such terms are kept, so ``max_rows`` also bounds
    the lexicon size.
    """

    max_rows: int = 30_000
    min_support: int = 3
    min_precision: float = 0.8
    trees: int = 16
    depth: int = 3
    step_size: float = 0.3
    seed: int = 1


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted lexicon, tree ensemble and calibrator. Only ``base_rate`` is set if the training data lacks a class."""

    base_rate: float
    lexicon: LearnedLexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def save(self, spark: SparkSession, folder: str) -> None:
        """Publish the model as the new version of ``folder``."""
        with publish(
            spark, folder, base_rate=self.base_rate, has_trees=self.trees is not None
        ) as version:
            if self.trees is not None:
                terms = create_local_table(
                    spark,
                    self.lexicon.strengths.items(),
                    "term string, strength double",
                )
                version.write("lexicon", terms)
                self.trees.save(f"{version.path}/trees")
                self.calibration.save(f"{version.path}/calibration")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the latest model saved in ``folder``."""
        version = current(spark, folder)
        if not version.properties["has_trees"]:
            return cls(version.properties["base_rate"])
        return cls(
            version.properties["base_rate"],
            LearnedLexicon(dict(version.read("lexicon").collect())),
            GBTClassificationModel.load(f"{version.path}/trees"),
            IsotonicRegressionModel.load(f"{version.path}/calibration"),
        )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Fit a model that predicts ``labels`` (``doc_id``, ``label``) from the document texts.

    Null labels are ignored. If there are no toxic examples, every score is 0.
    """
    labelled = materialize(
        sample_labelled_documents(
            select_document_texts(docs), labels, settings.max_rows
        )
    )
    n_rows, n_toxic = labelled.agg(count("*"), count_if(col("label") == 1)).first()
    base_rate = n_toxic / (n_rows + 1)
    if n_toxic in (0, n_rows):
        return ToxicityModel(base_rate)

    sample = labelled.join(
        broadcast(materialize(assign_folds_by_group(labelled))), "doc_id"
    )
    *fold_lexicons, lexicon = learn_lexicons(sample, settings)
    features = compute_text_metrics(
        sample,
        lambda text, fold: (extract_features(text, fold_lexicons[fold]),),
        FEATURES_SCHEMA,
        "fold",
    )
    # Fix the partitioning and row order so that the trees do not depend on how the input was partitioned.
    repartitioned = (
        materialize(features)
        .repartition(1 + n_rows // ROWS_PER_TASK)
        .sortWithinPartitions("doc_id")
    )
    release(labelled)

    examples = _with_feature_vector(repartitioned)
    is_held_out = col("fold") == CALIBRATION_FOLD
    booster = GBTClassifier(
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.step_size,
        maxBins=128,
        seed=settings.seed,
    )
    trees = (
        booster.setMinInstancesPerNode(3)
        .setWeightCol("weight")
        .fit(examples.filter(~is_held_out))
    )
    return ToxicityModel(
        base_rate,
        lexicon,
        trees,
        _fit_calibrator(_with_raw_score(examples.filter(is_held_out), trees)),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the calibrated probability of label 1, based only on the full text.

    A null text is scored as empty. Rows with a null id are dropped and the rest are deduplicated by id.
    """
    texts = select_document_texts(docs)
    lexicon = model.lexicon
    if model.trees is None:
        return texts.select("doc_id", lit(model.base_rate).alias("score"))
    features = compute_text_metrics(
        texts, lambda text: (extract_features(text, lexicon),), FEATURES_SCHEMA
    )
    return model.calibration.transform(
        _with_raw_score(_with_feature_vector(features), model.trees)
    ).select("doc_id", "score")


def learn_lexicons(
    sample: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> list[LearnedLexicon]:
    """Return an out-of-fold lexicon for each ``fold``, followed by one learned from all folds.

    A term is counted once for each distinct word it matches in a document. Its strength
    is the smoothed log-odds that an occurrence is in a toxic document.
    """

    def count_terms(text: bytes) -> tuple[list[tuple[str, int]]]:
        return (
            list(
                Counter(
                    chain.from_iterable(map(terms_of, set(tokenize_words(text))))
                ).items()
            ),
        )

    def aggregate_term_stats(held_out_fold: int) -> Column:
        is_toxic, is_clean = (
            (col("fold") != held_out_fold) & (col("label") == label) for label in (1, 0)
        )
        weight = col("weight")
        toxic_count, clean_count = (
            F.sum(when(condition, weight * col("uses")).otherwise(0))
            for condition in (is_toxic, is_clean)
        )
        support = F.sum(when(is_toxic, weight))
        is_predictive = (support >= settings.min_support) & (
            toxic_count >= settings.min_precision * (toxic_count + clean_count)
        )
        return when(
            is_predictive,
            struct(
                log((toxic_count + 1) / (clean_count + 1)).alias("strength"),
                toxic_count.alias("uses"),
            ),
        )

    term_counts = compute_text_metrics(
        sample, count_terms, "terms array<struct<term: string, uses: int>>"
    )
    term_counts = term_counts.select("fold", "label", "weight", inline("terms"))
    term_stats = term_counts.groupBy("term").agg(
        array(*map(aggregate_term_stats, range(FOLDS + 1))).alias("evidence")
    )
    selected_terms = term_stats.filter(array_max("evidence.strength") > 0).collect()
    return [
        _build_lexicon(
            {term: by_fold[fold] for term, by_fold in selected_terms if by_fold[fold]}
        )
        for fold in range(FOLDS + 1)
    ]


def _build_lexicon(term_stats: Mapping[str, Row]) -> LearnedLexicon:
    """Build a lexicon, dropping stems dominated by a single word so that, e.g., "worthless" does not flag "work"."""
    dominated_stems = {
        stem
        for word in term_stats
        if not word.endswith(STEM_SUFFIX)
        for stem in terms_of(word)[1:]
        if stem in term_stats and 2 * term_stats[word].uses > term_stats[stem].uses
    }
    return LearnedLexicon(
        {
            term: stats.strength
            for term, stats in term_stats.items()
            if term not in dominated_stems
        }
    )


def assign_folds_by_group(sample: DataFrame) -> DataFrame:
    """Assign each ``doc_id`` a ``fold`` and ``weight``. Unweighted, rare words in duplicates would look predictive.

    Near-duplicate groups are stratified by whether they contain a toxic document and assigned round-robin,
    with the calibration fold last, so the trees are always trained on both classes.
    """
    hashed = materialize(
        compute_text_metrics(
            sample,
            lambda text: (compute_minhash(tokenize_words(text)),),
            "family bigint",
        )
    )
    groups = hashed.groupBy("family").agg(
        F.max("label").alias("label"), F.min("doc_id").alias("first")
    )
    groups_by_label = groups.groupBy("label").agg(
        sort_array(collect_list(struct("first", "family"))).alias("listed")
    )
    group_ranks = groups_by_label.select(
        posexplode("listed.family").alias("turn", "family")
    )
    weight = ceil(WEIGHT_STEPS / count("*")) / WEIGHT_STEPS
    group_weights = (
        hashed.groupBy("family", "label")
        .agg(weight.alias("weight"))
        .join(group_ranks, "family")
    )
    fold = (col("turn") + CALIBRATION_FOLD + 1) % FOLDS
    return hashed.join(broadcast(group_weights), ["family", "label"]).select(
        "doc_id", fold.alias("fold"), "weight"
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    metadata = {"ml_attr": {"num_attrs": len(FEATURE_NAMES)}}
    return df.withColumn("features", array_to_vector("features")).withMetadata(
        "features", metadata
    )


def _with_raw_score(examples: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(examples).withColumn(
        "raw_score", vector_to_array(col("probability"))[1]
    )


def _fit_calibrator(held_out: DataFrame) -> IsotonicRegressionModel:
    """Regress observed rates on raw scores. Anchor points at 0 and 1 define the curve outside the observed range."""
    rates = held_out.groupBy(F.round("raw_score", 3).alias("raw_score")).agg(
        (F.sum(col("weight") * col("label")) / F.sum("weight")).alias("label"),
        F.sum("weight").alias("weight"),
    )
    anchors = create_local_table(
        held_out.sparkSession, [(0.0, 0.0, 1.0), (1.0, 1.0, 1.0)], rates.schema.toDDL()
    )
    regression = IsotonicRegression(
        featuresCol="raw_score", weightCol="weight", predictionCol="score"
    )
    return regression.fit(rates.unionByName(anchors).repartition(1))
