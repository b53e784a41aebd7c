"""Predefined corpus queries, each a function of ``(spark, data_dir)``.

Each query applies one operator to a full table. Text and token id outputs are replaced with hashes
so that results can be compared cheaply across runs or engines. Where a query can be expressed in
SQL, the constant next to it holds the equivalent DuckDB query.
"""

import zlib
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    when,
)

from halfstar.llm.collocations import top_k_per_language, find_collocations
from halfstar.llm.corpus import read_table
from halfstar.llm.embedding_dedup import find_near_duplicate_vectors
from halfstar.llm.host_rules import evaluate_documents
from halfstar.llm.packing import pack_documents
from halfstar.llm.permutation_index import build_index, find_nearest_neighbours
from halfstar.llm.quality_model import fit_quality_model, score_quality
from halfstar.llm.secret_scan import BASE_RULES, find_secrets
from halfstar.llm.sentence_pieces import decode_documents, encode_documents
from halfstar.llm.simhash import find_near_duplicate_groups
from halfstar.llm.substring_dedup import find_repeats
from halfstar.llm.token_alignment import align_tokenizers
from halfstar.llm.token_files import read_token_files, write_token_files
from halfstar.llm.toxicity import fit_toxicity_model, score_toxicity
from halfstar.llm.training_sample import in_fold
from halfstar.sources.scratch import new_scratch_path

QUERY_STRIDE = 50
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files and read back each document's offset, token count and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), output_dir)

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            checksums = [
                zlib.crc32(ids.astype("<u4"))
                for ids in batch["ids"].to_numpy(zero_copy_only=False)
            ]
            yield batch.drop_columns(["ids"]).append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return read_token_files(spark, output_dir).mapInArrow(compute_checksums, schema)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in passages duplicated from earlier documents, and hash the remaining words."""
    deduplicated = find_repeats(read_table(spark, data_dir, "documents"))
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, CASE WHEN count(*) OVER onwards = 13 THEN string_agg(word, ' ') OVER onwards END AS passage
    FROM places WINDOW onwards AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
judged AS (SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS recurs FROM windows),
covered AS (
    SELECT *, bool_or(recurs) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with match counts and a hash for the three base rules."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences and a checksum of its token ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose id is a multiple of 50, with the measured recall."""
    embeddings = read_table(spark, data_dir, "embeddings")
    result = find_nearest_neighbours(
        build_index(embeddings), embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
    )
    return result.neighbours.withColumn("measured_recall", lit(result.recall))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the document-level and host-level rules."""
    evaluated = evaluate_documents(read_table(spark, data_dir, "documents"))
    base_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated.select(
        *base_cols,
        array_join("failed_rules", ",").alias("failed_rules"),
        "host_rate",
        "host_blocked",
    )


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with hashes of the token ids and the decoded text."""
    return decode_documents(
        encode_documents(read_table(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a quarter from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    model = fit_quality_model(
        docs,
        _read_labels(spark, data_dir, "quality").filter(~held_out),
        metadata=["n_chars"],
    )
    return _select_predictions(score_quality(docs, model), held_out, QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out a fifth from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = fit_toxicity_model(
        docs, _read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _select_predictions(
        score_toxicity(docs, model), held_out, TOXICITY_THRESHOLD
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's alignment between two tokenizers and the corpus frequency of its token pairs."""
    groups_hash = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    docs = read_table(spark, data_dir, "documents")
    aligned = align_tokenizers(
        docs, details=["groups"], stored_as={"groups": groups_hash}
    )
    return aligned.documents.withColumnRenamed("groups", "groups_sha256")


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigrams and trigrams per language, ranked by association score."""
    return top_k_per_language(
        find_collocations(read_table(spark, data_dir, "documents"))
    )


TOP_COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents),
places AS (SELECT lang, unnest(words) AS first, unnest(words[2:]) AS second, unnest(words[3:]) AS third FROM pieces),
counts AS (
    SELECT lang, phrase, count(*) AS f
    FROM (SELECT lang, unnest([first, first || ' ' || second, first || ' ' || second || ' ' || third]) AS phrase
          FROM places)
    WHERE phrase IS NOT NULL GROUP BY ALL),
candidates AS (
    SELECT lang, phrase, f AS a, string_split(phrase, ' ') AS words FROM counts WHERE f >= 10 AND len(words) > 1),
cuts AS (
    SELECT lang, phrase, a, k, array_to_string(words[:k], ' ') AS first, array_to_string(words[k + 1:], ' ') AS rest
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates)),
longer AS (
    SELECT lang, phrase, max(a) AS most FROM (SELECT lang, unnest([first, rest]) AS phrase, a FROM cuts) GROUP BY ALL),
scored AS (
    SELECT lang, phrase, a, l, r, (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts JOIN counts c1(lang, first, l) USING (lang, first) JOIN counts c2(lang, rest, r) USING (lang, rest)
    QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, count(*) AS n FROM places GROUP BY lang) USING (lang)
LEFT JOIN longer USING (lang, phrase) WHERE 100 * coalesce(most, 0) < 50 * a QUALIFY rank <= 2000"""


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and the smallest id in its group, with the measured recall."""
    duplicates = find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
    return duplicates.groups.withColumn("measured_recall", lit(duplicates.recall))


def _read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", col(column).alias("label")
    )


def _select_predictions(
    scores: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
