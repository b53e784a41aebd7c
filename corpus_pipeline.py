"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last returns documents with its input columns. Rows with a null id are dropped,
rows are deduplicated by id, null text is treated as empty, and empty input produces empty output.
Texts are never truncated. Among duplicate documents or passages, the one with the smallest id is kept.
Extra columns may have any name and pass through unchanged, except that ``n_chars`` is updated when the text changes.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from halfstar.llm.corpus import read_table
from halfstar.llm.host_rules import drop_rejected
from halfstar.llm.packing import pack_documents
from halfstar.llm.secret_scan import mask_secrets
from halfstar.llm.simhash import drop_near_duplicates
from halfstar.llm.substring_dedup import remove_repeats
from halfstar.sources.scratch import materialize, release, temporary_tables
from halfstar.sources.store import Version, publish_if_changed
from halfstar.sources.text import fingerprint


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a blocked source."""
    return drop_rejected(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents that become empty."""
    return remove_repeats(docs)


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask passwords, keys and tokens."""
    return mask_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents, returning one row per segment with its token ids, checksum and sequence position."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", simhash_near_dedup),
    ("substring_dedup", substring_dedup),
    ("secret_scans", secret_scans),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory.

    Once a stage's result is materialized, its input and temporary tables are released.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with temporary_tables() as retain:
            previous_docs, docs = docs, retain(materialize(stage(spark, docs, sf_dir)))
        release(previous_docs)
    return docs


def run_resumable(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Run the pipeline like :func:`run`, but checkpoint each stage's result to ``<output_dir>/<stage>``.

    A rerun skips stages that already completed on the same input files, so an interrupted run resumes where it stopped.
    """
    docs = read_table(spark, sf_dir, "documents")
    source = fingerprint(spark, f"{sf_dir}/documents.parquet", ["*"])
    for name, stage in STAGES:
        version = publish_if_changed(
            spark,
            f"{output_dir}/{name}",
            partial(_write_stage, stage, docs, sf_dir),
            source=source,
        )
        docs = version.read("result")
        source = version.path
    return docs


def _write_stage(
    stage: Callable[..., DataFrame], docs: DataFrame, sf_dir: str, version: Version
) -> None:
    with temporary_tables():
        version.write("result", stage(version.spark, docs, sf_dir))
