"""Deterministic, size-limited sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from halfstar.sources.scratch import materialize


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def sample_labelled_documents(
    texts: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` of ``texts`` by a hash of their id and attach each one's ``label``.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and conflicts resolve to 1.
    The ids are sampled first and then broadcast, so no text is shuffled.
    """
    label = col("label").cast("int")
    valid_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    matched_labels = valid_labels.join(texts.select("doc_id"), "doc_id", "left_semi")
    return texts.join(
        broadcast(
            materialize(matched_labels.orderBy(xxhash64("doc_id")).limit(max_rows))
        ),
        "doc_id",
    )
