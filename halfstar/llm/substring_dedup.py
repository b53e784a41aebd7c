"""Exact substring deduplication across documents using sharded Aho-Corasick automata.

Window hashes identify candidate duplicate passages, whose text is then read from the earlier document.
Matching the whole corpus against every passage would take quadratic time, so the automata are sharded
with the documents: each shard builds an automaton from its own candidate passages and scans all its
documents with it. Only exact word-for-word matches are removed, never a hash match alone.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import chain, compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    struct,
    when,
)

from halfstar.llm.corpus import (
    SHUFFLE_CLEANUP_CONFIG,
    make_batch_builder,
    select_document_texts,
    compute_text_metrics,
    deduplicate_by_key,
    batch_by_size,
    iter_text_blocks,
    with_text,
)
from halfstar.llm.lookups import salted_join
from halfstar.llm.recurring_passages import TILE_WORDS, Exchange, find_recurring_spans
from halfstar.session import default_settings
from halfstar.sources.scratch import materialize

WINDOW_WORDS = 13
SHARD_BYTES = 256 * 1024
AUTOMATON_BYTES = 1024**2

WORD_WITH_TRAILING_SPACE = re.compile(rb"\S+\s*")
RESULT_SCHEMA = "doc_id bigint, text string, n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>"


def find_repeats(
    docs: DataFrame, window_words: int = WINDOW_WORDS, exchange: Exchange = Exchange()
) -> DataFrame:
    """Return one row per document with ``doc_id``, deduplicated ``text``, ``n_words``, ``n_removed`` and ``removed``.

    A word is removed if it is part of ``window_words`` consecutive words that also appear in an input
    document with a smaller id. Words are split on ASCII whitespace and compared exactly. ``removed``
    lists half-open ranges of word positions. Retained words keep their trailing whitespace. Repeats
    within a single document and texts shorter than one window are preserved. Null text becomes an
    empty string. Rows with a null id are dropped and the rest are deduplicated by id.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    texts = select_document_texts(docs)
    with default_settings(docs.sparkSession, SHUFFLE_CLEANUP_CONFIG):
        # Sort so that a retried task produces the same blocks.
        spans = materialize(
            find_recurring_spans(
                texts.sortWithinPartitions("doc_id"), window_words, exchange
            )
        )
    spans_with_words = salted_join(
        spans,
        extract_source_tiles(texts, spans, window_words),
        ["source_id", "tile"],
        spread_by="doc_id",
    )
    prefix = call_function(
        "substring_index", "words", lit(" "), col("first") + col("length")
    )
    passage = call_function("substring_index", prefix, lit(" "), -col("length")).cast(
        "binary"
    )
    entry = struct(passage.alias("passage"), "source_id")
    candidates = spans_with_words.groupBy("doc_id").agg(
        collect_list(entry).alias("passages")
    )
    to_batch = make_batch_builder(RESULT_SCHEMA)

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in iter_text_blocks(batches, SHARD_BYTES):
            yield to_batch(_deduplicate_shard(*shard))

    return texts.join(candidates, "doc_id", "left").mapInArrow(
        deduplicate_partition, RESULT_SCHEMA
    )


def remove_repeats(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Remove the duplicate passages identified by ``find_repeats``, preserving all columns.

    Documents with all words removed are dropped. Documents with no words removed are unchanged.
    """
    docs = deduplicate_by_key(docs)
    changes = materialize(
        find_repeats(docs, window_words).filter(col("n_removed") > 0).drop("removed")
    )
    joined = docs.select("doc_id", struct("*").alias("document")).join(
        changes, "doc_id", "left"
    )
    document = col("document")
    is_unchanged = col("n_removed").isNull()
    cleaned = when(is_unchanged, document).otherwise(
        with_text(document, col("text"), docs.columns)
    )
    retained = joined.filter(is_unchanged | (col("n_removed") < col("n_words")))
    return retained.select(cleaned.alias("document")).select("document.*")


def extract_source_tiles(
    texts: DataFrame, spans: DataFrame, window_words: int
) -> DataFrame:
    """Return ``source_id``, ``tile`` and the space-joined ``words`` of all windows starting in each tile of ``spans``.

    A document's tiles are at most slightly larger than its text, regardless of how many spans reference it.
    """

    def slice_tiles(text: bytes, tiles: list[int]) -> tuple[list[bytes]]:
        words = text.split()
        slice_length = TILE_WORDS + window_words - 1
        return (
            [
                b" ".join(words[tile * TILE_WORDS : tile * TILE_WORDS + slice_length])
                for tile in tiles
            ],
        )

    referenced_tiles = spans.groupBy(col("source_id").alias("doc_id")).agg(
        collect_set("tile").alias("tile")
    )
    tile_texts = compute_text_metrics(
        texts.join(materialize(referenced_tiles), "doc_id"),
        slice_tiles,
        "words array<string>",
        "tile",
    )
    return tile_texts.select(
        col("doc_id").alias("source_id"), inline(arrays_zip("tile", "words"))
    )


def _deduplicate_shard(
    doc_ids: Sequence[int], texts: Sequence[bytes], passages: Sequence[list | None]
) -> Iterator[tuple]:
    words_by_doc = [text.split() for text in texts]
    search_texts = [_to_delimited_string(b" ".join(words)) for words in words_by_doc]
    removal_masks = [np.zeros(len(words), bool) for words in words_by_doc]
    for automaton in _build_automata(chain.from_iterable(filter(None, passages))):
        for doc_id, search_text, mask in zip(doc_ids, search_texts, removal_masks):
            matches = [
                (end, length)
                for end, (source_id, length) in automaton.iter(search_text)
                if source_id < doc_id
            ]
            if matches:
                ends, lengths = zip(*matches)
                space_offsets = np.flatnonzero(
                    np.frombuffer(search_text.encode("latin-1"), np.uint8) == ord(" ")
                )
                for stop, length in zip(np.searchsorted(space_offsets, ends), lengths):
                    mask[stop - length : stop] = True
    for doc_id, text, mask in zip(doc_ids, texts, removal_masks):
        yield doc_id, *_remove_covered_words(text, mask)


def _build_automata(passages: Iterator[dict]) -> Iterator[ahocorasick.Automaton]:
    """Yield size-bounded automata that map each passage to its smallest known source id and its word count."""
    min_source_ids: dict[bytes, int] = {}
    for entry in passages:
        min_source_ids[entry["passage"]] = min(
            entry["source_id"], min_source_ids.get(entry["passage"], entry["source_id"])
        )
    for batch in batch_by_size(min_source_ids, len, AUTOMATON_BYTES):
        automaton = ahocorasick.Automaton()
        for passage in batch:
            automaton.add_word(
                _to_delimited_string(passage),
                (min_source_ids[passage], passage.count(b" ") + 1),
            )
        automaton.make_automaton()
        yield automaton


def _to_delimited_string(words: bytes) -> str:
    """Decode space-joined words with one character per byte, and pad with spaces so that only whole words match."""
    return f" {words.decode('latin-1')} "


def _remove_covered_words(
    text: bytes, removal_mask: np.ndarray
) -> tuple[bytes, int, int, list[tuple[int, int]]]:
    if not removal_mask.any():
        return text, len(removal_mask), 0, []
    boundaries = np.flatnonzero(
        np.diff(removal_mask, prepend=False, append=False)
    ).tolist()
    retained_text = b"".join(
        compress(WORD_WITH_TRAILING_SPACE.findall(text), (~removal_mask).tolist())
    )
    return (
        retained_text.rstrip(),
        len(removal_mask),
        int(removal_mask.sum()),
        list(zip(boundaries[::2], boundaries[1::2])),
    )
