"""Alignment of two tokenizers on a corpus, as needed to distil a model into one with another vocabulary.

Two token occurrences are linked if their byte spans overlap, and the token boundaries shared by both
tokenizers split a text into groups. Each block of documents is encoded and aligned once (see ``merge_path``).
Id pairs are pre-aggregated per block, so even a pair that occurs in every document produces only one row per
block. These partial counts are summed and joined back to the blocks; texts and links are never shuffled.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline

from halfstar.llm.byte_tokens import DEFAULT_BYTE_TOKENIZER, TokenizerPair, TokenBatch
from halfstar.llm.corpus import (
    select_document_texts,
    repartition_and_group,
    iter_text_blocks,
)
from halfstar.llm.merge_path import find_links
from halfstar.llm.parcels import (
    sizes_to_offsets,
    split_bytes,
    compress_integers,
    decompress_integers,
)
from halfstar.llm.sentence_pieces import DEFAULT_MODEL
from halfstar.llm.tokens import read_tokenizer_file
from halfstar.sources.scratch import materialize

BLOCK_BYTES = 2 * 1024**2
BLOCKS_PER_TASK = 32

COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
DETAIL_COLUMN_TYPES = {
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "links": "array<struct<a: int, b: int, group: int>>",
    "groups": "string",
}

# Separator after an id in ``groups``: within one side of a group, after its A side, after a group, after a text.
SEPARATORS = (",", "|", ";", "")

# Non-null only in the first row of each block. ``layout`` encodes the block's link counts per document and pair.
PAIR_COUNTS_TYPE = "struct<pairs: array<struct<a_id: int, b_id: int, holders: int>>, layout: array<binary>>"


@dataclass(frozen=True)
class Alignment:
    """The aligned ``documents`` and the linked ``pairs`` (``a_id``, ``b_id``, ``n_documents``, ``best``).

    ``n_documents`` is the pair's document frequency. ``best`` flags the most frequent pair for each
    ``a_id``, including ties.
    """

    documents: DataFrame
    pairs: DataFrame


def align_tokenizers(
    docs: DataFrame,
    a_path: str | None = None,
    b_path: str | None = None,
    details: Sequence[str] = tuple(DETAIL_COLUMN_TYPES),
    stored_as: Mapping[str, Column] | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> Alignment:
    """Align the byte-level tokenizer in ``a_path`` with the SentencePiece model in ``b_path`` on every document.

    Each document row has ``doc_id``, token, group and link counts (``COUNT_COLUMNS``), ``n_best`` (the number of links
    whose pair is ``best``), ``count_sum`` (``n_documents`` summed over its links) and the requested ``details``:

    - ``a_ids`` and ``b_ids``: the token ids of the text with a leading space added;
    - ``links``: the positions of both tokens and the index of their group, all zero-based;
    - ``groups``: the ids by group, formatted as ``a1,a2|b1;a3|b2,b3``.

    The detail columns are several times the size of the text. Use ``stored_as`` to replace them with derived
    expressions before they are materialized.

    A text gets no tokens and all-zero counts if it is null, empty or does not round-trip through both
    tokenizers. Rows with a null id are dropped and the rest are deduplicated by id, not by text.
    """
    vocabularies = read_tokenizer_file(
        a_path, DEFAULT_BYTE_TOKENIZER
    ), read_tokenizer_file(b_path, DEFAULT_MODEL)
    column_types = dict.fromkeys(["doc_id", *COUNT_COLUMNS], "bigint") | {
        name: DETAIL_COLUMN_TYPES[name] for name in details
    }
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in (column_types | {"tally": PAIR_COUNTS_TYPE}).items()
    )

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = TokenizerPair(*vocabularies)
        id_strings = pa.array(
            [
                f"{token_id}{sep}"
                for sep in SEPARATORS
                for token_id in range(tokenizers.n_ids)
            ]
        )
        for doc_ids, texts in iter_text_blocks(batches, block_bytes):
            block = _AlignedBlock(
                np.array(doc_ids), *tokenizers.encode(texts), id_strings
            )
            columns = [
                block.doc_ids,
                *block.counts(),
                *(getattr(block, name)() for name in details),
                block.tally(),
            ]
            yield pa.record_batch(columns, names=[*column_types, "tally"])

    aligned = materialize(
        select_document_texts(docs)
        .mapInArrow(align_partition, schema)
        .withColumns(dict(stored_as or {}))
    )
    pairs, doc_stats = _count_pairs(
        aligned.select(col("doc_id").alias("block"), "tally.*")
    )
    documents = aligned.join(doc_stats, "doc_id").select(
        "doc_id", *COUNT_COLUMNS, "n_best", "count_sum", *details
    )
    return Alignment(documents, pairs)


def _count_pairs(block_counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the global pair counts and each document's ``n_best`` and ``count_sum``."""
    block_pairs = block_counts.select("block", inline("pairs"))
    counts = block_pairs.groupBy("a_id", "b_id").agg(
        F.sum("holders").alias("n_documents")
    )
    # Each window partition is bounded by the size of B's vocabulary.
    max_count = F.max("n_documents").over(Window.partitionBy("a_id"))
    pairs = materialize(counts.withColumn("best", col("n_documents") == max_count))

    layouts = block_counts.select("block", "layout").filter(col("layout").isNotNull())
    pair_stats = block_pairs.drop("holders").join(pairs, ["a_id", "b_id"])
    n_tasks = 1 + layouts.count() // BLOCKS_PER_TASK
    layouts, pair_stats = (
        repartition_and_group(df, n_tasks, "block") for df in (layouts, pair_stats)
    )
    return pairs, layouts.cogroup(pair_stats).applyInArrow(
        _aggregate_link_counts, "doc_id bigint, n_best bigint, count_sum bigint"
    )


def _aggregate_link_counts(block: pa.Table, answers: pa.Table) -> pa.Table:
    doc_ids, offsets, index_deltas, link_counts = (
        decompress_integers(part.as_py(), np.int64) for part in block["layout"][0]
    )
    answers, pair_indices = (
        answers.sort_by([("a_id", "ascending"), ("b_id", "ascending")]),
        index_deltas.cumsum(),
    )

    def sum_per_document(column: str) -> np.ndarray:
        return np.diff(
            np.append(
                0, (answers[column].to_numpy()[pair_indices] * link_counts).cumsum()
            )[offsets]
        )

    return pa.table(
        {
            "doc_id": doc_ids,
            "n_best": sum_per_document("best"),
            "count_sum": sum_per_document("n_documents"),
        }
    )


class _AlignedBlock:
    """Token links for a block of documents. Every text ends on a shared token boundary, so no link or group spans two."""

    def __init__(
        self, doc_ids: np.ndarray, a: TokenBatch, b: TokenBatch, id_strings: pa.Array
    ) -> None:
        self.doc_ids, self._a, self._b = doc_ids, a, b
        self._written_ids = id_strings
        self._n_ids = len(id_strings) // len(SEPARATORS)
        self._links = find_links(a.ends, b.ends)
        self._last_links = np.flatnonzero(np.diff(self._links.group, append=-1))
        self._link_bounds = np.searchsorted(self._links.a, a.bounds)
        self._group_bounds = np.searchsorted(self._last_links, self._link_bounds)

    def counts(self) -> list[np.ndarray]:
        offset_arrays = (
            self._a.bounds,
            self._b.bounds,
            self._group_bounds,
            self._link_bounds,
        )
        return [np.diff(offsets).astype(np.int64) for offsets in offset_arrays]

    def a_ids(self) -> pa.Array:
        return pa.ListArray.from_arrays(self._a.bounds, self._a.ids)

    def b_ids(self) -> pa.Array:
        return pa.ListArray.from_arrays(self._b.bounds, self._b.ids)

    def links(self) -> pa.Array:
        doc_indices = self._link_owners()
        offset_arrays = (self._a.bounds, self._b.bounds, self._group_bounds)
        positions = [
            (indices - offsets[doc_indices]).astype(np.int32)
            for indices, offsets in zip(self._links, offset_arrays)
        ]
        return pa.ListArray.from_arrays(
            self._link_bounds,
            pa.StructArray.from_arrays(positions, self._links._fields),
        )

    def groups(self) -> pa.Array:
        sizes = [
            np.diff(side[self._last_links], prepend=-1)
            for side in (self._links.a, self._links.b)
        ]
        side_sizes = np.stack(sizes, axis=1).ravel()
        is_a = np.repeat(np.tile([True, False], len(self._last_links)), side_sizes)
        string_indices = np.empty(len(is_a), np.int32)
        string_indices[is_a], string_indices[~is_a] = self._a.ids, self._b.ids
        # Adding ``_n_ids`` to an index selects the same id followed by the next entry of ``SEPARATORS``.
        side_ends = side_sizes.cumsum() - 1
        doc_offsets = self._a.bounds + self._b.bounds
        for end_positions in (
            side_ends,
            side_ends[1::2],
            doc_offsets[doc_offsets > 0] - 1,
        ):
            string_indices[end_positions] += self._n_ids
        _, offsets, data = self._written_ids.take(string_indices).buffers()
        return split_bytes(data, np.frombuffer(offsets, np.int32)[doc_offsets]).view(
            pa.string()
        )

    def tally(self) -> pa.Array:
        n_pairs = self._n_ids**2
        pair_keys = (
            self._a.ids[self._links.a].astype(np.int64) * self._n_ids
            + self._b.ids[self._links.b]
        )
        doc_pair_keys, link_counts = np.unique(
            self._link_owners() * n_pairs + pair_keys, return_counts=True
        )
        pairs, pair_indices, doc_counts = np.unique(
            doc_pair_keys % n_pairs, return_inverse=True, return_counts=True
        )
        offsets = np.searchsorted(
            doc_pair_keys, np.arange(len(self.doc_ids) + 1) * n_pairs
        )
        layout = [
            compress_integers(part)
            for part in (
                self.doc_ids,
                offsets,
                np.diff(pair_indices, prepend=0),
                link_counts,
            )
        ]
        fields = [
            values.astype(np.int32)
            for values in (*np.divmod(pairs, self._n_ids), doc_counts)
        ]
        entries = pa.StructArray.from_arrays(fields, ["a_id", "b_id", "holders"])
        parts = [
            pa.ListArray.from_arrays([0, len(entries)], entries),
            pa.array([layout]),
        ]
        pair_counts = pa.StructArray.from_arrays(parts, ["pairs", "layout"])
        return pa.concat_arrays(
            [pair_counts, pa.nulls(len(self.doc_ids) - 1, pair_counts.type)]
        )

    def _link_owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.doc_ids)), np.diff(self._link_bounds))
