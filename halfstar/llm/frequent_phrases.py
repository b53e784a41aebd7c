"""Exact frequent phrase counts, using the two-pass algorithm of Savasere, Omiecinski and Navathe (SON).

A phrase with ``min_count`` occurrences in the corpus has at least ``min_count / n_shards`` in some
shard. The first pass therefore mines each shard at that lower support threshold, and the second counts
the union of the candidates across all documents, comparing actual words rather than hashes.

Support is an absolute count, so many shards would lower it to one and prune nothing. The number of
shards therefore stays small at any corpus size, and each is mined by many tasks: its document blocks
shuffle phrase hashes into buckets, and each bucket mines its slice of every shard in turn. A hash
collision can only add a candidate. The candidate set is never collected; each block receives a mask of
which of its own phrases are candidates. However frequent a phrase is, a block emits only a few hashes
and one count for it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64
from xxhash import xxh3_64_intdigest

from halfstar.llm.corpus import (
    ITEM_OVERHEAD,
    select_document_texts,
    repartition_and_group,
    to_utf8_bytes,
)
from halfstar.llm.parcels import (
    sizes_to_offsets,
    split_bytes,
    compress_strings,
    decompress_strings,
)

MIN_COUNT = 10
MAX_WORDS = 3
N_SHARDS = 3
BLOCK_BYTES = 6 * 1024**2
BLOCKS_PER_BUCKET = 2

UNKNOWN_LANGUAGE = "und"

# Both sets separate words. Phrase delimiters also end a text segment, and phrases never span segments.
WORD_DELIMITERS = b" \t"
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

# Phrases are serialized with a prefix of their language and this byte, which never occurs in UTF-8.
LANGUAGE_TERMINATOR = b"\xfe"

LETTER, GAP, BREAK = range(3)
BYTE_CLASSES = bytes(
    GAP if byte in WORD_DELIMITERS else BREAK if byte in PHRASE_DELIMITERS else LETTER
    for byte in range(256)
)

# An odd multiplier, 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

HASHES_SCHEMA = "block bigint, bucket bigint, hashes array<int>"
MARKS_SCHEMA = "block bigint, bucket bigint, marks binary"
COUNTS_SCHEMA = "bucket bigint, phrases binary, counts array<int>"


def find_frequent_phrases(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    n_shards: int = N_SHARDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``lang``, ``phrase`` and ``count`` for phrases of up to ``max_words`` words seen at least ``min_count`` times.

    Texts are lower-cased (ASCII only) and split into segments at ``PHRASE_DELIMITERS``. A phrase is a
    sequence of consecutive words in one segment, joined by spaces; overlapping occurrences all count. The
    empty phrase occurs at every word, so its count is the language's total word count. Results do not
    depend on ``n_shards`` or ``block_bytes``.

    A null text is treated as empty and a null ``lang`` as ``und``. Rows with a null id are ignored and
    duplicate ids count once, but identical texts with different ids each count.
    """
    if min(min_count, max_words, n_shards) < 1:
        raise ValueError("min_count, max_words and n_shards must be positive")
    lang = to_utf8_bytes(
        coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
    ).alias("lang")
    texts = select_document_texts(docs, "lang")
    total_bytes = texts.agg(F.sum(octet_length("text") + ITEM_OVERHEAD)).first()[0] or 1
    n_blocks = n_shards * math.ceil(total_bytes / block_bytes / n_shards)
    miner = PhraseMiner(
        min_count,
        max_words,
        n_shards,
        n_buckets=math.ceil(n_blocks / BLOCKS_PER_BUCKET),
    )

    blocks = texts.select(
        pmod(xxhash64("doc_id"), n_blocks).alias("block"), lang, "text"
    )
    hashes = repartition_and_group(blocks, n_blocks, "block").applyInArrow(
        lambda block: miner.send_hashes(block), HASHES_SCHEMA
    )
    buckets = repartition_and_group(hashes, miner.n_buckets, "bucket")
    candidate_masks = buckets.applyInArrow(
        lambda bucket: miner.mark_candidates(bucket), MARKS_SCHEMA
    )

    blocks_with_masks = repartition_and_group(blocks, n_blocks, "block").cogroup(
        repartition_and_group(candidate_masks, n_blocks, "block")
    )
    counts = blocks_with_masks.applyInArrow(
        lambda block, masks: miner.count_candidates(block, masks), COUNTS_SCHEMA
    )
    buckets = repartition_and_group(counts, miner.n_buckets, "bucket")
    return buckets.applyInArrow(
        lambda bucket: miner.add_up(bucket), "lang string, phrase string, count bigint"
    )


@dataclass(frozen=True)
class PhraseMiner:
    """The four mining stages, each applied to one block or bucket. A block belongs to shard ``block % n_shards``."""

    min_count: int
    max_words: int
    n_shards: int
    n_buckets: int

    @property
    def local_support(self) -> int:
        """The per-shard support threshold, which every frequent phrase reaches in at least one shard."""
        return math.ceil(self.min_count / self.n_shards)

    def send_hashes(self, block: pa.Table) -> pa.Table:
        """Return one row per bucket with the block's phrase hashes, repeated per occurrence up to the local support."""
        keys = _PhraseOccurrences(block, self).sent_keys()
        buckets, offsets = _find_runs(keys >> 32)
        hashes = pa.ListArray.from_arrays(offsets, keys.astype(np.int32))
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(buckets)),
                "bucket": buckets,
                "hashes": hashes,
            }
        )

    def mark_candidates(self, bucket: pa.Table) -> pa.Table:
        """Mine each shard and return a mask per block, with one byte per hash flagging those frequent in any shard."""
        shards = bucket["block"].to_numpy() % self.n_shards
        hashes = bucket["hashes"].combine_chunks()
        candidates = np.concatenate(
            [
                self._mine(hashes.filter(shards == shard))
                for shard in range(self.n_shards)
            ]
        )
        mask = (
            pc.is_in(hashes.values, pa.array(candidates))
            .to_numpy(zero_copy_only=False)
            .tobytes()
        )
        return bucket.select(["block", "bucket"]).append_column(
            "marks", split_bytes(mask, hashes.offsets.to_numpy())
        )

    def count_candidates(self, block: pa.Table, masks: pa.Table) -> pa.Table:
        """Return one row per bucket with the block's candidate phrases and their exact counts in the block."""
        is_candidate = np.frombuffer(
            b"".join(masks.sort_by("bucket")["marks"].to_numpy()), bool
        )
        if not is_candidate.any():
            return pa.table({})
        occurrences = _PhraseOccurrences(block, self)
        phrase_counts = pa.concat_tables(
            occurrences.count(occurrences.sent_keys()[is_candidate])
        ).sort_by("bucket")
        buckets, offsets = _find_runs(phrase_counts["bucket"].to_numpy())
        phrases = [
            compress_strings(chunk)
            for chunk in np.split(phrase_counts["phrase"].to_numpy(), offsets[1:-1])
        ]
        counts = pa.ListArray.from_arrays(
            offsets, phrase_counts["count"].to_numpy().astype(np.int32)
        )
        return pa.table({"bucket": buckets, "phrases": phrases, "counts": counts})

    def add_up(self, bucket: pa.Table) -> pa.Table:
        """Sum one bucket's candidate counts across blocks and return the phrases that reach ``min_count``."""
        phrases = pa.chunked_array(
            [decompress_strings(payload) for payload in bucket["phrases"].to_numpy()],
            pa.binary(),
        )
        partial_counts = pa.table(
            {"phrase": phrases, "count": pc.list_flatten(bucket["counts"])}
        )
        totals = partial_counts.group_by("phrase", use_threads=False).aggregate(
            [("count", "sum")]
        )
        frequent = totals.filter(pc.greater_equal(totals["count_sum"], self.min_count))
        parts = pc.split_pattern(frequent["phrase"], LANGUAGE_TERMINATOR)
        lang, phrase = (
            pc.list_element(parts, index).cast(pa.string()) for index in (0, 1)
        )
        return pa.table(
            {"lang": lang, "phrase": phrase, "count": frequent["count_sum"]}
        )

    def _mine(self, shard: pa.ListArray) -> np.ndarray:
        hashes, counts = np.unique(shard.flatten().to_numpy(), return_counts=True)
        return hashes[counts >= self.local_support]


class _PhraseOccurrences:
    """All phrase occurrences in a block, enumerated by length starting from the empty phrase.

    A phrase's key holds its bucket in the high 32 bits and its hash in the low 32 bits.
    """

    def __init__(self, block: pa.Table, miner: PhraseMiner) -> None:
        texts = block["text"].to_numpy()
        data = b"\n".join(texts).lower()
        byte_classes = np.frombuffer(data.translate(BYTE_CLASSES), np.uint8)
        starts, stops = (
            np.flatnonzero(np.diff(byte_classes == LETTER, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        n_words = np.diff(
            np.searchsorted(starts, sizes_to_offsets([len(text) + 1 for text in texts]))
        )
        self._miner = miner
        self._words = split_bytes(
            data.translate(None, WORD_DELIMITERS + PHRASE_DELIMITERS),
            sizes_to_offsets(stops - starts),
        ).dictionary_encode()
        self._languages = (
            block["lang"]
            .combine_chunks()
            .dictionary_encode()
            .take(np.arange(len(texts)).repeat(n_words))
        )
        self._pieces = np.searchsorted(
            np.flatnonzero(byte_classes == BREAK), starts
        ).astype(np.int32)

    def sent_keys(self) -> np.ndarray:
        """Return the keys in ascending order, each repeated at most ``local_support`` times."""
        keys = np.concatenate([keys for _, keys in self._by_length()])
        support = self._miner.local_support
        keys.sort()
        return np.append(
            keys[:support], keys[support:][keys[support:] != keys[:-support]]
        )

    def count(self, candidate_keys: np.ndarray) -> Iterator[pa.Table]:
        """Yield ``bucket``, ``phrase`` and ``count`` for the given keys, grouping by words to resolve hash collisions."""
        for length, (positions, keys) in enumerate(self._by_length()):
            is_candidate = pc.is_in(pa.array(keys), pa.array(candidate_keys)).to_numpy(
                zero_copy_only=False
            )
            positions = positions[is_candidate]
            word_ids = {
                f"word_{offset}": self._words.indices.take(positions + offset)
                for offset in range(length)
            }
            matches = pa.table(
                {
                    "bucket": keys[is_candidate] >> 32,
                    "lang": self._languages.indices.take(positions),
                    **word_ids,
                }
            )
            matches = matches.group_by(
                matches.column_names, use_threads=False
            ).aggregate([([], "count_all")])
            words = [
                self._words.dictionary.take(matches[name]) for name in word_ids
            ] or [b""]
            lang = self._languages.dictionary.take(matches["lang"])
            phrase = pc.binary_join_element_wise(
                lang, pc.binary_join_element_wise(*words, b" "), LANGUAGE_TERMINATOR
            )
            yield pa.table(
                {
                    "bucket": matches["bucket"],
                    "phrase": phrase,
                    "count": matches["count_all"],
                }
            )

    def _by_length(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the starting word positions and the keys of the phrases of each length."""
        word_hashes = _hash_values(self._words)
        hashes = _hash_values(self._languages)
        positions = np.arange(len(word_hashes))
        yield positions, self._keys(hashes)
        for offset in range(self._miner.max_words):
            in_same_segment = (
                np.append(self._pieces, -1)[positions + offset]
                == self._pieces[positions]
            )
            positions = positions[in_same_segment]
            hashes = hashes[in_same_segment]
            hashes = (hashes ^ hashes >> 32) * HASH_MULTIPLIER + word_hashes[
                positions + offset
            ]
            yield positions, self._keys(hashes)

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        buckets = (hashes >> 32) * self._miner.n_buckets >> 32
        return (buckets << 32 | hashes & 0xFFFFFFFF).view(np.int64)


def _hash_values(values: pa.DictionaryArray) -> np.ndarray:
    distinct = values.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64)[
        values.indices.to_numpy()
    ]


def _find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and the offsets of their runs. The input must be sorted and non-negative."""
    run_starts = np.flatnonzero(np.diff(sorted_values, prepend=-1))
    return sorted_values[run_starts], np.append(run_starts, len(sorted_values))
