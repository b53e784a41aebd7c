"""An inverted trigram index, and the translation of regular expressions into Boolean queries on it.

The index is partitioned by document: a segment holds up to 64 documents together with their
posting lists, each a 64-bit bitmap. As a result, building and searching need no shuffle, frequent
trigrams cause no skew, and intersecting postings is a bitwise operation. Trigrams are extracted from
ASCII-lowercased UTF-8 bytes, so one index supports both case-sensitive and case-insensitive patterns.
"""

import re
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from re import _constants as syntax
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_get,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    posexplode,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType, IntegerType, LongType, MapType, StructType

from halfstar.llm.corpus import limit_batch_bytes, deduplicate_by_key

SEGMENT_DOCUMENTS = 64
MAX_EXACT_STRINGS = 16


@dataclass(frozen=True)
class TrigramQuery:
    """A Boolean query: the AND of ``terms`` if ``needs_all``, otherwise their OR. A term is a trigram or a subquery."""

    needs_all: bool
    terms: frozenset["bytes | Query"]

    def trigrams(self) -> set[bytes]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {term} if isinstance(term, bytes) else term.trigrams()
                for term in self.terms
            )
        )

    def evaluate(self, postings: Column) -> Column:
        """Return a bitmap of the segment's documents that satisfy the query."""
        combine = Column.bitwiseAND if self.needs_all else Column.bitwiseOR
        bitmap = lit(-1 if self.needs_all else 0).cast("bigint")
        for term in sorted(self.terms, key=repr):
            term_bitmap = (
                _get_posting_bitmap(postings, term)
                if isinstance(term, bytes)
                else term.evaluate(postings)
            )
            bitmap = combine(bitmap, term_bitmap)
        return bitmap


MATCH_ALL = TrigramQuery(True, frozenset())


def build_index(
    docs: DataFrame, trigrams: Collection[bytes] | None = None
) -> DataFrame:
    """Build one row per segment, with ``documents`` (the full rows) and ``postings`` (trigram to document bitmap).

    For a one-off search, pass ``trigrams`` to index only those that will be queried. Store a full
    index to reuse it with other patterns. Null texts have no trigrams. Rows with a null id
    are dropped and the rest are deduplicated by id.
    """
    limit_batch_bytes(docs.sparkSession)
    docs = deduplicate_by_key(docs).withColumn(
        "text", make_valid_utf8(col("text").cast("string"))
    )
    rows = docs.select(struct("*").alias("document"))
    codes = (
        slice(None)
        if trigrams is None
        else [int.from_bytes(trigram) for trigram in trigrams]
    )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trigram_mask = np.zeros(2**24, bool)
        trigram_mask[codes] = True
        for batch in batches:
            texts = (
                batch["document"]
                .field("text")
                .fill_null("")
                .cast(pa.binary())
                .to_pylist()
            )
            starts = range(0, len(texts), SEGMENT_DOCUMENTS)
            keys, bitmaps = zip(
                *(
                    _postings(texts[start : start + SEGMENT_DOCUMENTS], trigram_mask)
                    for start in starts
                )
            )
            postings = pa.MapArray.from_arrays(
                np.cumsum([0, *map(len, keys)]), np.hstack(keys), np.hstack(bitmaps)
            )
            documents = pa.ListArray.from_arrays(
                [*starts, len(texts)], batch["document"]
            )
            yield pa.record_batch(
                [documents, postings], names=["documents", "postings"]
            )

    schema = (
        StructType()
        .add("documents", ArrayType(docs.schema))
        .add("postings", MapType(IntegerType(), LongType()))
    )
    return rows.mapInArrow(index_partition, schema)


def search(index: DataFrame, queries: Sequence[TrigramQuery]) -> DataFrame:
    """Return one row per indexed ``document``, with a ``candidate`` array flagging which ``queries`` it satisfies."""
    bitmaps = array(*(query.evaluate(col("postings")) for query in queries)).cast(
        "array<bigint>"
    )
    segments = index.select("documents", bitmaps.alias("found"))
    rows = segments.select("found", posexplode("documents").alias("slot", "document"))
    return rows.select(
        "document",
        transform("found", lambda bitmap: bit_get(bitmap, "slot") == 1).alias(
            "candidate"
        ),
    )


def regex_to_query(pattern: str) -> TrigramQuery:
    """Convert an ASCII-mode ``pattern`` to a query that every matching text satisfies, falling back to ``MATCH_ALL``."""
    return _to_trigram_query(_analyse_sequence(parser.parse(pattern, re.ASCII)))


def _postings(
    texts: list[bytes], trigram_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    # The separator is not valid UTF-8, so trigrams that span two texts are never queried.
    data = np.frombuffer(b"\xff".join(texts).lower(), np.uint8).astype(np.int32)
    codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    positions = np.flatnonzero(trigram_mask[codes])
    doc_indices = np.searchsorted(
        np.cumsum([len(text) + 1 for text in texts]), positions, side="right"
    )
    trigrams, trigram_indices = np.unique(codes[positions], return_inverse=True)
    bitmaps = np.zeros(len(trigrams), np.int64)
    np.bitwise_or.at(bitmaps, trigram_indices, 1 << doc_indices)
    return trigrams, bitmaps


def _get_posting_bitmap(postings: Column, trigram: bytes) -> Column:
    return coalesce(postings[int.from_bytes(trigram)], lit(0))


def _analyse_sequence(elements: Iterable[tuple]) -> set[bytes] | TrigramQuery:
    """Return the exact strings a sequence matches if there are few, otherwise an AND query over its subsequences."""
    exact_strings, conjuncts = {b""}, []
    for opcode, argument in elements:
        result = _analyse_element(opcode, argument)
        if isinstance(result, TrigramQuery):
            exact_strings, conjuncts = {b""}, [*conjuncts, exact_strings, result]
        elif len(exact_strings) * len(result) > MAX_EXACT_STRINGS:
            exact_strings, conjuncts = result, [*conjuncts, exact_strings]
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in result
            }
    return (
        _all_of(map(_to_trigram_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def _analyse_element(opcode: object, argument: object) -> set[bytes] | TrigramQuery:
    match opcode, argument:
        case syntax.LITERAL, code:
            return {chr(code).encode(errors="replace").lower()}
        case syntax.RANGE, (low, high) if high - low < MAX_EXACT_STRINGS:
            return _analyse_alternation(
                _analyse_element(syntax.LITERAL, code) for code in range(low, high + 1)
            )
        case syntax.IN, members:
            return _analyse_alternation(_analyse_element(*member) for member in members)
        case syntax.BRANCH, (_, branches):
            return _analyse_alternation(map(_analyse_sequence, branches))
        case syntax.SUBPATTERN, (_, flags, _, subpattern) if not flags & re.UNICODE:
            return _analyse_sequence(subpattern)
        case (syntax.MAX_REPEAT | syntax.MIN_REPEAT), (0, 1, subpattern):
            return _analyse_alternation([{b""}, _analyse_sequence(subpattern)])
        case (syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT), (
            min_repeats,
            _,
            subpattern,
        ):
            return _to_trigram_query(
                _analyse_sequence(list(subpattern) * min(min_repeats, 3))
            )
        case (syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT), _:
            return {b""}
    return MATCH_ALL


def _analyse_alternation(
    branches: Iterable[set[bytes] | TrigramQuery],
) -> set[bytes] | TrigramQuery:
    branches = list(branches)
    if any(isinstance(branch, TrigramQuery) for branch in branches):
        return _any_of(map(_to_trigram_query, branches))
    return set().union(*branches)


def _to_trigram_query(known: set[bytes] | TrigramQuery) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        TrigramQuery(
            True, frozenset(literal[i : i + 3] for i in range(len(literal) - 2))
        )
        for literal in known
    )


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True,
        frozenset().union(
            *(query.terms if query.needs_all else {query} for query in queries)
        ),
    )


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    """Combine queries with OR, dropping redundant AND branches whose terms are a strict superset of another's."""
    branches = set(queries)
    conjunctions = [branch.terms for branch in branches if branch.needs_all]
    minimal = {
        branch
        for branch in branches
        if not (
            branch.needs_all and any(terms < branch.terms for terms in conjunctions)
        )
    }
    if MATCH_ALL in minimal:
        return MATCH_ALL
    return (
        minimal.pop() if len(minimal) == 1 else TrigramQuery(False, frozenset(minimal))
    )
