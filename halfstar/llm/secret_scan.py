"""Detect and mask credentials in documents.

A trigram index prefilters the candidate documents for each rule, and the rule's regex runs only on
those. A rule with no required trigrams, such as a run of hex digits, needs a full scan.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from halfstar.llm.corpus import with_text
from halfstar.llm.trigram_index import build_index, regex_to_query, search
from halfstar.sources.scratch import materialize

MASK = "[SECRET]"
SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)

Span = tuple[str, int, int]


@dataclass(frozen=True)
class Rule:
    """Detect leftmost, non-overlapping ASCII-mode matches of ``pattern`` whose ``group`` meets ``min_length``."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]+-----END [A-Z ]{0,30}KEY-----)?",
    ),
    Rule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{24,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]+:[^\s:/@]{4,}@"),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return one row per document with ``doc_id`` and its secret ``spans``, each ``(kind, start, end)``.

    Offsets are in code points and ``end`` is exclusive. Spans are ordered by start, then by rule, and
    spans from different rules may overlap. Null or empty text has no spans. Rows with a null id are
    dropped and the rest are deduplicated by id.
    """
    return scan_index(
        _build_index_for_rules(docs.select("doc_id", "text"), rules), rules
    )


def scan_index(index: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Find secrets in a prebuilt trigram index. The output is the same as for ``find_secrets``."""

    @arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def extract_spans(texts: pa.Array, candidates: pa.Array) -> pa.Array:
        return pa.array(
            [spans for _, spans in _verify_candidates(texts, candidates, rules)],
            pa.list_(SPAN_TYPE),
        )

    return _check_candidates(index, rules, extract_spans).select(
        "document.doc_id", col("outcome").alias("spans")
    )


def mask_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, mask: str = MASK
) -> DataFrame:
    """Replace each text range covered by ``find_secrets`` spans with ``mask``, preserving all columns.

    Documents without secrets are unchanged, including those with null text. The index is materialized
    before the search so that each task needs one Python worker instead of two, which would stay alive
    into the job's next step.
    """

    @arrow_udf("string")
    def mask_texts(texts: pa.Array, candidates: pa.Array) -> pa.Array:
        matches = _verify_candidates(texts, candidates, rules)
        return pa.array(
            [
                _mask_spans(text, spans, mask) if spans else None
                for text, spans in matches
            ],
            pa.string(),
        )

    document = col("document")
    masked_text = col("outcome")
    masked_document = when(masked_text.isNull(), document).otherwise(
        with_text(document, masked_text, docs.columns)
    )
    index = materialize(_build_index_for_rules(docs, rules))
    return (
        _check_candidates(index, rules, mask_texts)
        .select(masked_document.alias("document"))
        .select("document.*")
    )


def _build_index_for_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    return build_index(
        docs, set().union(*(regex_to_query(rule.pattern).trigrams() for rule in rules))
    )


def _check_candidates(
    index: DataFrame, rules: Sequence[Rule], check_udf: Callable[..., Column]
) -> DataFrame:
    candidates = search(index, [regex_to_query(rule.pattern) for rule in rules])
    return candidates.select(
        "document", check_udf("document.text", "candidate").alias("outcome")
    )


def _verify_candidates(
    texts: pa.Array, candidates: pa.Array, rules: Sequence[Rule]
) -> Iterator[tuple[str, list[Span]]]:
    compiled_rules = [(rule, re.compile(rule.pattern, re.ASCII)) for rule in rules]
    for text, is_candidate in zip(
        texts.fill_null("").to_pylist(), candidates.to_pylist()
    ):
        spans = [
            (rule.kind, *match.span())
            for rule, pattern in compress(compiled_rules, is_candidate)
            for match in pattern.finditer(text)
            if len(match[rule.group] or "") >= rule.min_length
        ]
        yield text, sorted(spans, key=lambda span: span[1])


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
