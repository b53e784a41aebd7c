"""Test tokenizer alignment against a reference that tokenizes whole texts and compares token byte ranges."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from halfstar.llm.byte_tokens import DEFAULT_BYTE_TOKENIZER, TokenizerPair
from halfstar.llm.merge_path import find_diagonal_intersections, find_links
from halfstar.llm.queries import token_alignments
from halfstar.llm.sentence_pieces import DEFAULT_MODEL

TOKEN_ENDS_STRATEGY = st.sets(st.integers(1, 59)).map(
    lambda inner_ends: np.array([*sorted(inner_ends), 60])
)
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*"  aé1.'s\n\t\x00\x1c\x85\xa0 　山😀▁", "<s>", "<|endoftext|>"])
).map("".join)


@pytest.fixture(scope="module")
def vocabularies(tokenizer_dir):
    return [
        (tokenizer_dir / name).read_bytes()
        for name in (DEFAULT_BYTE_TOKENIZER, DEFAULT_MODEL)
    ]


@pytest.fixture(scope="module")
def pair(vocabularies):
    return TokenizerPair(*vocabularies)


@pytest.fixture(scope="module")
def plain_tokens(vocabularies):
    """Return a function that gets each tokenizer's token IDs and end offsets by calling the libraries directly."""
    tokenizer = Tokenizer.from_buffer(vocabularies[0])
    processor = SentencePieceProcessor(model_proto=vocabularies[1])
    tokenizer.encode_special_tokens = True

    def token_to_bytes(token_id):
        piece = processor.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def tokenize(text):
        a_encoding = tokenizer.encode(f" {text}", add_special_tokens=False)
        b_ids = processor.encode(text)
        if b"".join(map(token_to_bytes, b_ids)) != f" {text}".encode():
            return [([], []), ([], [])]
        return [
            (a_encoding.ids, list(accumulate(map(len, a_encoding.tokens)))),
            (
                b_ids,
                list(accumulate(len(token_to_bytes(token_id)) for token_id in b_ids)),
            ),
        ]

    return tokenize


def reference_token_links(a_ends, b_ends):
    """Return the distinct (A token, B token, group) index triples across all byte positions."""
    boundaries = (a_ends, b_ends, sorted(set(a_ends) & set(b_ends)))
    indices_by_byte = [
        np.repeat(range(len(ends)), np.diff([0, *ends])).tolist() for ends in boundaries
    ]
    return sorted(set(zip(*indices_by_byte)))


def reference_alignment(texts, tokenize):
    rows, pairs_by_doc = {}, {}
    for doc_id, text in texts.items():
        (a_ids, a_ends), (b_ids, b_ends) = tokenize(text or "")
        links, groups = reference_token_links(a_ends, b_ends), {}
        for i, j, group in links:
            left, right = groups.setdefault(group, ({}, {}))
            left[i], right[j] = str(a_ids[i]), str(b_ids[j])
        serialized_groups = ";".join(
            "|".join(",".join(side.values()) for side in group)
            for group in groups.values()
        )
        counts = {
            "doc_id": doc_id,
            "n_a": len(a_ids),
            "n_b": len(b_ids),
            "n_groups": len(groups),
            "n_links": len(links),
        }
        rows[doc_id] = counts | {
            "a_ids": a_ids,
            "b_ids": b_ids,
            "links": links,
            "groups": serialized_groups,
        }
        pairs_by_doc[doc_id] = [(a_ids[i], b_ids[j]) for i, j, _ in links]
    doc_freq = Counter(pair for pairs in pairs_by_doc.values() for pair in set(pairs))
    max_doc_freq = Counter()
    for (a_id, _), n in doc_freq.items():
        max_doc_freq[a_id] = max(max_doc_freq[a_id], n)
    for doc_id, pairs in pairs_by_doc.items():
        rows[doc_id]["n_best"] = sum(
            doc_freq[pair] == max_doc_freq[pair[0]] for pair in pairs
        )
        rows[doc_id]["count_sum"] = sum(doc_freq[pair] for pair in pairs)
    return rows, sorted(
        (*pair, n, n == max_doc_freq[pair[0]]) for pair, n in doc_freq.items()
    )


@given(TOKEN_ENDS_STRATEGY, TOKEN_ENDS_STRATEGY, st.integers(1, 130))
def test_find_links_matches_reference_for_any_segment_size(
    a_ends, b_ends, segment_size
):
    assert list(
        zip(*find_links(a_ends, b_ends, segment_size))
    ) == reference_token_links(a_ends, b_ends)


@given(TOKEN_ENDS_STRATEGY, TOKEN_ENDS_STRATEGY)
def test_diagonal_intersections_match_sequential_merge(a_ends, b_ends):
    merged = sorted([(end, "a") for end in a_ends] + [(end, "b") for end in b_ends])
    expected = accumulate((side == "a" for _, side in merged), initial=0)
    assert find_diagonal_intersections(
        a_ends, b_ends, np.arange(len(merged) + 1)
    ).tolist() == list(expected)


@settings(max_examples=500, deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), min_size=1, max_size=4))
def test_chunked_encoding_matches_whole_text_encoding(pair, plain_tokens, texts):
    for side, tokens in enumerate(pair.encode([text.encode() for text in texts])):
        expected = [plain_tokens(text)[side] for text in texts]
        assert [ids.tolist() for ids in np.split(tokens.ids, tokens.bounds[1:-1])] == [
            ids for ids, _ in expected
        ]
        assert np.diff([0, *tokens.ends]).tolist() == [
            size for _, ends in expected for size in np.diff([0, *ends])
        ]
