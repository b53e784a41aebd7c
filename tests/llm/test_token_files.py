import zlib
from array import array

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from halfstar.llm.queries import stored_tokens
from halfstar.llm.tokens import DocumentEncoder

FRAGMENTS = [*"aZ9'.,!?ßǅяΣİé́山😀 \t\n\r\x0b\x85 ", "'s", "the", "<|endoftext|>"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_encoding(tokenizer_dir, name):
    vocabulary = (tokenizer_dir / name).read_bytes()
    encoder = DocumentEncoder(vocabulary, end_id=7)
    tokenizer = Tokenizer.from_buffer(vocabulary)

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=3
        )
    )
    def assert_matches_tokenizer(texts):
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert encoder.encode([text.encode() for text in texts]).to_pylist() == expected

    assert_matches_tokenizer()
