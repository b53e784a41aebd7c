import random
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor

from halfstar.llm.queries import sentence_piece_round_trip
from halfstar.llm.sentence_pieces import DEFAULT_MODEL, decode_documents
from halfstar.sources.tables import create_local_table
from tests.support import collect_sorted_rows

FRAGMENTS = [
    " ",
    " ",
    "  ",
    " " * 17,
    "▁",
    "\n",
    "\t",
    "the",
    "of",
    "é",
    "😀",
    "\x00",
    "12",
    "<s>",
    ".",
]


@pytest.fixture(scope="module")
def processor(tokenizer_dir):
    return SentencePieceProcessor(model_file=str(tokenizer_dir / DEFAULT_MODEL))


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_null_ids_decode_to_empty_string(spark, processor):
    rows = [(1, None), (2, []), (3, [None, *processor.encode("a  b")])]
    decoded_df = decode_documents(
        create_local_table(spark, rows, "doc_id bigint, ids array<int>")
    )
    assert collect_sorted_rows(decoded_df, "doc_id", "text") == [
        (1, ""),
        (2, ""),
        (3, "a  b"),
    ]
