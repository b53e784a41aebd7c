"""Shared fixtures for comparing the corpus operators with reference implementations."""

import os
from pathlib import Path
from typing import NamedTuple

import pytest
from tokenizers import Tokenizer

from halfstar.llm.corpus import read_table
from halfstar.llm.tokens import DEFAULT_TOKENIZER


class Corpus(NamedTuple):
    folder: str
    texts: dict[int, str]


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.exit(
            "set TOKENIZER_DIR to the folder that holds the tokenizers' files",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def token_ids(tokenizer_dir):
    """Return a function that encodes text directly with ``tokenizers`` and appends the EOS token id."""
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / DEFAULT_TOKENIZER))
    return lambda text: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
