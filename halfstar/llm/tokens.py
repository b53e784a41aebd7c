"""Encoding of texts as token ids, using tokenizer files from the ``tokenizers`` library."""

import os
import re
import string
from array import array
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
ID_BYTES = 4
TEXT_BYTES_PER_CALL = 3 * 1024**2
MAX_CACHED_WORDS = 500_000

BRACKETED_TOKEN_PATTERN = re.compile(r"[<\[]\S*[>\]]")

# Latin, Greek and Cyrillic letters, none of which compose with each other under Unicode normalisation.
LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))

# Covers every kind of whitespace between words, next to characters that tokenizers treat specially.
PROBE_TEXT = " It's  1 2\t's\n\n,\r\n. \u0301e\x0bΣ\x0cGröße?!.. " + " ".join(
    f"a{char}" for char in string.punctuation
)


def read_tokenizer_file(path: str | None, default_name: str) -> bytes:
    """Read the tokenizer file at ``path``, defaulting to ``default_name`` in ``$TOKENIZER_DIR``.

    The file is read on the driver and serialized with the tasks, so executors need no local copy.
    """
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()


class DocumentEncoder:
    """Per-task document encoder. Output matches the tokenizer's without special tokens, followed by an end id.

    A tokenizer that uses an end-of-word suffix and drops whitespace encodes words independently of context, so
    only distinct words are encoded and the results are cached. The normaliser and pre-tokeniser output for
    each letter is precomputed, so plain words can be passed directly to the model. Other tokenizers
    fall back to encoding whole texts.
    """

    def __init__(self, vocabulary: bytes, end_id: int = END_ID) -> None:
        self._tokenizer = Tokenizer.from_buffer(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._spellings = {
            letter: normalised
            for letter in LETTERS
            if (normalised := self._spell(letter))
        }
        self._known_stems: dict[str, bytes] = {}
        self._known_others: dict[str, bytes] = {}
        self._by_word = self._words_are_independent()

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Return the token ids of each text as 32-bit integers."""
        id_lists = (
            self._word_by_word(texts)
            if self._by_word
            else _to_list_array(self._in_full(map(bytes.decode, texts)))
        )
        offsets = id_lists.offsets.to_numpy()
        ids = np.insert(id_lists.values.to_numpy(), offsets[1:], self._end_id)
        return pa.ListArray.from_arrays(offsets + np.arange(len(offsets)), ids)

    def _word_by_word(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Encode the letters and trailing punctuation of plain words separately, and all other words whole."""
        word_lists = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        dict_array = word_lists.values.dictionary_encode()
        words = dict_array.dictionary
        suffixes = pc.utf8_ltrim(words, "".join(self._spellings))
        is_plain = pc.equal(pc.ascii_ltrim(suffixes, string.punctuation), "")
        stems = pc.if_else(is_plain, pc.ascii_rtrim(words, string.punctuation), "")
        parts = [
            _encode_with_cache(self._spelled(stems), self._known_stems, self._by_model),
            _encode_with_cache(
                pc.if_else(is_plain, suffixes, words), self._known_others, self._in_full
            ),
        ]
        interleaved = pa.concat_arrays(parts).take(
            np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        )
        return _concat_lists(
            _concat_lists(interleaved, 2 * np.arange(len(words) + 1)).take(
                dict_array.indices
            ),
            word_lists.offsets,
        )

    def _in_full(self, texts: Iterable[str]) -> list[bytes]:
        return [
            array(
                "i", self._tokenizer.encode(text, add_special_tokens=False).ids
            ).tobytes()
            for text in texts
        ]

    def _by_model(self, stems: Iterable[str]) -> list[bytes]:
        token_lists = map(self._tokenizer.model.tokenize, stems)
        return [
            array("i", [token.id for token in tokens]).tobytes()
            for tokens in token_lists
        ]

    def _spelled(self, stems: pa.Array) -> pa.Array:
        (joined,) = pc.binary_join(
            pa.ListArray.from_arrays([0, len(stems)], stems), " "
        ).to_pylist()
        return pc.split_pattern(
            joined.translate(str.maketrans({**self._spellings, " ": " "})), " "
        ).values

    def _spell(self, letter: str) -> str | None:
        """Return the normalised, pre-tokenised form of a letter, or None if it depends on context."""
        normalised = "".join(self._prepared(letter))
        is_context_independent = self._prepared(f"a{letter}a{letter}") == [
            f"a{normalised}a{normalised}"
        ]
        return normalised if is_context_independent and " " not in normalised else None

    def _prepared(self, text: str) -> list[str]:
        normaliser = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normaliser is None else normaliser.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _words_are_independent(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            bool(getattr(self._tokenizer.model, "end_of_word_suffix", None))
            and all(
                BRACKETED_TOKEN_PATTERN.fullmatch(token.content)
                for token in added_tokens
            )
            and self._word_by_word([PROBE_TEXT.encode()])
            == _to_list_array(self._in_full([PROBE_TEXT]))
        )


def _encode_with_cache(
    texts: pa.Array, cache: dict[str, bytes], encode: Callable[[list[str]], list[bytes]]
) -> pa.ListArray:
    """Return the token ids of ``texts``, encoding only cache misses. The cache is cleared when full."""
    if len(cache) > MAX_CACHED_WORDS:
        cache.clear()
    dict_array = texts.dictionary_encode()
    distinct_texts = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
    misses = [text for text in distinct_texts if text not in cache]
    cache.update(zip(misses, encode(misses)))
    return _to_list_array([cache[text] for text in distinct_texts]).take(
        dict_array.indices
    )


def _to_list_array(encoded: list[bytes]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, encoded)]) // ID_BYTES
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(encoded), np.int32))


def _concat_lists(lists: pa.ListArray, offsets: pa.Array | np.ndarray) -> pa.ListArray:
    """Concatenate the ``lists`` between each pair of consecutive ``offsets`` into one list."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
