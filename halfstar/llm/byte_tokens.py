"""A byte-level BPE tokenizer and a SentencePiece model side by side, with the bytes that each token stands for."""

import os
from array import array
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from halfstar.llm.corpus import ITEM_OVERHEAD, batch_by_size
from halfstar.llm.parcels import sizes_to_offsets, split_bytes
from halfstar.llm.sentence_pieces import SPACE_MARKER, splits_at_markers
from halfstar.llm.tokens import ID_BYTES

DEFAULT_BYTE_TOKENIZER = "byte_bpe_50k.json"
MAX_CACHE_BYTES = 40 * 1024**2
BYTES_PER_CALL = 64 * 1024

# The bytes that a byte-level vocabulary writes as themselves. The others get the characters from U+0100 on, in order.
VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class TokenBatch(NamedTuple):
    """The tokens of several texts laid end to end: their ids, the bytes at which they end, and each text's range."""

    ids: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class TokenizerPair:
    """Encodes texts inside one task: a space and the text by the byte-level tokenizer A, the text by the model B.

    Where both are known to cut before every space that follows a word, each distinct chunk between such
    cuts is encoded once. Otherwise they are given whole texts. The strings of special tokens are plain text.
    """

    def __init__(self, a_vocabulary: bytes, b_model: bytes) -> None:
        # A task has one core, but the library would spread each batch over all that the machine has.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(a_vocabulary)
        processor = SentencePieceProcessor(model_proto=b_model)
        self._sides = _wrap_byte_level_tokenizer(
            tokenizer
        ), _wrap_sentence_piece_tokenizer(processor)
        self._by_word = _splits_before_spaces(tokenizer) and splits_at_markers(
            processor
        )
        self.n_ids = max(len(side.token_sizes) for side in self._sides)

    def encode(self, texts: Sequence[bytes]) -> tuple[TokenBatch, TokenBatch]:
        """A's and B's tokens. A text has none if it is empty, or if either's tokens do not spell it after a space."""
        spaced = [b" " + text if text else b"" for text in texts]
        data = b"".join(spaced)
        text_bounds = sizes_to_offsets([len(text) for text in spaced])
        cuts = (
            _find_chunk_boundaries(data, text_bounds)
            if self._by_word
            else np.unique(text_bounds)
        )
        chunks, chunk_bounds = split_bytes(
            data, cuts
        ).dictionary_encode(), np.searchsorted(cuts, text_bounds)
        distinct, slots = (
            chunks.dictionary.to_numpy(zero_copy_only=False),
            chunks.indices.to_numpy(),
        )
        tables = [side.look_up(distinct) for side in self._sides]

        is_misspelt = np.any(
            [table.value_lengths().to_numpy() == 0 for table in tables], axis=0
        )
        is_sound = np.diff(sizes_to_offsets(is_misspelt[slots])[chunk_bounds]) == 0
        n_chunks = np.diff(chunk_bounds)
        slots, chunk_bounds = slots[np.repeat(is_sound, n_chunks)], sizes_to_offsets(
            n_chunks * is_sound
        )

        a, b = (
            side.lay_out(table.take(slots), chunk_bounds)
            for side, table in zip(self._sides, tables)
        )
        return a, b


class _CachedTokenizer:
    """One tokenizer, with a bounded memory of the chunks that it has encoded."""

    def __init__(
        self,
        encode: Callable[[list[bytes]], Iterable[list[int]]],
        spellings: list[bytes],
    ) -> None:
        self._encode = encode
        self._spell = spellings.__getitem__
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0
        self.token_sizes = np.array([len(spelling) for spelling in spellings], np.int32)

    def look_up(self, chunks: Sequence[bytes]) -> pa.ListArray:
        """The ids of each chunk; none if they would not spell it."""
        if self._known_bytes > MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        known = self._known
        for new in batch_by_size(
            [chunk for chunk in chunks if chunk not in known], len, BYTES_PER_CALL
        ):
            self._known_bytes += sum(map(len, new)) + ITEM_OVERHEAD * len(new)
            for chunk, ids in zip(new, self._encode(new)):
                known[chunk] = (
                    array("i", ids).tobytes()
                    if b"".join(map(self._spell, ids)) == chunk
                    else b""
                )
        found = list(map(known.__getitem__, chunks))
        bounds = sizes_to_offsets(np.fromiter(map(len, found), np.int32) // ID_BYTES)
        return pa.ListArray.from_arrays(
            bounds, np.frombuffer(b"".join(found), np.int32)
        )

    def lay_out(self, chunks: pa.ListArray, chunk_bounds: np.ndarray) -> TokenBatch:
        """The tokens of texts that consist of these ranges of encoded ``chunks``."""
        ids = chunks.values.to_numpy()
        return TokenBatch(
            ids,
            self.token_sizes[ids].cumsum(dtype=np.int32),
            chunks.offsets.to_numpy()[chunk_bounds],
        )


def _wrap_byte_level_tokenizer(tokenizer: Tokenizer) -> _CachedTokenizer:
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    hidden = sorted(set(range(256)) - set(VISIBLE_BYTES))
    unhide = {0x100 + place: byte for place, byte in enumerate(hidden)}
    entries = (
        tokenizer.id_to_token(token) or ""
        for token in range(tokenizer.get_vocab_size())
    )

    def encode(chunks: list[bytes]) -> Iterable[list[int]]:
        texts = [chunk.decode() for chunk in chunks]
        return (
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        )

    return _CachedTokenizer(
        encode,
        [entry.translate(unhide).encode("latin-1", "replace") for entry in entries],
    )


def _wrap_sentence_piece_tokenizer(
    processor: SentencePieceProcessor,
) -> _CachedTokenizer:
    def spelling(token: int) -> bytes:
        piece = processor.id_to_piece(token)
        return (
            bytes([int(piece.strip("<>"), 16)])
            if processor.is_byte(token)
            else piece.replace(SPACE_MARKER, " ").encode()
        )

    def encode(chunks: list[bytes]) -> Iterable[list[int]]:
        # The model puts the leading space back.
        return processor.encode([chunk[1:] for chunk in chunks], num_threads=1)

    return _CachedTokenizer(
        encode, [spelling(token) for token in range(processor.vocab_size())]
    )


def _splits_before_spaces(tokenizer: Tokenizer) -> bool:
    has_plain_additions = any(
        not token.special for token in tokenizer.get_added_tokens_decoder().values()
    )
    has_usual_split = (
        isinstance(tokenizer.pre_tokenizer, ByteLevel)
        and tokenizer.pre_tokenizer.use_regex
    )
    return has_usual_split and tokenizer.normalizer is None and not has_plain_additions


def _find_chunk_boundaries(data: bytes, text_bounds: np.ndarray) -> np.ndarray:
    """The bounds of the texts, and the spaces inside them whose preceding character is certainly no white space.

    That holds for visible ASCII and for the two-byte characters from U+00C0 on.
    """
    codes = np.frombuffer(data, np.uint8)
    spaces = np.flatnonzero(codes[2:] == ord(" ")) + 2
    last = codes[spaces - 1]
    second_last = codes[spaces - 2]
    is_cut = np.zeros(len(codes) + 1, bool)
    is_cut[spaces] = (last > 0x20) & (last < 0x7F) | (second_last >= 0xC3) & (
        second_last <= 0xDF
    )
    # A final space stays with its word: alone, it would reach the model as an empty text.
    is_cut[text_bounds - 1] = False
    is_cut[text_bounds] = True
    return np.flatnonzero(is_cut)
