"""Encode text to token ids with a byte-level BPE tokenizer, caching encoded words per task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tablewright.llm.batches import (
    from_byte_buffers,
    dictionary_encode_words,
    to_byte_buffers,
    lengths_to_offsets,
    concat_ranges,
)

_WORDS_PER_CALL = 256
_MAX_CACHE_BYTES = 8 << 20
# UTF-8 lead bytes that never start a whitespace character.
_VISIBLE_LEAD_BYTES = [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]


class WordEncoder:
    """Encoder that produces the same ids as `tokenizers` on whole texts, adding no special tokens.

    The byte-level pre-tokenizer always splits at a space followed by a visible character. Text can
    therefore be split there, and the words concatenated in any order without changing their tokens.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder()
        is_byte_level = isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
        has_space_tokens = any(
            token.lstrip or token.rstrip or " " in token.content
            for token in added_tokens.values()
        )
        if (
            not is_byte_level
            or pre_tokenizer.add_prefix_space
            or tokenizer.normalizer is not None
            or has_space_tokens
        ):
            raise ValueError(
                "The tokenizer must be byte-level and keep the text as it is."
            )

        self._token_bytes = np.zeros(tokenizer.get_vocab_size(), np.int32)
        for token, token_id in tokenizer.get_vocab().items():
            self._token_bytes[token_id] = len(
                token.encode() if token_id in added_tokens else token
            )
        self._visible = np.zeros(256, bool)
        self._visible[_VISIBLE_LEAD_BYTES] = True
        self._visible[
            [token.content.encode()[0] for token in added_tokens.values()]
        ] = False
        self._forget()

    def _forget(self) -> None:
        # Reset the cache: the words, their concatenated token ids, and each word's offset in them.
        self._words = pa.array([], pa.large_binary())
        self._ids, self._offsets = np.empty(0, "<u4"), np.zeros(1, np.int64)

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        is_start = np.zeros(len(data), bool)
        np.logical_and(
            data[:-1] == ord(" "), self._visible[data[1:]], out=is_start[:-1]
        )
        return is_start

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `words` and each word's offset into them."""
        data, offsets = to_byte_buffers(words)
        # A text's first word may lack a leading space, in which case it must start a new chunk.
        continues_chunk = self._word_starts(data)[offsets[:-1]] & (np.diff(offsets) > 1)
        continues_chunk[::_WORDS_PER_CALL] = False
        id_arrays = [np.empty(0, "<u4")]
        chunks = from_byte_buffers(
            data, offsets[np.append(~continues_chunk, True)]
        ).to_pylist()
        for chunk in map(bytes.decode, chunks):
            (encoded,) = self._tokenizer.encode_batch_fast(
                [chunk], add_special_tokens=False
            )
            id_arrays.append(np.array(encoded.ids, "<u4"))
        ids = np.concatenate(id_arrays)
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct `words`, encoding and caching any misses."""
        if self._words.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        cache_indices = np.full(len(words) + 1, -1)
        word_indices = pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        cache_indices[word_indices] = np.arange(len(word_indices))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        if len(misses):
            ids, offsets = self._encode_words(words.take(misses))
            self._words = pa.concat_arrays([self._words, words.take(misses)])
            self._offsets = np.append(self._offsets, len(self._ids) + offsets[1:])
            self._ids = np.append(self._ids, ids)
        return cache_indices[:-1]

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text as a little-endian uint32 array."""
        data, offsets = to_byte_buffers(texts)
        words, word_indices, text_offsets = dictionary_encode_words(
            data, offsets, self._word_starts(data)
        )
        cache_indices = self._numbers(words)[word_indices]
        starts = self._offsets[cache_indices]
        lengths = self._offsets[cache_indices + 1] - starts
        for text_slice in map(slice, text_offsets, text_offsets[1:]):
            yield self._ids[concat_ranges(starts[text_slice], lengths[text_slice])]
