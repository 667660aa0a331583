"""Count byte-pair encoding (BPE) tokens without producing the tokens themselves.

A word starts as a linked list of characters. A heap holds the adjacent pairs that are in the
vocabulary, and the lowest-ranked pair is merged until none remain. Each merge saves one token, so
the token count is the number of initial symbols minus the number of merges.
"""

from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tablewright.llm.batches import (
    dictionary_encode_words,
    to_byte_buffers,
    lengths_to_offsets,
    text_udf,
)

_MAX_CACHE_BYTES = 8 << 20


def count_merges(word: str, ranks: dict[str, float]) -> int:
    """Count the BPE merges applied to `word`. Pairs of equal rank are merged leftmost first."""
    size, get_rank = len(word), ranks.get
    # A symbol is identified by its start index, and a pair by the span it covers.
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(word[start : start + 2])) is not None
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        _, left, stop = heappop(heap)
        right = next_start[left]
        if next_start[right] != stop:
            continue
        n_merges += 1
        # Point the right symbol past the end of the word to invalidate pairs that start with it.
        next_start[left], next_start[right], prev_start[stop] = stop, size, left
        if left and (rank := get_rank(word[prev_start[left] : stop])) is not None:
            heappush(heap, (rank, prev_start[left], stop))
        if (
            stop < size
            and (rank := get_rank(word[left : next_start[stop]])) is not None
        ):
            heappush(heap, (rank, left, next_start[stop]))
    return n_merges


class TokenCounter:
    """Token counter that matches a SentencePiece BPE model with byte fallback."""

    def __init__(self, model_file: bytes) -> None:
        self._model = model = SentencePieceProcessor(model_proto=model_file)
        ids = list(range(model.get_piece_size()))
        special_flags = zip(
            model.is_control(ids), model.is_unknown(ids), model.is_byte(ids)
        )
        vocab = zip(
            model.id_to_piece(ids), model.get_score(ids), map(any, special_flags)
        )
        self._ranks = {
            piece: -score for piece, score, is_special in vocab if not is_special
        }
        self._alphabet = {piece for piece in self._ranks if len(piece) == 1}
        self._counts: dict[bytes, int] = {}
        self._remembered = 0

        # No merge can span two bytes that are never adjacent in a piece, so text can split there.
        data, offsets = to_byte_buffers(pa.array(list(self._ranks)))
        self._separable = np.ones(1 << 16, bool)
        self._separable[np.delete(self._byte_pairs(data), offsets[:-1])] = False
        self._separable.reshape(256, 256)[:, 0x80:0xC0] = False

    @staticmethod
    def _byte_pairs(data: np.ndarray) -> np.ndarray:
        return np.roll(data, 1).astype(np.uint16) << 8 | data

    def _count_new(self, word_bytes: bytes) -> int:
        word = word_bytes.decode()
        n_symbols = len(word)
        if not self._alphabet.issuperset(word):
            n_symbols = sum(
                1 if char in self._alphabet else len(char.encode()) for char in word
            )
        self._remembered += len(word_bytes)
        self._counts[word_bytes] = n_tokens = n_symbols - count_merges(
            word, self._ranks
        )
        return n_tokens

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        if self._remembered > _MAX_CACHE_BYTES:
            self._counts, self._remembered = {}, 0
        normalized = [
            self._model.normalize(text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        data, offsets = to_byte_buffers(pa.array(normalized, pa.large_binary()))
        split_mask = self._separable[self._byte_pairs(data)]
        words, word_indices, text_offsets = dictionary_encode_words(
            data, offsets, split_mask
        )
        get_cached = self._counts.get
        counts = np.array(
            [get_cached(word) or self._count_new(word) for word in words.to_pylist()],
            int,
        )
        return pa.array(np.diff(lengths_to_offsets(counts[word_indices])[text_offsets]))

    def verify(self) -> None:
        """Reject unsupported models by comparing counts on samples built from the vocabulary."""
        pieces = list(self._ranks)
        concatenated = ("".join(pieces[start::500]) for start in range(20))
        samples = [*pieces[:500], *concatenated, "\U0010fffd"]
        if self(pa.array(samples)).to_pylist() != [
            len(self._model.encode(text)) for text in samples
        ]:
            raise ValueError(
                "The model must be BPE, with byte fallback and without user symbols."
            )


def with_token_counts(
    docs: DataFrame, model_path: str, text_col: str = "text"
) -> DataFrame:
    """Add `n_bytes` and `n_tokens` columns for the full text in `text_col`, without a shuffle.

    `model_path` is a SentencePiece model file on the driver. BOS and EOS tokens are not counted,
    and their literal strings are treated as ordinary text. Null or empty text has zero tokens.
    Rows are counted independently, so ids may be null or duplicated.
    """
    model_file = Path(model_path).read_bytes()
    TokenCounter(model_file).verify()
    count_tokens = text_udf(lambda: TokenCounter(model_file), "bigint")
    n_bytes = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": count_tokens(text_col)})
