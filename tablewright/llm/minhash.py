"""Word shingling, MinHash signatures (labels), and the sorted tries of an LSH forest."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tablewright.llm.batches import run_start_mask, lengths_to_offsets

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 512
_MATRIX_CELLS = 1 << 20


def shingle_sets(texts: pa.Array, words_per_shingle: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct word shingles.

    Texts are lowercased and split on whitespace. A text shorter than `words_per_shingle` produces
    a single shingle of all its words, and a text with no words produces none.
    """
    tokenized = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    words = tokenized.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    words = words.cast(pa.large_binary()).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    text_idx = pc.list_parent_indices(tokenized).to_numpy()[is_nonempty]
    counts = np.bincount(text_idx, minlength=len(texts))

    # Zero-pad each text so that shingles do not cross text boundaries.
    padded = np.zeros(len(text_idx) + len(texts) * words_per_shingle, np.uint64)
    positions = np.arange(len(text_idx)) + text_idx * words_per_shingle
    padded[positions] = hashes[words.indices.to_numpy()[is_nonempty]]
    shingles = padded.copy()
    for shift in range(1, words_per_shingle):
        shingles *= _HASH_MULTIPLIER
        shingles[:-shift] += padded[shift:]
    for start, count in zip(
        lengths_to_offsets(counts + words_per_shingle).tolist(), counts.tolist()
    ):
        text_shingles = np.sort(
            shingles[start : start + max(count - words_per_shingle + 1, min(count, 1))]
        )
        yield text_shingles[run_start_mask(text_shingles)]


class LshForest:
    """An LSH forest of `trees` tries, each labelling a set with `depth` 16-bit MinHash values."""

    def __init__(self, trees: int, depth: int) -> None:
        self.trees, self.depth = trees, depth
        factors = np.random.default_rng(0).integers(1 << 32, size=(trees * depth, 1))
        self._factors = factors.astype(np.uint32) | 1

    def labels(self, shingles: np.ndarray) -> bytes:
        """Return the MinHash labels of a non-empty shingle set, concatenated in tree order."""
        values = (shingles >> np.uint64(32)).astype(np.uint32) | 1
        min_hashes = np.full(len(self._factors), 0xFFFFFFFF, np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = self._factors * values[start : start + _SHINGLE_BATCH_SIZE]
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return (min_hashes * _HASH_MULTIPLIER >> np.uint64(48)).astype("<u2").tobytes()

    def miss_rate[T](self, similarity: T, prefix_len: int) -> T:
        """Return the probability that a pair with this `similarity` has no prefix match in any tree."""
        return (1 - similarity**prefix_len) ** self.trees

    def sufficient_prefix(self, similarity: float, recall: float) -> int:
        """Return the maximum prefix length that achieves `recall` at the `similarity` threshold."""
        for prefix_len in range(self.depth, 0, -1):
            if self.miss_rate(similarity, prefix_len) <= 1 - recall:
                return prefix_len
        raise ValueError(f"{self.trees} trees cannot reach a recall of {recall}.")


class SortedTries:
    """LSH tries stored as one sorted list of labels, where each trie node is a contiguous range."""

    def __init__(self, forest: LshForest, labels: Sequence[bytes]) -> None:
        self._shape = len(labels), forest.trees
        min_hashes = np.frombuffer(b"".join(labels), "<u2").reshape(-1, forest.depth)
        paths = np.column_stack(
            [np.tile(np.arange(forest.trees, dtype="u2"), len(labels)), min_hashes]
        )
        self._order = np.lexsort(paths.T[::-1])
        paths = paths[self._order]
        self._common = (
            np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1).sum(axis=1) - 1
        )

    def meetings(
        self, prefix_len: int, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of label prefix collisions, indexed by `left` set, `right` set and tree."""
        node_ids = np.empty(len(self._order), np.int32)
        node_ids[self._order] = lengths_to_offsets(self._common < prefix_len)
        node_ids = node_ids.reshape(self._shape)
        return node_ids[left, None] == node_ids[right]


def jaccard(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity of the pairs of `sets` indexed by `left` and `right`.

    Intersection sizes come from multiplying incidence matrices over shingles found in at least two
    sets. Among near-duplicates, comparing all pairs costs little more than one pair per set.
    """
    rows, row_idx = np.unique(left, return_inverse=True)
    columns, column_idx = np.unique(right, return_inverse=True)
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    candidate_idx = np.union1d(rows, columns)
    shingles = np.concatenate([sets[index] for index in candidate_idx])
    order = np.argsort(shingles, kind="stable")
    is_first = run_start_mask(shingles[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_idx = np.repeat(candidate_idx, sizes[candidate_idx])[order[is_shared]]
    shingle_idx = np.cumsum(is_first[is_shared]) - 1

    overlaps = np.zeros((len(rows), len(columns)), np.int64)
    num_shared = int(is_first[is_shared].sum())
    chunk_size = _MATRIX_CELLS // len(sets)
    for start in range(0, num_shared, chunk_size):
        chunk = slice(*np.searchsorted(shingle_idx, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(sets), min(chunk_size, num_shared - start)), np.float32
        )
        incidence[set_idx[chunk], shingle_idx[chunk] - start] = 1
        overlaps += (incidence[rows] @ incidence[columns].T).astype(np.int64)
    intersection_sizes = overlaps[row_idx, column_idx]
    return intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)
