"""Process Arrow string batches as flat NumPy arrays in size-limited chunks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.scratch import materialize
from tablewright.session import configured

TextFunction = Callable[[pa.Array], pa.Array]

_BATCH_BYTES = 2 << 20


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most `max_size`; oversized items get their own."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        max_end = ends[start] - sizes[start] + max_size
        stop = max(int(np.searchsorted(ends, max_end, "right")), start + 1)
        yield slice(start, stop)
        start = stop


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of `texts` of at most `max_bytes`; oversized strings get their own."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def text_udf(
    make_transform: Callable[[], TextFunction], data_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that creates its transform once per task and applies it in 2 MB chunks.

    Nulls are passed to the transform as empty strings.
    """

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for texts in batches:
            transform = transform or make_transform()
            for row_slice in slice_by_bytes(texts, _BATCH_BYTES):
                yield transform(texts[row_slice].fill_null(""))
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(transform_batches, data_type)


def materialize_in_small_batches(df: DataFrame) -> DataFrame:
    """Materialize a `text_udf` result, capping Arrow batch size to avoid buffering extra text."""
    batch_conf = {
        "spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES * 7 // 8)
    }
    with configured(df.sparkSession, batch_conf):
        return materialize(df)


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string array, which must have no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the output of `to_byte_buffers`. Both are zero-copy."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def dictionary_encode_words(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts before each byte marked in `split_mask` and dictionary-encode the words.

    This lets callers process each distinct word once. Returns the dictionary, each word's index
    into it, and the offsets of the texts in that index array.
    """
    split_mask = np.append(split_mask, True)
    split_mask[offsets] = True
    word_offsets = np.flatnonzero(split_mask)
    words = from_byte_buffers(data, word_offsets).dictionary_encode()
    return (
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(word_offsets, offsets),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges of `lengths` whole numbers from `starts`, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start
