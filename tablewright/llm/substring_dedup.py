"""Exact substring deduplication: remove every passage that occurs earlier in the corpus.

A suffix array over the whole corpus does not fit on one machine, so the corpus is partitioned in a
way that co-locates equal strings. Each window of the minimum length has an anchor (minimizer): its
short substring with the lowest hash. Equal windows have equal anchors, so a window whose anchor
occurs once is unique. All other windows are assigned to a bucket (the `home` column) that depends
only on the anchor, and adjacent windows in the same bucket are shuffled as one passage. Each task
then indexes the passages of several buckets as described in `bwt`. Hashes are used only for
partitioning; equality is checked on the actual bytes.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.batches import (
    slice_by_bytes,
    run_start_mask,
    to_byte_buffers,
    concat_ranges,
)
from tablewright.llm.bwt import substring_classes
from tablewright.llm.selection import with_text_id
from tablewright.operators.ranking import deduplicate_keep_first
from tablewright.scratch import materialize, materialized
from tablewright.session import configured

_SEGMENT_WINDOWS = 1 << 14
_SKEWED_SEGMENT_WINDOWS = 128
_HASH_BATCH_BYTES = 1 << 16
_INDEX_BLOCK_BYTES = 1 << 17
_POSITION_MASK = np.uint64((1 << 24) - 1)
_BYTE_HASH_TABLE = np.random.default_rng(0).integers(
    1 << 64, size=256, dtype=np.uint64
) | np.uint64(1)
_ANCHOR_SCHEMA = (
    "anchor bigint, occurrences int, doc_id bigint, base int, start int, stop int"
)
# Each step shuffles roughly the size of the corpus. Without this setting, Spark keeps the shuffle
# files after the step is materialized, until its plan happens to be garbage collected.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _sliding_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of `width` values, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_anchor_runs(
    segments: pa.RecordBatch, length: int, anchor_bytes: int
) -> pa.RecordBatch:
    """Return the runs of windows that share an `anchor`, with its `occurrences` in each run."""
    data, offsets = to_byte_buffers(segments["bytes"])
    multipliers = iter(_BYTE_HASH_TABLE)
    hashes = _sliding_reduce(
        _BYTE_HASH_TABLE.take(data),
        anchor_bytes,
        lambda a, b: a * next(multipliers) + b,
    )
    hashes_with_pos = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _sliding_reduce(hashes_with_pos, length - anchor_bytes + 1, np.minimum)

    is_boundary = run_start_mask(minimizers)
    is_boundary[offsets[:-1]] = True
    starts = np.flatnonzero(is_boundary)
    segment_ids = np.searchsorted(offsets, starts, "right") - 1
    stops = np.minimum(
        np.append(starts[1:], len(minimizers)), offsets[segment_ids + 1] - length + 1
    )
    starts, stops, segment_ids = (
        values[starts < stops] for values in (starts, stops, segment_ids)
    )
    anchors = hashes[minimizers[starts] & _POSITION_MASK].view(np.int64)

    run_starts = np.flatnonzero(run_start_mask(anchors, segment_ids))
    occurrences, segment_ids = (
        np.diff(run_starts, append=len(anchors)),
        segment_ids[run_starts],
    )
    return pa.record_batch(
        {
            "anchor": anchors[run_starts],
            "occurrences": occurrences.astype(np.int32),
            "doc_id": segments["doc_id"].to_numpy()[segment_ids],
            "base": segments["base"].to_numpy()[segment_ids],
            "start": (starts[run_starts] - offsets[segment_ids]).astype(np.int32),
            "stop": (stops[run_starts + occurrences - 1] - offsets[segment_ids]).astype(
                np.int32
            ),
        }
    )


def _split_segments(passages: DataFrame, length: int, max_windows: int) -> DataFrame:
    """Split `bytes`, starting at document offset `base`, into segments of up to `max_windows`."""
    last_start = F.length("bytes") - length
    exploded = passages.withColumn(
        "skip",
        F.explode(
            F.when(
                last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(max_windows))
            )
        ),
    )
    segment = F.substring("bytes", F.col("skip") + 1, max_windows + length - 1)
    return exploded.select(
        "doc_id", (F.col("base") + F.col("skip")).alias("base"), segment.alias("bytes")
    )


def _merge_intervals(intervals: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping or adjacent [`start`, `stop`) intervals that have the same `keys`."""
    window_spec = Window.partitionBy(*keys).orderBy("start")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn("gap", F.col("start") > prev_max_stop)
    numbered = flagged.withColumn("number", F.count_if("gap").over(window_spec))
    bounds = F.min("start").alias("start"), F.max("stop").alias("stop")
    return numbered.groupBy(*keys, "number").agg(*bounds).drop("number")


@materialized
def _find_candidate_windows(
    segments: DataFrame, length: int, anchor_bytes: int
) -> DataFrame:
    """Return the ranges of windows whose anchors occur more than once, with their `home` bucket.

    An anchor's bucket is the minimum hash of (`doc_id`, `base`) over the segments that contain it.
    A copied passage therefore maps to a single bucket, even though it has many anchors.
    """

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slices = slice_by_bytes(batch["bytes"], _HASH_BATCH_BYTES)
            if runs := [
                _find_anchor_runs(batch[rows], length, anchor_bytes) for rows in slices
            ]:
                yield pa.concat_batches(runs)

    anchors = materialize(segments.mapInArrow(find_anchors, _ANCHOR_SCHEMA))
    anchor_buckets = anchors.groupBy("anchor").agg(
        F.min(F.xxhash64("doc_id", "base")).alias("home"),
        F.sum("occurrences").alias("total"),
    )
    anchor_buckets = materialize(anchor_buckets.filter("total > 1").drop("total"))
    return _merge_intervals(
        anchors.join(anchor_buckets, "anchor"), "doc_id", "base", "home"
    )


@materialized
def _extract_candidate_passages(
    segments: DataFrame, length: int, anchor_bytes: int
) -> DataFrame:
    """Return the `bytes` of each candidate range, with its `size`, `home`, `doc_id` and `base`."""
    candidates = _find_candidate_windows(segments, length, anchor_bytes)
    size = F.col("stop") - F.col("start") + length - 1
    return candidates.join(segments, ["doc_id", "base"]).select(
        "home",
        "doc_id",
        (F.col("base") + F.col("start")).alias("base"),
        size.alias("size"),
        F.substring("bytes", F.col("start") + 1, size).alias("bytes"),
    )


def _find_duplicates_in_block(passages: pa.Table, length: int) -> pa.Table:
    """Return the spans of windows that duplicate an earlier window in `passages`."""
    block, offsets = to_byte_buffers(passages["bytes"].combine_chunks())
    window_counts = np.diff(offsets) - length + 1
    class_ids = substring_classes(block, length)[
        concat_ranges(offsets[:-1], window_counts)
    ]
    doc_ids, doc_indices = np.unique(passages["doc_id"].to_numpy(), return_inverse=True)
    positions = concat_ranges(
        doc_indices << 32 | passages["base"].to_numpy(), window_counts
    )
    first_positions = np.full(len(block), np.iinfo(np.int64).max)
    np.minimum.at(first_positions, class_ids, positions)

    duplicates = positions[positions > first_positions[class_ids]]
    run_starts = np.flatnonzero(run_start_mask(duplicates - np.arange(len(duplicates))))
    starts = duplicates[run_starts].astype(np.int32)
    stops = (
        starts
        + np.diff(run_starts, append=len(duplicates)).astype(np.int32)
        + length
        - 1
    )
    return pa.table(
        {
            "doc_id": doc_ids[duplicates[run_starts] >> 32],
            "start": starts,
            "stop": stops,
        }
    )


def _find_duplicates_by_block(
    passages: DataFrame, total_bytes: int, length: int
) -> DataFrame:
    """Hash-partition whole buckets into CPU-cache-sized blocks and find the duplicates in each."""
    partitioned = passages.withColumn(
        "block", F.pmod("home", F.lit(total_bytes // _INDEX_BLOCK_BYTES + 1))
    )
    return partitioned.groupBy("block").applyInArrow(
        lambda block: _find_duplicates_in_block(block, length),
        "doc_id bigint, start int, stop int",
    )


@materialized
def _compute_duplicate_spans(
    docs: DataFrame, length: int, home_bytes: int
) -> DataFrame:
    canonical_docs = with_text_id(docs).filter(F.isnotnull("text_id"))
    pending = canonical_docs.selectExpr(
        "bigint(doc_id) AS doc_id", "0 AS base", "binary(text) AS bytes"
    )
    pass_configs = [
        (max(length // 3, 1), _SEGMENT_WINDOWS, home_bytes),
        (length, _SKEWED_SEGMENT_WINDOWS, float("inf")),
    ]
    spans = []
    for anchor_bytes, max_windows, size_limit in pass_configs:
        passages = _extract_candidate_passages(
            _split_segments(pending, length, max_windows), length, anchor_bytes
        )
        distinct = materialize(
            deduplicate_keep_first(passages, ["home", "bytes"], "doc_id", "base")
        )
        duplicates = passages.join(distinct, ["doc_id", "base"], "left_anti")
        spans.append(
            duplicates.selectExpr("doc_id", "base AS start", "base + size AS stop")
        )

        bucket_sizes = distinct.groupBy("home").agg(F.sum("size").alias("size"))
        total_bytes, max_size = bucket_sizes.selectExpr(
            "nvl(sum(size), 0)", "nvl(max(size), 0)"
        ).first()
        if max_size <= size_limit:
            spans.append(_find_duplicates_by_block(distinct, total_bytes, length))
            break
        skewed_buckets = materialize(
            bucket_sizes.filter(F.col("size") > size_limit).select("home")
        )
        spans.append(
            _find_duplicates_by_block(
                distinct.join(skewed_buckets, "home", "left_anti"), total_bytes, length
            )
        )
        pending = materialize(
            distinct.join(skewed_buckets, "home", "left_semi").hint("rebalance")
        )
    return _merge_intervals(reduce(DataFrame.union, spans), "doc_id")


def find_duplicate_spans(
    docs: DataFrame, length: int = 100, home_bytes: int = 1 << 20
) -> DataFrame:
    """Find the maximal spans covered by substrings of `length` bytes that also occur earlier.

    Returns `doc_id`, `start` and `stop` as zero-based UTF-8 byte offsets, with `stop` exclusive.
    "Earlier" means a smaller id, or a smaller offset in the same document; the two occurrences may
    overlap. Null texts, short texts and rows with a null id have no spans. Rows sharing an id are
    treated as one document, using the lexicographically greatest text.

    Identical passages are indexed once. A skewed bucket with more than `home_bytes` of distinct
    passages, e.g. around a line shared by many documents, is repartitioned with whole windows as
    anchors and short segments as buckets, so only passages made of the same few windows stay
    together.
    """
    with configured(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return _compute_duplicate_spans(docs, length, home_bytes)


def _remove_spans(content: Column, spans: Column) -> Column:
    """Return the bytes of `content` outside `spans`, which must be sorted."""
    starts = F.concat(F.array(F.lit(0)), spans["stop"])
    stops = F.concat(spans["start"], F.array(F.length(content)))
    parts = F.zip_with(
        starts, stops, lambda start, stop: F.substring(content, start + 1, stop - start)
    )
    # array_join only accepts strings. Casting to string and back preserves every byte.
    return F.array_join(parts.cast("array<string>"), "").cast("binary")


def remove_duplicate_spans(
    docs: DataFrame, length: int = 100, home_bytes: int = 1 << 20
) -> DataFrame:
    """Remove duplicate spans, returning `doc_id`, `n_bytes`, `spans` and `kept_bytes` for each row.

    `spans` comes from `find_duplicate_spans`. A span may start or end inside a multi-byte
    character, so `kept_bytes` is binary. Null text is treated as empty. A row's text is left intact
    if its id is null, or if another row with the same id has a lexicographically greater text.
    """
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "stop"))).alias(
        "spans"
    )
    spans_by_doc = (
        find_duplicate_spans(docs, length, home_bytes)
        .groupBy("doc_id")
        .agg(sorted_spans)
    )
    contents = with_text_id(docs).selectExpr(
        "*", "binary(coalesce(text, '')) AS content"
    )
    deduplicated = F.transform(
        F.array("content"), lambda content: _remove_spans(content, F.col("spans"))
    )[0]
    return contents.join(
        spans_by_doc.toDF("text_id", "spans"), "text_id", "left"
    ).select(
        "doc_id",
        F.length("content").cast("bigint").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.when(F.isnull("spans"), F.col("content"))
        .otherwise(deduplicated)
        .alias("kept_bytes"),
    )
