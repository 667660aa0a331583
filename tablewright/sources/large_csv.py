"""Distributed parsing of CSV files that are too large to load as a single string.

The grammar is the same as in `csv_records`; only the distribution of work differs. Tasks read file
splits line by line. A task cannot know whether its split starts inside a quoted cell, so the first
pass evaluates both cases, and the actual start states are resolved from one summary row per split.
The second pass assembles each record's lines within their partition. Only records that span a split
or batch boundary are shuffled.

`from_closed` and `from_open` are 1 if a line or split ends inside quotes when it starts outside or
inside them, respectively. Each line or split preserves the quote state, flips it, or resets it to a
fixed value, so the state after a sequence of them is the parity of the flips since the last reset.
"""

import sys
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.scratch import materialize
from tablewright.sources.csv_records import ends_inside_quotes, strip_trailing_cr

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_Batches = Iterator[pa.RecordBatch]
_SPLIT_SUMMARY_SCHEMA = """file string, split bigint, from_closed bigint, from_open bigint,
    ends_from_closed bigint, ends_from_open bigint"""
_FRAGMENT_SCHEMA = """file string, split bigint, line_no bigint, record_no bigint, text string,
    begins boolean, ends boolean"""


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(",")]


def _group_by_split(lines: _Batches) -> Iterator[tuple[tuple[str, int], _Batches]]:
    """Group a task's line batches by file and split."""

    def slice_batches() -> _Batches:
        for batch in lines:
            run_ends = (
                pc.run_end_encode(batch[name]).run_ends for name in ("file", "split")
            )
            boundaries = np.union1d(*run_ends).tolist()
            yield from (
                batch[start:stop] for start, stop in zip([0, *boundaries], boundaries)
            )

    return groupby(
        slice_batches(),
        lambda batch: (batch["file"][0].as_py(), batch["split"][0].as_py()),
    )


def _track_quote_state(
    lines: pa.RecordBatch, start_state: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the quote state after each line and whether that line ends a record."""
    from_closed = lines["from_closed"].to_numpy()
    from_open = lines["from_open"].to_numpy()
    flips = np.cumsum(from_closed)
    states = (
        flips
        - np.maximum.accumulate(
            np.where(from_closed == from_open, flips - from_closed, -start_state)
        )
    ) % 2
    return states, (states == 0) & ~lines["blank"].to_numpy(zero_copy_only=False)


def _summarize_splits(lines: _Batches) -> _Batches:
    for key, batches in _group_by_split(lines):
        states, record_counts = [0, 1], [0, 0]
        for batch in batches:
            for start in (0, 1):
                line_states, is_end = _track_quote_state(batch, states[start])
                states[start], record_counts[start] = (
                    line_states[-1],
                    record_counts[start] + is_end.sum(),
                )
        yield pa.record_batch(
            [[value] for value in (*key, *states, *record_counts)],
            _names(_SPLIT_SUMMARY_SCHEMA),
        )


def _compute_split_start_states(summaries: DataFrame) -> DataFrame:
    """Compute each split's start `state` and count records completed before it and in its file."""
    file_window = Window.partitionBy("file")
    preceding_window = file_window.orderBy("split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    from_closed = F.col("from_closed")
    flips = F.col("flips")
    flips_at_reset = F.zeroifnull(
        F.max(F.when(from_closed == F.col("from_open"), flips)).over(preceding_window)
    )
    record_count = F.when(F.col("state") == 1, F.col("ends_from_open")).otherwise(
        F.col("ends_from_closed")
    )
    return (
        summaries.withColumn(
            "flips", F.zeroifnull(F.sum(from_closed).over(preceding_window))
        )
        .withColumn("state", (flips - flips_at_reset) % 2)
        .select(
            *("file", "split", "state"),
            F.zeroifnull(F.sum(record_count).over(preceding_window)).alias(
                "ends_before"
            ),
            F.sum(record_count).over(file_window).alias("ends_in_file"),
        )
    )


def _extract_fragments(lines: _Batches) -> _Batches:
    """Yield each record's `text` fragment per batch, and whether it `begins` or `ends` a record."""
    for _, batches in _group_by_split(lines):
        state = record_count = None
        for batch in batches:
            if state is None:
                state = batch["state"][0].as_py()
                record_count = batch["ends_before"][0].as_py()
            line_states, is_end = _track_quote_state(batch, state)
            is_start = np.append(state, line_states[:-1]) == 0
            record_numbers = record_count + np.cumsum(is_end) - is_end
            state = line_states[-1]
            record_count = record_count + is_end.sum()

            is_terminated = record_numbers < batch["ends_in_file"][0].as_py()
            line_indexes = np.flatnonzero(
                is_end | (line_states == 1) & (is_start | is_terminated)
            )
            offsets = np.append(
                np.flatnonzero(np.diff(record_numbers[line_indexes], prepend=-1)),
                len(line_indexes),
            )
            first_indexes = line_indexes[offsets[:-1]]
            last_indexes = line_indexes[offsets[1:] - 1]
            texts = pc.binary_join(
                pa.ListArray.from_arrays(offsets, batch["line"].take(line_indexes)),
                "\n",
            )
            position_columns = (
                batch.select(["file", "split", "line_no"]).take(first_indexes).columns
            )
            columns = [
                *position_columns,
                record_numbers[first_indexes],
                texts,
                is_start[first_indexes],
                is_end[last_indexes],
            ]
            yield pa.record_batch(columns, _names(_FRAGMENT_SCHEMA))


def parse_records_distributed(text_df: DataFrame) -> DataFrame:
    """Parse lines from Spark's text source into rows of `file`, `record_no` and `record`."""
    line = F.col("value")
    lines = text_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line_no"),
        line.alias("line"),
        line.isin("", "\r").alias("blank"),
        ends_inside_quotes(line).cast("int").alias("from_closed"),
        ends_inside_quotes(F.concat(F.lit('"'), line)).cast("int").alias("from_open"),
    )
    start_states = materialize(
        _compute_split_start_states(
            lines.drop("line").mapInArrow(_summarize_splits, _SPLIT_SUMMARY_SCHEMA)
        )
    )
    lines_with_state = lines.join(
        start_states, ["file", "split"], "left"
    ).sortWithinPartitions("line_no")
    fragments = materialize(
        lines_with_state.mapInArrow(_extract_fragments, _FRAGMENT_SCHEMA)
    )

    record = F.when(F.col("ends"), strip_trailing_cr(F.col("text"))).otherwise(
        F.col("text")
    )
    fragments = fragments.withColumn("record", record)
    is_complete = F.col("begins") & F.col("ends")
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("split", "line_no", "record"))
    )["record"]
    grouped_fragments = fragments.filter(~is_complete).groupBy("file", "record_no")
    reassembled = grouped_fragments.agg(F.array_join(sorted_fragments, "\n"))
    return (
        fragments.filter(is_complete)
        .select("file", "record_no", "record")
        .union(reassembled)
    )
