"""Check order-dependent and per-group operators against plain Python reference implementations."""

import random
import statistics
from datetime import date, timedelta
from itertools import accumulate, groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright.operators.fill import forward_backward_fill
from tablewright.operators.impute import impute_median, with_leave_one_out_median
from tablewright.operators.partitioning import with_group_aggregates
from tablewright.operators.periods import (
    sessionize,
    with_rolling_aggregates,
    build_scd2_history,
)
from tablewright.operators.ranking import (
    with_cumulative_share,
    count_frequencies,
    deduplicate_keep_first,
    top_k,
)
from tests.comparison import assert_same_rows
from tests.frames import frame, collect_tuples

KEYS = ["hot"] * 30 + [None, None, *(f"key {i}" for i in range(25))]


def shuffled_rows(count, make_values):
    """Generate unordered (id, key, ...) rows, about half of which share one hot key."""
    rng = random.Random(count)
    ids = rng.sample(range(-(2**40), 2**40), count)
    return [(row_id, rng.choice(KEYS), *make_values(rng)) for row_id in ids]


def group_by_key(rows):
    return [
        sorted(row for row in rows if row[1] == key) for key in {row[1] for row in rows}
    ]


def fill_list(values):
    non_null = [value for value in values if value is not None]
    filled = accumulate(
        [*non_null[:1], *values], lambda acc, x: acc if x is None else x
    )
    return list(filled)[-len(values) :]


def test_nulls_are_forward_filled_then_backward_filled(spark, either_size):
    def make_values(rng):
        sparse_value = rng.choice("ab") if rng.random() < 0.02 else None
        return rng.choice([None, None, "", "x", "y"]), sparse_value

    rows = shuffled_rows(250, make_values)
    expected = []
    for group in group_by_key(rows):
        ids, keys, *columns = zip(*group)
        expected += zip(ids, keys, *map(fill_list, columns))
    df = frame(spark, "id bigint, key string, dense string, rare string", rows)
    assert_same_rows(
        forward_backward_fill(df, ["key"], ["dense", "rare"], "id").collect(), expected
    )


@pytest.fixture
def amounts():
    return shuffled_rows(
        250, lambda rng: [rng.choice([None, 0.0, 50.0, rng.uniform(1, 99)])]
    )


def peer_median(rows, key, without=None):
    group_values = [
        x
        for row_id, row_key, x in rows
        if key and row_key == key and x and row_id != without
    ]
    return statistics.median(group_values) if group_values else None


def test_null_and_zero_amounts_are_imputed_with_group_median(
    spark, amounts, either_size
):
    expected = [
        (row_id, key, x, x or peer_median(amounts, key)) for row_id, key, x in amounts
    ]
    df = frame(spark, "id bigint, key string, x double", amounts)
    assert_same_rows(impute_median(df, ["key"], "x", "filled").collect(), expected, 0)


def test_leave_one_out_median_excludes_current_row(spark, amounts, either_size):
    expected = [
        (i, key, x, peer_median(amounts, key, without=i)) for i, key, x in amounts if x
    ]
    df = frame(spark, "id bigint, key string, x double", amounts)
    assert_same_rows(
        with_leave_one_out_median(df, ["key"], "x", "others").collect(), expected
    )


def test_group_aggregates_are_added_to_each_row(spark, amounts, either_size):
    expected = [(*row, len(group)) for group in group_by_key(amounts) for row in group]
    df = frame(spark, "id bigint, key string, x double", amounts)
    assert_same_rows(
        with_group_aggregates(df, ["key"], {"n": F.count("*")}).collect(), expected
    )


@given(st.lists(st.sampled_from([None, "", "a", "A", "a "]), min_size=1, max_size=20))
def test_deduplication_keeps_first_row_per_key_and_is_idempotent(spark, keys):
    df = frame(
        spark, "id int, key string", reversed(list(enumerate(keys)))
    ).repartition(3)
    deduplicated = deduplicate_keep_first(df, ["key"], "id")
    expected = {(keys.index(key), key) for key in keys}
    assert_same_rows(deduplicated.collect(), expected)
    assert_same_rows(
        deduplicate_keep_first(deduplicated, ["key"], "id").collect(), expected
    )


def test_top_k_breaks_ties_by_id_and_ranks_nulls_last(spark):
    rows = [(1, None), (2, 5.0), (3, None), (4, 9.0), (5, 5.0), (6, None), (7, -1.0)]
    actual = top_k(frame(spark, "id int, x double", rows), "x", "id", 5)
    assert collect_tuples(actual) == [
        (1, 4, 9.0),
        (2, 2, 5.0),
        (3, 5, 5.0),
        (4, 7, -1.0),
        (5, 1, None),
    ]


def test_frequencies_are_sorted_by_descending_count(spark):
    df = frame(spark, "x string", [("b",), (None,), ("a",), (None,)])
    assert collect_tuples(count_frequencies(df, "x")) == [(None, 2), ("a", 1), ("b", 1)]


def test_cumulative_share_is_monotonic_and_ends_at_exactly_one(spark, either_size):
    rows = shuffled_rows(
        300, lambda rng: [rng.choice([0.1, 0.1, 1e-13, rng.expovariate(0.01)])]
    )
    df = frame(spark, "id bigint, key string, x double", rows)
    actual = collect_tuples(with_cumulative_share(df, "x", "id").orderBy("position"))

    ranked = sorted(rows, key=lambda row: (-row[2], row[0]))
    running_totals = list(accumulate(row[2] for row in ranked))
    expected = [
        (*row, i + 1, running_totals[i] / running_totals[-1])
        for i, row in enumerate(ranked)
    ]
    assert_same_rows(actual, expected)
    shares = [row[-1] for row in actual]
    assert shares == sorted(shares)
    assert shares[-1] == 1


@pytest.mark.parametrize("change_rate", [0.02, 0.5])
def test_scd2_history_collapses_consecutive_equal_values(
    spark, either_size, change_rate
):
    rows = shuffled_rows(300, lambda rng: [None if rng.random() < change_rate else 1])
    expected = []
    for group in group_by_key(rows):
        runs = [list(run) for _, run in groupby(group, key=lambda row: row[2])]
        end_times = [run[0][0] for run in runs[1:]] + [None]
        for version, (run, valid_to) in enumerate(zip(runs, end_times), 1):
            valid_from, key, value = run[0]
            expected.append((key, version, value, valid_from, valid_to, len(run)))
    df = frame(spark, "time bigint, key string, x int", rows)
    assert_same_rows(build_scd2_history(df, ["key"], ["x"], "time").collect(), expected)


def test_sessionize_splits_only_when_max_gap_is_exceeded(spark):
    def offset_to_date(offset):
        return None if offset is None else date(2024, 1, 1) + timedelta(offset)

    day_offsets = {9: 0, 2: 30, 7: 0, 3: 61, 4: None, 5: None}
    rows = [
        (row_id, None, offset_to_date(offset)) for row_id, offset in day_offsets.items()
    ]
    df = frame(spark, "id int, key string, day date", rows)
    expected = [
        (None, 7, offset_to_date(0), offset_to_date(30), 3),
        (None, 3, offset_to_date(61), offset_to_date(61), 1),
        (None, 4, None, None, 1),
        (None, 5, None, None, 1),
    ]
    assert_same_rows(sessionize(df, ["key"], "day", "id", 30).collect(), expected)


def test_rolling_aggregates_match_sliding_window(spark):
    rng = random.Random(3)
    boundary_times = [-10_000, 0, 1, 9, 10, 9_999, 10_000, 10_001, 10_010]
    events = {
        (key, ts)
        for key in ("a", None)
        for ts in [*boundary_times, *rng.sample(range(40_000), 300)]
    }
    rows = [(key, ts, rng.randrange(10_000)) for key, ts in events]
    df = frame(spark, "key string, at bigint, x int", rows)
    aggregates = {"n": (F.sum, F.lit(1)), "low": (F.min, F.col("x"))}
    timestamped = df.withColumn("time", F.timestamp_micros("at"))
    actual = with_rolling_aggregates(
        timestamped, ["key"], "time", timedelta(milliseconds=10), aggregates
    )

    def build_expected_row(key, ts, x):
        window_values = [
            y
            for row_key, row_ts, y in rows
            if row_key == key and ts - 10_000 <= row_ts < ts
        ]
        return key, ts, x, len(window_values) or None, min(window_values, default=None)

    assert_same_rows(
        actual.drop("time").collect(), [build_expected_row(*row) for row in rows]
    )
