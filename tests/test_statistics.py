"""Test quantiles, histograms and profiles against NumPy and pandas."""

import random
import statistics

import numpy as np
import pandas as pd
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tablewright.operators import profile
from tablewright.operators.quantiles import compute_medians, compute_quantiles
from tablewright.operators.statistics import compute_histogram, summarize
from tablewright.scratch import checkpoint, materialize
from tests.comparison import assert_same_rows
from tests.frames import frame, collect_tuples

_RNG = random.Random(3)
GROUPS = {
    "spread": [_RNG.lognormvariate(5, 3) * _RNG.choice([-1, 1]) for _ in range(500)],
    "packed": [1e9 + _RNG.random() * 1e-3 for _ in range(300)],
    "ties": [float(_RNG.randrange(3)) for _ in range(200)],
    "extremes": [-1e100, -5e-324, -0.0, 0.0, 5e-324, 1e-300, 1.0, 3e100],
    "four": [1.0, 2.0, 3.0, 4.0],
    None: [7.0],
}


@pytest.fixture
def grouped(spark):
    rows = [(key, value) for key, values in GROUPS.items() for value in [*values, None]]
    return frame(spark, "key string, x double", [*rows, ("valueless", None)])


def test_quantiles_are_exact(grouped, either_size):
    probabilities = {"low": 0.0, "p10": 0.1, "p50": 0.5, "p75": 0.75, "high": 1.0}
    expected = [
        (key, len(values), *np.quantile(values, list(probabilities.values())).tolist())
        for key, values in GROUPS.items()
    ]
    assert_same_rows(
        compute_quantiles(grouped, ["key"], "x", probabilities).collect(),
        expected,
        1e-14,
    )


def test_summary_statistics_match_reference(grouped, either_size):
    expected = [
        (
            *(key, len(values), statistics.fmean(values)),
            statistics.stdev(values) if len(values) > 1 else None,
            *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]).tolist(),
        )
        for key, values in GROUPS.items()
        if key != "packed"
    ]
    filtered_df = grouped.where("key IS DISTINCT FROM 'packed'")
    assert_same_rows(summarize(filtered_df, ["key"], "x").collect(), expected)


def test_median_without_grouping_keys(spark, either_size):
    assert collect_tuples(compute_medians(spark.range(100), [], "id")) == [(49.5,)]
    assert collect_tuples(compute_medians(spark.range(0), [], "id")) == []


def test_approximate_quartiles_are_within_rank_error(spark):
    count = 50_000
    row = summarize(
        spark.range(count).repartition(7), [], "id", rank_error=0.001
    ).first()
    assert (row["count"], row["min"], row["max"]) == (count, 0, count - 1)
    for name, probability in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
        assert abs(row[name] - probability * count) <= 0.001 * count


@given(st.lists(st.integers(-1000, 10**9), min_size=1, max_size=30))
@example([0, 20, 20, 100])
@example([10, 10])
@example([0])
def test_histograms_match_pandas(spark, values):
    bins, edges = pd.cut(np.array(values, dtype=float), 5, labels=False, retbins=True)
    expected = [(i, edges[i], edges[i + 1], int((bins == i).sum())) for i in range(5)]
    actual = compute_histogram(
        frame(spark, "x double", [(value,) for value in [*values, None]]), [], "x"
    )
    assert_same_rows(actual.drop("range").collect(), expected, 1e-15)


def test_histogram_labels_never_use_scientific_notation(spark):
    actual = compute_histogram(frame(spark, "x double", [(0.0,), (5e8,)]), [], "x")
    assert actual.first()["range"] == "(-500000.000, 100000000.000]"


def test_histogram_of_all_null_column_is_empty(spark):
    assert compute_histogram(frame(spark, "x double", [(None,)]), [], "x").isEmpty()


def test_profile_handles_mixed_types_and_special_column_names(spark):
    rows = [
        (3, "b", 1, None),
        (1, "b", 1, None),
        (2, "a", None, None),
        (9, "a", 4, None),
    ]
    df = frame(spark, "id int, `a.b` string, count int, value string", rows)
    sections = {
        name: collect_tuples(section)
        for name, section in profile.profile_table(df, "id").items()
    }
    null_numeric_stats = (None,) * 7
    assert sections["info"] == [
        ("a.b", 0, 4, "string"),
        ("count", 1, 3, "int"),
        ("value", 2, 0, "string"),
    ]
    assert sections["head"][:2] == [(1, "b", 1, None), (2, "a", None, None)]
    assert_same_rows(
        sections["describe"],
        [
            ("a.b", 4, 2, "a", 2, *null_numeric_stats),
            ("count", 3, None, None, None, 2.0, 3**0.5, 1.0, 1.0, 1.0, 2.5, 4.0),
            ("value", 0, 0, None, None, *null_numeric_stats),
        ],
    )
    assert sections["nulls"] == [("a.b", 0), ("count", 1), ("value", 4)]
    assert sections["duplicates"] == [(1,)]


@pytest.mark.parametrize("copies", [0, 3])
def test_profile_counts_nulls_and_duplicates_in_one_scan(spark, monkeypatch, copies):
    rows = [(1, "long" * 20, None), (None, None, None), (2, "", "x")] * copies
    input_df = materialize(frame(spark, "id int, rows string, present string", rows))
    scans = []

    def checkpoint_spy(df):
        scans.append(
            df._jdf.queryExecution().sparkPlan().toString().count("struct<rows:string")
        )
        return checkpoint(df)

    monkeypatch.setattr(profile, "checkpoint", checkpoint_spy)
    sections = profile.profile_table(input_df, "id")
    assert collect_tuples(sections["nulls"]) == [
        ("rows", copies),
        ("present", 2 * copies),
    ]
    assert collect_tuples(sections["info"].select("non_null")) == [
        (2 * copies,),
        (copies,),
    ]
    assert collect_tuples(sections["duplicates"]) == [(len(rows) - len(set(rows)),)]
    # The describe section's single scan fetches the most frequent string values.
    assert (scans, sections["duplicates"].inputFiles()) == ([1], [])


def test_drift_distance_is_null_for_empty_baseline(spark):
    base = frame(spark, "a string", [("x",), (None,)])
    feed = frame(spark, "a string", [("x",), ("y",), ("y",), ("y",)])
    assert collect_tuples(profile.compute_drift(base, feed, ["a"])) == [
        ("a", 0.5, 0.0, 1, 0.75)
    ]
    assert collect_tuples(profile.compute_drift(base.limit(0), feed, ["a"])) == [
        ("a", None, 0.0, 2, None)
    ]
