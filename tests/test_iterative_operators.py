"""Tests for sigma clipping, log-scale tiers and adjusted effects against NumPy references."""

import numpy as np
import pytest

from tablewright.operators.clipping import compute_sigma_clipped_stats
from tablewright.operators.effects import adjusted_effects
from tablewright.operators.tiers import compute_log_tiers
from tablewright.plans.postings import queries as postings
from tablewright.plans.postings.cleaning import parse_postings
from tablewright.plans.products import queries as products
from tablewright.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.frames import frame


def group_values(rows):
    groups = {}
    for *key, value in rows:
        if value is not None:
            groups.setdefault(tuple(key), []).append(value)
    return [(key, np.array(values)) for key, values in groups.items()]


def expected_clipping(rows):
    for key, values in group_values(rows):
        inliers = values
        while (
            np.ptp(inliers) > 0
            and (
                is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std(ddof=1)
            ).any()
        ):
            inliers = inliers[~is_outlier]
        std = inliers.std(ddof=1) if len(inliers) > 1 else None
        yield (
            *key,
            len(inliers),
            len(values) - len(inliers),
            inliers.mean(),
            std,
            inliers.min(),
            inliers.max(),
        )


def expected_tiers(rows, passes=20):
    for key, values in group_values(row for row in rows if (row[-1] or 0) > 0):
        x = np.log(values)
        centroids = x.min() + np.ptp(x) / 5 * (np.arange(5) + 0.5)
        tiers = np.zeros(len(x), dtype=int)
        for _ in range(passes if np.ptp(x) else 0):
            tiers = abs(x[:, None] - centroids).argmin(axis=1)
            for tier in set(tiers):
                centroids[tier] = x[tiers == tier].mean()
        for tier in set(tiers.tolist()):
            members = values[tiers == tier]
            yield (
                *key,
                tier,
                len(members),
                members.min(),
                members.max(),
                np.exp(np.log(members).mean()),
            )


def expected_effects(rows, penalty):
    subjects, controls, values = zip(*rows)
    names, subject_index = np.unique(subjects, return_inverse=True)
    control_index = np.unique(controls, return_inverse=True)[1]
    design = np.hstack(
        [np.eye(index.max() + 1)[index] for index in (subject_index, control_index)]
    )
    normal_matrix = design.T @ design + penalty * np.eye(design.shape[1])
    effects = np.linalg.solve(
        normal_matrix, design.T @ (np.array(values) - np.mean(values))
    )
    return list(zip(names.tolist(), np.bincount(subject_index).tolist(), effects))


def test_sigma_clipping_iteratively_removes_masked_outliers(spark, either_size):
    inliers = np.random.default_rng(1).normal(100, 5, 200).tolist()
    rows = [
        *(
            ("peeled", value)
            for value in [*inliers, *(10.0**power for power in range(3, 60, 9))]
        ),
        *[("constant", 0.1)] * 30,
        (None, 7.0),
        ("valueless", None),
    ]
    actual = compute_sigma_clipped_stats(
        frame(spark, "key string, x double", rows), ["key"], "x"
    )
    assert_same_rows(actual.collect(), expected_clipping(rows))


def test_clipped_salary_stats_match_reference(spark, mixed_dir):
    jobs = postings.clean_jobs(spark, mixed_dir).dropna(subset=["salary_unit"])
    rows = jobs.select("salary_unit", "experience_level", "salary_estimate").collect()
    actual = postings.salary_clipped_stats(spark, mixed_dir)
    assert_same_rows(actual.collect(), expected_clipping(rows))


@pytest.mark.parametrize("passes", [1, 20])
def test_log_tiers_stop_after_max_passes(spark, passes, either_size):
    prices = np.random.default_rng(2).lognormal(6, 1.5, 400).round(1).tolist()
    rows = [
        *(("many", price) for price in prices),
        *[("single", 0.7)] * 7,
        *((None, price) for price in (1.0, 2.0, 1000.0, 0.0, -3.0, None)),
    ]
    actual = compute_log_tiers(
        frame(spark, "key string, x double", rows), ["key"], "x", max_passes=passes
    )
    assert_same_rows(actual.collect(), expected_tiers(rows, passes))


def test_price_tiers_match_reference(spark, mixed_dir):
    prices = products.clean_products(spark, mixed_dir).select(
        "main_category", "actual_price"
    )
    actual = products.price_tiers(spark, mixed_dir)
    assert_same_rows(actual.collect(), expected_tiers(prices.collect()))


def test_pay_premiums_match_ridge_regression_solution(spark, mixed_dir):
    parsed_df = parse_postings(read_table(spark, mixed_dir, "job_postings"))
    eligible_df = parsed_df.filter(
        "job_title IS NOT NULL AND salary_unit = 'per year' AND amount >= 1000"
    )
    effects = expected_effects(
        eligible_df.selectExpr("company", "job_title", "ln(amount)").collect(), 5
    )
    expected = [(company, count, np.exp(effect)) for company, count, effect in effects]
    assert_same_rows(
        postings.company_pay_premium(spark, mixed_dir).collect(), expected, 1e-8
    )


def test_constant_values_yield_zero_effects(spark):
    df = frame(
        spark, "a string, b string, y double", [("p", "q", 2.0), ("r", "q", 2.0)]
    )
    actual = adjusted_effects(df, "a", "b", "y", penalty=5)
    assert_same_rows(actual.collect(), [("p", 1, 0.0), ("r", 1, 0.0)])
