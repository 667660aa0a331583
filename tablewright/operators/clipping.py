"""Outlier-robust statistics using iterative sigma clipping."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.iteration import (
    UNCONVERGED_COL,
    settle_across_tasks,
    solve_per_group,
)
from tablewright.operators.joins import null_safe_join
from tablewright.operators.partitioning import apply_by_group_size
from tablewright.operators.statistics import build_summary_aggregates
from tablewright.scratch import checkpoint, materialize

_STATS_SCHEMA = (
    "kept bigint, removed bigint, mean double, std double, min double, max double"
)


def _clip_small_groups(
    df: DataFrame, keys: Sequence[str], deviations: float
) -> DataFrame:
    def clip(values: np.ndarray) -> list[tuple]:
        inliers = values
        while inliers.min() < inliers.max():
            is_outlier = np.abs(inliers - inliers.mean()) > deviations * inliers.std(
                ddof=1
            )
            if not is_outlier.any():
                break
            inliers = inliers[~is_outlier]
        std = inliers.std(ddof=1) if len(inliers) > 1 else None
        return [
            (
                len(inliers),
                len(values) - len(inliers),
                inliers.mean(),
                std,
                inliers.min(),
                inliers.max(),
            )
        ]

    return solve_per_group(df, keys, clip, _STATS_SCHEMA)


def _sigma_clip_large_groups(
    df: DataFrame, keys: Sequence[str], deviations: float
) -> DataFrame:
    """Sigma-clip across tasks. Inliers form one interval, so the state is one row per group."""
    values, value = materialize(df), F.col("_value")
    low, high = F.col("min"), F.col("max")

    def is_outlier(column: Column) -> Column:
        return F.abs(column - F.col("mean")) > F.col("std") * deviations

    def build_aggregates(inlier_value: Column) -> list[Column]:
        removed_count = F.count_if(F.isnull(inlier_value)).alias("removed")
        return [
            F.count(inlier_value).alias("kept"),
            removed_count,
            *build_summary_aggregates(inlier_value),
        ]

    def compute_stats(values_df: DataFrame, inlier_value: Column) -> DataFrame:
        stats = values_df.groupBy(*keys).agg(*build_aggregates(inlier_value))
        return stats.withColumn(
            UNCONVERGED_COL, (low < high) & (is_outlier(low) | is_outlier(high))
        )

    def clip(stats: DataFrame) -> DataFrame:
        is_inlier = value.between(low, high) & ~(
            F.col(UNCONVERGED_COL) & is_outlier(value)
        )
        return compute_stats(
            null_safe_join(values, stats, keys), F.when(is_inlier, value)
        )

    return settle_across_tasks(compute_stats(values, value), clip).drop(UNCONVERGED_COL)


def compute_sigma_clipped_stats(
    df: DataFrame, keys: Sequence[str], value_col: str, deviations: float = 3.0
) -> DataFrame:
    """Compute per-group statistics after iteratively removing outliers.

    One extreme value inflates the standard deviation and masks smaller outliers, so clipping
    repeats until all remaining values are within `deviations` standard deviations of their mean.
    Returns the `kept` and `removed` counts, and the `mean`, `std`, `min` and `max` of the inliers.
    """
    if deviations < 1:
        raise ValueError("Less than one deviation could remove every value")
    values = df.select(*keys, F.col(value_col).cast("double").alias("_value")).dropna(
        subset="_value"
    )
    kwargs = {"keys": keys, "deviations": deviations}
    clip_small = partial(_clip_small_groups, **kwargs)
    clip_large = partial(_sigma_clip_large_groups, **kwargs)
    return apply_by_group_size(checkpoint(values), keys, clip_small, clip_large)
