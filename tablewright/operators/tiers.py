"""Cluster heavy-tailed values, such as prices, into tiers."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.iteration import (
    UNCONVERGED_COL,
    settle_across_tasks,
    solve_per_group,
)
from tablewright.operators.joins import null_safe_join
from tablewright.operators.partitioning import apply_by_group_size
from tablewright.operators.quantiles import value_counts
from tablewright.scratch import checkpoint, materialize

_TIER_SCHEMA = "tier int, count bigint, min double, max double, geometric_mean double"


def _tier_small_groups(
    df: DataFrame, keys: Sequence[str], tiers: int, passes: int
) -> DataFrame:
    def fit_kmeans(values: np.ndarray, weights: np.ndarray) -> list[tuple]:
        log_values = np.log(values)
        centroids = log_values.min() + np.ptp(log_values) / tiers * (
            np.arange(tiers) + 0.5
        )
        for _ in range(passes if len(log_values) > 1 else 1):
            nearest_tier = np.abs(log_values[:, None] - centroids).argmin(axis=1)
            tier_masks = {
                tier: nearest_tier == tier for tier in np.unique(nearest_tier)
            }
            for tier, mask in tier_masks.items():
                centroids[tier] = np.average(log_values[mask], weights=weights[mask])
        return [
            (
                tier,
                weights[mask].sum(),
                values[mask].min(),
                values[mask].max(),
                np.exp(centroids[tier]),
            )
            for tier, mask in tier_masks.items()
        ]

    return solve_per_group(df, keys, fit_kmeans, _TIER_SCHEMA)


def _tier_large_groups(
    df: DataFrame, keys: Sequence[str], tiers: int, passes: int
) -> DataFrame:
    points_df = materialize(df.withColumn("_x", F.log("_value")))
    log_value = F.col("_x")
    weight = F.col("_rows")
    low = F.min("_x")
    high = F.max("_x")
    centroid_cols = [f"_centre_{tier}" for tier in range(tiers)]
    distances = F.array(
        *(F.abs(log_value - F.col(centroid_col)) for centroid_col in centroid_cols)
    )
    nearest_tier = (F.array_position(distances, F.array_min(distances)) - 1).cast("int")

    def assign_tiers(state_df: DataFrame) -> DataFrame:
        return null_safe_join(points_df, state_df, keys).withColumn(
            "tier", nearest_tier
        )

    init_aggs, update_aggs, size_changed_flags = [], [], []
    for tier, centroid_col in enumerate(centroid_cols):
        size_col = f"_size_{tier}"
        init_aggs += [
            (low + (high - low) / tiers * (tier + 0.5)).alias(centroid_col),
            F.lit(0).alias(size_col),
        ]
        tier_weight = F.when(F.col("tier") == tier, weight).otherwise(0)
        mean = F.try_divide(F.sum(tier_weight * log_value), F.sum(tier_weight))
        update_aggs += [
            F.coalesce(mean, F.max(centroid_col)).alias(centroid_col),
            F.sum(tier_weight).alias(size_col),
        ]
        size_changed_flags.append(F.sum(tier_weight) != F.max(size_col))
    # Tiers are intervals in a fixed order, so any reassignment changes at least one tier's size.
    unconverged = F.array_max(F.array(*size_changed_flags)).alias(UNCONVERGED_COL)

    final_state_df = settle_across_tasks(
        points_df.groupBy(*keys).agg(*init_aggs),
        lambda state_df: assign_tiers(state_df)
        .groupBy(*keys)
        .agg(*update_aggs, unconverged),
        max_steps=passes - 1,
    )
    return (
        assign_tiers(final_state_df)
        .groupBy(*keys, "tier")
        .agg(
            F.sum(weight).alias("count"),
            F.min("_value").alias("min"),
            F.max("_value").alias("max"),
            F.exp(F.sum(weight * log_value) / F.sum(weight)).alias("geometric_mean"),
        )
    )


def compute_log_tiers(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    tiers: int = 5,
    max_passes: int = 20,
) -> DataFrame:
    """Cluster each group's positive values into tiers using k-means in log space.

    Initial centroids are evenly spaced, so the result is deterministic. Duplicate values are
    pre-aggregated into weighted points. Returns one row per group and non-empty `tier`, with its
    `count`, `min`, `max` and `geometric_mean`.
    """
    counts_df = checkpoint(
        value_counts(df.filter(F.col(value_col) > 0), keys, value_col)
    )
    tier_kwargs = {"keys": keys, "tiers": tiers, "passes": max_passes}
    small_group_fn = partial(_tier_small_groups, **tier_kwargs)
    large_group_fn = partial(_tier_large_groups, **tier_kwargs)
    return apply_by_group_size(counts_df, keys, small_group_fn, large_group_fn)
