"""Partitioning utilities for balancing rows across tasks and handling data skew."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators.joins import null_safe_join
from tablewright.scratch import checkpoint, materialize

# Session config key for the maximum number of rows from one group that a single task processes.
MAX_GROUP_ROWS_CONF = "spark.tablewright.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 100_000
# Up to this many hot keys are collected into a filter, avoiding a join in every downstream step.
_MAX_COLLECTED_GROUPS = 64

SLICE_COL = "_slice"

Operator = Callable[[DataFrame], DataFrame]


def max_group_rows(spark: SparkSession) -> int:
    """Return the session's `MAX_GROUP_ROWS_CONF` value, or the default if unset."""
    return int(spark.conf.get(MAX_GROUP_ROWS_CONF, str(_DEFAULT_MAX_GROUP_ROWS)))


def has_at_most_rows(df: DataFrame, max_rows: int) -> bool:
    """Return whether `df` has at most `max_rows` rows, stopping the scan once that is exceeded."""
    return not df.select().offset(max_rows).take(1)


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a table with few input splits so that all cores are used.

    Large inputs already have enough splits and are not shuffled. The plan for `df` must not
    contain a shuffle, because counting its partitions would execute it.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


class GroupSplit(NamedTuple):
    """Rows split into `ordinary` and `oversized` groups. A side with no groups is None.

    `figures` has one row per oversized group, with its keys and row `count`.
    """

    ordinary: DataFrame | None
    oversized: DataFrame | None = None
    figures: DataFrame | None = None

    def apply(self, small: Operator, large: Operator) -> DataFrame:
        """Apply `small` to ordinary groups and `large` to oversized ones, and union the results."""
        branches = ((small, self.ordinary), (large, self.oversized))
        return reduce(
            DataFrame.unionByName,
            (transform(df) for transform, df in branches if df is not None),
        )


def split_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    limit: int | None = None,
    extra_aggs: Sequence[Column] = (),
) -> GroupSplit:
    """Split groups of at most `limit` rows (default: `max_group_rows`) from larger ones.

    Groups are counted eagerly, so materialize `df` first if it is expensive to compute.
    `extra_aggs` are computed in the same pass and included in `GroupSplit.figures`.
    """
    limit = limit or max_group_rows(df.sparkSession)
    if has_at_most_rows(df, limit):
        return GroupSplit(df)
    group_stats_df = df.groupBy(*keys).agg(F.count("*").alias("count"), *extra_aggs)
    if not keys:
        return GroupSplit(None, df, group_stats_df)
    hot_stats_df = materialize(group_stats_df.filter(F.col("count") > limit))
    key_hash = F.xxhash64(*keys, *map(F.isnull, keys))
    hot_hashes = [
        value
        for (value,) in hot_stats_df.select(key_hash).take(_MAX_COLLECTED_GROUPS + 1)
    ]
    if not hot_hashes:
        return GroupSplit(df)
    if len(hot_hashes) <= _MAX_COLLECTED_GROUPS:
        is_hot_key = key_hash.isin(hot_hashes)
        return GroupSplit(df.filter(~is_hot_key), df.filter(is_hot_key), hot_stats_df)
    hot_keys_df = hot_stats_df.select(*keys)
    return GroupSplit(
        *(
            null_safe_join(df, hot_keys_df, keys, how)
            for how in ("left_anti", "left_semi")
        ),
        hot_stats_df,
    )


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    small: Operator,
    large: Operator,
    limit: int | None = None,
) -> DataFrame:
    """Apply `small` to groups of at most `limit` rows, and `large` to the rest.

    Most groups fit in a single task, where a plain window or collected list needs one shuffle.
    Only hot keys need a distributed strategy, which takes several shuffles.
    """
    return split_by_group_size(df, keys, limit).apply(small, large)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add group-level `aggregates` to every row, equivalent to a window partitioned by `keys`."""

    def aggregate_via_window(groups_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys)
        return groups_df.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )

    def aggregate_via_join(groups_df: DataFrame) -> DataFrame:
        agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
        return null_safe_join(
            groups_df, materialize(groups_df.groupBy(*keys).agg(*agg_exprs)), keys
        )

    return apply_by_group_size(df, keys, aggregate_via_window, aggregate_via_join)


def assign_range_slices(df: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Range-partition rows by `order_cols` into similarly sized slices, numbered in `SLICE_COL`.

    Order-dependent logic can then run as one window per slice regardless of group size, carrying
    a small amount of state between slices. Range boundaries are sampled, so the result is
    checkpointed to ensure that all consumers and task retries see the same boundaries.
    """
    return checkpoint(
        df.repartitionByRange(*order_cols).withColumn(SLICE_COL, F.spark_partition_id())
    )


def repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    """Repartition by slice ID, as a window's hash partitioning could put several in one task."""
    return sliced_df.repartitionById(
        max(sliced_df.rdd.getNumPartitions(), 1), SLICE_COL
    )


def with_running_aggregates(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    aggregates: Mapping[str, tuple[Callable[[Column | str], Column], Column]],
) -> DataFrame:
    """Add running aggregates within each group, ordered by `SLICE_COL` and `order_col`.

    Each entry in `aggregates` pairs `F.sum`, `F.min` or `F.max` with its input. Each slice is a
    separate window partition, seeded with a row that aggregates all preceding slices. `sliced_df`
    is read twice, except for unsliced groups, which are marked by a null `SLICE_COL`.
    """
    inputs_df = sliced_df.withColumns(
        {name: value for name, (_, value) in aggregates.items()}
    )
    agg_exprs = {name: agg_func(name) for name, (agg_func, _) in aggregates.items()}
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    by_slice = inputs_df.filter(F.isnotnull(SLICE_COL)).groupBy(*keys, SLICE_COL)
    slice_totals_df = by_slice.agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    seed_df = slice_totals_df.withColumns(
        {name: expr.over(preceding_window) for name, expr in agg_exprs.items()}
    )
    running_window = Window.partitionBy(*keys, SLICE_COL).orderBy(order_col)
    combined_df = inputs_df.unionByName(seed_df, allowMissingColumns=True)
    running_df = combined_df.withColumns(
        {name: expr.over(running_window) for name, expr in agg_exprs.items()}
    )
    return running_df.filter(F.isnotnull(order_col))
