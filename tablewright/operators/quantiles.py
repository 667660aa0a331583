"""Exact quantiles for groups of any size.

Spark's `percentile` holds all distinct values of a group in the memory of one task, and
`summary` is approximate. This module sorts a group in a single task only if it is known to be
small. The input is read more than once, so checkpoint it first if it is expensive to compute.
"""

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tablewright.operators.joins import null_safe_join
from tablewright.operators.partitioning import (
    split_by_group_size,
    has_at_most_rows,
    max_group_rows,
)
from tablewright.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Number of buckets per power of two in each refinement pass. A double has 52 bits of precision,
# so no bucket splits into more than about 2^21 sub-buckets, however dense the values are.
_BUCKETS_PER_DOUBLING = (2**10, 2**31)
_SMALLEST_EXPONENT = -1075

# Numbers use less memory than full rows, so a task may sort this multiple of its row limit.
_NUMBERS_PER_ROW = 4


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count each group's non-null values, returning `_value` (a double) and its count `_rows`."""
    non_null_df = df.filter(F.isnotnull(value_col))
    as_double = F.col(value_col).cast("double").alias("_value")
    return non_null_df.groupBy(*keys, as_double).agg(F.count("*").alias("_rows"))


def _bucket_index(value: Column, buckets_per_doubling: int) -> Column:
    """Return a log-scale bucket index that is monotonically non-decreasing in `value`."""
    exponent = F.log2(F.abs(value)) - _SMALLEST_EXPONENT
    return F.zeroifnull(F.floor(F.signum(value) * exponent * buckets_per_doubling))


def _select_ranks_by_sorting(
    df: DataFrame,
    keys: list[str],
    value_col: str,
    ranks: Mapping[str, Column],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    sorted_values = F.sort_array(F.collect_list(F.col(value_col).cast("double")))
    grouped_df = df.groupBy(*keys).agg(
        F.count("*").alias("count"), *extra_aggs, sorted_values.alias("_ordered")
    )
    rank_values = {
        name: F.get("_ordered", rank.cast("int")) for name, rank in ranks.items()
    }
    return (
        grouped_df.filter(F.col("count") > 0).withColumns(rank_values).drop("_ordered")
    )


def _contains_rank(rank: Column) -> Column:
    return (rank >= F.col("_start")) & (rank < F.col("_start") + F.col("_rows"))


def _placed(buckets_df: DataFrame, keys: list[str]) -> DataFrame:
    """Set `_start` to the rank of the first value in each sub-bucket (`_part`).

    `keys` identify the parent bucket, and each sub-bucket becomes the new `_range`. The first
    pass covers whole groups, so it also computes their `count` and `_mean`.
    """
    parent_window = Window.partitionBy(*keys)
    row_count = F.sum("_rows")
    updates = {
        "_start": F.col("_start")
        + row_count.over(parent_window.orderBy("_part"))
        - F.col("_rows"),
        "count": F.coalesce("count", row_count.over(parent_window)),
        "_mean": F.coalesce(
            "_mean", F.sum("_total").over(parent_window) / row_count.over(parent_window)
        ),
    }
    return (
        buckets_df.withColumns(updates)
        .drop("_range", "_total")
        .withColumnRenamed("_part", "_range")
    )


def _filter_target_buckets(
    buckets_df: DataFrame, keys: list[str], ranks: Iterable[Column]
) -> DataFrame:
    """Keep the sub-buckets of each `_range` that contain one of the target `ranks`."""
    return _placed(buckets_df, [*keys, "_range"]).filter(
        reduce(operator.or_, map(_contains_rank, ranks))
    )


def _init_single_bucket(values_df: DataFrame) -> DataFrame:
    null_stats = {
        "count": F.lit(None).cast("bigint"),
        "_mean": F.lit(None).cast("double"),
    }
    return values_df.withColumns({"_range": F.lit(0), "_start": F.lit(0), **null_stats})


def _aggregate_buckets(
    values_df: DataFrame, keys: list[str], bucket: Column
) -> DataFrame:
    return values_df.groupBy(
        *keys, "_range", "_start", "count", "_mean", bucket.alias("_part")
    ).agg(
        F.sum("_weight").alias("_rows"),
        F.sum(F.col("_weight") * F.col("_value")).alias("_total"),
        (F.min("_value") < F.max("_value")).alias("_divisible"),
    )


def _build_rank_aggregates(ranks: Mapping[str, Column]) -> list[Column]:
    value = F.col("_range")
    return [
        F.max(F.when(_contains_rank(rank), value)).alias(name)
        for name, rank in ranks.items()
    ]


def _narrow_to_rank_buckets(
    values_df: DataFrame, keys: list[str], ranks: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Return the small buckets that contain `ranks`, and their `_value` and `_weight` rows.

    Rows are counted per bucket, and the cumulative count locates the bucket for each rank.
    Only those few buckets are subdivided, so no group is sorted or shuffled in full.
    """
    too_large = F.col("_divisible") & (
        F.col("_rows") > max_group_rows(values_df.sparkSession)
    )
    remaining_df = _init_single_bucket(values_df)
    for resolution in _BUCKETS_PER_DOUBLING:
        bucket = _bucket_index(F.col("_value"), resolution)
        observation = Observation()
        target_df = _filter_target_buckets(
            _aggregate_buckets(remaining_df, keys, bucket), keys, ranks.values()
        )
        buckets_df = materialize(
            target_df.observe(observation, F.some(too_large).alias("too_large"))
        )
        remaining_df = null_safe_join(
            values_df.withColumn("_range", bucket),
            buckets_df,
            [*keys, "_range"],
            "inner",
        )
        if not observation.get.get("too_large"):
            break
    return buckets_df, remaining_df


def _select_ranks_by_bucketing(
    df: DataFrame, keys: list[str], value_col: str, ranks: Mapping[str, Column]
) -> DataFrame:
    values_df = df.select(*keys, F.col(value_col).cast("double").alias("_value"))
    _, remaining_df = _narrow_to_rank_buckets(
        values_df.withColumn("_weight", F.lit(1)), keys, ranks
    )
    target_values_df = _filter_target_buckets(
        _aggregate_buckets(remaining_df, keys, F.col("_value")), keys, ranks.values()
    )
    return target_values_df.groupBy(*keys, "count").agg(*_build_rank_aggregates(ranks))


def get_values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    get_ranks: Callable[[Column], Mapping[str, Column]],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return the `count` and the values at the requested ranks for each group with non-null values.

    `get_ranks` takes the count and maps each output column to a zero-based, ascending rank.
    An out-of-range rank yields null. `extra_aggs` are additional per-group aggregates.
    """
    keys, ranks = list(keys), get_ranks(F.col("count"))
    max_group_size = _NUMBERS_PER_ROW * max_group_rows(df.sparkSession)
    groups = split_by_group_size(
        df.filter(F.isnotnull(value_col)), keys, max_group_size, extra_aggs
    )

    def process_large_groups(large_df: DataFrame) -> DataFrame:
        rank_values_df = _select_ranks_by_bucketing(large_df, keys, value_col, ranks)
        return (
            null_safe_join(rank_values_df, groups.figures.drop("count"), keys)
            if extra_aggs
            else rank_values_df
        )

    return groups.apply(
        lambda small_df: _select_ranks_by_sorting(
            small_df, keys, value_col, ranks, extra_aggs
        ),
        process_large_groups,
    )


def _get_interpolation_ranks(
    shares: Mapping[str, float], count: Column
) -> dict[str, Column]:
    ranks = {}
    for name, probability in shares.items():
        position = (count - 1) * probability
        ranks[f"_below_{name}"], ranks[f"_above_{name}"] = F.floor(position), F.ceil(
            position
        )
    return ranks


def _interpolate_quantiles(df: DataFrame, shares: Mapping[str, float]) -> DataFrame:
    """Replace the values at the `_get_interpolation_ranks` ranks with interpolated quantiles."""

    def interpolate(name: str, probability: float) -> Column:
        lower = F.col(f"_below_{name}")
        upper = F.col(f"_above_{name}")
        fraction = (F.col("count") - 1) * probability % 1
        interpolated = lower * (1 - fraction) + upper * fraction
        return F.when(lower == upper, lower).otherwise(interpolated)

    df = df.withColumns(
        {name: interpolate(name, probability) for name, probability in shares.items()}
    )
    return df.drop(
        *(f"_{side}_{name}" for name in shares for side in ("below", "above"))
    )


def compute_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    shares: Mapping[str, float],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute the `count` and exact quantiles of each group with non-null values.

    `shares` maps each output column to a probability `p`. Quantiles are linearly interpolated at
    position `p * (count - 1)` of the sorted values, so the median of an even-sized group is the
    mean of its two middle values. `extra_aggs` are additional per-group aggregates.
    """
    rank_values_df = get_values_at_ranks(
        df, keys, value_col, partial(_get_interpolation_ranks, shares), extra_aggs
    )
    return _interpolate_quantiles(rank_values_df, shares)


def compute_quantiles_from_counts(
    counts_df: DataFrame, keys: Sequence[str], shares: Mapping[str, float]
) -> DataFrame:
    """Like `compute_quantiles`, but read materialized `value_counts` output.

    Also returns `mean`, `std`, `min` and `max`.
    """
    keys = list(keys)
    ranks = _get_interpolation_ranks(shares, F.col("count"))
    value, weight = F.col("_value"), F.col("_weight")
    values_df = counts_df.withColumnRenamed("_rows", "_weight")
    bucket_cols = {"_part": value, "_rows": weight, "_total": weight * value}
    if has_at_most_rows(
        counts_df, _NUMBERS_PER_ROW * max_group_rows(counts_df.sparkSession)
    ):
        ranked_df = _placed(
            _init_single_bucket(values_df).withColumns(bucket_cols), keys
        )
    else:
        # Rank only the values near the target ranks; the rest just need their group's mean.
        buckets_df, remaining_df = _narrow_to_rank_buckets(values_df, keys, ranks)
        target_values_df = _filter_target_buckets(
            remaining_df.withColumns(bucket_cols), keys, ranks.values()
        )
        group_stats_df = buckets_df.filter(_contains_rank(next(iter(ranks.values()))))
        with_mean_df = null_safe_join(
            values_df, group_stats_df.select(*keys, "count", "_mean"), keys
        )
        ranked_df = with_mean_df.unionByName(
            target_values_df.drop("_value", "_weight"), allowMissingColumns=True
        )
    sum_of_squares = F.sum(weight * (value - F.col("_mean")) ** 2)
    stats_df = ranked_df.groupBy(*keys, "count", F.col("_mean").alias("mean")).agg(
        F.sqrt(F.try_divide(sum_of_squares, F.col("count") - 1)).alias("std"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        *_build_rank_aggregates(ranks),
    )
    return _interpolate_quantiles(stats_df, shares)


def compute_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str = "median"
) -> DataFrame:
    """Compute the exact median of each group with non-null values."""
    return compute_quantiles(df, keys, value_col, {output_col: 0.5}).drop("count")
