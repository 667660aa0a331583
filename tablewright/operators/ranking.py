"""Deduplication, top-k selection, frequency tables and global rankings."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.literals import collection_literal, quoted
from tablewright.operators.partitioning import (
    SLICE_COL,
    assign_range_slices,
    repartition_by_slice,
)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies the limit before the shuffle, so even the largest group shuffles only
    `k` rows from each input partition.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= k
    )


def deduplicate_keep_first(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order_by`.

    `dropDuplicates` would keep an arbitrary row. Null keys are treated as equal.
    """
    return top_k_per_group(df, keys, order_by, 1, "_position").drop("_position")


def deduplicate_and_sum_weights(
    df: DataFrame, keys: Sequence[str], order_by: str, weight_col: str
) -> DataFrame:
    """Like `deduplicate_keep_first`, but set `weight_col` to its sum over the whole group."""
    first_row = F.min_by(F.struct(*map(quoted, df.columns)), order_by).withField(
        weight_col, F.sum(weight_col)
    )
    return df.groupBy(*keys).agg(first_row.alias("_first")).select("_first.*")


def top_k(df: DataFrame, value_col: str, tiebreak_col: str, k: int) -> DataFrame:
    """Return the `k` rows with the highest numeric `value_col`, with a 1-based `position`.

    Nulls sort last. Ties are broken by ascending `tiebreak_col`.
    """
    top_df = df.orderBy(F.desc_nulls_last(value_col), tiebreak_col).limit(k)
    row = F.struct(*map(quoted, df.columns)).alias("row")
    entries = F.sort_array(
        F.collect_list(
            F.struct(F.isnull(value_col), F.negative(value_col), tiebreak_col, row)
        )
    )
    ranked_df = top_df.agg(entries.alias("entries")).select(F.posexplode("entries.row"))
    return ranked_df.select((F.col("pos") + 1).alias("position"), "col.*")


def count_frequencies(df: DataFrame, column: str) -> DataFrame:
    """Count each value, including null, and sort by descending `count`, then by value."""
    return df.groupBy(column).count().orderBy(F.desc("count"), column)


def compute_group_mode(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each group's most frequent non-null value of `column`, or the smallest if tied."""
    counts_df = df.filter(F.isnotnull(column)).groupBy(*keys, column).count()
    return deduplicate_keep_first(counts_df, keys, F.desc("count"), column).drop(
        "count"
    )


def with_global_row_number(df: DataFrame, output_col: str, *order_by: str) -> DataFrame:
    """Add consecutive 1-based row numbers by `order_by`, collecting only one count per slice."""
    sliced_df = assign_range_slices(df, *order_by)
    slice_sizes = dict(sliced_df.groupBy(SLICE_COL).count().collect())
    row_offsets = accumulate(
        (
            slice_sizes.get(slice_id, 0)
            for slice_id in range(max(slice_sizes, default=0))
        ),
        initial=0,
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(SLICE_COL).orderBy(*order_by)
    )
    position = (
        collection_literal(list(row_offsets), "array<bigint>")[F.col(SLICE_COL)]
        + local_row_number
    )
    return (
        repartition_by_slice(sliced_df).withColumn(output_col, position).drop(SLICE_COL)
    )


def with_cumulative_share(
    df: DataFrame, value_col: str, tiebreak_col: str
) -> DataFrame:
    """Rank all rows by a positive `value_col`, descending, with their cumulative share of its sum.

    Adds `position` and `cumulative_share`. Each slice of the ranking is numbered and summed
    independently; only one count and one sum per slice are collected, to offset later slices.
    """
    order_by = [F.desc(value_col), F.asc(tiebreak_col)]
    sliced_df = assign_range_slices(df, *order_by)
    stats_rows = (
        sliced_df.groupBy(SLICE_COL).agg(F.count("*"), F.sum(value_col)).collect()
    )
    stats_by_slice = {
        slice_id: (row_count, total) for slice_id, row_count, total in stats_rows
    }
    slice_stats = [
        stats_by_slice.get(slice_id, (0, 0.0))
        for slice_id in range(max(stats_by_slice, default=0) + 1)
    ]
    row_offsets = list(
        accumulate((row_count for row_count, _ in slice_stats), initial=0)
    )
    sum_offsets = list(accumulate((total for _, total in slice_stats), initial=0.0))

    slice_id = F.col(SLICE_COL)
    sum_offsets_lit = collection_literal(sum_offsets, "array<double>")
    running_window = (
        Window.partitionBy(SLICE_COL)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    position = collection_literal(row_offsets, "array<bigint>")[slice_id] + F.count(
        "*"
    ).over(running_window)
    # Floating-point sums depend on summation order. Rounding errors must not make the share
    # decrease across a slice boundary or prevent it from ending at exactly 1.
    running_sum = F.least(
        sum_offsets_lit[slice_id] + F.sum(value_col).over(running_window),
        sum_offsets_lit[slice_id + 1],
    )
    share = F.when(position == row_offsets[-1], 1.0).otherwise(
        running_sum / sum_offsets[-1]
    )
    ranked_df = repartition_by_slice(sliced_df).withColumns(
        {"position": position, "cumulative_share": share}
    )
    return ranked_df.drop(SLICE_COL)
