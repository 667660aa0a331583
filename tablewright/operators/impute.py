"""Median imputation of null or non-positive amounts within peer groups."""

import operator
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.joins import null_safe_join
from tablewright.operators.partitioning import apply_by_group_size
from tablewright.operators.quantiles import compute_quantiles, get_values_at_ranks
from tablewright.scratch import materialize


def _positive_or_null(amount: str) -> Column:
    return F.when(F.col(amount) > 0, F.col(amount))


def _has_non_null_keys(keys: Sequence[str]) -> Column:
    return reduce(operator.and_, map(F.isnotnull, keys), F.lit(True))


def compute_peer_medians(df: DataFrame, keys: Sequence[str], amount: str) -> DataFrame:
    """Return the count (`peers`) and exact `peer_median` of the positive amounts in each group.

    Rows with a null in any key column are excluded because their peer group is unknown.
    """
    valid_df = df.filter((F.col(amount) > 0) & _has_non_null_keys(keys))
    return compute_quantiles(
        valid_df, keys, amount, {"peer_median": 0.5}
    ).withColumnRenamed("count", "peers")


def impute_small_groups(
    df: DataFrame, keys: Sequence[str], amount: str, output: str
) -> DataFrame:
    """Impute as in `impute_median`, using a window. Each group must fit in a single task."""
    median = F.median(F.when(_has_non_null_keys(keys), _positive_or_null(amount))).over(
        Window.partitionBy(*keys)
    )
    return df.withColumn(output, F.coalesce(_positive_or_null(amount), median))


def impute_large_groups(
    df: DataFrame, keys: Sequence[str], amount: str, output: str
) -> DataFrame:
    """Impute as in `impute_median` by joining group medians back. Handles groups of any size."""
    joined_df = null_safe_join(
        df, materialize(compute_peer_medians(df, keys, amount).drop("peers")), keys
    )
    return joined_df.withColumn(
        output, F.coalesce(_positive_or_null(amount), "peer_median")
    ).drop("peer_median")


def impute_median(
    df: DataFrame, keys: Sequence[str], amount: str, output: str
) -> DataFrame:
    """Set `output` to the amount if positive, otherwise to the peer median (null if no peers).

    Peers are the rows with equal, non-null `keys` and a positive amount.
    """
    impute_kwargs = {"keys": keys, "amount": amount, "output": output}
    return apply_by_group_size(
        df,
        keys,
        partial(impute_small_groups, **impute_kwargs),
        partial(impute_large_groups, **impute_kwargs),
    )


def with_leave_one_out_median(
    df: DataFrame, keys: Sequence[str], amount: str, output: str
) -> DataFrame:
    """Return the rows with a positive amount, adding their leave-one-out peer median as `output`.

    Removing a value shifts every larger value down by one rank, so the values around a group's
    median determine the result for all of its rows. This avoids a pairwise self-join.
    """

    def get_middle_ranks(count: Column) -> dict[str, Column]:
        midpoint = (count - 2) / 2
        low, high = F.floor(midpoint), F.ceil(midpoint)
        return {
            "_low": low,
            "_low_next": low + 1,
            "_high": high,
            "_high_next": high + 1,
        }

    def get_leave_one_out_value(name: str) -> Column:
        return F.when(F.col(name) < F.col(amount), F.col(name)).otherwise(
            F.col(f"{name}_next")
        )

    middle_ranks = get_middle_ranks(F.col("_count"))

    def add_middle_values_via_window(groups_df: DataFrame) -> DataFrame:
        rank_window = Window.partitionBy(*keys).orderBy(amount)
        full_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        rank_cols = {
            "_rank": F.row_number().over(rank_window) - 1,
            "_count": F.count("*").over(full_window),
        }
        middle_values = {
            name: F.max(F.when(F.col("_rank") == rank, F.col(amount))).over(full_window)
            for name, rank in middle_ranks.items()
        }
        return groups_df.withColumns(rank_cols).withColumns(middle_values).drop("_rank")

    def add_middle_values_via_join(groups_df: DataFrame) -> DataFrame:
        middle_values_df = get_values_at_ranks(
            groups_df, keys, amount, get_middle_ranks
        )
        return null_safe_join(
            groups_df,
            materialize(middle_values_df.withColumnRenamed("count", "_count")),
            keys,
        )

    enriched_df = apply_by_group_size(
        df.filter(F.col(amount) > 0),
        keys,
        add_middle_values_via_window,
        add_middle_values_via_join,
    )
    median = (get_leave_one_out_value("_low") + get_leave_one_out_value("_high")) / 2
    estimate = F.when(_has_non_null_keys(keys) & (F.col("_count") > 1), median)
    return enriched_df.withColumn(output, estimate).drop("_count", *middle_ranks)
