"""Forward and backward fill of null values within groups."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablewright.operators.joins import null_safe_join
from tablewright.operators.partitioning import (
    SLICE_COL,
    apply_by_group_size,
    assign_range_slices,
    repartition_by_slice,
)

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


def _get_boundary_fill_values(
    sliced: DataFrame, keys: Sequence[str], columns: Sequence[str], order: str
) -> DataFrame:
    """Return fill values for each slice's leading nulls, for groups that span multiple slices.

    Each slice boundary splits at most one group, so there are fewer than two rows per slice.
    """
    boundary_aggs = []
    for name in columns:
        order_if_not_null = F.when(F.isnotnull(name), F.col(order))
        boundary_aggs.append(F.min_by(name, order_if_not_null).alias(f"_first_{name}"))
        boundary_aggs.append(F.max_by(name, order_if_not_null).alias(f"_last_{name}"))
    boundaries = sliced.groupBy(*keys, SLICE_COL).agg(*boundary_aggs)

    group_window = Window.partitionBy(*keys).orderBy(SLICE_COL)
    preceding_window = group_window.rowsBetween(_START, -1)
    full_window = group_window.rowsBetween(_START, _END)
    fill_exprs = (
        F.coalesce(
            F.last(f"_last_{name}", ignorenulls=True).over(preceding_window),
            F.first(f"_first_{name}", ignorenulls=True).over(full_window),
        ).alias(f"_carried_{name}")
        for name in columns
    )
    fill_values = boundaries.select(
        *keys, SLICE_COL, *fill_exprs, F.count("*").over(full_window).alias("_pieces")
    )
    return fill_values.filter(F.col("_pieces") > 1).drop("_pieces")


def _build_fill_expr(name: str, window: WindowSpec, *boundary_cols: str) -> Column:
    return F.coalesce(
        F.last(name, ignorenulls=True).over(window.rowsBetween(_START, 0)),
        *boundary_cols,
        F.first(name, ignorenulls=True).over(window.rowsBetween(_START, _END)),
    )


def fill_small_groups(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], order: str
) -> DataFrame:
    """Forward- and backward-fill groups that are each known to fit in a single task."""
    group_window = Window.partitionBy(*keys).orderBy(order)
    return df.withColumns(
        {name: _build_fill_expr(name, group_window) for name in columns}
    )


def fill_large_groups(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], order: str
) -> DataFrame:
    """Forward- and backward-fill groups of any size by processing range slices in parallel."""
    sliced = assign_range_slices(df, *keys, order)
    boundary_values = F.broadcast(
        _get_boundary_fill_values(sliced, keys, columns, order)
    )
    slice_window = Window.partitionBy(*keys, SLICE_COL).orderBy(order)
    fill_exprs = {
        name: _build_fill_expr(name, slice_window, f"_carried_{name}")
        for name in columns
    }
    result = null_safe_join(
        repartition_by_slice(sliced), boundary_values, [*keys, SLICE_COL]
    ).withColumns(fill_exprs)
    return result.drop(SLICE_COL, *(f"_carried_{name}" for name in columns))


def forward_backward_fill(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], order: str
) -> DataFrame:
    """Forward-fill nulls within each group, then backward-fill any leading nulls.

    Each of `columns` is filled independently. `order` must be unique within a group.
    """
    kwargs = {"keys": keys, "columns": columns, "order": order}
    return apply_by_group_size(
        df,
        keys,
        partial(fill_small_groups, **kwargs),
        partial(fill_large_groups, **kwargs),
    )
