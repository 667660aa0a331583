"""Per-group summary statistics and histograms of a numeric column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.joins import null_safe_join
from tablewright.operators.quantiles import (
    QUARTILES,
    compute_quantiles_from_counts,
    compute_quantiles,
    value_counts,
)

STATISTICS = ("count", "mean", "std", "min", *QUARTILES, "max")

# Relative padding on a histogram's outer edges, so that it includes the minimum and maximum.
_EDGE_MARGIN = 0.001


def build_summary_aggregates(value_col: Column | str) -> list[Column]:
    """Build the `mean`, `std` (sample standard deviation), `min` and `max` aggregates."""
    return [
        F.avg(value_col).alias("mean"),
        F.stddev_samp(value_col).alias("std"),
        F.min(value_col).alias("min"),
        F.max(value_col).alias("max"),
    ]


def summarize(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_error: float | None = None
) -> DataFrame:
    """Compute the `STATISTICS` of each group with non-null values.

    Quartiles are exact by default. If `rank_error` is set, they are approximated with a sketch,
    which needs only one pass and shuffles no raw values.
    """
    values_df = df.filter(F.isnotnull(value_col)).select(
        *keys, F.col(value_col).cast("double").alias(value_col)
    )
    if rank_error is None:
        return compute_quantiles(
            values_df, keys, value_col, QUARTILES, build_summary_aggregates(value_col)
        ).select(*keys, *STATISTICS)
    # Merging sketches can increase their error, so each targets half of `rank_error`.
    approx_quartiles = F.percentile_approx(
        value_col, list(QUARTILES.values()), round(2 / rank_error)
    )
    quartile_cols = (
        approx_quartiles[index].alias(name) for index, name in enumerate(QUARTILES)
    )
    summary_df = values_df.groupBy(*keys).agg(
        F.count("*").alias("count"),
        *build_summary_aggregates(value_col),
        *quartile_cols
    )
    return summary_df.filter(F.col("count") > 0).select(*keys, *STATISTICS)


def _tally_to_value_counts(tally_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    numeric_df = tally_df.filter(F.isnotnull("number"))
    return numeric_df.select(
        *keys, F.col("number").alias("_value"), F.col("count").alias("_rows")
    )


def summarize_tally(tally_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like `summarize`, but read a materialized `count` per group and distinct `number`."""
    summary_df = compute_quantiles_from_counts(
        _tally_to_value_counts(tally_df, keys), keys, QUARTILES
    )
    return summary_df.select(*keys, *STATISTICS)


def _bin_edges(low: Column, high: Column, num_bins: int) -> Column:
    def build_upper_edges(start: Column, stop: Column) -> list[Column]:
        bin_width = (stop - start) / num_bins
        return [*(bin_width * index + start for index in range(1, num_bins)), stop]

    margin = F.when(low == 0, _EDGE_MARGIN).otherwise(F.abs(low) * _EDGE_MARGIN)
    single_value_edges = F.array(
        low - margin, *build_upper_edges(low - margin, high + margin)
    )
    range_edges = F.array(
        low - (high - low) * _EDGE_MARGIN, *build_upper_edges(low, high)
    )
    return F.when(low == high, single_value_edges).otherwise(range_edges)


def compute_bin_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, num_bins: int = 5
) -> DataFrame:
    """Return the `edges` and `bin_counts` arrays for each group with non-null values.

    Bins are equal-width between the group's minimum and maximum and are closed on the right,
    unlike those of `width_bucket`.
    """
    counts_df = value_counts(df, keys, value_col)
    bounds_df = counts_df.groupBy(*keys).agg(
        F.min("_value").alias("min"), F.max("_value").alias("max")
    )
    return _aggregate_bins(counts_df, bounds_df, keys, num_bins)


def _aggregate_bins(
    counts_df: DataFrame, bounds_df: DataFrame, keys: Sequence[str], num_bins: int
) -> DataFrame:
    edges_df = bounds_df.select(
        *keys, _bin_edges(F.col("min"), F.col("max"), num_bins).alias("edges")
    )
    edges_below = F.filter(
        F.slice("edges", 2, num_bins - 1), lambda edge: edge < F.col("_value")
    )
    binned_df = null_safe_join(counts_df, edges_df, keys).withColumn(
        "_bin", F.size(edges_below)
    )
    bin_counts = (
        F.sum(F.when(F.col("_bin") == index, F.col("_rows")).otherwise(0))
        for index in range(num_bins)
    )
    return binned_df.groupBy(*keys, "edges").agg(
        F.array(*bin_counts).alias("bin_counts")
    )


def compute_histogram(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    label_col: str = "range",
    num_bins: int = 5,
) -> DataFrame:
    """Return `compute_bin_counts` as one row per bin, including empty bins.

    The output columns are `keys`, `bin`, `lo`, `hi`, `label_col` and `count`.
    """
    return _explode_bins(
        compute_bin_counts(df, keys, value_col, num_bins), keys, label_col
    )


def compute_histogram_from_tally(
    tally_df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    num_bins: int = 5,
) -> DataFrame:
    """Like `compute_histogram`, but read a tally and its `summarize_tally` output."""
    return _explode_bins(
        _aggregate_bins(
            _tally_to_value_counts(tally_df, keys), summary_df, keys, num_bins
        ),
        keys,
        label_col,
    )


def _explode_bins(
    bin_counts_df: DataFrame, keys: Sequence[str], label_col: str
) -> DataFrame:
    exploded_df = bin_counts_df.select(
        *keys, "edges", F.posexplode("bin_counts").alias("bin", "count")
    )
    low = F.get("edges", "bin")
    high = F.get("edges", F.col("bin") + 1)
    bin_label = F.format_string("(%.3f, %.3f]", low, high)
    return exploded_df.select(
        *keys,
        "bin",
        low.alias("lo"),
        high.alias("hi"),
        bin_label.alias(label_col),
        "count"
    )
