"""Time-based operators: sessionization, SCD Type 2 history and rolling aggregates."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.joins import null_safe_join
from tablewright.operators.partitioning import (
    SLICE_COL,
    assign_range_slices,
    repartition_by_slice,
)

_BUCKETS_PER_WINDOW = 1000


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    row_id_col: str,
    max_gap_days: int,
) -> DataFrame:
    """Aggregate each group's rows into sessions, split at gaps longer than `max_gap_days`.

    Returns the `keys`, `first_row_id`, `first_date`, `last_date` and `count`. A row with a null
    date forms its own session. Rows are pre-aggregated by day so that each window partition
    holds at most one row per calendar day.
    """
    date = F.col(date_col).cast("date").alias("_date")
    undated_row_id = F.when(F.isnull(date_col), F.col(row_id_col)).alias("_alone")
    daily_df = df.groupBy(*keys, undated_row_id, date).agg(
        F.min(row_id_col).alias("_first"), F.count("*").alias("_rows")
    )
    date_window = Window.partitionBy(*keys, "_alone").orderBy("_date")
    is_new_session = (
        F.datediff("_date", F.lag("_date").over(date_window)) > max_gap_days
    )
    return (
        daily_df.withColumn("_after_gap", is_new_session)
        .withColumn("_episode", F.count_if("_after_gap").over(date_window))
        .groupBy(*keys, "_alone", "_episode")
        .agg(
            F.coalesce("_alone", F.min_by("_first", "_date")).alias("first_row_id"),
            F.min("_date").alias("first_date"),
            F.max("_date").alias("last_date"),
            F.sum("_rows").alias("count"),
        )
        .drop("_alone", "_episode")
    )


def _compute_version_offsets(runs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For groups spanning multiple slices, count the runs that end before each slice begins.

    Each slice boundary splits at most one group, so the result has at most one row per slice.
    """
    slice_summary_df = runs_df.groupBy(*keys, SLICE_COL).agg(
        F.min_by("_state", "_changes").alias("_opening"),
        F.max_by("_state", "_changes").alias("_closing"),
        F.max("_changes").alias("_inside"),
    )
    group_window = Window.partitionBy(*keys).orderBy(SLICE_COL)
    boundary_change = (F.col("_opening") != F.lag("_closing").over(group_window)).cast(
        "int"
    )
    return (
        slice_summary_df.withColumn(
            "_since_last", boundary_change + F.lag("_inside").over(group_window)
        )
        .select(
            *keys, SLICE_COL, F.sum("_since_last").over(group_window).alias("_before")
        )
        .filter(F.col("_before") > 0)
    )


def build_scd2_history(
    df: DataFrame, keys: Sequence[str], tracked_cols: Sequence[str], time_col: str
) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of unchanged `tracked_cols` in each group.

    Returns the `keys`, a 1-based `version`, the `tracked_cols`, `valid_from`, `valid_to` (null for
    the current version) and the number of `observations`. `time_col` must be unique within each
    group. Large groups are range-partitioned into slices.
    """
    states_df = df.select(*keys, time_col, F.struct(*tracked_cols).alias("_state"))
    slice_window = Window.partitionBy(*keys, SLICE_COL).orderBy(time_col)
    runs_df = (
        repartition_by_slice(assign_range_slices(states_df, *keys, time_col))
        .withColumn("_changed", F.col("_state") != F.lag("_state").over(slice_window))
        .withColumn("_changes", F.count_if("_changed").over(slice_window))
        .groupBy(*keys, SLICE_COL, "_changes", "_state")
        .agg(F.min(time_col).alias("_from"), F.count("*").alias("_rows"))
    )
    offset_runs_df = null_safe_join(
        runs_df,
        F.broadcast(_compute_version_offsets(runs_df, keys)),
        [*keys, SLICE_COL],
    )

    # Emit each run under the previous version too, so its start becomes that version's `valid_to`.
    is_own_version = F.col("_own")
    version = F.zeroifnull("_before") + F.col("_changes") + is_own_version.cast("int")
    return (
        offset_runs_df.withColumn("_own", F.explode(F.lit([True, False])))
        .groupBy(*keys, version.cast("int").alias("version"))
        .agg(
            *(
                F.max(F.when(is_own_version, F.col("_state")[name])).alias(name)
                for name in tracked_cols
            ),
            F.min("_from").alias("valid_from"),
            F.min(F.when(~is_own_version, F.col("_from"))).alias("valid_to"),
            F.sum(F.when(is_own_version, F.col("_rows"))).alias("observations"),
        )
        .filter(F.col("version") > 0)
    )


def with_rolling_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback: timedelta,
    aggregates: Mapping[str, tuple[Callable[[Column | str], Column], Column]],
) -> DataFrame:
    """Add a rolling `sum`, `min` or `max` per group over the `lookback` period before each row.

    `time_col` must be unique within each group, and `lookback` must be in whole milliseconds. The
    window includes a row exactly `lookback` earlier and excludes the current row. A sliding window
    would put a whole group in one task and take quadratic time. Instead, time is bucketed, and each
    result combines the end of the oldest bucket, the totals of the full buckets in between and the
    start of the current bucket.
    """
    bucket_width = lookback // timedelta(microseconds=1) // _BUCKETS_PER_WINDOW
    micros = F.unix_micros(time_col)
    bucketed_df = df.withColumns(
        {
            "_slot": F.call_function(
                "div", micros - F.pmod(micros, bucket_width), F.lit(bucket_width)
            ),
            "_within": F.pmod(micros, bucket_width),
            **{name: value for name, (_, value) in aggregates.items()},
        }
    )
    agg_funcs = {name: func for name, (func, _) in aggregates.items()}
    agg_exprs = [func(name).alias(name) for name, func in agg_funcs.items()]

    interior_window = (
        Window.partitionBy(*keys)
        .orderBy("_slot")
        .rangeBetween(1 - _BUCKETS_PER_WINDOW, -1)
    )
    totals_df = bucketed_df.groupBy(*keys, "_slot").agg(*agg_exprs)
    totals_df = totals_df.withColumns(
        {name: func(name).over(interior_window) for name, func in agg_funcs.items()}
    )
    interior_df = null_safe_join(
        bucketed_df.drop(*aggregates), totals_df, [*keys, "_slot"]
    )

    # Copy each row as a probe into the bucket where its lookback starts. Probes add no values.
    is_probe = F.col("_visits")
    bucket_window = Window.partitionBy(*keys, "_slot")
    prefix_window = bucket_window.orderBy("_within").rangeBetween(
        Window.unboundedPreceding, -1
    )
    suffix_window = bucket_window.orderBy(F.desc("_within"))

    def aggregate_boundary_bucket(name: str) -> Column:
        agg_expr = agg_funcs[name](F.when(~is_probe, F.col(name)))
        return F.when(is_probe, agg_expr.over(suffix_window)).otherwise(
            agg_expr.over(prefix_window)
        )

    boundary_df = (
        bucketed_df.withColumn("_visits", F.explode(F.lit([False, True])))
        .withColumn(
            "_slot", F.col("_slot") - is_probe.cast("int") * _BUCKETS_PER_WINDOW
        )
        .withColumns({name: aggregate_boundary_bucket(name) for name in aggregates})
    )
    return (
        boundary_df.drop("_visits")
        .unionByName(interior_df)
        .groupBy(*df.columns)
        .agg(*agg_exprs)
    )
