"""Single-pass approximate aggregations backed by fixed-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.literals import quoted

# 2^14 registers give a standard error of 0.8%.
_LOG_REGISTERS = 14
_NUM_SALT_BUCKETS = 256


def sketch_salt() -> Column:
    """Return a salt grouping key so that sketches merge in two stages instead of in one task."""
    return (F.spark_partition_id() % _NUM_SALT_BUCKETS).alias("_lane")


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch for `hll_union_agg`.

    Values are hashed first, because the sketch itself would skip the empty string.
    """
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _LOG_REGISTERS
    )


def distinct_estimate(sketch_col: str) -> Column:
    """Aggregate `distinct_sketch` results into an approximate distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))


def sketch_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each column with exact `non_null` and `missing` counts and a `distinct_estimate`."""
    partial_aggs = [F.count("*").alias("_rows")]
    final_aggs = []
    for index, name in enumerate(columns):
        partial_aggs.append(F.count(quoted(name)).alias(f"_present_{index}"))
        partial_aggs.append(distinct_sketch(quoted(name)).alias(f"_sketch_{index}"))
        non_null_count = F.zeroifnull(F.sum(f"_present_{index}"))
        final_aggs.append(
            F.struct(
                F.lit(name).alias("column_name"),
                non_null_count.alias("non_null"),
                (F.zeroifnull(F.sum("_rows")) - non_null_count).alias("missing"),
                distinct_estimate(f"_sketch_{index}").alias("distinct_estimate"),
            )
        )
    merged_df = (
        df.groupBy(sketch_salt())
        .agg(*partial_aggs)
        .agg(F.array(*final_aggs).alias("_columns"))
    )
    return merged_df.select(F.inline("_columns"))


def find_heavy_hitters(
    df: DataFrame, column: str, min_share: float, error: float
) -> DataFrame:
    """Find values making up at least `min_share` of the non-null rows, with `estimate` and `total`.

    An estimate is off by at most `error * total / 2`, so the result includes every such value
    and none whose share is below `min_share - error`.
    """
    # The frequent-items sketch has an error bound of 3.5 * total / sketch size.
    max_items_tracked = F.lit(math.ceil(7 / error))
    partial_sketches_df = (
        df.filter(F.isnotnull(column))
        .groupBy(sketch_salt())
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col(column), max_items_tracked
            ).alias("_sketch"),
            F.count("*").alias("_rows"),
        )
    )
    # Group by a constant: on empty input, a global aggregate would combine zero sketches and fail.
    merged_df = partial_sketches_df.groupBy(F.lit(True)).agg(
        F.call_function(
            "approx_top_k_combine", F.col("_sketch"), max_items_tracked
        ).alias("_sketch"),
        F.sum("_rows").alias("total"),
    )
    max_candidates = F.lit(math.ceil(1 / (min_share - error)))
    candidates_df = merged_df.select(
        F.inline(
            F.call_function("approx_top_k_estimate", F.col("_sketch"), max_candidates)
        ),
        "total",
    ).toDF(column, "estimate", "total")
    return candidates_df.filter(
        F.col("estimate") >= F.col("total") * (min_share - error / 2)
    )
