"""Null-safe joins for attaching per-group results to their source rows."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `lookup_df` to `df` on `keys` using null-safe equality.

    There is no broadcast hint because `lookup_df` may grow with the data. Adaptive query execution
    (AQE) measures it and either broadcasts it or splits the skewed partitions of `df`. Skew
    splitting requires both sides to come directly from a shuffle. For a table just aggregated by
    `keys`, that holds with null-safe equality but not with plain equality.

    If `keys` is empty, `lookup_df` must have at most one row, which is added to every row of `df`.
    """
    if not keys:
        scalar_subquery = lookup_df.select(F.struct(*lookup_df.columns)).scalar()
        return df.withColumn("_row", scalar_subquery).select("*", "_row.*").drop("_row")
    key_aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    join_condition = reduce(
        operator.and_, (F.equal_null(key, alias) for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )
