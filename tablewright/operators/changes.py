"""Compute and apply change sets between two versions of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.literals import quoted
from tablewright.operators.joins import null_safe_join


def change_set(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per differing key, with `change` set to `added`, `removed` or `changed`.

    Both tables must have the columns of `old_df` and at most one row per key. Comparison is exact
    and null-safe. Changed rows list their `changed_columns`. Rows carry the new values, except
    removed rows, which carry the old ones.
    """
    value_cols = [name for name in old_df.columns if name not in keys]
    key = F.struct(*keys).alias("key")
    row = F.struct(*map(quoted, value_cols))
    joined = old_df.select(key, row.alias("old")).join(
        new_df.select(key, row.alias("new")), "key", "full"
    )
    before, after = F.col("old"), F.col("new")
    change_type = (
        F.when(F.isnull(before), "added")
        .when(F.isnull(after), "removed")
        .otherwise("changed")
    )
    changed_cols = (
        F.when(~F.equal_null(before[name], after[name]), name) for name in value_cols
    )
    return joined.filter(~F.equal_null(before, after)).select(
        "key.*",
        change_type.alias("change"),
        F.when(change_type == "changed", F.array_compact(F.array(*changed_cols))).alias(
            "changed_columns"
        ),
        *(F.coalesce(after, before)[name].alias(name) for name in value_cols),
    )


def apply_changes(
    old_df: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply the upserts and deletes from a `change_set` to `old_df`."""
    upserts = changes.filter(F.col("change") != "removed").select(
        *map(quoted, old_df.columns)
    )
    return null_safe_join(old_df, changes.select(*keys), keys, "left_anti").union(
        upserts
    )
