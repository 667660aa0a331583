"""Quarantine rows that fail data quality checks and record the reason."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Check(NamedTuple):
    """A row-level failure condition and, optionally, the column it validates."""

    fails: Column
    column: str | None = None


def build_parse_check(column: str, parsed: Column | str) -> Check:
    """Build a check that fails when `column` is non-null but its `parsed` value is null."""
    return Check(F.isnotnull(column) & F.isnull(parsed), column)


def get_failed_rows(df: DataFrame, checks: Mapping[str, Check]) -> DataFrame:
    """Return each row once per failed check, with the failure `reason` and the `raw_value`."""

    def build_failure(reason: str, check: Check) -> Column:
        raw_value = F.col(check.column) if check.column else F.lit(None)
        failure = F.struct(
            F.lit(reason).alias("reason"), raw_value.cast("string").alias("raw_value")
        )
        return F.when(check.fails, failure)

    checked_df = df.withColumn(
        "_findings", F.array(*(build_failure(*item) for item in checks.items()))
    )
    return checked_df.select("*", F.inline(F.array_compact("_findings"))).drop(
        "_findings"
    )
