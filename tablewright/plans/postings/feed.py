"""Maintain the cleaned postings table with incremental upserts and deletes."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.joins import null_safe_join
from tablewright.plans.deliveries import apply_deliveries
from tablewright.plans.postings.cleaning import (
    COMPANY_ATTRIBUTES,
    get_cleaned_columns,
    impute_postings,
    parse_postings,
)
from tablewright.scratch import materialize, scratch_scope
from tablewright.sources.stored_table import StoredTable
from tablewright.sources.tables import POSTINGS, ROW_ID

# Row order depends on how these labels sort: base rows come before feed rows.
_BASE, _FEED = "base", "feed"
_MERGE_KEYS = ("source", ROW_ID)
_IMPUTED_COLUMNS = ("salary_estimate", *COMPANY_ATTRIBUTES)
_MAX_REPORTED_PATHS = 20


class RetentionResult(NamedTuple):
    """Retained postings (`remain`) and paths that may still contain expired ones (`undeleted`).

    Deletion is complete only after the table's owner removes those files and directories.
    """

    remain: DataFrame
    undeleted: list[str]


class IncompleteDeletionError(RuntimeError):
    """Expired postings were deleted from the table but may remain in `paths` from earlier runs."""

    def __init__(self, paths: Sequence[str]) -> None:
        path_preview = ", ".join(paths[:_MAX_REPORTED_PATHS]) + ", ..." * (
            len(paths) > _MAX_REPORTED_PATHS
        )
        super().__init__(
            f"To finish the deletion, remove these {len(paths)} paths: {path_preview}"
        )
        self.paths = paths


def _parse_with_original_values(postings: DataFrame, source: str) -> DataFrame:
    """Parse postings, preserving their pre-imputation values in `amount` and `stated`.

    Re-imputation must start from these, or imputed values would be treated as observed.
    """
    parsed = parse_postings(postings.select(ROW_ID, *POSTINGS.columns)).drop(
        "salary_estimate"
    )
    return parsed.withColumns(
        {"source": F.lit(source), "stated": F.struct(*COMPANY_ATTRIBUTES)}
    )


def _impute_missing_values(parsed: DataFrame) -> DataFrame:
    original_values = {name: F.col("stated")[name] for name in COMPANY_ATTRIBUTES}
    restored = parsed.withColumns({**original_values, ROW_ID: F.struct(*_MERGE_KEYS)})
    return impute_postings(restored).withColumn(ROW_ID, F.col(ROW_ID)[ROW_ID])


def _get_posting_upserts(table: StoredTable, batch: DataFrame) -> DataFrame:
    """Return the batch's postings plus existing postings whose imputed values it changes."""
    incoming = materialize(_parse_with_original_values(batch, _FEED).distinct())
    affected = table.matching(incoming.select("company"))
    not_in_batch = null_safe_join(
        affected, incoming.select(*_MERGE_KEYS), _MERGE_KEYS, "left_anti"
    )
    existing = not_in_batch.withColumn("_before", F.struct(*_IMPUTED_COLUMNS)).drop(
        "salary_estimate"
    )
    imputed = _impute_missing_values(
        existing.unionByName(incoming, allowMissingColumns=True)
    )
    return imputed.filter(~F.equal_null("_before", F.struct(*_IMPUTED_COLUMNS))).drop(
        "_before"
    )


def _table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, _MERGE_KEYS, bucketed_by=["company"])


def _get_or_create_postings_table(postings: DataFrame, path: str) -> StoredTable:
    """Return the table at `path`, initializing it with the cleaned `postings` if it is missing."""
    table = _table(postings.sparkSession, path)
    if not table.exists():
        with scratch_scope():
            table.upsert(
                _impute_missing_values(_parse_with_original_values(postings, _BASE))
            )
    return table


def _read_cleaned_postings(table: StoredTable, postings: DataFrame) -> DataFrame:
    columns = get_cleaned_columns(postings.select(ROW_ID, *POSTINGS.columns))
    return table.read().select("source", *columns)


def merge_postings(
    postings: DataFrame, feed: DataFrame, path: str, batches: int = 2
) -> DataFrame:
    """Upsert new `feed` deliveries into the cleaned postings table at `path` and return its rows.

    The first run loads the cleaned `postings`. The table always matches a full recompute over
    those and the applied deliveries, but only the companies in a batch are recomputed and only
    changed rows are written. Rerun to resume after an interruption.
    """
    table = _get_or_create_postings_table(postings, path)
    apply_deliveries(table, feed, _get_posting_upserts, batches)
    return _read_cleaned_postings(table, postings)


def is_dated_before(cutoff: date) -> Column:
    """Return whether a cleaned posting is dated before `cutoff`, or null if it has no date."""
    return F.col("dates") < cutoff.isoformat()


def _delete_and_purge(table: StoredTable, condition: Column) -> list[str]:
    should_delete = F.equal_null(condition, F.lit(True))

    def reimpute_remaining(df: DataFrame) -> DataFrame:
        return _impute_missing_values(df.filter(~should_delete).drop("salary_estimate"))

    table.rewrite(table.read().filter(condition).select("company"), reimpute_remaining)
    return table.purge()


def delete_postings(spark: SparkSession, path: str, condition: Column) -> list[str]:
    """Delete postings matching `condition` from the `merge_postings` table at `path`.

    Rows where the condition is null are kept. Affected companies are re-imputed from the original
    values of their remaining postings, and only their buckets are rewritten. Returns the obsolete
    files and directories, which the table's owner must remove to complete the deletion.
    """
    return _delete_and_purge(_table(spark, path), condition)


def expire_postings(
    postings: DataFrame, cutoffs: Sequence[date], path: str
) -> RetentionResult:
    """Delete postings dated before each cutoff from the `merge_postings` table at `path`.

    `postings` is read only to initialize the table. Undated rows are kept. Each cutoff is applied
    as in `delete_postings`, and files both written and superseded by this run are removed.
    Obsolete files from earlier runs are never removed; every run returns their paths for as long
    as they exist.
    """
    table = _get_or_create_postings_table(postings, path)
    for cutoff in cutoffs:
        _delete_and_purge(table, is_dated_before(cutoff))
    return RetentionResult(_read_cleaned_postings(table, postings), table.purge())
