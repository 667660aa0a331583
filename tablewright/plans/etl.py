"""The ETL pipeline shared by both batch jobs: read, profile, clean, report and publish."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.concurrency import run_concurrently
from tablewright.operators.inference import (
    parse_dates_with_inferred_formats,
    infer_date_formats,
)
from tablewright.operators.joins import null_safe_join
from tablewright.operators.profile import profile_table
from tablewright.plans import further_columns
from tablewright.plans.further_columns import expand_extra_columns
from tablewright.plans.ledger import Ledger, DropReasons, Tolerances
from tablewright.plans.reports import Bundle
from tablewright.scratch import materialize, materialized, scratch_scope
from tablewright.session import configured
from tablewright.sources.csv_records import split_cells
from tablewright.sources.exports import (
    FILE_COLUMNS,
    POSITION_COLUMNS,
    CsvExports,
    Exports,
)
from tablewright.sources.releases import Release, Releases
from tablewright.sources.salvage import HEADER, KEPT
from tablewright.sources.sinks import Output
from tablewright.sources.tables import ROW_ID, Layout

CLEANED_DATA = "Cleaned_Data"
DATE_FORMATS = "Date_Formats"
LEDGER = "Ledger"
MALFORMED_FILES = "Malformed_Files"
PROFILE = "Profile"
QUARANTINED_LINES = "Quarantined_Lines"
REJECTED_FILES = "Rejected_Files"
SALVAGED_RECORDS = "Salvaged_Records"
TYPE_CONFLICTS = "Type_Conflicts"
TYPED_PROFILE = "Typed_Profile"

# Headers that differ only in case are treated as distinct columns.
_CASE_SENSITIVE_CONF = {"spark.sql.caseSensitive": "true"}
_MAX_LOGGED_FILES = 20

_log = logging.getLogger(__name__)


def _log_file_warnings(files_df: DataFrame, message: str, *detail_exprs: str) -> None:
    """Log warnings for the first `_MAX_LOGGED_FILES` files by name. The written report lists all."""
    rows = (
        files_df.orderBy("file")
        .selectExpr("file", *detail_exprs)
        .take(_MAX_LOGGED_FILES + 1)
    )
    for row in rows[:_MAX_LOGGED_FILES]:
        _log.warning(message, *row)
    if len(rows) > _MAX_LOGGED_FILES:
        _log.warning("There are more such files; the written report names them all.")


def log_rejected(rejected_df: DataFrame) -> None:
    """Log warnings for the first files in `Exports.rejected`."""
    _log_file_warnings(
        rejected_df,
        "Rejected %s: %s",
        "coalesce('it lacks ' || missing_columns, 'it is empty')",
    )


def log_malformed(malformed_df: DataFrame) -> None:
    """Log warnings for the first files in `Exports.malformed`."""
    _log_file_warnings(
        malformed_df,
        "Malformed %s (%s): %s lines quarantined",
        "damage",
        "quarantined_lines",
    )


def write_rejected(exports: Exports, output: Output) -> DataFrame:
    """Write the rejected files report, log warnings and return the written table."""
    written_df = output.write(exports.rejected(), REJECTED_FILES)
    if exports.totals["rejected"]:
        log_rejected(written_df)
    return written_df


def _write_malformed_reports(exports: Exports, output: Output) -> None:
    output.write(exports.quarantined(), QUARANTINED_LINES)
    written_df = output.write(exports.malformed(), MALFORMED_FILES)
    if exports.totals["malformed"]:
        log_malformed(written_df)


def write_file_reports(exports: Exports, output: Output) -> None:
    """Write reports of rejected files, malformed files and quarantined lines, and log warnings."""
    steps = [
        lambda: write_rejected(exports, output),
        lambda: _write_malformed_reports(exports, output),
    ]
    run_concurrently(exports.findings.sparkSession, steps)


def write_salvaged(spark: SparkSession, input_path: str, output: Output) -> DataFrame:
    """Write and return the intact records and quarantined line positions of arbitrary CSV files.

    Each row has its starting `line` and its `status` (see `salvage`); intact records also have
    `cells`. The quarantined lines themselves and the malformed files report are written alongside.
    """
    with scratch_scope():
        exports = CsvExports(
            spark, input_path, Layout(columns=()), salvage=True, by_lines=True
        )
        _write_malformed_reports(exports, output)
        cells = F.when(F.col("status") == KEPT, split_cells(F.col("text"))).alias(
            "cells"
        )
        segments_df = exports.pieces.filter(F.col("status") != HEADER)
        return output.write(
            segments_df.select(*FILE_COLUMNS, "line", "status", cells), SALVAGED_RECORDS
        )


def write_typed_profile(
    spark: SparkSession, input_path: str, output: Output
) -> DataFrame:
    """Write and return the inferred type and statistics of each column in arbitrary CSV files."""
    with scratch_scope():
        profile_df = CsvExports(spark, input_path, Layout(columns=())).typed_profile()
        return output.write(profile_df, TYPED_PROFILE)


def write_profile(
    raw_df: DataFrame, output: Output, head_df: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Write the five `profile_table` sections for a raw table and return the written tables."""
    return output.folder(PROFILE).write_all(profile_table(raw_df, ROW_ID, head_df))


def write_cleaned(cleaned_df: DataFrame, output: Output) -> DataFrame:
    """Write the cleaned data without `ROW_ID` and return the written table."""
    return output.write(cleaned_df.drop(ROW_ID), CLEANED_DATA)


def infer_dates(
    exports: Exports, raw_df: DataFrame, candidates: Sequence[str], output: Output
) -> tuple[DataFrame, DataFrame]:
    """Parse `dates` in the materialized rows of `exports` using each file's best-matching format.

    Writes the `infer_date_formats` report for accepted files and warns about ambiguous ones.
    Returns the rows, with dates converted to ISO 8601 or null, and the report.
    """
    accepted_files = exports.findings.filter(F.col("status") == "ok").select(
        *FILE_COLUMNS
    )
    dates_df = raw_df.select(*FILE_COLUMNS, "dates").unionByName(
        accepted_files, allowMissingColumns=True
    )
    formats_df = output.write(
        infer_date_formats(dates_df, FILE_COLUMNS, "dates", candidates), DATE_FORMATS
    )
    _log_file_warnings(
        formats_df.filter("ambiguous"),
        "The dates of %s are ambiguous; read as %s",
        "date_format",
    )
    return (
        parse_dates_with_inferred_formats(
            raw_df, formats_df, ["file"], "dates", candidates
        ),
        formats_df,
    )


def audit_release(spark: SparkSession, release: Release) -> DataFrame:
    """Return a release's ledger with its `stored` and `reported` row counts for reconciliation."""
    stored_count = release.dataset(spark, CLEANED_DATA).select(F.count("*"))
    reported_count = (
        release.dataset(spark, "Basic_Info")
        .filter("metric = 'Total Rows'")
        .select("value")
    )
    audit_counts = {
        "stored": stored_count.scalar(),
        "reported": reported_count.scalar(),
    }
    return release.dataset(spark, LEDGER).withColumns(audit_counts)


def _infer_types(exports: Exports, raw_df: DataFrame, output: Output) -> DataFrame:
    file_types_df = further_columns.infer_types_per_file(exports, raw_df)
    output.write(further_columns.find_type_conflicts(file_types_df), TYPE_CONFLICTS)
    return file_types_df


def _count_published_rows(spark: SparkSession, releases: Releases) -> int:
    if not releases.numbers():
        return 0
    release = releases.current()
    if release.has(LEDGER):
        return release.dataset(spark, LEDGER).first()["written"]
    return release.dataset(spark, CLEANED_DATA).count()


@dataclass(frozen=True)
class EtlJob:
    """A batch job defined by its input layout, cleaning function, drop reasons and reports.

    A run that exceeds its data loss `tolerances` fails and leaves the previous release in place.
    """

    layout: Layout
    clean: Callable[[DataFrame], DataFrame]
    losses: DropReasons
    reports: Bundle
    tolerances: Tolerances = Tolerances()

    def run(
        self,
        spark: SparkSession,
        input_path: str,
        output: Output,
        keep_all: bool = False,
        infer_types: bool = False,
        date_candidates: Sequence[str] = (),
        salvage: bool = False,
    ) -> DataFrame:
        """Publish a release from the CSV exports at `input_path` and return its cleaned table.

        The `Ledger` tracks every record. A run that fails or whose counts do not reconcile is not
        published, so `Releases` shows the last successful run. Rejected and malformed files are
        reported without failing the run; see `Exports` for `salvage`.

        With `keep_all`, every input column passes through as a string, and is null for files that
        lack it. `infer_types` does the same, but casts all-numeric columns to numeric types.
        Reading columns whose names differ only in case requires `spark.sql.caseSensitive`. With
        `date_candidates`, each file's date format is inferred from those formats and ISO 8601.
        """
        keep_all = keep_all or infer_types
        releases = Releases(spark, output)
        with (
            releases.staging() as release,
            scratch_scope(),
            configured(spark, _CASE_SENSITIVE_CONF if keep_all else {}),
        ):
            exports = CsvExports(
                spark, input_path, self._layout(infer_types), keep_all, salvage
            )
            ledger = Ledger(self.losses, run=release.number, **exports.file_counts())
            raw_df = ledger.store_raw(exports.ordered_rows(), materialize)
            string_types = dict.fromkeys(exports.further_columns, "string")
            profile_input_df = expand_extra_columns(
                raw_df.drop(*POSITION_COLUMNS), string_types
            )
            head_df = expand_extra_columns(
                exports.leading(raw_df).drop(*POSITION_COLUMNS), string_types
            )

            def clean_and_report() -> DataFrame:
                df, column_types = raw_df, string_types
                if date_candidates:
                    df, _ = infer_dates(exports, raw_df, date_candidates, release)
                if infer_types:
                    file_types_df = _infer_types(exports, raw_df, release)
                    column_types = further_columns.resolve_column_types(
                        exports, file_types_df
                    )
                cleaned_df = ledger.store_cleaned(
                    df.drop(*POSITION_COLUMNS), self.clean, materialize
                )
                return self._write(
                    expand_extra_columns(cleaned_df, column_types), ledger, release
                )

            steps = [
                clean_and_report,
                lambda: write_profile(profile_input_df, release, head_df),
                lambda: write_file_reports(exports, release),
            ]
            written_df = run_concurrently(spark, steps)[0]
            self._approve(spark, ledger, releases)
            return written_df

    def run_on_table(
        self, raw_df: DataFrame, file_counts: Mapping[str, int], output: Output
    ) -> DataFrame:
        """Like `run`, but for previously ingested rows that already have a `ROW_ID`.

        `file_counts` is the `Exports.file_counts` of the source exports, recorded in the ledger.
        """
        spark = raw_df.sparkSession
        releases = Releases(raw_df.sparkSession, output)
        with releases.staging() as release, scratch_scope():
            ledger = Ledger(self.losses, run=release.number, **file_counts)
            materialized_df = ledger.store_raw(raw_df, materialize)

            def clean_and_report() -> DataFrame:
                cleaned_df = ledger.store_cleaned(
                    materialized_df, self.clean, materialize
                )
                return self._write(cleaned_df, ledger, release)

            steps = [clean_and_report, lambda: write_profile(materialized_df, release)]
            written_df = run_concurrently(spark, steps)[0]
            self._approve(spark, ledger, releases)
            return written_df

    def load_all_columns(
        self,
        spark: SparkSession,
        input_path: str,
        output: Output,
        infer_types: bool = False,
    ) -> DataFrame:
        """Publish only `Cleaned_Data`, with all columns and each row's source file and record number.

        Returns the non-null cells of the non-required columns, read back from the output. Each has
        a `value` or, with `infer_types`, the value columns from `unpivot_typed_cells` and the types
        from `infer_types_per_file`.
        """
        with (
            Releases(spark, output).staging() as release,
            configured(spark, _CASE_SENSITIVE_CONF),
        ):
            return self._write_all_columns(spark, input_path, release, infer_types)

    @materialized
    def _write_all_columns(
        self, spark: SparkSession, input_path: str, release: Release, infer_types: bool
    ) -> DataFrame:
        exports = CsvExports(spark, input_path, self._layout(True), keep_all=True)
        write_file_reports(exports, release)
        raw_df = materialize(exports.ordered_rows())
        column_types = dict.fromkeys(exports.further_columns, "string")
        if infer_types:
            file_types_df = _infer_types(exports, raw_df, release)
            column_types = further_columns.resolve_column_types(exports, file_types_df)
        cleaned_df = self.clean(raw_df.withColumnRenamed("file", "source_file"))
        written_df = write_cleaned(
            expand_extra_columns(cleaned_df, column_types), release
        )
        cells_df = further_columns.unpivot_typed_cells(written_df, column_types)
        key_cols = ("file_id", "record_no", "column_name")
        if not infer_types:
            return cells_df.select(*key_cols, F.col("text_value").alias("value"))
        typed_df = null_safe_join(
            cells_df, file_types_df, [*FILE_COLUMNS, "column_name"]
        )
        return typed_df.select(
            *key_cols,
            "file_type",
            "data_type",
            *further_columns.VALUE_COLUMN_BY_TYPE.values(),
        )

    def _write(
        self, cleaned_df: DataFrame, ledger: Ledger, release: Release
    ) -> DataFrame:
        def write_data_and_ledger() -> DataFrame:
            written_df = ledger.write(cleaned_df, lambda df: write_cleaned(df, release))
            release.write(ledger.table(cleaned_df.sparkSession), LEDGER)
            return written_df

        steps = [write_data_and_ledger, lambda: self.reports.write(cleaned_df, release)]
        return run_concurrently(cleaned_df.sparkSession, steps)[0]

    def _approve(self, spark: SparkSession, ledger: Ledger, releases: Releases) -> None:
        check_shrinkage = self.tolerances.shrinkage < 1
        self.tolerances.enforce(
            ledger.counts,
            _count_published_rows(spark, releases) if check_shrinkage else 0,
        )

    def _layout(self, required_only: bool) -> Layout:
        return self.layout.without_optional() if required_only else self.layout
