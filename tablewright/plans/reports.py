"""Bundles of named reports on one table. Most reports share a single table scan."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.concurrency import run_concurrently
from tablewright.functions.literals import collection_literal, quoted
from tablewright.operators.columns import select_numeric
from tablewright.operators.profile import (
    get_basic_info,
    cells,
    count_column_types,
    align_stats_to_columns,
)
from tablewright.operators.statistics import summarize_tally
from tablewright.operators.tally import (
    select_facet,
    null_entries,
    numbers,
    tally_facets,
)
from tablewright.scratch import materialize
from tablewright.sources.releases import Releases
from tablewright.sources.sinks import Output
from tablewright.sources.tables import ROW_ID

TALLY, SUMMARY = "tally", "summary"
NUMERIC_COLUMNS = "numeric columns"
_NULLS = "nulls"


class Report(NamedTuple):
    """A report definition: its build function, key columns and optional partition column.

    `build` receives the input table followed by the results of the dependencies in `extends`.
    """

    build: Callable[..., DataFrame]
    key: tuple[str, ...] = ()
    per: str | None = None
    extends: tuple[str, ...] = ()


def shared_frequency_reports(
    get_facets: Callable[[DataFrame], Mapping[str, Column]],
    few_labels: Sequence[str] = (),
) -> dict[str, Report]:
    """Define the shared facet frequency table (`TALLY`) and its `SUMMARY`.

    The summary holds statistics for all numeric values, plus counts for the low-cardinality
    facets in `few_labels`. Its size does not grow with the input table.
    """

    def build_summary(_: DataFrame, frequencies: DataFrame) -> DataFrame:
        counts = frequencies.filter(F.col("facet").isin(_NULLS, *few_labels)).drop(
            "number"
        )
        statistics = summarize_tally(frequencies, ["facet", "label"])
        return statistics.unionByName(counts, allowMissingColumns=True)

    return {
        TALLY: Report(lambda table: tally_facets(table, get_facets(table))),
        SUMMARY: Report(build_summary, extends=(TALLY,)),
    }


def technical_facets(table: DataFrame, *not_summarized: str) -> dict[str, Column]:
    """Return the facets that `technical_reports` requires in the frequency table."""
    numeric_cols = select_numeric(table, exclude=[ROW_ID, *not_summarized]).columns
    values = [F.col(quoted(name)) for name in numeric_cols]
    return {
        NUMERIC_COLUMNS: numbers(
            collection_literal(numeric_cols, "array<string>"), values
        ),
        _NULLS: null_entries(table.drop(ROW_ID).columns),
    }


def technical_reports(*not_summarized: str) -> dict[str, Report]:
    """Define four profiling reports for any cleaned table. Only `Basic_Info` needs its own scan."""

    def build_numeric_stats(table: DataFrame, summary: DataFrame) -> DataFrame:
        numeric_df = select_numeric(table, exclude=[ROW_ID, *not_summarized])
        stats = select_facet(summary.coalesce(1), NUMERIC_COLUMNS, "column_name")
        return align_stats_to_columns(numeric_df, stats).fillna(0, "count")

    def build_null_counts(table: DataFrame, summary: DataFrame) -> DataFrame:
        counts = align_stats_to_columns(
            table.drop(ROW_ID), select_facet(summary.coalesce(1), _NULLS, "column_name")
        )
        return counts.select(
            "column_name", F.zeroifnull("count").alias("missing_count")
        )

    return {
        "Basic_Info": Report(
            lambda table: get_basic_info(table.drop(ROW_ID)), ("metric",)
        ),
        "Data_Types": Report(
            lambda table: count_column_types(table.drop(ROW_ID)), ("data_type",)
        ),
        "Numeric_Stats": Report(
            build_numeric_stats, ("column_name",), extends=(SUMMARY,)
        ),
        "Missing_By_Column": Report(
            build_null_counts, ("column_name",), extends=(SUMMARY,)
        ),
    }


@dataclass(frozen=True)
class Bundle:
    """Named reports and their `shared` intermediate results. Only the reports are published.

    The input is read more than once, so pass a materialized table to avoid recomputing its plan.
    """

    reports: Mapping[str, Report]
    shared: Mapping[str, Report] = field(default_factory=dict)

    def build(self, table: DataFrame) -> dict[str, DataFrame]:
        """Build all reports on `table`, keyed by name."""
        return self._each(table, lambda name, result: result)

    def write(self, table: DataFrame, output: Output) -> dict[str, DataFrame]:
        """Write the reports concurrently, each under its name, and return the written data."""

        def write_report(name: str, report_df: DataFrame) -> DataFrame:
            return output.write(report_df, name, self.reports[name].per, small=True)

        return self._each(table, write_report)

    def publish(self, table: DataFrame, output: Output) -> dict[str, DataFrame]:
        """Write the reports as a single release, so a failure leaves earlier releases intact."""
        with Releases(table.sparkSession, output).staging() as release:
            return self.write(table, release)

    def _each(
        self, table: DataFrame, finalize: Callable[[str, DataFrame], DataFrame]
    ) -> dict[str, DataFrame]:
        results = {}
        pending = {**self.shared, **self.reports}
        lock = Lock()

        def run_ready_reports() -> None:
            with lock:
                ready = [
                    name
                    for name, report in pending.items()
                    if {*report.extends} <= results.keys()
                ]
                tasks = [partial(run_report, name, pending.pop(name)) for name in ready]
            run_concurrently(table.sparkSession, tasks)

        def run_report(name: str, report: Report) -> None:
            report_df = report.build(table, *map(results.get, report.extends))
            result = (
                materialize(report_df)
                if name in self.shared
                else finalize(name, report_df)
            )
            with lock:
                results[name] = result
            run_ready_reports()

        run_ready_reports()
        return {name: results[name] for name in self.reports}

    def stack(self, results: Mapping[str, DataFrame]) -> DataFrame:
        """Unpivot and union the reports into (`report`, `item`, `metric`, `value`) rows.

        `item` is the row's key values joined by `|`, and `metric` is a numeric column's name.
        """

        def unpivot_report(name: str, report_df: DataFrame) -> DataFrame:
            key_cols = self.reports[name].key
            key_parts = [F.col(column).cast("string") for column in key_cols]
            item = key_parts[0] if len(key_parts) == 1 else F.concat_ws("|", *key_parts)
            metric_cols = select_numeric(report_df, exclude=key_cols).columns
            long_df = cells(
                report_df.withColumn("item", item), metric_cols, "double", keep=["item"]
            )
            return long_df.select(F.lit(name), "*").toDF(
                "report", "item", "metric", "value"
            )

        return reduce(
            DataFrame.union, (unpivot_report(*entry) for entry in results.items())
        )
