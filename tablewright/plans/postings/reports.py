"""The standard reports on cleaned postings, and the batch job that writes them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import split_tags
from tablewright.operators.columns import unpivot_metrics
from tablewright.operators.ranking import count_frequencies, top_k
from tablewright.operators.statistics import (
    compute_histogram,
    summarize,
    compute_histogram_from_tally,
)
from tablewright.operators.tally import select_facet, labels, numbers
from tablewright.plans.etl import EtlJob
from tablewright.plans.postings.cleaning import POSTING_DROP_REASONS, clean_postings
from tablewright.plans.reports import (
    NUMERIC_COLUMNS,
    SUMMARY,
    TALLY,
    Bundle,
    Report,
    shared_frequency_reports,
    technical_facets,
    technical_reports,
)
from tablewright.sources.tables import POSTINGS

UNIT_COL = "salary_unit"
SALARY_COL = "salary_estimate"

_TOP_K = 10


def salaried(jobs: DataFrame) -> DataFrame:
    """Return postings with both a salary and a pay unit, the input to all salary reports."""
    return jobs.dropna(subset=[UNIT_COL, SALARY_COL])


def salary_stats_by_unit(jobs: DataFrame) -> DataFrame:
    """Compute salary count, mean, standard deviation, min, max and exact quartiles per pay unit."""
    return summarize(salaried(jobs), [UNIT_COL], SALARY_COL)


def salary_distribution(jobs: DataFrame) -> DataFrame:
    """Compute a separate salary histogram with five equal-width bins for each pay unit."""
    return compute_histogram(salaried(jobs), [UNIT_COL], SALARY_COL, "salary_range")


def company_summary(column_stats: DataFrame) -> DataFrame:
    """Return the mean and median company rating and the range of founding years.

    Expects the `compute_numeric_stats` output for the postings. Null metrics are omitted.
    """

    def get_statistic(column: str, statistic: str) -> Column:
        return F.when(F.col("column_name") == column, F.col(statistic))

    metrics = {
        "Avg Company Rating": get_statistic("company_rating", "mean"),
        "Median Company Rating": get_statistic("company_rating", "p50"),
        "Earliest Founded": get_statistic("company_founded", "min"),
        "Latest Founded": get_statistic("company_founded", "max"),
    }
    return unpivot_metrics(column_stats, metrics).dropna()


def salary_summary(stats_by_unit: DataFrame) -> DataFrame:
    """Unpivot the median and mean from `salary_stats_by_unit` into (`metric`, `value`) rows."""
    metric_names = (
        F.format_string(f"{statistic} Salary (%s)", UNIT_COL)
        for statistic in ("Median", "Average")
    )
    metrics = F.map_from_arrays(F.array(*metric_names), F.array("p50", "mean"))
    return stats_by_unit.select(F.explode(metrics).alias("metric", "value"))


def jobs_summary(column_stats: DataFrame, stats_by_unit: DataFrame) -> DataFrame:
    """Union the company and salary summary metrics without rescanning the postings."""
    return company_summary(column_stats).unionByName(salary_summary(stats_by_unit))


def top_skills(jobs: DataFrame, k: int = _TOP_K) -> DataFrame:
    """Return the top `k` skills by posting count."""
    counts = (
        jobs.select(F.explode(split_tags("skills")).alias("skill"))
        .groupBy("skill")
        .count()
    )
    return top_k(counts, "count", "skill", k)


def top_companies(jobs: DataFrame, k: int = _TOP_K) -> DataFrame:
    """Return the top `k` companies by posting count."""
    counts = jobs.groupBy("company").agg(F.count("*").alias("job_postings"))
    return top_k(counts, "job_postings", "company", k)


def experience_distribution(jobs: DataFrame) -> DataFrame:
    """Count postings per experience level, including those with no level."""
    return count_frequencies(jobs, "experience_level")


def job_type_distribution(jobs: DataFrame) -> DataFrame:
    """Count postings per employment or workplace type."""
    return count_frequencies(
        jobs.select(F.explode(split_tags("job_type")).alias("job_type")), "job_type"
    )


def _salary_facets(_: DataFrame) -> dict[str, Column]:
    return {SALARY_COL: numbers(F.array(UNIT_COL), [F.col(SALARY_COL)])}


def _facets(jobs: DataFrame) -> dict[str, Column]:
    return {
        **technical_facets(jobs, SALARY_COL),
        **_salary_facets(jobs),
        "skill": labels(split_tags("skills")),
        "job_type": labels(split_tags("job_type")),
        "experience_level": labels(F.array("experience_level")),
        "company": labels(F.array("company")),
    }


def _build_salary_histogram(_: DataFrame, *shared: DataFrame) -> DataFrame:
    frequencies, summary = (
        select_facet(table, SALARY_COL, UNIT_COL) for table in shared
    )
    return compute_histogram_from_tally(
        frequencies, summary, [UNIT_COL], "salary_range"
    )


def _build_business_summary(_: DataFrame, summary: DataFrame) -> DataFrame:
    column_stats = select_facet(summary.coalesce(1), NUMERIC_COLUMNS, "column_name")
    return jobs_summary(column_stats, select_facet(summary, SALARY_COL, UNIT_COL))


def _build_top_k_report(facet: str, count_col: str) -> Report:
    def build(_: DataFrame, frequencies: DataFrame) -> DataFrame:
        counts = select_facet(frequencies, facet, facet).select(
            facet, F.col("count").alias(count_col)
        )
        return top_k(counts, count_col, facet, _TOP_K)

    return Report(build, (facet,), extends=(TALLY,))


def _build_distribution_report(facet: str) -> Report:
    def build(_: DataFrame, summary: DataFrame) -> DataFrame:
        counts = select_facet(summary.coalesce(1), facet, facet).select(facet, "count")
        return counts.sortWithinPartitions(F.desc("count"), facet)

    return Report(build, (facet,), extends=(SUMMARY,))


SALARY_REPORTS = Bundle(
    {
        "Salary_Stats_By_Unit": Report(
            lambda _, summary: select_facet(summary, SALARY_COL, UNIT_COL),
            (UNIT_COL,),
            UNIT_COL,
            extends=(SUMMARY,),
        ),
        "Salary_Distribution": Report(
            _build_salary_histogram,
            (UNIT_COL, "bin"),
            UNIT_COL,
            extends=(TALLY, SUMMARY),
        ),
    },
    shared_frequency_reports(_salary_facets),
)

JOB_REPORTS = Bundle(
    {
        **technical_reports(SALARY_COL),
        **SALARY_REPORTS.reports,
        "Business_Summary": Report(
            _build_business_summary, ("metric",), extends=(SUMMARY,)
        ),
        "Top_Skills": _build_top_k_report("skill", "count"),
        "Experience_Distribution": _build_distribution_report("experience_level"),
        "JobType_Distribution": _build_distribution_report("job_type"),
        "Top_Companies": _build_top_k_report("company", "job_postings"),
    },
    shared_frequency_reports(_facets, few_labels=("experience_level", "job_type")),
)

POSTINGS_ETL = EtlJob(POSTINGS, clean_postings, POSTING_DROP_REASONS, JOB_REPORTS)
