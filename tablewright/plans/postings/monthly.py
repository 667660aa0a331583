"""Store postings by month as partitioned CSV exports and compact, mergeable summaries."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.dates import extract_year_month
from tablewright.functions.money import PER_YEAR
from tablewright.operators.sketches import (
    distinct_estimate,
    distinct_sketch,
    sketch_salt,
)
from tablewright.plans.postings.reports import UNIT_COL
from tablewright.sources.sinks import Output

POSTINGS_BY_MONTH = "Postings_By_Month"
UNKNOWN_MONTH = "unknown"

# This size limits the KLL quantile sketch's rank error to about 0.3%.
_PAY_SKETCH_SIZE = 1000


def with_month(jobs: DataFrame) -> DataFrame:
    """Add each posting's `month` as `yyyy-MM`, or `unknown` if it has no date."""
    return jobs.withColumn(
        "month", F.coalesce(extract_year_month("dates"), F.lit(UNKNOWN_MONTH))
    )


def export_months(jobs: DataFrame, output: Output) -> DataFrame:
    """Write all cleaned postings partitioned by month and return the written rows."""
    return output.write(with_month(jobs), POSTINGS_BY_MONTH, per="month")


def overwrite_month_partition(jobs: DataFrame, month: str, output: Output) -> DataFrame:
    """Overwrite one month's partition, leaving the other partitions unchanged.

    Returns the stored postings for all months after the write.
    """
    if not re.fullmatch(rf"[0-9]{{4}}-[0-9]{{2}}|{UNKNOWN_MONTH}", month):
        raise ValueError(f"Not a month: {month!r}")
    month_postings = with_month(jobs).filter(F.col("month") == month)
    output.folder(POSTINGS_BY_MONTH).write(
        month_postings.drop("month").hint("rebalance"), f"month={month}"
    )
    return output.read(jobs.sparkSession, POSTINGS_BY_MONTH, month_postings.schema)


def build_monthly_summaries(parsed: DataFrame) -> DataFrame:
    """Build one row of a few kilobytes per month, with counts and employer and yearly pay sketches."""
    amount = F.col("amount")
    facts = parsed.select(
        extract_year_month("dates").alias("month"),
        "company",
        F.when((F.col(UNIT_COL) == PER_YEAR) & (amount > 0), amount).alias("pay"),
    )
    partial_aggregates = facts.groupBy("month", sketch_salt()).agg(
        F.count("month").alias("postings"),
        F.count("pay").alias("salaried"),
        distinct_sketch("company").alias("company_sketch"),
        F.kll_sketch_agg_double("pay", _PAY_SKETCH_SIZE).alias("pay_sketch"),
    )
    return (
        partial_aggregates.filter(F.col("postings") > 0)
        .groupBy("month")
        .agg(
            F.sum("postings").alias("postings"),
            F.sum("salaried").alias("salaried"),
            F.hll_union_agg("company_sketch").alias("company_sketch"),
            F.kll_merge_agg_double("pay_sketch", _PAY_SKETCH_SIZE).alias("pay_sketch"),
        )
    )


def market_by_period(summaries: DataFrame) -> DataFrame:
    """Roll up summaries into posting and employer counts and median pay by month, quarter and year."""
    year = F.substring("month", 1, len("yyyy"))
    quarter = F.format_string("%s-Q%d", year, F.quarter(F.col("month").cast("date")))
    salaried_count = F.sum("salaried")
    pay_sketch = F.kll_merge_agg_double("pay_sketch", _PAY_SKETCH_SIZE)
    median = F.when(
        salaried_count > 0, F.kll_sketch_get_quantile_double(pay_sketch, F.lit(0.5))
    )
    return (
        summaries.withColumn("period", F.explode(F.array("month", quarter, year)))
        .groupBy("period")
        .agg(
            F.sum("postings").alias("postings"),
            distinct_estimate("company_sketch").alias("companies_estimate"),
            salaried_count.alias("salaried"),
            median.alias("median_estimate"),
        )
    )
