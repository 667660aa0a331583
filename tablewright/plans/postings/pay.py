"""Salary statistics, benchmarks and imputation backtesting."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.money import PER_YEAR
from tablewright.functions.text import split_tags
from tablewright.operators.clipping import compute_sigma_clipped_stats
from tablewright.operators.effects import adjusted_effects
from tablewright.operators.impute import with_leave_one_out_median
from tablewright.operators.quantiles import QUARTILES, compute_quantiles
from tablewright.operators.statistics import summarize
from tablewright.plans.postings.cleaning import PEER_KEYS
from tablewright.plans.postings.reports import SALARY_COL, UNIT_COL, salaried
from tablewright.scratch import checkpoint

# Yearly amounts below this are parsing errors, such as "$80K" parsed as 80.
_MIN_YEARLY_PAY = 1000

_GROUPING_SETS = {
    "level_sector": ("experience_level", "company_sector"),
    "level": ("experience_level",),
    "sector": ("company_sector",),
    "all": (),
}


def stated_yearly_pay() -> Column:
    """Return a parsed posting's original `amount` if it is a plausible yearly salary, else null."""
    amount = F.col("amount")
    return F.when((F.col(UNIT_COL) == PER_YEAR) & (amount >= _MIN_YEARLY_PAY), amount)


def salary_by_skill(jobs: DataFrame) -> DataFrame:
    """Summarize pay by skill and unit; `premium` is the ratio of skill median to overall median."""
    # Append a null skill to represent all postings, so both medians are computed in one pass.
    skills = F.array_append(split_tags("skills"), F.lit(None).cast("string"))
    by_skill = salaried(jobs).withColumn("skill", F.explode(skills))
    stats = summarize(by_skill, [UNIT_COL, "skill"], SALARY_COL)
    market_median = F.max(F.when(F.isnull("skill"), F.col("p50"))).over(
        Window.partitionBy(UNIT_COL)
    )
    return stats.select(
        UNIT_COL,
        "skill",
        F.col("count").alias("postings"),
        F.col("mean").alias("avg_salary"),
        F.col("p50").alias("median_salary"),
        (F.col("p50") / market_median).alias("premium"),
    ).dropna(subset=["skill"])


def salary_benchmarks(jobs: DataFrame) -> DataFrame:
    """Compute exact salary quartiles per pay unit: by level, by sector, by both and overall."""
    dimensions = _GROUPING_SETS["level_sector"]
    expanded = salaried(jobs).withColumn(
        "breakdown", F.explode(F.lit(list(_GROUPING_SETS)))
    )
    for dimension in dimensions:
        breakdowns = [
            name for name, columns in _GROUPING_SETS.items() if dimension in columns
        ]
        expanded = expanded.withColumn(
            dimension, F.when(F.col("breakdown").isin(breakdowns), F.col(dimension))
        )
    quartiles = compute_quantiles(
        expanded, [UNIT_COL, "breakdown", *dimensions], SALARY_COL, QUARTILES
    )
    return quartiles.withColumnRenamed("count", "postings")


def salary_clipped_stats(jobs: DataFrame) -> DataFrame:
    """Compute salary statistics per unit and level, sigma-clipped to exclude misparsed outliers."""
    return compute_sigma_clipped_stats(
        salaried(jobs), [UNIT_COL, "experience_level"], SALARY_COL
    )


def estimate_company_pay_premium(parsed: DataFrame, penalty: float = 5.0) -> DataFrame:
    """Estimate the ratio of each employer's yearly pay to market pay, controlling for job title.

    `penalty` regularizes the estimate, acting as that many extra postings at market pay so that
    small samples cannot produce extreme premiums.
    """
    log_salaries = parsed.select(
        "company", "job_title", F.log(stated_yearly_pay()).alias("log_pay")
    )
    effects = adjusted_effects(
        log_salaries.dropna(), "company", "job_title", "log_pay", penalty
    )
    return effects.select(
        "company", F.col("count").alias("postings"), F.exp("effect").alias("premium")
    )


def backtest_imputation(parsed: DataFrame) -> DataFrame:
    """Measure salary imputation coverage and error with leave-one-out validation.

    The `pooled` rule is the one used in cleaning; `same_unit` separates hourly and yearly pay.
    """
    known_salaries = checkpoint(
        parsed.filter(F.col("amount") > 0).select(*PEER_KEYS, UNIT_COL, "amount")
    )
    trials = known_salaries.withColumn(
        "rule", F.explode(F.lit(["pooled", "same_unit"]))
    ).withColumn(
        "pool", F.when(F.col("rule") == "pooled", "any unit").otherwise(F.col(UNIT_COL))
    )
    return (
        with_leave_one_out_median(trials, [*PEER_KEYS, "pool"], "amount", "estimate")
        .dropna(subset=[UNIT_COL])
        .groupBy("rule", UNIT_COL)
        .agg(
            F.count("*").alias("tested"),
            F.count("estimate").alias("estimated"),
            F.avg(F.abs(F.col("estimate") - F.col("amount"))).alias("mean_abs_error"),
        )
    )
