"""Skill co-occurrence and demand trends in job postings."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.dates import extract_year_month
from tablewright.functions.literals import collection_literal
from tablewright.functions.text import split_tags
from tablewright.operators.itemsets import (
    find_frequent_itemsets,
    compute_tag_associations,
)
from tablewright.plans.postings.rules import SKILLS

_ANY_SKILL = "*"


def skill_pairs(jobs: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and lift for each pair of co-occurring skills."""
    return compute_tag_associations(jobs, "skills").withColumnsRenamed(
        {"tag": "skill", "other_tag": "other_skill", "count": "postings"}
    )


def find_frequent_skill_sets(
    jobs: DataFrame, min_support: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Find sets of three to five skills whose share of postings is at least `min_support`."""
    itemsets = find_frequent_itemsets(jobs, "skills", min_support, sizes=range(3, 6))
    return itemsets.withColumnsRenamed({"tag_set": "skill_set", "count": "postings"})


def monthly_skill_trend(jobs: DataFrame) -> DataFrame:
    """Compute each skill's monthly share of postings and its month-over-month growth ratio."""
    exploded_skills = F.explode(F.array_append(split_tags("skills"), _ANY_SKILL))
    monthly_counts = (
        jobs.select(extract_year_month("dates").alias("month"), "skills")
        .withColumn("skill", exploded_skills)
        .groupBy("month", "skill")
        .agg(F.count("month").alias("count"))
        .filter(F.col("count") > 0)
        .groupBy("month")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("skill", "count"))).alias(
                "counts"
            )
        )
    )
    posting_count = F.zeroifnull(F.col("counts")[F.col("skill")])
    shares = monthly_counts.withColumn(
        "skill", F.explode(collection_literal(SKILLS, "array<string>"))
    ).select(
        "month",
        "skill",
        posting_count.alias("postings"),
        (posting_count / F.col("counts")[_ANY_SKILL]).alias("share"),
    )

    skill_window = Window.partitionBy("skill")
    month_start = F.col("month").cast("date")
    previous_month_window = skill_window.orderBy(
        F.year(month_start) * 12 + F.month(month_start)
    ).rangeBetween(-1, -1)
    return (
        shares.withColumn("previous_share", F.max("share").over(previous_month_window))
        .withColumn("growth", F.try_divide("share", "previous_share"))
        .withColumn("ever_named", F.max("postings").over(skill_window) > 0)
        .filter("ever_named")
        .drop("ever_named")
    )
