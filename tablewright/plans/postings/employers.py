"""Employer reports: profiles, name standardization, benefits and vacancies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.money import PER_YEAR
from tablewright.functions.text import blank_to_null, tokenize_name, split_tags
from tablewright.operators.components import linked_groups
from tablewright.operators.impute import impute_median
from tablewright.operators.joins import null_safe_join
from tablewright.operators.partitioning import ensure_parallelism
from tablewright.operators.periods import sessionize
from tablewright.operators.quantiles import compute_medians
from tablewright.operators.ranking import compute_group_mode
from tablewright.operators.similarity import explode_one_edit_keys
from tablewright.operators.sketches import find_heavy_hitters
from tablewright.plans.postings.cleaning import (
    COMPANY_ATTRIBUTES,
    PEER_KEYS,
    parse_postings,
)
from tablewright.plans.postings.reports import SALARY_COL, UNIT_COL
from tablewright.plans.postings.rules import BENEFITS
from tablewright.scratch import checkpoint
from tablewright.sources.tables import ROW_ID

_LEGAL_SUFFIXES = ("inc", "llc", "ltd", "corp", "co", "gmbh")

# Below this length, names one edit apart are more likely different companies than typos.
_MIN_FUZZY_MATCH_LENGTH = 8


def build_company_profiles(postings: DataFrame) -> DataFrame:
    """Aggregate raw postings per employer: counts, date range, attributes, pay and top skill."""
    required_columns = [
        ROW_ID,
        *PEER_KEYS,
        *COMPANY_ATTRIBUTES,
        "company_rating",
        "dates",
        "skills",
    ]
    parsed = checkpoint(
        parse_postings(postings, [*required_columns, UNIT_COL, "amount"])
    )

    # Taking the last non-null value is equivalent to filling nulls and reading the last posting.
    latest_attributes = (
        F.max_by(name, F.when(F.isnotnull(name), F.col(ROW_ID))).alias(name)
        for name in COMPANY_ATTRIBUTES
    )
    profiles = parsed.groupBy("company").agg(
        F.count("*").alias("postings"),
        F.count_distinct("job_title").alias("titles"),
        F.min("dates").alias("first_date"),
        F.max("dates").alias("last_date"),
        F.avg("company_rating").alias("avg_rating"),
        *latest_attributes,
    )
    salaries = impute_median(parsed, PEER_KEYS, "amount", SALARY_COL)
    yearly_salaries = checkpoint(
        salaries.filter(F.col(UNIT_COL) == PER_YEAR).select("company", SALARY_COL)
    )
    median_pay = compute_medians(
        yearly_salaries, ["company"], SALARY_COL, "median_yearly_salary"
    )
    skills = parsed.select(
        "company", F.explode(split_tags("skills")).alias("top_skill")
    )
    top_skill = compute_group_mode(skills, ["company"], "top_skill")
    return profiles.join(median_pay, "company", "left").join(
        top_skill, "company", "left"
    )


def find_large_employers(
    jobs: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find employers with at least `min_share` of all postings, using approximate counts."""
    return find_heavy_hitters(jobs, "company", min_share, error).withColumnsRenamed(
        {"estimate": "postings_estimate", "total": "total_postings"}
    )


def benefits_by_sector(jobs: DataFrame) -> DataFrame:
    """Return the count and share of postings and employers offering each benefit, by sector."""
    benefit_tags = split_tags("benefits")
    per_company = jobs.groupBy("company_sector", "company").agg(
        F.count("*").alias("all"),
        *(
            F.count_if(F.array_contains(benefit_tags, benefit)).alias(benefit)
            for benefit in BENEFITS
        ),
    )

    def build_benefit_stats(benefit: str) -> Column:
        posting_count = F.sum(benefit)
        company_count = F.count_if(F.col(benefit) > 0)
        return F.struct(
            F.lit(benefit).alias("benefit"),
            posting_count.alias("postings"),
            company_count.alias("companies"),
            (posting_count / F.sum("all")).alias("posting_share"),
            (company_count / F.count("*")).alias("company_share"),
        )

    benefit_stats = F.array(*map(build_benefit_stats, BENEFITS)).alias("rows")
    per_sector = per_company.groupBy("company_sector").agg(benefit_stats)
    return per_sector.select("company_sector", F.inline("rows"))


def group_reposts_into_vacancies(jobs: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Sessionize postings into vacancies by company, title and location.

    A gap longer than `max_gap_days` starts a new vacancy.
    """
    keys = ["company", "job_title", "location"]
    return sessionize(jobs, keys, "dates", ROW_ID, max_gap_days).select(
        "first_row_id",
        *keys,
        F.col("first_date").cast("string"),
        F.col("last_date").cast("string"),
        F.col("count").alias("postings"),
    )


def _build_name_match_key(tokens: Column) -> Column:
    """Concatenate a name's tokens, dropping a trailing legal suffix."""
    has_legal_suffix = (F.size(tokens) > 1) & F.try_element_at(tokens, F.lit(-1)).isin(
        *_LEGAL_SUFFIXES
    )
    return F.array_join(
        F.slice(tokens, 1, F.size(tokens) - has_legal_suffix.cast("int")), ""
    )


def standardize_employer_names(jobs: DataFrame) -> DataFrame:
    """Map each employer's name variants to the variant with the most postings.

    Names match if they differ only in case, punctuation, legal suffix or a single edit. Matches
    are grouped transitively into connected components.
    """
    posting_counts = jobs.groupBy("company").agg(F.count("*").alias("postings"))
    signature = blank_to_null(_build_name_match_key(tokenize_name(F.col("company"))))
    names = checkpoint(posting_counts.withColumn("signature", signature))
    sort_key = F.struct(F.negative("postings").alias("rank"), "company")
    nodes = checkpoint(
        names.dropna(subset=["signature"])
        .groupBy("signature")
        .agg(F.min(sort_key).alias("best"), F.sum("postings").alias("total"))
        .withColumn("node", F.monotonically_increasing_id())
    )

    fuzzy_candidates = ensure_parallelism(nodes, "node").filter(
        F.length("signature") >= _MIN_FUZZY_MATCH_LENGTH
    )
    components = linked_groups(
        explode_one_edit_keys(fuzzy_candidates, "signature").select("node", "key")
    )
    with_groups = null_safe_join(nodes, components, ["node"]).withColumn(
        "group", F.coalesce("group", "node")
    )
    grouped = checkpoint(with_groups)
    standard_names = grouped.groupBy("group").agg(
        F.min("best")["company"].alias("standard"), F.sum("total").alias("group_total")
    )
    by_signature = null_safe_join(
        grouped.select("signature", "group"), standard_names, ["group"]
    )
    return null_safe_join(names, by_signature, ["signature"]).select(
        "company",
        F.coalesce("standard", "company").alias("standard_name"),
        "postings",
        F.coalesce("group_total", "postings").alias("group_postings"),
    )
