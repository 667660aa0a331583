"""Predict missing posting attributes, holding out 20% of the labelled rows as a test set."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import tokenize_name, split_tags
from tablewright.operators.joins import null_safe_join
from tablewright.operators.learning import (
    cluster_tag_lists,
    predict_amount,
    predict_class,
    build_tokens,
    with_train_test_split,
)
from tablewright.operators.ranking import compute_group_mode
from tablewright.plans.postings.cleaning import clean_company, parse_postings
from tablewright.plans.postings.pay import stated_yearly_pay
from tablewright.plans.postings.reports import UNIT_COL
from tablewright.plans.postings.rules import SKILLS
from tablewright.sources.tables import ROW_ID

_PAY_BANDS_PER_DOUBLING = 5
_WORD_BUCKETS = 1 << 16


def predict_salary(postings: DataFrame) -> DataFrame:
    """Predict each raw posting's yearly pay from its title, level, skills, employer and location."""
    parsed = parse_postings(postings).withColumn("label", stated_yearly_pay())
    features = build_tokens(
        tokenize_name(F.col("job_title")),
        split_tags("skills"),
        split_tags("job_type"),
        level="experience_level",
        company=F.lower("company"),
        location="location",
        sector="company_sector",
        size="company_size",
    )
    return predict_amount(
        with_train_test_split(parsed, ROW_ID).select(ROW_ID, "split", "label", features)
    )


def predict_experience_level(postings: DataFrame) -> DataFrame:
    """Predict each raw posting's level from title and stated pay, for use when no rule matches."""
    parsed = parse_postings(
        postings, [ROW_ID, "experience_level", "job_title", "amount", UNIT_COL]
    )
    labelled = with_train_test_split(
        parsed.withColumnRenamed("experience_level", "label"), ROW_ID
    )
    pay_band = F.floor(F.log2("amount") * _PAY_BANDS_PER_DOUBLING)
    features = build_tokens(
        tokenize_name(F.col("job_title")), pay=F.concat_ws(" ", pay_band, UNIT_COL)
    )
    return predict_class(labelled.select(ROW_ID, "split", "label", features))


def predict_company_sector(postings: DataFrame) -> DataFrame:
    """Predict each employer's sector from the words in its name and job descriptions.

    Words are hashed into a fixed number of buckets, which bounds the row size for even the
    largest employer.
    """
    cleaned = clean_company(postings).withColumnRenamed("company_sector", "label")
    words = tokenize_name(F.concat_ws(" ", "company", "job_description"))
    bucket = F.pmod(F.hash("word"), _WORD_BUCKETS).alias("bucket")
    hashed_words = (
        cleaned.select("company", F.explode(words).alias("word"))
        .select("company", bucket)
        .distinct()
        .groupBy("company")
        .agg(F.collect_list("bucket").cast("array<string>").alias("words"))
    )
    sectors = compute_group_mode(cleaned, ["company"], "label")
    companies = cleaned.groupBy("company").agg(F.min(ROW_ID).alias(ROW_ID))
    for lookup in (sectors, hashed_words):
        companies = null_safe_join(companies, lookup, ["company"])
    labelled = with_train_test_split(companies, ROW_ID)
    return predict_class(
        labelled.select("company", "split", "label", build_tokens(F.col("words")))
    )


def job_families(jobs: DataFrame, num_clusters: int = 8) -> DataFrame:
    """Cluster cleaned postings by skills, ignoring titles and skipping postings without skills."""
    return cluster_tag_lists(
        jobs.select(ROW_ID, "skills"), "skills", SKILLS, num_clusters
    )
