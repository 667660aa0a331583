"""Streaming jobs for the job postings feed."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import split_tags
from tablewright.operators.impute import compute_peer_medians
from tablewright.plans.postings.cleaning import (
    COMPANY_ATTRIBUTES,
    PEER_KEYS,
    parse_postings,
)
from tablewright.plans.postings.rules import DESCRIPTION_RULES
from tablewright.scratch import materialize, scratch_folder, scratch_scope
from tablewright.sources.stored_table import StoredTable
from tablewright.sources.tables import POSTINGS, ROW_ID
from tablewright.streaming.jobs import FeedJob, deduplicate_feed


def enrich(feed: DataFrame) -> DataFrame:
    """Clean, tag and parse each posting independently of other rows, then deduplicate."""
    parsed_cols = ["amount", "salary_unit", "currency", "dates"]
    columns = [
        ROW_ID,
        "fetched_at",
        "company",
        "job_title",
        *DESCRIPTION_RULES,
        *parsed_cols,
    ]
    return deduplicate_feed(parse_postings(feed, columns))


def without_salary(feed: DataFrame) -> DataFrame:
    """Return the deduplicated postings that have no positive salary, with their peer keys."""
    parsed = parse_postings(feed, [ROW_ID, *PEER_KEYS, "amount"])
    return deduplicate_feed(parsed.filter(F.zeroifnull("amount") <= 0).drop("amount"))


def estimate_salaries(batch: DataFrame, medians: StoredTable) -> DataFrame:
    """Look up the peer count and median peer salary for each posting in a micro-batch.

    The medians table grows with the history, so only buckets containing the batch's keys are read.
    """
    postings = materialize(batch)
    matched_medians = medians.matching(postings.select(*PEER_KEYS))
    return matched_medians.join(postings, list(PEER_KEYS), "right").select(
        ROW_ID,
        "company",
        F.zeroifnull("peers").alias("peers"),
        F.col("peer_median").alias("salary_estimate"),
    )


def company_attributes(feed: DataFrame) -> DataFrame:
    """Return the most recently fetched non-null value of each attribute for each company."""
    postings = parse_postings(
        feed, [ROW_ID, "fetched_at", "company", *COMPANY_ATTRIBUTES]
    )
    recency = F.struct("fetched_at", ROW_ID)
    latest = (
        F.max_by(name, F.when(F.isnotnull(name), recency)).alias(name)
        for name in COMPANY_ATTRIBUTES
    )
    return (
        deduplicate_feed(postings)
        .groupBy("company")
        .agg(
            *latest,
            F.count("*").alias("postings"),
            F.max("fetched_at").alias("last_fetched_at")
        )
    )


def skill_demand(feed: DataFrame) -> DataFrame:
    """Count postings per skill in seven-day sliding windows that start daily at midnight UTC."""
    postings = deduplicate_feed(parse_postings(feed, [ROW_ID, "fetched_at", "skills"]))
    return (
        postings.select("fetched_at", F.explode(split_tags("skills")).alias("skill"))
        .groupBy(F.window("fetched_at", "7 days", "1 day"), "skill")
        .agg(F.count("*").alias("postings"))
        .select(
            F.col("window.start").alias("period_start"),
            F.col("window.end").alias("period_end"),
            "skill",
            "postings",
        )
    )


def build_salary_estimate_job(history: DataFrame) -> FeedJob:
    """Build a job that estimates missing salaries from a static `history` of raw postings."""
    spark = history.sparkSession
    medians = StoredTable(spark, scratch_folder(spark, "medians"), PEER_KEYS)
    with scratch_scope():
        parsed_history = materialize(parse_postings(history, [*PEER_KEYS, "amount"]))
        medians.upsert(compute_peer_medians(parsed_history, PEER_KEYS, "amount"))
    estimate_batch = partial(estimate_salaries, medians=medians)
    return FeedJob(POSTINGS, without_salary, keys=(ROW_ID,), per_batch=estimate_batch)


ENRICHED_POSTINGS = FeedJob(POSTINGS, enrich)
COMPANY_ATTRIBUTE_TABLE = FeedJob(POSTINGS, company_attributes, keys=("company",))
SKILL_DEMAND = FeedJob(POSTINGS, skill_demand, keys=("period_start", "skill"))
