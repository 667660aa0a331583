"""Tests for physical plan properties that affect performance at scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tablewright.operators import profile
from tablewright.operators.fill import forward_backward_fill
from tablewright.operators.joins import null_safe_join
from tablewright.operators.partitioning import split_by_group_size
from tablewright.operators.tally import numbers, tally_facets
from tablewright.plans.audit import queries as audit
from tablewright.plans.postings import queries as postings
from tablewright.plans.postings.cleaning import parse_postings
from tablewright.plans.postings.reports import JOB_REPORTS
from tablewright.plans.products import queries as products
from tablewright.scratch import materialize, materialized, scratch_folder, scratch_scope
from tablewright.session import configured
from tablewright.sources.tables import read_table


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def scanned_columns(plan):
    return set(re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]))


def test_scans_prune_unused_columns(spark, mixed_dir, plan_of):
    assert scanned_columns(plan_of(postings.top_companies(spark, mixed_dir))) == {
        "company"
    }
    assert scanned_columns(plan_of(products.top5_revenue(spark, mixed_dir))) == {
        *("row_id", "name", "no_of_ratings", "discount_price", "actual_price")
    }


def test_posting_reports_except_basic_info_share_a_single_scan(spark, mixed_dir):
    jobs = materialize(postings.clean_jobs(spark, mixed_dir))
    reports = JOB_REPORTS.build(jobs).items()
    rescanning_reports = [
        name
        for name, report in reports
        if set(report.inputFiles()) & {*jobs.inputFiles()}
    ]
    assert rescanning_reports == ["Basic_Info"]


def test_tally_facets_clusters_numeric_values_by_label(spark):
    entries = numbers(F.lit(["b", "a"]), [F.col("id"), F.col("id")])
    with configured(spark, {"spark.sql.shuffle.partitions": "1"}):
        facet_counts = tally_facets(spark.range(20), {"prices": entries}).collect()
    assert [row.label for row in facet_counts] == ["a"] * 20 + ["b"] * 20


def test_products_are_partially_deduplicated_before_single_shuffle(
    spark, mixed_dir, plan_of
):
    _, before_shuffle = plan_of(products.clean_products(spark, mixed_dir)).split(
        "Exchange"
    )
    assert re.search(r"WindowGroupLimit .*Partial", before_shuffle)


def test_tag_filters_do_not_duplicate_parsing_expressions(spark, mixed_dir, plan_of):
    parsed = parse_postings(read_table(spark, mixed_dir, "job_postings"))
    plan = plan_of(parsed.dropna(subset=["skills", "benefits", "company"]))
    assert (plan.count("split("), plan.count("regexp_replace(company")) == (1, 1)
    assert "Exchange" not in plan
    assert "EvalPython" not in plan


def test_files_and_records_are_parsed_once(spark, mixed_dir, plan_of):
    plan = plan_of(audit.archived_listings(spark, mixed_dir).dropna(subset=["name"]))
    assert plan.count("regexp_extract_all(content") == 1
    assert plan.count("regexp_extract_all(concat(,, _text") == 1


@pytest.mark.parametrize(
    "query",
    [products.price_distribution, postings.profile_drift, postings.monthly_skill_trend],
)
def test_totals_are_attached_without_a_cross_join(spark, mixed_dir, plan_of, query):
    assert not re.search("Cartesian|NestedLoop", plan_of(query(spark, mixed_dir)))


def test_aqe_splits_skewed_partition_when_joining_back_aggregates(spark, plan_of):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "32",
    }
    with configured(spark, skew_join_conf):
        df = spark.range(30_000).selectExpr(
            "if(id % 3 = 0, NULL, id) AS key", "hash(id) AS x"
        )
        joined = null_safe_join(df, df.groupBy("key").count(), ["key"])
        assert len(joined.collect()) == 30_000
        assert "skew=true" in plan_of(joined)


def test_fill_spreads_hot_key_across_partitions(spark, divided):
    df = spark.range(8_000).selectExpr(
        "id", "'hot' AS key", "if(id = 4000, 'x', NULL) AS value"
    )
    filled = forward_backward_fill(df, ["key"], ["value"], "id")
    partition_counts = (
        filled.groupBy(F.spark_partition_id()).agg(F.count("value")).collect()
    )
    assert sum(count for _, count in partition_counts) == 8_000
    assert max(count for _, count in partition_counts) < 3_000


def test_scratch_folder_is_under_checkpoint_dir(spark):
    folder = scratch_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert folder.startswith(checkpoint_dir)


def test_intermediates_are_deleted_on_return_and_results_on_scope_exit(
    spark, own_scratch
):
    initial_entries = set(own_scratch.names())
    with scratch_scope():
        result = materialized(lambda: materialize(materialize(spark.range(3))))()
        assert (result.count(), len(set(own_scratch.names()) - initial_entries)) == (
            3,
            1,
        )
    assert set(own_scratch.names()) <= initial_entries


def test_long_strings_are_counted_by_digest(spark, plan_of):
    texts = spark.range(9).selectExpr(
        "explode(array(3, 4, 9)) AS kinds",
        "concat(repeat('x', 99), 8 - id % kinds) AS value",
    )
    stats = profile.compute_text_stats(texts, ["kinds"]).orderBy("kinds").collect()
    assert [(row.distinct_count, row.top[99:], row.freq) for row in stats] == [
        *((3, "6", 3), (4, "8", 3), (9, "0", 1))
    ]
    mode_candidates = profile._find_text_mode_candidates(
        texts.withColumn("_start", F.lit("x")), ["kinds"]
    )
    exchanges = re.findall("Exchange.*", plan_of(mode_candidates))
    assert any("_digest" in line or "groupingexpression" in line for line in exchanges)
    assert not any("value" in line for line in exchanges)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "test")


@pytest.mark.parametrize("groups", [3, 100])
def test_split_by_group_size_avoids_join_for_few_hot_keys(
    spark, divided, plan_of, groups
):
    key_expr = f"nullif(if(id < 1000, id % {groups}, id), 0) AS key"
    regular, oversized, group_stats = split_by_group_size(
        spark.range(1020).selectExpr(key_expr), ["key"]
    )
    assert (regular.count(), oversized.count(), group_stats.count()) == (
        20,
        1000,
        groups,
    )
    assert ("Join" in plan_of(oversized)) == (groups == 100)
