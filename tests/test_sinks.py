"""Tests for output sinks and stored tables."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tablewright.operators.partitioning import MAX_GROUP_ROWS_CONF
from tablewright.plans import deliveries
from tablewright.plans.postings.monthly import (
    POSTINGS_BY_MONTH,
    export_months,
    overwrite_month_partition,
)
from tablewright.session import configured
from tablewright.sources import stored_table
from tablewright.sources.sinks import Output
from tablewright.sources.stored_table import StoredTable
from tests.comparison import assert_same_rows
from tests.frames import frame

# Fragments for generating strings that CSV writers often mishandle.
TEXT_FRAGMENTS = [*' \t,"\n\r\\#\0\ufeff', "x", "é🚀", "\r\n", "\\N", "null"]


@pytest.fixture(params=["parquet", "csv"])
def output(request, tmp_path):
    return Output(str(tmp_path), request.param)


def test_round_trip_preserves_arbitrary_text(spark, output):
    rng = random.Random(6)

    def random_text():
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(4)))
        )

    numbers = [None, 0.1 + 0.2, 1e-320, 1.7e308, float("inf")]
    rows = [
        (random_text(), n - 2**62, random_text(), rng.choice(numbers), random_text())
        for n in range(3000)
    ]
    df = frame(
        spark, "first string, id bigint, middle string, x double, last string", rows
    )
    assert_same_rows(output.write(df, "Rows").collect(), rows, tolerance=0)


@pytest.mark.parametrize("per", [None, "unit"])
def test_overwrite_with_no_rows_leaves_empty_table(spark, output, per):
    df = frame(spark, "unit string, n int", [("per year", 1), ("per hour", 2)])
    with configured(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        output.write(df, "Report", per)
        output.write(df.filter("n > 2"), "Report", per)
    actual = spark.read.load(f"{output.path}/Report", output.file_format, header=True)
    assert (actual.columns, actual.count()) == (["unit", "n"], 0)


def test_month_overwrite_leaves_other_partitions_unchanged(spark, output, tmp_path):
    def list_partition_files(month):
        return sorted((tmp_path / POSTINGS_BY_MONTH / f"month={month}").iterdir())

    jobs = frame(
        spark, "n int, dates string", [(1, None), (2, "2024-02-01"), (3, "2024-02-29")]
    )
    export_months(jobs, output)
    files_before = list_partition_files("unknown")
    actual = overwrite_month_partition(jobs.filter("n <> 2"), "2024-02", output)
    assert_same_rows(
        actual.collect(), [(1, None, "unknown"), (3, "2024-02-29", "2024-02")]
    )
    assert overwrite_month_partition(jobs.limit(0), "2024-02", output).count() == 1
    assert list_partition_files("unknown") == files_before
    with pytest.raises(ValueError, match="Not a month"):
        overwrite_month_partition(jobs, "../2024-02", output)


def test_upsert_keeps_latest_row_per_key_across_compaction(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["key"], max_folders=2)
    assert not table.exists()
    expected = {}
    for batch_id, keys in enumerate(
        [["a", "b", None], [None, "c"], ["c"], [], ["a", "d"]]
    ):
        changes = dict.fromkeys(keys, batch_id)
        table.upsert(frame(spark, "key string, n int", changes.items()), [batch_id])
        expected |= changes
        assert_same_rows(table.read().collect(), expected.items())
    assert table.applied() == {0, 1, 2, 3, 4}


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(2), [1])
    failing_df = spark.range(8).selectExpr("if(id < 7, id, raise_error('stop')) AS id")
    with pytest.raises(PySparkException):
        table.upsert(failing_df, [2])
    assert (table.applied(), table.read().count()) == ({1}, 2)


def test_large_delivery_backlog_is_fully_applied_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(deliveries, "_LISTED_DELIVERIES", 3)
    table = StoredTable(spark, str(tmp_path))
    deliveries_per_batch = []
    feed = spark.range(16).selectExpr("id", "int(7 - id % 8) AS delivery")
    table.upsert(feed.filter("delivery = 2"), [2])

    def record_deliveries(_, batch):
        deliveries_per_batch.append({row.delivery for row in batch.collect()})
        return batch

    deliveries.apply_deliveries(table, feed, record_deliveries, batches=1)
    assert deliveries_per_batch == [{0, 1, 3}, {4, 5, 6}, {7}]
    assert_same_rows(table.read().collect(), feed.collect())


@pytest.fixture
def owned(spark, tmp_path):
    """Build a table with 16 buckets by owner, some updates, and a third of its rows on owner 0."""
    table = StoredTable(spark, str(tmp_path / "it's 1%"), ["id"], bucketed_by=["owner"])
    owner_expr = "if(id < 4000, nullif(id % 500 + 1, 7), 0) AS owner"
    df = spark.range(6000).selectExpr("id", owner_expr, "'old' AS state")
    with configured(
        spark, {"spark.sql.shuffle.partitions": "16", MAX_GROUP_ROWS_CONF: "100"}
    ):
        table.upsert(df)
    table.upsert(df.filter("id < 1000 OR id > 5900").replace("old", "new"))
    return table


def states_and_plan(df):
    state_counts = Counter(row.state for row in df.collect())
    plan = df._jdf.queryExecution().executedPlan().toString()
    return (state_counts["old"], state_counts["new"]), plan.partition("Initial Plan")[0]


def test_small_key_lookup_uses_bucket_pruning(spark, owned):
    state_counts, plan = states_and_plan(
        owned.matching(frame(spark, "owner bigint", [(None,)]))
    )
    assert state_counts == (6, 2)
    assert (
        plan.count("SelectedBucketsCount: 1 out of 16"),
        plan.count("Exchange"),
    ) == (2, 0)
    for unmatched_keys in ([], [(-1,)]):
        assert (
            owned.matching(frame(spark, "owner bigint", unmatched_keys)).collect() == []
        )
    assert spark.catalog.listTables(pattern="tablewright*") == []


def test_large_key_lookup_joins_without_shuffling_table(spark, owned, monkeypatch):
    monkeypatch.setattr(stored_table, "_LISTED_PLACES", 10)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        state_counts, plan = states_and_plan(
            owned.matching(spark.range(100, 200).toDF("owner"))
        )
    assert state_counts == (600, 200)
    assert (plan.count("SortMergeJoin"), plan.count("Bucketed: true")) == (2, 2)
    # Each join shuffles only the lookup keys.
    assert plan.count("Exchange hashpartitioning") == plan.count("SortMergeJoin")
    state_counts, plan = states_and_plan(owned.read())
    assert (state_counts, "Exchange" in plan) == ((4901, 1099), False)


def test_skewed_key_is_distributed_across_buckets(spark, owned, tmp_path):
    assert states_and_plan(owned.matching(spark.range(1).toDF("owner")))[0] == (
        1901,
        99,
    )
    assert (
        max(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        < 1000
    )


def test_table_without_keys_is_append_only(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), max_folders=1)
    for state in ("old", "old", "new"):
        table.upsert(frame(spark, "state string", [(state,)]))
    state_counts, plan = states_and_plan(table.read())
    assert (state_counts, plan.count("Scan"), "Window" in plan) == ((2, 1), 1, False)


def test_retention_deletes_only_old_versions_from_current_run(spark, tmp_path):
    StoredTable(spark, str(tmp_path), ["id"]).upsert(spark.range(1))
    (previous_run_dir,) = (tmp_path / "rows").iterdir()
    table = StoredTable(spark, str(tmp_path), ["id"], keep_versions=2)
    for size in range(2, 7):
        table.replace(spark.range(size))
    assert len(list((tmp_path / "rows").iterdir())) == 3
    assert table.purge() == [str(previous_run_dir)]
    assert (len(list((tmp_path / "rows").iterdir())), table.read().count()) == (2, 6)
