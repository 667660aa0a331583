"""Tests for bucket-level deletes from stored tables, using synthetic postings."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tablewright.cli import main
from tablewright.operators.partitioning import MAX_GROUP_ROWS_CONF
from tablewright.plans.postings.cleaning import clean_postings
from tablewright.plans.postings.feed import expire_postings
from tablewright.session import configured
from tablewright.sources.stored_table import StoredTable
from tablewright.sources.tables import POSTINGS
from tests.comparison import assert_same_rows
from tests.frames import frame, make_raw_table

SCHEMA = "id bigint, owner bigint, n bigint"
# Use 16 buckets; the skewed key (owner 0) is spread across all of them.
LAYOUT_SETTINGS = {"spark.sql.shuffle.partitions": "16", MAX_GROUP_ROWS_CONF: "20"}
ROWS = [(n, (n % 100 or None) if n < 400 else 0, 0) for n in range(600)]


def create_stored_table(spark, path, **options):
    table = StoredTable(spark, str(path), ["id"], bucketed_by=["owner"], **options)
    if not table.exists():
        with configured(spark, LAYOUT_SETTINGS):
            table.upsert(frame(spark, SCHEMA, ROWS))
    return table


def make_owners_df(spark, *owner_ids):
    return frame(spark, "owner bigint", [(owner_id,) for owner_id in owner_ids])


def list_data_files(path):
    return set(Path(path).glob("rows/*/*.parquet"))


def read_column_from_disk(path, column):
    return [
        value
        for file in list_data_files(path)
        for value in pq.read_table(file)[column].to_pylist()
    ]


def remove(paths):
    for path in map(Path, paths):
        if path.is_dir():
            shutil.rmtree(path)
        else:
            path.unlink()


def test_rewrite_reads_and_writes_only_the_affected_bucket(spark, tmp_path):
    table = create_stored_table(spark, tmp_path)
    before = {file: file.read_bytes() for file in list_data_files(tmp_path)}
    (target_file,) = (
        file for file in before if 7 in pq.read_table(file)["owner"].to_pylist()
    )
    # Corrupt the other buckets so that the rewrite fails if it opens any of them.
    for file in before.keys() - {target_file}:
        file.write_bytes(bytes(len(before[file])))
    table.rewrite(make_owners_df(spark, 7), lambda df: df.filter("id = 7"))
    for file in before.keys() - {target_file}:
        file.write_bytes(before[file])

    assert table.purge() == []
    after = list_data_files(tmp_path)
    assert (before.keys() - after, len(after - before.keys())) == ({target_file}, 1)
    expected = [row for row in ROWS if row[1] != 7 or row[0] == 7]
    assert sorted(read_column_from_disk(tmp_path, "id")) == [row[0] for row in expected]
    result_df = table.read()
    assert_same_rows(result_df.collect(), expected)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert ("Window" in plan, "Exchange" in plan) == (False, False)


def test_interleaved_upserts_and_deletes_match_reference_dict(spark, tmp_path):
    rng = random.Random(3)
    table = create_stored_table(spark, tmp_path, max_folders=4)
    expected = {row[0]: row for row in ROWS}
    for step, operation in enumerate("uddudddu", 1):
        if operation == "u":
            changes = [(*row[:2], step) for row in rng.sample(ROWS, 150)]
            table.upsert(frame(spark, SCHEMA, changes))
            expected |= {row[0]: row for row in changes}
        else:
            owners = [*rng.sample(range(1, 100), 3), {2: None, 5: 0}.get(step, -1)]
            table.rewrite(
                make_owners_df(spark, *owners), lambda df: df.filter("id % 3 = 0")
            )
            expected = {
                n: row
                for n, row in expected.items()
                if not (row[1] in owners and n % 3)
            }
        assert table.purge() == []
        assert_same_rows(table.read().collect(), expected.values())
        assert set(read_column_from_disk(tmp_path, "id")) == expected.keys()
        assert len(list((tmp_path / "rows").iterdir())) <= 4
    actual = table.matching(make_owners_df(spark, 0, None, 5)).collect()
    assert_same_rows(
        actual, [row for row in expected.values() if row[1] in (0, None, 5)]
    )


def test_partially_rewritten_table_merges_without_shuffle(spark, tmp_path):
    table = create_stored_table(spark, tmp_path)
    table.rewrite(make_owners_df(spark, 7), lambda df: df.filter("id = 7"))
    table.upsert(frame(spark, SCHEMA, [(7, 7, 1)]))
    result_df = table.matching(make_owners_df(spark, 7))
    assert_same_rows(result_df.collect(), [(7, 7, 1)])
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert (
        plan.count("SelectedBucketsCount: 1 out of 16"),
        plan.count("Exchange"),
    ) == (3, 0)


def test_retained_version_is_readable_after_purge(spark, tmp_path):
    table = create_stored_table(spark, tmp_path)
    snapshot_df = table.read()
    table.rewrite(make_owners_df(spark, 7), lambda df: df.limit(0))
    assert table.purge(keep_versions=2) == []
    assert (snapshot_df.count(), table.read().count()) == (600, 596)


def test_failed_delete_changes_nothing_and_full_delete_empties_table(spark, tmp_path):
    table = create_stored_table(spark, tmp_path)
    with pytest.raises(PySparkException):
        table.rewrite(
            make_owners_df(spark, 7),
            lambda df: df.filter(F.raise_error("stop").isNull()),
        )
    table.rewrite(make_owners_df(spark), lambda df: df.limit(0))
    assert_same_rows(table.read().collect(), ROWS)
    table.rewrite(table.read(), lambda df: df.limit(0))
    assert (
        table.purge(),
        table.read().count(),
        read_column_from_disk(tmp_path, "id"),
    ) == ([], 0, [])


def test_purge_reports_but_does_not_delete_files_from_previous_run(spark, tmp_path):
    create_stored_table(spark, tmp_path)
    before = list_data_files(tmp_path)
    reopened_table = create_stored_table(spark, tmp_path)
    reopened_table.rewrite(make_owners_df(spark, 7), lambda df: df.limit(0))
    (stale_file,) = reopened_table.purge()
    assert Path(stale_file) in before <= list_data_files(tmp_path)
    remove([stale_file])
    assert (reopened_table.purge(), reopened_table.read().count()) == ([], 596)
    assert 7 not in read_column_from_disk(tmp_path, "owner")


def test_cli_deletes_postings(spark, tmp_path, capsys):
    salary_by_date = {"2024-01-05": "$10 /hr", "2024-08-05": "$30 /hr", None: None}
    records = [
        {
            "company": company,
            "job_title": "Clerk",
            "dates": day,
            "salary_estimate": salary,
        }
        for company in ("Acme", "Borealis", "Cobalt")
        for day, salary in salary_by_date.items()
    ]
    postings = make_raw_table(spark, POSTINGS, records)
    path = str(tmp_path)
    expire_postings(postings, [], path)
    command = ["delete", path, "--before", "2024-06-01", "--company", "Acme", "Nobody"]
    assert main(command) == 1
    remove(capsys.readouterr().out.splitlines())
    assert main(command) == 0
    assert sorted(read_column_from_disk(path, "row_id")) == list(range(1, 9))
    remaining_df = expire_postings(postings, [], path).remain.drop("source")
    assert_same_rows(
        remaining_df.collect(), clean_postings(postings.filter("row_id > 0")).collect()
    )
    with pytest.raises(SystemExit):
        main(["delete", path])
