"""Test that streaming jobs match a full batch recompute across micro-batches and restarts."""

import random
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from tablewright.sources.stored_table import StoredTable
from tablewright.sources.tables import POSTINGS, PRODUCTS, read_table
from tablewright.streaming import postings, products
from tests.comparison import assert_same_rows
from tests.frames import collect_tuples
from tests.sample_tables import csv_text

NOON = datetime(2025, 1, 10, 12, tzinfo=UTC)
DAY = timedelta(days=1)


def make_posting(row_id, fetched_at, description, **overrides):
    """Build a synthetic posting feed record."""
    defaults = {
        "company": "Acme\n4.1",
        "job_title": "Engineer",
        "job_description": description,
    }
    return {
        "row_id": row_id,
        "delivery": 1,
        "fetched_at": fetched_at,
        **defaults,
        **overrides,
    }


# In the second batch, row 1 is a duplicate, row 2 arrives late, row 0 has the same timestamp
# as rows 1 and 3, and row 4 has no valid company.
FIRST_POSTING = make_posting(
    1, NOON, "Senior, SQL", company_size="big", company_type="Public"
)
BATCHES = [
    [
        FIRST_POSTING,
        FIRST_POSTING,
        make_posting(
            3, NOON, "junior sql, AWS", company_size="huge", salary_estimate="$0"
        ),
    ],
    [
        FIRST_POSTING,
        make_posting(
            2, NOON - 2 * DAY, "SQL", company_sector="IT", company_type="Trust"
        ),
        make_posting(
            0, NOON, "remote", company_type="Private", salary_estimate="$40 /hr"
        ),
        make_posting(4, NOON + DAY, "Python", company="42"),
    ],
]


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "stream")


def assert_matches_batch(spark, job, path, inbox, folder):
    assert job.catch_up(spark, str(inbox), folder).isEmpty()
    feed = pq.read_table(path)
    shuffled_indices = random.Random(8).sample(range(len(feed)), len(feed))
    for part in range(2):
        pq.write_table(feed.take(shuffled_indices[part::2]), inbox / f"{part}.parquet")
        actual = job.catch_up(spark, str(inbox), folder)
    assert_same_rows(
        actual.collect(), job.recompute(spark.read.parquet(path)).collect()
    )


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (postings.ENRICHED_POSTINGS, "posting_feed"),
        (postings.COMPANY_ATTRIBUTE_TABLE, "posting_feed"),
        (postings.SKILL_DEMAND, "posting_feed"),
        (products.DAILY_PRICES, "product_feed"),
        (products.FEED_QUALITY, "product_feed"),
    ],
    ids=["enriched", "attributes", "skills", "prices", "quality"],
)
def test_late_and_duplicate_records_across_restarts(
    spark, mixed_dir, inbox, folder, job, feed
):
    assert_matches_batch(spark, job, f"{mixed_dir}/{feed}.parquet", inbox, folder)


def test_salary_estimates_across_restarts(spark, mixed_dir, inbox, folder):
    job = postings.build_salary_estimate_job(
        read_table(spark, mixed_dir, "job_postings")
    )
    assert_matches_batch(spark, job, f"{mixed_dir}/posting_feed.parquet", inbox, folder)
    assert (
        job.read(spark, folder).where("peers > 0 AND salary_estimate > 0").count() > 0
    )


def test_batch_retry_after_write_is_idempotent(spark, inbox, folder, monkeypatch):
    for row_id, (hour, price) in enumerate([(12, "₹5"), (3, "₹9")]):
        fetched_at = datetime(2025, 1, 1, hour, tzinfo=UTC)
        record = {
            "row_id": row_id,
            "fetched_at": fetched_at,
            "name": "Mat",
            "actual_price": price,
        }
        table = pa.Table.from_pylist([record], to_arrow_schema(PRODUCTS.feed_schema))
        pq.write_table(table, inbox / f"{row_id}.parquet")
    original_upsert = StoredTable.upsert

    def upsert_then_fail(table, df):
        original_upsert(table, df)
        raise OSError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "upsert", upsert_then_fail)
        products.DAILY_PRICES.catch_up(spark, str(inbox), folder, files_per_batch=1)
    actual = products.DAILY_PRICES.catch_up(
        spark, str(inbox), folder, files_per_batch=1
    )
    assert collect_tuples(actual) == [("Mat", date(2025, 1, 1), 2, 9.0, 5.0, 9.0, 5.0)]


def test_late_export_replaces_rows_with_higher_file_id(spark, inbox, folder):
    def ingest(name, **prices):
        rows = [[product, *[""] * 7, price] for product, price in prices.items()]
        (inbox / name).write_text(csv_text([PRODUCTS.columns, *rows]), "utf-8")
        catalogue = products.CATALOGUE.catch_up(spark, str(inbox), folder)
        return sorted(
            collect_tuples(catalogue.select("name", "file_id", "actual_price"))
        )

    assert products.CATALOGUE.read(spark, folder).isEmpty()
    (inbox / "7.csv").write_text("name\nMat\n")
    assert ingest("10.csv", Mat="₹10", Pan="₹11") == [("Mat", 10, 10), ("Pan", 10, 11)]
    assert ingest("9 [late] 5%.csv", Mat="₹9", Pan="none") == [
        ("Mat", 9, 9),
        ("Pan", 10, 11),
    ]
    assert ingest("11.csv", Mat="₹1") == [("Mat", 9, 9), ("Pan", 10, 11)]
    assert collect_tuples(
        spark.read.parquet(f"{folder}/Rejected_Files").select("file_id")
    ) == [(7,)]


def replay_batches(spark, job, inbox, folder, batches=BATCHES):
    for batch_id, records in enumerate(batches):
        table = pa.Table.from_pylist(records, to_arrow_schema(POSTINGS.feed_schema))
        pq.write_table(table, inbox / f"{batch_id}.parquet")
    return job.catch_up(spark, str(inbox), folder, files_per_batch=1)


def test_each_posting_is_enriched_once(spark, inbox, folder):
    actual = replay_batches(spark, postings.ENRICHED_POSTINGS, inbox, folder).orderBy(
        "row_id"
    )
    cols = (
        "row_id",
        "company",
        "skills",
        "experience_level",
        "job_type",
        "amount",
        "salary_unit",
    )
    assert collect_tuples(actual.select(*cols)) == [
        (0, "Acme", None, None, "Remote", 40, "per hour"),
        (1, "Acme", "SQL", "Senior", None, None, None),
        (2, "Acme", "SQL", None, None, None, None),
        (3, "Acme", "SQL, AWS", "Entry", None, 0, None),
    ]


def test_company_attributes_use_latest_non_null_value(spark, inbox, folder):
    actual = replay_batches(spark, postings.COMPANY_ATTRIBUTE_TABLE, inbox, folder)
    (row,) = actual.toArrow().to_pylist()
    assert list(row.values()) == ["Acme", "huge", "Public", "IT", None, 4, NOON]


def test_late_posting_is_counted_in_its_seven_sliding_windows(spark, inbox, folder):
    rows = (
        replay_batches(spark, postings.SKILL_DEMAND, inbox, folder)
        .toArrow()
        .to_pylist()
    )
    counts = {(row["skill"], row["period_start"].day): row["postings"] for row in rows}
    sql_counts = {
        ("SQL", day): count
        for day, count in enumerate([1, 1, 3, 3, 3, 3, 3, 2, 2], start=2)
    }
    assert counts == sql_counts | {("AWS", day): 1 for day in range(4, 11)}


def test_salary_estimates_use_history_and_clean_up_scratch_data(
    spark, inbox, folder, own_scratch
):
    amounts = ["$10 /hr", "$30 /yr", "$0", None]
    peers = [
        make_posting(n, NOON, "lead", salary_estimate=text)
        for n, text in enumerate(amounts)
    ]
    history = pa.Table.from_pylist(peers, to_arrow_schema(POSTINGS.feed_schema))
    job = postings.build_salary_estimate_job(spark.createDataFrame(history))
    scratch_before = own_scratch.names()
    actual = replay_batches(spark, job, inbox, folder, BATCHES * 5)
    expected = [(1, "Acme", 2, 20), (2, "Acme", 0, None), (3, "Acme", 0, None)]
    assert sorted(collect_tuples(actual)) == expected
    assert set(own_scratch.names()) <= set(scratch_before)


def test_feed_quality_validates_duplicate_records_once(spark, inbox, folder):
    valid_fields = dict.fromkeys(PRODUCTS.columns, "₹5") | {
        "ratings": "4.1",
        "no_of_ratings": "1,200",
    }
    invalid = {"row_id": 1, "delivery": 1, "fetched_at": NOON, "ratings": "FREE"}
    late = {"row_id": 2, "delivery": 1, "fetched_at": NOON - DAY, **valid_fields}
    same_timestamp = {"row_id": 3, "delivery": 2, "fetched_at": NOON, **valid_fields}
    for batch_id, records in enumerate(
        [[invalid, invalid, same_timestamp], [invalid, late]]
    ):
        table = pa.Table.from_pylist(records, to_arrow_schema(PRODUCTS.feed_schema))
        pq.write_table(table, inbox / f"{batch_id}.parquet")
    actual = products.FEED_QUALITY.catch_up(
        spark, str(inbox), folder, files_per_batch=1
    )
    assert [
        tuple(row.values()) for row in actual.orderBy("delivery").toArrow().to_pylist()
    ] == [
        (1, 4, 2, 8, 1, 1, NOON - DAY, NOON),
        (2, 1, 1, 0, 0, 0, NOON, NOON),
    ]


def test_zero_byte_file_is_reported_once_across_restarts(spark, inbox, folder):
    for name, content in (("1 a.csv", ""), ("2.csv", "name\n"), ("3.csv", "")):
        (inbox / name).write_text(content)
        products.CATALOGUE.catch_up(spark, str(inbox), folder)
    rejected_df = spark.read.parquet(f"{folder}/Rejected_Files").select(
        "file_id", "status"
    )
    assert sorted(collect_tuples(rejected_df)) == [
        (1, "empty"),
        (2, "missing_columns"),
        (3, "empty"),
    ]


def test_backlog_is_scanned_for_empty_files_only_when_a_file_yields_no_rows(
    spark, inbox, folder, monkeypatch
):
    scanned_paths = []
    original_empty_files = products.empty_files

    def empty_files_spy(session, path):
        scanned_paths.append(path)
        return original_empty_files(session, path)

    monkeypatch.setattr(products, "empty_files", empty_files_spy)
    for file_id, content in enumerate(["name\n", "", "name\n", "name\n"]):
        (inbox / f"{file_id}.csv").write_text(content)
    products.CATALOGUE.catch_up(spark, str(inbox), folder, files_per_batch=2)
    rejected_df = spark.read.parquet(f"{folder}/Rejected_Files").orderBy("file_id")
    assert [row.status == "empty" for row in rejected_df.collect()] == [
        False,
        True,
        False,
        False,
    ]
    assert len(scanned_paths) == 1


def test_duplicates_are_dropped_before_shuffle(spark, inbox, folder):
    duplicates = pa.Table.from_pylist(
        [FIRST_POSTING] * 5000, to_arrow_schema(POSTINGS.feed_schema)
    )
    pq.write_table(duplicates, inbox / "flood.parquet")
    query = postings.ENRICHED_POSTINGS.start(spark, str(inbox), folder)
    query.awaitTermination()
    (state,) = query.recentProgress[0].stateOperators
    assert (state.numRowsUpdated, state.customMetrics["numDroppedDuplicateRows"]) == (
        1,
        0,
    )
