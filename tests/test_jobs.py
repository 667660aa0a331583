"""Tests for the cleaning steps, CLI batch jobs and feed merges."""

import shutil
from datetime import date
from itertools import batched
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tablewright.cli import main
from tablewright.operators.columns import MissingColumnsError
from tablewright.plans.postings import queries as posting_queries
from tablewright.plans.postings import sql as posting_sql
from tablewright.plans.postings.cleaning import clean_postings
from tablewright.plans.postings.feed import (
    IncompleteDeletionError,
    expire_postings,
    merge_postings,
)
from tablewright.plans.postings.reports import JOB_REPORTS, POSTINGS_ETL
from tablewright.plans.postings.warehouse import Warehouse
from tablewright.plans.products import sql as product_sql
from tablewright.plans.products.cleaning import clean_products
from tablewright.plans.products.feed import refresh_catalogue
from tablewright.plans.products.reports import PRODUCT_REPORTS
from tablewright.session import configured
from tablewright.sources.releases import Releases
from tablewright.sources.sinks import Output
from tablewright.sources.stored_table import StoredTable
from tablewright.sources.tables import POSTINGS, PRODUCTS, read_table
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.frames import make_raw_table, collect_tuples
from tests.sample_tables import csv_text

# Synthetic product listings and job postings.
LISTINGS = [
    {"name": "Mat", "actual_price": "Ask the seller"},
    {
        "name": "Mat",
        "actual_price": "₹699",
        "discount_price": "₹279",
        "no_of_ratings": "3,018",
    },
    {"name": "Mat", "actual_price": "₹20"},
    {"name": None, "discount_price": "₹50"},
    {"name": None, "discount_price": "₹60"},
]
ENGINEER = {
    "company": "Acme\n4.1",
    "job_title": "Engineer",
    "job_description": 'Mid,\n"SQL"',
}
POSTING_RECORDS = [
    {**ENGINEER, "salary_estimate": None, "source_url": "https://jobs.example/1"},
    {**ENGINEER, "salary_estimate": "$100,000 /yr", "company_size": "small"},
    {
        **ENGINEER,
        "salary_estimate": "$9 /yr",
        "company_size": "never seen",
        "company": "360",
    },
    {**ENGINEER, "salary_estimate": "$0 /yr"},
    {**ENGINEER, "salary_estimate": "$50 /hr", "company_size": "large"},
    {**ENGINEER, "salary_estimate": "$0 /yr", "job_description": None},
]
EXPECTED_CLEANED_POSTINGS = [
    (50_025.0, None, "small"),
    (100_000.0, "per year", "small"),
    (50_025.0, "per year", "small"),
    (50.0, "per hour", "large"),
    (None, "per year", "large"),
]
COMPARED_COLUMNS = ("salary_estimate", "salary_unit", "company_size")


def test_deduplication_keeps_first_priced_listing_per_name(spark):
    listings = make_raw_table(spark, PRODUCTS, LISTINGS).selectExpr(
        "*", "row_id * 2 AS `own.column`"
    )
    cleaned = clean_products(listings).orderBy("row_id").drop(*PRODUCTS.columns[:6])
    assert collect_tuples(cleaned) == [
        (1, 3018, 279, 699, 2, "₹", 60.09, 842_022, 1_267_560),
        (3, None, 50, 50, 6, None, 0, None, None),
    ]


def test_clean_postings_imputes_by_group_and_keeps_extra_columns(spark):
    extra_exprs = (
        "0 AS `Unnamed: 0`",
        "0 AS _c0",
        "'x' AS `own.column`",
        "'mine' AS amount",
    )
    cleaned = clean_postings(
        make_raw_table(spark, POSTINGS, POSTING_RECORDS).selectExpr("*", *extra_exprs)
    )
    assert (
        collect_tuples(cleaned.orderBy("row_id").select(*COMPARED_COLUMNS))
        == EXPECTED_CLEANED_POSTINGS
    )
    assert set(collect_tuples(cleaned.select("`own.column`", "amount"))) == {
        ("x", "mine")
    }
    assert not {"Unnamed: 0", "_c0", "job_description"} & set(cleaned.columns)


def test_cleaning_fails_fast_and_lists_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="name, actual_price"):
        clean_products(make_raw_table(spark, PRODUCTS, []).drop("name", "actual_price"))
    with pytest.raises(MissingColumnsError, match=": dates$"):
        clean_postings(make_raw_table(spark, POSTINGS, []).drop("location", "dates"))


def write_exports(folder, layout, records, per_file):
    folder.mkdir()
    (folder / "broken.csv").write_text("only,these\n1,2\n")
    for file_id, batch in enumerate(batched(records, per_file), start=8):
        rows = [list(map(record.get, layout.columns)) for record in batch]
        (folder / f"{file_id}.csv").write_text(
            csv_text([layout.columns, *rows]), "utf-8"
        )
    return str(folder)


def run_etl(spark, job_name, input_dir, output_dir, *options):
    """Run an ETL job through the CLI and return the path of the published release."""
    assert main(["etl", job_name, input_dir, str(output_dir), *options]) == 0
    return Path(Releases(spark, Output(str(output_dir))).current().path)


def test_product_job_ignores_file_boundaries_and_recovers_from_corrupt_output(
    spark, tmp_path
):
    for per_file in (5, 1):
        input_dir = write_exports(
            tmp_path / f"by-{per_file}", PRODUCTS, LISTINGS, per_file
        )
        release_dir = run_etl(spark, "products", input_dir, tmp_path / "output")
        cleaned = spark.read.parquet(str(release_dir / "Cleaned_Data"))
        assert len(cleaned.columns) == 13
        prices = cleaned.select("name", "actual_price")
        assert_same_rows(prices.collect(), [("Mat", 699.0), (None, 50.0)])
        (release_dir / "Cleaned_Data" / "part-half-written.parquet").write_text(
            "cut off"
        )

    file_reports = {"Rejected_Files", "Malformed_Files", "Quarantined_Lines"}
    expected = {
        "Cleaned_Data",
        "Profile",
        "Ledger",
        *file_reports,
        *PRODUCT_REPORTS.reports,
    }
    assert {path.name for path in release_dir.iterdir()} == expected
    assert (
        len(PRODUCT_REPORTS.reports),
        len(list((release_dir / "Profile").iterdir())),
    ) == (9, 5)
    assert (
        spark.read.parquet(str(release_dir / "Rejected_Files"))
        .first()
        .file.endswith("/broken.csv")
    )


def test_profile_head_pushes_down_file_id_filter(spark, tmp_path, written_plans):
    input_dir = write_exports(
        tmp_path / "in", PRODUCTS, LISTINGS + LISTINGS[::-1], per_file=5
    )
    release_dir = run_etl(spark, "products", input_dir, tmp_path / "out")
    head = spark.read.parquet(str(release_dir / "Profile/head")).select(
        "name", "actual_price"
    )
    assert collect_tuples(head) == [
        (listing["name"], listing.get("actual_price")) for listing in LISTINGS
    ]
    assert "LessThanOrEqual(file_id,8)" in "".join(written_plans)


def test_posting_job_writes_csv_partitioned_by_salary_unit(spark, tmp_path):
    input_dir = write_exports(
        tmp_path / "in", POSTINGS.keeping("source_url"), POSTING_RECORDS, 2
    )
    options = ["--format", "csv", "--keep", "source_url"]
    release_dir = run_etl(spark, "postings", input_dir, tmp_path / "output", *options)
    cleaned = spark.read.csv(
        str(release_dir / "Cleaned_Data"), header=True, inferSchema=True
    )
    assert_same_rows(
        cleaned.select(*COMPARED_COLUMNS).collect(), EXPECTED_CLEANED_POSTINGS
    )
    assert (len(cleaned.columns), len(JOB_REPORTS.reports)) == (19, 11)
    assert cleaned.filter("source_url = 'https://jobs.example/1'").count() == 1
    assert all((release_dir / name).is_dir() for name in JOB_REPORTS.reports)
    partitions = {
        path.name
        for path in (release_dir / "Salary_Distribution").glob("salary_unit=*")
    }
    assert partitions == {"salary_unit=per year", "salary_unit=per hour"}


def test_validation_fails_if_a_file_would_be_rejected(spark, tmp_path):
    input_dir = write_exports(tmp_path / "in", PRODUCTS, LISTINGS, 5)
    assert main(["validate", "products", input_dir, str(tmp_path / "all")]) == 1
    assert (
        main(["validate", "products", f"{input_dir}/8.csv", str(tmp_path / "one")]) == 0
    )


def test_queries_run_from_the_command_line(spark, mixed_dir, tmp_path):
    for name in ("top5_revenue", "quarantine_postings"):
        assert main(["query", name, mixed_dir, str(tmp_path)]) == 0
    assert spark.read.parquet(str(tmp_path / "top5_revenue")).count() == 5
    raw = read_table(spark, mixed_dir, "job_postings")
    quarantined = spark.read.parquet(str(tmp_path / "Quarantine"))
    assert quarantined.columns == [*raw.columns, "reason", "raw_value"]
    assert quarantined.select(raw.columns).subtract(raw).isEmpty()


def test_reports_can_be_built_without_writing_them(spark):
    reports = PRODUCT_REPORTS.build(
        clean_products(make_raw_table(spark, PRODUCTS, LISTINGS))
    )
    assert collect_tuples(reports["Top5_Revenue"]) == [
        (1, "Mat", 842_022),
        (2, None, None),
    ]
    assert collect_tuples(reports["Data_Types"]) == [("double", 7), ("string", 6)]


@pytest.mark.parametrize(
    ("merge", "base", "feed", "statement"),
    [
        (
            refresh_catalogue,
            "product_listings",
            "product_feed",
            product_sql.UPSERT_PRODUCT_FEED,
        ),
        (
            merge_postings,
            "job_postings",
            "posting_feed",
            posting_sql.MERGE_POSTING_FEED,
        ),
    ],
    ids=["products", "postings"],
)
def test_merge_handles_out_of_order_and_replayed_deliveries(
    spark, mixed_dir, tmp_path, merge, base, feed, statement
):
    base, feed = (read_table(spark, mixed_dir, name) for name in (base, feed))
    path = str(tmp_path)
    merge(base, feed.filter("delivery > 2"), path, batches=1)
    merge(base, feed, path, batches=1)
    result = merge(base, feed.filter("delivery = 1").replace(1, 9, "delivery"), path)
    assert_matches_sql(result, statement, mixed_dir)
    assert StoredTable(spark, path, []).applied() == {1, 2, 3, 4, 9}


def test_posting_job_accepts_date_formats_and_keeps_all_columns(spark, tmp_path):
    extra_fields = {
        "Company": "1",
        "file": "2",
        "a.b `c`": "3",
        "amount": "4",
        "skills": "5",
    }
    raw_dates = ["06/11/2024", " 13/11/2024\t", "6/11/24"]
    records = [
        {**ENGINEER, **extra_fields, "dates": raw_date} for raw_date in raw_dates
    ]
    input_dir = write_exports(
        tmp_path / "in", POSTINGS.keeping(*extra_fields), records, 2
    )
    options = [
        "--keep-all",
        "--date-format",
        "MM/dd/yyyy",
        "--date-format",
        "dd/MM/yyyy",
    ]
    release_dir = run_etl(spark, "postings", input_dir, tmp_path / "out", *options)
    cleaned = pq.read_table(release_dir / "Cleaned_Data").to_pydict()
    assert set(cleaned["dates"]) == {"2024-06-11", "2024-11-13", None}
    columns = ["company", "skills", "Company", "file", "a.b `c`", "amount", "skills.1"]
    assert [cleaned[column][0] for column in columns] == ["Acme", "SQL", *"12345"]


def test_extra_column_values_are_read_back_from_cleaned_table(spark, tmp_path):
    records = [
        {**ENGINEER, "location": "Remote", "x": " 1", "X": "N/A"},
        {"x": "no company"},
    ]
    layout = POSTINGS.keeping("x", "X", "Unnamed: 0")
    input_dir = write_exports(
        tmp_path / "in", layout, [*records, {**ENGINEER, "X": "2"}], 2
    )
    actual = POSTINGS_ETL.load_all_columns(
        spark, input_dir, Output(str(tmp_path / "out"))
    )
    expected = [(8, 1, "location", "Remote"), (8, 1, "x", " 1"), (9, 1, "X", "2")]
    assert_same_rows(actual.collect(), expected)


def test_custom_date_formats_parse_strictly_regardless_of_time_zone(spark):
    expected = {
        "12/30/2011": "2011-12-30",
        "01/01/0001": "0001-01-01",
        "10/10/1582": "1582-10-10",
        "2024-06-11 23:30:00-07:00": "2024-06-12",
        "11.06.2024 23:30 -07": "2024-06-12",
        **dict.fromkeys(
            ["02/30/2024", "01/01/0000", "1/01/2024", "01/01/+02024", "01/01/2024 x"]
        ),
        "9999-12-31 23:30:00-07:00": None,
    }
    postings = make_raw_table(
        spark, POSTINGS, [{**ENGINEER, "dates": raw_date} for raw_date in expected]
    )
    with configured(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        cleaned = clean_postings(
            postings, ["row_id", "dates"], ["MM/dd/yyyy", "dd.MM.yyyy HH:mm X"]
        )
        assert [parsed_date for _, parsed_date in sorted(cleaned.collect())] == list(
            expected.values()
        )


def test_column_types_are_inferred_per_file(spark, tmp_path):
    (tmp_path / "in").mkdir()
    file_contents = [
        ",gap,huge,text,void\n +1 ,1,9223372036854775808,b\n3,NA,1,5f\n",
        "only\n",
        "",
    ]
    for file_id, content in enumerate(file_contents):
        (tmp_path / "in" / f"{file_id}.csv").write_text(content)
    assert main(["profile", str(tmp_path / "in"), str(tmp_path / "out")]) == 0
    profile = spark.read.parquet(str(tmp_path / "out/Typed_Profile")).orderBy(
        "file_id", "position"
    )
    columns = (
        "column_name",
        "data_type",
        "count",
        "missing_count",
        "distinct_count",
        "top",
        "p25",
    )
    assert collect_tuples(profile.select(*columns)) == [
        ("", "bigint", 2, 0, None, None, 1.5),
        ("gap", "double", 1, 1, None, None, 1),
        ("huge", "double", 2, 0, None, None, 2**61),
        ("text", "string", 2, 0, 2, "5f", None),
        ("void", "double", 0, 2, None, None, None),
        ("only", "string", 0, 0, 0, None, None),
    ]


def test_expired_postings_are_excluded_from_imputation_and_deleted(
    spark, empty_dir, tmp_path
):
    records = [
        {
            **ENGINEER,
            "dates": "2024-03-31",
            "salary_estimate": "$10 /hr",
            "company_size": "old",
        },
        {**ENGINEER, "dates": "2024-06-30", "salary_estimate": "$20 /hr"},
        {**ENGINEER, "dates": "2024-07-01", "salary_estimate": "$90 /hr"},
        ENGINEER,
    ]
    postings = make_raw_table(spark, POSTINGS, records)
    path = str(tmp_path / "Postings")

    def read_stored_row_ids():
        tables = [pq.read_table(file) for file in Path(path).glob("rows/*/*.parquet")]
        return sorted(
            row_id for table in tables for row_id in table["row_id"].to_pylist()
        )

    cutoff_dates = [date(2024, 4, 1), date(2024, 7, 1), date(2024, 4, 1)]
    retained, undeleted_paths = expire_postings(postings, cutoff_dates, path)
    actual = retained.select("row_id", "salary_estimate", "company_size")
    assert_same_rows(actual.collect(), [(2, 90.0, None), (3, 90.0, None)])
    assert (read_stored_row_ids(), undeleted_paths) == ([2, 3], [])

    with pytest.raises(IncompleteDeletionError) as exc_info:
        posting_queries.expire_postings(
            spark, empty_dir, str(tmp_path), [date(2025, 1, 1)]
        )
    (folder,) = exc_info.value.paths
    assert Path(folder).parent == Path(path, "rows")
    shutil.rmtree(folder)
    retry_result, undeleted_paths = expire_postings(
        postings.limit(0), [date(2025, 1, 1)], path
    )
    assert collect_tuples(retry_result.select("row_id", "salary_estimate")) == [
        (3, None)
    ]
    assert (read_stored_row_ids(), undeleted_paths) == ([3], [])


def test_warehouse_load_is_atomic_and_resumable(spark, tmp_path, monkeypatch):
    def make_postings(*locations):
        return make_raw_table(
            spark, POSTINGS, [{**ENGINEER, "location": name} for name in locations]
        )

    def fail_on_fact_upsert(table, rows, batches, upsert=StoredTable.upsert):
        if "source" in rows.columns:
            raise OSError("stopped for the test")
        upsert(table, rows, batches)

    warehouse = Warehouse(spark, str(tmp_path))
    second_batch = make_postings("C", None, "A", "B")
    warehouse.load(1, "base", make_postings("B", None))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(StoredTable, "upsert", fail_on_fact_upsert)
        warehouse.load(2, "feed", second_batch)
    assert (warehouse.postings().count(), warehouse.members("location").count()) == (
        2,
        2,
    )
    with pytest.raises(RuntimeError, match="Load 2"):
        warehouse.load(3, "other", second_batch)
    for _ in range(2):
        warehouse.load(2, "feed", second_batch)
    facts = warehouse.postings().orderBy("source", "row_id")
    assert [row.location_key for row in facts.collect()] == [1, 2, 3, 2, 4, 1]
