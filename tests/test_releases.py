"""Tests for releases, audit ledgers and delivery ingestion, using synthetic exports."""

import gzip
import hashlib
import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tablewright import cli
from tablewright.cli import main
from tablewright.plans.etl import audit_release
from tablewright.plans.intake import MANIFEST, RawStore
from tablewright.plans.ledger import ToleranceError, Tolerances, UnbalancedLedgerError
from tablewright.plans.postings.reports import POSTINGS_ETL
from tablewright.plans.products.cleaning import clean_products
from tablewright.plans.products.reports import PRODUCTS_ETL
from tablewright.plans.reports import Bundle, Report, technical_reports
from tablewright.sources.listing import input_files, list_files
from tablewright.sources.releases import Release, Releases
from tablewright.sources.sinks import Output
from tablewright.sources.tables import POSTINGS, PRODUCTS, Layout
from tests.comparison import assert_same_rows
from tests.frames import collect_tuples
from tests.test_jobs import (
    EXPECTED_CLEANED_POSTINGS,
    LISTINGS,
    COMPARED_COLUMNS,
    POSTING_RECORDS,
    write_exports,
)

MINIMAL_JOB = replace(
    PRODUCTS_ETL, reports=Bundle({"Basic_Info": technical_reports()["Basic_Info"]})
)


def write_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def test_release_is_published_atomically(spark, tmp_path, capsys):
    releases = Releases(spark, Output(str(tmp_path), "csv"))
    with pytest.raises(FileNotFoundError):
        releases.current()
    with releases.staging() as first:
        first.folder("Group").write(spark.range(1), "Rows")
    with releases.staging() as second:
        second.folder("Group").write(spark.range(2), "Rows")
        assert releases.current() == first
    assert releases.current() == second
    assert sorted(collect_tuples(releases.current().dataset(spark, "Group/Rows"))) == [
        (0,),
        (1,),
    ]
    assert collect_tuples(first.dataset(spark, "Group/Rows")) == [(0,)]

    with pytest.raises(
        FileExistsError
    ), releases.staging() as conflicting, releases.staging() as committed:
        for release in (conflicting, committed):
            release.write(spark.range(3), "Rows")
    assert set(releases.superseded()) == {first.path, second.path, conflicting.path}
    assert main(["release", str(tmp_path)]) == 0
    assert capsys.readouterr().out == f"{committed.path}\n"


def test_earlier_release_can_be_restored_unless_files_are_missing(
    spark, tmp_path, capsys
):
    releases = Releases(spark, Output(str(tmp_path)))
    for row_count in (1, 2):
        with releases.staging() as release:
            release.write(spark.range(row_count), "Rows")
    assert main(["release", str(tmp_path), "--restore", "1"]) == 0
    assert capsys.readouterr().out == f"{releases.get(1).path}\n"
    assert collect_tuples(releases.current().dataset(spark, "Rows")) == [(0,)]
    assert releases.superseded() == [release.path]

    shutil.rmtree(release.path)
    for release_number in (2, 9):
        with pytest.raises(FileNotFoundError):
            releases.restore(release_number)
    assert releases.numbers() == [1, 2, 3]


@pytest.mark.parametrize(
    ("name", "share"),
    [("rejected", 0.1), ("malformed", 0.3), ("dropped", 0.4), ("shrinkage", 0.7)],
)
def test_tolerance_thresholds_are_inclusive(name, share):
    counts = {"files": 10, "rejected_files": 1, "malformed_files": 3}
    counts |= {"records": 90, "quarantined_lines": 10, "written": 60}
    Tolerances(**{name: share}).enforce(counts, 200)
    Tolerances(**{name: 0}).enforce(dict.fromkeys(counts, 0), 0)
    with pytest.raises(ToleranceError, match=name):
        Tolerances(**{name: share - 0.01}).enforce(counts, 200)
    with pytest.raises(ValueError, match="shares"):
        Tolerances(**{name: 10})


def test_failed_runs_preserve_current_release_and_ledger(spark, tmp_path):
    def build_failing_report(df):
        return df.selectExpr("string(raise_error('stopped')) AS metric")

    def read_audit_counts():
        return audit_release(spark, Releases(spark, output).current()).first().asDict()

    input_dir = write_exports(tmp_path / "in", PRODUCTS, LISTINGS, 2)
    output = Output(str(tmp_path / "out"))
    MINIMAL_JOB.run(spark, input_dir, output)
    initial_counts = read_audit_counts()
    initial_files = set(Path(output.path).rglob("*"))
    assert initial_counts == {
        **{"run": 1, "files": 4, "rejected_files": 1, "records": 5, "unpriced": 1},
        **{"duplicate_name": 2, "written": 2, "stored": 2, "reported": 2},
        **{"malformed_files": 0, "quarantined_lines": 0},
    }

    failing_job = replace(
        MINIMAL_JOB, reports=Bundle({"Basic_Info": Report(build_failing_report, ())})
    )
    with pytest.raises(PySparkException, match="stopped"):
        failing_job.run(spark, input_dir, output)
    row_dropping_job = replace(
        MINIMAL_JOB, clean=lambda raw: clean_products(raw.filter("name = 'Mat'"))
    )
    with pytest.raises(UnbalancedLedgerError):
        row_dropping_job.run(spark, input_dir, output)
    assert (read_audit_counts(), set(Path(output.path).rglob("*"))) == (
        initial_counts,
        initial_files,
    )

    (tmp_path / "nothing").mkdir()
    MINIMAL_JOB.run(spark, str(tmp_path / "nothing"), output)
    assert read_audit_counts() == dict.fromkeys(initial_counts, 0) | {"run": 2}


def test_distributed_listing_includes_scanned_and_empty_files(spark, tmp_path):
    special_names = [
        "a b",
        "é🚀\xa0 ",
        "100%20+",
        "q?#[x]{y}^|",
        "~!$&'()*,;=@",
        "in/k=v/y",
        "_k=v/x",
    ]
    hidden_names = [
        "_SUCCESS",
        ".draft",
        "_temporary/x",
        "in/.trash/x",
        "late._COPYING_",
    ]
    files = {name: name.encode() for name in [*special_names, *hidden_names]} | {
        "z.gz": gzip.compress(b"z")
    }
    folder = write_files(tmp_path / "é 1%", files | {"in/empty": b""})
    scan = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    scanned = collect_tuples(
        scan.selectExpr("_metadata.file_path", "length", "sha2(content, 256)")
    )
    listed = collect_tuples(
        list_files(spark, folder, with_digests=True).orderBy("bytes")
    )
    assert (len(scanned), sorted(listed[1:])) == (
        len(special_names) + 1,
        sorted(scanned),
    )
    assert listed[0][1:] == (0, hashlib.sha256().hexdigest())
    assert {row.file for row in input_files(scan, [folder]).collect()} == {
        f for f, *_ in listed
    }


def test_load_deduplicates_files_by_content(spark, tmp_path, monkeypatch):
    def fail_on_manifest_write(release, df, name, write=Release.write):
        if name == MANIFEST:
            raise OSError("stopped for the test")
        return write(release, df, name)

    csv_a = b"a,b\n1,2\n1,2\n"
    csv_b = b"a,b\n3,4\n"
    bad_header_csv = b"c\n5\n"
    first_delivery = write_files(
        tmp_path / "first", {"7.csv": csv_a, "10.csv": csv_a, "8.csv": b""}
    )
    second_delivery = {
        "1.csv": csv_a,
        "7.csv": csv_b,
        "2.csv": b"",
        "3.csv": bad_header_csv,
        "4.csv": csv_a + b"\n",
    }
    second_delivery = write_files(tmp_path / "second", second_delivery)
    store = RawStore(spark, str(tmp_path / "store"), Layout(columns=("a", "b")))
    assert store.manifest().collect() == store.records().collect() == []
    store.load(first_delivery, 1)
    write_files(
        tmp_path / "first", {"7.csv": b"changed since", "10.csv": b"changed since"}
    )

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Release, "write", fail_on_manifest_write)
        store.load(second_delivery, 2)
    assert (store.manifest().count(), store.records().count()) == (3, 2)
    for _ in range(2):
        store.load(second_delivery, 2)
    columns = (
        "delivery",
        "file_id",
        "status",
        "first_delivery",
        "first_file_id",
        "records",
    )
    assert sorted(collect_tuples(store.manifest().select(*columns))) == [
        (1, 7, "loaded", 1, 7, 2),
        (1, 8, "rejected", 1, 8, 0),
        (1, 10, "resent", 1, 7, 0),
        (2, 1, "resent", 1, 7, 0),
        (2, 2, "resent", 1, 8, 0),
        (2, 3, "rejected", 2, 3, 0),
        (2, 4, "loaded", 2, 4, 2),
        (2, 7, "loaded", 2, 7, 1),
    ]
    assert sorted(collect_tuples(store.records().drop("file", "b"))) == [
        *(
            (1, 7, 1, "1"),
            (1, 7, 2, "1"),
            (2, 4, 1, "1"),
            (2, 4, 2, "1"),
            (2, 7, 1, "3"),
        )
    ]


def test_a_delivery_is_loaded_from_the_command_line(spark, tmp_path):
    input_dir = write_exports(tmp_path / "in", PRODUCTS, LISTINGS, 5)
    assert main(["load", "products", input_dir, str(tmp_path / "store"), "1"]) == 0
    assert RawStore(spark, str(tmp_path / "store"), PRODUCTS).records().count() == len(
        LISTINGS
    )


def test_stored_deliveries_are_published_in_order_and_within_tolerances(
    spark, tmp_path, monkeypatch
):
    def make_csv(*listings):
        lines = (name + "," * 8 + price for name, price in listings)
        return "\n".join([",".join(PRODUCTS.columns), *lines]).encode()

    monkeypatch.setitem(cli._JOBS, "products", MINIMAL_JOB)
    store_dir = str(tmp_path / "store")
    output_dir = str(tmp_path / "out")
    with pytest.raises(FileNotFoundError):
        main(["publish", "products", store_dir, output_dir])
    first_csv = make_csv(("Mat", "₹1"), ("Cup", ""))
    second_csv = make_csv(("Mat", "₹2"), ('"Lost', "₹3"), ("Cup", '"₹4,000"'))
    deliveries = [
        {"9.csv": first_csv},
        {"1.csv": second_csv, "2.csv": first_csv, "3.csv": b""},
    ]
    for delivery_id, files in enumerate(deliveries):
        RawStore(spark, store_dir, PRODUCTS).load(
            write_files(tmp_path / str(delivery_id), files), delivery_id
        )

    assert (
        main(["publish", "products", store_dir, output_dir, "--max-dropped", "0.6"])
        == 0
    )
    with pytest.raises(ToleranceError, match="shrinkage is 1 of 2"):
        main(
            [
                "etl",
                "products",
                str(tmp_path / "0"),
                output_dir,
                "--max-shrinkage",
                "0.4",
            ]
        )
    release = Releases(spark, Output(output_dir)).current()
    prices = release.dataset(spark, "Cleaned_Data").select("name", "actual_price")
    assert sorted(collect_tuples(prices)) == [("Cup", 4000), ("Mat", 1)]
    assert audit_release(spark, release).first().asDict() == {
        **{
            "run": 1,
            "files": 3,
            "rejected_files": 1,
            "malformed_files": 1,
            "quarantined_lines": 1,
        },
        **{"records": 4, "unpriced": 1, "duplicate_name": 1},
        **{"written": 2, "stored": 2, "reported": 2},
    }


def test_stored_postings_are_imputed_across_files(spark, tmp_path):
    store = RawStore(spark, str(tmp_path / "store"), POSTINGS)
    store.load(write_exports(tmp_path / "in", POSTINGS, POSTING_RECORDS, 2), 1)
    job = replace(POSTINGS_ETL, reports=MINIMAL_JOB.reports)
    cleaned = store.publish(job, Output(str(tmp_path / "out")))
    assert_same_rows(
        cleaned.select(*COMPARED_COLUMNS).collect(), EXPECTED_CLEANED_POSTINGS
    )
