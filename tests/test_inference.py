"""Tests for date format and column type inference, using synthetic exports."""

import pyarrow.parquet as pq

from tablewright.operators.inference import (
    parse_dates_with_inferred_formats,
    infer_date_formats,
)
from tablewright.plans.products.reports import PRODUCTS_ETL
from tablewright.session import configured
from tablewright.sources.releases import Releases
from tablewright.sources.sinks import Output
from tablewright.sources.tables import POSTINGS, PRODUCTS
from tests.comparison import assert_same_rows
from tests.frames import frame, collect_tuples
from tests.sample_tables import csv_text
from tests.test_jobs import ENGINEER, run_etl, write_exports


def test_dates_are_parsed_with_most_common_format_per_file(spark):
    files = {
        "day first": {
            "03/04/2024": "2024-04-03",
            " 13/04/2024\t": "2024-04-13",
            None: None,
        },
        "month first": {
            "03/04/2024": "2024-03-04",
            "04/13/2024": "2024-04-13",
            "2024-01-01": None,
        },
        "ambiguous": {"03/04/2024": "2024-03-04", "02/30/2024": None, "3/4/24": None},
        "tied": {"2024-06-11 23:30:00-07:00": "2024-06-12", "30.12.2011": None},
        "dotted": {"30.12.2011": "2011-12-30", "30x12x2011": None, "01.01.0000": None},
        "undated": {"yesterday": None, None: None},
    }
    rows = [
        (file, text, date)
        for file, dates in files.items()
        for text, date in dates.items()
    ]
    raw_df = frame(
        spark, "file string, dates string, expected string", rows
    ).repartition(3)
    with configured(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        formats = infer_date_formats(raw_df, ["file"], "dates")
        parsed = parse_dates_with_inferred_formats(
            raw_df, formats, ["file"], "dates"
        ).collect()
        assert [row.dates for row in parsed] == [row.expected for row in parsed]
        assert sorted(collect_tuples(formats)) == [
            ("ambiguous", "MM/dd/yyyy", True, 2),
            ("day first", "dd/MM/yyyy", False, 0),
            ("dotted", "dd.MM.yyyy", False, 2),
            ("month first", "MM/dd/yyyy", False, 1),
            ("tied", "iso", True, 1),
            ("undated", None, False, 1),
        ]


def test_postings_etl_infers_dates_and_types_and_salvages_malformed_files(
    spark, tmp_path, caplog
):
    dates = ["03/04/2024", "13/04/2024", "05/06/2024", "07/08/2024", "lost"]
    records = [
        {**ENGINEER, "dates": date, "views": str(n)} for n, date in enumerate(dates)
    ]
    exports = write_exports(tmp_path / "in", POSTINGS.keeping("views"), records, 2)
    last_file = tmp_path / "in/10.csv"
    last_file.write_text(last_file.read_text().replace("lost", 'lo"st'))
    options = ["--infer-dates", "--infer-types", "--salvage"]
    output = run_etl(spark, "postings", exports, tmp_path / "out", *options)

    def read_output(name, *columns):
        return sorted(
            collect_tuples(spark.read.parquet(str(output / name)).select(*columns))
        )

    expected = ["2024-04-03", "2024-04-13", "2024-05-06", "2024-07-08"]
    assert read_output("Cleaned_Data", "views", "dates") == list(enumerate(expected))
    assert read_output("Date_Formats", "file_id", "ambiguous") == [
        (8, False),
        (9, True),
        (10, False),
    ]
    assert read_output("Malformed_Files", "file_id", "quarantined_lines") == [(10, 3)]
    assert ("views", 1.5) in read_output("Numeric_Stats", "column_name", "mean")
    assert "9.csv are ambiguous; read as MM/dd/yyyy" in caplog.text


def test_types_widen_across_files_and_conflicts_are_reported(spark, tmp_path):
    files = [
        {
            "whole": [" +1\v", "9223372036854775807"],
            "wider": ["1", "2"],
            "code": ["007", "8"],
        },
        {
            "wider": ["9007199254740993", "N/A"],
            "code": [" 1.50", "2"],
            "void": ["", ""],
        },
        {
            "whole": ["-3", "4"],
            "code": ["9", "in a dropped record"],
            "Whole": ["1e3", "5"],
        },
        {"whole": [], "unused": []},
    ]
    (tmp_path / "in").mkdir()
    for file_id, extra in enumerate(files):
        prices = ["₹1", "" if file_id == 2 else "₹2"]
        rows = (
            [f"{file_id}{p}", *[""] * 7, p, *values]
            for p, *values in zip(prices, *extra.values())
        )
        content = csv_text([[*PRODUCTS.columns, *extra], *rows])
        (tmp_path / f"in/{file_id}.csv").write_text(content, "utf-8")
    output = Output(str(tmp_path / "out"))
    cells = PRODUCTS_ETL.load_all_columns(
        spark, str(tmp_path / "in"), output, infer_types=True
    )
    assert_same_rows(
        cells.filter("record_no = 1").drop("record_no").collect(),
        [
            (0, "whole", "bigint", "bigint", 1, None, None),
            (0, "wider", "bigint", "double", None, 1.0, None),
            (0, "code", "bigint", "string", None, None, "007"),
            (1, "wider", "double", "double", None, 2.0**53, None),
            (1, "code", "double", "string", None, None, " 1.50"),
            (2, "whole", "bigint", "bigint", -3, None, None),
            (2, "code", "string", "string", None, None, "9"),
            (2, "Whole", "double", "double", None, 1000.0, None),
        ],
    )
    release = Releases(spark, output).current()
    schema = pq.read_table(f"{release.path}/Cleaned_Data").schema
    assert {field.name: str(field.type) for field in list(schema)[-6:]} == {
        **{"whole": "int64", "wider": "double", "code": "string"},
        **{"void": "double", "Whole": "double", "unused": "string"},
    }
    conflicts = release.dataset(spark, "Type_Conflicts")
    assert sorted(
        collect_tuples(conflicts.select("column_name", "file_id", "file_type"))
    ) == [
        *(("code", 0, "bigint"), ("code", 1, "double"), ("code", 2, "string")),
        *(("wider", 0, "bigint"), ("wider", 1, "double")),
    ]


def test_type_inference_scans_exports_twice_and_writes_cells_once(
    spark, tmp_path, written_plans
):
    def make_csv(*records):
        rows = ([name, *[""] * 7, "₹1", stock] for name, stock in records)
        return csv_text([[*PRODUCTS.columns, "stock"], *rows])

    files = {
        "1.csv": make_csv(("", "7"), ("", "7")),
        "1_again.csv": make_csv(("Mat", "1.5"), ("Rug", "N/A")),
        "2.csv": "",
        "3.csv": "name,rejected\nPad,1\n",
        "4.csv": make_csv(("Pad", "many")).replace("\n", "\r"),
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content.encode())
    output = Output(str(tmp_path / "out"))
    cells = PRODUCTS_ETL.load_all_columns(
        spark, str(tmp_path / "in"), output, infer_types=True
    )
    assert sorted(collect_tuples(cells)) == [
        (1, 1, "stock", "bigint", "double", None, 7.0, None),
        (1, 1, "stock", "double", "double", None, 1.5, None),
    ]
    assert Releases(spark, output).current().schema("Cleaned_Data").names[-1] == "stock"
    assert "".join(written_plans).count("FileScan text") == 2
    assert sum("long_value" in plan for plan in written_plans) == 1
