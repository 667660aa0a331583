"""Tests for the CSV export reader against Python's csv module. Malformed files are synthetic."""

import csv
import gzip
import io
import random

import pytest

from tablewright.functions.text import MISSING_TOKENS
from tablewright.plans.etl import log_rejected, write_rejected
from tablewright.session import configured
from tablewright.sources.exports import CsvExports, with_row_order
from tablewright.sources.sinks import Output
from tablewright.sources.tables import Layout
from tests.comparison import assert_same_rows
from tests.frames import collect_tuples
from tests.sample_tables import csv_text

LAYOUT = Layout(columns=("a", "b", "c"), optional=("c",))
TEXT_FRAGMENTS = [
    "x",
    "é",
    "🚀",
    " ",
    ",",
    '"',
    '""',
    "\n",
    "\n\n",
    "\r\n",
    "\\",
    "N/A",
    "#",
    "",
]
SIZE_LIMITS = {"one value": {}, "shared": {"one_value_bytes": 0}}


@pytest.fixture(params=SIZE_LIMITS)
def open_exports(request, spark, tmp_path):
    """Yield a helper that writes and opens files, once for each size-dependent read mode."""

    def write_and_open(files, keep_all=False):
        for name, content in files.items():
            encoded = content if isinstance(content, bytes) else content.encode()
            (tmp_path / name).write_bytes(encoded)
        return CsvExports(
            spark, str(tmp_path), LAYOUT, keep_all, **SIZE_LIMITS[request.param]
        )

    small_splits = {
        "spark.sql.files.maxPartitionBytes": "199",
        "spark.sql.files.maxPartitionNum": "8",
    }
    with configured(spark, small_splits if request.param == "shared" else {}):
        yield write_and_open


def expected_rows(file_id, content):
    header, *records = filter(
        None, csv.reader(io.StringIO(content.lstrip("\ufeff"), newline=""))
    )
    for record_no, record in enumerate(records, 1):
        cells = dict(reversed(list(zip(header, record))))
        values = (cells.get(name) for name in LAYOUT.columns)
        yield (
            file_id,
            record_no,
            *(None if value in MISSING_TOKENS else value for value in values),
        )


def test_random_cells_round_trip_across_csv_dialects(open_exports):
    rng = random.Random(11)

    def make_cell():
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(5)))

    def make_table(*header):
        sizes = (len(header) + rng.choice([0, 0, 0, -1, 2]) for _ in range(40))
        records = ([make_cell() for _ in range(size)] for size in sizes)
        return [header, *records, ["long\n" * 120, "end"]]

    contents = [
        csv_text(make_table("a", "b", "c")),
        csv_text(make_table("a", "", "", "", "", "", "", "", "b")),
        csv_text(make_table("", "c", "extra", "b", "a", "b"), lineterminator="\r\n"),
        "\ufeff"
        + csv_text(make_table("b", "a"), quoting=csv.QUOTE_ALL).removesuffix("\n"),
        "\n\r\n" + csv_text(make_table("a", "two\nlines", "b")) + '\r\n \n\n""\n,\n',
        'a,b\n10" screen,first\n7" tablet,"second\nline"\nplain,third\n'
        + "filler,row\n" * 50,
    ]
    exports = open_exports(
        {f"{file_id}.csv": content for file_id, content in enumerate(contents)}
    )
    expected = [row for entry in enumerate(contents) for row in expected_rows(*entry)]
    assert_same_rows(exports.rows().drop("file").collect(), expected)


def test_invalid_files_are_reported_without_affecting_valid_files(open_exports, caplog):
    exports = open_exports(
        {
            "1 good [v2].csv": "a,b\n1,2\n3\n4,5,\n",
            "2.csv": "",
            "3.csv": "\n\r\n",
            "4.csv": "A,c\n1,2\n",
            "5.csv": 'a,b\n"never closed,1\n2,3\n',
            "6.csv.gz": gzip.compress(b"a,b\n8,9\n"),
            "7.csv": b"\xff\xfe\x00\x01",
        }
    )
    assert sorted(collect_tuples(exports.check().drop("file"))) == [
        (1, "ok", None, 3, 1, 1, None),
        (2, "empty", None, 0, 0, 0, None),
        (3, "empty", None, 0, 0, 0, None),
        (4, "missing_columns", "a, b", 1, 0, 0, None),
        (5, "ok", None, 1, 0, 0, "unclosed_quote"),
        (6, "ok", None, 1, 0, 0, None),
        (7, "missing_columns", "a, b", 0, 0, 0, "invalid_utf8"),
    ]
    expected = [("1", "2"), ("3", None), ("4", "5"), ("2", "3"), ("8", "9")]
    assert_same_rows(exports.rows().select("a", "b").collect(), expected)
    log_rejected(exports.rejected())
    assert "2.csv: it is empty" in caplog.text
    assert "4.csv: it lacks a, b" in caplog.text
    assert len(caplog.records) == 4


def test_exports_are_ordered_by_number_then_name(open_exports):
    names = ["-3.csv", "alpha.csv", "beta.csv", "2_b.csv", "9.csv", "10.csv"]
    exports = open_exports({name: f"a,b\n{name},1\n{name},2\n" for name in names})
    for df in (with_row_order(exports.rows()), exports.ordered_rows()):
        ordered_df = df.orderBy("row_id").select("a", "b")
        assert collect_tuples(ordered_df) == [
            (name, record) for name in names for record in "12"
        ]
    assert dict(df.dtypes)["row_id"] == "struct<file_no:bigint,record_no:bigint>"


def test_leading_rows_end_with_first_well_formed_file_of_at_least_five_records(
    open_exports,
):
    record = "1,2\n"
    files = {
        "1.csv": "",
        "2.csv": "a,rejected\n" + record * 5,
        "3.csv": "\ufeff\na,b\r\n" + '\r\n"two\nlines",\r\n' * 4 + "\r",
        "4.csv": "a,b\n" + record + "1\n" * 5 + '"open',
        "5.csv": "a,b\n" + record * 4 + ",",
        "5_again.csv": "a,b\n" + record,
        "6.csv": "a,b\n" + record * 5,
    }
    exports = open_exports(files)
    counts = exports.leading(exports.rows()).groupBy("file_id").count()
    assert sorted(collect_tuples(counts)) == [(3, 4), (4, 1), (5, 6)]


def test_quoted_cell_spans_splits_and_unclosed_quote_drops_only_its_line(open_exports):
    cell = "1,2\n" * 500
    files = {"1.csv": f'a,b\n"{cell}",x\ny,z\n', "2.csv": f'a,b\n3,4\n5,"open\n{cell}'}
    recovered_rows = [(2, line, "1", "2") for line in range(4, 504)]
    assert_same_rows(
        open_exports(files).rows().select("file_id", "record_no", "a", "b").collect(),
        [(1, 1, cell, "x"), (1, 2, "y", "z"), (2, 2, "3", "4"), *recovered_rows],
    )


def test_later_quoted_cell_does_not_terminate_unclosed_quote(open_exports):
    filler = "1,2\n" * 200
    exports = open_exports(
        {
            "1.csv": f'a,b\n3,"open\n{filler}"4,5","two\nlines"\n6,7\n',
            "2.csv": 'a,b\n"10" screen,8\n"two\nlines",9\r\n',
        }
    )
    recovered = [*[(1, "1", "2")] * 200, (1, "4,5", "two\nlines"), (1, "6", "7")]
    preserved = [(2, '10" screen', "8"), (2, "two\nlines", "9")]
    assert_same_rows(
        exports.rows().select("file_id", "a", "b").collect(), recovered + preserved
    )
    expected_malformed = [
        (1, "unclosed_quote", 202, 1),
        (2, "stray_character", None, 0),
    ]
    assert_same_rows(exports.malformed().drop("file").collect(), expected_malformed)
    assert collect_tuples(exports.quarantined().select("line", "text")) == [
        (2, '3,"open')
    ]


def test_non_utf8_file_is_reported_and_read_with_replacement_characters(open_exports):
    content = 'a,b\r\nthé,café\r\n"é,",né.\r\n'
    exports = open_exports(
        {
            "1.csv": content.encode("latin-1"),
            "2.csv": f'{content}"open'.encode("latin-1"),
            "3.csv": content.replace("é", "\ufffd"),
        }
    )
    cells = [("th\ufffd", "caf\ufffd"), ("\ufffd,", "n\ufffd.")]
    expected = [(file_id, *row) for file_id in (1, 2, 3) for row in cells]
    assert_same_rows(exports.rows().select("file_id", "a", "b").collect(), expected)
    malformed_df = exports.malformed().select("file_id", "damage")
    assert_same_rows(
        malformed_df.collect(), [(1, "invalid_utf8"), (2, "unclosed_quote")]
    )


def test_whole_file_and_split_reads_match_for_malformed_files(spark, tmp_path):
    rng = random.Random(12)
    for file_id in range(40):
        noise = "".join(
            rng.choices([*TEXT_FRAGMENTS, "\r", ',"', '",'], k=rng.randrange(300))
        )
        (tmp_path / f"{file_id}.csv").write_bytes(f"a,b,c\n{noise}".encode())
    whole_file_exports = CsvExports(spark, str(tmp_path), LAYOUT)
    small_splits = {
        "spark.sql.files.maxPartitionBytes": "150",
        "spark.sql.files.maxPartitionNum": "4",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with configured(spark, small_splits):
        split_exports = CsvExports(spark, str(tmp_path), LAYOUT, one_value_bytes=0)
    assert_same_rows(
        split_exports.rows().collect(), whole_file_exports.rows().collect()
    )
    assert_same_rows(
        split_exports.check().collect(), whole_file_exports.check().collect()
    )


@pytest.mark.parametrize("records", [3900, 4200], ids=["below 8 MB", "above 8 MB"])
def test_file_size_does_not_affect_rows_or_rejections(spark, tmp_path, records):
    filler = "x," * 1027
    wide_csv = (
        filler
        + "a,b\n"
        + "".join(f'{filler}{n},"two\nlines"\n' for n in range(records))
    )
    assert (len(wide_csv) > 8 << 20) == (records == 4200)
    (tmp_path / "1.csv").write_bytes(wide_csv.encode())
    (tmp_path / "2.csv").write_bytes(wide_csv.replace("\n", "\r").encode())
    (tmp_path / "3.csv.gz").write_bytes(gzip.compress(wide_csv.encode()))
    exports = CsvExports(spark, str(tmp_path), LAYOUT)
    assert_same_rows(
        exports.rows().drop("file").collect(),
        [
            (file_id, n + 1, str(n), "two\nlines", None)
            for file_id in (1, 3)
            for n in range(records)
        ],
    )
    assert collect_tuples(exports.rejected().drop("file")) == [
        (2, "missing_columns", "b")
    ]


def test_all_rejected_files_are_written(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for file_id in range(25):
        (tmp_path / "in" / f"{file_id}.csv").write_text("other\n" * (file_id % 2))
    exports = CsvExports(spark, str(tmp_path / "in"), LAYOUT)
    rejected_df = write_rejected(exports, Output(str(tmp_path / "out")))
    assert sorted(row.file_id for row in rejected_df.collect()) == list(range(25))


def test_extra_columns_are_named_and_aligned_across_files(open_exports):
    files = {
        "1.csv": ",a,x,b,x,a\n0,1,2,3,N/A,5,surplus\n",
        "2.csv": "X,b,a,x\n6,7,8\n",
        "3.csv": "a,rejected\n1,2\n",
        "4.csv": "a,b,d\r1,2,3\r",
    }
    exports = open_exports(files, keep_all=True)
    assert exports.further_columns == ["Unnamed: 0", "x", "x.1", "a.1", "X"]
    assert collect_tuples(
        exports.rows().orderBy("file_id").select("a", "_further")
    ) == [
        ("1", ["0", "2", None, "5", None]),
        ("8", [None, None, None, None, "6"]),
    ]
