"""Test CSV salvage against a pure-Python reference implementation, using synthetic files."""

import gzip
import random
import re

import pytest

from tablewright.cli import main
from tablewright.plans.audit import queries
from tablewright.session import configured
from tablewright.sources.exports import CsvExports, Exports
from tablewright.sources.salvage import salvage_lines, whole_file_lines
from tablewright.sources.tables import PRODUCTS, Layout
from tests.comparison import assert_same_rows
from tests.frames import frame, collect_tuples

LAYOUT = Layout(columns=("a", "b"))
FIELD = r'(?:"(?:[^"]|"")*+"|[^",\r\n]*+)'
RECORD = re.compile(rf"({FIELD}(?:,{FIELD})*+)\r?(?:\n|\Z)")


def parse_cells(record):
    fields = re.findall(rf",({FIELD})", f",{record}")
    return [
        field[1:-1].replace('""', '"') if field[:1] == '"' else field
        for field in fields
    ]


def expected_salvage(content, exact_width=False):
    """Return the expected (line, status, text) for each header, record and quarantined line."""
    text = content.removeprefix("﻿")
    pos = 0
    line_no = 1
    header_width = None
    records = []
    while pos < len(text):
        line = re.compile("[^\n]*").match(text, pos)[0]
        record = RECORD.match(text, pos)
        end = pos + len(line) + 1
        width = record and len(parse_cells(record[1]))
        if line not in ("", "\r"):
            header_width = header_width if records else width
            if record and (width == header_width or not exact_width):
                records.append((line_no, "kept" if records else "header", record[1]))
                end = record.end()
            elif exact_width:
                records.append((line_no, "quarantined", line))
            else:
                return expected_salvage(content, exact_width=True)
        pos, line_no = end, line_no + text.count("\n", pos, end)
    return records


def random_files():
    rng = random.Random(21)
    valid = ["1,2", "3", "4,5,6", "7,8\r", "", "\r"]
    valid += ['"x\n\ny",z', '"a ""b""",é', 'c,"\n"', '",\n",']
    malformed = ['"', ',"', '",', '","', 'a"b,c', '"a"b,c', "a\rb,c", 'd,"open', '""",']
    for file_id in range(150):
        lines = rng.choices(valid + malformed * (file_id % 3), k=rng.randrange(25))
        header = rng.choice(
            [*["a,b"] * 5, '﻿"a",b\r', '\n\na,"b"', '"a\n",b', 'a,b"', '"a,b']
        )
        yield "\n".join([header, *lines]) + rng.choice(["", "\n"])
    yield from (
        "",
        "﻿",
        "a,b\n" + '",\n' * 9,
        "a\n" + '"\n' * 23,
        "a,b\n" + '","\n' * 40,
    )


def assert_salvage_matches_reference(exports, contents):
    expected = [
        (n, *record)
        for n, text in enumerate(contents)
        for record in expected_salvage(text)
    ]
    assert_same_rows(
        exports.pieces.select("file_id", "line", "status", "text").collect(), expected
    )
    malformed_ids = {
        file_id for file_id, _, status, _ in expected if status == "quarantined"
    }
    assert {row.file_id for row in exports.malformed().collect()} == malformed_ids


def test_salvage_from_dataframe_matches_reference(spark):
    contents = list(random_files())
    rows = [
        (file_id, str(file_id), content) for file_id, content in enumerate(contents)
    ]
    files_df = frame(spark, "file_id bigint, file string, content string", rows)
    assert_salvage_matches_reference(Exports(files_df, LAYOUT, by_lines=True), contents)


def test_salvage_across_input_splits_matches_reference(spark, divided, tmp_path):
    contents = list(random_files())
    for file_id, content in enumerate(contents):
        (tmp_path / f"{file_id} é%20+.csv").write_bytes(content.encode())
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "23",
        "spark.sql.files.maxPartitionNum": "4",
    }
    with configured(spark, split_conf):
        exports = CsvExports(
            spark, str(tmp_path), LAYOUT, by_lines=True, one_value_bytes=60
        )
        assert_salvage_matches_reference(exports, contents)


@pytest.mark.parametrize("named_files", [0, 500], ids=["joined", "picked by name"])
def test_small_files_are_scanned_once_for_validation_and_once_for_salvage(
    spark, tmp_path, monkeypatch, written_plans, named_files
):
    monkeypatch.setattr("tablewright.sources.exports._NAMED_FILES", named_files)
    wide = "x," * 5000 + '"y\nz"\n'
    contents = [
        *random_files(),
        f'{wide}{wide}"open\n{wide}',
        '\ufeff\ufeff"a",b\n"x\ny",z',
    ]
    for file_id, content in enumerate(contents):
        (tmp_path / f"{file_id} é%20+.csv").write_bytes(content.encode())
    exports = CsvExports(spark, str(tmp_path), LAYOUT, by_lines=True)
    assert_salvage_matches_reference(exports, contents)
    assert "".join(written_plans).count("FileScan text") == 2


def test_whole_file_lines_does_not_split_valid_multiline_records(spark):
    rows = [
        (1, 'a,b\n"x\ny"', True),
        (2, 'a,b\n"x\ny"\n"x\ny",z\n"', False),
        (3, None, True),
    ]
    lines = whole_file_lines(
        frame(spark, "file int, content string, sound boolean", rows)
    )
    assert collect_tuples(
        lines.filter("text <> ''").orderBy("file", "place").select("file", "text")
    ) == [
        *((1, text) for text in ("a,b", '"x\ny"')),
        *((2, text) for text in ("a,b", '"x', 'y"', '"x\ny",z', '"')),
    ]


@pytest.mark.parametrize("one_value_bytes", [0, 100], ids=["by lines", "whole"])
def test_salvage_preserves_non_utf8_bytes_and_duplicate_file_ids(
    spark, tmp_path, one_value_bytes
):
    for name in ("1.csv", "1 again.csv"):
        (tmp_path / name).write_bytes(b'a,b\n\xe9"\x85,\xc3\r\n"\xff\n",\xc3\xa9\r\n')
    (tmp_path / "2.csv").write_bytes(b'a,b\n"\xe9\n,"\n')
    exports = CsvExports(
        spark, str(tmp_path), LAYOUT, by_lines=True, one_value_bytes=one_value_bytes
    )
    file1_rows = [
        (1, 2, "quarantined", b'\xe9"\x85,\xc3\r'),
        (1, 3, "kept", b'"\xff\n",\xc3\xa9'),
    ]
    actual = exports.pieces.filter("line > 1").selectExpr(
        "file_id", "line", "status", "binary(text)"
    )
    assert sorted(collect_tuples(actual)) == sorted(
        [*file1_rows, *file1_rows, (2, 2, "kept", b'"\xe9\n,"')]
    )


@pytest.mark.parametrize(
    ("records", "join"), [(2, "BroadcastHashJoin"), (40, "SortMergeJoin")]
)
def test_multiline_records_are_broadcast_only_below_threshold(
    spark, divided, capsys, records, join
):
    content = "\n".join(["a,b", *['"x\n\ny",z'] * records, "", "1,2", 'a"b,c'])
    rows = [("1.csv", 0, *line) for line in enumerate(content.split("\n"))]
    lines = frame(spark, "file string, split bigint, place bigint, text string", rows)
    unmaterialized_df = salvage_lines.__wrapped__(lines).drop("file")
    assert_same_rows(unmaterialized_df.collect(), expected_salvage(content))
    unmaterialized_df.explain()
    plan, _ = capsys.readouterr().out.split("== Initial Plan ==")
    assert set(re.findall(r"(\w+Join) \[.*stretch#", plan)) == {join}


@pytest.mark.parametrize("width", [8000, 9000], ids=["below 8 MB", "above 8 MB"])
def test_unclosed_quote_quarantines_one_record_and_is_reported(spark, tmp_path, width):
    lines = [f"{n},{'x' * width}" for n in range(1000)]
    lines[1] = '1,"never closed'
    content = "\n".join(["a,b", *lines]).encode()
    assert (len(content) > 8 << 20) == (width == 9000)
    (tmp_path / "1.csv").write_bytes(content)
    (tmp_path / "2.csv.gz").write_bytes(gzip.compress(content))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "2m"}):
        exports = CsvExports(spark, str(tmp_path), LAYOUT)
    expected_rows = [
        (file_id, str(n)) for file_id in (1, 2) for n in range(1000) if n != 1
    ]
    assert_same_rows(exports.rows().select("file_id", "a").collect(), expected_rows)
    expected_malformed = [(file_id, "unclosed_quote", 999, 1) for file_id in (1, 2)]
    assert_same_rows(exports.malformed().drop("file").collect(), expected_malformed)
    assert set(collect_tuples(exports.quarantined().select("line", "text"))) == {
        (3, lines[1])
    }


@pytest.mark.parametrize(("salvage", "kept"), [(False, ['7" pad', "2"]), (True, ["2"])])
def test_stray_quote_is_literal_unless_salvage_is_enabled(
    spark, tmp_path, salvage, kept
):
    (tmp_path / "1.csv").write_text('a,b\n7" pad,1\n2,3\n')
    exports = CsvExports(spark, str(tmp_path), LAYOUT, salvage=salvage)
    assert [row.a for row in exports.rows().orderBy("record_no").collect()] == kept
    malformed_df = exports.malformed().select("damage", "quarantined_lines")
    assert collect_tuples(malformed_df) == [("stray_character", 2 - len(kept))]


def test_archived_export_keeps_records_after_malformed_line(spark, tmp_path, caplog):
    content = "\n".join(
        [",".join(PRODUCTS.columns), '"open' + "," * 8, "Mat" + "," * 8]
    )
    archive = frame(spark, "file_id bigint, content string", [(7, content)])
    archive.write.parquet(str(tmp_path / "product_files.parquet"))
    assert collect_tuples(
        queries.archived_listings(spark, str(tmp_path)).select("name")
    ) == [("Mat",)]
    assert "Malformed 7 (unclosed_quote): 1 lines quarantined" in caplog.text


def test_cli_salvages_files_with_arbitrary_schema(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/1.csv").write_bytes(b'x,y\r\n"N/A",""""\r\nbad",1\r\n')
    (tmp_path / "in/2.csv").write_bytes(b"x,y\n\nshort")
    assert main(["salvage", str(tmp_path / "in"), str(tmp_path / "out")]) == 0

    def read_output(name):
        return sorted(
            collect_tuples(
                spark.read.parquet(str(tmp_path / "out" / name)).drop("file")
            )
        )

    assert read_output("Salvaged_Records") == [
        (1, 2, "kept", ["N/A", '"']),
        (1, 3, "quarantined", None),
        (2, 3, "kept", ["short"]),
    ]
    assert read_output("Quarantined_Lines") == [(1, 3, 'bad",1\r')]
    assert read_output("Malformed_Files") == [(1, "stray_character", 1, 1)]
