"""Read folders of CSV exports whose headers differ from file to file.

Spark's CSV source maps all files to one schema by position. Each file is therefore read
positionally, header included, into a records DataFrame with the file's identifying columns, its
parsed `header`, the `record_no`, the `cells` and the number of `fields`. The header is record 0, so
a file without data still has a row. `validate_files` and `bind_columns` take this DataFrame.
"""

from collections import Counter
from collections.abc import Sequence
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.literals import collection_literal, quoted
from tablewright.functions.text import blank_to_null, null_tokens
from tablewright.operators.columns import with_columns_no_inline
from tablewright.operators.joins import null_safe_join
from tablewright.operators.partitioning import ensure_parallelism
from tablewright.operators.profile import HEAD_ROWS, describe_inferred
from tablewright.operators.ranking import with_global_row_number
from tablewright.scratch import materialize
from tablewright.sources.csv_records import (
    INVALID_UTF8,
    STRAY_CHARACTER,
    UNCLOSED_QUOTE,
    count_fields,
    classify_corruption,
    first_record,
    has_records,
    split_cells,
    split_records,
)
from tablewright.sources.large_csv import parse_records_distributed
from tablewright.sources.listing import input_files
from tablewright.sources.salvage import (
    KEPT,
    QUARANTINED,
    salvage_counts,
    salvage_lines,
    whole_file_lines,
)
from tablewright.sources.tables import ROW_ID, Layout

FILE_COLUMNS = ("file_id", "file")
POSITION_COLUMNS = (*FILE_COLUMNS, "record_no")
# Array column holding the values of columns that are not in the layout.
EXTRA_FIELDS = "_further"

_RECORD_COLUMNS = ("header", "record_no", "cells", "fields")
_LINE_COLUMNS = ("place", "text")
_SEGMENT_SCHEMA = "file_id bigint, file string, line bigint, status string, text string"
# Maximum number of files to select with a path filter, which lets the scan skip the others.
_NAMED_FILES = 500
# Extensions of files that Spark decompresses. Their size on disk is a poor estimate of data size.
_COMPRESSED_FILE_PATTERN = r"(?i)\.(?:gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"


def _parse_header(layout: Layout) -> Column:
    """Parse header `cells` into the `absent` required columns and the layout's column `indexes`."""
    missing = F.array_except(
        collection_literal(layout.required, "array<string>"), "cells"
    )
    indexes = F.transform(
        collection_literal(layout.schema.names, "array<string>"),
        lambda name: (F.array_position("cells", name) - 1).cast("int"),
    )
    return F.struct("fields", missing.alias("absent"), indexes.alias("indexes")).alias(
        "header"
    )


def _column_names() -> Column:
    """Return the header's `cells` if it has all required columns, otherwise null."""
    # A file with bare CR line endings parses as one long header whose cells are not column names.
    is_single_line = ~F.exists("cells", lambda cell: cell.rlike(r"\r(?!\n)"))
    return F.when((F.array_size("header.absent") == 0) & is_single_line, F.col("cells"))


def _with_cells(df: DataFrame, record: Column) -> DataFrame:
    return df.withColumns(
        {"cells": split_cells(record), "fields": count_fields(record)}
    )


def _file_metadata_columns(records: DataFrame) -> list[str]:
    return [quoted(name) for name in records.columns if name not in _RECORD_COLUMNS]


def parse_file_records(files: DataFrame, layout: Layout) -> DataFrame:
    """Parse the CSV file in each row's `content` into records, preserving the other columns."""
    content = F.col("content")
    with_raw_header = with_columns_no_inline(files, {"_text": first_record(content)})
    with_header = (
        _with_cells(with_raw_header, F.col("_text"))
        .select("*", _parse_header(layout))
        .drop("_text")
    )
    exploded = with_header.select(
        "*", F.posexplode_outer(split_records(content)).alias("_index", "_text")
    )
    numbered = exploded.withColumn("record_no", F.zeroifnull("_index").cast("bigint"))
    return _with_cells(numbered, F.col("_text")).drop("content", "_index", "_text")


def _file_status_aggregates() -> list[Column]:
    """Build the `status` and `missing_columns` aggregates over a file's records."""
    missing = F.max(
        F.when(F.col("record_no") == 0, F.array_join("header.absent", ", "))
    )
    status = (
        F.when(missing == "", "ok")
        .when(missing != "", "missing_columns")
        .otherwise("empty")
    )
    return [status.alias("status"), blank_to_null(missing).alias("missing_columns")]


def validate_files(records: DataFrame) -> DataFrame:
    """Return one row per file with its `status`: `ok`, `missing_columns` or `empty`.

    Also lists the `missing_columns`, and counts all `records` and those with fewer or more
    fields than the header.
    """
    return records.groupBy(*_file_metadata_columns(records)).agg(
        *_file_status_aggregates(),
        F.count_if(F.col("record_no") > 0).alias("records"),
        F.count_if(F.col("fields") < F.col("header.fields")).alias("short_records"),
        F.count_if(F.col("fields") > F.col("header.fields")).alias("long_records"),
    )


def bind_columns(records: DataFrame, layout: Layout) -> DataFrame:
    """Map records to the layout's all-string schema, preceded by the file metadata columns.

    Columns are resolved by header name in each file. Extra columns, such as a saved index, are
    ignored unless their positions are listed in `EXTRA_FIELDS`. Files missing a required column
    produce no rows. Short records are padded with nulls, and common null tokens are converted to
    null.
    """
    accepted = records.filter(
        (F.col("record_no") > 0) & (F.array_size("header.absent") == 0)
    )
    parsed = with_columns_no_inline(
        accepted, {"cells": F.transform("cells", null_tokens)}
    )
    if EXTRA_FIELDS in records.columns:
        parsed = parsed.withColumn(
            EXTRA_FIELDS,
            F.transform(EXTRA_FIELDS, lambda position: F.get("cells", position)),
        )
    column_exprs = (
        f"get(cells, header.indexes[{index}]) AS {quoted(name)}"
        for index, name in enumerate(layout.schema.names)
    )
    return parsed.selectExpr(
        *_file_metadata_columns(records), "record_no", *column_exprs
    )


def with_row_order(df: DataFrame) -> DataFrame:
    """Replace the `POSITION_COLUMNS` with a single `ROW_ID` that sorts in source order."""
    data_columns = [quoted(name) for name in df.columns if name not in POSITION_COLUMNS]
    return df.select(F.struct(*POSITION_COLUMNS).alias(ROW_ID), *data_columns)


def with_file_id(files: DataFrame) -> DataFrame:
    """Prepend a `file_id` column: the numeric prefix of the file name in `file`, or 0."""
    numeric_prefix = F.regexp_substr(
        F.substring_index("file", "/", -1), F.lit(r"\A-?[0-9]+")
    )
    return files.select(
        F.zeroifnull(numeric_prefix.try_cast("bigint")).alias("file_id"), "*"
    )


def empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """List zero-byte files in `folder`, which scans skip, in the `CsvExports.rejected` schema."""
    scan = spark.read.format("binaryFile").load(folder)
    files = with_file_id(
        input_files(scan, folder).subtract(scan.select("_metadata.file_path"))
    )
    return files.selectExpr("*", "'empty' AS status", "string(NULL) AS missing_columns")


class Exports:
    """CSV exports stored one file per row, with `file_id`, `file` and `content` columns.

    A file is malformed if any record is not well-formed. A stray quote or carriage return is read
    as plain text unless `salvage` is set. A file with an unclosed quote is always salvaged, since
    its later records would otherwise be lost. Its intact records are then numbered by line, and its
    other lines are quarantined. `by_lines` applies this to well-formed files too. Invalid UTF-8
    bytes also make a file malformed, but they are read as U+FFFD and no record is dropped.

    `findings` holds each file's `status`, `missing_columns` and `damage` (corruption type).
    `totals` counts all `files` and those that are `rejected`, `malformed` and `salvaged`. `pieces`
    holds the segments that `salvage_lines` returns for the salvaged files.
    """

    _large: Sequence[DataFrame] = ()

    def __init__(
        self,
        whole: DataFrame,
        layout: Layout,
        keep_all: bool = False,
        salvage: bool = False,
        by_lines: bool = False,
    ) -> None:
        self._small = whole
        self._layout = layout
        self._keep_all = keep_all
        is_malformed = F.isnotnull("damage")
        types_to_salvage = (
            (UNCLOSED_QUOTE, STRAY_CHARACTER) if salvage else (UNCLOSED_QUOTE,)
        )
        is_salvaged = F.lit(by_lines) | F.col("damage").isin(*types_to_salvage)
        has_full_sample = (F.col("status") == "ok") & ~is_malformed & F.col("is_long")
        observation = Observation()
        findings = self._findings().observe(
            observation,
            F.count("*").alias("files"),
            F.count_if(F.col("status") != "ok").alias("rejected"),
            F.count_if(is_malformed).alias("malformed"),
            F.count_if(is_salvaged).alias("salvaged"),
            F.min(F.when(has_full_sample, F.col("file_id"))).alias("last_leading"),
        )
        materialized_df = materialize(findings.drop("is_long"))
        self.findings = materialized_df.drop("names")
        self._names = materialized_df.select(*FILE_COLUMNS, "names")
        self.totals = Counter(observation.get)
        self._last_leading = self.totals.pop("last_leading", None)
        self._salvaged = self.findings.filter(is_salvaged).select("file")
        self.pieces = whole.sparkSession.createDataFrame([], _SEGMENT_SCHEMA).limit(0)
        if self.totals["salvaged"]:
            is_well_formed = ~is_malformed | (F.col("damage") == INVALID_UTF8)
            files = self.findings.filter(is_salvaged).select(
                *FILE_COLUMNS, is_well_formed.alias("sound")
            )
            files = materialize(
                files.withColumn("file_no", F.monotonically_increasing_id())
            )
            self._salvaged = files.select("file")
            self.pieces = self._pieces_of(files)

    @cached_property
    def further_columns(self) -> list[str]:
        """Column names for `EXTRA_FIELDS` in order of first appearance; empty unless `keep_all`.

        An empty header field at position N is named `Unnamed: N`. Duplicates of a name x within a
        file become `x.1`, `x.2` and so on.
        """
        if not self._keep_all:
            return []
        first_seen = F.min(F.struct("file_id", "file", "position")).alias("first")
        names = (
            self.further_fields.groupBy("name").agg(first_seen).select("first", "name")
        )
        return [name for _, name in sorted(names.collect())]

    def rows(self) -> DataFrame:
        """Return all records of the accepted files as one raw table with `POSITION_COLUMNS`."""
        records = self._records()
        if self.further_columns:
            position_by_name = F.map_from_entries(
                F.collect_list(F.struct("name", "position"))
            ).alias("own")
            names = collection_literal(self.further_columns, "array<string>")
            positions = F.transform(names, lambda name: F.col("own")[name]).alias(
                EXTRA_FIELDS
            )
            positions_by_file = (
                self.further_fields.groupBy("file")
                .agg(position_by_name)
                .select("file", positions)
            )
            records = null_safe_join(records, materialize(positions_by_file), ["file"])
        return bind_columns(records, self._layout)

    def ordered_rows(self) -> DataFrame:
        """Return `rows` with a two-integer `ROW_ID` that sorts like the `POSITION_COLUMNS`."""
        df = self.rows()
        files = self.findings.select(*FILE_COLUMNS)
        if files.groupBy("file_id").count().filter("count > 1").isEmpty():
            df = df.withColumn(ROW_ID, F.col("file_id"))
        else:
            file_numbers = with_global_row_number(
                files, ROW_ID, "file_id", "file"
            ).drop("file_id")
            df = null_safe_join(df, materialize(file_numbers), ["file"])
        return df.withColumn(
            ROW_ID, F.struct(F.col(ROW_ID).alias("file_no"), "record_no")
        )

    def leading(self, df: DataFrame) -> DataFrame:
        """Keep materialized rows through the first well-formed file with at least `HEAD_ROWS` rows.

        Returns all rows if there is no such file.
        """
        max_file_id = self._last_leading
        return df if max_file_id is None else df.filter(F.col("file_id") <= max_file_id)

    def file_counts(self) -> dict[str, int]:
        """Return the total, rejected and malformed file counts and the quarantined line count."""
        return {
            "files": self.totals["files"],
            "rejected_files": self.totals["rejected"],
            "malformed_files": self.totals["malformed"],
            "quarantined_lines": (
                self.quarantined().count() if self.totals["salvaged"] else 0
            ),
        }

    def rejected(self) -> DataFrame:
        """Return the files that produce no rows because they are empty or lack required columns."""
        return self.findings.filter(F.col("status") != "ok").drop("damage")

    def malformed(self) -> DataFrame:
        """Return files with `damage`, their `quarantined_lines` and `kept_records` if salvaged."""
        files = self.findings.filter(F.isnotnull("damage")).select(
            *FILE_COLUMNS, "damage"
        )
        with_counts = null_safe_join(
            files, salvage_counts(self.pieces, ["file"]), ["file"]
        )
        return with_counts.fillna(0, "quarantined_lines")

    def quarantined(self) -> DataFrame:
        """Return the file, `line` number and raw `text` of each line that could not be salvaged."""
        return self.pieces.filter(F.col("status") == QUARANTINED).select(
            *FILE_COLUMNS, "line", "text"
        )

    def check(self) -> DataFrame:
        """Return the `validate_files` result and the `damage` column for every file."""
        # Scans skip zero-byte files, so add a placeholder record 0 for every listed file.
        placeholders = self.findings.select(*FILE_COLUMNS, F.lit(0).alias("record_no"))
        validated = validate_files(
            self._records().unionByName(placeholders, allowMissingColumns=True)
        )
        return null_safe_join(
            validated, self.findings.select("file", "damage"), ["file"]
        )

    def typed_profile(self) -> DataFrame:
        """Run `describe_inferred` on every column of every file, including rejected files."""
        keys = ["file_id", "file", "position"]
        records = with_columns_no_inline(self._records(), {"cells": F.col("cells")})
        positions = F.explode(F.sequence(F.lit(0), F.col("header.fields") - 1))
        padded = records.filter(F.col("record_no") > 0).withColumn(
            "position", positions
        )
        cells = padded.select(
            *keys, null_tokens(F.get("cells", "position")).alias("value")
        )
        fields = F.posexplode("cells").alias("position", "column_name")
        columns = self._headers(self._small, self._large).select(
            "file_id", "file", fields
        )
        profile = null_safe_join(
            columns, describe_inferred(materialize(cells), keys), keys
        )
        distinct_count = F.when(F.isnull("data_type"), 0).otherwise(
            F.col("distinct_count")
        )
        empty_defaults = {"data_type": "string", "count": 0, "missing_count": 0}
        return profile.withColumn("distinct_count", distinct_count).fillna(
            empty_defaults
        )

    def _files(self) -> DataFrame:
        return self._small.select(*FILE_COLUMNS)

    def _lines_of(self, files: DataFrame) -> DataFrame:
        line_array = F.split(F.regexp_replace("content", r"\A\x{FEFF}", ""), "\n")
        selected = self._small.join(files, "file", "left_semi")
        lines = selected.select(
            "file",
            F.lit(0).alias("split"),
            F.posexplode(line_array).alias(*_LINE_COLUMNS),
        )
        return lines.join(files, "file", "left")

    def _pieces_of(self, files: DataFrame) -> DataFrame:
        """Salvage `files` keyed by `file_no`, since a path is often longer than the line itself."""
        segments = salvage_lines(
            self._lines_of(files).selectExpr("file_no AS file", "split", *_LINE_COLUMNS)
        )
        with_paths = null_safe_join(
            segments.withColumnRenamed("file", "file_no"), files, ["file_no"]
        )
        return with_paths.select("file", "line", "status", "text", "file_id")

    def _findings(self) -> DataFrame:
        """Validate each file. With `keep_all`, also capture column `names` to avoid a rescan."""
        content = F.col("content")
        placeholders = self._files().withColumn("record_no", F.lit(0))
        classified = self._small.withColumns(
            {
                "damage": classify_corruption(content),
                "is_long": has_records(content, HEAD_ROWS),
            }
        )
        headers = self._headers(classified, self._large if self._keep_all else ())
        with_names = headers.withColumn(
            "names", F.when(F.lit(self._keep_all), _column_names())
        )
        dfs = [with_names, *self._large, placeholders]
        records = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        aggregates = (F.max(name).alias(name) for name in ("damage", "names"))
        has_head_rows = F.some(
            F.col("is_long") | (F.col("record_no") >= HEAD_ROWS)
        ).alias("is_long")
        return records.groupBy(*FILE_COLUMNS).agg(
            *_file_status_aggregates(), *aggregates, has_head_rows
        )

    def _records(self) -> DataFrame:
        large_dfs = (df.drop("damage") for df in self._large)
        records = reduce(
            DataFrame.unionByName,
            large_dfs,
            parse_file_records(self._small, self._layout),
        )
        if not self.totals["salvaged"]:
            return records
        headers = self._headers(self._small, self._large)
        headers = materialize(
            null_safe_join(headers, self._salvaged, ["file"], "left_semi")
        )
        salvaged = self.pieces.filter(F.col("status") == KEPT).withColumnRenamed(
            "line", "record_no"
        )
        salvaged = null_safe_join(
            _with_cells(salvaged, F.col("text")),
            headers.select("file", "header"),
            ["file"],
        )
        unaffected = null_safe_join(records, self._salvaged, ["file"], "left_anti")
        return unaffected.union(headers).union(salvaged.select(records.columns))

    def _headers(
        self, small_files: DataFrame, large_dfs: Sequence[DataFrame]
    ) -> DataFrame:
        raw_headers = small_files.withColumn("content", first_record(F.col("content")))
        large_headers = (
            df.filter(F.col("record_no") == 0).drop("damage") for df in large_dfs
        )
        dfs = [parse_file_records(raw_headers, self._layout), *large_headers]
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)

    @cached_property
    def further_fields(self) -> DataFrame:
        """The `position` and `name` of each extra column (`further_columns`) per accepted file."""
        fields = self._names.select(
            *FILE_COLUMNS, F.posexplode("names").alias("position", "name")
        )
        name = F.coalesce(
            blank_to_null(F.col("name")), F.format_string("Unnamed: %s", "position")
        )
        duplicate_index = (
            F.row_number().over(Window.partitionBy("file", name).orderBy("position"))
            - 1
        )
        renamed = fields.withColumn("repeat", duplicate_index).withColumn(
            "name", F.concat_ws(".", name, F.nullifzero("repeat"))
        )
        is_known = F.col("name").isin(*self._layout.columns, *self._layout.ignored)
        return materialize(renamed.filter(~is_known))


def archived_exports(archive: DataFrame, layout: Layout) -> Exports:
    """Load exports from an archive table with one row per file: its `file_id` and `content`."""
    files = ensure_parallelism(archive.select("file_id", "content"), "file_id")
    return Exports(
        files.selectExpr("file_id", "string(file_id) AS file", "content"), layout
    )


class CsvExports(Exports):
    """UTF-8 CSV exports read from `path`: a file, a folder, a glob pattern or a list of these.

    A file is identified by its path in `file` and by `file_id`, the numeric prefix of its name (0
    if there is none). Exports are ordered by `file_id` and then by path. `only` is an optional
    materialized DataFrame that restricts the input to the paths in its `file` column.

    File size affects only how the work is distributed. An uncompressed file of up to
    `one_value_bytes` is parsed as a single string, which yields its header and record numbers in
    one pass. Larger and compressed files are read line by line and distributed across tasks. A
    single record must fit in memory.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | Sequence[str],
        layout: Layout,
        keep_all: bool = False,
        salvage: bool = False,
        by_lines: bool = False,
        only: DataFrame | None = None,
        one_value_bytes: int = 8 << 20,
    ) -> None:
        is_compressed = F.col("_metadata.file_name").rlike(_COMPRESSED_FILE_PATTERN)
        is_large = is_compressed | (F.col("_metadata.file_size") > one_value_bytes)
        self._path, self._only = path, only
        self._lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
        self._large_lines = self._lines.filter(is_large)
        self._large = self._read_large(self._large_lines, layout)
        whole = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
        small_files = whole.filter(~is_large).selectExpr(
            "_metadata.file_path AS file", "value AS content"
        )
        super().__init__(
            with_file_id(self._chosen(small_files)), layout, keep_all, salvage, by_lines
        )

    def _chosen(self, df: DataFrame) -> DataFrame:
        return df if self._only is None else df.join(self._only, "file", "left_semi")

    def _read_large(self, lines: DataFrame, layout: Layout) -> list[DataFrame]:
        if lines.isEmpty():
            return []
        records = _with_cells(
            self._chosen(parse_records_distributed(lines)), F.col("record")
        )
        header_records = with_file_id(records.filter(F.col("record_no") == 0))
        headers = materialize(
            header_records.select(*FILE_COLUMNS, _parse_header(layout))
        )
        # Wrap the record in commas so that start-of-file and end-of-file rules do not apply.
        corruption = classify_corruption(
            F.concat(F.lit(","), "record", F.lit(","))
        ).alias("damage")
        return [
            null_safe_join(records, headers, ["file"]).select(
                *FILE_COLUMNS, *_RECORD_COLUMNS, corruption
            )
        ]

    def _files(self) -> DataFrame:
        files = (
            input_files(self._lines, self._path) if self._only is None else self._only
        )
        return with_file_id(files)

    def _lines_of(self, files: DataFrame) -> DataFrame:
        small_files = self._small
        large_lines = self._large_lines
        path = F.col("_metadata.file_path")
        if use_path_filter := self.totals["salvaged"] <= _NAMED_FILES:
            paths = [file for (file,) in files.select("file").collect()]
            small_files = small_files.filter(F.col("file").isin(paths))
            large_lines = large_lines.filter(path.isin(paths))
        small_lines = whole_file_lines(small_files.drop("file_id").join(files, "file"))
        if not self._large:
            return small_lines
        split_offset = F.col("_metadata.file_block_start")
        line_id = F.monotonically_increasing_id()
        lines = large_lines.select(path, split_offset, line_id, "value").toDF(
            "file", "split", *_LINE_COLUMNS
        )
        selected = lines if use_path_filter else lines.join(files, "file", "left_semi")
        return small_lines.unionByName(
            selected.join(files.drop("sound"), "file", "left")
        )
