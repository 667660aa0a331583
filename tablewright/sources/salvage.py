"""Recovery of valid records from CSV files with stray or unclosed quotes.

If every record in a file is well-formed, all are kept. Otherwise, only well-formed records with
the same field count as the header are kept. A line that does not start such a record is
quarantined, and parsing resumes on the next line. A malformed header quarantines the whole file.

This does not require sequential parsing. A well-formed multiline record starts and ends on a line
with an odd number of quotes (an "odd line") and has none in between. Odd lines therefore split a
file into spans (the `stretch` column) that can be validated independently. Adjacent spans share an
odd line, so every other span in a run of valid spans is selected. This only takes running totals
and aggregations, so a file of any size can be processed in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.joins import null_safe_join
from tablewright.operators.partitioning import (
    SLICE_COL,
    has_at_most_rows,
    max_group_rows,
    with_running_aggregates,
)
from tablewright.scratch import materialize, materialized
from tablewright.sources.csv_records import (
    count_separators_if_well_formed,
    split_lines_preserving_records,
    strip_trailing_cr,
)

HEADER = "header"
KEPT = "kept"
QUARANTINED = "quarantined"

# Maps each byte to one character, so text can be split without corrupting invalid UTF-8 bytes.
_BYTE_PRESERVING_ENCODING = "ISO-8859-1"


def _is_blank() -> Column:
    return F.col("text").isin("", "\r")


def _count_occurrences(character: str) -> Column:
    return F.octet_length("text") - F.octet_length(F.replace("text", F.lit(character)))


def _numbered(lines: DataFrame) -> DataFrame:
    """Assign each line its `line` number and span ID (`stretch`), and count its separators.

    Separators are counted twice: assuming the line starts outside quotes, and inside quotes.
    """
    text = F.col("text")
    num_quotes = _count_occurrences('"')
    num_newlines = _count_occurrences("\n")
    aggs = {
        "last_line": (F.sum, num_newlines + 1),
        "stretch": (F.sum, F.col("odd").cast("int")),
    }
    flagged = lines.withColumnRenamed("split", SLICE_COL).withColumn(
        "odd", num_quotes % 2 == 1
    )
    return with_running_aggregates(flagged, ["file"], "place", aggs).select(
        *("file", "stretch", "odd", "text"),
        (F.col("last_line") - num_newlines).alias("line"),
        count_separators_if_well_formed(text).alias("from_outside"),
        count_separators_if_well_formed(F.concat(F.lit('"'), text)).alias(
            "from_inside"
        ),
    )


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Return one row per span, covering the odd line at `start` through the next odd line.

    `fields` is the field count if the span is a single well-formed record, and null otherwise.
    `plain` is true if every line other than the odd lines is a well-formed record on its own.
    `first` describes the first non-empty line, including the field count of that line alone.
    """
    is_closing, is_odd = F.col("closes"), F.col("odd")
    closing_flags = F.explode(
        F.when(is_odd, F.lit([False, True])).otherwise(F.lit([False]))
    )
    span_lines = lines.withColumn("closes", closing_flags)
    span_lines = span_lines.withColumn(
        "stretch", F.col("stretch") - is_closing.cast("int")
    )
    separators = F.when(is_odd & ~is_closing, F.col("from_outside")).otherwise(
        F.col("from_inside")
    )
    is_record = (
        F.some(is_closing)
        & F.some(is_odd & ~is_closing)
        & F.every(F.isnotnull(separators))
    )
    line_info = F.struct("line", "odd", (F.col("from_outside") + 1).alias("fields"))
    return span_lines.groupBy("file", "stretch").agg(
        F.min("line").alias("start"),
        F.when(is_record, F.sum(separators) + 1).alias("fields"),
        F.every(is_odd | F.isnotnull("from_outside")).alias("plain"),
        F.min(F.when(~is_closing & ~_is_blank(), line_info)).alias("first"),
    )


def _files(spans: DataFrame) -> DataFrame:
    """Return each file's `header_line`, `header_fields` and whether it is well-formed (`sound`).

    `header_fields` is null if the header is malformed.
    """
    first_line = F.col("first")
    field_count = F.when(first_line["odd"], F.col("fields")).otherwise(
        first_line["fields"]
    )
    is_valid = F.when(F.col("stretch") % 2 == 1, F.isnotnull("fields")).otherwise(
        F.col("plain")
    )
    return spans.groupBy("file").agg(
        F.min(first_line["line"]).alias("header_line"),
        F.min_by(field_count, first_line["line"]).alias("header_fields"),
        F.every(is_valid).alias("sound"),
    )


def _has_valid_field_count(field_count: Column) -> Column:
    return F.isnotnull(field_count) & (
        F.col("sound") | F.equal_null(field_count, "header_fields")
    )


def _select_record_spans(spans: DataFrame) -> DataFrame:
    """Select the spans to keep as records, flagged as `taken`.

    The span after each is included with `taken` false, because its odd line ends the record.
    """
    span_id = F.col("stretch")
    is_valid = _has_valid_field_count(F.col("fields"))
    slice_size = max_group_rows(spans.sparkSession)
    sliced = spans.withColumn(SLICE_COL, F.expr(f"stretch div {slice_size}"))
    last_invalid_agg = {"misfit": (F.max, F.when(~is_valid, span_id))}
    runs = with_running_aggregates(sliced, ["file"], "stretch", last_invalid_agg)
    record_spans = runs.filter((span_id - F.col("misfit")) % 2 == 1)
    span_flags = F.explode(
        F.create_map(span_id, F.lit(True), span_id + 1, F.lit(False))
    )
    return record_spans.select("file", "start", span_flags.alias("stretch", "taken"))


def _placed(lines: DataFrame, record_spans: DataFrame) -> DataFrame:
    """Tag each line with its record's `start` line and the `intact` and `multiline` flags.

    `record_spans` grows with the number of records. Spark estimates its size from storage, about
    two bytes per row, and would broadcast far more than fits in memory. The join strategy is
    therefore chosen by row count.
    """
    if not has_at_most_rows(record_spans, max_group_rows(record_spans.sparkSession)):
        record_spans = record_spans.hint("merge")
    is_multiline = F.isnotnull("taken") & (F.col("taken") | F.col("odd"))
    is_single_line_record = ~F.col("odd") & _has_valid_field_count(
        F.col("from_outside") + 1
    )
    tagged_lines = null_safe_join(lines, record_spans, ["file", "stretch"]).select(
        *("file", "header_line", "line", "text"),
        F.when(is_multiline, F.col("start"))
        .when(~_is_blank(), F.col("line"))
        .alias("start"),
        (is_multiline | is_single_line_record).alias("intact"),
        is_multiline.alias("multiline"),
    )
    return tagged_lines.filter(F.isnotnull("start"))


def whole_file_lines(files: DataFrame) -> DataFrame:
    """Build the input for `salvage_lines` from each file's full `content` and `sound` flag.

    A valid record stays in one row, which avoids a shuffle to reassemble its lines. Other columns
    are passed through.
    """
    content = F.decode(F.col("content").cast("binary"), _BYTE_PRESERVING_ENCODING)
    without_bom = files.withColumn(
        "content", F.regexp_replace(content, r"\A\xEF\xBB\xBF", "")
    )
    line_array = split_lines_preserving_records(F.col("content"), F.col("sound"))
    lines = without_bom.select("*", F.posexplode(line_array).alias("place", "text"))
    reencoded = lines.withColumn(
        "text", F.encode("text", _BYTE_PRESERVING_ENCODING).cast("string")
    )
    return reencoded.withColumn("split", F.lit(None).cast("bigint")).drop(
        "content", "sound"
    )


@materialized
def salvage_lines(lines: DataFrame) -> DataFrame:
    """Return the `file`, first `line`, `status` and `text` of each record and quarantined line.

    `lines` holds the `text` of each line of each `file`, without the line feed and ordered by
    `split` and `place`. In the result, `line` is 1-based and `status` is `HEADER`, `KEPT` or
    `QUARANTINED`. Quarantined lines are left unchanged. Empty lines outside records are dropped.

    A file that was read whole may have a null `split`, which avoids a second scan, and a single
    row for each record to be kept. See `whole_file_lines`.
    """
    numbered_lines = materialize(_numbered(lines))
    spans = materialize(_find_multiline_spans(numbered_lines))
    file_summaries = materialize(_files(spans))
    record_spans = materialize(
        _select_record_spans(null_safe_join(spans, file_summaries, ["file"]))
    )
    tagged_lines = _placed(
        null_safe_join(numbered_lines, file_summaries, ["file"]), record_spans
    )

    # The single-line and multiline branches use the same columns, so they can reuse one shuffle.
    keys = ("file", "start", "header_line", "intact")
    sorted_texts = F.sort_array(F.collect_list(F.struct("line", "text")))["text"]
    multiline = (
        tagged_lines.filter("multiline")
        .groupBy(*keys)
        .agg(F.array_join(sorted_texts, "\n"))
    )
    records = (
        tagged_lines.filter(~F.col("multiline")).select(*keys, "text").union(multiline)
    )
    is_valid, text = F.col("intact"), F.col("text")
    status = F.when(~is_valid, QUARANTINED).when(
        F.col("start") == F.col("header_line"), HEADER
    )
    return records.select(
        "file",
        F.col("start").alias("line"),
        status.otherwise(KEPT).alias("status"),
        F.when(is_valid, strip_trailing_cr(text)).otherwise(text).alias("text"),
    )


def salvage_counts(salvaged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the `kept_records` and `quarantined_lines` per file in `salvage_lines` output."""
    return salvaged.groupBy(*keys).agg(
        F.count_if(F.col("status") == KEPT).alias("kept_records"),
        F.count_if(F.col("status") == QUARANTINED).alias("quarantined_lines"),
    )
