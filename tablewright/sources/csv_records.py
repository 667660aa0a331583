"""The CSV dialect, and column expressions that parse CSV text into records and cells.

The dialect uses comma delimiters, LF or CRLF line endings and literal backslashes. Quoted cells may
contain doubled quotes and line breaks. Quoting applies only at the start of a cell, so `10" screen`
is plain text. A byte-order mark and empty lines are skipped. Parsing stops at a record with an
unclosed quote and returns only that record's first line; `salvage` handles such files. A quote also
counts as unclosed if the next quote is on a later line in the middle of a cell. That quote opens
another cell, and treating it as the closing quote would consume all records in between.

A record is well-formed if each field is fully quoted or contains neither a quote nor a carriage
return. A carriage return at the very end of a file counts as a line ending.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.text import blank_to_null

# Spark CSV reader and writer options for this dialect.
CSV_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_QUOTED_CONTENT = r'(?:[^"]+|"")*+'
_UNQUOTED = r"(?:[^,\r\n]+|\r(?!\n|\z))*+"
_CELL = rf'(?:"{_QUOTED_CONTENT}"?+)?+{_UNQUOTED}'
_CLOSED_CELL = rf'(?:"{_QUOTED_CONTENT}"|(?!")){_UNQUOTED}'
_CLOSED_RECORD = rf"{_CLOSED_CELL}(?:,{_CLOSED_CELL})*+(?!,)"
_SKIPPED_PREFIX = r"(?:\A\x{FEFF})?+(?:\r?\n)*+(?!\r?\z)"
# Empty capture group 2 flags an unclosed record, whose match then consumes the rest of the file.
_RECORD = rf"\G{_SKIPPED_PREFIX}({_CLOSED_RECORD}|[^\n]*+())(?:\2(?s:.*+))?"
_FIELD = rf',("{_QUOTED_CONTENT}(?="(?:,|\z))|{_CELL})"?'
_ENDS_INSIDE_QUOTES = rf'\A(?:{_CELL},)*+"{_QUOTED_CONTENT}\z'
_WELL_FORMED_FIELD = rf'(?:"{_QUOTED_CONTENT}"|[^",\r\n]*+)'
_PARSEABLE_FIELD = rf'(?:(?:"(?:[^"\n]+|"")*+"|(?!")){_UNQUOTED}|"{_QUOTED_CONTENT}")'
_WELL_FORMED_FIRST_LINE = (
    rf'\A(?:{_WELL_FORMED_FIELD},)*+(?:{_WELL_FORMED_FIELD}\r?|"{_QUOTED_CONTENT})\z'
)

# Corruption types, most severe first.
UNCLOSED_QUOTE = "unclosed_quote"
STRAY_CHARACTER = "stray_character"
INVALID_UTF8 = "invalid_utf8"


def split_records(content: Column) -> Column:
    """Split a file's content into raw records, starting with the header."""
    return F.regexp_extract_all(content, F.lit(_RECORD), 1)


def first_record(content: Column) -> Column:
    """Return the raw header from a file's content, or null if there is none."""
    return blank_to_null(F.regexp_extract(content, _RECORD, 1))


def has_records(content: Column, min_count: int) -> Column:
    """Check whether `min_count` complete records follow the header, without scanning the rest."""
    return content.rlike(rf"\A(?>{_SKIPPED_PREFIX}{_CLOSED_RECORD}){{{min_count + 1}}}")


def _extract_fields(record: Column) -> Column:
    """Extract a record's raw fields. Quoted fields keep their opening quote as a marker."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), 1)


def count_fields(record: Column) -> Column:
    """Count the fields in a record, including empty ones."""
    return F.array_size(_extract_fields(record))


def split_cells(record: Column) -> Column:
    """Split a record into unquoted, unescaped cell values."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(F.substr(field, F.lit(2)), F.lit('""'), F.lit('"'))
        return F.when(F.startswith(field, F.lit('"')), unescaped).otherwise(field)

    return F.transform(_extract_fields(record), unquote)


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted cell."""
    return line.rlike(_ENDS_INSIDE_QUOTES)


def count_separators_if_well_formed(line: Column) -> Column:
    """Count a line's field separators, or return null if it cannot start a well-formed record."""
    separator_count = F.length(F.regexp_replace(line, '"[^"]*+"?|[^,"]++', ""))
    return F.when(line.rlike(_WELL_FORMED_FIRST_LINE), separator_count)


def split_lines_preserving_records(content: Column, is_well_formed: Column) -> Column:
    """Split a file's content into lines, keeping each intact multiline record as one element.

    A record is intact if it is well-formed and, unless the whole file `is_well_formed`, has the
    same field count as a well-formed header. `content` must not have a byte-order mark.
    """
    record_template = rf"{_WELL_FORMED_FIELD}(?:,{_WELL_FORMED_FIELD})%s+\r?(?=\n|\z)"
    header = blank_to_null(
        F.regexp_extract(content, rf"\A(?:\r?\n)*+({record_template % '*'})", 1)
    )
    header_quantifier = F.concat(
        F.lit("{"), count_separators_if_well_formed(header), F.lit("}")
    )
    quantifier = F.when(is_well_formed, "*").otherwise(header_quantifier)
    record_or_line = F.format_string(rf"({record_template}|[^\n]*+)\n?", quantifier)
    pattern = F.when(F.isnotnull(quantifier), record_or_line).otherwise(r"([^\n]*+)\n?")
    return F.regexp_extract_all(content, pattern, 1)


def strip_trailing_cr(line: Column) -> Column:
    """Strip a trailing carriage return from a line, preserving invalid UTF-8 bytes."""
    stripped_length = F.octet_length(line) - line.endswith("\r").cast("int")
    return F.substring(line.cast("binary"), 1, stripped_length).cast("string")


def _all_fields_match(content: Column, field_pattern: str) -> Column:
    return content.rlike(
        rf"\A\x{{FEFF}}?+(?:{field_pattern}(?:,|\r?\n))*+{field_pattern}\r?\z"
    )


def classify_corruption(content: Column) -> Column:
    """Return the most severe corruption type in `content`, or null for well-formed UTF-8 CSV."""
    error_type = F.when(
        _all_fields_match(content, _PARSEABLE_FIELD), STRAY_CHARACTER
    ).otherwise(UNCLOSED_QUOTE)
    syntax_error = F.when(~_all_fields_match(content, _WELL_FORMED_FIELD), error_type)
    return syntax_error.when(~F.is_valid_utf8(content), INVALID_UTF8)
