"""UTC date parsing, independent of the session time zone."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,9})?"
_ZONE = "(?:Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00))"
_ISO_8601 = rf"\A\s*+({_DATE}(?:[ T]{_TIME}{_ZONE}?)?)\s*+\z"
_NUMERIC_PATTERN = "(?:yyyy|MM|dd)(?:[./-](?:yyyy|MM|dd)){2}"
_ASCII_SPACE = " \t\n\v\f\r"
_DATE_LENGTH = len("yyyy-MM-dd")
_MINUTES_PER_DAY = 1440
_SECONDS_PER_DAY = 86_400


def timestamp_to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC date."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def _parse_minutes(time: Column) -> Column:
    """Convert a string's leading `HH:mm` to total minutes."""
    return F.substring(time, 1, 2).try_cast("int") * 60 + F.substring(
        time, 4, 2
    ).try_cast("int")


def _parse_iso_date(text: Column) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss+HH:mm` into a UTC date using fixed field positions."""
    iso = F.regexp_extract(text, _ISO_8601, 1)
    date = F.substring(iso, 1, _DATE_LENGTH)
    time = F.substr(iso, F.lit(_DATE_LENGTH + 2))
    sign = F.substring(time, -6, 1)
    offset = _parse_minutes(F.substring(time, -5, 5))
    minutes = _parse_minutes(time)
    utc_minutes = (
        F.when(sign == "+", minutes - offset)
        .when(sign == "-", minutes + offset)
        .otherwise(0)
    )
    day_offset = F.floor(utc_minutes / _MINUTES_PER_DAY).cast("int")
    return F.date_add(F.when(date != "", date).try_cast("date"), day_offset)


def _format_iso_date(date: Column) -> Column:
    text = date.cast("string")
    return F.when(F.length(text) == _DATE_LENGTH, text)


def _parse_date_with_pattern(text: Column, pattern: str) -> Column:
    """Parse text into a UTC date with a Spark date pattern. Only years 1 to 9999 are valid."""
    date_text = F.btrim(text, F.lit(_ASCII_SPACE))
    if re.fullmatch(_NUMERIC_PATTERN, pattern):
        # Prefilter with a regex, since each failed parse throws a costly exception internally.
        regex = re.sub("[yMd]", "[0-9]", re.escape(pattern))
        date_text = F.when(date_text.rlike(rf"\A{regex}\z"), date_text)
    if not re.search("[VzOXxZ]", re.sub("'[^']*'", "", pattern)):
        # Force UTC when the pattern has no zone; Spark would otherwise use the session time zone.
        date_text = F.concat(date_text, F.lit("|Z"))
        pattern = f"{pattern}|X"
    date = timestamp_to_utc_date(F.try_to_timestamp(date_text, F.lit(pattern)))
    return F.when(F.year(date).between(1, 9999) & ~text.rlike(r"\+[0-9]{5}"), date)


def parse_date_candidates(
    text: Column, other_formats: Sequence[str]
) -> dict[str, Column]:
    """Map `iso` and each of `other_formats` to the parsed `yyyy-MM-dd` (null on failure)."""
    fallbacks = {
        pattern: _parse_date_with_pattern(text, pattern).cast("string")
        for pattern in other_formats
    }
    return {"iso": _format_iso_date(_parse_iso_date(text)), **fallbacks}


def utc_date(text: Column, other_formats: Sequence[str] = ()) -> Column:
    """Parse an ISO 8601 date or timestamp into a UTC `yyyy-MM-dd` string. No offset means UTC.

    `other_formats` are fallback Spark date patterns, such as `MM/dd/yyyy`, tried in order.
    """
    return F.coalesce(*parse_date_candidates(text, other_formats).values())


def detect_date_format(text: Column, other_formats: Sequence[str] = ()) -> Column:
    """Return the format `utc_date` uses for the text: `iso`, one of `other_formats`, or null."""
    candidates = parse_date_candidates(text, other_formats).items()
    return F.coalesce(*(F.when(F.isnotnull(date), name) for name, date in candidates))


def extract_year_month(date: Column | str) -> Column:
    """Extract `yyyy-MM` from a `yyyy-MM-dd` string."""
    return F.substring(date, 1, len("yyyy-MM"))
