"""Date format and numeric type inference per group of rows, such as per source file."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.dates import parse_date_candidates
from tablewright.functions.numbers import is_bigint, to_number
from tablewright.operators.joins import null_safe_join

# Common date formats other than ISO 8601. Ties favor month-first over day-first.
CANDIDATE_DATE_FORMATS = ("MM/dd/yyyy", "dd/MM/yyyy", "dd.MM.yyyy", "yyyy/MM/dd")
# Types that can be inferred for a string column, ordered from narrowest to widest.
WIDENING_TYPES = ("bigint", "double", "string")


def infer_date_formats(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    candidates: Sequence[str] = CANDIDATE_DATE_FORMATS,
) -> DataFrame:
    """Infer each group's `date_format`: `iso` or the candidate that parses most of `column`.

    Ties resolve to the earlier format and are flagged `ambiguous`. The format is null if no value
    parses. `unread` counts the non-null values that the chosen format fails to parse. All values
    are checked, but only one partial aggregate per group and task is shuffled.
    """
    parsed_dates = parse_date_candidates(F.col(column), candidates)
    parse_counts = F.col("votes")
    max_count = F.array_max("votes")
    counts_df = df.groupBy(*keys).agg(
        F.array(*map(F.count, parsed_dates.values())).alias("votes"),
        F.count(column).alias("values"),
    )
    best_format = F.element_at(
        F.lit(list(parsed_dates)), F.array_position(parse_counts, max_count).cast("int")
    )
    is_tied = F.size(F.filter(parse_counts, lambda count: count == max_count)) > 1
    return counts_df.select(
        *keys,
        F.when(max_count > 0, best_format).alias("date_format"),
        ((max_count > 0) & is_tied).alias("ambiguous"),
        (F.col("values") - max_count).alias("unread"),
    )


def parse_dates_with_inferred_formats(
    df: DataFrame,
    formats_df: DataFrame,
    keys: Sequence[str],
    column: str,
    candidates: Sequence[str] = CANDIDATE_DATE_FORMATS,
) -> DataFrame:
    """Convert `column` to `yyyy-MM-dd` using only its group's format from `infer_date_formats`."""
    joined_df = null_safe_join(
        df, formats_df.select(*keys, F.col("date_format").alias("_format")), keys
    )
    parsed_dates = parse_date_candidates(F.col(column), candidates).items()
    parsed_date = F.coalesce(
        *(F.when(F.col("_format") == fmt, date) for fmt, date in parsed_dates)
    )
    return joined_df.withColumn(column, parsed_date).drop("_format")


def infer_narrowest_type(text: Column) -> Column:
    """Return the narrowest of `WIDENING_TYPES` that fits the value. Nulls map to `double`."""
    is_number = F.isnull(text) | F.isnotnull(to_number(text))
    return (
        F.when(is_bigint(text), "bigint").when(is_number, "double").otherwise("string")
    )


def widest_type(data_type: Column) -> Column:
    """Return an aggregate expression for the widest of `WIDENING_TYPES` in `data_type`."""
    types = F.lit(list(WIDENING_TYPES))
    return F.element_at(types, F.max(F.array_position(types, data_type)).cast("int"))
