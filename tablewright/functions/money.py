"""Parse price and salary strings from shops and job boards."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.numbers import round_half_even, to_grouped_number
from tablewright.functions.text import blank_to_null, strip

PER_YEAR = "per year"
PER_HOUR = "per hour"

# Matches a currency prefix followed by an amount. Trailing text is ignored.
_PRICE_PATTERN = r"\A([^0-9]+)([0-9.,]+)"


def price_currency(text: Column) -> Column:
    """Extract the prefix before the amount, e.g. `Rs.` from `Rs. 499`."""
    return strip(blank_to_null(F.regexp_extract(text, _PRICE_PATTERN, 1)))


def price_amount(text: Column) -> Column:
    """Parse the amount, or the start of a range. Return null if there is no currency prefix."""
    return to_grouped_number(F.regexp_extract(text, _PRICE_PATTERN, 2))


def discount_percent(list_price: Column, offer_price: Column) -> Column:
    """Compute the discount percentage to two decimals: negative for a markup, 0 if undefined."""
    percent = F.try_divide(list_price - offer_price, list_price) * 100
    return F.coalesce(round_half_even(percent, 2), F.lit(0.0))


def salary_amount(text: Column) -> Column:
    """Parse the first run of digits, commas and dots, ignoring any `K` suffix or upper bound."""
    return to_grouped_number(F.regexp_extract(text, "[0-9.,]+", 0))


def salary_unit(text: Column) -> Column:
    """Return `per year` if the text contains `yr`, else `per hour` for `hr`, else null."""
    return F.when(text.contains("yr"), PER_YEAR).when(text.contains("hr"), PER_HOUR)


def salary_currency(text: Column) -> Column:
    """Return `$` if the text contains it, else null. Other currencies are not recognised."""
    return F.when(text.contains("$"), "$")
