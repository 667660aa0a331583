"""Parse, filter and deduplicate raw listings into one typed, priced row per product."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.money import discount_percent, price_amount, price_currency
from tablewright.functions.numbers import to_grouped_number, to_number
from tablewright.operators.columns import require_columns, with_columns_no_inline
from tablewright.operators.ranking import (
    deduplicate_and_sum_weights,
    deduplicate_keep_first,
)
from tablewright.plans.ledger import RECORD_COUNT_COL, DropReasons
from tablewright.sources.tables import PRODUCTS, ROW_ID

PRICE_COLUMNS = ("discount_price", "actual_price")
MEASURE_COLUMNS = (
    "discount_percentage",
    "potential_revenue",
    "potential_loss_from_discount",
)

# Parser for the scraped text of each numeric column.
PARSERS = {
    "ratings": to_number,
    "no_of_ratings": to_grouped_number,
    "discount_price": price_amount,
    "actual_price": price_amount,
}


def parse_ratings(listings: DataFrame) -> DataFrame:
    """Parse the star rating and rating count as numbers; scraped banner text becomes null."""
    return listings.withColumns(
        {name: PARSERS[name](F.col(name)) for name in ("ratings", "no_of_ratings")}
    )


def parse_prices(listings: DataFrame) -> DataFrame:
    """Parse both prices as numbers and extract the list price's currency into `type_currency`."""
    with_currency = listings.withColumn(
        "type_currency", price_currency(F.col("actual_price"))
    )
    return with_columns_no_inline(
        with_currency, {name: PARSERS[name](F.col(name)) for name in PRICE_COLUMNS}
    )


def coalesce_prices(parsed: DataFrame) -> DataFrame:
    """Fill a null offer price with the list price, and vice versa."""
    return parsed.withColumns(
        {
            "discount_price": F.coalesce("discount_price", "actual_price"),
            "actual_price": F.coalesce("actual_price", "discount_price"),
        }
    )


def drop_unpriced(parsed: DataFrame) -> DataFrame:
    """Drop rows where both prices are null."""
    return parsed.dropna(how="all", subset=list(PRICE_COLUMNS))


def is_unpriced() -> Column:
    """Return a predicate matching raw listings where neither price can be parsed."""
    return F.isnull(F.coalesce(*(PARSERS[name](F.col(name)) for name in PRICE_COLUMNS)))


PRODUCT_DROP_REASONS = DropReasons({"unpriced": is_unpriced}, folded="duplicate_name")


def add_measures(priced: DataFrame) -> DataFrame:
    """Add discount percentage, revenue and discount loss, assuming one sale per rating."""
    offer_price = F.col("discount_price")
    list_price = F.col("actual_price")
    units_sold = F.col("no_of_ratings")
    return priced.withColumns(
        {
            "discount_percentage": discount_percent(list_price, offer_price),
            "potential_revenue": offer_price * units_sold,
            "potential_loss_from_discount": (list_price - offer_price) * units_sold,
        }
    )


def parse_priced_listings(listings: DataFrame) -> DataFrame:
    """Apply the row-level cleaning steps. Extra columns pass through unchanged."""
    require_columns(listings, PRODUCTS.required)
    return (
        listings.transform(parse_prices)
        .transform(drop_unpriced)
        .transform(coalesce_prices)
        .transform(parse_ratings)
        .transform(add_measures)
    )


def clean_products(listings: DataFrame) -> DataFrame:
    """Clean listings and keep the first priced row per name by `ROW_ID`. Nulls form one group."""
    require_columns(listings, [ROW_ID, *PRODUCTS.required])
    if RECORD_COUNT_COL in listings.columns:
        return deduplicate_and_sum_weights(
            parse_priced_listings(listings), ["name"], ROW_ID, RECORD_COUNT_COL
        )
    return deduplicate_keep_first(parse_priced_listings(listings), ["name"], ROW_ID)
