"""Update the product catalogue and its price history from subsequent crawls."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.dates import timestamp_to_utc_date
from tablewright.operators.joins import null_safe_join
from tablewright.operators.periods import with_rolling_aggregates, build_scd2_history
from tablewright.operators.ranking import deduplicate_keep_first
from tablewright.plans.deliveries import apply_deliveries
from tablewright.plans.products.cleaning import (
    PRICE_COLUMNS,
    clean_products,
    parse_priced_listings,
)
from tablewright.scratch import materialize
from tablewright.sources.stored_table import StoredTable
from tablewright.sources.tables import ROW_ID


def _get_product_upserts(table: StoredTable, batch: DataFrame) -> DataFrame:
    """Return the batch's latest priced record per name, if new or newer than the stored record."""
    latest = deduplicate_keep_first(
        parse_priced_listings(batch), ["name"], F.desc("fetched_at"), F.desc(ROW_ID)
    )
    latest = materialize(latest)
    stored = table.matching(latest.select("name"))
    version = F.struct("fetched_at", ROW_ID)
    stored_versions = stored.select("name", version.alias("_stored"), "status")
    upserts = null_safe_join(latest, stored_versions, ["name"]).filter(
        F.isnull("status") | (version > F.col("_stored"))
    )
    status = F.when(F.col("status").isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )
    return upserts.withColumn("status", status).drop("_stored", "delivery")


def refresh_catalogue(
    listings: DataFrame, feed: DataFrame, path: str, batches: int = 2
) -> DataFrame:
    """Upsert new deliveries from `feed` into the catalogue at `path` and return the catalogue.

    The first run initialises the catalogue from the cleaned `listings`. After that, the record
    with the latest `fetched_at` is kept for each name, regardless of arrival order. `status` marks
    each row as `kept`, `updated` or `inserted`. Rerun to resume after an interruption.
    """
    catalogue = StoredTable(listings.sparkSession, path, ["name"])
    if not catalogue.exists():
        initial_metadata = {
            "fetched_at": F.lit(None).cast("timestamp"),
            "status": F.lit("kept"),
        }
        catalogue.upsert(clean_products(listings).withColumns(initial_metadata))
    apply_deliveries(catalogue, feed, _get_product_upserts, batches)
    return catalogue.read()


def _get_price_observations(feed: DataFrame, *extra_cols: str) -> DataFrame:
    """Return both prices and `extra_cols` for each non-null product name and fetch time."""
    return (
        parse_priced_listings(feed.dropna(subset=["name"]))
        .groupBy("name", "fetched_at")
        .agg(
            *(
                F.max_by(name, ROW_ID).alias(name)
                for name in (*PRICE_COLUMNS, *extra_cols)
            )
        )
    )


def price_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history for each named product, with no gaps or overlaps."""
    return build_scd2_history(
        _get_price_observations(feed), ["name"], PRICE_COLUMNS, "fetched_at"
    )


def verify_discounts(
    feed: DataFrame, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Compare each discounted offer with the product's prices in the `lookback` window.

    The `verdict` is `real` if the offer price is below all earlier offer prices, otherwise
    `list_raised` if the list price exceeds all earlier list prices, otherwise `no_saving`.
    It is `unknown` if the window has no earlier observations.
    """
    offer_price, list_price = map(F.col, PRICE_COLUMNS)
    aggregates = {
        "past_observations": (F.sum, F.lit(1)),
        "lowest_past_price": (F.min, offer_price),
        "highest_list_price": (F.max, list_price),
    }
    observations = materialize(_get_price_observations(feed))
    with_history = with_rolling_aggregates(
        observations, ["name"], "fetched_at", lookback, aggregates
    )
    lowest_past_price = F.col("lowest_past_price")
    verdict = (
        F.when(F.isnull(lowest_past_price), "unknown")
        .when(offer_price < lowest_past_price, "real")
        .when(list_price > F.col("highest_list_price"), "list_raised")
        .otherwise("no_saving")
    )
    return with_history.filter(offer_price < list_price).select(
        *observations.columns,
        F.zeroifnull("past_observations").alias("past_observations"),
        lowest_past_price,
        (list_price - offer_price).alias("claimed_saving"),
        (lowest_past_price - offer_price).alias("real_saving"),
        verdict.alias("verdict"),
    )


def daily_price_index(feed: DataFrame) -> DataFrame:
    """Compute a chained Jevons index (base 100) of offer prices for each main category.

    A product's last positive offer of a UTC day determines its price and category for that day.
    `daily_ratio` is the geometric mean of the day-over-day price ratios of the `matched` products:
    those in the same category on the previous day. Products entering or leaving a category
    therefore do not affect the index.
    """
    offers = _get_price_observations(feed, "main_category").filter(
        F.col("discount_price") > 0
    )
    closing_prices = offers.groupBy(
        "name", timestamp_to_utc_date("fetched_at").alias("day")
    ).agg(
        F.max_by("main_category", "fetched_at").alias("main_category"),
        F.max_by(F.log("discount_price"), "fetched_at").alias("log_price"),
    )
    # Both windows have at most one row per day in each partition, regardless of crawl frequency.
    previous_row = F.lag(F.struct(*closing_prices.columns)).over(
        Window.partitionBy("name").orderBy("day")
    )
    cumulative_window = Window.partitionBy("main_category").orderBy("day")
    is_same_category = F.equal_null("main_category", "before.main_category")
    is_matched = is_same_category & (F.date_diff("day", "before.day") == 1)
    log_change = F.when(is_matched, F.col("log_price") - F.col("before.log_price"))
    return (
        closing_prices.withColumn("before", previous_row)
        .groupBy("main_category", "day")
        .agg(
            F.count("*").alias("products"),
            F.count(log_change).alias("matched"),
            F.zeroifnull(F.avg(log_change)).alias("log_ratio"),
        )
        .withColumn("daily_ratio", F.exp("log_ratio"))
        .withColumn(
            "price_index", 100 * F.exp(F.sum("log_ratio").over(cumulative_window))
        )
        .drop("log_ratio")
    )
