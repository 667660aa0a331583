"""Product queries over the `product_listings`, `product_feed` and `product_files` tables.

Jobs that write data accept an `output` directory and default to scratch storage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.money import price_currency
from tablewright.functions.text import null_tokens
from tablewright.operators import columns, profile
from tablewright.operators.changes import change_set
from tablewright.operators.partitioning import ensure_parallelism
from tablewright.operators.ranking import deduplicate_keep_first
from tablewright.plans import etl
from tablewright.plans.products import (
    analysis,
    cleaning,
    feed,
    matching,
    models,
    quality,
    reports,
)
from tablewright.scratch import checkpoint, materialize
from tablewright.sources.exports import archived_exports, with_row_order
from tablewright.sources.releases import Releases
from tablewright.sources.sinks import Output
from tablewright.sources.tables import PRODUCTS, ROW_ID, read_table

_QUARTILE_RANK_ERROR = 0.001


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_listings")


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_feed")


def _select_priced_listings(
    spark: SparkSession, data_dir: str, *shown: str
) -> DataFrame:
    return cleaning.parse_priced_listings(_read_listings(spark, data_dir)).select(
        ROW_ID, *shown
    )


def _stored(spark: SparkSession, data_dir: str, *kept: str) -> DataFrame:
    """Checkpoint selected columns of the cleaned catalogue for jobs that read them repeatedly."""
    return checkpoint(clean_products(spark, data_dir).select(*kept))


def _write_reports(spark: SparkSession, data_dir: str, output: Output) -> DataFrame:
    products = materialize(clean_products(spark, data_dir))
    published_reports = reports.PRODUCT_REPORTS.publish(
        products, output.folder("Product_Reports")
    )
    return reports.PRODUCT_REPORTS.stack(published_reports)


def listings_without_missing_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing-value tokens (`N/A`, `NaN`, empty string, etc.) in raw listings with null."""
    column_exprs = {name: null_tokens(F.col(name)) for name in PRODUCTS.columns}
    return _read_listings(spark, data_dir).withColumns(column_exprs)


def parse_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing's star rating and rating count as numbers."""
    parsed = cleaning.parse_ratings(_read_listings(spark, data_dir))
    return parsed.select(ROW_ID, "ratings", "no_of_ratings")


def star_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing's star rating as a number."""
    return parse_ratings(spark, data_dir).drop("no_of_ratings")


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing's rating count, allowing commas as digit separators."""
    return parse_ratings(spark, data_dir).drop("ratings")


def split_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each listing's list price and discount price into currency and amount."""
    discount_currency = price_currency(F.col("discount_price"))
    listings = _read_listings(spark, data_dir).withColumn(
        "discount_currency", discount_currency
    )
    return cleaning.parse_prices(listings).select(
        ROW_ID, "type_currency", "actual_price", "discount_currency", "discount_price"
    )


def coalesce_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's list and discount prices, filling a missing one from the other."""
    parsed = cleaning.parse_prices(_read_listings(spark, data_dir))
    return cleaning.coalesce_prices(parsed).select(ROW_ID, *cleaning.PRICE_COLUMNS)


def drop_unpriced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out listings that have no price."""
    return _select_priced_listings(spark, data_dir, "name", *cleaning.PRICE_COLUMNS)


def discount_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the discount percentage for each priced listing."""
    return _select_priced_listings(spark, data_dir, "discount_percentage")


def potential_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute discount price times rating count for each priced listing."""
    return _select_priced_listings(spark, data_dir, "potential_revenue")


def potential_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute discount amount times rating count for each priced listing."""
    return _select_priced_listings(spark, data_dir, "potential_loss_from_discount")


def deduplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw listings by name, keeping the first even if it has no price."""
    return deduplicate_keep_first(_read_listings(spark, data_dir), ["name"], ROW_ID)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned catalogue: the first priced listing per name, parsed and with metrics."""
    return cleaning.clean_products(_read_listings(spark, data_dir))


def product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's rating count and average rating, using the report column names."""
    column_mapping = {
        "name": "Name",
        "no_of_ratings": "Ratings",
        "ratings": "Avg_Rating",
    }
    return columns.select_and_rename(clean_products(spark, data_dir), column_mapping)


def catalogue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, rated and discounted product counts, one row per metric."""
    totals = clean_products(spark, data_dir).agg(
        F.count("*").alias("Products"),
        F.count("ratings").alias("Rated"),
        F.count_if(F.col("discount_percentage") > 0).alias("Discounted"),
    )
    return columns.unpivot_metrics(
        totals, {name: F.col(name) for name in totals.columns}
    )


def preview_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw listings."""
    return profile.get_first_rows(_read_listings(spark, data_dir), ROW_ID)


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw listings that are exact duplicates of an earlier row."""
    return profile.count_duplicates(_read_listings(spark, data_dir).drop(ROW_ID))


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, type and non-null count of each column in the cleaned catalogue."""
    return profile.get_column_info(clean_products(spark, data_dir).drop(ROW_ID))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the cleaned catalogue."""
    return profile.count_nulls(clean_products(spark, data_dir).drop(ROW_ID))


def cells_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the columns and non-null values per data type in the cleaned catalogue."""
    return profile.summarize_column_types(clean_products(spark, data_dir).drop(ROW_ID))


def profile_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the profile of the raw listings and return it as a single DataFrame."""
    sections = etl.write_profile(
        _read_listings(spark, data_dir), Output.at(spark, output)
    )
    return profile.union_profile_sections(sections)


def numeric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles per numeric product column."""
    numeric_df = columns.select_numeric(
        clean_products(spark, data_dir), exclude=[ROW_ID]
    )
    return profile.compute_numeric_stats(checkpoint(numeric_df))


def approx_numeric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `numeric_stats` in a single pass, with up to 0.1% rank error in the quartiles."""
    products = clean_products(spark, data_dir).drop(ROW_ID)
    return profile.compute_numeric_stats(products, _QUARTILE_RANK_ERROR)


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median list price, mean discount, and total potential revenue and loss."""
    products = _stored(spark, data_dir, "actual_price", *cleaning.MEASURE_COLUMNS)
    return reports.product_summary(
        products, profile.compute_numeric_stats(products.select("actual_price"))
    )


def max_discount_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product with the highest discount percentage."""
    return reports.max_discount_product(clean_products(spark, data_dir))


def best_selling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product with the most ratings."""
    return reports.best_selling(clean_products(spark, data_dir))


def top5_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by potential revenue."""
    return reports.top_revenue(clean_products(spark, data_dir))


def price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of list prices with five equal-width bins."""
    return reports.price_distribution(clean_products(spark, data_dir))


def write_cleaned(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the cleaned catalogue without row IDs and return the written data."""
    with Releases(
        spark, Output.at(spark, output).folder("Products")
    ).staging() as release:
        return etl.write_cleaned(clean_products(spark, data_dir), release)


def product_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the nine product reports as Parquet and return their metrics in one DataFrame."""
    return _write_reports(spark, data_dir, Output.at(spark, output))


def product_reports_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Like `product_reports`, but write spreadsheet-compatible CSV files."""
    return _write_reports(spark, data_dir, Output.at(spark, output, "csv"))


def category_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean, summarize and write each product category separately, and return the report."""
    return analysis.publish_categories(
        _read_listings(spark, data_dir), Output.at(spark, output)
    )


def discount_band_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings, revenue and loss by main category and discount band."""
    return analysis.discount_band_ratings(clean_products(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose list price is an outlier within their sub-category."""
    return analysis.find_price_outliers(
        _stored(spark, data_dir, ROW_ID, "sub_category", "actual_price")
    )


def price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster list prices into tiers within each main category."""
    return analysis.price_tiers(clean_products(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by potential revenue and compute the cumulative revenue share."""
    return analysis.revenue_concentration(clean_products(spark, data_dir))


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicates (variants, alternate spellings) missed by exact name matching."""
    return matching.similar_products(clean_products(spark, data_dir))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings into connected components linked by shared names or images."""
    return matching.identity_groups(_read_listings(spark, data_dir))


def quarantine_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine listings that cleaning drops or cannot fully parse, and return the reasons."""
    quarantined_df = quality.quarantined_listings(_read_listings(spark, data_dir))
    written_df = Output.at(spark, output).write(quarantined_df, "Quarantine")
    return written_df.select(ROW_ID, "reason", "raw_value", "kept_row_id")


def upsert_product_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed into the stored catalogue and return the updated catalogue."""
    path = Output.at(spark, output).folder("Catalogue").path
    return feed.refresh_catalogue(
        _read_listings(spark, data_dir), _feed(spark, data_dir), path
    )


def product_price_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return each product's price history as validity intervals (SCD Type 2)."""
    history = feed.price_history(_feed(spark, data_dir))
    return Output.at(spark, output).write(history, "Price_History")


def verify_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each advertised discount against the product's prices over the preceding week."""
    return feed.verify_discounts(_feed(spark, data_dir))


def daily_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily price index per main category from products matched on consecutive days."""
    return feed.daily_price_index(_feed(spark, data_dir))


def catalogue_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the products added, removed or changed in the archived exports."""
    exports = archived_exports(read_table(spark, data_dir, "product_files"), PRODUCTS)
    new_catalogue = cleaning.clean_products(with_row_order(exports.rows()))
    changes = change_set(
        clean_products(spark, data_dir).drop(ROW_ID), new_catalogue, ["name"]
    )
    return Output.at(spark, output).write(changes, "Catalogue_Changes")


def predict_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's sub-category from its name."""
    return models.predict_category(clean_products(spark, data_dir))


def predict_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's list price from its name and categories."""
    return models.predict_list_price(
        ensure_parallelism(_read_listings(spark, data_dir), ROW_ID)
    )
