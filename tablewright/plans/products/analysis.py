"""Product catalogue analysis by category, discount, price and revenue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import folder_name
from tablewright.operators.joins import null_safe_join
from tablewright.operators.quantiles import compute_quantiles
from tablewright.operators.ranking import (
    with_cumulative_share,
    top_k_per_group,
    deduplicate_keep_first,
)
from tablewright.operators.statistics import compute_bin_counts
from tablewright.operators.tiers import compute_log_tiers
from tablewright.plans.etl import CLEANED_DATA
from tablewright.plans.products.cleaning import parse_priced_listings
from tablewright.plans.products.reports import business_metrics
from tablewright.scratch import materialize
from tablewright.sources.sinks import Output
from tablewright.sources.tables import ROW_ID

CATEGORY_KEYS = ("main_category", "sub_category")
CATEGORY_REPORT = "Category_Report"

_BAND_WIDTH = 10
_IQR_MULTIPLIER = 1.5


def _top_product_name(measure: str) -> Column:
    sort_key = F.when(F.isnotnull(measure), F.struct(F.negative(measure), ROW_ID))
    return F.min_by("name", sort_key)


def build_category_report(products: DataFrame) -> DataFrame:
    """Return one row per category with its business metrics, top products and price histogram."""
    top_products = products.groupBy(*CATEGORY_KEYS).agg(
        _top_product_name("discount_percentage").alias("max_discount_name"),
        _top_product_name("no_of_ratings").alias("best_selling_name"),
    )
    revenue_order = [F.desc_nulls_last("potential_revenue"), ROW_ID]
    ranked_products = F.sort_array(F.collect_list(F.struct("position", "name")))
    top_five = (
        top_k_per_group(products, CATEGORY_KEYS, revenue_order, 5, "position")
        .groupBy(*CATEGORY_KEYS)
        .agg(ranked_products["name"].alias("top5_names"))
    )
    report = business_metrics(products, CATEGORY_KEYS)
    for section in (
        top_products,
        top_five,
        compute_bin_counts(products, CATEGORY_KEYS, "actual_price").drop("edges"),
    ):
        report = null_safe_join(report, section, CATEGORY_KEYS)
    return report


def publish_categories(listings: DataFrame, output: Output) -> DataFrame:
    """Clean and report on each category independently, and return the written report.

    Names are deduplicated within each category, so a name can appear in several categories.
    The cleaned output is partitioned by category.
    """
    products = materialize(
        deduplicate_keep_first(
            parse_priced_listings(listings), [*CATEGORY_KEYS, "name"], ROW_ID
        )
    )
    tables = {
        CLEANED_DATA: products.drop(ROW_ID).withColumn(
            "category", folder_name(*CATEGORY_KEYS)
        ),
        CATEGORY_REPORT: build_category_report(products),
    }
    return output.write_all(tables, per={CLEANED_DATA: "category"})[CATEGORY_REPORT]


def discount_band_ratings(products: DataFrame) -> DataFrame:
    """Aggregate ratings, revenue and loss by main category and 10-percentage-point discount band.

    All negative discounts (mark-ups) fall into band -10.
    """
    discount = F.col("discount_percentage")
    rating_count = F.col("no_of_ratings")
    band = (
        F.when(discount < 0, -1).otherwise(F.floor(discount / _BAND_WIDTH))
        * _BAND_WIDTH
    )
    weight = F.when(F.isnotnull("ratings") & (rating_count > 0), rating_count)
    return products.groupBy("main_category", band.cast("int").alias("band")).agg(
        F.count("*").alias("products"),
        F.avg("ratings").alias("avg_rating"),
        (F.sum(weight * F.col("ratings")) / F.sum(weight)).alias("weighted_rating"),
        F.zeroifnull(F.sum("potential_revenue")).alias("total_revenue"),
        F.zeroifnull(F.sum("potential_loss_from_discount")).alias("total_loss"),
    )


def find_price_outliers(products: DataFrame) -> DataFrame:
    """Return products whose list price is outside Tukey's fences for their sub-category."""
    prices = products.select(ROW_ID, "sub_category", "actual_price")
    q1, q3 = F.col("q1"), F.col("q3")
    fence_offset = (q3 - q1) * _IQR_MULTIPLIER
    fences = compute_quantiles(
        prices, ["sub_category"], "actual_price", {"q1": 0.25, "q3": 0.75}
    ).select(
        "sub_category",
        (q1 - fence_offset).alias("low_fence"),
        (q3 + fence_offset).alias("high_fence"),
    )
    price = F.col("actual_price")
    side = F.when(price < F.col("low_fence"), "low").when(
        price > F.col("high_fence"), "high"
    )
    return (
        null_safe_join(prices, fences, ["sub_category"])
        .withColumn("side", side)
        .dropna(subset=["side"])
    )


def price_tiers(products: DataFrame) -> DataFrame:
    """Cluster list prices into at most five tiers per main category."""
    return compute_log_tiers(
        products, ["main_category"], "actual_price"
    ).withColumnsRenamed(
        {
            "count": "products",
            "min": "min_price",
            "max": "max_price",
            "geometric_mean": "typical_price",
        }
    )


def revenue_concentration(products: DataFrame) -> DataFrame:
    """Rank products with positive potential revenue and compute their cumulative revenue share."""
    revenues = products.filter(F.col("potential_revenue") > 0).select(
        ROW_ID, "potential_revenue"
    )
    ranked = with_cumulative_share(revenues, "potential_revenue", ROW_ID)
    return ranked.select(ROW_ID, "position", "potential_revenue", "cumulative_share")
