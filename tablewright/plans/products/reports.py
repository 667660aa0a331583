"""Standard reports on cleaned products, and the batch job that writes them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.columns import unpivot_metrics, select_and_rename
from tablewright.operators.joins import null_safe_join
from tablewright.operators.quantiles import compute_medians
from tablewright.operators.ranking import top_k
from tablewright.operators.statistics import (
    compute_histogram,
    compute_histogram_from_tally,
)
from tablewright.operators.tally import select_facet
from tablewright.plans.etl import EtlJob
from tablewright.plans.products.cleaning import (
    MEASURE_COLUMNS,
    PRODUCT_DROP_REASONS,
    clean_products,
)
from tablewright.plans.reports import (
    NUMERIC_COLUMNS,
    SUMMARY,
    TALLY,
    Bundle,
    Report,
    shared_frequency_reports,
    technical_facets,
    technical_reports,
)
from tablewright.sources.tables import PRODUCTS, ROW_ID

# Maps each business summary label to its metric column.
_SUMMARY_LABELS = {
    "Avg Price": "avg_price",
    "Median Price": "median_price",
    "Avg Discount %": "avg_discount",
    "Total Potential Revenue": "total_revenue",
    "Total Potential Loss (Discount)": "total_loss",
}


def _aggregate_totals(products: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return products.groupBy(*group_cols).agg(
        F.count("*").alias("products"),
        F.avg("actual_price").alias("avg_price"),
        F.avg("discount_percentage").alias("avg_discount"),
        F.zeroifnull(F.sum("potential_revenue")).alias("total_revenue"),
        F.zeroifnull(F.sum("potential_loss_from_discount")).alias("total_loss"),
    )


def business_metrics(products: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute product count, mean/median list price, mean discount, revenue and loss per group."""
    median_df = compute_medians(products, group_cols, "actual_price", "median_price")
    metrics_df = null_safe_join(
        _aggregate_totals(products, group_cols), median_df, group_cols
    )
    return metrics_df.select(*group_cols, "products", *_SUMMARY_LABELS.values())


def product_summary(products: DataFrame, column_stats: DataFrame) -> DataFrame:
    """Return the catalogue's five summary metrics as (`metric`, `value`) rows.

    `column_stats` is the output of `compute_numeric_stats` for `products`.
    """
    median_df = column_stats.filter("column_name = 'actual_price'").selectExpr(
        "p50 AS median_price"
    )
    metrics = {label: F.col(col_name) for label, col_name in _SUMMARY_LABELS.items()}
    return unpivot_metrics(
        null_safe_join(_aggregate_totals(products, []), median_df, []), metrics
    )


def _top_products(
    products: DataFrame, metric_col: str, k: int, *extra_cols: str
) -> DataFrame:
    return top_k(
        products.select(ROW_ID, "name", metric_col, *extra_cols), metric_col, ROW_ID, k
    )


def max_discount_product(products: DataFrame) -> DataFrame:
    """Return the product with the highest discount percentage, along with its list `price`."""
    top_df = _top_products(products, "discount_percentage", 1, "actual_price")
    return top_df.select(
        "name", "discount_percentage", F.col("actual_price").alias("price")
    )


def best_selling(products: DataFrame) -> DataFrame:
    """Return the product with the most `ratings` (a proxy for sales) and its `avg_rating`."""
    top_df = _top_products(products, "no_of_ratings", 1, "ratings").dropna(
        subset=["no_of_ratings"]
    )
    return select_and_rename(
        top_df, {"name": "name", "no_of_ratings": "ratings", "ratings": "avg_rating"}
    )


def top_revenue(products: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` products by potential revenue, breaking ties by earliest listing."""
    return _top_products(products, "potential_revenue", k).drop(ROW_ID)


def price_distribution(products: DataFrame) -> DataFrame:
    """Compute a histogram of list prices with five equal-width bins."""
    return compute_histogram(products, [], "actual_price", "price_range")


def _summary_from_frequencies(
    _: DataFrame, tallied: DataFrame, summary: DataFrame
) -> DataFrame:
    def get_statistic(col_name: str, statistic: str) -> Column:
        return F.max(F.when(F.col("column_name") == col_name, F.col(statistic)))

    def sum_column(col_name: str) -> Column:
        weighted_value = F.when(
            F.col("column_name") == col_name, F.col("number") * F.col("count")
        )
        return F.zeroifnull(F.sum(weighted_value))

    metrics = [
        get_statistic("actual_price", "mean"),
        get_statistic("actual_price", "p50"),
    ]
    metrics += [
        get_statistic(MEASURE_COLUMNS[0], "mean"),
        *map(sum_column, MEASURE_COLUMNS[1:]),
    ]
    combined_df = tallied.unionByName(summary, allowMissingColumns=True)
    combined_df = select_facet(combined_df, NUMERIC_COLUMNS, "column_name")
    return unpivot_metrics(combined_df, dict(zip(_SUMMARY_LABELS, metrics)))


def _price_bins(_: DataFrame, *shared: DataFrame) -> DataFrame:
    numeric_facets = (select_facet(df, NUMERIC_COLUMNS, "column_name") for df in shared)
    tallied, summary = (
        df.filter("column_name = 'actual_price'") for df in numeric_facets
    )
    return compute_histogram_from_tally(tallied, summary, [], "price_range")


PRODUCT_REPORTS = Bundle(
    {
        **technical_reports(),
        "Business_Summary": Report(
            _summary_from_frequencies, ("metric",), extends=(TALLY, SUMMARY)
        ),
        "Max_Discount_Product": Report(max_discount_product, ("name",)),
        "Best_Selling": Report(best_selling, ("name",)),
        "Top5_Revenue": Report(top_revenue, ("name",)),
        "Price_Distribution": Report(_price_bins, ("bin",), extends=(TALLY, SUMMARY)),
    },
    shared_frequency_reports(technical_facets),
)

PRODUCTS_ETL = EtlJob(PRODUCTS, clean_products, PRODUCT_DROP_REASONS, PRODUCT_REPORTS)
