"""Entity resolution: identify listings that refer to the same product."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import tokenize_name
from tablewright.operators.components import linked_groups
from tablewright.operators.joins import null_safe_join
from tablewright.operators.partitioning import with_group_aggregates
from tablewright.operators.similarity import find_similar_pairs
from tablewright.sources.tables import ROW_ID


def similar_products(
    products: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Return product pairs with similar name tokens within a sub-category, and their price gap."""
    tokens = tokenize_name(F.col("name")).alias("words")
    tokenized = products.select(ROW_ID, "sub_category", "discount_price", tokens)
    pairs = find_similar_pairs(tokenized, ["sub_category"], ROW_ID, "words", threshold)
    price_gap = F.col("discount_price_b") - F.col("discount_price_a")
    return pairs.select(
        f"{ROW_ID}_a", f"{ROW_ID}_b", "similarity", price_gap.alias("price_gap")
    )


def identity_groups(listings: DataFrame) -> DataFrame:
    """Group raw listings into connected components linked by a shared name or image.

    Return each listing's `group_id` (the lowest `ROW_ID` in its component) and `group_size`.
    """
    edges = listings.select(
        F.col(ROW_ID).alias("node"),
        F.posexplode(F.array("name", "image")).alias("kind", "text"),
    ).filter(F.col("text") != "")
    match_key = F.concat_ws(":", "kind", "text").alias("key")
    components = linked_groups(edges.select("node", match_key))
    aggregates = {"first": F.min("node"), "size": F.count("*")}
    grouped = with_group_aggregates(
        components, ["group"], aggregates
    ).withColumnRenamed("node", ROW_ID)
    return null_safe_join(listings.select(ROW_ID), grouped, [ROW_ID]).select(
        ROW_ID,
        F.coalesce("first", ROW_ID).alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )
