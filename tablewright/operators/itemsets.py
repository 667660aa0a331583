"""Association rules and frequent itemset mining for tags.

Both operators take a column of delimited tag lists. Tags must come from a fixed vocabulary, be
unique within a list and follow a consistent order. Duplicate lists are aggregated up front so
that each distinct list is processed once.
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.text import TAG_SEPARATOR, split_tags
from tablewright.scratch import checkpoint, materialize


def _count_baskets(df: DataFrame, tags_col: str) -> tuple[DataFrame, int]:
    """Return the distinct lists as `tags` arrays with their `count`, and the total row count."""
    counts_df = checkpoint(df.groupBy(tags_col).count())
    total_rows = counts_df.agg(F.sum("count")).first()[0] or 0
    return counts_df.select(split_tags(tags_col).alias("tags"), "count"), total_rows


def compute_tag_associations(df: DataFrame, tags_col: str) -> DataFrame:
    """Compute `count`, `confidence` and `lift` for each co-occurring (`tag`, `other_tag`) pair."""
    baskets_df, total_rows = _count_baskets(df, tags_col)
    pair_counts_df = (
        baskets_df.withColumn("tag", F.explode("tags"))
        .withColumn("other_tag", F.explode("tags"))
        .groupBy("tag", "other_tag")
        .agg(F.sum("count").alias("count"))
    )
    # A tag's self-pair always has its highest count, so the max is the tag's own frequency.
    confidence = F.col("count") / F.max("count").over(Window.partitionBy("tag"))
    other_support = F.max("count").over(Window.partitionBy("other_tag")) / total_rows
    rules_df = pair_counts_df.withColumns(
        {"confidence": confidence, "lift": confidence / other_support}
    )
    return rules_df.filter(F.col("tag") != F.col("other_tag"))


def find_frequent_itemsets(
    df: DataFrame, tags_col: str, min_support: Fraction, sizes: range
) -> DataFrame:
    """Find every `tag_set` with a size in `sizes` and support of at least `min_support`.

    The result includes `set_size`, `count` and `support`. Itemsets are extended one tag at a time,
    pruning infrequent ones at each level. MLlib's FPGrowth has no itemset size limit, so a single
    frequent list of 40 tags would make it enumerate all 2^40 subsets.
    """
    baskets_df, total_rows = _count_baskets(df, tags_col)
    is_frequent = (
        F.col("count") * min_support.denominator >= total_rows * min_support.numerator
    )
    prefixes_df = baskets_df.withColumn("tag_set", F.lit(None).cast("string"))
    itemset_dfs = []
    for size in range(1, sizes.stop):
        candidates_df = prefixes_df.select(
            "*", F.posexplode("tags").alias("index", "tag")
        ).select(
            F.concat_ws(TAG_SEPARATOR, "tag_set", "tag").alias("tag_set"),
            F.slice("tags", F.col("index") + 2, F.size("tags")).alias("tags"),
            "count",
        )
        counts_df = candidates_df.groupBy("tag_set").agg(F.sum("count").alias("count"))
        frequent_df = materialize(counts_df.filter(is_frequent))
        prefixes_df = candidates_df.join(
            frequent_df.select("tag_set"), "tag_set", "left_semi"
        )
        if size in sizes:
            itemset_dfs.append(
                frequent_df.select("tag_set", F.lit(size).alias("set_size"), "count")
            )
    return reduce(DataFrame.unionByName, itemset_dfs).withColumn(
        "support", F.col("count") / total_rows
    )
