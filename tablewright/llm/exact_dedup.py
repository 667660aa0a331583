"""Find exact duplicate texts, ignoring whitespace, by progressively filtering candidates.

Documents are grouped by length, then by prefix hash. Only those that match another document on both
are read again and hashed in full. The text itself is never shuffled.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.selection import prefilter_by_bitmap
from tablewright.operators.joins import null_safe_join
from tablewright.scratch import materialize, materialized

_WHITE_SPACE = " \t\n\v\f\r"


def to_normalized_bytes(text: Column | str) -> Column:
    """Return the UTF-8 bytes of `text` with ASCII whitespace removed. Null is treated as empty."""
    filled = F.coalesce(text, F.lit(""))
    normalized = reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), _WHITE_SPACE, filled
    )
    return normalized.cast("binary")


def _keep_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose `keys` occur more than once."""
    duplicate_keys = df.groupBy(*keys).count().filter("count > 1").drop("count")
    return null_safe_join(df, duplicate_keys, keys, "left_semi")


@materialized
def exact_copies(docs: DataFrame, prefix_bytes: int = 256) -> DataFrame:
    """Return the canonical `keep_id`, duplicate `group_size` and `kept` flag for each `doc_id`.

    Texts are compared by `to_normalized_bytes`, so null, empty and blank texts form one group.
    The text with the most characters is kept, with ties broken by smallest id. Rows that share an
    id are treated as one document with their longest text, and rows with a null id are dropped.
    """
    docs = docs.filter(F.isnotnull("doc_id")).select(
        "doc_id",
        F.coalesce(F.length("text"), F.lit(0)).alias("characters"),
        to_normalized_bytes("text").alias("content"),
    )
    prefix_hash = F.xxhash64(F.substring("content", 1, prefix_bytes)).alias("prefix")
    length = F.length("content").alias("length")
    fingerprints = materialize(docs.select("doc_id", length, prefix_hash))
    candidates = materialize(
        _keep_duplicate_keys(
            _keep_duplicate_keys(fingerprints, "length"), "length", "prefix"
        )
    )

    digest = F.unhex(F.sha2("content", 256)).alias("digest")
    hashed = prefilter_by_bitmap(docs, candidates).select(
        "doc_id", "characters", digest
    )
    longest_per_id = hashed.groupBy("doc_id").agg(
        F.max(F.struct("characters", "digest")).alias("row")
    )
    hashed = materialize(longest_per_id.select("doc_id", "row.*"))
    groups = hashed.groupBy("digest").agg(
        F.min_by("doc_id", F.struct(F.negative("characters"), "doc_id")).alias(
            "keep_id"
        ),
        F.count("*").alias("group_size"),
    )
    duplicates = null_safe_join(
        hashed, groups.filter("group_size > 1"), ["digest"], "inner"
    )

    keep_id = F.coalesce("keep_id", "doc_id")
    docs_with_groups = (
        fingerprints.select("doc_id").distinct().join(duplicates, "doc_id", "left")
    )
    return docs_with_groups.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
    )
