"""Filter and deduplicate documents while shuffling as little text as possible."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.literals import quoted
from tablewright.operators.ranking import top_k_per_group
from tablewright.scratch import materialize

_BROADCAST_ROWS = 250_000
_BITMAP_WORDS = 1 << 20


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_{prefix}{suffix}") not in existing
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count the rows of a narrow, materialized DataFrame and add a broadcast hint if it is small.

    Adaptive query execution would only choose a broadcast after shuffling the text on the other
    side of the join.
    """
    return F.broadcast(df) if df.count() <= _BROADCAST_ROWS else df


def prefilter_by_bitmap(
    docs: DataFrame, keys_df: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Return rows whose `key` is in `keys_df`, plus some false positives, without shuffling `docs`.

    The keys are hashed into a fixed-size bitmap of 2^26 bits, which is broadcast. The false
    positive rate grows with the number of keys.
    """
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 6), F.lit(_BITMAP_WORDS))
    bit_mask = F.expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")
    index_col = unique_column_name(docs, "index")
    bits_col = unique_column_name(docs, "bits")
    keys_df = keys_df.select(F.col(key).cast(docs.schema[key].dataType))
    bitmap = keys_df.groupBy(word_index.alias(index_col)).agg(
        F.bit_or(bit_mask).alias(bits_col)
    )
    is_set = (word_index == F.col(index_col)) & (
        bit_mask.bitwiseAND(F.col(bits_col)) != 0
    )
    return docs.join(F.broadcast(bitmap), is_set, "left_semi")


def _find_duplicate_ids(docs: DataFrame) -> DataFrame:
    id_counts = docs.filter(F.isnotnull("doc_id")).groupBy("doc_id").count()
    return materialize(id_counts.filter("count > 1").select("doc_id"))


def with_text_id(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and a `text_id` that never maps to two different texts.

    `text_id` equals `doc_id` for rows with the maximum text for that id, and is null otherwise.
    """
    docs = docs.select("doc_id", "text")
    duplicate_ids = _find_duplicate_ids(docs)
    if duplicate_ids.isEmpty():
        return docs.withColumn("text_id", F.col("doc_id"))
    duplicate_groups = docs.join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_semi"
    ).groupBy("doc_id")
    max_text_hashes = materialize(
        duplicate_groups.agg(F.sha2(F.max("text"), 256).alias("greatest"))
    )
    is_canonical = F.isnull("greatest") | (F.col("greatest") == F.sha2("text", 256))
    joined = docs.join(broadcast_if_small(max_text_hashes), "doc_id", "left")
    return joined.select(
        "doc_id", "text", F.when(is_canonical, F.col("doc_id")).alias("text_id")
    )


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop the documents that `decisions` marks as not `kept`.

    Rows sharing a `doc_id` are deduplicated to the one with the longest `text`, with ties broken by
    `text` descending. Rows with a null id are always kept.
    """
    dropped_ids = decisions.filter(~F.col("kept")).select("doc_id")
    duplicate_ids = _find_duplicate_ids(docs)
    excluded_ids = materialize(dropped_ids.union(duplicate_ids))
    result = docs.join(broadcast_if_small(excluded_ids), "doc_id", "left_anti")
    if not duplicate_ids.isEmpty():
        duplicates = docs.join(
            duplicate_ids.subtract(dropped_ids), "doc_id", "left_semi"
        )
        order_by = [F.length("text").desc(), F.desc("text")]
        rank_col = unique_column_name(docs, "rank")
        result = result.union(
            top_k_per_group(duplicates, ["doc_id"], order_by, 1, rank_col).drop(
                rank_col
            )
        )
    return result.select(*map(quoted, docs.columns))
