"""Exact set similarity joins and edit distance matching without an all-pairs comparison."""

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.literals import collection_literal
from tablewright.operators.columns import with_columns_no_inline
from tablewright.operators.joins import null_safe_join
from tablewright.operators.partitioning import with_group_aggregates
from tablewright.scratch import checkpoint, materialize

# Number of tokens in a join signature, by the size of the smaller set. Few unrelated sets
# share three rare tokens, but a large set would generate too many triples.
_SIGNATURE_WIDTH_BY_SET_SIZE = {(1, 40): 3, (41, 200): 2, (201, 2**31 - 1): 1}
_NUM_COUNTERS = 1 << 16
_COPIES_PER_PART = 128
_SETS_PER_PART = 256

# Number of characters around a wildcard that are left unhashed.
_CHUNK_SIZE = 64


def _ceil_fraction(size: Column, fraction: Fraction) -> Column:
    """Return `ceil(size * fraction)`, with no rounding error when the product is an integer."""
    return F.ceil(size * fraction.numerator / fraction.denominator).cast("int")


def _sort_tokens_by_frequency(sets_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each set's `size` and its token hashes, `ordered` by ascending frequency.

    Any global token order yields the same pairs; this one yields few false positives. Frequencies
    can therefore be approximate, so a fixed number of hashed counters replaces a join.
    """

    def get_counter_index(token: Column) -> Column:
        return F.pmod(token, _NUM_COUNTERS).cast("int")

    token_hashes = F.transform("words", lambda token: F.xxhash64(*keys, token))
    tokens_df = sets_df.select(F.explode(token_hashes).alias("word"))
    nonzero_counters = (
        tokens_df.groupBy(get_counter_index(F.col("word"))).count().toArrow()
    )
    counts = np.zeros(_NUM_COUNTERS, dtype=np.int64)
    counts[nonzero_counters[0]] = nonzero_counters[1]
    frequencies = collection_literal(counts.tolist(), "array<bigint>")

    tokens_with_freq = F.transform(
        token_hashes,
        lambda token: F.struct(
            frequencies[get_counter_index(token)], token.alias("word")
        ),
    )
    # Pad every set with the same dummy tokens so that even the smallest can form a triple.
    padding = F.array_repeat(
        F.lit(0).cast("bigint"), max(_SIGNATURE_WIDTH_BY_SET_SIZE.values()) - 1
    )
    sorted_tokens = F.concat(F.sort_array(tokens_with_freq)["word"], padding)
    return sets_df.select(
        "set", F.size("words").alias("size"), sorted_tokens.alias("ordered")
    )


def _generate_prefix_signatures(
    sets_df: DataFrame, min_overlap_ratio: Fraction, width: int
) -> DataFrame:
    """Hash every token combination that could be the `width` rarest a set shares with a match.

    A match contains at least `min_overlap_ratio` of the set's tokens, which limits how many can
    be skipped. `reach` is the upper bound on the overlap, given that combination.
    """
    max_skipped = F.col("size") - _ceil_fraction(F.col("size"), min_overlap_ratio)
    combinations_df, next_index = sets_df, F.lit(0)
    for step in range(width):
        combinations_df = combinations_df.withColumn(
            f"at_{step}", F.explode(F.sequence(next_index, max_skipped + step))
        )
        next_index = F.col(f"at_{step}") + 1
    signature = F.xxhash64(*(F.get("ordered", f"at_{step}") for step in range(width)))
    max_overlap = F.col("size") - next_index + width
    return combinations_df.select(
        signature.alias("signature"), "set", "size", max_overlap.alias("reach")
    )


def _salted_signature_join(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join on `signature`, salting hot signatures so that each key has one salt from each side.

    Adaptive query execution sees only the join's small input, not its much larger output, so the
    partition count is also set explicitly.
    """
    salt_counts_df = right_df.groupBy("signature").agg(
        F.ceil(F.count("*") / _SETS_PER_PART).alias("parts")
    )
    hot_keys_df = materialize(salt_counts_df.filter(F.col("parts") > 1))
    num_salts = F.coalesce("parts", F.lit(1))
    join_keys = ["signature", "part_a", "part_b"]
    num_partitions = int(left_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salts(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            null_safe_join(df, hot_keys_df, ["signature"])
            .withColumn(f"part_{side}", F.pmod(F.xxhash64(f"set_{side}"), num_salts))
            .withColumn(
                f"part_{other_side}", F.explode(F.sequence(F.lit(0), num_salts - 1))
            )
            .drop("parts")
            .repartition(num_partitions, *join_keys)
        )

    return (
        add_salts(left_df, "a", "b")
        .hint("merge")
        .join(add_salts(right_df, "b", "a"), join_keys)
    )


def _generate_candidate_pairs(
    sorted_sets_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return a superset of the similar pairs (`set_a`, `set_b`) by prefix and position filters."""
    size = F.col("size")
    smaller_set_ratio = 2 * threshold / (1 + threshold)
    combined_size_ratio = threshold / (1 + threshold)
    smaller_signatures, larger_signatures = [], []
    for (min_size, max_size), width in _SIGNATURE_WIDTH_BY_SET_SIZE.items():
        size_filter = (size >= min_size) & (_ceil_fraction(size, threshold) <= max_size)
        smaller_signatures.append(
            _generate_prefix_signatures(
                sorted_sets_df.filter(size.between(min_size, max_size)),
                smaller_set_ratio,
                width,
            )
        )
        larger_signatures.append(
            _generate_prefix_signatures(
                sorted_sets_df.filter(size_filter), threshold, width
            )
        )
    left_df = reduce(DataFrame.union, smaller_signatures).toDF(
        "signature", "set_a", "size_a", "reach_a"
    )
    right_df = reduce(DataFrame.union, larger_signatures).toDF(
        "signature", "set_b", "size_b", "reach_b"
    )
    joined_df = _salted_signature_join(left_df, right_df)
    is_ordered = F.array("size_a", "set_a") < F.array("size_b", "set_b")
    min_overlap = _ceil_fraction(F.col("size_a") + F.col("size_b"), combined_size_ratio)
    candidates_df = joined_df.filter(
        is_ordered & (F.least("reach_a", "reach_b") >= min_overlap)
    )
    return candidates_df.select("set_a", "set_b").distinct()


def _join_pair_side(
    pairs_df: DataFrame, lookup_df: DataFrame, side: str, *keys: str
) -> DataFrame:
    """Join `lookup_df` to side `a` or `b` of the pairs, adding that suffix to its columns."""
    suffixed_df = lookup_df.toDF(*(f"{name}_{side}" for name in lookup_df.columns))
    return null_safe_join(
        pairs_df, suffixed_df, [f"{key}_{side}" for key in keys], "inner"
    )


def _verified(
    candidates_df: DataFrame,
    sets_df: DataFrame,
    keys: Sequence[str],
    threshold: Fraction,
) -> DataFrame:
    """Return the candidate pairs that meet the Jaccard `threshold`, in both directions.

    The output columns are `set_a`, `set_b`, `parts_b` and `similarity`.
    """
    for side in "ab":
        candidates_df = _join_pair_side(candidates_df, sets_df, side, "set")
    for key in keys:
        candidates_df = candidates_df.filter(F.col(f"{key}_a") == F.col(f"{key}_b"))
    overlap_expr = F.size(F.array_intersect("words_a", "words_b"))
    overlap = F.col("shared")
    union_size = F.size("words_a") + F.size("words_b") - overlap
    symmetric_pairs = F.stack(
        F.lit(2), "set_a", "set_b", "parts_b", "set_b", "set_a", "parts_a"
    )
    return (
        with_columns_no_inline(candidates_df, {"shared": overlap_expr})
        .filter(overlap >= _ceil_fraction(union_size, threshold))
        .select(
            symmetric_pairs.alias("set_a", "set_b", "parts_b"),
            (overlap / union_size).alias("similarity"),
        )
    )


def _expand_to_row_pairs(
    set_pairs_df: DataFrame, members_df: DataFrame, id_col: str
) -> DataFrame:
    """Expand set pairs into row pairs, salting the join for sets shared by many rows."""
    salted_df = members_df.withColumn("part", F.pmod(F.xxhash64(id_col), "parts")).drop(
        "parts"
    )
    pairs_df = set_pairs_df.withColumn(
        "part_b", F.explode(F.sequence(F.lit(0), F.col("parts_b") - 1))
    )
    pairs_df = _join_pair_side(
        _join_pair_side(pairs_df, salted_df, "a", "set"), salted_df, "b", "set", "part"
    )
    unique_pairs_df = pairs_df.filter(F.col(f"{id_col}_a") < F.col(f"{id_col}_b"))
    return unique_pairs_df.drop("set_a", "set_b", "part_a", "part_b", "parts_b")


def find_similar_pairs(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    tokens_col: str,
    threshold: Fraction,
) -> DataFrame:
    """Find all row pairs with equal `keys` whose token sets meet a Jaccard `threshold`.

    Returns the `similarity` and both rows' other columns, suffixed `_a` for the lower numeric
    `id_col` and `_b` for the higher. Rows with no tokens or a null key never match.
    Identical sets are deduplicated before the search.
    """
    valid_df = df.dropna(subset=list(keys)) if keys else df
    token_set = F.sort_array(F.array_distinct(tokens_col))
    rows_df = checkpoint(
        valid_df.withColumn(tokens_col, token_set).withColumnRenamed(
            tokens_col, "words"
        )
    )
    set_aggs = {"set": F.min(id_col), "copies": F.count("*")}
    rows_df = with_group_aggregates(
        rows_df.filter(F.size("words") > 0), [*keys, "words"], set_aggs
    )
    rows_df = checkpoint(
        rows_df.withColumn("parts", F.ceil(F.col("copies") / _COPIES_PER_PART))
    )
    sets_df = rows_df.filter(F.col(id_col) == F.col("set")).select(
        *keys, "words", *set_aggs, "parts"
    )

    candidates_df = _generate_candidate_pairs(
        checkpoint(_sort_tokens_by_frequency(sets_df, keys)), threshold
    )
    self_pairs_df = sets_df.filter(F.col("copies") > 1).select(
        "set", "set", "parts", F.lit(1.0)
    )
    set_pairs_df = _verified(candidates_df, sets_df, keys, threshold).union(
        self_pairs_df
    )
    return _expand_to_row_pairs(
        set_pairs_df, rows_df.drop(*keys, "words", "copies"), id_col
    )


def explode_one_edit_keys(df: DataFrame, text_col: str) -> DataFrame:
    """Emit one row per blocking `key`, such that strings within edit distance 1 share a key.

    A key is the string with a wildcard replacing one character or inserted between two. Strings
    must not contain `*`. In long strings, everything outside the wildcard's chunk is hashed,
    which keeps the total key size linear in the string length.
    """
    text = F.col(text_col)
    start = F.col("_start")
    offset = F.col("_offset")

    def hash_nonempty(segment: Column) -> Column:
        return F.when(segment == "", "").otherwise(F.md5(segment))

    chunks_df = df.withColumn(
        "_start",
        F.explode(F.sequence(F.lit(0), F.length(text_col), F.lit(_CHUNK_SIZE))),
    ).withColumn("_replaced", F.explode(F.lit([0, 1])))
    chunk_length = F.col("_replaced") + (_CHUNK_SIZE - 1)
    segments = {
        "_before": hash_nonempty(F.left(text, start)),
        "_chunk": F.substr(text, start + 1, chunk_length),
        "_after": hash_nonempty(F.substr(text, start + chunk_length + 1)),
    }
    last_offset = F.length("_chunk") - F.col("_replaced")
    offsets_df = (
        chunks_df.withColumns(segments)
        .filter(last_offset >= 0)
        .withColumn("_offset", F.explode(F.sequence(F.lit(0), last_offset)))
    )
    chunk_suffix = F.substr("_chunk", offset + F.col("_replaced") + 1)
    key = F.concat_ws("*", "_before", F.left("_chunk", offset), chunk_suffix, "_after")
    return offsets_df.select(*df.columns, key.alias("key"))
