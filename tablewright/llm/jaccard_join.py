"""Find near-duplicate documents by the Jaccard similarity of their word shingles.

Candidates come from an LSH forest (Bawa, Condie and Ganesan, WWW 2005). The search starts with
documents that share a full label in any tree. The similarities of the links found are used to
estimate how many were missed, and the required prefix is shortened until that estimate meets the
target recall. Each candidate pair is verified once, on its full shingle sets and within a task, so
the pairs are never materialized as a table. In a large cluster of near-duplicates, documents close
to the centroid are verified only against the centroid; see `cliques`.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.batches import materialize_in_small_batches, text_udf
from tablewright.llm.cliques import find_cliques
from tablewright.llm.links import (
    fold_copies,
    resolve_duplicate_clusters,
    local_connected_components,
)
from tablewright.llm.minhash import LshForest, SortedTries, jaccard, shingle_sets
from tablewright.llm.selection import broadcast_if_small
from tablewright.operators.joins import null_safe_join
from tablewright.scratch import materialize, materialized

_MAX_TREES = 63
_DIGIT_BYTES = 2
_BLOCK_SHINGLES = 1 << 19
_SKETCH = pa.struct(
    {"digest": pa.binary(), "labels": pa.binary(), "shingles": pa.binary()}
)
_REPORT = "node bigint, links bigint, weakest double, root bigint"


def _sketch(forest: LshForest, words: int, with_shingles: bool) -> Column:
    """Compute `digest`, `labels` and optionally `shingles` for `text`; all null if it has no shingles."""

    def sketch_shingles(shingles: np.ndarray) -> tuple:
        if not len(shingles):
            return None, None, None
        packed = shingles.tobytes()
        return (
            xxhash.xxh3_128_digest(packed),
            forest.labels(shingles),
            packed * with_shingles,
        )

    def sketch_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [sketch_shingles(shingles) for shingles in shingle_sets(texts, words)],
            _SKETCH,
        )

    schema = "struct<digest: binary, labels: binary, shingles: binary>"
    return text_udf(lambda: sketch_batch, schema)(F.make_valid_utf8("text")).alias(
        "sketch"
    )


def _explode_trees(sketches: DataFrame, forest: LshForest) -> DataFrame:
    return sketches.withColumn(
        "tree", F.explode(F.sequence(F.lit(0), F.lit(forest.trees - 1)))
    )


def _bucket_key(forest: LshForest, prefix: int) -> Column:
    """Hash a row's `tree` and the first `prefix` digits of its label into an LSH bucket key."""
    start = F.col("tree") * forest.depth * _DIGIT_BYTES + 1
    return F.xxhash64("tree", F.substring("labels", start, prefix * _DIGIT_BYTES))


@materialized
def _filter_candidate_nodes(
    sketches: DataFrame, members: DataFrame, forest: LshForest, prefix: int
) -> DataFrame:
    """Return the nodes that share `prefix` digits with another. Only these need shingles stored."""
    bucketed = _explode_trees(sketches.filter(F.isnotnull("digest")), forest)
    bucketed = bucketed.select(
        "id", "digest", _bucket_key(forest, prefix).alias("branch")
    )
    has_multiple_digests = (
        F.min(F.xxhash64("digest")) != F.max(F.xxhash64("digest"))
    ).alias("forks")
    shared_buckets = (
        bucketed.groupBy("branch").agg(has_multiple_digests).filter("forks")
    )
    candidate_ids = (
        null_safe_join(bucketed, shared_buckets, ["branch"], "left_semi")
        .select("id")
        .distinct()
    )
    return members.filter("id = node").join(candidate_ids, "id", "left_semi")


def _build_neighbourhoods(
    nodes: DataFrame, forest: LshForest, prefix: int, longer: int | None
) -> DataFrame:
    """Pair each `node` with every `leader` of its LSH buckets and a bitmask of those buckets' `trees`.

    A leader is a bucket's representative node. Near-duplicates usually share a leader across all
    trees, so their shingles are shuffled once rather than once per tree. Buckets that contain only
    a single bucket of the already searched `longer` prefix are skipped.
    """
    bucketed = _explode_trees(nodes, forest).withColumn(
        "branch", _bucket_key(forest, prefix)
    )
    child_key = _bucket_key(forest, longer) if longer else F.col("node")
    buckets = bucketed.groupBy("branch").agg(
        F.min_by("node", F.xxhash64("node")).alias("leader"),
        (F.min(child_key) != F.max(child_key)).alias("forks"),
    )
    with_leaders = null_safe_join(
        bucketed, buckets.filter("forks"), ["branch"], "inner"
    )
    return with_leaders.groupBy("leader", "node", "size").agg(
        F.expr("bit_or(1L << tree) AS trees")
    )


def _block_counts(neighbourhoods: DataFrame, block_nodes: int) -> DataFrame:
    """Return the largest clique (`core`) per `leader` and the block counts `inside` and `outside` it."""

    def count_blocks(num_nodes: Column, num_shingles: Column) -> Column:
        return F.least(
            F.ceil(F.greatest(num_nodes / block_nodes, num_shingles / _BLOCK_SHINGLES)),
            num_nodes,
        )

    clique_sizes = neighbourhoods.groupBy("leader", "clique").agg(
        F.count("*").alias("nodes"), F.sum("size").alias("shingles")
    )
    core = F.max(F.when(F.isnotnull("clique"), F.struct("nodes", "shingles", "clique")))
    core_nodes = F.zeroifnull(core["nodes"])
    core_shingles = F.zeroifnull(core["shingles"])
    return clique_sizes.groupBy("leader").agg(
        core["clique"].alias("core"),
        count_blocks(core_nodes, core_shingles).alias("inside"),
        count_blocks(
            F.sum("nodes") - core_nodes, F.sum("shingles") - core_shingles
        ).alias("outside"),
    )


def _build_tiles(
    neighbourhoods: DataFrame, nodes: DataFrame, block_nodes: int
) -> DataFrame:
    """Split large neighbourhoods into blocks and list the nodes of each block pair (`low`, `high`).

    A neighbourhood's largest clique occupies the last blocks, which are not paired with each other.
    """
    block_counts = _block_counts(neighbourhoods, block_nodes).filter("outside > 0")
    joined = null_safe_join(neighbourhoods, block_counts, ["leader"], "inner").join(
        nodes, "node"
    )
    core_blocks = F.col("inside")
    other_blocks = F.col("outside")
    node_hash = F.xxhash64("node", "leader")
    in_core = F.col("clique") == F.col("core")
    block = F.when(in_core, other_blocks + F.pmod(node_hash, core_blocks)).otherwise(
        F.pmod(node_hash, other_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(in_core, other_blocks).otherwise(other_blocks + core_blocks) - 1,
    )
    return joined.select(
        "*", block.alias("block"), F.explode(paired_blocks).alias("other")
    ).select(
        "leader",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        F.coalesce("clique", "node").alias("clique"),
        *("block", "node", "copies", "trees", "labels", "shingles"),
    )


def _find_candidate_pairs(
    tile: pa.Table, forest: LshForest, prefix: int, longer: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the candidate pairs this tile must verify.

    A pair qualifies if it collides at `prefix` but not at `longer`, and its first shared bucket
    belongs to this tile's leader. Pairs within a clique are skipped, as they are already counted.
    """
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    block = tile["block"].to_numpy()
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    tries = SortedTries(forest, tile["labels"].to_pylist())
    collisions = tries.meetings(prefix, left, right)
    owned_by_leader = (
        tile["trees"].to_numpy()[left, None] >> collisions.argmax(axis=2) & 1 == 1
    )
    is_candidate = (
        collisions.any(axis=2)
        & owned_by_leader
        & ((left[:, None] < right) | (low != high))
    )
    cliques = tile["clique"].to_numpy()
    is_candidate &= cliques[left, None] != cliques[right]
    if longer:
        is_candidate &= ~tries.meetings(longer, left, right).any(axis=2)
    row_indices, col_indices = np.nonzero(is_candidate)
    return left[row_indices], right[col_indices]


def _verified(
    tiles: DataFrame,
    forest: LshForest,
    prefix: int,
    longer: int | None,
    threshold: float,
) -> DataFrame:
    """Verify candidates and return `links`, `weakest` similarity and `root` per tile and linked `node`."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        nodes, first_indices = np.unique(tile["node"].to_numpy(), return_index=True)
        tile = tile.take(first_indices)
        left, right = _find_candidate_pairs(tile, forest, prefix, longer)
        link_counts = np.zeros(len(nodes), np.int64)
        min_similarity = np.ones(len(nodes))
        if len(left):
            sets = [
                np.frombuffer(packed, np.uint64)
                for packed in tile["shingles"].to_pylist()
            ]
            similarity = jaccard(sets, left, right)
            is_similar = similarity >= threshold
            left = left[is_similar]
            right = right[is_similar]
            copies = tile["copies"].to_numpy()
            for src, dst in ((left, right), (right, left)):
                np.add.at(link_counts, src, copies[dst])
                np.minimum.at(min_similarity, src, similarity[is_similar])
        roots = nodes[local_connected_components(len(nodes), left, right)]
        report = {
            "node": nodes,
            "links": link_counts,
            "weakest": min_similarity,
            "root": roots,
        }
        return pa.table(
            {name: values[link_counts > 0] for name, values in report.items()}
        )

    return tiles.groupBy("leader", "low", "high").applyInArrow(verify_tile, _REPORT)


def _prefix_for_recall(
    reports: DataFrame,
    forest: LshForest,
    searched_prefix: int,
    threshold: float,
    recall: float,
) -> int:
    """Estimate the longest prefix that achieves `recall`, from links found down to `searched_prefix`.

    The estimate is conservative. Each node contributes its lowest-similarity link, weighted by the
    inverse probability of finding it, and one pseudo-observation is added at exactly the threshold.
    """
    min_prefix = forest.sufficient_prefix(threshold, recall)
    prefixes = range(searched_prefix, min_prefix, -1)
    if not prefixes:
        return min_prefix
    min_similarity = F.col("weakest")
    weight = 1 / (1 - forest.miss_rate(min_similarity, searched_prefix))
    miss_exprs = (
        F.sum(weight * forest.miss_rate(min_similarity, prefix)) for prefix in prefixes
    )
    by_node = reports.groupBy("node").agg(F.min(min_similarity).alias("weakest"))
    total, *expected_misses = (
        value or 0 for value in by_node.agg(F.sum(weight), *miss_exprs).first()
    )
    for prefix, misses in zip(prefixes, expected_misses):
        if (misses + forest.miss_rate(threshold, prefix)) / (total + 1) <= 1 - recall:
            return prefix
    return min_prefix


@materialized
def jaccard_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    words: int = 5,
    recall: float = 0.999999,
    trees: int = 36,
    depth: int = 8,
    block_nodes: int = 512,
) -> DataFrame:
    """Link documents whose shingles of `words` words have Jaccard similarity of at least `threshold`.

    For each `doc_id`, returns `n_links` (the number of linked documents), `class_id` (the smallest
    id in its connected component) and `kept` (whether that id is its own).

    Case and whitespace are normalized. A text with fewer than `words` words is a single shingle,
    and a null or blank text has no links. The threshold is inclusive. For duplicate ids, the row
    whose shingle set has the smallest hash is used. Rows with a null id are dropped.

    Identical sets are deduplicated before comparison. In a cluster of more than `block_nodes`
    distinct near-duplicates, links among those within half the maximum distance of the centroid
    are counted in linear time. The rest are compared with the whole cluster, in blocks of
    `block_nodes` nodes, two blocks per task.
    """
    if trees > _MAX_TREES:
        raise ValueError(f"A forest has {_MAX_TREES} trees at most.")
    forest = LshForest(trees, depth)
    min_prefix = forest.sufficient_prefix(threshold, recall)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text")
    sketched = docs.select("id", _sketch(forest, words, with_shingles=False))
    sketches = materialize_in_small_batches(sketched.select("id", "sketch.*"))
    members = fold_copies(sketches)

    candidates = docs.join(
        broadcast_if_small(
            _filter_candidate_nodes(sketches, members, forest, min_prefix)
        ),
        "id",
    )
    candidates = candidates.select(
        "node", "copies", "digest", _sketch(forest, words, with_shingles=True)
    )
    digest_matches = F.col("digest") == F.col("sketch.digest")
    num_shingles = F.when(
        digest_matches, F.shiftright(F.length("sketch.shingles"), 3)
    ).alias("size")
    nodes = candidates.select(
        "node", "copies", num_shingles, "sketch.labels", "sketch.shingles"
    )
    nodes = materialize_in_small_batches(nodes).filter(F.isnotnull("size"))

    initial_neighbourhoods = materialize(
        _build_neighbourhoods(nodes, forest, depth, None)
    )
    cliques = find_cliques(initial_neighbourhoods, nodes, threshold, block_nodes)

    def find_links(
        neighbourhoods: DataFrame, prefix: int, longer: int | None
    ) -> DataFrame:
        tiles = _build_tiles(
            neighbourhoods.join(cliques, "node", "left"), nodes, block_nodes
        )
        return materialize(_verified(tiles, forest, prefix, longer, threshold))

    reports = find_links(initial_neighbourhoods, depth, None)
    while (
        prefix := _prefix_for_recall(reports, forest, depth, threshold, recall)
    ) < depth:
        wider_neighbourhoods = materialize(
            _build_neighbourhoods(nodes, forest, prefix, depth)
        )
        reports = reports.union(find_links(wider_neighbourhoods, prefix, depth))
        depth = prefix
    reports = reports.drop("weakest").unionByName(
        cliques.withColumnRenamed("clique", "root")
    )
    return resolve_duplicate_clusters(members, reports).withColumnRenamed(
        "id", "doc_id"
    )
