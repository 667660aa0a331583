"""Find cliques of near-duplicate shingle sets without pairwise comparisons.

Jaccard distance obeys the triangle inequality, so the sets within half the maximum distance of a
centroid form a clique, whose link count follows from its size. Any set is a valid centroid; a
majority vote over the shingles of a few near-duplicates approximates their common source text.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.batches import materialize_in_small_batches
from tablewright.operators.joins import null_safe_join
from tablewright.operators.ranking import top_k_per_group
from tablewright.scratch import materialize, materialized

_CENTROID_SAMPLE_SIZE = 15
# Prevents floating-point error from wrongly admitting a set to a clique.
_FLOAT_TOLERANCE = 1e-9


def _compute_majority_centroid(key: tuple, voters: pa.Table) -> pa.Table:
    all_shingles = np.frombuffer(b"".join(voters["shingles"].to_pylist()), np.uint64)
    shingles, counts = np.unique(all_shingles, return_counts=True)
    centroid = shingles[2 * counts > voters.num_rows]
    return pa.table({"leader": [key[0].as_py()], "centre": [centroid.tobytes()]})


def _compute_centroid_similarities(sets: pa.Array, centres: pa.Array) -> pa.Array:
    def jaccard_similarity(*packed: bytes) -> float:
        left, right = (np.frombuffer(shingles, np.uint64) for shingles in packed)
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return overlap / (len(left) + len(right) - overlap)

    return pa.array(
        map(jaccard_similarity, sets.to_pylist(), centres.to_pylist()), pa.float64()
    )


@materialized
def find_cliques(
    neighbourhoods: DataFrame, nodes: DataFrame, threshold: float, crowd_nodes: int
) -> DataFrame:
    """Return each clique member's `node`, `clique` and count of `links` to other members' documents.

    `neighbourhoods` lists nodes by `leader`, and `nodes` provides their `copies` and `shingles`.
    Each node is compared once, with the centroid of its largest neighbourhood, provided that has
    more than `crowd_nodes` nodes. The clique id is its smallest node id. Which cliques are found
    only affects how many pairs are left to verify.
    """
    sizes = neighbourhoods.groupBy("leader").count()
    large_groups = materialize(sizes.filter(F.col("count") > crowd_nodes))
    if large_groups.isEmpty():
        return nodes.sparkSession.range(0).selectExpr(
            "id AS node", "id AS links", "id AS clique"
        )
    largest_group = F.max_by("leader", F.struct("count", "leader")).alias("leader")
    candidates = (
        null_safe_join(neighbourhoods, large_groups, ["leader"], "inner")
        .groupBy("node")
        .agg(largest_group)
    )
    candidates = materialize(
        candidates.withColumn("draw", F.xxhash64("node", "leader"))
    )

    samples = top_k_per_group(
        candidates, ["leader"], ["draw"], _CENTROID_SAMPLE_SIZE, "rank"
    ).join(nodes, "node")
    samples = samples.select("leader", "shingles").distinct().groupBy("leader")
    centroids = materialize(
        samples.applyInArrow(_compute_majority_centroid, "leader bigint, centre binary")
    )

    similarity = F.arrow_udf(_compute_centroid_similarities, "double")(
        "shingles", "centre"
    ).alias("similarity")
    scored = null_safe_join(
        candidates.join(nodes, "node"), centroids, ["leader"], "inner"
    )
    scored = materialize_in_small_batches(
        scored.select("leader", "node", "copies", similarity)
    )
    members = scored.filter(
        F.col("similarity") >= (1 + threshold) / 2 + _FLOAT_TOLERANCE
    ).distinct()
    cliques = members.groupBy("leader").agg(
        F.min("node").alias("clique"), F.sum("copies").alias("documents")
    )
    link_count = (F.col("documents") - F.col("copies")).alias("links")
    return null_safe_join(members, cliques, ["leader"], "inner").select(
        "node", link_count, "clique"
    )
