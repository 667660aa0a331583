"""Cluster similar items from their links without materializing the pairs.

Exact duplicates are first collapsed into one `node`, identified by their smallest id. Each task
that finds links among a subset of nodes then emits, per node, the number of linked items and the
`root` of its connected component within that task.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.components import linked_groups
from tablewright.operators.joins import null_safe_join
from tablewright.scratch import materialized


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to `num_nodes` - 1 with the smallest node reachable via (`left`, `right`) edges."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots


@materialized
def fold_copies(items: DataFrame) -> DataFrame:
    """Group exact duplicates by `digest`, giving each `id` its `node` and number of `copies`.

    Items with a null digest have a null node. Rows with a null id are dropped, and duplicate ids
    are deduplicated by keeping the smallest digest.
    """
    items = (
        items.filter(F.isnotnull("id"))
        .groupBy("id")
        .agg(F.min("digest").alias("digest"))
    )
    hashed_items = items.filter(F.isnotnull("digest"))
    nodes = hashed_items.groupBy("digest").agg(
        F.min("id").alias("node"), F.count("*").alias("copies")
    )
    return null_safe_join(items, nodes, ["digest"])


def resolve_duplicate_clusters(
    members: DataFrame, local_components: DataFrame
) -> DataFrame:
    """Combine `fold_copies` output with materialized per-task `node`, `links` and `root` rows.

    Returns each `id`, its `n_links` to other items, the smallest id in its cluster as `class_id`,
    and a `kept` flag that is true for that smallest id. Exact duplicates are linked to each other.
    """
    components = linked_groups(
        local_components.select("node", F.col("root").alias("key"))
    )
    cluster_ids = components.groupBy("group").agg(F.min("node").alias("class_id"))
    link_counts = local_components.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = null_safe_join(components, cluster_ids, ["group"], "inner").join(
        link_counts, "node"
    )
    items = members.withColumn("node", F.coalesce("node", "id"))
    cluster_id = F.coalesce("class_id", "node")
    return null_safe_join(items, linked_nodes, ["node"]).select(
        "id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
            "n_links"
        ),
        cluster_id.alias("class_id"),
        (cluster_id == F.col("id")).alias("kept"),
    )
