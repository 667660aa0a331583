"""Connected components of nodes that are linked, directly or transitively, by shared keys.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020), applied to keys rather than edges to avoid generating node pairs.
"""

from itertools import count

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.joins import null_safe_join
from tablewright.operators.partitioning import has_at_most_rows, max_group_rows
from tablewright.scratch import materialize, materialized

# Row limit for single-task union-find in Python, even if the group size limit is higher.
_MAX_UNION_FIND_ROWS = 200_000


def _assign_key_leaders(members: DataFrame, seed: int) -> DataFrame:
    """For each key shared by multiple nodes, pair its nodes with a representative `leader` node."""
    leaders = members.groupBy("key").agg(
        F.min_by("node", F.xxhash64("node", F.lit(seed))).alias("leader"),
        (F.min("node") != F.max("node")).alias("links"),
    )
    linked = null_safe_join(members, leaders.where("links"), ["key"], "inner")
    return linked.select("node", "leader").distinct()


def _merge_with_union_find(members: DataFrame) -> DataFrame:
    """Find connected components with union-find. `members` must fit in a single task."""

    def find_components(pdf: pd.DataFrame) -> pd.DataFrame:
        parent = {node: node for node in pdf["node"].tolist()}

        def find_root(node: int) -> int:
            while parent[node] != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        min_node_per_key = pdf.groupby("key")["node"].transform("min")
        for node, min_node in zip(pdf["node"].tolist(), min_node_per_key.tolist()):
            parent[find_root(node)] = find_root(min_node)
        return pd.DataFrame(
            {"node": list(parent), "group": [find_root(node) for node in parent]}
        )

    return members.groupBy().applyInPandas(find_components, "node bigint, group bigint")


@materialized
def linked_groups(members: DataFrame) -> DataFrame:
    """Return the connected component (`group`) of every node that shares a key with another.

    `members` has a bigint `node` and a `key`. A component is identified by one of its nodes. Each
    iteration relabels every node to the first, in a pseudo-random order, of those it shares a key
    with. This contracts a constant fraction of the nodes, so even a long chain takes a logarithmic
    number of iterations, and finished components drop out. Once few rows remain, a single task
    finishes them with union-find, which avoids a long tail of tiny iterations.
    """
    label_mappings = []
    for iteration in count():
        # Use each ordering twice: the second iteration merges a hub with all of its neighbours.
        seed = iteration // 2
        node_leaders = materialize(_assign_key_leaders(members, seed))
        min_leader = F.min_by("leader", F.xxhash64("leader", F.lit(seed)))
        label_mappings.append(
            node_leaders.groupBy("node").agg(min_leader.alias("group"))
        )
        relabelled = null_safe_join(node_leaders, label_mappings[-1], ["node"])
        members = relabelled.select(
            F.col("group").alias("node"), F.col("leader").alias("key")
        )
        if has_at_most_rows(
            node_leaders,
            min(max_group_rows(node_leaders.sparkSession), _MAX_UNION_FIND_ROWS),
        ):
            break

    components = _merge_with_union_find(members)
    for mapping in reversed(label_mappings):
        final_labels = components.select(
            F.col("node").alias("group"), F.col("group").alias("final")
        )
        components = null_safe_join(mapping, final_labels, ["group"]).select(
            "node", F.coalesce("final", "group").alias("group")
        )
    return components
