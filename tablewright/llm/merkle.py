"""Merkle manifests: a root digest for a dataset and a compact inclusion proof for each row.

Each group's rows form the leaves of a tree, and the roots of those trees (subroots) form the leaves
of a top-level tree. Each level is a pivot: conditional aggregates spread a parent's children into
`fanout` slot columns. Hashing all the columns gives the parent, and a child's siblings are the
columns other than its own.

Trees are partitioned into tiles, subtrees of about a thousand nodes. All levels of a tile are
computed after a single shuffle of digests, so ten billion rows take four rounds for any grouping.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.literals import quoted
from tablewright.operators.joins import null_safe_join
from tablewright.operators.ranking import with_global_row_number
from tablewright.scratch import materialize

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_TILE_NODES = 1024
_DIGEST_CHARACTERS = 64
_PROOF_TYPE = "array<struct<before: string, after: string>>"
_MANIFEST_COLUMNS = ("doc_id", "position", "leaf", "subroot", "root", "proof")


def _digest(*parts: Column) -> Column:
    return F.sha2(F.concat_ws("", *parts), 256)


def leaf_digest(fields: Sequence[Column | str]) -> Column:
    """Return a row's SHA-256, encoding each field as `<byte length>:<text>`, or `-` if null."""
    columns = (
        F.col(quoted(field)) if isinstance(field, str) else field for field in fields
    )
    texts = (column.cast("string") for column in columns)
    length_prefixed = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    )
    return _digest(*(F.coalesce(field, F.lit("-")) for field in length_prefixed))


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a `leaf` digest and the sibling digests in its `proof`."""
    return F.aggregate(
        proof, leaf, lambda node, step: _digest(step.before, node, step.after)
    )


def proof_digest(proof: Column | str) -> Column:
    """Return the SHA-256 of the siblings in a `proof`, ordered leaf to root and left to right."""
    return _digest(F.transform(proof, lambda step: F.concat(step.before, step.after)))


def _child_slot_aggregates(slot: Column, fanout: int) -> list[Column]:
    """Return one aggregate per child slot that selects its `node`, or null if the slot is empty."""
    return [
        F.max(F.when(slot == slot_idx, F.col("node"))) for slot_idx in range(fanout)
    ]


def _parent_digest(slots: Sequence[Column], span: int) -> Column:
    """Hash the child `slots`, or pass the node through if its `span` already covers the tree."""
    return F.when(F.col("size") > span, _digest(*slots)).otherwise(slots[0])


def _compute_tile_roots(tiles: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Aggregate the nodes in `tiles` into their ancestors `levels` levels up."""
    for level in range(levels):
        node = _parent_digest(
            _child_slot_aggregates(F.col("index") % fanout, fanout), fanout**level
        )
        parent_idx = F.expr(f"index div {fanout}").alias("index")
        tiles = tiles.groupBy("tree", "tile", "size", parent_idx).agg(
            node.alias("node")
        )
    return tiles.selectExpr(
        "tree", "index", f"(size - 1) div {fanout**levels} + 1 AS size", "node"
    )


def _extend_proofs(tiles: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Replace each `node` with its ancestor `levels` levels up, recording the siblings in `proof`."""
    for level in range(levels):
        span = fanout**level
        slot_idx = F.expr(f"index div {span} % {fanout}")
        window = Window.partitionBy(
            "tree", "tile", F.expr(f"index div {span * fanout}")
        )
        pivot = {
            f"slot{n}": agg.over(window)
            for n, agg in enumerate(_child_slot_aggregates(slot_idx, fanout))
        }
        slots = [*map(F.col, pivot)]
        before = F.concat_ws(
            "", *(F.when(slot_idx > n, slot) for n, slot in enumerate(slots))
        )
        after = F.concat_ws(
            "", *(F.when(slot_idx < n, slot) for n, slot in enumerate(slots))
        )
        step = F.when(
            F.col("size") > span, F.struct(before.alias("before"), after.alias("after"))
        )
        level_cols = {f"step{level}": step, "node": _parent_digest(slots, span)}
        tiles = tiles.withColumns(pivot).withColumns(level_cols).drop(*pivot)
    step_cols = [f"step{level}" for level in range(levels)]
    return tiles.withColumn(
        "proof", F.array_compact(F.array(*step_cols).cast(_PROOF_TYPE))
    ).drop(*step_cols)


def _with_proofs(
    nodes: DataFrame, max_size: int, fanout: int, tile_nodes: int
) -> DataFrame:
    """Replace each `node` with the root of its `tree` and add its inclusion `proof`.

    `index` is the node's zero-based position among its tree's `size` nodes, with `size` <= `max_size`.
    """
    levels = 0
    while fanout**levels < min(max_size, tile_nodes):
        levels += 1
    tiles = nodes.withColumn("tile", F.expr(f"index div {fanout**levels}"))
    tiles = tiles.repartition("tree", "tile")
    lower_proofs = _extend_proofs(tiles, fanout, levels)
    if fanout**levels >= max_size:
        return lower_proofs.drop("tile")
    tile_roots = materialize(_compute_tile_roots(tiles, fanout, levels))
    upper = materialize(
        _with_proofs(
            tile_roots, math.ceil(max_size / fanout**levels), fanout, tile_nodes
        )
    )
    upper_proofs = upper.selectExpr("tree", "index AS tile", "node", "proof AS onward")
    joined = lower_proofs.drop("node").join(upper_proofs, ["tree", "tile"])
    return joined.withColumn("proof", F.concat("proof", "onward")).drop(
        "tile", "onward"
    )


def merkle_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    group_col: str = "lang",
    fanout: int = 2,
    keep: Sequence[str] = (),
    tile_nodes: int = _TILE_NODES,
) -> DataFrame:
    """Build a manifest with each row's `doc_id`, `position`, `leaf`, `subroot`, `root` and `proof`.

    `leaf` is the digest of `fields`. Leaves are sorted by `group_col`, `doc_id` and digest, nulls
    first, and given a one-based `position`. Null ids, duplicate ids and duplicate rows each get a
    leaf, and null is a separate group. Each run of `fanout` consecutive nodes (the last may be
    shorter) is hashed into a parent until one node remains. Each `proof` step holds the sibling
    digests `before` and `after` the row's node.

    Texts of any length are hashed at scan time. Only the `keep` columns are passed through, except
    those whose names collide with an output column. Empty input gives an empty manifest.
    `tile_nodes` controls partitioning and does not affect the result.
    """
    if fanout < 2 or tile_nodes < 2:
        raise ValueError("A parent and a tile must have room for two nodes at least.")
    passthrough_cols = [
        quoted(name) for name in keep if name.lower() not in _MANIFEST_COLUMNS
    ]
    hashed = docs.select(
        F.col(quoted(group_col)).alias("group"),
        "doc_id",
        leaf_digest(fields).alias("leaf"),
        F.struct("doc_id", *passthrough_cols).alias("own"),
    )
    sort_cols = ("group", "doc_id", "leaf")
    leaves = materialize(
        with_global_row_number(materialize(hashed), "position", *sort_cols)
    )
    # Each tree is identified by the position of its first leaf.
    tree_aggs = F.min("position").alias("tree"), F.count("*").alias("size")
    trees = materialize(leaves.groupBy("group").agg(*tree_aggs))
    num_trees, max_size = trees.select(
        F.count("*"), F.zeroifnull(F.max("size"))
    ).first()

    node_cols = {"index": F.col("position") - F.col("tree"), "node": F.col("leaf")}
    nodes = (
        null_safe_join(leaves, trees, ["group"], "inner")
        .withColumns(node_cols)
        .drop("group")
    )
    group_proofs = materialize(_with_proofs(nodes, max_size, fanout, tile_nodes))

    subroots = with_global_row_number(
        group_proofs.filter("index = 0").select("tree", "node"), "index", "tree"
    )
    top_nodes = subroots.selectExpr(
        "tree AS below", "0 AS tree", "index - 1 AS index", "node"
    )
    top_proofs = _with_proofs(
        top_nodes.withColumn("size", F.lit(num_trees)), num_trees, fanout, tile_nodes
    )
    top_proofs = materialize(
        top_proofs.selectExpr("below AS tree", "node AS root", "proof AS onward")
    )
    proof_cols = {"subroot": F.col("node"), "proof": F.concat("proof", "onward")}
    manifest = group_proofs.join(top_proofs, "tree").withColumns(proof_cols)
    return manifest.select(
        *_MANIFEST_COLUMNS, *(f"own.{name}" for name in passthrough_cols)
    )


def _has_valid_proof(root: str) -> Column:
    return F.equal_null(compute_root_from_proof("leaf", "proof"), F.lit(root))


def is_manifest_complete(manifest: DataFrame, root: str) -> bool:
    """Check that a stored `manifest` has exactly one entry per leaf under `root` and no extras.

    An inclusion proof shows that a leaf is in the tree, but cannot detect omitted leaves. To do
    that, each parent's weight is split equally among its children, using the sibling counts in the
    proofs. Distinct leaf weights sum to exactly 1 only if all leaves are present. They are counted
    by their few distinct denominators, without rebuilding the tree. Empty manifests are incomplete.
    """

    def multiply_by_child_count(acc: Column, step: Column) -> Column:
        num_siblings = (
            F.length(F.concat_ws("", step.before, step.after)) / _DIGEST_CHARACTERS
        )
        return (acc * (num_siblings.cast("int") + 1)).cast("decimal(38, 0)")

    denominator = F.aggregate(
        "proof", F.lit(1).cast("decimal(38, 0)"), multiply_by_child_count
    )
    path = F.transform("proof", lambda step: F.zeroifnull(F.length(step.before)))
    entries = manifest.select(
        path.alias("path"), F.when(_has_valid_proof(root), denominator).alias("parts")
    )
    leaves = entries.groupBy("path").agg(
        F.when(F.count("*") == 1, F.max("parts")).alias("parts")
    )
    counts = dict(leaves.groupBy("parts").count().collect())
    return (
        None not in counts
        and sum(Fraction(n, int(denominator)) for denominator, n in counts.items()) == 1
    )


def audit_dataset(
    docs: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[str] = DOCUMENT_FIELDS,
) -> DataFrame:
    """Verify `docs` against a stored `manifest`, trusting only `root`. Return a `status` per `doc_id`.

    The status is `intact`, `altered`, `added`, `missing`, or `unproven` if the manifest entry fails
    verification against the root. Rows with the same id, including null, are evaluated together.
    Rows deleted or duplicated along with their entries are only detected by `is_manifest_complete`.
    """
    is_proven = _has_valid_proof(root).alias("proven")
    expected = manifest.select("doc_id", "leaf", F.lit(-1).alias("side"), is_proven)
    actual = docs.select("doc_id", leaf_digest(fields), F.lit(1), F.lit(True))
    side = F.col("side")
    versions = (
        expected.union(actual)
        .groupBy("doc_id", "leaf")
        .agg(
            F.every("proven").alias("proven"),
            F.some(side < 0).alias("listed"),
            F.some(side > 0).alias("found"),
            (F.sum(side) == 0).alias("balanced"),
        )
    )
    status = (
        F.when(~F.every("proven"), "unproven")
        .when(~F.some("listed"), "added")
        .when(~F.some("found"), "missing")
        .when(F.every("balanced"), "intact")
        .otherwise("altered")
    )
    return versions.groupBy("doc_id").agg(status.alias("status"))
