"""Deduplicate embeddings with an exact cosine similarity self-join.

For unit vectors, a cosine of at least c means a distance of at most epsilon = sqrt(2 - 2c), and
projection never increases distance. Vectors are therefore sorted by their cell in a grid of width
epsilon on the leading principal axes. Intervals of that order are joined recursively, pruning pairs
whose bounding boxes are too far apart (Böhm et al., "Epsilon grid order", SIGMOD 2001).
Spark runs the recursion down to block level. Each task continues it for all block pairs between two
runs of blocks, so a block is shuffled once per run in which it has a candidate match.

A grid cannot split a large cluster of near-duplicates. However, the vectors within half the maximum
angle of its centroid form a clique, which is sorted separately and has its links counted directly.
"""

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.batches import lengths_to_offsets, concat_ranges
from tablewright.llm.links import (
    fold_copies,
    resolve_duplicate_clusters,
    local_connected_components,
)
from tablewright.operators.joins import null_safe_join
from tablewright.operators.partitioning import SLICE_COL, assign_range_slices
from tablewright.scratch import materialize, materialized

_AXIS_COMPONENTS = 1024
# Centroid search: number of sampled seed vectors, maximum cluster count, minimum cluster size.
_CROWD_SEEDS = 1024
_CROWDS = 64
_CROWD_VECTORS = 16
_FAN_OUT = 16
_RUN_BLOCKS = 8
_LEAF_VECTORS = 256
# Prevents floating-point error from pruning an interval that is within range.
_MARGIN = 1e-6
_REPORT = "node bigint, links bigint, root bigint"


def _normalize_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """L2-normalize non-zero vectors, then truncate or zero-pad them to `dim` components."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    offsets = lengths_to_offsets(lengths)[:-1]
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    values = (
        values.astype(np.float64)
        / np.maximum.reduceat(np.abs(values), offsets)[row_indices]
    )
    values /= np.sqrt(np.add.reduceat(values**2, offsets))[row_indices]
    if (lengths == dim).all():
        return values.reshape(-1, dim)
    matrix = np.zeros((len(lengths), dim))
    col_indices = concat_ranges(0, lengths)
    in_bounds = col_indices < dim
    matrix[row_indices[in_bounds], col_indices[in_bounds]] = values[in_bounds]
    return matrix


def _find_cluster_centroids(unit_vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Return the normalized centroids of the largest near-duplicate clusters in `unit_vectors`."""
    is_similar = unit_vectors[:_CROWD_SEEDS] @ unit_vectors.T >= threshold
    centroids = []
    while (
        len(centroids) < _CROWDS
        and (sizes := is_similar.sum(axis=1)).max() >= _CROWD_VECTORS
    ):
        member_indices = np.flatnonzero(is_similar[sizes.argmax()])
        centroid = unit_vectors[member_indices].sum(axis=0)
        centroids.append(centroid / (np.linalg.norm(centroid) or 1))
        is_similar[:, member_indices] = False
    return np.reshape(centroids, (-1, unit_vectors.shape[1]))


def _placed(
    nodes: DataFrame, threshold: float, axes: int, sample_rows: int
) -> DataFrame:
    """Add the PCA projection of each `vector` as `point`, and its `clique` (0 if it has none).

    The axes and clique centroids are fitted on a sample. They affect performance, not the result.
    """
    sample = (
        nodes.orderBy(F.xxhash64("node")).limit(sample_rows).select("vector").toArrow()
    )
    vectors = sample["vector"].combine_chunks()
    unit_vectors = np.ones((1, 1))
    if len(vectors):
        unit_vectors = _normalize_vectors(
            vectors, min(vectors.value_lengths().to_numpy().max(), _AXIS_COMPONENTS)
        )
    centroids = _find_cluster_centroids(unit_vectors, threshold)
    unit_vectors -= unit_vectors.mean(axis=0)
    basis = (
        np.linalg.eigh(unit_vectors.T @ unit_vectors)
        .eigenvectors[:, ::-1][:, :axes]
        .copy()
    )
    half_angle_cosine = sqrt((1 + threshold) / 2) + _MARGIN

    def project_and_assign(batch: pa.Array) -> pa.Array:
        normalized = _normalize_vectors(batch, len(basis))
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * basis.shape[1]
        points = pa.ListArray.from_arrays(offsets, (normalized @ basis).ravel())
        cliques = np.insert(
            normalized @ centroids.T, 0, half_angle_cosine, axis=1
        ).argmax(axis=1)
        return pa.StructArray.from_arrays(
            [points, pa.array(cliques)], ["point", "clique"]
        )

    projection = F.arrow_udf(
        project_and_assign, "struct<point: array<double>, clique: bigint>"
    )("vector")
    return nodes.withColumn("found", projection).select(*nodes.columns, "found.*")


def _clique_links(points: DataFrame) -> DataFrame:
    """Return each clique member's `node`, count of `links` to other members' vectors, and `root`."""
    members = points.filter("clique > 0").select("space", "clique", "node", "copies")
    cliques = members.groupBy("space", "clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("vectors")
    )
    with_totals = null_safe_join(members, cliques, ["space", "clique"], "inner")
    return with_totals.selectExpr("node", "vectors - copies AS links", "root")


def _rank_by_grid_cell(points: DataFrame, epsilon: float) -> DataFrame:
    """Add each point's zero-based `rank` in its `space`, ordered by `clique` and then grid cell."""
    cells = F.transform("point", lambda coordinate: F.floor(coordinate / epsilon))
    sort_cols = ["clique", "cells", "point", "node"]
    sliced = assign_range_slices(points.withColumn("cells", cells), "space", *sort_cols)
    sizes = sliced.groupBy("space", SLICE_COL).count()
    offset = F.sum("count").over(
        Window.partitionBy("space").orderBy(SLICE_COL)
    ) - F.col("count")
    slice_offsets = sizes.select("space", SLICE_COL, offset.alias("before"))
    local_rank = F.row_number().over(
        Window.partitionBy("space", SLICE_COL).orderBy(*sort_cols)
    )
    ranked = sliced.withColumn("within", local_rank).join(
        slice_offsets, ["space", SLICE_COL]
    )
    return ranked.select(
        *points.columns, (F.col("before") + F.col("within") - 1).alias("rank")
    )


def _block_pairs(points: DataFrame, axes: int, epsilon: float) -> DataFrame:
    """Return the block pairs (`low` <= `high`) in each `space` that may contain a link.

    Starting from the whole space paired with itself, each interval pair is expanded into the
    subinterval pairs whose bounding boxes are within `epsilon`, except those entirely in one clique.
    """
    coordinates = [F.coalesce(F.get("point", axis), F.lit(0.0)) for axis in range(axes)]
    bounds = (
        F.struct(F.min(x).alias("least"), F.max(x).alias("most")) for x in coordinates
    )
    bounding_box = F.array(*bounds).alias("box")
    clique = F.when(F.min("clique") == F.max("clique"), F.min("clique")).otherwise(0)

    def axis_gap(left: Column, right: Column) -> Column:
        return F.greatest(
            left["least"] - right["most"], right["least"] - left["most"], F.lit(0.0)
        )

    gaps = F.zip_with("low_box", "high_box", axis_gap)
    within_epsilon = (
        F.aggregate(gaps, F.lit(0.0), lambda acc, gap: acc + gap * gap) <= epsilon**2
    )

    last_block = points.select(F.max("block")).first()[0] or 0
    spans = [1]
    while spans[0] * _FAN_OUT <= last_block:
        spans.insert(0, spans[0] * _FAN_OUT)
    pairs = points.filter("rank = 0").selectExpr("space", "0L AS low", "0L AS high")
    for span in spans:
        interval = F.expr(f"block div {span}").alias("interval")
        boxes = materialize(
            points.groupBy("space", interval).agg(bounding_box, clique.alias("clique"))
        )
        for side in ("low", "high"):
            first_child = F.col(side) * _FAN_OUT
            pairs = pairs.withColumn(
                side, F.explode(F.sequence(first_child, first_child + _FAN_OUT - 1))
            )
            side_boxes = boxes.toDF("space", side, f"{side}_box", f"{side}_clique")
            pairs = pairs.join(side_boxes, ["space", side])
        pairs = pairs.filter(
            "low <= high AND (low_clique = 0 OR low_clique != high_clique)"
        )
        pairs = pairs.filter(within_epsilon).select("space", "low", "high")
    return pairs


def _assign_blocks_to_tiles(pairs: DataFrame) -> DataFrame:
    """Assign each `block` in `pairs` to the tiles (pairs of runs `low`, `high`) that need it."""
    run_ids = (
        F.expr(f"{side} div {_RUN_BLOCKS}").alias(side) for side in ("low", "high")
    )
    blocks = pairs.withColumn("block", F.explode(F.array("low", "high")))
    return blocks.select("space", *run_ids, "block").distinct()


def find_candidate_interval_pairs(
    points: np.ndarray, interval: slice, other: slice, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Split two equal or disjoint intervals and yield the leaf pairs that may be within `epsilon`."""
    left, right = points[interval], points[other]
    gaps = np.maximum(left.min(0) - right.max(0), right.min(0) - left.max(0))
    if np.linalg.norm(np.maximum(gaps, 0)) > epsilon:
        return
    if max(len(left), len(right)) <= _LEAF_VECTORS:
        yield interval, other
        return
    if len(left) < len(right):
        interval, other = other, interval
    middle = (interval.start + interval.stop) // 2
    head = slice(interval.start, middle)
    tail = slice(middle, interval.stop)
    self_join_pairs = [(head, head), (head, tail), (tail, tail)]
    for pair in (
        self_join_pairs if interval == other else [(head, other), (tail, other)]
    ):
        yield from find_candidate_interval_pairs(points, *pair, epsilon)


def _join_blocks(tile: pa.Table, threshold: float, epsilon: float) -> pa.Table:
    """Return `links` and `root` for each `node` in the tile that has links outside its clique."""
    tile = tile.sort_by("rank")
    num_rows = tile.num_rows
    vectors = tile["vector"].combine_chunks()
    unit_vectors = _normalize_vectors(vectors, len(vectors[0]))
    points = tile["point"].combine_chunks().flatten().to_numpy().reshape(num_rows, -1)
    nodes, copies, cliques = (
        tile[name].to_numpy() for name in ("node", "copies", "clique")
    )
    cliques = np.where(cliques > 0, cliques, -np.arange(num_rows))
    run_ids = tile["block"].to_numpy() // _RUN_BLOCKS
    low_run = slice(0, int(np.searchsorted(run_ids, run_ids[0], "right")))
    high_run = slice(int(np.searchsorted(run_ids, run_ids[-1])), num_rows)

    link_counts = np.zeros(num_rows, np.int64)
    roots = np.arange(num_rows)
    for left, right in find_candidate_interval_pairs(
        points, low_run, high_run, epsilon
    ):
        is_similar = unit_vectors[left] @ unit_vectors[right].T >= threshold
        if not is_similar.any():
            continue
        is_similar &= cliques[left, None] != cliques[right]
        link_counts[left] += is_similar @ copies[right]
        if left != right:
            link_counts[right] += copies[left] @ is_similar
        src, dst = np.nonzero(is_similar & (roots[left, None] != roots[right]))
        if len(src):
            roots = local_connected_components(
                num_rows, roots[left][src], roots[right][dst]
            )[roots]
    return pa.table({"node": nodes, "links": link_counts, "root": nodes[roots]}).filter(
        link_counts > 0
    )


@materialized
def embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.93,
    axes: int = 8,
    block_values: int = 1 << 19,
    sample_rows: int = 4096,
) -> DataFrame:
    """Link rows with the same `label` whose `embedding` cosine similarity is at least `threshold`.

    For each `vec_id`, returns `n_links` (the number of linked vectors), `component_id` (the
    smallest id in its connected component) and `kept` (whether that id is its own).

    A row has no links if its label is null, or if its vector is null, zero or contains a null or
    non-finite value. Vectors of different dimensions are not compared. For duplicate ids, the row
    with the smallest hash of label and vector is used. Rows with a null id are dropped.

    The grid has `axes` axes, fitted on `sample_rows` vectors. Identical vectors are deduplicated
    before comparison, and a task holds 16 blocks of `block_values` values each, regardless of label
    skew. If the axes explain little variance, few blocks can be pruned and runtime is quadratic.
    Near-duplicate clusters large enough to appear in the sample form cliques, whose internal links
    are counted in linear time.
    """
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.isnotnull("label") & is_finite & F.exists(vector, lambda value: value != 0)
    )
    digest_halves = (
        F.xxhash64(F.lit(seed), "label", vector).alias(f"half{seed}")
        for seed in range(2)
    )
    hashed = embeddings.select(
        F.col("vec_id").cast("bigint").alias("id"),
        F.when(is_valid, F.struct(*digest_halves)).alias("digest"),
        F.struct("label", F.size(vector).alias("width")).alias("space"),
        vector.alias("vector"),
    )
    members = fold_copies(hashed)
    nodes = hashed.join(members.filter("id = node"), ["id", "digest"]).dropDuplicates(
        ["id", "digest"]
    )
    nodes = materialize(nodes.select("node", "copies", "space", "vector"))

    epsilon = sqrt(2 - 2 * threshold) + _MARGIN
    points = _placed(nodes, threshold, axes, sample_rows)
    block = F.expr(f"rank div greatest({block_values} div space.width, 1)")
    points = materialize(_rank_by_grid_cell(points, epsilon).withColumn("block", block))

    tiles = _assign_blocks_to_tiles(_block_pairs(points, axes, epsilon))
    tiles = tiles.join(points, ["space", "block"]).groupBy("space", "low", "high")
    reports = tiles.applyInArrow(
        lambda tile: _join_blocks(tile, threshold, epsilon), _REPORT
    )
    clusters = resolve_duplicate_clusters(
        members, materialize(reports.union(_clique_links(points)))
    )
    return clusters.withColumnsRenamed({"id": "vec_id", "class_id": "component_id"})
