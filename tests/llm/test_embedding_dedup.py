"""Tests for near-duplicate embedding detection against brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from tablewright.llm import embedding_dedup
from tablewright.llm.embedding_dedup import (
    embedding_components,
    find_candidate_interval_pairs,
)
from tests.comparison import assert_same_rows
from tests.frames import frame
from tests.llm.corpus import brute_force_components, with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def linked(one, other):
    (left, left_label), (right, right_label) = one, other
    if left_label is None or left_label != right_label or not left or not right:
        return False
    all_finite = all(x is not None and math.isfinite(x) for x in left + right)
    if len(left) != len(right) or not all_finite:
        return False
    norms = math.hypot(*left), math.hypot(*right)
    return all(norms) and np.divide(left, norms[0]) @ np.divide(right, norms[1]) >= 0.93


def test_links_and_components_match_brute_force(spark):
    rng = np.random.default_rng(6)
    random_vectors = rng.normal(size=(500, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]
    arc = [[math.cos(0.3 * step), math.sin(0.3 * step)] for step in range(15)]
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1e300, 1e299],
    ]
    items = [
        *(
            (vector, int(i % 5 == 0))
            for i, vector in enumerate(random_vectors.tolist())
        ),
        *((vector, 2) for vector in rng.normal(size=(60, 12)).tolist()),
        *(
            (vector, 2)
            for vector in [*arc, *edge_cases, *edge_cases, [1e-300, 0.0], [5.0], [-5.0]]
        ),
        *[(random_vectors[1].tolist(), 0)] * 200,
        *[(random_vectors[1].tolist(), None)] * 2,
    ]
    items_by_id = dict(zip((rng.permutation(len(items)) - 100).tolist(), items))
    rows = [(vec_id, *item) for vec_id, item in items_by_id.items()]
    df = frame(spark, SCHEMA, [*rows, *rows[:20], (None, arc[0], 2)]).repartition(3)
    df = with_conflicting_columns(df, "id node vector space point rank block")
    actual = embedding_components(df, axes=3, block_values=120)
    assert_same_rows(actual.collect(), brute_force_components(items_by_id, linked))


def test_skips_block_joins_within_clique(spark, monkeypatch):
    rng = np.random.default_rng(8)
    centre = rng.normal(size=16)
    clique, outliers = (
        centre + rng.normal(0, std, (n, 16)) for std, n in ((0.05, 400), (0.45, 15))
    )
    items = [
        *(
            (vector, 0)
            for vector in [*clique.tolist(), *clique[:30].tolist(), *outliers.tolist()]
        ),
        *((vector, 1) for vector in clique[:3].tolist()),
        (clique[0].tolist(), 2),
    ]
    joined_pairs = []
    original_block_pairs = embedding_dedup._block_pairs

    def capture_block_pairs(*args):
        pairs = original_block_pairs(*args)
        joined_pairs.extend(pairs.collect())
        return pairs

    monkeypatch.setattr(embedding_dedup, "_block_pairs", capture_block_pairs)
    df = frame(spark, SCHEMA, [(vec_id, *item) for vec_id, item in enumerate(items)])
    actual = embedding_components(df, block_values=20 * 16)
    assert_same_rows(
        actual.collect(), brute_force_components(dict(enumerate(items)), linked)
    )
    assert {(pair.space.label, pair.low) for pair in joined_pairs} == {(0, 0)}


def test_duplicate_id_resolves_to_one_vector_regardless_of_order(spark):
    rows = [
        (1, [1.0, 0.0], 0),
        (1, [0.0, 1.0], 0),
        (2, [1.0, 0.1], 0),
        (3, [0.1, 1.0], 0),
    ]
    dfs = (frame(spark, SCHEMA, ordered_rows) for ordered_rows in (rows, rows[::-1]))
    results = [embedding_components(df).collect() for df in dfs]
    assert_same_rows(*results)
    assert [row.n_links for row in sorted(results[0])] in ([1, 1, 0], [1, 0, 1])


def test_block_is_shuffled_once_per_tile(spark):
    pairs = [(0, low, high) for high in range(24) for low in range(high + 1)]
    tiles = embedding_dedup._assign_blocks_to_tiles(
        frame(spark, "space int, low bigint, high bigint", pairs)
    )
    assert tiles.count() == 24 * 3


@pytest.mark.parametrize(
    "rows", [[], [(1, None, 0)]], ids=["no rows", "no usable rows"]
)
def test_no_valid_embeddings(spark, rows):
    actual = embedding_components(frame(spark, SCHEMA, rows))
    assert_same_rows(actual.collect(), [(1, 0, 1, True)] * len(rows))


def test_prunes_distant_intervals_and_compares_near_pairs_once():
    points = np.random.default_rng(7).uniform(0, 10, (3000, 2))
    points = points[np.lexsort((points // 0.3).T[::-1])]
    pair_counts = np.zeros((3000, 3000), np.int8)
    full_range = slice(0, 3000)
    for left, right in find_candidate_interval_pairs(
        points, full_range, full_range, 0.3
    ):
        pair_counts[left, right] += 1
        pair_counts[right, left] += left != right
    is_near = np.linalg.norm(points[:, None] - points, axis=2) <= 0.3
    assert (pair_counts[is_near] == 1).all()
    assert pair_counts.mean() < 0.3
