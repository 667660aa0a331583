"""Tests for Jaccard near-duplicate detection against brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tablewright.llm import jaccard_join
from tablewright.llm.jaccard_join import jaccard_classes
from tablewright.llm.links import local_connected_components
from tablewright.llm.minhash import LshForest, SortedTries, shingle_sets
from tests.comparison import assert_same_rows
from tests.frames import frame
from tests.llm.corpus import brute_force_components, documents, random_text


def shingles(text):
    words = (text or "").lower().split()
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = random_text(rng, 1)
    return " ".join(words)


def brute_force_jaccard_components(rows):
    return brute_force_components(
        {doc_id: shingles(text) for doc_id, text in rows},
        lambda left, right: left
        and 9 * len(left & right) >= 4 * (len(left) + len(right)),
    )


def test_links_and_components_match_brute_force(spark):
    rng = random.Random(2)
    base_text = random_text(rng, 150)
    long_text = random_text(rng, 60_000)
    chain_words = random_text(rng, 400).split()
    texts = [
        *(
            None,
            None,
            "",
            " \n",
            "two words",
            "Two\xa0 WORDS\n",
            "two words more",
            "ha " * 9,
        ),
        *("ha " * 50, "a b c d e f g h", "a b c d e f g h i", "a b c d e f g h i j k"),
        *(
            long_text,
            apply_random_edits(rng, long_text, 100),
            long_text[: len(long_text) // 2],
        ),
        *(apply_random_edits(rng, base_text, rng.randrange(5)) for _ in range(150)),
        *(" ".join(chain_words[i : i + 100]) for i in range(0, 300, 10)),
        *(random_text(rng, 40) for _ in range(50)),
    ]
    rng.shuffle(texts)
    rows = [(i * 2**55 - 2**62, text) for i, text in enumerate(texts)]
    docs = documents(
        spark, [*rows, *rows[:40], (None, base_text)], "id node digest sketch labels"
    )
    assert_same_rows(
        jaccard_classes(docs, block_nodes=16).collect(),
        brute_force_jaccard_components(rows),
    )


def test_skips_comparisons_within_clique(spark, monkeypatch):
    rng = random.Random(3)
    clique_text = random_text(rng, 200)
    near_clique_text = random_text(rng, 200)
    texts = [
        *(apply_random_edits(rng, clique_text, 2) for _ in range(200)),
        *(apply_random_edits(rng, near_clique_text, 1) for _ in range(200)),
        *(
            apply_random_edits(rng, near_clique_text, num_edits)
            for num_edits in (3, 4, 5)
        ),
    ]
    rows = list(enumerate([*texts, *texts[::7]]))
    tile_rows = []
    original_verified = jaccard_join._verified

    def capture_tiles(tiles, *args):
        tile_rows.extend(tiles.select("leader", "low", "high", "node").collect())
        return original_verified(tiles, *args)

    monkeypatch.setattr(jaccard_join, "_verified", capture_tiles)
    actual = jaccard_classes(documents(spark, [*rows, *rows[::5]]), block_nodes=16)
    assert_same_rows(actual.collect(), brute_force_jaccard_components(rows))
    assert min(row.node for row in tile_rows) >= 200
    assert {row.low for row in tile_rows} == {0}


def test_empty_input(spark):
    assert jaccard_classes(documents(spark, [])).collect() == []


def test_lsh_collision_rate_follows_jaccard_similarity():
    rng = random.Random(5)
    forest = LshForest(trees=36, depth=8)
    originals = [random_text(rng, 104) for _ in range(300)]
    texts = pa.array([*originals, *(text.rsplit(" ", 20)[0] for text in originals)])
    tries = SortedTries(
        forest, [forest.labels(shingle_set) for shingle_set in shingle_sets(texts, 5)]
    )
    indices = np.arange(300)
    for prefix in (1, 5, 8):
        collisions = tries.meetings(prefix, indices, indices + 300)[indices, indices]
        assert collisions.mean() == pytest.approx(0.8**prefix, abs=0.02)


@pytest.mark.parametrize(("weakest", "prefix"), [(0.99, 8), (0.83, 6), (0.8, 5)])
def test_selects_longest_prefix_that_meets_target_recall(spark, weakest, prefix):
    reports = frame(
        spark, "node bigint, weakest double", [(n, weakest) for n in range(5000)]
    )
    assert (
        jaccard_join._prefix_for_recall(reports, LshForest(36, 8), 8, 0.8, 0.999999)
        == prefix
    )


def test_unreachable_recall_raises(spark):
    with pytest.raises(ValueError, match="cannot reach"):
        jaccard_classes(documents(spark, []), trees=2)


def test_connected_components_resolve_shuffled_chain():
    chain = np.random.default_rng(1).permutation(np.arange(2, 1000))
    assert local_connected_components(1001, chain[:-1], chain[1:]).tolist() == [
        0,
        1,
        *[2] * 998,
        1000,
    ]


def test_duplicate_id_resolves_to_one_text_regardless_of_order(spark):
    rows = [(1, "one text"), (1, "another text"), (2, "one text"), (3, "another text")]
    results = [
        jaccard_classes(documents(spark, ordered_rows)).collect()
        for ordered_rows in (rows, rows[::-1])
    ]
    assert_same_rows(*results)
    assert [row.n_links for row in sorted(results[0])] in ([1, 1, 0], [1, 0, 1])
