"""Check set similarity, edit distance, connected components and itemsets against brute force."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tablewright.operators import similarity
from tablewright.operators.components import linked_groups
from tablewright.operators.itemsets import find_frequent_itemsets
from tablewright.operators.similarity import explode_one_edit_keys, find_similar_pairs
from tablewright.session import configured
from tests.comparison import assert_same_rows
from tests.frames import frame


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)], ids=str)
def test_finds_all_pairs_meeting_jaccard_threshold(spark, threshold, either_size):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = [
        (0, "a", []),
        (1, "a", []),
        (2, "a", None),
        (3, None, ["x"]),
        (4, None, ["x"]),
    ]
    rows += [(5 + i, "c", [*"pqrst"][: 5 - i % 2]) for i in range(300)]
    for size in (1, 2, 3, 4, 5, 9, 15, 18, 36, 40, 41, 45, 50, 70, 220, 260):
        tokens = rng.sample(vocabulary, size)
        for _ in range(14):
            sampled_tokens = rng.sample(tokens, size - rng.randint(0, size // 4))
            noise_tokens = rng.sample(vocabulary, rng.randint(0, 2))
            rows.append((len(rows), rng.choice("aab"), sampled_tokens + noise_tokens))

    expected = []
    for (id_a, key_a, a), (id_b, key_b, b) in combinations(rows, 2):
        if a and b and key_a and key_a == key_b:
            jaccard = Fraction(len({*a} & {*b}), len({*a, *b}))
            if jaccard >= threshold:
                expected.append((float(jaccard), id_a, id_b))
    df = frame(spark, "id bigint, key string, words array<string>", rows)
    assert_same_rows(
        find_similar_pairs(df, ["key"], "id", "words", threshold).collect(), expected
    )


def test_finds_all_similar_pairs_when_sets_share_rarest_tokens(spark):
    token_sets = [{*tokens} for tokens in combinations("abcdefghijklmnopqr", 15)]
    rows = [(set_id, sorted(tokens)) for set_id, tokens in enumerate(token_sets)]
    df = frame(spark, "id bigint, words array<string>", rows)
    pairs = find_similar_pairs(df, [], "id", "words", Fraction(4, 5)).select(
        "id_a", "id_b"
    )
    assert sorted(map(tuple, pairs.collect())) == [
        (a, b)
        for a, b in combinations(range(len(token_sets)), 2)
        if len(token_sets[a] & token_sets[b]) == 14
    ]


def test_salted_join_spreads_hot_signature_across_partitions(spark):
    signatures = spark.range(2000).selectExpr("id DIV 2000 AS signature", "id")
    join_sides = (
        signatures.withColumnRenamed("id", f"set_{suffix}") for suffix in "ab"
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "16"}):
        partition_counts = (
            similarity._salted_signature_join(*join_sides)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert sum(count for _, count in partition_counts) == 2000**2
    assert max(count for _, count in partition_counts) < 2000**2 / 5


def within_one_edit(first, second):
    short, long = sorted((first, second), key=len)
    return any(
        long[:i] + long[i + 1 :] in (short, short[:i] + short[i + 1 :])
        for i in range(len(long))
    )


def test_strings_share_blocking_key_iff_edit_distance_is_one(spark):
    rng = random.Random(2)
    texts = set()
    for length in (3, 63, 64, 65, 128, 130):
        text = "".join(rng.choices("ab𠮷", k=length))
        for position in (0, 1, 62, 63, 64, 65, length - 1, length):
            head, tail = text[:position], text[position:]
            texts |= {text, head + tail[1:], f"{head}c{tail}", f"{head}c{tail[1:]}"}
            texts |= {head + tail[1:2] + tail[:1] + tail[2:], f"c{head}{tail[1:]}"}

    texts_by_key = defaultdict(set)
    for text, key in explode_one_edit_keys(
        frame(spark, "text string", zip(texts)), "text"
    ).collect():
        texts_by_key[key].add(text)
    actual = {
        pair
        for group in texts_by_key.values()
        for pair in combinations(sorted(group), 2)
    }
    assert actual == {
        pair for pair in combinations(sorted(texts), 2) if within_one_edit(*pair)
    }


def test_connected_components_handle_chains_stars_and_cliques(spark, either_size):
    chain = [(node + step, f"chain {node}") for node in range(60) for step in (0, 1)]
    star = [(node, f"spoke {leaf}") for leaf in range(101, 130) for node in (100, leaf)]
    clique = [(2**60 + node, "crowd") for node in range(50)]
    isolated = [(-1, "mine"), (-1, "mine"), (-2, "other")]
    memberships = frame(
        spark, "node bigint, key string", chain + star + clique + isolated
    )

    components = defaultdict(list)
    for node, component_id in linked_groups(memberships).collect():
        components[component_id].append(node)
    expected = [
        sorted({node for node, _ in subgraph}) for subgraph in (chain, star, clique)
    ]
    assert sorted(map(sorted, components.values())) == expected
    assert all(component_id in nodes for component_id, nodes in components.items())


def test_frequent_itemsets_min_support_is_inclusive(spark):
    rng = random.Random(4)
    baskets = [sorted(rng.sample("abcdefgh", rng.randrange(8))) for _ in range(100)]
    counts = Counter(
        itemset
        for basket in baskets
        for size in (2, 3, 4)
        for itemset in combinations(basket, size)
    )
    assert 10 in counts.values()
    expected = [
        (", ".join(tags), len(tags), n, n / 100)
        for tags, n in counts.items()
        if n >= 10
    ]
    df = frame(
        spark, "tags string", [(", ".join(basket) or None,) for basket in baskets]
    )
    assert_same_rows(
        find_frequent_itemsets(df, "tags", Fraction(1, 10), range(2, 5)).collect(),
        expected,
    )
