"""Test sequence packing against a reference implementation and token IDs against `tokenizers`."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from math import ceil

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablewright.llm import queries
from tablewright.llm.packing import (
    pack_lengths,
    packed_sequences,
    packing_plan,
    place_pieces_in_order,
    place_pieces,
    pack_sum_of_squares,
)
from tablewright.llm.token_ids import WordEncoder
from tablewright.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_edge_case_texts, documents


@pytest.fixture(scope="module")
def tokenizer_path():
    return queries.tokenizer_file(queries.PACKING_TOKENIZER)


def expected_pieces(rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, stop in enumerate(sorted(range(len(ids), 0, -capacity))):
            start = max(stop - capacity, 0)
            yield doc_id, piece, start, np.array(ids[start:stop], "<u4").tobytes()


def sequence_sizes(placements):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    token_counts = defaultdict(int)
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == token_counts[row.sequence_id]
        token_counts[row.sequence_id] += row.length
    return list(token_counts.values())


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps).items() if 0 < gap < 20)

    lengths = np.random.default_rng(3).integers(1, 21, 300)
    gaps = [20]
    for length, bin_index in zip(lengths, pack_sum_of_squares(lengths, 20)):
        candidates = [
            [*gaps[:n], gap - length, *gaps[n + 1 :]] for n, gap in enumerate(gaps)
        ]
        gaps = candidates[bin_index]
        assert min(gaps) >= 0
        assert sum_of_squares(gaps) == min(
            sum_of_squares(c) for c in candidates if min(c) >= 0
        )
        gaps = gaps if gaps[-1] == 20 else [*gaps, 20]


@pytest.mark.parametrize("items", [1, 1000, 20_000])
def test_bin_count_is_near_optimal(items):
    lengths = np.random.default_rng(4).lognormal(6.6, 1, items).astype(int) % 2048 + 1
    bin_loads = np.bincount(pack_lengths(lengths, 2048), lengths)
    assert 0 < bin_loads.min() <= bin_loads.max() <= 2048
    assert len(bin_loads) <= ceil(1.004 * lengths.sum() / 2048)


def test_edge_case_rows_are_split_and_packed_without_loss(spark, tokenizer_path):
    boundary_texts = ["a" + " a" * count for count in (2045, 2046, 2047, 4094)]
    texts = [*make_edge_case_texts(2000), *boundary_texts]
    rows = [*enumerate(texts), (None, "no id"), (-1, "twice"), (-1, "twice")]
    docs = documents(spark, rows, "piece content length shard offset")
    plan = packing_plan(docs, tokenizer_path).collect()
    pieces = expected_pieces(rows, tokenizer_path, 2048)
    assert_same_rows(
        (row[:5] for row in plan),
        [(*key, len(ids) // 4, zlib.crc32(ids)) for *key, ids in pieces],
    )
    assert max(sequence_sizes(plan)) == 2048


def test_shards_have_disjoint_sequences_and_are_independent_of_partitioning(spark):
    pieces = spark.range(3000).selectExpr(
        "id AS doc_id", "pmod(xxhash64(id), 40) + 1 AS length"
    )
    plans = [
        place_pieces(pieces.repartition(n), 64, shard_pieces=500).collect()
        for n in (1, 5)
    ]
    assert_same_rows(*plans)
    sizes = sequence_sizes(plans[0])
    assert max(sizes) == 64
    assert sum(sizes) > 0.98 * 64 * len(sizes)


def test_ordered_packing_keeps_pieces_within_their_window(spark):
    id_expr = "if(id % 50 = 0, NULL, id) AS doc_id"
    pieces = spark.range(3000).selectExpr(
        id_expr, "pmod(xxhash64(id), 64) + 1 AS length"
    )
    order = spark.range(3000).selectExpr("id AS doc_id", "2999 - id AS position")
    plan = (
        place_pieces_in_order(pieces, order.union(order), 64, 300)
        .orderBy("sequence_id")
        .collect()
    )
    assert len(plan) == 3000
    assert max(sequence_sizes(plan)) == 64
    assert all(
        abs(2999 - row.doc_id - n) < 330 for n, row in enumerate(plan) if row.doc_id
    )
    lengths = np.reshape([row.length for row in plan], (10, 2, 150))
    assert lengths[:, 0].mean() == pytest.approx(lengths[:, 1].mean(), rel=0.1)


def test_sample_documents_are_split_and_packed_without_loss(
    spark, sample_root, tokenizer_path
):
    sf_dir = str(sample_root / "sf0.001")
    rows = read_table(spark, sf_dir, "documents").select("doc_id", "text").collect()
    plan = queries.sequence_packing(spark, sf_dir)
    assert (
        plan.columns == "doc_id piece start length ids_crc32 sequence_id offset".split()
    )
    plan, pieces = plan.collect(), expected_pieces(rows, tokenizer_path, 2048)
    assert_same_rows(
        (row[:5] for row in plan),
        [(*key, len(ids) // 4, zlib.crc32(ids)) for *key, ids in pieces],
    )
    assert max(sequence_sizes(plan)) == 2048


def test_packed_sequences_contain_document_token_ids(spark, tokenizer_path):
    rows = [
        (1, "one two three " * 7),
        (2, None),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
    ]
    actual = []
    for row in packed_sequences(
        documents(spark, rows), tokenizer_path, capacity=8
    ).collect():
        lengths = np.diff([*row.offsets, len(row.ids) // 4])
        assert sum(lengths) <= 8
        for doc_id, start, stop in zip(row.doc_ids, row.offsets, accumulate(lengths)):
            actual.append((doc_id, bytes(row.ids[4 * start : 4 * stop])))
    assert_same_rows(
        actual, [(n, ids) for n, _, _, ids in expected_pieces(rows, tokenizer_path, 8)]
    )


def test_empty_input(spark, tokenizer_path):
    assert packing_plan(documents(spark, []), tokenizer_path).collect() == []


def test_rejects_tokenizer_that_modifies_text():
    unsupported_tokenizer = Tokenizer.from_file(
        queries.tokenizer_file("word_bpe_49k.json")
    )
    with pytest.raises(ValueError, match="byte-level"):
        WordEncoder(unsupported_tokenizer.to_str())
