"""Test source mixing against a reference scheduler and the guaranteed deviation bound."""

from collections import Counter
from fractions import Fraction
from itertools import accumulate
from math import ceil, floor

import pytest

from tablewright.llm.mixing import (
    Mixture,
    proportional_weights,
    assign_period_slots,
    tempered_weights,
)
from tablewright.operators.partitioning import MAX_GROUP_ROWS_CONF
from tablewright.scratch import materialize
from tablewright.session import configured
from tests.frames import frame, collect_tuples
from tests.llm.corpus import with_conflicting_columns


def make_corpus(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    texts = [None, "", "word " * 100_000, *["text"] * len(sources)]
    rows = zip(range(len(sources)), sources, texts)
    return frame(spark, "doc_id bigint, source string, text string", rows).repartition(
        3
    )


def simulate_schedule(shares):
    weights = [Fraction(share, sum(shares)) for share in shares]
    slots = [[] for _ in shares]
    for slot in range(sum(shares)):
        released = (
            n for n, w in enumerate(weights) if floor(len(slots[n]) / w) <= slot
        )
        slots[
            min(released, key=lambda n: ceil((len(slots[n]) + 1) / weights[n]))
        ].append(slot)
    return slots


def run_scheduler(spark, shares):
    streams = frame(spark, "stream int, share bigint", enumerate(shares))
    rows = sorted(assign_period_slots(streams, sum(shares), sum(shares)).collect())
    return [[row.slot for row in rows if row.stream == n] for n in range(len(shares))]


def assert_matches_target_mix(docs, target_counts):
    rows = (
        Mixture(docs, tempered_weights(docs), periods=1)
        .schedule()
        .drop("text")
        .collect()
    )
    total = sum(target_counts.values())
    names = sorted(target_counts, key=lambda name: name or "")
    slots = {name: [] for name in names}
    for row in sorted(rows, key=lambda row: row.block):
        if row.kept:
            slots[row.source].append(row.slot)
    assert {
        name: len(source_slots) for name, source_slots in slots.items()
    } == target_counts
    assert list(slots.values()) == simulate_schedule(
        [target_counts[name] for name in names]
    )
    assert all(row.target_weight == target_counts[row.source] / total for row in rows)
    assert all(row.release <= row.slot < row.deadline for row in rows if row.kept)


@pytest.mark.parametrize(
    "shares", [[1], [3, 3], [10, *[1] * 10], [97, 41, 13, 7, 2, 1]], ids=str
)
def test_released_blocks_are_scheduled_earliest_deadline_first(spark, shares):
    assert run_scheduler(spark, shares) == simulate_schedule(shares)


@pytest.mark.parametrize(("scale", "group_rows"), [(1, "5"), (90, "100")])
def test_splitting_period_across_tasks_preserves_order(
    spark, divided, scale, group_rows
):
    shares = [1, 23 * scale, 2, 1, 13 * scale, 7 * scale, 1, 1, 5 * scale, 3]
    with configured(spark, {MAX_GROUP_ROWS_CONF: group_rows}):
        assert run_scheduler(spark, shares) == simulate_schedule(shares)


def test_small_sources_are_fully_retained_in_skewed_corpus(spark):
    docs = make_corpus(spark, {"a": 16_000, "b": 3_989, "small": 8, "tiny": 2, None: 1})
    assert_matches_target_mix(
        docs, {"a": 8_000, "b": 3_989, "small": 8, "tiny": 2, None: 1}
    )


def test_per_source_weights_apply_with_many_sources(spark):
    large, small = ([f"{kind}{n}" for n in range(260)] for kind in ("large", "small"))
    docs = make_corpus(spark, dict.fromkeys(large, 4) | dict.fromkeys(small, 1))
    assert_matches_target_mix(docs, dict.fromkeys(large, 3) | dict.fromkeys(small, 1))


def test_schedule_is_independent_of_weight_scale(spark):
    docs = make_corpus(spark, {"a": 30, "b": 7}).drop("text")
    unscaled, scaled = (
        Mixture(docs, {"a": 2 * scale, "b": scale}) for scale in (1, 10**18)
    )
    assert sorted(scaled.schedule().collect()) == sorted(unscaled.schedule().collect())


@pytest.mark.parametrize("block_rows", [1, 3])
def test_prefix_deviation_is_less_than_one_block(spark, block_rows):
    sizes = {
        "web": 2000,
        "code": 100,
        "books": 400,
        "": 90,
        None: 60,
        "other": 60,
        "spam": 50,
    }
    weights = {"web": 11, "code": 2, "books": 5, "": 1, None: 1, "spam": 0, "absent": 4}
    rows = Mixture(make_corpus(spark, sizes), weights, block_rows).schedule().collect()
    selected = sorted((row for row in rows if row.kept), key=lambda row: row.position)
    assert len(rows) == sum(sizes.values())
    assert [row.position for row in selected] == list(range(len(selected)))
    assert all(row.release <= row.slot < row.deadline for row in selected)

    source_counts = Counter()
    for length, row in enumerate(selected, 1):
        source_counts[row.source if row.source in weights else None] += 1
        for source in weights.keys() - {"absent"}:
            assert (
                abs(source_counts[source] - Fraction(weights[source] * length, 20))
                < block_rows
            )
    assert source_counts["code"] == 100 - 100 % block_rows


@pytest.mark.parametrize("block_rows", [1, 4])
def test_small_source_is_upsampled_to_target_weight(spark, block_rows):
    docs = make_corpus(spark, {"web": 300, "books": 70, "spam": 5})
    mixture = Mixture(docs, {"web": 3, "books": 2}, block_rows, max_epochs=4)
    rows = mixture.schedule().collect()
    selected = sorted((row for row in rows if row.kept), key=lambda row: row.position)
    # Four epochs of "books" make up 2/5 of 700 rows. The next slot goes to "web", adding a block.
    assert [row.position for row in selected] == list(range(700 + block_rows))
    assert [row.source for row in rows if not row.kept] == ["spam"] * 5
    assert [row.doc_id for row in mixture.documents().collect()] == [
        row.doc_id for row in selected
    ]

    book_ids = [row.doc_id for row in selected if row.source == "books"]
    assert (len(set(book_ids)), book_ids) == (70, book_ids[:70] * 4)
    counts = accumulate(row.source == "books" for row in selected)
    assert all(
        abs(count - Fraction(2 * n, 5)) < block_rows
        for n, count in enumerate(counts, 1)
    )


def test_document_order_is_independent_of_partitioning(spark):
    docs = with_conflicting_columns(
        make_corpus(spark, {"a": 300, "b": 50}), "position number _position0 _rank0"
    )
    mixed = Mixture(docs, {"a": 2, "b": 1}).documents()
    with configured(spark, {"spark.sql.shuffle.partitions": "9"}):
        scheduled = (
            Mixture(docs, {"a": 2, "b": 1})
            .schedule()
            .filter("kept")
            .orderBy("position")
        )
    assert mixed.columns == docs.columns
    assert [row.doc_id for row in mixed.collect()] == [
        row.doc_id for row in scheduled.collect()
    ]
    assert collect_tuples(mixed.groupBy("position").count()) == [("mine", 152)]


def test_excess_rows_are_pruned_before_ranking(spark):
    mixture = Mixture(
        make_corpus(spark, {"web": 3000, "books": 100}), {"web": 1, "books": 1}
    )
    assert (
        mixture.size
        <= mixture._ranked("rank", with_undrawn=False).count()
        < 2 * mixture.size
    )


def test_null_and_duplicate_ids_get_unique_positions(spark):
    docs = frame(spark, "doc_id bigint, source string", [(None, "a"), (1, None)] * 2)
    positions = Mixture(docs, tempered_weights(docs)).schedule().select("position")
    assert sorted(collect_tuples(positions)) == [(0,), (1,), (2,), (3,)]


def test_hot_key_rows_are_split_across_ranges(spark, divided):
    rows = [(None, "a", n) for n in range(40)] + [(n // 2, "b", n) for n in range(20)]
    docs = with_conflicting_columns(
        frame(spark, "doc_id bigint, source string, n int", rows), "slot _draw0"
    )
    mixture = Mixture(docs, proportional_weights(docs))
    actual = mixture.schedule().orderBy("position").collect()
    assert [(row.position, row["_draw0"]) for row in actual] == [
        (n, "mine") for n in range(60)
    ]
    assert (
        mixture._located.groupBy("_range0").count().orderBy("count").tail(1)[0]["count"]
        < 10
    )


def test_single_period_meets_target_counts_and_remixing_preserves_order(spark):
    docs = make_corpus(spark, {"hot": 4000, "a": 1, None: 1})
    mixture = Mixture(docs, tempered_weights(docs), periods=1)
    selected = materialize(mixture.selection())
    assert selected.columns == docs.columns
    assert dict(selected.groupBy("source").count().collect()) == {
        "hot": 2310,
        "a": 1,
        None: 1,
    }
    remixed = Mixture(selected, proportional_weights(selected), periods=1)
    first, second = (
        mix.schedule().filter("kept").orderBy("position") for mix in (mixture, remixed)
    )
    assert collect_tuples(first) == collect_tuples(second)


def test_tempered_weights_downsample_only_large_sources(spark):
    docs = make_corpus(spark, {"hot": 1600, "a": 200, "b": 197, "rare": 2, None: 1})
    weights = tempered_weights(docs)
    assert dict(weights.collect()) == {
        "hot": 800,
        "a": 200,
        "b": 197,
        "rare": 2,
        None: 1,
    }
    assert Mixture(docs, weights, periods=1).size == 1200
    assert Mixture(docs, weights, periods=2).size == Mixture(docs, weights).size >= 1200


@pytest.mark.parametrize(
    "rows", [[("a", -1)], [("a", None)], [("a", 1), ("a", 2)]], ids=str
)
def test_rejects_invalid_weights_table(spark, rows):
    with pytest.raises(ValueError, match="whole numbers"):
        Mixture(
            make_corpus(spark, {"a": 1}),
            frame(spark, "source string, weight int", rows),
        )


def test_handles_empty_inputs_and_rejects_fractional_weights(spark):
    empty_docs = make_corpus(spark, {})
    assert Mixture(empty_docs, tempered_weights(empty_docs)).schedule().collect() == []
    assert Mixture(make_corpus(spark, {"a": 3}), {}).documents().collect() == []
    with pytest.raises(ValueError, match="whole numbers"):
        Mixture(empty_docs, {"a": 0.5})
