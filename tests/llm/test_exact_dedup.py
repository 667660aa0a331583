"""Tests for exact deduplication, covering every refinement stage."""

import hashlib

from tablewright.llm import queries
from tablewright.llm.exact_dedup import exact_copies
from tablewright.llm.selection import apply_dedup_decisions, prefilter_by_bitmap
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents

LONG_TEXT = "é" * 400_000
ROWS = [
    *(
        (1, "a b"),
        (2, "a  b"),
        (3, "\ta\vb"),
        (4, "a\xa0b"),
        (5, "A b"),
        (6, "alone in length"),
    ),
    *((7, None), (8, ""), (9, " \r\n\f")),
    *((10, f"{LONG_TEXT}x"), (11, f"{LONG_TEXT}y"), (12, f"{LONG_TEXT} x")),
    *((13, "twice"), (13, "twice"), (1, "a b"), (None, "a b"), (None, "a b")),
]


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    docs = documents(spark, ROWS, "length prefix digest content keep_id kept _index0")
    decisions = exact_copies(docs)
    groups = {
        2: [1, 2, 3],
        4: [4],
        5: [5],
        6: [6],
        9: [7, 8, 9],
        12: [10, 12],
        11: [11],
        13: [13],
    }
    assert_same_rows(
        decisions.collect(),
        [
            (doc_id, keep_id, len(group), doc_id == keep_id)
            for keep_id, group in groups.items()
            for doc_id in group
        ],
    )
    deduped_df = apply_dedup_decisions(docs, decisions)
    assert deduped_df.columns == docs.columns
    assert_same_rows(deduped_df.select("doc_id").collect(), zip([*groups, None, None]))


def test_duplicate_id_resolves_to_longest_text(spark, tmp_path):
    docs = documents(spark, [(1, "z"), (1, "a b"), (1, None), (2, "ab"), (3, "z")])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    decisions = queries.exact_dedup(spark, str(tmp_path))
    ab_digest, z_digest = (hashlib.sha256(text).hexdigest() for text in (b"ab", b"z"))
    expected = [
        (1, 1, 2, True, ab_digest),
        (2, 1, 2, False, ab_digest),
        (3, 3, 1, True, z_digest),
    ]
    assert_same_rows(decisions.collect(), expected)
    deduped_df = apply_dedup_decisions(docs, decisions).select("doc_id", "text")
    assert_same_rows(deduped_df.collect(), [(1, "a b"), (3, "z")])


def test_empty_input(spark):
    assert exact_copies(documents(spark, [])).collect() == []


def test_bitmap_prefilter_keeps_listed_ids_with_few_false_positives(spark):
    docs = spark.range(-50_000, 50_000).toDF("doc_id")
    filtered_df = prefilter_by_bitmap(docs, docs.filter("doc_id % 10 = 0"))
    assert filtered_df.filter("doc_id % 10 = 0").count() == 10_000
    assert filtered_df.count() < 10_100
