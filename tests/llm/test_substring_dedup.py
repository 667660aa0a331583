"""Test substring deduplication and longest common prefix (LCP) arrays against brute force."""

import hashlib
import os
import random
from itertools import groupby

import numpy as np
import pytest

from tablewright.llm import queries
from tablewright.llm.bwt import lcp_array, suffix_array
from tablewright.llm.substring_dedup import remove_duplicate_spans
from tablewright.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, random_text


def brute_force_dedup(texts, window_size):
    seen = set()
    for doc_id, text in sorted(texts.items()):
        content = (text or "").encode()
        removal_mask = bytearray(len(content))
        for start in range(len(content) - window_size + 1):
            if content[start : start + window_size] in seen:
                removal_mask[start : start + window_size] = b"\1" * window_size
            seen.add(content[start : start + window_size])
        kept_bytes = bytes(
            byte for byte, removed in zip(content, removal_mask) if not removed
        )
        yield doc_id, len(content), sum(
            removed for removed, _ in groupby(removal_mask)
        ), kept_bytes


def summarize_result(result):
    return [
        (r.doc_id, r.n_bytes, len(r.spans), bytes(r.kept_bytes))
        for r in result.collect()
    ]


@pytest.mark.parametrize("limit", [1, 4, 30])
def test_lcp_array_is_exact_up_to_limit(limit):
    rng = random.Random(limit)
    parts = [b"a", b"b", b"\0", b"\xff", b"ab" * 20, rng.randbytes(35)]
    for content in [
        b"z",
        b"a" * 70,
        *(b"".join(rng.choices(parts, k=k)) for k in range(1, 40)),
    ]:
        block, cyclic_content = np.frombuffer(content, np.uint8), content * (limit + 1)
        order = suffix_array(block, limit)
        prefixes = [cyclic_content[start : start + limit] for start in order]
        expected = [
            0,
            *(len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
        ]
        assert prefixes == sorted(prefixes)
        assert lcp_array(block[order - 1], limit).tolist() == expected


@pytest.mark.parametrize(
    ("length", "home_bytes"), [(100, 1 << 20), (100, 2000), (7, 500)]
)
def test_span_removal_matches_brute_force(spark, length, home_bytes):
    rng = random.Random(13)
    long_text = random_text(rng, 12_000, "abcdeé𠮷")
    boilerplate = random_text(rng, 40)
    passage = random_text(rng, 60)
    texts = [
        *(
            None,
            "",
            "short",
            "short",
            "a" * 100,
            "b" * 101,
            "cd" * 30_000,
            "é" * 60 + "è",
        ),
        *(
            long_text,
            long_text,
            f"shifted {long_text[5000:40_000]}",
            f"{passage} and again {passage}",
        ),
        *(f"<{passage[:99]}>", f"[{passage[100:200]}]", f"({passage[200:301]})"),
        *(
            f"{random_text(rng, n % 9, 'ab')} {boilerplate} {random_text(rng, n % 7, 'ab')}"
            for n in range(60)
        ),
        *(
            random_text(rng, 9) + long_text[i : i + rng.randrange(150)]
            for i in range(0, 60_000, 997)
        ),
    ]
    texts_by_id = dict(zip(rng.sample(range(-(2**60), 2**60), len(texts)), texts))
    docs = documents(
        spark, texts_by_id.items(), "bytes base start stop home spans content"
    )
    actual = remove_duplicate_spans(docs, length, home_bytes)
    assert_same_rows(summarize_result(actual), brute_force_dedup(texts_by_id, length))


def test_duplicate_rows_do_not_self_match_and_null_id_row_is_unchanged(spark):
    text = random_text(random.Random(14), 50)
    actual = remove_duplicate_spans(
        documents(spark, [(n, text) for n in (1, 1, 2, 2, None)])
    )
    unchanged = (len(text), 0, text.encode())
    emptied = (len(text), 1, b"")
    assert_same_rows(
        summarize_result(actual),
        [*[(1, *unchanged), (2, *emptied)] * 2, (None, *unchanged)],
    )


def test_only_max_text_per_id_is_deduplicated(spark):
    rng = random.Random(16)
    min_text = f"a {random_text(rng, 30)}"
    max_text = f"b {random_text(rng, 50)}"
    rows = [
        (1, max_text),
        (2, max_text),
        (2, min_text),
        (2, None),
        (3, None),
        (3, None),
    ]
    expected = [
        *((1, len(max_text), 0, max_text.encode()), (2, len(max_text), 1, b"")),
        *(
            (2, len(min_text), 0, min_text.encode()),
            (2, 0, 0, b""),
            (3, 0, 0, b""),
            (3, 0, 0, b""),
        ),
    ]
    assert_same_rows(
        summarize_result(remove_duplicate_spans(documents(spark, rows))), expected
    )


def test_empty_input(spark):
    assert remove_duplicate_spans(documents(spark, [])).collect() == []


def test_sample_document_stats_match_brute_force(spark, sample_root):
    sf_dir = str(sample_root / "sf0.001")
    texts = dict(
        read_table(spark, sf_dir, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            n_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, n_spans, kept_bytes in brute_force_dedup(texts, 100)
    ]
    actual = queries.substring_dedup(spark, sf_dir)
    assert actual.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ]
    assert_same_rows(actual.collect(), expected)
