"""Test token counts against the SentencePiece library."""

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from tablewright.llm import queries
from tablewright.llm.token_counts import count_merges, with_token_counts
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_edge_case_texts, documents


@pytest.fixture(scope="module")
def model_path():
    return queries.tokenizer_file(queries.COUNTING_TOKENIZER)


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert count_merges("abcd", {"ab": 1, "cd": 2, "bc": 3}) == 2
    assert count_merges("abcd", {"ab": 1, "cd": 2, "bc": 0}) == 1
    assert count_merges("aaab", {"aa": 0, "ab": 1}) == 2
    assert count_merges("abcd", {"ab": 1, "cd": 2, "abcd": 0}) == 3
    assert count_merges("", {}) == count_merges("a", {"a": 0}) == 0


def test_edge_case_counts_match_sentencepiece(spark, model_path):
    model = SentencePieceProcessor(model_file=model_path)
    rows = [
        *enumerate(make_edge_case_texts(2000)),
        (None, "no id"),
        (-1, "twice"),
        (-1, "twice"),
    ]
    actual = with_token_counts(documents(spark, rows, "N_TOKENS n_bytes"), model_path)
    assert_same_rows(
        actual.select("doc_id", "n_bytes", "n_tokens", "`dotted.name`").collect(),
        [
            (n, len((t or "").encode()), len(model.encode(t or "")), "mine")
            for n, t in rows
        ],
    )


def test_invalid_utf8_counts_match_sentencepiece(spark, model_path):
    invalid_utf8_df = spark.sql("SELECT string(X'61FF62E282') AS text")
    expected = SentencePieceProcessor(model_file=model_path).encode(b"a\xffb\xe2\x82")
    assert with_token_counts(invalid_utf8_df, model_path).first().n_tokens == len(
        expected
    )


def test_empty_input(spark, model_path):
    assert with_token_counts(documents(spark, []), model_path).collect() == []


def test_sample_document_counts_match_sentencepiece(spark, sample_root, model_path):
    model = SentencePieceProcessor(model_file=model_path)
    docs = pq.read_table(sample_root / "sf0.01/documents.parquet").to_pylist()
    counts = ((doc, len(model.encode(doc["text"]))) for doc in docs)
    assert_same_rows(
        queries.token_counts(spark, str(sample_root / "sf0.01")).collect(),
        [(doc["doc_id"], len(doc["text"].encode()), n, n > 4096) for doc, n in counts],
    )
