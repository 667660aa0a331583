"""Tests for language identification on held-out texts and for the network's gradients."""

import math
import random
from itertools import product
from operator import mul

import numpy as np
import pytest

from tablewright.llm import language_id, queries
from tablewright.llm.byte_network import STRIDE, WINDOW_SIZE, ByteNetwork
from tablewright.llm.language_id import (
    filter_by_language_score,
    train_language_model,
    with_language,
)
from tablewright.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.frames import frame, collect_tuples
from tests.llm.corpus import documents, random_text

# Alphabets of three synthetic test languages.
LETTERS = {"aa": "aeioulmn", "bb": "aeiourst", "cc": "аеиклмн"}


def labelled_rows():
    rng = random.Random(9)
    rows = [
        (random_text(rng, rng.randint(1, 60), alphabet), lang)
        for lang, alphabet in [*LETTERS.items()] * 40
    ]
    return [
        *rows,
        rows[0],
        (None, "xx"),
        ("", "xx"),
        ("1234", "xx"),
        ("no label", None),
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        frame(spark, "text string, lang string", labelled_rows())
    )


def test_probabilities_match_naive_forward_pass():
    rng = np.random.default_rng(1)
    network = ByteNetwork(classes=3, filters=2, random=rng)
    network.bias += [0.1, -0.2, 0.3]
    batch = rng.integers(256, size=(WINDOW_SIZE, 4))
    for window, actual in zip(batch.T, network.probabilities(batch)):
        features = []
        for kernel, filter_index in product(network.kernels, range(2)):
            ngrams = (
                window[i : i + len(kernel)]
                for i in range(WINDOW_SIZE - len(kernel) + 1)
            )
            responses = (
                sum(kernel[n, byte, filter_index] for n, byte in enumerate(ngram))
                for ngram in ngrams
            )
            features.append(max(0, *responses))
        logits = (
            sum(map(mul, features, weights)) + b
            for weights, b in zip(network.dense.T, network.bias)
        )
        exp_logits = [math.exp(logit) for logit in logits]
        assert actual == pytest.approx(
            [x / sum(exp_logits) for x in exp_logits], rel=1e-4
        )


def test_training_covers_every_window_of_long_texts(spark, monkeypatch):
    rng, seen_windows = random.Random(8), set()
    rows = [(random_text(rng, 6000), lang) for lang in ("aa", "bb")]
    monkeypatch.setattr(language_id, "_PART_BYTES", 30_000)

    def capture_windows(_, batches):
        seen_windows.update(
            bytes(window.tolist())
            for batch, *_ in batches
            for window in batch[:STRIDE].T
        )

    monkeypatch.setattr(ByteNetwork, "fit", capture_windows)
    train_language_model(
        frame(spark, "text string, lang string", rows), steps_per_language=1
    )
    windows = (
        text[i : i + STRIDE] for text, _ in rows for i in range(0, len(text), STRIDE)
    )
    assert seen_windows == {window.ljust(STRIDE).encode() for window in windows}


def test_learns_signal_from_middle_of_long_text(spark):
    rng = random.Random(7)
    filler = random_text(rng, 8000, "aeiou")
    alphabets = {"aa": "klmn", "bb": "prst"}
    rows = [
        (f"{filler} {random_text(rng, 60, alphabet)} {filler}", lang)
        for lang, alphabet in alphabets.items()
    ]
    model = train_language_model(frame(spark, "text string, lang string", rows))
    docs = documents(
        spark,
        enumerate(random_text(rng, 40, alphabet) for alphabet in alphabets.values()),
    )
    predictions = with_language(docs, model).orderBy("doc_id").collect()
    assert [(row.lang_pred, row.score > 0.6) for row in predictions] == [
        ("aa", True),
        ("bb", True),
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(classes=3, filters=2, random=rng)
    batch = rng.integers(256, size=(WINDOW_SIZE, 4))
    labels = np.array([0, 1, 2, 1])

    def compute_loss():
        return -np.log(network.probabilities(batch)[range(4), labels]).mean()

    for param, gradient in zip(network.parameters, network.gradients(batch, labels)):
        index = np.abs(gradient).argmax()
        base_loss = compute_loss()
        param.flat[index] += 1e-3
        assert (compute_loss() - base_loss) / 1e-3 == pytest.approx(
            gradient.flat[index], rel=0.05
        )


def test_predicts_from_full_text_and_returns_und_without_letters(spark, model):
    rng = random.Random(10)
    mixed_text = f"{random_text(rng, 10_000, LETTERS['aa'])} {random_text(rng, 40_000, LETTERS['bb'])}"
    rows = [(1, mixed_text), (2, None), (3, ""), (4, "12 ² 🚀"), *[(None, "клима")] * 2]
    docs = documents(spark, rows, "score lang_pred _prediction0")
    predictions = {row.doc_id: row for row in with_language(docs, model).collect()}
    assert model.languages == ("aa", "bb", "cc")
    assert (predictions[1].lang_pred, predictions[1].score) == (
        "bb",
        pytest.approx(0.8, abs=0.02),
    )
    assert {(predictions[n].lang_pred, predictions[n].score) for n in (2, 3, 4)} == {
        ("und", 0)
    }
    assert (predictions[None].lang_pred, predictions[None]["_prediction0"]) == (
        "cc",
        "mine",
    )
    assert_same_rows(
        filter_by_language_score(docs, model).select("doc_id").collect(),
        zip([1, None, None]),
    )
    assert with_language(documents(spark, []), model).collect() == []


def test_rejects_text_in_unknown_script(spark, model):
    rng = random.Random(11)
    known, greek, chinese = (
        random_text(rng, 100, alphabet)
        for alphabet in (LETTERS["aa"], "αβγδω", "中文语言")
    )
    texts = [greek, chinese, f"{known} “中文” 🚀", f"{known[:40]} {greek}"]
    docs = documents(spark, enumerate(texts))
    predictions = with_language(docs, model).orderBy("doc_id").collect()
    assert {row.lang_pred for row in predictions} <= set(model.languages)
    assert [row.score for row in predictions] == pytest.approx([0, 0, 1, 0], abs=0.1)
    assert collect_tuples(filter_by_language_score(docs, model).select("doc_id")) == [
        (2,)
    ]


def test_no_labelled_training_data(spark):
    untrained_model = train_language_model(
        frame(spark, "text string, lang string", [("text", None)])
    )
    docs = documents(spark, [(1, "text"), (2, "12")])
    assert (
        collect_tuples(
            with_language(docs, untrained_model).select("lang_pred", "score")
        )
        == [("und", 0)] * 2
    )
    assert collect_tuples(
        filter_by_language_score(docs, untrained_model).select("doc_id")
    ) == [(1,)]


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_root, tmp_path
):
    docs = read_table(spark, str(sample_root / "sf0.01"), "documents")
    predictions = queries.language_id(spark, str(sample_root / "sf0.01")).collect()
    true_labels = dict(collect_tuples(docs.select("doc_id", "lang")))
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.95
    )

    masked_label_expr = "if(crc32(string(doc_id)) % 4 = 2, 'zz', lang) AS lang"
    docs.selectExpr("doc_id", "text", masked_label_expr).repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(
        queries.language_id(spark, str(tmp_path)).collect(), predictions, tolerance=1e-4
    )
