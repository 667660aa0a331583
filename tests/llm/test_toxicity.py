"""Test toxicity scoring against reference Kneser-Ney models and held-out labels.

The texts are synthetic, with `grumb...` and `fool` as placeholders for abusive language.
"""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise, product

import pytest
import regex
from pyspark.sql import functions as F

from tablewright.llm import queries
from tablewright.llm.__main__ import main
from tablewright.llm.toxicity import (
    CLASSES,
    SHARED_SYMBOL,
    WORD_PATTERN,
    ToxicityModel,
    threshold_report,
    toxicity_reasons,
    toxicity_scores,
    train_toxicity_model,
)
from tablewright.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.frames import frame, collect_tuples
from tests.llm.corpus import documents, random_text, with_conflicting_columns

LABEL_SCHEMA = "doc_id bigint, toxic int"


def training_rows():
    rng = random.Random(11)
    for doc_id in range(160):
        words = random_text(rng, rng.randint(20, 60)).split()
        toxic = doc_id % 4 == 0
        markers = (
            [f"Grumb{random_text(rng, 1)}", "fool,", "fool"]
            if toxic
            else ["kindly"] * (doc_id % 3)
        )
        for marker in markers:
            words.insert(rng.randint(0, len(words)), marker)
        yield doc_id, " ".join(words), int(toxic != (doc_id in (4, 5)))


@pytest.fixture(scope="module")
def model(spark):
    rows = list(training_rows())
    texts = [
        *(row[:2] for row in rows),
        rows[0][:2],
        (500, rows[0][1]),
        (501, "x"),
        (None, "y"),
    ]
    labels = [
        *(row[::2] for row in rows),
        (0, 0),
        (500, 1),
        (501, None),
        (None, 1),
        (999, 1),
    ]
    docs = documents(spark, texts, "toxic is_toxic digest words symbol")
    return train_toxicity_model(
        docs,
        with_conflicting_columns(frame(spark, LABEL_SCHEMA, labels), "text digest"),
    )


def extract_word_prefixes(text):
    words = regex.findall(WORD_PATTERN, (text or "").lower())
    return [{f"{word} "[:length] for length in (3, 5, 7, None)} for word in words]


def expected_evidence():
    doc_freqs = [Counter(), Counter()]
    for _, text, toxic in training_rows():
        doc_freqs[toxic].update(set().union(*extract_word_prefixes(text)))
    evidence = {}
    totals = [freqs.total() for freqs in doc_freqs]
    for prefix in doc_freqs[0] + doc_freqs[1]:
        rates = [freqs[prefix] / total for freqs, total in zip(doc_freqs, totals)]
        pooled = (doc_freqs[0][prefix] + doc_freqs[1][prefix]) / sum(totals)
        g_stat = 2 * sum(
            freqs[prefix] * math.log(rate / pooled)
            for freqs, rate in zip(doc_freqs, rates)
            if rate
        )
        if g_stat >= 15 and max(rates) >= 4 * min(rates):
            evidence[prefix] = g_stat
    return evidence


def expected_likelihoods(texts, evidence):
    def count_bigrams(text):
        candidates = (
            [(evidence[p], p) for p in prefixes if p in evidence]
            for prefixes in extract_word_prefixes(text)
        )
        return Counter(
            pairwise(
                [
                    SHARED_SYMBOL,
                    *(
                        max(matches, default=(0, SHARED_SYMBOL))[1]
                        for matches in candidates
                    ),
                ]
            )
        )

    class_bigrams = [Counter(), Counter()]
    for _, text, toxic in training_rows():
        class_bigrams[toxic] += count_bigrams(text)
    pooled = Counter(
        [
            *(symbol for _, symbol in class_bigrams[0] + class_bigrams[1]),
            *evidence,
            SHARED_SYMBOL,
        ]
    )

    def interpolate(counts, symbol, backoff):
        discounted = max(counts[symbol] - 0.75, 0)
        return (
            (discounted + 0.75 * len(counts) * backoff) / counts.total()
            if counts
            else backoff
        )

    def bigram_probability(bigrams, previous, symbol):
        backoff = interpolate(
            Counter(w for _, w in bigrams), symbol, pooled[symbol] / pooled.total()
        )
        successor_counts = Counter(
            {w: count for (h, w), count in bigrams.items() if h == previous}
        )
        return interpolate(successor_counts, symbol, backoff)

    for text in texts:
        doc_bigrams = count_bigrams(text)
        scored = doc_bigrams or Counter([(SHARED_SYMBOL, SHARED_SYMBOL)])
        log_likelihoods = (
            sum(
                count * math.log(bigram_probability(bigrams, *bigram))
                for bigram, count in scored.items()
            )
            for bigrams in reversed(class_bigrams)
        )
        yield doc_bigrams.total(), *(
            total / scored.total() for total in log_likelihoods
        )


def test_selects_expressions_that_discriminate_between_classes(model):
    evidence = expected_evidence()
    assert {"grumb", "fool ", "kindly "} <= evidence.keys()
    assert_same_rows(
        model.expressions.select("symbol", "evidence").collect(), evidence.items()
    )


def test_likelihoods_match_reference_models(spark, model):
    texts = [
        None,
        "",
        " ... $ ",
        "fool",
        "fool fool kindly GRUMBLY",
        "a fool b c kindly d",
    ]
    texts += [
        "filler " * 50_000 + "fool",
        *(text for _, text, _ in list(training_rows())[:9]),
    ]
    ids = [*range(len(texts) - 4), 3, 3, None, None]
    docs = documents(
        spark, [*zip(ids, texts), (4, texts[4])], "score margin digest place"
    )
    actual = toxicity_scores(docs, model).drop("margin", "score")
    expected = expected_likelihoods([*texts, texts[4]], expected_evidence())
    assert_same_rows(
        actual.collect(), [(n, *values) for n, values in zip([*ids, 4], expected)]
    )


def test_conditional_probabilities_sum_to_one_per_class(spark, model):
    symbols = [SHARED_SYMBOL, *expected_evidence()]
    bigrams = frame(spark, "previous string, symbol string", product(symbols, repeat=2))
    log_probs = model.models.with_log_probabilities(bigrams).groupBy("previous")
    totals = log_probs.agg(*(F.sum(F.exp(name)) for name in CLASSES)).drop("previous")
    assert_same_rows(totals.collect(), [(1.0, 1.0)] * len(symbols))


def test_unseen_words_are_scored_by_prefix_regardless_of_text_length(spark, model):
    rng = random.Random(2)
    abusive = f"{random_text(rng, 15)} grumbnewword fool "
    texts = [abusive, abusive * 2000, random_text(rng, 30), None, ""]
    actual = (
        toxicity_scores(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score > 0.7 for row in actual] == [True, True, False, False, False]
    assert all(0 <= row.score <= 1 for row in actual)
    assert toxicity_scores(documents(spark, []), model).collect() == []


def test_explanation_contributions_sum_to_margin(spark, model):
    texts = [
        None,
        "",
        "a fool b fool kindly",
        "plain words",
        "filler " * 20_000 + "fool",
    ]
    docs = documents(
        spark, [*enumerate(texts), (3, texts[3])], "odds times symbol contribution"
    )
    explanations = toxicity_reasons(docs, model).collect()
    margins = Counter()
    for row in explanations:
        margins[row.doc_id] += row.contribution
    reference = enumerate(expected_likelihoods(texts, expected_evidence()))
    expected = [
        (n, toxic - non_toxic)
        for n, (num_words, toxic, non_toxic) in reference
        if num_words
    ]
    assert_same_rows(margins.items(), expected, tolerance=1e-6)
    top_feature = max(
        (row for row in explanations if row.doc_id == 2),
        key=lambda row: row.contribution,
    )
    assert (top_feature.symbol[:3], top_feature.times) == ("foo", 2)


@pytest.mark.parametrize("size", [0, 300])
def test_threshold_report_matches_reference_metrics(spark, size):
    rng = random.Random(5)
    scores = [
        (n % 250 or None, rng.choice([n % 101 / 100, rng.random()]))
        for n in range(size)
    ]
    labels = [(n % 200 or None, rng.choice([0, 0, 1, None])) for n in range(size)]
    true_labels = dict(sorted(label for label in labels if None not in label))

    def expected_metrics(threshold):
        flagged = Counter(
            true_labels.get(doc_id) for doc_id, score in scores if score >= threshold
        )
        tp = flagged[1]
        positives = sum(true_labels.get(doc_id) == 1 for doc_id, _ in scores)
        precision_recall = (
            tp / total if total else None for total in (tp + flagged[0], positives)
        )
        return (
            threshold,
            flagged.total(),
            tp,
            positives - tp,
            flagged[0],
            *precision_recall,
        )

    scores_df = with_conflicting_columns(
        frame(spark, "doc_id bigint, score double", scores), "threshold row"
    )
    actual = threshold_report(scores_df, frame(spark, LABEL_SCHEMA, labels))
    assert_same_rows(
        actual.collect(), [expected_metrics(step / 100) for step in range(101)]
    )


def test_saved_model_reproduces_scores_and_is_overwritten_by_retraining(
    spark, model, tmp_path
):
    data_dir = str(tmp_path)
    model_dir = str(tmp_path / "model")
    docs = documents(spark, enumerate(["grumbly fool, fool", "kindly come in", None]))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    model.save(model_dir)
    frame(spark, LABEL_SCHEMA, [(0, 1), (1, 0)]).write.parquet(f"{data_dir}/unseen")
    options = ["--model", model_dir, "--labels", f"{data_dir}/unseen"]
    assert main(["score_toxicity", data_dir, data_dir, *options]) == 0
    thresholds = spark.read.parquet(f"{data_dir}/toxicity_thresholds")
    assert collect_tuples(thresholds.filter("threshold = 0.7")) == [
        (0.7, 1, 1, 0, 0, 1, 1)
    ]
    scores = spark.read.parquet(f"{data_dir}/toxicity_scores")
    assert_same_rows(scores.collect(), toxicity_scores(docs, model).collect())
    assert {
        row.doc_id
        for row in spark.read.parquet(f"{data_dir}/toxicity_reasons").collect()
    } == {0}

    frame(spark, LABEL_SCHEMA, []).write.parquet(f"{data_dir}/labels.parquet")
    assert main(["train_toxicity", data_dir, model_dir]) == 0
    empty_model = ToxicityModel.load(spark, model_dir)
    assert (empty_model.calibration, empty_model.expressions.count()) == (None, 0)


@pytest.mark.parametrize(("labels", "score"), [([], 0), ([(1, 1), (2, 1)], 1)])
def test_empty_or_single_class_labels_give_constant_score(spark, labels, score):
    docs = documents(spark, [(1, "some text"), (2, None)])
    model = train_toxicity_model(docs, frame(spark, LABEL_SCHEMA, labels))
    assert (
        collect_tuples(toxicity_scores(docs, model).select("score")) == [(score,)] * 2
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_root, tmp_path
):
    sf_dir = str(sample_root / "sf0.1")
    labels = read_table(spark, sf_dir, "labels")
    flip_expr = "if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic) AS toxic"
    labels.selectExpr("doc_id", flip_expr).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sf_dir}/documents.parquet")

    actual = queries.toxicity(spark, str(tmp_path)).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in actual
    )
    true_labels = dict(collect_tuples(labels.select("doc_id", "toxic")))
    confusion_matrix = Counter(
        (true_labels.get(row.doc_id), row.predicted) for row in actual if row.held_out
    )
    assert confusion_matrix[1, 1] > 0.8 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]
