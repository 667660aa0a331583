"""Toxicity scoring that compares Kneser-Ney language models of toxic and ordinary text.

Both models share one vocabulary. A word maps to itself, or to one of its stems, if that symbol
discriminates between the classes in the labelled data. All other words, especially rare ones, map
to a single shared out-of-vocabulary symbol. Given that symbol, the actual word is equally likely
under both models, so it cancels out of the likelihood ratio.

This also keeps scoring cheap. Only the positions of in-vocabulary symbols are shuffled and looked
up, and the gaps between them are just counted. All counts are integers and stay in DataFrames.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.literals import collection_literal
from tablewright.llm.kneser_ney import BigramModels
from tablewright.llm.selection import broadcast_if_small, prefilter_by_bitmap
from tablewright.operators.columns import with_columns_no_inline
from tablewright.operators.joins import null_safe_join
from tablewright.scratch import materialize
from tablewright.sources.releases import Releases
from tablewright.sources.sinks import Output

CLASSES = ("toxic", "ordinary")
SHARED_SYMBOL = "<shared>"
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]++"

# End-of-text sentinel whose position gives the word count. It is not scored.
_END = "$"
_TEXT_KEYS = ("doc_id", "digest")
# Calibration bins are about 1% of the margin's magnitude wide, and 1e-6 wide near zero.
_MARGIN_UNIT, _STEPS_PER_E = 1e-4, 100
_COUNT_TABLES = ("pairs", "contexts", "backoffs")


def _words() -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(WORD_PATTERN), 0
    )


def _word_forms(word: Column, stem_lengths: Sequence[int]) -> Column:
    """Return a word's candidate symbols: the full word with a trailing space, and its stems."""
    full_word = F.concat(word, F.lit(" "))
    return F.array(
        full_word, *(F.substring(full_word, 1, length) for length in stem_lengths)
    )


def _sum_by_class(weight: Column) -> list[Column]:
    """Build one aggregate per class that sums `weight` over its rows and rounds to an integer."""
    class_masks = (F.col("is_toxic"), ~F.col("is_toxic"))
    totals = (
        F.rint(F.sum(weight * mask.cast("int"))).cast("bigint") for mask in class_masks
    )
    return [total.alias(name) for total, name in zip(totals, CLASSES)]


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    labels_by_doc = labels.filter(F.isnotnull("toxic")).groupBy("doc_id")
    return labels_by_doc.agg(F.some(F.col("toxic").cast("boolean")).alias("is_toxic"))


def _build_training_set(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return training rows of `doc_id`, `text` and `is_toxic`, with the `count` of identical rows.

    When several ids share a text and a label, only one id is kept.
    """
    doc_labels = materialize(_aggregate_labels(labels))
    texts = docs.select("doc_id", "text")
    digests = prefilter_by_bitmap(texts, doc_labels).select(
        "doc_id", F.xxhash64("text").alias("digest")
    )
    duplicate_groups = (
        digests.groupBy(*_TEXT_KEYS)
        .count()
        .join(doc_labels, "doc_id")
        .groupBy("digest", "is_toxic")
    )
    first_doc_aggs = F.min("doc_id").alias("doc_id"), F.min_by("count", "doc_id").alias(
        "count"
    )
    deduplicated = materialize(duplicate_groups.agg(*first_doc_aggs))
    candidates = prefilter_by_bitmap(texts, deduplicated).withColumn(
        "digest", F.xxhash64("text")
    )
    return candidates.join(broadcast_if_small(deduplicated), list(_TEXT_KEYS))


def _select_vocabulary(
    training_set: DataFrame,
    stem_lengths: Sequence[int],
    min_evidence: float,
    min_ratio: float,
) -> DataFrame:
    """Select each `symbol` that discriminates between classes, with its document count per class.

    `evidence` is the G statistic of the two counts relative to the class totals.
    """
    words = with_columns_no_inline(training_set, {"words": F.array_distinct(_words())})
    forms = F.array_distinct(
        F.flatten(F.transform("words", lambda word: _word_forms(word, stem_lengths)))
    )
    occurrences = words.select("is_toxic", "count", F.explode(forms).alias("symbol"))
    counts = materialize(
        occurrences.groupBy("symbol").agg(*_sum_by_class(1 / F.col("count")))
    )
    class_totals = [
        max(total or 0, 1) for total in counts.select(*map(F.sum, CLASSES)).first()
    ]

    rates = [F.col(name) / total for name, total in zip(CLASSES, class_totals)]
    pooled_rate = sum(map(F.col, CLASSES)) / sum(class_totals)
    g_terms = (
        F.zeroifnull(F.col(name) * F.log(rate / pooled_rate))
        for name, rate in zip(CLASSES, rates)
    )
    with_evidence = counts.withColumn("evidence", 2 * sum(g_terms))
    meets_min_ratio = F.greatest(*rates) >= min_ratio * F.least(*rates)
    return materialize(
        with_evidence.filter(meets_min_ratio & (F.col("evidence") >= min_evidence))
    )


def _count_bigrams(
    docs: DataFrame, vocabulary: DataFrame, stem_lengths: Sequence[int]
) -> DataFrame:
    """Count each text's (`previous`, `symbol`) bigrams as `times`.

    `SHARED_SYMBOL` precedes the first word. Every text, even one without words, has a row for the
    (`SHARED_SYMBOL`, `SHARED_SYMBOL`) bigram.
    """
    words = F.posexplode(F.array_append(_words(), _END)).alias("place", "word")
    words = docs.select("doc_id", F.xxhash64("text").alias("digest"), "text").select(
        *_TEXT_KEYS, words
    )
    forms = words.select(
        *_TEXT_KEYS,
        "place",
        F.explode(_word_forms(F.col("word"), stem_lengths)).alias("symbol"),
    )
    end_sentinel = docs.sparkSession.range(1, numPartitions=1).select(
        F.lit(f"{_END} "), F.lit(0.0)
    )
    symbol_lookup = vocabulary.select("symbol", "evidence").union(end_sentinel)
    matches = prefilter_by_bitmap(forms, symbol_lookup, "symbol").join(
        symbol_lookup, "symbol"
    )
    best_symbol = F.max(F.struct("evidence", "symbol"))["symbol"].alias("symbol")
    matches = matches.groupBy(*_TEXT_KEYS, "place").agg(best_symbol)

    text_window = Window.partitionBy(*_TEXT_KEYS).orderBy("place")
    with_gaps = matches.withColumns(
        {
            "previous": F.lag("symbol", default=SHARED_SYMBOL).over(text_window),
            "gap": F.col("place") - F.lag("place", default=-1).over(text_window) - 1,
        }
    )
    previous = F.col("previous")
    symbol = F.col("symbol")
    gap = F.col("gap")
    shared = F.lit(SHARED_SYMBOL)
    transitions = [
        (previous, shared, F.least(gap, F.lit(1))),
        (shared, shared, F.greatest(gap - 1, F.lit(0))),
        (
            F.when(gap > 0, shared).otherwise(previous),
            symbol,
            (symbol != f"{_END} ").cast("int"),
        ),
    ]
    names = ("previous", "symbol", "times")
    structs = (
        F.struct(*(expr.alias(name) for expr, name in zip(transition, names)))
        for transition in transitions
    )
    bigrams = with_gaps.select(*_TEXT_KEYS, F.inline(F.array(*structs)))
    bigrams = bigrams.filter(
        (F.col("times") > 0) | ((previous == SHARED_SYMBOL) & (symbol == SHARED_SYMBOL))
    )
    return bigrams.groupBy(*_TEXT_KEYS, "previous", "symbol").agg(
        F.sum("times").alias("times")
    )


def _compute_margins(bigrams: DataFrame, models: BigramModels) -> DataFrame:
    """Compute each text's `n_words`, per-word log-likelihood per class, and their `margin`."""
    word_count = F.sum("times")

    def mean_log_likelihood(name: str) -> Column:
        return F.coalesce(
            F.try_divide(F.sum(F.col("times") * F.col(name)), word_count), F.max(name)
        )

    toxic, ordinary = map(mean_log_likelihood, CLASSES)
    return (
        models.with_log_probabilities(bigrams)
        .groupBy(*_TEXT_KEYS)
        .agg(
            word_count.alias("n_words"),
            toxic.alias("toxic_likelihood"),
            ordinary.alias("ordinary_likelihood"),
            (toxic - ordinary).alias("margin"),
        )
    )


def _quantize_margin(margin: Column) -> Column:
    return F.rint(F.asinh(margin / _MARGIN_UNIT) * _STEPS_PER_E)


def _fit_calibration(margins: DataFrame) -> IsotonicRegressionModel | None:
    """Fit an isotonic regression from margin to toxic label rate, using a few thousand bins."""
    bins = margins.groupBy(_quantize_margin(F.col("margin"))).agg(
        F.round(F.avg("margin"), 9).alias("margin"),
        F.avg(F.col("is_toxic").cast("double")).alias("label"),
        F.count("*").alias("texts"),
    )
    bins = materialize(bins.select("margin", "label", "texts"))
    estimator = IsotonicRegression(
        featuresCol="margin", weightCol="texts", predictionCol="score"
    )
    return None if bins.isEmpty() else estimator.fit(bins)


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary (`expressions`), two language `models` and the score `calibration`."""

    stems: tuple[int, ...]
    expressions: DataFrame
    models: BigramModels
    calibration: IsotonicRegressionModel | None

    def save(self, path: str) -> None:
        """Save the model as the next release at `path`, for reuse after the application ends."""
        spark = self.expressions.sparkSession
        settings = spark.range(1, numPartitions=1).select(
            collection_literal(list(self.stems), "array<int>").alias("stems"),
            F.lit(self.models.discount).alias("discount"),
            F.lit(self.calibration is not None).alias("calibrated"),
        )
        count_tables = {name: getattr(self.models, name) for name in _COUNT_TABLES}
        with Releases(spark, Output(path)).staging() as release:
            release.write_all(
                {"settings": settings, "expressions": self.expressions, **count_tables}
            )
            if self.calibration is not None:
                self.calibration.save(release.folder("calibration").path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model saved at `path`. Its tables are read lazily from that location."""
        release = Releases(spark, Output(path)).current()
        stem_lengths, discount, is_calibrated = release.dataset(
            spark, "settings"
        ).first()
        count_tables = {name: release.dataset(spark, name) for name in _COUNT_TABLES}
        calibration_path = release.folder("calibration").path
        return cls(
            tuple(stem_lengths),
            release.dataset(spark, "expressions"),
            BigramModels(CLASSES, discount, **count_tables),
            IsotonicRegressionModel.load(calibration_path) if is_calibrated else None,
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    stem_lengths: Sequence[int] = (3, 5, 7),
    min_evidence: float = 15.0,
    min_ratio: float = 4.0,
    discount: float = 0.75,
) -> ToxicityModel:
    """Train a model on the full text of all `docs` whose `toxic` value in `labels` is 0 or 1.

    A word, or its prefix of a length in `stem_lengths`, enters the vocabulary if it is at least
    `min_ratio` times as frequent in one class as in the other, with a G statistic of at least
    `min_evidence` (15 is a p-value of about 1e-4). Null labels and ids are ignored, an id with both
    labels is toxic, and duplicate texts count once. The model does not depend on row order.
    """
    training_set = _build_training_set(docs, labels)
    vocabulary = _select_vocabulary(training_set, stem_lengths, min_evidence, min_ratio)
    text_labels = materialize(training_set.select(*_TEXT_KEYS, "is_toxic").distinct())
    bigrams = materialize(_count_bigrams(training_set, vocabulary, stem_lengths))

    by_bigram = (
        bigrams.join(text_labels, list(_TEXT_KEYS))
        .filter("times > 0")
        .groupBy("previous", "symbol")
    )
    counts = materialize(by_bigram.agg(*_sum_by_class(F.col("times"))))
    shared_symbol_df = docs.sparkSession.range(1, numPartitions=1).select(
        F.lit(SHARED_SYMBOL)
    )
    models = BigramModels.fit(
        counts, vocabulary.select("symbol").union(shared_symbol_df), CLASSES, discount
    )
    calibration = _fit_calibration(
        _compute_margins(bigrams, models).join(text_labels, list(_TEXT_KEYS))
    )
    return ToxicityModel(tuple(stem_lengths), vocabulary, models, calibration)


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and a toxicity `score` from 0 to 1, based only on its full `text`.

    The score is the fraction of toxic labels among training texts with the same `margin`. The
    margin is `toxic_likelihood` minus `ordinary_likelihood`, both log-likelihoods averaged over
    `n_words`. A null or empty text scores like one with only out-of-vocabulary words. A model
    trained without labels always scores 0. Ids may be null or duplicated; other columns are ignored.
    """
    margins = _compute_margins(
        _count_bigrams(docs, model.expressions, model.stems), model.models
    )
    doc_keys = docs.select("doc_id", F.xxhash64("text").alias("digest"))
    with_margins = null_safe_join(doc_keys, margins, _TEXT_KEYS).drop("digest")
    if model.calibration is None:
        return with_margins.withColumn("score", F.lit(0.0))
    return model.calibration.transform(with_margins)


def toxicity_reasons(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return every `symbol` in each text, with its count (`times`) and its `contribution`.

    A symbol is a vocabulary word with a trailing space, a vocabulary stem, or `SHARED_SYMBOL` for
    all other words. A text's contributions sum to its `margin`, so positive values indicate
    toxicity. A text without words has no rows. Texts that share a `doc_id` are distinguished by
    `digest`, and `times` is summed across duplicate rows.
    """
    bigrams = _count_bigrams(docs, model.expressions, model.stems).filter("times > 0")
    toxic, ordinary = map(F.col, CLASSES)
    by_symbol = model.models.with_log_probabilities(bigrams).groupBy(
        *_TEXT_KEYS, "symbol"
    )
    log_ratio = F.sum(F.col("times") * (toxic - ordinary)).alias("odds")
    symbol_totals = by_symbol.agg(F.sum("times").alias("times"), log_ratio)
    contribution = F.col("odds") / F.sum("times").over(Window.partitionBy(*_TEXT_KEYS))
    return symbol_totals.select(
        *_TEXT_KEYS, "symbol", "times", contribution.alias("contribution")
    )


def threshold_report(
    scores: DataFrame, labels: DataFrame, steps: int = 100
) -> DataFrame:
    """Compute classification metrics at each `threshold` from 0 to 1, in `steps` equal increments.

    `flagged` counts the rows of `scores` at or above the threshold. Among labelled rows, `caught`,
    `missed` and `false_alarms` count true positives, false negatives and false positives.
    `precision` and `recall` are null when their denominator is zero. Use held-out labels. An id
    with both labels is toxic, and null or unlabelled ids count only towards `flagged`.
    Rows are aggregated by threshold before the shuffle, and empty input gives zero counts.
    """
    thresholds = [step / steps for step in range(steps + 1)]
    thresholds_met = F.filter(
        collection_literal(thresholds, "array<double>"), lambda x: x <= F.col("score")
    )
    binned = scores.select(
        "doc_id", F.array_max(thresholds_met).alias("threshold"), F.lit(1).alias("row")
    )
    binned = binned.join(_aggregate_labels(labels), "doc_id", "left").drop("doc_id")
    all_thresholds = scores.sparkSession.range(steps + 1).select(
        (F.col("id") / steps).alias("threshold")
    )
    bin_counts = (
        binned.unionByName(all_thresholds, allowMissingColumns=True)
        .groupBy("threshold")
        .agg(F.count("row").alias("rows"), *_sum_by_class(F.lit(1)))
        .fillna(0, list(CLASSES))
    )
    cumulative_window = Window.orderBy(F.desc("threshold"))
    flagged, true_positives, false_positives = (
        F.sum(name).over(cumulative_window) for name in ("rows", *CLASSES)
    )
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_toxic = F.sum("toxic").over(full_window)
    return bin_counts.select(
        "threshold",
        flagged.alias("flagged"),
        true_positives.alias("caught"),
        (total_toxic - true_positives).alias("missed"),
        false_positives.alias("false_alarms"),
        F.try_divide(true_positives, true_positives + false_positives).alias(
            "precision"
        ),
        F.try_divide(true_positives, total_toxic).alias("recall"),
    )
