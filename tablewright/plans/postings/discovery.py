"""Discover candidate skill vocabulary terms from their contexts in job descriptions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.literals import collection_literal
from tablewright.functions.text import strip
from tablewright.operators.joins import null_safe_join
from tablewright.plans.postings.rules import SKILLS
from tablewright.scratch import checkpoint, materialize

# Matches a word, including symbols used in tool names (C++, C#, Node.js, T-SQL), or any other
# non-whitespace character.
_TOKEN_PATTERN = r"(?U)\w++(?:[.-]\w++)*+[+#]*+|\S"
_NON_CONJUNCTION_WORD_PATTERN = r"(?i)\A(?!(?:and|or)\z)\P{L}*+\p{L}"

# A phrase such as "Power BI" is one term if it exceeds this share of its first word's occurrences.
_MIN_COHESION = 0.5


def _count_ngram_occurrences(
    positions: DataFrame, min_length: int, max_length: int
) -> DataFrame:
    """Count n-grams in the length range by context: two preceding tokens and one following."""

    def token_at(offset: Column | int) -> Column:
        return F.get("tokens", F.col("at") + offset)

    word_count = F.col("words")
    ngram = F.slice("tokens", F.col("at") + 1, word_count)
    spelling = F.array_join(ngram, " ").alias("spelling")
    neighbor_hash = F.xxhash64(
        F.lower(F.format_string("%s %s", token_at(-1), token_at(word_count)))
    ).alias("around")
    return (
        positions.withColumn(
            "words", F.explode(F.sequence(F.lit(min_length), F.lit(max_length)))
        )
        .filter(F.isnotnull(token_at(word_count - 1)))
        .filter(F.forall(ngram, lambda word: word.rlike(_NON_CONJUNCTION_WORD_PATTERN)))
        .groupBy(
            spelling, word_count, neighbor_hash, F.lower(token_at(-2)).alias("earlier")
        )
        .agg(F.sum("count").alias("uses"))
        .withColumn("phrase", F.lower("spelling"))
    )


def _filter_cohesive_phrases(phrases: DataFrame, ngram_counts: DataFrame) -> DataFrame:
    """Keep phrases whose `mentions` account for most occurrences of their first word."""
    unigrams = ngram_counts.filter(~F.col("phrase").contains(" "))
    word_totals = unigrams.groupBy(F.col("phrase").alias("first")).agg(
        F.sum("uses").alias("total")
    )
    by_first_word = phrases.withColumn("first", F.substring_index("phrase", " ", 1))
    with_totals = null_safe_join(by_first_word, word_totals, ["first"], "inner")
    return with_totals.filter(F.col("mentions") > F.col("total") * _MIN_COHESION)


def _count_candidate_phrases(postings: DataFrame, min_contexts: int) -> DataFrame:
    """Count unigrams and bigrams, then iteratively extend cohesive phrases to longer n-grams.

    A phrase is extended only if it occurs in enough contexts, and each iteration doubles the
    maximum length. Descriptions repeat whole lines, so each distinct line is tokenized once and
    weighted by its count.
    """
    lines = postings.select(F.explode(F.split("job_description", "\n")).alias("line"))
    tokens = F.regexp_extract_all("line", F.lit(_TOKEN_PATTERN), 0).alias("tokens")
    tokenized = materialize(lines.groupBy("line").count().select(tokens, "count"))
    positions = tokenized.select("*", F.posexplode("tokens").alias("at", "word")).drop(
        "word"
    )

    length = 2
    ngram_counts = new_counts = materialize(
        _count_ngram_occurrences(positions, 1, length)
    )
    while True:
        longest_ngrams = new_counts.filter(F.col("words") == length).groupBy("phrase")
        phrase_counts = longest_ngrams.agg(
            F.sum("uses").alias("mentions"), F.count("*").alias("places")
        )
        extendable = materialize(
            _filter_cohesive_phrases(
                phrase_counts.filter(F.col("places") >= min_contexts), ngram_counts
            )
        )
        if extendable.isEmpty():
            return ngram_counts
        prefix = F.lower(F.array_join(F.slice("tokens", F.col("at") + 1, length), " "))
        prefix_positions = null_safe_join(
            positions.withColumn("phrase", prefix), extendable, ["phrase"], "left_semi"
        )
        new_counts = materialize(
            _count_ngram_occurrences(prefix_positions, length + 1, 2 * length)
        )
        ngram_counts = ngram_counts.union(new_counts)
        length = 2 * length


def _with_masked_contexts(ngram_counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Flag `known` phrases and add a `context` hash, masking skills in the `earlier` token."""
    built_in_skills = vocabulary.sparkSession.tvf.explode(
        collection_literal(SKILLS, "array<string>")
    )
    terms = (
        vocabulary.select("term")
        .union(built_in_skills)
        .select(F.lower(strip(F.col("term"))))
    )
    known_skills = terms.toDF("phrase").dropna().distinct()
    skill_suffixes = known_skills.select(
        F.substring_index("phrase", " ", -1).alias("earlier")
    ).distinct()

    flagged = null_safe_join(
        ngram_counts, known_skills.withColumn("known", F.lit(True)), ["phrase"]
    )
    masked = null_safe_join(
        flagged, skill_suffixes.withColumn("mask", F.lit("a skill")), ["earlier"]
    )
    context = F.xxhash64(F.coalesce("mask", "earlier"), "around").alias("context")
    return masked.select("phrase", "spelling", "known", context, "uses")


def discover_terms(
    postings: DataFrame,
    vocabulary: DataFrame,
    min_contexts: int = 3,
    min_score: float = 0.25,
) -> DataFrame:
    """Find phrases that share contexts with known skills but are not in `vocabulary` or `SKILLS`.

    A context such as "exposure to ... or" is rated by the share of its occurrences that contain a
    known skill. A phrase's `score` is the mean context rating over its occurrences. Returns the
    `term` in its most frequent spelling, its `mentions`, and the number of `contexts` it shares
    with known skills, ordered by descending score.
    """
    ngram_counts = checkpoint(
        _with_masked_contexts(
            _count_candidate_phrases(postings, min_contexts), vocabulary
        )
    )
    known_skill_share = F.sum(F.when(F.col("known"), F.col("uses"))) / F.sum("uses")
    context_ratings = (
        ngram_counts.groupBy("context").agg(known_skill_share.alias("rating")).dropna()
    )

    spelling_stats = (
        null_safe_join(
            ngram_counts.filter(F.isnull("known")), context_ratings, ["context"]
        )
        .groupBy("phrase", "spelling")
        .agg(
            F.sum("uses").alias("mentions"),
            F.sum(F.col("uses") * F.col("rating")).alias("evidence"),
            F.count_distinct(F.when(F.isnotnull("rating"), F.col("context"))).alias(
                "contexts"
            ),
        )
    )
    phrase_stats = spelling_stats.groupBy("phrase").agg(
        F.min(F.struct(F.negative("mentions"), "spelling"))["spelling"].alias("term"),
        F.sum("mentions").alias("mentions"),
        F.max("contexts").alias("contexts"),
        (F.sum("evidence") / F.sum("mentions")).alias("score"),
    )
    candidates = phrase_stats.filter(
        (F.col("contexts") >= min_contexts) & (F.col("score") >= min_score)
    )
    new_terms = _filter_cohesive_phrases(candidates, ngram_counts).select(
        "term", "mentions", "contexts", "score"
    )
    return new_terms.orderBy(F.desc("score"), "term")
