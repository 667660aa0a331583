"""Tag text using a vocabulary table of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import WORD_CHARACTER, fold_case, strip
from tablewright.operators.joins import null_safe_join
from tablewright.operators.ranking import deduplicate_keep_first
from tablewright.scratch import checkpoint

BROADCAST_THRESHOLD_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 64


def _normalize_case(text: Column) -> Column:
    """Apply `fold_case` and normalize Greek sigma, whose lowercase form depends on its position."""
    return F.replace(fold_case(text), F.lit("ς"), F.lit("σ"))


def _tokenize(text_col: str) -> Column:
    """Split text into distinct word and symbol tokens."""
    return F.array_distinct(
        F.regexp_extract_all(text_col, F.lit(r"[\p{L}\p{N}_]+|\S"), 0)
    )


def _index_terms_by_rarest_token(
    vocabulary: DataFrame, term_col: str, label_col: str
) -> DataFrame:
    """Return each valid term and label with the term's least frequent `_token` in the vocabulary."""
    terms = vocabulary.select(
        _normalize_case(strip(F.col(term_col))).alias("_term"), label_col
    ).dropna()
    tokens = terms.withColumn("_token", F.explode(_tokenize("_term")))
    with_counts = null_safe_join(
        tokens, tokens.groupBy("_token").agg(F.count("*").alias("_uses")), ["_token"]
    )
    is_symbol = ~F.col("_token").rlike(WORD_CHARACTER)
    rarity_order = (is_symbol, "_uses", F.length("_token").desc(), "_token")
    is_one_word = ~is_symbol & (F.col("_term") == F.col("_token"))
    indexed_terms = deduplicate_keep_first(
        with_counts, ["_term", label_col], *rarity_order
    )
    return indexed_terms.select(
        "_term", label_col, "_token", is_one_word.alias("_is_one_word")
    )


def _contains_whole_term(text: Column, term: Column) -> Column:
    escaped_term = F.concat(
        F.lit(r"\Q"), F.replace(term, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E")
    )
    pattern_template = f"%1$s(?<!{WORD_CHARACTER}%1$s)(?!{WORD_CHARACTER})"
    return text.contains(term) & F.regexp_like(
        text, F.format_string(pattern_template, escaped_term)
    )


def tag_by_terms(
    df: DataFrame,
    id_col: str,
    text_col: str,
    vocabulary: DataFrame,
    term_col: str,
    label_col: str,
    broadcast_threshold_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return distinct (`id_col`, `label_col`) pairs where the text contains one of the label's terms.

    Terms match literally and case-insensitively, and must not be adjacent to a letter, digit or
    underscore. Nested and overlapping terms all match. Candidates come from an equi-join on one
    token per term, so the cost scales with the number of matches rather than the vocabulary size.
    """
    terms = checkpoint(_index_terms_by_rarest_token(vocabulary, term_col, label_col))
    row_bytes = (
        F.octet_length(F.concat("_term", "_token", label_col)) + _ROW_OVERHEAD_BYTES
    )
    estimated_bytes = terms.agg(F.sum(row_bytes)).first()[0] or 0

    texts = df.select(id_col, _normalize_case(F.col(text_col)).alias("_text"))
    tokens = texts.withColumn("_token", F.explode(_tokenize("_text")))
    if estimated_bytes <= broadcast_threshold_bytes:
        candidates = tokens.join(F.broadcast(terms), "_token")
    else:
        # Drop the text and join it back afterwards to avoid shuffling it once per token.
        candidates = tokens.drop("_text").join(terms, "_token").join(texts, id_col)
    matches = candidates.filter(
        F.col("_is_one_word") | _contains_whole_term(F.col("_text"), F.col("_term"))
    )
    return matches.select(id_col, label_col).distinct()
