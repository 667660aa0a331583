"""Queries that run the corpus operators with production settings on a directory of tables.

`documents` has `doc_id`, `text`, `lang`, `source` and `n_chars`; `embeddings` has `vec_id`,
`embedding` and `label`; `pages` has `page_id`, `url` and `html`; `labels` has `doc_id` and `toxic`;
`conversations` has `conv_id`, `turn`, `role` and `text`.
"""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.conversation_repair import repaired_turns
from tablewright.llm.embedding_dedup import embedding_components
from tablewright.llm.exact_dedup import to_normalized_bytes, exact_copies
from tablewright.llm.jaccard_join import jaccard_classes
from tablewright.llm.language_id import train_language_model, with_language
from tablewright.llm.merkle import merkle_manifest
from tablewright.llm.mixing import Mixture, Weights, tempered_weights
from tablewright.llm.packing import packing_plan
from tablewright.llm.pii import pseudonymize_pii
from tablewright.llm.substring_dedup import remove_duplicate_spans
from tablewright.llm.token_counts import with_token_counts
from tablewright.llm.toxicity import toxicity_scores, train_toxicity_model
from tablewright.llm.warc import WarcArchive, resolve_revisits
from tablewright.operators.partitioning import ensure_parallelism
from tablewright.scratch import materialize, materialized, scratch_folder
from tablewright.sources.tables import read_table

COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 4096
SEQUENCE_TOKENS = 2048
TOXICITY_THRESHOLD = 0.7

# Spark config key for the pseudonymization secret. Set it before publishing any results.
PII_SECRET_CONF_KEY = "spark.tablewright.pii.secret"
_DEV_PII_SECRET = "trial runs only"

_log = logging.getLogger(__name__)


def tokenizer_file(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "documents"), "doc_id")


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def token_counts(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    tokenizer_path = tokenizer_file(COUNTING_TOKENIZER, tokenizers)
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    counts = with_token_counts(_read_documents(spark, data_dir), tokenizer_path)
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of matches."""
    return jaccard_classes(_read_documents(spark, data_dir), threshold=0.8, words=5)


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Return the training sequence and offset of each document piece."""
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER, tokenizers)
    return packing_plan(
        _read_documents(spark, data_dir), tokenizer_path, SEQUENCE_TOKENS, end_id=0
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate component within its label and its number of matches."""
    return embedding_components(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def source_mixing(
    spark: SparkSession, data_dir: str, weights: Weights | None = None
) -> DataFrame:
    """Return each document's position in the mixture schedule, if it has one.

    Large sources are downweighted by default.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    if weights is None:
        return Mixture(docs, tempered_weights(docs), periods=1).schedule()
    return Mixture(docs, weights).schedule()


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` quarter from training."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", _assign_fold(4) == 2)
    model = train_language_model(docs.filter(~F.col("held_out")))
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text digest and the canonical document among its exact duplicates."""
    docs = _read_documents(spark, data_dir)
    digest = F.sha2(to_normalized_bytes("text"), 256).alias("text_sha256")
    hashed_docs = docs.select("doc_id", F.struct(F.length("text"), digest).alias("row"))
    digests = hashed_docs.groupBy("doc_id").agg(
        F.max("row")["text_sha256"].alias("text_sha256")
    )
    return exact_copies(docs).join(digests, "doc_id")


@materialized
def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive, read it back and return each page's record metadata."""
    archive = WarcArchive(spark, output or scratch_folder(spark, "archive"))
    archive.write(read_table(spark, data_dir, "pages"), min_revisit_bytes=1000)
    payload_stats = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": F.sha1("payload"),
    }
    records = materialize(
        archive.records().withColumns(payload_stats).drop("payload", "url")
    )
    refers_to = F.col("original_page_id").alias("refers_to")
    return resolve_revisits(records, *payload_stats).select(
        "page_id", *payload_stats, "record_type", refers_to
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of at least 100 bytes.

    Returns each document's removal statistics and a digest of its remaining bytes.
    """
    bytes_removed = F.aggregate(
        "spans", F.lit(0), lambda total, span: total + span.stop - span.start
    )
    return remove_duplicate_spans(_read_documents(spark, data_dir), length=100).select(
        "doc_id",
        "n_bytes",
        bytes_removed.cast("bigint").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and a summary of the PII replaced."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    secret = spark.conf.get(PII_SECRET_CONF_KEY, _DEV_PII_SECRET)
    if secret == _DEV_PII_SECRET:
        _log.warning(
            "Anyone can test guesses against these surrogates; set %s.",
            PII_SECRET_CONF_KEY,
        )
    return pseudonymize_pii(docs, secret).withColumn(
        "kinds", F.array_join("kinds", ", ")
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the `held_out` third's labels from training."""
    docs = _read_documents(spark, data_dir)
    held_out = _assign_fold(3) == 1
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scores = toxicity_scores(docs, model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "margin"
    )


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's digest and inclusion proof, along with the dataset's Merkle root."""
    return merkle_manifest(read_table(spark, data_dir, "documents"))


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's turns after applying its minimum-cost repair."""
    return repaired_turns(read_table(spark, data_dir, "conversations"))
