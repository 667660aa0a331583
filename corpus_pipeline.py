"""Pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes the session, the previous stage's output and the input table directory. All but
the last preserve the input schema, including any extra columns. Every stage processes texts of
any length without truncation and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tablewright.llm.exact_dedup import exact_copies
from tablewright.llm.jaccard_join import jaccard_classes
from tablewright.llm.language_id import filter_by_language_score, train_language_model
from tablewright.llm.mixing import Mixture, proportional_weights, tempered_weights
from tablewright.llm.packing import packing_plan
from tablewright.llm.queries import PACKING_TOKENIZER, SEQUENCE_TOKENS, tokenizer_file
from tablewright.llm.selection import apply_dedup_decisions
from tablewright.scratch import materialized, scratch_scope
from tablewright.sources.files import Folder
from tablewright.sources.sinks import Output
from tablewright.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on labelled documents and drop those in no known language.

    Texts that are null, empty or contain no letters are dropped. A null `lang` or id does not
    affect filtering, and duplicate rows get the same result.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate rows and deduplicate texts that differ only in whitespace.

    Keeps the longest text, breaking ties by smallest id. Null text is treated as empty, and rows
    with a null id are always kept.
    """
    return apply_dedup_decisions(docs, exact_copies(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    See `jaccard_classes` for null, empty and short texts. Rows that share an id are reduced to
    one, and rows with a null id are always kept.
    """
    return apply_dedup_decisions(docs, jaccard_classes(docs, threshold=0.8, words=5))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select one period of a mixture that downsamples sources larger than the mean.

    Each source contributes exactly its weight. A null source forms its own group, text is ignored,
    and rows with null or duplicate ids are counted.
    """
    return Mixture(docs, tempered_weights(docs), periods=1).selection()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a training sequence and a position within it.

    `sequence_id` increases in mixture order. Stored tables are unordered, but the source counts of
    one period equal its weights, so the schedule can be rebuilt from the ids alone. Null or empty
    text becomes a single end token, and rows with null or duplicate ids are also packed.
    """
    ids_df = docs.select("doc_id", "source")
    schedule_df = Mixture(ids_df, proportional_weights(ids_df), periods=1).schedule()
    return packing_plan(
        docs, tokenizer_file(PACKING_TOKENIZER), SEQUENCE_TOKENS, order=schedule_df
    )


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sequence_packing", pack_sequences),
]


@materialized
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` in order on the `documents` table, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialized(stage)(spark, docs, sf_dir)
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Like `run`, but checkpoint each stage's output under the stage name in `folder`.

    Rerun to resume an interrupted pipeline: completed stages are read from their checkpoints.
    """
    docs = read_table(spark, sf_dir, "documents")
    markers = Folder(spark, f"{folder}/finished")
    for name, stage in STAGES:
        if name not in markers.names():
            with scratch_scope():
                Output(folder).write(stage(spark, docs, sf_dir), name)
            markers.publish_text(name, sf_dir)
        elif (previous_input_dir := markers.read_text(name)) != sf_dir:
            raise ValueError(
                f"{folder} holds a run on {previous_input_dir}; name another folder."
            )
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
