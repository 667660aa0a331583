"""Test corpus queries that have a SQL equivalent against DuckDB on the sample tables."""

import pytest

from tablewright.llm import queries, sql
from tablewright.llm.__main__ import main
from tablewright.sources.tables import read_table
from tests.comparison import assert_matches_sql


@pytest.fixture(scope="module")
def corpus_dir(spark, sample_root, tmp_path_factory):
    """Write the smallest sample tables, adding duplicates with new IDs and rows with only an ID."""
    output_dir = tmp_path_factory.mktemp("corpus")
    for name, key in (
        ("documents", "doc_id"),
        ("embeddings", "vec_id"),
        ("pages", "page_id"),
    ):
        sample_df = read_table(spark, str(sample_root / "sf0.001"), name)
        duplicates_df = sample_df.filter(sample_df[key] % 5 == 0).withColumn(
            key, -1 - sample_df[key]
        )
        nulls_df = spark.range(2**40, 2**40 + 2).toDF(key)
        combined_df = sample_df.union(duplicates_df).unionByName(
            nulls_df, allowMissingColumns=True
        )
        combined_df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_dedup, sql.EXACT_DEDUP),
        (queries.jaccard_join, sql.JACCARD_JOIN),
        (queries.embedding_dedup, sql.EMBEDDING_DEDUP),
        (queries.warc_round_trip, sql.WARC_ROUND_TRIP),
    ],
    ids=["exact", "jaccard", "embedding", "warc"],
)
def test_query_matches_sql(spark, corpus_dir, query, statement):
    assert_matches_sql(query(spark, corpus_dir), statement, corpus_dir)


def test_cli_runs_query_and_writes_output(spark, corpus_dir, tmp_path):
    main(["source_mixing", corpus_dir, str(tmp_path)])
    output_df = spark.read.parquet(str(tmp_path / "source_mixing"))
    assert output_df.count() == read_table(spark, corpus_dir, "documents").count()
