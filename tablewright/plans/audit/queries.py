"""Data quality checks on raw inputs, run against a directory of Parquet tables.

`product_files` and `posting_files` are archive tables with one complete CSV export per row.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.partitioning import ensure_parallelism
from tablewright.operators.sketches import sketch_profile
from tablewright.plans.etl import log_malformed
from tablewright.sources.exports import (
    archived_exports,
    validate_files,
    parse_file_records,
)
from tablewright.sources.sinks import Output
from tablewright.sources.tables import POSTINGS, PRODUCTS, Layout, read_table

_ARCHIVES = {
    "products": ("product_files", PRODUCTS),
    "postings": ("posting_files", POSTINGS),
}
_RAW_TABLES = {"product_listings": PRODUCTS, "job_postings": POSTINGS}


def _read_archived_records(
    spark: SparkSession, data_dir: str, table: str, layout: Layout
) -> DataFrame:
    files = read_table(spark, data_dir, table).select("file_id", "content")
    return parse_file_records(ensure_parallelism(files, "file_id"), layout)


def archived_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all archived product exports into one raw table and log malformed files."""
    exports = archived_exports(read_table(spark, data_dir, "product_files"), PRODUCTS)
    log_malformed(exports.malformed())
    return exports.rows().drop("file")


def archived_listing_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file ID, record number and name of each archived listing."""
    return archived_listings(spark, data_dir).select("file_id", "record_no", "name")


def validate_csv_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return a report of missing columns and field count mismatches per archived export."""
    validation_results = (
        validate_files(_read_archived_records(spark, data_dir, table, layout)).select(
            F.lit(source).alias("source"), "*"
        )
        for source, (table, layout) in _ARCHIVES.items()
    )
    return Output.at(spark, output).write(
        reduce(DataFrame.union, validation_results), "File_Validation"
    )


def approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact null counts and approximate distinct counts in one pass per raw table."""
    profiles = (
        sketch_profile(read_table(spark, data_dir, table), layout.columns).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, layout in _RAW_TABLES.items()
    )
    return reduce(DataFrame.union, profiles)
