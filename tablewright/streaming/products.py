"""Streaming jobs for the product feed and incoming product CSV exports."""

import operator
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tablewright.concurrency import run_concurrently
from tablewright.functions.dates import timestamp_to_utc_date
from tablewright.operators.joins import null_safe_join
from tablewright.operators.quarantine import build_parse_check
from tablewright.plans.etl import (
    MALFORMED_FILES,
    QUARANTINED_LINES,
    REJECTED_FILES,
    log_malformed,
    log_rejected,
)
from tablewright.plans.products.cleaning import (
    PARSERS,
    PRICE_COLUMNS,
    clean_products,
    parse_priced_listings,
)
from tablewright.scratch import materialize, scratch_scope
from tablewright.session import configured
from tablewright.sources.exports import CsvExports, empty_files, with_row_order
from tablewright.sources.files import Folder, listing_settings
from tablewright.sources.sinks import Output
from tablewright.sources.stored_table import StoredTable
from tablewright.sources.tables import PRODUCTS, ROW_ID
from tablewright.streaming.jobs import FeedJob, StreamJob, deduplicate_feed

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_POSITION_SCHEMA = "file_id bigint, file string, record_no bigint"


def daily_prices(feed: DataFrame) -> DataFrame:
    """Return the first, lowest, highest and last offer price per product name and UTC day."""
    priced_df = parse_priced_listings(feed.dropna(subset=["name"]))
    offers_df = deduplicate_feed(
        priced_df.select(ROW_ID, "fetched_at", "name", "discount_price")
    )
    order_key = F.struct("fetched_at", ROW_ID)
    return offers_df.groupBy(
        "name", timestamp_to_utc_date("fetched_at").alias("day")
    ).agg(
        F.count("*").alias("observations"),
        F.min_by("discount_price", order_key).alias("first_price"),
        F.min("discount_price").alias("low_price"),
        F.max("discount_price").alias("high_price"),
        F.max_by("discount_price", order_key).alias("last_price"),
    )


def feed_quality(feed: DataFrame) -> DataFrame:
    """Count rows `received`, distinct `records` and those records' quality issues per delivery."""
    parsed = {name: parse(F.col(name)) for name, parse in PARSERS.items()}
    rating_check, count_check = (
        build_parse_check(name, parsed[name]) for name in ("ratings", "no_of_ratings")
    )
    record_metrics = {
        "records": F.lit(1),
        "missing_cells": reduce(
            operator.add, (F.isnull(c).cast("int") for c in PRODUCTS.columns)
        ),
        "unpriced": F.isnull(
            F.coalesce(*(parsed[name] for name in PRICE_COLUMNS))
        ).cast("int"),
        "bad_ratings": (rating_check.fails | count_check.fails).cast("int"),
    }
    metrics_df = feed.withColumns(record_metrics).select(
        ROW_ID, "delivery", *record_metrics
    )
    received_df = feed.select("delivery", "fetched_at")
    return (
        received_df.unionByName(deduplicate_feed(metrics_df), allowMissingColumns=True)
        .groupBy("delivery")
        .agg(
            F.count("fetched_at").alias("received"),
            *(F.sum(name).alias(name) for name in record_metrics),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )


def _upsert_earliest_records(table: StoredTable, exports: CsvExports) -> None:
    incoming_df = clean_products(with_row_order(exports.rows()))
    if table.exists():
        incoming_df = materialize(incoming_df)
        stored_df = table.matching(incoming_df.select("name"))
        stored_ids_df = stored_df.select("name", F.col(ROW_ID).alias("_stored"))
        is_new_or_earlier = F.isnull("_stored") | (F.col(ROW_ID) < F.col("_stored"))
        incoming_df = (
            null_safe_join(incoming_df, stored_ids_df, ["name"])
            .filter(is_new_or_earlier)
            .drop("_stored")
        )
    table.upsert(incoming_df)


def _record_new_rejections(
    rejected: DataFrame, rejected_output: Output, batch_id: int
) -> None:
    """Write rejected files that no earlier batch recorded to this batch's partition."""
    spark = rejected.sparkSession
    partition = f"batch={batch_id}"
    prior_partitions = (
        name
        for name in Folder(spark, rejected_output.path).names()
        if name != partition
    )
    recorded_df = spark.read.schema("file string").parquet(
        *(rejected_output.folder(p).path for p in prior_partitions)
    )
    new_df = materialize(
        rejected.join(recorded_df, "file", "left_anti").select(rejected.columns)
    )
    if not new_df.isEmpty():
        log_rejected(rejected_output.write(new_df, partition))


def _report_malformed_files(exports: CsvExports, output: Output, batch_id: int) -> None:
    if exports.totals["malformed"]:
        output.write(exports.quarantined(), f"{QUARANTINED_LINES}/batch={batch_id}")
        log_malformed(
            output.write(exports.malformed(), f"{MALFORMED_FILES}/batch={batch_id}")
        )


class CatalogueFromExports(StreamJob):
    """Maintains the earliest priced record per product name from out-of-order CSV exports.

    A late-arriving export overwrites matching rows from exports that sort after it. Rejected
    files, including zero-byte files, are recorded once each under `Rejected_Files`. Malformed
    files are recorded under `Malformed_Files`.
    """

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Return the catalogue with each product's source file and record number."""
        table = self._table(spark, folder)
        if table.exists():
            products_df = table.read()
        else:
            empty_df = spark.createDataFrame(
                [], f"{_POSITION_SCHEMA}, {PRODUCTS.schema.toDDL()}"
            )
            products_df = clean_products(with_row_order(empty_df))
        return products_df.select(f"{ROW_ID}.*", "*").drop(ROW_ID)

    def _table(self, spark: SparkSession, folder: str) -> StoredTable:
        return StoredTable(spark, f"{folder}/table", ["name"])

    def _writer(
        self, spark: SparkSession, inbox: str, folder: str, files_per_batch: int
    ) -> DataStreamWriter:
        # The stream yields only paths, at most `files_per_batch` per micro-batch. The batch
        # reader loads the files because it can split a large file across tasks.
        reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
        paths_df = (
            reader.option("maxFilesPerTrigger", files_per_batch)
            .load(inbox)
            .select("path")
        )
        table = self._table(spark, folder)
        rejected_output = Output(folder).folder(REJECTED_FILES)

        @scratch_scope()
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            escaped_paths = [
                re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", row.path)
                for row in batch_df.collect()
            ]
            if not escaped_paths:
                _record_new_rejections(
                    empty_files(spark, inbox), rejected_output, batch_id
                )
                return
            with configured(spark, listing_settings(spark)):
                exports = CsvExports(spark, escaped_paths, PRODUCTS)
            rejected = exports.rejected()
            # Zero-byte files count toward the batch limit but produce no row. Scan the inbox for
            # them only when a batch is not full, to avoid listing it for every batch of a backlog.
            if len(escaped_paths) < files_per_batch:
                rejected = rejected.union(empty_files(spark, inbox))
            steps = [
                lambda: _upsert_earliest_records(table, exports),
                lambda: _record_new_rejections(rejected, rejected_output, batch_id),
                lambda: _report_malformed_files(exports, Output(folder), batch_id),
            ]
            run_concurrently(spark, steps)

        return paths_df.writeStream.foreachBatch(process_batch)


CATALOGUE = CatalogueFromExports()
DAILY_PRICES = FeedJob(PRODUCTS, daily_prices, keys=("name", "day"))
FEED_QUALITY = FeedJob(PRODUCTS, feed_quality, keys=("delivery",))
