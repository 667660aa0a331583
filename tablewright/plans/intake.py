"""Idempotent ingestion of CSV exports, deduplicated by content hash regardless of file name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.joins import null_safe_join
from tablewright.operators.ranking import with_global_row_number
from tablewright.plans.etl import MALFORMED_FILES, EtlJob, write_file_reports
from tablewright.scratch import materialize, scratch_scope
from tablewright.sources.exports import (
    FILE_COLUMNS,
    POSITION_COLUMNS,
    CsvExports,
    with_file_id,
)
from tablewright.sources.listing import list_files
from tablewright.sources.releases import Releases
from tablewright.sources.sinks import Output
from tablewright.sources.tables import ROW_ID, Layout

MANIFEST = "Manifest"
RAW_RECORDS = "Raw_Records"

_MANIFEST_SCHEMA = """delivery int, file_id bigint, file string, bytes bigint, sha256 string,
    status string, first_delivery int, first_file_id bigint, first_file string, records bigint"""
_POSITION_SCHEMA = "delivery int, file_id bigint, file string, record_no bigint"
_FIRST_SEEN_COLUMNS = ("first_delivery", "first_file_id", "first_file")


class RawStore:
    """Stores the raw records of all distinct exports at `path`, with a manifest of received files.

    Each delivery commits to both tables in a single release, so they stay consistent. An
    interrupted load leaves no visible data and can be rerun. Concurrent loads are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout) -> None:
        self._spark, self._layout = spark, layout
        self._deliveries = Releases(spark, Output(path).folder("deliveries"))

    def manifest(self) -> DataFrame:
        """Return every received file with its `bytes`, `sha256` and the first file with that hash.

        `status` is `resent` for duplicates, otherwise `loaded` or `rejected`. `records` is the
        number of rows the file added.
        """
        return self._read(self._deliveries.numbers(), MANIFEST, _MANIFEST_SCHEMA)

    def records(self) -> DataFrame:
        """Return all loaded records with their delivery, source file and record number."""
        return self._records(self._deliveries.numbers())

    def load(self, input_dir: str, delivery: int, salvage: bool = False) -> None:
        """Ingest the new exports in `input_dir`, unless `delivery` has already been loaded.

        Duplicates are detected by checking content hashes against the manifest, so earlier source
        files need not be retained. The original is the first file, in file order, of the earliest
        loaded delivery with that content. See `Exports` for `salvage`.
        """
        if delivery in self._deliveries.numbers():
            return
        with self._deliveries.staging(delivery) as release, scratch_scope():
            listed_files = with_file_id(
                list_files(self._spark, input_dir, with_digests=True)
            )
            received_files = self._with_firsts(
                materialize(listed_files.withColumn("delivery", F.lit(delivery)))
            )
            is_new = (F.col("first_delivery") == delivery) & (
                F.col("first_file") == F.col("file")
            )
            new_files = materialize(received_files.filter(is_new).select("file"))

            exports = CsvExports(
                self._spark, input_dir, self._layout, salvage=salvage, only=new_files
            )
            write_file_reports(exports, release)
            records_df = exports.rows().select(F.lit(delivery).alias("delivery"), "*")
            record_counts = (
                release.write(records_df, RAW_RECORDS).groupBy("file").count()
            )

            status = F.when(~is_new, "resent").when(F.col("status") == "ok", "loaded")
            manifest_df = received_files.join(
                exports.findings.select("file", "status"), "file", "left"
            )
            manifest_df = manifest_df.join(record_counts, "file", "left").withColumns(
                {
                    "status": status.otherwise("rejected"),
                    "records": F.zeroifnull("count"),
                }
            )
            release.write(manifest_df.select(self.manifest().columns), MANIFEST)

    @scratch_scope()
    def publish(self, job: EtlJob, output: Output) -> DataFrame:
        """Run `job` on all deliveries loaded so far and return its cleaned table.

        CSV files are not reread. Rows are ordered by delivery, then by file and record number.
        The ledger counts each distinct file once.
        """
        if not (deliveries := self._deliveries.numbers()):
            raise FileNotFoundError("No delivery has been loaded into this store.")
        distinct_files = self._read(deliveries, MANIFEST, _MANIFEST_SCHEMA).filter(
            "status <> 'resent'"
        )
        malformed_files = self._read(
            deliveries, MALFORMED_FILES, "quarantined_lines bigint"
        )
        quarantined_count = F.zeroifnull(F.sum("quarantined_lines"))
        file_counts = distinct_files.select(
            F.count("*").alias("files"),
            F.count_if(F.col("status") == "rejected").alias("rejected_files"),
            malformed_files.select(F.count("*")).scalar().alias("malformed_files"),
            malformed_files.select(quarantined_count)
            .scalar()
            .alias("quarantined_lines"),
        )
        file_keys = ["delivery", *FILE_COLUMNS]
        file_numbers = materialize(
            with_global_row_number(
                distinct_files.select(file_keys), "file_no", *file_keys
            )
        )
        records_df = null_safe_join(self._records(deliveries), file_numbers, file_keys)
        records_df = records_df.withColumn(ROW_ID, F.struct("file_no", "record_no"))
        raw_df = records_df.drop("delivery", "file_no", *POSITION_COLUMNS)
        return job.run_on_table(raw_df, file_counts.first().asDict(), output)

    def _records(self, deliveries: Sequence[int]) -> DataFrame:
        schema = f"{_POSITION_SCHEMA}, {self._layout.schema.toDDL()}"
        return self._read(deliveries, RAW_RECORDS, schema)

    def _read(self, deliveries: Sequence[int], name: str, schema: str) -> DataFrame:
        releases = map(self._deliveries.get, deliveries)
        return self._spark.read.schema(schema).parquet(
            *(release.folder(name).path for release in releases)
        )

    def _with_firsts(self, received_files: DataFrame) -> DataFrame:
        known_files = (
            self.manifest()
            .filter("status <> 'resent'")
            .withColumn("is_new", F.lit(False))
        )
        all_files = received_files.withColumn("is_new", F.lit(True)).unionByName(
            known_files, allowMissingColumns=True
        )
        earliest = F.min(F.struct("is_new", "delivery", "file_id", "file")).alias(
            "first"
        )
        first_seen = (
            all_files.groupBy("sha256")
            .agg(earliest)
            .select("sha256", "first.*")
            .drop("is_new")
        )
        return materialize(
            null_safe_join(
                received_files,
                first_seen.toDF("sha256", *_FIRST_SEEN_COLUMNS),
                ["sha256"],
            )
        )
