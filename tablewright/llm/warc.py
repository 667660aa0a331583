"""Archive web pages as WARC records in seekable Zstandard bundles.

An archive is a folder with the `bundles` and an `index`, a Parquet table that maps each record's
identifier to its bundle, its frame, and its offset and length in that frame. Tasks write and read
the bundles through PyArrow, so the folder must be on a shared mount, HDFS, S3 or GCS.

Bundles are content-addressed and become visible only when complete. Readers use the index, which
Spark commits, so orphaned files from failed or retried tasks are never read.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablewright.llm.seekable_zstd import BundleReader, BundleWriter
from tablewright.llm.selection import broadcast_if_small
from tablewright.llm.warc_records import format_record, parse_records
from tablewright.operators.joins import null_safe_join
from tablewright.scratch import materialize, materialized, scratch_scope
from tablewright.sources.files import Folder

_BUNDLE_RECORDS = 100_000
_BATCH_ROWS = 256
_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "bundle": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "payload": pa.binary(),
    }
)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, _BATCH_ROWS):
            yield from batch.slice(start, _BATCH_ROWS).to_pylist()


def _publish(folder_uri: str, content: bytearray) -> str:
    """Publish a bundle to the folder atomically and return its file name."""
    fs, folder = FileSystem.from_uri(folder_uri)
    bundle_name = f"{hashlib.sha256(content).hexdigest()[:32]}.warc.zst"
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    fs.create_dir(folder)
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    fs.move(temp_path, f"{folder}/{bundle_name}")
    return bundle_name


@materialized
def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Find pages with duplicate payloads: `page_id`, `digest` and the original's id, `refers_to`."""
    digests = materialize(
        pages.where(F.length("payload") >= min_bytes).select("page_id", "digest")
    )
    originals = digests.groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), F.count("*").alias("copies")
    )
    duplicates = null_safe_join(
        digests, originals.where("copies > 1").drop("copies"), ["digest"], "inner"
    )
    return duplicates.where("page_id != refers_to").distinct()


class WarcArchive:
    """Reader and writer for the WARC archive in `folder`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._index_path = f"{folder}/index"
        self._bundles = Folder(spark, f"{folder}/bundles").uri.replace(
            "s3a://", "s3://", 1
        )

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 1000,
        frame_bytes: int = 256 << 10,
        bundle_bytes: int = 64 << 20,
    ) -> None:
        """Write a new archive with one record per row of `page_id`, `url` and `html`.

        Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the
        largest id becomes a response record and the others become revisit records. Null html
        becomes an empty payload, a null or empty URL becomes `about:blank`, and spaces and control
        characters in a URL are percent-encoded. Duplicate rows are all written under the same
        record id, and a row without an id is always a response.
        """
        bundles_uri = self._bundles
        warc_date = (
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        )

        def write_bundles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            page_iter = _rows(batches)
            for first_page in page_iter:
                writer, entries = BundleWriter(frame_bytes), []
                for page in chain([first_page], page_iter):
                    record_id, record = format_record(page, bundles_uri, warc_date)
                    entries.append(
                        (record_id, page["page_id"], *writer.add(record), len(record))
                    )
                    if writer.size >= bundle_bytes or len(entries) == _BUNDLE_RECORDS:
                        break
                bundle_names = [_publish(bundles_uri, writer.finish())] * len(entries)
                yield pa.record_batch(
                    [*map(list, zip(*entries)), bundle_names], _INDEX_SCHEMA
                )

        payload = F.coalesce("html", F.lit("")).cast("binary")
        pages = pages.select(
            F.col("page_id").cast("bigint"),
            F.make_valid_utf8("url").alias("url"),
            payload.alias("payload"),
            F.sha2(payload, 256).alias("digest"),
        )
        with scratch_scope():
            revisits = broadcast_if_small(_find_revisits(pages, min_revisit_bytes))
            pages_with_refs = pages.join(revisits, ["page_id", "digest"], "left").drop(
                "digest"
            )
            index = pages_with_refs.mapInArrow(
                write_bundles, from_arrow_schema(_INDEX_SCHEMA)
            )
            index.write.parquet(self._index_path)

    def index(self) -> DataFrame:
        """Read the index: `record_id`, `page_id`, `bundle`, `frame`, `offset` and `length`."""
        return self._spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            self._index_path
        )

    def _by_bundle(self, df: DataFrame) -> DataFrame:
        """Repartition by bundle into a fixed number of partitions.

        The rows are small but trigger large reads, so they must not be coalesced into one task.
        """
        return df.repartition(
            int(self._spark.conf.get("spark.sql.shuffle.partitions")), "bundle"
        )

    def records(self) -> DataFrame:
        """Read all records: `record_id`, `record_type`, `page_id`, `url`, `refers_to`, `payload`.

        A revisit has no payload; its `refers_to` is the id of the response record that holds it.
        """
        bundles_uri = self._bundles

        def read_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, folder = FileSystem.from_uri(bundles_uri)
            for row in _rows(batches):
                with fs.open_input_file(f"{folder}/{row['bundle']}") as file:
                    reader = BundleReader(file)
                    for frame_index in range(reader.frames):
                        frame_records = list(parse_records(reader.frame(frame_index)))
                        yield pa.RecordBatch.from_pylist(frame_records, _RECORD_SCHEMA)

        bundle_names = self.index().where("frame = 0 AND offset = 0").select("bundle")
        return self._by_bundle(bundle_names).mapInArrow(
            read_bundles, from_arrow_schema(_RECORD_SCHEMA)
        )

    def fetch(self, keys_df: DataFrame, key: str = "record_id") -> DataFrame:
        """Fetch the records whose `key` column (`record_id` or `page_id`) appears in `keys_df`.

        Only frames that contain a matching record are read, once each.
        """
        bundles_uri = self._bundles

        def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, folder = FileSystem.from_uri(bundles_uri)
            for bundle_name, entries in groupby(_rows(batches), itemgetter("bundle")):
                with fs.open_input_file(f"{folder}/{bundle_name}") as file:
                    reader = BundleReader(file)
                    for frame_index, frame_entries in groupby(
                        entries, itemgetter("frame")
                    ):
                        frame = reader.frame(frame_index)
                        spans = map(itemgetter("offset", "length"), frame_entries)
                        content = b"".join(
                            frame[offset : offset + length] for offset, length in spans
                        )
                        yield pa.RecordBatch.from_pylist(
                            list(parse_records(content)), _RECORD_SCHEMA
                        )

        entries = self._by_bundle(
            self.index().join(keys_df.select(key), key, "left_semi")
        )
        sorted_entries = entries.sortWithinPartitions("bundle", "frame", "offset")
        return sorted_entries.mapInArrow(read_frames, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Copy `columns` and the page id (as `original_page_id`) from each response to its revisits."""
    is_revisit = F.col("record_type") == "revisit"
    responses = records.where(~is_revisit)
    originals = responses.select(
        F.col("record_id").alias("refers_to"),
        F.col("page_id").alias("original_page_id"),
        *columns,
    )
    revisits = records.where(is_revisit).drop(*columns)
    revisits = null_safe_join(
        revisits, originals.dropDuplicates(["refers_to"]), ["refers_to"]
    )
    return responses.unionByName(revisits, allowMissingColumns=True)
