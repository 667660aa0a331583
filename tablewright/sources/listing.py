"""Distributed file listing and checksum computation.

Executors access files through PyArrow, which supports shared mounts, HDFS, S3, GCS and Azure.
"""

import hashlib
import re
import sys
from collections.abc import Iterator, Sequence
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.scratch import materialize
from tablewright.sources.files import Folder

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_Batches = Iterator[pa.RecordBatch]
# `name` is the path relative to the listed folder. `bytes` is null for folders.
_ENTRY_SCHEMA = "name string, address string, bytes bigint"
_ARROW_ENTRY_SCHEMA = pa.schema(
    {"name": pa.string(), "address": pa.string(), "bytes": pa.int64()}
)
# The paths that Spark's file scans ignore, and the characters they percent-encode in URIs.
_HIDDEN_PATH_PATTERN = re.compile(r"/(?:\.[^/]*|_[^/=]*|[^/]*\._COPYING_)(?![^/])")
_URI_ESCAPE_PATTERN = re.compile(r"""[\x00-\x20"#%<>?\[\\\]^`{|}\x7f-\xa0\s]""")


def _expand_folders(entries: _Batches, uri: str, recursive: bool) -> _Batches:
    """Yield `entries` with each folder replaced by its contents."""
    filesystem, root = fs.FileSystem.from_uri(uri)
    root = root.rstrip("/")
    for batch in entries:
        yield batch.filter(batch["bytes"].is_valid()).cast(_ARROW_ENTRY_SCHEMA)
        for folder in batch["name"].filter(batch["bytes"].is_null()).to_pylist():
            infos = filesystem.get_file_info(
                fs.FileSelector(root + folder, recursive=recursive)
            )
            sizes = {info.path.removeprefix(root): info.size for info in infos}
            names = [name for name in sizes if not _HIDDEN_PATH_PATTERN.search(name)]
            uri_paths = [
                _URI_ESCAPE_PATTERN.sub(lambda match: quote(match[0]), name)
                for name in names
            ]
            yield pa.record_batch(
                [names, uri_paths, [*map(sizes.get, names)]], _ARROW_ENTRY_SCHEMA
            )


def _compute_digests(names: pa.Array, uri: str) -> pa.Array:
    filesystem, root = fs.FileSystem.from_uri(uri)

    def hash_file(name: str) -> str:
        with filesystem.open_input_stream(
            root.rstrip("/") + name, compression=None
        ) as stream:
            return hashlib.file_digest(stream, "sha256").hexdigest()

    return pa.array(map(hash_file, names.to_pylist()), pa.string())


def _normalize_file_uri(file_uri: Column) -> Column:
    return F.regexp_replace(file_uri, r"\A([^/]+)///", "$1/").alias("file")


def list_files(spark: SparkSession, path: str, with_digests: bool = False) -> DataFrame:
    """Recursively list each `file` under `path` with its size in `bytes`, including empty files.

    Paths use the same format as `_metadata.file_path`. `with_digests` adds the `sha256` of each
    file's raw bytes. The contents are streamed, so there is no limit on file size.
    """
    folder = Folder(spark, path)
    num_partitions = spark.sparkContext.defaultParallelism
    uri = folder.uri
    root = spark.range(1, numPartitions=1).selectExpr(
        "'' name", "'' address", "bigint(NULL) bytes"
    )
    entries = materialize(
        root.mapInArrow(
            partial(_expand_folders, uri=uri, recursive=False), _ENTRY_SCHEMA
        )
    )
    if not entries.filter(F.isnull("bytes")).isEmpty():
        expand_recursively = partial(_expand_folders, uri=uri, recursive=True)
        entries = entries.repartition(num_partitions).mapInArrow(
            expand_recursively, _ENTRY_SCHEMA
        )
    files = entries.filter(F.isnotnull("bytes"))
    file_uri = _normalize_file_uri(
        F.concat(F.lit(folder.address.rstrip("/")), "address")
    )
    if not with_digests:
        return files.select(file_uri, "bytes")
    digest_udf = F.arrow_udf(lambda names: _compute_digests(names, uri), "string")
    return files.repartition(num_partitions).select(
        file_uri, "bytes", digest_udf("name").alias("sha256")
    )


def _is_listable(folder: Folder) -> bool:
    try:
        filesystem, root = fs.FileSystem.from_uri(folder.uri)
        return filesystem.get_file_info(root).type == fs.FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def input_files(scan: DataFrame, path: str | Sequence[str]) -> DataFrame:
    """List every input `file` of a `scan` of `path`, including empty files that produce no rows.

    Folders are listed on the executors. Glob patterns, file lists and file systems that only Spark
    can access fall back to the file index that Spark built to plan the scan.
    """
    spark = scan.sparkSession
    if isinstance(path, str) and _is_listable(Folder(spark, path)):
        return list_files(spark, path).select("file")
    files = spark.createDataFrame(
        pa.table({"file": pa.array(scan.inputFiles(), pa.string())})
    )
    return files.select(_normalize_file_uri(F.col("file")))
