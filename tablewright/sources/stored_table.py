"""A versioned Parquet table with atomic batch upserts."""

import json
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.operators.partitioning import Operator
from tablewright.operators.ranking import deduplicate_keep_first
from tablewright.scratch import materialize, scratch_scope
from tablewright.sources.buckets import (
    BUCKET_HASH,
    Buckets,
    parse_bucket_id,
    bucket_pruning_filter,
)
from tablewright.sources.files import Folder

# Maximum number of hashes to look up with a filter. Beyond this, hardly any buckets are pruned.
_LISTED_PLACES = 10_000


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    schema: dict | None = None
    buckets: Buckets | None = None
    folders: list[str] = field(default_factory=list)
    applied: list[int] = field(default_factory=list)
    # Maps each partially active folder to its active bucket IDs.
    partial: dict[str, list[int]] = field(default_factory=dict)

    @property
    def all_buckets(self) -> set[int]:
        """The IDs of all buckets in the table."""
        return set(range(self.buckets.count if self.buckets else 1))

    @property
    def overlaps(self) -> bool:
        """Whether any bucket is active in multiple folders, so keys may be duplicated."""
        bucket_ids = [
            bucket for folder in self.folders for bucket in self.in_use(folder)
        ]
        return len(bucket_ids) > len(set(bucket_ids))

    def in_use(self, folder: str) -> set[int]:
        """Return the IDs of the active buckets in `folder`."""
        return set(self.partial.get(folder, self.all_buckets))

    def limited_to(self, buckets: set[int]) -> Self:
        """Return this version restricted to `buckets`, dropping folders left with none active."""
        active = {
            folder: sorted(self.in_use(folder) & buckets) for folder in self.folders
        }
        non_empty = {
            folder: bucket_ids for folder, bucket_ids in active.items() if bucket_ids
        }
        return replace(self, folders=list(non_empty), partial=non_empty)


class StoredTable:
    """A single-writer table at `path` with `keys` as its primary key.

    An upsert writes only the incoming rows to a new folder, then commits a small manifest listing
    the folders of the new version. Nothing is visible to readers if a run stops before the commit.
    Once there are `max_folders` folders, the next upsert compacts the whole table. Files are
    retained for `keep_versions` versions to give readers time to finish.

    All folders share the same `Buckets`, based on `keys` or on `bucketed_by`, whose values must
    never change for a given key. This lets Spark deduplicate and join to the table without
    shuffling it, and deletes only rewrite the affected buckets. Without `keys`, the table is
    append-only and is read without deduplication.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        bucketed_by: Sequence[str] = (),
        max_folders: int = 16,
        keep_versions: int = 8,
    ) -> None:
        self._spark = spark
        self._keys = keys
        self._group = bucketed_by or keys
        self._max_folders = max_folders
        self._keep_versions = keep_versions
        self._versions = Folder(spark, f"{path}/versions")
        self._rows = Folder(spark, f"{path}/rows")

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._current().number > 0

    def applied(self) -> set[int]:
        """Return the IDs of the batches that `upsert` has recorded as applied."""
        return set(self._current().applied)

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        version = self._stored()
        if version.buckets:
            return self._latest(version, lambda df: df)
        reader = self._spark.read.schema(StructType.fromJson(version.schema))
        return reader.parquet(*map(self._location, version.folders))

    def matching(self, group_keys: DataFrame) -> DataFrame:
        """Return the current rows for `group_keys`, matched on their 64-bit bucket hash."""
        version = self._stored()
        hashes_df = materialize(version.buckets.places_of(group_keys))
        hashes = [bucket_hash for (bucket_hash,) in hashes_df.take(_LISTED_PLACES + 1)]
        if len(hashes) > _LISTED_PLACES:
            return self._latest(
                version, lambda df: df.join(hashes_df, BUCKET_HASH, "left_semi")
            )
        return self._latest(
            version, lambda df: df.filter(bucket_pruning_filter(hashes))
        )

    def upsert(self, rows: DataFrame, batches: Iterable[int] = ()) -> None:
        """Upsert `rows`, which must be unique by key, and record `batches` as applied."""
        version = self._current()
        if not version.folders:
            self._start_anew(version, rows, batches)
            return
        updated = replace(
            version, folders=[*version.folders, self._write(rows, version.buckets)]
        )
        if version.buckets and len(version.folders) >= self._max_folders:
            self._start_anew(version, self._latest(updated, lambda df: df), batches)
        else:
            self._publish(updated, batches)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`."""
        self._start_anew(self._current(), rows, ())

    @scratch_scope()
    def rewrite(self, group_keys: DataFrame, transform: Operator) -> None:
        """Replace the rows matching `group_keys` with the result of applying `transform` to them.

        The transformed rows must stay within these groups. The affected buckets are rewritten, so
        no active file retains a replaced row, and other buckets are neither read nor written. Once
        `max_folders` is reached, all buckets are rewritten.
        """
        version = self._stored()
        hashes_df = materialize(version.buckets.places_of(group_keys))
        if not (affected := version.buckets.holding(hashes_df)):
            return
        if (
            len(version.limited_to(version.all_buckets - affected).folders)
            >= self._max_folders
        ):
            affected = version.all_buckets

        def join_hashes(how: str) -> DataFrame:
            pruned_version = version.limited_to(affected)
            return self._latest(
                pruned_version, lambda df: df.join(hashes_df, BUCKET_HASH, how)
            )

        rows = join_hashes("left_anti").unionByName(transform(join_hashes("left_semi")))
        folder = self._write(rows, version.buckets)
        unchanged = version.limited_to(version.all_buckets - affected)
        partial = (
            {**unchanged.partial, folder: sorted(affected)} if unchanged.folders else {}
        )
        self._publish(
            replace(unchanged, folders=[*unchanged.folders, folder], partial=partial),
            (),
        )

    def purge(self, keep_versions: int = 1) -> list[str]:
        """Delete files this instance wrote that the latest `keep_versions` versions don't use.

        Returns the paths of the remaining unreferenced folders, and of unreferenced files inside
        referenced folders. Earlier runs wrote those, so deleting them is left to the table's owner.
        """
        manifest_names = self._versions.names()[-max(keep_versions, 1) :]
        active_buckets = defaultdict(set)
        stale_buckets = {}
        for version in map(self._version, manifest_names):
            for folder in version.folders:
                active_buckets[folder] |= version.in_use(folder)
                stale_buckets[folder] = version.all_buckets - active_buckets[folder]
        self._versions.remove_own(keep=manifest_names)
        self._rows.remove_own(keep=active_buckets)
        unreferenced = [
            name for name in self._rows.names() if name not in active_buckets
        ]
        for folder, buckets in stale_buckets.items():
            stale_files = self._files_of(folder, buckets) if buckets else []
            if not self._rows.remove_from_own(folder, stale_files):
                unreferenced += (f"{folder}/{file}" for file in stale_files)
        return [f"{self._rows.path}/{name}" for name in unreferenced]

    def _files_of(self, folder: str, buckets: set[int]) -> list[str]:
        names = Folder(self._spark, self._location(folder)).names()
        return [name for name in names if parse_bucket_id(name) in buckets]

    def _version(self, name: str) -> _TableVersion:
        version = _TableVersion(**json.loads(self._versions.read_text(name)))
        return replace(version, buckets=version.buckets and Buckets(**version.buckets))

    def _current(self) -> _TableVersion:
        manifest_names = self._versions.names()
        return self._version(manifest_names[-1]) if manifest_names else _TableVersion()

    def _stored(self) -> _TableVersion:
        version = self._current()
        if version.schema is None:
            raise FileNotFoundError(f"No table is stored beside {self._versions.path}")
        return version

    def _location(self, folder: str) -> str:
        return f"{self._rows.qualified_path}/{folder}"

    def _write(self, rows: DataFrame, buckets: Buckets | None) -> str:
        folder = self._rows.new_name()
        if buckets:
            buckets.write(rows, self._location(folder))
        else:
            rows.write.parquet(self._location(folder))
        return folder

    @scratch_scope()
    def _start_anew(
        self, previous: _TableVersion, rows: DataFrame, batches: Iterable[int]
    ) -> None:
        if self._group != self._keys:
            rows = materialize(rows)
        buckets = (
            Buckets.suited_to(rows, self._group, self._keys) if self._keys else None
        )
        schema = previous.schema or rows.schema.jsonValue()
        folders = [self._write(rows, buckets)]
        self._publish(
            replace(previous, schema=schema, buckets=buckets, folders=folders), batches
        )

    def _publish(self, version: _TableVersion, batches: Iterable[int]) -> None:
        applied = sorted({*version.applied, *batches})
        version = replace(version, number=version.number + 1, applied=applied)
        self._versions.publish_text(
            f"{version.number:012d}.json", json.dumps(asdict(version))
        )
        if version.number > self._keep_versions:
            self.purge(self._keep_versions)

    def _latest(self, version: _TableVersion, row_filter: Operator) -> DataFrame:
        """Return the latest row per key among those that `row_filter` selects by `BUCKET_HASH`."""
        schema = StructType.fromJson(version.schema)
        buckets = version.buckets
        scans = (
            buckets.read(
                self._spark, self._location(name), schema, version.partial.get(name, ())
            )
            for name in version.folders
        )
        indexed_scans = (
            scan.withColumn("_folder", F.lit(i)) for i, scan in enumerate(scans)
        )
        rows = row_filter(reduce(DataFrame.union, indexed_scans))
        if version.overlaps:
            rows = deduplicate_keep_first(
                rows, [BUCKET_HASH, *buckets.keys], F.desc("_folder")
            )
        return rows.drop(BUCKET_HASH, "_folder")
