"""Parquet folders that Spark reads as bucketed tables.

Bucket pruning works on a single column only, and shuffle-free joins require plain equality. Rows
are therefore bucketed by `BUCKET_HASH`, a non-null hash of their group columns. A group too large
for one bucket is salted by key, which spreads it over multiple bucket hashes.
"""

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.operators.partitioning import max_group_rows

BUCKET_HASH = "_place"
# On-disk name of `BUCKET_HASH`. Renaming it on read drops the table qualifier, which would prevent
# a union from recognizing that the folders are co-partitioned.
_BUCKET_KEY_COLUMN = "_bucket_key"
# Spark appends the bucket ID to the file name, before the extensions.
_BUCKET_ID_PATTERN = r"_([0-9]+)(?:\..*)?$"


def _hash_columns(columns: Sequence[str]) -> Column:
    return F.xxhash64(*columns, *map(F.isnull, columns))


def bucket_pruning_filter(bucket_hashes: Iterable[int]) -> Column:
    """Build a filter on `bucket_hashes` that Spark can use for bucket pruning."""
    in_list = ", ".join(f"{bucket_hash}L" for bucket_hash in bucket_hashes)
    return F.expr(f"{BUCKET_HASH} IN ({in_list})") if in_list else F.lit(False)


def parse_bucket_id(file_name: str) -> int | None:
    """Return the bucket ID in a file name, or None if it is not a bucket file."""
    match = re.search(_BUCKET_ID_PATTERN, file_name)
    return int(match[1]) if match else None


@contextmanager
def _external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table but not its files on exit.

    Spark reads bucketing metadata only from the catalog.
    """
    table_name = f"tablewright_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@dataclass(frozen=True)
class Buckets:
    """Bucketing spec: hash rows by `group` into `count` buckets, salting `hot` groups by `keys`."""

    group: list[str]
    keys: list[str]
    count: int
    hot: list[int]

    @classmethod
    def suited_to(
        cls, df: DataFrame, group: Sequence[str], keys: Sequence[str]
    ) -> "Buckets":
        """Build a spec for `df` with one bucket per shuffle partition.

        A hot group is larger than an average bucket, so there are fewer hot groups than buckets.
        """
        spark, hot_hashes = df.sparkSession, []
        shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
        num_buckets = int(shuffle_partitions or spark.sparkContext.defaultParallelism)
        if not set(keys) <= set(group):
            threshold = max(max_group_rows(spark), df.count() / num_buckets)
            group_sizes = df.groupBy(_hash_columns(group)).count()
            hot_hashes = sorted(
                group_hash
                for group_hash, _ in group_sizes.filter(
                    F.col("count") > threshold
                ).collect()
            )
        return cls(list(group), list(keys), num_buckets, hot_hashes)

    def _spread(self) -> Column:
        return F.when(_hash_columns(self.group).isin(self.hot), self.count).otherwise(1)

    def places_of(self, groups: DataFrame) -> DataFrame:
        """Return every possible `BUCKET_HASH` for rows in `groups`."""
        salts = F.explode(F.sequence(F.lit(0), self._spread() - 1))
        salted = groups.select(*self.group).distinct().withColumn(BUCKET_HASH, salts)
        return salted.select(
            F.xxhash64(_hash_columns(self.group), BUCKET_HASH).alias(BUCKET_HASH)
        )

    def holding(self, bucket_hashes: DataFrame) -> set[int]:
        """Collect the bucket IDs that `bucket_hashes` map to. There are at most `count`."""
        bucket_ids = bucket_hashes.select(
            F.pmod(F.hash(BUCKET_HASH), F.lit(self.count))
        ).distinct()
        return {bucket_id for (bucket_id,) in bucket_ids.collect()}

    def write(self, df: DataFrame, path: str) -> None:
        """Write `df` with its `BUCKET_HASH` to a new folder."""
        salt = F.pmod(_hash_columns(self.keys), self._spread()).cast("int")
        hashed = df.withColumn(
            _BUCKET_KEY_COLUMN, F.xxhash64(_hash_columns(self.group), salt)
        )
        # Rebalancing writes one file per bucket, unless a large bucket is split across tasks.
        writer = hashed.hint(
            "rebalance", self.count, _BUCKET_KEY_COLUMN
        ).write.bucketBy(self.count, _BUCKET_KEY_COLUMN)
        with _external_table(df.sparkSession) as table_name:
            writer.sortBy(_BUCKET_KEY_COLUMN).saveAsTable(
                table_name, "parquet", path=path
            )

    def read(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        bucket_ids: Sequence[int] = (),
    ) -> DataFrame:
        """Read the rows that `write` saved at `path`, including their `BUCKET_HASH`.

        If `bucket_ids` is non-empty, the files of other buckets are not opened and need not exist.
        """
        with _external_table(spark) as table_name:
            spark.sql(
                f"""CREATE TABLE {table_name} ({schema.toNullable().toDDL()}, {_BUCKET_KEY_COLUMN} bigint)
                USING parquet LOCATION :path
                CLUSTERED BY ({_BUCKET_KEY_COLUMN}) SORTED BY ({_BUCKET_KEY_COLUMN}) INTO {self.count} BUCKETS""",
                {"path": path},
            )
            df = spark.table(table_name)
            if bucket_ids:
                bucket_id_sql = (
                    f"int(regexp_extract(_metadata.file_name, r'{_BUCKET_ID_PATTERN}'))"
                )
                df = df.filter(
                    f"{bucket_id_sql} IN ({', '.join(map(str, bucket_ids))})"
                )
            return df.withColumnRenamed(_BUCKET_KEY_COLUMN, BUCKET_HASH)
