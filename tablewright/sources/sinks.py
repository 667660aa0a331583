"""Sinks that write results as Parquet or CSV datasets, overwriting them on each run."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import Literal, Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tablewright.concurrency import run_concurrently
from tablewright.functions.literals import quoted
from tablewright.scratch import scratch_folder
from tablewright.sources.csv_records import CSV_DIALECT
from tablewright.sources.files import Folder

FileFormat = Literal["parquet", "csv"]


@dataclass(frozen=True)
class Output:
    """An output folder of named datasets.

    CSV files have headers and round-trip losslessly: null is written as an unquoted empty field
    and the empty string as a quoted one.
    """

    path: str
    file_format: FileFormat = "parquet"

    @classmethod
    def at(
        cls, spark: SparkSession, path: str | None, file_format: FileFormat = "parquet"
    ) -> Self:
        """Return an output at `path`, defaulting to an application-scoped scratch folder."""
        return cls(path or scratch_folder(spark, "output"), file_format)

    def folder(self, name: str) -> Self:
        """Return an output for the subfolder `name`."""
        return replace(self, path=f"{self.path}/{name}")

    def write(
        self, df: DataFrame, name: str, per: str | None = None, small: bool = False
    ) -> DataFrame:
        """Overwrite the dataset `name` and return a DataFrame that reads it back.

        If `per` is set, the output is partitioned by that column. Rows are shuffled on it first,
        unless the table is `small` enough to be written by a single task.
        """
        spark = df.sparkSession
        path = self.folder(name).path
        if per is None:
            self._save(df.write, path)
        else:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            repartitioned_df = df.coalesce(1) if small else df.hint("rebalance", per)
            self._save(repartitioned_df.write.partitionBy(per), path)
            if not Folder(spark, path).names():
                # An empty partitioned write creates no data files, so write one for the schema.
                self._save(df.limit(0).write, path)
        return self.read(spark, name, df.schema)

    def write_all(
        self, tables: Mapping[str, DataFrame], per: Mapping[str, str] | None = None
    ) -> dict[str, DataFrame]:
        """Write `tables` concurrently by name. `per` maps table names to partition columns."""
        if not tables:
            return {}
        spark = next(iter(tables.values())).sparkSession
        jobs = [
            partial(self.write, df, name, (per or {}).get(name))
            for name, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(spark, jobs)))

    def read(self, spark: SparkSession, name: str, schema: StructType) -> DataFrame:
        """Read the dataset `name` with an explicit schema, which also works for empty datasets."""
        reader = spark.read.format(self.file_format).schema(schema)
        if self.file_format == "csv":
            # An unquoted empty field is always read as null. A quoted one would be too, unless
            # `nullValue` is set to another string, which must not occur in the data.
            reader = reader.options(**CSV_DIALECT, header=True, multiLine=True)
            reader = reader.option("nullValue", uuid.uuid4().hex)
        return reader.load(f"{self.path}/{name}").select(*map(quoted, schema.names))

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        if self.file_format == "csv":
            writer = writer.options(**CSV_DIALECT, header=True)
        writer.save(
            path, self.file_format, "overwrite", partitionOverwriteMode="static"
        )
