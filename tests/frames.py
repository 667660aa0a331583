"""Helpers for building small test DataFrames."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.sources.tables import Layout


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow so that scans do not need a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    )


def make_raw_table(
    spark: SparkSession, layout: Layout, records: Sequence[Mapping]
) -> DataFrame:
    """Create a raw table with sequential row IDs, filling missing fields with null."""
    rows = [
        (row_id, *map(record.get, layout.columns))
        for row_id, record in enumerate(records)
    ]
    return frame(spark, f"row_id bigint, {layout.schema.toDDL()}", rows)


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]
