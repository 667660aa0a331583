"""Schemas of the raw tables and a reader for their Parquet datasets."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# A unique value of any orderable type that gives a row's position in its export. It determines
# row order and is excluded from profiles, reports and the published cleaned tables.
ROW_ID = "row_id"


@dataclass(frozen=True)
class Layout:
    """The string columns of one type of scraped record."""

    columns: tuple[str, ...]
    optional: tuple[str, ...] = ()
    # Columns that are dropped even when all input columns are retained.
    ignored: tuple[str, ...] = ()

    def keeping(self, *extra_cols: str) -> "Layout":
        """Return a copy with additional optional columns, which pass through cleaning."""
        added = [name for name in dict.fromkeys(extra_cols) if name not in self.columns]
        return replace(
            self, columns=(*self.columns, *added), optional=(*self.optional, *added)
        )

    def without_optional(self) -> "Layout":
        """Return a copy with only the required columns."""
        return replace(self, columns=tuple(self.required), optional=())

    @property
    def required(self) -> list[str]:
        """The required columns. An input that is missing any of them is rejected."""
        return [name for name in self.columns if name not in self.optional]

    @property
    def schema(self) -> StructType:
        """The all-string schema. Columns are cast during cleaning, never inferred on read."""
        return StructType([StructField(name, StringType()) for name in self.columns])

    @property
    def feed_schema(self) -> StructType:
        """The crawl feed schema, which adds a sequence number, delivery number and fetch time."""
        metadata_fields = [
            StructField(ROW_ID, LongType()),
            StructField("delivery", IntegerType()),
            StructField("fetched_at", TimestampType()),
        ]
        return StructType([*metadata_fields, *self.schema])


PRODUCTS = Layout(
    columns=(
        "name",
        "main_category",
        "sub_category",
        "image",
        "link",
        "ratings",
        "no_of_ratings",
        "discount_price",
        "actual_price",
    )
)

POSTINGS = Layout(
    columns=(
        "company",
        "company_rating",
        "location",
        "job_title",
        "job_description",
        "salary_estimate",
        "company_size",
        "company_type",
        "company_sector",
        "company_industry",
        "company_founded",
        "company_revenue",
        "dates",
    ),
    optional=("location",),
    ignored=("Unnamed: 0",),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or dataset at `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
