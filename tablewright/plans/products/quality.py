"""Data quality checks that report the listings and values dropped during cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.partitioning import with_group_aggregates
from tablewright.operators.quarantine import Check, get_failed_rows, build_parse_check
from tablewright.plans.products.cleaning import PARSERS, PRICE_COLUMNS
from tablewright.sources.tables import ROW_ID


def quarantined_listings(listings: DataFrame) -> DataFrame:
    """Return the raw listings that fail quality checks, unchanged, once per failure `reason`.

    The reasons are `bad_<column>` with the unparseable `raw_value`, `unpriced`, and
    `duplicate_name` with the `kept_row_id` of the listing retained by deduplication.
    """
    parsed_cols = {f"_{name}": parse(F.col(name)) for name, parse in PARSERS.items()}
    is_unpriced = F.isnull(F.coalesce(*(f"_{name}" for name in PRICE_COLUMNS)))
    aggregates = {"kept_row_id": F.min(F.when(~is_unpriced, F.col(ROW_ID)))}
    parsed = with_group_aggregates(
        listings.withColumns(parsed_cols), ["name"], aggregates
    )
    checks = {
        **{f"bad_{name}": build_parse_check(name, f"_{name}") for name in PARSERS},
        "unpriced": Check(is_unpriced),
        "duplicate_name": Check(~is_unpriced & (F.col("kept_row_id") < F.col(ROW_ID))),
    }
    kept_row_id = F.when(F.col("reason") == "duplicate_name", F.col("kept_row_id"))
    return (
        get_failed_rows(parsed, checks)
        .withColumn("kept_row_id", kept_row_id)
        .drop(*parsed_cols)
    )
