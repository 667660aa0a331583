"""Parse and tag raw postings, then impute missing salaries and company attributes.

Unknown values stay null; no defaults are applied.
"""

from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.dates import utc_date
from tablewright.functions.literals import quoted
from tablewright.functions.money import salary_amount, salary_currency, salary_unit
from tablewright.functions.numbers import to_number, to_whole_number
from tablewright.functions.text import blank_to_null, drop_trailing_number, strip
from tablewright.operators.columns import (
    filter_nonblank,
    require_columns,
    with_columns_no_inline,
)
from tablewright.operators.fill import fill_large_groups, fill_small_groups
from tablewright.operators.impute import impute_large_groups, impute_small_groups
from tablewright.operators.partitioning import Operator, apply_by_group_size
from tablewright.operators.tagging import tag_text
from tablewright.plans.ledger import DropReasons
from tablewright.plans.postings.rules import DESCRIPTION_RULES
from tablewright.scratch import materialize
from tablewright.sources.tables import POSTINGS, ROW_ID

# Grouping keys for salary imputation: postings that share them should have similar pay.
PEER_KEYS = ("company", "job_title", "experience_level")

COMPANY_ATTRIBUTES = (
    "company_size",
    "company_type",
    "company_sector",
    "company_industry",
)

# Maps each typed column to its raw source column and parser.
FIELD_PARSERS = {
    "company_rating": ("company_rating", to_number),
    "company_founded": ("company_founded", to_whole_number),
    "company_revenue": ("company_revenue", blank_to_null),
    "dates": ("dates", utc_date),
    "salary_unit": ("salary_estimate", salary_unit),
    "currency": ("salary_estimate", salary_currency),
    "amount": ("salary_estimate", salary_amount),
}

# The names that pandas and Spark give to a saved index column, whose header is blank.
_SAVED_INDEX_COLUMNS = ("Unnamed: 0", "_c0")


def company_name(scraped: Column) -> Column:
    """Strip the appended rating from a company name. Legitimate trailing digits are also removed."""
    return strip(drop_trailing_number(scraped))


def has_no_company() -> Column:
    """Check whether a raw posting's company name is null or blank after cleaning."""
    return F.isnull(blank_to_null(company_name(F.col("company"))))


POSTING_DROP_REASONS = DropReasons({"no_company": has_no_company})


def clean_company(postings: DataFrame) -> DataFrame:
    """Clean company names and drop rows where the result is null or blank."""
    cleaned_df = with_columns_no_inline(
        postings, {"company": company_name(F.col("company"))}
    )
    return filter_nonblank(cleaned_df, "company")


def parse_fields(
    postings: DataFrame,
    columns: Collection[str] = tuple(FIELD_PARSERS),
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Parse the requested `FIELD_PARSERS` columns. `amount` is the stated salary, before imputation."""
    parsers = FIELD_PARSERS | {
        "dates": ("dates", partial(utc_date, other_formats=date_formats))
    }
    parsed_cols = {
        name: parse(F.col(raw_col))
        for name, (raw_col, parse) in parsers.items()
        if name in columns
    }
    return postings.withColumns(parsed_cols)


def tag_descriptions(
    postings: DataFrame, columns: Collection[str] = tuple(DESCRIPTION_RULES)
) -> DataFrame:
    """Add the requested subset of `skills`, `experience_level`, `job_type` and `benefits`."""
    selected_rules = {
        name: rules for name, rules in DESCRIPTION_RULES.items() if name in columns
    }
    return tag_text(postings, "job_description", selected_rules)


def drop_raw_columns(postings: DataFrame) -> DataFrame:
    """Drop the job description and any saved index columns."""
    return postings.drop("job_description", *_SAVED_INDEX_COLUMNS)


def parse_postings(
    postings: DataFrame,
    columns: Sequence[str] | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Apply the row-level cleaning steps, which also work on streaming DataFrames.

    If `columns` is given, only those are computed and returned. `salary_estimate` remains raw text.
    """
    require_columns(postings, POSTINGS.required)
    requested_cols = columns or [*DESCRIPTION_RULES, *FIELD_PARSERS]
    parsed_df = parse_fields(
        tag_descriptions(clean_company(postings), requested_cols),
        requested_cols,
        date_formats,
    )
    return (
        parsed_df.select(*map(quoted, columns))
        if columns
        else drop_raw_columns(parsed_df)
    )


def impute_postings(parsed_df: DataFrame) -> DataFrame:
    """Impute missing values from other rows, skipping steps whose columns are absent.

    Missing `COMPANY_ATTRIBUTES` are filled from the same company's nearest posting.
    `salary_estimate` is `amount` if positive, otherwise the median of the `PEER_KEYS` group.
    The median pools hourly and yearly pay.
    """
    attributes = [name for name in COMPANY_ATTRIBUTES if name in parsed_df.columns]
    has_salary = {"amount", *PEER_KEYS} <= set(parsed_df.columns)
    if not attributes and not has_salary:
        return parsed_df

    def make_imputer(
        impute: Callable[..., DataFrame], fill: Callable[..., DataFrame]
    ) -> Operator:
        def impute_missing(df: DataFrame) -> DataFrame:
            if has_salary:
                df = impute(df, PEER_KEYS, "amount", "salary_estimate")
            return fill(df, ["company"], attributes, ROW_ID) if attributes else df

        return impute_missing

    # `PEER_KEYS` includes company, so for small groups one shuffle serves both steps.
    small_group_imputer = make_imputer(impute_small_groups, fill_small_groups)
    large_group_imputer = make_imputer(impute_large_groups, fill_large_groups)
    return apply_by_group_size(
        materialize(parsed_df),
        ["company"],
        small=lambda df: small_group_imputer(df.repartition("company")),
        large=large_group_imputer,
    )


def get_cleaned_columns(postings: DataFrame) -> list[str]:
    """Return the output columns of `clean_postings` for this input. Extra columns pass through."""
    derived_cols = [*DESCRIPTION_RULES, "salary_unit", "currency"]
    return list(dict.fromkeys([*drop_raw_columns(postings).columns, *derived_cols]))


def clean_postings(
    postings: DataFrame,
    columns: Sequence[str] | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Return one cleaned row per posting that has a company name. Duplicates are retained.

    Pass `columns` to skip the steps for unneeded columns, since the optimizer cannot prune them
    across a materialized table. `date_formats` are Spark date patterns, tried in order on dates
    that are not ISO 8601.
    """
    require_columns(postings, [ROW_ID, *POSTINGS.required])
    columns = columns or get_cleaned_columns(postings)
    if "amount" in postings.columns:
        # Temporarily rename the extra `amount` column to avoid a collision with the parsed salary.
        renamed_cols = ["_amount" if name == "amount" else name for name in columns]
        renamed_df = postings.withColumnRenamed("amount", "_amount")
        return clean_postings(renamed_df, renamed_cols, date_formats).toDF(*columns)

    required_cols = [name for name in columns if name != "salary_estimate"]
    if "salary_estimate" in columns:
        required_cols += ["amount", *PEER_KEYS]
    if set(columns) & set(COMPANY_ATTRIBUTES):
        required_cols += ["company", ROW_ID]
    parsed_df = parse_postings(
        postings, list(dict.fromkeys(required_cols)), date_formats
    )
    return impute_postings(parsed_df).select(*map(quoted, columns))
