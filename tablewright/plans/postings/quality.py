"""Data quality checks that report the postings and values dropped during cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.quarantine import Check, get_failed_rows, build_parse_check
from tablewright.plans.postings.cleaning import FIELD_PARSERS, has_no_company


def get_quarantined_postings(postings: DataFrame) -> DataFrame:
    """Return each raw posting, unchanged, once per failed check, with `reason` and `raw_value`.

    `no_company` drops the whole row, `bad_<field>` discards one value, and `no_salary_unit`
    excludes the salary from reports.
    """
    parsed = {
        name: parse(F.col(raw_column))
        for name, (raw_column, parse) in FIELD_PARSERS.items()
    }
    has_salary = parsed["amount"] > 0
    checks = {
        "no_company": Check(has_no_company(), "company"),
        "bad_company_rating": build_parse_check(
            "company_rating", parsed["company_rating"]
        ),
        "bad_company_founded": build_parse_check(
            "company_founded", parsed["company_founded"]
        ),
        "bad_dates": build_parse_check("dates", parsed["dates"]),
        "bad_salary": build_parse_check("salary_estimate", F.when(has_salary, True)),
        "no_salary_unit": Check(
            F.isnull(parsed["salary_unit"]) & has_salary, "salary_estimate"
        ),
    }
    return get_failed_rows(postings, checks)
