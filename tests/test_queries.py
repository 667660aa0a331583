"""Check each query with a SQL equivalent against DuckDB, using sample tables plus edge cases."""

import inspect

import pytest

from tablewright.plans.audit import queries as audit
from tablewright.plans.audit import sql as audit_sql
from tablewright.plans.postings import queries as postings
from tablewright.plans.postings import sql as posting_sql
from tablewright.plans.products import queries as products
from tablewright.plans.products import sql as product_sql
from tests.comparison import assert_matches_sql

# Each SQL constant is named after its query function, in uppercase.
QUERIES_WITH_SQL = {
    name: (query, getattr(sql, name.upper()))
    for queries, sql in (
        (products, product_sql),
        (postings, posting_sql),
        (audit, audit_sql),
    )
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if not name.startswith("_") and hasattr(sql, name.upper())
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(spark, mixed_dir, name):
    query, statement = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, mixed_dir), statement, mixed_dir)


@pytest.mark.parametrize(
    "name", ["clean_jobs", "job_reports", "quarantine_products", "company_name_groups"]
)
def test_query_matches_sql_with_hot_keys(spark, mixed_dir, divided, name):
    query, statement = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, mixed_dir), statement, mixed_dir)


@pytest.mark.parametrize(
    "name",
    [
        "product_reports",
        "job_reports",
        "profile_jobs",
        "profile_drift",
        "revenue_concentration",
    ],
)
def test_query_matches_sql_on_empty_input(spark, empty_dir, name):
    query, statement = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, empty_dir), statement, empty_dir)


@pytest.mark.parametrize(
    "query",
    [
        postings.approx_top_companies,
        postings.approx_monthly_market,
        postings.company_pay_premium,
    ],
)
def test_estimation_queries_return_no_rows_on_empty_input(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
