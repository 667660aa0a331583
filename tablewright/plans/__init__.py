"""Jobs and reports for product listings and job postings, built from the operators.

In each package, `queries` runs the jobs on a directory of Parquet tables, and `sql` provides the
equivalent DuckDB queries that the tests use as a reference.
"""
