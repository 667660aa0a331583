"""DuckDB reference queries for the input checks. They assume well-formed CSV files."""

from tablewright.plans import sql
from tablewright.sources.tables import POSTINGS, PRODUCTS, Layout


def archived_records_sql(archive_table: str) -> str:
    """Build SQL that returns each archived CSV record's `cells` and its file's `header`."""
    return rf"""
    WITH lines AS (
        SELECT file_id,
            regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^"\r\n])+') AS texts
        FROM {archive_table}),
    records AS (
        SELECT file_id, unnest(texts) AS record, generate_subscripts(texts, 1) - 1 AS record_no
        FROM lines),
    split AS (
        SELECT file_id, record_no, [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(',' || record, ',((?:"[^"]*"|[^",])*)', 1)] AS cells
        FROM records)
    SELECT file_id, record_no, cells, header
    FROM split JOIN (SELECT file_id, cells AS header FROM split WHERE record_no = 0) USING (file_id)
    """


def archived_rows_sql(archive_table: str, layout: Layout) -> str:
    """Build SQL that returns archived CSV records with their file ID and record number."""
    columns = ", ".join(
        sql.without_missing_token(f"cells[list_position(header, '{name}')]")
        + f" AS {name}"
        for name in layout.columns
    )
    return f"""
    SELECT file_id, record_no, {columns} FROM ({archived_records_sql(archive_table)})
    WHERE record_no > 0 AND list_has_all(header, {sql.string_list_literal(layout.required)})"""


def _findings(source: str, archive_table: str, layout: Layout) -> str:
    return f"""
    SELECT '{source}' AS source, file_id,
        CASE WHEN header IS NULL THEN 'empty'
             WHEN list_has_all(header, {sql.string_list_literal(layout.required)}) THEN 'ok'
             ELSE 'missing_columns' END AS status,
        nullif(array_to_string(
            [name FOR name IN {sql.string_list_literal(layout.required)} IF NOT list_contains(header, name)],
            ', '), '') AS missing_columns,
        count(*) FILTER (WHERE record_no > 0) AS records,
        count(*) FILTER (WHERE len(cells) < len(header)) AS short_records,
        count(*) FILTER (WHERE len(cells) > len(header)) AS long_records
    FROM {archive_table} LEFT JOIN ({archived_records_sql(archive_table)}) USING (file_id)
    GROUP BY file_id, header"""


ARCHIVED_LISTINGS = archived_rows_sql("product_files", PRODUCTS)

ARCHIVED_LISTING_ORDER = f"SELECT file_id, record_no, name FROM ({ARCHIVED_LISTINGS})"

VALIDATE_CSV_FILES = sql.union(
    [
        _findings("products", "product_files", PRODUCTS),
        _findings("postings", "posting_files", POSTINGS),
    ]
)
