"""Building blocks of the DuckDB statements with which the tests compare the queries.

The statements take the plainest way to each result, with no regard for scale.
"""

from collections.abc import Mapping, Sequence

from tablewright.functions.text import MISSING_TOKENS

SPACE = r"\pZ\t-\r\x{85}"


def string_list_literal(values: Sequence[str]) -> str:
    """Texts as a list literal."""
    return "[" + ", ".join(f"'{value}'" for value in values) + "]"


def union(selects: Sequence[str]) -> str:
    """The rows of all `selects`."""
    return " UNION ALL ".join(f"({select})" for select in selects)


def strip(text: str) -> str:
    """Text without outer Unicode white space."""
    return f"regexp_replace({text}, '^[{SPACE}]+|[{SPACE}]+$', '', 'g')"


def without_missing_token(text: str) -> str:
    """Text, or null if it spells a missing value."""
    return f"CASE WHEN NOT list_contains({string_list_literal(MISSING_TOKENS)}, {text}) THEN {text} END"


def number(text: str) -> str:
    """A decimal number as a finite double."""
    pattern = r"[ \t-\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t-\r]*"
    value = f"TRY_CAST({text} AS DOUBLE)"
    return f"if(regexp_full_match({text}, '{pattern}') AND isfinite({value}), {value}, NULL)"


def grouped_number(text: str) -> str:
    """A number whose digits may be grouped by commas."""
    return number(f"replace({text}, ',', '')")


def tokenize_name(name: str) -> str:
    """The lower-cased runs of letters and digits."""
    return rf"regexp_extract_all(lower({name}), '[\pL\p{{Nd}}]+')"


def statistics(value: str) -> str:
    """The aggregates of a summary, other than the count."""
    value = f"CAST({value} AS DOUBLE)"
    return f"""avg({value}) AS mean, stddev_samp({value}) AS std, min({value}) AS min,
        quantile_cont({value}, 0.25) AS p25, quantile_cont({value}, 0.5) AS p50,
        quantile_cont({value}, 0.75) AS p75, max({value}) AS max"""


def numeric_stats(table: str, columns: Sequence[str]) -> str:
    """A row of statistics per column."""
    return union(
        [
            f"SELECT '{name}' AS column_name, count({name}) AS count, {statistics(name)}"
            f" FROM {table}"
            for name in columns
        ]
    )


def metrics(
    table: str, aggregates: Mapping[str, str], data_type: str = "DOUBLE"
) -> str:
    """Aggregates as (metric, value) rows."""
    return union(
        [
            f"SELECT '{name}' AS metric, CAST({aggregate} AS {data_type}) AS value FROM {table}"
            for name, aggregate in aggregates.items()
        ]
    )


def duplicate_rows(table: str, columns: Sequence[str]) -> str:
    """The aggregate that counts repeated rows."""
    return f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(columns)} FROM {table}))"


def basic_info(table: str, columns: Sequence[str]) -> str:
    """Size, missing cells and duplicate rows."""
    aggregates = {
        "Total Rows": "count(*)",
        "Total Columns": f"0 * count(*) + {len(columns)}",
        "Missing Values": " + ".join(f"count(*) - count({name})" for name in columns),
        "Duplicate Rows": duplicate_rows(table, columns),
    }
    return metrics(table, aggregates, "BIGINT")


def column_info(table: str, types: Mapping[str, str]) -> str:
    """Position, type, filled and missing cells of each column."""
    return union(
        [
            f"""SELECT '{name}' AS column_name, {position} AS position, '{data_type}' AS data_type,
                count({name}) AS non_null, count(*) - count({name}) AS missing_count FROM {table}"""
            for position, (name, data_type) in enumerate(types.items())
        ]
    )


def mode_subquery(table: str, column: str, shown: str) -> str:
    """A subquery that gives `shown` for the commonest value of a column."""
    return f"""(SELECT {shown} FROM {table} WHERE {column} IS NOT NULL
        GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"""


def profile(table: str, columns: Sequence[str]) -> str:
    """The five sections of the profile of a table of text, stacked."""

    def line(section: str, item: str, column: str, value: str) -> str:
        return f"""SELECT '{section}' AS section, '{item}' AS item, '{column}' AS column_name,
            CAST({value} AS VARCHAR) AS value"""

    lines = [
        f"{line('duplicates', 'rows', '*', duplicate_rows(table, columns))} FROM {table}"
    ]
    for position, name in enumerate(columns):
        lines += [
            line("info", "position", name, str(position)),
            line("info", "type", name, "'string'"),
            f"{line('info', 'non_null', name, f'count({name})')} FROM {table}",
            f"{line('describe', 'count', name, f'count({name})')} FROM {table}",
            f"{line('describe', 'unique', name, f'count(DISTINCT {name})')} FROM {table}",
            line("describe", "top", name, mode_subquery(table, name, name)),
            line("describe", "freq", name, mode_subquery(table, name, "count(*)")),
            f"{line('nulls', 'missing', name, f'count(*) - count({name})')} FROM {table}",
            f"""SELECT 'head', CAST(row_number() OVER (ORDER BY row_id) AS VARCHAR), '{name}',
                {name} FROM {table} QUALIFY row_number() OVER (ORDER BY row_id) <= 5""",
        ]
    return union(lines)


def histogram(rows: str) -> str:
    """Five bins per `grp` of the `x` in `rows`, as (grp, bin, lo, hi, label, count)."""
    return f"""
    WITH points AS ({rows}),
    extremes AS (SELECT grp, min(x) AS low, max(x) AS high FROM points GROUP BY grp),
    spans AS (
        SELECT grp, (high - low) * 0.001 AS lowering, low - margin AS start, high + margin AS stop
        FROM (SELECT *, CASE WHEN low < high THEN 0 WHEN low = 0 THEN 0.001
                             ELSE abs(low) * 0.001 END AS margin FROM extremes)),
    bins AS (
        SELECT grp, bin,
            if(bin = 0, start - lowering, bin * ((stop - start) / 5) + start) AS lo,
            if(bin = 4, stop, (bin + 1) * ((stop - start) / 5) + start) AS hi
        FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS bin FROM spans))
    SELECT bins.grp, bin, lo, hi, printf('(%.3f, %.3f]', lo, hi) AS label,
        count(*) FILTER (WHERE (bin = 0 OR x > lo) AND (bin = 4 OR x <= hi)) AS count
    FROM bins JOIN points ON bins.grp IS NOT DISTINCT FROM points.grp
    GROUP BY bins.grp, bin, lo, hi"""


def figures(report: str, rows: str, item: str, columns: str) -> str:
    """The numeric `columns` of a report, named with spaces between them, as stacked rows."""
    names = columns.split()
    values = ", ".join(f'CAST("{name}" AS DOUBLE)' for name in names)
    return f"""SELECT '{report}' AS report, CAST({item} AS VARCHAR) AS item,
        unnest({string_list_literal(names)}) AS metric, unnest([{values}]) AS value FROM ({rows})"""


def technical_report_queries(
    table: str, types: Mapping[str, str], numeric: Sequence[str]
) -> list[str]:
    """The stacked rows of the four reports that every cleaned table gets."""
    info = column_info(table, types)
    type_counts = (
        f"SELECT data_type, count(*) AS count FROM ({info}) GROUP BY data_type"
    )
    summary = "count mean std min p25 p50 p75 max"
    return [
        figures("Basic_Info", basic_info(table, list(types)), "metric", "value"),
        figures("Data_Types", type_counts, "data_type", "count"),
        figures("Missing_By_Column", info, "column_name", "missing_count"),
        figures("Numeric_Stats", numeric_stats(table, numeric), "column_name", summary),
    ]
