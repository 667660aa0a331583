"""Data profiling for any table: schema, value statistics, null counts and duplicate rows."""

from collections import Counter
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.literals import collection_literal, quoted
from tablewright.functions.numbers import to_number
from tablewright.functions.text import hash_if_long
from tablewright.operators.columns import unpivot_metrics, select_numeric
from tablewright.operators.inference import infer_narrowest_type, widest_type
from tablewright.operators.joins import null_safe_join
from tablewright.operators.statistics import summarize
from tablewright.scratch import checkpoint, materialize

HEAD_ROWS = 5

_START_CHARACTERS = 12


def _explode_schema(df: DataFrame) -> Column:
    rows = [
        {"column_name": name, "position": position, "data_type": data_type}
        for position, (name, data_type) in enumerate(df.dtypes)
    ]
    return F.inline(
        collection_literal(
            rows, "array<struct<column_name:string,position:int,data_type:string>>"
        )
    )


def _schema_to_df(df: DataFrame) -> DataFrame:
    return df.sparkSession.range(1, numPartitions=1).select(_explode_schema(df))


def _materialize_as_literals(df: DataFrame) -> DataFrame:
    """Eagerly evaluate a single-row DataFrame into literals so downstream plans need no scan."""
    row_literal = collection_literal(
        [df.first().asDict()], f"array<{df.schema.simpleString()}>"
    )
    return df.sparkSession.range(1, numPartitions=1).select(F.inline(row_literal))


def align_stats_to_columns(df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Return the `stats_df` row for each column of `df` in schema order, with nulls if missing."""
    stat_names = stats_df.drop("column_name").columns
    stats_by_column = F.map_from_entries(
        F.collect_list(F.struct("column_name", F.struct(*stat_names)))
    )
    columns_df = stats_df.select(stats_by_column.alias("_figures")).select(
        "*", _explode_schema(df)
    )
    column_stats = F.col("_figures")[F.col("column_name")]
    return columns_df.select(
        "column_name", *(column_stats[name].alias(name) for name in stat_names)
    )


def count_column_types(df: DataFrame) -> DataFrame:
    """Return the column `count` per `data_type`, most frequent first, without scanning the data."""
    counts = Counter(sorted(data_type for _, data_type in df.dtypes)).most_common()
    rows = [{"data_type": data_type, "count": count} for data_type, count in counts]
    rows_literal = collection_literal(
        rows, "array<struct<data_type: string, count: bigint>>"
    )
    return df.sparkSession.range(1, numPartitions=1).select(F.inline(rows_literal))


def cells(
    df: DataFrame, columns: Sequence[str], data_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into (`column_name`, `value`) rows so one aggregation covers them all."""
    cast_exprs = ", ".join(f"CAST({quoted(name)} AS {data_type})" for name in columns)
    explode_expr = f"posexplode(CAST(array({cast_exprs}) AS array<{data_type}>)) AS (_index, value)"
    column_name = F.get(
        collection_literal(list(columns), "array<string>"), "_index"
    ).alias("column_name")
    return df.selectExpr(*keep, explode_expr).select(*keep, column_name, "value")


def get_first_rows(df: DataFrame, order: str, rows: int = HEAD_ROWS) -> DataFrame:
    """Return the first `rows` rows, sorted by `order`."""
    return df.orderBy(order).limit(rows)


def get_column_info(df: DataFrame, totals_df: DataFrame | None = None) -> DataFrame:
    """Return each column's 0-based `position`, `data_type`, `non_null` count and `missing_count`.

    To avoid scanning `df`, pass `totals_df` with the row count (`rows`) and the per-column
    non-null counts (`present`).
    """
    if totals_df is None:
        non_null_counts = F.array(*(F.count(quoted(name)) for name in df.columns))
        totals_df = df.agg(non_null_counts.alias("present"), F.count("*").alias("rows"))
    non_null = F.get("present", "position")
    return (
        totals_df.select("present", "rows", _explode_schema(df))
        .withColumns({"non_null": non_null, "missing_count": F.col("rows") - non_null})
        .drop("present", "rows")
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Return the `missing_count` of every column, including columns with no nulls."""
    return get_column_info(df).select("column_name", "missing_count")


def summarize_column_types(df: DataFrame) -> DataFrame:
    """Return the column `count` and `non_null` total per `data_type`, most frequent first."""
    by_type = get_column_info(df).groupBy("data_type")
    counts_df = by_type.agg(
        F.count("*").alias("count"), F.sum("non_null").alias("non_null")
    )
    return counts_df.orderBy(F.desc("count"), "data_type")


def _compute_table_totals(df: DataFrame) -> DataFrame:
    """Count `rows`, `duplicate_rows`, `missing_cells` and per-column non-nulls (`present`)."""
    names = [f"_{index}" for index in range(len(df.columns))]
    renamed_df = df.toDF(*names)
    hashed_cols = {
        name: hash_if_long(F.col(name))
        for name, dtype in renamed_df.dtypes
        if dtype == "string"
    }
    distinct_df = renamed_df.withColumns(hashed_cols).groupBy(*names).count()
    row_count = F.col("count")
    null_count = F.expr(" + ".join(f"int({name} IS NULL)" for name in names))
    metrics = {
        "rows": row_count,
        "duplicate_rows": row_count - 1,
        "missing_cells": row_count * null_count,
    }
    non_null_exprs = ", ".join(
        f"zeroifnull(sum(count * int({name} IS NOT NULL)))" for name in names
    )
    return distinct_df.agg(
        *(F.zeroifnull(F.sum(expr)).alias(name) for name, expr in metrics.items()),
        F.expr(f"array({non_null_exprs})").alias("present"),
    )


def count_duplicates(df: DataFrame, totals_df: DataFrame | None = None) -> DataFrame:
    """Count rows that duplicate an earlier row in every column, treating nulls as equal.

    To avoid scanning `df`, pass `totals_df` with a precomputed `duplicate_rows`.
    """
    return (_compute_table_totals(df) if totals_df is None else totals_df).select(
        "duplicate_rows"
    )


def get_basic_info(df: DataFrame) -> DataFrame:
    """Return the row, column, missing value and duplicate row counts as (`metric`, `value`)."""
    metrics = {
        "Total Rows": F.col("rows"),
        "Total Columns": F.lit(len(df.columns)),
        "Missing Values": F.col("missing_cells"),
        "Duplicate Rows": F.col("duplicate_rows"),
    }
    return unpivot_metrics(_compute_table_totals(df), metrics, "bigint")


def compute_numeric_stats(df: DataFrame, rank_error: float | None = None) -> DataFrame:
    """Return one row of `STATISTICS` per numeric column. See `summarize` for `rank_error`."""
    numeric_df = select_numeric(df)
    values_df = cells(numeric_df, numeric_df.columns, "double")
    stats_df = summarize(values_df, ["column_name"], "value", rank_error)
    return align_stats_to_columns(numeric_df, stats_df).fillna(0, "count")


def _find_text_mode_candidates(text_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's `distinct_count` with the `freq` and prefix (`_start`) of its mode.

    If the mode occurs more than once, there is one row per candidate value, with its `_digest`.
    """
    digest = hash_if_long(F.col("value")).alias("_digest")
    counts_df = text_df.groupBy(*keys, "_start", digest).agg(F.count("*").alias("freq"))
    group_stats_df = counts_df.groupBy(*keys).agg(
        F.count("*").alias("distinct_count"),
        F.min(F.struct(F.negative("freq"), "_start"))["_start"].alias("_start"),
        F.max("freq").alias("freq"),
    )
    return null_safe_join(
        group_stats_df, counts_df.filter(F.col("freq") > 1), [*keys, "_start", "freq"]
    )


def compute_text_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's `distinct_count`, its most frequent `value` (`top`) and that `freq`.

    Long strings are counted by hash. A second scan retrieves only the few strings that share the
    mode's prefix, so the rest are never shuffled.
    """
    prefix = F.substring("value", 1, _START_CHARACTERS)
    text_df = df.filter(F.isnotnull("value")).withColumn("_start", prefix)
    candidates_df = materialize(_find_text_mode_candidates(text_df, keys))
    prefixes_df = candidates_df.select(
        *keys, "_start", (F.col("freq") > 1).alias("_repeats")
    ).distinct()
    digest = F.when(F.col("_repeats"), hash_if_long(F.col("value")))
    matched_df = null_safe_join(
        text_df, prefixes_df, [*keys, "_start"], "inner"
    ).withColumn("_digest", digest)
    tied_df = null_safe_join(
        matched_df, candidates_df, [*keys, "_start", "_digest"], "inner"
    )
    modes_df = tied_df.groupBy(*keys, "distinct_count", "freq").agg(
        F.min("value").alias("top")
    )
    return modes_df.select(*keys, "distinct_count", "top", "freq")


def describe_inferred(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Infer each group's `data_type` from its string `value`s and compute that type's statistics.

    `df` should already be materialized. The type is `bigint` if all values are non-null integers,
    `double` if all non-null values are numeric, and `string` otherwise. See `describe` for the
    output columns.
    """
    value = F.col("value")
    groups_df = materialize(
        df.groupBy(*keys).agg(
            widest_type(infer_narrowest_type(value)).alias("data_type"),
            F.count(value).alias("count"),
            F.count_if(F.isnull(value)).alias("missing_count"),
        )
    )
    numeric_groups_df = groups_df.filter(F.col("data_type") != "string")
    text_df, numeric_df = (
        null_safe_join(df, numeric_groups_df, keys, how)
        for how in ("left_anti", "left_semi")
    )
    stats_df = summarize(
        numeric_df.withColumn("value", to_number(value)), keys, "value"
    ).drop("count")
    return null_safe_join(
        null_safe_join(groups_df, compute_text_stats(text_df, keys), keys),
        stats_df,
        keys,
    )


def describe(df: DataFrame, totals_df: DataFrame | None = None) -> DataFrame:
    """Return one row per column with its data type, null count and type-specific statistics.

    Numeric columns get the `STATISTICS`. Other columns get their `distinct_count`, their mode
    `top` (the smallest value on ties) and its count `freq`. Statistics that apply to none of the
    columns are omitted. See `get_column_info` for `totals_df`.
    """
    numeric_cols = select_numeric(df).columns
    non_numeric_cols = [name for name in df.columns if name not in numeric_cols]
    summary_df = get_column_info(df, totals_df).withColumnRenamed("non_null", "count")
    if non_numeric_cols:
        distinct_count = F.when(
            F.col("column_name").isin(non_numeric_cols), F.zeroifnull("distinct_count")
        )
        stats_df = compute_text_stats(
            cells(df, non_numeric_cols, "string"), ["column_name"]
        )
        summary_df = summary_df.join(F.broadcast(stats_df), "column_name", "left")
        summary_df = summary_df.withColumn("distinct_count", distinct_count)
    if numeric_cols:
        stats_df = summarize(
            cells(df, numeric_cols, "double"), ["column_name"], "value"
        ).drop("count")
        summary_df = summary_df.join(F.broadcast(stats_df), "column_name", "left")
    return summary_df.orderBy("position")


def profile_table(
    df: DataFrame, order: str, leading_df: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Build the five sections of a table profile. `order` is the sort column and is not profiled.

    If given, `leading_df` must contain the table's first `HEAD_ROWS` rows, and is scanned instead
    of `df` for the `head` section.
    """
    data_df = df.drop(order)
    head_source_df = df if leading_df is None else leading_df
    totals_df = _materialize_as_literals(_compute_table_totals(data_df))
    summary_df = checkpoint(describe(data_df, totals_df))
    sorted_rows = F.sort_array(
        F.collect_list(F.struct(order, *map(quoted, data_df.columns)))
    )
    head_df = (
        get_first_rows(head_source_df, order)
        .agg(sorted_rows.alias("_rows"))
        .select(F.posexplode("_rows"))
    )
    head_df = head_df.select((F.col("pos") + 1).alias("row_number"), "col.*").drop(
        order
    )
    return {
        "info": summary_df.select(
            "column_name", "position", F.col("count").alias("non_null"), "data_type"
        ),
        "head": head_df,
        "describe": summary_df.drop("position", "data_type", "missing_count"),
        "nulls": summary_df.select("column_name", "missing_count"),
        "duplicates": count_duplicates(data_df, totals_df),
    }


def union_profile_sections(sections: dict[str, DataFrame]) -> DataFrame:
    """Union profile sections into one string table: (`section`, `item`, `column_name`, `value`)."""

    def unpivot_section(
        section_df: DataFrame, item_columns: dict[str, str]
    ) -> DataFrame:
        value_cols = [
            F.col(column).cast("string").alias(item)
            for item, column in item_columns.items()
        ]
        return section_df.select("column_name", *value_cols).unpivot(
            "column_name", None, "item", "value"
        )

    head_df = sections["head"]
    head_cells_df = cells(head_df, head_df.columns[1:], "string", keep=["row_number"])
    unpivoted_sections = {
        "info": unpivot_section(
            sections["info"],
            {"position": "position", "non_null": "non_null", "type": "data_type"},
        ),
        "head": head_cells_df.withColumn("item", F.col("row_number").cast("string")),
        "describe": unpivot_section(
            sections["describe"],
            {
                "count": "count",
                "unique": "distinct_count",
                "top": "top",
                "freq": "freq",
            },
        ),
        "nulls": unpivot_section(sections["nulls"], {"missing": "missing_count"}),
        "duplicates": unpivot_section(
            sections["duplicates"].withColumn("column_name", F.lit("*")),
            {"rows": "duplicate_rows"},
        ),
    }
    return reduce(
        DataFrame.unionByName,
        (
            section_df.select(
                F.lit(name).alias("section"), "item", "column_name", "value"
            )
            for name, section_df in unpivoted_sections.items()
        ),
    )


def compute_drift(
    base: DataFrame, feed: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Measure per-column distribution drift between the baseline `base` and a later `feed`.

    Returns both null rates, the number of `new_values` and the total variation `distance`, from 0
    for identical distributions to 1 for disjoint ones. The distance treats null as its own value.
    """
    labelled_dfs = [
        source_df.select(*map(quoted, columns), F.lit(is_feed).alias("_feed"))
        for source_df, is_feed in ((base, False), (feed, True))
    ]
    combined_df = labelled_dfs[0].unionByName(labelled_dfs[1])
    base_count = F.count_if(~F.col("_feed"))
    feed_count = F.count_if("_feed")
    row_counts_df = combined_df.agg(
        base_count.alias("_base_rows"), feed_count.alias("_feed_rows")
    )
    value_counts_df = (
        cells(combined_df, columns, "string", keep=["_feed"])
        .groupBy("column_name", hash_if_long(F.col("value")).alias("value"))
        .agg(base_count.alias("_in_base"), feed_count.alias("_in_feed"))
    )
    base_share = F.try_divide("_in_base", "_base_rows")
    feed_share = F.try_divide("_in_feed", "_feed_rows")
    is_null = F.isnull("value").cast("int")
    drift_df = (
        null_safe_join(value_counts_df, row_counts_df, [])
        .groupBy("column_name")
        .agg(
            F.sum(base_share * is_null).alias("base_null_share"),
            F.sum(feed_share * is_null).alias("feed_null_share"),
            F.count_if(F.isnotnull("value") & (F.col("_in_base") == 0)).alias(
                "new_values"
            ),
            (F.sum(F.abs(base_share - feed_share)) / 2).alias("distance"),
        )
    )
    column_names_df = _schema_to_df(labelled_dfs[0].drop("_feed")).select("column_name")
    return column_names_df.join(F.broadcast(drift_df), "column_name", "left").fillna(
        0, "new_values"
    )
