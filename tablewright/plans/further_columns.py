"""Handle extra columns not declared in the layout, which pass through cleaning as a single array."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.literals import collection_literal, quoted
from tablewright.operators.inference import (
    WIDENING_TYPES,
    infer_narrowest_type,
    widest_type,
)
from tablewright.operators.joins import null_safe_join
from tablewright.scratch import materialize
from tablewright.sources.exports import EXTRA_FIELDS, POSITION_COLUMNS, Exports

# Maps each data type to its value column in the output of `unpivot_typed_cells`.
VALUE_COLUMN_BY_TYPE = dict(
    zip(WIDENING_TYPES, ("long_value", "double_value", "text_value"))
)


def expand_extra_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Expand the `EXTRA_FIELDS` array into trailing columns, named and cast per `column_types`.

    A name that collides with an existing column gets the suffix `.1`.
    """
    used_names, select_exprs = set(df.columns), []
    for index, (name, data_type) in enumerate(column_types.items()):
        while name in used_names:
            name += ".1"
        used_names.add(name)
        select_exprs.append(
            f"CAST({EXTRA_FIELDS}[{index}] AS {data_type}) AS {quoted(name)}"
        )
    return df.selectExpr("*", *select_exprs).drop(EXTRA_FIELDS)


def infer_types_per_file(exports: Exports, df: DataFrame) -> DataFrame:
    """Infer `file_type` and `data_type` for each extra `column_name` of each file in `df`.

    `file_type` is the narrowest type that fits all of the column's values in that file.
    `data_type` is the column's widest `file_type` across all files.
    """
    cells = (
        F.col(EXTRA_FIELDS)
        if exports.further_columns
        else F.array().cast("array<string>")
    )
    per_file = df.select("file", F.posexplode(cells).alias("index", "cell")).groupBy(
        "file", "index"
    )
    per_file = per_file.agg(
        widest_type(infer_narrowest_type(F.col("cell"))).alias("file_type")
    )
    named_df = per_file.withColumn(
        "name",
        collection_literal(exports.further_columns, "array<string>")[per_file["index"]],
    )
    present_df = named_df.join(exports.further_fields, ["file", "name"])
    file_types_df = materialize(
        present_df.selectExpr("name AS column_name", "file_id", "file", "file_type")
    )
    widest_types_df = file_types_df.groupBy("column_name").agg(
        widest_type(F.col("file_type")).alias("data_type")
    )
    return materialize(null_safe_join(file_types_df, widest_types_df, ["column_name"]))


def resolve_column_types(exports: Exports, file_types_df: DataFrame) -> dict[str, str]:
    """Map each extra column to its inferred `data_type`, defaulting to string if no record has it."""
    inferred_types = dict(
        file_types_df.select("column_name", "data_type").distinct().collect()
    )
    return {
        name: inferred_types.get(name, "string") for name in exports.further_columns
    }


def find_type_conflicts(file_types_df: DataFrame) -> DataFrame:
    """Return the `infer_types_per_file` rows for columns whose type differs across files."""
    widened_df = (
        file_types_df.filter("file_type <> data_type").select("column_name").distinct()
    )
    return null_safe_join(file_types_df, widened_df, ["column_name"], "left_semi")


def unpivot_typed_cells(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Unpivot the trailing columns that `expand_extra_columns` created from `column_types`.

    Returns one row per non-null cell, with its `POSITION_COLUMNS`, its `column_name` and a value in
    one of the three `VALUE_COLUMN_BY_TYPE` columns. `df` must hold the file name in `source_file`.
    """
    extra_cols = df.columns[len(df.columns) - len(column_types) :]

    def build_array_expr(target_type: str) -> str:
        elements = (
            quoted(c) if dtype == target_type else "NULL"
            for c, dtype in zip(extra_cols, column_types.values())
        )
        return f"CAST(array({', '.join(elements)}) AS array<{target_type}>) AS {VALUE_COLUMN_BY_TYPE[target_type]}"

    position_exprs = ("file_id", "source_file AS file", "record_no")
    arrays_df = df.selectExpr(
        *position_exprs, *map(build_array_expr, VALUE_COLUMN_BY_TYPE)
    )
    arrays_df = arrays_df.withColumn(
        "column_name", collection_literal(list(column_types), "array<string>")
    )
    zipped = F.inline(F.arrays_zip("column_name", *VALUE_COLUMN_BY_TYPE.values()))
    cells_df = arrays_df.select(*POSITION_COLUMNS, zipped)
    return cells_df.dropna(how="all", subset=list(VALUE_COLUMN_BY_TYPE.values()))
