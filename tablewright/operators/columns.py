"""Operators that validate, select and reshape columns."""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tablewright.functions.literals import quoted


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Fail fast if any required columns are missing, listing all of them in the error."""
    existing = set(df.columns)
    missing = [name for name in names if name not in existing]
    if missing:
        raise MissingColumnsError(f"Required columns are missing: {', '.join(missing)}")


def select_and_rename(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the given columns in a single projection, so names can be swapped."""
    return df.select(
        *(F.col(quoted(old)).alias(new) for old, new in column_mapping.items())
    )


def select_numeric(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Select the numeric columns, except those in `exclude`."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return df.select(*(quoted(name) for name in numeric_cols if name not in exclude))


def with_columns_no_inline(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, but prevent Spark from inlining expensive expressions.

    Spark inlines an expression wherever a later filter or lambda references its column. It cannot
    inline through a generator, so one that yields each row once avoids the repeated evaluation.
    """
    temp_names = {name: f"_once_{index}" for index, name in enumerate(columns)}
    generator = F.inline(F.array(F.struct(*map(quoted, columns)))).alias(
        *temp_names.values()
    )
    extended = df.withColumns(dict(columns)).select("*", generator)
    replaced = extended.withColumns(
        {name: F.col(temp_name) for name, temp_name in temp_names.items()}
    )
    return replaced.drop(*temp_names.values())


def filter_nonblank(df: DataFrame, column: str) -> DataFrame:
    """Keep the rows in which `column` is neither null nor empty."""
    return df.filter(F.col(column) != "")


def unpivot_metrics(
    df: DataFrame, metrics: Mapping[str, Column], data_type: str = "double"
) -> DataFrame:
    """Unpivot named metrics into (`metric`, `value`) rows, in the order given."""
    names = F.array(*map(F.lit, metrics))
    values = F.array(*(value.cast(data_type) for value in metrics.values()))
    return df.select(
        F.explode(F.map_from_arrays(names, values)).alias("metric", "value")
    )
