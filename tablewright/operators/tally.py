"""Compute the value counts for several reports on a table in one scan and one shuffle.

A tally holds the `count` of each distinct (`facet`, `label`, `number`). A facet is a reported
attribute, such as skills or salaries. Frequencies, exact statistics and histograms can all be
derived from the tally, which has one row per distinct value and no hot keys.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.literals import collection_literal, quoted


def labels(label_array: Column) -> Column:
    """Build facet entries that count each string in `label_array`, including nulls."""
    return F.arrays_zip(label_array, F.array().cast("array<double>"))


def numbers(names: Column, values: Sequence[Column]) -> Column:
    """Build facet entries that pair `names` with numeric `values`, skipping pairs with a null."""
    value_array = F.array(*values).cast("array<double>")
    pairs = F.arrays_zip(names.alias("label"), value_array.alias("number"))
    return F.filter(
        pairs, lambda pair: F.isnotnull(pair.label) & F.isnotnull(pair.number)
    )


def null_entries(columns: Sequence[str]) -> Column:
    """Build facet entries that count the nulls in `columns`, labelled by column name."""
    null_flags = F.expr(
        f"array({', '.join(f'{quoted(name)} IS NULL' for name in columns)})"
    )
    null_column_names = F.zip_with(
        null_flags, collection_literal(list(columns), "array<string>"), F.when
    )
    return labels(F.array_compact(null_column_names))


def tally_facets(df: DataFrame, facets: Mapping[str, Column]) -> DataFrame:
    """Explode the entries of all `facets` and count them by `facet`, `label` and `number`."""
    entry_arrays = (
        entries.cast("array<struct<label: string, number: double>>")
        for entries in facets.values()
    )
    facets_df = df.select(
        F.posexplode(F.array(*entry_arrays)).alias("facet", "entries")
    )
    entries_df = facets_df.select("facet", F.inline("entries"))
    counts_df = entries_df.groupBy("facet", "label", "number").count()
    tally_df = counts_df.withColumn(
        "facet", collection_literal(list(facets), "array<string>")[F.col("facet")]
    )
    # Sorting enables page skipping when a stored tally is filtered by facet or label.
    return tally_df.sortWithinPartitions("facet", "label")


def select_facet(tally_df: DataFrame, facet_name: str, label_col: str) -> DataFrame:
    """Filter a tally or its statistics to one facet, renaming `label` to `label_col`."""
    return (
        tally_df.filter(F.col("facet") == facet_name)
        .drop("facet")
        .withColumnRenamed("label", label_col)
    )
