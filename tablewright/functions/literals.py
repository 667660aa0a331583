"""Safely build literals and quote column names with arbitrary content."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def collection_literal(value: object, data_type: str) -> Column:
    """Encode a list or dict as one literal, which is far cheaper to plan than one per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def quoted(name: str) -> str:
    """Quote a column name so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"
