"""A star schema for job postings, with surrogate keys that are stable across loads."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.concurrency import run_concurrently
from tablewright.operators.joins import null_safe_join
from tablewright.operators.ranking import with_global_row_number
from tablewright.plans.postings.cleaning import COMPANY_ATTRIBUTES, clean_postings
from tablewright.scratch import materialize, scratch_scope
from tablewright.sources.stored_table import StoredTable
from tablewright.sources.tables import POSTINGS, ROW_ID

# Natural key columns of each dimension.
DIMENSIONS = {
    "employer": ("company", *COMPANY_ATTRIBUTES),
    "role": ("job_title", "experience_level"),
    "location": ("location",),
}


class Warehouse:
    """The fact table and the `DIMENSIONS` tables stored at `path`.

    Each load writes dimensions before facts, and its dimension members become visible only once
    its facts are committed. An interrupted load exposes no partial data; rerun it to complete it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._facts = StoredTable(spark, f"{path}/facts")
        self._dimensions = {
            name: StoredTable(spark, f"{path}/{name}") for name in DIMENSIONS
        }

    def load(self, load_id: int, source: str, postings: DataFrame) -> None:
        """Clean and load `postings` as an independent batch; skip if `load_id` is committed."""
        committed_ids = self._facts.applied()
        if load_id in committed_ids:
            return
        started_ids = set().union(
            *(table.applied() for table in self._dimensions.values())
        )
        if incomplete_ids := started_ids - committed_ids - {load_id}:
            raise RuntimeError(
                f"Load {min(incomplete_ids)} stopped midway; run it again first."
            )
        with scratch_scope():
            cleaned = materialize(
                clean_postings(postings.select(ROW_ID, *POSTINGS.columns))
            )
            tasks = (
                partial(self._members_after, name, load_id, cleaned)
                for name in DIMENSIONS
            )
            facts = cleaned.select(F.lit(source).alias("source"), "*")
            for members, columns in zip(
                run_concurrently(self._spark, tasks), DIMENSIONS.values()
            ):
                facts = null_safe_join(
                    facts, members.drop("load"), columns, "inner"
                ).drop(*columns)
            facts = materialize(facts)
            row_count, distinct_count = facts.agg(
                F.count("*"), F.count_distinct(ROW_ID)
            ).first()
            if not row_count == distinct_count == cleaned.count():
                raise RuntimeError(
                    "A fact does not find exactly one member in each dimension."
                )
            self._facts.upsert(facts, [load_id])

    def members(self, dimension: str) -> DataFrame:
        """Return a dimension's committed members, keyed from 1 in order of first appearance."""
        stored = self._dimensions[dimension].read()
        return stored.filter(F.col("load").isin(self._facts.applied())).drop("load")

    def postings(self) -> DataFrame:
        """Return the facts joined to every dimension, including keys and attributes."""
        facts = self._facts.read()
        for name in DIMENSIONS:
            facts = null_safe_join(facts, self.members(name), [f"{name}_key"], "inner")
        return facts

    def _members_after(self, name: str, load_id: int, cleaned: DataFrame) -> DataFrame:
        table = self._dimensions[name]
        columns = DIMENSIONS[name]
        key_col = f"{name}_key"
        if load_id not in table.applied():
            new_members = cleaned.groupBy(*columns).agg(F.min(ROW_ID).alias("first"))
            max_key = 0
            if table.exists():
                new_members = null_safe_join(
                    new_members, table.read(), columns, "left_anti"
                )
                max_key = table.read().agg(F.max(key_col)).first()[0] or 0
            surrogate_key = (F.col(key_col) + max_key).alias(key_col)
            numbered = with_global_row_number(new_members, key_col, "first")
            table.upsert(
                numbered.select(surrogate_key, *columns, F.lit(load_id).alias("load")),
                [load_id],
            )
        return table.read()
