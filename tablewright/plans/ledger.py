"""Reconcile a run's record counts using metrics observed during its existing writes.

Counts are observed only in the final stage of a write. Spark counts each task of that stage once,
whereas an earlier stage is counted again whenever it is recomputed after executor loss.
"""

from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# If a raw table has this column, cleaning sums it over the records deduplicated into each row.
RECORD_COUNT_COL = "_records"

Store = Callable[[DataFrame], DataFrame]


class UnbalancedLedgerError(RuntimeError):
    """Raised when the input record count does not equal the dropped plus written counts."""


class ToleranceError(RuntimeError):
    """Raised when a run's data loss exceeds its `Tolerances`."""


@dataclass(frozen=True)
class Tolerances:
    """Maximum data loss ratios, from 0 to 1, for publishing a run. The defaults impose no limit.

    `rejected` and `malformed` are fractions of the input files. `dropped` is the fraction of
    records and quarantined lines that is not written. `shrinkage` is the relative decrease in
    written rows from the previous release.
    """

    rejected: float = 1.0
    malformed: float = 1.0
    dropped: float = 1.0
    shrinkage: float = 1.0

    def __post_init__(self) -> None:
        if not all(0 <= limit <= 1 for limit in asdict(self).values()):
            raise ValueError("Tolerances are shares from 0 to 1.")

    def enforce(self, counts: Mapping[str, int], previous_count: int) -> None:
        """Check a ledger's `counts` and raise `ToleranceError` listing any exceeded tolerances."""
        input_count = counts["records"] + counts["quarantined_lines"]
        written_count = counts["written"]
        ratios = {
            "rejected": (counts["rejected_files"], counts["files"]),
            "malformed": (counts["malformed_files"], counts["files"]),
            "dropped": (input_count - written_count, input_count),
            "shrinkage": (previous_count - written_count, previous_count),
        }
        violations = [
            f"{name} is {count} of {total}, above {getattr(self, name):g}"
            for name, (count, total) in ratios.items()
            if total and count / total > getattr(self, name)
        ]
        if violations:
            raise ToleranceError(f"The run is not published: {'; '.join(violations)}.")


@dataclass(frozen=True)
class DropReasons:
    """The reasons a job drops records.

    `filtered` maps each filter reason to a row-level predicate on the raw data. `folded` names the
    reason for records removed by deduplication.
    """

    filtered: Mapping[str, Callable[[], Column]]
    folded: str | None = None

    @property
    def reasons(self) -> list[str]:
        """The names of all drop reasons."""
        return [*self.filtered, *filter(None, [self.folded])]


class Ledger:
    """Record counts for one run, each measured independently so that reconciliation is meaningful."""

    def __init__(self, drop_reasons: DropReasons, **initial_counts: int) -> None:
        self._losses = drop_reasons
        self.counts = dict(initial_counts)

    def _observe(
        self, df: DataFrame, store: Store, metrics: Mapping[str, Column]
    ) -> DataFrame:
        observation = Observation()
        stored_df = store(
            df.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
        )
        self.counts |= {name: observation.get.get(name) or 0 for name in metrics}
        return stored_df

    def store_raw(self, raw_df: DataFrame, store: Store) -> DataFrame:
        """Store the raw rows, counting total `records` and those that cleaning will filter out."""
        drop_counts = {
            reason: F.count_if(predicate())
            for reason, predicate in self._losses.filtered.items()
        }
        return self._observe(raw_df, store, {"records": F.count("*"), **drop_counts})

    def store_cleaned(self, raw_df: DataFrame, clean: Store, store: Store) -> DataFrame:
        """Clean and store the raw rows, counting the records removed by deduplication."""
        if self._losses.folded is None:
            return store(clean(raw_df))
        metrics = {self._losses.folded: F.sum(F.col(RECORD_COUNT_COL) - 1)}
        return self._observe(
            clean(raw_df.withColumn(RECORD_COUNT_COL, F.lit(1))), store, metrics
        ).drop(RECORD_COUNT_COL)

    def write(self, cleaned_df: DataFrame, write: Store) -> DataFrame:
        """Write the cleaned rows and raise unless `written` plus dropped equals the input count."""
        written_df = self._observe(cleaned_df, write, {"written": F.count("*")})
        if self.counts["records"] != sum(
            map(self.counts.get, [*self._losses.reasons, "written"])
        ):
            raise UnbalancedLedgerError(
                f"Records read, dropped and written differ: {self.counts}"
            )
        return written_df

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the counts as a single-row DataFrame."""
        count_cols = (
            F.lit(count).cast("bigint").alias(name)
            for name, count in self.counts.items()
        )
        return spark.range(1, numPartitions=1).select(*count_cols)
