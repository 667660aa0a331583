"""Interleave sources so that every prefix of the corpus matches their target weights.

Implements Pfair scheduling (Baruah et al., "Proportionate progress", Algorithmica 1996). Zero-based
block j of a source with weight w is released at slot floor(j / w) and due before ceil((j + 1) / w).
Each slot is assigned to the released block with the earliest deadline, so after t slots every source
deviates from w * t by less than one block. Integer weights make the schedule periodic, so only one
period is computed and each document's slot is derived from its rank within its source. The sources
and the period are both DataFrames, so they can be as large as the corpus.

Uses only built-in Spark expressions.
"""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tablewright.functions.literals import collection_literal, quoted
from tablewright.llm.scheduling import serve_by_priority
from tablewright.llm.selection import broadcast_if_small, unique_column_name
from tablewright.operators.joins import null_safe_join
from tablewright.operators.partitioning import apply_by_group_size
from tablewright.scratch import materialize

# Blocks per period for each source, as a mapping or a DataFrame of `source` and `weight`. The None
# source covers null and unlisted sources combined.
Weights = Mapping[str | None, int] | DataFrame

_RANGES_PER_TASK = 8


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _decimal_multiply(count: Column, factor: int) -> Column:
    """Multiply as decimals, since the product of two counts in the billions can overflow a bigint."""
    return count.cast("decimal(19, 0)") * factor


def _release_time(block: Column, share: Column, period: int) -> Column:
    return _integer_divide(_decimal_multiply(block, period), share)


def _deadline(block: Column, share: Column, period: int) -> Column:
    return _integer_divide(_decimal_multiply(block + 1, period) + share - 1, share)


def _left_join_as_struct(
    df: DataFrame, lookup: DataFrame, struct_col: str, **join_keys: Column
) -> DataFrame:
    """Left join the materialized `lookup` on `join_keys`, adding any matching row as `struct_col`."""
    lookup_structs = broadcast_if_small(lookup).select(F.struct("*").alias(struct_col))
    join_conditions = [
        value.eqNullSafe(F.col(struct_col)[key]) for key, value in join_keys.items()
    ]
    return df.join(lookup_structs, join_conditions, "left")


def _build_weight_table(spark: SparkSession, weights: Weights) -> DataFrame:
    """Validate `weights` and return them as a DataFrame of `stream` and `weight`."""
    if isinstance(weights, DataFrame):
        table = materialize(weights.select("source", "weight"))
        is_valid_source = (F.count("*") == 1) & (F.count_if(F.col("weight") >= 0) == 1)
        invalid_sources = (
            table.groupBy("source")
            .agg(is_valid_source.alias("sound"))
            .filter("NOT sound")
        )
        is_valid = (
            isinstance(table.schema["weight"].dataType, IntegralType)
            and invalid_sources.isEmpty()
        )
    else:
        rows = [
            {"source": source, "weight": weight} for source, weight in weights.items()
        ]
        is_valid = all(
            type(weight) is int and 0 <= weight < 1 << 63 for weight in weights.values()
        )
        entries = collection_literal(
            rows if is_valid else [], "array<struct<source: string, weight: bigint>>"
        )
        table = spark.range(1, numPartitions=1).select(F.inline(entries))
    if not is_valid:
        raise ValueError(
            "Weights must be whole numbers from 0 to 2^63 - 1, one for each source."
        )
    return table.selectExpr("source AS stream", "bigint(weight) AS weight")


def assign_period_slots(shares: DataFrame, period: int, num_slots: int) -> DataFrame:
    """Assign a `stream` and its block index (`turn`) to each `slot` in a period's first `num_slots`.

    `shares` holds each `stream` and its `share` of the `period`. Deadline ties are broken by stream
    sort order.
    """
    turn, share = F.col("turn"), F.col("share")
    last_turn = _integer_divide(_decimal_multiply(share, num_slots) - 1, period)
    # Explode turns in chunks so that no single row or task holds all the turns of a large stream.
    stride = F.ceil(F.sqrt(last_turn + 1))
    chunks = shares.select(
        "stream",
        share,
        F.explode(F.sequence(F.lit(0), last_turn, stride)).alias("turn"),
    )
    num_partitions = int(shares.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    turns = chunks.repartition(num_partitions, "stream", "turn").withColumn(
        "turn", F.explode(F.sequence(turn, F.least(turn + stride - 1, last_turn)))
    )
    blocks = turns.withColumns(
        {
            "release": _release_time(turn, share, period),
            "deadline": _deadline(turn, share, period),
        }
    )
    scheduled = serve_by_priority(blocks.drop("share"), num_slots, "deadline", "stream")
    return scheduled.select("stream", "turn", "slot")


def tempered_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Compute weights that downsample large sources and can be met without repeating documents.

    Sources at or below the mean document count are kept in full. A source k times the mean targets
    k ** `exponent` times the mean. Returns one row per `source`, including null, whose `weight` is
    its target document count, so one period of the mixture contains exactly that many.
    """
    source_counts = docs.groupBy("source").count()
    mean = source_counts.select(F.avg("count")).scalar()
    tempered_count = F.round(mean * F.pow(F.col("count") / mean, exponent)).cast(
        "bigint"
    )
    return source_counts.select(
        "source", F.least("count", tempered_count).alias("weight")
    )


def proportional_weights(docs: DataFrame) -> DataFrame:
    """Compute weights that interleave all `docs`. Given one mixture period, they reproduce its order."""
    return docs.groupBy("source").agg(F.count("*").alias("weight"))


def _with_shuffle_hash(docs: DataFrame, hash_col: str, seed: int) -> DataFrame:
    """Add the hash that shuffles each source. Rows with a hot id hash a unique row id to avoid skew."""

    def add_hash(key: Column, df: DataFrame) -> DataFrame:
        return df.withColumn(hash_col, F.xxhash64(key, F.lit(seed)))

    return apply_by_group_size(
        docs,
        ["doc_id"],
        small=lambda df: add_hash(F.col("doc_id"), df),
        large=lambda df: materialize(add_hash(F.monotonically_increasing_id(), df)),
    )


class Mixture:
    """A sampling order for `docs` that interleaves each `source` according to `weights`.

    Each source is shuffled by a hash of `doc_id` and `seed`, then split into blocks of `block_rows`.
    The mixture has `size` rows and ends at the first slot whose source has no full block left, so
    the weights hold through the last row. `periods`, if set, caps each source's block count at that
    multiple of its weight. Sources with no weight or no full block are excluded. Sampling does not
    depend on text, and rows with null or duplicate ids are included. Rows with the same id are
    consecutive and ordered by content hash, unless they are too many to fit in one task.

    Each source can be repeated for up to `max_epochs` epochs, always in the same order, so a small
    source can be upsampled to meet a large weight. A row appears once for each time it is sampled.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        block_rows: int = 1,
        seed: int = 0,
        max_epochs: int = 1,
        periods: int | None = None,
    ) -> None:
        weights_df = _build_weight_table(docs.sparkSession, weights)
        self._docs = docs
        self._block_rows = block_rows
        self._max_epochs = max_epochs
        self._tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._own = unique_column_name(docs, "source")
        self._range = unique_column_name(docs, "range")
        self._draw = unique_column_name(docs, "draw")
        self._shuffled = _with_shuffle_hash(docs, self._draw, seed)

        source_counts = docs.groupBy("source").count()
        join_condition = F.col("source") == F.col("stream")
        sources = materialize(
            source_counts.join(weights_df.select("stream"), join_condition, "left")
        )
        num_rows, num_blocks, share, weight = map(
            F.col, ("rows", "blocks", "share", "weight")
        )
        streams = materialize(
            null_safe_join(
                sources.groupBy("stream").agg(F.sum("count").alias("rows")),
                weights_df,
                ["stream"],
            )
            .withColumn("blocks", _integer_divide(num_rows * max_epochs, block_rows))
            .withColumn("share", F.when((num_blocks > 0) & (weight > 0), weight))
        )
        total_rows, period = streams.select(F.sum(num_rows), F.sum(share)).first()
        self._period = period or 1
        self._streams = streams.filter(F.isnotnull(share))
        end_slot = self._end(periods)
        self.size = end_slot * block_rows

        full_periods, remaining_slots = divmod(end_slot, self._period)
        num_sampled = full_periods * F.zeroifnull(share) * block_rows
        if remaining_slots:
            last_period = (
                self._slots.filter(F.col("slot") < remaining_slots)
                .groupBy("stream")
                .count()
            )
            streams = null_safe_join(streams, last_period, ["stream"])
            num_sampled += F.zeroifnull("count") * block_rows
        range_size = max((total_rows or 0) / (self._tasks * _RANGES_PER_TASK), 1)
        stream_stats = streams.select(
            "stream",
            num_rows,
            share,
            num_sampled.alias("drawn"),
            F.ceil(num_rows / range_size).alias("ranges"),
        )
        self._sources = materialize(
            null_safe_join(sources.drop("count"), stream_stats, ["stream"])
        )

    @cached_property
    def _slots(self) -> DataFrame:
        """Slot assignments for one period, limited to the slots the mixture can reach."""
        num_blocks = F.col("blocks")
        share = F.col("share")
        cutoff_deadline = _deadline(F.least(num_blocks, share - 1), share, self._period)
        num_slots = self._streams.select(F.min(cutoff_deadline)).first()[0] or 0
        return assign_period_slots(self._streams, self._period, num_slots)

    def _end(self, periods: int | None) -> int:
        """Return the mixture's exclusive end slot."""
        num_blocks = F.col("blocks")
        share = F.col("share")
        full_periods = _integer_divide(num_blocks, share)
        if periods is not None and periods <= (
            self._streams.select(F.min(full_periods)).first()[0] or 0
        ):
            return periods * self._period
        first_missing = self._streams.withColumn("turn", num_blocks % share)
        first_missing = null_safe_join(first_missing, self._slots, ["stream", "turn"])
        return (
            first_missing.select(
                F.min(full_periods * self._period + F.col("slot"))
            ).first()[0]
            or 0
        )

    @cached_property
    def _located(self) -> DataFrame:
        """Rows joined with their source statistics and the rank bounds of their hash range.

        Each source is partitioned into hash ranges, with more ranges for larger sources.
        """
        source_stats = F.col(self._own)
        df = _left_join_as_struct(
            self._shuffled, self._sources, self._own, source=F.col("source")
        )
        unsigned_hash = F.shiftright(self._draw, 32) + (1 << 31)
        stream = source_stats["stream"]
        range_id = F.shiftright(unsigned_hash * source_stats["ranges"], 32)

        range_counts = df.groupBy(
            stream.alias("stream"), range_id.alias("part")
        ).count()
        stop = F.sum("count").over(Window.partitionBy("stream").orderBy("part"))
        ranges = range_counts.withColumns(
            {"start": stop - F.col("count"), "stop": stop}
        ).drop("count")
        return _left_join_as_struct(
            df, materialize(ranges), self._range, stream=stream, part=range_id
        )

    def _numbered(self, df: DataFrame, rank_col: str) -> DataFrame:
        """Add each row's zero-based rank in its source's shuffled order, computed per hash range."""
        hash_range = F.col(self._range)
        row_hash = F.xxhash64(F.struct(*map(quoted, self._docs.columns)).cast("string"))
        window = Window.partitionBy(hash_range["stream"], hash_range["part"]).orderBy(
            self._draw, row_hash
        )
        return df.withColumn(
            rank_col, hash_range["start"] + F.row_number().over(window) - 1
        )

    def _ranked(self, rank_col: str, with_undrawn: bool) -> DataFrame:
        """Rank rows across all epochs, skipping unsampled hash ranges unless `with_undrawn` is set."""
        is_range_sampled = F.col(self._range)["start"] < F.col(self._own)["drawn"]
        df = self._located.filter(F.lit(with_undrawn) | is_range_sampled)
        return self._with_later_epochs(self._numbered(df, rank_col), rank_col)

    def _with_later_epochs(self, ranked: DataFrame, rank_col: str) -> DataFrame:
        """Repeat rows sampled in later epochs, offsetting their rank by the source size each epoch."""
        if self._max_epochs == 1:
            return ranked
        source_stats = F.col(self._own)
        ranks = F.sequence(
            rank_col,
            F.greatest(rank_col, source_stats["drawn"] - 1),
            source_stats["rows"],
        )
        return ranked.withColumn(rank_col, F.explode(ranks))

    def _placed(self, with_undrawn: bool) -> tuple[DataFrame, dict[str, Column]]:
        """Return the rows with temporary columns, and the expressions for their schedule columns."""
        rank_col = unique_column_name(self._docs, "rank")
        slot_col = unique_column_name(self._docs, "served")
        rank = F.col(rank_col)
        stream = F.col(self._own)["stream"]
        share = F.col(self._own)["share"]
        block = _integer_divide(rank, self._block_rows)
        ranked = self._ranked(rank_col, with_undrawn)
        # Rows with a null share match no slot, but still need well-distributed join keys to avoid skew.
        turn = F.coalesce(block % share, block)
        slot = _integer_divide(block, share) * self._period + F.col(slot_col)["slot"]
        position = slot * self._block_rows + rank % self._block_rows
        return _left_join_as_struct(
            ranked, self._slots, slot_col, stream=stream, turn=turn
        ), {
            "target_weight": F.coalesce(share / self._period, F.lit(0.0)),
            "block": block,
            "release": _release_time(block, share, self._period),
            "deadline": _deadline(block, share, self._period),
            "slot": F.when(position < self.size, slot),
            "position": F.when(position < self.size, position),
            "kept": F.coalesce(position < self.size, F.lit(False)),
        }

    def schedule(self) -> DataFrame:
        """Return all rows with `target_weight`, `block`, `release`, `deadline`, `slot` and `position`.

        Positions are zero-based and contiguous. Slot and position are null where `kept` is false.
        """
        df, schedule_cols = self._placed(with_undrawn=True)
        return df.withColumns(schedule_cols).drop(
            *set(df.columns) - set(self._docs.columns)
        )

    def selection(self) -> DataFrame:
        """Return each sampled row once, with its original columns and in no particular order.

        Texts are shuffled only for the one hash range per source that contains the sampling cutoff.
        """
        hash_range = F.col(self._range)
        num_sampled = F.col(self._own)["drawn"]
        rank_col = unique_column_name(self._docs, "rank")
        columns = [*map(quoted, self._docs.columns)]
        boundary = self._located.filter(
            (hash_range["start"] < num_sampled) & (num_sampled < hash_range["stop"])
        )
        boundary = (
            self._numbered(boundary, rank_col)
            .filter(F.col(rank_col) < num_sampled)
            .select(*columns)
        )
        return (
            self._located.filter(hash_range["stop"] <= num_sampled)
            .select(*columns)
            .union(boundary)
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows with their original columns, globally sorted in mixture order.

        This shuffles every text. Packing only needs the `schedule` of the ids.
        """
        position_col = unique_column_name(self._docs, "position")
        columns = [*map(quoted, self._docs.columns)]
        df, schedule_cols = self._placed(with_undrawn=False)
        scheduled = df.select(*columns, schedule_cols["position"].alias(position_col))
        partition_id = _integer_divide(
            F.col(position_col) * self._tasks, max(self.size, 1)
        ).cast("int")
        partitioned = scheduled.filter(F.isnotnull(position_col)).repartitionById(
            self._tasks, partition_id
        )
        return partitioned.sortWithinPartitions(position_col).select(*columns)
