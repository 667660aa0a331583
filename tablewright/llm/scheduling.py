"""Assign each slot to the highest-priority released job, without iterating over the slots.

Split the jobs at any priority threshold (a `cut`): jobs above it never wait for jobs below it. They
therefore take a slot whenever one of them is waiting, which can be derived from a running balance
of their releases minus the slots. With a balance for each of several thresholds, the number of
thresholds at which a slot is idle identifies the group of jobs that gets it. Each group is then
split again with its own slots, so every pass resolves one more digit of each slot's job rank.

A distributed pass splits 64 ways, so four passes suffice for ten billion jobs. Passes within a task
need no shuffle, so they use binary splits, which are the least work.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tablewright.operators.partitioning import SLICE_COL, max_group_rows
from tablewright.operators.ranking import with_global_row_number
from tablewright.scratch import materialize, materialized

_BITS_PER_SHUFFLE = 6
# A slice holds as many releases as slots, and each row carries a balance for every threshold.
_ROWS_PER_SLOT = 4
_EVENT_COLUMNS = (SLICE_COL, "time", "is_slot", "rank", "count")


def _time_ordered_window(frame_end: int) -> WindowSpec:
    window = Window.partitionBy(SLICE_COL, "group").orderBy("time", "is_slot")
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _balance_deltas(low_bit: int, high_bit: int) -> dict[str, Column]:
    """Return an event's balance delta for each threshold in rank bits [`low_bit`, `high_bit`)."""
    digit = f"shiftright(rank, {low_bit}) % {1 << high_bit - low_bit}"
    cuts = range(1, 1 << high_bit - low_bit)
    return {
        f"cut{cut}": F.expr(f"if(is_slot, -1, if({digit} < {cut}, count, 0))")
        for cut in cuts
    }


def _with_balances(events: DataFrame, low_bit: int, high_bit: int) -> DataFrame:
    """Add running balances per time slice and `group` (the rank bits from `high_bit` up)."""
    balances = {
        cut: F.sum(delta).over(_time_ordered_window(0))
        for cut, delta in _balance_deltas(low_bit, high_bit).items()
    }
    return events.withColumn("group", F.shiftright("rank", high_bit)).withColumns(
        balances
    )


def _count_waiting_jobs(balances: DataFrame, deltas: Mapping[str, Column]) -> DataFrame:
    """Count the jobs `waiting` above each threshold at the start of each slice, per group."""
    slice_stats = balances.groupBy(SLICE_COL, "group").agg(
        *(F.sum(delta).alias(cut) for cut, delta in deltas.items()),
        *(F.min(cut).alias(f"low_{cut}") for cut in deltas),
    )
    prior_slices = (
        Window.partitionBy("group")
        .orderBy(SLICE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_balances = slice_stats.withColumns(
        {cut: F.zeroifnull(F.sum(cut).over(prior_slices)) for cut in deltas}
    )
    min_balances = {
        cut: F.min(F.expr(f"{cut} + low_{cut}")).over(prior_slices) for cut in deltas
    }
    waiting = (
        (F.col(cut) - F.least(minimum, F.lit(0))).alias(cut)
        for cut, minimum in min_balances.items()
    )
    return opening_balances.select(
        SLICE_COL, "group", F.struct(*waiting).alias("waiting")
    )


def _with_next_rank_digit(
    balances: DataFrame, low_bit: int, waiting: Mapping[str, Column]
) -> DataFrame:
    """Set each slot's rank digit at `low_bit` to the number of thresholds at which it is idle."""
    floors = {
        cut: F.least(F.min(cut).over(_time_ordered_window(-1)), -backlog)
        for cut, backlog in waiting.items()
    }
    digit = sum((F.col(cut) < floor).cast("bigint") for cut, floor in floors.items())
    return balances.withColumn(
        "rank", F.col("rank") + F.shiftleft(digit, low_bit)
    ).select(*_EVENT_COLUMNS)


def _build_release_events(ranked_jobs: DataFrame, low_bit: int = 0) -> DataFrame:
    """Return one release event per job, with the rank bits below `low_bit` cleared."""
    rank_expr = f"shiftleft(shiftright(rank, {low_bit}), {low_bit}) AS rank"
    return ranked_jobs.selectExpr(
        "release AS time", "false AS is_slot", rank_expr, "1L AS count"
    )


def _refine_ranks_distributed(
    ranked_jobs: DataFrame, slots: DataFrame, low_bit: int, high_bit: int
) -> DataFrame:
    # Any number of jobs may be released at once, so pre-aggregate those between two thresholds.
    releases = (
        _build_release_events(ranked_jobs, low_bit)
        .groupBy("time", "is_slot", "rank")
        .count()
    )
    slots_per_slice = max(max_group_rows(ranked_jobs.sparkSession) // _ROWS_PER_SLOT, 1)
    events = releases.union(slots).withColumn(
        SLICE_COL, F.expr(f"time div {slots_per_slice}")
    )
    balances = _with_balances(events, low_bit, high_bit)
    deltas = _balance_deltas(low_bit, high_bit)
    joined = balances.join(
        materialize(_count_waiting_jobs(balances, deltas)), [SLICE_COL, "group"]
    )
    waiting = {cut: F.col("waiting")[cut] for cut in deltas}
    return materialize(
        _with_next_rank_digit(joined, low_bit, waiting)
        .filter("is_slot")
        .drop(SLICE_COL)
    )


@materialized
def serve_by_priority(jobs: DataFrame, slots: int, *priority: str) -> DataFrame:
    """Return the `jobs` assigned to the first `slots` slots, each with its zero-based `slot`.

    Each slot goes to the first unassigned job in `priority` order whose `release` is at or before
    that slot. Such a job must exist for every slot. Groups are split in distributed passes until
    each fits in a single task.
    """
    numbered = with_global_row_number(jobs, "rank", *priority)
    ranked_jobs = materialize(numbered.withColumn("rank", F.col("rank") - 1))
    slot_events = jobs.sparkSession.range(slots)
    slot_events = slot_events.selectExpr(
        "id AS time", "true AS is_slot", "0L AS rank", "1L AS count"
    )

    remaining_bits = max(ranked_jobs.count() - 1, 0).bit_length()
    # A group of 2^n jobs also has 2^n slots, which doubles its row count.
    while remaining_bits and 2 << remaining_bits > max_group_rows(jobs.sparkSession):
        high_bit = remaining_bits
        remaining_bits = max(remaining_bits - _BITS_PER_SHUFFLE, 0)
        slot_events = _refine_ranks_distributed(
            ranked_jobs, slot_events, remaining_bits, high_bit
        )

    # Use each whole group as a slice so that all remaining passes share one shuffle.
    events = (
        _build_release_events(ranked_jobs)
        .union(slot_events)
        .withColumn(SLICE_COL, F.shiftright("rank", remaining_bits))
    )
    for bit in reversed(range(remaining_bits)):
        empty_backlog = dict.fromkeys(_balance_deltas(bit, bit + 1), F.lit(0))
        events = _with_next_rank_digit(
            _with_balances(events, bit, bit + 1), bit, empty_backlog
        )
    assignments = events.filter("is_slot").select("rank", F.col("time").alias("slot"))
    return ranked_jobs.join(assignments, "rank").drop("rank")
