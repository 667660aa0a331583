"""Repair chat logs into an optional system turn followed by alternating user and assistant turns.

The input has one row per turn: `conv_id`, `turn`, `role` and `text`. Spark sorts and validates the
turns, and `role_grammar` receives one short symbol per turn, so parsing sends no text to Python.

A conversation of up to `segment_rows` turns needs one shuffle. Longer ones are split into segments,
which are parsed in parallel from every possible stack state. The segment summaries are then parsed
like turns, recursively if there are many, to determine each segment's start and end stack states.
Both paths produce the same repair.
"""

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.literals import collection_literal
from tablewright.llm import role_grammar as grammar
from tablewright.llm.batches import to_byte_buffers
from tablewright.operators.joins import null_safe_join
from tablewright.operators.partitioning import Operator, apply_by_group_size
from tablewright.operators.ranking import with_global_row_number
from tablewright.scratch import materialize

FAULTS = ("blank", "duplicate", "truncated")

_SEGMENT_ROWS = 1000
_TURN_SORT_COLUMNS = ("turn", "role", "text")
_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_TERMINATORS = (".", "!", "?")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_ROLE_NAMES = {"u": "user", "a": "assistant"}


def _compute_edit_paths(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    # Cache the paths, since most conversations are short and follow one of a few patterns.
    cached_route = lru_cache(maxsize=1024)(grammar.route)
    for sequences, endpoints in batches:
        pairs = zip(sequences.to_pylist(), endpoints.to_pylist())
        yield pa.array(
            [cached_route(tuple(symbols), ends) for symbols, ends in pairs],
            pa.list_(pa.string()),
        )


def _summarize_segments(segments: pa.Array) -> pa.Array:
    return pa.array(
        [grammar.summarize_segment(symbols.as_py()) for symbols in segments],
        pa.string(),
    )


def _role_initial() -> Column:
    return F.coalesce(F.substring("role", 1, 1), F.lit(""))


def _flag_turn_faults(turns: DataFrame) -> DataFrame:
    """Add `fault`, `illegal` and `symbol`, given each turn's `first` occurrence and `previous` role."""
    last_char = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1))
    fault = (
        F.when(F.isnull(last_char) | (last_char == ""), "blank")
        .when(F.col("first") < F.col("position"), "duplicate")
        .when(~last_char.isin(*_SENTENCE_TERMINATORS), "truncated")
    )
    is_illegal = F.isnotnull("previous") & ~F.concat("previous", _role_initial()).isin(
        *_VALID_ROLE_TRANSITIONS
    )
    role = F.when(
        _role_initial().isin(*grammar.ROLE_INITIALS), _role_initial()
    ).otherwise(grammar.OTHER_ROLE)
    symbol = (
        F.when(F.isnull("fault"), role)
        .when(F.col("fault") == "truncated", F.concat(role, F.lit(grammar.TRUNCATED)))
        .otherwise(grammar.UNUSABLE)
    )
    flagged = turns.withColumns({"fault": fault, "illegal": is_illegal}).withColumn(
        "symbol", symbol
    )
    return flagged.drop("first", "previous")


def _collect_ordered_symbols() -> Column:
    return F.sort_array(F.collect_list(F.struct("position", "symbol")))["symbol"]


def _with_moves(df: DataFrame, segment_keys: list[str], endpoints: Column) -> DataFrame:
    """Parse each segment's `symbol` sequence between its `endpoints` and add each row's `move`."""
    moves = F.arrow_udf(_compute_edit_paths, "array<string>")(
        _collect_ordered_symbols(), F.first(endpoints)
    )
    edit_paths = df.groupBy(*segment_keys).agg(
        F.min("position").alias("start"), moves.alias("moves")
    )
    move = F.get("moves", (F.col("position") - F.col("start")).cast("int"))
    return (
        df.join(edit_paths.hint("merge"), segment_keys)
        .withColumn("move", move)
        .drop("start", "moves")
    )


def _with_moves_by_segment(
    df: DataFrame, last_position: int, segment_rows: int
) -> DataFrame:
    if last_position < segment_rows:
        return _with_moves(df, ["conv_id"], F.lit(grammar.START_TO_END))
    segment_keys = ["conv_id", "segment"]
    df = df.withColumn("segment", F.expr(f"position div {segment_rows}"))
    summaries = df.groupBy(*segment_keys).agg(
        F.arrow_udf(_summarize_segments, "string")(_collect_ordered_symbols())
    )
    summaries = materialize(summaries.toDF("conv_id", "position", "symbol"))
    parsed_summaries = _with_moves_by_segment(
        summaries, last_position // segment_rows, segment_rows
    )
    endpoints = materialize(
        parsed_summaries.selectExpr("conv_id", "position AS segment", "move AS ends")
    )
    return _with_moves(
        null_safe_join(df, endpoints, segment_keys), segment_keys, F.col("ends")
    )


def _parse_short_conversations(turns: DataFrame) -> DataFrame:
    turn_window = Window.partitionBy("conv_id").orderBy(*_TURN_SORT_COLUMNS)
    numbered = turns.repartition("conv_id").withColumns(
        {
            "position": F.row_number().over(turn_window).cast("bigint"),
            "previous": F.lag(_role_initial()).over(turn_window),
        }
    )
    first_position = F.min("position").over(
        Window.partitionBy("conv_id", "role", "text")
    )
    flagged = _flag_turn_faults(numbered.withColumn("first", first_position))
    return _with_moves(flagged, ["conv_id"], F.lit(grammar.START_TO_END))


def _parse_long_conversations(turns: DataFrame, segment_rows: int) -> DataFrame:
    # A unique tiebreaker lets the sort spread identical turns across tasks, avoiding skew.
    with_serial = materialize(
        turns.withColumn("serial", F.monotonically_increasing_id())
    )
    numbered = with_global_row_number(
        with_serial, "position", "conv_id", *_TURN_SORT_COLUMNS, "serial"
    )
    numbered = materialize(
        numbered.withColumn("digest", F.sha2("text", 256)).drop("serial")
    )

    dedup_keys = ["conv_id", "role", "digest"]
    row_keys = ["conv_id", "position"]
    first_seen = numbered.groupBy(*dedup_keys).agg(F.min("position").alias("first"))
    context = null_safe_join(
        numbered.select(*dedup_keys, "position"), first_seen, dedup_keys
    ).select(*row_keys, "first")
    previous_roles = numbered.select("conv_id", F.col("position") + 1, _role_initial())
    context = null_safe_join(
        context, previous_roles.toDF(*row_keys, "previous"), row_keys
    )
    offsets = numbered.groupBy("conv_id").agg((F.min("position") - 1).alias("before"))
    flagged = _flag_turn_faults(
        null_safe_join(
            numbered, null_safe_join(context, offsets, ["conv_id"]), row_keys
        )
    )
    flagged = flagged.withColumn("position", F.col("position") - F.col("before"))
    flagged = materialize(flagged.drop("digest", "before"))
    return _with_moves_by_segment(
        flagged, flagged.select(F.max("position")).first()[0], segment_rows
    )


def _build_edits(parsed: DataFrame) -> DataFrame:
    actions = parsed.select(
        "*", F.posexplode(F.split("move", " ")).alias("step", "action")
    )
    edit = F.substring("action", 1, 1)
    role_initial = F.substring("action", 2, 1)
    is_original = edit != "I"
    fault = F.when(is_original, F.col("fault"))
    penalty = F.when(
        (fault == "truncated") & (edit != "D"), grammar.TRUNCATION_COST
    ).otherwise(0)
    new_role = collection_literal(_ROLE_NAMES, "map<string, string>")[role_initial]
    return actions.select(
        *("conv_id", "position", "step"),
        edit.alias("edit"),
        (
            collection_literal(grammar.EDIT_COSTS, "map<string, bigint>")[edit]
            + penalty
        ).alias("cost"),
        F.when(is_original, F.col("turn")).alias("turn"),
        F.when(is_original, F.col("role")).alias("given_role"),
        F.when(edit == "K", F.col("role")).otherwise(new_role).alias("role"),
        F.when(is_original, F.col("text")).otherwise("").alias("text"),
        fault.alias("fault"),
        (is_original & F.col("illegal")).alias("illegal"),
    )


def _repair(
    turns: DataFrame, segment_rows: int, short_op: Operator, long_op: Operator
) -> DataFrame:
    """Apply `short_op` to the edits of short conversations and `long_op` to those of long ones."""
    if segment_rows < 2:
        raise ValueError("A segment must have room for two turns at least.")
    # Wrapping the id in a struct makes equality null-safe, so joins reuse the window partitioning.
    wrapped = turns.select(F.struct("conv_id").alias("conv_id"), *_TURN_SORT_COLUMNS)
    return apply_by_group_size(
        wrapped,
        ["conv_id"],
        small=lambda df: short_op(_build_edits(_parse_short_conversations(df))),
        large=lambda df: long_op(
            _build_edits(_parse_long_conversations(df, segment_rows))
        ),
        limit=segment_rows,
    ).withColumn("conv_id", F.col("conv_id")["conv_id"])


def repair_edits(turns: DataFrame, segment_rows: int = _SEGMENT_ROWS) -> DataFrame:
    """Return the minimum-cost repair of each conversation, with one row per turn or insertion.

    Turns are sorted by `turn`, `role` and `text`, nulls first; `position` and `step` define the
    output order. `edit` is K (keep), R (reassign role), D (delete) or I (insert), with the `cost`
    defined in `role_grammar`. Ties go to the lexicographically smallest edit string. `given_role`
    is the original role, and `role` is the repaired one, or null if the turn is deleted.

    A turn's `fault` is the first that applies of `blank` (null, empty or whitespace), `duplicate`
    (same role and text as an earlier turn, including repeated rows) and `truncated` (no closing
    sentence terminator). The first two force deletion. A turn is `illegal` if the transition from
    the previous role is invalid. Roles are matched by their initial, so a null, empty or unknown
    role is never kept. Turns with a null `conv_id` form one conversation. Texts may have any
    length, and other columns are ignored.
    """
    return _repair(turns, segment_rows, lambda edits: edits, lambda edits: edits)


def repaired_turns(turns: DataFrame, segment_rows: int = _SEGMENT_ROWS) -> DataFrame:
    """Return the `role` and `text` of turns left by `repair_edits`, keyed by `position` and `step`."""
    remaining = repair_edits(turns, segment_rows).filter(F.col("edit") != "D")
    return remaining.select("conv_id", "position", "step", "role", "text")


def _counts() -> list[Column]:
    turn_span = F.max("turn").cast("decimal(20, 0)") - F.min("turn") + 1
    return [
        (F.zeroifnull(turn_span) - F.count_distinct("turn"))
        .try_cast("bigint")
        .alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in FAULTS),
        F.count_if("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
    ]


def _format_turn() -> Column:
    return F.concat("role", F.lit(":"), "text").alias("line")


def _report_short_conversations(edits: DataFrame) -> DataFrame:
    sorted_edits = F.sort_array(
        F.collect_list(F.struct("position", "step", "edit", _format_turn()))
    )
    return edits.groupBy("conv_id").agg(
        *_counts(),
        F.array_join(sorted_edits["edit"], "").alias("audit"),
        F.sha2(F.array_join(sorted_edits["line"], "\n"), 256).alias("repaired_sha256"),
    )


def _split_by_conversation(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split the batches at the conversation boundaries marked by `begins`."""
    for batch in batches:
        boundaries = [0, *pc.indices_nonzero(batch["begins"]).to_pylist(), len(batch)]
        yield from (
            batch[start:stop] for start, stop in pairwise(boundaries) if start < stop
        )


def _compute_conversation_digests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for conv_id, chunks in groupby(
        _split_by_conversation(batches), lambda chunk: chunk["conv_id"][0]
    ):
        audit = bytearray()
        digest = hashlib.sha256()
        newline_offset = 1
        for chunk in chunks:
            audit += to_byte_buffers(chunk["edit"])[0].data
            if len(lines := chunk["line"].drop_null()):
                digest.update(to_byte_buffers(lines)[0][newline_offset:])
                newline_offset = 0
        columns = [pa.repeat(conv_id, 1), [audit.decode()], [digest.hexdigest()]]
        yield pa.record_batch(columns, ["conv_id", "audit", "repaired_sha256"])


def _report_long_conversations(edits: DataFrame) -> DataFrame:
    # Partial SHA-256 hashes cannot be merged, so stream the lines through one hash, batch by batch.
    edits = materialize(edits)
    sorted_edits = edits.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position", "step"
    )
    is_first_row = ((F.col("position") == 1) & (F.col("step") == 0)).alias("begins")
    line = F.concat(F.lit("\n"), _format_turn()).cast("binary").alias("line")
    lines = sorted_edits.select("conv_id", is_first_row, "edit", line)
    schema = f"{edits.select('conv_id').schema.toDDL()}, audit string, repaired_sha256 string"
    digests = lines.mapInArrow(_compute_conversation_digests, schema)
    return null_safe_join(
        edits.groupBy("conv_id").agg(*_counts()), digests, ["conv_id"]
    )


def repair_report(
    turns: DataFrame,
    expected: DataFrame | None = None,
    segment_rows: int = _SEGMENT_ROWS,
) -> DataFrame:
    """Summarize `repair_edits` in one row per conversation.

    Each row has the `gaps` in the turn numbering, counts for each of the `FAULTS` and for `illegal`
    turns, the total `cost`, the `audit` (the edits in order) and `repaired_sha256`, the digest of
    the repaired `role:text` lines. A `conv_id` in `expected` that has no turns gets zero counts,
    an empty audit and the digest of the empty string.
    """
    report = _repair(
        turns, segment_rows, _report_short_conversations, _report_long_conversations
    )
    if expected is None:
        return report
    missing_ids = expected.select("conv_id").subtract(turns.select("conv_id"))
    zeros = (F.lit(0).cast("bigint") for _ in _counts())
    return report.union(
        missing_ids.select("conv_id", *zeros, F.lit(""), F.sha2(F.lit(""), 256))
    )
