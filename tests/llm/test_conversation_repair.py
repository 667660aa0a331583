"""Tests for conversation repair against an exhaustive edit search on synthetic conversations."""

import hashlib
import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise

import pytest

from tablewright.llm import queries
from tablewright.llm.conversation_repair import (
    repair_edits,
    repair_report,
    repaired_turns,
)
from tablewright.session import configured
from tablewright.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.frames import frame, collect_tuples
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def find_faults(turns):
    for i, (_, role, text) in enumerate(turns):
        content = (text or "").strip(" \t\n\v\f\r")
        if not content:
            yield "blank"
        elif (role, text) in [turn[1:] for turn in turns[:i]]:
            yield "duplicate"
        else:
            yield None if content[-1] in ".!?" else "truncated"


def find_min_cost_repair(turns, faults):
    """Search edit sequences in (cost, audit) order until one produces a valid conversation."""
    queue, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, position, initials, lines = heapq.heappop(queue)
        if not re.fullmatch("s?(ua)*u?", initials) or (position, initials) in visited:
            continue
        visited.add((position, initials))
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, lines
        edits = [("I", 3, 0, role, "") for role in ("user", "assistant")]
        if position < len(turns):
            (_, original_role, text), penalty = turns[position], 3 * (
                faults[position] == "truncated"
            )
            heapq.heappush(
                queue, (cost + 4, audit + "D", position + 1, initials, lines)
            )
            if faults[position] not in ("blank", "duplicate"):
                edits += [
                    ("R", 3 + penalty, 1, role, text) for role in ("user", "assistant")
                ]
                edits.append(("K", penalty, 1, original_role or "?", text))
        for edit, edit_cost, step, role, text in edits:
            next_state = (
                position + step,
                initials + role[0],
                (*lines, f"{role}:{text}"),
            )
            heapq.heappush(queue, (cost + edit_cost, audit + edit, *next_state))


def expected_report(rows, expected_ids=()):
    conversations = defaultdict(list, {conv_id: [] for conv_id in expected_ids})
    for conv_id, *turn in rows:
        conversations[conv_id].append(tuple(turn))
    for conv_id, turns in conversations.items():
        turns.sort(key=lambda turn: [(value is not None, value) for value in turn])
        faults = list(find_faults(turns))
        turn_numbers = {turn[0] for turn in turns} - {None}
        cost, audit, lines = find_min_cost_repair(turns, faults)
        initials = [(role or "")[:1] for _, role, _ in turns]
        yield (
            conv_id,
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(
                prev + curr not in ("su", "ua", "au")
                for prev, curr in pairwise(initials)
            ),
            cost,
            audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest(),
        )


def random_rows(turn_counts):
    rng = random.Random(13)
    roles = [
        *["user", "assistant"] * 5,
        "system",
        "system",
        "admin",
        "tool",
        "User",
        "",
        None,
    ]
    for conv_id, num_turns in turn_counts.items():
        for i in range(num_turns):
            texts = [
                *[f"é {i}. \n"] * 6,
                f"cut {i}",
                "Again!",
                "\xa0",
                "",
                " \t\v",
                None,
            ]
            turn = rng.choice([*[2 * i] * 8, 3, None])
            yield conv_id, turn, rng.choice(roles), rng.choice(texts)


def test_report_matches_exhaustive_search(spark):
    rows = [
        *random_rows({None: 4} | {n: n % 9 for n in range(400)}),
        (1, 7, "user", "so " * 10**5),
    ]
    turns = with_conflicting_columns(
        frame(spark, SCHEMA, rows), "position symbol cost edit fault first"
    )
    actual = repair_report(
        turns.repartition(3), expected=spark.range(400).toDF("conv_id")
    )
    assert_same_rows(actual.collect(), expected_report(rows, range(400)))


@pytest.mark.parametrize("segment_rows", [3, 16])
def test_segmented_repair_matches_exhaustive_search(spark, divided, segment_rows):
    rows = [
        *random_rows({None: 40, 100: 70} | {n: n for n in range(25)}),
        *[(7, 1, "u", "a.")] * 9,
    ]
    rows += [
        (conv_id, turn, "user", "") for conv_id in (200, 201) for turn in range(20)
    ]
    rows.append((201, 20, "user", "Only this stays."))
    actual = repair_report(
        frame(spark, SCHEMA, rows).repartition(3), segment_rows=segment_rows
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_same_rows(actual.collect(), expected_report(rows))


def test_edits_and_repaired_turns(spark):
    messages = [
        ("system", "Be brief."),
        ("assistant", "Hi."),
        ("user", " "),
        ("user", "Why?"),
    ]
    messages += [("user", "Why?"), ("tool", "Because.")]
    turns = frame(spark, SCHEMA, [(1, n, *turn) for n, turn in enumerate(messages)])
    edits = repair_edits(turns).orderBy("position", "step")
    assert collect_tuples(edits.select("edit", "cost", "turn", "role", "fault")) == [
        ("K", 0, 0, "system", None),
        ("I", 3, None, "user", None),
        ("K", 0, 1, "assistant", None),
        ("D", 4, 2, None, "blank"),
        ("K", 0, 3, "user", None),
        ("D", 4, 4, None, "duplicate"),
        ("R", 3, 5, "assistant", None),
    ]
    repaired_df = repaired_turns(turns).orderBy("position", "step")
    assert [row.text for row in repaired_df.collect()] == [
        "Be brief.",
        "",
        "Hi.",
        "Why?",
        "Because.",
    ]


def test_short_conversation_texts_are_shuffled_once(spark, sample_root):
    report = repair_report(
        read_table(spark, str(sample_root / "sf0.001"), "conversations")
    )
    report.collect()
    plan = (
        report._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (1, 1)
    # The only other exchange shuffles one short edit script per conversation.
    assert plan.count("ENSURE_REQUIREMENTS") == 1


def test_empty_input(spark):
    assert repair_report(frame(spark, SCHEMA, [])).collect() == []


def test_repaired_sample_conversations_are_well_formed(spark, sample_root):
    repaired_df = queries.repaired_conversations(spark, str(sample_root / "sf0.01"))
    initials_by_id = defaultdict(str)
    for row in repaired_df.orderBy("position", "step").collect():
        initials_by_id[row.conv_id] += row.role[0]
    assert initials_by_id
    assert all(
        re.fullmatch("s?(ua)+", initials) for initials in initials_by_id.values()
    )
