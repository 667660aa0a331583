"""Generalised LR (GLR) parsing of conversation roles, with weighted error repair.

A conversation is empty or a sequence of exchanges, E -> u a | s u a | E u a. Where an LR parser
would stop at a syntax error, this one (after Tomita, "Efficient parsing for natural language",
1986) forks on every way to keep, rerole, delete or insert a turn. Stacks share their lower nodes,
and after each turn equal stack tops are merged, keeping the one with the lowest (cost, audit).

The parser reads one symbol per turn: either `UNUSABLE`, or the role's initial (or `OTHER_ROLE`)
with a `TRUNCATED` suffix if the turn is truncated. A whole segment of turns can also be encoded as
a single symbol; see `summarize_segment`.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

ROLE_INITIALS = ("s", "u", "a")
OTHER_ROLE, TRUNCATED, UNUSABLE = "?", "~", "x"
# Costs of Keep, Rerole, Delete and Insert, and the penalty for retaining a truncated turn.
EDIT_COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATION_COST = 3

_RULES = ("ua", "sua", "Eua")
_ACCEPTING_STATES = ("", "E")
_ASSIGNABLE_ROLES = ("u", "a")
_END = "$"
# The `ends` argument of `route` for a whole conversation.
START_TO_END = f">{_END}"


class _Stack(NamedTuple):
    """A node of the graph-structured stack. Its LR state is the rule prefix read so far."""

    state: str = ""
    below: "_Stack | None" = None


class _Move(NamedTuple):
    stack: _Stack
    cost: int = 0
    # The edit initials, or an integer rank with the same sort order.
    audit: str | int = ""
    # Each edit's initial, followed by the initial of the resulting role.
    edits: tuple[str, ...] = ()

    def then(self, edit: str, role: str = "", penalty: int = 0) -> Iterator["_Move"]:
        """Yield this move extended by one edit, if the grammar allows it."""
        if stack := _shift(self.stack, role) if role else self.stack:
            cost = self.cost + EDIT_COSTS[edit] + penalty
            yield _Move(stack, cost, self.audit + edit, (*self.edits, edit + role))


class _Top(NamedTuple):
    cost: int
    # (rank of the previous audit, audit of the last move). Sorts the same as the full audit string.
    audit: tuple
    move: _Move
    earlier: "_Top | None"


_Actions = dict[str, list[_Move]]


def _shift(stack: _Stack, symbol: str) -> _Stack | None:
    """Push a symbol and reduce if it completes a rule. Return None if no rule allows it."""
    state = stack.state + symbol
    if state in _RULES:
        for _ in stack.state:
            stack = stack.below
        return _shift(stack, "E")
    return (
        _Stack(state, stack) if any(rule.startswith(state) for rule in _RULES) else None
    )


def _find_shortest_insertions(stack: _Stack) -> list[_Move]:
    """Return the shortest insertion sequence (possibly empty) to each reachable stack."""
    moves = [_Move(stack)]
    for move in moves:
        for role in _ASSIGNABLE_ROLES:
            visited = {existing.stack for existing in moves}
            moves.extend(
                new for new in move.then("I", role) if new.stack not in visited
            )
    return moves


def _generate_moves(stack: _Stack, symbol: str) -> Iterator[_Move]:
    penalty = TRUNCATION_COST * symbol.endswith(TRUNCATED)
    for move in _find_shortest_insertions(stack):
        if symbol == _END:
            yield from [move] * (move.stack.state in _ACCEPTING_STATES)
            continue
        yield from move.then("D")
        if symbol != UNUSABLE:
            yield from move.then("K", symbol[0], penalty)
            for role in _ASSIGNABLE_ROLES:
                yield from move.then("R", role, penalty)


_STACKS_BY_STATE = {
    rule[:prefix_len]: reduce(_shift, rule[:prefix_len], _Stack())
    for rule in _RULES
    for prefix_len in range(len(rule))
}
_TURN_SYMBOLS = [
    role + suffix for role in (*ROLE_INITIALS, OTHER_ROLE) for suffix in ("", TRUNCATED)
]
_PARSE_TABLE = {
    symbol: {
        state: list(_generate_moves(stack, symbol))
        for state, stack in _STACKS_BY_STATE.items()
    }
    for symbol in (*_TURN_SYMBOLS, UNUSABLE, _END)
}


def _get_actions(symbol: str) -> _Actions:
    return _PARSE_TABLE.get(symbol) or {
        start_state: [
            _Move(_STACKS_BY_STATE[state], cost, rank)
            for state, cost, rank in transitions
        ]
        for start_state, transitions in json.loads(symbol).items()
    }


def _parse(start_state: str, steps: Iterable[_Actions]) -> list[_Top]:
    """Return the stack tops remaining after all `steps`, sorted by audit."""
    tops = [_Top(0, (), _Move(_STACKS_BY_STATE[start_state]), None)]
    for actions in steps:
        best_by_state: dict[str, _Top] = {}
        for rank, top in enumerate(tops):
            for move in actions[top.move.stack.state]:
                sort_key = (top.cost + move.cost, (rank, move.audit))
                best = best_by_state.get(move.stack.state)
                if best is None or sort_key < (best.cost, best.audit):
                    best_by_state[move.stack.state] = _Top(*sort_key, move, top)
        tops = sorted(best_by_state.values(), key=lambda top: top.audit)
    return tops


def summarize_segment(symbols: Sequence[str]) -> str:
    """Encode a segment as one symbol: the cost and rank of the best path for each state pair."""
    steps = [*map(_get_actions, symbols)]

    def get_transitions(start_state: str) -> list[tuple]:
        ranked_tops = enumerate(_parse(start_state, steps))
        return [(top.move.stack.state, top.cost, rank) for rank, top in ranked_tops]

    return json.dumps(
        {state: get_transitions(state) for state in _STACKS_BY_STATE},
        separators=(",", ":"),
    )


def route(symbols: Sequence[str], ends: str = START_TO_END) -> list[str]:
    """Return the lowest-cost repair between the two states in `ends`, one entry per symbol.

    A turn's entry lists its edits, e.g. `Iu Ka` inserts a user turn before a kept assistant turn.
    A `summarize_segment` symbol's entry is the `ends` value to use when repairing that segment.
    """
    start_state, end_state = ends.split(">")
    is_final = end_state == _END
    tops = _parse(start_state, map(_get_actions, [*symbols, *[_END] * is_final]))
    top = min(
        (top for top in tops if is_final or top.move.stack.state == end_state),
        key=lambda t: t.cost,
    )
    final_edits = ()
    if is_final:
        final_edits, top = top.move.edits, top.earlier
    path = []
    while top.earlier:
        prev_state = top.earlier.move.stack.state
        path.append(
            " ".join(top.move.edits + final_edits)
            if top.move.edits
            else f"{prev_state}>{end_state}"
        )
        final_edits, end_state, top = (), prev_state, top.earlier
    return path[::-1]
