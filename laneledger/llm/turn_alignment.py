"""Find the minimum-cost edits that make conversation roles alternate, using Wagner-Fischer.

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs.
Its role initials therefore form exactly one *target* string per length. The turns are aligned to
every target that could still match the best cost so far, and only within the diagonal band that
this cost allows (Ukkonen, "Algorithms for Approximate String Matching", 1985). Each alignment is
traced into an edit script (`audit`), one letter per edit. Ties go to the lexicographically
smallest script.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from enum import IntEnum
from typing import NamedTuple

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
# Penalty for a turn that is truncated mid-sentence, unless it is deleted.
TRUNCATION_COST = 1
SYSTEM, USER, ASSISTANT = "sua"
# Maximum alignments cached per task. Caching pays off because few distinct role sequences occur.
CACHE_SIZE = 1 << 15

# Costs below are relative to the total truncation penalty, so deleting a truncated turn is cheaper.
_MIN_SHIFT_COST = min(COSTS[INSERT], COSTS[DELETE] - TRUNCATION_COST)


class TurnState(IntEnum):
    """The role of the latest turn in a repaired conversation."""

    NONE = 0
    SYSTEM = 1
    USER = 2
    ASSISTANT = 3


# Role initials needed to complete a conversation that ends in each state.
REQUIRED_CLOSING_TURNS = {
    TurnState.NONE: "",
    TurnState.SYSTEM: USER + ASSISTANT,
    TurnState.USER: ASSISTANT,
    TurnState.ASSISTANT: "",
}


class Turn(NamedTuple):
    """A turn's role initial and truncation flag, as used for alignment."""

    initial: str
    truncated: bool


class Alignment(NamedTuple):
    """The edits that transform a sequence of turns into `target`. Better alignments sort first."""

    cost: int
    audit: str
    target: str


_alignment_cache: dict[tuple, Alignment | None] = {}


def align(
    turns: tuple[Turn, ...],
    start_state: TurnState = TurnState.NONE,
    end_state: TurnState | None = None,
) -> Alignment | None:
    """Return the best alignment of turns that follow `start_state` and end the conversation.

    If `end_state` is given, the turns must reach that state instead, and more turns follow. Nothing
    is then inserted after the last turn, so the edit scripts for different end states are never
    prefixes of one another. Return None if the state is unreachable.
    """
    if (cache_key := (turns, start_state, end_state)) not in _alignment_cache:
        if len(_alignment_cache) == CACHE_SIZE:
            _alignment_cache.clear()
        _alignment_cache[cache_key] = _find_best_alignment(*cache_key)
    return _alignment_cache[cache_key]


def _find_best_alignment(
    turns: tuple[Turn, ...], start_state: TurnState, end_state: TurnState | None
) -> Alignment | None:
    """Search the candidate targets, doubling the cost limit until one is reachable."""
    targets = sorted(
        _candidate_targets(len(turns), start_state, end_state),
        key=lambda t: abs(len(t) - len(turns)),
    )
    max_cost = COSTS[DELETE] * len(turns) + 2 * COSTS[INSERT]
    best, cost_limit = None, _MIN_SHIFT_COST
    while True:
        for target in targets:
            if _MIN_SHIFT_COST * abs(len(target) - len(turns)) > cost_limit:
                break
            candidate = _CostTable(turns, target, cost_limit, end_state is None).trace()
            if candidate and (best is None or candidate < best):
                best, cost_limit = candidate, candidate.cost
        if best or cost_limit >= max_cost:
            break
        cost_limit *= 2
    n_truncated = sum(turn.truncated for turn in turns)
    return best and best._replace(cost=best.cost + TRUNCATION_COST * n_truncated)


def _candidate_targets(
    n_turns: int, start_state: TurnState, end_state: TurnState | None
) -> Iterator[str]:
    """Yield the valid role sequences from `start_state` to `end_state`.

    Their length is bounded because no turn ever needs two insertions next to it.
    """
    accepting_states = (
        {TurnState.NONE, TurnState.ASSISTANT} if end_state is None else {end_state}
    )
    pair = ASSISTANT + USER if start_state == TurnState.USER else USER + ASSISTANT
    state_by_role = {
        SYSTEM: TurnState.SYSTEM,
        USER: TurnState.USER,
        ASSISTANT: TurnState.ASSISTANT,
    }
    for prefix in ("", SYSTEM) if start_state == TurnState.NONE else ("",):
        for length in range(2 * n_turns + 3):
            target = prefix + (pair * length)[:length]
            if (
                state_by_role[target[-1]] if target else start_state
            ) in accepting_states:
                yield target


class _CostTable:
    """Banded edit-distance table between suffixes of the turns and suffixes of the target."""

    def __init__(
        self, turns: tuple[Turn, ...], target: str, limit: int, may_append: bool
    ) -> None:
        self._turns = turns
        self._target = target
        self._limit = limit
        self._may_append = may_append
        length_diff = len(target) - len(turns)
        slack = (limit // _MIN_SHIFT_COST - abs(length_diff)) // 2
        min_diag = min(length_diff, 0) - slack
        max_diag = max(length_diff, 0) + slack
        self._costs = {(len(turns), len(target)): 0}
        for row in range(len(turns), -1, -1):
            for column in range(
                min(row + max_diag, len(target)), max(row + min_diag, 0) - 1, -1
            ):
                cost = min(self._moves(row, column), default=(math.inf,))[0]
                if cost <= limit:
                    self._costs[row, column] = cost

    def trace(self) -> Alignment | None:
        """Return the minimum-cost alignment, or None if its cost exceeds the limit.

        Ties go to the lexicographically smallest edit script.
        """
        if (cell := (0, 0)) not in self._costs:
            return None
        edits = []
        while cell != (len(self._turns), len(self._target)):
            _, edit, cell = min(self._moves(*cell))
            edits.append(edit)
        return Alignment(self._costs[0, 0], "".join(edits), self._target)

    def _moves(
        self, row: int, column: int
    ) -> Iterator[tuple[int, str, tuple[int, int]]]:
        """Yield (remaining cost, edit code, next cell) for each valid edit from a cell."""
        has_turn = row < len(self._turns)
        has_target_role = column < len(self._target)
        if has_turn and (next_cell := (row + 1, column)) in self._costs:
            avoided_penalty = TRUNCATION_COST * self._turns[row].truncated
            yield self._costs[next_cell] + COSTS[
                DELETE
            ] - avoided_penalty, DELETE, next_cell
        if not has_target_role:
            return
        can_create_role = self._target[column] != SYSTEM
        if can_create_role and (has_turn or self._may_append):
            if (next_cell := (row, column + 1)) in self._costs:
                yield self._costs[next_cell] + COSTS[INSERT], INSERT, next_cell
        if (next_cell := (row + 1, column + 1)) in self._costs:
            edit = KEEP if self._turns[row].initial == self._target[column] else REROLE
            if edit == KEEP or can_create_role:
                yield self._costs[next_cell] + COSTS[edit], edit, next_cell
