"""Find the minimum-cost edits that make a sequence of turns well formed, using iterative-deepening A* (Korf, 1985).

A well-formed conversation is either empty or an optional system turn followed by user/assistant pairs. A search
node is a turn position and a state of that grammar. Edits are explored depth first in opcode order under an
increasing cost bound, so the first accepted edit script has the minimum cost, with ties broken by ASCII order.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

DELETE, INSERT, KEEP, REROLE = "DIKR"
SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
BLANK, DUPLICATE, TRUNCATED = FAULTS = "blank", "duplicate", "truncated"

# Grammar states, determined by the last repaired turn: none, system, user or assistant.
EMPTY, BRIEFED, ASKED, ANSWERED = STATES = range(4)
# Goal for the final segment of a conversation.
COMPLETE = -1

# The (entry state, goal, cost) of a path through a segment of turns.
Transition = tuple[int, int, int]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit and the penalty for retaining a truncated turn. Keeping a turn is otherwise free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Turn(NamedTuple):
    """The turn features used by the search: the first letter of its role, and its fault (empty string if none)."""

    initial: str
    fault: str


class Edit(NamedTuple):
    """An edit operation: its one-letter opcode, cost, assigned role (if any) and successor node."""

    letter: str
    cost: int
    role: str | None
    place: int
    state: int


class EditSearch:
    """IDA* search over one segment of turns for one ``goal``, reusing lower bounds from failed searches.

    Trailing insertions are allowed only if the goal is ``COMPLETE``; otherwise they are deferred to the next segment.
    """

    def __init__(self, turns: Sequence[Turn], costs: EditCosts, goal: int = COMPLETE):
        self._turns = turns
        self._costs = costs
        self._goal = goal
        self._accepted = (EMPTY, ANSWERED) if goal == COMPLETE else (goal,)
        min_suffix_costs = [
            *accumulate(map(self._least_cost, reversed(turns)), initial=0)
        ][::-1]
        # Transposition table: a lower bound on the remaining cost from each node, initialized from the heuristic.
        self._floors = [
            [
                math.inf if goal in (EMPTY, BRIEFED) and state > goal else suffix_cost
                for state in STATES
            ]
            for suffix_cost in min_suffix_costs
        ]

    def cheapest(self, state: int = EMPTY) -> list[Edit] | None:
        """Return the minimum-cost edit script from the initial ``state``, or None if the goal is unreachable."""
        while (bound := self._floors[0][state]) < math.inf:
            if (script := self._descend(0, state, bound)) is not None:
                return script[::-1]
        return None

    def _descend(self, position: int, state: int, budget: float) -> list[Edit] | None:
        """Return the first script within ``budget``, reversed. On failure, raise the node's lower bound above it."""
        if position == len(self._turns) and state in self._accepted:
            return []
        lower_bounds, min_cost = self._floors, math.inf
        for edit in self._edits(position, state):
            if edit.cost + lower_bounds[edit.place][edit.state] <= budget:
                if (
                    script := self._descend(edit.place, edit.state, budget - edit.cost)
                ) is not None:
                    script.append(edit)
                    return script
            min_cost = min(min_cost, edit.cost + lower_bounds[edit.place][edit.state])
        lower_bounds[position][state] = max(lower_bounds[position][state], min_cost)
        return None

    def _edits(self, position: int, state: int) -> Iterator[Edit]:
        """Yield the edits the grammar allows at a node, in ASCII order of opcode."""
        costs = self._costs
        has_turn = position < len(self._turns)
        expected_role, next_state = (
            (ASSISTANT, ANSWERED) if state == ASKED else (USER, ASKED)
        )
        if has_turn:
            yield Edit(DELETE, costs.delete, None, position + 1, state)
        if has_turn or self._goal == COMPLETE:
            yield Edit(INSERT, costs.insert, expected_role, position, next_state)
        if not has_turn or self._turns[position].fault in (BLANK, DUPLICATE):
            return
        role_initial, fault = self._turns[position]
        penalty = costs.truncated if fault == TRUNCATED else 0
        if role_initial == expected_role[0]:
            yield Edit(KEEP, penalty, None, position + 1, next_state)
            return
        if role_initial == SYSTEM[0] and state == EMPTY:
            yield Edit(KEEP, penalty, None, position + 1, BRIEFED)
        yield Edit(
            REROLE, costs.rerole + penalty, expected_role, position + 1, next_state
        )

    def _least_cost(self, turn: Turn) -> int:
        """Return a lower bound on the turn's cost in any script, regardless of the surrounding turns."""
        costs = self._costs
        if turn.fault in (BLANK, DUPLICATE):
            return costs.delete
        is_known_role = turn.initial in (SYSTEM[0], USER[0], ASSISTANT[0])
        return min(
            costs.delete,
            costs.truncated * (turn.fault == TRUNCATED)
            + costs.rerole * (not is_known_role),
        )


def format_edit_script(script: Sequence[Edit]) -> str:
    """Return the edit script as a string of opcodes."""
    return "".join(edit.letter for edit in script)


def find_transitions(
    turns: Sequence[Turn], costs: EditCosts, is_last: bool
) -> list[Transition]:
    """Return a segment's optimal transition for each feasible entry state and goal, in ASCII order of edit script."""
    results = []
    for goal in (COMPLETE,) if is_last else STATES:
        search = EditSearch(turns, costs, goal)
        for entry in STATES:
            if (script := search.cheapest(entry)) is not None:
                results.append(
                    (
                        format_edit_script(script),
                        entry,
                        goal,
                        sum(edit.cost for edit in script),
                    )
                )
    return [result[1:] for result in sorted(results)]


def compose_transitions(segments: Sequence[Sequence[Transition]]) -> list[Transition]:
    """Compose the ``find_transitions`` results of consecutive segments into transitions for the combined segment."""

    def compose_pair(
        left: Sequence[Transition], right: Sequence[Transition]
    ) -> list[Transition]:
        paths = [
            (entry, goal, cost + right_cost)
            for entry, via, cost in left
            for start, goal, right_cost in right
            if start == via
        ]
        min_costs = {
            (entry, goal): cost for entry, goal, cost in sorted(paths, reverse=True)
        }
        return [
            (entry, goal, cost)
            for entry, goal, cost in dict.fromkeys(paths)
            if cost == min_costs[entry, goal]
        ]

    return list(reduce(compose_pair, segments))


def find_best_path(
    segments: Sequence[Sequence[Transition]], start: int = EMPTY, end: int = COMPLETE
) -> list[tuple[int, int]]:
    """Return each consecutive segment's entry state and goal on the optimal path, given ``find_transitions`` results.

    No script for a segment is a prefix of another, so ties between equal-cost paths are broken by the earliest segment.
    """
    cost_to_go, choices = {end: 0}, []
    for transitions in reversed(segments):
        min_costs, best_goals = {}, {}
        for entry, goal, cost in transitions:
            if cost + cost_to_go.get(goal, math.inf) < min_costs.get(entry, math.inf):
                min_costs[entry], best_goals[entry] = cost + cost_to_go[goal], goal
        cost_to_go = min_costs
        choices.append(best_goals)
    path, state = [], start
    for best_goals in reversed(choices):
        path.append((state, best_goals[state]))
        state = best_goals[state]
    return path
