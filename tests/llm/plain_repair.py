"""A reference implementation of conversation repair, used to verify the search algorithm."""

import hashlib
import re
from itertools import pairwise

# DFA transitions for the role pattern (s?(ua)+)?, keyed by state and role initial.
_ROLE_TRANSITIONS = {
    ("", "s"): "s",
    ("", "u"): "u",
    ("s", "u"): "u",
    ("u", "a"): "a",
    ("a", "u"): "u",
}


def find_faults(turns):
    seen, faults = set(), []
    for _, role, text in turns:
        if not (non_whitespace := re.findall(r"[^\x20\x09-\x0D]", text)):
            faults.append("blank")
        else:
            faults.append(
                "duplicate"
                if (role, text) in seen
                else "truncated" * (non_whitespace[-1] not in ".!?")
            )
        seen.add((role, text))
    return faults


def find_optimal_repair(turns, faults):
    """Return the minimum (cost, audit, lines) tuple, using dynamic programming from the last turn backwards."""
    best = {"": (0, "", ()), "a": (0, "", ())}

    def relax_transitions(candidates, suffix_repairs, edit_op, cost, role, text):
        for (state, role_initial), next_state in _ROLE_TRANSITIONS.items():
            if role_initial == role[:1] and next_state in suffix_repairs:
                suffix = suffix_repairs[next_state]
                candidate = (
                    cost + suffix[0],
                    edit_op + suffix[1],
                    (f"{role}:{text}", *suffix[2]),
                )
                candidates[state] = min(candidate, candidates.get(state, candidate))

    def add_insertions(candidates):
        for role in ("user", "assistant") * 2:
            relax_transitions(candidates, dict(candidates), "I", 5, role, "")
        return candidates

    best = add_insertions(best)
    for (_, role, text), fault in zip(reversed(turns), reversed(faults)):
        candidates = {
            state: (2 + cost, "D" + audit, lines)
            for state, (cost, audit, lines) in best.items()
        }
        if fault in ("", "truncated"):
            for edit_op, cost, assigned_role in (
                ("K", 0, role),
                ("R", 1, "user"),
                ("R", 1, "assistant"),
            ):
                relax_transitions(
                    candidates,
                    best,
                    edit_op,
                    cost + 5 * bool(fault),
                    assigned_role,
                    text,
                )
        best = add_insertions(candidates)
    return best[""]


def build_reference_report(turns):
    """Build a conversation's expected repair report row, without its id, from (turn, role, text) rows."""
    turns = sorted(turns, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turn_numbers = {number for number, _, _ in turns if number is not None}
    faults = find_faults(turns)
    cost, audit, lines = find_optimal_repair(turns, faults)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            previous[1][:1] + current[1][:1] not in ("su", "ua", "au")
            for previous, current in pairwise(turns)
        ),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )
