"""Test the edit search against brute force and conversation repair against a reference. All chat turns are synthetic."""

import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from splitframe.llm import conversation_repair, edit_search
from splitframe.llm.conversation_repair import (
    repair_conversations,
    repair_report,
    repaired_turns,
)
from splitframe.llm.edit_search import (
    FAULTS,
    EditCosts,
    EditSearch,
    Turn,
    format_edit_script,
    find_best_path,
    find_transitions,
)
from tests.compare import rows, values
from tests.llm.plain_repair import build_reference_report

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TURN_STRATEGY = st.builds(
    Turn, st.sampled_from("suat"), st.sampled_from(["", "", "", *FAULTS])
)
COSTS_STRATEGY = st.just(EditCosts()) | st.builds(EditCosts, *[st.integers(1, 7)] * 4)


def enumerate_edit_scripts(turns, costs):
    """Yield (cost, audit) for every valid edit script with at most two consecutive insertions."""
    insertions = [
        (costs.insert * len(roles), "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua", "au")
    ]
    edit_options = [insertions]
    for role_code, fault in turns:
        penalty = costs.truncated * (fault == "truncated")
        keep_or_rerole = [
            (penalty, "K", role_code),
            *((penalty + costs.rerole, "R", role) for role in "ua"),
        ]
        edit_options += [
            [
                (costs.delete, "D", ""),
                *(keep_or_rerole if fault in ("", "truncated") else []),
            ],
            insertions,
        ]
    for edits in product(*edit_options):
        edit_costs, op_codes, role_codes = zip(*edits)
        if re.fullmatch("(s?(ua)+)?", "".join(role_codes)):
            yield sum(edit_costs), "".join(op_codes)


@settings(deadline=None, database=None, max_examples=60)
@given(st.lists(TURN_STRATEGY, max_size=3), COSTS_STRATEGY)
def test_search_returns_cheapest_script_with_ascii_tie_break(turns, costs):
    script = EditSearch(turns, costs).cheapest()
    assert (sum(edit.cost for edit in script), format_edit_script(script)) == min(
        enumerate_edit_scripts(turns, costs)
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(TURN_STRATEGY, min_size=1, max_size=5), min_size=1, max_size=5),
    COSTS_STRATEGY,
)
def test_concatenated_section_scripts_match_full_search(sections, costs):
    path = find_best_path(
        [
            find_transitions(section, costs, index == len(sections))
            for index, section in enumerate(sections, 1)
        ]
    )
    scripts = [
        format_edit_script(EditSearch(section, costs, goal).cheapest(entry))
        for section, (entry, goal) in zip(sections, path)
    ]
    assert "".join(scripts) == format_edit_script(
        EditSearch(sum(sections, []), costs).cheapest()
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(TURN_STRATEGY, min_size=1, max_size=4), min_size=1, max_size=5),
    COSTS_STRATEGY,
    st.booleans(),
)
def test_composed_transitions_match_concatenated_sections(sections, costs, is_last):
    transitions = [
        find_transitions(section, costs, is_last and index == len(sections))
        for index, section in enumerate(sections, 1)
    ]
    composed = edit_search.compose_transitions(transitions)
    expected = find_transitions(sum(sections, []), costs, is_last)
    assert sorted(composed, key=lambda transition: transition[0]) == sorted(
        expected, key=lambda transition: transition[0]
    )


def test_multilevel_section_tree_matches_single_search(
    table, rng, monkeypatch, as_if_huge
):
    def make_turn(conv_id, turn_number):
        return (
            conv_id,
            turn_number,
            rng.choice(["user", "assistant", "system"]),
            f"{turn_number}{rng.choice('..!x')}",
        )

    monkeypatch.setattr(conversation_repair, "_SPAN_SECTIONS", 4)
    turns_df = table(
        TURNS_SCHEMA,
        [
            make_turn(size, turn_number)
            for size in (1, 3, 8, 9, 33, 120)
            for turn_number in range(size)
        ],
    )
    single_section_df, multi_section_df = (
        repaired_turns(repair_conversations(turns_df, section_turns=size))
        for size in (128, 2)
    )
    assert sorted(rows(multi_section_df)) == sorted(rows(single_section_df))


def test_repair_matches_hand_computed_example(table):
    turns = [
        (0, "system", "Be brief."),
        *[(1, "user", "Hi!")] * 2,
        (4, "user", "Hello.\n"),
        (5, "user", "So"),
    ]
    turns_df = table(TURNS_SCHEMA, [(7, *turn) for turn in turns])
    repaired_df = repair_conversations(turns_df)
    assert rows(repair_report(repaired_df).drop("repaired_sha256")) == [
        (7, 2, 0, 1, 1, 3, 5, "KKDRD")
    ]
    expected = [
        (7, 0, "system", "Be brief."),
        (7, 1, "user", "Hi!"),
        (7, 2, "assistant", "Hello.\n"),
    ]
    assert sorted(rows(repaired_turns(repaired_df))) == expected
    padded_df = repair_conversations(
        turns_df, EditCosts(rerole=9, delete=9, insert=1, truncated=1), section_turns=2
    )
    assert values(repaired_turns(padded_df).orderBy("turn"), "text") == [
        "Be brief.",
        "Hi!",
        "",
        "Hello.\n",
        "",
        "So",
        "",
    ]


@pytest.mark.parametrize("section_turns", [3, 32])
def test_repair_matches_reference_for_malformed_rows_and_long_conversation(
    cluttered, rng, section_turns
):
    def make_turn(turn_number):
        role = rng.choice(
            [("user", "assistant")[turn_number % 2]] * 6
            + ["system", "user", "tool", "", None]
        )
        lines = [
            f"Line {rng.randrange(400)}{suffix}"
            for suffix in (".", "! \t", "?", "é", ".\xa0")
        ]
        return (
            rng.choice([turn_number] * 8 + [turn_number + 2, None]),
            role,
            rng.choice([*lines, " \v", None]),
        )

    sizes = [rng.randint(1, 9) for _ in range(150)] + [700]
    conversations = {
        conv_id: [make_turn(turn_number) for turn_number in range(size)]
        for conv_id, size in enumerate(sizes)
    }
    conversations |= {
        -1: [(0, "user", "Same.")] * 100,
        -2: [(0, "user", "long " * 400_000 + "."), (1, "assistant", "Yes.")],
    }
    turns_df = cluttered(
        TURNS_SCHEMA,
        [(conv_id, *row) for conv_id in conversations for row in conversations[conv_id]]
        + [(None, 0, "user", "x")],
    )
    expected = [
        (
            conv_id,
            *build_reference_report(
                [
                    (turn_number, role or "", text or "")
                    for turn_number, role, text in conversations[conv_id]
                ]
            ),
        )
        for conv_id in sorted(conversations)
    ]
    assert (
        sorted(
            rows(
                repair_report(
                    repair_conversations(turns_df, section_turns=section_turns)
                )
            )
        )
        == expected
    )


def test_result_columns_can_be_filtered_and_aggregated(table):
    turns = [
        (1, 0, "user", "Hi!"),
        *((2, turn, "user", f"Line {turn}.") for turn in range(4)),
    ]
    repaired_df = repair_conversations(table(TURNS_SCHEMA, turns), section_turns=2)
    assert rows(
        repair_report(repaired_df).selectExpr("max(audit)", "sum(cost)", "count(*)")
    ) == [("KRKR", 4, 2)]
    assert rows(
        repair_report(repaired_df).filter("audit = 'D'").select("conv_id", "cost")
    ) == [(1, 2)]
    assert repaired_df.selectExpr("explode(turns)").count() == 4


def test_empty_table(table):
    repaired_df = repair_conversations(table(TURNS_SCHEMA, []))
    assert (
        repair_report(repaired_df).isEmpty() and repaired_turns(repaired_df).isEmpty()
    )
