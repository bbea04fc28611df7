"""Tests for event-level views, milestones and data quality checks on small handwritten logs."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from splitframe import schemas
from splitframe.operators import events, log_quality, milestones, monitoring
from tests.compare import assert_same_rows, rows, values
from tests.study import action, make_event


def test_tab_transitions_include_only_tab_changes(table):
    tabs = ["Guide", "Data", None, "Data", "", "EDA"]
    log_df = table(
        schemas.EVENT_LOG,
        [make_event(seq, "s", "x", tab=tab) for seq, tab in enumerate(tabs)],
    )
    expected = [
        (1, "s", "Guide", "Data", "/variant-a/data"),
        (5, "s", "Data", "EDA", "/variant-a/eda"),
    ]
    assert_same_rows(events.tab_transitions(log_df), expected)


def test_event_payloads_apply_overrides_and_omit_empty_parameters(table):
    log_df = table(
        schemas.EVENT_LOG, [make_event(1, "", "Odd Name", " ", variant=None, run="")]
    )
    payloads_df = events.build_event_payloads(
        log_df, {"tab_name": lit(None), "attempt": lit(2)}
    )
    assert rows(payloads_df) == [
        (
            1,
            "odd_name",
            {"data_source": "simulated", "event_value": " ", "attempt": "2"},
        )
    ]


def test_session_context_is_only_forward_filled(table):
    events_df = table(
        "export_seq int, session_id string, event_name string, variant string",
        [
            (3, "s", None, ""),
            (1, "s", "x", None),
            (2, "s", "Task Completed", " "),
            (4, " ", "x", "A"),
        ],
    ).withColumns(
        dict.fromkeys(["run_label", "data_source", "tab_name", "persona"], lit(""))
    )
    filled_df = events.carry_session_context(events_df).select(
        "export_seq", "variant", "tab_name", "task_completed"
    )
    assert_same_rows(
        filled_df,
        [(1, None, "Guide", False), (2, " ", "Guide", True), (3, " ", "Guide", True)],
    )


def test_first_key_action_event_value(table):
    cases = {
        ("cleaning_applied", "messages"): "cleaning_applied",
        ("upload_clicked", None): "upload_clicked",
        ("upload_clicked", ""): "upload_clicked:",
        ("upload_clicked", "plot_type=a;b"): "upload_clicked:plot_type=a;b",
        ("eda_generated", "plot_type=Box plot;plot_x=a"): "eda_generated:Box plot",
    }
    actions_df = table(
        schemas.ACTIONS,
        [action(n, n, name, value=value) for n, (name, value) in enumerate(cases)],
    )
    assert values(
        milestones.first_key_actions(actions_df).orderBy("visit_id"), "event_value"
    ) == list(cases.values())


def test_task_completes_once_all_steps_occur_in_any_order(table):
    names = [
        "eda_generated",
        "feature_engineering_applied",
        "cleaning_applied",
        "eda_generated",
    ]
    actions = [action(n, 1, name, seconds=-n) for n, name in enumerate(names)] + [
        action(9, 2, "eda_generated")
    ]
    assert values(
        milestones.task_completions(table(schemas.ACTIONS, actions * 2)), "action_id"
    ) == [2]


def test_task_step_accepts_alternative_actions(table):
    actions_df = table(
        schemas.ACTIONS,
        [action(1, 1, "plot"), action(2, 1, "sample"), action(3, 1, "upload")],
    )
    assert values(
        milestones.task_completions(actions_df, [("upload", "sample"), "plot"]),
        "action_id",
    ) == [2]


def test_audit_reports_every_rule_violation(table):
    valid = [
        make_event(1, "ok", "session_start", run=None),
        make_event(2, "ok", "session_end", run=""),
    ]
    invalid = [
        make_event(3, "bad", "upload_clicked"),
        make_event(4, "bad", "task_completed", variant="B", run="pilot"),
    ]
    issues_df = log_quality.audit_sessions(table(schemas.EVENT_LOG, valid + invalid))
    assert rows(issues_df.select("session_id", "n_events")) == [("bad", 2)] * 6


def test_first_session_start_determines_variant(table):
    random_assignment = "assignment_mode=random;variant=A"
    log_df = table(
        schemas.EVENT_LOG,
        [
            make_event(1, "s", "first_key_action"),
            make_event(3, "s", "session_start", random_assignment),
            make_event(4, "s", "session_start", random_assignment, variant="B"),
            make_event(5, "no arm", "session_start", random_assignment, variant=None),
            make_event(6, "no arm", "session_start", random_assignment),
            make_event(7, "forced", "session_start", run=None),
        ],
    )
    ratio_checks = sorted(rows(monitoring.sample_ratio_check(log_df)))
    assert ratio_checks == [
        ("", 0, 0, 1, None, None),
        ("full", 1, 0, 0, 1.0, pytest.approx(0.317311, abs=1e-6)),
    ]
    funnel_df = monitoring.workflow_funnel(
        log_df, ["first_key_action", "task_completed"]
    )
    assert_same_rows(
        funnel_df,
        [
            ("A", "first_key_action", 2, 1, 0.5, -2.0),
            ("A", "task_completed", 2, 0, 0.0, None),
        ],
    )
    cumulative_df = monitoring.daily_cumulative_test(log_df).filter(
        "run_label = 'full'"
    )
    assert rows(cumulative_df) == [
        ("full", date(2025, 9, 1), 1, 0, 1.0, None, None, None)
    ]
