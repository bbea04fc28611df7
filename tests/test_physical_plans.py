"""Tests for physical plan properties that affect scalability but are not visible in query results."""

import re

import pytest

from splitframe.queries import (
    cleaning,
    events,
    experiment,
    exploration,
    exports,
    features,
    uploads,
)


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(query) -> str:
        query(spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_shuffle_keys(plan: str) -> list[str]:
    return [
        re.sub(r"#\w+", "", keys)
        for keys in re.findall(r"hashpartitioning\((.*), \d+\)", plan)
    ]


@pytest.mark.parametrize(
    "query",
    [
        cleaning.cap_outliers,
        cleaning.scale_zscore,
        events.enroll_visits,
        exports.normalize_analytics_events,
        features.feature_recipe,
    ],
)
def test_row_wise_queries_avoid_shuffles_joins_and_python_udfs(plan_of, query):
    assert not re.search("Exchange|Join|Python", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [uploads.read_csv_uploads, exports.read_export_files, experiment.persona_tests],
)
def test_delimited_parsing_and_p_values_run_in_jvm(plan_of, query):
    assert not re.search("Python|Pandas|Arrow", plan_of(query))


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    assert "GreaterThanOrEqual(temperature,10.0)" in plan_of(exploration.filter_range)
    plan = plan_of(experiment.main_run_sessions)
    assert plan.count("EqualTo(run_label,full)") == 2
    assert "tab_name" not in plan


def test_correlation_matrix_shuffles_only_by_cell_index(plan_of):
    assert extract_shuffle_keys(plan_of(exploration.correlation_matrix)) == ["i, j"]


def test_event_numbering_partitions_skewed_session_by_slice(plan_of, as_if_huge):
    assert (
        extract_shuffle_keys(plan_of(events.number_events))[-1] == "session_id, __slice"
    )
