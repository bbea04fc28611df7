"""Tests for the jobs that write, repair, summarise and analyse the event log."""

import pytest

from splitframe import schemas
from splitframe.errors import InputError
from splitframe.operators import events, log_quality, sessions
from splitframe.operators.conform import (
    conform_event_log,
    conform_manifest,
    conform_session_summary,
)
from splitframe.plans import event_log, experiment, summaries
from splitframe.plans.manifest import (
    append_manifest_rows,
    read_manifest,
    reset_manifest,
)
from splitframe.sources.storage import Location
from tests.compare import assert_same_rows, rows, values
from tests.files import read_csv_header, read_csv_rows
from tests.study import VISITS_SCHEMA, action, at, enrolled, make_event

LOG = [
    make_event(1, "a", "session_start"),
    make_event(2, "a", "first_key_action"),
    make_event(4, "a", "session_end", "duration_seconds=9"),
    make_event(3, "a", "session_end", "duration_seconds=4.5"),
    make_event(5, "a", "task_completed", run="pilot"),
    make_event(6, "b", "session_end", "duration_seconds=NA", run=None),
    make_event(7, "b", "session_end", "duration_seconds=1", run=""),
    make_event(8, "unlisted", "session_start", tab="EDA"),
    make_event(9, "", "landing_view"),
]
MANIFEST = [
    enrolled("a"),
    enrolled("a"),
    enrolled("b", run=None),
    enrolled("silent", "B"),
]


@pytest.fixture
def study(table, tmp_path):
    """Write the sample event log and manifest as Parquet and return their paths."""
    paths = str(tmp_path / "event_log.parquet"), str(
        tmp_path / "session_manifest.parquet"
    )
    table(schemas.EVENT_LOG, LOG).write.parquet(paths[0], partitionBy="data_source")
    table(schemas.MANIFEST, MANIFEST).write.parquet(paths[1])
    return paths


def test_each_manifest_row_gets_metrics_for_its_run(table, either_plan):
    summary_df = sessions.summarize_sessions(
        table(schemas.EVENT_LOG, LOG), table(schemas.MANIFEST, MANIFEST)
    )
    expected = [("a", "full", True, False, 4.5, 4)] * 2
    expected += [
        ("b", "", False, False, None, 2),
        ("silent", "full", False, False, None, 0),
    ]
    assert_same_rows(summary_df.drop("variant", "persona", "data_source"), expected)


@pytest.mark.parametrize(
    "conform", [conform_event_log, conform_manifest, conform_session_summary]
)
def test_conform_is_idempotent(table, conform):
    legacy_df = table(
        "extra int, task_completed string, num_events string, data_source string",
        [(1, "1", "2.9", "")],
    )
    conformed_df = conform(legacy_df)
    assert (
        "extra" not in conformed_df.columns
        and conformed_df.first().data_source == "simulated"
    )
    assert rows(conform(conformed_df)) == rows(conformed_df)


def test_builds_summaries_from_legacy_csv_files(spark, tmp_path):
    (tmp_path / "log.csv").write_text(
        "session_id,event_name,event_value\n01,session_end,2\n01,session_end,1\n"
    )
    paths = [str(tmp_path / name) for name in ("log.csv", "manifest.csv", "out")]
    for manifest, expected in (
        ("01\n", [("01", "", "", "", "simulated", "false", "false", "2.0", "2")]),
        ("", []),
    ):
        (tmp_path / "manifest.csv").write_text(f"session_id\n{manifest}")
        assert summaries.build_session_summary(spark, *paths).report() == {
            "rows": len(expected)
        }
        assert (read_csv_header(tmp_path / "out"), read_csv_rows(tmp_path / "out")) == (
            schemas.SESSION_SUMMARY.names,
            expected,
        )


def test_merge_rebuilds_or_reuses_simulated_summaries(spark, tmp_path, study):
    paths = [str(tmp_path / name) for name in ("simulated", "real.csv", "out")]
    rebuilt = summaries.merge_session_summaries(spark, *paths, rebuild_from=study)
    assert rebuilt.report() == {
        "combined_rows": 4,
        "simulated_rows": 4,
        "real_user_rows": 0,
    }
    (tmp_path / "real.csv").write_text(
        "session_id,persona,task_completed,data_source\nr,,Yes,simulated\n"
    )
    real_user_row = ("r", "", None, "", "real_user", False, True, None, None)
    assert_same_rows(
        summaries.merge_session_summaries(spark, *paths).table,
        [*rows(rebuilt.table), real_user_row],
    )


def test_summary_store_append_retry_and_reset(spark, table, tmp_path):
    path = tmp_path / "store"
    store = summaries.summary_store(spark, str(path))
    incoming_df = table(
        "data_source string, session_id string", [(None, "r"), ("other", None)]
    )
    summaries.append_session_summaries(incoming_df, str(path))
    files_before = set(path.rglob("*.parquet"))
    for _ in range(2):
        summaries.append_session_summaries(incoming_df, str(path), delivery="retried")
    assert files_before < set(path.rglob("*.parquet"))
    assert_same_rows(
        store.read().select("session_id", "data_source"),
        [("r", "real_user"), ("", "simulated")] * 2,
    )
    assert spark.read.parquet(str(path / "data_source=real_user")).count() == 2

    store.reset()
    reset_df = spark.read.parquet(str(path))
    assert reset_df.isEmpty() and set(schemas.SESSION_SUMMARY.names) <= set(
        reset_df.columns
    )


def test_close_sessions_adds_missing_end_event_once(table):
    log_df = table(
        schemas.EVENT_LOG,
        [*LOG, make_event(20, "unlisted", "landing_view", variant="", tab=None)],
    )
    repaired_df = sessions.close_sessions(log_df)
    end_event = (
        21,
        "unlisted",
        "A",
        "full",
        at(20),
        "session_end",
        "duration_seconds=12",
        "EDA",
        "simulated",
    )
    assert rows(repaired_df.exceptAll(log_df)) == [end_event]
    assert sessions.close_sessions(repaired_df).count() == repaired_df.count()


def test_write_session_log_produces_valid_events_and_summaries(
    spark, table, tmp_path, either_plan
):
    visits_df = table(
        VISITS_SCHEMA,
        [
            (1, at(0), "?variant=b&run_label=x", " Real"),
            (2, at(60), "?variant=A", None),
        ],
    )
    actions = [
        action(1, 1, "landing_view"),
        action(2, 1, "tab_selected", tab="EDA"),
        *[action(3, 1, "eda_generated", value="plot_type=Bar chart;plot_x=a", tab="")]
        * 2,
        action(4, 1, "cleaning_applied"),
        action(5, 1, "feature_engineering_applied", value="log_x", tab="Data"),
        action(6, 1, "disconnect", seconds=7.125),
        action(7, 1, "upload_clicked"),
        action(8, 1, "disconnect"),
        action(9, 3, "landing_view"),
    ]
    paths = str(tmp_path / "log"), str(tmp_path / "summaries")
    for visit_id in (1, 2):
        event_log.write_session_log(
            visits_df.filter(f"visit_id = {visit_id}"),
            table(schemas.ACTIONS, actions),
            *paths,
        )

    log_df = event_log.log_store(spark, paths[0]).read().orderBy("log_seq")
    assert rows(log_df.select("event_name", "event_value", "tab_name")) == [
        ("session_start", "assignment_mode=query_override;variant=B", "Guide"),
        ("landing_view", "variant=B", "Guide"),
        ("eda_generated", "plot_type=Bar chart;plot_x=a", "EDA"),
        ("first_key_action", "eda_generated:Bar chart", "EDA"),
        ("cleaning_applied", "", "EDA"),
        ("feature_engineering_applied", "log_x", "Data"),
        ("task_completed", "dataset_loaded+cleaning+feature_engineering+eda", "Data"),
        ("session_end", "duration_seconds=7.13", "Data"),
        ("session_start", "assignment_mode=query_override;variant=A", "Guide"),
    ]
    assert len(set(values(log_df, "log_seq"))) == 9
    assert values(log_quality.audit_sessions(log_df), "issue") == ["end_count"]
    summary_df = summaries.summary_store(spark, paths[1]).read()
    assert rows(summary_df) == [
        (log_df.first().session_id, "B", None, "x", "real_user", True, True, 7.13, 8)
    ]


def test_prune_preserves_listed_runs_and_partition_layout(spark, tmp_path, study):
    for _ in range(2):
        assert sorted(values(event_log.prune_event_log(spark, *study), "log_seq")) == [
            1,
            2,
            3,
            4,
            8,
            9,
        ]
    assert (tmp_path / "event_log.parquet" / "data_source=simulated").is_dir()


@pytest.mark.parametrize("renames_before_the_stop", [0, 1])
def test_interrupted_prune_recovers_without_data_loss(
    spark, study, monkeypatch, renames_before_the_stop
):
    original_rename = Location.rename_to
    completed_renames = []

    def rename_until_interrupted(source, target):
        if len(completed_renames) == renames_before_the_stop:
            raise InterruptedError
        completed_renames.append(original_rename(source, target))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "rename_to", rename_until_interrupted)
        event_log.prune_event_log(spark, *study)
    assert sorted(values(event_log.prune_event_log(spark, *study), "log_seq")) == [
        1,
        2,
        3,
        4,
        8,
        9,
    ]


def test_prune_skips_log_without_run_labels(spark, tmp_path, study):
    (tmp_path / "old.csv").write_text("session_id\na\n")
    assert (
        event_log.prune_event_log(spark, str(tmp_path / "old.csv"), study[1]).count()
        == 1
    )
    assert (tmp_path / "old.csv").read_text() == "session_id\na\n"


def test_analysis_outputs_are_consistent_and_reproducible(spark, data_dir, tmp_path):
    def read_outputs() -> dict:
        return {
            path.name: read_csv_rows(path)
            for path in tmp_path.iterdir()
            if path.is_dir()
        }

    result = experiment.analyze_experiment(spark, data_dir, str(tmp_path))
    first_outputs = read_outputs()
    assert result.cohort_size == sum(
        row[3] == "full" for row in first_outputs["simulated_summaries"]
    )
    assert result.cohort_size == sum(
        int(row[2]) for row in first_outputs["persona_breakdown"]
    )
    assert len(first_outputs["combined_summaries"]) > len(
        first_outputs["simulated_summaries"]
    )
    assert [
        len(first_outputs[name]) for name in ("arm_tests", "rate_charts", "box_plots")
    ] == [4, 4, 4]
    group_keys = [
        row[:2] for row in first_outputs["persona_breakdown"] if "NA" not in row[:2]
    ]
    assert group_keys == sorted(group_keys)
    report = (tmp_path / "results.md").read_text()
    for test, csv_row in zip(result.tests.collect(), first_outputs["arm_tests"]):
        assert [float(cell) for cell in csv_row[2:]] == [
            round(value, 4) for value in test[2:]
        ]
        assert (
            f"{test.variant_b:.2f} in arm B" in report
            and f"p = {test.p_value:.4f}" in report
        )

    experiment.analyze_experiment(spark, data_dir, str(tmp_path))
    assert {name: sorted(lines) for name, lines in read_outputs().items()} == {
        k: sorted(v) for k, v in first_outputs.items()
    }


def test_empty_cohort_raises_input_error(spark, tmp_path, study):
    with pytest.raises(InputError, match="'absent'"):
        experiment.analyze_experiment(
            spark, str(tmp_path), str(tmp_path / "out"), run_label="absent"
        )


def test_unparseable_real_user_values_are_treated_as_missing(table, tmp_path):
    raw_rows = [
        ("A", " Yes", "3"),
        ("A", "?", "3d"),
        ("B", "0", "4.5"),
        ("C", "1", "1"),
        (None, "1", "1"),
    ]
    real_users_df = table(
        "data_source string, variant string, first_key_action_taken string, task_completed string, "
        "session_duration string, num_events string",
        [
            ("real_imputed_users", variant, flag, flag, count, count)
            for variant, flag, count in raw_rows
        ],
    )
    tests_df = experiment.analyze_real_users(real_users_df, str(tmp_path))
    assert rows(tests_df.select("mean_a", "mean_b")) == [
        (1, 0),
        (1, 0),
        (3, 4.5),
        (3, 4.5),
    ]
    assert sorted(read_csv_rows(tmp_path / "sessions_per_arm")) == [
        ("A", "2"),
        ("B", "1"),
        ("C", "1"),
    ]
    assert ("task_completed", "A", "0", "1", "1", "1", "1.0") in read_csv_rows(
        tmp_path / "outcome_tables"
    )
    assert len(read_csv_rows(tmp_path / "box_plots")) == 2


def test_retrying_completed_delivery_is_idempotent(spark, table, tmp_path):
    inputs = table(VISITS_SCHEMA, [(1, at(0), None, None)]), table(
        schemas.ACTIONS, [action(1, 1, "disconnect")]
    )
    file_snapshots = []
    for _ in range(2):
        event_log.write_session_log(
            *inputs,
            str(tmp_path / "log"),
            str(tmp_path / "summaries"),
            delivery="monday",
        )
        file_snapshots.append(set(tmp_path.rglob("*.parquet")))
    assert (
        file_snapshots[0] == file_snapshots[1]
        and event_log.log_store(spark, str(tmp_path / "log")).last_position() == 2
    )


def test_log_seq_continues_existing_log_in_visit_order(
    spark, table, tmp_path, either_plan
):
    n_landings = {
        visit_id: 150 if visit_id == 3 else visit_id % 4 for visit_id in range(-20, 40)
    }
    visits_df = table(
        VISITS_SCHEMA,
        [(visit_id, at(0), None, None) for visit_id in reversed(n_landings)],
    )
    action_visit_ids = [
        visit_id
        for visit_id, count in {**n_landings, -99: 5}.items()
        for _ in range(count)
    ]
    actions = [
        action(action_id, visit_id, "landing_view")
        for action_id, visit_id in enumerate(action_visit_ids)
    ]
    log_path = str(tmp_path / "log")
    event_log.append_events(table(schemas.EVENT_LOG, LOG), log_path)
    result = event_log.write_session_log(
        visits_df,
        table(schemas.ACTIONS, actions),
        log_path,
        str(tmp_path / "summaries"),
    )

    log_df = event_log.log_store(spark, log_path).read()
    session_visits_df = result.events.select("session_id", "visit_id").distinct()
    expected_visit_ids = [
        visit_id for visit_id, count in n_landings.items() for _ in range(1 + count)
    ]
    actual_df = log_df.join(session_visits_df, "session_id").select(
        "log_seq", "visit_id"
    )
    assert_same_rows(actual_df, enumerate(expected_visit_ids, start=len(LOG) + 1))


def test_retry_after_failure_before_commit_preserves_log_seq(
    spark, table, tmp_path, monkeypatch
):
    def simulate_failure(_store) -> None:
        raise RuntimeError("stopped")

    inputs = table(VISITS_SCHEMA, [(1, at(0), None, None)]), table(
        schemas.ACTIONS, [action(1, 1, "disconnect")]
    )
    paths = str(tmp_path / "log"), str(tmp_path / "summaries")
    store = event_log.log_store(spark, paths[0])
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(type(store), "_create_absent", simulate_failure)
        event_log.write_session_log(*inputs, *paths, delivery="monday")
    assert sorted(values(store.read(), "log_seq")) == [1, 2]
    event_log.write_session_log(*inputs, *paths, delivery="monday")
    assert sorted(values(store.read(), "log_seq")) == [1, 2]


def test_legacy_manifest_is_conformed_before_append(spark, table, tmp_path):
    path = tmp_path / "manifest.csv"
    path.write_text("run_label,session_id,extra\npilot,007,x\n")
    append_manifest_rows(
        table("session_id string, data_source string", [("b", "real")]), str(path)
    )
    expected = [
        ("007", "", "", "pilot", "", "simulated"),
        ("b", "", "", "", "", "simulated"),
    ]
    assert_same_rows(read_manifest(spark, str(path)), expected)
    reset_manifest(spark, str(path))
    assert (read_csv_header(path), read_csv_rows(path)) == (schemas.MANIFEST.names, [])


@pytest.mark.parametrize("conform", [conform_event_log, conform_session_summary])
def test_conform_preserves_extra_source_labels(table, conform):
    raw_df = table("data_source string", [" Replay\t", "a.b", "axb", "REAL", " ", None])
    conformed_df = conform(raw_df, "real_user", extra_sources=["replay", "a.b"])
    assert values(conformed_df, "data_source") == [
        "replay",
        "a.b",
        "simulated",
        "real_user",
        "simulated",
        "real_user",
    ]


def test_latest_session_is_selected_by_its_first_log_seq(table):
    expected = [("full", "unlisted", 8, 2), ("pilot", "a", 5, 1), ("", "b", 6, 1)]
    assert_same_rows(
        sessions.latest_sessions(
            table(schemas.EVENT_LOG, [*LOG, make_event(30, "a", "x")])
        ),
        expected,
    )


def test_builds_navigation_payloads_for_session_starts_and_tab_changes(table):
    log_rows = [
        make_event(1, "s", "session_start", tab=None),
        make_event(2, "s", "x", tab=""),
        make_event(3, "s", "x", tab="EDA"),
    ]
    payloads_df = events.build_navigation_payloads(
        table(schemas.EVENT_LOG, log_rows), app_title="Tables"
    )
    expected = [
        (1, "page_view", "Tables A | Guide", None, "Guide"),
        (1, "experiment_assignment", None, None, "Guide"),
        (3, "page_view", "Tables A | EDA", None, "EDA"),
        (3, "experiment_assignment", None, None, "EDA"),
        (3, "tab_view", None, "Guide", "EDA"),
    ]
    nested_columns = (
        "params.page_title",
        "params.previous_tab",
        "user_properties.current_tab",
    )
    assert_same_rows(
        payloads_df.select("log_seq", "analytics_name", *nested_columns), expected
    )


def test_reconcile_compares_only_real_user_sessions_using_last_known_variant(table):
    log_rows = [
        make_event(1, "agrees", "first_key_action", variant="A", source="real_user"),
        make_event(2, "agrees", "landing_view", variant="B", source="Real"),
        make_event(3, "agrees", "session_end", variant="", source="real_user"),
        make_event(4, "agrees", "task_completed"),
        make_event(5, "differs", "task_completed", source="real_user"),
        make_event(6, "logged", "session_start", source="real_user"),
        make_event(7, "exported", "session_start"),
        make_event(8, "", "session_start", source="real_user"),
    ]
    export_df = table(
        "session_id string, variant string, first_key_action_taken boolean, task_completed boolean, num_events bigint",
        [
            ("agrees", "B", True, False, 9),
            ("differs", "B", False, False, 1),
            ("exported", "A", False, False, 2),
        ],
    )
    expected = [
        ("agrees", "both", True, True, True, 3, 9),
        ("differs", "both", False, True, False, 1, 1),
        ("logged", "log_only", None, None, None, 1, None),
        ("exported", "export_only", None, None, None, None, 2),
    ]
    assert_same_rows(
        log_quality.reconcile_sessions(table(schemas.EVENT_LOG, log_rows), export_df),
        expected,
    )
