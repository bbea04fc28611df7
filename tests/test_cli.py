"""End-to-end CLI tests for the experiment and dataset preparation workflows."""

import json

import pytest

from splitframe import schemas
from splitframe.cli import main
from tests.files import read_csv_header, read_csv_rows
from tests.study import VISITS_SCHEMA, action, at


@pytest.fixture
def run(spark, capsys):
    def run_command(*arguments) -> dict:
        assert main([str(argument) for argument in arguments]) == 0
        return json.loads(capsys.readouterr().out)

    return run_command


def test_experiment_pipeline_end_to_end(spark, table, tmp_path, run):
    visits = [
        (n, at(0), f"?run_label=full&variant={'AB'[n % 2]}", None) for n in range(8)
    ]
    actions = [action(n, n, "upload_clicked") for n in (0, 1, 3, 5)]
    actions += [action(10 + n, n, "disconnect") for n in range(8)]
    table(VISITS_SCHEMA, visits).write.parquet(str(tmp_path / "visits"))
    table(schemas.ACTIONS, actions).write.parquet(str(tmp_path / "actions"))

    log_report = run(
        "write-session-log",
        *(tmp_path / name for name in ("visits", "actions", "event_log", "live")),
    )
    assert log_report == {"events": 24, "ended_sessions": 8}
    manifest_df = spark.read.parquet(str(tmp_path / "live")).select(
        "session_id", "variant", "run_label"
    )
    manifest_df.write.csv(str(tmp_path / "session_manifest"), header=True)

    result = run("analyze-experiment", tmp_path, tmp_path / "results")
    assert result["cohort_size"] == 8
    assert (result["tests"][0]["statistic"], result["tests"][0]["p_value"]) == (
        2.0,
        0.1573,
    )

    run(
        "stream-heartbeats",
        *(tmp_path / name for name in ("actions", "visits", "beats", "progress")),
    )
    assert spark.read.parquet(str(tmp_path / "beats")).count() == 8


def test_legacy_csv_log_maintenance_commands(tmp_path, run):
    log_path = tmp_path / "log.csv"
    manifest_path = tmp_path / "manifest.csv"
    lines = [
        "s,full,2025-09-01 10:00:00,session_start",
        "s,full,2025-09-01 10:00:30,landing_view",
        "t,old,,x",
    ]
    log_path.write_text(
        "\n".join(["session_id,run_label,timestamp,event_name", *lines])
    )
    manifest_path.write_text("session_id,run_label\ns,full\n")
    assert run("prune-event-log", log_path, manifest_path) == {"rows": 2}
    assert [run("repair-event-log", log_path) for _ in range(2)] == [{"rows": 3}] * 2
    assert run(
        "build-session-summary", log_path, manifest_path, tmp_path / "summary"
    ) == {"rows": 1}
    assert read_csv_rows(tmp_path / "summary")[0][-2:] == ("30.0", "3")

    assert run(
        "append-session-summaries", tmp_path / "summary", tmp_path / "store"
    ) == {"stored_rows": 1}
    run("reset-table", "summaries", tmp_path / "store")
    assert run(
        "append-session-summaries", tmp_path / "summary", tmp_path / "store"
    ) == {"stored_rows": 1}


def test_prepare_explore_and_load_commands(tmp_path, run):
    source = tmp_path / "plants.csv"
    source.write_text("kind,dry mass\noak,4\nelm,NA\noak,16\n")
    options = [
        *("--cleaning", '{"numeric_missing": "zero"}'),
        *("--features", '[{"kind": "sqrt", "name": "side", "column": "dry_mass"}]'),
    ]
    assert run("prepare-dataset", source, tmp_path / "prepared", *options)[
        "added_columns"
    ] == ["side"]
    assert read_csv_header(tmp_path / "prepared") == ["kind", "dry_mass", "side"]

    bar_chart_args = [
        "--filter",
        '{"column": "side", "bounds": [1, 9]}',
        "--chart",
        '{"plot_type": "Bar chart"}',
    ]
    run("explore-dataset", source, tmp_path / "explored", *options, *bar_chart_args)
    assert read_csv_rows(tmp_path / "explored" / "chart") == [("oak", "2")]

    scatter_args = ["--chart", '{"plot_type": "Scatter plot", "colour": "kind"}']
    assert (
        run("explore-dataset", source, tmp_path / "explored", *options, *scatter_args)[
            "points_rows"
        ]
        == 3
    )
    assert read_csv_header(tmp_path / "explored" / "points") == [
        "kind",
        "dry_mass",
        "side",
        "trend_side",
    ]

    report = run("load-table", source)
    assert report["types"] == [["kind", "string"], ["dry mass", "int"]]
    assert (
        report["preview"] == [["oak", 4], ["elm", None], ["oak", 16]]
        and report["n_rows"] == 3
    )


def test_record_and_reset_study(tmp_path, run):
    (tmp_path / "enrolled.csv").write_text("session_id,variant,run_label\ns,A,full\n")
    (tmp_path / "events.csv").write_text(
        "log_seq,session_id,variant,run_label\n1,s,A,full\n2,t,B,old\n"
    )
    input_args = [
        "--enrolments",
        tmp_path / "enrolled.csv",
        "--batch-events",
        tmp_path / "events.csv",
    ]
    report = run("record-study", tmp_path / "study", *input_args)
    assert [list(row.values()) for row in report["runs"]] == [
        ["full", "A", 1, 0, 0, 1, 1]
    ]
    assert run("record-study", tmp_path / "study", "--reset") == {"runs": []}


def test_invalid_input_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert (
        main(
            [
                "prepare-analytics-export",
                str(tmp_path / "absent.csv"),
                str(tmp_path / "out"),
            ]
        )
        == 1
    )
    assert "Nothing found" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        main(["prepare-dataset", "in", "out", "--cleaning", '{"scaling": "robust"}'])
    assert "Unknown scaling option" in capsys.readouterr().err
