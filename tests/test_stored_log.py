"""Tests for the event log lifecycle: migration, appends, incremental reads, pruning, repair and reset."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from splitframe import schemas
from splitframe.errors import InputError
from splitframe.plans.event_log import (
    append_events,
    log_store,
    prune_event_log,
    repair_event_log,
)
from splitframe.plans.study import StudyInputs, Study, resume_legacy_study
from splitframe.plans.summaries import append_session_summaries
from splitframe.sources.log_store import read_events
from splitframe.sources.source_store import SourceStore
from splitframe.streaming.event_log import follow_log, ingest_event_log, read_new_events
from splitframe.streaming.runner import StreamConfig, read_stream
from splitframe.streaming.sessions import upsert_sessions
from tests.compare import assert_same_rows, rows
from tests.files import read_csv_rows
from tests.study import at, enrolled, make_event

# Synthetic files in the legacy format; cut.csv is deliberately truncated.
LEGACY_FILES = {
    "event_log/a.csv": "session_id,run_label,event_name\nold,full,m1\nold,gone,m2\n",
    "event_log/b_real.csv": "event_name,session_id,run_label\nm3,old,full\n",
    "event_log/cut.csv": 'session_id\n"ol',
    "session_summary/a.csv": "session_id,run_label,num_events\nold,full,2\n",
    "manifest/a.csv": "session_id,run_label\nold,full\n",
}


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure({"spark.sql.shuffle.partitions": 2})


@pytest.fixture
def legacy(tmp_path) -> str:
    for name, text in LEGACY_FILES.items():
        (tmp_path / "legacy" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "legacy" / name).write_text(text)
    return str(tmp_path / "legacy")


@pytest.fixture
def events(table):
    """Return an event factory taking event_name=log_seq. Names ending in _ use a run that is in no manifest."""

    def build_events(**seq_by_name):
        run_labels = {
            name: "gone" if name.endswith("_") else "full" for name in seq_by_name
        }
        log_rows = [
            (seq, *make_event(0, "new", name, run=run_labels[name])[1:])
            for name, seq in seq_by_name.items()
        ]
        return table(schemas.EVENT_LOG, log_rows).coalesce(1)

    return build_events


def positions(log_df) -> dict[str, int]:
    """Map each event name to its log_seq, asserting that both columns are unique."""
    pairs = rows(log_df.select("event_name", "log_seq"))
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
    return dict(pairs)


def files(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_study_lifecycle_does_not_lose_or_duplicate_events(
    spark, tmp_path, legacy, events
):
    study = Study(spark, str(tmp_path / "study"))
    input_path = str(tmp_path / "inbox")

    def assert_log_state(
        expected_positions, expected_new_events, expected_count, consumer="first"
    ):
        assert set(positions(study.read_new())) == set(expected_new_events.split())
        assert positions(spark.read.parquet(study.log_path)) == expected_positions
        output_path = str(tmp_path / consumer / "sessions")
        stream_config = StreamConfig(str(tmp_path / consumer / "progress"))
        upsert_sessions(
            follow_log(spark, study.log_path, stream_config), output_path, stream_config
        ).awaitTermination()
        assert (
            spark.read.parquet(output_path).agg(F.sum("num_events")).first()[0]
            == expected_count
        )

    study.migrate(legacy)
    migrated = {"m1": 1, "m2": 2, "m3": 3}
    assert_log_state(migrated, "m1 m2 m3", 3)
    study.take_batch(events(b1=1, b2_=3), "monday")
    events(s1=4, s2_=5).write.parquet(input_path)
    study.take_live(input_path)
    assert_log_state(
        migrated | {"b1": 4, "b2_": 6, "s1": 7, "s2_": 8}, "b1 b2_ s1 s2_", 7
    )

    files_before = files(tmp_path / "study")
    assert {migration.action for migration in study.migrate(legacy).values()} == {
        "kept"
    }
    assert files(tmp_path / "study") == files_before
    study.take_batch(events(unread=30, unread_=31))
    study.prune()
    study.take_batch(events(late=20))
    assert_log_state(
        {"m1": 1, "m3": 3, "b1": 4, "s1": 7, "late": 20, "unread": 30}, "late unread", 9
    )

    study.reset()
    study.take_batch(events(b1=1, b2_=3), "monday")
    study.take_live(input_path)
    with pytest.raises(InputError, match="has been reset"):
        follow_log(
            spark, study.log_path, StreamConfig(str(tmp_path / "first" / "progress"))
        )
    assert_log_state(
        {"b1": 1, "b2_": 3, "s1": 4, "s2_": 5}, "b1 b2_ s1 s2_", 4, consumer="second"
    )
    repair_event_log(spark, study.log_path)
    assert positions(study.read_new()) == {"session_end": 6}


def test_resumed_study_reports_all_sessions_and_rejected_files(
    spark, table, tmp_path, legacy, events
):
    paths = [
        str(tmp_path / name) for name in ("enrolments", "summaries", "batch", "inbox")
    ]
    summaries_df = table(
        "session_id string, run_label string", [("old", "full"), (None, None)]
    )
    inputs = (
        table(schemas.MANIFEST, [enrolled("new")] * 2),
        summaries_df,
        events(b1=1, b2_=2),
        events(s1=3),
    )
    for input_df, path in zip(inputs, paths):
        input_df.write.parquet(path)
    result = resume_legacy_study(
        Study(spark, str(tmp_path / "study")), legacy, StudyInputs(*paths)
    )
    expected = [
        ("old", "full", 1, 2, 2, 2, "m3"),
        ("old", "gone", 0, 0, 0, 1, ""),
        ("new", "full", 2, 0, 2, 2, "s1"),
        ("new", "gone", 0, 0, 0, 1, ""),
        ("", "", 0, 1, 0, 0, ""),
    ]
    assert_same_rows(result.sessions, expected)
    assert result.report()["events_read_after"] == {
        "migration": 3,
        "batch": 2,
        "stream": 1,
        "pruning": 0,
    }
    assert read_csv_rows(tmp_path / "study" / "event_log.rejected") == [
        ("cut.csv", "cut.csv", "unclosed quote")
    ]


@pytest.mark.parametrize("layout", [[], ["data_source"], ["run_label", "variant"]])
def test_parquet_log_is_migrated_once_for_any_partition_layout(
    spark, tmp_path, events, layout
):
    path = str(tmp_path / "log")
    events(a=5, b=9).write.parquet(path, partitionBy=layout)
    append_events(events(c=7, d=8), path)
    migrated_files = files(
        tmp_path / "log" / "data_source=simulated" / "delivery=adopted"
    )
    append_events(events(e=50), path)
    assert positions(spark.read.parquet(path)) == {
        "a": 5,
        "b": 9,
        "c": 10,
        "d": 11,
        "e": 50,
    }
    assert migrated_files and migrated_files.items() <= files(tmp_path / "log").items()


def test_reader_checkpoint_survives_pruning_and_migration_of_unpartitioned_log(
    spark, table, tmp_path, events
):
    log_path, manifest_path, input_path, *reader_paths = (
        str(tmp_path / name) for name in ("log", "manifest", "inbox", "taken", "place")
    )
    table(schemas.MANIFEST, [enrolled("new")]).write.parquet(manifest_path)
    events(a=1, b_=2).write.parquet(log_path)
    assert positions(read_new_events(spark, log_path, *reader_paths)) == {
        "a": 1,
        "b_": 2,
    }
    prune_event_log(spark, log_path, manifest_path)
    events(c=2).write.parquet(input_path)
    stream_df = read_stream(spark, input_path, schemas.EVENT_LOG)
    ingest_event_log(
        stream_df, log_path, StreamConfig(str(tmp_path / "intake"))
    ).awaitTermination()
    new_events_df = read_new_events(spark, log_path, *reader_paths)
    assert rows(new_events_df.select("event_name", "log_seq", "data_source")) == [
        ("c", 3, "simulated")
    ]


def test_csv_events_are_appended_to_csv_log_in_file_order(spark, tmp_path):
    (tmp_path / "log_real.csv").write_text(
        "session_id,timestamp,event_name\ns,2025-09-01 12:00:01,z\ns,,y\n"
    )
    for file_number in (1, 2):
        (tmp_path / f"{file_number}.csv").write_text(
            f"session_id,event_name\ns,b{file_number}\ns,a{file_number}\n"
        )
        append_events(
            read_events(spark, str(tmp_path / f"{file_number}.csv")),
            str(tmp_path / "log_real.csv"),
        )
    log_df = read_events(spark, str(tmp_path / "log_real.csv"))
    assert positions(log_df) == {"z": 1, "y": 2, "b1": 3, "a1": 4, "b2": 5, "a2": 6}
    assert rows(log_df.filter("log_seq = 1").select("logged_at", "data_source")) == [
        (at(1), "real_user")
    ]


def test_append_recovers_summaries_outside_delivery_partitions(spark, table, tmp_path):
    path = tmp_path / "summaries"
    table("session_id string, task_completed string", [("flat", "Yes")]).write.parquet(
        str(path)
    )
    table("session_id string", ["delivered"]).write.parquet(
        str(path / "data_source=real_user" / "delivery=a")
    )
    append_session_summaries(table("session_id string", ["new"]), str(path))
    expected = [
        ("flat", "simulated", True),
        ("delivered", "real_user", False),
        ("new", "real_user", False),
    ]
    assert_same_rows(
        spark.read.parquet(str(path)).select(
            "session_id", "data_source", "task_completed"
        ),
        expected,
    )


def test_append_rejects_table_with_unrelated_schema(table, tmp_path, events):
    table("price double", [1.5]).write.parquet(str(tmp_path / "prices"))
    files_before = files(tmp_path)
    with pytest.raises(InputError, match="another kind of table"):
        append_events(events(a=1), str(tmp_path / "prices"))
    assert files(tmp_path) == files_before


def test_log_seq_is_never_reused(spark, table, tmp_path, events, monkeypatch):
    log_path = str(tmp_path / "log")
    manifest_path = str(tmp_path / "manifest")
    table(schemas.MANIFEST, [enrolled("new")]).write.parquet(manifest_path)
    append_events(events(a=-1, pruned_=5, b=10), log_path)
    prune_event_log(spark, log_path, manifest_path)
    append_events(events(late=4), log_path)
    append_events(events(reused=5, with_it=7), log_path)

    def simulate_failure(_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SourceStore, "_create_absent", simulate_failure)
        append_events(events(none=None, twin=99, other_twin=99), log_path, "retried")
    append_events(events(none=None, twin=99, other_twin=99), log_path, "retried")
    reassigned = {"reused": 11, "with_it": 13, "none": 14, "twin": 15, "other_twin": 16}
    assert (
        positions(log_store(spark, log_path).read())
        == {"a": -1, "late": 4, "b": 10} | reassigned
    )


def test_prune_rewrites_only_files_containing_unlisted_runs(
    spark, table, tmp_path, events, either_plan
):
    log_path = str(tmp_path / "my log")
    manifest_path = str(tmp_path / "manifest")
    table(schemas.MANIFEST, [enrolled("new")]).write.parquet(manifest_path)
    append_events(events(a=1), log_path, "001")
    unaffected_files = files(tmp_path / "my log")
    append_events(events(b=2, c_=3), log_path, "007")
    append_events(events(d_=4), log_path, "a [b]/c%20")
    pruned_df = prune_event_log(spark, log_path, manifest_path)
    assert_same_rows(
        pruned_df.select("event_name", "delivery"), [("a", "001"), ("b", "007")]
    )
    assert {
        item for item in unaffected_files.items() if item[0].suffix == ".parquet"
    } <= files(tmp_path).items()

    files_before = files(tmp_path)
    assert (
        prune_event_log(spark, log_path, manifest_path).count() == 2
        and files(tmp_path) == files_before
    )
