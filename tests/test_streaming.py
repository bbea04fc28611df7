"""Tests for streaming jobs across micro-batches, restarts, replays and late-arriving data."""

import itertools
import os
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, pmod, xxhash64

from splitframe import schemas
from splitframe.errors import InputError
from splitframe.operators.heartbeats import heartbeats
from splitframe.operators.idle_sessions import summarize_session_windows
from splitframe.plans.event_log import (
    append_events,
    log_store,
    prune_event_log,
    repair_event_log,
)
from splitframe.plans.summaries import merge_session_summaries, summary_store
from splitframe.queries import streams_sql
from splitframe.queries.inputs import load, table_path
from splitframe.session import BUCKETS_PER_DAY
from splitframe.streaming import event_log, sessions, visits
from splitframe.streaming.runner import StreamConfig, read_stream
from tests.compare import assert_matches_sql, assert_same_rows, rows, values
from tests.study import VISITS_SCHEMA, action, at, enrolled, make_event


class StreamHarness:
    """Feeds input batches to a streaming job, restarting it and running it to completion for each batch."""

    def __init__(self, spark, base_dir, job, *stored_inputs):
        self.spark = spark
        self.folder = base_dir
        self.job = job
        self.stored_inputs = stored_inputs
        self.output = str(base_dir / "output")

    def deliver(self, batch_df, then_replay=False):
        batch_df.coalesce(1).write.parquet(str(self.folder / "inbox"), mode="append")
        self._run(batch_df.schema)
        if then_replay:
            # Delete the last checkpoint commit to simulate a crash just after the batch was written.
            commits_dir = self.folder / "progress" / "commits"
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            for path in (
                commits_dir / str(last_batch_id),
                commits_dir / f".{last_batch_id}.crc",
            ):
                path.unlink()
            self._run(batch_df.schema)

    def _run(self, schema):
        stream_df = read_stream(self.spark, str(self.folder / "inbox"), schema)
        self.query = self.job(
            stream_df,
            *self.stored_inputs,
            self.output,
            StreamConfig(str(self.folder / "progress")),
        )
        self.query.awaitTermination()


def scattered(df):
    """Split the rows into three batches by hashing the first column, regardless of row order."""
    return [
        df.filter(pmod(xxhash64(df.columns[0]), lit(3)) == bucket)
        for bucket in range(3)
    ]


def consecutive(log):
    bounds = [0, *log.approxQuantile("log_seq", [0.3, 0.6], 0.01), 2.0**63]
    return [
        log.filter((col("log_seq") > low) & (col("log_seq") <= high))
        for low, high in itertools.pairwise(bounds)
    ]


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure({"spark.sql.shuffle.partitions": 2, BUCKETS_PER_DAY.key: 2})


@pytest.fixture
def opened(table, tmp_path) -> str:
    table(
        VISITS_SCHEMA, [(1, at(0), None, None), (2, at(0), None, None)]
    ).write.parquet(str(tmp_path / "visits"))
    return str(tmp_path / "visits")


@pytest.mark.parametrize(
    ("job", "result", "split", "sql"),
    [
        (
            event_log.ingest_event_log,
            log_store,
            scattered,
            streams_sql.STREAM_EVENT_LOG,
        ),
        (
            sessions.summarize_ended_sessions,
            summary_store,
            consecutive,
            streams_sql.STREAM_SESSION_SUMMARY,
        ),
        (
            sessions.keep_scoreboard,
            sessions.scoreboard_table,
            scattered,
            streams_sql.STREAM_VARIANT_SCOREBOARD,
        ),
        (
            sessions.summarize_idle_sessions,
            sessions.idle_summary_table,
            scattered,
            streams_sql.STREAM_IDLE_SUMMARIES,
        ),
    ],
    ids=["log", "summaries", "scoreboard", "idle"],
)
def test_result_is_independent_of_event_batching(
    spark, data_dir, tmp_path, job, result, split, sql
):
    harness = StreamHarness(spark, tmp_path, job)
    for batch_index, batch_df in enumerate(split(load(spark, data_dir, "event_log"))):
        harness.deliver(batch_df, then_replay=batch_index == 1)
    assert_matches_sql(result(spark, harness.output).read(), sql, data_dir)


@pytest.mark.parametrize(
    ("job", "result", "stored", "sql"),
    [
        (
            visits.track_milestones,
            visits.milestone_table,
            [],
            streams_sql.STREAM_MILESTONES,
        ),
        (
            visits.emit_heartbeats,
            visits.heartbeat_table,
            ["visits"],
            streams_sql.STREAM_HEARTBEATS,
        ),
        (
            visits.summarize_exits,
            visits.exit_summary_table,
            ["visits"],
            streams_sql.STREAM_EXIT_SUMMARIES,
        ),
    ],
    ids=["milestones", "heartbeats", "exits"],
)
def test_result_is_independent_of_action_arrival_order(
    spark, data_dir, tmp_path, job, result, stored, sql
):
    harness = StreamHarness(
        spark, tmp_path, job, *(table_path(data_dir, name) for name in stored)
    )
    first_df, second_df, third_df = scattered(load(spark, data_dir, "ui_actions"))
    harness.deliver(first_df)
    harness.deliver(second_df, then_replay=True)
    harness.deliver(third_df.union(first_df))
    assert_matches_sql(result(spark, harness.output).read(), sql, data_dir)


def test_session_is_summarized_once_at_first_end_event(
    spark, table, tmp_path, either_plan
):
    harness = StreamHarness(spark, tmp_path, sessions.summarize_ended_sessions)
    harness.deliver(
        table(
            schemas.EVENT_LOG,
            [
                make_event(1, "s", "first_key_action"),
                make_event(2, "open", "session_start"),
            ],
        )
    )
    assert summary_store(spark, harness.output).read().isEmpty()
    end_event = make_event(
        3,
        "s",
        "session_end",
        "duration_seconds=2",
        variant=None,
        run=None,
        source="Real",
    )
    harness.deliver(
        table(schemas.EVENT_LOG, [make_event(4, "s", "task_completed"), end_event])
    )
    harness.deliver(
        table(
            schemas.EVENT_LOG, [make_event(5, "s", "session_end", "duration_seconds=4")]
        )
    )
    assert rows(summary_store(spark, harness.output).read()) == [
        ("s", "", None, "", "real_user", True, False, 2.0, 2)
    ]


def test_late_events_update_only_their_own_session(spark, table, tmp_path):
    harness = StreamHarness(spark, tmp_path, sessions.upsert_sessions)
    harness.deliver(
        table(
            schemas.EVENT_LOG,
            [
                make_event(5, "s", "session_end", "9"),
                make_event(6, "other", "x", run=None),
            ],
        )
    )
    files_before = set(spark.read.parquet(harness.output).inputFiles())
    late_events = [
        make_event(1, "s", "task_completed"),
        make_event(2, "s", "session_end", "unreadable"),
        make_event(3, "", "x"),
    ]
    harness.deliver(table(schemas.EVENT_LOG, late_events), then_replay=True)
    expected = [
        ("s", "full", False, True, None, 3, 5),
        ("other", "", False, False, None, 1, 6),
    ]
    assert_same_rows(sessions.get_session_table(spark, harness.output).read(), expected)
    assert_same_rows(spark.read.parquet(harness.output).drop("bucket"), expected)
    assert len(files_before & set(spark.read.parquet(harness.output).inputFiles())) == 1


def test_very_late_event_is_upserted_without_rewriting_whole_day(
    spark, table, tmp_path, configure
):
    configure({BUCKETS_PER_DAY.key: 8})
    harness = StreamHarness(spark, tmp_path, sessions.upsert_sessions)
    same_day_events = [make_event(10 + i, f"20250901-{i}", "x") for i in range(400)]
    harness.deliver(
        table(
            schemas.EVENT_LOG, [*same_day_events, make_event(10**8, "20281101-0", "x")]
        )
    )
    files_before = set(spark.read.parquet(harness.output).inputFiles())
    # An existing table keeps its original bucket layout when the setting changes.
    configure({BUCKETS_PER_DAY.key: 3})
    harness.deliver(
        table(schemas.EVENT_LOG, [make_event(1, "20250901-7", "task_completed")])
    )

    sessions_df = spark.read.parquet(harness.output)
    assert rows(sessions_df.filter("num_events > 1").drop("bucket")) == [
        ("20250901-7", "full", False, True, None, 2, 17)
    ]
    assert (
        sessions_df.count() == 401
        and spark.read.parquet(*set(sessions_df.inputFiles()) - files_before).count()
        < 100
    )
    state_operators = harness.query.lastProgress.stateOperators
    assert [operator.numRowsUpdated for operator in state_operators] == [1, 1]
    assert all(
        "rocksdbCommitFlushLatency" in operator.customMetrics
        for operator in state_operators
    )


def make_timed_event(seq, seconds, name="x", value=None, session="s", **labels):
    row = make_event(seq, session, name, value, **labels)
    return *row[:4], None if seconds is None else at(seconds), *row[5:]


def test_session_windows_split_only_when_idle_gap_is_exceeded(table):
    log_rows = [
        make_timed_event(1, 0, "first_key_action", variant="B", source=" Real"),
        make_timed_event(3, 60, variant="", run=None, source=None),
        make_timed_event(2, 120, run="pilot", variant=None, source=""),
        make_timed_event(5, 180.000001, "session_end", "duration_seconds=9"),
        make_timed_event(4, 200, "session_end", "duration_seconds=7.5"),
        make_timed_event(6, 1000, "session_end", "unreadable", variant=None),
        make_timed_event(7, None, "task_completed"),
        make_timed_event(8, 0, session=""),
    ]
    expected = [
        ("s", at(0), at(120), False, "B", "pilot", "real_user", True, False, 120.0, 3),
        (
            "s",
            at(180.000001),
            at(200),
            True,
            "A",
            "full",
            "simulated",
            False,
            False,
            7.5,
            2,
        ),
        ("s", at(1000), at(1000), True, "", "full", "simulated", False, False, None, 1),
        ("s", None, None, False, "A", "full", "simulated", False, True, None, 1),
    ]
    assert_same_rows(
        summarize_session_windows(table(schemas.EVENT_LOG, log_rows), idle_seconds=60),
        expected,
    )


def test_late_event_merges_two_stored_session_windows(spark, table, tmp_path):
    def read_windows():
        return sorted(
            rows(
                spark.read.parquet(harness.output).select(
                    "started_at", "session_duration", "num_events"
                )
            )
        )

    harness = StreamHarness(
        spark, tmp_path, partial(sessions.summarize_idle_sessions, idle_seconds=60)
    )
    harness.deliver(
        table(
            schemas.EVENT_LOG,
            [
                make_timed_event(2, 10),
                make_timed_event(3, 20),
                make_timed_event(5, 130),
                make_timed_event(6, 900),
            ],
        )
    )
    assert read_windows() == [(at(10), 10, 2), (at(130), 0, 1), (at(900), 0, 1)]
    harness.deliver(
        table(
            schemas.EVENT_LOG,
            [make_timed_event(4, 75), make_timed_event(1, 0), make_timed_event(3, 20)],
        ),
        then_replay=True,
    )
    assert read_windows() == [(at(0), 130, 5), (at(900), 0, 1)]

    merged_df = merge_session_summaries(
        spark, str(tmp_path / "absent"), harness.output, str(tmp_path / "merged")
    ).table
    common_fields = ("s", "A", None, "full", "real_user", False, False)
    assert_same_rows(merged_df, [(*common_fields, 130.0, 5), (*common_fields, 0.0, 1)])
    with pytest.raises(InputError, match="another idle gap"):
        StreamHarness(spark, tmp_path, sessions.summarize_idle_sessions).deliver(
            table(schemas.EVENT_LOG, [])
        )


def test_late_exit_action_retracts_or_adds_heartbeats(spark, table, tmp_path, opened):
    harness = StreamHarness(spark, tmp_path, visits.emit_heartbeats, opened)
    harness.deliver(
        table(
            schemas.ACTIONS,
            [action(8, 1, "disconnect", 30), action(9, 2, "disconnect", 19.999999)],
        )
    )
    harness.deliver(
        table(
            schemas.ACTIONS, [action(3, 1, "hidden", 9), action(4, 2, "pagehide", 20)]
        ),
        then_replay=True,
    )
    assert_same_rows(
        visits.heartbeat_table(spark, harness.output).read(),
        [(2, 1, at(10), 10), (2, 2, at(20), 20)],
    )
    assert spark.read.parquet(harness.output).count() == 2


def test_late_action_updates_milestone_without_duplicating_it(spark, table, tmp_path):
    harness = StreamHarness(spark, tmp_path, visits.track_milestones)
    harness.deliver(table(schemas.ACTIONS, [action(5, 1, "eda_generated")]))
    harness.deliver(
        table(
            schemas.ACTIONS,
            [action(5, 1, "eda_generated"), action(6, 1, "cleaning_applied")],
        )
    )
    assert values(spark.read.parquet(harness.output), "action_id") == [5]
    harness.deliver(table(schemas.ACTIONS, [action(2, 1, "upload_clicked")]))
    assert values(spark.read.parquet(harness.output), "action_id") == [2]


def test_long_visit_emits_heartbeats_without_gaps(table):
    visit_df = table(
        "visit int, opened timestamp_ntz, stopped timestamp_ntz",
        [(1, at(0), at(250_019))],
    )
    heartbeats_df = heartbeats(visit_df, "visit", col("opened"), col("stopped"))
    assert sorted(values(heartbeats_df, "heartbeat_index")) == list(range(1, 25_002))


def test_exit_durations_round_halves_upward(spark, table, tmp_path, opened):
    harness = StreamHarness(spark, tmp_path, visits.summarize_exits, opened)
    harness.deliver(table(schemas.ACTIONS, [action(1, 1, "tab_selected")]))
    exit_actions = [
        action(2, 1, "hidden", 2.5),
        action(3, 2, "pagehide", -2.5),
        action(4, 3, "hidden"),
    ]
    harness.deliver(table(schemas.ACTIONS, exit_actions))
    expected = [(1, "hidden", 3, False, False, 1), (2, "pagehide", -2, False, False, 1)]
    assert_same_rows(visits.exit_summary_table(spark, harness.output).read(), expected)


def test_incremental_read_returns_only_new_events(spark, table, tmp_path):
    log_path, output_path, checkpoint_path = (
        str(tmp_path / name) for name in ("log", "taken", "progress")
    )
    for log_seqs in ([1, 2], [3]):
        table(
            schemas.EVENT_LOG, [make_event(seq, "s", "x") for seq in log_seqs]
        ).write.parquet(log_path, mode="append")
        assert (
            sorted(
                values(
                    event_log.read_new_events(
                        spark, log_path, output_path, checkpoint_path
                    ),
                    "log_seq",
                )
            )
            == log_seqs
        )
        # Corrupt the processed files so that any attempt to read them again fails.
        for path in (tmp_path / "log").glob("*.parquet"):
            path.write_text("spoiled")
    assert event_log.read_new_events(
        spark, log_path, output_path, checkpoint_path
    ).isEmpty()


def test_upsert_rejects_table_not_owned_by_stream(spark, table, tmp_path):
    harness = StreamHarness(spark, tmp_path, sessions.upsert_sessions)
    harness.deliver(table(schemas.EVENT_LOG, [make_event(1, "s", "x")]))
    stream_df = read_stream(spark, str(tmp_path / "inbox"), schemas.EVENT_LOG)
    with pytest.raises(StreamingQueryException, match="belongs to another stream"):
        sessions.upsert_sessions(
            stream_df, harness.output, StreamConfig(str(tmp_path / "other"))
        ).awaitTermination()
    with pytest.raises(StreamingQueryException, match="a table that no stream keeps"):
        sessions.upsert_sessions(
            stream_df, str(tmp_path / "inbox"), StreamConfig(str(tmp_path / "third"))
        ).awaitTermination()


def test_summary_stream_fails_on_out_of_order_files(spark, table, tmp_path):
    input_dir = tmp_path / "inbox"
    for mtime, row in (
        (1_000, make_event(9, "s", "session_end")),
        (2_000, make_event(2, "s", "session_end")),
    ):
        files_before = set(input_dir.glob("*.parquet"))
        table(schemas.EVENT_LOG, [row]).coalesce(1).write.parquet(
            str(input_dir), mode="append"
        )
        for path in set(input_dir.glob("*.parquet")) - files_before:
            os.utime(path, (mtime, mtime))
    stream_df = read_stream(spark, str(input_dir), schemas.EVENT_LOG, files_per_batch=1)
    output_path = str(tmp_path / "output")
    with pytest.raises(
        StreamingQueryException, match="out of log_seq order: 2 after 9"
    ):
        sessions.summarize_ended_sessions(
            stream_df, output_path, StreamConfig(str(tmp_path / "progress"))
        ).awaitTermination()
    assert summary_store(spark, output_path).read().count() == 1


def test_batches_streams_pruning_and_repair_share_one_log(spark, table, tmp_path):
    def build_events(*log_seqs):
        return table(
            schemas.EVENT_LOG,
            [
                make_event(seq, "s", "x", run=("old", "full")[seq % 2])
                for seq in log_seqs
            ],
        )

    def read_log_seqs():
        return sorted(values(spark.read.parquet(harness.output), "log_seq"))

    harness = StreamHarness(spark, tmp_path, event_log.ingest_event_log)
    manifest_path = str(tmp_path / "manifest")
    table(schemas.MANIFEST, [enrolled("s")]).write.parquet(manifest_path)
    append_events(build_events(2), harness.output, delivery="first")
    assert (
        prune_event_log(spark, harness.output, manifest_path).isEmpty()
        and read_log_seqs() == []
    )
    append_events(build_events(2), harness.output, delivery="first")
    append_events(build_events(3), harness.output)
    harness.deliver(build_events(4, 5))
    assert read_log_seqs() == [3, 4, 5]
    append_events(build_events(7, 20), harness.output)
    assert read_log_seqs() == [3, 4, 5, 7, 20]
    prune_event_log(spark, harness.output, manifest_path)
    harness.deliver(build_events(9), then_replay=True)
    assert read_log_seqs() == [3, 5, 7, 9]
    repair_event_log(spark, harness.output)
    assert (
        read_log_seqs() == [3, 5, 7, 9, 21]
        and log_store(spark, harness.output).recorded_position() == 21
    )
