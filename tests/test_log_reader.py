"""Tests for incremental log reads, deduplicated by sequence number, and the study report on the events read."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from splitframe import schemas
from splitframe.plans.study import session_report
from splitframe.streaming.event_log import (
    follow_log,
    deduplicate_events,
    read_new_events,
)
from splitframe.streaming.runner import StreamConfig
from tests.compare import assert_same_rows, values
from tests.study import make_event
from tests.work import recorded_work


@pytest.fixture
def deliver(table, tmp_path):
    def append_events(*log_seqs):
        events = [(seq, *make_event(0, "s", "x")[1:]) for seq in log_seqs]
        table(schemas.EVENT_LOG, events).coalesce(1).write.parquet(
            str(tmp_path / "log"), mode="append"
        )

    return append_events


@pytest.fixture
def read(spark, tmp_path):
    def read_new_log_seqs(output_dir="taken"):
        paths = (str(tmp_path / name) for name in ("log", output_dir, "progress"))
        return sorted(values(read_new_events(spark, *paths), "log_seq"))

    return read_new_log_seqs


def test_deduplicates_by_log_seq_without_per_event_state_lookup(
    spark, tmp_path, deliver, read
):
    expected_by_batch = {
        (10, 30): [10, 30],
        (30, 10): [],
        (): [],
        (10, 20, 20, 40): [20, 40],
        (50, 50): [50],
    }
    with recorded_work(spark, tmp_path / "work") as metrics:
        for index, (log_seqs, expected) in enumerate(expected_by_batch.items()):
            deliver(*log_seqs)
            assert read(f"taken-{index}") == expected
    assert (
        "WriteFiles" in metrics.operators
        and "StreamingDeduplicate" not in metrics.operators
    )


def test_interrupted_read_replays_same_events(deliver, read, monkeypatch):
    def run_and_fail(handler, batch, batch_id):
        handler(batch, batch_id)
        raise RuntimeError("cut short")

    deliver(1)
    assert read() == [1]
    deliver(1, 2)
    start = StreamConfig.start
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="cut short"
    ):
        patch.setattr(
            StreamConfig,
            "start",
            lambda self, stream, handler: start(
                self, stream, partial(run_and_fail, handler)
            ),
        )
        read()
    assert read() == [2]


def test_reader_resumes_from_state_store_checkpoint(
    spark, tmp_path, configure, deliver, read
):
    configure({"spark.sql.shuffle.partitions": 2})
    deliver(1, 3)
    stream_config = StreamConfig(str(tmp_path / "progress"))
    events = deduplicate_events(follow_log(spark, str(tmp_path / "log"), stream_config))
    stream_config.start(events, lambda batch, _: batch.count()).awaitTermination()
    deliver(1, 2, 3)
    assert read() == [2]


def test_reader_fails_on_null_log_seq(deliver, read):
    deliver(1, None)
    with pytest.raises(StreamingQueryException, match="has no log_seq"):
        read()


def test_session_report_finds_latest_events_without_sorting(
    spark, table, tmp_path, either_plan
):
    log = table(
        schemas.EVENT_LOG,
        [
            make_event(2, "s", "a"),
            make_event(1, "s", "z"),
            make_event(3, "t", "a"),
            make_event(4, "t", None),
        ],
    )
    sessions = table(
        "session_id string, run_label string", [("s", "full"), (None, None)]
    )
    expected = [
        ("s", "full", 1, 1, 2, 2, "a"),
        ("t", "full", 0, 0, 2, 2, ""),
        ("", "", 1, 1, 0, 0, ""),
    ]
    with recorded_work(spark, tmp_path / "work") as metrics:
        assert_same_rows(session_report(sessions, sessions, log, log), expected)
    assert (
        "HashAggregate" in metrics.operators
        and "SortAggregate" not in metrics.operators
    )
