"""Tests that per-task memory does not grow with log size when writing, pruning or reading the event log."""

import pytest
from pyspark.sql.functions import col, lit

from splitframe import schemas
from splitframe.plans import event_log
from splitframe.streaming.event_log import ingest_event_log
from splitframe.streaming.runner import StreamConfig, read_stream
from tests.compare import assert_same_rows
from tests.work import recorded_work

N_EVENTS, ROWS_PER_TASK = 3_000, 100


@pytest.fixture
def long_log(spark, configure):
    """Return interleaved events from three sources and two runs, far exceeding the per-task row limit."""
    configure({"spark.splitframe.rowsPerTask": ROWS_PER_TASK})
    return spark.range(N_EVENTS, numPartitions=2).select(
        col("id").alias("log_seq"),
        lit("s").alias("session_id"),
        lit(["full", "gone"])[col("id") % 2].alias("run_label"),
        lit(["simulated", "real_user", "replay"])[col("id") % 3].alias("data_source"),
    )


def test_append_avoids_sort_and_bounds_rows_per_task(spark, tmp_path, long_log):
    path = str(tmp_path / "log")
    with recorded_work(spark, tmp_path / "work") as metrics:
        event_log.append_events(long_log, path, extra_sources=["replay"])
    assert "WriteFiles" in metrics.operators and "Sort" not in metrics.operators
    assert 0 < metrics.most_rows_in_a_task <= 2 * ROWS_PER_TASK
    assert_same_rows(
        spark.read.parquet(path).select(*long_log.columns), long_log.collect()
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_micro_batch_avoids_sort_and_bounds_rows_per_task(spark, tmp_path, long_log):
    input_path, path, checkpoint_path = (
        str(tmp_path / name) for name in ("inbox", "log", "progress")
    )
    long_log.write.parquet(input_path)
    events = read_stream(spark, input_path, schemas.EVENT_LOG)
    with recorded_work(spark, tmp_path / "work") as metrics:
        ingest_event_log(
            events, path, StreamConfig(checkpoint_path), ["replay"]
        ).awaitTermination()
    assert "WriteFiles" in metrics.operators and "Sort" not in metrics.operators
    assert 0 < metrics.most_rows_in_a_task <= 2 * ROWS_PER_TASK
    assert_same_rows(
        spark.read.parquet(path).select(*long_log.columns), long_log.collect()
    )


def test_log_migration_and_pruning_avoid_sort(spark, table, tmp_path, long_log):
    path = str(tmp_path / "log")
    manifest_path = str(tmp_path / "manifest")
    long_log.write.parquet(path)
    table("run_label string", ["full"]).write.parquet(manifest_path)
    with recorded_work(spark, tmp_path / "work") as metrics:
        event_log.log_store(spark, path, ["replay"]).create()
        pruned = event_log.prune_event_log(spark, path, manifest_path)
    assert "WriteFiles" in metrics.operators and "Sort" not in metrics.operators
    assert_same_rows(
        pruned.select(*long_log.columns),
        long_log.filter("run_label = 'full'").collect(),
    )
