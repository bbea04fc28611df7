"""Heartbeat events that a browser sends at a fixed interval during a visit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, floor, least, lit, sequence

from splitframe.functions.dates import add_seconds, seconds_between
from splitframe.session import parallelism

HEARTBEAT_SECONDS = 10

_HEARTBEATS_PER_CHUNK = 10_000


def heartbeats(
    spans_df: DataFrame,
    key: str,
    start: Column,
    stop: Column,
    interval_seconds: int = HEARTBEAT_SECONDS,
) -> DataFrame:
    """Generate one row per heartbeat in each span, from one interval after ``start`` through ``stop`` inclusive.

    Spans are split into chunks and repartitioned before being exploded. This avoids skew by
    distributing a visit left open for months across all tasks.
    """
    n_beats = floor(seconds_between(start, stop) / interval_seconds).cast("bigint")
    counts_df = spans_df.select(
        key, start.alias("start"), n_beats.alias("n_beats")
    ).filter("n_beats > 0")
    chunk_starts = sequence(lit(1), "n_beats", lit(_HEARTBEATS_PER_CHUNK))
    chunks_df = counts_df.withColumn("first", explode(chunk_starts)).repartition(
        parallelism(spans_df), key, "first"
    )
    chunk_end = least("n_beats", col("first") + (_HEARTBEATS_PER_CHUNK - 1))
    elapsed = col("heartbeat_index") * interval_seconds
    return chunks_df.withColumn(
        "heartbeat_index", explode(sequence("first", chunk_end))
    ).select(
        key,
        "heartbeat_index",
        add_seconds(col("start"), elapsed).alias("beat_at"),
        elapsed.alias("elapsed_seconds"),
    )
