"""Write events to the stored log and read them back with exactly-once semantics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, raise_error
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from splitframe import schemas
from splitframe.errors import InputError
from splitframe.plans.event_log import append_events, log_store
from splitframe.session import create_small_dataframe, get_task_count
from splitframe.sources.storage import Location
from splitframe.streaming.runner import StreamConfig, read_stream


def ingest_event_log(
    events: DataFrame,
    output_path: str,
    progress: StreamConfig,
    extra_sources: Sequence[str] = (),
) -> StreamingQuery:
    """Append each event to its source's log, which batch jobs may also append to and prune."""

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        delivery_name = progress.delivery_name(events.sparkSession, batch_id)
        append_events(batch, output_path, delivery_name, extra_sources=extra_sources)

    return progress.start(events, append_batch)


def _require_log_seq(events: DataFrame) -> DataFrame:
    missing_seq_error = raise_error(
        "An event has no log_seq. Append such events to a log, and read that with follow_log."
    )
    return events.withColumn("log_seq", coalesce("log_seq", missing_seq_error))


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate a stream of log events by position (``log_seq``).

    Pruning or adopting a log rewrites old events into new files, so file names cannot identify new events, and a
    high-water mark would drop late ones. Spark keeps every position in state, evenly distributed across tasks.
    """
    return _require_log_seq(events).dropDuplicates(["log_seq"])


def _deduplicate_batch(
    batch: DataFrame, batch_id: int, position_store: Location
) -> DataFrame:
    """Deduplicate one micro-batch, as ``deduplicate_events`` does for a stream.

    ``position_store`` records the positions first seen in each batch. Positions are compared in bulk, and only
    against stored ones within the batch's range. Full events are shuffled only if the batch contains both new
    events and duplicates. A replayed batch overwrites its own partition of the store.
    """
    position = col("log_seq")
    batch_positions = batch.select("log_seq")
    reader = batch.sparkSession.read.schema(batch_positions.schema)
    n_events, min_position, max_position = batch_positions.agg(
        count("*"), F.min(position), F.max(position)
    ).first()
    if not n_events:
        return batch

    positions = batch_positions.withColumn("was_taken", lit(False))
    n_positions = n_events
    if position_store.any_data_file():
        seen_positions = reader.parquet(position_store.path).filter(
            (col("batch") < batch_id) & position.between(min_position, max_position)
        )
        positions = positions.union(seen_positions.select(position, lit(True)))
        n_positions = n_events + seen_positions.count()
    flagged_positions = (
        positions.repartition(get_task_count(positions, n_positions), position)
        .groupBy(position)
        .agg(F.max("was_taken").alias("is_old"))
    )
    batch_partition = position_store / f"batch={batch_id}"
    flagged_positions.filter(~col("is_old")).select(position).write.parquet(
        batch_partition.path, mode="overwrite"
    )

    new_positions = reader.parquet(batch_partition.path)
    if (n_new := new_positions.count()) in (0, n_events):
        return batch if n_new else batch.limit(0)
    partitioned_events, partitioned_positions = (
        df.repartition(get_task_count(batch, n_events), position)
        for df in (batch, new_positions)
    )
    return (
        partitioned_events.join(partitioned_positions, "log_seq", "left_semi")
        .dropDuplicates(["log_seq"])
        .select(*batch.columns)
    )


def follow_log(
    spark: SparkSession,
    log_path: str,
    progress: StreamConfig,
    files_per_batch: int | None = None,
    schema: StructType = schemas.EVENT_LOG,
) -> DataFrame:
    """Read a stored log, or any growing directory of events, as a stream for the job that owns ``progress``.

    A newly migrated log is assigned its positions first. After a reset, the same positions refer to different
    events, so checkpoints created before the reset are rejected.
    """
    log = log_store(spark, log_path)
    generation_marker = Location(spark, progress.path) / "followed_log"
    if not generation_marker.exists() and log.awaits_positions():
        log.create()
    if not generation_marker.claim(f"generation {log.generation()}"):
        raise InputError(
            f"{log_path} has been reset; start again with new progress and output folders."
        )
    return read_stream(spark, log_path, schema, files_per_batch)


def _get_generation_location(spark: SparkSession, log_path: str, path: str) -> Location:
    generation = log_store(spark, log_path).generation()
    return Location(
        spark, f"{path}/_after-reset-{generation}/current" if generation else path
    )


def read_new_events(
    spark: SparkSession,
    log_path: str,
    output_path: str,
    checkpoint_path: str,
    schema: StructType = schemas.EVENT_LOG,
) -> DataFrame:
    """Incrementally read the events appended to a log since the last run with this checkpoint, then stop.

    Previously processed files are not reopened, and events that a rewrite moved to other files are not returned
    again. After a log reset, reading restarts from the beginning. Results are persisted to ``output_path``, one
    directory per batch, so no data is lost if the caller fails afterwards. Processed positions are stored with
    the checkpoint, so the caller may delete output it has already consumed.
    """
    output = _get_generation_location(spark, log_path, output_path)
    batch_paths = []
    progress = StreamConfig(
        _get_generation_location(spark, log_path, checkpoint_path).path
    )
    events = follow_log(spark, log_path, progress, schema=schema)
    checkpoint_dir = Location(spark, progress.path)
    # Checkpoints created by an earlier version track positions in Spark's state store and must keep using it.
    has_legacy_state = (checkpoint_dir / "state").exists()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch_dir = output / f"batch={batch_id}"
        new_events = (
            batch
            if has_legacy_state
            else _deduplicate_batch(batch, batch_id, checkpoint_dir / "positions")
        )
        new_events.write.parquet(batch_dir.path, mode="overwrite")
        batch_paths.append(batch_dir.path)

    progress.start(
        deduplicate_events(events) if has_legacy_state else _require_log_seq(events),
        write_batch,
    ).awaitTermination()
    return (
        spark.read.schema(schema).parquet(*batch_paths)
        if batch_paths
        else create_small_dataframe(spark, [], schema)
    )


def read_ingested_events(
    spark: SparkSession, log_path: str, output_path: str
) -> DataFrame:
    """Return all events that ``read_new_events`` has written to ``output_path`` since the last log reset."""
    output = _get_generation_location(spark, log_path, output_path)
    if output.any_data_file() is None:
        return create_small_dataframe(spark, [], schemas.EVENT_LOG)
    return (
        spark.read.schema(schemas.EVENT_LOG)
        .parquet(output.path)
        .select(*schemas.EVENT_LOG.names)
    )
