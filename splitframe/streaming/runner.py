"""Helpers for reading file streams and running checkpointed streaming queries."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from splitframe.session import overridden
from splitframe.sources.storage import Location

# State is never evicted, so keep it on disk in RocksDB and upload only each batch's changelog.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# By default, Spark ignores files more than a week older than the newest one.
_UNLIMITED_FILE_AGE = "36500d"

BatchHandler = Callable[[DataFrame, int], None]


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files, or a single file, as a stream with a fixed schema."""
    location = Location(spark, path).require()
    reader = spark.readStream.schema(schema).option("maxFileAge", _UNLIMITED_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob, so express a single file as a glob.
    source = (
        path
        if location.is_folder()
        else f"{path.removesuffix(location.name)}{{{location.name}}}"
    )
    return reader.parquet(source).select(*schema.names)


@dataclass(frozen=True)
class StreamConfig:
    """The checkpoint location and trigger interval of a streaming query.

    Without an ``interval``, such as "30 seconds", the query processes all available data and stops.
    """

    path: str
    interval: str | None = None

    def start(self, stream: DataFrame, handler: BatchHandler) -> StreamingQuery:
        """Start the query in update mode, passing each batch's new rows or updated aggregates to ``handler``."""
        spark = stream.sparkSession
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(handler)
            .option("checkpointLocation", self.path)
        )
        missing_defaults = {
            key: value
            for key, value in _STATE_STORE_DEFAULTS.items()
            if spark.conf.get(key, None) is None
        }
        with overridden(spark, missing_defaults):
            return writer.trigger(**trigger).start()

    def start_stored(self, stream: DataFrame, handler: BatchHandler) -> StreamingQuery:
        """Like ``start``, but materialize each batch for handlers that read it repeatedly or skip it on replay.

        Evaluating a batch updates the state store, so each is evaluated once and overwrites the previous one on disk.
        """

        def materialize_and_handle(batch: DataFrame, batch_id: int) -> None:
            batch.write.parquet(f"{self.path}/batch", mode="overwrite")
            handler(
                stream.sparkSession.read.schema(batch.schema).parquet(
                    f"{self.path}/batch"
                ),
                batch_id,
            )

        return self.start(stream, materialize_and_handle)

    def stream_id(self, spark: SparkSession) -> str:
        """Return the started query's id, which is stable for the checkpoint's lifetime however its path is written."""
        return json.loads((Location(spark, self.path) / "metadata").read_text())["id"]

    def delivery_name(self, spark: SparkSession, batch_id: int) -> str:
        """Return an idempotency key for a batch's output, stable across replays and unique to this stream."""
        return f"stream-{self.stream_id(spark)}-{batch_id}"
