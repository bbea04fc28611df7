"""A Parquet table with one row per key, maintained by streaming upserts."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64

from splitframe.errors import InputError
from splitframe.session import BUCKETS_PER_DAY, parallelism, create_small_dataframe
from splitframe.sources.storage import LEDGER_NAME, Location
from splitframe.streaming.runner import StreamConfig

_NUM_LOCALITY_GROUPS = 256


@dataclass(frozen=True)
class KeyedTable:
    """A plain table partitioned as ``bucket=<n>``, in which any Parquet reader sees one row per key.

    ``neighbourhood`` is a locality key: rows that share it, such as the sessions of one day, are distributed
    over a few buckets by a hash of the first key column. A batch rewrites only the affected buckets, in parallel.
    Their new content is fully staged first, so a batch replayed after a restart only repeats the final
    overwrite, and no rows are lost or double-counted.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    neighbourhood: Column

    def replace(
        self,
        progress: StreamConfig,
        batch_id: int,
        stale_keys: DataFrame,
        updates: DataFrame,
    ) -> None:
        """Replace rows matching ``stale_keys`` (the first key column or all key columns) with ``updates``."""
        root = self._root
        if root.any_data_file() and not (
            root.is_folder() and (root / LEDGER_NAME / "stream").exists()
        ):
            raise InputError(
                f"{self.path} holds a table that no stream keeps; choose another path."
            )
        if not (root / LEDGER_NAME / "stream").claim(progress.stream_id(self.spark)):
            raise InputError(
                f"{self.path} belongs to another stream; a new progress folder needs a new output."
            )
        staging_dir = root / LEDGER_NAME / "staged"
        batch_marker = staging_dir / f"_batch-{batch_id}"
        if not batch_marker.read_text():
            affected_buckets = self._stored_buckets_of(stale_keys)
            unchanged = self._in_buckets(affected_buckets).join(
                stale_keys, stale_keys.columns, "left_anti"
            )
            merged = unchanged.unionByName(updates.withColumn("bucket", self._bucket()))
            merged.repartition(parallelism(merged), "bucket").write.parquet(
                staging_dir.path, mode="overwrite"
            )
            batch_marker.write_text(json.dumps(affected_buckets))

        staged = self._scan(
            staging_dir, [staging_dir.path] if staging_dir.any_data_file() else []
        )
        observation = Observation()
        observed = staged.observe(observation, collect_set("bucket").alias("buckets"))
        writer = observed.sortWithinPartitions("bucket", *self.keys).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, mode="overwrite", partitionBy="bucket")
        emptied_buckets = set(json.loads(batch_marker.read_text())) - set(
            observation.get["buckets"]
        )
        for bucket in emptied_buckets if root.any_data_file() else [0]:
            create_small_dataframe(self.spark, [], self.schema).write.parquet(
                self._folder(bucket).path, mode="overwrite"
            )

    def read(self) -> DataFrame:
        """Return all current rows."""
        return self._scan(
            self._root, [self.path] if self._root.any_data_file() else []
        ).drop("bucket")

    def near(self, keys: DataFrame) -> DataFrame:
        """Return all rows in the buckets that ``keys`` (the first key column or all key columns) map to."""
        return self._in_buckets(self._stored_buckets_of(keys)).drop("bucket")

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return the rows that match ``keys``, scanning only their buckets."""
        return self.near(keys).join(keys, keys.columns, "left_semi")

    @property
    def _root(self) -> Location:
        return Location(self.spark, self.path)

    def _bucket(self) -> Column:
        """Return the bucket id expression. The bucket count per locality group is fixed on the table's first use."""
        bucket_count_file = self._root / LEDGER_NAME / "buckets"
        bucket_count_file.claim(str(int(BUCKETS_PER_DAY.in_session(self.spark))))
        buckets_per_group = int(bucket_count_file.read_text())
        group_offset = (
            pmod(F.hash(self.neighbourhood), lit(_NUM_LOCALITY_GROUPS))
            * buckets_per_group
        )
        return (
            group_offset + pmod(xxhash64(self.keys[0]), lit(buckets_per_group))
        ).cast("int")

    def _stored_buckets_of(self, keys: DataFrame) -> list[int]:
        if self._root.any_data_file() is None:
            return []
        (buckets,) = keys.agg(collect_set(self._bucket())).first()
        return [bucket for bucket in buckets if self._folder(bucket).exists()]

    def _folder(self, bucket: int) -> Location:
        return self._root / f"bucket={bucket}"

    def _in_buckets(self, buckets: Sequence[int]) -> DataFrame:
        return self._scan(self._root, [self._folder(bucket).path for bucket in buckets])

    def _scan(self, base: Location, paths: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, bucket int"
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema).option("basePath", base.path).parquet(*paths)
        )
