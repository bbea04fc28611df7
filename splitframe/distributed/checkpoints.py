"""Intermediate results in the shared folder that ``spark.checkpoint.dir`` names.

Nothing is kept on an executor's own disk, so losing an executor loses no work.
"""

import tempfile
import uuid
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from splitframe.session import is_local, overridden

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint directory. Only local sessions fall back to a temp directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and urlsplit(configured_dir).path.rstrip("/") + "/" not in (
        current_dir or ""
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="splitframe-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and truncate its lineage, so multiple jobs can reuse it without recomputation."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize a wide DataFrame as Parquet, so downstream jobs benefit from column pruning."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "columns")
    renamed_df = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    renamed_df.write.parquet(path)
    return spark.read.schema(renamed_df.schema).parquet(path).toDF(*df.columns)


def stored(df: DataFrame) -> DataFrame:
    """Materialize one step of a long job as compressed Parquet.

    Spark deletes the step's shuffle files as soon as the write completes, so peak shuffle disk usage
    is that of the largest step rather than the sum of all steps.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    with overridden(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
