"""Write partitioned Parquet tables without sorting rows by the partition columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from splitframe.session import jointly_overridden

# Spark reads this during both planning and execution, so it must stay set until the session's last write finishes.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def overwrite_partitioned(
    df: DataFrame,
    path: str,
    partition_columns: Sequence[str],
    keep_other_folders: bool = False,
) -> None:
    """Overwrite a table or, with ``keep_other_folders``, only the partitions present in ``df``.

    By default, each Spark task sorts its rows by the partition columns. With concurrent writers it keeps one file
    open per output partition, and sorts the remaining rows only if it exceeds the limit on open writers.
    """
    writer = df.write.option(
        "partitionOverwriteMode", "dynamic" if keep_other_folders else "static"
    )
    with jointly_overridden(df.sparkSession, _CONCURRENT_WRITERS_CONF):
        writer.parquet(path, mode="overwrite", partitionBy=list(partition_columns))
