"""Preserve the row order of source files, which Spark does not guarantee."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    dense_rank,
    lag,
    monotonically_increasing_id,
    spark_partition_id,
)

from splitframe.distributed.checkpoints import materialize
from splitframe.distributed.ranks import with_rank
from splitframe.distributed.skew import lookup_join

_RUN_KEY_COLUMNS = ["__file", "__block", "__task"]


def with_position(
    df: DataFrame,
    position_column: str,
    file_name: Column,
    block_offset: Column,
    row_number: Column,
) -> DataFrame:
    """Add a 1-based position column, ordered by file name, block offset and row number.

    Within a partition, the rows of a block form one contiguous run. Only the run summaries, roughly one per
    input split, are sorted globally; the rows are materialized once and not shuffled. Falls back to a full
    sort if an upstream shuffle has produced overlapping runs.
    """
    source_columns = {"__file": file_name, "__block": block_offset, "__row": row_number}
    task_columns = {
        "__task": spark_partition_id(),
        "__slot": monotonically_increasing_id(),
    }
    rows = materialize(
        df.withColumns(source_columns)
        .sortWithinPartitions(*source_columns)
        .withColumns(task_columns)
    )

    runs = rows.groupBy(*_RUN_KEY_COLUMNS).agg(
        count("*").alias("n_rows"),
        F.min("__row").alias("first_row"),
        F.max("__row").alias("last_row"),
        F.max("__slot").alias("last_slot"),
    )
    global_window = Window.orderBy("__file", "__block", "first_row")
    block_window = Window.partitionBy("__file", "__block").orderBy("first_row")
    offset = F.sum("n_rows").over(global_window) - col("last_slot")
    overlaps = lag("last_row").over(block_window) >= col("first_row")
    offsets = materialize(
        runs.withColumn("__shift", offset).select(
            *_RUN_KEY_COLUMNS, "__shift", overlaps.alias("overlaps")
        )
    )

    if offsets.agg(bool_or("overlaps")).first()[0]:
        return with_rank(rows, [], list(source_columns), position_column).drop(
            *source_columns, *task_columns
        )
    numbered = lookup_join(rows, offsets.drop("overlaps"), _RUN_KEY_COLUMNS).withColumn(
        position_column, col("__slot") + col("__shift")
    )
    return numbered.drop(*source_columns, *task_columns, "__shift")


def with_file_position(scan_df: DataFrame, position_column: str) -> DataFrame:
    """Apply ``with_position`` directly to a file scan, using its file metadata and read order."""
    metadata = scan_df.metadataColumn("_metadata")
    return with_position(
        scan_df,
        position_column,
        metadata.file_path,
        metadata.file_block_start,
        monotonically_increasing_id(),
    )


def with_record_numbers(records: DataFrame) -> DataFrame:
    """Number materialized records whose ``row_no`` is consecutive within each ``block`` of a ``file``.

    In the result, ``row_no`` is 1-based within each file, ``position`` spans all files, and ``file_no`` ranks the
    files by name. Only the block summaries are sorted; the records are not shuffled or materialized again.
    """
    blocks = records.groupBy("file", "block").agg(
        count("*").alias("n_rows"), F.max("row_no").alias("last")
    )
    global_window = Window.orderBy("file", "block")
    file_window = Window.partitionBy("file").orderBy("block")
    offsets = blocks.select(
        "file",
        "block",
        dense_rank().over(Window.orderBy("file")).alias("file_no"),
        (F.sum("n_rows").over(global_window) - col("last")).alias("position"),
        (F.sum("n_rows").over(file_window) - col("last")).alias("__shift"),
    )
    position_columns = {
        "position": col("row_no") + col("position"),
        "row_no": col("row_no") + col("__shift"),
    }
    return (
        lookup_join(records, materialize(offsets), ["file", "block"])
        .withColumns(position_columns)
        .drop("__shift")
    )
