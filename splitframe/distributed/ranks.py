"""Row numbers over very large groups, in any sort order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from splitframe.distributed.checkpoints import materialize
from splitframe.distributed.skew import lookup_join
from splitframe.functions.columns import column


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    rank_col: str,
    group_size: str | None = None,
) -> DataFrame:
    """Add a one-based row number within each group of ``keys``, and optionally the group size.

    ``order_cols`` must uniquely identify rows within a group. The data is globally sorted and checkpointed;
    a row's rank is then its position within its group in that partition, plus the group's row count in
    earlier partitions. This needs at most one count per partition plus one per group.
    """
    group_cols = [column(key) for key in keys]
    sort_key = [*group_cols, *map(column, order_cols)]
    sorted_df = df.repartitionByRange(*sort_key).sortWithinPartitions(*sort_key)
    indexed_df = materialize(
        sorted_df.withColumns(
            {
                "__partition": spark_partition_id(),
                "__place": monotonically_increasing_id(),
            }
        )
    )

    partition_counts = indexed_df.groupBy(*group_cols, "__partition").agg(
        count("*").alias("__rows"), F.max("__place").alias("__last_place")
    )
    group_window = Window.partitionBy(*group_cols)
    last_rank = F.sum("__rows").over(group_window.orderBy("__partition"))
    size_cols = (
        [F.sum("__rows").over(group_window).alias(group_size)] if group_size else []
    )
    offsets_df = partition_counts.select(
        *group_cols,
        "__partition",
        (last_rank - col("__last_place")).alias("__shift"),
        *size_cols
    )
    joined_df = lookup_join(
        indexed_df, materialize(offsets_df), [*keys, "__partition"], null_safe=True
    )
    ranked_df = joined_df.withColumn(rank_col, col("__place") + col("__shift"))
    return ranked_df.drop("__partition", "__place", "__shift")
