"""Single-scan statistics for many columns, with a query plan that does not grow with the column count."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_repeat, col, count, get, lit, posexplode

from splitframe.session import parallelism


def stack_columns(
    df: DataFrame, values: Iterable[Column], *passthrough_cols: Column
) -> DataFrame:
    """Unpivot columns of the same type into (column_index, value) rows."""
    return df.select(
        posexplode(array(*values)).alias("column_index", "value"), *passthrough_cols
    )


def stacked_column_name(names: Sequence[str]) -> Column:
    """Map an unpivoted row's ``column_index`` to its ``column_name``."""
    return (
        get(lit(list(names)), col("column_index")).cast("string").alias("column_name")
    )


def column_stats(
    df: DataFrame,
    values: Mapping[str, Column],
    sketching: bool = False,
    **stats: Column
) -> DataFrame:
    """Return one row per ``column_name``, with ``n_rows`` and the named aggregates of its ``value``.

    ``sketching`` caps the number of tasks, for aggregates whose partial results are expensive to merge.
    """
    rows_df = df.select(
        array(*values.values()).alias("values"), lit(True).alias("is_row")
    )
    # An all-null row does not affect the aggregates, but makes every column appear even if the input is empty.
    null_df = df.sparkSession.range(1, numPartitions=1).select(
        array_repeat(lit(None), len(values)), lit(None)
    )
    padded_df = rows_df.union(null_df)
    if sketching:
        padded_df = padded_df.coalesce(4 * parallelism(df))
    stacked_df = padded_df.select(
        "is_row", posexplode("values").alias("column_index", "value")
    )
    aggregates = (aggregate.alias(name) for name, aggregate in stats.items())
    stats_df = stacked_df.groupBy("column_index").agg(
        count("is_row").alias("n_rows"), *aggregates
    )
    return stats_df.select(stacked_column_name(values), "n_rows", *stats)
