"""Common schema for decoded files: one row per record, regardless of source format or columns.

<key>      file identifier
reason     why the file is unreadable; null if it is readable
layout     layout of the table within the file
header     the file's column names
row_no     1-based record number; every file also has a row 0 with no cells
n_records  1, or the length of a run of empty records ending at ``row_no``
kinds      type of each cell
texts      string value of each cell; null if missing
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    isnotnull,
    least,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    struct,
    when,
)

from splitframe.errors import InputError
from splitframe.session import parallelism
from splitframe.sources.cell_types import (
    DOUBLE,
    INTEGER,
    NUMERIC_TYPES,
    SPARK_TYPES,
    TEXT,
)
from splitframe.sources.positions import with_record_numbers

# Longer runs of empty records are split into chunks of this size and distributed across tasks.
_RUN_CHUNK_SIZE = 256


def file_rows(records: DataFrame) -> DataFrame:
    """Return the metadata row (row 0) of each file, including empty and rejected files."""
    return records.filter(col("row_no") == 0)


def data_rows(records: DataFrame) -> DataFrame:
    """Return the rows that contain cell data."""
    return records.filter(col("row_no") > 0)


def rejected_files(files: DataFrame, *id_columns: str) -> DataFrame:
    """Return the split or decoded files that are unreadable, with their rejection reasons."""
    return files.filter(col("reason").isNotNull()).select(*id_columns, "reason")


def _split_runs(records: DataFrame, chunk_size: int = 1) -> DataFrame:
    """Split each run into chunks of at most ``chunk_size`` records."""
    run_start = col("row_no") - col("n_records") + 1
    chunk_ends = explode(sequence("row_no", "first", lit(-chunk_size)))
    chunks = records.withColumn("first", run_start).withColumn("row_no", chunk_ends)
    return chunks.withColumn(
        "n_records", least(col("row_no") - col("first") + 1, lit(chunk_size))
    ).drop("first")


def expand_record_runs(materialized_df: DataFrame) -> DataFrame:
    """Expand the decoders' run-length encoded empty records, repartitioning long runs to avoid skew."""
    is_long = col("n_records") > _RUN_CHUNK_SIZE
    long_run_chunks = _split_runs(
        materialized_df.filter(is_long), _RUN_CHUNK_SIZE
    ).repartition(parallelism(materialized_df), "row_no", materialized_df.columns[0])
    return _split_runs(materialized_df.filter(~is_long).union(long_run_chunks))


def cells(records: DataFrame, key_column: str) -> DataFrame:
    """Explode records into one row per cell, with its raw ``cell`` text, ``cell_type`` and numeric or text value."""
    zipped = arrays_zip("header", "kinds", "texts")
    exploded = _split_runs(data_rows(records)).select(
        key_column, "row_no", posexplode(zipped).alias("offset", "item")
    )
    text = col("item.texts")
    is_number = col("item.kinds").isin(*NUMERIC_TYPES)
    return exploded.select(
        key_column,
        "row_no",
        (col("offset") + 1).alias("column_no"),
        col("item.header").alias("column_name"),
        col("item.kinds").alias("cell_type"),
        text.alias("cell"),
        when(is_number, text.try_cast("double")).alias("number_value"),
        when(~is_number, text).alias("text_value"),
    )


def _common_type(cell_types: set[str]) -> str:
    if cell_types == {INTEGER, DOUBLE}:
        return DOUBLE
    return next(iter(cell_types)) if len(cell_types) == 1 else TEXT


def _infer_column_types(records: DataFrame) -> dict[str, str]:
    """Infer Spark column types in one scan, in first-seen order. Raise ``InputError`` if a file is unreadable."""
    position_columns = ["file", "block", "row_no"]
    min_row_no = F.min(coalesce("row_no", lit(-1))).alias("row_no")
    record_schemas = records.groupBy("reason", "header", "kinds", "file", "block").agg(
        min_row_no
    )
    fields = record_schemas.select(
        "reason", *position_columns, posexplode_outer(arrays_zip("header", "kinds"))
    )
    column_stats = (
        fields.groupBy("col.header")
        .agg(
            F.min(struct(*position_columns, "pos")).alias("first_seen"),
            collect_set("col.kinds").alias("kinds"),
            F.min(when(isnotnull("reason"), struct(*position_columns, "reason"))).alias(
                "fault"
            ),
        )
        .collect()
    )
    for error in filter(None, (stats.fault for stats in column_stats)):
        raise InputError(f"Cannot read {error.file}: {error.reason}.")
    ordered_stats = sorted(
        (stats for stats in column_stats if stats.header is not None),
        key=lambda stats: stats.first_seen,
    )
    return {
        stats.header: (
            SPARK_TYPES[_common_type(set(stats.kinds))] if stats.kinds else "void"
        )
        for stats in ordered_stats
    }


def build_typed_table(
    records: DataFrame,
    position_column: str | None = None,
    get_column_name: Callable[[str], str] = str,
) -> DataFrame:
    """Combine similar files into one typed table whose columns are the union of their headers.

    ``records`` must be materialized and valid input for ``with_record_numbers``. Each record's ``header`` lists
    only the cells present, as unique keys that ``get_column_name`` maps to column names. A row with a null
    ``row_no`` is metadata, and may carry its file's full header or rejection ``reason``.

    Columns with incompatible types or no values become strings. Any unreadable file fails the read,
    since a partial table could be mistaken for a complete one.
    """
    column_types = _infer_column_types(records)
    names = list(map(get_column_name, column_types))
    rows = records.dropna(subset="row_no")
    values = {
        f"value_{index}": get(
            "texts", array_position("header", key).cast("int") - 1
        ).try_cast(spark_type)
        for index, (key, spark_type) in enumerate(column_types.items())
        if spark_type != "void"
    }
    select_exprs = [
        f"value_{index}" if f"value_{index}" in values else "string(null)"
        for index in range(len(names))
    ]
    if position_column in (None, *names):
        return rows.withColumns(values).selectExpr(*select_exprs).toDF(*names)
    return (
        with_record_numbers(rows)
        .withColumns(values)
        .selectExpr("position", *select_exprs)
        .toDF(position_column, *names)
    )
