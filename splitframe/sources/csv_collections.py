"""Parsing for collections of CSV files of any size, each with its own header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, when

from splitframe.distributed.checkpoints import materialize
from splitframe.distributed.skew import lookup_join
from splitframe.session import WHOLE_FILE_BYTES
from splitframe.sources.csv_records import summarize_csv_files, read_records
from splitframe.sources.delimited import parse_delimited_files
from splitframe.sources.file_sets import FilePredicate, read_collection, read_files
from splitframe.sources.storage import Location


def _parse_whole_files(files_df: DataFrame, content_col: str) -> DataFrame:
    return parse_delimited_files(files_df, content_col).withColumn(
        "rows_before", lit(0).cast("bigint")
    )


def parse_large_files(
    location: Location,
    file_filter: FilePredicate,
    separator: str = ",",
    infer_types: bool = False,
) -> DataFrame | None:
    """Parse the files matching ``file_filter``, splitting each across tasks. Return None if no file matches.

    Every ``file`` has a row with ``row_no`` 0. Valid files also have one row per record, containing its ``cells``.
    All rows include the file's ``header``, per-column type mismatch masks (``misfits``) and any rejection ``reason``.
    """
    file_names_df = read_files(location, file_filter).select(col("name").alias("file"))
    if file_names_df.isEmpty():
        return None
    records_df = read_records(location, separator, file_filter)
    summaries_df = file_names_df.join(
        summarize_csv_files(records_df, infer_types), "file", "left"
    )
    reason = when(col("header").isNull(), "no header").otherwise(col("fault"))
    files_df = materialize(
        summaries_df.select("file", "header", "misfits", reason.alias("reason"))
    )

    data_df = records_df.filter("row_no > 1").select(
        "file", (col("row_no") - 1).alias("row_no"), "cells"
    )
    valid_df = lookup_join(
        data_df, files_df.filter(col("reason").isNull()), ["file"], "inner"
    )
    return valid_df.unionByName(
        files_df.withColumn("row_no", lit(0)), allowMissingColumns=True
    )


def parse_csv_collection(
    spark: SparkSession, path: str, key_col: str, name_col: str, packed: bool
) -> DataFrame:
    """Parse a directory, or a packed table with a ``csv_text`` column, into the ``parse_delimited_files`` format.

    A small file produces one row. A large file in a directory is split across tasks and produces multiple rows,
    each with ``rows_before`` set to the number of preceding records in the file.
    """
    if packed:
        return _parse_whole_files(
            read_collection(spark, path, key_col, name_col, "csv_text", packed),
            "csv_text",
        )
    location = Location(spark, path).require()
    max_bytes = int(WHOLE_FILE_BYTES.in_session(spark))
    small_files_df = read_files(
        location, lambda _, size: size <= max_bytes
    ).withColumnRenamed("name", "file")
    parsed_df = _parse_whole_files(small_files_df, "content")
    if (
        large_files_df := parse_large_files(location, lambda _, size: size > max_bytes)
    ) is not None:
        rows = when(col("row_no") > 0, array("cells")).alias("rows")
        chunks_df = large_files_df.select(
            "file", "header", "reason", rows, (col("row_no") - 1).alias("rows_before")
        )
        parsed_df = parsed_df.unionByName(chunks_df)
    return parsed_df.withColumns({key_col: col("file"), name_col: col("file")}).drop(
        "file"
    )
