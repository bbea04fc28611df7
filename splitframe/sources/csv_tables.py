"""Readers and writers for a single delimited table of any size."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    coalesce,
    col,
    count,
    get,
    lit,
    nullif,
    posexplode_outer,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from splitframe.errors import InputError
from splitframe.functions.text import null_as_empty
from splitframe.operators.tidy import nullify_nans
from splitframe.sources.cell_types import SPARK_TYPES, TEXT, type_despite
from splitframe.sources.csv_records import summarize_csv_files, read_records
from splitframe.sources.file_sets import read_text_chunks
from splitframe.sources.storage import Location
from splitframe.vocabulary import MISSING_TEXT

# Use RFC 4180 quoting and microsecond timestamps, and preserve whitespace.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "nullValue": MISSING_TEXT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def write_csv(df: DataFrame, path: str, separator: str = ",", **options: str) -> int:
    """Overwrite ``path`` with a directory of UTF-8 CSV files with headers, and return the row count.

    Null and NaN are written as ``NA``, and an empty DataFrame still produces a header. All other values
    round-trip unchanged, except the literal string ``NA``.
    """
    Location(df.sparkSession, path).require_replaceable(df)
    observation = Observation()
    observed_df = nullify_nans(df).observe(observation, count("*").alias("rows"))
    writer = observed_df.write.options(
        **{**_DIALECT, **options}, sep=separator, lineSep="\n"
    )
    writer.mode("overwrite").csv(path)
    return observation.get["rows"]


def append_csv(df: DataFrame, path: str, separator: str = ",") -> None:
    """Append to a directory written by ``write_csv`` with the same columns, creating it if needed."""
    nullify_nans(df).write.options(**_DIALECT, sep=separator, lineSep="\n").csv(
        path, mode="append"
    )


def _validate_file_schemas(
    records_df: DataFrame, path: str, infer_types: bool
) -> list[tuple[str, str]]:
    """Return the column names and types shared by all files. Raise on a malformed file, as its rows are unreliable."""
    file_error = when(col("fault").isNotNull(), struct("file", "fault")).alias("faulty")
    header_signature = struct(
        sha2(to_json("header"), 256).alias("header"), "file"
    ).alias("headed")
    files_df = summarize_csv_files(records_df, infer_types).select(
        file_error, header_signature, arrays_zip("header", "misfits").alias("all")
    )
    cell_type = type_despite(bit_or("col.misfits")) if infer_types else lit(TEXT)
    columns = sorted(
        files_df.select("faulty", "headed", posexplode_outer("all"))
        .groupBy(coalesce("pos", lit(0)))
        .agg(
            F.min("faulty"),
            F.min("headed"),
            F.max("headed"),
            F.min("col.header"),
            cell_type,
        )
        .collect()
    )
    if not columns:
        raise InputError(f"Cannot read {path}: no header.")
    _, first_error, min_signature, max_signature, *_ = columns[0]
    if first_error:
        raise InputError(
            f"Cannot read {first_error.file} at {path}: {first_error.fault}."
        )
    if min_signature.header != max_signature.header:
        raise InputError(
            f"Cannot read {path}: {min_signature.file} and {max_signature.file} have different headers."
        )
    return [column[-2:] for column in columns]


def read_csv_with_schema(
    spark: SparkSession, path: str, schema: StructType, separator: str = ","
) -> DataFrame:
    """Read ``write_csv`` output with an explicit schema. A value that does not match the schema fails the job."""
    reader = spark.read.options(**_DIALECT, sep=separator, mode="FAILFAST")
    return reader.csv(path, schema, multiLine=True)


def read_csv(
    spark: SparkSession,
    path: str,
    separator: str = ",",
    infer_types: bool = True,
    position: str | None = None,
) -> DataFrame:
    """Read a delimited file, or a directory of files with the same header, keeping column names verbatim.

    ``NA`` is read as null, as are empty cells in non-string columns. Each column gets the narrowest of
    boolean, int, double and string that fits all of its cells; without ``infer_types``, all are strings.
    Invalid UTF-8, an unclosed quote or more cells than headers raises an ``InputError`` naming the
    file. Files of any size are split across tasks, even with quoted line breaks, and are parsed into
    cells only once.
    """
    location = Location(spark, path).require()
    records_df = read_records(location, separator)
    columns = _validate_file_schemas(records_df, path, infer_types)

    def parse_cell(offset: int, cell_type: str) -> Column:
        cell = get("cells", offset)
        if cell_type == TEXT:
            return nullif(null_as_empty(cell), lit(MISSING_TEXT))
        return nullif(cell, lit(MISSING_TEXT)).try_cast(SPARK_TYPES[cell_type])

    # This scan opens no files but keeps them listed as the DataFrame's inputs, so exports cannot overwrite them.
    empty_scan_df = read_text_chunks(location, lambda _, size: size < 0).select("file")
    data_df = records_df.filter("row_no > 1").unionByName(
        empty_scan_df, allowMissingColumns=True
    )
    needs_position = position not in (None, *(name for name, _ in columns))
    position_cols = (
        [(col("position") - col("file_no")).alias(position)] if needs_position else []
    )
    return data_df.select(
        *position_cols,
        *(
            parse_cell(offset, cell_type).alias(name)
            for offset, (name, cell_type) in enumerate(columns)
        ),
    )
