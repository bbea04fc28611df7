"""Read tables in any supported format and safely replace stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from splitframe.distributed.checkpoints import materialize_as_parquet
from splitframe.session import create_small_dataframe
from splitframe.sources.csv_tables import append_csv, read_csv, write_csv
from splitframe.sources.decoding import as_single_block, decode_files_sparse
from splitframe.sources.file_sets import read_files
from splitframe.sources.formats import JSON, PARQUET, SEPARATORS, XLSX, table_format
from splitframe.sources.json_records import read_json_records
from splitframe.sources.json_tables import decode_json
from splitframe.sources.partitioned import overwrite_partitioned
from splitframe.sources.positions import with_file_position
from splitframe.sources.records import build_typed_table
from splitframe.sources.rewriting import recover_rewrite
from splitframe.sources.storage import LEDGER_NAME, Location
from splitframe.sources.workbook_collections import (
    get_workbook_split_threshold,
    split_workbooks,
)
from splitframe.sources.workbooks import decode_numbered_workbook, decode_workbook

DECODERS = {JSON: decode_json, XLSX: decode_workbook}

_STAGING_SUFFIX = ".staged"


def _read_sheet_records(location: Location) -> DataFrame:
    threshold = get_workbook_split_threshold(location)
    small_files = read_files(
        location, lambda _name, size: size <= threshold
    ).withColumnRenamed("name", "file")
    small_records = decode_files_sparse(
        small_files, "content", decode_numbered_workbook
    )
    large_records = split_workbooks(
        location, lambda _name, size: size > threshold, is_sparse=True
    )
    return (
        small_records
        if large_records is None
        else small_records.unionByName(
            as_single_block(materialize_as_parquet(large_records))
        )
    )


def read_table(
    spark: SparkSession,
    path: str,
    position: str | None = None,
    infer_types: bool = True,
) -> DataFrame:
    """Read a file, or a directory of files in the same format, as one typed table.

    The extension determines the reader: CSV, tab-separated (.tsv, .txt), workbook (.xlsx), JSON or
    Parquet. Delimited files, Parquet, JSON Lines, large JSON arrays of objects and large workbooks are
    split across tasks; other files are parallelized per file. If ``position`` names a column that the
    table lacks, it is added as a 1-based row number in file order.
    """
    location = Location(spark, path)
    file_format = table_format(location)
    if file_format in SEPARATORS:
        return read_csv(spark, path, SEPARATORS[file_format], infer_types, position)
    if file_format == PARQUET:
        df = spark.read.parquet(path)
        return (
            df if position in (None, *df.columns) else with_file_position(df, position)
        )
    if file_format == JSON:
        return build_typed_table(read_json_records(location), position)
    return build_typed_table(
        _read_sheet_records(location),
        position,
        lambda numbered_name: numbered_name.partition(":")[2],
    )


def find_table(spark: SparkSession, folder: str, name: str) -> str:
    """Resolve a table's path in ``folder``, trying ``name.parquet`` and ``name.csv`` before falling back to ``name``."""
    base_location = Location(spark, folder) / name
    candidates = (
        base_location.with_suffix(".parquet"),
        base_location.with_suffix(".csv"),
    )
    return next(
        (candidate for candidate in candidates if candidate.exists()), base_location
    ).path


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an experiment table to be conformed to its schema, or return an empty DataFrame if it is missing.

    Delimited files are read as strings to preserve numeric-looking IDs and labels.
    """
    if Location(spark, path).any_data_file() is None:
        return create_small_dataframe(spark, [], schema)
    return read_table(spark, path, infer_types=False)


def recover_replacement(target: Location) -> None:
    """Complete an interrupted file rewrite, or a ``replace_table`` interrupted between its two renames."""
    recover_rewrite(target)
    staging = target.with_suffix(_STAGING_SUFFIX)
    if staging.is_complete() and not target.exists():
        staging.rename_to(target)


def _partition_folders(table: Location) -> list[str]:
    """Return the ``<column>=<value>`` partition directories in the path of one of the table's data files."""
    data_file = table.any_data_file() or table
    return [
        folder
        for folder in data_file.path.removeprefix(table.path.rstrip("/")).split("/")[
            :-1
        ]
        if "=" in folder
    ]


def _partition_columns(table: Location) -> list[str]:
    return [folder.partition("=")[0] for folder in _partition_folders(table)]


def append_table(df: DataFrame, path: str, file_format: str = PARQUET) -> None:
    """Append rows to a table directory with the same columns, creating it if needed."""
    if file_format == PARQUET:
        df.write.parquet(
            path,
            mode="append",
            partitionBy=_partition_columns(Location(df.sparkSession, path)),
        )
    else:
        append_csv(df, path, SEPARATORS[file_format])


def replace_table(
    df: DataFrame,
    path: str,
    file_format: str = PARQUET,
    partition_by: Sequence[str] = (),
) -> None:
    """Replace the entire table at ``path``, even if ``df`` is derived from it.

    Rows are written to a sibling staging directory, which is then renamed into place. The existing partitioning
    is preserved unless ``partition_by`` overrides it. An interruption at any point leaves a complete copy, which
    ``recover_replacement`` restores if needed. The previous table is moved aside rather than deleted. The file
    system must support atomic directory renames, as HDFS and local disks do.
    """
    target = Location(df.sparkSession, path)
    staging = target.with_suffix(_STAGING_SUFFIX)
    if file_format == PARQUET:
        partition_columns = list(partition_by) or _partition_columns(target)
        overwrite_partitioned(df, staging.path, partition_columns)
        if staging.any_data_file() is None and not partition_by:
            # An empty partitioned write produces no files, so write one to preserve the schema.
            empty_df = create_small_dataframe(
                df.sparkSession, [], df.drop(*partition_columns).schema
            )
            empty_df.write.parquet(
                "/".join([staging.path, *_partition_folders(target)]), mode="append"
            )
    else:
        write_csv(
            df,
            staging.path,
            SEPARATORS[file_format],
            timestampNTZFormat="yyyy-MM-dd HH:mm:ss",
        )
    if target.is_folder() and (target / LEDGER_NAME).exists():
        (target / LEDGER_NAME).copy_to(staging / LEDGER_NAME)
    target.set_aside()
    staging.rename_to(target)
