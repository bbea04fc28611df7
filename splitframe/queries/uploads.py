"""Queries for reading, ingesting and cleaning uploaded files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from splitframe.distributed.checkpoints import materialize, new_scratch_path
from splitframe.plans import uploads
from splitframe.queries.inputs import table_path
from splitframe.sources.decoding import limit_arrow_batch_size
from splitframe.sources.formats import CSV, JSON, TSV, XLSX
from splitframe.sources.json_tables import JSON_LINES, RECORD_ARRAY
from splitframe.sources.records import cells, expand_record_runs
from splitframe.sources.uploads import (
    UPLOAD_ID,
    get_header_names,
    read_uploads,
    parse_delimited_uploads,
    extract_upload_records,
)

_CELL_KEY_COLUMNS = (UPLOAD_ID, "row_no", "column_no")


def _load_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_uploads(spark, table_path(data_dir, "upload_files"), packed=True)


def _load_upload_records(
    spark: SparkSession, data_dir: str, file_format: str
) -> DataFrame:
    return extract_upload_records(_load_uploads(spark, data_dir), file_format)


def _select_text_cells(records_df: DataFrame) -> DataFrame:
    column_type = col("cell_type").alias("column_type")
    return cells(records_df, UPLOAD_ID).select(
        *_CELL_KEY_COLUMNS, "column_name", column_type, "cell"
    )


def _select_typed_cells(records_df: DataFrame) -> DataFrame:
    return cells(records_df, UPLOAD_ID).select(
        *_CELL_KEY_COLUMNS, "column_name", "number_value", "text_value"
    )


def read_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of CSV uploads, with their headers and inferred column types."""
    return _select_text_cells(_load_upload_records(spark, data_dir, CSV))


def read_tsv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of TSV uploads, with their headers and inferred column types."""
    return _select_text_cells(_load_upload_records(spark, data_dir, TSV))


def read_xlsx_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of the first sheet in each uploaded workbook."""
    with limit_arrow_batch_size(spark):
        records_df = materialize(_load_upload_records(spark, data_dir, XLSX))
    return _select_typed_cells(expand_record_runs(records_df))


def read_ndjson_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of newline-delimited JSON uploads."""
    return _select_typed_cells(
        _load_upload_records(spark, data_dir, JSON).filter(col("layout") == JSON_LINES)
    )


def read_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of uploads containing a JSON array of objects."""
    return _select_typed_cells(
        _load_upload_records(spark, data_dir, JSON).filter(
            col("layout") == RECORD_ARRAY
        )
    )


def find_json_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of the table detected in each upload containing a single JSON value of any structure."""
    return _select_typed_cells(
        _load_upload_records(spark, data_dir, JSON).filter(col("layout") != JSON_LINES)
    )


def standardize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sanitized column name for each header in the CSV uploads."""
    return get_header_names(
        parse_delimited_uploads(_load_uploads(spark, data_dir), CSV)
    )


def ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cells of all uploads and return each upload's format, status and size."""
    source_path = table_path(data_dir, "upload_files")
    output_path = new_scratch_path(spark, "ingested")
    return uploads.ingest_uploads(
        spark, source_path, output_path, packed=True
    ).files.drop("file_name", "reason")


def prepare_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and export every CSV upload and return the cleaned cells."""
    source_path = table_path(data_dir, "upload_files")
    output_path = new_scratch_path(spark, "prepared")
    cleaned_df = uploads.prepare_uploads(
        spark, source_path, output_path, packed=True
    ).cells
    return cleaned_df.select(*_CELL_KEY_COLUMNS, "number_value", "text_value")
