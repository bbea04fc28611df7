"""Batch jobs for uploaded files. Each file is processed independently, and a bad file never fails the job."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    isnull,
    lit,
    map_from_entries,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from splitframe.distributed.checkpoints import materialize
from splitframe.distributed.quantiles import group_quantiles, value_counts
from splitframe.distributed.skew import salted_join
from splitframe.functions.columns import with_columns_evaluated_once
from splitframe.functions.names import base_name_of, deduplicate_name_array
from splitframe.functions.text import empty_as_null, trimmed
from splitframe.operators.missing import MISSING_LABEL
from splitframe.sources.cell_types import BOOLEAN, NUMERIC_TYPES, TEXT
from splitframe.sources.csv_tables import write_csv
from splitframe.sources.decoding import limit_arrow_batch_size
from splitframe.sources.formats import CSV, upload_format
from splitframe.sources.records import (
    cells,
    data_rows,
    file_rows,
    expand_record_runs,
    rejected_files,
)
from splitframe.sources.storage import Location
from splitframe.sources.text_files import write_text_files
from splitframe.sources.uploads import UPLOAD_ID, UploadSource
from splitframe.vocabulary import MISSING_TEXT


def _build_file_report(uploads: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per upload with its format, status, and either its dimensions or the rejection reason."""
    is_loaded = F.max("reason").isNull()
    n_missing = when(
        col("row_no") > 0, size(F.filter("texts", isnull)) * col("n_records")
    ).otherwise(0)
    file_stats = records.groupBy(UPLOAD_ID).agg(
        when(is_loaded, "loaded").otherwise("rejected").alias("status"),
        when(is_loaded, F.max("row_no")).alias("n_rows"),
        when(is_loaded, F.max(size("header")).cast("bigint")).alias("n_columns"),
        when(is_loaded, F.sum(n_missing)).alias("n_missing"),
        F.max("reason").alias("reason"),
    )
    file_metadata = uploads.select(
        UPLOAD_ID, "file_name", upload_format(col("file_name")).alias("file_format")
    )
    is_unsupported = col("file_format").isNull()
    return file_metadata.join(file_stats, UPLOAD_ID, "left").withColumns(
        {
            "status": when(is_unsupported, "unsupported").otherwise(col("status")),
            "reason": when(is_unsupported, "unsupported file type").otherwise(
                col("reason")
            ),
        }
    )


@dataclass(frozen=True)
class IngestedUploads:
    """The stored cells of the loaded uploads, and the status of every upload."""

    cells: DataFrame
    files: DataFrame

    def report(self) -> dict[str, object]:
        return dict(sorted(self.files.groupBy("status").count().collect()))


def ingest_uploads(
    spark: SparkSession, input_path: str, output_dir: str, packed: bool = False
) -> IngestedUploads:
    """Load uploads of any supported type, decoding each once.

    Overwrites ``cells``, a Parquet table of every loaded file's cells, and ``files``, a CSV report
    that gives the reason for each rejected or unsupported file.
    """
    uploads = UploadSource(Location(spark, input_path).require(), packed)
    with limit_arrow_batch_size(spark):
        records = materialize(uploads.records())
    file_report = materialize(_build_file_report(uploads.names(), records))
    result = IngestedUploads(cells(expand_record_runs(records), UPLOAD_ID), file_report)
    Location(spark, f"{output_dir}/cells").require_replaceable(result.cells)
    result.cells.write.parquet(f"{output_dir}/cells", mode="overwrite")
    write_csv(result.files, f"{output_dir}/files")
    return result


def _format_number(value: Column) -> Column:
    """Format a number as a canonical string, normalizing negative zero and dropping a trailing ``.0``."""
    return regexp_replace((value + 0.0).cast("string"), r"\.0\z", "")


def _canonicalize_cell(kind: Column, text: Column) -> Column:
    """Normalize a cell so that equal values have the same string representation."""
    return (
        when(kind == TEXT, trimmed(text))
        .when(kind == BOOLEAN, text.try_cast("boolean").cast("string"))
        .otherwise(_format_number(text.try_cast("double")))
    )


def _column_medians(records: DataFrame) -> DataFrame:
    """Return a map from column number to median for the numeric columns of each upload."""
    keys = [UPLOAD_ID, "column_no"]
    counts = value_counts(cells(records, UPLOAD_ID), keys, col("number_value"))
    entries = collect_list(struct("column_no", _format_number(col("median"))))
    medians = group_quantiles(counts, keys, {"median": 0.5})
    return medians.groupBy(UPLOAD_ID).agg(map_from_entries(entries).alias("medians"))


def clean_records(records: DataFrame) -> DataFrame:
    """Clean the records of delimited uploads using each file's own column types and statistics.

    Trims text, deduplicates rows, and imputes missing numbers with the column median and missing
    text with the label ``Missing``. All files share the same few aggregations, so even a large file
    is distributed across the cluster.
    """
    canonical = data_rows(records).withColumn(
        "texts", zip_with("kinds", "texts", _canonicalize_cell)
    )
    grouped = canonical.groupBy(UPLOAD_ID, "header", "n_records", "kinds", "texts")
    deduplicated = materialize(grouped.agg(F.min("row_no").alias("row_no")))

    def impute_cell(text: Column, index: Column) -> Column:
        kind = get("kinds", index)
        fill_value = when(kind.isin(*NUMERIC_TYPES), col("medians")[index + 1]).when(
            kind == TEXT, MISSING_LABEL
        )
        return coalesce(empty_as_null(text), fill_value)

    with_medians = salted_join(deduplicated, _column_medians(deduplicated), [UPLOAD_ID])
    return with_medians.withColumn("texts", transform("texts", impute_cell)).drop(
        "medians"
    )


def _write_one_csv_per_upload(
    records: DataFrame, cleaned: DataFrame, path: str
) -> None:
    """Write ``<upload_id>.cleaned.csv``. Schemas differ between files, so the CSV lines are built manually."""

    def format_csv_cell(kind: Column, text: Column) -> Column:
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return (
            when(text.isNull(), MISSING_TEXT).when(kind == TEXT, quoted).otherwise(text)
        )

    valid_files = file_rows(records).filter(col("reason").isNull())
    headers = with_columns_evaluated_once(
        valid_files, base=transform("header", base_name_of)
    ).select(UPLOAD_ID, "row_no", deduplicate_name_array(col("base")).alias("line"))
    body = cleaned.select(
        UPLOAD_ID, "row_no", zip_with("kinds", "texts", format_csv_cell).alias("line")
    )
    file_name = concat(col(UPLOAD_ID).cast("string"), lit(".cleaned.csv"))
    write_text_files(
        headers.union(body), path, file_name, col("row_no"), array_join("line", ",")
    )


@dataclass(frozen=True)
class PreparedUploads:
    """The cleaned cells of the CSV uploads, and the uploads that could not be read."""

    cells: DataFrame
    rejected: DataFrame

    def report(self) -> dict[str, object]:
        return {"cells": self.cells.count(), "rejected_files": self.rejected.count()}


def prepare_uploads(
    spark: SparkSession, input_path: str, output_dir: str, packed: bool = False
) -> PreparedUploads:
    """Clean each CSV upload independently and export it with standardized column names.

    Each upload overwrites its own previous export in ``cleaned``; unreadable files are listed in ``rejected``.
    """
    records = materialize(
        UploadSource(Location(spark, input_path).require(), packed).records(CSV)
    )
    cleaned = materialize(clean_records(records))
    rejected = rejected_files(records, UPLOAD_ID)
    _write_one_csv_per_upload(records, cleaned, f"{output_dir}/cleaned")
    write_csv(rejected, f"{output_dir}/rejected")
    return PreparedUploads(cells(cleaned, UPLOAD_ID), rejected)
