"""Read uploaded files, each of which is a table with its own schema and format."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    coalesce,
    col,
    lit,
    posexplode,
    transform,
    when,
)

from splitframe.functions.columns import with_columns_evaluated_once
from splitframe.functions.names import base_name_of, deduplicate_name_array
from splitframe.session import WHOLE_FILE_BYTES
from splitframe.sources.cell_types import type_despite
from splitframe.sources.csv_collections import parse_large_files
from splitframe.sources.decoding import decode_files, decode_mixed_files
from splitframe.sources.delimited import (
    as_records,
    parse_delimited_files,
    to_typed_records,
)
from splitframe.sources.file_sets import FilePredicate, read_collection, read_files
from splitframe.sources.formats import JSON, SEPARATORS, XLSX, upload_format
from splitframe.sources.json_collections import split_json_files
from splitframe.sources.storage import Location
from splitframe.sources.tables import DECODERS
from splitframe.sources.workbook_collections import (
    get_workbook_split_threshold,
    split_workbooks,
)

UPLOAD_ID = "upload_id"

_SPLITTABLE_FORMATS = (*SEPARATORS, JSON, XLSX)


def read_uploads(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read a directory or packed table of uploads as (upload_id, file_name, file_bytes)."""
    return read_collection(spark, path, UPLOAD_ID, "file_name", "file_bytes", packed)


def _filter_by_format(uploads: DataFrame, file_format: str) -> DataFrame:
    return uploads.filter(upload_format(col("file_name")) == file_format).select(
        UPLOAD_ID, "file_bytes"
    )


def parse_delimited_uploads(uploads: DataFrame, file_format: str) -> DataFrame:
    """Parse each upload in the given delimited format into its header, rows and rejection reason, if any."""
    return parse_delimited_files(
        _filter_by_format(uploads, file_format), "file_bytes", SEPARATORS[file_format]
    )


def extract_upload_records(uploads: DataFrame, file_format: str) -> DataFrame:
    """Extract records from uploads in the given format, using the ``splitframe.sources.records`` schema."""
    if file_format in SEPARATORS:
        return to_typed_records(
            parse_delimited_uploads(uploads, file_format), UPLOAD_ID
        )
    return decode_files(
        _filter_by_format(uploads, file_format),
        UPLOAD_ID,
        "file_bytes",
        DECODERS[file_format],
    )


def read_all_upload_records(uploads: DataFrame) -> DataFrame:
    """Like ``extract_upload_records``, but for all supported formats, with one scan for the JVM and one for Python."""
    file_format = col("file_format")
    raw_files = uploads.select(UPLOAD_ID, "file_name", "file_bytes")
    files = with_columns_evaluated_once(
        raw_files, file_format=upload_format(col("file_name"))
    )
    separators = {
        separator: file_format == name for name, separator in SEPARATORS.items()
    }
    parsed = parse_delimited_files(
        files.filter(file_format.isin(*SEPARATORS)), "file_bytes", separators
    )
    decoder_index = array_position(lit(list(DECODERS)), file_format) - 1
    decoded = decode_mixed_files(
        files.filter(decoder_index >= 0),
        UPLOAD_ID,
        "file_bytes",
        list(DECODERS.values()),
        decoder_index,
    )
    return to_typed_records(parsed, UPLOAD_ID).unionByName(decoded)


@dataclass(frozen=True)
class UploadSource:
    """A directory or packed table of uploads. Large files in a directory are split across tasks."""

    location: Location
    packed: bool = False

    def names(self) -> DataFrame:
        """Return the ID and file name of every upload."""
        return read_uploads(
            self.location.spark, self.location.path, self.packed
        ).select(UPLOAD_ID, "file_name")

    def records(self, file_format: str | None = None) -> DataFrame:
        """Return the records for ``file_format``, or for all formats if None. See ``extract_upload_records``."""
        unsplit_records = (
            extract_upload_records(self._whole(), file_format)
            if file_format
            else read_all_upload_records(self._whole())
        )
        formats = (
            []
            if self.packed
            else [name for name in _SPLITTABLE_FORMATS if file_format in (None, name)]
        )
        return reduce(
            DataFrame.unionByName,
            (df for df in map(self._split, formats) if df is not None),
            unsplit_records,
        )

    @cached_property
    def _workbook_limit(self) -> int:
        """The workbook split threshold, cached so each file is either split or read whole even if the cluster resizes."""
        return get_workbook_split_threshold(self.location)

    def _is_large(self, formats: Iterable[str]) -> FilePredicate:
        text_threshold = int(WHOLE_FILE_BYTES.in_session(self.location.spark))

        def predicate(name: Column, size: Column) -> Column:
            threshold = when(
                upload_format(name) == XLSX, self._workbook_limit
            ).otherwise(text_threshold)
            return (size > threshold) & coalesce(
                upload_format(name).isin(*formats), lit(False)
            )

        return predicate

    def _whole(self) -> DataFrame:
        if self.packed:
            return read_uploads(self.location.spark, self.location.path, packed=True)
        should_split = self._is_large(_SPLITTABLE_FORMATS)
        files = read_files(self.location, lambda name, size: ~should_split(name, size))
        return files.select("name", "name", "content").toDF(
            UPLOAD_ID, "file_name", "file_bytes"
        )

    def _split(self, file_format: str) -> DataFrame | None:
        should_split = self._is_large([file_format])
        if file_format not in SEPARATORS:
            records = (split_json_files if file_format == JSON else split_workbooks)(
                self.location, should_split
            )
            return (
                None
                if records is None
                else records.withColumnRenamed("file", UPLOAD_ID)
            )
        if (
            rows := parse_large_files(
                self.location, should_split, SEPARATORS[file_format], infer_types=True
            )
        ) is None:
            return None
        typed_rows = rows.withColumn("kinds", transform("misfits", type_despite))
        return as_records(typed_rows.withColumnRenamed("file", UPLOAD_ID), UPLOAD_ID)


def get_header_names(parsed_uploads: DataFrame) -> DataFrame:
    """Return one row per column of each readable parsed upload, with its raw, sanitized and deduplicated names."""
    with_base_names = with_columns_evaluated_once(
        parsed_uploads.filter(col("reason").isNull()),
        base=transform("header", base_name_of),
    )
    names = arrays_zip(
        "header", "base", deduplicate_name_array(col("base")).alias("safe")
    )
    return with_base_names.select(
        UPLOAD_ID, posexplode(names).alias("offset", "name")
    ).select(
        UPLOAD_ID,
        (col("offset") + 1).alias("column_no"),
        col("name.header").alias("raw_name"),
        col("name.base").alias("base_name"),
        col("name.safe").alias("safe_name"),
    )
