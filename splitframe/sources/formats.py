"""Infer file formats from file names."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

from splitframe.errors import InputError
from splitframe.sources.storage import LEDGER_NAME, Location

CSV = "csv"
TSV = "tsv"
XLSX = "xlsx"
JSON = "json"
PARQUET = "parquet"

# Supported upload formats by extension (case-insensitive). Stored tables may also be Parquet.
UPLOAD_FORMATS = {"csv": CSV, "tsv": TSV, "txt": TSV, "xlsx": XLSX, "json": JSON}
TABLE_FORMATS = {**UPLOAD_FORMATS, "parquet": PARQUET}

SEPARATORS = {CSV: ",", TSV: "\t"}


def upload_format(file_name: Column) -> Column:
    """Return the format of an uploaded file, or null if it is not supported."""
    matches = (
        when(file_name.rlike(rf"(?i)\.{extension}\z"), file_format)
        for extension, file_format in UPLOAD_FORMATS.items()
    )
    return coalesce(*matches)


def infer_format_from_extension(location: Location) -> str | None:
    """Infer the format from a path's extension or, for a folder, from one of its data files.

    A table converted to a store keeps its original name, so a ledger takes precedence over the extension.
    """
    if location.is_folder() and (location / LEDGER_NAME).exists():
        return PARQUET
    _, dot, extension = location.name.lower().rpartition(".")
    if dot and extension in TABLE_FORMATS:
        return TABLE_FORMATS[extension]
    data_file = location.any_data_file()
    return (
        None
        if data_file in (None, location)
        else infer_format_from_extension(data_file)
    )


def table_format(location: Location) -> str:
    """Return the format of the table at a location, raising an error if it is missing or unsupported."""
    file_format = infer_format_from_extension(location.require())
    if file_format is None:
        raise InputError(
            f"{location.path} is none of the supported types {list(TABLE_FORMATS)}."
        )
    return file_format
