"""Backfill legacy CSV files into the current schemas."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from splitframe import schemas
from splitframe.errors import require_choice
from splitframe.functions.labels import source_from_path
from splitframe.operators import conform
from splitframe.sources.csv_collections import parse_csv_collection
from splitframe.sources.csv_tables import write_csv
from splitframe.sources.delimited import extract_named_records
from splitframe.sources.formats import PARQUET, infer_format_from_extension
from splitframe.sources.records import rejected_files
from splitframe.sources.source_store import has_delivery_partitions
from splitframe.sources.storage import Location
from splitframe.sources.tables import recover_replacement, read_table, replace_table

EVENT_LOG = "event_log"
SESSION_SUMMARY = "session_summary"
MANIFEST = "manifest"

CURRENT_COLUMNS = {
    EVENT_LOG: [name for name in schemas.EVENT_LOG.names if name != "log_seq"],
    SESSION_SUMMARY: schemas.SESSION_SUMMARY.names,
    MANIFEST: schemas.MANIFEST.names,
}


@dataclass(frozen=True)
class MigrationResult:
    """The target table, the action taken (created, rewritten or kept), and the rejected files."""

    table: DataFrame
    action: str
    rejected: DataFrame

    def report(self) -> dict[str, object]:
        return {
            "action": self.action,
            "rows": self.table.count(),
            "rejected_files": self.rejected.count(),
        }


def _conform_to_schema(
    df: DataFrame, kind: str, file_path: Column, extra_sources: Sequence[str]
) -> DataFrame:
    """Conform ``df`` to the current schema for ``kind``, inferring missing source tags from the file name."""
    lineage_columns = [
        name for name in schemas.LEGACY_LINEAGE_COLUMNS if name in df.columns
    ]
    if kind == MANIFEST:
        return conform.conform_manifest(df, lineage_columns)
    if kind == SESSION_SUMMARY:
        return conform.conform_session_summary(
            df, source_from_path(file_path), lineage_columns, extra_sources
        )
    event_log = conform.conform_event_log(
        df, source_from_path(file_path), lineage_columns, extra_sources
    )
    return event_log if "log_seq" in df.columns else event_log.drop("log_seq")


def _parse_legacy_rows(
    parsed_files: DataFrame, kind: str, extra_sources: Sequence[str]
) -> DataFrame:
    headers = {name: [name] for name in CURRENT_COLUMNS[kind]}
    if kind == EVENT_LOG:
        headers["logged_at"] = [conform.CSV_TIME_COLUMN]
    return _conform_to_schema(
        extract_named_records(parsed_files, headers),
        kind,
        col("file_path"),
        extra_sources,
    )


def migrate_legacy_files(
    spark: SparkSession,
    kind: str,
    input_path: str,
    target_path: str,
    packed: bool = False,
    extra_sources: Sequence[str] = (),
) -> MigrationResult:
    """Backfill legacy files of one kind, from a directory or packed table, into the current schema.

    If the target does not exist, it is created and unreadable files are listed with reasons in
    ``<target>.rejected``. An existing target is rewritten from its own rows only if its schema is
    outdated, so never after an append. The target is written atomically, and the legacy files are
    not modified.
    """
    require_choice("table kind", kind, CURRENT_COLUMNS)
    files = parse_csv_collection(spark, input_path, "legacy_id", "file_path", packed)
    if "table_kind" in files.columns:
        files = files.filter(col("table_kind") == kind)
    parsed_files = files.select(
        "legacy_id", "file_path", "header", "rows", "rows_before", "reason"
    )
    rejected = rejected_files(parsed_files, "legacy_id", "file_path")

    target = Location(spark, target_path)
    recover_replacement(target)
    if target.any_data_file() is None:
        write_csv(rejected, target.with_suffix(".rejected").path)
        migrated_df = _parse_legacy_rows(parsed_files, kind, extra_sources)
        action = "created"
    else:
        existing_df = read_table(spark, target_path, infer_types=False)
        if (
            has_delivery_partitions(target)
            or existing_df.drop(*schemas.LEGACY_LINEAGE_COLUMNS, "log_seq").columns
            == CURRENT_COLUMNS[kind]
        ):
            return MigrationResult(existing_df, "kept", rejected)
        migrated_df = _conform_to_schema(
            existing_df, kind, lit(target.name), extra_sources
        )
        action = "rewritten"
    replace_table(
        migrated_df, target_path, infer_format_from_extension(target) or PARQUET
    )
    return MigrationResult(
        read_table(spark, target_path, infer_types=False), action, rejected
    )
