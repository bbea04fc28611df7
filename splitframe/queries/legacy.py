"""Backfill queries for files written by older versions."""

from pyspark.sql import DataFrame, SparkSession

from splitframe.distributed.checkpoints import new_scratch_path
from splitframe.plans import migration
from splitframe.queries.inputs import table_path


def _run_migration(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    source_path = table_path(data_dir, "legacy_files")
    output_path = new_scratch_path(spark, kind)
    return migration.migrate_legacy_files(
        spark, kind, source_path, output_path, packed=True
    ).table


def migrate_legacy_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate legacy event logs to the current schema."""
    return _run_migration(spark, data_dir, migration.EVENT_LOG)


def migrate_legacy_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate legacy and manually edited session summaries to the current schema."""
    return _run_migration(spark, data_dir, migration.SESSION_SUMMARY)


def migrate_legacy_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate legacy manifests to the current schema."""
    return _run_migration(spark, data_dir, migration.MANIFEST)
