"""Copy-on-write deletes for Parquet tables that rewrite only the affected files.

Retained rows are written to a staging directory next to the table, followed by a manifest of the files they replace.
Only then are the new files moved in and the old ones out. A failure before the manifest is complete leaves the table
unchanged; after that, ``recover_rewrite`` replays the moves. Retained rows are never missing from the table.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list

from splitframe.distributed.skew import lookup_join
from splitframe.session import overridden, create_small_dataframe
from splitframe.sources.file_sets import relative_name
from splitframe.sources.partitioned import overwrite_partitioned
from splitframe.sources.storage import Location

_PATCH_SUFFIX = ".patch"
_FILE_COLUMN = "__file"
# Partition values must round-trip unchanged, so that partition 007 is not rewritten as 7.
_NO_PARTITION_INFERENCE_CONF = {
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false"
}


def recover_rewrite(table: Location) -> None:
    """Complete any pending file moves from ``keep_matching_rows``, such as after an interrupted commit."""
    staging_dir = table.with_suffix(_PATCH_SUFFIX)
    manifest = (staging_dir / "outdated.json").read_text() or ""
    if not manifest.endswith("\n"):
        return
    for name in list((staging_dir / "new").data_files()):
        (staging_dir / "new" / name).move_to(table / name)
    for name in json.loads(manifest):
        if (table / name).exists():
            (table / name).move_to(staging_dir / "old" / name)
    staging_dir.rename_to(table.spare_neighbour())


def keep_matching_rows(
    table: Location,
    retained_keys_df: DataFrame,
    join_keys: Sequence[str],
    on_removal: Callable[[DataFrame], None] | None = None,
) -> int:
    """Delete rows whose ``join_keys`` are not in ``retained_keys_df`` and return the number of affected files.

    One scan of the key columns finds the affected files. Other files are untouched, and nothing is written if no
    file is affected. ``on_removal`` receives the rows before they are deleted. Replaced files are kept as a backup.
    """
    spark = table.spark
    recover_rewrite(table)
    keys_with_file = spark.read.parquet(table.path).select(
        *join_keys, col("_metadata.file_path").alias(_FILE_COLUMN)
    )
    affected_files_df = (
        lookup_join(keys_with_file, retained_keys_df, join_keys, "left_anti")
        .select(_FILE_COLUMN)
        .distinct()
    )
    outdated_files = affected_files_df.agg(
        collect_list(relative_name(table, col(_FILE_COLUMN)))
    ).first()[0]
    if not outdated_files:
        return 0

    with overridden(spark, _NO_PARTITION_INFERENCE_CONF):
        reader = spark.read.options(basePath=table.path, mergeSchema=True)
        affected_df = reader.parquet(
            *((table / name).pattern for name in outdated_files)
        )
    if on_removal:
        on_removal(lookup_join(affected_df, retained_keys_df, join_keys, "left_anti"))

    staging_dir = table.with_suffix(_PATCH_SUFFIX)
    partition_dirs = outdated_files[0].split("/")[:-1]
    partition_columns = [directory.partition("=")[0] for directory in partition_dirs]
    overwrite_partitioned(
        lookup_join(affected_df, retained_keys_df, join_keys, "left_semi"),
        (staging_dir / "new").path,
        partition_columns,
    )
    if (staging_dir / "new").any_data_file() is None:
        # An empty partitioned write produces no files, and the table may have no other file to preserve its schema.
        empty_df = create_small_dataframe(
            spark, [], affected_df.drop(*partition_columns).schema
        )
        empty_df.write.parquet("/".join([staging_dir.path, "new", *partition_dirs]))
    (staging_dir / "outdated.json").write_text(json.dumps(outdated_files) + "\n")
    recover_rewrite(table)
    return len(outdated_files)
