"""Read collections of large JSON files, where each file has its own keys and may be malformed.

The files are parsed as if they were one large table. An aggregation then finds each file's columns and first error,
and only that summary row is joined back to the file's records.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from splitframe.distributed.checkpoints import materialize
from splitframe.distributed.skew import lookup_join
from splitframe.sources.cell_types import TEXT
from splitframe.sources.file_sets import FilePredicate, read_files
from splitframe.sources.json_records import read_json_records
from splitframe.sources.json_tables import RECORD_ARRAY, VALUE_COLUMN
from splitframe.sources.positions import with_record_numbers
from splitframe.sources.storage import Location


def _summarize_json_files(records: DataFrame) -> DataFrame:
    """Return each file's ``layout``, its ``keys`` in first-seen order, and its first rejection ``reason``.

    ``is_keyless`` flags a non-empty array containing only empty objects, whose table holds their text in one column.
    """
    min_row_no = F.min(coalesce("row_no", lit(-1))).alias("row_no")
    headers = records.groupBy("file", "layout", "block", "reason", "header").agg(
        min_row_no
    )
    keys = (
        headers.select("*", posexplode_outer("header").alias("offset", "key"))
        .groupBy("file", "layout", "key")
        .agg(
            F.min(struct("block", "row_no", "offset")).alias("first_seen"),
            F.min(when(isnotnull("reason"), struct("block", "row_no", "reason"))).alias(
                "fault"
            ),
        )
    )
    ordered_keys = sort_array(
        collect_list(when(isnotnull("key"), struct("first_seen", "key")))
    )
    has_records = F.max("first_seen.row_no") >= 0
    return keys.groupBy("file", "layout").agg(
        ordered_keys["key"].alias("keys"),
        ((col("layout") == RECORD_ARRAY) & has_records & (count("key") == 0)).alias(
            "is_keyless"
        ),
        F.min("fault")["reason"].alias("reason"),
    )


def _align_to_file_keys(cells_col: str, keyless_value: str) -> Column:
    """Reorder a record's ``kinds`` or ``texts`` from its own key order to the file's key order."""
    reordered = transform(
        "keys",
        lambda key: get(cells_col, array_position("header", key).cast("int") - 1),
    )
    aligned = when(col("is_keyless"), lit([keyless_value])).when(
        col("header") == col("keys"), col(cells_col)
    )
    return aligned.otherwise(reordered)


def split_json_files(location: Location, chosen: FilePredicate) -> DataFrame | None:
    """Parse matching files into the ``splitframe.sources.records`` schema, keyed by ``file``; None if none match.

    Arrays of objects and JSON Lines files are read by multiple tasks, other documents by a single task. An error
    anywhere in a file rejects that whole file and no others. The reason describes the error but has no line number.
    """
    file_names = read_files(location, chosen).select(col("name").alias("file"))
    if file_names.isEmpty():
        return None
    records = read_json_records(location, chosen)
    is_readable = isnull("reason")
    reason = when(isnull("keys"), "no content").otherwise(col("reason"))
    summaries = materialize(
        file_names.join(_summarize_json_files(records), "file", "left").withColumn(
            "reason", reason
        )
    )

    numbered = with_record_numbers(records.dropna(subset="row_no")).select(
        "file", "row_no", "header", "kinds", "texts"
    )
    aligned_cells = {
        "kinds": _align_to_file_keys("kinds", TEXT),
        "texts": _align_to_file_keys("texts", "{}"),
    }
    data_rows = lookup_join(
        numbered, summaries.filter(is_readable), ["file"], "inner"
    ).withColumns(aligned_cells)
    header = when(col("is_keyless"), lit([VALUE_COLUMN])).otherwise(col("keys"))
    return data_rows.unionByName(
        summaries.withColumn("row_no", lit(0)), allowMissingColumns=True
    ).select(
        "file",
        "reason",
        when(is_readable, col("layout")).alias("layout"),
        when(is_readable, header).alias("header"),
        "row_no",
        lit(1).cast("bigint").alias("n_records"),
        "kinds",
        "texts",
    )
