"""Helpers for reading documents from a DataFrame and passing extra columns through an operator."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    when,
    xxhash64,
)

from splitframe.errors import InputError
from splitframe.functions.columns import column, require_columns
from splitframe.session import parallelism


def require_positive(**options: float) -> None:
    """Raise ``InputError`` if any option is not positive."""
    for name, value in options.items():
        if not value > 0:
            raise InputError(f"{name} must be positive, not {value}.")


def clean_text(col_name: str) -> Column:
    """Cast a column to valid UTF-8 text, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def select_texts(
    docs: DataFrame, *extra_cols: Column | str, key: str = "doc_id"
) -> DataFrame:
    """Select the ID, the cleaned non-null text and ``extra_cols``, dropping rows with a null ID."""
    require_columns(docs, [key, "text"])
    valid_docs = docs.filter(col(key).isNotNull())
    return valid_docs.select(
        col(key).cast("bigint").alias(key),
        clean_text("text").alias("text"),
        *extra_cols,
    )


def pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Apply ``select_texts``, packing the rest of each row into a ``carried`` struct to avoid name collisions."""
    fields = (
        col("text").isNull() if name == "text" else column(name)
        for name in docs.columns
    )
    return select_texts(
        docs,
        struct(*(field.alias(f"c{index}") for index, field in enumerate(fields))).alias(
            "carried"
        ),
    )


def unpack_extra_columns(col_names: Sequence[str]) -> list[Column]:
    """Restore the columns packed by ``pack_extra_columns``, using the current ``text`` unless the original was null."""
    fields = (col("carried")[f"c{index}"] for index in range(len(col_names)))
    return [
        (when(~field, col("text")) if name == "text" else field).alias(name)
        for name, field in zip(col_names, fields)
    ]


def spread(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Repartition a scan by ``key`` if it has too few partitions to keep the cores busy. Large scans are not shuffled."""
    if df.rdd.getNumPartitions() * 2 > df.sparkSession.sparkContext.defaultParallelism:
        return df
    return df.repartition(parallelism(df), key)


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by lowest hash of the unique ``key``, so the result is independent of partitioning."""
    normalized_hash = pmod(xxhash64(key), lit(2**53)) / 2**53
    candidates = df.filter(normalized_hash < (2 * max_rows + 100) / max(df.count(), 1))
    return candidates.orderBy(normalized_hash, key).limit(max_rows)


def never_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that grows with the corpus, so small test runs use the production plan."""
    return df.hint("merge")
