"""Hot key detection and skew-resistant joins."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegralType

from splitframe.functions.columns import column, columns_of_type, text_columns
from splitframe.functions.logic import all_of, any_of
from splitframe.session import (
    BROADCAST_BYTES,
    MIN_HOT_ROWS,
    PROBE_FRACTION,
    parallelism,
)

_SALT_COL = "__salt"
_ROW_BYTES = 32
_FIELD_BYTES = 16


def probe(df: DataFrame) -> DataFrame:
    """Sample rows for job planning. The job itself always reads every row."""
    return df.sample(PROBE_FRACTION.of(df), seed=0)


@dataclass(frozen=True)
class HotKeys:
    """Expressions over a table's key columns: whether the key is hot, and its number of salt buckets."""

    is_hot: Column
    pieces: Column


def find_hot_keys(sample_df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Detect hot keys in a sample taken by ``probe``. Return None if there are none.

    A key is hot if it accounts for at least half the average rows per task, so the number of hot
    keys is at most twice the number of tasks. The result is an estimate, which is safe because
    callers produce the same output regardless of which keys they treat as hot.
    """
    num_tasks = parallelism(sample_df)
    key_hash = xxhash64(*map(column, keys))
    counts_df = sample_df.rollup(key_hash.alias("key")).agg(F.count("*").alias("seen"))
    frequent_df = counts_df.filter(
        col("seen") >= MIN_HOT_ROWS.of(sample_df) * PROBE_FRACTION.of(sample_df)
    )
    key_counts = dict(frequent_df.orderBy(desc("seen")).take(2 * num_tasks + 1))
    total = key_counts.pop(None, 0)

    # Bucket counts scale with key frequency, in powers of two so that a few set lookups classify every row.
    keys_by_bucket_count = defaultdict(list)
    for key, count in key_counts.items():
        task_load = count / total * num_tasks
        if task_load >= 0.5:
            keys_by_bucket_count[2 ** math.ceil(math.log2(8 * task_load))].append(key)
    if not keys_by_bucket_count:
        return None
    tiers = {
        num_buckets: key_hash.isin(hashes)
        for num_buckets, hashes in keys_by_bucket_count.items()
    }
    return HotKeys(
        any_of(tiers.values()),
        coalesce(*(when(tier, n) for n, tier in tiers.items()), lit(1)),
    )


def _join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool,
) -> DataFrame:
    key_aliases = {key: f"__key_{index}" for index, key in enumerate(keys)}
    conditions = (
        column(key).eqNullSafe(col(alias)) if null_safe else column(key) == col(alias)
        for key, alias in key_aliases.items()
    )
    joined_df = fact_df.join(
        lookup_df.withColumnsRenamed(key_aliases), all_of(conditions), how
    )
    return joined_df.drop(*key_aliases.values())


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join a fact table to a lookup table of any size that has one row per key.

    Fact rows with a hot key are salted across many tasks, and only the lookup rows for hot keys are
    replicated. ``how`` is left, inner, left_semi or left_anti. If ``fact_df`` is expensive to
    compute, pass a cheaper DataFrame with the same keys as ``like`` to use for hot key detection.
    """
    hot_keys = find_hot_keys(probe(fact_df if like is None else like), keys)
    if hot_keys is None:
        return _join(fact_df, lookup_df, keys, how, null_safe)
    # IDs vary the salt within a partition; the partition ID spreads identical rows. Unlike rand(), both are retry-safe.
    id_hash = F.hash(lit(0), *map(column, columns_of_type(fact_df, IntegralType))).cast(
        "bigint"
    )
    salted_df = fact_df.withColumn(
        _SALT_COL, pmod(id_hash + spark_partition_id(), hot_keys.pieces).cast("int")
    )
    replicated_df = lookup_df.withColumn(
        _SALT_COL, explode(sequence(lit(0), hot_keys.pieces - 1))
    )
    return _join(salted_df, replicated_df, [*keys, _SALT_COL], how, null_safe).drop(
        _SALT_COL
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's in-memory size with a full scan."""
    row_bytes = lit(_ROW_BYTES + _FIELD_BYTES * len(df.columns)).cast("bigint")
    for name in text_columns(df):
        row_bytes += coalesce(octet_length(column(name)), lit(0))
    for array in map(column, columns_of_type(df, ArrayType)):
        row_bytes += coalesce(
            octet_length(array.cast("string")) + _FIELD_BYTES * array_size(array),
            lit(0),
        )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Broadcast a small lookup table to avoid shuffling the fact table; otherwise use ``salted_join``.

    Estimating the lookup table's size takes an extra scan, so materialize an expensive one first.
    """
    if estimate_size_bytes(lookup_df) <= BROADCAST_BYTES.of(lookup_df):
        return _join(fact_df, broadcast(lookup_df), keys, how, null_safe)
    return salted_join(fact_df, lookup_df, keys, how, null_safe, like)
