"""Test skew-resistant primitives against plain Python, using a hot key that holds half of the rows."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from splitframe.distributed import quantiles, running
from splitframe.distributed.checkpoints import materialize, new_scratch_path
from splitframe.distributed.ranks import with_rank
from splitframe.distributed.skew import find_hot_keys, lookup_join, probe
from splitframe.session import BROADCAST_BYTES, PROBE_FRACTION
from tests.compare import assert_same_rows, values

SKEWED_SCHEMA = "key string, seq bigint, amount int"


def generate_skewed_rows(hot_key="hot", n_rows=3_000):
    rng = random.Random(1)
    positions = [*range(n_rows - 2), -(2**62), 2**62]
    keys = [
        hot_key if rng.random() < 0.5 else f"k{rng.randrange(200)}" for _ in positions
    ]
    amounts = [rng.randrange(9) if rng.random() < 0.05 else None for _ in positions]
    return rng.sample(list(zip(keys, positions, amounts)), n_rows)


def get_max_partition_fraction(df) -> float:
    partition_sizes = values(
        materialize(df).groupBy(spark_partition_id()).count(), "count"
    )
    return max(partition_sizes) / sum(partition_sizes)


def test_find_hot_keys_detects_only_dominant_keys(table, as_if_huge):
    df = table(SKEWED_SCHEMA, generate_skewed_rows())
    hot_keys = find_hot_keys(probe(df), ["key"])
    assert set(values(df.filter(hot_keys.is_hot), "key")) == {"hot"}
    assert set(values(df.filter(~hot_keys.is_hot), hot_keys.pieces)) == {1}
    assert find_hot_keys(probe(df), ["seq"]) is None
    assert find_hot_keys(probe(df.limit(0)), ["key"]) is None


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_running_aggregates(table, either_plan, hot_key):
    data = generate_skewed_rows(hot_key)
    groups = defaultdict(list)
    for key, seq, amount in sorted(data, key=lambda row: row[1]):
        groups[key].append((seq, amount))
    expected = []
    for key, group_rows in groups.items():
        total, latest = None, None
        for count, (seq, amount) in enumerate(group_rows, start=1):
            previous = latest
            if amount is not None:
                total, latest = (total or 0) + amount, amount
            expected.append(
                (key, seq, amount, count, total, latest, previous, len(group_rows))
            )

    amount = col("amount")
    aggregates = {
        "count": running.running_count(),
        "total": running.running_sum(amount),
        "latest": running.latest(amount),
        "previous": running.previous(amount),
        "size": running.group_total(lit(1)),
    }
    assert_same_rows(
        running.with_running_aggregates(
            table(SKEWED_SCHEMA, data), ["key"], "seq", aggregates
        ),
        expected,
    )


def test_hot_key_is_spread_across_partitions(table, configure, as_if_huge):
    configure({"spark.sql.adaptive.enabled": False})
    df = table(SKEWED_SCHEMA, generate_skewed_rows())
    assert get_max_partition_fraction(df.repartition("key")) > 0.5
    assert (
        get_max_partition_fraction(
            running.with_running_aggregates(
                df, ["key"], "seq", {"n": running.running_count()}
            )
        )
        < 0.3
    )
    for fact_df in (df.coalesce(1), df.select("key").repartition(32)):
        assert (
            get_max_partition_fraction(
                lookup_join(fact_df, df.select("key").distinct(), ["key"], "inner")
            )
            < 0.3
        )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_lookup_join(table, either_plan, how, null_safe):
    fact_keys = ["hot"] * 60 + [None] * 60 + ["unlisted"] * 60 + ["a", "b"]
    codes = {"hot": 1, None: 2, "a": 3, "unused": 4}
    joined_rows = [
        (key, codes.get(key) if key or null_safe else None) for key in fact_keys
    ]
    expected = {
        "left": joined_rows,
        "inner": [(key, code) for key, code in joined_rows if code],
        "left_semi": [(key,) for key, code in joined_rows if code],
        "left_anti": [(key,) for key, code in joined_rows if not code],
    }
    lookup_df = table("key string, code int", codes.items())
    assert_same_rows(
        lookup_join(table("key string", fact_keys), lookup_df, ["key"], how, null_safe),
        expected[how],
    )


def test_lookup_is_broadcast_only_within_size_limit(table, configure, capsys):
    configure({BROADCAST_BYTES.key: 1_000, "spark.sql.autoBroadcastJoinThreshold": -1})
    for note, expect_broadcast in (("short", True), ("long" * 300, False)):
        lookup_join(
            table("key int", [1]), table("key int, note string", [(1, note)]), ["key"]
        ).explain()
        assert ("Broadcast" in capsys.readouterr().out) == expect_broadcast


def test_ranks_within_groups(table, configure, either_plan):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    data = generate_skewed_rows(hot_key=None)
    groups = defaultdict(list)
    for row in sorted(data, key=lambda row: row[1]):
        groups[row[0]].append(row)
    expected = [
        (*row, rank, len(group))
        for group in groups.values()
        for rank, row in enumerate(group, start=1)
    ]
    ranked_df = with_rank(
        table(SKEWED_SCHEMA, data), ["key"], ["seq"], "rank", group_size="size"
    )
    assert_same_rows(ranked_df.select("key", "seq", "amount", "rank", "size"), expected)


def test_group_quantiles(table, either_plan):
    rng = random.Random(2)
    samples = {
        "wide": [rng.lognormvariate(0, 3) for _ in range(2_001)],
        None: [float(rng.randrange(4)) for _ in range(500)],
        "one": [7.0],
        "two": [-1.0, 1.0],
    }
    df = table(
        "key string, x double",
        [(key, x) for key, xs in samples.items() for x in [*xs, None]],
    )
    counts_df = quantiles.value_counts(df, ["key"], col("x"))
    expected = [
        (key, len(xs), *map(float, np.quantile(xs, [0.25, 0.5, 0.75])))
        for key, xs in samples.items()
    ]
    assert_same_rows(
        quantiles.group_quantiles(counts_df, ["key"], quantiles.QUARTILES), expected
    )


@pytest.mark.parametrize("probe_fraction", [0, 0.3, 1])
def test_column_quantiles(table, configure, either_plan, probe_fraction):
    configure({PROBE_FRACTION.key: probe_fraction})
    rng = random.Random(3)
    data = [(1.7e9 + rng.random(), rng.randrange(3), None) for _ in range(4_000)]
    df = table(
        "`a.b` double, ties int, empty double", [*data, (math.nan, None, math.nan)]
    )
    probabilities = [0.0, 0.25, 0.5, 1.0]
    actual = quantiles.column_quantiles(df, df.columns, probabilities)
    assert actual["a.b"] == pytest.approx(
        np.quantile([row[0] for row in data], probabilities), rel=1e-15
    )
    assert actual["ties"] == list(np.quantile([row[1] for row in data], probabilities))
    assert actual["empty"] == [None] * 4


def test_column_quantiles_are_exact_with_biased_sample(spark, monkeypatch, as_if_huge):
    monkeypatch.setattr(quantiles, "probe", lambda df: df.filter("id < 2000"))
    assert quantiles.column_quantiles(spark.range(10_000), ["id"], [0.5]) == {
        "id": [4_999.5]
    }


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "a")
    second_path = new_scratch_path(spark, "a")
    assert spark.conf.get("spark.checkpoint.dir") in first_path
    assert first_path != second_path
