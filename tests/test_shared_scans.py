"""Tests that steps sharing scans or shuffles return the same results as sequential execution."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from splitframe.distributed.number_summaries import summarize_numbers
from splitframe.distributed.quantiles import values_at_ranks
from splitframe.distributed.running import running_count, with_running_aggregates
from splitframe.operators import missing, outliers, scaling
from splitframe.operators.encoding import label_encode
from splitframe.plans.cleaning import CleaningOptions, clean
from splitframe.sources.positions import with_position

EDGE_CASE_NUMBERS = {
    "plain": [1.0, 2.0, None, 4.0, 90.0, 3.0, None, 2.5, -40.0],
    "mostly_gaps": [None, None, 5.0, None, None, -1.0, None, 30.0, math.nan],
    "constant": [0.1] * 8 + [None],
    "single": [None] * 8 + [3.0],
    "absent": [None] * 9,
    "infinite": [1.0, math.inf, 2.0, None, 3.0, 4.0, 5.0, 6.0, 70.0],
    "both_infinite": [-math.inf, math.inf, None, None, None, None, None, None, None],
}
COLOURS = ["red", "", None, "blue", "green", "red", "blue", "Red", "red"]


def test_imputed_summary_statistics_match_numpy(table, either_plan):
    rng = random.Random(1)
    levels = (0.0, 0.25, 0.5, 0.75, 1.0)
    null_rates = {"none": 0, "few": 0.1, "most": 0.8, "every": 1}
    columns = {
        name: [
            None if rng.random() < null_rate else round(rng.gauss(5, 3), 2)
            for _ in range(2_000)
        ]
        for name, null_rate in null_rates.items()
    }
    df = table(
        ", ".join(f"`{name}` double" for name in columns), list(zip(*columns.values()))
    )
    for name, summary in summarize_numbers(
        df, {}, dict.fromkeys(columns, levels)
    ).items():
        for fill_value in (-100.0, 3.0, 5.0, 100.0):
            values, imputed_stats = [
                fill_value if value is None else value for value in columns[name]
            ], summary.filled(fill_value)
            assert [imputed_stats.quantile(level) for level in levels] == pytest.approx(
                np.quantile(values, levels)
            )
            expected = (np.mean(values), np.std(values, ddof=1), np.ptp(values))
            assert (
                imputed_stats.mean,
                imputed_stats.deviation,
                imputed_stats.span,
            ) == pytest.approx(expected)


def test_values_at_ranks_are_exact_outside_estimated_bounds(spark):
    df = spark.range(100).select((col("id") * 2).alias("x"), (-col("id")).alias("y"))
    actual = values_at_ranks(
        df, {"x": [0, 50, 99], "y": [3]}, {"x": [(10.0, 20.0)], "y": [(-99.0, -90.0)]}
    )
    assert actual == {"x": {0: 0.0, 50: 100.0, 99: 198.0}, "y": {3: -96.0}}


@pytest.mark.parametrize(
    ("fill", "scale", "rule", "n_rows"),
    [
        ("median", "zscore", "cap", 9),
        ("mean", "minmax", "remove", 9),
        ("median", "zscore", "cap", 0),
    ],
)
def test_clean_matches_sequential_steps(table, fill, scale, rule, n_rows):
    scaled_columns = list(EDGE_CASE_NUMBERS)
    numeric_data = EDGE_CASE_NUMBERS | {
        f"unscaled_{name}": values for name, values in EDGE_CASE_NUMBERS.items()
    }
    schema = ", ".join(
        ["pos bigint", "colour string", *(f"{name} double" for name in numeric_data)]
    )
    df = table(schema, list(zip(range(n_rows), COLOURS, *numeric_data.values())))
    options = CleaningOptions(
        numeric_missing=fill,
        categorical_missing="mode",
        scaling=scale,
        scaling_columns=scaled_columns,
        outliers=rule,
        outlier_columns=list(numeric_data),
        encoding_columns=["colour"],
    )

    sequential_df = missing.impute_categorical(
        missing.impute_numeric(df, fill, list(numeric_data))
    )
    sequential_df = {"zscore": scaling.scale_zscore, "minmax": scaling.scale_minmax}[
        scale
    ](sequential_df, scaled_columns)
    sequential_df = {"cap": outliers.cap_outliers, "remove": outliers.remove_outliers}[
        rule
    ](sequential_df, list(numeric_data))
    expected = sorted(label_encode(sequential_df, ["colour"]).collect())
    actual = sorted(clean(df, options, "pos").data.collect())
    assert bool(expected) == bool(n_rows)
    assert list(map(tuple, actual)) == [pytest.approx(tuple(row)) for row in expected]


def test_running_aggregates_deduplicate_rows(table, either_plan):
    rows = [("hot", seq) for seq in range(200)] + [("rare", 1), (None, 1), (None, 2)]
    df = table("key string, seq bigint", rows + rows[::3] + rows[-3:])
    actual = with_running_aggregates(
        df, ["key"], "seq", {"nth": running_count()}, drop_copies=True
    ).collect()
    assert len(actual) == len(rows)
    assert set(map(tuple, actual)) == {
        (key, seq, seq + (key == "hot")) for key, seq in rows
    }


@pytest.mark.parametrize(
    "dealt_by", [["file", "block"], ["line"]], ids=["whole blocks", "overlapping runs"]
)
def test_with_position_numbers_rows_in_file_order(table, dealt_by):
    locations = [
        (file, block, line)
        for file in "ab"
        for block in (0, 900)
        for line in range(0, 60, 7)
    ]
    df = table("file string, block bigint, line bigint", locations[::-1]).repartition(
        3, *dealt_by
    )
    numbered_df = with_position(df, "nth", col("file"), col("block"), col("line"))
    assert sorted(map(tuple, numbered_df.collect())) == [
        (*location, row_number)
        for row_number, location in enumerate(locations, start=1)
    ]
