"""Tests for wide-table correlation using co-moment matrices, and for screening engineered features."""

import math
import statistics

import numpy as np
import pytest

from splitframe.operators import charts
from splitframe.operators.charts import correlation_matrix
from splitframe.operators.features import Log, OneHot, Product
from splitframe.plans.screening import find_redundant_pairs, screen_features
from tests.compare import assert_same_rows, rows


def compute_reference_correlation(xs, ys):
    pairs = [(x, y) for x, y in zip(xs, ys) if not (math.isnan(x) or math.isnan(y))]
    samples = list(zip(*pairs))
    is_defined = pairs and all(
        len(set(sample)) > 1 and all(map(math.isfinite, sample)) for sample in samples
    )
    return len(pairs), statistics.correlation(*samples) if is_defined else None


def test_merged_co_moments_match_reference_pairwise_correlation(table, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 37})
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(600, 16)) @ rng.normal(size=(16, 16))
    matrix[rng.random(matrix.shape) < 0.2] = math.nan
    row_subset = slice(0, 600, 9)
    matrix[:, :4] = math.nan
    matrix[row_subset, 1] = rng.normal(size=67)
    matrix[7, 2] = 1
    # c3 is constant; only where c1 is set, c4 is constant and c5 is far from its median; c6 is offset; c7 has one inf.
    matrix[:, 3], matrix[row_subset, 4] = 0.1, 0.7
    matrix[row_subset, 5] += 1e7
    matrix[:, 6] += 1e6
    matrix[1, 7] = math.inf

    names = [f"c{index}" for index in range(16)]
    df = table(
        ", ".join(f"{name} double" for name in names), map(tuple, matrix.tolist())
    ).repartition(5)
    columns = dict(zip(names, matrix.T.tolist()))
    expected = [
        (x, y, *compute_reference_correlation(columns[x], columns[y]))
        for x in names
        for y in names
    ]
    assert_same_rows(correlation_matrix(df), expected)
    assert_same_rows(
        correlation_matrix(df.limit(0)), [(x, y, 0, None) for x in names for y in names]
    )


def test_wide_correlation_does_not_explode_rows_into_column_pairs(spark, monkeypatch):
    monkeypatch.setattr(charts, "_correlate_by_cells", None)
    wide_df = spark.range(20_000).selectExpr(
        *(f"id * {(-1) ** index} as c{index}" for index in range(200))
    )
    row = (
        correlation_matrix(wide_df)
        .groupBy("n_pairs")
        .agg({"correlation": "sum", "*": "count"})
        .first()
    )
    assert (row.n_pairs, row["count(1)"], row["sum(correlation)"]) == (
        20_000,
        40_000,
        pytest.approx(0, abs=1e-6),
    )


def test_screening_adds_all_numeric_features_and_finds_redundant_pairs(table):
    data = [
        (1, 1.0, 2, "a"),
        (2, 4.0, 0, "b"),
        (3, 9.0, -2, "c"),
        (4, math.inf, 1, "d"),
        (5, 1e200, None, "e"),
    ]
    screened = screen_features(
        table("pos int, `x.cm` double, y int, note string", data), position="pos"
    )
    assert screened.engineered.features == (
        "log_x_cm",
        "log_y",
        "sqrt_x_cm",
        "sqrt_y",
        "x_cm_times_x_cm",
        "x_cm_times_y",
        "y_times_y",
        "x_cm_per_y",
        "y_per_x_cm",
    )
    engineered = screened.engineered.data.orderBy("pos").select(
        "sqrt_x_cm", "x_cm_times_x_cm", "x_cm_per_y"
    )
    assert rows(engineered) == [
        (1, 1, 0.5),
        (2, 16, None),
        (3, 81, -4.5),
        (None,) * 3,
        (1e100, None, None),
    ]
    assert screened.correlations.count() == 11 * 11
    redundant_pairs = find_redundant_pairs(screened.correlations, 0.9999).filter(
        "n_pairs > 2 and column_y = 'y'"
    )
    assert_same_rows(redundant_pairs, [("sqrt_x_cm", "y", 3, -1.0)])


def test_explicit_features_can_depend_on_earlier_features(table):
    df = table("x double, kind string", [(2.0, "a"), (3.0, "b")])
    features = [
        Product("x", "x", "x"),
        OneHot("is", "kind"),
        Product("b only", "x", "is_b"),
        Log("log", "is_a"),
    ]
    engineered = screen_features(df, features).engineered
    assert engineered.features == ("x", "is_a", "is_b", "b_only", "log")
    assert_same_rows(
        engineered.data.select("b_only", "log"), [(0.0, math.log(2)), (9.0, 0.0)]
    )
