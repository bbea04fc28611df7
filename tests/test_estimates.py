"""Test that approximate queries stay within their documented error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from splitframe.operators import profiling
from splitframe.queries import cleaning, experiment, exploration
from splitframe.queries.inputs import table_path
from tests.compare import rows


def assert_near_quantile(
    estimate: float, column: pd.Series, probability: float
) -> None:
    non_null = column.dropna().to_numpy()
    tolerance = 0.001 + 1 / len(non_null)
    assert (
        np.quantile(non_null, probability - tolerance)
        <= estimate
        <= np.quantile(non_null, probability + tolerance)
    )


def test_approx_numeric_quartiles(spark, data_dir):
    readings_pdf = pd.read_parquet(table_path(data_dir, "air_readings"))
    estimates = exploration.approx_numeric_quartiles(spark, data_dir).collect()
    assert len(estimates) == 6
    for row in estimates:
        column = readings_pdf[row.column_name]
        assert (row.n_values, row.n_missing) == (column.count(), column.isna().sum())
        assert (row.min_value, row.max_value) == (column.min(), column.max())
        for estimate, probability in (
            (row.q1, 0.25),
            (row.median, 0.5),
            (row.q3, 0.75),
        ):
            assert_near_quantile(estimate, column, probability)


def test_approx_cap_outliers_clips_to_iqr_bounds(spark, data_dir):
    mass = pd.read_parquet(table_path(data_dir, "plant_samples")).sort_values(
        "row_pos"
    )["dry_mass"]
    capped_pdf = (
        cleaning.approx_cap_outliers(spark, data_dir).toPandas().sort_values("row_pos")
    )
    ((q1, q3),) = set(zip(capped_pdf.q1, capped_pdf.q3))
    assert_near_quantile(q1, mass, 0.25)
    assert_near_quantile(q3, mass, 0.75)
    np.testing.assert_array_equal(
        capped_pdf.dry_mass_capped,
        mass.clip(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)),
    )


def test_approx_column_cardinality(spark, data_dir):
    readings_pdf = pd.read_parquet(table_path(data_dir, "air_readings"))
    estimates = exploration.approx_column_cardinality(spark, data_dir).collect()
    assert len(estimates) == 6
    for row in estimates:
        column = readings_pdf[row.column_name]
        assert (row.n_rows, row.n_null) == (len(readings_pdf), column.isna().sum())
        assert row.distinct_estimate == pytest.approx(column.nunique(), rel=0.05, abs=2)
        assert row.is_grouping == (
            1 < row.distinct_estimate <= max(20, math.ceil(len(readings_pdf) / 10))
        )


def test_approx_profiles_skip_missing_values_but_count_empty_strings(table):
    df = table(
        "x double, text string",
        [(1.0, ""), (2.0, " "), (3.0, ""), (math.nan, None), (None, "a")],
    )
    assert rows(profiling.approx_numeric_quartiles(df)) == [
        ("x", 3, 2, 1.0, 1.0, 2.0, 3.0, 3.0)
    ]
    assert rows(profiling.approx_column_cardinality(df)) == [("text", 5, 1, 3, True)]


def test_approx_daily_sessions(spark, data_dir):
    log_pdf = pd.read_parquet(table_path(data_dir, "event_log"))
    log_pdf = log_pdf[(log_pdf.session_id != "") & log_pdf.variant.isin(["A", "B"])]
    exact_counts = log_pdf.groupby(
        [log_pdf.logged_at.dt.date, "variant"]
    ).session_id.agg(["size", "nunique"])
    estimates = experiment.approx_daily_sessions(spark, data_dir).collect()
    assert len(estimates) == len(exact_counts)
    for day, variant, n_events, n_sessions in estimates:
        assert n_events == exact_counts["size"][day, variant]
        assert n_sessions == pytest.approx(
            exact_counts["nunique"][day, variant], rel=0.05, abs=2
        )
