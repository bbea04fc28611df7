"""Tests for filters, profiling, chart statistics and the exploration job."""

import math

import pytest

from splitframe.errors import InputError
from splitframe.operators import charts, filters, profiling
from splitframe.plans.cleaning import CleaningOptions
from splitframe.plans.exploration import (
    PLOT_TYPES,
    Chart,
    RowFilter,
    explore,
    suggest_charts,
)
from splitframe.queries.exploration import explore_chart_points
from tests.compare import assert_same_rows, rows, values


def test_inapplicable_filters_return_input_unchanged(table):
    df = table("x double, text string", [(1.0, "a")])
    for row_filter in (
        RowFilter("absent", (0, 0), []),
        RowFilter("x", levels=[]),
        RowFilter("text", (5, 6)),
    ):
        assert row_filter(df) is df


def test_range_and_level_filters(table):
    df = table(
        "x double, ok boolean",
        [(1.0, True), (2.0, False), (math.nan, None), (None, True)],
    )
    assert values(filters.filter_range(df, "x", (1, 2)), "x") == [1, 2]
    assert values(filters.filter_range(df, "x", (2, math.inf)), "x") == [2]
    assert values(filters.filter_levels(df, "ok", ["false", None]), "ok") == [
        False,
        None,
    ]
    assert filters.filter_levels(df, "ok", []).isEmpty()


def test_filter_domains_handle_values_beyond_integer_range(table):
    domains_df = filters.filter_domains(table("x double", [-1.5, 1e300]))
    assert rows(domains_df) == [("x", None, -1.5, 1e300, -2.0, 1e300)]


def test_profiling_handles_empty_dataframe(table):
    df = table("x double, text string", [])
    assert rows(profiling.dataset_overview(df)) == [(0, 2, 0)]
    assert rows(profiling.numeric_summary(df)) == [("x", 0, 0, None, None, None)]
    assert rows(profiling.approx_numeric_quartiles(df)) == [
        ("x", 0, 0, None, None, None, None, None)
    ]
    assert rows(profiling.approx_column_cardinality(df)) == [("text", 0, 0, 0, False)]
    expected = [
        ("x", 1, "double", "numeric", None, False),
        ("text", 2, "string", "categorical", 0, False),
    ]
    assert_same_rows(profiling.column_profile(df), expected)


def test_histogram_handles_constant_and_all_missing_columns(table):
    assert rows(charts.histogram(table("x double", [3.0, 3.0, math.inf]), "x")) == [
        (1, 3.0, 3.0, 2)
    ]
    assert charts.histogram(table("x double", [None, math.nan]), "x").isEmpty()


def test_histogram_includes_empty_bins(table):
    histogram_df = charts.histogram(table("x int", [0, 1, 4]), "x", bins=3)
    assert_same_rows(
        histogram_df, [(1, -1.0, 1.0, 2), (2, 1.0, 3.0, 0), (3, 3.0, 5.0, 1)]
    )


def test_linear_trend_is_null_for_constant_x(table):
    df = table("x double, y int", [(0.1, y) for y in range(30)] + [(5.0, None)])
    assert rows(charts.linear_trend(df, "x", "y")) == [
        (30, None, None, 0.1, 0.1, None, None)
    ]


def test_scatter_density_assigns_each_finite_point_to_one_cell(table):
    df = table(
        "x int, y double", [(0, 5.0), (1, 5.0), (10, 5.0), (3, math.inf), (None, 5.0)]
    )
    assert_same_rows(
        charts.scatter_density(df, "x", "y", grid=2),
        [(1, 1, 2, 0.5, 5.0), (2, 1, 1, 10.0, 5.0)],
    )
    assert charts.scatter_density(df.limit(0), "x", "y").isEmpty()


def test_boxplot_stats_and_outliers(table, either_plan):
    df = table(
        "kind string, y int",
        [(None, y) for y in (1, 2, 3, 4, 5, 100, None)] + [("", 100), ("a", None)],
    )
    stats_df = charts.boxplot_stats(df, "y", ["kind"])
    assert_same_rows(
        stats_df, [(None, 6, 2.25, 3.5, 4.75, 1.0, 5.0, 1), ("", 1, *[100.0] * 5, 0)]
    )
    assert rows(charts.boxplot_outliers(df, "y", ["kind"])) == [(None, 100)]


def test_correlation_matrix_uses_pairwise_complete_rows(table):
    df = table(
        "x int, y double, z double",
        [(1, 2.0, 0.1), (2, 3.0, 0.1), (4, 4.0, 0.1), (None, 9.0, 1.0)],
    )
    matrix = {(a, b): (n, r) for a, b, n, r in rows(charts.correlation_matrix(df))}
    assert (
        matrix["x", "y"] == matrix["y", "x"] == (3, pytest.approx(0.981981, abs=1e-6))
    )
    assert matrix["x", "z"] == (3, None)
    assert matrix["z", "z"] == (4, pytest.approx(1))
    assert values(charts.correlation_matrix(df.limit(0)), "n_pairs") == [0] * 9
    with pytest.raises(InputError, match="two numeric columns"):
        charts.correlation_matrix(df.select("x"))


def test_suggested_axes_fall_back_to_available_columns(table):
    unique_ids_df = table(
        "id string, kind string, x int", [(str(n), "ab"[n % 2], n) for n in range(30)]
    )
    assert [(c.x, c.y) for c in suggest_charts(unique_ids_df)] == [
        (x, "x") for x in ("x", "x", "kind", "kind", "x")
    ]
    assert {(c.x, c.y) for c in suggest_charts(table("ok boolean", [True]))} == {
        ("ok", None)
    }


@pytest.mark.parametrize(
    ("plot_type", "n_rows"), list(zip(PLOT_TYPES, (20, 1, 1, 1, 4)))
)
def test_explore_applies_filter_after_imputation(table, plot_type, n_rows):
    df = table(
        "pos int, kind string, x int, y int",
        [(3, "a", 1, 1), (2, "b", 9, 2), (1, " a", None, 3)],
    )
    result = explore(
        df,
        CleaningOptions(numeric_missing="mean"),
        row_filter=RowFilter("kind", levels=["a"]),
        chart=Chart(plot_type),
        position="pos",
    )
    assert rows(result.preview()) == [(1, "a", 5.0, 3.0), (3, "a", 1.0, 1.0)]
    assert result.chart_numbers().count() == n_rows


def test_category_counts_distinguish_null_from_empty_string(table):
    df = table(
        "x string, colour string",
        [("a", "red"), ("a", "red"), ("a", None), ("", "red"), (None, ""), ("A", "")],
    )
    assert_same_rows(
        charts.category_counts(df, "x", "x"), [("a", 3), ("", 1), (None, 1), ("A", 1)]
    )
    expected = [
        ("a", "red", 2, 3),
        ("a", None, 1, 3),
        ("", "red", 1, 1),
        (None, "", 1, 1),
        ("A", "", 1, 1),
    ]
    assert_same_rows(charts.category_counts(df, "x", "colour"), expected)


def test_chart_points_use_trend_fitted_on_all_cleaned_and_filtered_rows(
    spark, table, tmp_path
):
    readings = [
        *((pos, "a", "urban", 5.0, float(pos), 1) for pos in (0, 1, 2, 3)),
        (4, "a", "urban", 10.0, 4.0, 11),
        (5, " a", "urban\t", 10.0, 4.0, 11),
        (6, "b", None, 1.0, 2.0, 3),
        (7, "b", None, 1.0, math.nan, 3),
        (8, "a", "urban", 10.5, 9.0, 90),
        (9, "a", "urban", 5.0, 9.0, None),
    ]
    schema = "row_pos bigint, station string, land_use string, wind double, temperature double, ozone int"
    table(schema, readings).write.parquet(str(tmp_path / "air_readings.parquet"))
    # The six remaining points have mean x = 2, mean y = 3 and slope 20 / 10, so the fitted line is y = 2x - 1.
    expected_scatter = [
        ("scatter", pos, trend)
        for pos, trend in {0: -1, 1: 1, 2: 3, 3: 5, 4: 7, 6: 3}.items()
    ]
    points_df = explore_chart_points(spark, str(tmp_path)).select(
        "chart", "row_pos", "trend_ozone"
    )
    assert_same_rows(points_df, [*expected_scatter, ("box", 4, None)])
