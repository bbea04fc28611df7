"""Test individual cleaning steps and the full cleaning pipeline."""

import math
from datetime import date, datetime

import pytest

from splitframe.errors import InputError
from splitframe.operators import (
    date_columns,
    encoding,
    missing,
    outliers,
    scaling,
    tidy,
)
from splitframe.plans.cleaning import NO_STEPS_MESSAGE, CleaningOptions, clean
from tests.compare import assert_same_rows, rows, values

ALL_STEPS_OPTIONS = CleaningOptions(
    coerce_dates=True,
    remove_duplicates=True,
    numeric_missing="median",
    categorical_missing="mode",
    scaling="minmax",
    scaling_columns=["Solar.R"],
    outliers="cap",
    outlier_columns=["Solar_R"],
    encoding_columns=["land use"],
)
EDGE_CASE_SCHEMA = "`row #` int, `Solar.R` int, `land use` string, seen string"


def test_deduplication_keeps_first_occurrence(table):
    data = [
        (5, "a", math.nan),
        (2, "a", None),
        (3, "", 0.0),
        (4, "", -0.0),
        (6, None, 0.0),
        (7, "A", None),
    ]
    df = table("pos int, text string, x double", data)
    expected = [(2, "a", None), (3, "", 0.0), (6, None, 0.0), (7, "A", None)]
    assert_same_rows(tidy.drop_duplicate_rows(df, "pos"), expected)
    assert tidy.drop_duplicate_rows(df.drop("pos")).count() == 4


def test_date_detection_requires_80_percent_dates_or_blanks(table):
    dates = ["2024-1-5", "02/03/2024", "13/02/2024", "", "junk"]
    df = table(
        "mostly string, blank string, at timestamp_ntz, n int",
        [(d, " ", None, 1) for d in dates],
    )
    assert date_columns.find_date_columns(df) == ["mostly", "at"]
    assert date_columns.find_date_columns(df, min_share=1.0) == ["at"]
    assert date_columns.find_date_columns(df.limit(0)) == ["at"]
    assert date_columns.find_date_columns(df.select("n")) == []


def test_timestamp_conversion_preserves_calendar_date(table):
    df = table("at timestamp_ntz", [datetime(2024, 1, 1, 0, 30), None])
    assert values(date_columns.convert_dates(df, ["at"]), "at") == [
        date(2024, 1, 1),
        None,
    ]


def test_drop_missing_checks_only_columns_of_target_type(table):
    df = table(
        "x double, text string, ok boolean",
        [(math.nan, "a", True), (0.0, None, True), (1.0, "", None)],
    )
    assert values(missing.drop_missing_numeric(df), "x") == [0.0, 1.0]
    assert values(missing.drop_missing_categorical(df), "text") == ["a", ""]


@pytest.mark.parametrize(
    ("method", "fill"), [("median", 1.5), ("mean", 3.25), ("zero", 0.0)]
)
def test_imputed_numeric_values_are_not_truncated(table, method, fill):
    df = table(
        "n int, empty double",
        [(1, None), (1, None), (2, math.nan), (9, None), (None, None)],
    )
    assert rows(missing.impute_numeric(df, method)) == [
        (n, 0.0) for n in (1.0, 1.0, 2.0, 9.0, fill)
    ]


def test_mode_imputation_ignores_missing_and_breaks_ties_by_lowest_value(table):
    df = table(
        "text string, gaps string",
        [(text, "") for text in ["b", "a", "b", "a", "", "", "", None]],
    )
    assert rows(missing.impute_categorical(df, "mode")) == [
        (text, None) for text in "babaaaaa"
    ]
    assert rows(missing.impute_categorical(df, "label"))[-1] == ("Missing", "Missing")


def test_scaling_handles_constant_and_infinite_values(table):
    df = table(
        "constant double, endless double, text string",
        [(0.1, math.inf, "a")] * 30 + [(None, 1.0, "a")],
    )
    assert set(rows(scaling.scale_zscore(df, df.columns))) == {(None, None, "a")}
    assert set(rows(scaling.scale_minmax(df, df.columns))) == {(0.0, 0.0, "a")}


def test_caps_or_removes_outliers_and_preserves_nulls(table):
    df = table("x int", [1, 2, 3, 4, 5, 100, None])
    assert outliers.fit_fences(df, ["x"]) == {"x": outliers.Fences(-1.5, 8.5)}
    assert values(outliers.cap_outliers(df, ["x"]), "x") == [1, 2, 3, 4, 5, 8.5, None]
    assert values(outliers.remove_outliers(df, ["x"]), "x") == [1, 2, 3, 4, 5, None]


def test_iterative_outlier_flagging_runs_until_convergence(table):
    df = table("x int", [1, 2, 3, 4, 5, 10, 100, None])
    assert values(outliers.flag_outliers_iteratively(df, ["x"], "pass"), "pass") == [
        None
    ] * 5 + [2, 1, None]


def test_label_encoding_follows_per_column_sort_order(table, either_plan):
    data = [
        ("b", 10),
        ("", 9),
        ("\U0001f331", None),
        ("\ufb01", 10),
        (None, 100),
        ("B", 9),
    ]
    codes = [(3, 2), (1, 1), (5, None), (4, 2), (None, 3), (2, 1)]
    encoded = encoding.label_encode(table("`a.b` string, n int", data), ["a.b", "n"])
    assert encoded.columns == ["a.b", "n", "a.b_encoded", "n_encoded"]
    assert_same_rows(encoded, [row + code for row, code in zip(data, codes)])


def test_defaults_only_standardize_names_and_trim_whitespace(table):
    cleaned = clean(table("` a b ` string, `A.B` int", [(" x ", None), (" x ", None)]))
    assert cleaned.data.columns == ["a_b", "A_B__2"]
    assert rows(cleaned.data) == [("x", None)] * 2
    assert values(cleaned.audit(), "step") == ["standardize_names", "trim_whitespace"]


def test_logs_message_when_no_steps_are_enabled(table):
    cleaned = clean(
        table("a int", [1]),
        CleaningOptions(standardize_names=False, trim_whitespace=False),
    )
    assert cleaned.log() == [NO_STEPS_MESSAGE]
    assert cleaned.audit().isEmpty()


def test_each_step_is_fitted_on_previous_step_output(table):
    data = [
        (1, 10, "town ", "2024-01-05"),
        (2, 10, "town", "Jan 5, 2024"),
        (3, 20, "farm", "2024-01-06"),
        (4, None, "", None),
    ]
    cleaned = clean(table(EDGE_CASE_SCHEMA, data), ALL_STEPS_OPTIONS, position="row #")
    expected = [
        (1, 0.0, "town", date(2024, 1, 5), 2),
        (3, 1.0, "farm", date(2024, 1, 6), 1),
        (4, 0.5, "farm", None, 1),
    ]
    assert_same_rows(cleaned.data, expected)
    assert cleaned.log()[2:4] == [
        "coerce_dates (seen): 0 rows removed, 4 left",
        "remove_duplicates: 1 rows removed, 3 left",
    ]


def test_all_steps_handle_empty_table(table):
    cleaned = clean(table(EDGE_CASE_SCHEMA, []), ALL_STEPS_OPTIONS, position="row #")
    assert cleaned.data.isEmpty()
    assert values(cleaned.audit(), "rows_left") == [0] * 9


def test_wide_table_supports_scaling_outlier_removal_and_encoding(spark):
    columns = [f"x{n}" for n in range(40)]
    df = spark.range(50).selectExpr(
        "string(id) AS label",
        *(f"if(id = 0, 1e9, id * {n + 1}) x{n}" for n in range(40)),
    )
    options = CleaningOptions(
        scaling="zscore",
        scaling_columns=columns,
        outliers="remove",
        outlier_columns=columns,
        encoding_columns=["label"],
    )
    assert sorted(values(clean(df, options).data, "label_encoded")) == list(
        range(1, 50)
    )


def test_table_without_string_or_numeric_columns_is_unchanged(table):
    for method in ("drop", "mean", "median"):
        options = CleaningOptions(
            coerce_dates=True, numeric_missing=method, categorical_missing="mode"
        )
        assert values(clean(table("ok boolean", [True, None]), options).data, "ok") == [
            True,
            None,
        ]


def test_rejects_invalid_options(table):
    with pytest.raises(InputError, match="scaling"):
        CleaningOptions(scaling="robust")
    with pytest.raises(InputError, match="absent"):
        clean(
            table("a int", [1]),
            CleaningOptions(outliers="cap", outlier_columns=["absent"]),
        )
