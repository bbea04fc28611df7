"""Tests for feature transforms, recipes and the dataset preparation job."""

import math
from datetime import date

import pytest

from splitframe.errors import InputError
from splitframe.operators.encoding import one_hot_cells
from splitframe.operators.features import (
    Bins,
    DateParts,
    Log,
    OneHot,
    Product,
    Ratio,
    Sqrt,
)
from splitframe.plans.cleaning import CleaningOptions
from splitframe.plans.preparation import prepare_dataset
from splitframe.plans.recipe import Delete, apply_recipe
from splitframe.queries.features import feature_bins
from splitframe.queries.inputs import load
from tests.compare import rows, values
from tests.files import read_csv_rows


def test_sqrt_and_log_clamp_negatives_to_zero_and_propagate_missing_values(table):
    df = table("x double", [-4.0, 0.0, 9.0, math.nan, None])
    assert values(df.transform(Sqrt("y", "x")), "y") == [0, 0, 3, None, None]
    assert values(df.transform(Log("y", "x")), "y") == pytest.approx(
        [0, 0, math.log(10), None, None]
    )


def test_arithmetic_handles_overflow_division_by_zero_and_nulls(table):
    df = table("a int, b int", [(2**31 - 1, 2), (0, 0), (None, 1)])
    assert values(df.transform(Product("y", "a", "b")), "y") == [2.0**32 - 2, 0, None]
    assert values(df.transform(Ratio("y", "a", "b")), "y") == [2**30 - 0.5, None, None]


def test_date_parts_are_strings(table):
    parts_df = (
        table("day date", [date(2024, 1, 5), None])
        .transform(DateParts("seen", "day"))
        .drop("day")
    )
    assert parts_df.columns == ["seen_year", "seen_month", "seen_weekday"]
    assert rows(parts_df) == [("2024", "01", "Friday"), (None, None, None)]


def test_bins_are_right_closed_and_skip_non_finite_values(table):
    df = table("x double", [0.0, 5.0, 10.0, math.inf, math.nan])
    labels = ["(-0.01,5]", "(-0.01,5]", "(5,10]", None, None]
    assert values(df.transform(Bins("bin", "x", count=2)), "bin") == labels
    with pytest.raises(InputError, match="at least 2"):
        Bins("bin", "x", count=1)


@pytest.mark.parametrize(
    ("constant", "low"), [(1000.0, 999.5), (-0.3, -0.30015), (0.0, -0.0005)]
)
def test_constant_value_equals_upper_bin_edge(table, constant, low):
    binned_df = table("x double", [constant]).transform(Bins("bin", "x", details=True))
    assert rows(binned_df.select("bin_no", "bin_low", "bin_high")) == [
        (2, pytest.approx(low), constant)
    ]


def test_stem_heights_fall_within_assigned_bins(spark, data_dir):
    heights = dict(
        rows(load(spark, data_dir, "plant_samples").select("row_pos", "stem_height"))
    )
    finite_heights = {
        pos: height
        for pos, height in heights.items()
        if height is not None and math.isfinite(height)
    }
    min_height = min(finite_heights.values())
    span = max(finite_heights.values()) - min(finite_heights.values())
    edges = [
        min_height + fraction * span for fraction in (-0.001, 0.25, 0.5, 0.75, 1.001)
    ]
    binned_rows = feature_bins(spark, data_dir).collect()
    assert sorted(row.row_pos for row in binned_rows) == sorted(heights)
    for row in binned_rows:
        if row.row_pos in finite_heights:
            assert [row.bin_low, row.bin_high] == pytest.approx(
                edges[row.bin_no - 1 : row.bin_no + 1]
            )
            assert row.bin_low < finite_heights[row.row_pos] <= row.bin_high
        else:
            assert set(row[1:]) == {None}


def test_one_hot_creates_distinct_column_per_level(table):
    df = table("kind string", ["oak", "Oak", "", None])
    encoded_df = df.transform(OneHot("is", "kind"))
    assert encoded_df.columns == ["kind", "is_X", "is_Oak", "is_oak__3"]
    assert rows(encoded_df.drop("kind")) == [(0, 0, 1), (0, 1, 0), (1, 0, 0), (0, 0, 0)]
    assert df.transform(OneHot("is", "kind", levels=["elm"])).columns == [
        "kind",
        "is_elm",
    ]
    with pytest.raises(InputError, match="more than 2 levels"):
        df.transform(OneHot("is", "kind", max_levels=2))


def test_recipe_tracks_features_in_insertion_order(table):
    steps = [
        Product("sq.", "x", "x"),
        Log("b", "x"),
        Sqrt("%", "sq"),
        Product("b", "x", "sq"),
        Delete("sq"),
    ]
    result = apply_recipe(table("x int", [3]), steps)
    assert result.features == ("b", "new_feature")
    assert rows(result.data) == [(3, 27.0, 3.0)]


@pytest.mark.parametrize(
    "step", [Delete("x"), Log("y", "absent"), Log("y", "text"), DateParts("y", "x")]
)
def test_recipe_rejects_invalid_steps(table, step):
    with pytest.raises(InputError):
        apply_recipe(table("x int, text string", []), [step])


def test_prepare_dataset_writes_export_and_returns_report(spark, tmp_path):
    source_path = tmp_path / "plants.csv"
    export_path = tmp_path / "export"
    source_path.write_text("Leaf.Area,kind\n4, oak\n4,oak\nNA,elm\n")
    options = CleaningOptions(remove_duplicates=True)
    report = prepare_dataset(
        spark, str(source_path), str(export_path), options, [Sqrt("side", "Leaf_Area")]
    ).report()
    assert sorted(read_csv_rows(export_path)) == [
        ("4", "oak", "2.0"),
        ("NA", "elm", "NA"),
    ]
    assert report["before"] == {"rows": 3, "columns": 2, "missing": 1}
    assert report["after"]["rows"] == 2
    assert report["added_columns"] == ("side",)

    with pytest.raises(InputError, match="absent"):
        prepare_dataset(
            spark, str(source_path), str(export_path), options, [Sqrt("side", "absent")]
        )
    assert len(read_csv_rows(export_path)) == 2


def test_one_hot_cells_support_high_cardinality_columns(table):
    small_df = one_hot_cells(
        table("id int, kind string", list(enumerate(["oak", "Oak", "", None]))),
        "id",
        "kind",
    )
    expected = [
        (0, 1, "", "kind_X", 0),
        (0, 2, "Oak", "kind_Oak", 0),
        (0, 3, "oak", "kind_oak__3", 1),
    ]
    assert (
        sorted(rows(small_df.filter("id = 0"))) == expected
        and small_df.filter("id = 3 and flag = 0").count() == 3
    )
    large_df = one_hot_cells(
        table("id int, kind string", [(n, f"k{n:05}") for n in range(10_001)]),
        "id",
        "kind",
    )
    assert rows(large_df.filter("id = 10000 and flag = 1")) == [
        (10_000, 10_001, "k10000", "kind_k10000", 1)
    ]


def test_recipe_rejects_feature_name_differing_from_column_only_in_case(table):
    with pytest.raises(InputError, match="only in case"):
        apply_recipe(table("ozone int", [3]), [Log("Ozone", "ozone")])
