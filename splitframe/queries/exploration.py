"""Profiling, filtering and chart data queries for the air and plant tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from splitframe.operators import charts, filters, profiling
from splitframe.operators.features import Ratio
from splitframe.plans.cleaning import CleaningOptions
from splitframe.plans.exploration import (
    BOX_PLOT,
    SCATTER_PLOT,
    Chart,
    RowFilter,
    chart_points,
    explore,
    suggest_charts,
)
from splitframe.plans.screening import screen_features
from splitframe.queries.inputs import ROW_POSITION, load
from splitframe.session import create_small_dataframe

USER_TABLES = ("air_readings", "plant_samples")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten air readings in file order."""
    return filters.preview(load(spark, data_dir, "air_readings"), ROW_POSITION)


def filter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter air readings to temperatures from 10 to 25 degrees."""
    return filters.filter_range(
        load(spark, data_dir, "air_readings"), "temperature", (10, 25)
    )


def filter_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return air readings whose land use is urban, coastal or an empty string."""
    readings = load(spark, data_dir, "air_readings")
    return filters.filter_levels(readings, "land_use", ["urban", "coastal", ""])


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric range or categorical levels available for filtering each plant column."""
    return filters.filter_domains(load(spark, data_dir, "plant_samples"), ROW_POSITION)


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, columns and missing values in each user table."""

    def summarize_table(table_name: str) -> DataFrame:
        counts = profiling.dataset_overview(
            load(spark, data_dir, table_name), ROW_POSITION
        )
        return counts.select(lit(table_name).alias("table_name"), "*")

    return reduce(DataFrame.union, map(summarize_table, USER_TABLES))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type, role and grouping suitability of each air readings column."""
    return profiling.column_profile(load(spark, data_dir, "air_readings"), ROW_POSITION)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each text column in the air readings."""
    return profiling.approx_column_cardinality(load(spark, data_dir, "air_readings"))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median, standard deviation and missing count of each numeric plant column."""
    summary = profiling.numeric_summary(
        load(spark, data_dir, "plant_samples"), ROW_POSITION
    )
    return summary.select("column_name", "mean", "median", "sd", "n_missing")


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each numeric column in the air readings."""
    return profiling.approx_numeric_quartiles(
        load(spark, data_dir, "air_readings"), ROW_POSITION
    )


def suggest_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default X and Y columns for each user table and chart type."""
    rows = [
        (table_name, chart.plot_type, chart.x, chart.y)
        for table_name in USER_TABLES
        for chart in suggest_charts(load(spark, data_dir, table_name), ROW_POSITION)
    ]
    return create_small_dataframe(
        spark,
        rows,
        "table_name string, plot_type string, x_column string, y_column string",
    )


def histogram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histogram bin counts for plant dry mass."""
    return charts.histogram(load(spark, data_dir, "plant_samples"), "dry_mass")


def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of ozone on temperature."""
    return charts.linear_trend(
        load(spark, data_dir, "air_readings"), "temperature", "ozone"
    )


def scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binned scatter plot points for ozone against temperature, coloured by land use."""
    return charts.scatter_density(
        load(spark, data_dir, "air_readings"), "temperature", "ozone", "land_use"
    )


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for bud count by species and habitat."""
    plants = load(spark, data_dir, "plant_samples")
    return charts.boxplot_stats(plants, "bud_count", ["species", "habitat"])


def boxplot_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plants whose bud count is a box plot outlier for their species and habitat."""
    plants = load(spark, data_dir, "plant_samples").select(
        ROW_POSITION, "species", "habitat", "bud_count"
    )
    return charts.boxplot_outliers(plants, "bud_count", ["species", "habitat"])


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count air readings by station and land use."""
    return charts.category_counts(
        load(spark, data_dir, "air_readings"), "station", "land_use"
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric plant columns."""
    return charts.correlation_matrix(
        load(spark, data_dir, "plant_samples"), ROW_POSITION
    )


def screen_engineered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric plant columns and their logs, square roots, products and ratios."""
    return screen_features(
        load(spark, data_dir, "plant_samples"), position=ROW_POSITION
    ).correlations


def explore_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the cleaned urban and suburban air readings, including an ozone-to-wind ratio feature."""
    return explore(
        load(spark, data_dir, "air_readings"),
        CleaningOptions(remove_duplicates=True, numeric_missing="mean"),
        features=[Ratio("ozone_per_wind", "ozone", "wind")],
        row_filter=RowFilter("land_use", levels=["urban", "suburban"]),
        position=ROW_POSITION,
    ).summary()


def explore_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ozone scatter points with trend values and box plot outliers, by land use, for wind from 1 to 10."""
    readings = load(spark, data_dir, "air_readings")
    options = CleaningOptions(remove_duplicates=True)
    filtered = explore(
        readings,
        options,
        row_filter=RowFilter("wind", bounds=(1, 10)),
        position=ROW_POSITION,
    ).rows
    scatter = chart_points(
        filtered, Chart(SCATTER_PLOT, "temperature", "ozone", "land_use")
    )
    outliers = chart_points(filtered, Chart(BOX_PLOT, "station", "ozone", "land_use"))
    output_columns = (ROW_POSITION, "station", "land_use", "temperature", "ozone")
    points = scatter.select(
        lit("scatter").alias("chart"), *output_columns, "trend_ozone"
    )
    return points.union(outliers.select(lit("box"), *output_columns, lit(None)))
