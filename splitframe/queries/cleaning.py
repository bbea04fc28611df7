"""Cleaning queries for the air and plant tables, covering individual steps and the full pipeline."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from splitframe.distributed.checkpoints import new_scratch_path
from splitframe.distributed.quantiles import column_quantiles
from splitframe.functions.columns import data_columns, numeric_columns, text_columns
from splitframe.operators import (
    date_columns,
    encoding,
    missing,
    outliers,
    scaling,
    tidy,
)
from splitframe.plans.cleaning import CleaningOptions, clean
from splitframe.queries.inputs import ROW_POSITION, load
from splitframe.sources.csv_tables import read_csv_with_schema, write_csv


def _measurement_columns(df: DataFrame) -> list[str]:
    return numeric_columns(df, data_columns(df, ROW_POSITION))


def _impute_by_method(
    methods: Sequence[str], impute: Callable[[str], DataFrame], columns: Sequence[str]
) -> DataFrame:
    results = (
        impute(method).select(ROW_POSITION, lit(method).alias("method"), *columns)
        for method in methods
    )
    return reduce(DataFrame.union, results)


def trim_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from the text columns of the air readings."""
    return tidy.trim_whitespace(load(spark, data_dir, "air_readings"))


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the air readings, keeping the first occurrence of each row."""
    return tidy.drop_duplicate_rows(load(spark, data_dir, "air_readings"), ROW_POSITION)


def detect_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect date columns in the air readings and report the counts used to classify each column."""
    return date_columns.profile_date_columns(load(spark, data_dir, "air_readings"))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the observed and received dates of each air reading."""
    air_df = load(spark, data_dir, "air_readings")
    return air_df.select(
        ROW_POSITION,
        date_columns.parse_date_column(air_df, "observed_on").alias("observed_date"),
        date_columns.parse_date_column(air_df, "received_at").alias("received_date"),
    )


def drop_missing_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop air readings with any missing measurement."""
    air_df = load(spark, data_dir, "air_readings")
    return missing.drop_missing_numeric(air_df, _measurement_columns(air_df))


def drop_missing_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop air readings with a null in any text column."""
    return missing.drop_missing_categorical(load(spark, data_dir, "air_readings"))


def impute_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare median, mean and zero imputation of missing plant measurements."""
    plants_df = load(spark, data_dir, "plant_samples")
    columns = _measurement_columns(plants_df)
    return _impute_by_method(
        missing.NUMERIC_FILLS,
        lambda method: missing.impute_numeric(plants_df, method, columns),
        columns,
    )


def impute_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mode and constant-label imputation of missing text values in the air readings."""
    air_df = load(spark, data_dir, "air_readings")
    return _impute_by_method(
        missing.TEXT_FILLS,
        lambda method: missing.impute_categorical(air_df, method),
        text_columns(air_df),
    )


def scale_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the air measurements to mean 0 and standard deviation 1."""
    air_df = load(spark, data_dir, "air_readings")
    return scaling.scale_zscore(air_df, _measurement_columns(air_df)).select(
        ROW_POSITION, *_measurement_columns(air_df)
    )


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale the plant measurements to the range 0 to 1."""
    plants_df = load(spark, data_dir, "plant_samples")
    columns = _measurement_columns(plants_df)
    return scaling.scale_minmax(plants_df, columns).select(ROW_POSITION, *columns)


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp the air measurements to their interquartile range (IQR) fences."""
    air_df = load(spark, data_dir, "air_readings")
    return outliers.cap_outliers(air_df, _measurement_columns(air_df)).select(
        ROW_POSITION, *_measurement_columns(air_df)
    )


def approx_cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp plant dry mass to IQR fences from approximate quartiles, and include the quartiles in the result."""
    plants_df = load(spark, data_dir, "plant_samples")
    q1, q3 = column_quantiles(plants_df, ["dry_mass"], [0.25, 0.75], approximate=True)[
        "dry_mass"
    ]
    capped_df = outliers.clamp_to_fences(
        plants_df, {"dry_mass": outliers.Fences.from_quartiles(q1, q3)}
    )
    return capped_df.select(
        ROW_POSITION,
        lit(q1).cast("double").alias("q1"),
        lit(q3).cast("double").alias("q3"),
        col("dry_mass").alias("dry_mass_capped"),
    )


def remove_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop plant samples whose height, mass or bud count is outside its IQR fences."""
    columns = ["stem_height", "dry_mass", "bud_count"]
    filtered_df = outliers.remove_outliers(
        load(spark, data_dir, "plant_samples"), columns
    )
    return tidy.nullify_nans(filtered_df.select(ROW_POSITION, "species", *columns))


def remove_outliers_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each air reading with the iteration of outlier removal that drops it, if any."""
    columns = ["ozone", "solar_r"]
    air_df = load(spark, data_dir, "air_readings")
    return outliers.flag_outliers_iteratively(
        air_df.select(ROW_POSITION, *columns), columns
    )


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each air reading's device, station and land use as integers."""
    columns = ["device_serial", "station", "land_use"]
    air_df = load(spark, data_dir, "air_readings")
    return encoding.label_encode(air_df.select(ROW_POSITION, *columns), columns)


def clean_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, impute, scale, cap and encode the air readings. Dates parsed from text become ISO strings."""
    air_df = load(spark, data_dir, "air_readings")
    options = CleaningOptions(
        coerce_dates=True,
        remove_duplicates=True,
        numeric_missing="median",
        categorical_missing="mode",
        scaling="zscore",
        scaling_columns=["wind", "temperature", "humidity"],
        outliers="cap",
        outlier_columns=["ozone", "solar_r", "wind"],
        encoding_columns=["land_use"],
    )
    cleaned_df = clean(air_df, options, ROW_POSITION).data
    return cleaned_df.withColumns(
        {name: col(name).cast("string") for name in text_columns(air_df)}
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a per-step audit of cleaning the air readings, dropping duplicates, incomplete rows and outliers."""
    options = CleaningOptions(
        coerce_dates=True,
        remove_duplicates=True,
        numeric_missing="drop",
        categorical_missing="drop",
        scaling="minmax",
        scaling_columns=["humidity"],
        outliers="remove",
        outlier_columns=["ozone", "solar_r"],
        encoding_columns=["land_use"],
    )
    return clean(load(spark, data_dir, "air_readings"), options, ROW_POSITION).audit()


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the air readings as CSV and read them back."""
    air_df = load(spark, data_dir, "air_readings")
    path = new_scratch_path(spark, "export")
    write_csv(air_df, path)
    return read_csv_with_schema(spark, path, air_df.schema)
