"""Feature engineering queries for the air and plant tables, and the end-to-end preparation job."""

from pyspark.sql import DataFrame, SparkSession

from splitframe.distributed.checkpoints import new_scratch_path
from splitframe.operators.encoding import one_hot_cells
from splitframe.operators.features import Bins, DateParts, Log, Product, Ratio, Sqrt
from splitframe.plans import preparation
from splitframe.plans.cleaning import CleaningOptions
from splitframe.plans.recipe import Delete, Step, apply_recipe
from splitframe.queries.inputs import ROW_POSITION, load, table_path


def _build_features(df: DataFrame, *steps: Step) -> DataFrame:
    engineered = apply_recipe(df, steps)
    return engineered.data.select(ROW_POSITION, *engineered.features)


def feature_log_sqrt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log and square root features for ozone and temperature, handling zero and negative values."""
    return _build_features(
        load(spark, data_dir, "air_readings"),
        Log("ozone_log", "ozone"),
        Sqrt("ozone_sqrt", "ozone"),
        Log("temperature_log", "temperature"),
        Sqrt("temperature_sqrt", "temperature"),
    )


def feature_product_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the product of ozone and solar radiation, and the ratio of ozone to wind."""
    return _build_features(
        load(spark, data_dir, "air_readings"),
        Product("ozone_by_solar", "ozone", "solar_r"),
        Ratio("ozone_per_wind", "ozone", "wind"),
    )


def feature_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year, month and weekday from each air reading's observation date."""
    return _build_features(
        load(spark, data_dir, "air_readings"), DateParts("observed", "observed_on")
    )


def feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each plant to one of four equal-width bins by stem height."""
    plants_df = load(spark, data_dir, "plant_samples")
    return _build_features(plants_df, Bins("bin", "stem_height", count=4, details=True))


def feature_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode plant species, using long format to keep the schema fixed."""
    return one_hot_cells(
        load(spark, data_dir, "plant_samples"), ROW_POSITION, "species"
    )


def feature_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build plant features with a recipe that reuses, replaces and drops its own derived columns."""
    return _build_features(
        load(spark, data_dir, "plant_samples"),
        Log(" log mass ", "dry_mass"),
        Product("petal area", "petal_length", "petal_width"),
        Ratio("shape", "sepal_length", "sepal_width"),
        Sqrt("petal side", "petal_area"),
        Ratio("shape", "petal_length", "petal_width"),
        Delete("petal_area"),
    )


def prepare_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the air readings, add features, export them as CSV and return the result."""
    options = CleaningOptions(
        remove_duplicates=True,
        numeric_missing="drop",
        categorical_missing="label",
        scaling="minmax",
        scaling_columns=["humidity"],
        outliers="remove",
        outlier_columns=["ozone", "solar_r"],
    )
    features = [
        Log("ozone_log", "ozone"),
        Sqrt("solar_root", "solar_r"),
        Product("heat_load", "temperature", "humidity"),
        Ratio("ozone_per_wind", "ozone", "wind"),
        DateParts("received", "received_at"),
    ]
    source_path = table_path(data_dir, "air_readings")
    output_path = new_scratch_path(spark, "prepared")
    prepared = preparation.prepare_dataset(
        spark, source_path, output_path, options, features, ROW_POSITION
    )
    return prepared.engineered.data
