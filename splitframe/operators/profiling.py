"""Data profiling: table size, column roles and summary statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    map_from_arrays,
    sqrt,
    when,
    xxhash64,
)

from splitframe.distributed.quantiles import QUARTILES, column_quantiles, sketch_columns
from splitframe.distributed.stacking import (
    column_stats,
    stack_columns,
    stacked_column_name,
)
from splitframe.functions.columns import (
    column,
    data_columns,
    numeric_columns,
    get_column_role,
    text_columns,
)
from splitframe.functions.numbers import nan_as_null, number, sample_variance
from splitframe.operators.tidy import nullify_nans
from splitframe.session import create_small_dataframe

# A text column is groupable if its cardinality is at least 2 and at most
# max(GROUPING_LEVELS, ceil(n_rows / ROWS_PER_LEVEL)).
GROUPING_LEVELS = 20
ROWS_PER_LEVEL = 10

# 2^16 HyperLogLog registers give distinct counts a standard error of about 0.4%.
_SKETCH_BITS = 16


def dataset_overview(df: DataFrame, position_col: str | None = None) -> DataFrame:
    """Return one row with the counts of rows, data columns, and cells that are null or NaN."""
    names = data_columns(df, position_col)
    # The optimizer constant-folds the count of a null literal column, so such columns add no cost.
    counts = array(lit(0).cast("bigint"), *(count(column(name)) for name in names))
    return (
        nullify_nans(df)
        .agg(count("*").alias("n_rows"), counts.alias("counts"))
        .select(
            "n_rows",
            lit(len(names)).cast("bigint").alias("n_columns"),
            aggregate(
                "counts",
                col("n_rows") * len(names),
                lambda acc, n_values: acc - n_values,
            ).alias("n_missing"),
        )
    )


def _n_missing() -> Column:
    return (col("n_rows") - col("n_values")).alias("n_missing")


def _is_groupable(n_distinct: Column, n_rows: Column) -> Column:
    return n_distinct.between(
        2, greatest(lit(GROUPING_LEVELS), ceil(n_rows / ROWS_PER_LEVEL))
    )


def column_profile(df: DataFrame, position_col: str | None = None) -> DataFrame:
    """Return each data column's type and role, plus the distinct count and groupable flag for text columns."""
    fields = [field for field in df.schema if field.name != position_col]
    text_cols = text_columns(df, [field.name for field in fields])
    schema_df = create_small_dataframe(
        df.sparkSession,
        [
            (
                field.name,
                index,
                field.dataType.simpleString().removesuffix("_ntz"),
                get_column_role(field.dataType),
            )
            for index, field in enumerate(fields, start=1)
        ],
        "column_name string, column_no int, data_type string, column_role string",
    )
    value_counts = (
        stack_columns(df, map(column, text_cols))
        .groupBy("column_index", "value")
        .count()
    )
    distinct_counts = value_counts.groupBy(stacked_column_name(text_cols)).agg(
        count("value").alias("n_distinct"),
        _is_groupable(count("value"), F.sum("count")).alias("is_grouping"),
    )
    default_count = when(col("column_name").isin(text_cols), 0)
    profile = schema_df.join(distinct_counts, "column_name", "left").fillna(
        False, "is_grouping"
    )
    return profile.withColumn("n_distinct", coalesce("n_distinct", default_count))


def approx_column_cardinality(df: DataFrame) -> DataFrame:
    """Estimate each text column's distinct count in a single pass that shuffles only sketches."""
    # Hash values first: the sketch skips empty strings, which should count as a distinct value.
    sketch = hll_sketch_agg(
        when(col("value").isNotNull(), xxhash64("value")), _SKETCH_BITS
    )
    text_cols = {name: column(name) for name in text_columns(df)}
    estimate = hll_sketch_estimate(sketch)
    return column_stats(
        df,
        text_cols,
        sketching=True,
        n_values=count("value"),
        distinct_estimate=estimate,
    ).select(
        "column_name",
        "n_rows",
        _n_missing().alias("n_null"),
        "distinct_estimate",
        _is_groupable(col("distinct_estimate"), col("n_rows")).alias("is_grouping"),
    )


def numeric_summary(df: DataFrame, position_col: str | None = None) -> DataFrame:
    """Compute each numeric column's value and missing counts, mean, exact median and sample standard deviation."""
    names = numeric_columns(df, data_columns(df, position_col))
    medians = [median for (median,) in column_quantiles(df, names, [0.5]).values()]
    median_map = map_from_arrays(
        lit(names).cast("array<string>"), lit(medians).cast("array<double>")
    )
    moments = column_stats(
        df,
        {name: number(name) for name in names},
        n_values=count("value"),
        mean=nan_as_null(avg("value")),
        sd=sqrt(sample_variance(col("value"))),
    )
    median = median_map[col("column_name")].alias("median")
    return moments.select("column_name", "n_values", _n_missing(), "mean", median, "sd")


def approx_numeric_quartiles(
    df: DataFrame, position_col: str | None = None
) -> DataFrame:
    """Compute each numeric column's approximate quartiles and exact counts, min and max in a single pass."""
    sketches = sketch_columns(
        df, numeric_columns(df, data_columns(df, position_col)), QUARTILES.values()
    )
    quartiles = (
        col("estimates")[index].alias(name) for index, name in enumerate(QUARTILES)
    )
    return sketches.select(
        "column_name", "n_values", _n_missing(), "min_value", *quartiles, "max_value"
    )
