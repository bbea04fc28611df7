"""Chart data, aggregated over the full dataset into results small enough to plot locally."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    covar_pop,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    regr_intercept,
    regr_slope,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from splitframe.distributed.checkpoints import materialize
from splitframe.distributed.quantiles import (
    COUNT_COL,
    QUARTILES,
    VALUE_COL,
    group_quantiles,
    value_counts,
)
from splitframe.distributed.skew import lookup_join
from splitframe.errors import InputError
from splitframe.functions.columns import (
    column,
    data_columns,
    numeric_columns,
    require_columns,
    require_numeric,
)
from splitframe.functions.numbers import (
    bin_number,
    clamp,
    finite_or_null,
    nan_as_null,
    number,
)
from splitframe.operators.co_moments import correlate_by_matrices
from splitframe.operators.outliers import IQR_MULTIPLIER
from splitframe.session import create_small_dataframe

HISTOGRAM_BINS = 20
SCATTER_GRID = 200
# Up to this many columns, pairwise correlation in the JVM is cheaper than starting Python workers.
NARROW_COLUMNS = 12


def histogram(df: DataFrame, x: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count finite values in equal-width, right-closed bins, including empty bins.

    The first bin is centred on the minimum and the last on the maximum. A constant column produces
    a single zero-width bin.
    """
    require_numeric(df, x)
    if bins < 2:
        raise InputError(f"A histogram needs at least 2 bins; got {bins}.")
    value = finite_or_null(number(x))
    low, high = df.agg(F.min(value), F.max(value)).first()
    if low == high:
        edges = [] if low is None else [low, high]
    else:
        width = (high - low) / (bins - 1)
        edges = [low + (index - 0.5) * width for index in range(bins + 1)]
    bins_df = create_small_dataframe(
        df.sparkSession,
        [(index, *bounds) for index, bounds in enumerate(pairwise(edges), start=1)],
        "bin_no int, bin_low double, bin_high double",
    )
    binned = df.groupBy(bin_number(value, edges[1:-1]).alias("bin_no"))
    counts_df = binned.agg(count("*").alias("n_values"))
    return bins_df.join(counts_df, "bin_no", "left").fillna(0, "n_values")


def linear_trend(df: DataFrame, x: str, y: str) -> DataFrame:
    """Return the least-squares line over all finite points, with its endpoints. The fit is null if x is constant."""
    require_numeric(df, x, y)
    points_df = df.select(
        finite_or_null(number(x)).alias("x"), finite_or_null(number(y)).alias("y")
    ).dropna()
    x_varies = F.min("x") < F.max("x")
    fit_df = points_df.agg(
        count("*").alias("n_points"),
        when(x_varies, regr_slope("y", "x")).alias("slope"),
        when(x_varies, regr_intercept("y", "x")).alias("intercept"),
        F.min("x").alias("x_min"),
        F.max("x").alias("x_max"),
    )
    return fit_df.withColumns(
        {
            f"y_at_{bound}": col("intercept") + col("slope") * col(f"x_{bound}")
            for bound in ("min", "max")
        }
    )


def scatter_points(df: DataFrame, x: str, y: str) -> DataFrame:
    """Return rows with finite x and y, adding the overall trend line's fitted value as ``trend_<y>``."""
    fit = linear_trend(df, x, y).first()
    trend = lit(fit.intercept).cast("double") + lit(fit.slope).cast("double") * number(
        x
    )
    return df.filter(
        finite_or_null(number(x)).isNotNull() & finite_or_null(number(y)).isNotNull()
    ).withColumn(f"trend_{y}", trend)


def scatter_density(
    df: DataFrame, x: str, y: str, colour: str | None = None, grid: int = SCATTER_GRID
) -> DataFrame:
    """Aggregate a scatter plot's finite points into a square grid spanning their range.

    Returns one row per non-empty cell and colour, with its point count and centroid. There is no
    sampling, so isolated outliers stay visible while the result remains small enough to plot.
    """
    require_numeric(df, x, y)
    require_columns(df, [colour] if colour else [])
    colour_cols = [column(colour).alias("colour")] if colour else []
    points_df = df.select(
        *colour_cols,
        finite_or_null(number(x)).alias("x"),
        finite_or_null(number(y)).alias("y"),
    ).dropna(subset=["x", "y"])
    x_low, x_high, y_low, y_high = points_df.agg(
        F.min("x"), F.max("x"), F.min("y"), F.max("y")
    ).first()

    def assign_cell(axis: str, low: float | None, high: float | None) -> Column:
        offset = (
            lit(0) if low == high else floor((col(axis) - low) / (high - low) * grid)
        )
        return least(offset + 1, lit(grid)).cast("int").alias(f"{axis}_cell")

    binned_df = points_df.select(
        assign_cell("x", x_low, x_high), assign_cell("y", y_low, y_high), "*"
    )
    return binned_df.groupBy(*binned_df.drop("x", "y").columns).agg(
        count("*").alias("n_points"),
        avg("x").alias("x_centre"),
        avg("y").alias("y_centre"),
    )


def _is_outlier(value: Column, q1: Column, q3: Column) -> Column:
    margin = IQR_MULTIPLIER * (q3 - q1)
    return ~value.between(q1 - margin, q3 + margin)


def _value_counts_and_quartiles(
    df: DataFrame, y: str, by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    require_numeric(df, y)
    require_columns(df, by)
    counts_df = value_counts(df, by, finite_or_null(number(y)))
    return counts_df, materialize(group_quantiles(counts_df, by, QUARTILES))


def boxplot_stats(df: DataFrame, y: str, by: Sequence[str]) -> DataFrame:
    """Compute the count, exact quartiles, whiskers and outlier count for each group with finite values.

    Whiskers extend to the most extreme values within the IQR fences, but never end inside the box.
    """
    counts_df, quartiles_df = _value_counts_and_quartiles(df, y, by)
    is_outlier = _is_outlier(col(VALUE_COL), col("q1"), col("q3"))
    inlier_value = when(~is_outlier, col(VALUE_COL))
    joined_df = lookup_join(counts_df, quartiles_df, by, "inner", null_safe=True)
    return joined_df.groupBy(*map(column, quartiles_df.columns)).agg(
        least(F.min(inlier_value), col("q1")).alias("whisker_low"),
        greatest(F.max(inlier_value), col("q3")).alias("whisker_high"),
        F.sum(when(is_outlier, col(COUNT_COL)).otherwise(0)).alias("n_outliers"),
    )


def boxplot_outliers(df: DataFrame, y: str, by: Sequence[str]) -> DataFrame:
    """Return rows outside their group's IQR fences, which a box plot draws as individual points."""
    _, quartiles_df = _value_counts_and_quartiles(df, y, by)
    lookup_df = quartiles_df.select(*map(column, by), struct("q1", "q3").alias("__box"))
    joined_df = lookup_join(df, lookup_df, by, "inner", null_safe=True)
    is_outlier = _is_outlier(
        finite_or_null(number(y)), col("__box.q1"), col("__box.q3")
    )
    return joined_df.filter(is_outlier).drop("__box")


def category_counts(df: DataFrame, x: str, colour: str | None = None) -> DataFrame:
    """Count rows by ``x``, or by ``x`` and ``colour`` with the total for each x in ``<x>_rows``."""
    group_cols = [x] if colour in (None, x) else [x, colour]
    require_columns(df, group_cols)
    counts_df = df.groupBy(*map(column, group_cols)).agg(count("*").alias("n_rows"))
    if len(group_cols) == 1:
        return counts_df
    counts_df = materialize(counts_df)
    totals_df = counts_df.groupBy(column(x)).agg(F.sum("n_rows").alias(f"{x}_rows"))
    return lookup_join(counts_df, totals_df, [x], "inner", null_safe=True)


def _correlate_by_cells(rows: DataFrame) -> DataFrame:
    """Compute ``correlate_by_matrices`` in the JVM, at the cost of exploding every row into column pairs."""
    exploded_df = rows.select("values", posexplode("values").alias("i", "x"))
    pairs_df = exploded_df.select(
        "i", "x", posexplode(F.slice("values", 1, col("i") + 1)).alias("j", "y")
    )

    x = when(col("y").isNotNull(), col("x"))
    y = when(col("x").isNotNull(), col("y"))
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return pairs_df.groupBy("i", "j").agg(
        count(x).alias("n_pairs"),
        when(both_vary, clamp(nan_as_null(pearson), -1.0, 1.0)).alias("correlation"),
    )


def correlation_matrix(df: DataFrame, position: str | None = None) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair of numeric columns, in long format.

    Each pair uses pairwise-complete rows and is null if either column is constant on those rows.
    One triangle of the matrix is aggregated in a single pass and then mirrored, without shuffling
    input rows. Tables wider than ``NARROW_COLUMNS`` are aggregated in batches using matrix products.
    """
    numeric_cols = numeric_columns(df, data_columns(df, position))
    if len(numeric_cols) < 2:
        raise InputError("A correlation matrix needs at least two numeric columns.")

    # An all-null row does not affect the statistics, but ensures every pair appears even for empty input.
    null_row_df = create_small_dataframe(
        df.sparkSession, [([None] * len(numeric_cols),)], "values array<double>"
    )
    arrays_df = df.select(
        array(*map(number, numeric_cols)).alias("values")
    ).unionByName(null_row_df)
    triangle_df = (
        _correlate_by_cells(arrays_df)
        if len(numeric_cols) <= NARROW_COLUMNS
        else correlate_by_matrices(arrays_df)
    )

    symmetric_pairs = array_distinct(array(array("i", "j"), array("j", "i")))
    return triangle_df.withColumn(
        "pair", explode(symmetric_pairs.cast("array<array<int>>"))
    ).select(
        get(lit(numeric_cols), col("pair")[0]).alias("column_x"),
        get(lit(numeric_cols), col("pair")[1]).alias("column_y"),
        "n_pairs",
        "correlation",
    )
