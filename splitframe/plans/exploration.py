"""Exploratory analysis job: clean, add features, filter, then summarize and chart the result."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from splitframe.errors import require_choice
from splitframe.functions.columns import (
    data_columns,
    numeric_columns,
    require_columns,
    text_columns,
)
from splitframe.operators import charts, filters
from splitframe.operators.profiling import column_profile, numeric_summary
from splitframe.plans.cleaning import CleaningOptions, clean
from splitframe.plans.recipe import Step, apply_recipe

# User-facing chart type names.
HISTOGRAM = "Histogram"
SCATTER_PLOT = "Scatter plot"
BOX_PLOT = "Box plot"
BAR_CHART = "Bar chart"
HEATMAP = "Correlation heatmap"
PLOT_TYPES = (HISTOGRAM, SCATTER_PLOT, BOX_PLOT, BAR_CHART, HEATMAP)


@dataclass(frozen=True)
class Chart:
    """A chart type and its columns. Unspecified axes are inferred from the data."""

    plot_type: str = HISTOGRAM
    x: str | None = None
    y: str | None = None
    colour: str | None = None

    def __post_init__(self) -> None:
        require_choice("plot type", self.plot_type, PLOT_TYPES)

    @property
    def groups(self) -> list[str]:
        """The grouping columns for a box plot."""
        return [self.x] if self.colour in (None, self.x) else [self.x, self.colour]


@dataclass(frozen=True)
class RowFilter:
    """A single-column filter that uses ``bounds`` for a numeric column and ``levels`` otherwise."""

    column: str | None = None
    bounds: tuple[float, float] | None = None
    levels: Collection[str] | None = None

    def __call__(self, df: DataFrame) -> DataFrame:
        range_filtered = filters.filter_range(df, self.column, self.bounds)
        return filters.filter_levels(range_filtered, self.column, self.levels)


def _suggest_y(
    plot_type: str, x: str | None, numeric_cols: Sequence[str]
) -> str | None:
    unused_cols = (
        [name for name in numeric_cols if name != x]
        if plot_type == SCATTER_PLOT
        else []
    )
    return next(iter([*unused_cols, *numeric_cols]), None)


def suggest_charts(
    df: DataFrame, position: str | None = None, plot_types: Sequence[str] = PLOT_TYPES
) -> list[Chart]:
    """Suggest default axes for each chart type, using the first suitable column.

    For X, box plots and bar charts prefer a low-cardinality string column; other charts prefer a numeric one.
    Y is numeric and, for scatter plots, differs from X where possible.
    """
    data_cols = data_columns(df, position)
    numeric_cols = numeric_columns(df, data_cols)
    categorical_plots = {BOX_PLOT, BAR_CHART}.intersection(plot_types)
    profile_rows = (
        column_profile(df, position).filter("is_grouping").collect()
        if categorical_plots
        else []
    )
    group_cols = [
        *text_columns(df, [row.column_name for row in profile_rows]),
        *text_columns(df, data_cols),
    ]

    def suggest_chart(plot_type: str) -> Chart:
        x = next(
            iter(
                [
                    *(group_cols if plot_type in categorical_plots else numeric_cols),
                    *data_cols,
                ]
            ),
            None,
        )
        return Chart(plot_type, x, _suggest_y(plot_type, x, numeric_cols))

    return [suggest_chart(plot_type) for plot_type in plot_types]


def _with_default_axes(df: DataFrame, chart: Chart, position: str | None) -> Chart:
    if chart.x is None:
        chart = replace(chart, x=suggest_charts(df, position, [chart.plot_type])[0].x)
    if chart.y is None:
        numeric_cols = numeric_columns(df, data_columns(df, position))
        chart = replace(chart, y=_suggest_y(chart.plot_type, chart.x, numeric_cols))
    return chart


def chart_points(
    df: DataFrame, chart: Chart, position: str | None = None
) -> DataFrame | None:
    """Return a scatter plot's points or a box plot's outliers, or None for other chart types."""
    if chart.plot_type not in (SCATTER_PLOT, BOX_PLOT):
        return None
    chart = _with_default_axes(df, chart, position)
    require_columns(df, chart.groups)
    if chart.plot_type == SCATTER_PLOT:
        return charts.scatter_points(df, chart.x, chart.y)
    return charts.boxplot_outliers(df, chart.y, chart.groups)


def chart_numbers(
    df: DataFrame, chart: Chart, position: str | None = None
) -> DataFrame:
    """Compute the aggregate statistics for a chart. See ``chart_points`` for individual data points."""
    if chart.plot_type == HEATMAP:
        return charts.correlation_matrix(df, position)
    chart = _with_default_axes(df, chart, position)
    if chart.plot_type == HISTOGRAM:
        return charts.histogram(df, chart.x)
    if chart.plot_type == SCATTER_PLOT:
        return charts.linear_trend(df, chart.x, chart.y)
    if chart.plot_type == BAR_CHART:
        return charts.category_counts(df, chart.x, chart.colour)
    return charts.boxplot_stats(df, chart.y, chart.groups)


@dataclass(frozen=True)
class Exploration:
    """Filtered rows, with summary, chart and preview views computed on demand."""

    rows: DataFrame
    chart: Chart
    position: str | None

    def summary(self) -> DataFrame:
        return numeric_summary(self.rows, self.position)

    def chart_numbers(self) -> DataFrame:
        return chart_numbers(self.rows, self.chart, self.position)

    def chart_points(self) -> DataFrame | None:
        return chart_points(self.rows, self.chart, self.position)

    def preview(self) -> DataFrame:
        return filters.preview(self.rows, self.position)


def explore(
    df: DataFrame,
    options: CleaningOptions = CleaningOptions(),
    features: Sequence[Step] = (),
    row_filter: RowFilter = RowFilter(),
    chart: Chart = Chart(),
    position: str | None = None,
) -> Exploration:
    """Clean a DataFrame, add features and filter. The filter runs last so it cannot affect fitted statistics."""
    cleaned = clean(df, options, position)
    return Exploration(
        row_filter(apply_recipe(cleaned.data, features).data), chart, cleaned.position
    )
