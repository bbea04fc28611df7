"""DuckDB reference SQL for the exploration queries."""

from splitframe.queries.common_sql import (
    AIR_NUMERIC_COLUMNS,
    AIR_TEXT_COLUMNS,
    PLANT_NUMERIC_COLUMNS,
    PLANT_TEXT_COLUMNS,
    TRIMMED_AIR,
    boxplot_stats_sql,
    for_each_column,
    deduplicate_sql,
    nan_to_null_sql,
    unpivot_sql,
)

_PLANT_VALUES = unpivot_sql(
    "plant_samples", PLANT_NUMERIC_COLUMNS, nan_to_null_sql("@")
)
_IS_GROUPABLE = "count(DISTINCT @) BETWEEN 2 AND greatest(20, (count(*) + 9) // 10)"

PREVIEW_ROWS = "SELECT * FROM air_readings ORDER BY row_pos LIMIT 10"

FILTER_RANGE = "SELECT * FROM air_readings WHERE temperature BETWEEN 10 AND 25"

FILTER_LEVELS = "SELECT * FROM air_readings WHERE land_use IN ('urban', 'coastal', '')"

FILTER_DOMAINS = f"""
SELECT DISTINCT column_name, value AS level_value FROM ({unpivot_sql("plant_samples", PLANT_TEXT_COLUMNS)})
UNION ALL BY NAME
SELECT column_name, min(value) AS min_value, max(value) AS max_value,
    floor(min(value)) AS slider_min, ceil(max(value)) AS slider_max
FROM ({_PLANT_VALUES}) GROUP BY column_name"""

DATASET_OVERVIEW = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS n_rows, {len(numeric_columns + other_columns)}::BIGINT AS n_columns,
        {for_each_column(f"count(*) - count({nan_to_null_sql('@')})", numeric_columns, " + ")}
        + {for_each_column("count(*) - count(@)", other_columns, " + ")} AS n_missing
    FROM {table}"""
    for table, numeric_columns, other_columns in (
        (
            "air_readings",
            AIR_NUMERIC_COLUMNS,
            (*AIR_TEXT_COLUMNS, "received_at", "verified"),
        ),
        ("plant_samples", PLANT_NUMERIC_COLUMNS, PLANT_TEXT_COLUMNS),
    )
)

COLUMN_PROFILE = f"""
WITH described AS (
    SELECT column_name, (row_number() OVER ())::INTEGER AS column_no,
        CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END
            AS data_type
    FROM (DESCRIBE SELECT * EXCLUDE (row_pos) FROM air_readings)
),
counted AS (
    SELECT column_name, count(DISTINCT value) AS n_distinct, {for_each_column(_IS_GROUPABLE, ["value"])} AS suits
    FROM ({unpivot_sql("air_readings", AIR_TEXT_COLUMNS)}) GROUP BY column_name
)
SELECT described.*,
    CASE WHEN data_type IN ('int', 'double') THEN 'numeric' WHEN data_type = 'string' THEN 'categorical'
        ELSE 'other' END AS column_role,
    n_distinct, coalesce(suits, false) AS is_grouping
FROM described LEFT JOIN counted USING (column_name)"""

NUMERIC_SUMMARY = f"""
SELECT column_name, avg(value) AS mean, median(value) AS median, stddev_samp(value) AS sd,
    count(*) - count(value) AS n_missing
FROM ({_PLANT_VALUES}) GROUP BY column_name"""

SUGGEST_AXES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, plot_type,
        CASE WHEN plot_type IN ('Box plot', 'Bar chart') THEN (
            SELECT CASE {for_each_column(f"WHEN {_IS_GROUPABLE} THEN '@'", text_columns, " ")} ELSE '{text_columns[0]}' END FROM {table}
        ) ELSE '{numeric_columns[0]}' END AS x_column,
        if(plot_type = 'Scatter plot', '{numeric_columns[1]}', '{numeric_columns[0]}') AS y_column
    FROM unnest(['Histogram', 'Scatter plot', 'Box plot', 'Bar chart', 'Correlation heatmap']) t(plot_type)"""
    for table, numeric_columns, text_columns in (
        ("air_readings", AIR_NUMERIC_COLUMNS, AIR_TEXT_COLUMNS),
        ("plant_samples", PLANT_NUMERIC_COLUMNS, PLANT_TEXT_COLUMNS),
    )
)

HISTOGRAM_COUNTS = """
WITH masses AS (SELECT dry_mass AS value FROM plant_samples WHERE isfinite(dry_mass)),
extent AS (SELECT min(value) AS low, (max(value) - min(value)) / 19 AS width FROM masses HAVING count(*) > 0),
bins AS (
    SELECT bin_no::INTEGER AS bin_no, low + (bin_no - 1.5) * width AS bin_low,
        low + (bin_no - 0.5) * width AS bin_high
    FROM (SELECT *, unnest(generate_series(1, if(width = 0, 1, 20))) AS bin_no FROM extent)
)
SELECT *, (SELECT count(*) FROM masses WHERE value > bin_low AND value <= bin_high OR bin_low = bin_high)
    AS n_values
FROM bins"""

LINEAR_TREND = """
SELECT *, intercept + slope * x_min AS y_at_min, intercept + slope * x_max AS y_at_max
FROM (
    SELECT count(*) AS n_points,
        CASE WHEN count(DISTINCT temperature) > 1 THEN regr_slope(ozone, temperature) END AS slope,
        CASE WHEN count(DISTINCT temperature) > 1 THEN regr_intercept(ozone, temperature) END AS intercept,
        min(temperature) AS x_min, max(temperature) AS x_max
    FROM air_readings WHERE isfinite(temperature) AND ozone IS NOT NULL
)"""

_GRID_CELL = """1 + least(199, floor(
    coalesce((@ - min(@) OVER ()) / nullif(max(@) OVER () - min(@) OVER (), 0), 0) * 200
))::INTEGER AS @_cell"""

SCATTER_DENSITY = f"""
SELECT x_cell, y_cell, colour, count(*) AS n_points, avg(x) AS x_centre, avg(y) AS y_centre
FROM (
    SELECT *, {for_each_column(_GRID_CELL, "xy")}
    FROM (SELECT temperature AS x, ozone::DOUBLE AS y, land_use AS colour FROM air_readings)
    WHERE isfinite(x) AND isfinite(y)
)
GROUP BY ALL"""

BOXPLOT_STATS = boxplot_stats_sql(
    "SELECT species, habitat, bud_count::DOUBLE AS value FROM plant_samples",
    ("species", "habitat"),
)

BOXPLOT_OUTLIERS = """
SELECT * EXCLUDE (q1, q3) FROM (
    SELECT row_pos, species, habitat, bud_count,
        quantile_cont(bud_count, 0.25) OVER box AS q1, quantile_cont(bud_count, 0.75) OVER box AS q3
    FROM plant_samples WINDOW box AS (PARTITION BY species, habitat)
)
WHERE bud_count NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)"""

CATEGORY_COUNTS = """
SELECT station, land_use, count(*) AS n_rows,
    (sum(count(*)) OVER (PARTITION BY station))::BIGINT AS station_rows
FROM air_readings GROUP BY station, land_use"""

_PAIRWISE_CORRELATION = """pairs AS (
    SELECT a.name AS column_x, b.name AS column_y,
        if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
    FROM cells a JOIN cells b USING (row_pos)
)
SELECT column_x, column_y, count(x) AS n_pairs,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs GROUP BY ALL"""

CORRELATION_MATRIX = f"""
WITH cells AS MATERIALIZED (
    {for_each_column(f"SELECT row_pos, '@' AS name, {nan_to_null_sql('@')} AS value FROM plant_samples", PLANT_NUMERIC_COLUMNS, " UNION ALL ")}
),
{_PAIRWISE_CORRELATION}"""

_FEATURES = {
    **{x: x for x in PLANT_NUMERIC_COLUMNS},
    **{f"log_{x}": f"ln(1 + if({x} < 0, 0, {x}))" for x in PLANT_NUMERIC_COLUMNS},
    **{f"sqrt_{x}": f"sqrt(if({x} < 0, 0, {x}))" for x in PLANT_NUMERIC_COLUMNS},
    **{
        f"{x}_times_{y}": f"{x} * {y}"
        for i, x in enumerate(PLANT_NUMERIC_COLUMNS)
        for y in PLANT_NUMERIC_COLUMNS[i:]
    },
    **{
        f"{x}_per_{y}": f"{x} / nullif({y}, 0)"
        for x in PLANT_NUMERIC_COLUMNS
        for y in PLANT_NUMERIC_COLUMNS
        if x != y
    },
}

SCREEN_ENGINEERED_FEATURES = f"""
WITH features AS (
    SELECT row_pos, unnest({list(_FEATURES)}) AS name, unnest([{", ".join(_FEATURES.values())}]) AS value
    FROM (SELECT row_pos, {for_each_column("if(isfinite(@::DOUBLE), @::DOUBLE, NULL) AS @", PLANT_NUMERIC_COLUMNS)} FROM plant_samples)
),
cells AS MATERIALIZED (SELECT row_pos, name, if(isfinite(value), value, NULL) AS value FROM features),
{_PAIRWISE_CORRELATION}"""

EXPLORE_DATASET = f"""
WITH filled AS (
    SELECT land_use, {for_each_column("coalesce(@::DOUBLE, avg(@) OVER (), 0) AS @", AIR_NUMERIC_COLUMNS)}
    FROM ({deduplicate_sql(TRIMMED_AIR)})
),
kept AS MATERIALIZED (
    SELECT *, ozone / nullif(wind, 0) AS ozone_per_wind FROM filled WHERE land_use IN ('urban', 'suburban')
)
SELECT column_name, count(value) AS n_values, count(*) - count(value) AS n_missing,
    avg(value) AS mean, median(value) AS median, stddev_samp(value) AS sd
FROM ({unpivot_sql("kept", (*AIR_NUMERIC_COLUMNS, "ozone_per_wind"))}) GROUP BY column_name"""

EXPLORE_CHART_POINTS = f"""
WITH kept AS MATERIALIZED (
    SELECT row_pos, station, land_use, temperature, ozone FROM ({deduplicate_sql(TRIMMED_AIR)})
    WHERE wind BETWEEN 1 AND 10 AND ozone IS NOT NULL
)
SELECT 'scatter' AS chart, *,
    regr_intercept(ozone, temperature) OVER () + regr_slope(ozone, temperature) OVER () * temperature AS trend_ozone
FROM kept WHERE isfinite(temperature)
UNION ALL
SELECT 'box', * EXCLUDE (q1, q3), NULL FROM (
    SELECT *, quantile_cont(ozone, 0.25) OVER box AS q1, quantile_cont(ozone, 0.75) OVER box AS q3
    FROM kept WINDOW box AS (PARTITION BY station, land_use)
)
WHERE ozone NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)"""
