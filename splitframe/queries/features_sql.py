"""DuckDB reference SQL for the feature queries."""

from splitframe.queries.cleaning_sql import MINMAX_SCALED
from splitframe.queries.common_sql import (
    AIR,
    AIR_NUMERIC_COLUMNS,
    AIR_TEXT_COLUMNS,
    PLANT_NUMERIC_COLUMNS,
    TRIMMED_AIR,
    date,
    for_each_column,
    deduplicate_sql,
    nan_to_null_sql,
    within_fences_sql,
)


def _clip_negative_sql(expr: str) -> str:
    return f"CASE WHEN {expr} < 0 THEN 0 ELSE {expr} END::DOUBLE"


def _date_parts_sql(prefix: str, date_expr: str) -> str:
    return f"""strftime({date_expr}, '%Y') AS {prefix}_year, strftime({date_expr}, '%m') AS {prefix}_month,
    dayname({date_expr}) AS {prefix}_weekday"""


_LOG_AND_SQRT = f"ln(1 + {_clip_negative_sql('@')}) AS @_log, sqrt({_clip_negative_sql('@')}) AS @_sqrt"

FEATURE_LOG_SQRT = f"SELECT row_pos, {for_each_column(_LOG_AND_SQRT, ('ozone', 'temperature'))} FROM ({AIR})"

FEATURE_PRODUCT_RATIO = f"""
SELECT row_pos, ozone::DOUBLE * solar_r AS ozone_by_solar, ozone / nullif(wind, 0) AS ozone_per_wind
FROM ({AIR})"""

FEATURE_DATE_PARTS = f"""
SELECT row_pos, {_date_parts_sql("observed", "observed")}
FROM (SELECT row_pos, {date("observed_on")} AS observed FROM air_readings)"""

FEATURE_ONE_HOT = r"""
WITH named AS (
    SELECT species AS level_value, (row_number() OVER (ORDER BY species))::INTEGER AS level_no,
        regexp_replace(trim(regexp_replace(species, '[^A-Za-z0-9]+', '_', 'g'), '_'), '^(\d|$)', 'X\1') AS base
    FROM (SELECT DISTINCT species FROM plant_samples WHERE species IS NOT NULL)
),
levels AS (
    SELECT level_no, level_value, 'species_' || base
        || if(level_no = min(level_no) OVER (PARTITION BY lower(base)), '', '__' || level_no) AS column_name
    FROM named
)
SELECT row_pos, level.*, (species IS NOT DISTINCT FROM level.level_value)::INTEGER AS flag
FROM (SELECT row_pos, species, unnest((SELECT list(levels) FROM levels)) AS level FROM plant_samples)"""

FEATURE_RECIPE = f"""
SELECT row_pos, ln(1 + {_clip_negative_sql("dry_mass")}) AS log_mass,
    petal_length / nullif(petal_width, 0) AS shape,
    sqrt({_clip_negative_sql("petal_length * petal_width")}) AS petal_side
FROM (SELECT row_pos, {for_each_column(nan_to_null_sql("@") + " AS @", PLANT_NUMERIC_COLUMNS)} FROM plant_samples)"""

PREPARE_DATASET = f"""
WITH scaled AS MATERIALIZED (
    SELECT * REPLACE (
        {for_each_column("coalesce(nullif(@, ''), 'Missing') AS @", AIR_TEXT_COLUMNS)}, {for_each_column(MINMAX_SCALED, ["humidity"])}
    )
    FROM ({deduplicate_sql(TRIMMED_AIR)}) WHERE {for_each_column("@ IS NOT NULL", AIR_NUMERIC_COLUMNS, " AND ")}
)
SELECT *, ln(1 + {_clip_negative_sql("ozone")}) AS ozone_log, sqrt({_clip_negative_sql("solar_r")}) AS solar_root,
    temperature * humidity AS heat_load, ozone / nullif(wind, 0) AS ozone_per_wind,
    {_date_parts_sql("received", "received_at")}
FROM scaled WHERE {for_each_column(within_fences_sql("scaled", "@"), ("ozone", "solar_r"), " AND ")}"""
