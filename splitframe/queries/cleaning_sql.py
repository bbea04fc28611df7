"""DuckDB SQL equivalents of the cleaning queries."""

from splitframe.queries.common_sql import (
    AIR,
    AIR_NUMERIC_COLUMNS,
    AIR_TEXT_COLUMNS,
    PLANT_NUMERIC_COLUMNS,
    TRIMMED_AIR,
    date,
    for_each_column,
    iqr_fence_sql,
    deduplicate_sql,
    nan_to_null_sql,
    unpivot_sql,
    trim_sql,
    within_fences_sql,
)

_VALUE = nan_to_null_sql("@")


def _impute_mode_sql(table: str) -> str:
    mode = f"(SELECT @ FROM {table} WHERE @ <> '' GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1)"
    return f"coalesce(nullif(@, ''), {mode})"


def _zscore_sql(table: str) -> str:
    stddev = f"CASE WHEN min({_VALUE}) < max({_VALUE}) THEN stddev_samp({_VALUE}) END"
    return f"({_VALUE} - (SELECT avg({_VALUE}) FROM {table})) / (SELECT {stddev} FROM {table}) AS @"


def _cap_outliers_sql(table: str) -> str:
    clamped = f"least(greatest(@, {iqr_fence_sql(table, '@', -1)}), {iqr_fence_sql(table, '@', 1)})"
    return f"CASE WHEN {_VALUE} IS NOT NULL THEN {clamped} END AS @"


TRIM_WHITESPACE = f"SELECT * REPLACE ({for_each_column(trim_sql('@') + ' AS @', AIR_TEXT_COLUMNS)}) FROM air_readings"

DROP_DUPLICATE_ROWS = deduplicate_sql(AIR)

DETECT_DATE_COLUMNS = f"""
SELECT *, n_parsed > 0 AND 5 * (n_parsed + n_blank) >= 4 * n_rows AS converted
FROM (
    SELECT column_name, count(*) AS n_rows,
        count(*) FILTER (coalesce({trim_sql("value")}, '') = '') AS n_blank,
        count({date("value")}) AS n_parsed
    FROM ({unpivot_sql("air_readings", AIR_TEXT_COLUMNS)}) GROUP BY column_name
)
UNION ALL
SELECT 'received_at', count(*), count(*) - count(received_at), count(received_at), true FROM air_readings"""

PARSE_DATES = f"""
SELECT row_pos, {date("observed_on")} AS observed_date, received_at::DATE AS received_date
FROM air_readings"""

DROP_MISSING_NUMERIC = f"SELECT * FROM air_readings WHERE {for_each_column(_VALUE + ' IS NOT NULL', AIR_NUMERIC_COLUMNS, ' AND ')}"

DROP_MISSING_CATEGORICAL = f"SELECT * FROM air_readings WHERE {for_each_column('@ IS NOT NULL', AIR_TEXT_COLUMNS, ' AND ')}"

IMPUTE_NUMERIC = " UNION ALL ".join(
    f"""SELECT row_pos, '{method}' AS method, {for_each_column(f"coalesce({_VALUE}, {fill}, 0) AS @", PLANT_NUMERIC_COLUMNS)}
    FROM plant_samples"""
    for method, fill in (
        ("median", f"(SELECT median({_VALUE}) FROM plant_samples)"),
        ("mean", f"(SELECT avg({_VALUE}) FROM plant_samples)"),
        ("zero", "0"),
    )
)

IMPUTE_CATEGORICAL = f"""
SELECT row_pos, 'mode' AS method, {for_each_column(_impute_mode_sql("air_readings") + " AS @", AIR_TEXT_COLUMNS)} FROM air_readings
UNION ALL
SELECT row_pos, 'label', {for_each_column("coalesce(nullif(@, ''), 'Missing')", AIR_TEXT_COLUMNS)} FROM air_readings"""

SCALE_ZSCORE = f"SELECT row_pos, {for_each_column(_zscore_sql('air_readings'), AIR_NUMERIC_COLUMNS)} FROM air_readings"

_VALUE_RANGE = f"(max({_VALUE}) OVER () - min({_VALUE}) OVER ())"
MINMAX_SCALED = f"""CASE WHEN {_VALUE_RANGE} > 0 AND isfinite({_VALUE_RANGE})
    THEN ({_VALUE} - min({_VALUE}) OVER ()) / {_VALUE_RANGE} ELSE 0 END AS @"""

SCALE_MINMAX = f"SELECT row_pos, {for_each_column(MINMAX_SCALED, PLANT_NUMERIC_COLUMNS)} FROM plant_samples"

CAP_OUTLIERS = f"SELECT row_pos, {for_each_column(_cap_outliers_sql('air_readings'), AIR_NUMERIC_COLUMNS)} FROM air_readings"

REMOVE_OUTLIERS = f"""
SELECT row_pos, species, {for_each_column(_VALUE + " AS @", ("stem_height", "dry_mass"))}, bud_count
FROM plant_samples
WHERE {for_each_column(within_fences_sql("plant_samples", "@"), ("stem_height", "dry_mass", "bud_count"), " AND ")}"""

_Q1, _Q3 = (f"quantile_cont(@::DOUBLE, {level}) OVER ()" for level in (0.25, 0.75))
_IS_OUTLIER = f"coalesce(@ NOT BETWEEN {_Q1} - 1.5 * ({_Q3} - {_Q1}) AND {_Q3} + 1.5 * ({_Q3} - {_Q1}), false)"

REMOVE_OUTLIERS_UNTIL_STABLE = f"""
WITH RECURSIVE passes AS (
    SELECT row_pos, ozone, solar_r, 0 AS pass, false AS removed, true AS goes_on FROM air_readings
    UNION ALL
    SELECT *, bool_or(removed) OVER () FROM (
        SELECT row_pos, ozone, solar_r, pass + 1, {for_each_column(_IS_OUTLIER, ("ozone", "solar_r"), " OR ")} AS removed
        FROM passes WHERE goes_on AND NOT passes.removed
    )
)
SELECT row_pos, ozone, solar_r, max(pass) FILTER (removed) AS removed_in_round FROM passes GROUP BY ALL"""

_LABEL_CODE = "CASE WHEN @ IS NOT NULL THEN dense_rank() OVER (ORDER BY @ NULLS LAST) END AS @_encoded"

LABEL_ENCODE = f"SELECT row_pos, {for_each_column('@', AIR_TEXT_COLUMNS[:3])}, {for_each_column(_LABEL_CODE, AIR_TEXT_COLUMNS[:3])} FROM air_readings"

_IS_DATE = "(SELECT converted FROM detected WHERE column_name = '@')"
_WITH_PARSED_DATES = f"""
SELECT * REPLACE (
    received_at::DATE AS received_at,
    {for_each_column(f"CASE WHEN {_IS_DATE} THEN {date('@')}::VARCHAR ELSE @ END AS @", AIR_TEXT_COLUMNS)}
) FROM ({TRIMMED_AIR})"""
_PREPROCESSING_CTES = f"""
detected AS MATERIALIZED ({DETECT_DATE_COLUMNS}),
unrepeated AS MATERIALIZED ({deduplicate_sql(_WITH_PARSED_DATES)})"""

CLEAN_DATASET = f"""
WITH {_PREPROCESSING_CTES},
filled AS MATERIALIZED (
    SELECT * REPLACE (
        {for_each_column("coalesce(@::DOUBLE, (SELECT median(@::DOUBLE) FROM unrepeated), 0) AS @", AIR_NUMERIC_COLUMNS)},
        {for_each_column(f"CASE WHEN {_IS_DATE} THEN @ ELSE {_impute_mode_sql('unrepeated')} END AS @", AIR_TEXT_COLUMNS)}
    ) FROM unrepeated
),
scaled AS MATERIALIZED (
    SELECT * REPLACE ({for_each_column(_zscore_sql("filled"), ("wind", "temperature", "humidity"))}) FROM filled
)
SELECT * REPLACE ({for_each_column(_cap_outliers_sql("scaled"), ("ozone", "solar_r", "wind"))}), {for_each_column(_LABEL_CODE, ["land_use"])}
FROM scaled"""

CLEANING_AUDIT = f"""
WITH {_PREPROCESSING_CTES},
measured AS (SELECT * FROM unrepeated WHERE {for_each_column("@ IS NOT NULL", AIR_NUMERIC_COLUMNS, " AND ")}),
labelled AS MATERIALIZED (
    SELECT * FROM measured WHERE {for_each_column(f"(@ IS NOT NULL OR {_IS_DATE})", AIR_TEXT_COLUMNS, " AND ")}
),
fenced AS (SELECT * FROM labelled WHERE {for_each_column(within_fences_sql("labelled", "@"), AIR_NUMERIC_COLUMNS[:2], " AND ")}),
dates AS (
    SELECT string_agg(column_name, ', ' ORDER BY list_position({list(AIR_TEXT_COLUMNS)}, column_name) NULLS LAST)
    FROM detected WHERE converted
),
steps (step_no, step, rows_left, column_names) AS (VALUES
    (1, 'standardize_names', (SELECT count(*) FROM air_readings), NULL),
    (2, 'trim_whitespace', (SELECT count(*) FROM air_readings), NULL),
    (3, 'coerce_dates', (SELECT count(*) FROM air_readings), (SELECT * FROM dates)),
    (4, 'remove_duplicates', (SELECT count(*) FROM unrepeated), NULL),
    (5, 'drop_missing_numeric', (SELECT count(*) FROM measured), NULL),
    (6, 'drop_missing_categorical', (SELECT count(*) FROM labelled), NULL),
    (7, 'scale_minmax', (SELECT count(*) FROM labelled), 'humidity'),
    (8, 'remove_outliers', (SELECT count(*) FROM fenced), 'ozone, solar_r'),
    (9, 'label_encode', (SELECT count(*) FROM fenced), 'land_use')
)
SELECT step_no, step, coalesce(lag(rows_left) OVER (ORDER BY step_no) - rows_left, 0) AS rows_removed,
    rows_left, column_names
FROM steps"""
