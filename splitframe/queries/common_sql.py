"""Shared DuckDB SQL fragments for the reference queries."""

from collections.abc import Iterable

WHITESPACE = "' ' || chr(9) || chr(13) || chr(10)"

KEY_ACTIONS = """('upload_clicked', 'sample_data_clicked', 'cleaning_applied',
    'feature_engineering_applied', 'eda_generated')"""
TASK_STEPS = "('cleaning_applied', 'feature_engineering_applied', 'eda_generated')"

AIR_TEXT_COLUMNS = (
    "device_serial",
    "station",
    "land_use",
    "observed_on",
    "serviced_on",
    "remark",
)
AIR_NUMERIC_COLUMNS = (
    "ozone",
    "solar_r",
    "wind",
    "temperature",
    "humidity",
    "inlet_height",
)
PLANT_TEXT_COLUMNS = ("species", "habitat")
PLANT_NUMERIC_COLUMNS = (
    "sepal_length",
    "sepal_width",
    "petal_length",
    "petal_width",
    "stem_height",
    "dry_mass",
    "bud_count",
    "growth_change",
    "pot_size",
    "root_depth",
)


def for_each_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Render the template for each column, replacing ``@`` with its name, and join the results."""
    return separator.join(template.replace("@", name) for name in columns)


def unpivot_sql(table: str, columns: Iterable[str], value_template: str = "@") -> str:
    """Build a query that unpivots columns into (column_name, value) rows."""
    return for_each_column(
        f"SELECT '@' AS column_name, {value_template} AS value FROM {table}",
        columns,
        " UNION ALL ",
    )


def trim_sql(expr: str) -> str:
    return f"trim({expr}, {WHITESPACE})"


def nan_to_null_sql(expr: str) -> str:
    """Build an expression that casts to double and replaces NaN with null."""
    return f"if(isnan({expr}::DOUBLE), NULL, {expr}::DOUBLE)"


def number(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"""


def whole(expr: str) -> str:
    return f"TRY_CAST(trunc({expr}) AS BIGINT)"


def flag(expr: str) -> str:
    return f"coalesce(lower({trim_sql(expr)}) IN ('true', '1', 'yes'), false)"


def source(expr: str) -> str:
    return f"CASE WHEN lower({trim_sql(expr)}) IN ('real', 'real_user') THEN 'real_user' ELSE 'simulated' END"


def words(expr: str, separator: str) -> str:
    delimited = (
        f"regexp_replace(coalesce({expr}, ''), '[^A-Za-z0-9]+', '{separator}', 'g')"
    )
    return f"lower(trim({delimited}, '{separator}'))"


def event_name(expr: str) -> str:
    normalized = f"coalesce(nullif({words(expr, '_')}, ''), 'shiny_event')"
    return rf"left(regexp_replace({normalized}, '^(\d)', 'event_\1'), 40)"


def date(expr: str) -> str:
    formats_by_pattern = (
        (r"\d{4}-\d\d?-\d\d?", ["%Y-%m-%d"]),
        (r"\d\d?/\d\d?/\d{4}", ["%m/%d/%Y", "%d/%m/%Y"]),
        (r"\d{4}/\d\d?/\d\d?", ["%Y/%m/%d"]),
        (r"\d\d?-\d\d?-\d{4}", ["%m-%d-%Y"]),
        (r"\d\d?-[A-Za-z]+-\d{4}", ["%d-%b-%Y", "%d-%B-%Y"]),
        (r"[A-Za-z]+ \d\d?, \d{4}", ["%b %d, %Y", "%B %d, %Y"]),
    )
    parse_exprs = (
        rf"try_strptime(regexp_extract({trim_sql(expr)}, '^({pattern})(\D|$)', 1), '{date_format}')"
        for pattern, formats in formats_by_pattern
        for date_format in formats
    )
    return f"coalesce({', '.join(parse_exprs)})::DATE"


def iqr_fence_sql(table: str, expr: str, side: int) -> str:
    """Build a scalar subquery for a column's lower (-1) or upper (+1) IQR fence."""
    q1, q3 = (
        f"quantile_cont({nan_to_null_sql(expr)}, {quantile})"
        for quantile in (0.25, 0.75)
    )
    return (
        f"(SELECT {q1 if side < 0 else q3} + {side * 1.5} * ({q3} - {q1}) FROM {table})"
    )


def within_fences_sql(table: str, expr: str) -> str:
    return f"coalesce({nan_to_null_sql(expr)} BETWEEN {iqr_fence_sql(table, expr, -1)} AND {iqr_fence_sql(table, expr, 1)}, true)"


def boxplot_stats_sql(query: str, keys: tuple[str, ...]) -> str:
    """Build SQL for box plot statistics of the query's ``value`` column, grouped by ``keys``."""
    group_by = ", ".join(keys)
    return f"""
SELECT {group_by}, count(*) AS n_values, q1, median, q3,
    least(min(value) FILTER (inside), q1) AS whisker_low,
    greatest(max(value) FILTER (inside), q3) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers
FROM (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM (
        SELECT *, quantile_cont(value, 0.25) OVER box AS q1, quantile_cont(value, 0.5) OVER box AS median,
            quantile_cont(value, 0.75) OVER box AS q3
        FROM ({query}) WHERE value IS NOT NULL WINDOW box AS (PARTITION BY {group_by})
    )
)
GROUP BY {group_by}, q1, median, q3"""


DURATION = number("regexp_replace(event_value, '^duration_seconds=', '')")

# AIR replaces NaN with null in the air readings; TRIMMED_AIR also trims the text columns.
AIR = f"SELECT * REPLACE ({for_each_column(nan_to_null_sql('@') + ' AS @', AIR_NUMERIC_COLUMNS[2:])}) FROM air_readings"
TRIMMED_AIR = f"SELECT * REPLACE ({for_each_column(trim_sql('@') + ' AS @', AIR_TEXT_COLUMNS)}) FROM ({AIR})"


def deduplicate_sql(query: str) -> str:
    """Build SQL that deduplicates an air readings query, keeping the first row by ``row_pos``."""
    dedup_columns = for_each_column(
        "@", (*AIR_TEXT_COLUMNS, "received_at", *AIR_NUMERIC_COLUMNS, "verified")
    )
    return f"SELECT * FROM ({query}) QUALIFY row_number() OVER (PARTITION BY {dedup_columns} ORDER BY row_pos) = 1"
