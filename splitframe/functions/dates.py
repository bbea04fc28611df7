"""Date and time expressions. TIMESTAMP_NTZ values are never converted through the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    extract,
    get,
    lit,
    lpad,
    make_dt_interval,
    month,
    regexp_replace,
    substring_index,
    translate,
    try_to_date,
    weekday,
    when,
    year,
)

from splitframe.functions.text import WHITESPACE_RUN

# Accepted date formats. The first that yields a valid date is used, so 02/03/2024 is 3 February.
DATE_FORMATS = (
    "{year}-{month}-{day}",
    "{month}/{day}/{year}",
    "{day}/{month}/{year}",
    "{year}/{month}/{day}",
    "{month}-{day}-{year}",
    "{day}-{month_name}-{year}",
    "{month_name} {day}, {year}",
)

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_MONTH_NAME_PATTERN = "|".join([*MONTH_NAMES, *(name[:3] for name in MONTH_NAMES)])
_FIELD_PATTERNS = {
    "year": "(?<year>(?!0000)[0-9]{4})",
    "month": "(?<month>1[0-2]|0?[1-9])",
    "day": "(?<day>3[01]|[12][0-9]|0?[1-9])",
    # Validates the whole name but captures only its first three letters.
    "month_name": f"(?=(?:{_MONTH_NAME_PATTERN})[^a-z])(?<month>[a-z]{{3}})[a-z]*+",
}

# Matches the start of every format. Other strings fail within a few characters, regardless of length.
_DATE_PREFIX_PATTERN = rf"\A{WHITESPACE_RUN}(?:[0-9]{{1,4}}[-/]|[A-Za-z]{{3,9}} [0-9])"

_LOG_TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _parse_date_with_format(text: Column, date_format: str) -> Column:
    pattern = (
        rf"(?is)\A{WHITESPACE_RUN}{date_format.format(**_FIELD_PATTERNS)}(?![0-9]).*"
    )
    normalized = regexp_replace(text, pattern, "${year}-${month}-${day}")
    has_month_name = "month_name" in date_format
    date = (
        try_to_date(normalized, "yyyy-MMM-d")
        if has_month_name
        else normalized.try_cast("date")
    )
    # Checking for the format's separator is far cheaper than a failed regex match.
    separator = date_format.partition("}")[2][0]
    return when(text.contains(separator) & text.rlike(pattern), date)


def parse_date(text: Column) -> Column:
    """Parse a date in any of ``DATE_FORMATS``, returning null if none matches.

    Surrounding whitespace and trailing text, such as a time of day, are ignored.
    """
    return when(
        text.rlike(_DATE_PREFIX_PATTERN),
        coalesce(*(_parse_date_with_format(text, fmt) for fmt in DATE_FORMATS)),
    )


def date_parts(date: Column) -> dict[str, Column]:
    """Extract the year, two-digit month and English weekday name as strings."""
    return {
        "year": lpad(year(date).cast("string"), 4, "0"),
        "month": lpad(month(date).cast("string"), 2, "0"),
        "weekday": get(lit(list(WEEKDAY_NAMES)), weekday(date)),
    }


def parse_log_time(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null if it is invalid."""
    return when(text.rlike(_LOG_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(20,6)")


def add_seconds(time: Column, seconds: Column) -> Column:
    """Add a possibly fractional number of seconds to a timestamp."""
    return time + make_dt_interval(secs=seconds)


def whole_seconds(time: Column) -> Column:
    """Truncate a timestamp to whole seconds."""
    return add_seconds(time, -(extract(lit("second"), time) % 1))


def compact_time(time: Column) -> Column:
    """Format a timestamp as ``yyyyMMddHHmmss``."""
    return translate(substring_index(time.cast("string"), ".", 1), "-: ", "")
