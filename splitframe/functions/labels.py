"""Expressions for parsing and formatting event labels and values."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    map_from_arrays,
    regexp_replace,
    substring,
    substring_index,
    when,
)

from splitframe.functions.numbers import to_number
from splitframe.functions.text import (
    matches_any_word,
    join_words,
    empty_as_null,
    null_as_empty,
    remove_prefix,
)
from splitframe.vocabulary import DURATION_PREFIX, REAL_USER, SIMULATED, START_TAB

# Naming rules of the web analytics feed: the default event name, the prefix for names that
# start with a digit, and the maximum lengths of event names and page slugs.
DEFAULT_EVENT_NAME = "shiny_event"
DIGIT_PREFIX = "event_"
EVENT_NAME_LENGTH = 40
SLUG_LENGTH = 60

# Accepted aliases for the real-user source.
REAL_SOURCES = ("real", REAL_USER)


def normalize_event_name(name: Column, fallback: str = DEFAULT_EVENT_NAME) -> Column:
    """Normalize an event name for the analytics feed: length-limited snake_case that starts with a letter."""
    snake_case = regexp_replace(
        lower(join_words(name, "_")), r"\A(?=[0-9])", DIGIT_PREFIX
    )
    is_canonical = name.rlike(r"\A[a-z][a-z0-9]*+(?:_[a-z0-9]++)*+\z")
    normalized = (
        when(is_canonical, name)
        .when(name.rlike("[A-Za-z0-9]"), snake_case)
        .otherwise(fallback)
    )
    return substring(normalized, 1, EVENT_NAME_LENGTH)


def matches_event_name(name: Column, event: str) -> Column:
    """Return whether a raw name normalizes to ``event``, using one regex match instead of a rewrite. Never null."""
    separator = "[^A-Za-z0-9]"
    pattern = (
        rf"(?i)\A{separator}*+{event.replace('_', separator + '++')}{separator}*+\z"
    )
    return coalesce(name.rlike(pattern), lit(False))


def variant_slug(variant: Column) -> Column:
    """Format a variant as the first segment of a page path."""
    return concat(lit("variant-"), lower(null_as_empty(variant)))


def tab_slug(tab: Column) -> Column:
    """Slugify a tab name for use as the last segment of a page path."""
    return substring(
        lower(coalesce(empty_as_null(join_words(tab, "-")), lit(START_TAB))),
        1,
        SLUG_LENGTH,
    )


def page_path(variant: Column, tab: Column) -> Column:
    """Build the virtual page path ``/variant-<variant>/<tab slug>`` used to report a tab view."""
    return concat(lit("/"), variant_slug(variant), lit("/"), tab_slug(tab))


def is_real_source(source: Column) -> Column:
    """Return whether a source label denotes real users."""
    return matches_any_word(source, REAL_SOURCES)


def normalize_data_source(
    source: Column, default: Column | str = SIMULATED, keep: Sequence[str] = ()
) -> Column:
    """Normalize a source to ``real_user``, a label in ``keep``, or else ``simulated``; ``default`` if null or empty."""
    label = when(null_as_empty(source) == "", default).when(
        is_real_source(source), REAL_USER
    )
    for extra_label in keep:
        label = label.when(
            matches_any_word(source, (f"(?u){re.escape(extra_label)}",)), extra_label
        )
    return label.otherwise(SIMULATED)


def source_from_path(path: Column) -> Column:
    """Infer the data source from the file name, ignoring parent directories."""
    file_name = substring_index(path, "/", -1)
    return when(file_name.rlike("(?i)real"), REAL_USER).otherwise(SIMULATED)


def extract_duration(event_value: Column) -> Column:
    """Parse the seconds from an end event's value, which may be a bare number. Return null if invalid."""
    return to_number(remove_prefix(event_value, DURATION_PREFIX))


def duration_value(seconds: Column) -> Column:
    """Format seconds as an end event's value, in fixed-point notation with at most two decimal places."""
    digits = regexp_replace(
        seconds.cast("decimal(20,2)").cast("string"), r"(\.00|0)\z", ""
    )
    return concat(lit(DURATION_PREFIX), digits)


def key_value_text(entries: Mapping[str, Column]) -> Column:
    """Serialize entries as an event value of the form ``key=value;key=value``."""
    pairs = (
        concat(lit(f"{key}="), null_as_empty(value)) for key, value in entries.items()
    )
    return concat_ws(";", *pairs)


def event_params(entries: Mapping[str, Column]) -> Column:
    """Build a string map of event parameters, omitting null and empty values."""
    values = {
        key: null_as_empty(value.cast("string")) for key, value in entries.items()
    }
    keys = array(*(when(text != "", key).otherwise("") for key, text in values.items()))
    # Unlike map_filter, array_remove supports whole-stage code generation.
    return map_from_arrays(
        array_remove(keys, ""), array_remove(array(*values.values()), "")
    )
