"""Column name sanitization, for table schemas and for headers stored as data.

A base name is a header's ASCII words joined by single underscores, prefixed with X if it would
be empty or start with a digit. Spark compares names case-insensitively, so a base name that
duplicates an earlier one, ignoring case, is suffixed with two underscores and its position. Base
names never contain consecutive underscores, so suffixed names cannot collide.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    concat_ws,
    lower,
    regexp_replace,
    transform,
    when,
    zip_with,
)

from splitframe.functions.text import join_words

_PLACEHOLDER = "X"
DUPLICATE_SEPARATOR = "__"


def base_name(header: str) -> str:
    """Sanitize a single header without checking for duplicates."""
    name = "_".join(re.findall("[A-Za-z0-9]+", header))
    return name if name[:1].isalpha() else _PLACEHOLDER + name


def deduplicate_names(names: Iterable[str]) -> list[str]:
    """Suffix duplicate names with their position so that all are unique, ignoring case."""
    seen: set[str] = set()
    result = []
    for position, name in enumerate(names, start=1):
        while name.lower() in seen:
            name = f"{name}{DUPLICATE_SEPARATOR}{position}"
        seen.add(name.lower())
        result.append(name)
    return result


def sanitize_headers(headers: Iterable[str]) -> list[str]:
    """Convert a table's headers to sanitized, unique column names."""
    return deduplicate_names(map(base_name, headers))


def base_name_of(header: Column) -> Column:
    """Sanitize a column of headers using the same rules as ``base_name``."""
    return regexp_replace(join_words(header, "_"), r"\A(?![A-Za-z])", _PLACEHOLDER)


def deduplicate_name_array(base_names: Column) -> Column:
    """Suffix duplicates in an array column of base names, as ``deduplicate_names`` does."""

    def get_suffixes(lowercased: Column) -> Column:
        return transform(
            lowercased,
            lambda name, i: when(array_position(lowercased, name) <= i, i + 1),
        )

    # Pass the lowercased names as a lambda argument so they are computed once rather than once per name.
    suffixes = transform(array(transform(base_names, lower)), get_suffixes)[0].cast(
        "array<string>"
    )
    return zip_with(
        base_names,
        suffixes,
        lambda name, suffix: concat_ws(DUPLICATE_SEPARATOR, name, suffix),
    )
