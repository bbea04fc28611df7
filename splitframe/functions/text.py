"""String expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, regexp_replace, substr, when

# Whitespace means space, tab, CR and LF. Non-breaking and other Unicode spaces are ordinary characters.
WHITESPACE = " \t\r\n"
WHITESPACE_RUN = r"[ \t\r\n]*+"

# Boolean values used in manually maintained spreadsheets, matched case-insensitively.
TRUE_WORDS = ("true", "1", "yes")
FALSE_WORDS = ("false", "0", "no")


def trimmed(text: Column) -> Column:
    """Strip leading and trailing whitespace."""
    return btrim(text, lit(WHITESPACE))


def null_as_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def empty_as_null(text: Column) -> Column:
    """Replace an empty string with null."""
    return when(text != "", text)


def is_blank(text: Column) -> Column:
    """Return whether the string is null, empty or only whitespace."""
    return text.isNull() | (trimmed(text) == "")


def matches_any_word(text: Column, words: tuple[str, ...]) -> Column:
    """Return whether the trimmed string is one of ``words`` (not regex-escaped), ignoring case. Never null."""
    pattern = rf"(?i)\A{WHITESPACE_RUN}(?:{'|'.join(words)}){WHITESPACE_RUN}\z"
    return coalesce(text.rlike(pattern), lit(False))


def to_flag(text: Column) -> Column:
    """Parse a boolean: true for ``TRUE_WORDS``, false for anything else, including null."""
    return matches_any_word(text, TRUE_WORDS)


def to_optional_flag(text: Column) -> Column:
    """Parse a nullable boolean: true for ``TRUE_WORDS``, false for ``FALSE_WORDS``, otherwise null."""
    return when(matches_any_word(text, TRUE_WORDS), True).when(
        matches_any_word(text, FALSE_WORDS), False
    )


def join_words(text: Column, separator: str) -> Column:
    """Join the string's runs of ASCII letters and digits with a single separator character."""
    return btrim(
        regexp_replace(null_as_empty(text), "[^A-Za-z0-9]+", separator), lit(separator)
    )


def remove_prefix(text: Column, prefix: str) -> Column:
    """Remove one leading occurrence of ``prefix``, if present."""
    return when(text.startswith(prefix), substr(text, lit(len(prefix) + 1))).otherwise(
        text
    )
