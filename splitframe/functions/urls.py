"""Expressions for parsing URL query strings."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, replace, url_decode, when

# Matches one percent-encoded character, allowing only well-formed UTF-8 byte sequences (RFC 3629).
_CONTINUATION_BYTE = "(?:%[89ab][0-9a-f])"
_ESCAPED_CHARACTER = "|".join(
    (
        "%[0-7][0-9a-f]",
        f"%(?:c[2-9a-f]|d[0-9a-f]){_CONTINUATION_BYTE}",
        f"(?!%e0%[89]|%ed%[ab])%e[0-9a-f]{_CONTINUATION_BYTE}{{2}}",
        f"(?!%f0%8|%f4%[9ab])%f[0-4]{_CONTINUATION_BYTE}{{3}}",
    )
)


def decode_component(component: Column) -> Column:
    """Decode a query key or value, converting plus signs to spaces and decoding UTF-8 percent escapes.

    A component with any malformed escape was probably never encoded, so all its escapes are left as is.
    """
    is_encoded = component.contains("%") & component.rlike(
        rf"(?i)\A(?:[^%]++|{_ESCAPED_CHARACTER})*+\z"
    )
    return when(is_encoded, url_decode(component)).otherwise(
        replace(component, lit("+"), lit(" "))
    )


def _literal_or_encoded_pattern(character: str) -> str:
    literal_pattern = {" ": "[ +]", "+": "(?!)"}.get(character, re.escape(character))
    return f"(?:{literal_pattern}|(?i:%{character.encode().hex('%')}))"


def query_param(query: Column, key: str) -> Column:
    """Return the decoded value of the first parameter whose decoded name is exactly ``key``.

    The result is an empty string if the parameter has no value, and null if it is absent.
    """
    pattern = rf"(?:\A\??|&){''.join(map(_literal_or_encoded_pattern, key))}(?:=([^&=]*+)|&|\z)"
    return when(
        query.rlike(pattern), decode_component(regexp_extract(query, pattern, 1))
    )
