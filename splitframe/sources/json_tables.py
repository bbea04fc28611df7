"""Extract a table from a single JSON file.

This step runs in Python on the executors because the document search is recursive, and nested values must
preserve their key order and original number formatting.
"""

import json
import re
from collections.abc import Callable, Generator, Iterable, Iterator

from splitframe.sources.cell_types import BOOLEAN, DOUBLE, TEXT
from splitframe.sources.decoding import NULL_CELL, Cell, DecodedTable

# Layouts: an array of objects, one object per line, or any other JSON value.
RECORD_ARRAY = "record_array"
JSON_LINES = "json_lines"
DOCUMENT = "document"

# Column name for values that have no key.
VALUE_COLUMN = "value"

_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


class _RawNumber(str):
    """A JSON number stored as its original text."""


class _Punctuation(str):
    """A bracket, comma or colon to emit verbatim during serialization."""


def _deduplicate_keys(pairs: list[tuple[str, object]]) -> dict:
    members: dict = {}
    for key, value in pairs:
        members.setdefault(_replace_lone_surrogates(key), value)
    return members


def _replace_lone_surrogates(text: str) -> str:
    return text if text.isascii() else _LONE_SURROGATE.sub("\ufffd", text)


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _build_parser() -> Callable[[bytes], object]:
    decoder = json.JSONDecoder(
        object_pairs_hook=_deduplicate_keys,
        parse_int=_RawNumber,
        parse_float=_RawNumber,
        parse_constant=_reject_constant,
    )
    return lambda content: decoder.decode(content.decode().removeprefix("\ufeff"))


def _to_compact_json(value: object) -> str:
    tokens, stack = [], [value]
    while stack:
        value = stack.pop()
        if isinstance(value, _RawNumber | _Punctuation):
            tokens.append(value)
        elif isinstance(value, dict):
            parts = [
                part
                for key, item in value.items()
                for part in (_Punctuation(","), key, _Punctuation(":"), item)
            ]
            stack += reversed([_Punctuation("{"), *parts[1:], _Punctuation("}")])
        elif isinstance(value, list):
            parts = [part for item in value for part in (_Punctuation(","), item)]
            stack += reversed([_Punctuation("["), *parts[1:], _Punctuation("]")])
        else:
            tokens.append(json.dumps(value, ensure_ascii=False))
    return "".join(tokens)


def _cell(value: object) -> Cell:
    match value:
        case None:
            return NULL_CELL
        case _RawNumber():
            return DOUBLE, str(value)
        case bool():
            return BOOLEAN, "true" if value else "false"
        case _:
            return TEXT, _replace_lone_surrogates(
                value if isinstance(value, str) else _to_compact_json(value)
            )


def _members(value: object) -> list:
    if isinstance(value, dict):
        return list(value.values())
    return value if isinstance(value, list) else []


def _holds_only_containers(value: object) -> bool:
    members = _members(value)
    return bool(members) and all(isinstance(member, dict | list) for member in members)


def _as_records(items: list) -> list[dict]:
    records = [item if isinstance(item, dict) else {} for item in items]
    return records if any(records) else [{VALUE_COLUMN: item} for item in items]


def _distinct_keys(records: list[dict]) -> list[str]:
    return list(dict.fromkeys(key for record in records for key in record))


def _find_records(value: object) -> list[dict]:
    """Find the records that best represent a JSON value, at any nesting depth."""
    stack, result = [_find_records_step(value)], None
    while stack:
        try:
            stack.append(_find_records_step(stack[-1].send(result)))
            result = None
        except StopIteration as stop:
            stack.pop()
            result = stop.value
    return result


def _find_records_step(value: object) -> Generator[object, list[dict], list[dict]]:
    """Search one level for ``_find_records``. Instead of recursing, yield a member and receive its records."""
    if not isinstance(value, dict | list):
        return [{VALUE_COLUMN: value}]
    members = _members(value)
    if isinstance(value, dict) and members:
        # An envelope, as in {"status": "ok", "results": [...]}, or a single flat record.
        for payload in filter(_holds_only_containers, members):
            return _as_records(_members(payload))
        if all(isinstance(member, str | bool) for member in members):
            return [value]
    if not members or _holds_only_containers(value):
        return _as_records(members)

    candidates = []
    for member in members:
        if records := (yield member):
            candidates.append(records)
    largest = max(
        candidates, key=lambda records: len(records) * len(_distinct_keys(records))
    )
    if len(largest) > 1 or len(candidates) == 1:
        return largest
    return (
        [value]
        if isinstance(value, dict)
        else [{VALUE_COLUMN: member} for member in members]
    )


def _build_decoded_table(layout: str, records: list[dict]) -> DecodedTable:
    offsets = {key: offset for offset, key in enumerate(_distinct_keys(records))}
    rows = [
        {offsets[key]: _cell(value) for key, value in record.items()}
        for record in records
    ]
    return DecodedTable(layout, list(offsets), rows)


def _try_parse_lines(lines: Iterable[bytes]) -> Iterator[dict | str]:
    """Yield each line's parsed object or, on failure, a description of what was expected."""
    parse = _build_parser()
    for line in lines:
        try:
            value = parse(line)
        except (ValueError, RecursionError) as error:
            yield "UTF-8" if isinstance(error, UnicodeError) else "valid JSON"
        else:
            yield value if isinstance(value, dict) else "a JSON object"


def _parse_line_objects(content: bytes) -> list[dict]:
    lines = {
        line_no: line
        for line_no, line in enumerate(content.split(b"\n"), start=1)
        if line.strip(b" \t\r")
    }
    if not lines:
        raise ValueError("no content")
    objects = []
    for line_no, result in zip(lines, _try_parse_lines(lines.values())):
        if isinstance(result, str):
            raise ValueError(f"line {line_no} is not {result}")
        objects.append(result)
    return objects


def decode_objects(lines: Iterable[bytes]) -> Iterator[dict[str, Cell] | str]:
    """Yield the cells of each line's object by key, or the rejection reason for an invalid line."""
    for result in _try_parse_lines(lines):
        yield (
            f"not {result}"
            if isinstance(result, str)
            else {key: _cell(item) for key, item in result.items()}
        )


def decode_json_lines(content: bytes) -> DecodedTable:
    """Decode a JSON Lines file with one object per line."""
    return _build_decoded_table(JSON_LINES, _parse_line_objects(content))


def decode_json(content: bytes) -> DecodedTable:
    """Decode a JSON document into a table, falling back to JSON Lines if the file is not a single value."""
    try:
        document = _build_parser()(content)
        is_record_array = isinstance(document, list) and all(
            isinstance(item, dict) for item in document
        )
        return _build_decoded_table(
            RECORD_ARRAY if is_record_array else DOCUMENT, _find_records(document)
        )
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    except ValueError:
        return decode_json_lines(content)
