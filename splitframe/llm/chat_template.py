"""Chat template rendering and strict parsing, with escaping for lossless round trips. The grammar is:

    conversation = { turn_start role role_end text turn_end separator }

Within a role or text, a character reference such as ``&#60;`` encodes the character with that code point.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from splitframe.errors import InputError

_CHAR_REFERENCE_PATTERN = re.compile(r"&#([0-9]{1,7});")
_REFERENCE_CHARACTERS = frozenset("&#;0123456789")


class TemplateParseError(ValueError):
    """Raised when text does not match the template's grammar."""


class ParsedTurn(NamedTuple):
    """A turn's unescaped role and text, with the text's code point offsets in the rendered string."""

    role: str
    text: str
    start: int
    end: int


def _decode_char_reference(reference: re.Match) -> str:
    code_point = int(reference[1])
    return (
        chr(code_point)
        if code_point < 0x110000 and not 0xD800 <= code_point < 0xE000
        else reference[0]
    )


def unescape(text: str) -> str:
    """Decode character references in a single pass."""
    return _CHAR_REFERENCE_PATTERN.sub(_decode_char_reference, text)


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that delimit a turn, plus ``reserved`` strings that must be escaped in roles and texts."""

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self):
        if any(
            set(marker) <= _REFERENCE_CHARACTERS
            for marker in (self.role_end, *self.control_strings)
        ):
            raise InputError(
                "Every marker of a template needs a character other than &, #, ; and digits."
            )

    @property
    def control_strings(self) -> tuple[str, ...]:
        return self.turn_start, self.turn_end, *self.reserved

    def parse(self, rendered: str) -> list[ParsedTurn]:
        """Parse turns left to right without backtracking. Raise ``TemplateParseError`` on malformed input."""
        turns, offset = [], 0
        while offset < len(rendered):
            role, start = self._field(
                rendered, self._skip(rendered, offset, self.turn_start), self.role_end
            )
            text, offset = self._field(rendered, start, self.turn_end)
            turns.append(
                ParsedTurn(unescape(role), unescape(text), start, start + len(text))
            )
            offset = self._skip(rendered, offset, self.separator)
        return turns

    def render_turn(self, role: str, text: str) -> str:
        """Render a turn, applying progressively stricter escaping until it round-trips through the parser."""
        for escaped_role, escaped_text in zip(
            self._escapings(role, self.role_end), self._escapings(text)
        ):
            rendered = f"{self.turn_start}{escaped_role}{self.role_end}{escaped_text}{self.turn_end}{self.separator}"
            try:
                if [turn[:2] for turn in self.parse(rendered)] == [(role, text)]:
                    return rendered
            except TemplateParseError:
                continue
        raise TemplateParseError(
            "The template cannot express a turn, even fully escaped."
        )

    def _escapings(self, content: str, *markers: str) -> Iterator[str]:
        """Yield ``content`` as is, then escape markers, then references too, then every ``&`` and marker character."""
        yield content
        markers = (*markers, *self.control_strings)
        marker_pattern = "|".join(map(re.escape, markers))
        for pattern in (
            marker_pattern,
            f"{marker_pattern}|{_CHAR_REFERENCE_PATTERN.pattern}",
            "|".join(map(re.escape, "&" + "".join(markers))),
        ):
            yield re.sub(
                f"(?s)(?={pattern}).", lambda match: f"&#{ord(match[0])};", content
            )

    @staticmethod
    def _skip(rendered: str, offset: int, marker: str) -> int:
        if not rendered.startswith(marker, offset):
            raise TemplateParseError(f"Expected {marker!r} at {offset}.")
        return offset + len(marker)

    def _field(self, rendered: str, start: int, end_marker: str) -> tuple[str, int]:
        end = rendered.find(end_marker, start)
        field = rendered[start:end]
        if end < 0 or any(marker in field for marker in self.control_strings):
            raise TemplateParseError(
                f"Expected {end_marker!r} before any other marker after {start}."
            )
        return field, end + len(end_marker)
