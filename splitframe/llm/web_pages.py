"""Extract the title, visible text and links from an HTTP response body."""

import codecs
import html
import re
import zlib

# A body that decompresses to more than this is treated as a decompression bomb.
MAX_INFLATED_BYTES = 2**26

# Elements that start a new line of text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote br dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr li main nav ol option p pre section table td th tr ul".split()
)
# The attribute that holds each element's link URL.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "iframe": "src",
    "img": "src",
    "script": "src",
}

_ATTRIBUTES = r"""((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)"""
# Matches a comment, an element whose content is not markup, any other tag, or a declaration. Each may be truncated.
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|(script|style|title)(?![^\s/>]){_ATTRIBUTES}(.*?)(?:</\1\s*>|\Z)"
    rf"|/?([a-z][^\s/>]*+){_ATTRIBUTES}|[!?][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)\s*+(?:=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
# Matches a decimal character reference. Eight significant digits already exceed the Unicode range.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_CHUNK_HEAD = re.compile(rb"(?:\r\n)?([0-9a-fA-F]{1,8})[^\r\n]*\r\n")


def _decode_chunked(body: bytes) -> bytes:
    chunks, offset = [], 0
    while (header := _CHUNK_HEAD.match(body, offset)) and (size := int(header[1], 16)):
        chunks.append(body[header.end() : header.end() + size])
        offset = header.end() + size
    return b"".join(chunks) if chunks or header else body


def decode_body(body: bytes, content_type: str, encodings: str) -> str:
    """Decode a body using its transfer and content encodings and the charset declared in its header or first bytes.

    Crawlers often store a decoded body with its original headers, so encodings that do not apply are skipped.
    """
    if "chunked" in encodings:
        body = _decode_chunked(body)
    if "gzip" in encodings or "deflate" in encodings:
        try:
            body = zlib.decompressobj(zlib.MAX_WBITS | 32).decompress(
                body, MAX_INFLATED_BYTES + 1
            )
        except zlib.error:
            pass
        else:
            if len(body) > MAX_INFLATED_BYTES:
                raise ValueError(f"it inflates to more than {MAX_INFLATED_BYTES} bytes")
    charset_match = _CHARSET.search(content_type) or _CHARSET.search(
        body[:1024].decode("latin-1")
    )
    if charset_match and not body.startswith(codecs.BOM_UTF8):
        try:
            return body.decode(charset_match[1], "replace").encode().decode()
        except (LookupError, UnicodeError):
            pass
    return body.decode("utf-8-sig", "replace")


def _unescape_html(text: str) -> str:
    """Unescape HTML, first truncating decimal references because ``html.unescape`` fails on thousands of digits."""
    return html.unescape(
        _DECIMAL_REFERENCE.sub(r"&#\1", text) if "&#" in text else text
    )


def _normalize_text(text: str) -> str:
    return " ".join(_unescape_html(text).split())


def read_html(source: str) -> tuple[str | None, str, list[tuple[str, str]]]:
    """Extract a page's first title, its text with one line per block element, and its links as (path, url)."""
    title, lines, links, offset = None, [[]], [], 0
    for match in _MARKUP.finditer(source):
        lines[-1].append(source[offset : match.start()])
        offset = match.end()
        tag, attributes = (match[1] or match[4] or "").lower(), match[2] or match[5]
        if tag in _BLOCK_TAGS:
            lines.append([])
        elif tag == "title" and title is None and match[1]:
            title = _normalize_text(match[3])
        elif attributes and (link_attr := _LINK_ATTRIBUTES.get(tag)):
            values = [
                "".join(value)
                for key, *value in _ATTRIBUTE.findall(attributes)
                if key.lower() == link_attr
            ]
            links += [
                (f"{tag.upper()}@/{link_attr}", _unescape_html(value))
                for value in values[:1]
            ]
    lines[-1].append(source[offset:])
    return (
        title,
        "\n".join(
            filter(
                None, (_normalize_text("".join(line)) for line in lines if any(line))
            )
        ),
        links,
    )
