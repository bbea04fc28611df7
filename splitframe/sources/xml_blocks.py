"""Split an XML document containing one long list of elements into smaller documents without parsing it."""

import re
from collections.abc import Iterator
from typing import IO

# Comments, CDATA sections and processing instructions, in which tags are literal text.
_LITERAL = re.compile(
    rb"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<\?.*?(?:\?>|\Z)", re.DOTALL
)
_START_TAG = re.compile(
    rb"""<(?P<name>(?P<prefix>[^\s<>/!:]++:|)[^\s<>/!]++)(?:[^<>"'/]|"[^<"]*+"|'[^<']*+')*+>"""
)


def _mask_literals(xml: bytes) -> bytes:
    """Replace every literal section with spaces, preserving byte offsets."""
    return (
        _LITERAL.sub(lambda literal: b" " * len(literal[0]), xml)
        if b"<!" in xml or b"<?" in xml
        else xml
    )


def _find_block_wrapper(
    xml: bytes, container_tag: bytes, item_tag: bytes
) -> tuple[bytes, bytes, bytes] | None:
    """Return the block header, footer and item end tag, or None if the container's start tag is not found.

    The header is everything before the first item, and the footer closes the elements that the header opens.
    """
    root = None
    for tag in _START_TAG.finditer(_mask_literals(xml)):
        root = root or tag
        if tag["name"] == tag["prefix"] + container_tag:
            footer = b"".join(
                b"</%s>" % start_tag["name"]
                for start_tag in ([tag] if tag is root else [tag, root])
            )
            return xml[: tag.end()], footer, b"</%s%s>" % (tag["prefix"], item_tag)
    return None


def split_into_blocks(
    stream: IO[bytes], container_tag: bytes, item_tag: bytes, block_bytes: int
) -> Iterator[bytes]:
    """Split the ``item_tag`` elements of ``container_tag`` into documents of about ``block_bytes``, preserving order.

    The container must be the root or a direct child of it. Every block repeats the content before the first item,
    so namespaces and entities still resolve, and the blocks are all well-formed only if the document is. A document
    with no detectable split point, such as one in UTF-16, is yielded as a single block.
    """
    buffer, wrapper = b"", None
    while wrapper is None and (chunk := stream.read(max(block_bytes, len(buffer)))):
        wrapper = _find_block_wrapper(buffer := buffer + chunk, container_tag, item_tag)
    if wrapper is None:
        yield buffer
        return
    header, footer, item_end = wrapper
    buffer = buffer[len(header) :]
    container_end = footer.partition(b">")[0]
    while chunk:
        items, delimiter, _ = (
            _mask_literals(buffer).partition(container_end)[0].rpartition(item_end)
        )
        if split_offset := len(items) + len(delimiter):
            yield header + buffer[:split_offset] + footer
        # Read enough to at least double the unsplit remainder, which keeps total search time linear.
        chunk = stream.read(max(block_bytes, len(buffer) - split_offset))
        buffer = buffer[split_offset:] + chunk
    yield header + buffer
