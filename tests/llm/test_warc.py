"""Validate derived WARC records with an independent parser. All pages and malformed records are synthetic."""

import base64
import gzip
import hashlib
import json
from html.parser import HTMLParser

import pytest

from splitframe.llm.warc import derive_records, read_warc, write_warc
from splitframe.llm.web_pages import MAX_INFLATED_BYTES, read_html
from splitframe.queries.inputs import load
from tests.compare import values

RECORDS_SCHEMA = "record binary"
PAGE_HTML = (
    '<!DOCTYPE html><title>Caf&eacute; menu</title><script src="/a.js">var t="</p>";</script><!-- <p>hidden -->'
    "<h1>Thé</h1><p>One <B>bold</B>\r\n\r\n word, 1 < 2<br><A title='a > b href=no' HREF=/x?a&amp;b>link</A>"
)
EXPECTED_TEXT = "Thé\nOne bold word, 1 < 2\nlink"


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def response(
    name, payload, headers="Content-Type: text/html", kind="response", stated=None
):
    block = f"HTTP/1.1 200 All Fine\r\n{headers}\r\n\r\n".encode() + payload
    warc_header = (
        f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Record-ID: <urn:test:{name}>\r\nWARC-Date: 2025-01-02T03:04:05Z\r\n"
        f"WARC-Target-URI: http://example.com/é/{name}\r\nWARC-Payload-Digest: {stated or sha1(payload)}\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def parse_warc_record(record):
    warc_header, _, body = bytes(record).partition(b"\r\n\r\n")
    version, *lines = warc_header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    block = body[: int(fields["Content-Length"])]
    terminator = body[int(fields["Content-Length"]) :]
    assert (version, terminator, fields["WARC-Block-Digest"]) == (
        "WARC/1.1",
        b"\r\n\r\n",
        sha1(block),
    )
    return fields, block.decode()


def test_derived_records_are_linked_and_preserve_source_headers_and_digests(cluttered):
    source = response(
        "a", PAGE_HTML.encode(), "Content-Type: text/html\r\nVary: a\r\nVary: b:\r\n\tc"
    )
    derived = (
        derive_records(cluttered(RECORDS_SCHEMA, [source]))
        .orderBy("warc_type")
        .collect()
    )
    (conversion, text), (metadata, metadata_json) = (
        parse_warc_record(row.record) for row in derived
    )
    assert text == EXPECTED_TEXT and (
        conversion["WARC-Type"],
        metadata["WARC-Type"],
    ) == ("conversion", "metadata")
    for row, fields, sibling in zip(
        derived, (conversion, metadata), (metadata, conversion)
    ):
        assert (
            fields["WARC-Refers-To"] == row.refers_to == "<urn:test:a>"
            and row.source_verified
        )
        assert (
            fields["WARC-Record-ID"]
            == row.record_id
            == sibling["WARC-Concurrent-To"]
            != sibling["WARC-Record-ID"]
        )
        assert (fields["WARC-Date"], fields["WARC-Target-URI"]) == (
            "2025-01-02T03:04:05Z",
            "http://example.com/é/a",
        )
        assert fields["Source-Payload-Digest"] == sha1(PAGE_HTML.encode())

    envelope = json.loads(metadata_json)["Envelope"]
    preserved_headers = "\r\n".join(
        f"{field['name']}: {field['value']}"
        for field in envelope["WARC-Header-Metadata"]
    )
    assert source.startswith(f"WARC/1.0\r\n{preserved_headers}\r\n\r\n".encode())
    assert envelope["Payload-Metadata"]["Block-Digest"] == sha1(
        source.partition(b"\r\n\r\n")[2][:-4]
    )
    http = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert http["Response-Message"] == {
        "Version": "HTTP/1.1",
        "Status": "200",
        "Reason": "All Fine",
    }
    assert [header["value"] for header in http["Headers"]] == ["text/html", "a", "b: c"]
    assert http["HTML-Metadata"] == {
        "Head": {"Title": "Café menu"},
        "Links": [
            {"path": "SCRIPT@/src", "url": "/a.js"},
            {"path": "A@/href", "url": "/x?a&b"},
        ],
    }


def test_handles_encodings_and_edge_case_records(table):
    gzipped = gzip.compress(PAGE_HTML.encode())
    chunked = b"".join(
        b"%x\r\n%s\r\n" % (len(chunk), chunk)
        for chunk in (gzipped[:20], gzipped[20:], b"")
    )
    valid = [
        response(
            "packed", chunked, "Transfer-Encoding: chunked\r\nContent-Encoding: gzip"
        ),
        response(
            "latin",
            PAGE_HTML.encode("latin-1"),
            "Content-Type: text/html; charset=ISO-8859-1",
        ),
        response("unknown", b"a\xff", "Content-Type: text/plain; charset=nonsense"),
        response("long", b"<p>word" * 300_000),
        response("forged", b"x", stated=sha1(b"y")),
        response("image", b"\x89PNG\r\n\r\n", "Content-Type: image/png"),
        response("asked", b"", kind="request"),
        *[response("empty", b"")] * 2,
    ]
    malformed = [
        None,
        b"",
        b"\xff junk",
        b"WARC/1.0\r\n\r\n",
        valid[1][:-20],
        b"WARC/1.0\r\nContent-Length: 0\r\n\r\n",
    ]
    derived = derive_records(table(RECORDS_SCHEMA, valid + malformed)).collect()

    texts = {
        row.refers_to[10:-1]: parse_warc_record(row.record)[1]
        for row in derived
        if row.warc_type == "conversion"
    }
    long = "\n".join(["word"] * 300_000)
    unknown = "a\N{REPLACEMENT CHARACTER}"
    assert texts == {
        "packed": EXPECTED_TEXT,
        "latin": EXPECTED_TEXT,
        "unknown": unknown,
        "long": long,
        "forged": "x",
        "empty": "",
    }
    assert sum(row.warc_type == "metadata" for row in derived) == 8
    assert {row.refers_to for row in derived if row.source_verified is False} == {
        "<urn:test:forged>"
    }
    assert sorted(row.problem for row in derived if row.record is None) == [
        "cut off",
        "no WARC-Record-ID",
        "no valid Content-Length",
        *["not a WARC record"] * 3,
    ]


def test_warc_file_round_trip(spark, tmp_path):
    records = [response(name, PAGE_HTML.encode()) for name in "abcde"]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/plain.warc").write_bytes(b"".join(records[:2]))
    (tmp_path / "in/cut.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[2:]))[:-40]
    )
    derived = derive_records(read_warc(spark, f"{tmp_path}/in"))
    write_warc(derived, f"{tmp_path}/out")
    written = values(derived.filter("problem is null"), "record")
    assert len(written) == 8 and derived.count() == 9
    assert sorted(values(read_warc(spark, f"{tmp_path}/out"), "record")) == sorted(
        written
    )


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_reader_recovers_after_malformed_record(spark, tmp_path, pack):
    malformed = [
        b"WARC/1.0\r\nWARC-Type: response\r\n\r\nHTTP/1.1 200 OK\r\nContent-Length: 900\r\n\r\nno length\r\n\r\n",
        b"WARC/1.0\r\nContent-Length: 9999999999\r\n\r\ntoo long\r\n\r\n",
        b"WARC/1.0\r\nContent-Length: 7\r\n\r\ncut",
        b"WARC/1.0\r\nWARC-Type: half a head\r\n",
        b"\xff junk\n",
    ]
    nested_record = response("inner", b"quoted")
    records = [
        record
        for i, bad_record in enumerate(malformed)
        for record in (bad_record, response(i, nested_record))
    ]
    (tmp_path / "a.warc").write_bytes(pack(b"".join(records)))
    assert values(read_warc(spark, str(tmp_path)), "record") == records


def test_oversized_entities_and_gzip_bomb_do_not_fail_job(table):
    pages = [
        response(
            "digits",
            b"<a href='&#"
            + b"7" * 5000
            + b"'>&#"
            + b"1" * 5000
            + b";&#"
            + b"0" * 5000
            + b"65;",
        ),
        response(
            "bomb",
            gzip.compress(bytes(MAX_INFLATED_BYTES + 1), 1),
            "Content-Encoding: gzip",
        ),
    ]
    derived = derive_records(table(RECORDS_SCHEMA, pages)).collect()
    assert [
        parse_warc_record(row.record)[1]
        for row in derived
        if row.warc_type == "conversion"
    ] == ["\ufffdA"]
    assert [row.problem[:15] for row in derived if row.problem] == ["unreadable page"]


class ReferencePageParser(HTMLParser):
    """Extract a page's title, text and links with the standard library HTML parser."""

    def __init__(self, source):
        super().__init__()
        self.inside = None
        self.title = ""
        self.text = ""
        self.links = []
        self.feed(source)
        self.close()

    def handle_starttag(self, tag, attributes):
        self.inside = tag
        self.links += [
            value for name, value in attributes if (tag, name) == ("a", "href")
        ]

    def handle_endtag(self, tag):
        self.inside = None

    def handle_data(self, data):
        self.title += data * (self.inside == "title")
        self.text += data * (self.inside not in ("title", "script", "style"))


def test_read_html_matches_stdlib_parser(spark, data_dir):
    for source in values(load(spark, data_dir, "pages").dropna(), "html"):
        (title, text, links), expected = read_html(source), ReferencePageParser(source)
        assert (title or "").split() == expected.title.split() and "".join(
            text.split()
        ) == "".join(expected.text.split())
        assert [url for path, url in links if path == "A@/href"] == expected.links


@pytest.mark.parametrize(
    "opening", ["<!--", "<script>", "<a href='", '<a x="y" ', "<title"]
)
def test_unclosed_markup_takes_linear_time(opening):
    assert read_html("text" + opening * 100_000)[1] == "text"


def test_empty_table(table):
    assert derive_records(table(RECORDS_SCHEMA, [])).isEmpty()
