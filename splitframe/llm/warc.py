"""Metadata (WAT) and plain-text (WET) derivatives of web archives in the WARC format (ISO 28500).

Records are parsed, validated, hashed and serialized with row-level Spark expressions, without a
shuffle. Python is used only to split files into records and parse HTML.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    get,
    inline_outer,
    least,
    lit,
    lower,
    lpad,
    make_valid_utf8,
    md5,
    regexp_extract_all,
    regexp_replace,
    sha1,
    split,
    startswith,
    struct,
    substr,
    substring,
    substring_index,
    to_json,
    transform,
    translate,
    when,
)
from pyspark.sql.types import StructType

from splitframe.functions.columns import with_columns_evaluated_once, require_columns
from splitframe.llm.web_pages import decode_body, read_html

_LINE_END = "\r\n"
_BLANK_LINE = "\r\n\r\n"
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*([0-9]{1,10})\s*$", re.IGNORECASE | re.MULTILINE
)
_VERSION_LINE = re.compile(rb"WARC/[0-9]+\.[0-9]+\r?\n")
_PAGE_SCHEMA = "title string, text string, links array<struct<path: string, url: string>>, page_problem string"
_ROWS_PER_BATCH = 256


class _PushbackReader:
    """Byte reader for a plain or gzipped file, with a pushback buffer for over-read data."""

    def __init__(self, content: bytes):
        file = io.BytesIO(content)
        self._stream = (
            gzip.GzipFile(fileobj=file) if content.startswith(b"\x1f\x8b") else file
        )
        self._returned = io.BytesIO()

    def readline(self) -> bytes:
        line = self._returned.readline()
        return line if line.endswith(b"\n") else line + self._stream.readline()

    def read(self, size: int) -> bytes:
        """Read up to ``size`` bytes in chunks, so a corrupt header cannot trigger a huge allocation."""
        buffer = bytearray(self._returned.read(size))
        while chunk := self._stream.read(min(size - len(buffer), 2**20)):
            buffer += chunk
        return bytes(buffer)

    def put_back(self, data: bytes) -> None:
        self._returned = io.BytesIO(data + self._returned.read())


def _read_block(reader: _PushbackReader, length: int) -> bytes:
    """Read a block and its terminator. If that is missing, ``length`` is wrong and may overrun the next record."""
    block = reader.read(length + len(_BLANK_LINE))
    if block[length:] != _BLANK_LINE.encode():
        block += reader.readline()
        if next_record := _VERSION_LINE.search(block):
            reader.put_back(block[next_record.start() :])
            return block[: next_record.start()]
    return block


def _split_records(content: bytes) -> Iterator[bytes]:
    """Split a file into records. Unparseable data up to the next version line becomes one malformed record."""
    reader = _PushbackReader(content)
    lines = []
    is_malformed = False
    try:
        while line := reader.readline():
            if lines and _VERSION_LINE.match(line):
                yield b"".join(lines)
                lines, is_malformed = [], False
            if lines or line.strip():
                lines.append(line)
            if lines and not (line.strip() or is_malformed):
                header = b"".join(lines)
                length_match = (
                    _CONTENT_LENGTH.search(header)
                    if _VERSION_LINE.match(header)
                    else None
                )
                if not (is_malformed := length_match is None):
                    yield header + _read_block(reader, int(length_match[1]))
                    lines = []
    except (EOFError, gzip.BadGzipFile, zlib.error):
        lines.append(b"")
    if lines:
        yield b"".join(lines)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files of up to 2 GB into (``file``, binary ``record``) rows, one task per file."""

    def split_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                for records in batched(
                    _split_records(content.as_py()), _ROWS_PER_BATCH
                ):
                    yield pa.record_batch(
                        {"file": pa.repeat(file, len(records)), "record": list(records)}
                    )

    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True).select(
        "path", "content"
    )
    return files.mapInArrow(split_files, "file string, record binary")


def sha1_digest(content: Column) -> Column:
    """Compute a digest in the conventional WARC format: ``sha1:`` followed by 32 Base32 characters."""
    hex_chunks = regexp_extract_all(sha1(content), lit("(.{10})"))
    digits = array_join(
        transform(hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")), ""
    )
    base32 = translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )
    return concat(lit("sha1:"), base32)


def record_id(*names: Column) -> Column:
    """Build a record id from a name-based UUID, so it is deterministic across runs."""
    digest = md5(concat_ws(" ", *names))
    return regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def build_record(fields: Mapping[str, Column], block: Column) -> Column:
    """Serialize a record from its non-null header fields and binary ``block``, adding ``Content-Length``."""
    fields = {**fields, "Content-Length": F.length(block)}
    lines = (concat(lit(f"{name}: "), value) for name, value in fields.items())
    header = concat(concat_ws(_LINE_END, lit("WARC/1.1"), *lines), lit(_BLANK_LINE))
    return concat(header.cast("binary"), block, lit(_BLANK_LINE.encode()))


def _extract_header(message: Column) -> Column:
    """Return the bytes before the first blank line, or the whole message if there is none."""
    return substring_index(message.cast("string"), _BLANK_LINE, 1).cast("binary")


def _parse_header_fields(header: Column) -> Column:
    """Parse the fields after a header's first line, unfolding continuations and keeping order and duplicates."""
    lines = split(
        regexp_replace(make_valid_utf8(header.cast("string")), r"\r\n[ \t]+", " "),
        _LINE_END,
    )

    def parse_field(line: Column) -> Column:
        name = substring_index(line, ":", 1)
        return struct(
            name.alias("name"),
            btrim(substr(line, F.length(name) + 2), lit(" \t")).alias("value"),
        )

    return transform(F.slice(lines, 2, F.size(lines)), parse_field)


def field_value(fields: Column | str, name: str) -> Column:
    """Return the first value of a field, matched case-insensitively, or null if it is absent."""
    return get(F.filter(fields, lambda field: lower(field["name"]) == name.lower()), 0)[
        "value"
    ]


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each ``record`` into header ``fields`` and a ``block``, with any validation error in ``problem``."""
    require_columns(records, ["record"])
    record = col("record")
    parsed_df = with_columns_evaluated_once(
        records.select(record.cast("binary")), head=_extract_header(record)
    )
    parsed_df = with_columns_evaluated_once(
        parsed_df, fields=_parse_header_fields(col("head"))
    )
    parsed_df = with_columns_evaluated_once(
        parsed_df, length=field_value("fields", "Content-Length").try_cast("int")
    )
    start = F.length("head") + len(_BLANK_LINE)
    length = col("length")
    error = (
        when(record.isNull() | ~startswith("head", lit(b"WARC/")), "not a WARC record")
        .when(length.isNull() | (length < 0), "no valid Content-Length")
        .when(F.length(record) - start < length, "cut off")
        .when(field_value("fields", "WARC-Record-ID").isNull(), "no WARC-Record-ID")
    )
    return parsed_df.select(
        "fields",
        substr(record, start + 1, length).alias("block"),
        error.alias("problem"),
    )


def _parse_responses(parsed_df: DataFrame) -> DataFrame:
    """Keep responses and malformed records, splitting each block into HTTP status line, headers and payload."""
    block = col("block")
    should_keep = col("problem").isNotNull() | (
        lower(field_value("fields", "WARC-Type")) == "response"
    )
    is_http = substring(block, 1, 5) == lit(b"HTTP/")
    responses = with_columns_evaluated_once(
        parsed_df.filter(should_keep), head=when(is_http, _extract_header(block))
    )
    payload = substr(block, coalesce(F.length("head") + len(_BLANK_LINE), lit(0)) + 1)
    responses = with_columns_evaluated_once(
        responses, headers=_parse_header_fields(col("head")), payload=payload
    )
    encodings = (
        field_value("headers", name)
        for name in ("Transfer-Encoding", "Content-Encoding")
    )
    return responses.select(
        "fields",
        "problem",
        "headers",
        make_valid_utf8(
            substring_index(col("head").cast("string"), _LINE_END, 1)
        ).alias("status_line"),
        F.length(block).alias("block_length"),
        sha1_digest(block).alias("block_digest"),
        F.length("payload").alias("payload_length"),
        sha1_digest(col("payload")).alias("payload_digest"),
        when(col("problem").isNull(), col("payload")).alias("payload"),
        lower(
            concat_ws("", field_value(coalesce("headers", "fields"), "Content-Type"))
        ).alias("content_type"),
        lower(concat_ws(",", *encodings)).alias("encodings"),
    )


def _parse_page(payload: bytes | None, content_type: str, encodings: str) -> tuple:
    is_html = "html" in content_type or not content_type
    is_decodable = set(re.findall(r"[\w-]+", encodings)) <= {
        "chunked",
        "deflate",
        "gzip",
        "x-gzip",
        "identity",
    }
    if (
        payload is None
        or not is_decodable
        or not (is_html or content_type.startswith("text/plain"))
    ):
        return None, None, None, None
    try:
        source = decode_body(payload, content_type, encodings)
        return *(read_html(source) if is_html else (None, source, None)), None
    except MemoryError:
        raise
    except Exception as error:
        # Web pages are untrusted input, so a bad page must not fail the job.
        return None, None, None, f"unreadable page: {error}"


def _with_parsed_pages(responses: DataFrame) -> DataFrame:
    input_cols = ["payload", "content_type", "encodings"]
    link_type = pa.struct({"path": pa.string(), "url": pa.string()})
    output_types = {
        "title": pa.string(),
        "text": pa.string(),
        "links": pa.list_(link_type),
        "page_problem": pa.string(),
    }

    def parse_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                chunk = batch.slice(start, _ROWS_PER_BATCH)
                pages = map(
                    _parse_page, *(chunk[name].to_pylist() for name in input_cols)
                )
                chunk = chunk.drop_columns(input_cols)
                for (name, arrow_type), values in zip(
                    output_types.items(), zip(*pages)
                ):
                    chunk = chunk.append_column(name, pa.array(values, arrow_type))
                yield chunk

    pages = responses.mapInArrow(
        parse_pages,
        StructType(
            [*responses.drop(*input_cols).schema, *StructType.fromDDL(_PAGE_SCHEMA)]
        ),
    )
    return pages.withColumn("problem", coalesce("problem", "page_problem"))


def _build_struct(fields: Mapping[str, Column | Mapping]) -> Column:
    values = (
        _build_struct(value) if isinstance(value, Mapping) else value
        for value in fields.values()
    )
    return struct(*(value.alias(name) for name, value in zip(fields, values)))


def _metadata_json() -> Column:
    status = split("status_line", " ", 3)
    response = {
        "Response-Message": {
            "Version": get(status, 0),
            "Status": get(status, 1),
            "Reason": get(status, 2),
        },
        "Headers": col("headers"),
        "Entity-Length": col("payload_length"),
        "Entity-Digest": col("payload_digest"),
        "HTML-Metadata": {"Head": {"Title": col("title")}, "Links": col("links")},
    }
    payload = {
        "Actual-Content-Length": col("block_length"),
        "Block-Digest": col("block_digest"),
        "HTTP-Response-Metadata": response,
    }
    envelope = {
        "Format": lit("WARC"),
        "WARC-Header-Metadata": col("fields"),
        "Payload-Metadata": payload,
    }
    return to_json(_build_struct({"Envelope": envelope}))


def _digest_matches(field_name: str, digest_col: str) -> Column:
    """Compare the declared and computed digests. Return null unless the source declares a Base32 SHA-1 digest."""
    declared_digest = lower(field_value("fields", field_name))
    return when(
        declared_digest.rlike("^sha1:[a-z2-7]{32}$"),
        declared_digest == lower(digest_col),
    )


def derive_records(records: DataFrame) -> DataFrame:
    """Derive a ``metadata`` and a ``conversion`` record from each response in the binary ``record`` column.

    The metadata record is JSON with all of the source's WARC and HTTP headers, digests, title and links. The
    conversion record is the page text, and is emitted only for HTML and plain text that is unencoded, chunked
    or gzipped. Both reference the response in ``WARC-Refers-To``, keep its URI and date, and reference each other
    in ``WARC-Concurrent-To``. Each output row has the serialized record, these references as columns, and
    ``source_verified``: whether the source's declared SHA-1 digests match, or null if it declares none.

    Other record types are dropped. A null, empty, truncated or otherwise malformed record yields one row with
    only ``problem`` set, as does a page that cannot be parsed or decompresses beyond ``MAX_INFLATED_BYTES``. An
    empty page yields empty text. Ids are derived from the source, so duplicate records yield identical
    derivatives. Other columns are ignored, and empty input yields no rows.
    """
    digests_match = least(
        _digest_matches("WARC-Block-Digest", "block_digest"),
        _digest_matches("WARC-Payload-Digest", "payload_digest"),
    )
    pages = with_columns_evaluated_once(
        _with_parsed_pages(_parse_responses(parse_records(records))),
        refers_to=field_value("fields", "WARC-Record-ID"),
        target_uri=field_value("fields", "WARC-Target-URI"),
        warc_date=field_value("fields", "WARC-Date"),
        source_verified=digests_match,
    )

    def build_id(warc_type: str) -> Column:
        return record_id(lit(warc_type), col("refers_to"), col("block_digest"))

    def build_derivative(
        warc_type: str, content_type: str, block: Column, concurrent_to: Column
    ) -> Column:
        id_fields = {
            "warc_type": lit(warc_type),
            "record_id": build_id(warc_type),
            "concurrent_to": concurrent_to,
        }
        return _build_struct(
            id_fields
            | {"content_type": lit(content_type), "block": block.cast("binary")}
        )

    is_valid = col("problem").isNull()
    has_text = col("text").isNotNull()
    metadata = build_derivative(
        "metadata",
        "application/json",
        _metadata_json(),
        when(has_text, build_id("conversion")),
    )
    conversion = build_derivative(
        "conversion", "text/plain; charset=utf-8", col("text"), build_id("metadata")
    )
    source_cols = [
        "refers_to",
        "target_uri",
        "warc_date",
        "payload_digest",
        "source_verified",
    ]
    derived_df = pages.select(
        inline_outer(
            when(
                is_valid,
                F.slice(array(metadata, conversion), 1, 1 + has_text.cast("int")),
            )
        ),
        *(when(is_valid, col(name)).alias(name) for name in source_cols),
        "problem",
    )
    header_cols = {
        "WARC-Type": "warc_type",
        "WARC-Record-ID": "record_id",
        "WARC-Date": "warc_date",
        "WARC-Target-URI": "target_uri",
        "WARC-Refers-To": "refers_to",
        "WARC-Concurrent-To": "concurrent_to",
        "WARC-Block-Digest": "block_digest",
        "Source-Payload-Digest": "payload_digest",
        "Content-Type": "content_type",
    }
    record = build_record(
        {name: col(col_name) for name, col_name in header_cols.items()}, col("block")
    )
    hashed_df = with_columns_evaluated_once(
        derived_df, block_digest=sha1_digest(col("block"))
    )
    metadata_cols = (
        "warc_type",
        "record_id",
        "concurrent_to",
        *source_cols,
        "block_digest",
    )
    result_df = hashed_df.select(*metadata_cols, record.alias("record"), "problem")
    return result_df.withColumnRenamed("payload_digest", "source_payload_digest")


def write_warc(derived_df: DataFrame, path: str) -> None:
    """Write derived records as gzipped WARC files to a new directory, partitioned by record type."""
    unterminated = substr("record", lit(1), F.length("record") - len(_BLANK_LINE)).cast(
        "string"
    )
    lines = derived_df.filter("record is not null").select(
        "warc_type", unterminated.alias("value")
    )
    lines.write.partitionBy("warc_type").text(
        path, compression="gzip", lineSep=_BLANK_LINE
    )
