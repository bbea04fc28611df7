"""Read records from JSON Lines files and arrays of objects of any size, and from other, smaller JSON documents.

Lines and the elements of large arrays are decoded in the JVM. Spark's VARIANT parser validates each object,
``json_object_keys`` gives the key order, and a regex extracts the raw text of each value.
Objects fall back to the Python decoder only when that is not enough: when they are invalid, have duplicate keys,
or contain a nested value that is not already compact JSON.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    instr,
    is_valid_utf8,
    isnull,
    json_object_keys,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substr,
    transform,
    try_parse_json,
    when,
)

from splitframe.distributed.checkpoints import materialize, materialize_as_parquet
from splitframe.distributed.skew import lookup_join
from splitframe.functions.columns import with_columns_evaluated_once
from splitframe.functions.text import WHITESPACE_RUN
from splitframe.session import WHOLE_FILE_BYTES
from splitframe.sources.cell_types import BOOLEAN, DOUBLE, TEXT
from splitframe.sources.decoding import decode_lines, decode_files_sparse
from splitframe.sources.file_sets import FilePredicate, every_file, read_text_chunks
from splitframe.sources.json_tables import (
    JSON_LINES,
    RECORD_ARRAY,
    decode_json,
    decode_objects,
)
from splitframe.sources.splitting import Grammar, split_records
from splitframe.sources.storage import Location

# A document is decoded by one task from a single row, and Spark's row size limit is twice this value.
MAX_DOCUMENT_BYTES = 2**30

_POSITION_COLUMNS = ["file", "block", "row_no"]
_SPACE = WHITESPACE_RUN
_BYTE_ORDER_MARK_BYTES = 3
_COMPACT_DEPTH = 6
_MIXED_ARRAY_REASON = "an array of more than objects"


def _member_pattern() -> str:
    """Build a regex that captures the next member's value in a valid object with no trailing content."""
    escape = r"\\(?:u[dD][89abAB]..\\u[dD][c-fC-F]|(?!u[dD][89a-fA-F]).)"
    string = rf'"(?:[^"\\]++|{escape})*+"'
    compact = "(?!)"
    for _ in range(_COMPACT_DEPTH):
        compact = rf'[\[{{](?:[^"\[\]{{}}\s]++|"[^"\\]*+"|{compact})*+[\]}}]'
    value = rf"{string}|[-+.\w]++|{compact}"
    return rf"\G{_SPACE}[{{,]{_SPACE}{string}{_SPACE}:{_SPACE}({value})(?={_SPACE}(?:,|\}}{_SPACE}\z))"


def _infer_value_type(value: Column) -> Column:
    first_char_code = F.ascii(value)
    return (
        when(first_char_code.isin(*map(ord, '"[{')), TEXT)
        .when(first_char_code <= ord("9"), DOUBLE)
        .when(first_char_code != ord("n"), BOOLEAN)
    )


def _decode_value_text(value: Column) -> Column:
    return (
        when(~value.startswith('"'), when(value != "null", value))
        .when(value.contains("\\"), try_parse_json(value).cast("string"))
        .otherwise(replace(value, lit('"')))
    )


def _decode_in_jvm(objects: DataFrame) -> DataFrame:
    """Decode objects into ``header``, ``kinds`` and ``texts`` where possible. Only undecoded rows keep ``text``."""
    text, keys, values, is_plain = (
        col(name) for name in ("text", "keys", "values", "is_plain")
    )
    is_valid = is_valid_utf8(text) & try_parse_json(text).isNotNull()
    members = {
        "keys": json_object_keys(text),
        "values": regexp_extract_all(text, lit(_member_pattern())),
    }
    is_empty = text.rlike(rf"\A{_SPACE}\{{{_SPACE}\}}{_SPACE}\z")
    is_fully_matched = when(F.size(keys) > 0, F.size(keys) == F.size(values)).otherwise(
        is_empty
    )
    classified = with_columns_evaluated_once(
        with_columns_evaluated_once(objects, **members),
        is_plain=coalesce(is_fully_matched & is_valid, lit(False)),
    )
    cells = {
        "header": keys,
        "kinds": transform(values, _infer_value_type),
        "texts": transform(values, _decode_value_text),
    }
    decoded = classified.withColumns(
        {name: when(is_plain, value) for name, value in cells.items()}
    )
    return decoded.withColumn("text", when(~is_plain, text)).drop(
        "keys", "values", "is_plain"
    )


def _decode_remaining_records(records: DataFrame, record_label: str) -> DataFrame:
    undecoded = records.dropna(subset="text")
    jvm_decoded = records.filter("text is null").drop("text")
    if undecoded.isEmpty():
        return jvm_decoded
    python_decoded = decode_lines(
        undecoded.select(*_POSITION_COLUMNS, "text"), "text", decode_objects
    )
    return jvm_decoded.unionByName(
        materialize_as_parquet(
            python_decoded.withColumn(
                "reason", concat(lit(f"{record_label} is "), "reason")
            )
        )
    )


def _array_step(piece: Column) -> list[Column]:
    """Compute ``Grammar.step`` for a chunk ending at a closing brace, from its unescaped quotes and its brackets."""

    def count_token(tokens: Column, token: str) -> Column:
        return octet_length(tokens) - octet_length(replace(tokens, lit(token)))

    def depth_delta(tokens: Column) -> Column:
        return (
            count_token(tokens, "{")
            + count_token(tokens, "[")
            - count_token(tokens, "]")
            - count_token(tokens, "}")
        )

    tokens = concat(regexp_replace(piece, r'(?s)[^"\\\[\]{]++|\\.?', ""), lit("}"))
    quote_parity = count_token(tokens, '"') % 2
    delta_if_unquoted = depth_delta(regexp_replace(tokens, r'"[^"]*+"?', ""))
    return [
        quote_parity,
        1 - quote_parity,
        delta_if_unquoted,
        depth_delta(tokens) - delta_if_unquoted,
    ]


def _read_array_records(location: Location, file_filter: FilePredicate) -> DataFrame:
    """Read the elements of arrays of objects by splitting on closing braces.

    The reader strips each brace, so one is assumed after every chunk, including the last. A complete file therefore
    ends at depth -1, with one more brace counted than the file contains.
    """
    text, depth = col("text"), col("depth")
    has_no_trailing_brace = col("unread_bytes").isin(-1, _BYTE_ORDER_MARK_BYTES - 1)
    grammar = Grammar(
        "}",
        _array_step,
        (col("quoted") == 0) & (depth == -1) & has_no_trailing_brace,
        record_depth=1,
    )

    def parse(records: DataFrame) -> DataFrame:
        is_element = (depth == 1) & text.rlike(rf"\A{_SPACE}[\[,]{_SPACE}\{{")
        reason = (
            when(text.isNull(), "invalid or cut-off JSON")
            .when(~is_valid_utf8(text), "not UTF-8")
            .when(text.rlike(rf'\A{_SPACE},{_SPACE}[-\w"\[]'), _MIXED_ARRAY_REASON)
            .when(~is_element, "invalid JSON")
        )
        element = when(
            isnull("reason"), concat(substr(text, instr(text, "{")), lit("}"))
        )
        unwrapped = with_columns_evaluated_once(
            with_columns_evaluated_once(records, reason=reason), element=element
        )
        return _decode_in_jvm(
            unwrapped.drop("text").withColumnRenamed("element", "text")
        )

    closes_array = (depth == -1) & text.rlike(rf"\A{_SPACE}\]{_SPACE}\z")
    parsed = split_records(
        read_text_chunks(location, file_filter, grammar.delimiter),
        grammar,
        closes_array,
        parse,
    )
    return _decode_remaining_records(parsed, "a record").withColumn(
        "layout", lit(RECORD_ARRAY)
    )


def _find_large_arrays(
    location: Location, file_filter: FilePredicate
) -> FilePredicate | None:
    """Return a predicate for large matching files that start with an array of objects, or None if there are none."""
    size_threshold = int(WHOLE_FILE_BYTES.in_session(location.spark))

    def is_large(name: Column, size: Column) -> Column:
        return file_filter(name, size) & (size > size_threshold)

    first_blocks = read_text_chunks(location, is_large, "}").filter("block = 0")
    array_start_row = when(
        col("text").rlike(rf"\A{_SPACE}\[{_SPACE}\{{"), col("row_no")
    )
    files = first_blocks.groupBy("file").agg(
        F.min(array_start_row).eqNullSafe(F.min("row_no")).alias("is_array")
    )
    # Related files are usually all arrays or all non-arrays, so collect non-array names only when both kinds exist.
    exclusions = when(
        bool_or("is_array"), collect_list(when(~col("is_array"), col("file")))
    )
    (non_array_files,) = files.agg(exclusions).first()
    return (
        None
        if non_array_files is None
        else lambda name, size: is_large(name, size) & ~name.isin(non_array_files)
    )


def _read_large_arrays(
    location: Location, file_filter: FilePredicate
) -> tuple[list[DataFrame], FilePredicate]:
    """Return the records of any large arrays of objects, and a predicate for the remaining matching files."""
    if (is_array := _find_large_arrays(location, file_filter)) is None:
        return [], file_filter
    records = _read_array_records(location, is_array)
    # If an array mixes objects with other values, its table depends on every element, so read it as a document.
    (mixed_files,) = (
        records.filter(col("reason") == _MIXED_ARRAY_REASON)
        .agg(collect_set("file"))
        .first()
    )

    def is_remaining(name: Column, size: Column) -> Column:
        return file_filter(name, size) & (
            ~is_array(name, size) | name.isin(mixed_files)
        )

    return [records.filter(~col("file").isin(mixed_files))], is_remaining


def _is_non_blank() -> Column:
    return ~col("text").rlike(rf"\A{_SPACE}\z")


def _detect_layouts(lines: DataFrame) -> DataFrame:
    """Return each file's ``size`` and a ``has_lines`` flag that marks it as JSON Lines.

    Detection neither reassembles the file nor relies on its first line. Within a single JSON value, a line ending
    in a closing bracket is never followed by one starting with an opening bracket. A file with more such line ends
    and starts than this rule allows cannot be a single value.
    """
    n_opens, n_closes = (
        count_if(col("text").rlike(pattern))
        for pattern in (rf"\A{_SPACE}[\[{{]", rf"[\]}}]{_SPACE}\z")
    )
    is_json_lines = n_opens + n_closes > count_if(_is_non_blank()) + 1
    return materialize(
        lines.groupBy("file", "size").agg(is_json_lines.alias("has_lines"))
    )


def _parse_line_records(lines: DataFrame, documents: DataFrame | None) -> DataFrame:
    numbered = lines.filter(_is_non_blank()).withColumn(
        "row_no", monotonically_increasing_id()
    )
    objects = numbered.select(
        *_POSITION_COLUMNS, "text", lit(None).cast("string").alias("reason")
    )
    if documents is not None:
        objects = lookup_join(objects, documents.select("file"), ["file"], "left_anti")
    records = _decode_remaining_records(
        materialize_as_parquet(_decode_in_jvm(objects)), "a line"
    )
    return records.withColumn("layout", lit(JSON_LINES))


def _document_records(lines: DataFrame, documents: DataFrame) -> DataFrame:
    is_within_limit = col("size") <= MAX_DOCUMENT_BYTES
    document_text = array_join(
        sort_array(collect_list(struct("block", "row_no", "text")))["text"], "\n"
    )
    lines_by_file = lookup_join(
        lines, documents.filter(is_within_limit).select("file"), ["file"], "left_semi"
    ).groupBy("file")
    decoded = decode_files_sparse(
        lines_by_file.agg(document_text.alias("text")), "text", decode_json
    )
    reason = lit(
        "too large for one document, and neither an array of objects nor one object per line"
    )
    return decoded.unionByName(
        documents.filter(~is_within_limit).select("file", reason.alias("reason")),
        allowMissingColumns=True,
    )


def read_json_records(
    location: Location, file_filter: FilePredicate = every_file
) -> DataFrame:
    """Read JSON files into records for ``build_typed_table``, detecting each file's ``layout`` separately."""
    record_dfs, is_remaining = _read_large_arrays(location, file_filter)
    lines = read_text_chunks(location, is_remaining)
    layouts = _detect_layouts(lines)
    documents, (json_lines_flags,) = (
        layouts.filter("not has_lines"),
        layouts.agg(collect_set("has_lines")).first(),
    )
    if True in json_lines_flags:
        record_dfs.append(
            _parse_line_records(lines, documents if False in json_lines_flags else None)
        )
    if False in json_lines_flags or not record_dfs:
        record_dfs.append(_document_records(lines, documents))
    return reduce(DataFrame.unionByName, record_dfs)
