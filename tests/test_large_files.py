"""Tests for files too large for one task, simulated with small input splits. The corrupt files are synthetic."""

import json
import random
import tracemalloc
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from splitframe.errors import InputError
from splitframe.plans.loading import load_table
from splitframe.plans.uploads import ingest_uploads
from splitframe.session import WHOLE_FILE_BYTES
from splitframe.sources import json_records, splitting, workbooks
from splitframe.sources.json_records import read_json_records
from splitframe.sources.json_tables import decode_objects
from splitframe.sources.storage import Location
from splitframe.sources.uploads import UploadSource
from tests.compare import assert_same_rows, rows, values
from tests.files import build_workbook

# Raw JSON literals as they may appear in input files.
JSON_SCALARS = [
    "0",
    "-0.0",
    "1.50",
    "1E3",
    "12345678901234567890123456789012345678901234567890",
    "true",
    "false",
    "null",
    '""',
    '"null"',
    '"7"',
    '"é, 🌱"',
    r'"}\"{,[\\"',
    r'"\\\\\"]"',
    r'"\u00e9\n\/\ud83c\udf31"',
    r'"\ud800 alone"',
    '"},{"',
]
NESTED_JSON_VALUES = [
    "[]",
    '{"z":1.10,"a":[null,{"b":"}"}]}',
    '[ 1, {"k" : "\\u00fc"} ]',
    '{"a":1,"a":2}',
    "[" * 9 + "]" * 9,
]


def generate_json_objects(count: int) -> list[str]:
    rng = random.Random(2)
    keys = ['"a"', '"A"', '""', '"x.y"', r'"q\"}"', r'"\u0061"', '"n"']

    def make_field() -> str:
        return (
            rng.choice(["", " "])
            + rng.choice(keys)
            + rng.choice([":", " :\t"])
            + rng.choice(JSON_SCALARS + NESTED_JSON_VALUES)
        )

    return [
        "{"
        + ",".join(make_field() for _ in range(rng.randrange(4)))
        + rng.choice(["}", " }"])
        for _ in range(count)
    ]


@pytest.fixture
def stored(tmp_path):
    def write_file(name: str, content: str | bytes) -> str:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
        return str(tmp_path / name)

    return write_file


@pytest.fixture
def tiny_splits(configure):
    configure({WHOLE_FILE_BYTES.key: 0, "spark.sql.files.maxPartitionBytes": 1500})


@pytest.fixture
def forbid(monkeypatch):
    """Return a helper that patches a function to fail the test if it is called."""
    return lambda target, name: monkeypatch.setattr(
        target, name, lambda *_: pytest.fail(f"{name} was called")
    )


@pytest.mark.parametrize(
    ("opening", "between", "closing"),
    [("\ufeff[", ",", "]"), ("\n[\n  ", "\r\n  , ", "\n]\n"), ("", "\r\n\n", "")],
)
def test_split_json_matches_reference_decoder(
    spark, stored, tiny_splits, forbid, opening, between, closing
):
    forbid(json_records, "_document_records")
    objects = [
        *generate_json_objects(400),
        json.dumps({"long": '}]"' * 2000}),
        '{"last": 1}',
    ]
    records = read_json_records(
        Location(spark, stored("a.json", opening + between.join(objects) + closing))
    )
    actual = [
        list(zip(row.header, zip(row.kinds, row.texts)))
        for row in records.orderBy("block", "row_no").collect()
    ]
    assert actual == [
        list(cells.items())
        for cells in decode_objects(text.encode() for text in objects)
    ]
    assert len(set(values(records, "block"))) > 6


def test_json_array_preserves_order_and_shuffles_only_split_boundaries(
    spark, stored, tiny_splits, monkeypatch, either_plan
):
    stitch, shuffle_counts = splitting._stitched, []
    monkeypatch.setattr(
        splitting,
        "_stitched",
        lambda edges, by: shuffle_counts.append(edges.count()) or stitch(edges, by),
    )
    text = json.dumps(
        [
            {"n": n, "inner": [{"m": n}]} | ({"odd": True} if n % 2 else {})
            for n in range(300)
        ]
    )
    loaded = load_table(spark, stored("a.json", text))
    expected = [
        (n, f'[{{"m":{n}}}]', True if n % 2 else None, n + 1) for n in range(300)
    ]
    assert (
        rows(loaded.numbered().orderBy("row_no")) == expected
        and 0 < shuffle_counts[0] <= 2 * len(text) / 1500
    )
    report = loaded.report()
    assert (report["n_rows"], report["n_columns"], report["n_missing"]) == (300, 3, 150)
    assert report["types"] == [("n", "double"), ("inner", "string"), ("odd", "boolean")]


@pytest.mark.parametrize(
    ("content", "reason"),
    [
        ('[{"a": 1},{"a": 2}', "cut-off"),
        ('[{"a": 1},{"a": "}]', "cut-off"),
        ('[{"a": 1}]}', "cut-off"),
        ('[{"a": 1} {"a": 2}]', "invalid JSON"),
        ('[{"a": 1},]', "invalid JSON"),
        ('[{"a": 1},{"a": 01}]', "a record is not valid JSON"),
        (b'[{"a": "\xff"}]', "not UTF-8"),
    ],
)
def test_malformed_json_array_error_includes_file_name(
    spark, stored, tiny_splits, content, reason
):
    with pytest.raises(InputError, match=f"bad.json: .*{reason}"):
        load_table(spark, stored("bad.json", content))


def test_mixed_type_json_array_loads_regardless_of_size(
    spark, stored, tmp_path, tiny_splits
):
    stored("in/a.json", '[{"n": 1}, [], {"n": 3}]')
    stored("in/b.json", '[{"n": 4}]')
    stored("in/c.json", '{"n": 5}\n{"n": 6}')
    loaded = load_table(spark, str(tmp_path / "in")).numbered().orderBy("row_no")
    assert rows(loaded) == [(1, 1), (None, 2), (3, 3), (4, 4), (5, 5), (6, 6)]


def test_simple_json_lines_and_csv_load_without_python_workers(spark, stored, forbid):
    forbid(type(spark.range(0)), "mapInArrow")
    lines = '{"n": 1, "s": "a\\"\\u00e9", "mixed": 1.50}\n{}\n{"mixed": [{"k":2}], "ok": false, "n": null}\n'
    loaded = load_table(spark, stored("a.json", lines)).numbered().orderBy("row_no")
    assert rows(loaded) == [
        (1, 'a"é', "1.50", None, 1),
        (*[None] * 4, 2),
        (None, None, '[{"k":2}]', False, 3),
    ]
    assert rows(load_table(spark, stored("a.csv", 'n\n"1"\n')).numbered()) == [(1, 1)]


@pytest.mark.parametrize("bad_line", ['{"a"', '{"a": 1} {"a": 2}'])
def test_malformed_first_line_reports_file_name_without_whole_file_read(
    spark, stored, forbid, bad_line
):
    forbid(json_records, "_document_records")
    with pytest.raises(InputError, match="bad.json: a line is not valid JSON"):
        load_table(spark, stored("bad.json", f"{bad_line}\n" + '{"a": 1}\n' * 20))


def test_oversized_document_error_includes_file_name(spark, stored, monkeypatch):
    monkeypatch.setattr(json_records, "MAX_DOCUMENT_BYTES", 10)
    with pytest.raises(InputError, match="a.json: too large for one document"):
        load_table(spark, stored("a.json", '{"rows": [{"a": 1}]}'))


def test_split_uploads_match_whole_file_reads(spark, stored, tmp_path, configure):
    stored(
        "in/a.csv",
        "n,note,ok,\n"
        + "".join(f'{n},"line\n{n}",T\n' for n in range(300))
        + "2.5,NA\n",
    )
    stored("in/b.TSV", "x\ty\n" + "1\ta,b\n" * 400)
    stored("in/cut.csv", 'a\n1\n"open\n' + "2\n" * 900)
    stored("in/wide.txt", "a\n1\t2\n")
    stored("in/blank.csv", "\n\n")
    stored("in/c.json", '[{"a": 1}]')

    def run_ingestion(output_dir: str) -> tuple[list, list]:
        result = ingest_uploads(spark, str(tmp_path / "in"), str(tmp_path / output_dir))
        return sorted(rows(result.files)), sorted(rows(result.cells))

    whole_file_result = run_ingestion("whole")
    configure({WHOLE_FILE_BYTES.key: 0, "spark.sql.files.maxPartitionBytes": 1500})
    configure({"spark.sql.sources.binaryFile.maxLength": 100})
    assert (
        run_ingestion("split") == whole_file_result
        and len(whole_file_result[1]) == 301 * 4 + 400 * 2 + 1
    )


def test_split_json_uploads_match_whole_file_reads(spark, stored, tmp_path, configure):
    objects = [*generate_json_objects(200), '{"last": 1}']
    valid_files = {
        "array.JSON": "\ufeff[" + ",".join(objects) + "]",
        "lines.json": "\r\n\n".join(reversed(objects)),
        "envelope.json": '{"status": "ok",\n"rows": ['
        + ",\n".join(objects[:20])
        + "]}",
        "mixed.json": '[{"n": 1}, [], {"n": 3}]',
        "keyless_array.json": "[{}, { }]",
        "keyless_lines.json": "{}\n{}",
        "no_records.json": "[]",
    }
    invalid_files = {
        "cut.json": "[" + ",".join(objects),
        "bad_record.json": "[" + ",".join([*objects, '{"a": 01}']) + "]",
        "bad_line.json": "\n".join([*objects, "7"]),
        "latin.json": b'{"a": 1}\n{"a": "\xe9"}',
        "only_a_mark.json": "\ufeff",
        "empty.json": "",
    }
    for name, content in {
        **valid_files,
        **invalid_files,
        "other.xml": '[{"a": 1}]',
    }.items():
        stored(f"in/{name}", content)

    def read_uploads() -> tuple[list, list]:
        records = (
            UploadSource(Location(spark, str(tmp_path / "in")))
            .records()
            .orderBy("upload_id", "row_no")
            .collect()
        )
        files = [
            (row.upload_id, row.reason is None, row.layout, row.header)
            for row in records
            if not row.row_no
        ]
        cells = [
            (row.upload_id, row_no, row.header, row.kinds, row.texts)
            for row in records
            for row_no in range(max(row.row_no - row.n_records, 0) + 1, row.row_no + 1)
        ]
        return files, cells

    files, cells = read_uploads()
    assert {file[:2] for file in files} == {
        (name, name in valid_files) for name in (*valid_files, *invalid_files)
    }
    assert len(cells) == 2 * 201 + 20 + 3 + 2 + 2
    configure({WHOLE_FILE_BYTES.key: 0, "spark.sql.files.maxPartitionBytes": 1500})
    configure({"spark.sql.sources.binaryFile.maxLength": 100})
    assert read_uploads() == (files, cells)


def test_oversized_document_is_rejected_without_affecting_other_uploads(
    spark, stored, tmp_path, tiny_splits, monkeypatch, as_if_huge
):
    monkeypatch.setattr(json_records, "MAX_DOCUMENT_BYTES", 10)
    stored("in/a.json", '{"rows": [{"a": 1}]}')
    stored("in/b.json", '{"x": 1}\n{"y": 2, "x": 3}')
    result = ingest_uploads(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    report = result.files.orderBy("upload_id").select(
        "status", "n_rows", "n_columns", "n_missing"
    )
    assert rows(report) == [("rejected", None, None, None), ("loaded", 2, 2, 1)]
    expected = [(1, 1, "x", 1.0), (1, 2, "y", None), (2, 1, "x", 3.0), (2, 2, "y", 2.0)]
    assert_same_rows(
        result.cells.select("row_no", "column_no", "column_name", "number_value"),
        expected,
    )


def test_large_sheet_is_streamed(monkeypatch):
    def measure_peak_bytes(n_rows: int) -> int:
        content = build_workbook(
            "".join(f"<row><c><v>{n}</v></c></row>" for n in range(n_rows))
        )
        tracemalloc.start()
        try:
            assert all(
                row == {0: ("double", str(n))}
                for n, row in enumerate(decode(content).rows, start=1)
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    decode = workbooks.decode_workbook
    monkeypatch.setattr(workbooks, "_KEPT_CELLS", 100)
    assert measure_peak_bytes(20_000) < 1.2 * measure_peak_bytes(5_000)
    with pytest.raises(ValueError, match="unreadable workbook"):
        decode(
            build_workbook(
                "<row><c><v>1</v></c></row>" * 500 + "<row><c><v>x</v></c></row>"
            )
        )
    assert decode(
        build_workbook(
            '<row r="2"><c><v>2</v></c></row><row r="1"><c><v>1</v></c></row>'
        )
    ).header == ["1"]


def test_sparse_sheet_is_padded_with_nulls(spark, stored):
    rich_text = "<is><r><t>da</t></r><r><t>y</t></r><rPh><t>guide</t></rPh></is>"
    header_row = f'<row r="1"><c r="B1" t="inlineStr">{rich_text}</c></row>'
    last_row = '<row r="1048576"><c r="B1048576" s="2"><v>1</v></c><c r="SG1048576" t="b"><v>1</v></c></row>'
    loaded = load_table(
        spark,
        stored(
            "a.xlsx",
            build_workbook(
                header_row + last_row, properties='<workbookPr date1904="1"/>'
            ),
        ),
    )
    report, n_rows = loaded.report(), 2**20 - 1
    assert (report["n_rows"], report["n_columns"], report["n_missing"]) == (
        n_rows,
        500,
        500 * n_rows - 2,
    )
    assert report["types"] == [
        ("day", "date"),
        *[("", "string")] * 498,
        ("", "boolean"),
    ]
    assert report["preview"] == [[None] * 500] * 10
    assert rows(loaded.numbered().filter("day is not null")) == [
        (date(1904, 1, 2), *[None] * 498, True, n_rows)
    ]
    assert loaded.rows.select(spark_partition_id()).distinct().count() > 4


def test_empty_rows_in_uploaded_sheet_are_counted_and_stored(spark, stored, tmp_path):
    stored(
        "in/a.xlsx",
        build_workbook(
            '<row><c><v>1</v></c></row><row r="1001"><c r="B1001"><v>2</v></c></row>'
        ),
    )
    result = ingest_uploads(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert rows(result.files.select("n_rows", "n_columns", "n_missing")) == [
        (1000, 2, 1999)
    ]
    expected = [(row, column, None) for row in range(1, 1001) for column in (1, 2)][
        :-1
    ] + [(1000, 2, 2.0)]
    assert_same_rows(
        result.cells.select("row_no", "column_no", "number_value"), expected
    )


def test_corrupt_workbook_error_includes_file_name(spark, stored, tmp_path):
    stored("books/a.xlsx", build_workbook("<row><c><v>1</v></c></row>"))
    stored("books/b.xlsx", b"cut")
    with pytest.raises(InputError, match="b.xlsx: unreadable workbook"):
        load_table(spark, str(tmp_path / "books"))
