"""Tests for reading tables from paths and writing them to CSV. The malformed files are synthetic."""

import math
import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from splitframe import schemas
from splitframe.errors import InputError
from splitframe.queries.cleaning import export_csv
from splitframe.queries.inputs import load
from splitframe.sources.csv_tables import read_csv_with_schema, write_csv
from splitframe.sources.delimited import parse_delimited_files
from splitframe.sources.tables import read_or_empty, read_table
from tests.compare import assert_same_rows, rows, values
from tests.files import read_csv_header, read_csv_rows, build_workbook


@pytest.fixture
def read(spark, tmp_path):
    """Return a helper that writes files to a temporary directory and reads them as one table."""

    def write_and_read(files: dict, **options):
        for name, content in files.items():
            (tmp_path / name).write_bytes(
                content if isinstance(content, bytes) else content.encode()
            )
        return read_table(spark, str(tmp_path), **options)

    return write_and_read


def test_air_readings_round_trip_through_csv(spark, data_dir):
    original = rows(load(spark, data_dir, "air_readings"))
    expected = [
        tuple(None if cell == "NA" or cell != cell else cell for cell in row)
        for row in original
    ]
    assert sorted(rows(export_csv(spark, data_dir))) == sorted(expected)


def test_csv_round_trip_preserves_special_characters(spark, table, tmp_path):
    rng = random.Random(4)
    texts = [
        "".join(
            rng.choices('a,"\\\r\n\t #\x00\xa0é\ufeff\U0001f331', k=rng.randrange(6))
        )
        for _ in range(2_000)
    ]
    data = [
        (text, datetime(2025, 3, 9, 2, 30, 0, n), n / 7, text)
        for n, text in enumerate(texts)
    ]
    df = table(
        "first string, at timestamp_ntz, x double, last string",
        [*data, (None, None, math.inf, None)],
    )
    assert write_csv(df, str(tmp_path)) == len(data) + 1
    assert set(rows(read_csv_with_schema(spark, str(tmp_path), df.schema))) == set(
        rows(df)
    )


def test_single_column_csv_round_trip_preserves_blank_rows(spark, table, tmp_path):
    df = table("text string", ["", " ", None, "text"]).coalesce(1)
    write_csv(df, str(tmp_path))
    assert rows(read_csv_with_schema(spark, str(tmp_path), df.schema)) == rows(df)


def test_write_csv_overwrites_previous_export_and_always_writes_header(table, tmp_path):
    write_csv(table("old int", range(20)), str(tmp_path))
    assert read_csv_header(tmp_path) == ["old"]
    assert write_csv(table("a int, b string", []), str(tmp_path)) == 0
    assert (read_csv_header(tmp_path), read_csv_rows(tmp_path)) == (["a", "b"], [])


def test_write_csv_refuses_to_overwrite_input_or_unrelated_files(
    spark, table, tmp_path
):
    (tmp_path / "notes.txt").write_text("keep")
    input_path = str(tmp_path / "earlier")
    write_csv(table("a int", [1]), input_path)
    for path in (str(tmp_path), str(tmp_path / "notes.txt"), input_path):
        with pytest.raises(InputError):
            write_csv(read_table(spark, input_path), path)
    assert (tmp_path / "notes.txt").exists() and read_csv_rows(
        tmp_path / "earlier"
    ) == [("1",)]


def test_delimited_reader_preserves_headers_and_infers_types(read):
    df = read(
        {
            "a.CSV": '\ufeffSolar.R,,ok,note\r\n 7 ,1e3,T,"two\nlines"\r\n\r\nNA,2,,\r\n8\r\n9,,false,NA\r\n'
        }
    )
    assert df.dtypes == [
        ("Solar.R", "int"),
        ("", "double"),
        ("ok", "boolean"),
        ("note", "string"),
    ]
    expected = [
        (7, 1000.0, True, "two\nlines"),
        (None, 2.0, None, ""),
        (8, None, None, ""),
        (9, None, False, None),
    ]
    assert rows(df) == expected


def test_reads_tab_separated_files(read):
    assert rows(read({"a.txt": "a\tb\n1,5\t3d\n\t\n"})) == [("1,5", "3d"), ("", "")]


@pytest.mark.parametrize("note", ["plain", '"two\nlines"'])
def test_large_files_are_partitioned_and_preserve_row_order(read, configure, note):
    configure({"spark.sql.files.maxPartitionBytes": 4_000})
    row_ranges = {"a.csv": range(500), "b.csv": range(500, 3_000)}
    files = {
        name: "n,note\n" + "".join(f"{n},{note}\n" for n in row_range)
        for name, row_range in row_ranges.items()
    }
    assert len(set(values(read(files), spark_partition_id()))) > 2
    assert values(read(files, position="pos").orderBy("pos"), "n") == list(range(3_000))


@pytest.mark.parametrize(
    "files",
    [
        {
            "a.json": '[{"n": 1, "mixed": 1.50}]',
            "b.json": '{"rows": [{"ok": true, "mixed": [2]}]}',
        },
        {"a.json": '{"n": 1, "mixed": 1.50}\n\n{"ok": true, "mixed": [2]}\n'},
    ],
)
def test_json_schema_is_union_of_record_keys(read, files):
    df = read(files, position="pos").orderBy("pos").drop("pos")
    assert df.dtypes == [("n", "double"), ("mixed", "string"), ("ok", "boolean")]
    assert rows(df) == [(1.0, "1.50", None), (None, "[2]", True)]


def test_reads_workbook_directory_as_one_table(read):
    header = '<row><c t="str"><v>x</v></c><c t="str"><v>x</v></c></row>'
    files = {
        f"{n}.xlsx": build_workbook(
            f'{header}<row><c><v>{n}</v></c><c s="1"><v>45694</v></c></row>'
        )
        for n in (1, 2)
    }
    df = read(files)
    assert df.dtypes == [("x", "double"), ("x", "date")]
    assert_same_rows(df, [(1.0, date(2025, 2, 6)), (2.0, date(2025, 2, 6))])


@pytest.mark.parametrize(
    ("files", "message"),
    [
        ({"a.pdf": "?"}, "supported types"),
        ({"a.csv": ""}, "no header"),
        ({"a.csv": "a,b\n1,2\n1,2,3\n"}, "more cells than headers"),
        ({"a.csv": 'a,b\n1,"cut\n2,3\n'}, "unclosed quote"),
        ({"a.csv": 'id,note\n1,5" nail\n2,"open\n3,x\n4,y'}, "a.csv.*unclosed quote"),
        (
            {"a.csv": "a\n1\n", "b.csv": "a\ncafé\n".encode("latin-1")},
            "b.csv.*not UTF-8",
        ),
        ({"a.json": "[1]", "b.json": "[1"}, "b.json"),
        ({"a.json": '{"a": 1}\n{"a": 2}\n{"a"\n'}, "a.json: a line is not valid JSON"),
    ],
)
def test_unreadable_tables_are_rejected(read, files, message):
    with pytest.raises(InputError, match=message):
        read(files)


def test_extra_cells_are_rejected_without_type_inference(read):
    with pytest.raises(InputError, match="more cells than headers"):
        read({"a.csv": "a,b\n1,x,lost\n"}, infer_types=False)


def test_partitioned_read_matches_whole_file_parse(read, table, configure):
    configure({"spark.sql.files.maxPartitionBytes": 700})
    rng = random.Random(1)
    cells = [
        "x",
        "",
        '5" nail',
        '"two\nlines"',
        '"a,""b""\r\n\n"',
        '"\n"',
        '""',
        '",\n"",\n"',
        'a""',
        '"id"',
    ]
    records = [
        ",".join(rng.choices(cells, k=2)) + rng.choice(["\n", "\r\n", "\n\n"])
        for _ in range(400)
    ]
    content = "".join(
        [
            "id,note\n",
            *records[:200],
            'long,"' + "a,b\n" * 600 + '"\n',
            "id,note\n",
            *records[200:],
        ]
    )
    expected = parse_delimited_files(
        table("content string", [content]), "content"
    ).first()
    partitioned_df = (
        read({"a.csv": content}, position="pos", infer_types=False)
        .orderBy("pos")
        .drop("pos")
    )
    assert expected.reason is None and rows(partitioned_df) == [
        tuple(row) for row in expected.rows
    ]


def test_reads_hidden_files_and_skips_marker_files(read):
    assert_same_rows(
        read({"a+b c.csv": "n\n1\n", "_old.csv": "n\n2\n", "_SUCCESS": "done"}),
        [(1,), (2,)],
    )


def test_json_layout_is_detected_per_file(read):
    nested_json = '{"note": null, "inner": ' * 600 + '[{"n": 4}, {"n": 5}]' + "}" * 600
    files = {
        "a.json": '{"n": 1}\n{"n": 2}\n',
        "b.json": '[\n{"n": 3}\n]',
        "c.json": nested_json,
    }
    assert sorted(values(read(files), "n")) == [1, 2, 3, 4, 5]


def test_mismatched_headers_are_rejected(read):
    with pytest.raises(Exception, match="header"):
        read({"a.csv": "x,y\n1,2\n", "b.csv": "y,x\n2,1\n"}).collect()


def test_missing_path_raises_unless_using_read_or_empty(spark, tmp_path):
    path = str(tmp_path / "absent.csv")
    assert (
        read_or_empty(spark, path, schemas.SESSION_SUMMARY).schema
        == schemas.SESSION_SUMMARY
    )
    with pytest.raises(InputError, match="Nothing found"):
        read_table(spark, path)
