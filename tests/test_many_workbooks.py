"""Tests that Python worker memory does not grow with the number of workbooks a task reads."""

import pytest

from splitframe.plans.loading import load_table
from splitframe.plans.uploads import ingest_uploads
from splitframe.session import jointly_overridden
from splitframe.sources.file_sets import every_file
from splitframe.sources.storage import Location
from splitframe.sources.workbook_collections import split_workbooks
from tests.compare import assert_same_rows
from tests.files import build_workbook

N_BOOKS, BOOK_BYTES = 6, 2**20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def books(tmp_path, configure) -> str:
    """Create a directory of single-record workbooks, padded with spaces, that are all read by one task."""
    configure({"spark.sql.files.minPartitionNum": 1})
    (workbook_dir := tmp_path / "books").mkdir()
    for index in range(N_BOOKS):
        sheet = f'<row><c t="s"><v>0</v></c></row><row>{" " * BOOK_BYTES}<c><v>{index}</v></c></row>'
        (workbook_dir / f"{index}.xlsx").write_bytes(
            build_workbook(sheet, "<si><t>n</t></si>")
        )
    return str(workbook_dir)


@pytest.fixture
def largest_batch(spark, tmp_path, monkeypatch):
    """Return a callable that reports the size in bytes of the largest Arrow batch Spark has sent to Python."""
    (sizes_dir := tmp_path / "sizes").mkdir()
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def record_batch_size(batch):
        (sizes_dir / str(batch.nbytes)).touch()
        return batch

    def spy_map_in_arrow(df, function, schema):
        return map_in_arrow(
            df, lambda batches: function(map(record_batch_size, batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    return lambda: max(int(size_file.name) for size_file in sizes_dir.iterdir())


def test_load_table_reads_one_workbook_per_batch(spark, books, largest_batch):
    assert_same_rows(
        load_table(spark, books).numbered(), [(float(n), n + 1) for n in range(N_BOOKS)]
    )
    assert BOOK_BYTES < largest_batch() < 2 * BOOK_BYTES
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None


def test_split_workbooks_reads_one_workbook_per_batch(spark, books, largest_batch):
    records = split_workbooks(Location(spark, books), every_file).filter("row_no > 0")
    assert_same_rows(
        records.selectExpr("file", "get(texts, 0)"),
        [(f"{n}.xlsx", str(n)) for n in range(N_BOOKS)],
    )
    assert BOOK_BYTES < largest_batch() < 2 * BOOK_BYTES


def test_ingest_uploads_reads_one_workbook_per_batch(
    spark, tmp_path, books, largest_batch
):
    assert ingest_uploads(spark, books, str(tmp_path / "out")).report() == {
        "loaded": N_BOOKS
    }
    assert BOOK_BYTES < largest_batch() < 2 * BOOK_BYTES


def test_user_batch_size_is_restored_after_last_overlapping_override_exits(
    spark, configure
):
    configure({ARROW_BATCH_BYTES_KEY: 500})
    first_override, second_override = (
        jointly_overridden(spark, {ARROW_BATCH_BYTES_KEY: "100"}) for _ in range(2)
    )
    first_override.__enter__()
    with second_override:
        first_override.__exit__(None, None, None)
        assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "100"
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "500"
