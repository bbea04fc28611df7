"""Tests for workbooks split across tasks, simulated with small blocks. Edge-case and corrupt sheets are synthetic."""

import io
import random
from datetime import date
from xml.etree import ElementTree

import pytest

from splitframe.errors import InputError
from splitframe.session import WHOLE_FILE_BYTES
from splitframe.sources import workbook_collections
from splitframe.sources.formats import XLSX
from splitframe.sources.storage import Location
from splitframe.sources.tables import read_table
from splitframe.sources.uploads import UploadSource
from splitframe.sources.xml_blocks import split_into_blocks
from tests.compare import rows
from tests.files import build_workbook

STRINGS = [
    "<t> oak\t</t>",
    "<t/>",
    "<r><t>e</t></r><r><t>lm</t></r>",
    "<t><![CDATA[</si><si>]]></t>",
    "<t>_x0041_é</t>",
]
SHARED_STRINGS_XML = "".join(f"<si>{text}</si>" for text in STRINGS) + "<si/>"

XML_DOCUMENTS = [
    "<w><list><i>1</i><i/><i a='>'>2</i>\n<i>3</i></list></w>",
    '<?xml version="1.0"?><x:w xmlns:x="u"><x:c/><x:list n="/>"><x:i>1</x:i><x:i>é</x:i><x:i>3</x:i></x:list></x:w>',
    "<w><!-- <list> --><list><i>1</i><!-- </i> --><i><![CDATA[</i></list>]]></i><?p </i>?><i>3</i></list></w>",
    "<w><list><i>1</i><i>2</i><i>3</i></list><other><i>not listed</i><i>either</i></other></w>",
    '<!DOCTYPE list [<!ENTITY e "said">]><list><i>&e;</i><i>2</i><i>&e;</i></list>',
]


def extract_item_texts(*documents: bytes) -> list[str | None]:
    list_nodes = (
        node
        for xml in documents
        for node in ElementTree.fromstring(xml).iter()
        if node.tag.endswith("list")
    )
    return [item.text for node in list_nodes for item in node]


def split_xml(xml: bytes, block_size: int) -> list[bytes]:
    return list(split_into_blocks(io.BytesIO(xml), b"list", b"i", block_size))


@pytest.mark.parametrize("document", XML_DOCUMENTS)
def test_xml_split_preserves_items_and_order_for_any_block_size(document):
    xml = document.encode()
    assert len(split_xml(xml, 1)) > 1
    for block_size in range(1, len(xml) + 2):
        assert extract_item_texts(*split_xml(xml, block_size)) == extract_item_texts(
            xml
        )
        with pytest.raises(ElementTree.ParseError):
            extract_item_texts(*split_xml(xml[:-2], block_size))


def test_block_size_is_bounded_and_unsplittable_xml_yields_one_block():
    assert (
        max(map(len, split_xml(b"<list>" + b"<i>1</i>" * 10_000 + b"</list>", 100)))
        < 130
    )
    for xml in (b"", b"<w><list/></w>", XML_DOCUMENTS[0].encode("utf-16")):
        assert split_xml(xml, 4) == [xml]


def generate_sheet_xml(seed: int, is_ordered: bool) -> str:
    rng, row_no = random.Random(seed), 0
    cell_fragments = [
        *(f' t="s"><v>{index}</v>' for index in range(len(STRINGS) + 1)),
        *(
            "><v>1.5</v>",
            ' s="1"><v>45000</v>',
            ' t="b"><v>1</v>',
            ' t="e"><v>#N/A</v>',
            ">",
        ),
        ' t="inlineStr"><is><t><![CDATA[</row>]]></t></is>',
    ]

    def make_cell() -> str:
        return (
            "<c"
            + rng.choice(["", "", f' r="{rng.choice("CDEG")}1"'])
            + rng.choice(cell_fragments)
            + "</c>"
        )

    def make_row() -> str:
        nonlocal row_no
        explicit_row_no = rng.random() < 0.15 and (
            row_no + rng.randint(1, 4) if is_ordered else rng.randint(3, 40)
        )
        row_no = explicit_row_no or row_no + 1
        cells = "".join(make_cell() for _ in range(rng.randrange(4)))
        return (
            f'<row r="{explicit_row_no}">{cells}</row>'
            if explicit_row_no
            else f"<row>{cells}</row>"
        )

    return "".join(make_row() for _ in range(80))


@pytest.fixture
def folder(tmp_path, monkeypatch):
    def write_workbooks(files: dict[str, bytes]) -> str:
        for name, content in files.items():
            (tmp_path / f"{name}.xlsx").write_bytes(content)
        return str(tmp_path)

    monkeypatch.setattr(workbook_collections, "_BLOCK_BYTES", 64)
    monkeypatch.setattr(workbook_collections, "_SPLIT_OVERHEAD", 0)
    return write_workbooks


def test_workbooks_are_not_split_when_they_saturate_all_cores(
    spark, tmp_path, configure
):
    configure({WHOLE_FILE_BYTES.key: 0})
    for index in range(spark.sparkContext.defaultParallelism):
        (tmp_path / f"{index}.xlsx").write_bytes(bytes(1000))
    assert (
        workbook_collections.get_workbook_split_threshold(
            Location(spark, str(tmp_path))
        )
        == 4000
    )


def test_split_uploads_match_whole_file_reads(spark, folder, configure, either_plan):
    filler_rows = "<row><c><v>1</v></c></row>" * 30
    valid_files = {
        "ordered": build_workbook(generate_sheet_xml(1, True), SHARED_STRINGS_XML),
        "shuffled": build_workbook(
            generate_sheet_xml(2, False),
            SHARED_STRINGS_XML,
            '<workbookPr date1904="1"/>',
        ),
        "header_only": build_workbook(
            '<row r="7"><c r="C7" t="s"><v>0</v></c></row>', SHARED_STRINGS_XML
        ),
        "stray_row": build_workbook(f'{filler_rows}<row r="{10**30}"/>'),
        "blank": build_workbook(""),
    }
    invalid_files = {
        "cut": build_workbook(filler_rows)[:300],
        "unclosed": build_workbook(filler_rows + "<row>" + filler_rows),
        "bad_number": build_workbook(
            filler_rows + "<row><c><v>x</v></c></row>" + filler_rows
        ),
        "bad_strings": build_workbook(filler_rows, SHARED_STRINGS_XML + "<si>"),
        "unknown_string": build_workbook(
            filler_rows + f'<row><c t="s"><v>{len(STRINGS) + 1}</v></c></row>',
            SHARED_STRINGS_XML,
        ),
        "overrun": build_workbook('<row r="1048560"/>' + filler_rows),
        "empty": b"",
    }
    uploads = UploadSource(Location(spark, folder(valid_files | invalid_files)))

    def read_uploads() -> list[tuple]:
        records = uploads.records(XLSX).orderBy("upload_id", "row_no")
        return [
            (key, reason and reason.partition(":")[0], *rest)
            for key, reason, *rest in records.collect()
        ]

    whole_file_result = read_uploads()
    assert {key for key, reason, *_ in whole_file_result if reason} == {
        f"{name}.xlsx" for name in invalid_files
    }
    configure({WHOLE_FILE_BYTES.key: 0})
    assert read_uploads() == whole_file_result


def test_split_and_unsplit_workbooks_load_into_one_typed_table(
    spark, folder, configure
):
    header = '<row r="5"><c r="C5" t="s"><v>0</v></c><c t="s"><v>0</v></c><c r="F5" t="s"><v>2</v></c></row>'
    data_rows = '<row><c r="C6" t="s"><v>4</v></c><c><v>2.5</v></c></row><row/>'
    small = build_workbook(
        header + '<row><c r="D6"><v>7</v></c></row>', SHARED_STRINGS_XML
    )
    large = build_workbook(
        header + data_rows + '<row><c r="F8" s="2"><v>45694</v></c></row>',
        SHARED_STRINGS_XML,
    )
    configure({WHOLE_FILE_BYTES.key: len(small) * workbook_collections._COST_FACTOR})

    df = read_table(spark, folder({"a": large, "b": small}), "n")
    assert df.dtypes == [
        ("n", "bigint"),
        ("oak", "string"),
        ("oak", "double"),
        ("", "string"),
        ("elm", "date"),
    ]
    assert rows(df.orderBy("n")) == [
        (1, "Aé", 2.5, None, None),
        (2, None, None, None, None),
        (3, None, None, None, date(2025, 2, 6)),
        (4, None, 7.0, None, None),
    ]
    with pytest.raises(
        InputError, match="c.xlsx: unreadable workbook: no such shared string"
    ):
        read_table(spark, folder({"c": build_workbook(header + data_rows * 9)}))
