"""Tests for analytics export ingestion and legacy file backfills. The malformed files are synthetic."""

import math
import re
from collections import defaultdict
from datetime import datetime

import pytest

from splitframe import schemas
from splitframe.errors import InputError
from splitframe.operators.analytics_export import (
    MISSING_COLUMN_DEFAULTS,
    HEADER_ALIASES,
    resolve_headers,
)
from splitframe.plans import migration
from splitframe.plans.analytics_export import (
    prepare_analytics_export,
    prepare_export_files,
)
from splitframe.plans.summaries import merge_session_summaries
from splitframe.queries import exports, legacy
from splitframe.queries.inputs import load
from splitframe.session import WHOLE_FILE_BYTES
from splitframe.sources.export_files import extract_export_records, parse_export_files
from splitframe.sources.records import rejected_files
from splitframe.vocabulary import MEASURES
from tests.compare import assert_same_rows, rows
from tests.files import read_csv_header, read_csv_rows, parse_csv


def number(text: str | None) -> float | None:
    try:
        return float(text) if math.isfinite(float(text)) else None
    except (TypeError, ValueError):
        return None


def flag(text: str | None) -> bool:
    return (text or "").strip().lower() in ("true", "1", "yes")


def source(text: str) -> str:
    return "real_user" if text.strip().lower() in ("real", "real_user") else "simulated"


def parse_log_time(text: str | None) -> datetime | None:
    try:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if len(text) == 19 else None
    except (TypeError, ValueError):
        return None


@pytest.fixture(scope="module")
def exported(spark, data_dir) -> list[dict]:
    records = []
    for file in sorted(load(spark, data_dir, "export_files").collect()):
        header, body = parse_csv(file.csv_text) or ([], [])
        indices = {
            name: [header.index(a) for a in aliases if a in header]
            for name, aliases in HEADER_ALIASES.items()
        }
        for record_no, cells in enumerate(
            body if indices["session_id"] else [], start=1
        ):
            raw = {
                name: cells[idx[0]] if idx else MISSING_COLUMN_DEFAULTS.get(name)
                for name, idx in indices.items()
            }
            normalized = {
                name: None if text in ("", "NA") else text for name, text in raw.items()
            }
            records.append(
                {"export_id": file.export_id, "record_no": record_no, **normalized}
            )
    return records


@pytest.fixture
def folder(tmp_path):
    def write_files(files: dict) -> str:
        (tmp_path / "in").mkdir()
        for name, text in files.items():
            (tmp_path / "in" / name).write_text(text)
        return str(tmp_path / "in")

    return write_files


def test_export_records_match_python_csv_reader(spark, data_dir, exported):
    assert_same_rows(
        exports.read_export_files(spark, data_dir),
        [record.values() for record in exported],
    )


def test_sessions_are_aggregated_across_export_files(spark, data_dir, exported):
    sessions = defaultdict(lambda: defaultdict(list))
    for record in exported:
        if (record["session_id"] or "").strip():
            for name, value in record.items():
                sessions[record["session_id"]][name] += (
                    [value] if str(value or "").strip() else []
                )

    def build_summary(session_id: str, column_values: dict) -> tuple:
        event_names = {
            "_".join(re.findall("[a-z0-9]+", name.lower()))
            for name in column_values["event_name"]
        }
        durations, counts = (
            [n for n in map(number, column_values[m]) if n is not None]
            for m in MEASURES
        )
        return (
            session_id,
            ["", *column_values["variant"]][-1].upper(),
            [None, *column_values["persona"]][-1],
            ["", *column_values["run_label"]][-1],
            source(["real", *column_values["data_source"]][-1]),
            "first_key_action" in event_names
            or any(map(flag, column_values["first_key_action_taken"])),
            "task_completed" in event_names
            or any(map(flag, column_values["task_completed"])),
            max(durations, default=None),
            int(max(counts, default=len(column_values["record_no"]))),
        )

    expected = [build_summary(*session) for session in sessions.items()]
    assert_same_rows(exports.prepare_export_files(spark, data_dir), expected)


def test_headers_are_resolved_per_column_by_exact_name(table):
    export_df = table("a string, b string, c string", [("lesser", "other case", None)])
    resolved = resolve_headers(
        export_df.toDF("Session ID", "SESSION_ID", "session_id")
    ).first()
    assert (resolved.session_id, resolved.variant, resolved.data_source) == (
        None,
        None,
        "real_user",
    )


def test_flat_csv_export_is_read_in_file_order(spark, tmp_path, folder):
    export_dir = folder(
        {
            "a.csv": "Session ID,Event name,variant\n007,Task Completed,a\n007,x,b\n007,x,NA\n ,x,a\n"
        }
    )
    result = prepare_analytics_export(spark, export_dir, str(tmp_path / "out"))
    assert result.report() == {"rows": 1}
    assert read_csv_rows(tmp_path / "out") == [
        ("007", "B", "NA", "", "real_user", "false", "true", "NA", "3")
    ]


@pytest.mark.parametrize("job", [prepare_analytics_export, prepare_export_files])
def test_export_without_sessions_raises_input_error(spark, tmp_path, folder, job):
    with pytest.raises(InputError, match="Nothing found"):
        job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    with pytest.raises(InputError, match="no session id"):
        job(
            spark, folder({"a.csv": "session_id,variant\n ,A\n"}), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_prepared_exports_merge_into_session_summaries(spark, tmp_path, folder):
    files = {
        "1.csv": "session_id,variant,event_count\ns,A,7.9\n",
        "2.csv": "customEvent:variant,Session ID\nb,s\n",
        "3.csv": "variant\nA\n",
    }
    real_summary_path = str(tmp_path / "real")
    assert prepare_export_files(spark, folder(files), real_summary_path).report() == {
        "rows": 1,
        "rejected_files": 1,
    }
    assert read_csv_rows(tmp_path / "real.rejected") == [
        ("3.csv", "3.csv", "no session column")
    ]
    merged = merge_session_summaries(
        spark, str(tmp_path / "absent"), real_summary_path, str(tmp_path / "merged")
    )
    assert rows(merged.table) == [
        ("s", "B", None, "", "real_user", False, False, None, 7)
    ]


@pytest.mark.parametrize(
    ("kind", "query"),
    [
        (migration.EVENT_LOG, legacy.migrate_legacy_logs),
        (migration.SESSION_SUMMARY, legacy.migrate_legacy_summaries),
        (migration.MANIFEST, legacy.migrate_legacy_manifests),
    ],
)
def test_migrated_records_match_python_csv_reader(spark, data_dir, kind, query):
    expected = []
    for file in (
        load(spark, data_dir, "legacy_files").filter(f"table_kind = '{kind}'").collect()
    ):
        header, body = parse_csv(file.csv_text) or ([], [])
        real_in_name = "real" in file.file_path.rpartition("/")[2].lower()
        for record_no, cells in enumerate(body, start=1):
            row = defaultdict(
                str,
                reversed(
                    [
                        (h, None if cell == "NA" else cell)
                        for h, cell in zip(header, cells)
                    ]
                ),
            )
            tag = row["data_source"]
            count = number(row["num_events"])
            row.update(
                data_source=(
                    tag or "simulated"
                    if kind == migration.MANIFEST
                    else source(tag or "real" * real_in_name)
                ),
                logged_at=parse_log_time(row["timestamp"]),
                first_key_action_taken=flag(row["first_key_action_taken"]),
                task_completed=flag(row["task_completed"]),
                session_duration=number(row["session_duration"]),
                num_events=None if count is None else int(count),
            )
            expected.append(
                (
                    file.legacy_id,
                    record_no,
                    *(row[name] for name in migration.CURRENT_COLUMNS[kind]),
                )
            )
    assert_same_rows(query(spark, data_dir), expected)


def test_migration_skips_target_with_current_schema(spark, tmp_path, folder):
    files = {
        "log_real.csv": "timestamp,,session_id\n2025-09-01 10:00:00,x,s\n",
        "cut.csv": 'session_id\n"s',
    }
    paths = folder(files), str(tmp_path / "target")
    result = migration.migrate_legacy_files(spark, migration.EVENT_LOG, *paths)
    assert result.report() == {"action": "created", "rows": 1, "rejected_files": 1}
    assert rows(result.table) == [
        (
            "log_real.csv",
            1,
            "s",
            "",
            "",
            datetime(2025, 9, 1, 10),
            "",
            "",
            "",
            "real_user",
        )
    ]
    assert read_csv_rows(tmp_path / "target.rejected") == [
        ("cut.csv", "cut.csv", "unclosed quote")
    ]

    paths_before_rerun = sorted(tmp_path.rglob("*"))
    assert (
        migration.migrate_legacy_files(spark, migration.EVENT_LOG, *paths).action
        == "kept"
    )
    assert sorted(tmp_path.rglob("*")) == paths_before_rerun
    assert {
        path.name: path.read_text() for path in (tmp_path / "in").iterdir()
    } == files


def test_target_with_outdated_schema_is_migrated_in_place(spark, tmp_path, folder):
    target = tmp_path / "manifest.csv"
    target.write_text("variant,session_id,extra\nA,007,x\n")
    paths = folder({"old.csv": "session_id\nignored\n"}), str(target)
    assert (
        migration.migrate_legacy_files(spark, migration.MANIFEST, *paths).action
        == "rewritten"
    )
    assert read_csv_header(target) == schemas.MANIFEST.names
    assert read_csv_rows(target) == [("007", "A", "", "", "", "simulated")]
    assert (
        migration.migrate_legacy_files(spark, migration.MANIFEST, *paths).action
        == "kept"
    )


def test_migration_recovers_from_interrupted_write(spark, tmp_path, folder):
    (tmp_path / "target.staged").mkdir()
    (tmp_path / "target.staged" / "part-0.parquet").write_text("cut off")
    paths = folder({"old.csv": "session_id\ns\n"}), str(tmp_path / "target")
    assert (
        migration.migrate_legacy_files(spark, migration.MANIFEST, *paths).table.count()
        == 1
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "in",
        "target",
        "target.rejected",
    ]


def test_header_aliases_for_each_column():
    def build_aliases(name):
        return [
            name,
            f"Event parameter: {name}",
            f"Custom parameter: {name}",
            f"customEvent:{name}",
        ]

    assert {name: list(aliases) for name, aliases in HEADER_ALIASES.items()} == {
        "session_id": [*build_aliases("session_id"), "Session ID"],
        "event_name": ["event_name", "Event name", "eventName", "eventName.x"],
        "session_duration": build_aliases("session_duration")
        + build_aliases("session_duration_seconds"),
        "num_events": build_aliases("num_events") + build_aliases("event_count"),
        **{
            name: [*build_aliases(name), f"User property: {name}"]
            for name in ("variant", "run_label", "data_source")
        },
        **{
            name: build_aliases(name)
            for name in ("persona", "first_key_action_taken", "task_completed")
        },
    }


def test_split_reads_match_whole_file_reads(spark, tmp_path, folder, configure):
    files = {
        "long.csv": "\ufeffvariant,session_id\r\n"
        + "".join(f'"two\nlines",s{i}\r\n\n' for i in range(1, 31)),
        "_hidden.csv": 'Session ID,persona\nSession ID,persona\nshort\nNA,5" nail\n',
        "small.csv": "session_id\ns\n",
        "header_only.csv": "session_id,variant,persona\n",
        "no_sessions.csv": "variant\n" + "A\n" * 10,
        "open.csv": 'session_id,variant\ns,"A\nt,B\n',
        "wide.csv": "session_id,variant\ns,A\nt,B,surplus\n",
        "blank.csv": "\n" * 30,
        "empty.csv": "",
    }
    path = folder(files)
    (tmp_path / "in" / "latin.csv").write_text(
        "session_id,variant\ncaf\xe9,A\n", "latin-1"
    )

    def read_exports():
        tables = parse_export_files(spark, path)
        return sorted(rows(extract_export_records(tables))), dict(
            rows(rejected_files(tables, "file_name"))
        )

    records, rejected = read_exports()
    assert len(records) == 34 and len(rejected) == 6
    configure({WHOLE_FILE_BYTES.key: 20, "spark.sql.files.maxPartitionBytes": 128})
    assert read_exports() == (records, rejected)
