"""Jobs that convert web analytics exports into real-user session summaries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from splitframe.operators.analytics_export import (
    normalize_events,
    require_sessions,
    summarize_export,
)
from splitframe.plans.summaries import WrittenSummaries, write_summaries
from splitframe.sources.csv_tables import write_csv
from splitframe.sources.export_files import (
    RECORD_ORDER,
    extract_export_records,
    parse_export_files,
)
from splitframe.sources.records import rejected_files
from splitframe.sources.storage import Location
from splitframe.sources.tables import read_table

EXPORT_ORDER = "export_seq"


@dataclass(frozen=True)
class SummarizedExports(WrittenSummaries):
    """Session summaries and rejected files from a batch of exports."""

    rejected: DataFrame
    n_rejected: int

    def report(self) -> dict[str, object]:
        return {"rows": self.n_rows, "rejected_files": self.n_rejected}


def prepare_analytics_export(
    spark: SparkSession, input_path: str, output_path: str
) -> WrittenSummaries:
    """Aggregate a single flat event export by session and overwrite the summary table."""
    raw_events = read_table(spark, input_path, position=EXPORT_ORDER, infer_types=False)
    events = require_sessions(normalize_events(raw_events, keep=[EXPORT_ORDER]))
    return write_summaries(summarize_export(events, [EXPORT_ORDER]), output_path)


def prepare_export_files(
    spark: SparkSession, input_path: str, output_path: str, packed: bool = False
) -> SummarizedExports:
    """Aggregate export files with differing headers by session and overwrite the summary table.

    A session may span multiple files. Unreadable files are listed with rejection reasons in ``<output>.rejected``.
    """
    parsed_files = parse_export_files(spark, input_path, packed)
    rejected = rejected_files(parsed_files, "export_id", "file_name").distinct()
    n_rejected = write_csv(
        rejected, Location(spark, output_path).with_suffix(".rejected").path
    )
    events = require_sessions(
        normalize_events(extract_export_records(parsed_files), keep=RECORD_ORDER)
    )
    write_result = write_summaries(summarize_export(events, RECORD_ORDER), output_path)
    return SummarizedExports(
        write_result.table, write_result.n_rows, rejected, n_rejected
    )
