"""Command-line interface with one subcommand per job. Each job prints its report as JSON."""

import argparse
import json
import sys
from argparse import Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from splitframe import schemas
from splitframe.distributed.checkpoints import materialize
from splitframe.errors import InputError
from splitframe.functions.draws import DEFAULT_SEED
from splitframe.operators.idle_sessions import IDLE_SECONDS
from splitframe.plans import (
    analytics_export,
    event_log,
    experiment,
    manifest,
    migration,
    summaries,
    uploads,
)
from splitframe.plans.cleaning import CleaningOptions
from splitframe.plans.exploration import Chart, RowFilter, explore
from splitframe.plans.loading import load_table
from splitframe.plans.preparation import prepare_dataset
from splitframe.plans.recipe import parse_step
from splitframe.plans.screening import (
    REDUNDANT_CORRELATION,
    find_redundant_pairs,
    screen_features,
)
from splitframe.plans.study import StudyInputs, Study, resume_legacy_study
from splitframe.session import build_session
from splitframe.sources.csv_tables import write_csv
from splitframe.sources.log_store import read_events
from splitframe.sources.tables import read_table
from splitframe.streaming import sessions, visits
from splitframe.streaming.event_log import follow_log, ingest_event_log, read_new_events
from splitframe.streaming.runner import StreamConfig, read_stream
from splitframe.vocabulary import IMPUTED_USERS, MAIN_RUN, PUBLIC_RUN

Report = Mapping[str, object]
Job = Callable[[SparkSession, Namespace], Report]


def _json_arg_parser(factory: Callable) -> Callable[[str], object]:
    def parse(text: str) -> object:
        try:
            return factory(json.loads(text))
        except (TypeError, ValueError) as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return parse


_RESET_HANDLERS = {
    "log": lambda spark, path: event_log.log_store(spark, path).reset(),
    "summaries": lambda spark, path: summaries.summary_store(spark, path).reset(),
    "manifest": manifest.reset_manifest,
}

# argparse settings per argument. Arguments not listed here are plain paths.
_ARGUMENTS = {
    "kind": {"choices": list(migration.CURRENT_COLUMNS)},
    "table": {"choices": list(_RESET_HANDLERS)},
    "--position": {
        "help": "column that holds, or is to be given, each row's place in the file"
    },
    "--cleaning": {
        "type": _json_arg_parser(lambda fields: CleaningOptions(**fields)),
        "default": CleaningOptions(),
        "help": 'cleaning options, such as \'{"remove_duplicates": true, "numeric_missing": "median"}\'',
    },
    "--features": {
        "type": _json_arg_parser(lambda steps: [parse_step(step) for step in steps]),
        "default": (),
        "help": 'recipe steps, such as \'[{"kind": "log", "name": "log mass", "column": "mass"}]\'',
    },
    "--filter": {
        "type": _json_arg_parser(lambda fields: RowFilter(**fields)),
        "default": RowFilter(),
        "help": 'row filter, such as \'{"column": "mass", "bounds": [0, 5]}\'',
    },
    "--chart": {
        "type": _json_arg_parser(lambda fields: Chart(**fields)),
        "default": Chart(),
        "help": 'chart, such as \'{"plot_type": "Box plot", "x": "species", "y": "mass"}\'',
    },
    "--rebuild-from": {
        "nargs": 2,
        "metavar": ("LOG", "MANIFEST"),
        "help": "rebuild the scripted side first",
    },
    "--run-label": {"default": MAIN_RUN, "help": "the run to analyse"},
    "--default-run-label": {
        "default": PUBLIC_RUN,
        "help": "the run of visits whose URL names none",
    },
    "--source": {"default": IMPUTED_USERS, "help": "the data_source to analyse"},
    "--packed": {
        "action": "store_true",
        "help": "the input is a Parquet table with one row per file",
    },
    "--extra-sources": {
        "nargs": "+",
        "default": (),
        "help": "source labels to keep apart from scripted traffic",
    },
    "--reset": {"action": "store_true", "help": "empty the stores first"},
    "--threshold": {
        "type": float,
        "default": REDUNDANT_CORRELATION,
        "help": "the correlation of a redundant pair",
    },
    "--seed": {"type": int, "default": DEFAULT_SEED},
    "--delivery": {"help": "a name for this append, which makes it safe to repeat"},
    "--interval": {
        "help": 'keep running and look for input this often, such as "30 seconds"'
    },
    "--files-per-batch": {"type": int},
    "--idle-seconds": {
        "type": int,
        "default": IDLE_SECONDS,
        "help": "the longest pause within one stretch",
    },
}
_STUDY_ARGUMENTS = (
    "store",
    "--enrolments",
    "--batch-events",
    "--live-events",
    "--delivery",
    "--reset",
)
_STREAM_ARGUMENTS = ("output", "progress", "--interval", "--files-per-batch")


@dataclass(frozen=True)
class _Command:
    name: str
    arguments: Sequence[str]
    job: Job
    summary: str


_COMMANDS: list[_Command] = []


def _command(
    name: str, *arguments: str, described_by: Callable | None = None
) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        summary = (described_by or job).__doc__.partition("\n")[0]
        _COMMANDS.append(_Command(name, arguments, job, summary))
        return job

    return register


@_command("load-table", "input")
def _load_table(spark: SparkSession, args: Namespace) -> Report:
    """Load a file or a directory of same-format files, and report its size, column types and first rows."""
    return load_table(spark, args.input).report()


@_command(
    "prepare-dataset", "input", "output", "--cleaning", "--features", "--position"
)
def _prepare_dataset(spark: SparkSession, args: Namespace) -> Report:
    """Clean a table, add features and export it as CSV."""
    return prepare_dataset(
        spark, args.input, args.output, args.cleaning, args.features, args.position
    ).report()


@_command(
    "explore-dataset",
    "input",
    "output",
    "--cleaning",
    "--features",
    "--filter",
    "--chart",
    "--position",
)
def _explore_dataset(spark: SparkSession, args: Namespace) -> Report:
    """Clean and filter a table, and write its summary, chart statistics, plotted points and preview."""
    df = read_table(spark, args.input, args.position)
    result = explore(
        df, args.cleaning, args.features, args.filter, args.chart, args.position
    )
    outputs = {
        "summary": result.summary(),
        "chart": result.chart_numbers(),
        "preview": result.preview(),
    }
    if (points := result.chart_points()) is not None:
        outputs["points"] = points
    return {
        f"{name}_rows": write_csv(output_df, f"{args.output}/{name}")
        for name, output_df in outputs.items()
    }


@_command(
    "screen-features", "input", "output", "--features", "--position", "--threshold"
)
def _screen_features(spark: SparkSession, args: Namespace) -> Report:
    """Add features (default: all numeric ones), and write the wide table, correlations and redundant pairs."""
    result = screen_features(
        read_table(spark, args.input, args.position),
        args.features or None,
        args.position,
    )
    correlations = materialize(result.correlations)
    redundant_pairs = find_redundant_pairs(correlations, args.threshold)
    outputs = {
        "engineered": result.engineered.data,
        "correlations": correlations,
        "redundant": redundant_pairs,
    }
    row_counts = {
        f"{name}_rows": write_csv(output_df, f"{args.output}/{name}")
        for name, output_df in outputs.items()
    }
    return row_counts | {"features": result.engineered.features}


@_command("ingest-uploads", "input", "output", "--packed")
def _ingest_uploads(spark: SparkSession, args: Namespace) -> Report:
    """Ingest cell values from uploaded files in any supported format, and report unreadable files."""
    return uploads.ingest_uploads(spark, args.input, args.output, args.packed).report()


@_command("prepare-uploads", "input", "output", "--packed")
def _prepare_uploads(spark: SparkSession, args: Namespace) -> Report:
    """Clean and export each uploaded CSV file independently."""
    return uploads.prepare_uploads(spark, args.input, args.output, args.packed).report()


@_command(
    "write-session-log",
    "visits",
    "actions",
    "log",
    "summaries",
    "--seed",
    "--default-run-label",
    "--delivery",
)
def _write_session_log(spark: SparkSession, args: Namespace) -> Report:
    """Enroll visits and append their events and summaries to the stored tables."""
    inputs = read_table(spark, args.visits), read_table(spark, args.actions)
    return event_log.write_session_log(
        *inputs,
        args.log,
        args.summaries,
        args.seed,
        args.default_run_label,
        args.delivery,
    ).report()


@_command("prune-event-log", "log", "manifest")
def _prune_event_log(spark: SparkSession, args: Namespace) -> Report:
    """Remove runs from the event log that are not listed in the manifest."""
    return {"rows": event_log.prune_event_log(spark, args.log, args.manifest).count()}


@_command("repair-event-log", "log")
def _repair_event_log(spark: SparkSession, args: Namespace) -> Report:
    """Add an end event to the log for every session that lacks one."""
    return {"rows": event_log.repair_event_log(spark, args.log).count()}


@_command("reset-table", "table", "store")
def _reset_table(spark: SparkSession, args: Namespace) -> Report:
    """Reset a stored log, summary table or manifest, archiving its existing rows."""
    _RESET_HANDLERS[args.table](spark, args.store)
    return {"rows": 0}


@_command("build-session-summary", "log", "manifest", "output")
def _build_session_summary(spark: SparkSession, args: Namespace) -> Report:
    """Aggregate the event log into one summary per enrolled session."""
    return summaries.build_session_summary(
        spark, args.log, args.manifest, args.output
    ).report()


@_command("merge-session-summaries", "simulated", "real", "output", "--rebuild-from")
def _merge_session_summaries(spark: SparkSession, args: Namespace) -> Report:
    """Merge the simulated and real-user summaries into one analysis table."""
    paths = args.simulated, args.real, args.output
    return summaries.merge_session_summaries(spark, *paths, args.rebuild_from).report()


@_command("append-manifest-rows", "input", "store")
def _append_manifest_rows(spark: SparkSession, args: Namespace) -> Report:
    """Enroll sessions by appending them to the stored manifest."""
    manifest.append_manifest_rows(
        read_table(spark, args.input, infer_types=False), args.store
    )
    return {"stored_rows": manifest.read_manifest(spark, args.store).count()}


@_command("append-events", "input", "log", "--delivery", "--extra-sources")
def _append_events(spark: SparkSession, args: Namespace) -> Report:
    """Append a batch of events to the stored log for their data source."""
    events = read_events(spark, args.input)
    event_log.append_events(
        events, args.log, args.delivery, extra_sources=args.extra_sources
    )
    return {"events": events.count()}


@_command("record-study", *_STUDY_ARGUMENTS)
def _record_study(spark: SparkSession, args: Namespace) -> Report:
    """Ingest enrollments and events into a study, rebuild its summaries, prune its log and report its runs."""
    study = Study(spark, args.store)
    if args.reset:
        study.reset()
    if args.enrolments:
        study.enroll(read_table(spark, args.enrolments, infer_types=False))
    if args.batch_events:
        study.take_batch(read_events(spark, args.batch_events), args.delivery)
    if args.live_events:
        study.take_live(args.live_events)
    return {
        "runs": [
            row.asDict()
            for row in study.settle().orderBy("run_label", "variant").collect()
        ]
    }


@_command("resume-legacy-study", "legacy", *_STUDY_ARGUMENTS, "--summaries", "--packed")
def _resume_legacy_study(spark: SparkSession, args: Namespace) -> Report:
    """Migrate a study's legacy files, append new rows and prune its log, tailing the log throughout."""
    inputs = StudyInputs(
        args.enrolments,
        args.summaries,
        args.batch_events,
        args.live_events,
        args.delivery,
    )
    return resume_legacy_study(
        Study(spark, args.store), args.legacy, inputs, args.packed, args.reset
    ).report()


@_command("read-new-events", "log", "output", "progress")
def _read_new_events(spark: SparkSession, args: Namespace) -> Report:
    """Incrementally read the events appended to a log since the last read."""
    return {
        "events": read_new_events(spark, args.log, args.output, args.progress).count()
    }


@_command("append-session-summaries", "input", "store", "--delivery", "--extra-sources")
def _append_session_summaries(spark: SparkSession, args: Namespace) -> Report:
    """Append incoming summaries to the stored table for their data source."""
    incoming_df = read_table(spark, args.input, infer_types=False)
    summaries.append_session_summaries(
        incoming_df, args.store, args.delivery, extra_sources=args.extra_sources
    )
    return {"stored_rows": summaries.summary_store(spark, args.store).read().count()}


@_command("prepare-analytics-export", "input", "output")
def _prepare_analytics_export(spark: SparkSession, args: Namespace) -> Report:
    """Convert a flat web-analytics export into session summaries."""
    return analytics_export.prepare_analytics_export(
        spark, args.input, args.output
    ).report()


@_command("prepare-export-files", "input", "output", "--packed")
def _prepare_export_files(spark: SparkSession, args: Namespace) -> Report:
    """Convert a directory of exports with differing headers into session summaries."""
    return analytics_export.prepare_export_files(
        spark, args.input, args.output, args.packed
    ).report()


@_command(
    "migrate-legacy-files", "kind", "input", "target", "--packed", "--extra-sources"
)
def _migrate_legacy_files(spark: SparkSession, args: Namespace) -> Report:
    """Backfill legacy logs, summaries or manifests into the current schema."""
    paths = args.input, args.target
    return migration.migrate_legacy_files(
        spark, args.kind, *paths, args.packed, args.extra_sources
    ).report()


@_command("analyze-experiment", "input", "output", "--run-label")
def _analyze_experiment(spark: SparkSession, args: Namespace) -> Report:
    """Analyze the raw event log and publish the test results for arm B against arm A."""
    return experiment.analyze_experiment(
        spark, args.input, args.output, args.run_label
    ).report()


@_command("analyze-real-users", "input", "output", "--source")
def _analyze_real_users(spark: SparkSession, args: Namespace) -> Report:
    """Compare the experiment arms using collected real-user summaries."""
    tests = experiment.analyze_real_users(
        read_table(spark, args.input, infer_types=False), args.output, args.source
    )
    return {
        "tests": [
            row.asDict() for row in experiment.round_for_publication(tests).collect()
        ]
    }


def _register_stream_command(
    name: str,
    start_query: Callable,
    source: str,
    *static_inputs: str,
    options: Sequence[str] = (),
) -> None:
    flags = (f"--{option.replace('_', '-')}" for option in options)

    @_command(
        name,
        source,
        *static_inputs,
        *_STREAM_ARGUMENTS,
        *flags,
        described_by=start_query,
    )
    def run(spark: SparkSession, args: Namespace) -> Report:
        config = StreamConfig(args.progress, args.interval)
        if source == "events":
            stream = follow_log(spark, args.events, config, args.files_per_batch)
        else:
            stream = read_stream(
                spark, args.actions, schemas.ACTIONS, args.files_per_batch
            )
        paths = (getattr(args, argument) for argument in (*static_inputs, "output"))
        query = start_query(
            stream,
            *paths,
            config,
            **{option: getattr(args, option) for option in options},
        )
        query.awaitTermination()
        return {
            "output": args.output,
            "last_batch": query.lastProgress and query.lastProgress.batchId,
        }


_register_stream_command("stream-event-log", ingest_event_log, "events")
_register_stream_command(
    "stream-session-summary", sessions.summarize_ended_sessions, "events"
)
_register_stream_command(
    "stream-idle-summaries",
    sessions.summarize_idle_sessions,
    "events",
    options=["idle_seconds"],
)
_register_stream_command("stream-summary-upsert", sessions.upsert_sessions, "events")
_register_stream_command(
    "stream-variant-scoreboard", sessions.keep_scoreboard, "events"
)
_register_stream_command("stream-milestones", visits.track_milestones, "actions")
_register_stream_command(
    "stream-heartbeats", visits.emit_heartbeats, "actions", "visits"
)
_register_stream_command(
    "stream-exit-summaries", visits.summarize_exits, "actions", "visits"
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="splitframe", description="Table preparation and A/B analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for command in _COMMANDS:
        subparser = subparsers.add_parser(
            command.name, help=command.summary, description=command.summary
        )
        subparser.set_defaults(job=command.job)
        for argument in command.arguments:
            subparser.add_argument(
                argument, **_ARGUMENTS.get(argument, {"help": "path"})
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected job. On invalid input, print an error message and return exit code 1."""
    args = _build_parser().parse_args(argv)
    try:
        report = args.job(SparkSession.getActiveSession() or build_session(), args)
    except InputError as error:
        print(f"splitframe: {error}", file=sys.stderr)
        return 1
    print(json.dumps(report, indent=2, default=str))
    return 0
