"""Streaming jobs that maintain milestones, heartbeats and exit summaries from live visit actions.

Actions may be late, duplicated or out of order. A late action can change a result that is already
stored, so each job upserts into a keyed table whose final content does not depend on arrival order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, floor, least, lit, shiftright
from pyspark.sql.streaming import StreamingQuery

from splitframe.distributed.skew import lookup_join
from splitframe.functions.dates import seconds_between
from splitframe.operators.heartbeats import heartbeats
from splitframe.operators.milestones import (
    first_action,
    is_action,
    latest_if_all_present,
)
from splitframe.streaming.keyed_table import KeyedTable
from splitframe.streaming.runner import StreamConfig
from splitframe.vocabulary import (
    DISCONNECT,
    FIRST_KEY_ACTION,
    KEY_ACTIONS,
    LANDING_VIEW,
    OUTCOME_EVENTS,
    PAGE_EXITS,
    TASK_COMPLETED,
    TASK_STEPS,
)

_EXIT_ACTIONS = (*PAGE_EXITS, DISCONNECT)
_LOGGED_ACTIONS = (LANDING_VIEW, *KEY_ACTIONS)


def _filter_actions_by_name(actions: DataFrame, names: tuple[str, ...]) -> DataFrame:
    valid_actions = actions.dropna(subset="visit_id")
    return valid_actions.filter(is_action(*names)).select(
        "visit_id", "action_id", "action_name", "acted_at"
    )


def _build_id_range_filter(updates: DataFrame) -> Column:
    """Build a range predicate covering all updated visits. Ids increase over time, so it prunes old files."""
    min_id, max_id = updates.agg(F.min("visit_id"), F.max("visit_id")).first()
    return col("visit_id").between(lit(min_id), lit(max_id))


def _locality_key() -> Column:
    """Group visit ids into ranges of about a million. Ids increase over time, so a batch spans few ranges."""
    return shiftright("visit_id", 20)


def _first_key_actions(*extra_cols: str) -> list[Column]:
    """Build aggregates for a visit's first key action of each type. As minima, they are unaffected by duplicates."""
    return [first_action((name,), *extra_cols).alias(name) for name in KEY_ACTIONS]


def _milestone_actions() -> dict[str, Column]:
    """Map each milestone to its triggering action, using the columns from ``_first_key_actions``."""
    return {
        FIRST_KEY_ACTION: least(*KEY_ACTIONS),
        TASK_COMPLETED: latest_if_all_present([col(name) for name in TASK_STEPS]),
    }


def _read_visit_open_times(spark: SparkSession, visits_path: str) -> DataFrame:
    """Read each visit's open time. Called for every batch to pick up new visits."""
    return spark.read.schema("visit_id bigint, opened_at timestamp_ntz").parquet(
        visits_path
    )


def milestone_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by ``track_milestones``."""
    schema = "visit_id bigint, milestone string, action_id bigint, acted_at timestamp_ntz, action_name string"
    return KeyedTable(spark, path, schema, ["visit_id", "milestone"], _locality_key())


def track_milestones(
    actions: DataFrame, output_path: str, progress: StreamConfig
) -> StreamingQuery:
    """Upsert one row per visit and milestone (first key action, task completion), with its triggering action."""
    table = milestone_table(actions.sparkSession, output_path)

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        milestone_actions = _milestone_actions()
        unpivoted = updates.withColumns(milestone_actions).unpivot(
            "visit_id", list(milestone_actions), "milestone", "cause"
        )
        milestones = unpivoted.dropna(subset="cause").select(
            "visit_id", "milestone", "cause.*"
        )
        table.replace(progress, batch_id, updates.select("visit_id"), milestones)

    first_actions = (
        _filter_actions_by_name(actions, KEY_ACTIONS)
        .groupBy("visit_id")
        .agg(*_first_key_actions("acted_at", "action_name"))
    )
    return progress.start_stored(first_actions, upsert_batch)


def heartbeat_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by ``emit_heartbeats``."""
    schema = "visit_id bigint, heartbeat_index bigint, beat_at timestamp_ntz, elapsed_seconds bigint"
    return KeyedTable(
        spark, path, schema, ["visit_id", "heartbeat_index"], _locality_key()
    )


def emit_heartbeats(
    actions: DataFrame, visits_path: str, output_path: str, progress: StreamConfig
) -> StreamingQuery:
    """Write each visit's heartbeats once its stop action (the first page exit or disconnect) is known.

    If an earlier stop action arrives late, the visit's heartbeats are replaced.
    """
    spark = actions.sparkSession
    table = heartbeat_table(spark, output_path)

    def upsert_batch(stopped_visits: DataFrame, batch_id: int) -> None:
        visit_intervals = stopped_visits.join(
            _read_visit_open_times(spark, visits_path).filter(
                _build_id_range_filter(stopped_visits)
            ),
            "visit_id",
        )
        visit_heartbeats = heartbeats(
            visit_intervals, "visit_id", col("opened_at"), col("stop.acted_at")
        )
        table.replace(
            progress, batch_id, stopped_visits.select("visit_id"), visit_heartbeats
        )

    stop_actions = (
        _filter_actions_by_name(actions, _EXIT_ACTIONS)
        .groupBy("visit_id")
        .agg(first_action(_EXIT_ACTIONS, "acted_at").alias("stop"))
    )
    return progress.start_stored(stop_actions, upsert_batch)


def exit_summary_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by ``summarize_exits``."""
    schema = (
        "visit_id bigint, exit_reason string, session_duration_seconds bigint, "
        "first_key_action_taken boolean, task_completed boolean, num_events bigint"
    )
    return KeyedTable(spark, path, schema, ["visit_id"], _locality_key())


def _summarize_exits(
    exited_visits: DataFrame, open_times: DataFrame, logged_actions: DataFrame
) -> DataFrame:
    exit_id = col("exit.action_id")
    logged_counts = (
        lookup_join(
            logged_actions,
            exited_visits.select("visit_id", exit_id.alias("exit_id")),
            ["visit_id"],
            "inner",
        )
        .groupBy("visit_id")
        .agg(count_if(col("action_id") < col("exit_id")).alias("n_logged"))
    )
    milestone_actions = _milestone_actions()
    flags = {
        outcome: coalesce(
            milestone_actions[milestone]["action_id"] < exit_id, lit(False)
        )
        for outcome, milestone in OUTCOME_EVENTS.items()
    }
    # Count the start event, the logged actions, and one event per milestone reached.
    num_events = (
        1
        + coalesce("n_logged", lit(0))
        + sum(flag.cast("int") for flag in flags.values())
    )
    duration = seconds_between(col("opened_at"), col("exit.acted_at"))
    return (
        exited_visits.join(open_times, "visit_id")
        .join(logged_counts, "visit_id", "left")
        .select(
            "visit_id",
            col("exit.action_name").alias("exit_reason"),
            floor(duration + lit(0.5).cast("decimal(1,1)"))
            .cast("bigint")
            .alias("session_duration_seconds"),
            *(flag.alias(outcome) for outcome, flag in flags.items()),
            num_events.alias("num_events"),
        )
    )


def summarize_exits(
    actions: DataFrame, visits_path: str, output_path: str, progress: StreamConfig
) -> StreamingQuery:
    """Upsert one summary per visit, covering its activity up to the first page exit.

    The event count needs the ids of all actions before the exit, which late data may still change. For a busy
    visit these would not fit in one row, so they are stored in a table in the checkpoint directory.
    """
    spark = actions.sparkSession
    table = exit_summary_table(spark, output_path)
    schema = "visit_id bigint, action_id bigint"
    action_table = KeyedTable(
        spark,
        f"{progress.path}/logged_actions",
        schema,
        ["visit_id", "action_id"],
        _locality_key(),
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        logged_actions = batch.select(*action_table.keys).dropna().distinct()
        action_table.replace(progress, batch_id, logged_actions, logged_actions)
        exited_visits = batch.dropna(subset="exit").drop("action_id")
        open_times = _read_visit_open_times(spark, visits_path).filter(
            _build_id_range_filter(exited_visits)
        )
        visit_ids = exited_visits.select("visit_id")
        table.replace(
            progress,
            batch_id,
            visit_ids,
            _summarize_exits(exited_visits, open_times, action_table.near(visit_ids)),
        )

    aggregates = (
        first_action(PAGE_EXITS, "acted_at", "action_name").alias("exit"),
        *_first_key_actions(),
    )
    first_actions = (
        _filter_actions_by_name(actions, _LOGGED_ACTIONS + PAGE_EXITS)
        .groupBy("visit_id")
        .agg(*aggregates)
    )
    action_keys = _filter_actions_by_name(actions, _LOGGED_ACTIONS).select(
        *action_table.keys
    )
    return progress.start_stored(
        first_actions.unionByName(action_keys, allowMissingColumns=True), upsert_batch
    )
