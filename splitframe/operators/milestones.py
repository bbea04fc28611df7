"""Derive a visit's two milestones, first key action and task completion, from its raw actions.

Each milestone is based on a minimum over action ids, so it is unaffected by arrival order or
duplicate rows and works in both batch and streaming jobs.
"""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    concat_ws,
    lit,
    struct,
    substring_index,
    when,
)

from splitframe.functions.logic import all_of
from splitframe.functions.text import remove_prefix
from splitframe.vocabulary import (
    CLEANING,
    EXPLORATION,
    KEY_ACTIONS,
    TASK_COMPLETED_VALUE,
    TASK_STEPS,
)

# Prefix of exploration action values that also specify the axes.
PLOT_TYPE_PREFIX = "plot_type="

# A single action, or a tuple of alternatives, any of which satisfies the step.
TaskStep = str | tuple[str, ...]


def is_action(*names: str) -> Column:
    """Return whether a row's action name is in ``names``."""
    return col("action_name").isin(*names)


def first_action(names: tuple[str, ...], *detail_cols: str) -> Column:
    """Aggregate to the earliest of the named actions, as a struct of its id and ``detail_cols``."""
    return F.min(when(is_action(*names), struct("action_id", *detail_cols)))


def _step_alternatives(step: TaskStep) -> tuple[str, ...]:
    return (step,) if isinstance(step, str) else step


def latest_if_all_present(first_actions: Sequence[Column]) -> Column:
    """Return the latest of several ``first_action`` results, or null if any is null."""
    return when(
        all_of(action.isNotNull() for action in first_actions),
        array_max(array(*first_actions)),
    )


def completing_action(steps: Sequence[TaskStep], *detail_cols: str) -> Column:
    """Aggregate to the action that completes ``steps`` in any order, or null if a step is missing."""
    return latest_if_all_present(
        [first_action(_step_alternatives(step), *detail_cols) for step in steps]
    )


def first_key_action_value() -> Column:
    """Format a first key action's event value as ``action:detail``, or ``action`` if it has no detail."""
    value = col("action_value")
    plot_type = substring_index(remove_prefix(value, PLOT_TYPE_PREFIX), ";", 1)
    has_axes = is_action(EXPLORATION) & value.startswith(PLOT_TYPE_PREFIX)
    detail = when(has_axes, plot_type).when(~is_action(CLEANING), value)
    return concat_ws(":", "action_name", detail)


def first_key_actions(
    actions: DataFrame, key_actions: tuple[str, ...] = KEY_ACTIONS
) -> DataFrame:
    """Return the first key action and its milestone ``event_value`` for each visit that has one."""
    trigger_action = first_action(
        key_actions, "acted_at", "tab_name", "action_name", "action_value"
    )
    visits = (
        actions.filter(is_action(*key_actions))
        .groupBy("visit_id")
        .agg(trigger_action.alias("cause"))
    )
    return visits.select("visit_id", "cause.*").select(
        "visit_id",
        "action_id",
        "acted_at",
        "tab_name",
        first_key_action_value().alias("event_value"),
    )


def task_completions(
    actions: DataFrame, steps: Sequence[TaskStep] = TASK_STEPS
) -> DataFrame:
    """Return the completing action and its milestone ``event_value`` for each visit that finished all steps.

    Loading data is not among the default steps, because a sample table is preloaded.
    """
    trigger_action = completing_action(steps, "acted_at", "action_name", "tab_name")
    step_actions = actions.filter(is_action(*chain(*map(_step_alternatives, steps))))
    visits = step_actions.groupBy("visit_id").agg(trigger_action.alias("cause"))
    completed = visits.filter(col("cause").isNotNull())
    return completed.select(
        "visit_id", "cause.*", lit(TASK_COMPLETED_VALUE).alias("event_value")
    )
