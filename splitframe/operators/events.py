"""Event-level views that depend on earlier events in the same session."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    regexp_extract,
    struct,
    when,
)

from splitframe.distributed.running import (
    running_count,
    latest,
    previous,
    with_running_aggregates,
)
from splitframe.functions.labels import (
    event_params,
    normalize_event_name,
    page_path,
    matches_event_name,
    tab_slug,
    variant_slug,
)
from splitframe.functions.text import is_blank, empty_as_null, null_as_empty
from splitframe.operators.sessions import filter_identified_events, is_event
from splitframe.vocabulary import MISSING_TEXT, OUTCOME_EVENTS, SESSION_START, START_TAB

# Log columns sent as parameters with every analytics event.
SESSION_PARAMS = ("session_id", "variant", "run_label", "data_source", "tab_name")

# Session labels stored by the browser, with the defaults used until they are set.
CONTEXT_DEFAULTS = {
    "variant": None,
    "run_label": None,
    "data_source": None,
    "tab_name": START_TAB,
    "persona": MISSING_TEXT,
}


def _with_event_count(log_df: DataFrame) -> DataFrame:
    return with_running_aggregates(
        log_df, ["session_id"], "log_seq", {"event_count": running_count()}
    )


def number_events(log_df: DataFrame) -> DataFrame:
    """Return events that belong to a session, adding their 1-based position in it as ``event_count``."""
    return _with_event_count(filter_identified_events(log_df))


def build_event_payloads(
    log_df: DataFrame, extra_params: dict[str, Column] | None = None
) -> DataFrame:
    """Build the web analytics event name and parameters for each logged event.

    ``extra_params`` extends or overrides the standard parameters. Empty parameters are omitted.
    """
    params = {name: col(name) for name in (*SESSION_PARAMS, "event_value")}
    params["event_count"] = when(col("session_id") != "", col("event_count"))
    return _with_event_count(log_df).select(
        "log_seq",
        normalize_event_name(col("event_name")).alias("analytics_name"),
        event_params({**params, **(extra_params or {})}).alias("params"),
    )


def _with_previous_tab(log_df: DataFrame) -> DataFrame:
    tab_events_df = filter_identified_events(log_df).filter(col("tab_name") != "")
    lagged_df = with_running_aggregates(
        tab_events_df,
        ["session_id"],
        "log_seq",
        {"previous_tab": previous(col("tab_name"))},
    )
    return lagged_df.fillna(START_TAB, "previous_tab")


def tab_transitions(log_df: DataFrame) -> DataFrame:
    """Return one row per tab change within a session, with the previous tab and the page path."""
    changes_df = _with_previous_tab(log_df).filter(
        col("tab_name") != col("previous_tab")
    )
    path = page_path(col("variant"), col("tab_name")).alias("page_path")
    return changes_df.select("log_seq", "session_id", "previous_tab", "tab_name", path)


def build_navigation_payloads(log_df: DataFrame, app_title: str = "App") -> DataFrame:
    """Build the analytics navigation events, which are never recorded in the log itself.

    Each session start and tab change emits a ``page_view`` and an ``experiment_assignment``, and a tab
    change also emits a ``tab_view``. ``log_seq`` identifies the triggering event. A start event with no
    tab defaults to ``START_TAB``. ``user_properties`` holds the values the browser should store.
    """
    variant = col("variant")
    tab = col("tab_name")
    page = col("page")
    is_start = is_event(SESSION_START)
    is_tab_change = tab != col("previous_tab")
    mode = when(
        is_start, regexp_extract("event_value", r"\Aassignment_mode=([^;]*)", 1)
    )
    title = concat_ws(" ", lit(app_title), null_as_empty(variant), lit("|"), tab)
    page_params = {
        "virtual_page": page,
        "page_variant": variant_slug(variant),
        "page_tab": tab_slug(tab),
    }

    def build_payload(name: str, **extra_params: Column) -> Column:
        params = event_params(
            {**{label: col(label) for label in SESSION_PARAMS}, **extra_params}
        )
        return struct(lit(name).alias("analytics_name"), params.alias("params"))

    payloads = array(
        build_payload(
            "page_view", page_title=title, page_location=page, page_path=page
        ),
        build_payload("experiment_assignment", assignment_mode=mode, **page_params),
        when(
            is_tab_change, build_payload("tab_view", previous_tab=col("previous_tab"))
        ),
    )
    filled_df = log_df.withColumn(
        "tab_name", coalesce(empty_as_null(tab), when(is_start, START_TAB))
    )
    navigation_df = (
        _with_previous_tab(filled_df)
        .filter(is_start | is_tab_change)
        .withColumn("page", page_path(variant, tab))
    )
    labels = {name: col(name) for name in ("variant", "run_label", "data_source")}
    properties = event_params({**labels, "current_tab": tab}).alias("user_properties")
    return navigation_df.select("log_seq", inline(payloads), properties).dropna(
        subset="analytics_name"
    )


def carry_session_context(
    events_df: DataFrame, order_col: str = "export_seq"
) -> DataFrame:
    """Forward-fill labels and outcome flags across each session's analytics events."""
    labels = {name: latest(empty_as_null(col(name))) for name in CONTEXT_DEFAULTS}
    flags = {
        outcome: latest(when(matches_event_name(col("event_name"), event), True))
        for outcome, event in OUTCOME_EVENTS.items()
    }
    defaults = {
        name: value for name, value in CONTEXT_DEFAULTS.items() if value is not None
    }
    session_events_df = events_df.filter(~is_blank(col("session_id")))
    return (
        with_running_aggregates(
            session_events_df, ["session_id"], order_col, {**labels, **flags}
        )
        .select(order_col, "session_id", *labels, *flags)
        .fillna({**defaults, **dict.fromkeys(flags, False)})
    )
