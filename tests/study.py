"""Row builders for small test event logs and action streams."""

from datetime import datetime, timedelta

START_TIME = datetime(2025, 9, 1, 12)
VISITS_SCHEMA = (
    "visit_id bigint, opened_at timestamp_ntz, url_search string, data_source string"
)


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def make_event(
    seq,
    session,
    name,
    value=None,
    variant="A",
    run="full",
    tab="Guide",
    source="simulated",
) -> tuple:
    """Build an event log row timestamped ``seq`` seconds after ``START_TIME``."""
    return seq, session, variant, run, at(seq), name, value, tab, source


def action(action_id, visit_id, name, seconds=None, value=None, tab=None) -> tuple:
    """Build a raw action row, timestamped ``action_id`` seconds after ``START_TIME`` by default."""
    return (
        action_id,
        visit_id,
        at(action_id if seconds is None else seconds),
        name,
        value,
        tab,
    )


def enrolled(session, variant="A", run="full", persona="hesitant") -> tuple:
    """Build a session manifest row."""
    return session, variant, persona, run, "iris", "simulated"
