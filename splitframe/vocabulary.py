"""Constants shared by the application, its logs and the experiment."""

# The control arm, then the treatment arm.
ARMS = ("A", "B")

# Session data sources: simulated traffic or real users.
SIMULATED = "simulated"
REAL_USER = "real_user"
# The label for real-user summaries that were manually imputed.
IMPUTED_USERS = "real_imputed_users"

# Run labels for the simulated run that the study reports on, and for untagged public visits.
MAIN_RUN = "full"
PUBLIC_RUN = "production"

# Simulated user personas and their share of each arm. The first is the reference category in models.
PERSONA_WEIGHTS = {"goal_oriented": 0.35, "exploratory": 0.40, "hesitant": 0.25}

# Session metrics: binary outcomes are compared as rates, numeric measures as means.
OUTCOMES = ("first_key_action_taken", "task_completed")
MEASURES = ("session_duration", "num_events")
METRICS = OUTCOMES + MEASURES

# Session lifecycle events.
SESSION_START = "session_start"
LANDING_VIEW = "landing_view"
SESSION_END = "session_end"

# Key actions indicate real engagement. A task is complete once all of its steps have occurred.
CLEANING = "cleaning_applied"
FEATURE_ENGINEERING = "feature_engineering_applied"
EXPLORATION = "eda_generated"
TASK_STEPS = (CLEANING, FEATURE_ENGINEERING, EXPLORATION)
KEY_ACTIONS = ("upload_clicked", "sample_data_clicked", *TASK_STEPS)

# Milestone events, the outcome that each one sets, and the value logged with a completed task.
FIRST_KEY_ACTION = "first_key_action"
TASK_COMPLETED = "task_completed"
OUTCOME_EVENTS = {
    "first_key_action_taken": FIRST_KEY_ACTION,
    "task_completed": TASK_COMPLETED,
}
TASK_COMPLETED_VALUE = "dataset_loaded+cleaning+feature_engineering+eda"

# The prefix before the duration in a session end event's value.
DURATION_PREFIX = "duration_seconds="

# Raw actions emitted when the page is no longer visible, and when the connection closes.
PAGE_EXITS = ("hidden", "pagehide")
DISCONNECT = "disconnect"

# The initial tab of every session.
START_TAB = "Guide"

# The null marker in CSV files.
MISSING_TEXT = "NA"
