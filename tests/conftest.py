"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from splitframe.session import (
    BROADCAST_BYTES,
    MIN_HOT_ROWS,
    PROBE_FRACTION,
    build_session,
    create_small_dataframe,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Use a time zone with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def table(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows; single-column rows may be scalars."""

    def build(schema, rows) -> DataFrame:
        return create_small_dataframe(
            spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
        )

    return build


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure) -> None:
    """Force large-table query plans on small inputs by disabling broadcasts and splitting hot keys."""
    configure(
        {
            BROADCAST_BYTES.key: -1,
            PROBE_FRACTION.key: 1,
            MIN_HOT_ROWS.key: 2,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture(params=["small", "huge"])
def either_plan(request) -> None:
    """Run a test once with small-table query plans and once with large-table query plans."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
