"""SparkSession setup and settings for tuning the library's physical plans."""

import math
import threading
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Settings that Spark reads only at startup.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for every expression makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SQL_DEFAULTS = {"spark.sql.session.timeZone": "UTC"}

_lock = threading.Lock()
_ref_counts: Counter[tuple] = Counter()
_overrides: dict[tuple, ExitStack] = {}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for the library's jobs. Any other session gives the same results."""
    builder = SparkSession.builder.appName("splitframe")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(conf or {})}).getOrCreate()

    local_defaults = (
        {"spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism}
        if is_local(spark)
        else {}
    )
    for key, value in {**_SQL_DEFAULTS, **local_defaults}.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def jointly_overridden(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Share an ``overridden`` context across concurrent blocks with the same settings until the last one exits."""
    key = (spark, *settings.items())
    with _lock:
        if not _ref_counts[key]:
            _overrides[key] = ExitStack()
            _overrides[key].enter_context(overridden(spark, settings))
        _ref_counts[key] += 1
    try:
        yield
    finally:
        with _lock:
            _ref_counts[key] -= 1
            if not _ref_counts[key]:
                del _ref_counts[key]
                _overrides.pop(key).close()


@dataclass(frozen=True)
class Setting:
    """A numeric Spark setting defined by this library. Settings affect execution plans, never results."""

    key: str
    default: float

    def of(self, df: DataFrame) -> float:
        return self.in_session(df.sparkSession)

    def in_session(self, spark: SparkSession) -> float:
        return float(spark.conf.get(self.key, str(self.default)))


# Maximum measured size at which a lookup table is broadcast.
BROADCAST_BYTES = Setting("spark.splitframe.broadcastBytes", 32 * 2**20)
# Fraction of rows sampled to detect hot keys and choose their split points.
PROBE_FRACTION = Setting("spark.splitframe.probeFraction", 0.01)
# Minimum row count for a group to be worth splitting.
MIN_HOT_ROWS = Setting("spark.splitframe.minHotRows", 20_000)
# Maximum size at which a file in a collection, or a JSON array, is parsed by a single task.
WHOLE_FILE_BYTES = Setting("spark.splitframe.wholeFileBytes", 16 * 2**20)
# Approximate row limit for a task that must sort or deduplicate its entire input.
ROWS_PER_TASK = Setting("spark.splitframe.rowsPerTask", 1_000_000)
# Number of buckets per day of sessions, or per million visits, in a new streaming output table.
BUCKETS_PER_DAY = Setting("spark.splitframe.bucketsPerDay", 8)


def parallelism(df: DataFrame) -> int:
    """Return the number of tasks to distribute work across."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_task_count(df: DataFrame, n_rows: int) -> int:
    """Return the task count needed to use every core and split ``n_rows`` within the ``ROWS_PER_TASK`` limit."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_rows / ROWS_PER_TASK.of(df)),
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few Python rows, using Arrow so that its plan needs no Python workers."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
