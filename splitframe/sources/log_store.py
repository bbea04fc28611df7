"""Persistent event log, where each event is identified by its position (``log_seq``).

Readers track the positions they have consumed, so a position must never be reused, even after its event is pruned.
Incoming events, including late arrivals, keep their original ``log_seq`` when it is safe to do so. Otherwise the
entire delivery is assigned new positions at the end of the log, preserving its order.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id, struct

from splitframe.distributed.checkpoints import materialize
from splitframe.distributed.ranks import with_rank
from splitframe.operators.conform import normalize_time_column
from splitframe.schemas import LEGACY_LINEAGE_COLUMNS
from splitframe.session import get_task_count
from splitframe.sources.formats import PARQUET, infer_format_from_extension
from splitframe.sources.source_store import (
    ADOPTED,
    SourceStore,
    has_delivery_partitions,
)
from splitframe.sources.storage import Location
from splitframe.sources.tables import read_table

_FILE_ORDER = "__file_order"
# Sort keys for events that have not been assigned positions yet.
_ORDERING_COLUMNS = (*LEGACY_LINEAGE_COLUMNS, _FILE_ORDER)


def get_ordering_columns(events: DataFrame) -> list[str]:
    """Return the columns, other than ``log_seq``, that an append needs to assign positions to these events."""
    return [name for name in _ORDERING_COLUMNS if name in events.columns]


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read an event table for appending, falling back to file order if it has no ordering columns."""
    if infer_format_from_extension(Location(spark, path).require()) == PARQUET:
        events = read_table(spark, path)
        if "log_seq" in events.columns or get_ordering_columns(events):
            return events
    return read_table(spark, path, _FILE_ORDER, infer_types=False)


def _count_distinct_positions(events: DataFrame, n_events: int) -> int:
    """Count distinct positions. Duplicates are rare, so repartition first to avoid a large map-side aggregation."""
    repartitioned = events.select("log_seq").repartition(
        get_task_count(events, n_events), "log_seq"
    )
    return repartitioned.distinct().count()


@dataclass(frozen=True)
class _Positioned:
    """Events with unique positions from ``low`` to ``high``. ``are_own`` is true if they were not renumbered."""

    events: DataFrame
    low: int | None
    high: int | None
    are_own: bool

    @classmethod
    def of(cls, events: DataFrame) -> "_Positioned":
        """Keep the original positions, or renumber the events in order from 1 if any position is null or duplicated."""
        position = col("log_seq")
        stats = events.agg(
            count("*"), count(position), F.min(position), F.max(position)
        )
        n_events, n_positions, low, high = stats.first()
        if (
            n_positions == n_events
            and _count_distinct_positions(events, n_events) == n_events
        ):
            return cls(events, low, high, are_own=True)
        if not n_positions and get_ordering_columns(events) == [_FILE_ORDER]:
            return cls(
                events.withColumn("log_seq", col(_FILE_ORDER)),
                1,
                n_events,
                are_own=False,
            )
        if not get_ordering_columns(events):
            events = materialize(
                events.withColumn(_FILE_ORDER, monotonically_increasing_id())
            )
        # Ordering columns read from CSV are strings but usually hold numbers, so sort numerically first.
        sort_keys = [
            struct(col(name).try_cast("bigint").alias("number"), name)
            for name in get_ordering_columns(events)
        ]
        ranked = with_rank(
            events.withColumn("__order", struct(position, *sort_keys)),
            [],
            ["__order"],
            "log_seq",
        )
        return cls(ranked.drop("__order"), 1, n_events, are_own=False)


@dataclass(frozen=True)
class LogStore(SourceStore):
    """A ``SourceStore`` of events with unique positions, where appended events come after adopted ones."""

    def append_in_order(
        self, events: DataFrame, sequence_column: str, delivery: str | None = None
    ) -> None:
        """Append events to the end of the log, ordered by the 1-based row numbers in ``sequence_column``.

        The log assigns the positions, so retrying a named delivery reuses the same ones.
        """
        position_columns = {
            "log_seq": lit(None).cast("bigint"),
            _FILE_ORDER: col(sequence_column),
        }
        self.append(
            events.withColumns(position_columns).select(
                *self.schema.names, _FILE_ORDER
            ),
            delivery,
        )

    def recorded_position(self) -> int | None:
        """Return the highest position recorded in the ledger, or None if there is none."""
        return next(iter(self._numbers("last-position")), None)

    def last_position(self) -> int:
        """Return the highest position ever stored, or 0. Scan the table only if the ledger has no entry for it."""
        if (recorded := self.recorded_position()) is not None:
            return recorded
        return (
            self._root.any_data_file() and self.read().agg(F.max("log_seq")).first()[0]
        ) or 0

    def open_for_appending(self) -> int:
        """Adopt the existing table if necessary and return its ``last_position``."""
        self._settle_layout()
        return self.last_position()

    def awaits_positions(self) -> bool:
        """Return whether the path contains a migrated log whose events will be assigned positions on adoption."""
        root = self._root
        is_flat_parquet = (
            not has_delivery_partitions(root)
            and root.any_data_file()
            and infer_format_from_extension(root) == PARQUET
        )
        columns = read_table(self.spark, self.path).columns if is_flat_parquet else []
        return "log_seq" not in columns and set(LEGACY_LINEAGE_COLUMNS) <= set(columns)

    def retire(self, events: DataFrame) -> None:
        """Record the positions of events about to be deleted so that they are never reused."""
        if "log_seq" in events.columns:
            positions = events.select(
                col("log_seq").try_cast("bigint").alias("log_seq")
            )
            positions.write.parquet(self._record("retired").path, mode="append")

    def _admitted(self, df: DataFrame, delivery: str) -> DataFrame:
        """Assign final positions, reserving them before the write so that a failure cannot cause their reuse."""
        batch = _Positioned.of(df)
        if batch.low is None:
            return df
        high_watermark = self.last_position()
        span = batch.high - batch.low
        # Readers may already have seen an interrupted attempt, so a retry reuses its reserved range.
        reserved_range = self._numbers("claim", delivery)
        if reserved_range and reserved_range[1] - reserved_range[0] == span:
            start = reserved_range[0]
        elif batch.are_own and (
            batch.low > high_watermark or self._has_room_for(batch, delivery)
        ):
            self._write_numbers(["last-position"], max(high_watermark, batch.high))
            return df
        else:
            start = high_watermark + 1
            self._write_numbers(["last-position"], start + span)
            self._write_numbers(["last-given"], start + span)
            self._write_numbers(["claim", delivery], start, start + span)
        return batch.events.withColumn("log_seq", col("log_seq") - batch.low + start)

    def _has_room_for(self, late_batch: _Positioned, delivery: str) -> bool:
        """Return whether a late batch's positions are unused and above every position assigned by the log."""
        if any(
            late_batch.low <= last_assigned
            for last_assigned in self._numbers("last-given")
        ):
            return False
        used_positions = (
            self._positions()
            .filter(col("delivery") != delivery)
            .select("log_seq")
            .union(self._retired())
        )
        used_in_range = used_positions.filter(
            col("log_seq").between(late_batch.low, late_batch.high)
        )
        return used_in_range.join(late_batch.events, "log_seq", "left_semi").isEmpty()

    def _read_unadopted(self) -> DataFrame:
        return read_events(self.spark, self.path)

    def _adopted(self, df: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
        return _Positioned.of(
            super()._adopted(
                normalize_time_column(df), [*extra_columns, *get_ordering_columns(df)]
            )
        ).events

    def _open_ledger(self) -> None:
        existing_positions = self._retired()
        if self._root.holds(f"data_source=*/delivery={ADOPTED}"):
            existing_positions = existing_positions.union(
                self._positions().filter(col("delivery") == ADOPTED).select("log_seq")
            )
        if (
            existing_positions.inputFiles()
            and (max_position := existing_positions.agg(F.max("log_seq")).first()[0])
            is not None
        ):
            self._write_numbers(
                ["last-position"], max(max_position, self.recorded_position() or 0)
            )
            self._write_numbers(["last-given"], max_position)
        super()._open_ledger()

    def _retired(self) -> DataFrame:
        if not self._record("retired").exists():
            return self._no_rows().select("log_seq")
        return self.spark.read.schema("log_seq bigint").parquet(
            self._record("retired").path
        )

    def _positions(self) -> DataFrame:
        return self.spark.read.schema(
            "log_seq bigint, data_source string, delivery string"
        ).parquet(self.path)

    def _numbers(self, *name_parts: str) -> list[int]:
        """Read the integers in a ledger entry. Return an empty list if it is missing or partially written."""
        text = (self._root.is_folder() and self._record(*name_parts).read_text()) or ""
        return list(map(int, text.split())) if text.endswith("\n") else []

    def _write_numbers(self, name_parts: Sequence[str], *numbers: int) -> None:
        self._record(*name_parts).write_text(" ".join(map(str, numbers)) + "\n")
