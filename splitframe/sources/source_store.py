"""An append-only Parquet table that stores simulated and real-user traffic in separate partitions."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from splitframe.errors import InputError
from splitframe.functions.labels import source_from_path
from splitframe.operators.conform import conform, with_normalized_source
from splitframe.schemas import LEGACY_LINEAGE_COLUMNS
from splitframe.session import create_small_dataframe
from splitframe.sources.partitioned import overwrite_partitioned
from splitframe.sources.storage import LEDGER_NAME, Location
from splitframe.sources.tables import recover_replacement, read_table, replace_table
from splitframe.vocabulary import REAL_USER, SIMULATED

SOURCES = (SIMULATED, REAL_USER)
PARTITION_COLUMNS = ("data_source", "delivery")
# Reserved delivery name for data that existed at the path before it was converted to a store.
ADOPTED = "adopted"

_DELIVERY_GLOB = "data_source=*/delivery=*"
# Readers ignore files matching these patterns once a delivery partition exists.
_UNMANAGED_FILE_GLOBS = ("[^_.]*.parquet", "data_source=*/[^_.]*.parquet")


def has_delivery_partitions(location: Location) -> bool:
    """Return whether a ``SourceStore`` has written to this location."""
    return location.is_folder() and (
        (location / LEDGER_NAME / "layout").exists() or location.holds(_DELIVERY_GLOB)
    )


@dataclass(frozen=True)
class SourceStore:
    """A table partitioned as ``data_source=<source>/delivery=<name>``, readable by any Parquet reader.

    Batch and streaming jobs all write through ``append``, one writer at a time. A ledger, which readers
    ignore, records committed deliveries and is preserved across rewrites.

    An existing table in another layout or format, such as a migrated one, is adopted before the first append:
    its rows are conformed to the schema and written as a separate delivery, and the original is backed up.
    ``extra_sources`` lists the source labels in that table to keep separate from simulated traffic.
    """

    spark: SparkSession
    path: str
    schema: StructType
    extra_sources: Sequence[str] = ()

    def append(self, df: DataFrame, delivery: str | None = None) -> None:
        """Append rows in schema column order, creating or adopting the table if needed. Existing rows are preserved.

        Passing a ``delivery`` name makes the append idempotent: a retry overwrites an interrupted
        attempt and is a no-op after a committed one.
        """
        self._settle_layout()
        delivery = delivery or uuid.uuid4().hex
        if delivery == ADOPTED:
            raise InputError(f"The delivery name {ADOPTED!r} is reserved.")
        commit_marker = self._record("delivery", delivery)
        if commit_marker.exists():
            return
        delivery_df = self._as_delivery(self._admitted(df, delivery), delivery)
        overwrite_partitioned(
            delivery_df, self.path, PARTITION_COLUMNS, keep_other_folders=True
        )
        self._create_absent()
        commit_marker.write_text("")

    def read(self) -> DataFrame:
        """Read all rows. Filters on ``data_source`` benefit from partition pruning."""
        if not self._root.exists():
            return self._no_rows()
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def create(self) -> None:
        """Create an empty table with the store's schema, or adopt the existing table."""
        self._settle_layout()
        self._create_absent()

    def reset(self) -> None:
        """Move existing data to a backup and create an empty table with the store's schema."""
        recover_replacement(self._root)
        self._root.set_aside()
        self._record("generation").write_text(uuid.uuid4().hex)
        self.create()

    def generation(self) -> str:
        """Return an ID that changes on every reset, or an empty string if the store has never been reset."""
        return (self._root.is_folder() and self._record("generation").read_text()) or ""

    def _admitted(self, df: DataFrame, delivery: str) -> DataFrame:
        """Prepare a delivery's rows for writing. Subclasses may override this hook."""
        return df

    def _read_unadopted(self) -> DataFrame:
        return read_table(self.spark, self.path, infer_types=False)

    def _adopted(self, df: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
        """Conform an existing table to the store's schema. Migrated tables keep their source labels."""
        if not set(LEGACY_LINEAGE_COLUMNS) <= set(df.columns):
            df = with_normalized_source(
                df, source_from_path(lit(self._root.name)), self.extra_sources
            )
        return conform(df, self.schema, extra_columns)

    def _settle_layout(self) -> None:
        """Ensure all rows at the path are in delivery partitions, then record the layout in the ledger."""
        recover_replacement(self._root)
        if self._root.is_folder() and self._record("layout").exists():
            return
        if (existing := self._table_to_adopt()) is not None:
            if "session_id" not in existing.columns:
                raise InputError(
                    f"{self.path} holds another kind of table; choose another path."
                )
            replace_table(
                self._as_delivery(self._adopted(existing), ADOPTED),
                self.path,
                partition_by=PARTITION_COLUMNS,
            )
        self._open_ledger()

    def _table_to_adopt(self) -> DataFrame | None:
        """Return all rows at the path, or None if there is no data outside delivery partitions."""
        root = self._root
        if not has_delivery_partitions(root):
            return self._read_unadopted() if root.any_data_file() else None
        if not (unmanaged_globs := list(filter(root.holds, _UNMANAGED_FILE_GLOBS))):
            return None
        reader = self.spark.read.option("basePath", self.path)
        dfs = (
            reader.parquet(f"{root.pattern}/{pattern}")
            for pattern in (*unmanaged_globs, _DELIVERY_GLOB)
        )
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)

    def _open_ledger(self) -> None:
        self._record("layout").write_text("/".join(PARTITION_COLUMNS))

    def _as_delivery(self, df: DataFrame, delivery: str) -> DataFrame:
        fields = (col(field.name).cast(field.dataType) for field in self.schema)
        return df.select(*fields, lit(delivery).alias("delivery"))

    @property
    def _root(self) -> Location:
        return Location(self.spark, self.path)

    def _record(self, *name_parts: str) -> Location:
        return self._root / LEDGER_NAME / quote("-".join(name_parts), safe="")

    def _no_rows(self) -> DataFrame:
        return create_small_dataframe(self.spark, [], self.schema)

    def _create_absent(self) -> None:
        for source in SOURCES:
            partition_dir = self._root / f"data_source={source}"
            if not partition_dir.exists():
                self._no_rows().drop("data_source").write.parquet(
                    (partition_dir / "delivery=created").path
                )
