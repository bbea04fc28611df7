"""Loading job: read a large table with schema inference, preserve its row order and profile it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from splitframe.functions.names import deduplicate_names
from splitframe.operators.filters import preview
from splitframe.operators.profiling import dataset_overview
from splitframe.sources.tables import read_table

_POSITION_COLUMN = "__file_position"
_PREVIEW_ROWS = 10


@dataclass(frozen=True)
class LoadedTable:
    """A typed table that tracks each row's position in the source files."""

    rows: DataFrame

    def numbered(self, row_number_col: str = "row_no") -> DataFrame:
        """Return the table with 1-based row numbers that run across all files in file name order."""
        return self.rows.withColumn(row_number_col, col(_POSITION_COLUMN)).drop(
            _POSITION_COLUMN
        )

    def report(self) -> dict[str, object]:
        """Return the row, column and missing value counts, the column types, and the first ten rows."""
        renamed_df = self.rows.toDF(*deduplicate_names(self.rows.columns))
        head_df = renamed_df.filter(col(_POSITION_COLUMN) <= _PREVIEW_ROWS)
        first_rows = (
            preview(head_df, _POSITION_COLUMN, _PREVIEW_ROWS)
            .drop(_POSITION_COLUMN)
            .collect()
        )
        stats = dataset_overview(renamed_df, _POSITION_COLUMN).first().asDict()
        return stats | {
            "types": self.rows.drop(_POSITION_COLUMN).dtypes,
            "preview": [list(row) for row in first_rows],
        }


def load_table(spark: SparkSession, path: str) -> LoadedTable:
    """Load a file or directory of same-format files by extension. An invalid file raises an error naming it."""
    return LoadedTable(read_table(spark, path, _POSITION_COLUMN))
