"""The preparation job: load a table, clean it, add features and export it."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from splitframe.operators.profiling import dataset_overview
from splitframe.plans.cleaning import CleaningResult, CleaningOptions, clean
from splitframe.plans.recipe import Engineered, Step, apply_recipe
from splitframe.sources.csv_tables import write_csv
from splitframe.sources.tables import read_table


@dataclass(frozen=True)
class PreparationResult:
    """The cleaning and feature engineering results of a preparation run."""

    cleaned: CleaningResult
    engineered: Engineered

    def overview(self) -> DataFrame:
        """Return row, column and missing-value counts before and after cleaning, labelled by ``stage``."""
        before, after = (
            dataset_overview(df, self.cleaned.position).select(
                lit(stage).alias("stage"), "*"
            )
            for stage, df in (
                ("before", self.cleaned.source),
                ("after", self.cleaned.data),
            )
        )
        return before.union(after)

    def report(self) -> dict[str, object]:
        counts_by_stage = {
            row.stage: {
                "rows": row.n_rows,
                "columns": row.n_columns,
                "missing": row.n_missing,
            }
            for row in self.overview().collect()
        }
        return {
            **counts_by_stage,
            "cleaning": self.cleaned.log(),
            "added_columns": self.engineered.features,
        }


def prepare_dataset(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    options: CleaningOptions = CleaningOptions(),
    features: Sequence[Step] = (),
    position: str | None = None,
) -> PreparationResult:
    """Clean a table, add features and overwrite ``output_path`` with the result as CSV.

    Invalid options and features are rejected before anything is written.
    """
    cleaned = clean(read_table(spark, input_path, position), options, position)
    engineered = apply_recipe(cleaned.data, features)
    write_csv(engineered.data, output_path)
    return PreparationResult(cleaned, engineered)
