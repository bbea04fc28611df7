"""Cleaning pipeline: optional steps run in a fixed order, each fitted on the previous step's output."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from splitframe.distributed.checkpoints import materialize_as_parquet
from splitframe.distributed.number_summaries import NumberSummary, summarize_numbers
from splitframe.errors import require_choice
from splitframe.functions.columns import (
    data_columns,
    numeric_columns,
    require_columns,
    text_columns,
)
from splitframe.operators import missing, outliers, scaling, tidy
from splitframe.operators.date_columns import convert_dates, find_date_columns
from splitframe.operators.encoding import label_encode
from splitframe.session import create_small_dataframe

_QUARTILES = (0.25, 0.75)
_ROW_REMOVING_STEPS = {
    "remove_duplicates",
    "drop_missing_numeric",
    "drop_missing_categorical",
    "remove_outliers",
}

NO_STEPS_MESSAGE = "No cleaning step is enabled."


@dataclass(frozen=True)
class CleaningOptions:
    """Configuration for the cleaning steps, listed in execution order.

    ``numeric_missing`` is drop, median, mean or zero; ``categorical_missing`` is drop, mode or label;
    ``scaling`` is zscore or minmax; ``outliers`` is cap or remove. Columns may be specified by
    their original or standardized names.
    """

    standardize_names: bool = True
    trim_whitespace: bool = True
    coerce_dates: bool = False
    remove_duplicates: bool = False
    numeric_missing: str | None = None
    categorical_missing: str | None = None
    scaling: str | None = None
    scaling_columns: Sequence[str] = ()
    outliers: str | None = None
    outlier_columns: Sequence[str] = ()
    encoding_columns: Sequence[str] = ()

    def __post_init__(self) -> None:
        choices = {
            "numeric_missing": ("drop", *missing.NUMERIC_FILLS),
            "categorical_missing": ("drop", *missing.TEXT_FILLS),
            "scaling": scaling.METHODS,
            "outliers": ("cap", "remove"),
        }
        for option, allowed in choices.items():
            require_choice(f"{option} option", getattr(self, option), (None, *allowed))


@dataclass(frozen=True)
class AppliedStep:
    """An applied cleaning step, with its output and the columns it converted or was configured with."""

    name: str
    result: DataFrame
    columns: Sequence[str] | None = None


@dataclass(frozen=True)
class CleaningResult:
    """Result of a cleaning run. Row counts are computed lazily, when the audit or log is requested."""

    source: DataFrame
    steps: Sequence[AppliedStep]
    position: str | None

    @property
    def data(self) -> DataFrame:
        return self.steps[-1].result if self.steps else self.source

    def audit(self) -> DataFrame:
        """Return one row per applied step with its removed and remaining row counts and its columns."""
        return create_small_dataframe(
            self.source.sparkSession,
            self._audit_rows,
            "step_no int, step string, rows_removed bigint, rows_left bigint, column_names string",
        )

    def log(self) -> list[str]:
        """Return one log line per applied step, or just ``NO_STEPS_MESSAGE`` if no step ran."""
        lines = [
            f"{step}{f' ({col_names})' if col_names else ''}: {n_removed} rows removed, {n_remaining} left"
            for _, step, n_removed, n_remaining, col_names in self._audit_rows
        ]
        return lines or [NO_STEPS_MESSAGE]

    @cached_property
    def _audit_rows(self) -> list[tuple]:
        numbered_steps = list(enumerate(self.steps, start=1))
        step_dfs = {0: self.source} | {
            i: s.result for i, s in numbered_steps if s.name in _ROW_REMOVING_STEPS
        }
        count_dfs = (df.agg(lit(i), count("*")) for i, df in step_dfs.items())
        row_counts = dict(reduce(DataFrame.union, count_dfs).collect())
        rows = []
        for i, step in numbered_steps:
            n_remaining = row_counts.setdefault(i, row_counts[i - 1])
            col_names = None if step.columns is None else ", ".join(step.columns)
            rows.append(
                (i, step.name, row_counts[i - 1] - n_remaining, n_remaining, col_names)
            )
        return rows


def _impute_and_summarize(
    df: DataFrame,
    method: str,
    columns: Sequence[str],
    quantiles: dict[str, Sequence[float]],
) -> tuple[DataFrame, dict[str, NumberSummary]]:
    """Impute numeric nulls, reusing the same scans to summarize the imputed columns listed in ``quantiles``."""
    quantiles = {
        name: probabilities
        for name, probabilities in quantiles.items()
        if name in columns
    }
    if method == "zero" or not quantiles:
        return missing.impute_numeric(df, method, columns), {}
    summaries = summarize_numbers(
        df, dict.fromkeys(columns, [0.5] if method == "median" else []), quantiles
    )
    fill_values = {
        name: (s.quantile(0.5) if method == "median" else s.mean) or 0.0
        for name, s in summaries.items()
    }
    return missing.fill_numbers(df, fill_values), {
        name: summaries[name].filled(fill_values[name]) for name in quantiles
    }


def clean(
    df: DataFrame,
    options: CleaningOptions = CleaningOptions(),
    position: str | None = None,
) -> CleaningResult:
    """Run the enabled cleaning steps on any DataFrame, selecting columns by type. NaN is converted to null.

    ``position`` names the column holding each row's position in its source file; it is excluded from cleaning.
    Fitted statistics are embedded in the query plan as literals. Steps share scans unless rows are removed between
    them: two scans for numeric imputation, scaling and outlier fences, and one for mode imputation and label encoding.
    """
    steps: list[AppliedStep] = []

    def record_step(
        name: str, result: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        steps.append(AppliedStep(name, result, columns))
        return result

    source = tidy.nullify_nans(
        tidy.standardize_names(df) if options.standardize_names else df
    )
    name_mapping = dict(zip(df.columns, source.columns)) | {
        name: name for name in source.columns
    }

    def resolve_columns(requested: Sequence[str]) -> list[str]:
        names = [name_mapping.get(name, name) for name in requested]
        require_columns(source, names)
        return [name for name in source.columns if name in names]

    position = position and resolve_columns([position])[0]
    scaling_cols, outlier_cols, encoding_cols = map(
        resolve_columns,
        (options.scaling_columns, options.outlier_columns, options.encoding_columns),
    )

    df = (
        record_step("standardize_names", source)
        if options.standardize_names
        else source
    )
    if options.trim_whitespace:
        df = record_step("trim_whitespace", tidy.trim_whitespace(df))
    if options.coerce_dates:
        date_cols = find_date_columns(df)
        df = record_step("coerce_dates", convert_dates(df, date_cols), date_cols)
    if options.remove_duplicates:
        # This is the only step that shuffles full rows, so materialize its output for later fits to reuse.
        df = record_step(
            "remove_duplicates",
            materialize_as_parquet(tidy.drop_duplicate_rows(df, position)),
        )

    data_cols = data_columns(df, position)
    numeric_scaling_cols = numeric_columns(df, scaling_cols) if options.scaling else []
    numeric_outlier_cols = numeric_columns(df, outlier_cols) if options.outliers else []
    quantiles = dict.fromkeys(numeric_scaling_cols, ()) | dict.fromkeys(
        numeric_outlier_cols, _QUARTILES
    )
    summaries, scalers, levels = {}, {}, None

    if options.numeric_missing == "drop":
        df = record_step(
            "drop_missing_numeric", missing.drop_missing_numeric(df, data_cols)
        )
    elif options.numeric_missing:
        to_precompute = {} if options.categorical_missing == "drop" else quantiles
        imputed, summaries = _impute_and_summarize(
            df, options.numeric_missing, numeric_columns(df, data_cols), to_precompute
        )
        df = record_step("impute_numeric", imputed)

    text_cols = text_columns(df, data_cols)
    can_share_mode_scan = (
        encoding_cols
        and set(encoding_cols) <= set(text_cols)
        and options.outliers != "remove"
    )
    if options.categorical_missing == "drop":
        df = record_step(
            "drop_missing_categorical", missing.drop_missing_categorical(df, data_cols)
        )
    elif options.categorical_missing == "mode" and can_share_mode_scan:
        modes, levels = missing.modes_and_levels(df, text_cols, encoding_cols)
        df = record_step("impute_categorical", missing.fill_texts(df, modes))
    elif options.categorical_missing:
        df = record_step(
            "impute_categorical",
            missing.impute_categorical(df, options.categorical_missing, data_cols),
        )

    summaries |= summarize_numbers(
        df, {name: quantiles[name] for name in quantiles if name not in summaries}, {}
    )
    if options.scaling and scaling_cols:
        scalers = {
            name: scaling.METHODS[options.scaling](summaries[name])
            for name in numeric_scaling_cols
        }
        df = record_step(
            f"scale_{options.scaling}", scaling.rescale(df, scalers), scaling_cols
        )

    def compute_fences(name: str) -> outliers.Fences:
        scaler = scalers.get(name, scaling.UNSCALED)
        return outliers.Fences.from_quartiles(
            *(scaler.quantile(summaries[name], q) for q in _QUARTILES)
        )

    fences = {name: compute_fences(name) for name in numeric_outlier_cols}
    if options.outliers == "cap" and outlier_cols:
        df = record_step(
            "cap_outliers", outliers.clamp_to_fences(df, fences), outlier_cols
        )
    elif options.outliers and outlier_cols:
        df = record_step(
            "remove_outliers", df.filter(outliers.within_fences(fences)), outlier_cols
        )
    if encoding_cols:
        record_step(
            "label_encode", label_encode(df, encoding_cols, levels), encoding_cols
        )
    return CleaningResult(source, steps, position)
