"""Replace numeric columns with their scaled values. Non-numeric columns are ignored."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from splitframe.distributed.number_summaries import NumberSummary, summarize_numbers
from splitframe.functions.columns import numeric_columns
from splitframe.functions.numbers import number


@dataclass(frozen=True)
class Scale:
    """The transform ``(x - origin) / unit``. Without a finite, non-zero unit every row gets ``fallback``."""

    origin: float | None
    unit: float
    fallback: float | None = None

    @classmethod
    def zscore(cls, summary: NumberSummary) -> "Scale":
        return cls(summary.mean, summary.deviation)

    @classmethod
    def minmax(cls, summary: NumberSummary) -> "Scale":
        return cls(summary.low, summary.span, 0.0)

    @property
    def has_unit(self) -> bool:
        return self.origin is not None and 0 < self.unit < math.inf

    def of(self, name: str) -> Column:
        return (
            (number(name) - self.origin) / self.unit
            if self.has_unit
            else lit(self.fallback).cast("double")
        )

    def quantile(self, summary: NumberSummary, probability: float) -> float | None:
        """Compute a quantile of the scaled column from its unscaled summary."""
        if not self.has_unit:
            return self.fallback
        scaled_by_rank = {
            rank: (value - self.origin) / self.unit
            for rank, value in summary.ranked.items()
        }
        return replace(summary, ranked=scaled_by_rank).quantile(probability)


UNSCALED = Scale(0.0, 1.0)
METHODS = {"zscore": Scale.zscore, "minmax": Scale.minmax}


def rescale(df: DataFrame, scales: Mapping[str, Scale]) -> DataFrame:
    """Apply each transform in ``scales`` to its column."""
    return df.withColumns({name: scale.of(name) for name, scale in scales.items()})


def _fit_and_rescale(df: DataFrame, columns: Sequence[str], method: str) -> DataFrame:
    summaries = summarize_numbers(
        df, dict.fromkeys(numeric_columns(df, columns), ()), {}
    )
    return rescale(
        df, {name: METHODS[method](summary) for name, summary in summaries.items()}
    )


def scale_zscore(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Standardise columns to mean 0 and sample standard deviation 1. Zero-variance columns become null."""
    return _fit_and_rescale(df, columns, "zscore")


def scale_minmax(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale columns to [0, 1]. If the range is zero or not finite, all values become 0, including nulls."""
    return _fit_and_rescale(df, columns, "minmax")
