"""Save and load whitening models and language identifiers as small Parquet tables on any Spark-supported file system.

Vectors are only comparable if they go through the same transform, and later batches of a crawl are often
unlabelled. A model is therefore fitted once, saved, and loaded by the jobs that apply it. Its size depends on the
dimension or the number of languages, not on the corpus size. Saving fails if the path already exists.
"""

from collections.abc import Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from splitframe.errors import InputError
from splitframe.functions.columns import require_columns
from splitframe.llm.language_id import Family, LanguageIdentifier
from splitframe.llm.linear_svm import NUM_FEATURES
from splitframe.llm.whitening import Moments, Whitening
from splitframe.sources.storage import Location

# One row per dimension. The first rows also hold one component each, with its variance.
_WHITENING_SCHEMA = pa.schema(
    {
        "n": pa.int64(),
        "total": pa.float64(),
        "covariances": pa.list_(pa.float64()),
        "variance": pa.float64(),
        "component": pa.list_(pa.float64()),
    }
)
# One row per SVM. Each family's first row is its one-vs-rest classifier, followed by its one-vs-one classifiers.
_IDENTIFIER_SCHEMA = pa.schema(
    {
        "family": pa.string(),
        "languages": pa.list_(pa.string()),
        "weights": pa.list_(pa.float32()),
    }
)


def _save(
    spark: SparkSession, path: str, rows: Sequence[dict], schema: pa.Schema
) -> None:
    if Location(spark, path).exists():
        raise InputError(f"{path} exists already; choose another path.")
    table = pa.Table.from_pylist(rows, schema).append_column(
        "row_no", pa.array(np.arange(len(rows)))
    )
    spark.createDataFrame(table).write.parquet(path)


def _load(spark: SparkSession, path: str, schema: pa.Schema) -> pa.Table:
    df = spark.read.parquet(Location(spark, path).require().path)
    require_columns(df, ["row_no", *schema.names])
    return df.toArrow().sort_by("row_no")


def _to_matrix(list_column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a list column to a matrix with one row per non-null list."""
    return (
        list_column.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(list_column) - list_column.null_count, width)
    )


def save_whitening(spark: SparkSession, whitening: Whitening, path: str) -> None:
    """Save a whitening model and the moments it was fitted on to a new directory."""
    moments = whitening.moments
    dimension_stats = zip(moments.totals, moments.covariance)
    rows = [
        {"n": moments.n, "total": total, "covariances": covariances}
        for total, covariances in dimension_stats
    ]
    for row, variance, component in zip(
        rows, whitening.variances, whitening.components
    ):
        row.update(variance=variance, component=component)
    _save(spark, path, rows, _WHITENING_SCHEMA)


def load_whitening(spark: SparkSession, path: str) -> Whitening:
    """Load a whitening model losslessly. Raise ``InputError`` if the path or any required column is missing."""
    table = _load(spark, path, _WHITENING_SCHEMA)
    n = max(table["n"].to_pylist(), default=0)
    dimension = len(table)
    moments = Moments(
        n, table["total"].to_numpy(), _to_matrix(table["covariances"], dimension)
    )
    return Whitening(
        moments,
        table["variance"].drop_null().to_numpy(),
        _to_matrix(table["component"], dimension),
    )


def save_language_identifier(
    spark: SparkSession, identifier: LanguageIdentifier, path: str
) -> None:
    """Save a language identifier to a new directory, even if it has no languages."""
    rows = [
        {"family": family.name, "languages": family.languages, "weights": weights}
        for family, one_vs_rest in zip(identifier.families, identifier.against_rest)
        for weights in (one_vs_rest, *family.duels)
    ]
    _save(spark, path, rows, _IDENTIFIER_SCHEMA)


def load_language_identifier(spark: SparkSession, path: str) -> LanguageIdentifier:
    """Load a language identifier losslessly. Raise ``InputError`` if the path or any required column is missing."""
    table = _load(spark, path, _IDENTIFIER_SCHEMA)
    family_names = table["family"].to_pylist()
    weights = _to_matrix(table["weights"], NUM_FEATURES)
    families, one_vs_rest_rows = [], []
    for name, (first_row, *one_vs_one_rows) in groupby(
        range(len(table)), lambda row: family_names[row]
    ):
        families.append(
            Family(
                name, table["languages"][first_row].as_py(), weights[one_vs_one_rows]
            )
        )
        one_vs_rest_rows.append(first_row)
    return LanguageIdentifier(families, weights[one_vs_rest_rows])
