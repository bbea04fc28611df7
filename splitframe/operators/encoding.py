"""Label and one-hot encoding of categorical columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    lit,
    lower,
    sequence,
    when,
)

from splitframe.distributed.checkpoints import materialize
from splitframe.distributed.ranks import with_rank
from splitframe.distributed.skew import lookup_join
from splitframe.functions.columns import column, require_columns
from splitframe.functions.names import DUPLICATE_SEPARATOR, base_name, base_name_of

CODE_SUFFIX = "_encoded"


def build_codebooks(df: DataFrame, columns: Sequence[str]) -> dict[str, DataFrame]:
    """Build a lookup table for each column, mapping its distinct non-null values to integer codes.

    All columns share one scan and one distributed sort. They are stacked into separate value columns,
    with only one populated per row, so that each keeps its data type and therefore its sort order.
    """
    require_columns(df, columns)
    if not columns:
        return {}
    value_cols = [f"value_{index}" for index in range(len(columns))]
    predicates = [col("column_index") == index for index in range(len(columns))]
    exploded_df = df.select(
        explode(lit(list(range(len(columns))))).alias("column_index"),
        *(
            column(name).alias(value_col)
            for name, value_col in zip(columns, value_cols)
        ),
    )
    stacked_df = exploded_df.withColumns(
        {
            value_col: when(predicate, col(value_col))
            for value_col, predicate in zip(value_cols, predicates)
        }
    )
    codes_df = with_rank(
        stacked_df.dropna(how="all", subset=value_cols).distinct(),
        ["column_index"],
        value_cols,
        "code",
    )
    return {
        name: codes_df.filter(predicate)
        .select(value_col, "code")
        .toDF(name, name + CODE_SUFFIX)
        for name, value_col, predicate in zip(columns, value_cols, predicates)
    }


def label_encode(
    df: DataFrame, columns: Sequence[str], levels_df: DataFrame | None = None
) -> DataFrame:
    """Add ``<column>_encoded``, the value's 1-based rank among the sorted distinct values.

    Strings sort by code point and nulls stay null. To avoid an extra scan of ``df``, pass
    ``levels_df``, a smaller table with the same distinct values in these columns.
    """
    encoded_df = df
    for name, codebook_df in build_codebooks(
        df if levels_df is None else levels_df, columns
    ).items():
        encoded_df = lookup_join(
            encoded_df.drop(name + CODE_SUFFIX), codebook_df, [name], like=df
        )
    return encoded_df


def one_hot_cells(df: DataFrame, key: str, name: str) -> DataFrame:
    """One-hot encode a column of any cardinality in long format, with one row per ``key`` and level.

    ``level_no`` is the level's 1-based index in code point order, ``column_name`` is the name ``OneHot`` would give
    its column, and ``flag`` is 1 where the row's value equals ``level_value``. Nulls encode as all zeros.
    """
    values_df = df.select(
        column(key).alias("key"), column(name).cast("string").alias("value")
    )
    codebook_df = build_codebooks(values_df, ["value"])["value"].toDF(
        "level_value", "level_no"
    )
    sanitized_df = codebook_df.withColumn(
        "base", base_name_of(col("level_value"))
    ).withColumn("folded", lower("base"))
    first_levels_df = materialize(
        sanitized_df.groupBy("folded").agg(F.min("level_no").alias("first_no"))
    )
    duplicate_suffix = when(col("level_no") > col("first_no"), col("level_no"))
    column_name = concat(
        lit(f"{base_name(name)}_"),
        concat_ws(DUPLICATE_SEPARATOR, "base", duplicate_suffix),
    ).alias("column_name")
    joined_df = lookup_join(sanitized_df, first_levels_df, ["folded"])
    levels_df = materialize(
        joined_df.select(col("level_no").cast("int"), "level_value", column_name)
    )

    n_levels = levels_df.count()
    exploded_df = values_df.withColumn(
        "level_no", explode(F.slice(sequence(lit(0), lit(n_levels)), 2, n_levels))
    )
    flag = col("value").eqNullSafe(col("level_value")).cast("int").alias("flag")
    return lookup_join(exploded_df, levels_df, ["level_no"], "inner").select(
        col("key").alias(key), *levels_df.columns, flag
    )
