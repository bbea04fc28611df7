"""Parallel record parsing for delimited files of any size, including multiline quoted cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    is_valid_utf8,
    isnotnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from splitframe.distributed.checkpoints import materialize_as_parquet
from splitframe.functions.columns import with_columns_evaluated_once
from splitframe.sources.cell_types import type_mismatch_mask
from splitframe.sources.delimited import ends_in_open_quote, split_cells
from splitframe.sources.file_sets import FilePredicate, read_text_chunks
from splitframe.sources.positions import with_record_numbers
from splitframe.sources.splitting import Grammar, split_records
from splitframe.sources.storage import Location


def _has_unclosed_quote(line: Column, separator: str) -> Column:
    return line.contains('"') & ends_in_open_quote(line, separator)


def _build_csv_grammar(separator: str) -> Grammar:
    def get_state_transition(line: Column) -> list[Column]:
        quote_stays_open = ~line.contains('"') | ends_in_open_quote(
            concat(lit('"'), line), separator
        )
        return [_has_unclosed_quote(line, separator), quote_stays_open, lit(0), lit(0)]

    return Grammar("\n", get_state_transition, is_finished=col("quoted") == 0)


def read_records(
    location: Location, separator: str, file_filter: FilePredicate | None = None
) -> DataFrame:
    """Return each non-empty record's ``cells`` and any parse error (``fault``), numbered by ``with_record_numbers``.

    The cells are materialized once. Unless a quoted cell spans lines, there is no shuffle and data stays in the JVM.
    """
    text = col("text")
    is_blank = col("text").isin("", "\r")

    def parse_records(records_df: DataFrame) -> DataFrame:
        error = when(text.isNull(), "unclosed quote").when(
            ~is_valid_utf8(text), "not UTF-8"
        )
        line = when(
            text.endswith("\r") & error.isNull(), left(text, length(text) - 1)
        ).otherwise(text)
        validated_df = with_columns_evaluated_once(records_df, line=line, fault=error)
        return validated_df.withColumn(
            "cells", split_cells(col("line"), separator)
        ).drop("text", "line")

    lines_df = read_text_chunks(location, file_filter)
    if lines_df.filter(_has_unclosed_quote(text, separator)).isEmpty():
        non_blank_df = (
            lines_df.drop("size")
            .filter(~is_blank)
            .withColumn("row_no", monotonically_increasing_id())
        )
        return with_record_numbers(materialize_as_parquet(parse_records(non_blank_df)))
    return with_record_numbers(
        split_records(lines_df, _build_csv_grammar(separator), is_blank, parse_records)
    )


def summarize_csv_files(records_df: DataFrame, infer_types: bool = False) -> DataFrame:
    """Compute the ``header``, per-column type mismatch masks (``misfits``) and any ``fault`` per ``file`` in one scan."""
    is_header = col("row_no") == 1
    cell = col("cell")
    cells_df = records_df.select(
        "file", "row_no", "fault", posexplode_outer("cells").alias("offset", "cell")
    )
    mismatch_mask = bit_or(
        when(~is_header & infer_types, type_mismatch_mask(cell)).otherwise(0)
    ).alias("misfits")
    # Header names and errors are rare enough to use as grouping keys, so the large aggregation is purely numeric.
    partial_agg_df = cells_df.groupBy(
        "file", "offset", "fault", when(is_header, cell).alias("name")
    ).agg(mismatch_mask)
    columns_df = partial_agg_df.groupBy("file", "offset").agg(
        F.min("fault").alias("fault"),
        F.min("name").alias("name"),
        bit_or("misfits").alias("misfits"),
    )
    header_fields = sort_array(
        collect_list(when(isnotnull("name"), struct("offset", "name", "misfits")))
    )
    error = coalesce(
        F.min("fault"), when(count("name") < count("*"), "more cells than headers")
    )
    aggregates = {
        "header": header_fields["name"],
        "misfits": header_fields["misfits"],
        "fault": error,
    }
    return columns_df.groupBy("file").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
