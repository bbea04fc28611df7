"""Tests that every query with reference SQL matches the result of running that SQL in DuckDB."""

from importlib import import_module

import pytest

from tests.compare import assert_matches_sql

AREAS = (
    "cleaning",
    "features",
    "exploration",
    "sessions",
    "events",
    "exports",
    "experiment",
    "streams",
)


def _load_reference_queries() -> dict:
    reference_queries = {}
    for area in AREAS:
        query_module = import_module(f"splitframe.queries.{area}")
        for name, sql in vars(import_module(f"splitframe.queries.{area}_sql")).items():
            query = getattr(query_module, name.lower(), None)
            if name.isupper() and callable(query):
                reference_queries[name.lower()] = (query, sql)
    return reference_queries


REFERENCE_QUERIES = _load_reference_queries()
SIZE_DEPENDENT_QUERIES = (
    "boxplot_stats",
    "carry_session_context",
    "category_counts",
    "label_encode",
    "number_events",
    "numeric_summary",
    "tab_transitions",
    "write_session_log",
)


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_query_matches_reference_sql(spark, data_dir, name):
    query, sql = REFERENCE_QUERIES[name]
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_table_plan_matches_reference_sql(spark, data_dir, as_if_huge, name):
    query, sql = REFERENCE_QUERIES[name]
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
