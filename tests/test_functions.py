"""Tests for column expressions, focusing on edge cases."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, transform

from splitframe.functions import (
    dates,
    distributions,
    draws,
    labels,
    names,
    numbers,
    text,
    urls,
)
from tests.compare import values


@pytest.fixture
def check(table):
    """Return a helper that asserts an expression maps each key of ``cases`` to its value."""

    def assert_cases(expression, cases, data_type="string"):
        results = values(table(f"x {data_type}", cases), expression(col("x")))
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_trim_preserves_unicode_whitespace(check):
    check(
        text.trimmed, {" \t\r\na b\n": "a b", "\xa0a ": "\xa0a", " \n": "", None: None}
    )


def test_parses_boolean_flags(check):
    check(
        text.to_flag,
        {
            " Yes ": True,
            "1": True,
            "TRUE\r\n": True,
            "t": False,
            "10": False,
            None: False,
        },
    )
    check(
        text.to_optional_flag,
        {"yes": True, " No": False, "0": False, "?": None, "": None, None: None},
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_number_parsing_accepts_only_finite_decimals(check, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    check(numbers.to_number, {" 1.2e2 ": 120.0, "-.5": -0.5, "+3.": 3.0})
    check(
        numbers.to_number,
        dict.fromkeys(
            ["3d", "9,75", "Inf", "NaN", "1e999", "0x10", "", ".", "1\n", None]
        ),
    )
    check(numbers.to_count, {2.9: 2, -2.9: -2, 1e30: None}, "double")


def test_boundary_value_falls_in_lower_bin(check):
    cases = {-1.0: 1, 0.1: 1, 0.2: 2, 0.1 + 0.2: 4, 0.3: 3, None: None}
    check(lambda x: numbers.bin_number(x, [0.1, 0.2, 0.3]), cases, "double")


def test_parse_date_uses_first_matching_format(check):
    jan_5_variants = [
        "2024-1-5",
        "2024/01/05",
        "01-05-2024",
        "5-JAN-2024",
        "05-january-2024",
        "Jan 5, 2024",
    ]
    check(
        dates.parse_date,
        dict.fromkeys(
            [*jan_5_variants, " \t2024-01-05 10:30\n", "1/5/2024\xa0"], date(2024, 1, 5)
        ),
    )
    check(
        dates.parse_date,
        {
            "02/03/2024": date(2024, 2, 3),
            "13/02/2024": date(2024, 2, 13),
            "29/02/2024": date(2024, 2, 29),
            "May 31, 0999": date(999, 5, 31),
            "10-Oct-1582": date(1582, 10, 10),
        },
    )


def test_parse_date_returns_null_for_invalid_input(check):
    out_of_range = [
        "2023-02-29",
        "31/04/2024",
        "30-Feb-2024",
        "29-Feb-1500",
        "0000-01-01",
        "13-02-2024",
    ]
    malformed = [
        "2024-01-055",
        "2024-01-45",
        "1/2/20245",
        "Sept 5, 2024",
        "\xa02024-01-05",
        "20240105",
        "",
        None,
    ]
    check(dates.parse_date, dict.fromkeys(out_of_range + malformed))


def test_timestamp_functions_ignore_session_time_zone_dst(check):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 7, 250_000)
    check(
        dates.whole_seconds,
        {dst_gap_time: datetime(2025, 3, 9, 2, 30, 7)},
        "timestamp_ntz",
    )
    check(dates.compact_time, {dst_gap_time: "20250309023007"}, "timestamp_ntz")
    noon = lit("2025-03-09 12:00:00").cast("timestamp_ntz")
    check(
        lambda x: dates.seconds_between(x, noon),
        {datetime(2025, 3, 9): Decimal(43_200)},
        "timestamp_ntz",
    )


def test_log_timestamp_parsing_is_strict(check):
    check(dates.parse_log_time, {"2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30)})
    invalid_timestamps = [
        "2025-02-30 01:00:00",
        "2025-01-01 24:00:00",
        "2025-1-1 01:00:00",
        "2025-01-01",
        "",
    ]
    check(dates.parse_log_time, dict.fromkeys(invalid_timestamps))


def test_header_sanitization_matches_in_python_and_spark(table):
    headers = [
        " Net  Sales ",
        "net.sales",
        "Net_Sales__2",
        "2024 total",
        "%",
        "",
        "Größe",
    ]
    expected = [
        "Net_Sales",
        "net_sales__2",
        "Net_Sales_2",
        "X2024_total",
        "X",
        "X__6",
        "Gr_e",
    ]
    assert names.sanitize_headers(headers) == expected
    sanitize_expr = names.deduplicate_name_array(transform("x", names.base_name_of))
    assert values(table("x array<string>", [headers]), sanitize_expr) == [expected]


def test_normalizes_and_matches_event_names(check):
    cases = {
        "First Key-Action!": "first_key_action",
        "404 page": "event_404_page",
        "x" * 50: "x" * 40,
    }
    check(
        labels.normalize_event_name,
        {**cases, "!!": labels.DEFAULT_EVENT_NAME, None: labels.DEFAULT_EVENT_NAME},
    )
    spellings = {
        "__Task é completed\n": True,
        "taskcompleted": False,
        "task_completed_2": False,
        None: False,
    }
    check(lambda x: labels.matches_event_name(x, "task_completed"), spellings)


def test_builds_page_paths(check):
    cases = {
        "Feature Engineering": "/variant-b/feature-engineering",
        "???": "/variant-b/guide",
    }
    check(
        lambda x: labels.page_path(lit("B"), x),
        {**cases, "z" * 70: "/variant-b/" + "z" * 60},
    )


def test_normalizes_and_infers_data_sources(check):
    check(
        labels.normalize_data_source,
        {" REAL ": "real_user", "real_imputed_users": "simulated", None: "simulated"},
    )
    check(
        lambda x: labels.normalize_data_source(x, "real_user"),
        {"": "real_user", " ": "simulated"},
    )
    check(
        lambda x: labels.normalize_data_source(x, keep=["panel"]),
        {"panel": "panel", "other": "simulated"},
    )
    check(
        labels.source_from_path,
        {"a/log_REAL.csv": "real_user", "real/log.csv": "simulated"},
    )


def test_formats_and_parses_durations(check):
    formatted = {4.5: "4.5", 100.0: "100", 0.0: "0", 12_345_678.25: "12345678.25"}
    check(
        labels.duration_value,
        {k: f"duration_seconds={v}" for k, v in formatted.items()},
        "double",
    )
    check(
        labels.extract_duration,
        {"duration_seconds= 4.5 ": 4.5, "7": 7.0, "x duration_seconds=1": None},
    )


def test_extracts_query_parameters(check):
    cases = {
        "?k=a&k=b": "a",
        "&&k=open+day&": "open day",
        "?%6B=%E8%A9%A6%25": "試%",
        "?k=a=b": "a",
        "?k": "",
        "?k=100%+sure%20": "100% sure%20",
        "?k=%+1": "% 1",
        "?k=%FF%41": "%FF%41",
        "?K=a&old_k=a&next=%3Fk%3Da": None,
        "??k=a": None,
        None: None,
    }
    check(lambda x: urls.query_param(x, "k"), cases)


def test_random_tokens_are_unique_and_seed_dependent(spark):
    ids = spark.range(-5_000, 45_000).union(spark.range(2**63 - 10, 2**63 - 1))
    tokens = ids.select(
        *(draws.random_token(seed, col("id")).alias(f"t{seed}") for seed in (1, 2))
    )
    assert tokens.select("t1").distinct().count() == ids.count()
    assert tokens.filter(
        ~col("t1").rlike("^[0-9A-Za-z]{10}$") | (col("t1") == col("t2"))
    ).isEmpty()


def test_p_values_match_closed_form_solutions(table):
    points = [0.0, 1e-6, 0.3, 1.96, 5.0, 12.0]
    df, x = table("x double", points), col("x")
    expected_normal = [math.erfc(p / math.sqrt(2)) for p in points]
    assert values(df, distributions.chi_square_p_value(x * x)) == pytest.approx(
        expected_normal, rel=1e-10, abs=0
    )
    assert values(df, distributions.t_p_value(x, lit(1e15))) == pytest.approx(
        expected_normal, rel=1e-9, abs=0
    )
    expected_cauchy = [1 - 2 / math.pi * math.atan(p) for p in points]
    assert values(df, distributions.t_p_value(x, lit(1.0))) == pytest.approx(
        expected_cauchy, rel=1e-10
    )
    expected_two_dof = [1 - p / math.sqrt(2 + p * p) for p in points]
    assert values(df, distributions.t_p_value(x, lit(2.0))) == pytest.approx(
        expected_two_dof, rel=1e-10
    )


def test_critical_values_match_published_tables(table):
    degrees_of_freedom = table("x double", [1.0, 2.0, 30.0, 1e12, None])
    critical_values = values(
        degrees_of_freedom, distributions.t_critical_value(0.95, col("x"))
    )
    assert critical_values[:4] == pytest.approx(
        [12.706204736, 4.302652730, 2.042272456, 1.959963985], rel=1e-9
    )
    assert critical_values[4] is None
