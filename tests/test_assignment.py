"""Test visit enrollment and label assignment."""

import math
import re
from collections import Counter
from urllib.parse import parse_qs

import pytest
from pyspark.sql.functions import col, day, lit, localtimestamp

from splitframe.errors import InputError
from splitframe.operators.assignment import (
    assign_balanced,
    assign_weighted,
    enroll_visits,
)
from splitframe.queries import events
from splitframe.queries.inputs import load
from splitframe.vocabulary import PERSONA_WEIGHTS
from tests.compare import rows, values


def assert_proportions_match(labels: list, weights: dict) -> None:
    counts = Counter(labels)
    assert set(counts) == set(weights)
    for label, weight in weights.items():
        assert abs(counts[label] - len(labels) * weight) < 4 * math.sqrt(
            len(labels) * weight * (1 - weight)
        )


def compute_expected_quotas(n: int) -> list[int]:
    base_quotas, remainders = zip(
        *(divmod(percent * n, 100) for percent in (35, 40, 25))
    )
    round_up_indices = sorted(range(3), key=lambda index: -remainders[index])[
        : n - sum(base_quotas)
    ]
    return [
        quota + (index in round_up_indices) for index, quota in enumerate(base_quotas)
    ]


def test_enrollment_respects_url_parameters(spark, data_dir):
    visits = {
        visit.visit_id: visit for visit in load(spark, data_dir, "visits").collect()
    }
    enrolled = events.enroll_visits(spark, data_dir).collect()
    assert len({row.session_id for row in enrolled}) == len(enrolled) == len(visits)
    for row in enrolled:
        visit = visits[row.visit_id]
        query = parse_qs(
            (visit.url_search or "").removeprefix("?"), keep_blank_values=True
        )
        override = query.get("variant", [""])[0].upper()
        if override in ("A", "B"):
            assert (row.assignment_mode, row.forced_variant, row.variant) == (
                "query_override",
                override,
                override,
            )
        else:
            assert (row.assignment_mode, row.forced_variant) == ("random", None)
        assert row.run_label == query.get("run_label", ["production"])[0]
        assert re.fullmatch(
            f"{visit.opened_at:%Y%m%d%H%M%S}-[0-9A-Za-z]{{10}}", row.session_id
        )
    assert_proportions_match(
        [row.variant for row in enrolled if row.forced_variant is None],
        {"A": 0.5, "B": 0.5},
    )


def test_enrollment_is_deterministic_per_visit_and_seed(spark, data_dir):
    visits = load(spark, data_dir, "visits")
    all_enrollments = set(rows(enroll_visits(visits)))
    subset_df = visits.filter(day("opened_at") > 14).repartition(5)
    assert set(rows(enroll_visits(subset_df))) < all_enrollments
    assert not set(rows(enroll_visits(subset_df, seed=1))) & all_enrollments


def test_weighted_labels_are_independent_of_variant(spark, data_dir):
    assert_proportions_match(
        values(events.assign_weighted(spark, data_dir), "persona"), PERSONA_WEIGHTS
    )
    visits = spark.range(20_000).select(
        col("id").alias("visit_id"),
        localtimestamp().alias("opened_at"),
        lit("").alias("url_search"),
    )
    variant_a_df = assign_weighted(enroll_visits(visits), "visit_id").filter(
        "variant = 'A'"
    )
    assert_proportions_match(values(variant_a_df, "persona"), PERSONA_WEIGHTS)


def test_applies_custom_weights_and_rejects_negative_weights(spark):
    labelled = assign_weighted(
        spark.range(4_000), "id", {"never": 0, "rare": 1, "common": 3}, "label"
    )
    assert_proportions_match(values(labelled, "label"), {"rare": 0.25, "common": 0.75})
    with pytest.raises(InputError):
        assign_weighted(spark.range(1), "id", {"a": -1, "b": 2})


def test_quotas_are_exact_for_every_stratum_size(table):
    units = table(
        "unit int, n int", [(unit, n) for n in range(1, 42) for unit in [*range(n), 0]]
    )
    counts = Counter(
        rows(assign_balanced(units, "unit", ["n"]).select("stratum_size", "persona"))
    )
    assert compute_expected_quotas(5) == [2, 2, 1]
    for n in range(1, 42):
        assert [
            counts[n, persona] for persona in PERSONA_WEIGHTS
        ] == compute_expected_quotas(n)


def test_balanced_assignment_is_random_but_reproducible(spark, data_dir):
    assignments = sorted(rows(events.assign_balanced(spark, data_dir)))
    for variant in "AB":
        stratum = [row for row in assignments if row[1] == variant]
        assert {row[2] for row in stratum} == {len(stratum)}
        assert [
            sum(row[3] == persona for row in stratum) for persona in PERSONA_WEIGHTS
        ] == compute_expected_quotas(len(stratum))
    assert_proportions_match([row[3] for row in assignments[:400]], PERSONA_WEIGHTS)

    shuffled = (
        load(spark, data_dir, "session_manifest")
        .filter("variant in ('A', 'B')")
        .repartition(7)
    )
    assert (
        sorted(rows(assign_balanced(shuffled, "session_id", ["variant"])))
        == assignments
    )
    assert (
        sorted(rows(assign_balanced(shuffled, "session_id", ["variant"], seed=1)))
        != assignments
    )
