"""Tests for A/B hypothesis testing, bootstrap intervals and regression models."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from splitframe import schemas
from splitframe.operators import inference, models
from splitframe.operators.bootstrap import bootstrap_intervals
from splitframe.queries import experiment
from tests.compare import rows, values


@pytest.fixture
def arms(table):
    def build_sessions(values_a, values_b, data_type="double"):
        return table(
            f"variant string, x {data_type}",
            [("A", x) for x in values_a] + [("B", x) for x in values_b],
        )

    return build_sessions


@pytest.fixture(scope="module")
def main_run(spark, data_dir) -> pd.DataFrame:
    return (
        experiment.main_run_sessions(spark, data_dir)
        .where("variant in ('A', 'B')")
        .toPandas()
    )


def make_sample_with_moments(total: float, sum_of_squares: float) -> list[float]:
    stddev = math.sqrt(sum_of_squares / 100 - (total / 100) ** 2)
    return [total / 100 + stddev, total / 100 - stddev] * 50


def build_design_matrix(sessions: pd.DataFrame) -> np.ndarray:
    indicators = [
        sessions.variant == "B",
        sessions.persona == "exploratory",
        sessions.persona == "hesitant",
    ]
    return np.column_stack([np.ones(len(sessions)), *indicators])


@pytest.mark.parametrize(
    ("yes_a", "yes_b", "expected"),
    [
        (61, 75, (4.5037, 0.0338, 0.0122, 0.2678)),
        (31, 41, (2.1701, 0.1407, -0.0323, 0.2323)),
    ],
)
def test_proportion_tests_match_known_results(arms, yes_a, yes_b, expected):
    sessions = arms(
        [n < yes_a for n in range(100)], [n < yes_b for n in range(100)], "boolean"
    )
    row = inference.compare_arms(sessions, rates=["x"], means=[]).first()
    assert (row.statistic, row.p_value, row.ci_low, row.ci_high) == pytest.approx(
        expected, abs=5e-5
    )


@pytest.mark.parametrize(
    ("sums_a", "sums_b", "expected"),
    [
        (
            (346.09, 1522.9513),
            (352.36, 1501.3238),
            (-0.2580, 195.5537, 0.7967, -0.4167, 0.5421),
        ),
        ((659, 5663), (749, 6817), (-1.7813, 197.6035, 0.0764, -0.0964, 1.8964)),
    ],
)
def test_welch_tests_match_known_results(arms, sums_a, sums_b, expected):
    sessions = arms(
        make_sample_with_moments(*sums_a), [*make_sample_with_moments(*sums_b), None]
    )
    row = inference.compare_arms(sessions, rates=[], means=["x"]).first()
    assert (
        row.statistic,
        row.df,
        row.p_value,
        row.ci_low,
        row.ci_high,
    ) == pytest.approx(expected, abs=5e-5)


def test_degenerate_samples_return_null_statistics(table):
    segments = {
        "empty": ([0.1, 0.7], []),
        "single": ([0.1, 0.7], [0.3]),
        "constant": ([0.1] * 30, [0.7] * 30),
    }
    data = [
        (name, arm, True, x)
        for name, samples in segments.items()
        for arm, xs in zip("AB", samples)
        for x in xs
    ]
    sessions = table("segment string, variant string, ok boolean, x double", data)
    results = inference.compare_arms(sessions, ["segment"], rates=["ok"], means=["x"])
    assert (
        rows(results.select("statistic", "df", "p_value", "ci_low", "ci_high"))
        == [(None,) * 5] * 6
    )


def test_rate_confidence_interval_is_capped_at_one(arms):
    results = inference.compare_arms(
        arms([False] * 3, [True, True, False], "boolean"), rates=["x"], means=[]
    )
    assert results.first().ci_high == 1


def test_empty_cohorts_are_included_in_results(table):
    results = inference.compare_cohorts(
        table(schemas.SESSION_SUMMARY, []), {"a": lit(True), "b": lit(False)}
    )
    assert rows(results.select("n_a", "n_b", "p_value")) == [(0, 0, None)] * 8


def test_bootstrap_matches_numpy_resampling(spark, data_dir, main_run):
    rng = np.random.default_rng(0)
    intervals = experiment.bootstrap_intervals(spark, data_dir).collect()
    assert len(intervals) == 2
    for row in intervals:
        a, b = (
            main_run[main_run.variant == arm][row.metric].dropna().to_numpy()
            for arm in "AB"
        )
        mean_a, mean_b = (
            rng.choice(sample, (10_000, len(sample))).mean(axis=1) for sample in (a, b)
        )
        bounds = np.quantile(mean_b - mean_a, [0.01, 0.045, 0.955, 0.99])
        assert (row.n_a, row.n_b, row.difference_b_minus_a) == (
            len(a),
            len(b),
            pytest.approx(b.mean() - a.mean()),
        )
        assert (
            bounds[0] <= row.ci_low <= bounds[1]
            and bounds[2] <= row.ci_high <= bounds[3]
        )


def test_bootstrap_is_deterministic_for_fixed_seed(arms):
    sessions = arms([n / 7 for n in range(900)], [n / 3 for n in range(400)])
    baseline = rows(bootstrap_intervals(sessions, ["x"]).select("ci_low", "ci_high"))
    assert (
        rows(
            bootstrap_intervals(sessions.repartition(5), ["x"]).select(
                "ci_low", "ci_high"
            )
        )
        == baseline
    )
    assert (
        rows(bootstrap_intervals(sessions, ["x"], seed=1).select("ci_low", "ci_high"))
        != baseline
    )


def test_bootstrap_interval_is_null_for_small_samples(arms):
    assert rows(bootstrap_intervals(arms([1.0] * 29, [3.0] * 40), ["x"])) == [
        ("x", 29, 40, 2.0, None, None)
    ]
    assert rows(bootstrap_intervals(arms([None], []), ["x"])) == [
        ("x", 0, 0, None, None, None)
    ]


def test_adjusted_model_matches_session_level_ols(spark, data_dir, main_run):
    sessions = main_run[main_run.persona.isin(models.PERSONAS)].dropna(
        subset="session_duration"
    )
    x = build_design_matrix(sessions)
    estimates, (residual_sum_of_squares,), *_ = np.linalg.lstsq(
        x, sessions.session_duration
    )
    std_errors = np.sqrt(
        np.diag(np.linalg.inv(x.T @ x)) * residual_sum_of_squares / (len(x) - 4)
    )
    model = experiment.adjusted_duration_model(spark, data_dir)
    assert values(model, "term") == [
        "intercept",
        "variant_b",
        "exploratory",
        "hesitant",
    ]
    assert values(model, "estimate") == pytest.approx(estimates)
    assert values(model, "std_error") == pytest.approx(std_errors)


def test_rank_deficient_design_returns_null_estimates(table):
    data = [
        (arm, persona, float(n))
        for arm in "AB"
        for persona in models.PERSONAS[:2]
        for n in range(5)
    ]
    for sessions in (data, []):
        model = models.adjusted_mean_model(
            table("variant string, persona string, x double", sessions), "x"
        )
        assert rows(model.drop("term")) == [(len(sessions), None, None)] * 4


def test_completion_model_solves_likelihood_equations(spark, data_dir, main_run):
    model = experiment.completion_model(spark, data_dir).toPandas()
    sessions = main_run.merge(model, on=["persona", "variant"])
    assert (
        len(sessions)
        == model.n_sessions.sum()
        == main_run.persona.isin(models.PERSONAS).sum()
    )
    assert build_design_matrix(sessions).T @ (
        sessions.task_completed - sessions.fitted_probability
    ) == pytest.approx(0, abs=1e-6)
    log_odds = np.log(model.fitted_probability / (1 - model.fitted_probability))
    assert np.linalg.lstsq(build_design_matrix(model), log_odds)[1] == pytest.approx(
        0, abs=1e-12
    )


def test_fitted_probabilities_converge_under_separation(table):
    counts = {"goal_oriented": (4, 4), "exploratory": (1, 3), "hesitant": (0, 0)}
    data = [
        (arm, p, n < successes)
        for p, pair in counts.items()
        for arm, successes in zip("AB", pair)
        for n in range(4)
    ]
    sessions = table("variant string, persona string, task_completed boolean", data)
    probabilities = values(models.completion_model(sessions), "fitted_probability")
    assert probabilities == pytest.approx([0.25, 0.75, 1, 1, 0, 0], abs=1e-6)
    assert models.completion_model(sessions.limit(0)).isEmpty()
