"""Regressions of a session metric on arm and persona.

Both predictors are categorical, so the count, mean and variance of each (persona, arm) cell are
sufficient statistics. Spark computes them in a single aggregation. Fitting on these few cells is
equivalent to fitting on every session and needs no further pass over the data.
"""

import warnings
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, var_pop

from splitframe.functions.numbers import number
from splitframe.operators.inference import is_valid_arm
from splitframe.session import create_small_dataframe
from splitframe.vocabulary import ARMS, PERSONA_WEIGHTS

PERSONAS = tuple(PERSONA_WEIGHTS)

_MAX_NEWTON_STEPS = 200
_TOLERANCE = 1e-10


def _collect_cell_moments(
    sessions: DataFrame, metric: str, personas: Sequence[str]
) -> list[Row]:
    """Collect the metric's moments for each non-empty cell, at most two rows per persona."""
    value = number(metric)
    valid_sessions = sessions.filter(
        is_valid_arm() & col("persona").isin(*personas) & value.isNotNull()
    )
    cells = valid_sessions.groupBy("persona", "variant").agg(
        count("*").alias("n"),
        F.sum(value).alias("total"),
        (var_pop(value) * count("*")).alias("squares"),
    )
    return sorted(cells.collect())


def _build_design_matrix(cells: Sequence[Row], personas: Sequence[str]) -> np.ndarray:
    """Build a matrix with an intercept and indicators for the second arm and all personas but the first."""
    rows = [
        [
            1,
            cell.variant == ARMS[1],
            *(cell.persona == persona for persona in personas[1:]),
        ]
        for cell in cells
    ]
    return np.array(rows, dtype=float).reshape(len(cells), len(personas) + 1)


def _fit_logistic(
    design: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Fit maximum-likelihood probabilities using damped Newton steps on the cells' log-odds.

    Least squares tolerates a singular design matrix. Under separation, the probabilities approach
    0 or 1 until the change falls below the tolerance.
    """
    log_odds = np.zeros(len(trials))
    probs = np.full(len(trials), 0.5)
    for _ in range(_MAX_NEWTON_STEPS):
        sqrt_weights = np.sqrt(trials * np.maximum(probs * (1 - probs), _TOLERANCE**2))
        residuals = (successes - trials * probs) / sqrt_weights
        step = design @ np.linalg.lstsq(design * sqrt_weights[:, None], residuals)[0]
        log_odds += step / max(1.0, np.abs(step).max(initial=0) / 2)
        prev_probs = probs
        probs = (1 + np.tanh(log_odds / 2)) / 2
        if np.all(np.abs(probs - prev_probs) * trials < _TOLERANCE):
            break
    if np.abs(probs - prev_probs).max(initial=0) > _TOLERANCE:
        warnings.warn(
            f"The logistic fit has not converged after {_MAX_NEWTON_STEPS} steps.",
            RuntimeWarning,
            stacklevel=3,
        )
    return probs


def completion_model(
    sessions: DataFrame,
    outcome: str = "task_completed",
    personas: Sequence[str] = PERSONAS,
) -> DataFrame:
    """Estimate the outcome probability per (persona, arm) cell with an additive logistic regression."""
    cells = _collect_cell_moments(sessions, outcome, personas)
    probs = _fit_logistic(
        _build_design_matrix(cells, personas),
        np.array([cell.n for cell in cells], dtype=float),
        np.array([cell.total for cell in cells]),
    )
    return create_small_dataframe(
        sessions.sparkSession,
        [
            (cell.persona, cell.variant, cell.n, int(cell.total), prob)
            for cell, prob in zip(cells, probs)
        ],
        "persona string, variant string, n_sessions bigint, n_completed bigint, fitted_probability double",
    )


def adjusted_mean_model(
    sessions: DataFrame,
    measure: str = "session_duration",
    personas: Sequence[str] = PERSONAS,
) -> DataFrame:
    """Estimate arm and persona effects on a measure by least squares, with classical standard errors.

    The baseline is the first arm with the first persona, so the term ``variant_b`` is the second
    arm's effect controlling for persona. Estimates are null unless the design matrix has full
    column rank and there are more sessions than terms.
    """
    terms = ["intercept", "variant_b", *personas[1:]]
    cells = _collect_cell_moments(sessions, measure, personas)
    design = _build_design_matrix(cells, personas)
    n_sessions = sum(cell.n for cell in cells)

    estimates = std_errors = [None] * len(terms)
    if n_sessions > len(terms) and np.linalg.matrix_rank(design) == len(terms):
        counts = np.array([cell.n for cell in cells], dtype=float)
        means = np.array([cell.total for cell in cells]) / counts
        gram_inverse = np.linalg.inv(design.T @ (design * counts[:, None]))
        estimates = gram_inverse @ design.T @ (counts * means)
        residual_sum_squares = (
            sum(cell.squares for cell in cells)
            + counts @ (means - design @ estimates) ** 2
        )
        std_errors = np.sqrt(
            np.diag(gram_inverse) * residual_sum_squares / (n_sessions - len(terms))
        )

    return create_small_dataframe(
        sessions.sparkSession,
        [
            (term, n_sessions, *term_stats)
            for term, *term_stats in zip(terms, estimates, std_errors)
        ],
        "term string, n_sessions bigint, estimate double, std_error double",
    )
