"""Tail probabilities and critical values as Spark expressions.

Craig's polar form (1991) writes the two-sided tail of the normal distribution as

    P(|Z| > z) = 2/pi * integral over (0, pi/2) of exp(-z^2 / (2 sin^2 a)) da.

Student's t is a scale mixture of normals, so its tail is the same integral with the kernel
(1 + q/dof)^(-dof/2) in place of exp(-q/2). Substituting cot a = e^s leaves a smooth integrand with
the weight sech(s), on which the trapezoid rule converges geometrically. That gives about twelve
digits for any degrees of freedom, with no special functions and no Python on the executors.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    cosh,
    exp,
    least,
    lit,
    log1p,
    sequence,
    tan,
    when,
)

_QUADRATURE_STEP = 0.125
_NODES_PER_SIDE = 280
_BISECTION_STEPS = 50


def _integrate_polar_tail(
    squared_statistic: Column, kernel: Callable[[Column], Column]
) -> Column:
    def add_node(total: Column, node: Column) -> Column:
        s = node * _QUADRATURE_STEP
        return total + kernel(squared_statistic * (1 + exp(2 * s))) / cosh(s)

    return aggregate(
        sequence(lit(-_NODES_PER_SIDE), lit(_NODES_PER_SIDE)),
        lit(0.0),
        add_node,
        lambda total: when(
            total.isNotNull(), least(total * (_QUADRATURE_STEP / math.pi), lit(1.0))
        ),
    )


def chi_square_p_value(statistic: Column) -> Column:
    """Return the upper-tail chi-square p-value for one degree of freedom."""
    return _integrate_polar_tail(statistic, lambda q: exp(-q / 2))


def t_p_value(statistic: Column, dof: Column) -> Column:
    """Return the two-sided Student's t p-value. The degrees of freedom, ``dof``, may be fractional."""
    return _integrate_polar_tail(
        statistic * statistic, lambda q: exp(-dof / 2 * log1p(q / dof))
    )


def t_critical_value(confidence: float, dof: Column) -> Column:
    """Return the two-sided Student's t critical value for the given confidence level.

    Bisects on the angle atan(t), which maps every possible t into a finite interval.
    """

    def bisect_step(angle: Column, step: Column) -> Column:
        midpoint = angle + F.pow(0.5, step) * (math.pi / 2)
        return when(t_p_value(tan(midpoint), dof) > 1 - confidence, midpoint).otherwise(
            angle
        )

    steps = sequence(lit(1), lit(_BISECTION_STEPS))
    return when(dof.isNotNull(), aggregate(steps, lit(0.0), bisect_step, tan))
