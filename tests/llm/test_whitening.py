"""Test the eigensolver and whitening transform against NumPy's dense linear algebra routines."""

import math

import numpy as np
import pytest

from splitframe.llm.eigenpairs import leading_eigenpairs, tridiagonalise
from splitframe.llm.whitening import fit_whitening, identity_error, whiten
from tests.compare import values

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def build_matrix_with_spectrum(eigenvalues):
    rotation = np.linalg.qr(
        np.random.default_rng(3).normal(size=(len(eigenvalues),) * 2)
    ).Q
    matrix = rotation * eigenvalues @ rotation.T
    return (matrix + matrix.T) / 2


MATRICES = {
    "spread": build_matrix_with_spectrum(np.linspace(-3, 5, 64)),
    "graded": build_matrix_with_spectrum(10.0 ** -np.arange(20)),
    "repeated": build_matrix_with_spectrum(np.repeat([4.0, 1.0, 0.0], 15)),
    "clustered": build_matrix_with_spectrum(1 + 1e-13 * np.arange(40)),
    "close pairs": np.diag(np.abs(np.arange(-10.0, 11)))
    + np.eye(21, k=1)
    + np.eye(21, k=-1),
    "blocks": np.kron(np.eye(6), build_matrix_with_spectrum([1.0, 2.0, 3.0])),
    "huge": 1e200 * build_matrix_with_spectrum([1.0, 2.0, 3.0, 4.0]),
    "identity": np.eye(9),
    "zero": np.zeros((5, 5)),
    "single": np.array([[2.5]]),
}


@pytest.mark.parametrize("matrix", MATRICES.values(), ids=MATRICES)
def test_eigenpairs_are_accurate_to_double_precision(matrix):
    eigenvalues, vectors = leading_eigenpairs(matrix, 32)
    tolerance = 1e-12 * (np.abs(matrix).max() or 1)
    assert eigenvalues == pytest.approx(
        np.linalg.eigvalsh(matrix)[::-1][:32], abs=tolerance, rel=0
    )
    assert np.abs(vectors @ matrix - eigenvalues[:, None] * vectors).max() < tolerance
    assert np.abs(vectors @ vectors.T - np.eye(len(vectors))).max() < 1e-12


def test_sturm_sequence_counts_eigenvalues_below_each_shift():
    tridiagonal, _ = tridiagonalise(
        build_matrix_with_spectrum([0.1, 0.2, 0.2, 0.7, 0.9])
    )
    assert tridiagonal.count_below(np.array([0, 0.15, 0.5, 0.8, 1])).tolist() == [
        0,
        1,
        3,
        4,
        5,
    ]


def test_whitening_matches_dense_solver_with_large_mean_offset(table):
    generator = np.random.default_rng(0)
    samples = np.rint(
        generator.normal(size=(700, 12)) @ generator.normal(size=(12, 12)) * 10
    )
    vectors = table(
        VECTORS_SCHEMA, list(enumerate((samples + 1e9).tolist()))
    ).repartition(5)
    whitening = fit_whitening(vectors, n_components=5)
    whitened = whiten(vectors, whitening)

    variances, axes = np.linalg.eigh(np.cov(samples.T, bias=True))
    expected = (
        (samples - samples.mean(axis=0)) @ axes[:, :-6:-1] / np.sqrt(variances[:-6:-1])
    )
    actual = np.array(values(whitened.orderBy("vec_id"), "whitened"))
    assert actual * np.sign(actual[0] * expected[0]) == pytest.approx(
        expected, abs=1e-7
    )
    assert whitening.explained == pytest.approx(
        variances[:-6:-1] / variances.sum(), rel=1e-12
    )
    assert identity_error(whitened) < 1e-12
    assert identity_error(whiten(vectors.filter("vec_id < 20"), whitening)) > 0.1


def test_ignores_invalid_vectors_and_counts_duplicate_rows(cluttered):
    valid_rows = [(1, [0, 7]), (1, [0, 7]), (2, [0, 7]), (3, [4, 7])]
    invalid_vectors = [
        None,
        [],
        [1, None],
        [math.nan, 1],
        [1, -math.inf],
        [math.inf, 1],
        [1, 0, 0],
    ]
    vectors = cluttered(
        VECTORS_SCHEMA, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9, 9])]
    )
    whitening = fit_whitening(vectors)
    assert (
        whitening.moments.n,
        whitening.variances.tolist(),
        whitening.explained.tolist(),
    ) == (4, [3], [1])
    whitened = whiten(vectors, whitening).orderBy("vec_id")
    assert values(whitened, "vec_id") == [1, 1, 2, 3]
    assert np.ravel(values(whitened, "whitened")) == pytest.approx(
        np.array([-1, -1, -1, 3]) / math.sqrt(3)
    )


def test_equal_variance_components_are_uncorrelated(table):
    vectors = table(
        VECTORS_SCHEMA, list(enumerate(np.vstack((np.eye(6), -np.eye(6))).tolist()))
    )
    whitening = fit_whitening(vectors)
    assert (
        len(whitening.components) == 6
        and identity_error(whiten(vectors, whitening)) < 1e-12
    )


def test_constant_or_empty_input_has_no_components(table):
    constant = table(
        VECTORS_SCHEMA, [(vec_id, [0.1, 0.7, 1e6 / 3]) for vec_id in range(777)]
    )
    empty = table(VECTORS_SCHEMA, [])
    assert values(whiten(constant, fit_whitening(constant)), "whitened") == [[]] * 777
    assert (
        whiten(constant, fit_whitening(empty)).isEmpty()
        and identity_error(whiten(empty, fit_whitening(constant))) == 0
    )
