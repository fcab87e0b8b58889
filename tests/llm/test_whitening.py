"""Whitening against numpy's own eigenvectors, on vectors made up for these tests."""

import numpy as np
import pytest

from cityzones.llm import whitening

SCHEMA = "id long, v array<double>, whitened string"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v if v is None else [None if x is None else float(x) for x in v], "clash")
                                  for i, v in enumerate(vectors)], SCHEMA)


def expected(block, components):
    values, vectors = np.linalg.eigh(np.cov(block.T, bias=True))
    return values[::-1][:components], (block - block.mean(0)) @ vectors[:, ::-1][:, :components] / np.sqrt(values[::-1][:components])


def test_equals_a_dense_solver_far_from_zero(spark):
    draw = np.random.default_rng(1)
    block = np.floor(draw.standard_normal((500, 12)) * np.linspace(50, 400, 12)) + 100_000
    odd = [None, [], [1.0] * 11 + [None], [1.0] * 11 + [float("nan")], [1.0] * 11 + [float("inf")], [1.0] * 13]
    vectors = frame(spark, [*block.tolist(), *odd])
    fitted = whitening.fit_whitening(vectors, "v", 5)
    assert fitted.n == 500 and fitted.sums.tolist() == block.sum(0).tolist()
    rows = sorted(fitted.apply(vectors, "v").collect())
    assert [r["id"] for r in rows] == list(range(500)) and rows[0].asDict().keys() == {"id", "v", "whitened"}
    variances, places = expected(block, 5)
    own = np.array([r["whitened"] for r in rows])
    assert np.allclose(fitted.variances, variances, rtol=1e-12)
    assert np.allclose(own * np.sign((own * places).sum(0)), places, atol=1e-9)
    assert fitted.identity_error(vectors, "v") < 1e-9


def test_more_components_than_one_circle_and_equal_eigenvalues():
    draw = np.random.default_rng(2)
    values = np.concatenate([[9.0, 5.0, 5.0, 5.0], np.linspace(4, 1, 36)])
    turn = np.linalg.qr(draw.standard_normal((40, 40)))[0]
    matrix = turn * values @ turn.T
    matrix = (matrix + matrix.T) / 2
    for components in (1, 2, 3, 17, 40, 99):
        found, vectors = whitening.strongest(matrix, components)
        assert np.allclose(found, values[:components], rtol=1e-11)
        assert np.allclose(matrix @ vectors, vectors * found, atol=1e-10)
        assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-10)


def test_many_eigenvalues_just_below_the_wanted_ones():
    values = np.concatenate([[2.0], 1 + np.linspace(1e-6, 0, 99)])
    turn = np.linalg.qr(np.random.default_rng(3).standard_normal((100, 100)))[0]
    matrix = turn * values @ turn.T
    found, vectors = whitening.strongest((matrix + matrix.T) / 2, 3)
    assert np.allclose(found, values[:3], rtol=1e-12) and np.allclose(matrix @ vectors, vectors * found, atol=1e-12)


def test_counts_are_those_of_the_eigenvalues():
    matrix = np.diag([3.0, 3.0, 1.0, 0.0])
    assert [whitening.count_above(matrix, x) for x in (-1, 0.5, 2, 3.5)] == [4, 3, 2, 0]


@pytest.mark.parametrize("vectors, left, directions", [
    ([], 0, 0), ([None, []], 0, 0), ([[1, 2]], 1, 0), ([[1, 2], [1, 2]], 2, 0), ([[0, 0, 0], [2, 0, 0]] * 2, 4, 1)])
def test_few_vectors(spark, vectors, left, directions):
    given = frame(spark, vectors)
    fitted = whitening.fit_whitening(given, "v")
    rows = fitted.apply(given, "v").collect()
    assert (len(rows), len(fitted.variances)) == (left, directions)
    assert all(len(r["whitened"]) == directions for r in rows)
    assert fitted.identity_error(given, "v") < 1e-9
