"""Whitening against numpy on small made-up vectors, and its exact arithmetic on matrices known by heart."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from tidemark.llm.exact_eigen import characteristic_polynomial, largest_roots, null_space, roots_above
from tidemark.llm.whitening import whitened_components

SCHEMA = "vec_id long, embedding array<float>, n string"


def integers(rows) -> np.ndarray:
    return np.array(rows, object)


def test_polynomial_roots_and_null_space_of_known_matrices(spark):
    twice = integers([[2, 0, 0], [0, 2, 0], [0, 0, 5]])
    polynomial = characteristic_polynomial(spark, twice)
    assert polynomial == [-20, 24, -9, 1]
    assert [roots_above(polynomial, x) for x in (0, 1, 3, 6)] == [3, 3, 1, 0]
    (five, one), (two, both) = largest_roots(polynomial, 2)
    assert (one, both) == (1, 2) and abs(five - 5) < Fraction(1, 2**60) and abs(two - 2) < Fraction(1, 2**60)
    plane = null_space(twice, two, 2)
    assert np.allclose(plane.T @ plane, np.eye(2), atol=1e-15) and np.allclose(plane[2], 0, atol=1e-15)
    # One direction only: the other root is exactly zero and is left out.
    assert [m for _, m in largest_roots(characteristic_polynomial(spark, integers([[1, 1], [1, 1]])), 2)] == [1]


def test_whitened_vectors_equal_numpy(spark):
    draw = np.random.default_rng(5)
    data = (draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6))).astype(np.float32)
    data[:, 5] = 0.25  # no variance, so no component
    data[7] = data[8]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)]
    odd = [(900, None, "x"), (901, [], "x"), (902, [1.0], "x"), (903, [None] * 6, "x"), (904, [float("nan")] * 6, "x"), (905, [float("inf")] * 6, "x")]
    found = whitened_components(spark.createDataFrame(rows + odd, SCHEMA), k=4).toPandas()
    assert len(found) == 300 * 4 and set(found["n"]) == {300}

    x = np.floor(64 * data.astype(float))
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    values, directions = values[::-1][:4], directions[:, ::-1][:, :4]
    want = (x - x.mean(axis=0)) @ directions / np.sqrt(values)
    got = found.pivot_table(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(got * np.sign(got[0]), want * np.sign(want[0]), atol=1e-9)
    assert np.allclose(found.groupby("component")["explained"].first(), values / np.cov(x.T, bias=True).trace(), rtol=1e-12)
    assert found["identity_error"].max() < 1e-12
    exact = [sum((300 * int(a) - int(s)) ** 2 for a, s in zip(v, x.sum(axis=0))) for v in x]
    assert found.groupby("vec_id")["deviation"].first().tolist() == exact


@pytest.mark.parametrize("rows", [[], [(1, None, "x")], [(1, [1.0, 2.0], "x")], [(1, [1.0, 2.0], "x"), (1, [1.0, 2.0], "x")]])
def test_without_variance_there_are_no_components(spark, rows):
    assert whitened_components(spark.createDataFrame(rows, SCHEMA)).collect() == []
