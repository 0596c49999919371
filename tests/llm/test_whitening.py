"""Exact components against numpy's eigenvectors; vectors are made up."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from assayflow.llm import whitening


def check(found, rows, wanted=16):
    """Every law of the result, for made-up rows of one length."""
    distinct = np.array(sorted({tuple(v) for _, v in rows}), object)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = (n * distinct - sums).astype(float) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    rank = min(wanted, int((values > values[0] * 1e-9).sum()))
    assert len(found) == len(rows) * rank
    got = {}
    for r in found:
        got.setdefault(r.vec_id, {})[r.component] = r
    white = []
    for i, v in rows:
        deviation = sum(int(d) ** 2 for d in n * np.array(v, object) - sums)
        assert {r.deviation for r in got[i].values()} == {deviation if deviation < 1 << 63 else None} and {r.n for r in got[i].values()} == {n}
        white.append([got[i][c].whitened for c in range(1, rank + 1)])
    shares = [got[rows[0][0]][c].explained for c in range(1, rank + 1)]
    np.testing.assert_allclose(shares, values[:rank] / values.sum(), rtol=1e-9)
    assert all(0 <= r.identity_error < 1e-9 for r in found)
    x = (n * np.array([v for _, v in rows], object) - sums).astype(float) / n
    want = x @ vectors[:, :rank] / np.sqrt(values[:rank])
    single = [c for c in range(rank) if all(abs(values[c] - values[d]) > 1e-6 * values[0] for d in range(len(values)) if d != c)]
    white = np.array(white)
    signs = np.sign((white * want).sum(axis=0))
    np.testing.assert_allclose((white * signs)[:, single], want[:, single], atol=1e-7)


def table(spark, rows):
    return spark.createDataFrame([(i, [int(x) for x in v], "x") for i, v in rows], "vec_id long, vector array<long>, n string")


def test_components_of_random_vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(i, v) for i, v in enumerate((rng.normal(size=(400, 20)) @ rng.normal(size=(20, 20)) * 20).astype(int).tolist())]
    rows += [(1000 + i, rows[0][1]) for i in range(300)]
    check(whitening.whitened(table(spark, rows)).collect(), rows)


@pytest.mark.parametrize("rows", [
    [(i, [5 * (i == j) - 5 * (i - 4 == j) for j in range(4)]) for i in range(8)],  # all roots equal
    [(1, [0, 3, 7]), (2, [4, 3, 7]), (3, [1, 3, 9])],  # a constant dimension
    [(1, [1 << 39, 5]), (2, [-(1 << 39), 6]), (3, [17, 1 << 38])],  # large numbers
    [(1, [2]), (2, [9])],
])
def test_special_vectors(spark, rows):
    check(whitening.whitened(table(spark, rows)).collect(), rows)


def test_rows_that_take_no_part(spark):
    rows = [(1, [1, 2]), (2, [3, 1]), (2, [3, 1]), (3, [2, 8]), (4, None), (5, [1, None]), (6, [1]), (7, [1, 1 << 50]), (None, [1, 2])]
    stored = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = whitening.whitened(stored).collect()
    assert sorted(str(r.vec_id) for r in found) == ["1"] * 2 + ["2"] * 4 + ["3"] * 2 + ["None"] * 2 and {r.n for r in found} == {3}
    assert whitening.whitened(stored.limit(0)).count() == 0
    assert whitening.whitened(stored.where("vec_id = 2")).count() == 0


def test_polynomial_equals_exact_determinants(spark):
    half = np.random.default_rng(2).integers(-50, 50, (6, 9)).astype(object)
    matrix = half @ half.T

    def determinant(m):
        m, total = [[Fraction(int(x)) for x in row] for row in m], Fraction(1)
        for k in range(len(m)):
            p = next((i for i in range(k, len(m)) if m[i][k]), None)
            if p is None:
                return 0
            if p != k:
                m[k], m[p], total = m[p], m[k], -total
            total *= m[k][k]
            for i in range(k + 1, len(m)):
                f = m[i][k] / m[k][k]
                m[i] = [a - f * b for a, b in zip(m[i], m[k])]
        return total

    found = whitening.characteristic_polynomial(spark, matrix)
    for x in range(-3, 5):
        assert sum(c * x ** i for i, c in enumerate(found)) == determinant(x * np.eye(6, dtype=int).astype(object) - matrix)
