"""Whitening against NumPy, and its exact parts against plain arithmetic."""

import numpy as np
import pytest

from tessera.llm.whitening import (characteristic_polynomial, exact_products, fit_whitening, integer_vectors, largest_roots,
                                   null_vectors, packed, unpacked, whiten)

SCHEMA = "vec_id long, embedding array<float>, deviation string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "own") for i, v in enumerate(vectors)], SCHEMA)


def test_products_are_exact_for_any_size():
    rng = np.random.default_rng(1)
    for top in (3, 10 ** 6, 2 ** 62):
        x = rng.integers(-top, top, (50, 4))
        plain = [[sum(int(r[i]) * int(r[j]) for r in x) for j in range(4)] for i in range(4)]
        assert exact_products(x).tolist() == plain
        assert all((unpacked(k) == r).all() for k, r in zip(packed(x), x))


def test_polynomial_and_roots(spark):
    rng = np.random.default_rng(2)
    rotated = np.array([[2, 1, 0], [1, 2, 0], [0, 0, 3]], object)  # roots 3, 3 and 1
    assert characteristic_polynomial(spark, rotated) == [-9, 15, -7, 1]
    assert [m / 2 ** s for m, s in largest_roots([-9, 15, -7, 1], 5)] == pytest.approx([3, 3, 1], rel=1e-15)
    assert largest_roots([0, 0, 1], 2) == []
    x = rng.integers(-9, 9, (7, 12))
    a = (x.T @ x).astype(object)  # twelve dimensions, seven directions
    c = characteristic_polynomial(spark, a)
    assert c[:5] == [0] * 5 and c[5] != 0 and c[-2] == -np.trace(a)
    roots = largest_roots(c, 12)
    assert np.allclose([m / 2 ** s for m, s in roots], np.linalg.eigvalsh(a.astype(float))[::-1][:7], rtol=1e-9)
    v = np.array([[float(y) for y in row] for row in null_vectors(a, roots)])
    assert np.abs(v @ v.T - np.eye(7)).max() < 1e-14
    assert np.abs(v @ a.astype(float) @ v.T - np.diag([m / 2 ** s for m, s in roots])).max() < 1e-9


def test_close_and_equal_roots_are_told_apart(spark):
    a = np.diag([10 ** 12, 10 ** 12 + 1, 10 ** 12, 5]).astype(object)
    roots = largest_roots(characteristic_polynomial(spark, a), 4)
    assert [m / 2 ** s for m, s in roots] == [10 ** 12 + 1, 10 ** 12, 10 ** 12, 5]
    v = np.array([[float(y) for y in row] for row in null_vectors(a, roots)])
    assert np.abs(v[0]).tolist() == pytest.approx([0, 1, 0, 0], abs=1e-15)
    assert np.abs(v @ v.T - np.eye(4)).max() < 1e-14


def test_whitening_matches_a_plain_computation(spark):
    rng = np.random.default_rng(3)
    good = (rng.normal(size=(300, 6)) * [5, 4, 3, 1, 1, .1]).astype(np.float32)
    good[100:200] = good[0]  # a third are copies
    odd = [None, [], [1.0] * 5, [1.0] * 5 + [None], [float("nan")] * 6, [float("inf")] * 6]
    df = table(spark, good.tolist() + odd)
    fitted = fit_whitening(df)
    got = whiten(df, fitted).orderBy("vec_id").collect()
    x = np.floor(good.astype(float) * 256).astype(int)
    u = np.unique(x, axis=0)
    n, total = len(u), u.sum(axis=0)
    assert [r.vec_id for r in got] == list(range(300)) and {r.deviation for r in got} == {"own"}
    assert fitted.n == n and [r.whitening.deviation for r in got] == ((n * x - total) ** 2).sum(axis=1).tolist()
    values, axes = np.linalg.eigh(np.cov(u.T, bias=True))
    assert np.allclose(fitted.explained, values[::-1][:4] / values.sum())
    want = (x - total / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    w = np.array([r.whitening.whitened for r in got])
    assert np.allclose(np.abs(w), np.abs(want), atol=1e-9)
    fit = w[np.unique(x, axis=0, return_index=True)[1]]
    assert np.abs(np.cov(fit.T, bias=True) - np.eye(4)).max() < 1e-10 and fitted.identity_error < 1e-10


def test_vectors_that_do_not_vary(spark):
    assert fit_whitening(table(spark, [])) is None
    assert fit_whitening(table(spark, [None, []])) is None
    assert fit_whitening(table(spark, [[1.0, 2.0]] * 3)) is None
    line = table(spark, [[0.0, 0.0], [1.0, 2.0], [3.0, 6.0]])
    assert len(fit_whitening(line).roots) == 1


def test_entries_beyond_a_long(spark):
    import pyarrow as pa
    usable, x = integer_vectors(pa.array([[1e30, -1e30], [0.0, -0.001]]), 2)
    assert usable.all() and x.tolist() == [[2 ** 63 - 1, -2 ** 63], [0, -1]]
    df = table(spark, [[1e30, 0.0], [0.0, 1.0], [1.0, 1.0]])
    got = whiten(df, fit_whitening(df)).collect()
    assert [r.whitening.deviation for r in got] == [None] * 3
    assert all(np.isfinite(r.whitening.whitened).all() for r in got)
