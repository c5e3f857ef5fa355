from decimal import Decimal, localcontext
from fractions import Fraction

import numpy as np
import pytest

from gravida.llm import whitening


def direct_polynomial(matrix):
    """Faddeev and Le Verrier's recurrence, in fractions."""
    n = len(matrix)
    a = np.array([[Fraction(int(v)) for v in row] for row in matrix], object)
    eye = np.eye(n, dtype=int).astype(object)
    c, m = [Fraction(1)], eye * 0
    for k in range(1, n + 1):
        m = a @ m + c[-1] * eye
        c.append(-np.trace(a @ m) / k)
    return [int(v) for v in reversed(c)]


def test_polynomial_and_roots(spark):
    x = np.random.default_rng(1).integers(-500, 500, (40, 9))
    x[:, 4] = 0  # no variance, and an empty row in the matrix
    matrix = (x.T @ x).astype(object)
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    assert polynomial == direct_polynomial(matrix)
    with localcontext() as context:
        context.prec = whitening.DIGITS
        roots = whitening.largest_roots(polynomial, 20)
    assert np.allclose([float(r) for r in roots], np.linalg.eigvalsh(matrix.astype(float))[:0:-1], rtol=1e-12)


def test_repeated_roots_count_as_often_as_they_occur():
    polynomial = [int(v) for v in np.rint(np.poly([5, 5, 3, 0]))[::-1]]
    assert [whitening.roots_above(polynomial, t) for t in (-1, 0, 3, 4, 5)] == [4, 3, 2, 2, 0]
    with localcontext() as context:
        context.prec = whitening.DIGITS
        roots = whitening.largest_roots(polynomial, 4)
        axes = whitening.components(np.diag([3, 5, 0, 5]).astype(object), roots)
    assert np.allclose([float(r) for r in roots], [5, 5, 3]) and np.allclose(axes @ axes.T, np.eye(3))


@pytest.mark.parametrize("size", [1.0, 1e11])  # large entries leave the range of doubles and longs
def test_against_a_direct_computation(spark, size):
    rng = np.random.default_rng(2)
    data = (rng.normal(size=(300, 6)) @ np.diag([9, 5, 3, 2, 1, 0.5]) + 1) * size
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)] + [(900, data[0].tolist(), "x")] * 50
    odd = [(901, None, "x"), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x"), (903, [float("nan")] * 6, "x"),
           (904, [float("inf")] * 6, "x"), (905, [], "x"), (906, [1.0], "x"), (None, data[3].tolist(), "x")]
    got = whitening.whiten(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, x string").repartition(5)).collect()
    x = np.floor(data * 256)
    assert len(got) == 4 * 351 and {r.n for r in got} == {300}
    values, vectors = np.linalg.eigh(np.cov(x.T, ddof=0))
    whitened = (x - x.mean(0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    sign = {r.component: np.sign(r.whitened * whitened[0, r.component - 1]) for r in got if r.vec_id == 0}
    sums = [sum(int(v) for v in column) for column in x.T]
    for r in got:
        if r.vec_id is not None and r.vec_id < 300:
            assert abs(r.whitened * sign[r.component] - whitened[r.vec_id, r.component - 1]) < 1e-9
            apart = sum((300 * int(v) - s) ** 2 for v, s in zip(x[r.vec_id], sums))
            assert r.deviation == (Decimal(apart) if apart < 10 ** 38 else None)
            assert abs(r.explained - values[::-1][r.component - 1] / values.sum()) < 1e-9
        assert r.identity_error < 1e-9


def test_no_vectors_and_no_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    one = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 2.0])], schema)).collect()
    assert sorted(abs(r.whitened) for r in one) == [1.0, 1.0] and {r.component for r in one} == {1}
