"""Whitened principal components of embeddings, from the exact characteristic polynomial.

Entries are rounded to integers, so sums and products over the whole table are exact.  They give
the scatter matrix ``n * sum(x x') - S S'``, which is the covariance times the squared number of
vectors.  Its characteristic polynomial is computed modulo many primes, each by reduction to
Hessenberg form in a Spark task of its own, and put together by the Chinese remainder theorem.  The
largest roots are isolated by counting sign changes, which is exact when all roots are real, and
each component is then found in the null space of ``matrix - root`` by inverse iteration.

Only the matrix, one row and column per dimension, comes to the driver; vectors stay in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import materialize

SCALE = 256  # steps between whole numbers
LIMB = 30  # bits of each part in which a large sum is added up
LIMBS = 7
ROOT_BITS = 200  # of a root, before the point and after it
DIGITS = 100  # of the numbers in which components are found
EXACT = 1 << 53  # whole numbers up to here are exact as doubles


def to_grid(vector: str) -> Column:
    """The entries as whole numbers of 1/256, rounded down; NULL if any is missing or not finite."""
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE)))


def matrix_of(column: pa.Array) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _products(x: np.ndarray) -> np.ndarray:
    """``x' x`` exactly: in doubles while they hold it, else in integers of any length."""
    most = max(abs(int(x.max())), abs(int(x.min())))
    if most * most * len(x) < EXACT:
        return (x.T.astype(float) @ x.astype(float)).astype(np.int64)
    big = x.astype(object)
    return big.T @ big


def exact_sums(fit: DataFrame, size: int) -> tuple[int, list[int], np.ndarray]:
    """Over all vectors ``x`` of ``fit``: their number, their sum, and the sum of ``x x'``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), object)
        for batch in batches:
            if batch.num_rows:
                x = matrix_of(batch.column(0))
                total += _products(np.hstack([np.ones((len(x), 1), np.int64), x]))
        cells = total.ravel()
        signs, left, limbs = np.where(cells < 0, -1, 1), abs(cells), []
        for _ in range(LIMBS):
            limbs.append(pa.array((signs * (left % (1 << LIMB))).astype(np.int64)))
            left = left >> LIMB
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), *limbs], names=["cell", *names])

    names = [f"limb{i}" for i in range(LIMBS)]
    parts = fit.select("x").mapInArrow(add, "cell long, " + ", ".join(f"{n} long" for n in names))
    sums = np.zeros((size + 1) ** 2, object)
    for cell, *limbs in parts.groupBy("cell").agg(*[F.sum(n) for n in names]).collect():
        sums[cell] = sum(v << LIMB * i for i, v in enumerate(limbs))
    sums = sums.reshape(size + 1, size + 1)
    return sums[0, 0], list(sums[0, 1:]), sums[1:, 1:]


def _is_prime(n: int) -> bool:
    """Miller and Rabin's test; these bases decide every number below 2**32."""
    odd = n - 1
    twos = (odd & -odd).bit_length() - 1
    odd >>= twos
    for base in (2, 7, 61):
        x = pow(base, odd, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def primes_beyond(bound: int) -> list[int]:
    """Primes below 2**31, largest first, whose product exceeds ``bound``."""
    found, product, n = [], 1, (1 << 31) - 1
    while product <= bound:
        if _is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """The coefficients of ``det(t - matrix)`` modulo ``p``, from the constant one up."""
    h = matrix.copy()
    n = len(h)
    for m in range(1, n - 1):  # clear what lies below the first subdiagonal
        below = np.flatnonzero(h[m:, m - 1])
        if not len(below):
            continue
        pivot = m + below[0]
        h[[m, pivot]] = h[[pivot, m]]
        h[:, [m, pivot]] = h[:, [pivot, m]]
        factors = h[m + 1:, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1:] = (h[m + 1:] - factors[:, None] * h[m] % p) % p
        h[:, m] = (h[:, m] + (h[:, m + 1:] * factors % p).sum(axis=1)) % p
    polys = np.zeros((n + 1, n + 1), np.int64)
    polys[0, 0] = 1
    for k in range(n):  # of the upper left corner with k + 1 rows
        polys[k + 1, 1:] = polys[k, :-1]
        weights, path = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = int(h[i, k]) * path % p
            path = path * int(h[i, i - 1]) % p
        polys[k + 1] = (polys[k + 1] - (weights[:, None] * polys[:k + 1] % p).sum(axis=0)) % p
    return polys[n]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The coefficients of ``det(t - matrix)``, from the constant one up.

    ``matrix`` holds integers and has no negative eigenvalue.  No coefficient then exceeds the
    product of ``1 + eigenvalue``, which is largest when all are equal.
    """
    n = len(matrix)
    bound = (1 + -(-int(np.trace(matrix)) // n)) ** n
    primes = primes_beyond(2 * bound)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = [primes[i] for i in batch.column(0).to_pylist()]
            rows = [polynomial_modulo((matrix % p).astype(np.int64), p).tolist() for p in chosen]
            yield pa.RecordBatch.from_arrays([pa.array(chosen, pa.int64()), pa.array(rows, pa.list_(pa.int64()))],
                                             names=["p", "coefficients"])

    found = spark.range(len(primes), numPartitions=min(len(primes), spark.sparkContext.defaultParallelism)) \
        .mapInArrow(reduce, "p long, coefficients array<long>").collect()
    product, out = prod(primes), [0] * (n + 1)
    for p, coefficients in found:
        rest = product // p
        unit = rest * pow(rest % p, -1, p)
        out = [a + c * unit for a, c in zip(out, coefficients)]
    return [c - product if (c := a % product) > product // 2 else c for a in out]


def roots_above(polynomial: list[int], at: int) -> int:
    """How many roots exceed ``at``, each as often as it occurs; all roots must be real.

    That is the number of sign changes in the polynomial moved by ``at`` (Descartes' rule).
    """
    c = list(polynomial)
    for i in range(len(c) - 1):
        for j in range(len(c) - 2, i - 1, -1):
            c[j] += at * c[j + 1]
    signs = [v > 0 for v in c if v]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[Decimal]:
    """The ``count`` largest roots above zero of a polynomial with real roots only, falling."""
    n = len(polynomial) - 1
    top = max(1, -polynomial[n - 1]).bit_length()  # no root exceeds their sum
    shift = max(0, ROOT_BITS - top)
    scaled = [c << shift * (n - i) for i, c in enumerate(polynomial)]  # its roots are 2**shift times as large
    found = []
    for k in range(1, min(count, roots_above(polynomial, 0)) + 1):
        low, high = 0, 1 << top + shift  # at least k roots exceed low; fewer exceed high
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if roots_above(scaled, middle) >= k else (low, middle)
        found.append(Decimal(high) / (1 << shift))
    return found


def components(matrix: np.ndarray, roots: list[Decimal]) -> np.ndarray:
    """A unit eigenvector of the symmetric integer ``matrix`` for each root, as rows.

    Equal roots get orthogonal vectors.
    """
    n, found = len(matrix), []
    exact = np.array([[Decimal(int(v)) for v in row] for row in matrix], object).reshape(n, n)

    def unit(v: np.ndarray) -> np.ndarray:
        for other in found:
            v = v - other * (other @ v)
        return v / (v @ v).sqrt()

    for root in roots:
        near = root * (1 + Decimal(10) ** -40)  # beside the root, so that the system can be solved
        rows = np.hstack([exact - near * np.eye(n, dtype=int).astype(object), np.eye(n, dtype=int).astype(object)])
        order = np.arange(n)
        for i in range(n):
            pivot = i + int(np.argmax(np.abs(rows[i:, i])))
            rows[[i, pivot]] = rows[[pivot, i]]
            rows[i] = rows[i] / rows[i, i]
            others = order != i
            rows[others] = rows[others] - rows[others, i][:, None] * rows[i]
        inverse = rows[:, n:]
        v = unit(np.array([Decimal(1 + i * i % 7) / (i + 1) for i in range(n)], object))
        for _ in range(4):
            v = unit(inverse @ v)
        found.append(v)
    return np.array(found).astype(float).reshape(len(found), n)


def project(rows: DataFrame, n: int, sums: list[int], axes: np.ndarray) -> DataFrame:
    """``rows`` with ``deviation``, the exact squared length of ``n * x - sums``, and ``whitened``, its
    product with each of ``axes``, in place of ``x``.  A deviation beyond 38 digits is NULL."""
    kept = [f for f in rows.schema if f.name != "x"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix_of(batch.column("x"))
            longest = n * max(abs(int(x.max())), abs(int(x.min()))) + max(map(abs, sums))
            kind = np.int64 if longest ** 2 * len(sums) < 1 << 63 else object
            apart = x.astype(kind) * n - np.array(sums, kind)
            deviation = [Decimal(int(v)) if v < 10 ** 38 else None for v in (apart * apart).sum(axis=1)]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(f.name) for f in kept], pa.array(deviation, pa.decimal128(38, 0)),
                 pa.array(list(apart.astype(float) @ axes.T), pa.list_(pa.float64()))],
                names=[*[f.name for f in kept], "deviation", "whitened"])

    own = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)
    return rows.mapInArrow(measure, own + "deviation decimal(38,0), whitened array<double>")


def whiten(vectors: DataFrame, count: int = 4, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per vector and principal component, up to ``count``: ``key``, ``component`` (from 1, by
    falling variance), ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    Mean and covariance are those of the different vectors, each counted once (``n``).  Vectors that
    are NULL or hold a missing or infinite entry are left out, and so are those of another length
    than most.  A direction without variance is no component, so equal vectors give no rows.
    """
    rows = vectors.select(F.col(key).alias("key"), to_grid(vector).alias("x"))
    fit = materialize(rows.select("x").where(F.size("x") > 0).distinct())
    lengths = fit.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = lengths["size"] if lengths else 0
    fit = fit.where(F.size("x") == size)
    n, sums, products = exact_sums(fit, size) if size else (0, [], np.zeros((0, 0), object))
    scatter = n * products - np.outer(np.array(sums, object), np.array(sums, object))
    trace = int(np.trace(scatter)) if size else 0
    with localcontext() as context:
        context.prec = DIGITS
        roots = largest_roots(characteristic_polynomial(vectors.sparkSession, scatter), count) if trace else []
        axes = components(scatter, roots) / np.array([[float(r.sqrt())] for r in roots]).reshape(-1, 1)
        explained = [float(r / trace) for r in roots]
    pairs = [(i, j) for i in range(len(roots)) for j in range(i + 1)]
    spread = project(fit, n, sums, axes).agg(F.count("*"), *[
        F.avg(F.get("whitened", F.lit(i)) * F.get("whitened", F.lit(j))) for i, j in pairs]).first()[1:]
    error = max((abs(v - (i == j)) for v, (i, j) in zip(spread, pairs)), default=0.0)
    placed = project(rows.where(F.size("x") == size), n, sums, axes)
    return placed.select("key", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        F.col("key").alias(key), (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        "whitened", F.get(F.array(*[F.lit(e) for e in explained]).cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"))
