"""Whiten embeddings along exact principal components.

Vectors hold whole numbers, so the scatter matrix of the different vectors is
exact, and so is its characteristic polynomial: tasks compute it modulo one
prime each, after reducing the matrix to Hessenberg form, and the remainders
are put together.  All its roots are real.  Then the number of roots above a
point is the number of sign changes after a shift to that point, which isolates
each root by halving an interval, repeated roots included.  Inverse iteration with
long decimals finds the null space that belongs to the root.

Only sums per pair of dimensions reach the driver, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayflow.llm.topk import quantised

COMPONENTS = 16
STEPS = 64
LARGEST = 1 << 40
_PLACES = 64  # binary places to which a root is known
_DIGITS = 80
_TOP_PRIME = (1 << 31) - 1


def _exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left.T @ right`` of whole numbers, as Python integers.

    Float products are exact as long as no sum passes 2**53, so only that many
    rows are multiplied at once.
    """
    most = int(max(np.abs(left).max(initial=0), np.abs(right).max(initial=0))) ** 2
    rows = (1 << 53) // max(most, 1)
    if rows < 1:
        return left.astype(object).T @ right.astype(object)
    total = np.zeros((left.shape[1], right.shape[1]), object)
    for at in range(0, len(left), rows):
        total += (left[at:at + rows].T.astype(float) @ right[at:at + rows].astype(float)).astype(np.int64).astype(object)
    return total


def scatter(vectors: DataFrame, dims: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of rows n, sums S per dimension, and n * sum(x x') - S S', all exact, for a column ``vector``."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((dims + 1, dims + 1), object)
        for batch in batches:
            if len(batch):
                rows = np.column_stack([np.ones(len(batch), np.int64), np.stack(batch["vector"].to_numpy())])
                total += _exact_products(rows, rows)
        at = np.triu_indices(dims + 1)
        yield pd.DataFrame({"slot": at[0] * (dims + 1) + at[1], "total": [Decimal(int(v)) for v in total[at]]})

    sums = vectors.select("vector").mapInPandas(partial, "slot long, total decimal(38,0)").groupBy("slot").agg(F.sum("total").alias("total"))
    whole = np.zeros((dims + 1, dims + 1), object)
    for row in sums.collect():  # one row for each pair of dimensions
        a, b = divmod(row["slot"], dims + 1)
        whole[a, b] = whole[b, a] = int(row["total"])
    n, each = whole[0, 0], whole[0, 1:]
    return n, each, n * whole[1:, 1:] - np.outer(each, each)


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo a prime below 2**31, the constant first."""
    d = len(matrix)
    h = (matrix % prime).astype(np.int64)
    for k in range(d - 2):
        below = np.flatnonzero(h[k + 1:, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, prime) % prime
        h[k + 2:] = (h[k + 2:] - factors[:, None] * h[k + 1] % prime) % prime
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factors % prime).sum(axis=1)) % prime
    leading = np.zeros((d + 1, d + 1), np.int64)  # row k: the polynomial of the first k rows and columns
    leading[0, 0] = 1
    for k in range(1, d + 1):
        weights, product = np.empty(k, np.int64), 1
        for i in range(k - 1, -1, -1):
            weights[i] = int(h[i, k - 1]) * product % prime
            product = product * int(h[i, i - 1]) % prime if i else 0
        leading[k, 1:] = leading[k - 1, :-1]
        leading[k] = (leading[k] - (leading[:k] * weights[:, None] % prime).sum(axis=0)) % prime
    return leading[d]


def _primes(bits: int) -> list[int]:
    """The largest primes below 2**31 whose product has more than ``bits`` bits."""
    sieve = np.ones(1 << 16, bool)
    sieve[:2] = False
    for i in range(2, 1 << 8):
        if sieve[i]:
            sieve[i * i::i] = False
    small, found, candidate = np.flatnonzero(sieve), [], _TOP_PRIME
    while len(found) * 30 <= bits:
        if (candidate % small).all():
            found.append(candidate)
        candidate -= 2
    return found


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients for a symmetric matrix of integers without negative roots, the constant first."""
    d = len(matrix)
    # Coefficients are sums of products of roots, largest when all roots are equal.
    bound = max(comb(d, k) * (int(np.trace(matrix)) // d + 1) ** k for k in range(d + 1))
    primes = _primes(bound.bit_length() + 1)

    def remainders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "coefficients": [polynomial_modulo(matrix, primes[i]) for i in batch["id"]]})

    rows = spark.range(len(primes)).mapInPandas(remainders, "id long, coefficients array<long>").collect()
    total, product = np.zeros(d + 1, object), 1
    for row in rows:
        prime = primes[row["id"]]
        step = (np.array(row["coefficients"], object) - total) * pow(product, -1, prime) % prime
        total, product = total + step * product, product * prime
    return [int(c) if 2 * c < product else int(c - product) for c in total]


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots, repeats included, exceed ``point``, if all roots are real."""
    shifted = np.array(polynomial[::-1], object)
    for end in range(len(shifted), 1, -1):
        for i in range(1, end):
            shifted[i] += shifted[i - 1] * point
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def root(polynomial: list[int], number: int, top: int) -> tuple[int, int, int]:
    """The ``number``-th largest root in units of 2**-64 (rounded up), how many are larger, and how many are equal."""
    scaled = [c << _PLACES * (len(polynomial) - 1 - i) for i, c in enumerate(polynomial)]
    low, high = -1, (top + 1) << _PLACES
    while high - low > 1:
        middle = (low + high) // 2
        if roots_above(scaled, middle) >= number:
            low = middle
        else:
            high = middle
    larger = roots_above(scaled, high)
    return high, larger, roots_above(scaled, low) - larger


def null_space(matrix: np.ndarray, value: Decimal, size: int) -> np.ndarray:
    """``size`` orthonormal columns that ``matrix`` maps to ``value`` times themselves, by inverse iteration."""
    d = len(matrix)
    lower = np.array([[Decimal(int(v)) for v in row] for row in matrix], object).reshape(d, d)
    lower[np.diag_indices(d)] -= value
    tiny = (abs(lower).max() + 1) * Decimal(10) ** (10 - _DIGITS)
    order = np.arange(d)
    for k in range(d):
        pivot = k + int(np.argmax(abs(lower[k:, k])))
        lower[[k, pivot]], order[[k, pivot]] = lower[[pivot, k]], order[[pivot, k]]
        if abs(lower[k, k]) < tiny:
            lower[k, k] = tiny
        lower[k + 1:, k] /= lower[k, k]
        lower[k + 1:, k + 1:] -= np.outer(lower[k + 1:, k], lower[k, k + 1:])
    start = np.random.Generator(np.random.PCG64(0)).integers(1, 1 << 20, (d, size))
    found = np.array([[Decimal(int(v)) for v in row] for row in start], object).reshape(d, size)
    for _ in range(3):
        found = found[order]
        for k in range(d):
            found[k + 1:] -= np.outer(lower[k + 1:, k], found[k])
        for k in range(d - 1, -1, -1):
            found[k] /= lower[k, k]
            found[:k] -= np.outer(lower[:k, k], found[k])
        for j in range(size):
            for _ in range(2):
                found[:, j] = found[:, j] / (found[:, j] @ found[:, j]).sqrt()
                for i in range(j):
                    found[:, j] -= found[:, i] * (found[:, i] @ found[:, j])
            found[:, j] = found[:, j] / (found[:, j] @ found[:, j]).sqrt()
    return found


def principal_components(spark: SparkSession, matrix: np.ndarray, wanted: int = COMPONENTS) -> list[tuple[float, float, list[float]]]:
    """Per component with a positive root, the largest first: share of the trace, square root of the root, unit vector."""
    top = int(np.trace(matrix)) if len(matrix) else 0
    if not top:
        return []
    polynomial = characteristic_polynomial(spark, matrix)
    count = min(wanted, roots_above(polynomial, 0))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number in batch["id"]:
                with localcontext(prec=_DIGITS):
                    units, larger, equal = root(polynomial, int(number), top)
                    vector = null_space(matrix, Decimal(units) / (1 << _PLACES), equal)[:, int(number) - 1 - larger]
                    # The quotient of the found vector is closer to the root than the interval.
                    value = sum(a * Decimal(int(m)) * b for a, row in zip(vector, matrix) for m, b in zip(row, vector))
                    yield pd.DataFrame({"id": [number], "share": [float(value / top)], "scale": [float(value.sqrt())],
                                        "vector": [[float(v) for v in vector]]})

    numbers = spark.range(1, count + 1, numPartitions=count)
    rows = numbers.mapInPandas(solve, "id long, share double, scale double, vector array<double>").collect()
    return [(r["share"], r["scale"], r["vector"]) for r in sorted(rows)]


def whitened(vectors: DataFrame, wanted: int = COMPONENTS) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for every row and component.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers).  Components come
    from the n different vectors; each row is projected on them, over their
    standard deviation.  ``explained`` is a component's share of the variance,
    ``deviation`` the sum over dimensions of (n x - S)**2, null where it does not fit a
    long.  Rows with a null vector, one of another length than most, or one with a
    number beyond 2**40 take no part.  Components without variance are left
    out, so fewer than two different vectors give no rows.  Repeated rows come
    out repeated.
    """
    spark = vectors.sparkSession
    usable = vectors.where(F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull() | (F.abs(x) > LARGEST)))
    usual = usable.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims = usual["dims"] if usual else 0
    usable = usable.where(F.size("vector") == dims).select("vec_id", "vector")
    distinct = usable.select("vector").distinct()
    n, sums, matrix = scatter(distinct, dims)
    found = principal_components(spark, matrix, wanted)
    k = len(found)
    weights = np.array([np.array(vector) / scale for _, scale, vector in found]).reshape(k, dims).T
    shares = [share for share, *_ in found]
    safe = n * LARGEST + max(map(abs, sums), default=0) < 1 << 62

    def centred(vectors: pd.Series) -> np.ndarray:
        rows = np.stack(vectors.to_numpy())
        return n * rows - sums.astype(np.int64) if safe else n * rows.astype(object) - sums

    def second_moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((k, k))
        for batch in batches:
            if len(batch):
                rows = centred(batch["vector"]).astype(float) @ weights
                total += rows.T @ rows
        yield pd.DataFrame({"slot": range(k * k), "total": total.ravel()})

    @F.pandas_udf("deviation long, values array<double>")
    def project(vectors: pd.Series) -> pd.DataFrame:
        rows = centred(vectors) if len(vectors) else np.empty((0, dims))
        squares = [int(s) for s in (rows.astype(object) ** 2).sum(axis=1)]
        return pd.DataFrame({"deviation": pd.array([s if s < 1 << 63 else None for s in squares], "Int64"),
                             "values": list(rows.astype(float) @ weights)})

    error = 0.0
    if k:
        moments = distinct.mapInPandas(second_moments, "slot int, total double").groupBy("slot").agg(F.sum("total").alias("total"))
        error = max(abs(r["total"] / n - (r["slot"] % (k + 1) == 0)) for r in moments.collect())
    projected = usable.select("vec_id", project("vector").alias("found"))
    explained = F.array(*map(F.lit, shares)).cast("array<double>")
    return projected.select("vec_id", "found.deviation", F.posexplode("found.values").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def whitening_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored embedding, in steps of 1/64, on the first 16 components."""
    stored = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return whitened(stored.select("vec_id", quantised(F.col("embedding"), STEPS).alias("vector")))
