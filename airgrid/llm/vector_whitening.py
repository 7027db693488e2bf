"""Whiten embeddings exactly: fixed-point vectors, their characteristic polynomial, its roots.

1. Vectors become integers, and the tasks add up their scatter matrix without rounding.
2. The characteristic polynomial of that integer matrix is computed modulo many primes, a few
   primes a task, by reduction to Hessenberg form. Chinese remaindering gives its integer coefficients.
3. All its roots are real, so the sign changes of the shifted polynomial count the roots above any
   bound. Bisection isolates the largest roots, the eigenvalues, to 120 bits.
4. Inverse iteration in long integers gives each eigenvalue's vector, the component, to double precision,
   close and repeated eigenvalues included.

The driver holds one matrix and one polynomial, whose sizes depend on the length of the vectors alone.
Work on them grows with at least the cube of that length, which suits vectors of up to a few hundred numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from itertools import accumulate, count, islice
from math import isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.vectors import is_finite, matrix, usual_length
from airgrid.sources.tables import read_table

PRIMES_A_TASK = 16
ROOT_BITS = 120  # precision of an eigenvalue, relative to the sum of all
LIMB = 1 << 64  # sums leave a task in two parts that fit Spark's decimals
LARGEST = 2.0 ** 60  # a component beyond this has no fixed-point form


def fixed_point(vector: str, scale: int, offset: int) -> Column:
    """floor(scale * component) + offset for each component, in integers."""
    return F.transform(F.col(vector).cast("array<double>"), lambda c: F.floor(c * scale) + F.lit(offset).cast("long"))


def products(rows: np.ndarray) -> np.ndarray:
    """rows' x rows in Python integers, without rounding."""
    most = int(np.abs(rows).max(initial=1))
    step = 2 ** 53 // most ** 2  # so many rows have sums that doubles hold exactly
    if not step:
        exact = rows.astype(object)
        return exact.T @ exact
    parts = (rows[at:at + step].astype(float) for at in range(0, len(rows), step))
    return sum((part.T @ part).astype(np.int64).astype(object) for part in parts)


def scatter(vectors: DataFrame, length: int, origin: list[int]) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count n, sums S and scatter n * X'X - SS' of the integer vectors ``x``, less ``origin``."""
    i, j = np.triu_indices(length + 1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                rows = matrix(batch, "x") - np.array(origin)
                total = total + products(np.hstack([np.ones((len(rows), 1), np.int64), rows]))
        if not isinstance(total, int):
            high, low = zip(*(divmod(int(v), LIMB) for v in total[i, j]), strict=True)
            sums = [pa.array(map(Decimal, part), pa.decimal128(38, 0)) for part in (high, low)]
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), *sums], ["i", "j", "high", "low"])

    parts = vectors.select("x").mapInArrow(add, "i long, j long, high decimal(38,0), low decimal(38,0)")
    full = np.zeros((length + 1, length + 1), object)
    for row in parts.groupBy("i", "j").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect():
        full[row["i"], row["j"]] = full[row["j"], row["i"]] = int(row["high"]) * LIMB + int(row["low"])
    n, sums = full[0, 0], full[0, 1:]
    return n, sums, n * full[1:, 1:] - np.outer(sums, sums)


def primes() -> Iterator[int]:
    """Primes from 2^31 downwards; products of two residues fit 64 bits."""
    sieve = np.ones(isqrt(2 ** 31) + 1, bool)
    for p in range(2, isqrt(len(sieve)) + 1):
        sieve[p * p::p] = False
    small = np.flatnonzero(sieve)[2:]
    return (p for p in count(2 ** 31 - 1, -2) if (p % small).all())


def polynomial_residues(square: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Coefficients of det(xI - square), constant first, modulo each prime of ``p``."""
    size, every = len(square), np.arange(len(p))
    h = np.stack([(square % int(q)).astype(np.int64) for q in p])
    p1, p2 = p[:, None], p[:, None, None]
    for m in range(1, size - 1):
        pivot = m + (h[:, m:, m - 1] != 0).argmax(1)
        h[every, m], h[every, pivot] = h[every, pivot], h[every, m]
        h[every, :, m], h[every, :, pivot] = h[every, :, pivot], h[every, :, m]
        inverse = np.array([pow(int(a), int(q) - 2, int(q)) for a, q in zip(h[:, m, m - 1], p, strict=True)])
        factor = h[:, m + 1:, m - 1] * inverse[:, None] % p1
        h[:, m + 1:] = (h[:, m + 1:] - factor[:, :, None] * h[:, m, None] % p2) % p2
        h[:, :, m] = (h[:, :, m] + (h[:, :, m + 1:] * factor[:, None] % p2).sum(2)) % p1
    # Polynomials of the leading blocks, each from the smaller ones.
    blocks = np.zeros((len(p), size + 1, size + 1), np.int64)
    blocks[:, 0, 0] = 1
    for k in range(size):
        weight, below = np.empty((len(p), k + 1), np.int64), np.ones(len(p), np.int64)
        for i in range(k, -1, -1):
            weight[:, i] = h[:, i, k] * below % p
            if i:
                below = below * h[:, i, i - 1] % p
        lower = (weight[:, :, None] * blocks[:, :k + 1] % p2).sum(1)
        blocks[:, k + 1, 1:] = blocks[:, k, :-1]
        blocks[:, k + 1] = (blocks[:, k + 1] - lower) % p1
    return blocks[:, size]


def characteristic_polynomial(spark: SparkSession, square: np.ndarray) -> list[int]:
    """Integer coefficients of det(xI - square), constant first, for a positive semidefinite matrix."""
    size = len(square)
    bound = 2 * (2 + int(np.trace(square)) // size) ** size  # on twice the size of any coefficient
    moduli = list(islice(primes(), bound.bit_length() // 30 + 1))
    tasks = [(moduli[at:at + PRIMES_A_TASK],) for at in range(0, len(moduli), PRIMES_A_TASK)]

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in batch.column("primes").to_pylist():
                residues = polynomial_residues(square, np.array(some))
                yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(residues.tolist())], ["prime", "residues"])

    dealt = spark.createDataFrame(tasks, "primes array<long>").repartition(len(tasks))
    found = dealt.mapInArrow(reduce, "prime long, residues array<long>").collect()
    whole = prod(moduli)
    units = [whole // row["prime"] * pow(whole // row["prime"], -1, row["prime"]) for row in found]
    sums = (sum(unit * row["residues"][k] for unit, row in zip(units, found, strict=True)) % whole for k in range(size + 1))
    return [value - whole if 2 * value > whole else value for value in sums]


def roots_above(coefficients: list[int], bound: int) -> int:
    """Roots greater than ``bound``, repeated ones as often, if all are real (rule of signs)."""
    shifted = coefficients[::-1]
    for end in range(len(shifted), 1, -1):
        shifted[:end] = accumulate(shifted[:end], lambda carry, c: carry * bound + c)
    signs = [value > 0 for value in shifted if value]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(coefficients: list[int], wanted: int, bound: int) -> list[int]:
    """The ``wanted`` largest roots, in falling order, each rounded up to an integer; all lie in 0 to ``bound``."""
    roots = []
    for rank in range(1, wanted + 1):
        low, high = 0, bound
        above_low, above_high = roots_above(coefficients, low), 0
        while high - low > 1 and above_low - above_high > 1:
            middle = (low + high) // 2
            above = roots_above(coefficients, middle)
            if above >= rank:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        while high - low > 1:  # one root is left, so the polynomial changes its sign there
            middle, value = (low + high) // 2, 0
            for c in reversed(coefficients):
                value = value * middle + c
            # With m roots above, the polynomial has the sign of (-1)^m.
            low, high = (low, middle) if value == 0 or (value > 0) == (above_high % 2 == 0) else (middle, high)
        roots.append(high)
    return roots


def solve(square: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solution of square * x = right in integers, rounded; elimination with 256 fractional bits."""
    rows, size = np.column_stack([square, right]), len(square)
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(rows[k:, k])))
        rows[[k, pivot]] = rows[[pivot, k]]
        rows[k, k] = rows[k, k] or 1
        factor = (rows[k + 1:, k] << 256) // rows[k, k]
        rows[k + 1:, k:] -= np.outer(factor, rows[k, k:]) >> 256
    x = np.zeros(size, object)
    for k in range(size - 1, -1, -1):
        x[k] = (rows[k, size] - rows[k, k + 1:size] @ x[k + 1:]) // rows[k, k]
    return x


def components(square: np.ndarray, roots: list[int], shift: int) -> np.ndarray:
    """Unit eigenvectors, as columns, for eigenvalues given as roots / 2^shift."""
    size, random = len(square), np.random.default_rng(0)
    found = np.zeros((size, 0))
    for root in roots:
        shifted = (square << (shift + 64)) - np.diag(np.full(size, root << 64, object))
        x = random.integers(-2 ** 60, 2 ** 60, size).astype(object)
        for _ in range(2):
            x = solve(shifted, x << (2 * ROOT_BITS + 256))
            x = x >> max(0, int(np.abs(x).max()).bit_length() - 200)
        vector = (x / np.abs(x).max()).astype(float)
        for _ in range(2):  # parts the vectors of a repeated eigenvalue
            vector = vector - found @ (found.T @ vector)
            vector /= np.sqrt(vector @ vector)
        found = np.column_stack([found, vector])
    return found


def whiten_vectors(vectors: DataFrame, wanted: int = 8, scale: int = 1024, offset: int = 100_000) -> DataFrame:
    """One row per vector and component, for the ``wanted`` leading components.

    Columns: ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (vectors fitted on), ``deviation``
    (squared distance from the mean times n squared, exact), ``whitened`` (the centred vector on the component, in
    standard deviations), ``explained`` (the component's share of all variance) and ``identity_error`` (by how much
    the covariance of ``whitened`` misses the identity at most, over all vectors).

    Distances count in fixed-point units: a component c is floor(scale * c) + offset. Vectors that are
    null, hold null or non-finite components or ones beyond 2^60 units, or are not of the usual length are left out.
    Repeated rows count as often as they occur. Components without variance are left out, so one vector, equal
    vectors and an empty table give no rows. Other columns are ignored.
    """
    spark = vectors.sparkSession
    usable = vectors.where(is_finite("embedding")).where(
        F.forall("embedding", lambda c: F.abs(c.cast("double") * scale) < LARGEST))
    length = usual_length(usable, "embedding")
    empty = spark.createDataFrame([], "vec_id long, component int, n long, deviation decimal(38,0), whitened double, "
                                      "explained double, identity_error double")
    if not length:
        return empty
    integers = usable.where(F.size("embedding") == length).select("vec_id", fixed_point("embedding", scale, offset).alias("x"))
    origin = integers.first()["x"]  # any vector: it keeps the sums small and falls out of all results
    n, sums, square = scatter(integers, length, origin)
    trace = int(np.trace(square))
    if not trace:
        return empty
    polynomial = characteristic_polynomial(spark, square)
    rank = length - next(k for k, c in enumerate(polynomial) if c)
    shift = max(0, ROOT_BITS - trace.bit_length())
    scaled = [c << shift * (length - k) for k, c in enumerate(polynomial)]
    roots = largest_roots(scaled, min(wanted, rank), trace << shift)
    deviations = np.sqrt([root / (n * n << shift) for root in roots])
    onto = components(square, roots, shift) / deviations
    explained = np.array([root / (trace << shift) for root in roots])
    kept = len(roots)

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        """n * x - S, in 64 bits where the sum of squares fits."""
        rows = matrix(batch, "x") - np.array(origin)
        most = n * int(np.abs(rows).max(initial=0)) + max(abs(int(s)) for s in sums)
        kind = np.int64 if length * most ** 2 < 2 ** 63 else object
        return rows.astype(kind) * n - sums.astype(kind)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((kept, kept))
        for batch in batches:
            if batch.num_rows:
                white = (centred(batch) / n).astype(float) @ onto
                total += white.T @ white
        i, j = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total.ravel())], ["i", "j", "total"])

    covariance = integers.mapInArrow(spread, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total") / n)
    error = max(abs(value - (i == j)) for i, j, value in covariance.collect())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = centred(batch)
            far = [Decimal(int(v)) for v in (rows * rows).sum(1)]
            white = (rows / n).astype(float) @ onto
            fits = pa.array([v if v < 10 ** 38 else None for v in far], pa.decimal128(38, 0))
            each = pa.array(np.repeat(np.arange(len(rows)), kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(each), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(rows))),
                 fits.take(each), pa.array(white.ravel()), pa.array(np.tile(explained, len(rows)))],
                ["vec_id", "component", "deviation", "whitened", "explained"])

    kind = dict(integers.dtypes)["vec_id"]
    return integers.mapInArrow(
        project, f"vec_id {kind}, component int, deviation decimal(38,0), whitened double, explained double",
    ).select("vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained",
             F.lit(float(error)).alias("identity_error"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings on their eight leading components; ``deviation`` is null where 64 bits do not hold it."""
    rows = whiten_vectors(read_table(spark, data_dir, "embeddings"))
    return rows.withColumn("deviation", F.col("deviation").try_cast("long"))
