"""Largest eigenvalues and their eigenvectors of a symmetric integer matrix without negative eigenvalues.

The characteristic polynomial is exact: its remainders by many primes, each from a Hessenberg form of the matrix, are
joined by the Chinese remainder theorem. All its roots are real, so Descartes' rule of signs counts the roots above any
number exactly; halving intervals isolates them to far more digits than a double has, however close they lie. Inverse
iteration finds the null space of the matrix less each root, and corrects it by residuals in exact integers.

The work depends on the size of the matrix alone. Primes are independent, and dealt out to Spark's tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Primes for each task, and bits to which roots are found, counted from the largest that a root can be.
PRIMES_PER_TASK = 16
ROOT_BITS = 128


def _primes(bits: int) -> list[int]:
    """Primes below 2^31, from the largest down, whose product has more than ``bits`` bits."""
    found, candidate, product = [], (1 << 31) - 1, 0.0
    while product <= bits:
        odd = candidate - 1
        twos = (odd & -odd).bit_length() - 1
        for base in (2, 3, 5, 7):  # Miller and Rabin's test; exact below 3.2e9 with these bases
            x = pow(base, odd >> twos, candidate)
            if x != 1 and all(pow(x, 1 << i, candidate) != odd for i in range(twos)):
                break
        else:
            found.append(candidate)
            product += math.log2(candidate)
        candidate -= 2
    return found


def polynomial_by_primes(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Coefficients of the characteristic polynomial by each prime, the constant first."""
    p, q, d = primes[:, None], primes[:, None, None], len(matrix)
    h = np.stack([(matrix % int(prime)).astype(np.int64) for prime in primes])
    each = np.arange(len(primes))
    for k in range(d - 2):
        pivot = k + 1 + (h[:, k + 1 :, k] != 0).argmax(axis=1)
        h[each, pivot], h[:, k + 1] = h[:, k + 1].copy(), h[each, pivot]
        h[each, :, pivot], h[:, :, k + 1] = h[:, :, k + 1].copy(), h[each, :, pivot]
        inverse = [pow(int(x), -1, int(prime)) if x else 0 for x, prime in zip(h[:, k + 1, k], primes, strict=True)]
        times = h[:, k + 2 :, k] * np.array(inverse)[:, None] % p
        h[:, k + 2 :] = (h[:, k + 2 :] - times[:, :, None] * h[:, k + 1, None] % q) % q
        h[:, :, k + 1] = (h[:, :, k + 1] + (h[:, :, k + 2 :] * times[:, None] % q).sum(axis=2)) % p
    of_leading = np.zeros((len(primes), d + 1, d + 1), dtype=np.int64)  # polynomials of the leading blocks
    of_leading[:, 0, 0] = 1
    for k in range(1, d + 1):
        shares, below = np.empty((len(primes), k), dtype=np.int64), np.ones(len(primes), dtype=np.int64)
        for i in range(k - 1, -1, -1):
            shares[:, i] = h[:, i, k - 1] * below % primes
            below = below * h[:, i, i - 1] % primes
        of_leading[:, k, 1:] = of_leading[:, k - 1, :-1]
        of_leading[:, k] = (of_leading[:, k] - (shares[:, :, None] * of_leading[:, :k] % q).sum(axis=1)) % p
    return of_leading[:, d]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, the constant first, of a matrix of Python integers without negative eigenvalues."""
    d, trace = len(matrix), int(np.trace(matrix))
    primes = _primes(math.ceil(d * math.log2(2 + trace // d)) + 2)
    shared = spark.sparkContext.broadcast((matrix, np.array(primes, dtype=np.int64)))

    def remainders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix, primes = shared.value
        for batch in batches:
            for start in batch.column(0).to_pylist():
                own = primes[start : start + PRIMES_PER_TASK]
                rows = polynomial_by_primes(matrix, own)
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array([*rows], pa.list_(pa.int64()))], ["prime", "rest"])

    tasks = -(-len(primes) // PRIMES_PER_TASK)
    parts = spark.range(0, len(primes), PRIMES_PER_TASK, tasks).mapInArrow(remainders, "prime long, rest array<long>").toArrow()
    coefficients, product = [0] * (d + 1), 1
    for prime, rest in zip(*(parts[name].to_pylist() for name in ("prime", "rest")), strict=True):
        inverse = pow(product, -1, prime)
        coefficients = [c + product * ((r - c) * inverse % prime) for c, r in zip(coefficients, rest, strict=True)]
        product *= prime
    return [c - product if 2 * c > product else c for c in coefficients]


def _roots_above(polynomial: list[int], x: int) -> int:
    """How many roots of a polynomial with real roots alone exceed ``x``, repeated ones counted each time."""
    shifted = polynomial[:]
    for start in range(len(shifted) - 1):
        for i in range(len(shifted) - 2, start - 1, -1):
            shifted[i] += x * shifted[i + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_roots(polynomial: list[int], count: int) -> tuple[list[int], int]:
    """The ``count`` largest of the roots above 0, and the bits by which they are scaled up.

    All roots must be real and none negative. Each is found to within 1 after scaling.
    """
    d = len(polynomial) - 1
    limit = -polynomial[d - 1]  # the sum of all roots
    bits = max(0, ROOT_BITS - limit.bit_length())
    scaled = [c << bits * (d - i) for i, c in enumerate(polynomial)]
    found: list[int] = []
    above = {0: _roots_above(scaled, 0), (limit << bits) + 1: 0}
    for nth in range(1, min(count, above[0]) + 1):
        low = max(x for x, n in above.items() if n >= nth)
        high = min(x for x, n in above.items() if n < nth)
        while above[low] - above[high] > 1 and high - low > 1:
            middle = (low + high) // 2
            above[middle] = _roots_above(scaled, middle)
            low, high = (middle, high) if above[middle] >= nth else (low, middle)
        while high - low > 1:  # one root: the polynomial's sign tells the side
            middle, value = (low + high) // 2, 0
            for c in reversed(scaled):
                value = value * middle + c
            low, high = (low, middle) if value == 0 or (value < 0) == (nth % 2 == 0) else (middle, high)
        found.append(high)
    return found, bits


def eigenvectors(matrix: np.ndarray, roots: list[int], bits: int) -> np.ndarray:
    """A unit vector in the null space of the matrix less each root, as columns; orthogonal also for equal roots."""
    d, trace = len(matrix), max(1, int(np.trace(matrix)))
    scaled = np.array([[int(x) / trace for x in row] for row in matrix]).reshape(d, d)
    found = np.zeros((d, 0))

    def unit(vector: np.ndarray) -> np.ndarray:
        for _ in range(2):
            vector = vector - found @ (found.T @ vector)
        return vector / np.linalg.norm(vector)

    for root in roots:
        near = scaled - np.eye(d) * (root / (trace << bits) * (1 + 2.0**-45) + 2.0**-52)
        vector = unit(np.random.default_rng(len(found.T)).normal(size=d))
        for _ in range(4):
            vector = unit(np.linalg.solve(near, vector))
        for _ in range(2):
            whole = np.array([int(x * 2**60) for x in vector], dtype=object)
            rest = np.array([int(x) / (trace << bits + 60) for x in (matrix @ whole << bits) - root * whole])
            step = np.linalg.solve(near, rest)
            vector = unit(vector - (step - vector * (vector @ step)))
        found = np.column_stack([found, vector])
    return found
