"""Eigenvalues and eigenvectors of symmetric integer matrices, from the exact characteristic polynomial.

The polynomial is computed modulo many primes (each an independent task for Spark), put together by
Chinese remaindering, and its roots are cut out by counting. All of its roots are real, so the sign
changes of the polynomial shifted to a point tell exactly how many roots lie above that point, repeated
ones included. A vector of the null space of ``matrix - root`` comes from inverse iteration, corrected by
residuals in integer arithmetic.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

# Bits to which a root is known, counted from its highest one.
ROOT_BITS = 70
# Binary places of the vectors while they are corrected.
VECTOR_BITS = 80


def _is_prime(n: int) -> bool:
    """Miller-Rabin with bases that decide every number below 3.2e9."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x in (1, n - 1):
            continue
        for _ in range(twos - 1):
            x = x * x % n
            if x == n - 1:
                break
        else:
            return False
    return True


def primes_with(bits: float) -> list[int]:
    """The largest 31-bit primes whose product has more than ``bits`` bits."""
    found, have, n = [], 0.0, 2**31 - 1
    while have <= bits:
        if _is_prime(n):
            found.append(n)
            have += math.log2(n)
        n -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """The characteristic polynomial modulo ``p``, constant term first, through a Hessenberg form."""
    a = np.array([[int(v) % p for v in row] for row in matrix], np.int64)
    d = len(a)
    for k in range(1, d - 1):
        below = np.flatnonzero(a[k:, k - 1])
        if not len(below):
            continue
        r = k + below[0]
        a[[k, r]] = a[[r, k]]
        a[:, [k, r]] = a[:, [r, k]]
        factor = a[k + 1 :, k - 1] * pow(int(a[k, k - 1]), -1, p) % p
        a[k + 1 :] = (a[k + 1 :] - factor[:, None] * a[k] % p) % p
        a[:, k] = (a[:, k] + (a[:, k + 1 :] * factor % p).sum(axis=1)) % p
    # Polynomials of the leading blocks, each from the smaller ones.
    leading = np.zeros((d + 1, d + 1), np.int64)
    leading[0, 0] = 1
    for k in range(1, d + 1):
        q = np.roll(leading[k - 1], 1) - a[k - 1, k - 1] * leading[k - 1] % p
        below = 1
        for i in range(1, k):
            below = below * int(a[k - i, k - i - 1]) % p
            if not below:
                break
            q -= int(a[k - i - 1, k - 1]) * below % p * leading[k - i - 1] % p
        leading[k] = q % p
    return leading[d].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of ``det(x - matrix)``, constant term first, for a matrix of Python integers whose
    eigenvalues are not negative. Each prime is a row that an executor works on."""
    d, trace = len(matrix), sum(matrix.diagonal())
    # The sums of products of k eigenvalues are largest when all eigenvalues are equal.
    mean = math.log2(trace) - math.log2(d) if trace else 0.0
    most = max((math.lgamma(d + 1) - math.lgamma(k + 1) - math.lgamma(d - k + 1)) / math.log(2) + k * mean for k in range(d + 1))
    primes = primes_with(most + 8)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rest = [polynomial_modulo(matrix, int(p)) for p in batch["p"]]
            yield pd.DataFrame({"p": batch["p"], "rest": rest})

    rows = spark.createDataFrame([(p,) for p in primes], "p long").repartition(min(len(primes), 32))
    residues = {r.p: r.rest for r in rows.mapInPandas(reduce, "p long, rest array<long>").collect()}
    product = math.prod(primes)
    parts = [(product // p * pow(product // p, -1, p), residues[p]) for p in primes]
    found = [sum(part * rest[i] for part, rest in parts) % product for i in range(d + 1)]
    return [c - product if c > product // 2 else c for c in found]


def roots_above(polynomial: list[int], at: int) -> int:
    """How many roots exceed ``at``, for a polynomial whose roots are all real."""
    c = list(polynomial)
    for i in range(len(c) - 1):
        for j in range(len(c) - 2, i - 1, -1):
            c[j] += at * c[j + 1]
    signs = [v > 0 for v in c if v]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _value(polynomial: list[int], at: int) -> int:
    total = 0
    for c in reversed(polynomial):
        total = total * at + c
    return total


def largest_roots(polynomial: list[int], k: int) -> list[tuple[Fraction, int]]:
    """The ``k`` largest positive roots with their multiplicities, largest first, to ``ROOT_BITS`` bits.

    The last one is given with its whole multiplicity. Fewer are returned if there are no more."""
    d = len(polynomial) - 1
    positive = d - next(i for i, c in enumerate(polynomial) if c)
    k = min(k, positive)
    places = ROOT_BITS
    while True:
        scaled = [c << places * (d - i) for i, c in enumerate(polynomial)]
        top = (-polynomial[d - 1] << places) + 1
        found, open_ends = [], [(0, top, positive, 0)]
        while open_ends:
            low, high, above_low, above_high = open_ends.pop()
            if above_low == above_high or above_high >= k:
                continue
            if above_low - above_high == 1:
                sign = _value(scaled, high) > 0
                while high - low > max(1, high >> ROOT_BITS):
                    mid = (low + high) // 2
                    value = _value(scaled, mid)
                    if value == 0:
                        low = high = mid
                    elif (value > 0) == sign:
                        high = mid
                    else:
                        low = mid
                found.append((high, 1))
            elif high - low <= max(1, high >> ROOT_BITS):
                found.append((high, above_low - above_high))
            else:
                mid = (low + high) // 2
                above = roots_above(scaled, mid)
                open_ends += [(low, mid, above_low, above), (mid, high, above, above_high)]
        found.sort(reverse=True)
        if not found or found[-1][0] >> ROOT_BITS:
            return [(Fraction(r, 1 << places), m) for r, m in found]
        places *= 2


def null_space(matrix: np.ndarray, root: Fraction, size: int) -> np.ndarray:
    """``size`` orthonormal columns that ``matrix`` multiplies by ``root``, to double precision."""
    d = len(matrix)
    part, whole = root.numerator, root.denominator
    exact = np.array([[int(matrix[i][j]) * whole - (part if i == j else 0) for j in range(d)] for i in range(d)], object)
    norm = max(abs(v) for v in exact.ravel()) or 1
    rough = np.array([[v / norm for v in row] for row in exact])
    found = np.linalg.qr(np.random.default_rng(d).normal(size=(d, size)))[0]
    for _ in range(4):
        found = np.linalg.qr(np.linalg.solve(rough + 2.0**-46 * np.eye(d), found))[0]
    fixed = np.array([[round(Fraction(v) * 2**VECTOR_BITS) for v in row] for row in found], object)
    for _ in range(3):
        wrong = np.array([[v / (norm << VECTOR_BITS) for v in row] for row in exact.dot(fixed)])
        edge = np.block([[rough, found], [found.T, np.zeros((size, size))]])
        step = np.linalg.solve(edge, np.vstack([-wrong, np.zeros((size, size))]))[:d]
        fixed = fixed + np.array([[round(Fraction(v) * 2**VECTOR_BITS) for v in row] for row in step], object)
    found = np.array([[v / (1 << VECTOR_BITS) for v in row] for row in fixed])
    return found / np.linalg.norm(found, axis=0) if size == 1 else np.linalg.qr(found)[0]
