"""Whitens vectors: centred, turned onto their principal components and scaled to unit variance.

Entries are first rounded down to a fixed grid, so that sums and the scatter matrix are integers and do
not depend on how rows are spread over tasks. The components come from the scatter's exact
characteristic polynomial (``exact_eigen``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.exact_eigen import characteristic_polynomial, largest_roots, null_space

# Grid points per unit.
GRID = 64
# Rows multiplied at once, and bits of a factor, so that sums of products are exact in doubles.
_ROWS, _LIMB = 1 << 12, 20


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening of vectors of length ``d``; all sums are over the grid values of ``n`` vectors."""

    d: int
    n: int
    sums: list[int]
    components: np.ndarray  # one unit column per component
    variances: np.ndarray
    explained: list[float]


def _finite(vector: Column) -> Column:
    good = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return vector.isNotNull() & F.coalesce(good, F.lit(False)) & (F.size(vector) > 0)


def usable_vectors(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id`` and ``vector`` of the rows whose vector has only finite entries and the commonest length
    (of equally common ones the greatest)."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(_finite(F.col("vector")))
    sizes = rows.groupBy(F.size("vector").alias("d")).agg(F.count(F.lit(1)).alias("n"))
    common = sizes.orderBy(F.desc("n"), F.desc("d")).first()
    return rows.where(F.size("vector") == (common["d"] if common else 0))


def _on_grid(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch as rows of integers."""
    values = np.floor(GRID * batch["vector"].flatten().to_numpy(zero_copy_only=False))
    if len(values) and np.abs(values).max() >= 2.0**60:
        raise ValueError("a vector entry is too large to be put on the grid")
    return values.astype(np.int64).reshape(batch.num_rows, -1)


def _products(x: np.ndarray) -> np.ndarray:
    """The exact matrix of sums of products of the columns of ``x``, as Python integers."""
    limbs, rest = [], x
    while rest.any():
        low = ((rest + (1 << _LIMB - 1)) & ((1 << _LIMB) - 1)) - (1 << _LIMB - 1)
        limbs.append(low.astype(float))
        rest = (rest - low) >> _LIMB
    total = np.zeros((x.shape[1], x.shape[1]), object)
    for i, a in enumerate(limbs):
        for j, b in enumerate(limbs):
            for k in range(0, len(x), _ROWS):
                total += (a[k : k + _ROWS].T @ b[k : k + _ROWS]).astype(np.int64).astype(object) << _LIMB * (i + j)
    return total


def _summed(rows: DataFrame, matrix: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> dict[tuple[int, int], object]:
    """The entries on and above the diagonal of the sum of ``matrix`` over all batches.

    Each task sends one matrix, and Spark adds them up entry by entry; the driver gets the sum alone."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = matrix(batch)
                total = part if total is None else total + part
        if total is not None:
            i, j = np.triu_indices(len(total))
            value = total[i, j]
            data = pa.array(value) if kind == "double" else pa.array([Decimal(int(v)) for v in value], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), data], ["i", "j", "value"])

    sums = rows.mapInArrow(task, f"i int, j int, value {kind}").groupBy("i", "j").agg(F.sum("value").alias("value"))
    return {(r.i, r.j): r.value for r in sums.collect()}


def fit_whitening(usable: DataFrame, k: int = 32) -> Whitening | None:
    """The whitening of all rows of ``usable`` onto their ``k`` strongest components, or None without rows.

    Directions without any variance give no component, so there can be fewer than ``k``."""

    def with_ones(batch: pa.RecordBatch) -> np.ndarray:
        x = _on_grid(batch)
        return _products(np.hstack([np.ones((len(x), 1), np.int64), x]))

    entries = {at: int(v) for at, v in _summed(usable, with_ones, "decimal(38,0)").items()}
    if not entries:
        return None
    n, d = entries[0, 0], max(j for _, j in entries)
    sums = [entries[0, j] for j in range(1, d + 1)]
    scatter = np.zeros((d, d), object)
    for i in range(d):
        for j in range(i, d):
            scatter[i, j] = scatter[j, i] = n * entries[i + 1, j + 1] - sums[i] * sums[j]
    trace = sum(scatter[i, i] for i in range(d))
    roots = largest_roots(characteristic_polynomial(usable.sparkSession, scatter), k) if trace else []
    columns = [np.zeros((d, 0)), *[null_space(scatter, root, size) for root, size in roots]]
    values = [root for root, size in roots for _ in range(size)][:k]
    variances = np.array([float(v / n**2) for v in values])
    return Whitening(d, n, sums, np.hstack(columns)[:, :k], variances, [float(v / trace) for v in values])


def _whitened(x: np.ndarray, fit: Whitening) -> np.ndarray:
    centre = np.array([s // fit.n for s in fit.sums])
    rest = np.array([s % fit.n / fit.n for s in fit.sums])
    return ((x - centre) - rest) @ fit.components / np.sqrt(fit.variances)


def identity_error(usable: DataFrame, fit: Whitening) -> float:
    """How far the covariance of the whitened rows is from the identity, at its worst entry."""

    def products(batch: pa.RecordBatch) -> np.ndarray:
        w = _whitened(_on_grid(batch), fit)
        w = np.hstack([np.ones((len(w), 1)), w])
        return w.T @ w

    sums = _summed(usable, products, "double")
    k = len(fit.variances)
    cells = [(i, j) for i in range(1, k + 1) for j in range(i, k + 1)]
    return max((abs(sums[i, j] / fit.n - sums[0, i] * sums[0, j] / fit.n**2 - (i == j)) for i, j in cells), default=0.0)


def _deviations(x: np.ndarray, fit: Whitening) -> list[Decimal]:
    """For each row the exact sum of squares of ``n * x - sums``."""
    centre = np.array([s // fit.n for s in fit.sums])
    rest = np.array([s % fit.n for s in fit.sums])
    x = x - centre
    if max(1, int(np.abs(x).max(initial=0))) * max(fit.n, int(np.abs(x).max(initial=0))) * fit.d >= 2**62:
        x, rest = x.astype(object), rest.astype(object)
    squares, mixed, last = (x * x).sum(axis=1).tolist(), (x * rest).sum(axis=1).tolist(), sum(int(r) ** 2 for r in rest)
    return [Decimal(fit.n**2 * a - 2 * fit.n * b + last) for a, b in zip(squares, mixed)]


def whiten(usable: DataFrame, fit: Whitening) -> DataFrame:
    """``id``, ``deviation`` (decimal) and ``whitened`` (one double per component) of every usable row."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _on_grid(batch)
                white = _whitened(x, fit)
                ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * white.shape[1])
                lists = pa.ListArray.from_arrays(ends, pa.array(white.ravel()))
                far = pa.array(_deviations(x, fit), pa.decimal128(38, 0))
                yield pa.RecordBatch.from_arrays([batch["id"], far, lists], ["id", "deviation", "whitened"])

    kind = usable.schema["id"].dataType.simpleString()
    return usable.mapInArrow(step, f"id {kind}, deviation decimal(38,0), whitened array<double>")


def whitened_components(vectors: DataFrame, k: int = 32, *, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row for each usable vector and component: ``id_col``, ``component`` (from 1), ``n`` (vectors
    fitted), ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    Vectors that are null, empty, of an uncommon length or that hold null or non-finite entries take no
    part. Without usable vectors, or if all are equal, there are no rows. Repeated rows all count and stay.
    """
    usable = usable_vectors(vectors, id_col=id_col, vector_col=vector_col)
    fit = fit_whitening(usable, k)
    if fit is None:
        fit = Whitening(1, 1, [0], np.zeros((1, 0)), np.zeros(0), [])
    error = identity_error(usable, fit) if fit.explained else 0.0
    rows = whiten(usable, fit).select("id", "deviation", F.posexplode("whitened").alias("at", "value"))
    share = F.array(*[F.lit(v) for v in fit.explained]) if fit.explained else F.array().cast("array<double>")
    return rows.select(
        F.col("id").alias(id_col),
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"),
        F.col("value").alias("whitened"),
        F.get(share, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
