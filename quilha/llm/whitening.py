"""Whitening of embeddings by Chebyshev-filtered subspace iteration.

The covariance matrix is never formed.  A block of trial directions is sent to
the data, which returns the covariance times that block: one pass adds up
``XᵀXQ`` over the centred vectors.  A Chebyshev polynomial of such passes damps
the part of the spectrum that isn't wanted; QR and a Rayleigh-Ritz step then turn
the block towards the leading eigenvectors.  This is repeated until the residual
of every wanted eigenvector certifies it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quilha.session import stage

COMPONENTS = 32
GUARD = 16  # further directions in the block: the gap behind them sets the speed
STEPS = 12  # Lanczos steps that find the lower end of the spectrum
DEGREE = 12
CONTRAST = 1e7  # most that one filter may favour the first eigenvector over the last wanted one
RESIDUAL = 1e-13
ROUNDS = 60

SCALE, SHIFT, LARGEST = 64.0, 1_000_000, 2.0**40


@dataclass(frozen=True)
class Whitening:
    """Leading eigenvectors (columns of ``directions``) of the covariance of ``n`` vectors with the sums ``sums``."""

    n: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    directions: np.ndarray
    total: float  # trace of the covariance
    identity_error: float  # largest entry of the whitened vectors' covariance minus the identity


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x`` of all usable ``vectors`` (``vec_id``, ``embedding``).

    An entry c becomes the integer floor(64 c) + 1,000,000, so that sums are
    exact in any order.  Vectors that are null, empty or hold null or non-finite
    entries are left out.  Entries beyond 2^34 count as that.  Repeated rows and
    null ids stay; other columns are ignored.
    """
    entries = F.col("embedding").cast("array<double>")
    usable = (F.size("embedding") > 0) & F.forall(entries, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    scaled = F.transform(
        entries, lambda c: F.floor(F.greatest(F.least(c * SCALE, F.lit(LARGEST)), F.lit(-LARGEST))) + SHIFT
    )
    return vectors.where(usable).select("vec_id", scaled.alias("x"))


def fit_whitening(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learns the leading ``components`` from all ``rows`` of :func:`whole_numbers`; write them first.

    Vectors of another length than most have are left out (of equally common
    lengths, the larger counts).  There are fewer components where the vectors
    span fewer dimensions, and None where they don't differ or there are none.
    """
    common = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return None
    size, n = common
    rows = rows.where(F.size("x") == size).select("x")
    sums = _added(rows, _column_sums, size, "long")

    def covariance_times(block: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            centred = _centred(x, n, sums)
            return centred.T @ (centred @ block)

        return _added(rows, product, block.size, "double").reshape(block.shape) / n

    total = float(_added(rows, lambda x: np.square(_centred(x, n, sums)).sum(keepdims=True), 1, "double")[0]) / n
    if not total > 0:
        return None
    values, directions = leading_eigenvectors(covariance_times, size, components)
    scaled = directions / np.sqrt(values)
    error = np.abs(scaled.T @ covariance_times(scaled) - np.eye(len(values))).max()
    return Whitening(n, sums, values, directions, total, float(error))


def leading_eigenvectors(times, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues, falling, and unit eigenvectors of a covariance matrix given as the product ``times``."""
    random = np.random.default_rng(11)
    width = min(size, wanted + GUARD)
    wanted = min(size, wanted)
    low = _lower_end(times, random.normal(size=size)) if width < size else 0.0
    block = np.linalg.qr(random.normal(size=(size, width)))[0]
    best = np.inf
    for _ in range(ROUNDS):
        product = times(block)
        values, turn = np.linalg.eigh(block.T @ product)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        kept = int((values[:wanted] > values[0] * 1e-12).sum())
        residual = np.linalg.norm(product - block * values, axis=0)[:kept].max() / values[0]
        # Rounding sets a floor: close to it, a residual that no longer halves is as good as it gets.
        if residual <= RESIDUAL or width == size or (residual < 1e-11 and residual > best / 2):
            return values[:kept], block[:, :kept]
        best = min(best, residual)
        block = np.linalg.qr(_filtered(times, block, product, values, low, kept))[0]
    raise ArithmeticError(f"the eigenvectors did not settle: relative residual {residual:.1e}")


def _filtered(times, block, product, values, low: float, kept: int) -> np.ndarray:
    """The block under a Chebyshev polynomial that stays within 1 on the unwanted part of the spectrum."""
    high = max(values[-1], values[0] * 1e-9)
    low = min(low, high * 0.999)
    centre, half = (high + low) / 2, (high - low) / 2
    growth = np.arccosh(np.maximum((values[[0, kept - 1]] - centre) / half, 1))
    degree = int(np.clip(np.log(CONTRAST) / max(growth[0] - growth[1], 1e-9), 2, DEGREE))
    before, now = block, (product - centre * block) / half
    for _ in range(degree - 1):
        before, now = now, 2 * (times(now) - centre * now) / half - before
    return now / np.linalg.norm(now, axis=0)


def _lower_end(times, start: np.ndarray) -> float:
    """A lower bound of the spectrum, close to it, by a few Lanczos steps."""
    basis, diagonal, beside = [start / np.linalg.norm(start)], [], []
    for _ in range(min(STEPS, len(start))):
        rest = times(basis[-1][:, None])[:, 0]
        diagonal.append(rest @ basis[-1])
        known = np.array(basis)
        for _ in range(2):
            rest = rest - known.T @ (known @ rest)
        beside.append(np.linalg.norm(rest))
        if beside[-1] <= 1e-12 * max(diagonal):
            break
        basis.append(rest / beside[-1])
    inner = beside[: len(diagonal) - 1]
    values, vectors = np.linalg.eigh(np.diag(diagonal) + np.diag(inner, 1) + np.diag(inner, -1))
    return max(0.0, float(values[0] - beside[-1] * abs(vectors[-1, 0])))


def whitened(rows: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened`` (an array, leading component first) of the ``rows`` fitted.

    ``deviation`` is the exact sum of (n x - S)² over the dimensions, as text.
    """
    n, sums, scaled = model.n, model.sums, model.directions / np.sqrt(model.eigenvalues)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"))
            values = (_centred(x, n, sums) @ scaled).ravel()
            ends = np.arange(0, len(values) + 1, scaled.shape[1], dtype=np.int32)
            squares = np.square((n * x - sums).astype(object)).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(map(str, squares), pa.string()), pa.ListArray.from_arrays(ends, values)],
                ["vec_id", "deviation", "whitened"],
            )

    kind = rows.schema["vec_id"].dataType.simpleString()
    fitted = rows.where(F.size("x") == len(sums))
    return fitted.mapInArrow(project, f"vec_id {kind}, deviation string, whitened array<double>")


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> tuple[DataFrame, Whitening | None]:
    """Fits on all usable ``vectors`` and whitens them; see the functions above for odd rows.

    Without a model (no vectors, or all equal) the table is empty.
    """
    rows = stage(whole_numbers(vectors), "whitening")
    model = fit_whitening(rows, components)
    if model is None:
        return rows.limit(0).select("vec_id", F.lit("").alias("deviation"), F.array(F.lit(0.0)).alias("whitened")), None
    return whitened(rows, model), model


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Vectors minus their mean; the difference is exact before it is divided."""
    return (n * x - sums) / n


def _column_sums(x: np.ndarray) -> np.ndarray:
    return x.sum(axis=0)


def _added(rows: DataFrame, measure, cells: int, kind: str) -> np.ndarray:
    """Sum over all rows of the array that ``measure`` gives for a matrix of rows, ``cells`` numbers long.

    Every task adds up its own rows; the sums of the tasks are added by cell.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(_matrix(batch.column("x"))).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    parts = rows.mapInArrow(partial, f"cell long, value {kind}")
    found = parts.groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    result = np.zeros(cells, dtype=found["value"].to_numpy().dtype)
    result[found["cell"]] = found["value"]
    return result
