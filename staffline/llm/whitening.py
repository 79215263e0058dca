"""Whitens embeddings: decorrelated components of equal variance, the strongest first.

The centred vectors X are factored as Q R by repeated Cholesky factors of small Gram
matrices (shifted CholeskyQR): each pass over the vectors solves a triangular system with
the factor so far and sums one matrix, and what the first pass leaves oblique the next ones
set right. R then has the singular values and directions of X, at full precision where the
covariance itself would square the error. Only sums cross the driver, never vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.session import materialize

SCALE = 256
PASSES = 3
N_COMPONENTS = 4
EPS = np.finfo(float).eps
#: Vectors handled at once in a task.
ROWS = 4096
RESULT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def fixed_point(vector: Column) -> Column:
    """Entries in steps of 1/256, as whole numbers, so that sums are exact; null unless all are finite."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE)))


def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches with their column ``x`` as a matrix."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            yield part, part.column("x").flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def summed(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all vectors of an array that ``of`` makes of some of them; its size may not depend on their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in matrices(batches):
            total = of(x) if total is None else total + of(x)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    cells = vectors.mapInArrow(run, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([row["value"] for row in sorted(cells.collect())])


def solved(factor: np.ndarray, centred: np.ndarray) -> np.ndarray:
    """Rows q with ``q @ factor`` equal to the centred ones, by substitution in the upper triangular factor."""
    q = np.empty_like(centred)
    for i in range(len(factor)):
        q[:, i] = (centred[:, i] - q[:, :i] @ factor[:i, i]) / factor[i, i]
    return q


def orthogonal_factor(vectors: DataFrame, n: int, mean: np.ndarray) -> np.ndarray:
    """The triangular factor R of the centred vectors, for columns that may depend on each other; zero if all are equal."""
    d = len(mean)
    factor = np.eye(d)
    for step in range(PASSES):
        gram = summed(vectors, lambda x: (q := solved(factor, x - mean)).T @ q).reshape(d, d)
        size = np.trace(gram)
        if size == 0:
            return np.zeros((d, d))
        # the first shift outweighs all rounding in the sums; later ones only keep empty directions positive
        shift = EPS * size * (11 * (n * d + d * (d + 1)) if step == 0 else d)
        factor = np.linalg.cholesky(gram + shift * np.eye(d)).T @ factor
    return factor


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors with the given ``sums`` in each dimension, and the directions that whiten them, one a column."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ self.directions

    def deviations(self, x: np.ndarray) -> pa.Array:
        """The squared distance of n x from the sums, exact; null beyond 64 bits, as about a million vectors can be."""
        # a sum that fits is right even where its parts wrap around
        exact = ((self.n * x - self.sums) ** 2).sum(axis=1)
        about = ((float(self.n) * x - self.sums.astype(float)) ** 2).sum(axis=1)
        return pa.array(exact, mask=about > 2.0**63 * (1 - 1e-9))


def fit(vectors: DataFrame, d: int, components: int = N_COMPONENTS) -> Whitening | None:
    """The whitening of distinct vectors ``x`` of ``d`` entries; None without any.

    Directions in which they don't differ have no component.
    """
    totals = summed(vectors, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    if not len(totals):
        return None
    sums, n = totals[:-1], int(totals[-1])
    _, singular, directions = np.linalg.svd(orthogonal_factor(vectors, n, sums / n))
    variances = singular**2 / n
    strong = variances[:components] > EPS * d * variances.sum()
    kept = variances[:components][strong]
    return Whitening(n, sums, directions[:components][strong].T / np.sqrt(kept), kept / variances.sum() if len(kept) else kept)


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """By how much, at most, an entry of the whitened vectors' covariance differs from the identity's."""
    k = len(fitted.explained)
    if not k:
        return 0.0
    covariance = summed(vectors, lambda x: (w := fitted.apply(x)).T @ w).reshape(k, k) / fitted.n
    return float(np.abs(covariance - np.eye(k)).max())


def whiten(rows: DataFrame, components: int = N_COMPONENTS) -> DataFrame:
    """The first components of each row's ``embedding``, whitened: one row for each ``vec_id`` and component.

    Fitted on every distinct vector once, so copies don't count twice, but each gets its rows. Left out are rows whose
    vector is null or empty, has a null or infinite entry or none of the usual length (the one most distinct vectors
    have). Equal vectors only, or no row at all, give an empty result. Other columns don't matter.
    """
    x = rows.select("vec_id", fixed_point(F.col("embedding")).alias("x")).where(F.size("x") > 0)
    distinct = materialize(x.select("x").distinct())
    lengths = distinct.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    d = lengths["d"] if lengths else 0
    usual = F.size("x") == d
    fitted = fit(distinct.where(usual), d, components)
    error = identity_error(distinct.where(usual), fitted) if fitted else 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(fitted.explained) if fitted else 0
        for batch, vectors in matrices(batches) if k else ():
            each = np.repeat(np.arange(batch.num_rows), k)
            columns = {
                "vec_id": batch.column("vec_id").take(each),
                "component": np.tile(np.arange(1, k + 1, dtype=np.int32), batch.num_rows),
                "n": np.full(len(each), fitted.n),
                "deviation": fitted.deviations(vectors).take(each),
                "whitened": fitted.apply(vectors).ravel(),
                "explained": np.tile(fitted.explained, batch.num_rows),
                "identity_error": np.full(len(each), error),
            }
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], list(columns))

    return x.where(usual).mapInArrow(run, f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, {RESULT}")
