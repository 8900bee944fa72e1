"""Whitens embeddings: turns them so that their components are uncorrelated and have variance 1.

The centred rows A are factored as Q R by shifted Cholesky QR. Every pass over
the rows sums their Gram matrix, whose Cholesky factor turns them by a triangular
solve into rows closer to orthonormal; the product of the factors is R. The first
Gram matrix is shifted, so that its factor exists however dependent the columns
are. The singular vectors of R are the components. Unlike an eigen-decomposition
of the covariance, this doesn't square the condition of the data.

Entries c count as the integers floor(64 * c) + 1000000, so that sums over any
number of rows are exact. Rows without a vector, or with a missing, infinite or NaN
entry, are left out, and so are those whose length isn't the most frequent one
(of several, the greatest). Repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serprank.llm.tables import table
from serprank.session import ship_package

COMPONENTS = 32
# After this many passes the rows are orthonormal to rounding; the last Gram matrix makes up for what is left.
PASSES = 3
# Directions in which the rows spread less than this part of the widest one count as constant.
FLAT = 1e-11
# Rows turned together.
_ROWS = 4096


@dataclass
class Whitening:
    """What was learned from n rows: whitened = (x - sums / n) @ turn."""

    n: int
    sums: np.ndarray
    turn: np.ndarray
    explained: np.ndarray
    identity_error: float


def _vectors(batches: Iterator[pa.RecordBatch], column: str, size: int | None) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows with a usable vector of the given length (None: of any one length), and their entries as integers."""
    for batch in batches:
        lengths = pc.fill_null(pc.list_value_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        for length in np.unique(lengths) if size is None else [size]:
            if not length:
                continue
            rows = batch.filter(pa.array(lengths == length))
            for start in range(0, rows.num_rows, _ROWS):
                part = rows.slice(start, _ROWS)
                entries = part.column(column).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, length)  # nulls become NaN
                whole = np.isfinite(entries).all(1)
                if whole.any():
                    yield part.filter(pa.array(whole)), np.floor(64 * entries[whole]).astype(np.int64) + 1_000_000


def _sums(vectors: DataFrame, column: str) -> tuple[int, np.ndarray]:
    """Number of rows of the most frequent length, and the sum of each entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for _, x in _vectors(batches, column, None):
            now = np.append(x.sum(0), len(x))
            total[x.shape[1]] = total.get(x.shape[1], 0) + now
        for length, values in total.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(length + 1, length)), pa.array(np.arange(length + 1)), pa.array(values)], ["length", "entry", "total"])

    parts = vectors.select(column).mapInArrow(run, "length long, entry long, total long").groupBy("length", "entry").agg(F.sum("total").alias("total"))
    counts = parts.where("entry = length").orderBy(F.desc("total"), F.desc("length")).first()
    if counts is None:
        return 0, np.zeros(0, np.int64)
    sums = parts.where((F.col("length") == counts.length) & (F.col("entry") < counts.length)).orderBy("entry").collect()  # a row per entry
    return counts.total, np.array([r.total for r in sums], np.int64)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    return (n * x - sums) / n


def _gram(vectors: DataFrame, column: str, n: int, sums: np.ndarray, turned: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of the products of their entries, after centring and turning."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in _vectors(batches, column, len(sums)):
            q = turned(_centred(x, n, sums))
            total = q.T @ q + (0 if total is None else total)
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "value"])

    cells = vectors.select(column).mapInArrow(run, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
    i, j = cells["i"].to_numpy(), cells["j"].to_numpy()
    gram = np.zeros((int(j.max()) + 1,) * 2)
    gram[i, j] = gram[j, i] = cells["value"]
    return gram


def fitted(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Learns the whitening of a table's vectors, with at most so many components, widest first. Constant directions have none."""
    ship_package(vectors.sparkSession)
    n, sums = _sums(vectors, column)
    if not n:
        return Whitening(0, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0)
    size = len(sums)
    factors: list[np.ndarray] = []

    def solved(rows: np.ndarray) -> np.ndarray:
        """The rows of Q so far: one triangular solve for each factor."""
        for factor in factors:
            rows = np.linalg.solve(factor.T, rows.T).T
        return rows

    gram = _gram(vectors, column, n, sums, solved)
    for _ in range(PASSES - 1):
        shift = 11 * (size + 1) * size * np.finfo(float).eps * np.trace(gram)
        if not shift:
            break  # all rows are equal
        factors.append(np.linalg.cholesky(gram + shift * np.eye(size)).T)
        gram = _gram(vectors, column, n, sums, solved)
    # Q is orthonormal by now but for rounding, the shift and constant directions. The root of its Gram matrix completes R.
    values, axes = np.linalg.eigh(gram)
    r = np.sqrt(np.maximum(values, 0))[:, None] * axes.T
    for factor in reversed(factors):
        r = r @ factor
    spread, directions = np.linalg.svd(r)[1:]
    variance = spread**2 / n
    kept = int((spread[:components] > FLAT * spread[0]).sum())
    turn = directions[:kept].T / np.sqrt(variance[:kept])
    explained = variance[:kept] / variance.sum() if kept else np.zeros(0)
    error = float(np.abs(_gram(vectors, column, n, sums, lambda rows: rows @ turn) / n - np.eye(kept)).max()) if kept else 0.0
    return Whitening(n, sums, turn, explained, error)


def whitened(vectors: DataFrame, fit: Whitening, column: str = "embedding") -> DataFrame:
    """Replaces each usable vector by ``whitened``, its components, and ``deviation``, the squared distance of n times its integers from their sums.

    The deviation is exact, and null where it doesn't fit into 64 bits.
    """
    ship_package(vectors.sparkSession)
    keep = [c for c in vectors.columns if c not in (column, "whitened", "deviation")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, x in _vectors(batches, column, len(fit.sums)):
            far = fit.n * x - fit.sums
            fits = (far.astype(float) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
            out = _centred(x, fit.n, fit.sums) @ fit.turn
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(out) + 1) * out.shape[1], pa.int32()), pa.array(out.ravel()))
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in keep), pa.array((far * far).sum(1), mask=~fits), lists], [*keep, "deviation", "whitened"])

    fields = [f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in keep] + ["deviation long", "whitened array<double>"]
    return vectors.select(*keep, column).mapInArrow(run, ", ".join(fields))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The widest components of every embedding, whitened, a row for each, with the share of the variance that a component explains."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    fit = fitted(vectors)
    rows = whitened(vectors, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    share = F.array(*map(F.lit, fit.explained.tolist())).cast("array<double>")
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
                       F.get(share, F.col("place")).alias("explained"), F.lit(fit.identity_error).alias("identity_error"))
