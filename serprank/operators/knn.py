"""Nearest neighbours in a standardised feature space, without comparing all pairs.

Equal vectors are collapsed first, so a crowd of equal items never becomes a
quadratic join. A tree that halves the data at the median of their widest
coordinate deals them to cells of about equal size, however dense a region is.

The exact search looks through a query's own cell, and then through those other
cells whose bounding box is as near as the worst neighbour found. The approximate
one looks only at a query's own cell, in several trees over randomly turned
coordinates: near vectors that one tree parts mostly meet in another.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serprank.session import saved, ship_package

# Vectors in a cell, as long as MOST_CELLS are enough; beyond that the cells grow.
CELL_SIZE = 1024
MOST_CELLS = 4096
# The tree is cut at the medians of a sample of about this many vectors.
SAMPLE = 200_000
# Distances computed at once.
_BLOCK = 1 << 21
_FOUND = "array<struct<dist:double,nid:long>>"


def standardize(df: DataFrame, cols: Sequence[str], fit: DataFrame | None = None) -> DataFrame:
    """(x - mean) / population std per column, fitted on ``fit`` (default: ``df`` itself)."""
    source = fit if fit is not None else df
    stats = source.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    return df.withColumns(
        {c: (F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(stats[f"s_{c}"] if stats[f"s_{c}"] else 1.0) for c in cols}
    )


@dataclass
class Cells:
    """A tree over vectors. Node i sends those with ``x[axis[i]] <= cut[i]`` to node ``below[i]`` and others to the next one; leaves have axis -1."""

    turn: np.ndarray
    axis: np.ndarray
    cut: np.ndarray
    below: np.ndarray

    def of(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        x, at = x @ self.turn, np.zeros(len(x), np.int64)
        while len(rows := np.flatnonzero(self.axis[at] >= 0)):
            node = at[rows]
            at[rows] = self.below[node] + (x[rows, self.axis[node]] > self.cut[node])
        return at


def partition_tree(sample: np.ndarray, cells: int, turn: np.ndarray | None = None) -> Cells:
    """Halves a sample of distinct vectors until there are about so many cells, in coordinates multiplied by ``turn``."""
    turn = np.eye(sample.shape[1]) if turn is None else turn
    axis, cut, below, parts = [-1], [0.0], [0], [sample @ turn]
    for i, x in enumerate(parts):  # grows on the way
        if len(x) * cells < 2 * len(sample) or len(x) < 2:
            continue
        a = int(np.ptp(x, axis=0).argmax())
        values = np.sort(x[:, a])
        # The largest value stays on the right, so that neither side is empty.
        middle = min(values[(len(values) - 1) // 2], np.nextafter(values[-1], -np.inf))
        if values[0] > middle:
            continue
        axis[i], cut[i], below[i] = a, float(middle), len(parts)
        for part in (x[x[:, a] <= middle], x[x[:, a] > middle]):
            axis.append(-1)
            cut.append(0.0)
            below.append(0)
            parts.append(part)
        parts[i] = x[:0]
    return Cells(turn, np.array(axis), np.array(cut), np.array(below))


def _matrix(rows: pa.Table | pa.RecordBatch, cols: Sequence[str]) -> np.ndarray:
    return np.column_stack([rows.column(c).to_numpy() for c in cols]).astype(float)


def _with_cell(vectors: DataFrame, cols: Sequence[str], tree: Cells) -> DataFrame:
    held = vectors.sparkSession.sparkContext.broadcast(tree)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("cell", pa.array(held.value.of(_matrix(batch, cols))))

    return vectors.mapInArrow(run, ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema] + ["cell long"]))


def _closest(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, need: int, far: np.ndarray, groups: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, distance and id of the ``need`` nearest vectors up to ``far`` away, nearest first. ``ids`` ascend, so ties go to the lowest.

    ``groups`` has the group of each query and of each vector; those of a query's own group are passed over, unless it is -1.
    """
    out = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))]
    step = max(1, _BLOCK // max(len(vectors), 1))
    for start in range(0, len(queries) if len(vectors) else 0, step):
        q = queries[start : start + step]
        dist = np.zeros((len(q), len(vectors)))
        for c in range(q.shape[1]):
            dist += (q[:, c, None] - vectors[None, :, c]) ** 2
        dist = np.sqrt(dist)
        own = groups[0][start : start + step, None]
        dist[(own == groups[1]) & (own >= 0)] = np.inf
        last = min(need, len(vectors)) - 1
        most = np.minimum(np.partition(dist, last, axis=1)[:, last], far[start : start + step])
        row, place = np.nonzero((dist <= most[:, None]) & (dist < np.inf))
        order = np.lexsort((dist[row, place], row))
        row, place = row[order], place[order]
        keep = np.arange(len(row)) - np.searchsorted(row, row) < need
        row, place = row[keep], place[keep]
        out.append((row + start, dist[row, place], ids[place]))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def _in_cells(queries: DataFrame, data: DataFrame, cols: Sequence[str], need: int, boxes: tuple[np.ndarray, ...] | None = None) -> DataFrame:
    """Searches each query (query, cell, far, group, cols) in one cell: query, far, found, and with ``boxes`` the other cells that may hold nearer ones."""
    held = data.sparkSession.sparkContext.broadcast(boxes)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        points, far = _matrix(left, cols), left["far"].to_numpy()
        lists = right["ids"].combine_chunks()
        owner, ids = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()
        order = np.argsort(ids, kind="stable")
        groups = left["group"].to_numpy(), right["group"].to_numpy()[owner[order]]
        row, dist, near = _closest(points, _matrix(right, cols)[owner[order]], ids[order], need, far, groups)
        edges = np.searchsorted(row, np.arange(len(points) + 1))
        found = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.StructArray.from_arrays([pa.array(dist), pa.array(near)], ["dist", "nid"]))
        full = np.flatnonzero(np.diff(edges) >= need)
        far = far.copy()
        far[full] = dist[edges[full + 1] - 1]
        visit = [np.zeros(0, np.int64)] * len(points)
        if held.value is not None and len(points):
            cells, low, high = held.value
            others = cells != left["cell"][0].as_py()
            for i, (x, most) in enumerate(zip(points, far, strict=True)):
                gap = np.maximum(np.maximum(low - x, x - high), 0)
                visit[i] = cells[others & (np.sqrt((gap**2).sum(1)) <= most * (1 + 1e-9))]
        return pa.table({"query": left["query"], "far": far, "found": found, "visit": pa.array(visit, pa.list_(pa.int64()))})

    schema = f"query long, far double, found {_FOUND}, visit array<long>"
    return queries.groupBy("cell").cogroup(data.groupBy("cell")).applyInArrow(search, schema)


def _group(apart: str | None) -> Column:
    return (F.col(apart) if apart else F.lit(-1)).cast("long").alias("group")


def _prepared(queries: DataFrame, data: DataFrame, key: str, cols: Sequence[str], need: int, cell_size: int,
              apart: str | None = None) -> tuple[DataFrame, DataFrame, np.ndarray, int]:
    """Distinct query vectors with a number, distinct data vectors with their lowest ids, a sample of these, and how many cells they fill."""
    ship_package(data.sparkSession)
    place = F.row_number().over(Window.partitionBy(*cols, "group").orderBy(key))
    points = [F.col(c).cast("double").alias(c) for c in cols]
    lowest = data.select(F.col(key).cast("long").alias(key), _group(apart), *points).withColumn("_r", place).where(F.col("_r") <= need)
    vectors = saved(lowest.groupBy(*cols, "group").agg(F.collect_list(key).alias("ids")), "data-vectors")
    asked = saved(queries.select(_group(apart), *points).distinct().withColumns({"query": F.monotonically_increasing_id(), "far": F.lit(float("inf"))}), "query-vectors")
    n = vectors.count()
    part = F.shiftrightunsigned(F.xxhash64(*cols), 11) / 2.0**53 < SAMPLE / max(n, 1)
    sample = vectors.where(part).select(*cols).toPandas().to_numpy(float)  # about SAMPLE rows at most
    return asked, vectors, sample, max(1, min(MOST_CELLS, n // cell_size))


def _ranked(queries: DataFrame, asked: DataFrame, found: DataFrame, key: str, cols: Sequence[str], k: int, exclude_self: bool,
            apart: str | None = None) -> DataFrame:
    """The k nearest of all neighbours found, for each query row."""
    points = [F.col(c).cast("double").alias(c) for c in cols]
    members = queries.select(F.col(key), _group(apart), *points).join(asked.select(*cols, "group", "query"), [*cols, "group"]).select(key, "query")
    near = members.join(found.select("query", F.inline("found")).distinct(), "query")
    if exclude_self:
        near = near.where(F.col("nid") != F.col(key))
    rank = F.row_number().over(Window.partitionBy(key).orderBy("dist", "nid"))
    ranked = near.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select(key, F.col("rank").cast("int"), F.col("nid").alias("neighbour_id"), F.col("dist").alias("distance"))


def knn_join(queries: DataFrame, data: DataFrame, key: str, cols: Sequence[str], k: int = 5, exclude_self: bool = True,
             cell_size: int = CELL_SIZE, apart: str | None = None) -> DataFrame:
    """The k nearest data rows of every query row by Euclidean distance over ``cols``, which hold no NULL.

    Returns (key, rank, neighbour_id, distance), ranks 1..k ordered by distance
    and then by lower neighbour id; with ``exclude_self`` a row is never its own
    neighbour. Fewer rows when fewer data rows exist. ``apart`` names a column of both
    tables with numbers from 0, such as folds: neighbours then have another number than the query.
    """
    need = k + 1 if exclude_self else k
    asked, vectors, sample, cells = _prepared(queries, data, key, cols, need, cell_size, apart)
    tree = partition_tree(sample, cells)
    placed = saved(_with_cell(vectors, cols, tree), "data-cells")
    # One row per cell: the box around its vectors.
    boxes = placed.groupBy("cell").agg(*[F.min(c).alias(f"low_{c}") for c in cols], *[F.max(c).alias(f"high_{c}") for c in cols]).toPandas()
    box = (boxes["cell"].to_numpy(np.int64), *(boxes[[f"{side}_{c}" for c in cols]].to_numpy(float) for side in ("low", "high")))
    home = saved(_in_cells(_with_cell(asked, cols, tree), placed, cols, need, box), "home-cells")
    visits = asked.drop("far").join(home.select("query", "far", F.explode("visit").alias("cell")), "query")
    found = home.select("query", "found").union(_in_cells(visits, placed, cols, need).select("query", "found"))
    return _ranked(queries, asked, found, key, cols, k, exclude_self, apart)


def approximate_knn_join(queries: DataFrame, data: DataFrame, key: str, cols: Sequence[str], k: int = 5, exclude_self: bool = True,
                         trees: int = 8, cell_size: int = CELL_SIZE, seed: int = 1) -> DataFrame:
    """Like ``knn_join``, but some neighbours may be missed and farther ones take their place. Distances are true.

    Every vector is compared within one cell of each tree, so the work is fixed
    per vector, whatever the shape of the data. More trees or larger cells find more.
    """
    need = k + 1 if exclude_self else k
    asked, vectors, sample, cells = _prepared(queries, data, key, cols, need, cell_size)
    rng = np.random.default_rng(seed)
    found = None
    for _ in range(trees if cells > 1 else 1):
        tree = partition_tree(sample, cells, np.linalg.qr(rng.normal(size=(len(cols), len(cols))))[0])
        part = _in_cells(_with_cell(asked, cols, tree), _with_cell(vectors, cols, tree), cols, need).select("query", "found")
        found = part if found is None else found.union(part)
    return _ranked(queries, asked, found, key, cols, k, exclude_self)


def knn_predict(neighbours: DataFrame, targets: DataFrame, key: str, target: str, k: int | None = None) -> DataFrame:
    """Uniform and inverse-distance weighted means of the neighbours' targets.

    Neighbours at distance 0 take all the weight when present.
    """
    nb = neighbours if k is None else neighbours.where(F.col("rank") <= k)
    t = targets.select(F.col(key).alias("neighbour_id"), F.col(target).alias("_y"))
    joined = nb.join(t, "neighbour_id", "inner")
    zero = F.col("distance") == 0
    agg = joined.groupBy(key).agg(
        F.avg("_y").alias("pred_uniform"),
        F.sum(F.when(~zero, F.col("_y") / F.col("distance"))).alias("_num"),
        F.sum(F.when(~zero, F.lit(1.0) / F.col("distance"))).alias("_den"),
        F.avg(F.when(zero, F.col("_y"))).alias("_at_zero"),
    )
    return agg.select(key, "pred_uniform", F.coalesce(F.col("_at_zero"), F.col("_num") / F.col("_den")).alias("pred_distance"))
