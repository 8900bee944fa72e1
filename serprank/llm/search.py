"""Finds the best documents for queries by the words they share, exactly, without scoring most pairs.

A term of a query counts more the fewer documents hold it, and a document gets
more for a term the more often it has it and the shorter it is:

- weight of a term in ``df`` of N documents: floor(1000 * ln((2 * N + 2) / (2 * df + 1)));
- gain of a document with ``tf`` occurrences: 10**9 * tf div (1000 * tf + 20 * m), where
  m = 50 + 50 * n * N div L for n terms in the document and L in all;
- score: the sum of weight * gain over the query's distinct terms.

Queries and documents both form trees. A node of queries holds the largest weight
of each term in any of them, a node of documents the largest gain. Their product
bounds the score of every pair below the two nodes. Where it stays under the
weakest score that any of these queries still has among its best, all the pairs
are passed over.

Each task searches its own documents; the best of each task then meet. Queries are
taken in blocks of bounded size, each against all documents. Terms are runs of
ASCII letters and digits and of all characters outside ASCII; A-Z count as a-z.
Documents without terms, or without text, match nothing and don't count. Repeated
rows of either table each have their own result; equal scores are ordered by
doc_id, missing ones last.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from serprank.llm import texts
from serprank.llm.tables import append, stored, table
from serprank.session import ship_package

BEST = 50
# Queries are taken together up to this many terms; a longer one forms a block of its own.
BLOCK_TERMS = 1 << 16
# Documents of a node on each level of their tree, and queries of a node on each level of theirs.
_DOCUMENTS = (128, 16, 1)
_FAN = 8
# Gains held at once in a task.
_CELLS = 1 << 23
# Stands for a missing doc_id within a task.
_NO_ID = np.iinfo(np.int64).max


@dataclass
class Node:
    """Queries low to high of a block, with the largest weight of each of their terms."""

    low: int
    high: int
    terms: np.ndarray
    weights: np.ndarray
    below: list[Node] = field(default_factory=list)


def _tree(queries: list[tuple[np.ndarray, np.ndarray]]) -> Node:
    """The tree over queries, given as terms and weights, in their order."""
    nodes = [Node(i, i + 1, *q) for i, q in enumerate(queries)]
    while len(nodes) > 1:
        parents = []
        for k in range(0, len(nodes), _FAN):
            part = nodes[k : k + _FAN]
            terms, place = np.unique(np.concatenate([q.terms for q in part]), return_inverse=True)
            weights = np.zeros(len(terms), np.int64)
            np.maximum.at(weights, place, np.concatenate([q.weights for q in part]))
            parents.append(Node(part[0].low, part[-1].high, terms, weights, part))
        nodes = parents
    return nodes[0]


class Search:
    """The best documents so far for each query of a tree."""

    def __init__(self, tree: Node, best: int):
        self.tree, self.best = tree, best
        self.scores = [np.zeros(0, np.int64)] * tree.high
        self.ids = [np.zeros(0, np.int64)] * tree.high
        self.weakest = np.ones(tree.high, np.int64)  # a score below this changes nothing

    def add(self, ids: np.ndarray, gains: np.ndarray) -> None:
        """Looks at documents, given a row of gains for each term."""
        levels = [np.maximum.reduceat(gains, np.arange(0, len(ids), size), axis=1) if size > 1 else gains for size in _DOCUMENTS]
        self._descend(self.tree, ids, levels, 0, np.arange(levels[0].shape[1]))

    def _descend(self, node: Node, ids: np.ndarray, levels: list[np.ndarray], level: int, places: np.ndarray) -> None:
        bounds = node.weights @ levels[level][np.ix_(node.terms, places)]
        near = bounds >= self.weakest[node.low : node.high].min()
        places = places[near]
        if not len(places):
            return
        if level == len(levels) - 1:
            self._keep(node.low, ids[places], bounds[near])
            return
        # Single documents are looked at for single queries only.
        if not node.below or level < len(levels) - 2:
            fan = _DOCUMENTS[level] // _DOCUMENTS[level + 1]
            places = (places[:, None] * fan + np.arange(fan)).ravel()
            level += 1
            places = places[places < levels[level].shape[1]]
        for part in node.below or [node]:
            self._descend(part, ids, levels, level, places)

    def _keep(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        scores, ids = np.concatenate((self.scores[query], scores)), np.concatenate((self.ids[query], ids))
        first = np.lexsort((ids, -scores))[: self.best]
        self.scores[query], self.ids[query] = scores[first], ids[first]
        if len(first) == self.best:
            self.weakest[query] = scores[first[-1]]


def _counted(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Replaces texts by their number of terms and by which terms of a sorted vocabulary they have, how many times."""
    held = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(rows: pa.RecordBatch, group: texts.Texts) -> list[pa.Array]:
        starts, ends, bounds = group.runs(texts.TERM_BYTES)
        hashes, owner, known = group.hashes(starts, ends, fold_case=True), texts.owners(bounds), held.value
        place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        hit = known[place] == hashes
        pairs, times = np.unique(owner[hit] * len(known) + place[hit], return_counts=True)
        edges = pa.array(np.searchsorted(pairs, np.arange(len(group) + 1) * len(known)), pa.int32())
        lists = [pa.ListArray.from_arrays(edges, pa.array(x, pa.int32())) for x in (pairs % len(known), times)]
        return [pa.array(np.diff(bounds), pa.int64()), *lists]

    return append(docs, "n long, terms array<int>, times array<int>", count)


def _documents_with(counted: DataFrame, size: int) -> np.ndarray:
    """How many documents have each term of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((np.bincount(b.column("terms").flatten().to_numpy(), minlength=size) for b in batches), np.zeros(size, np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["term", "df"])

    found = counted.select("terms").mapInArrow(run, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).toPandas()
    out = np.zeros(size, np.int64)
    out[found["term"].to_numpy(np.int64)] = found["df"]
    return out


def _searched(counted: DataFrame, tree: Node, items: pa.Array, size: int, documents: int, length: int, best: int) -> DataFrame:
    """The best documents of each task for each query: task, query, item_id, doc_id, score. ``items`` has the ids of the tree's queries."""
    held = counted.sparkSession.sparkContext.broadcast((tree, items))
    at_once = max(_DOCUMENTS[0], _CELLS // size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, items = held.value
        search = Search(tree, best)
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                rows = batch.slice(start, at_once)
                terms, times = (rows.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
                owner = np.repeat(np.arange(rows.num_rows), pc.list_value_length(rows.column("terms")).to_numpy())
                m = 50 + 50 * rows.column("n").to_numpy() * documents // length
                gain = 1_000_000_000 * times // (1000 * times + 20 * m[owner])
                # Documents that are strong in the same term become neighbours, so that their node's bound is tight.
                strongest = np.zeros(rows.num_rows, np.int64)
                np.maximum.at(strongest, owner, gain * size + terms)
                order = np.argsort(strongest % size, kind="stable")
                place = np.empty_like(order)
                place[order] = np.arange(len(order))
                gains = np.zeros((size, rows.num_rows), np.int32)  # a gain is below 10**6
                gains[terms, place[owner]] = gain
                search.add(rows.column("doc_id").fill_null(_NO_ID).to_numpy()[order], gains)
        query = np.repeat(np.arange(len(search.ids)), [len(x) for x in search.ids])
        ids = np.concatenate(search.ids)
        columns = [pa.array(query), items.take(pa.array(query)), pa.array(ids, mask=ids == _NO_ID), pa.array(np.concatenate(search.scores))]
        yield pa.RecordBatch.from_arrays(columns, ["query", "item_id", "doc_id", "score"])

    return counted.mapInArrow(run, "query long, item_id long, doc_id long, score long").withColumn("task", F.spark_partition_id())


def _blocks(queries: DataFrame, most: int) -> Iterator[list[tuple[int | None, np.ndarray]]]:
    """The queries' ids and distinct terms, in blocks of at most so many terms."""

    def distinct(rows: pa.RecordBatch, group: texts.Texts) -> list[pa.Array]:
        starts, ends, bounds = group.runs(texts.TERM_BYTES)
        hashes = group.hashes(starts, ends, fold_case=True)
        return [pa.array([np.unique(hashes[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())]

    block, size = [], 0
    for row in append(queries.select("item_id", "text"), "terms binary", distinct).toLocalIterator():
        terms = np.frombuffer(row.terms, np.uint64)
        if size and size + len(terms) > most:
            yield block
            block, size = [], 0
        if len(terms):
            block.append((row.item_id, terms))
            size += len(terms)
    if block:
        yield block


def ranked(docs: DataFrame, queries: DataFrame, best: int = BEST, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The documents (doc_id, text) with the highest scores above 0 for each query (item_id, text): item_id, rank, doc_id, score."""
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    found = []
    for block in _blocks(queries, block_terms):
        vocabulary = np.unique(np.concatenate([terms for _, terms in block]))
        counted = stored(_counted(docs, vocabulary).where("n > 0"), "term-counts")
        totals = counted.agg(F.count(F.lit(1)).alias("documents"), F.sum("n").alias("length")).first()
        if not totals.documents:
            break
        weights = np.array([math.floor(1000 * math.log((2 * totals.documents + 2) / (2 * df + 1))) for df in _documents_with(counted, len(vocabulary)).tolist()])
        places = [np.searchsorted(vocabulary, terms) for _, terms in block]
        # Queries that share their rarest term become neighbours.
        order = sorted(range(len(block)), key=lambda i: (-weights[places[i]].max(), places[i][weights[places[i]].argmax()]))
        tree = _tree([(places[i], weights[places[i]]) for i in order])
        rows = _searched(counted, tree, pa.array([block[i][0] for i in order], pa.int64()), len(vocabulary), totals.documents, totals.length, best)
        # The results of many tasks meet in two steps, so that no query's lie in one place.
        for group in (["query", F.pmod("task", F.lit(997))], ["query"]):
            place = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
            rows = rows.withColumn("rank", place).where(F.col("rank") <= best)
        found.append(stored(rows.select("item_id", "rank", "doc_id", "score"), "ranked"))
    nothing = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, found) if found else nothing


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that answer each benchmark item best."""
    return ranked(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
