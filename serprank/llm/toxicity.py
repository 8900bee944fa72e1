"""Toxicity by a factorization machine over hashed terms.

A linear model gives each term one weight. A factorization machine also gives
each pair of terms one, as the product of two short vectors, so that words that
are harmless alone can count together. Terms are lower-cased runs of letters and
digits, hashed into a fixed number of buckets; each counts once per text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from serprank.llm import texts
from serprank.llm.compression import held_out, labelled_sample
from serprank.llm.tables import append, table

HASH_BITS = 18


@dataclass
class FactorizationMachine:
    """Weights of the terms in use: ``rank`` maps each hash bucket to its row, or to -1."""

    constant: float
    rank: np.ndarray
    linear: np.ndarray
    factors: np.ndarray

    def odds(self, owner: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
        """Log-odds of ``n`` texts, from pairs of a text and a term it holds."""
        v = self.factors[rows]
        sums = np.stack([np.bincount(owner, v[:, j], n) for j in range(v.shape[1])], 1)
        pairs = (sums**2).sum(1) - np.bincount(owner, (v**2).sum(1), n)
        return self.constant + np.bincount(owner, self.linear[rows], n) + pairs / 2


def _terms(group: texts.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hash buckets: the text's number and the bucket, sorted."""
    starts, ends, bounds = group.runs(texts.TERM_BYTES)
    buckets = group.hashes(starts, ends, fold_case=True) >> np.uint64(64 - HASH_BITS)
    both = np.unique(texts.owners(bounds) << HASH_BITS | buckets.astype(np.int64))
    return both >> HASH_BITS, both & ((1 << HASH_BITS) - 1)


def _listed(rows: pa.RecordBatch, group: texts.Texts) -> list[pa.Array]:
    owner, buckets = _terms(group)
    return [pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(group) + 1)), pa.int32()), pa.array(buckets, pa.int32()))]


def fit(terms: list[np.ndarray], y: np.ndarray, dims: int = 8, most_terms: int = 2000, least_z: float = 2.5,
        epochs: int = 20, rate: float = 0.1, penalty: float = 1e-4, seed: int = 0) -> FactorizationMachine:
    """Fits by stochastic gradient descent with adaptive rates, over the terms whose frequency differs most between the labels.

    A term is in use if it occurs in five texts or more and its two frequencies
    are ``least_z`` standard errors apart; at most ``most_terms`` are.
    """
    size, n1 = 1 << HASH_BITS, max(1, int(y.sum()))
    n0 = max(1, len(y) - n1)
    count = [np.bincount(np.concatenate([t for t, v in zip(terms, y, strict=True) if v == k] or [np.zeros(0, np.int64)]), minlength=size) for k in (0, 1)]
    pool = (count[0] + count[1]) / (n0 + n1)
    z = np.abs(count[1] / n1 - count[0] / n0) / np.sqrt(np.maximum(pool * (1 - pool), 1e-9) * (1 / n1 + 1 / n0))
    z[count[0] + count[1] < 5] = 0
    used = np.argsort(-z, kind="stable")[:most_terms]
    used = used[z[used] >= least_z]
    rank = np.full(size, -1, np.int32)
    rank[used] = np.arange(len(used))
    rng = np.random.default_rng(seed)
    model = FactorizationMachine(float(np.log(n1 / n0)), rank, np.zeros(len(used)), rng.normal(0, 0.01, (len(used), dims)))
    if not len(used):
        return model
    rows = [rank[t][rank[t] >= 0] for t in terms]
    seen = [np.full(model.linear.shape, 1e-6), np.full(model.factors.shape, 1e-6)]
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(len(y)), -(-len(y) // 128)):
            held = np.concatenate([rows[i] for i in part])
            owner = np.repeat(np.arange(len(part)), [len(rows[i]) for i in part])
            error = 1 / (1 + np.exp(-np.clip(model.odds(owner, held, len(part)), -30, 30))) - y[part]
            v = model.factors[held]
            sums = np.stack([np.bincount(owner, v[:, j], len(part)) for j in range(dims)], 1)
            term, place = np.unique(held, return_inverse=True)
            step = np.bincount(place, error[owner], len(term)) / len(part) + penalty * model.linear[term]
            steps = (sums[owner] - v) * error[owner][:, None]
            steps = np.stack([np.bincount(place, steps[:, j], len(term)) for j in range(dims)], 1) / len(part) + penalty * model.factors[term]
            seen[0][term] += step**2
            seen[1][term] += steps**2
            model.linear[term] -= rate * step / np.sqrt(seen[0][term])
            model.factors[term] -= 0.3 * rate * steps / np.sqrt(seen[1][term])
            model.constant -= 0.1 * rate * float(error.mean())
    return model


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", use: Column | None = None, per_class: int = 6000) -> FactorizationMachine:
    """Fits on a bounded sample of the labelled rows for which ``use`` holds: at most ``per_class`` documents of each label.

    The constant is corrected to the share of toxic texts among all these rows.
    Without labelled rows every text scores 0.5; with only one label, the
    smoothed share of toxic rows.
    """
    use = F.lit(True) if use is None else use
    counts = {r[0]: r[1] for r in labels.where(use & F.col(label).isin(0, 1)).groupBy(label).count().collect()}
    rows = append(labelled_sample(docs, labels, label, use, per_class), "terms array<int>", _listed).orderBy("place", "doc_id").select("label", "terms").toPandas()
    y = rows["label"].to_numpy(np.int64)
    model = fit([np.asarray(t, np.int64) for t in rows["terms"]], y)
    prior = float(np.log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 1)))
    if min(counts.get(0, 0), counts.get(1, 0), len(y)) == 0:
        model.constant = prior
    else:
        model.constant += prior - float(np.log(max(1, y.sum()) / max(1, len(y) - y.sum())))
    return model


def scored(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Replaces the text by ``score``, the estimated probability that it is toxic. Texts without known terms get the constant's score."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    def score(rows: pa.RecordBatch, group: texts.Texts) -> list[pa.Array]:
        owner, buckets = _terms(group)
        ranks = held.value.rank[buckets]
        odds = held.value.odds(owner[ranks >= 0], ranks[ranks >= 0], len(group))
        return [pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))))]

    return append(docs, "score double", score)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document for toxicity; a fifth of the labelled rows is held out from training."""
    docs, test = table(spark, folder, "documents"), held_out(5, 0)
    model = train(docs, table(spark, folder, "labels"), use=~test)
    out = scored(docs.select("doc_id", "text"), model)
    return out.select("doc_id", test.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
