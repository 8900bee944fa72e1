"""Ranked search against scoring every pair in plain Python."""

import math
import random

import numpy as np
import pytest

from serprank.llm import search
from tests.llm.corpus import SCHEMA, TERM, folded, odd_texts, rows, sentence

ITEMS = "item_id long, text string, score string"


def best_pairs(docs, items, best):
    found = {i: [t for t in TERM.findall(folded(text or ""))] for i, text in docs}
    found = {i: t for i, t in found.items() if t}
    n, length = len(found), sum(map(len, found.values()))
    out = []
    for item, text in items:
        scores = {}
        for term in set(TERM.findall(folded(text or ""))):
            df = sum(term in t for t in found.values())
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
            for i, terms in found.items():
                if tf := terms.count(term):
                    m = 100 - 50 + (50 * len(terms) * n) // length
                    scores[i] = scores.get(i, 0) + weight * (1_000_000_000 * tf // (1000 * tf + 20 * m))
        ranked = sorted(((-s, i) for i, s in scores.items() if s > 0))[:best]
        out += [(item, k, i, -s) for k, (s, i) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.mark.parametrize("block_terms", [search.BLOCK_TERMS, 40])
def test_best_documents_match_all_pairs(spark, block_terms):
    rng = random.Random(3)
    texts = [sentence(rng, rng.choice([1, 5, 30, 300])) for _ in range(500)]
    texts += texts[:60] + odd_texts()  # copies tie
    items = [(i, " ".join(rng.choice(texts[:500]).split(" ")[:12]).title()) for i in range(25)] + [(90, None), (91, ""), (92, "unheard"), (93, "the the THE")]
    docs = spark.createDataFrame(rows(texts), SCHEMA).repartition(4)
    got = search.ranked(docs, spark.createDataFrame([(*i, "x") for i in items], ITEMS), best=7, block_terms=block_terms)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == best_pairs(list(enumerate(texts)), items, 7)


def test_most_documents_are_never_scored():
    rng = np.random.default_rng(1)
    queries = [(np.array([4 * i, 4 * i + 1]), np.array([10, 10])) for i in range(30)]
    one = search.Search(search._tree(queries), 2)
    scored = []
    keep = one._keep
    one._keep = lambda query, ids, scores: (scored.append(len(ids)), keep(query, ids, scores))
    topic = np.sort(rng.integers(0, 30, 4096))
    gains = np.zeros((120, 4096), np.int32)
    gains[4 * topic, np.arange(4096)] = gains[4 * topic + 1, np.arange(4096)] = rng.integers(1, 1000, 4096)
    one.add(np.arange(4096), gains)
    assert sum(scored) < 0.1 * 30 * 4096
    for i in range(30):
        assert one.scores[i].tolist() == sorted(20 * gains[4 * i][topic == i].astype(int), reverse=True)[:2]


def test_tables_without_matches_or_ids(spark):
    docs, items = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "one", None)], ITEMS)
    assert search.ranked(docs, items).count() == 0
    some = spark.createDataFrame([(None, "one two", None, None, None, None, None)] * 2 + [(5, "one two", None, None, None, None, None)], SCHEMA)
    assert search.ranked(some, spark.createDataFrame([], ITEMS)).count() == 0
    got = search.ranked(some, spark.createDataFrame([(None, "one", None)] * 2, ITEMS)).collect()
    assert {r.item_id for r in got} == {None}
    assert [(r["rank"], r.doc_id) for r in sorted(got, key=lambda r: r["rank"])] == [(1, 5), (1, 5), (2, None), (2, None), (3, None), (3, None)]
