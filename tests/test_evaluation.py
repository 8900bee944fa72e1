import itertools
import math

import pytest
from pyspark.sql import functions as F

from serprank.operators import lambdarank
from serprank.plans import evaluation
from tests.oracle import assert_same

CASES = [
    (evaluation.ndcg_per_search, evaluation.NDCG_PER_SEARCH_SQL),
    (evaluation.tie_aware_ndcg, evaluation.TIE_AWARE_NDCG_SQL),
    (evaluation.mean_ndcg_by_model, evaluation.MEAN_NDCG_BY_MODEL_SQL),
    (evaluation.median_price_ranking_ndcg, evaluation.MEDIAN_PRICE_RANKING_NDCG_SQL),
    (evaluation.expected_relevance_scores, evaluation.EXPECTED_RELEVANCE_SCORES_SQL),
    (evaluation.submission_from_scores, evaluation.SUBMISSION_FROM_SCORES_SQL),
    (evaluation.precision_recall_at_threshold, evaluation.PRECISION_RECALL_AT_THRESHOLD_SQL),
    (evaluation.average_precision, evaluation.AVERAGE_PRECISION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def _lists(spark, cases):
    rows = []
    for q, (rels, scores) in enumerate(cases):
        for i, (r, s) in enumerate(zip(rels, scores)):
            rows.append((q, i, r, float(s) if s is not None else None))
    return spark.createDataFrame(rows, "q long, item long, relevance int, score double")


# Ideal lists and the relevances in ranked order; scores make that order explicit.
NDCG_CASES = [
    ([5, 1, 0, 0, 0], [0, 5, 0, 0, 0], 0.618344845, 0.560235859),
    ([5, 1, 0, 0, 0, 0], [0, 5, 0, 0, 0, 0], 0.618344845, 0.560235859),
    ([5, 1, 0, 0, 0], [0, 0, 0, 0, 1], 0.012230207, 0.068701409),
    ([5, 1, 1, 1, 1, 0, 0, 0, 0], [1, 1, 0, 1, 1, 0, 0, 0, 5], 0.074311794, 0.352374401),
    ([5, 1, 0, 0, 0], [1, 5, 0, 0, 0], 0.649959471, 0.737826425),
]


TIE_CASES = [
    ([5, 1, 1, 1, 1], [1, 1, 1, 1, 5], 0.704748802),
    ([5, 1, 0, 0, 0], [0, 5, 1, 0, 0], 0.567558541),
    ([5, 1, 0, 0, 0], [1, 5, 0, 0, 0], 0.737826425),
    ([5, 1, 0, 0, 0], [1, 0, 0, 0, 5], 0.638229454),
    ([5, 1, 1, 1, 0], [5, 1, 1, 1, 1], 0.984719904),
    ([5, 1, 1, 0, 0], [1, 1, 0, 0, 0], 0.869683055),
    ([5, 0, 0, 0, 0], [0, 5, 0, 0, 0], 0.487114780),
    ([5, 0, 0, 0, 0, 0], [0, 5, 0, 0, 0, 0], 0.389691824),
]


def test_lambda_gradient_fixture(spark):
    df = spark.createDataFrame([(1, 1, 2, 0.0), (1, 2, 1, 0.0), (1, 3, 0, 0.0)], "q long, item long, label int, score double")
    got = {r["item"]: (r["gradient"], r["weight"]) for r in lambdarank.lambda_gradients(df, "q", "item", "label", "score").collect()}
    for item, g, w in [(1, 0.353075, 0.176537), (2, -0.119461, 0.071356), (3, -0.233614, 0.116807)]:
        assert math.isclose(got[item][0], g, abs_tol=1e-6)
        assert math.isclose(got[item][1], w, abs_tol=1e-6)


def _brute_force_gradients(rows, gains=(0.0, 1.0, 5.0), trunc=11):
    by_q = {}
    for q, item, label, score in rows:
        by_q.setdefault(q, []).append((item, label, score))
    out = {}
    for q, items in by_q.items():
        ranked = sorted(items, key=lambda t: (-t[2], t[0]))
        rank = {t[0]: i + 1 for i, t in enumerate(ranked)}
        ideal = sorted((gains[t[1]] for t in items), reverse=True)[:trunc]
        idcg = sum(g / math.log2(i + 2) for i, g in enumerate(ideal))
        grad = {t[0]: 0.0 for t in items}
        wt = {t[0]: 0.0 for t in items}
        for a in items:
            for b in items:
                if a[1] <= b[1] or (rank[a[0]] > trunc and rank[b[0]] > trunc):
                    continue
                rho = 1 / (1 + math.exp(a[2] - b[2]))
                delta = abs(gains[a[1]] - gains[b[1]]) * abs(1 / math.log2(1 + rank[a[0]]) - 1 / math.log2(1 + rank[b[0]])) / idcg
                grad[a[0]] += rho * delta
                grad[b[0]] -= rho * delta
                wt[a[0]] += rho * (1 - rho) * delta
                wt[b[0]] += rho * (1 - rho) * delta
        for k in grad:
            out[(q, k)] = (grad[k], wt[k])
    return out


def test_lambda_gradients_match_brute_force(spark):
    import random

    rng = random.Random(7)
    rows = []
    for q in range(6):
        n = rng.choice([1, 2, 5, 14, 30])
        for i in range(n):
            rows.append((q, i, rng.choice([0, 0, 0, 1, 2]), round(rng.gauss(0, 1), 2)))
    df = spark.createDataFrame(rows, "q long, item long, label int, score double")
    got = {(r["q"], r["item"]): (r["gradient"], r["weight"]) for r in lambdarank.lambda_gradients(df, "q", "item", "label", "score").collect()}
    want = _brute_force_gradients(rows)
    assert got.keys() == want.keys()
    for k in want:
        assert math.isclose(got[k][0], want[k][0], abs_tol=1e-9)
        assert math.isclose(got[k][1], want[k][1], abs_tol=1e-9)
    per_q = {}
    for (q, _), (g, _) in got.items():
        per_q[q] = per_q.get(q, 0.0) + g
    assert all(abs(v) < 1e-9 for v in per_q.values())


def test_lambda_gradients_query_on_real_scores(spark, sf001):
    out = evaluation.lambda_gradients(spark, sf001)
    sums = out.groupBy("srch_id").agg(F.sum("gradient").alias("s")).where(F.abs("s") > 1e-9).count()
    assert sums == 0
    assert out.count() > 0
