import itertools
import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from serprank.plans import explain
from tests.oracle import assert_same, duck


def _walk(tree, row, nid=0):
    node = tree[nid]
    if node["feature"] is None:
        return node["leaf_value"]
    x = row[node["feature"]]
    if x is None or (isinstance(x, float) and math.isnan(x)):
        left = node["missing_left"]
    else:
        left = x <= node["threshold"]
    return _walk(tree, row, node["left_child"] if left else node["right_child"])


def _trees_from(folder):
    nodes = duck(folder).execute("SELECT * FROM ranker_trees").df().to_dict("records")
    out = {}
    for n in nodes:
        for k in ("feature", "left_child", "right_child", "leaf_value"):
            if isinstance(n[k], float) and math.isnan(n[k]):
                n[k] = None
        if n["feature"] is not None:
            n["left_child"], n["right_child"] = int(n["left_child"]), int(n["right_child"])
        out.setdefault(n["tree_id"], {})[n["node_id"]] = n
    return out


def test_scores_match_tree_walk(spark, sf001):
    got = {(r["srch_id"], r["prop_id"]): r["score"] for r in explain.score_with_trees(spark, sf001).collect()}
    rows = duck(sf001).execute("SELECT DISTINCT ON (srch_id, prop_id) * FROM test_log").df()
    forest = _trees_from(sf001)
    assert len(got) == len(rows)
    for rec in rows.to_dict("records")[:3000]:
        rec = {k: (None if isinstance(v, float) and math.isnan(v) and k not in ("srch_query_affinity_score", "orig_destination_distance") else v) for k, v in rec.items()}
        want = sum(_walk(t, rec) for t in forest.values())
        assert math.isclose(got[(rec["srch_id"], rec["prop_id"])], want, abs_tol=1e-9)


def test_importance_matches_oracle(spark, sf001):
    assert_same(explain.tree_feature_importance(spark, sf001), explain.TREE_FEATURE_IMPORTANCE_SQL, sf001)


def test_shap_is_additive(spark, sf0001):
    phi = explain.tree_shap_values(spark, sf0001)
    sums = phi.groupBy("srch_id", "prop_id").agg((F.sum("phi") + F.first("base")).alias("total"))
    scores = explain.score_with_trees(spark, sf0001)
    joined = sums.join(scores, ["srch_id", "prop_id"]).where(F.abs(F.col("total") - F.col("score")) > 1e-9)
    assert joined.count() == 0
    assert sums.count() == scores.count()


# A small invented ensemble: two trees over features a and b, with covers.
SMALL = [
    (0, 0, "a", 0.5, True, 1, 2, None, 3.0, 100),
    (0, 1, "b", 1.0, False, 3, 4, None, 1.0, 60),
    (0, 2, None, None, None, None, None, 2.0, None, 40),
    (0, 3, None, None, None, None, None, -1.0, None, 20),
    (0, 4, "a", 0.2, True, 5, 6, None, 0.5, 40),
    (0, 5, None, None, None, None, None, 0.5, None, 10),
    (0, 6, None, None, None, None, None, 1.5, None, 30),
    (1, 0, "c", 0.0, False, 1, 2, None, 2.0, 100),
    (1, 1, None, None, None, None, None, 0.7, None, 70),
    (1, 2, "b", 3.0, True, 3, 4, None, 1.0, 30),
    (1, 3, None, None, None, None, None, -0.4, None, 10),
    (1, 4, None, None, None, None, None, 0.9, None, 20),
]


def _expected(tree, row, subset, nid=0):
    node = tree[nid]
    if node["feature"] is None:
        return node["leaf_value"]
    if node["feature"] in subset:
        x = row[node["feature"]]
        left = node["missing_left"] if x is None else x <= node["threshold"]
        return _expected(tree, row, subset, node["left_child"] if left else node["right_child"])
    lc, rc = tree[node["left_child"]], tree[node["right_child"]]
    return (lc["cover"] * _expected(tree, row, subset, node["left_child"]) + rc["cover"] * _expected(tree, row, subset, node["right_child"])) / node["cover"]
