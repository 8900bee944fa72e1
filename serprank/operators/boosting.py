"""One LambdaMART round on MLlib trees (Burges, 2010).

A round computes LambdaRank gradients and weights inside every query
(``lambdarank``), fits an MLlib regression tree to gradient / weight with the
weights as instance weights, replaces each leaf by the Newton step
sum(gradient) / (sum(weight) + l2) times the learning rate, and adds the tree to
every row's score. ``training`` trains whole models.

MLlib trees reject missing values, so features are filled with a sentinel
below every real value; a missing value therefore always goes left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serprank.operators import lambdarank, trees

MISSING = -1.0e12


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Feature vector with missing values (NULL or NaN) replaced by the sentinel."""
    filled = [F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")), F.lit(MISSING)).alias(f"_f{i}") for i, c in enumerate(features)]
    base = df.select("*", *filled)
    return VectorAssembler(inputCols=[f"_f{i}" for i in range(len(features))], outputCol=out).transform(base).drop(
        *[f"_f{i}" for i in range(len(features))]
    )


def tree_rows(java_root, features: Sequence[str], tree_id: int) -> list[tuple]:
    """Node-table rows of one MLlib tree (node 0 is the root, children numbered breadth-first)."""
    rows = []
    queue = [(java_root, 0)]
    next_id = 1
    while queue:
        node, nid = queue.pop(0)
        count = int(node.impurityStats().rawCount())
        if node.getClass().getSimpleName() == "InternalNode":
            split = node.split()
            left, right = next_id, next_id + 1
            next_id += 2
            rows.append((tree_id, nid, features[split.featureIndex()], float(split.threshold()), True, left, right, None,
                         float(node.gain()), count))
            queue.append((node.leftChild(), left))
            queue.append((node.rightChild(), right))
        else:
            rows.append((tree_id, nid, None, None, None, None, None, float(node.prediction()), None, count))
    return rows


def boost_round(rows: DataFrame, features: Sequence[str], query: str, item: str, label: str,
                learning_rate: float = 0.1, depth: int = 6, min_leaf: int = 60, l2: float = 0.001,
                gains=lambdarank.DEFAULT_GAINS, truncation: int = 11, max_bins: int = 64) -> DataFrame:
    """One LambdaMART round: gradients under the current ``score``, a weighted tree, Newton leaves.

    Returns the rows with gradient, weight, leaf and updated score.
    """
    grads = lambdarank.lambda_gradients(rows, query, item, label, "score", gains, truncation)
    with_g = rows.join(grads, [query, item], "inner")
    fit_rows = assemble(with_g.where(F.col("weight") > 0), features).withColumn(
        "_target", F.col("gradient") / F.col("weight")
    )
    model = DecisionTreeRegressor(
        featuresCol="features", labelCol="_target", weightCol="weight", maxDepth=depth, minInstancesPerNode=min_leaf,
        maxBins=max_bins, seed=42,
    ).fit(fit_rows)
    shape = tree_rows(model._java_obj.rootNode(), features, 0)
    shape_tree = {}
    for r in shape:
        n = trees.Node(*r)
        shape_tree[n.node_id] = n
    leaf_of = trees.tree_expression(shape_tree, leaf_ids=True)
    assigned = with_g.withColumn("leaf", leaf_of)
    leaves = assigned.groupBy("leaf").agg(
        (F.lit(learning_rate) * F.sum("gradient") / (F.sum("weight") + F.lit(l2))).alias("v"), F.count(F.lit(1)).alias("n")
    ).collect()
    value = {r["leaf"]: float(r["v"]) for r in leaves}
    cover = {r["leaf"]: int(r["n"]) for r in leaves}
    # Covers of inner nodes are the sums of their children, bottom-up.
    by_id = {r[1]: list(r) for r in shape}
    for nid in sorted(by_id, reverse=True):
        r = by_id[nid]
        if r[2] is None:
            r[7] = value.get(nid, 0.0)
            r[9] = cover.get(nid, 0)
        else:
            r[9] = by_id[r[5]][9] + by_id[r[6]][9]
    tree_now = {nid: trees.Node(*row) for nid, row in by_id.items()}
    return assigned.withColumn("score", F.col("score") + trees.tree_expression(tree_now))
