import numpy as np
import pandas as pd

from serprank.operators.knn import approximate_knn_join, knn_join, partition_tree
from serprank.plans import neighbours
from tests.oracle import duck

ATTR = neighbours.ATTRIBUTES


def _vectors(folder):
    sel = ", ".join(f"median({c}::DOUBLE) AS {c}" for c in ATTR)
    v = duck(folder).execute(f"SELECT prop_id, {sel} FROM search_log GROUP BY prop_id").df().dropna()
    for c in ATTR:
        v[c] = (v[c] - v[c].mean()) / v[c].std(ddof=0)
    return v.sort_values("prop_id").reset_index(drop=True)


def _brute(v, k=5):
    x = v[ATTR].to_numpy()
    ids = v["prop_id"].to_numpy()
    out = {}
    for i in range(len(v)):
        d = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        order = sorted((d[j], ids[j]) for j in range(len(v)) if j != i)[:k]
        out[ids[i]] = order
    return out


def test_exact_knn_matches_brute_force(spark, sf001):
    got = neighbours.exact_knn_join(spark, sf001).toPandas()
    v = _vectors(sf001)
    want = _brute(v)
    assert len(got) == sum(len(x) for x in want.values())
    for (pid, rank), grp in got.groupby(["prop_id", "rank"]):
        d, nid = want[pid][rank - 1]
        row = grp.iloc[0]
        assert abs(row["distance"] - d) < 1e-9
        assert row["neighbour_id"] == nid or abs(row["distance"] - d) < 1e-12


def test_knn_with_duplicates_and_sparse_points(spark):
    # Invented points: a crowd of identical vectors, a tight cluster and far outliers.
    rows = [(i, 0.0, 0.0) for i in range(1, 30)] + [(100 + i, 0.1 * i, 0.05) for i in range(6)] + [(200, 50.0, -40.0), (201, -60.0, 10.0)]
    df = spark.createDataFrame(rows, "id long, a double, b double")
    got = knn_join(df, df, "id", ["a", "b"], k=5).toPandas()
    pts = pd.DataFrame(rows, columns=["id", "a", "b"])
    x = pts[["a", "b"]].to_numpy()
    for i, pid in enumerate(pts["id"]):
        d = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        want = sorted((d[j], pts["id"][j]) for j in range(len(pts)) if j != i)[:5]
        mine = got[got["id"] == pid].sort_values("rank")
        assert [int(n) for n in mine["neighbour_id"]] == [int(w[1]) for w in want]
        assert np.allclose(mine["distance"], [w[0] for w in want])


def _points(n, seed):
    """Made-up points: half of them crowd into a thousandth of the space, some are equal, one lies far out."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    x[: n // 2] = 0.001 * x[: n // 2] + 1
    x[:20], x[-1] = x[0], 1e6
    return pd.DataFrame({"id": rng.permutation(n), "a": x[:, 0], "b": x[:, 1], "c": x[:, 2]})


def _nearest(queries, data, k):
    ids, x, out = data.id.to_numpy(), data[["a", "b", "c"]].to_numpy(), {}
    for i, q in zip(queries.id, queries[["a", "b", "c"]].to_numpy(), strict=True):
        d = np.sqrt(((x - q) ** 2).sum(1))
        order = [j for j in np.lexsort((ids, d))[: k + 1] if ids[j] != i][:k]
        out[i] = [(d[j], ids[j]) for j in order]
    return out


def test_exact_search_over_many_cells(spark):
    data, queries = _points(3000, 1), _points(400, 2)
    for asked in (data, queries):
        frames = [spark.createDataFrame(x, "id long, a double, b double, c double") for x in (asked, data)]
        got = knn_join(*frames, "id", ["a", "b", "c"], k=4, cell_size=60).toPandas().sort_values(["id", "rank"])
        want = _nearest(asked, data, 4)
        assert got["id"].tolist() == [i for i in sorted(want) for _ in range(4)]
        assert got["neighbour_id"].tolist() == [n for i in sorted(want) for _, n in want[i]]
        assert np.allclose(got["distance"], [d for i in sorted(want) for d, _ in want[i]])


def test_approximate_search_over_many_cells(spark):
    data = _points(6000, 3)
    df = spark.createDataFrame(data, "id long, a double, b double, c double")
    got = approximate_knn_join(df, df, "id", ["a", "b", "c"], cell_size=150).toPandas()
    want = _nearest(data, data, 5)
    assert len(got) == 5 * len(data) and (got["id"] != got["neighbour_id"]).all()
    near = got.groupby("id")["neighbour_id"].apply(set)
    assert np.mean([len(near[i] & {n for _, n in want[i]}) / 5 for i in want]) >= 0.9


def test_cells_of_a_dense_region_are_as_full_as_others():
    x = np.unique(_points(8000, 4)[["a", "b", "c"]].to_numpy(), axis=0)
    size = np.bincount(partition_tree(x, 64).of(x))
    assert size[size > 0].max() <= 2 * len(x) / 64 and (size > 0).sum() >= 32


def test_search_in_empty_and_tiny_data(spark):
    schema = "id long, a double"
    some = spark.createDataFrame([(1, 0.0), (2, 3.0)], schema)
    assert knn_join(some, spark.createDataFrame([], schema), "id", ["a"]).count() == 0
    assert knn_join(spark.createDataFrame([], schema), some, "id", ["a"]).count() == 0
    assert sorted(map(tuple, knn_join(some, some, "id", ["a"]).collect())) == [(1, 1, 2, 3.0), (2, 1, 1, 3.0)]


def test_approx_recall(spark, sf001):
    exact = neighbours.exact_knn_join(spark, sf001).toPandas()
    approx = neighbours.approx_knn_join(spark, sf001).toPandas()
    e = exact.groupby("prop_id")["neighbour_id"].apply(set)
    a = approx.groupby("prop_id")["neighbour_id"].apply(set)
    recall = np.mean([len(e[p] & a.get(p, set())) / len(e[p]) for p in e.index])
    assert recall >= 0.9


def test_booking_rate_predictions(spark, sf001):
    got = neighbours.knn_booking_rate(spark, sf001).toPandas()
    assert got["pred_uniform"].between(0, 1).all() and got["pred_distance"].between(0, 1).all()
    assert len(got) == len(_vectors(sf001))


def test_grid_search_marks_the_best_setting(spark, sf0001):
    got = neighbours.knn_grid_search(spark, sf0001).toPandas()
    assert sorted(zip(got["k"], got["weights"])) == [(k, w) for k in (3, 5, 7) for w in ("distance", "uniform")]
    best = got[got["best"]]
    assert len(best) == 1 and best["r2"].iloc[0] == got["r2"].max() and best["refit_r2"].notna().all()


def test_neighbours_come_from_other_groups(spark):
    points = _points(600, 5)
    points["part"] = np.arange(len(points)) % 3
    df = spark.createDataFrame(points)
    cols = [c for c in points.columns if c not in ("id", "part")]
    got = knn_join(df, df, "id", cols, k=4, exclude_self=False, cell_size=40, apart="part").toPandas().sort_values(["id", "rank"])
    x, ids, part = points[cols].to_numpy(), points["id"].to_numpy(), points["part"].to_numpy()
    for i, mine in got.groupby("id")["neighbour_id"]:
        at = int(np.flatnonzero(ids == i)[0])
        d = np.sqrt(((x - x[at]) ** 2).sum(axis=1))
        assert list(mine) == [n for _, n in sorted(zip(d[part != part[at]], ids[part != part[at]], strict=True))[:4]]
    assert len(got) == 4 * len(points)


def test_grid_search_looks_for_neighbours_once_for_all_folds(spark, sf0001, monkeypatch):
    searches = []
    monkeypatch.setattr(neighbours, "knn_join", lambda *args, **kwargs: searches.append(args) or knn_join(*args, **kwargs))
    grid = neighbours.knn_grid_search(spark, sf0001).collect()
    assert len(searches) == 2  # one for the folds, one for the refit
    assert len(grid) == 6 and sum(r.best for r in grid) == 1
