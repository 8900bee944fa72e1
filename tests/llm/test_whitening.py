"""Whitening against an eigen-decomposition of the exact covariance."""

import math

import numpy as np
import pytest

from serprank.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def integers(vector):
    return [math.floor(64 * float(np.float32(c))) + 1_000_000 for c in vector]


def check(vectors, rows, components, near=1e-6):
    """rows: those that count. Compares every output with plain arithmetic; near: how exact an eigen-decomposition of the covariance is."""
    x = np.array([integers(v) for _, v in rows], object)
    n, sums = len(x), x.sum(0)
    far = n * x - sums
    covariance = (far.T @ far).astype(float) / n**3
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    fit = whitening.fitted(vectors, components=components)
    assert fit.n == n and fit.sums.tolist() == sums.tolist() and fit.identity_error < 1e-8
    kept = len(fit.explained)
    assert np.allclose(fit.explained, values[:kept] / values.sum(), rtol=near, atol=0)
    got = {r.vec_id: r for r in whitening.whitened(vectors, fit).collect()}
    assert set(got) == {i for i, _ in rows}
    want = (far.astype(float) / n) @ axes[:, :kept] / np.sqrt(values[:kept])
    have = np.array([got[i].whitened for i, _ in rows])
    assert np.allclose(np.abs(have), np.abs(want), atol=10 * near)
    assert [got[i].deviation for i, _ in rows] == [int((f * f).sum()) for f in far]
    return kept


def test_components_match_the_exact_covariance(spark):
    rng = np.random.default_rng(1)
    mixing = rng.normal(size=(9, 9)) * np.geomspace(30, 0.3, 9)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(700, 9)) @ mixing)]
    odd = [(1000, None), (1001, [1.0, None] + [0.0] * 7), (1002, [float("nan")] * 9), (1003, [float("inf")] + [0.0] * 8), (1004, []), (1005, [1.0, 2.0])]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], SCHEMA).repartition(5)
    assert check(vectors, rows, 6) == 6


def test_nearly_dependent_and_constant_entries(spark):
    rng = np.random.default_rng(2)
    a = rng.normal(size=(400, 3)) * 1000
    # The fourth entry nearly repeats the first, the fifth is constant, the sixth is the first once more.
    x = np.column_stack([a, a[:, 0] + rng.choice([0, 1 / 64], 400), np.full(400, 7), a[:, 0]])
    rows = [(i, v.tolist()) for i, v in enumerate(np.floor(64 * x.astype(np.float32)) / 64)]
    vectors = spark.createDataFrame([(i, v, None) for i, v in rows], SCHEMA)
    assert check(vectors, rows, 6, near=1e-4) == 4


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [])], [(1, [2.0, 3.0])], [(1, [2.0, 3.0])] * 3])
def test_tables_without_any_spread(spark, rows):
    vectors = spark.createDataFrame([(i, v, None) for i, v in rows], SCHEMA)
    fit = whitening.fitted(vectors)
    got = whitening.whitened(vectors, fit).collect()
    assert len(got) == fit.n == sum(bool(v) for _, v in rows)
    assert all(r.whitened == [] and r.deviation == 0 for r in got)


def test_query_has_a_row_for_each_vector_and_component(spark, tmp_path):
    rng = np.random.default_rng(3)
    spark.createDataFrame([(i, rng.normal(size=40).tolist(), None) for i in range(300)], SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = whitening.whitened_embeddings(spark, str(tmp_path)).toPandas()
    assert got.columns.tolist() == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    wide = got.pivot(index="vec_id", columns="component", values="whitened")
    assert wide.shape == (300, 32) and wide.columns.tolist() == list(range(1, 33))
    assert np.abs(np.cov(wide.to_numpy().T, bias=True) - np.eye(32)).max() < 1e-9
    assert (got.groupby("vec_id").explained.apply(lambda e: (e.diff().dropna() <= 0).all())).all()
