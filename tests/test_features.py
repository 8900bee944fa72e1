import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from serprank.functions.cleaning import composite_key, half_precision
from serprank.plans import features
from tests.oracle import assert_same, duck

CASES = [
    (features.calendar_features, features.CALENDAR_FEATURES_SQL),
    (features.price_deviation_features, features.PRICE_DEVIATION_FEATURES_SQL),
    (features.price_rank_within_search, features.PRICE_RANK_WITHIN_SEARCH_SQL),
    (features.competitor_summary, features.COMPETITOR_SUMMARY_SQL),
    (features.position_encodings, features.POSITION_ENCODINGS_SQL),
    (features.query_group_sizes, features.QUERY_GROUP_SIZES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def test_composite_key_and_half_precision(spark):
    df = spark.createDataFrame([(140000, 7)], "a long, b long")
    assert df.select(composite_key("a", "b").alias("k")).first()["k"] == 14000000007
    values = [2049.0, 70000.0, -70000.0, 0.1, 1e-6, 3e-8, 65504.0, 65519.0, 65520.0, 1.0 / 3, -2.5, 0.0, float("nan"), None, 1e-300, 12345.678]
    got = [r["h"] for r in spark.createDataFrame([(v,) for v in values], "x double").select(half_precision("x").alias("h")).collect()]
    for v, g in zip(values, got):
        if v is None:
            assert g is None
        elif math.isnan(v):
            assert math.isnan(g)
        else:
            assert float(np.float16(v)) == g, (v, g)


def test_half_precision_against_numpy_random(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.normal(0, 1, 300), rng.lognormal(0, 8, 300) * rng.choice([-1, 1], 300)])
    got = np.array([r["h"] for r in spark.createDataFrame([(float(v),) for v in values], "x double").select(half_precision("x").alias("h")).collect()])
    want = values.astype(np.float16).astype(np.float64)
    assert np.array_equal(got, want)


def test_joined_and_final_features(spark, sf0001):
    from serprank.session import checkpoint

    joined = checkpoint(features.joined_features_frame(spark, sf0001))
    assert len(joined.columns) == 116
    lab, unl = features.build_final_features(joined, joined.where(~F.col("is_test")).agg(F.max("srch_id")).first()[0])
    assert len([c for c in lab.columns if c in features.PREDICTORS]) == 59
    assert lab.count() == duck(sf0001).execute("SELECT count(*) FROM search_log").fetchone()[0]
    assert unl.count() == duck(sf0001).execute("SELECT count(*) FROM test_log").fetchone()[0]


def test_split_counts(spark, sf001):
    split = features.split_by_query(spark, sf001)
    n = duck(sf001).execute("SELECT count(DISTINCT srch_id) FROM search_log").fetchone()[0]
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts["train"] == int(0.85 * n) and counts["valid"] == int(0.10 * n)
    assert sum(counts.values()) == n
    again = {r["srch_id"]: r["split"] for r in features.split_by_query(spark, sf001).collect()}
    assert again == {r["srch_id"]: r["split"] for r in split.collect()}


def test_seeded_sample_is_stable(spark, sf001):
    a = sorted(tuple(r) for r in features.seeded_row_sample(spark, sf001).select("srch_id", "prop_id").collect())
    b = sorted(tuple(r) for r in features.seeded_row_sample(spark, sf001).repartition(7).select("srch_id", "prop_id").collect())
    assert len(a) == 1000 and a == b and len(set(a)) == 1000


def test_seeded_sample_rows_do_not_depend_on_layout(spark):
    # Invented rows: key (1, 10) is listed three times with different values.
    df = spark.createDataFrame(
        [(1, 10, 3.0), (1, 10, 1.0), (1, 10, None), (2, 20, 5.0), (3, 30, 6.0), (4, 40, 7.0), (4, 40, 7.0)],
        "srch_id long, prop_id long, x double",
    )

    def rows(frame):
        return sorted(tuple(r) for r in features.sample_rows(frame, 10, 42).collect())

    full = rows(df)
    assert full == rows(df.repartition(5)) == rows(df.orderBy(F.desc("x")).coalesce(1))
    assert full == [(1, 10, None), (2, 20, 5.0), (3, 30, 6.0), (4, 40, 7.0)]
    hashed = features.sample_rows(df.dropDuplicates(["srch_id", "prop_id"]), 2, 42)
    assert hashed.count() == 2
