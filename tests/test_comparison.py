from math import comb

import pytest
from serprank.operators import rates
from serprank.plans import comparison
from tests.oracle import assert_same


def test_position_adjusted_appeal(spark, sf001):
    assert_same(comparison.position_adjusted_appeal(spark, sf001), comparison.POSITION_ADJUSTED_APPEAL_SQL, sf001)


def test_box_plot_statistics(spark, sf001):
    assert_same(comparison.box_plot_statistics(spark, sf001), comparison.BOX_PLOT_STATISTICS_SQL, sf001)


def test_paired_model_comparison(spark, sf001):
    found = comparison.paired_model_comparison(spark, sf001).cache()
    assert_same(found.drop("sign_pval"), comparison.PAIRED_DIFFERENCES_SQL, sf001)
    for r in found.collect():
        # The sign test by plain enumeration: outcomes as unlikely as the one found.
        n, k = r.ranker_better + r.pointwise_better, r.ranker_better
        p = sum(comb(n, j) for j in range(n + 1) if comb(n, j) <= comb(n, k)) / 2**n
        assert r.sign_pval == pytest.approx(p, rel=1e-6)


def test_list_sizes_count_each_search_once(spark):
    # Search 1 shows two properties and changes its mode on the way; search 2 repeats a row.
    rows = [(1, 10, 0), (1, 11, 1), (1, 10, 1), (2, 10, 0), (2, 10, 0)]
    out = rates.list_size_distribution(spark.createDataFrame(rows, "srch_id long, prop_id long, random_bool int"))
    assert sorted(map(tuple, out.select("random_bool", "list_size", "searches").collect())) == [(0, 1, 1), (1, 2, 1)]
