import math

import pytest

from serprank.operators.binomial import binomial_pvalues
from serprank.plans import significance
from tests.oracle import assert_same

CASES = [
    (significance.segment_binomial_tests, significance.SEGMENT_BINOMIAL_TESTS_SQL),
    (significance.significant_segments, significance.SIGNIFICANT_SEGMENTS_SQL),
    (significance.pvalue_quantiles, significance.PVALUE_QUANTILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001, rel=1e-7, abs_tol=1e-12)


def _exact(k, n, p):
    def lp(j):
        return math.lgamma(n + 1) - math.lgamma(j + 1) - math.lgamma(n - j + 1) + j * math.log(p) + (n - j) * math.log1p(-p)

    pmf = [math.exp(lp(j)) for j in range(n + 1)]
    return min(1.0, sum(v for v in pmf if v <= pmf[k] * (1 + 1e-7)))


def test_fixtures_and_brute_force(spark):
    cases = [(3, 15, 0.1, 0.184061069), (0, 20, 0.1, 0.254529978), (5, 10, 0.5, 1.0), (1, 10, 0.5, 0.021484375),
             (4, 11, 0.03, 0.000225621), (0, 5, 0.0, 1.0), (2, 5, 0.0, 0.0), (5, 5, 1.0, 1.0), (0, 1, 0.3, 1.0),
             (40, 400, 0.04, None), (0, 3000, 0.001, None), (250, 3000, 0.07, None)]
    df = spark.createDataFrame([(k, n, p) for k, n, p, _ in cases], "k long, n long, p double")
    got = {(r["k"], r["n"], r["p"]): r["pvalue"] for r in binomial_pvalues(df).collect()}
    for k, n, p, want in cases:
        expected = want if want is not None else _exact(k, n, p)
        assert math.isclose(got[(k, n, p)], expected, rel_tol=1e-6, abs_tol=1e-9), (k, n, p, got[(k, n, p)], expected)
