"""Exact two-sided binomial tests as a relational plan.

The p-value of k successes in n trials at rate p is the total probability of
the outcomes no likelier than k (with a relative slack of 1e-7, as usual for
ties in floating point). Work is done once per distinct (p, n): the outcomes
j are generated in chunks spread over tasks, their log-probabilities computed
in generated code, and a running sum in order of log-probability answers every
distinct k of that (p, n) at once.

Outcomes farther than sqrt(375 n) from the mean have probability below
exp(-745) by Hoeffding's bound, which is zero in double precision, so they are
not generated: the sums are unchanged and the work per distinct n is O(sqrt n)
for large n.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SMALL = 20
# ln(m!) for m = 0..19, exact enough to seed the Stirling series used above it.
_LOG_FACTORIALS = [math.lgamma(m + 1) for m in range(_SMALL)]
_CHUNK = 65_536
_SLACK = math.log1p(1e-7)


def log_factorial(m: Column) -> Column:
    """ln(m!) for integer m >= 0: a table below 20, Stirling's series above (error below 1e-15)."""
    x = m.cast("double") + 1.0
    stirling = (
        (x - 0.5) * F.ln(x) - x + 0.5 * math.log(2 * math.pi)
        + F.lit(1.0) / (12.0 * x)
        - F.lit(1.0) / (360.0 * F.pow(x, 3))
        + F.lit(1.0) / (1260.0 * F.pow(x, 5))
        - F.lit(1.0) / (1680.0 * F.pow(x, 7))
    )
    table = F.array(*[F.lit(v) for v in _LOG_FACTORIALS])
    return F.when(m < _SMALL, F.element_at(table, (m + 1).cast("int"))).otherwise(stirling)


def log_pmf(j: Column, n: Column, p: Column) -> Column:
    """ln P(X = j) for X ~ Binomial(n, p), 0 < p < 1."""
    return log_factorial(n) - log_factorial(j) - log_factorial(n - j) + j * F.ln(p) + (n - j) * F.ln(F.lit(1.0) - p)


def binomial_pvalues(tests: DataFrame, k: str = "k", n: str = "n", p: str = "p") -> DataFrame:
    """Two-sided exact p-values for the distinct (k, n, p) of ``tests``; returns k, n, p, pvalue."""
    distinct = tests.select(F.col(k).cast("long").alias("k"), F.col(n).cast("long").alias("n"), F.col(p).cast("double").alias("p")).distinct()
    inner = distinct.where((F.col("p") > 0) & (F.col("p") < 1))
    support = inner.select("n", "p").distinct()
    spread = F.sqrt(F.col("n") * 375.0) + 1.0
    support = support.withColumns(
        {
            "lo": F.greatest(F.lit(0), F.floor(F.col("n") * F.col("p") - spread)).cast("long"),
            "hi": F.least(F.col("n"), F.ceil(F.col("n") * F.col("p") + spread)).cast("long"),
        }
    )
    chunks = support.withColumn(
        "c", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("hi") - F.col("lo")) / _CHUNK).cast("long")))
    ).repartition("n", "c")
    start = F.col("lo") + F.col("c") * _CHUNK
    outcomes = chunks.select(
        "n", "p", F.explode(F.sequence(start, F.least(F.col("hi"), start + (_CHUNK - 1)))).alias("j")
    )
    terms = outcomes.select(
        "n", "p", log_pmf(F.col("j"), F.col("n"), F.col("p")).alias("v"), F.lit(0).alias("is_q"), F.lit(None).cast("long").alias("k")
    )
    queries = inner.select("n", "p", (log_pmf(F.col("k"), F.col("n"), F.col("p")) + _SLACK).alias("v"), F.lit(1).alias("is_q"), "k")
    both = terms.unionByName(queries).withColumn("pmf", F.when(F.col("is_q") == 0, F.exp("v")).otherwise(F.lit(0.0)))
    w = Window.partitionBy("n", "p").orderBy("v", "is_q").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answered = both.withColumn("pvalue", F.least(F.lit(1.0), F.sum("pmf").over(w))).where(F.col("is_q") == 1)
    inner_p = answered.select("k", "n", "p", "pvalue")
    edge = distinct.where((F.col("p") <= 0) | (F.col("p") >= 1)).select(
        "k",
        "n",
        "p",
        F.when(((F.col("p") <= 0) & (F.col("k") == 0)) | ((F.col("p") >= 1) & (F.col("k") == F.col("n"))), F.lit(1.0))
        .otherwise(F.lit(0.0))
        .alias("pvalue"),
    )
    return inner_p.unionByName(edge)
