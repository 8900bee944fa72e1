"""Segments that click or book unusually often: exact binomial tests per (property, destination)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serprank.operators.binomial import binomial_pvalues
from serprank.operators.ordered import group_quantiles
from serprank.plans.common import CLEAN_LABELLED_SQL, labelled
from serprank.session import saved

SEGMENT = ["prop_id", "srch_destination_id"]


def segment_performance(df: DataFrame, keys=SEGMENT) -> DataFrame:
    """Impressions, clicks, bookings and whether ever clicked or booked, per segment."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("click_bool").cast("long").alias("clicks"),
        F.sum("booking_bool").cast("long").alias("bookings"),
        F.max("click_bool").cast("int").alias("ever_clicked"),
        F.max("booking_bool").cast("int").alias("ever_booked"),
    )


def binomial_segments(df: DataFrame, keys=SEGMENT) -> DataFrame:
    """Segments with two-sided exact p-values of their click and booking counts against the global rates."""
    segments = saved(segment_performance(df, keys), "segments")
    totals = segments.agg(F.sum("n").alias("n"), F.sum("clicks").alias("c"), F.sum("bookings").alias("b")).first()
    p_click = (totals["c"] or 0) / totals["n"] if totals["n"] else 0.0
    p_book = (totals["b"] or 0) / totals["n"] if totals["n"] else 0.0
    tests = segments.select(F.col("clicks").alias("k"), "n", F.lit(p_click).alias("p")).unionByName(
        segments.select(F.col("bookings").alias("k"), "n", F.lit(p_book).alias("p"))
    )
    # Far fewer rows than segments: n different impressions are needed for each pair of a count and n.
    pv = saved(binomial_pvalues(tests), "p-values")
    click_p = pv.where(F.col("p") == F.lit(p_click)).select(F.col("k").alias("clicks"), "n", F.col("pvalue").alias("click_pval"))
    book_p = pv.where(F.col("p") == F.lit(p_book)).select(F.col("k").alias("bookings"), "n", F.col("pvalue").alias("booking_pval"))
    out = segments.join(F.broadcast(click_p), ["clicks", "n"], "left").join(F.broadcast(book_p), ["bookings", "n"], "left")
    return out.select(*keys, "n", "clicks", "bookings", "ever_clicked", "ever_booked", "click_pval", "booking_pval")


def segment_binomial_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Per (property, destination): counts and exact binomial p-values against the global click and booking rates."""
    return binomial_segments(labelled(spark, folder))


SEGMENT_BINOMIAL_TESTS_SQL = f"""WITH {CLEAN_LABELLED_SQL},
g AS (SELECT sum(click_bool) / count(*) AS pc, sum(booking_bool) / count(*) AS pb FROM clean),
s AS (SELECT prop_id, srch_destination_id, count(*) AS n, sum(click_bool)::BIGINT AS clicks, sum(booking_bool)::BIGINT AS bookings,
             max(click_bool)::INT AS ever_clicked, max(booking_bool)::INT AS ever_booked FROM clean GROUP BY ALL),
t AS (SELECT DISTINCT clicks AS k, n, (SELECT pc FROM g) AS p, 'c' AS m FROM s UNION SELECT DISTINCT bookings, n, (SELECT pb FROM g), 'b' FROM s),
lp AS (SELECT k, n, p, m, j, lgamma(n + 1) - lgamma(j + 1) - lgamma(n - j + 1) + j * ln(p) + (n - j) * ln(1 - p) AS v,
              lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * ln(p) + (n - k) * ln(1 - p) AS vk
       FROM t, LATERAL (SELECT unnest(range(0, n + 1)) AS j)),
pv AS (SELECT k, n, m, least(1.0, sum(CASE WHEN v <= vk + ln(1 + 1e-7) THEN exp(v) ELSE 0 END)) AS pval FROM lp GROUP BY ALL)
SELECT s.prop_id, s.srch_destination_id, s.n, s.clicks, s.bookings, s.ever_clicked, s.ever_booked, c.pval AS click_pval, b.pval AS booking_pval
FROM s JOIN pv c ON c.m = 'c' AND c.k = s.clicks AND c.n = s.n JOIN pv b ON b.m = 'b' AND b.k = s.bookings AND b.n = s.n"""


def significant_segments(spark: SparkSession, folder: str, alpha: float = 0.01, min_n: int = 10) -> DataFrame:
    """Segments with more than ``min_n`` impressions whose click or booking p-value is below ``alpha``."""
    tested = segment_binomial_tests(spark, folder)
    kept = tested.where((F.col("n") > min_n) & ((F.col("click_pval") < alpha) | (F.col("booking_pval") < alpha)))
    kept = saved(kept.select(*SEGMENT, "n", "click_pval", "booking_pval"), "significant-segments")
    cover = kept.agg(F.sum("n").alias("c"), F.count_distinct("prop_id").alias("d")).first()
    return kept.withColumns(
        {
            "covered_impressions": F.lit(int(cover["c"] or 0)).cast("long"),
            "distinct_properties": F.lit(int(cover["d"] or 0)).cast("long"),
        }
    )


SIGNIFICANT_SEGMENTS_SQL = f"""WITH seg AS ({SEGMENT_BINOMIAL_TESTS_SQL}),
k AS (SELECT prop_id, srch_destination_id, n, click_pval, booking_pval FROM seg WHERE n > 10 AND (click_pval < 0.01 OR booking_pval < 0.01))
SELECT *, (SELECT coalesce(sum(n), 0) FROM k)::BIGINT AS covered_impressions, (SELECT count(DISTINCT prop_id) FROM k) AS distinct_properties FROM k"""


def pvalue_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 5th percentile of the segment click and booking p-values, each segment once."""
    tested = segment_binomial_tests(spark, folder)
    long = tested.select(F.col("click_pval").alias("click"), F.col("booking_pval").alias("booking")).unpivot(
        [], ["click", "booking"], "measure", "pvalue"
    )
    q = group_quantiles(long, ["measure"], "pvalue", [0.05, 0.5], ["p05", "p50"])
    return q.select("measure", "p05", "p50")


PVALUE_QUANTILES_SQL = f"""WITH seg AS ({SEGMENT_BINOMIAL_TESTS_SQL})
SELECT 'click' AS measure, quantile_cont(click_pval, 0.05) AS p05, quantile_cont(click_pval, 0.5) AS p50 FROM seg
UNION ALL SELECT 'booking', quantile_cont(booking_pval, 0.05), quantile_cont(booking_pval, 0.5) FROM seg"""
