"""Comparisons that need care with chance and with position: paired models, and properties against where
they were shown, and logs against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serprank.operators import rates
from serprank.operators.binomial import binomial_pvalues
from serprank.operators.drift import distribution_distances
from serprank.operators.ordered import group_quantiles
from serprank.plans.common import CLEAN_LABELLED_SQL, CLEAN_UNLABELLED_SQL, labelled, labelled_raw, unlabelled
from serprank.plans.evaluation import NDCG_PER_SEARCH_SQL, RANKER, ndcg_per_search
from serprank.sources import logs

POINTWISE = "pointwise_v1"
MONEY = ["price_usd", "gross_bookings_usd", "visitor_hist_adr_usd"]


def paired_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Is the ranker better than the pointwise model search by search, or is the mean difference chance?

    Per display mode, and for all searches with a null mode: wins, ties, mean
    difference of NDCG@5 with its standard error, and an exact sign test.
    """
    per = ndcg_per_search(spark, folder)
    both = per.groupBy("srch_id").agg(*[F.max(F.when(F.col("model") == m, F.col("ndcg5"))).alias(n) for m, n in ((RANKER, "r"), (POINTWISE, "p"))])
    mode = logs.search_log(spark, folder).groupBy("srch_id").agg(F.max("random_bool").alias("random_bool"))
    paired = both.where("r is not null and p is not null").join(mode, "srch_id", "left").withColumn("d", F.col("r") - F.col("p"))
    # Every search counts for its mode and for the whole.
    each = paired.select("d", F.explode(F.array(F.struct("random_bool", F.lit(False).alias("whole")), F.struct(F.lit(None).cast("int").alias("random_bool"), F.lit(True).alias("whole")))).alias("g"))
    each = each.where("g.whole or g.random_bool is not null")
    sums = each.groupBy("g.random_bool").agg(
        F.count(F.lit(1)).alias("searches"), F.count_if(F.col("d") > 1e-9).alias("ranker_better"), F.count_if(F.col("d") < -1e-9).alias("pointwise_better"),
        F.count_if(F.abs("d") <= 1e-9).alias("ties"), F.avg("d").alias("mean_difference"), (F.stddev_samp("d") / F.sqrt(F.count(F.lit(1)))).alias("std_error"),
    )
    sums = sums.withColumns({"n": F.col("ranker_better") + F.col("pointwise_better"), "half": F.lit(0.5)})
    tests = binomial_pvalues(sums, "ranker_better", "n", "half").select(F.col("k").alias("ranker_better"), "n", F.col("pvalue").alias("sign_pval"))
    return sums.join(tests, ["ranker_better", "n"], "left").select(
        "random_bool", "searches", "ranker_better", "pointwise_better", "ties", "mean_difference", "std_error",
        F.when(F.col("n") == 0, 1.0).otherwise(F.col("sign_pval")).alias("sign_pval"),
    )


# All columns but the sign test, which SQL cannot state briefly.
PAIRED_DIFFERENCES_SQL = f"""WITH per AS ({NDCG_PER_SEARCH_SQL}),
m AS (SELECT srch_id, max(random_bool) AS random_bool FROM search_log GROUP BY ALL),
d AS (SELECT m.random_bool, a.ndcg5 - b.ndcg5 AS d FROM per a JOIN per b USING (srch_id) JOIN m USING (srch_id)
      WHERE a.model = 'ranker_v1' AND b.model = 'pointwise_v1' AND a.ndcg5 IS NOT NULL AND b.ndcg5 IS NOT NULL)
SELECT random_bool, count(*) AS searches, count(*) FILTER (d > 1e-9) AS ranker_better, count(*) FILTER (d < -1e-9) AS pointwise_better,
       count(*) FILTER (abs(d) <= 1e-9) AS ties, avg(d) AS mean_difference, stddev_samp(d) / sqrt(count(*)) AS std_error
FROM d GROUP BY GROUPING SETS ((random_bool), ())"""


def position_adjusted_appeal(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks and bookings of each property against what its positions alone would have brought."""
    rows = labelled(spark, folder).select("prop_id", "random_bool", "position", "click_bool", "booking_bool")
    # Rows of a property at the same place are counted before the join, so a busy property is a few rows.
    shown = rows.groupBy("prop_id", "random_bool", "position").agg(*rates.outcome_sums())
    bias = rates.position_bias(rows).select(F.col("random_bool").alias("r"), F.col("position").alias("p"), "click_rate", "booking_rate")
    joined = shown.join(bias, F.col("random_bool").eqNullSafe(F.col("r")) & F.col("position").eqNullSafe(F.col("p")))
    out = joined.groupBy("prop_id").agg(
        *[F.sum(c).alias(c) for c in ("impressions", "clicks", "bookings")],
        F.sum(F.col("impressions") * F.col("click_rate")).alias("expected_clicks"), F.sum(F.col("impressions") * F.col("booking_rate")).alias("expected_bookings"),
    )
    index = {f"{n}_index": F.col(c) / F.nullif(F.col(f"expected_{c}"), F.lit(0.0)) for n, c in (("click", "clicks"), ("booking", "bookings"))}
    return out.withColumns(index)


POSITION_ADJUSTED_APPEAL_SQL = f"""WITH {CLEAN_LABELLED_SQL},
b AS (SELECT random_bool, position, avg(click_bool) AS c, avg(booking_bool) AS k FROM clean GROUP BY ALL),
s AS (SELECT prop_id, count(*) AS impressions, sum(click_bool)::BIGINT AS clicks, sum(booking_bool)::BIGINT AS bookings,
             sum(c) AS expected_clicks, sum(k) AS expected_bookings FROM clean JOIN b USING (random_bool, position) GROUP BY prop_id)
SELECT *, clicks / nullif(expected_clicks, 0) AS click_index, bookings / nullif(expected_bookings, 0) AS booking_index FROM s"""


def box_plot_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Box, whiskers and outliers of the three money columns, over all rows."""
    rows = labelled_raw(spark, folder).select(*MONEY).unpivot([], MONEY, "attribute", "value")
    # The columns have far fewer distinct values than rows.
    counted = rows.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("n"))
    box = group_quantiles(counted, ["attribute"], "value", [0.25, 0.5, 0.75], ["q25", "median", "q75"], weight="n").drop("n")
    reach = 1.5 * (F.col("q75") - F.col("q25"))
    low, high = F.col("q25") - reach, F.col("q75") + reach
    out = counted.join(F.broadcast(box), "attribute", "left").groupBy("attribute").agg(
        F.min("value").alias("min"), F.least(F.min(F.when(F.col("value") >= low, F.col("value"))), F.first("q25")).alias("whisker_low"),
        *[F.first(c).alias(c) for c in ("q25", "median", "q75")],
        F.greatest(F.max(F.when(F.col("value") <= high, F.col("value"))), F.first("q75")).alias("whisker_high"), F.max("value").alias("max"),
        F.coalesce(F.sum(F.when(F.col("value") < low, F.col("n"))), F.lit(0)).alias("outliers_low"),
        F.coalesce(F.sum(F.when(F.col("value") > high, F.col("n"))), F.lit(0)).alias("outliers_high"),
    )
    return out


_BOX_SQL = """SELECT '{c}' AS attribute, min(v) AS min, least(min(v) FILTER (v >= q25 - 1.5 * (q75 - q25)), any_value(q25)) AS whisker_low,
  any_value(q25) AS q25, any_value(median) AS median, any_value(q75) AS q75,
  greatest(max(v) FILTER (v <= q75 + 1.5 * (q75 - q25)), any_value(q75)) AS whisker_high, max(v) AS max,
  count(*) FILTER (v < q25 - 1.5 * (q75 - q25)) AS outliers_low, count(*) FILTER (v > q75 + 1.5 * (q75 - q25)) AS outliers_high
FROM (SELECT {c} AS v FROM search_log WHERE NOT isnan({c})),
     (SELECT quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS median, quantile_cont({c}, 0.75) AS q75 FROM search_log WHERE NOT isnan({c}))"""
BOX_PLOT_STATISTICS_SQL = "\nUNION ALL ".join(_BOX_SQL.format(c=c) for c in MONEY)


# Ids without an order: their values are compared one by one.
CODES = ["site_id", "visitor_location_country_id", "prop_country_id", "prop_id", "srch_destination_id"]
_NOT_COMPARED = ["srch_id", "date_time"]
NUMBERS = [c for c in logs.UNLABELLED_SCHEMA.names if c not in CODES + _NOT_COMPARED]


def train_test_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each column of the log to be ranked departs from the labelled log that a model learns from."""
    found = distribution_distances(labelled(spark, folder), unlabelled(spark, folder), NUMBERS, CODES)
    return found.withColumnsRenamed({"a_missing": "labelled_missing", "b_missing": "unlabelled_missing"})


def _drift_sql(column: str) -> str:
    if column in CODES:
        measure, distance = "total_variation", "(SELECT sum(abs(a / nullif(na, 0) - b / nullif(nb, 0))) / 2 FROM v, n)"
    else:
        measure = "kolmogorov_smirnov"
        distance = "(SELECT max(abs(sa / nullif(na, 0) - sb / nullif(nb, 0))) FROM (SELECT sum(a) OVER (ORDER BY x) AS sa, sum(b) OVER (ORDER BY x) AS sb FROM v), n)"
    return f"""SELECT * FROM (WITH n AS (SELECT (SELECT count({column}) FROM clean) AS na, (SELECT count({column}) FROM clean_test) AS nb),
  v AS (SELECT {column} AS x, count_if(l) AS a, count_if(NOT l) AS b
        FROM (SELECT {column}, true AS l FROM clean UNION ALL SELECT {column}, false FROM clean_test) WHERE {column} IS NOT NULL GROUP BY x)
SELECT '{column}' AS "column", '{measure}' AS measure, (SELECT 1 - count({column}) / count(*) FROM clean) AS labelled_missing,
       (SELECT 1 - count({column}) / count(*) FROM clean_test) AS unlabelled_missing, {distance}::DOUBLE AS distance)"""


TRAIN_TEST_DRIFT_SQL = f"WITH {CLEAN_LABELLED_SQL}, {CLEAN_UNLABELLED_SQL}\n" + "\nUNION ALL ".join(map(_drift_sql, NUMBERS + CODES))
