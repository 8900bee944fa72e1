"""Evaluation of model scores on held-out searches: NDCG, precision, recall, AP, gradients, submissions.

Model outputs (one row per search, property and model) are joined to the
relevance of each pair in the labelled log: the largest 4 * booking + click
over the pair's rows (0, 1, 4 or 5).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from serprank.operators import lambdarank, metrics
from serprank.operators.ranking import rank_results, write_submission
from serprank.session import scratch_path
from serprank.sources import logs

RANKER = "ranker_v1"
POINTWISE = "pointwise_v1"


def pair_relevance(search_log: DataFrame) -> DataFrame:
    """Relevance per (search, property): the largest 4 * booking + click over its rows."""
    return search_log.groupBy("srch_id", "prop_id").agg(
        F.max(F.col("booking_bool") * 4 + F.col("click_bool")).alias("relevance"),
        F.max(F.least(F.col("click_bool") + F.col("booking_bool"), F.lit(2))).alias("label"),
    )


def expected_relevance(weights: tuple[float, float, float] = (0.0, 1.0, 4.0)) -> Column:
    """Class probabilities (none, click, booking) dotted with weights."""
    w0, w1, w2 = weights
    return F.lit(w0) * F.col("prob_none") + F.lit(w1) * F.col("prob_click") + F.lit(w2) * F.col("prob_book")


def model_score() -> Column:
    """The ranker's raw score, or prob_click + 4 * prob_book for the pointwise model."""
    return F.when(F.col("model") == POINTWISE, F.col("prob_click") + F.lit(4.0) * F.col("prob_book")).otherwise(F.col("score"))


def scored_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Model scores with each pair's relevance and label."""
    scores = logs.model_scores(spark, folder).withColumn("score", model_score())
    rel = pair_relevance(logs.search_log(spark, folder))
    return scores.select("model", "srch_id", "prop_id", "score").join(rel, ["srch_id", "prop_id"], "left")


def ndcg_per_search(spark: SparkSession, folder: str) -> DataFrame:
    """NDCG@5 of each scored search under each model (linear gain, NULL without relevant items)."""
    per = metrics.ndcg_per_query(scored_pairs(spark, folder), ["model", "srch_id"], "prop_id", "relevance", "score")
    return per.select("model", "srch_id", "ndcg5")


_RELEVANCE_SQL = """rel AS (SELECT srch_id, prop_id, max(4 * booking_bool + click_bool) AS relevance FROM search_log GROUP BY ALL),
sc AS (SELECT model, srch_id, prop_id, CASE WHEN model = 'pointwise_v1' THEN prob_click + 4 * prob_book ELSE score END AS score
       FROM model_scores),
j AS (SELECT sc.*, rel.relevance FROM sc LEFT JOIN rel USING (srch_id, prop_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY model, srch_id ORDER BY score DESC NULLS LAST, prop_id) AS rk,
                row_number() OVER (PARTITION BY model, srch_id ORDER BY relevance DESC, prop_id) AS irk FROM j),
n AS (SELECT model, srch_id,
             sum(CASE WHEN rk <= 5 THEN relevance / log2(rk + 1) ELSE 0 END) AS dcg,
             sum(CASE WHEN irk <= 5 THEN relevance / log2(irk + 1) ELSE 0 END) AS idcg
      FROM r GROUP BY ALL)"""

NDCG_PER_SEARCH_SQL = f"""WITH {_RELEVANCE_SQL}
SELECT model, srch_id, CASE WHEN idcg > 0 THEN dcg / idcg END AS ndcg5 FROM n"""


def mean_ndcg_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Mean NDCG@5 per model and display mode, searches without relevant items skipped."""
    per = ndcg_per_search(spark, folder)
    mode = logs.search_log(spark, folder).groupBy("srch_id").agg(F.max("random_bool").alias("random_bool"))
    joined = per.join(mode, "srch_id", "left")
    return metrics.mean_ndcg(joined, "ndcg5", ["model", "random_bool"])


MEAN_NDCG_BY_MODEL_SQL = f"""WITH {_RELEVANCE_SQL},
m AS (SELECT srch_id, max(random_bool) AS random_bool FROM search_log GROUP BY ALL),
p AS (SELECT model, srch_id, CASE WHEN idcg > 0 THEN dcg / idcg END AS v FROM n)
SELECT model, random_bool, count(*) AS searches, count(v) AS with_relevant, avg(v) AS mean_ndcg5
FROM p LEFT JOIN m USING (srch_id) GROUP BY ALL"""


def tie_aware_ndcg(spark: SparkSession, folder: str) -> DataFrame:
    """NDCG@5 of the ranker where tied scores share their mean gain."""
    ranker = scored_pairs(spark, folder).where(F.col("model") == RANKER).drop("model")
    return metrics.ndcg_tie_aware(ranker, ["srch_id"], "relevance", "score")


TIE_AWARE_NDCG_SQL = """WITH rel AS (SELECT srch_id, prop_id, max(4 * booking_bool + click_bool) AS relevance FROM search_log GROUP BY ALL),
j AS (SELECT s.srch_id, s.score, rel.relevance FROM model_scores s LEFT JOIN rel USING (srch_id, prop_id)
      WHERE s.model = 'ranker_v1'),
g AS (SELECT srch_id, score, count(*) AS cnt, avg(relevance) AS mg FROM j GROUP BY srch_id, score),
t AS (SELECT *, coalesce(sum(cnt) OVER (PARTITION BY srch_id ORDER BY score DESC NULLS LAST
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + 1 AS start FROM g),
d AS (SELECT srch_id, sum(mg / log2(r.range + 1)) AS dcg
      FROM t JOIN range(1, 6) r ON r.range BETWEEN t.start AND t.start + t.cnt - 1 GROUP BY srch_id),
i AS (SELECT srch_id, sum(CASE WHEN irk <= 5 THEN relevance / log2(irk + 1) ELSE 0 END) AS idcg
      FROM (SELECT *, row_number() OVER (PARTITION BY srch_id ORDER BY relevance DESC NULLS LAST) AS irk FROM j)
      GROUP BY srch_id)
SELECT srch_id, CASE WHEN idcg > 0 THEN dcg / idcg END AS ndcg5 FROM i LEFT JOIN d USING (srch_id)"""


def median_price_ranking(search_log: DataFrame) -> DataFrame:
    """The baseline that ranks each search by how far its log price lies below the search median."""
    first = Window.partitionBy("srch_id", "prop_id").orderBy(F.col("position").asc())
    rows = search_log.withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1)
    rows = rows.withColumn("_lp", F.ln(F.nullif(F.col("price_usd"), F.lit(0.0))))
    per_search = Window.partitionBy("srch_id")
    return rows.select(
        "srch_id",
        "prop_id",
        F.max("random_bool").over(per_search).alias("random_bool"),
        F.round(F.median("_lp").over(per_search) - F.col("_lp"), 9).alias("score"),
        (F.col("booking_bool") * 4 + F.col("click_bool")).alias("relevance"),
    )


def median_price_ranking_ndcg(spark: SparkSession, folder: str) -> DataFrame:
    """Mean NDCG@5 per display mode of ranking by price below the search median."""
    ranked = median_price_ranking(logs.search_log(spark, folder))
    per = metrics.ndcg_per_query(ranked, ["random_bool", "srch_id"], "prop_id", "relevance", "score")
    return metrics.mean_ndcg(per, "ndcg5", ["random_bool"])


MEDIAN_PRICE_RANKING_NDCG_SQL = """WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY srch_id, prop_id ORDER BY position) AS n FROM search_log),
g AS (SELECT srch_id, prop_id, random_bool, ln(nullif(price_usd, 0)) AS lp, 4 * booking_bool + click_bool AS relevance FROM f WHERE n = 1),
s AS (SELECT *, round(quantile_cont(lp, 0.5) OVER (PARTITION BY srch_id) - lp, 9) AS score,
             max(random_bool) OVER (PARTITION BY srch_id) AS mode FROM g),
r AS (SELECT *, row_number() OVER (PARTITION BY srch_id ORDER BY score DESC NULLS LAST, prop_id) AS rk,
                row_number() OVER (PARTITION BY srch_id ORDER BY relevance DESC, prop_id) AS irk FROM s),
n AS (SELECT mode AS random_bool, srch_id, sum(CASE WHEN rk <= 5 THEN relevance / log2(rk + 1) ELSE 0 END) AS dcg,
             sum(CASE WHEN irk <= 5 THEN relevance / log2(irk + 1) ELSE 0 END) AS idcg FROM r GROUP BY ALL)
SELECT random_bool, count(*) AS searches, count(CASE WHEN idcg > 0 THEN 1 END) AS with_relevant,
       avg(CASE WHEN idcg > 0 THEN dcg / idcg END) AS mean_ndcg5
FROM n GROUP BY random_bool"""


def expected_relevance_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Pointwise class probabilities as ranking scores, with weights (0, 1, 4) and (0, 1, 0)."""
    pw = logs.model_scores(spark, folder).where(F.col("model") == POINTWISE)
    return pw.select(
        "srch_id", "prop_id", expected_relevance((0.0, 1.0, 4.0)).alias("score"), expected_relevance((0.0, 1.0, 0.0)).alias("score_click_only")
    )


EXPECTED_RELEVANCE_SCORES_SQL = """SELECT srch_id, prop_id, 0 * prob_none + prob_click + 4 * prob_book AS score,
       0 * prob_none + prob_click + 0 * prob_book AS score_click_only
FROM model_scores WHERE model = 'pointwise_v1'"""


def submission_from_scores(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Ranks each search's properties by the ranker's score and writes the ordered submission."""
    ranker = logs.model_scores(spark, folder).where(F.col("model") == RANKER).select("srch_id", "prop_id", "score")
    ranked = rank_results(ranker, "srch_id", "prop_id", "score")
    path = output or scratch_path(spark, "submission_from_scores")
    write_submission(ranked, path)
    return ranked


SUBMISSION_FROM_SCORES_SQL = """SELECT srch_id, prop_id,
       (row_number() OVER (PARTITION BY srch_id ORDER BY score DESC NULLS LAST, prop_id))::INT AS rank
FROM model_scores WHERE model = 'ranker_v1'"""


THRESHOLDS = {RANKER: 1.0, POINTWISE: 0.5}


def precision_recall_at_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall per model: relevant when clicked or booked, predicted above the model's threshold."""
    df = scored_pairs(spark, folder)
    threshold = F.when(F.col("model") == RANKER, F.lit(THRESHOLDS[RANKER])).otherwise(F.lit(THRESHOLDS[POINTWISE]))
    predicted = F.coalesce(F.col("score") >= threshold, F.lit(False))
    actual = F.coalesce(F.col("relevance") > 0, F.lit(False))
    return metrics.precision_recall(df, actual, predicted, ["model"])


PRECISION_RECALL_AT_THRESHOLD_SQL = f"""WITH {_RELEVANCE_SQL},
t AS (SELECT *, coalesce(relevance > 0, false) AS a,
             coalesce(score >= CASE WHEN model = 'ranker_v1' THEN 1.0 ELSE 0.5 END, false) AS p FROM j)
SELECT model, count_if(a AND p) AS tp, count_if(NOT a AND p) AS fp, count_if(a AND NOT p) AS fn,
       count_if(a AND p) / nullif(count_if(p), 0) AS precision, count_if(a AND p) / nullif(count_if(a), 0) AS recall
FROM t GROUP BY model"""


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Global average precision of each model's scores for clicked or booked rows."""
    df = scored_pairs(spark, folder)
    return metrics.average_precision(df, F.coalesce(F.col("relevance") > 0, F.lit(False)), "score", ["model"])


AVERAGE_PRECISION_SQL = f"""WITH {_RELEVANCE_SQL},
t AS (SELECT model, score, count(*) AS c, count_if(relevance > 0) AS pos FROM j WHERE score IS NOT NULL GROUP BY ALL),
c AS (SELECT *, sum(c) OVER (PARTITION BY model ORDER BY score DESC) AS cc,
                sum(pos) OVER (PARTITION BY model ORDER BY score DESC) AS cp FROM t)
SELECT model, CASE WHEN sum(pos) > 0 THEN sum(pos * cp / cc) / sum(pos) END AS average_precision, sum(pos)::BIGINT AS positives
FROM c GROUP BY model"""


def lambda_gradients(spark: SparkSession, folder: str) -> DataFrame:
    """LambdaRank gradient and weight of every scored ranker row (gains 0, 1, 5; truncation 11)."""
    ranker = scored_pairs(spark, folder).where((F.col("model") == RANKER) & F.col("score").isNotNull())
    return lambdarank.lambda_gradients(ranker, "srch_id", "prop_id", "label", "score")
