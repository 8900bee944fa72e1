"""What sets properties apart: effects within one property, properties considered together, and scores borrowed from comparable ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from serprank.functions.competitors import competitor_counts
from serprank.plans.common import CLEAN_LABELLED_SQL, CLEAN_UNLABELLED_SQL, labelled, unlabelled
from serprank.session import saved


def same_property_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Do promotions, prices below the historical level and cheaper competitors change clicks and bookings of one and the same property?

    Crude odds ratios mix such effects with differences between properties. The
    adjusted ones compare each property with itself and pool the comparisons
    (Mantel-Haenszel); z tests whether there is any effect.
    """
    counts = competitor_counts()
    history = F.when((F.col("price_usd") > 0) & (F.col("prop_log_historical_price") > 0), F.ln("price_usd") < F.col("prop_log_historical_price"))
    factors = {
        "promotion": F.coalesce(F.col("promotion_flag") == 1, F.lit(False)),
        "below_history": history,
        "competitor_cheaper": F.when(counts["comp_known_cnt"] > 0, counts["comp_better_cnt"] > 0),
    }
    outcomes = {"click": "click_bool", "booking": "booking_bool"}
    log = labelled(spark, folder).select("prop_id", *outcomes.values(), F.inline(F.array(*[
        F.struct(F.lit(name).alias("factor"), exposed.alias("exposed")) for name, exposed in factors.items()])))
    per = log.where("exposed is not null").select("prop_id", "factor", "exposed", F.inline(F.array(*[
        F.struct(F.lit(name).alias("outcome"), F.coalesce(F.col(c) == 1, F.lit(False)).alias("hit")) for name, c in outcomes.items()])))
    cells = {"a": "exposed and hit", "b": "exposed and not hit", "c": "not exposed and hit", "d": "not exposed and not hit"}
    per = per.groupBy("factor", "outcome", "prop_id").agg(*[F.count_if(F.expr(e)).cast("double").alias(c) for c, e in cells.items()])
    sums = per.withColumn("n", F.expr("a + b + c + d")).groupBy("factor", "outcome").agg(*[F.expr(f"sum({e})").alias(name) for name, e in {
        **{c: c for c in "abcdn"}, "ad": "a * d / n", "bc": "b * c / n", "more": "a - (a + b) * (a + c) / n",
        "variance": "if(n > 1, (a + b) * (c + d) * (a + c) * (b + d) / (n * n * (n - 1)), 0)"}.items()])
    return sums.select(
        "factor", "outcome", F.col("n").cast("long").alias("rows"), F.expr("a + b").cast("long").alias("exposed_rows"),
        F.expr("try_divide(a * d, b * c)").alias("crude_odds_ratio"), F.expr("try_divide(ad, bc)").alias("adjusted_odds_ratio"),
        F.expr("try_divide(more, sqrt(variance))").alias("z"))


_KNOWN = " + ".join(f"(comp{i}_rate IS NOT NULL AND comp{i}_inv IS NOT NULL)::INT" for i in range(1, 9))
_BETTER = " + ".join(f"coalesce(comp{i}_rate = -1 AND comp{i}_inv <= 0, false)::INT" for i in range(1, 9))
SAME_PROPERTY_EFFECTS_SQL = f"""WITH {CLEAN_LABELLED_SQL},
f AS (SELECT 'promotion' AS factor, promotion_flag = 1 AS x, prop_id, click_bool, booking_bool FROM clean
      UNION ALL SELECT 'below_history', ln(price_usd) < prop_log_historical_price, prop_id, click_bool, booking_bool
                FROM clean WHERE price_usd > 0 AND prop_log_historical_price > 0
      UNION ALL SELECT 'competitor_cheaper', {_BETTER} > 0, prop_id, click_bool, booking_bool FROM clean WHERE {_KNOWN} > 0),
o AS (SELECT factor, 'click' AS outcome, x, prop_id, click_bool = 1 AS y FROM f UNION ALL SELECT factor, 'booking', x, prop_id, booking_bool = 1 FROM f),
p AS (SELECT factor, outcome, count_if(x AND y)::DOUBLE AS a, count_if(x AND NOT y)::DOUBLE AS b, count_if(NOT x AND y)::DOUBLE AS c,
             count_if(NOT x AND NOT y)::DOUBLE AS d, count(*)::DOUBLE AS n FROM o GROUP BY factor, outcome, prop_id)
SELECT factor, outcome, sum(n)::BIGINT AS rows, sum(a + b)::BIGINT AS exposed_rows,
       sum(a) * sum(d) / nullif(sum(b) * sum(c), 0) AS crude_odds_ratio, sum(a * d / n) / nullif(sum(b * c / n), 0) AS adjusted_odds_ratio,
       sum(a - (a + b) * (a + c) / n) / nullif(sqrt(sum(CASE WHEN n > 1 THEN (a + b) * (c + d) * (a + c) * (b + d) / (n * n * (n - 1)) ELSE 0 END)), 0) AS z
FROM p GROUP BY factor, outcome"""


def co_clicked_properties(spark: SparkSession, folder: str, best: int = 5) -> DataFrame:
    """For every property, the others that travellers most often consider (click or book) in the same search.

    Pairs arise only within a search, among the few properties considered there.
    """
    log = labelled(spark, folder).where("click_bool = 1 or booking_bool = 1")
    considered = saved(log.select("srch_id", "prop_id").distinct(), "considered")
    searches = considered.groupBy("prop_id").agg(F.count(F.lit(1)).alias("n"))
    other = considered.withColumnRenamed("prop_id", "neighbour_id")
    pairs = considered.join(other, "srch_id").where("prop_id != neighbour_id").groupBy("prop_id", "neighbour_id").agg(F.count(F.lit(1)).alias("together"))
    pairs = pairs.join(searches, "prop_id").join(searches.toDF("neighbour_id", "m"), "neighbour_id")
    # For one property, together ** 2 / m puts the others in the same order, and equal similarities stay equal in it.
    order = Window.partitionBy("prop_id").orderBy(F.desc(F.col("together") * F.col("together") / F.col("m")), "neighbour_id")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    similarity = F.col("together") / F.sqrt(F.col("n").cast("double") * F.col("m"))
    return ranked.select("prop_id", "rank", "neighbour_id", "together", similarity.alias("similarity"))


CO_CLICKED_PROPERTIES_SQL = """WITH c AS (SELECT DISTINCT srch_id, prop_id FROM search_log WHERE click_bool = 1 OR booking_bool = 1),
n AS (SELECT prop_id, count(*) AS n FROM c GROUP BY prop_id),
t AS (SELECT a.prop_id, b.prop_id AS neighbour_id, count(*) AS together FROM c a JOIN c b ON a.srch_id = b.srch_id AND a.prop_id <> b.prop_id GROUP BY ALL),
s AS (SELECT t.*, a.n AS n, b.n AS m FROM t JOIN n a ON a.prop_id = t.prop_id JOIN n b ON b.prop_id = t.neighbour_id)
SELECT prop_id, row_number() OVER (PARTITION BY prop_id ORDER BY together * together / m DESC, neighbour_id)::INT AS rank, neighbour_id, together,
       together / sqrt(n::DOUBLE * m) AS similarity
FROM s QUALIFY rank <= 5"""


def imputed_review_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A review score for every property of every destination: its own, or else the mean of comparable properties.

    Comparable are first the destination's properties with the same stars, then all
    of the destination, then all. ``source`` says which it was.
    """
    columns = ["srch_destination_id", "prop_id", "prop_starrating", "prop_review_score"]
    rows = labelled(spark, folder).select(*columns).union(unlabelled(spark, folder).select(*columns))
    known = F.nullif("prop_review_score", F.lit(0.0))
    # One row per destination and property carries all that is needed.
    pairs = saved(rows.groupBy("srch_destination_id", "prop_id").agg(
        F.sum(known).alias("total"), F.count(known).alias("rows"), F.max("prop_starrating").alias("stars")), "review-scores")
    own = pairs.groupBy("prop_id").agg((F.try_divide(F.sum("total"), F.sum("rows"))).alias("own"), F.max("stars").alias("stars"))
    members = saved(pairs.select("srch_destination_id", "prop_id").join(own, "prop_id"), "own-scores")
    stars = members.groupBy("srch_destination_id", "stars").agg(F.avg("own").alias("by_stars"))
    destination = members.groupBy("srch_destination_id").agg(F.avg("own").alias("by_destination"))
    everywhere = own.agg(F.avg("own")).first()[0]
    out = members.join(stars, ["srch_destination_id", "stars"], "left").join(destination, "srch_destination_id", "left")
    choices = {"own": F.col("own"), "stars": F.col("by_stars"), "destination": F.col("by_destination"), "all": F.lit(everywhere).cast("double")}
    source = F.coalesce(*[F.when(c.isNotNull(), F.lit(name)) for name, c in choices.items()], F.lit("none"))
    return out.select("srch_destination_id", "prop_id", F.coalesce(*choices.values()).alias("review_score"), source.alias("source"))


IMPUTED_REVIEW_SCORES_SQL = f"""WITH {CLEAN_LABELLED_SQL}, {CLEAN_UNLABELLED_SQL},
r AS (SELECT srch_destination_id AS d, prop_id, prop_starrating AS s, nullif(prop_review_score, 0) AS x FROM clean
      UNION ALL SELECT srch_destination_id, prop_id, prop_starrating, nullif(prop_review_score, 0) FROM clean_test),
o AS (SELECT prop_id, avg(x) AS own, max(s) AS s FROM r GROUP BY prop_id),
m AS (SELECT DISTINCT d, prop_id FROM r),
j AS (SELECT *, avg(own) OVER (PARTITION BY d, s) AS a, avg(own) OVER (PARTITION BY d) AS b, (SELECT avg(own) FROM o) AS c FROM m JOIN o USING (prop_id))
SELECT d AS srch_destination_id, prop_id, coalesce(own, a, b, c) AS review_score,
       CASE WHEN own IS NOT NULL THEN 'own' WHEN a IS NOT NULL THEN 'stars' WHEN b IS NOT NULL THEN 'destination' WHEN c IS NOT NULL THEN 'all' ELSE 'none' END AS source
FROM j"""
