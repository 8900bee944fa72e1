"""Exploratory statistics of the labelled log: rates, position bias, distributions.

Each job reads the log folder it is given and returns a small aggregated table.
Rates count exact repeated rows once and treat NaN as missing. Beside each job is
the DuckDB SQL that states the same result, used by the tests as an oracle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from serprank.functions.calendar import midstay_date, parse_time
from serprank.functions.competitors import any_known, best_discount
from serprank.operators import rates
from serprank.plans.common import CLEAN_LABELLED_SQL, CLEAN_UNLABELLED_SQL, labelled, labelled_raw, unlabelled
from serprank.session import saved

_COMP_KNOWN = " + ".join(f"(comp{i}_rate IS NOT NULL AND comp{i}_inv IS NOT NULL)::INT" for i in range(1, 9))
_COMP_BETTER = " + ".join(
    f"(comp{i}_rate IS NOT NULL AND comp{i}_inv IS NOT NULL AND comp{i}_rate = -1 AND comp{i}_inv <= 0)::INT"
    for i in range(1, 9)
)
_RATES = "count(*) AS impressions, sum(click_bool)::BIGINT AS clicks, sum(booking_bool)::BIGINT AS bookings, " \
         "sum(click_bool) / count(*) AS click_rate, sum(booking_bool) / count(*) AS booking_rate"


def global_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Overall click and booking rates."""
    return rates.global_rates(labelled(spark, folder))


GLOBAL_RATES_SQL = f"WITH {CLEAN_LABELLED_SQL} SELECT {_RATES} FROM clean"


def rates_by_random_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Rates for randomly ordered against ranked result lists."""
    return rates.rate_by(labelled(spark, folder), ["random_bool"])


RATES_BY_RANDOM_FLAG_SQL = f"WITH {CLEAN_LABELLED_SQL} SELECT random_bool, {_RATES} FROM clean GROUP BY random_bool"


def rates_by_competitor_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rates by the number of known competitors and of cheaper, available ones."""
    return rates.competitor_rates(labelled(spark, folder))


RATES_BY_COMPETITOR_COUNTS_SQL = f"""WITH {CLEAN_LABELLED_SQL}
SELECT ({_COMP_KNOWN})::INT AS comp_known_cnt, ({_COMP_BETTER})::INT AS comp_better_cnt, {_RATES}
FROM clean GROUP BY ALL"""


def competitor_rate_matrix(spark: SparkSession, folder: str, min_count: int = 2000) -> DataFrame:
    """The competitor rate table restricted to cells with more than ``min_count`` impressions."""
    return rates.competitor_rates(labelled(spark, folder), min_count=min_count)


COMPETITOR_RATE_MATRIX_SQL = f"SELECT * FROM ({RATES_BY_COMPETITOR_COUNTS_SQL}) WHERE impressions > 2000"


def rates_by_discount_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Rates by the best competitor discount, in steps of 5 percent (discount / 50 to one decimal)."""
    df = labelled(spark, folder)
    return rates.rate_by(df, [rates.discount_bucket().alias("bucket")])


def _discount_sql(i: int) -> str:
    known = f"(comp{i}_rate IS NOT NULL AND comp{i}_inv IS NOT NULL AND (comp{i}_rate_percent_diff IS NULL OR comp{i}_rate_percent_diff <= 99))"
    return (
        f"CASE WHEN {known} AND comp{i}_rate_percent_diff IS NOT NULL THEN "
        f"CASE WHEN comp{i}_inv <= 0 AND comp{i}_rate <> 0 THEN -comp{i}_rate * comp{i}_rate_percent_diff ELSE 0.0 END END"
    )


RATES_BY_DISCOUNT_BUCKET_SQL = f"""WITH {CLEAN_LABELLED_SQL},
d AS (SELECT *, coalesce(greatest({', '.join(_discount_sql(i) for i in range(1, 9))}), 0.0) + 0.0 AS best FROM clean)
SELECT round_even(best / 50.0 * 10, 0) / 10 AS bucket, {_RATES} FROM d GROUP BY ALL"""


def outcome_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """How location scores and the best competitor discount are distributed, and how bookings follow them."""
    values = {c: (F.col(c), "0.1") for c in ("prop_location_score1", "prop_location_score2")}
    return rates.width_histogram(labelled(spark, folder), values | {"comp_best_discount": (best_discount(fill=None), "5")})


OUTCOME_HISTOGRAMS_SQL = f"""WITH {CLEAN_LABELLED_SQL},
v AS (SELECT 'prop_location_score1' AS attribute, prop_location_score1 AS x, 0.1 AS w, booking_bool FROM clean
      UNION ALL SELECT 'prop_location_score2', prop_location_score2, 0.1, booking_bool FROM clean
      UNION ALL SELECT 'comp_best_discount', greatest({', '.join(_discount_sql(i) for i in range(1, 9))}), 5, booking_bool FROM clean),
b AS (SELECT attribute, w, floor(x::VARCHAR::DECIMAL(30, 17) * CASE WHEN w < 1 THEN 10 ELSE 0.2 END)::INT AS bin, booking_bool FROM v WHERE x IS NOT NULL)
SELECT attribute, bin, (bin * w)::DOUBLE AS bin_start, count(*) AS rows, count_if(booking_bool = 1) AS bookings, count_if(booking_bool = 1) / count(*) AS booking_rate
FROM b GROUP BY attribute, bin, w"""


def rates_by_review_score(spark: SparkSession, folder: str) -> DataFrame:
    """Rates per stored review score; zero and missing scores are groups of their own."""
    return rates.rate_by(labelled(spark, folder), ["prop_review_score"])


RATES_BY_REVIEW_SCORE_SQL = f"WITH {CLEAN_LABELLED_SQL} SELECT prop_review_score, {_RATES} FROM clean GROUP BY ALL"


def rates_by_missing_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Rates by which quality signals are missing, and whether the review score is near zero."""
    flags = rates.missing_flags()
    return rates.rate_by(labelled(spark, folder), [v.alias(k) for k, v in flags.items()])


RATES_BY_MISSING_FLAGS_SQL = f"""WITH {CLEAN_LABELLED_SQL}
SELECT prop_review_score IS NULL AS review_missing, prop_location_score2 IS NULL AS loc2_missing,
       srch_query_affinity_score IS NULL AS affinity_missing, coalesce(prop_review_score < 0.1, false) AS score_is_zero,
       {_RATES}
FROM clean GROUP BY ALL"""


def rates_by_visitor_country(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions and rates per visitor country, ranked busiest first (ties to the lower id)."""
    agg = rates.rate_by(labelled(spark, folder), ["visitor_location_country_id"])
    # The aggregate holds one row per country, so a single ordered window is cheap.
    order = Window.orderBy(F.col("impressions").desc(), F.col("visitor_location_country_id").asc())
    ranked = agg.withColumn("rank", F.row_number().over(order))
    return ranked.select("visitor_location_country_id", "rank", "impressions", "clicks", "bookings", "click_rate", "booking_rate")


RATES_BY_VISITOR_COUNTRY_SQL = f"""WITH {CLEAN_LABELLED_SQL},
a AS (SELECT visitor_location_country_id, {_RATES} FROM clean GROUP BY ALL)
SELECT visitor_location_country_id,
       (row_number() OVER (ORDER BY impressions DESC, visitor_location_country_id))::INT AS rank,
       impressions, clicks, bookings, click_rate, booking_rate
FROM a"""


def search_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Share of searches booked, clicked only, or without click, per display mode."""
    return rates.search_funnel(labelled(spark, folder))


SEARCH_FUNNEL_SQL = """WITH s AS (
  SELECT srch_id, max(random_bool) AS random_bool,
         CASE WHEN max(booking_bool) = 1 THEN 'booked' WHEN max(click_bool) = 1 THEN 'clicked' ELSE 'none' END AS outcome
  FROM search_log GROUP BY srch_id)
SELECT random_bool, outcome, count(*) AS searches,
       count(*) / sum(count(*)) OVER (PARTITION BY random_bool) AS share
FROM s GROUP BY random_bool, outcome"""


def random_search_share(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct searches shown in random order against ranked, and their shares."""
    return rates.search_share(labelled(spark, folder))


RANDOM_SEARCH_SHARE_SQL = """SELECT random_bool, count(DISTINCT srch_id) AS searches,
       count(DISTINCT srch_id) / (SELECT count(DISTINCT srch_id) FROM search_log) AS share
FROM search_log GROUP BY random_bool"""


def position_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Click and booking rate per display position and mode, and normalised within each mode."""
    return rates.position_bias(labelled(spark, folder))


POSITION_BIAS_SQL = f"""WITH {CLEAN_LABELLED_SQL},
a AS (SELECT random_bool, position, {_RATES} FROM clean GROUP BY ALL)
SELECT *, click_rate / nullif(sum(click_rate) OVER (PARTITION BY random_bool), 0) AS click_rate_norm,
          booking_rate / nullif(sum(booking_rate) OVER (PARTITION BY random_bool), 0) AS booking_rate_norm
FROM a"""


def position_given_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of position among clicked and among booked rows, per display mode and over both."""
    return rates.position_given_outcome(labelled(spark, folder))


POSITION_GIVEN_OUTCOME_SQL = f"""WITH {CLEAN_LABELLED_SQL},
o AS (SELECT 'click' AS outcome, random_bool, position FROM clean WHERE click_bool = 1
      UNION ALL SELECT 'booking', random_bool, position FROM clean WHERE booking_bool = 1),
a AS (SELECT outcome, random_bool, position, count(*) AS rows FROM o GROUP BY ALL)
SELECT *, rows / sum(rows) OVER (PARTITION BY outcome, random_bool) AS share,
          rows / sum(rows) OVER (PARTITION BY outcome) AS share_all
FROM a"""


def rates_by_list_length(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions and rates per list length and position, within each display mode."""
    return rates.rates_by_list_length(labelled(spark, folder))


RATES_BY_LIST_LENGTH_SQL = f"""WITH {CLEAN_LABELLED_SQL},
l AS (SELECT *, count(*) OVER (PARTITION BY srch_id) AS list_length FROM clean)
SELECT random_bool, list_length, position, count(*) AS impressions,
       sum(click_bool) / count(*) AS click_rate, sum(booking_bool) / count(*) AS booking_rate
FROM l GROUP BY ALL"""


def item_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Per property: share of showings in the top five, log of showings, mean list length."""
    return rates.item_exposure(labelled(spark, folder))


ITEM_EXPOSURE_SQL = f"""WITH {CLEAN_LABELLED_SQL},
l AS (SELECT *, count(*) OVER (PARTITION BY srch_id) AS len FROM clean)
SELECT prop_id, avg((position <= 5)::DOUBLE) AS top5_share, ln(count(*)) AS log_appearance_count,
       avg(len) AS avg_res_len
FROM l GROUP BY prop_id"""


def list_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Searches per number of distinct properties shown, per display mode."""
    return rates.list_size_distribution(labelled_raw(spark, folder))


LIST_SIZE_DISTRIBUTION_SQL = """WITH s AS (
  SELECT srch_id, max(random_bool) AS random_bool, count(DISTINCT prop_id) AS list_size FROM search_log GROUP BY srch_id)
SELECT random_bool, list_size, count(*) AS searches FROM s GROUP BY ALL"""


def clicks_per_booked_search(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of click totals over searches that ended in a booking."""
    return rates.clicks_per_booked_search(labelled(spark, folder))


CLICKS_PER_BOOKED_SEARCH_SQL = f"""WITH {CLEAN_LABELLED_SQL},
s AS (SELECT srch_id, sum(click_bool)::BIGINT AS clicks FROM clean GROUP BY srch_id HAVING max(booking_bool) = 1)
SELECT clicks, count(*) AS searches FROM s GROUP BY clicks"""


def booking_window_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per booking-window day, split by click outcome, with shares within each outcome."""
    return rates.histogram(labelled(spark, folder), "srch_booking_window", by=["click_bool"])


BOOKING_WINDOW_HISTOGRAM_SQL = f"""WITH {CLEAN_LABELLED_SQL}
SELECT click_bool, srch_booking_window, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY click_bool) AS share
FROM clean GROUP BY click_bool, srch_booking_window"""


def calendar_day_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per day of year of the search time and of the mid-stay date, for both logs."""

    def days(df: DataFrame, log: str) -> DataFrame:
        stamp = parse_time()
        return df.select(
            F.lit(log).alias("log"),
            F.dayofyear(F.to_date(stamp)).alias("booking"),
            F.dayofyear(midstay_date(stamp)).alias("midstay"),
        ).unpivot(["log"], ["booking", "midstay"], "kind", "dayofyear")

    both = days(labelled(spark, folder), "labelled").unionByName(days(unlabelled(spark, folder), "unlabelled"))
    return both.groupBy("log", "kind", "dayofyear").agg(F.count(F.lit(1)).alias("rows"))


CALENDAR_DAY_HISTOGRAM_SQL = f"""WITH {CLEAN_LABELLED_SQL}, {CLEAN_UNLABELLED_SQL},
t AS (SELECT 'labelled' AS log, date_time::TIMESTAMP AS ts, srch_booking_window AS w, srch_length_of_stay AS s FROM clean
      UNION ALL SELECT 'unlabelled', date_time::TIMESTAMP, srch_booking_window, srch_length_of_stay FROM clean_test),
k AS (SELECT log, 'booking' AS kind, dayofyear(ts)::INT AS dayofyear FROM t
      UNION ALL SELECT log, 'midstay', dayofyear(ts::DATE + w + (s // 2))::INT FROM t)
SELECT log, kind, dayofyear, count(*) AS rows FROM k GROUP BY ALL"""


def price_per_night_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Mean nightly price by visitor country and stay length, over properties seen at one and two nights."""
    df = labelled(spark, folder)
    keys = ["visitor_location_country_id", "prop_id"]
    per = df.groupBy(*keys, "srch_length_of_stay").agg(
        (F.avg("price_usd") / F.col("srch_length_of_stay")).alias("ppn")
    )
    w = Window.partitionBy(*keys)
    kept = per.withColumns(
        {
            "_one": F.max((F.col("srch_length_of_stay") == 1).cast("int")).over(w),
            "_two": F.max((F.col("srch_length_of_stay") == 2).cast("int")).over(w),
        }
    ).where((F.col("_one") == 1) & (F.col("_two") == 1))
    return kept.groupBy("visitor_location_country_id", "srch_length_of_stay").agg(
        F.avg("ppn").alias("price_per_night"), F.count(F.lit(1)).alias("properties")
    )


PRICE_PER_NIGHT_MATRIX_SQL = f"""WITH {CLEAN_LABELLED_SQL},
p AS (SELECT visitor_location_country_id, prop_id, srch_length_of_stay, avg(price_usd) / srch_length_of_stay AS ppn
      FROM clean GROUP BY visitor_location_country_id, prop_id, srch_length_of_stay),
k AS (SELECT visitor_location_country_id, prop_id FROM p GROUP BY ALL
      HAVING bool_or(srch_length_of_stay = 1) AND bool_or(srch_length_of_stay = 2))
SELECT visitor_location_country_id, srch_length_of_stay, avg(ppn) AS price_per_night, count(*) AS properties
FROM p JOIN k USING (visitor_location_country_id, prop_id) GROUP BY ALL"""


def historical_price_base_check(spark: SparkSession, folder: str) -> DataFrame:
    """Price beside e, 2 and 10 raised to the historical log price, for rows with a known history."""
    df = labelled_raw(spark, folder).where(F.col("prop_log_historical_price") > 0)
    x = F.col("prop_log_historical_price")
    return df.select(
        "srch_id", "prop_id", "price_usd",
        F.exp(x).alias("exp_x"), F.pow(F.lit(2.0), x).alias("pow2_x"), F.pow(F.lit(10.0), x).alias("pow10_x"),
    )


HISTORICAL_PRICE_BASE_CHECK_SQL = """SELECT srch_id, prop_id, price_usd, exp(prop_log_historical_price) AS exp_x,
       pow(2, prop_log_historical_price) AS pow2_x, pow(10, prop_log_historical_price) AS pow10_x
FROM search_log WHERE prop_log_historical_price > 0"""


def destination_country_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Destinations whose bookings fall in several property countries, per country."""
    booked = labelled(spark, folder).where(F.col("booking_bool") == 1)
    per = booked.groupBy("srch_destination_id", "prop_country_id").agg(F.count(F.lit(1)).alias("bookings"))
    per = saved(per, "booked-countries")
    countries = per.groupBy("srch_destination_id").agg(F.count(F.lit(1)).alias("countries"))
    mean = countries.agg(F.avg("countries").alias("mean_countries"))
    out = per.join(countries.where("countries > 1"), "srch_destination_id").crossJoin(F.broadcast(mean))  # a single row
    return out.select("srch_destination_id", "prop_country_id", "countries", "bookings", "mean_countries")


DESTINATION_COUNTRY_FANOUT_SQL = f"""WITH {CLEAN_LABELLED_SQL},
b AS (SELECT srch_destination_id, prop_country_id, count(*) AS bookings FROM clean WHERE booking_bool = 1 GROUP BY ALL),
d AS (SELECT srch_destination_id, count(*) AS countries FROM b GROUP BY ALL)
SELECT srch_destination_id, prop_country_id, countries, bookings, (SELECT avg(countries) FROM d) AS mean_countries
FROM b JOIN d USING (srch_destination_id) WHERE countries > 1"""


def property_destination_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts per property, per destination and per pair over both logs, as attached in the feature build."""
    cols = ["prop_id", "srch_destination_id"]
    both = labelled(spark, folder).select(*cols).unionByName(unlabelled(spark, folder).select(*cols))
    pairs = both.groupBy(*cols).agg(F.count(F.lit(1)).alias("pair_rows"))
    return pairs.withColumns(
        {
            "prop_rows": F.sum("pair_rows").over(Window.partitionBy("prop_id")),
            "dest_rows": F.sum("pair_rows").over(Window.partitionBy("srch_destination_id")),
        }
    )


PROPERTY_DESTINATION_COUNTS_SQL = f"""WITH {CLEAN_LABELLED_SQL}, {CLEAN_UNLABELLED_SQL},
u AS (SELECT prop_id, srch_destination_id FROM clean UNION ALL SELECT prop_id, srch_destination_id FROM clean_test),
p AS (SELECT prop_id, srch_destination_id, count(*) AS pair_rows FROM u GROUP BY ALL)
SELECT *, sum(pair_rows) OVER (PARTITION BY prop_id)::BIGINT AS prop_rows,
          sum(pair_rows) OVER (PARTITION BY srch_destination_id)::BIGINT AS dest_rows
FROM p"""


def history_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of rows without price history, of properties ever booked, and of rows with a known competitor."""
    df = labelled(spark, folder)
    rows = df.agg(
        F.count_if(F.col("prop_log_historical_price") == 0).alias("zero_hist_price"),
        F.count_if(any_known()).alias("any_known_comp"),
        F.count(F.lit(1)).alias("rows"),
    ).select(
        F.explode(
            F.array(
                F.struct(F.lit("zero_hist_price").alias("measure"), F.col("zero_hist_price").alias("numerator"), F.col("rows").alias("denominator")),
                F.struct(F.lit("any_known_comp").alias("measure"), F.col("any_known_comp").alias("numerator"), F.col("rows").alias("denominator")),
            )
        ).alias("m")
    ).select("m.*")
    props = df.groupBy("prop_id").agg(F.max("booking_bool").alias("_b")).agg(
        F.count_if(F.col("_b") == 1).alias("numerator"), F.count(F.lit(1)).alias("denominator")
    ).select(F.lit("ever_booked_props").alias("measure"), "numerator", "denominator")
    out = rows.unionByName(props)
    return out.withColumn("share", F.try_divide(F.col("numerator").cast("double"), F.col("denominator")))


HISTORY_COVERAGE_SQL = f"""WITH {CLEAN_LABELLED_SQL},
m AS (
  SELECT 'zero_hist_price' AS measure, count_if(prop_log_historical_price = 0) AS numerator, count(*) AS denominator FROM clean
  UNION ALL
  SELECT 'any_known_comp', count_if({' OR '.join(f'(comp{i}_rate IS NOT NULL AND comp{i}_inv IS NOT NULL)' for i in range(1, 9))}), count(*) FROM clean
  UNION ALL
  SELECT 'ever_booked_props', count_if(b = 1), count(*) FROM (SELECT prop_id, max(booking_bool) AS b FROM clean GROUP BY prop_id))
SELECT measure, numerator, denominator, numerator / denominator AS share FROM m"""


def top_destinations(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The destinations with most labelled impressions, with their bookings."""
    agg = rates.rate_by(labelled(spark, folder), ["srch_destination_id"])
    top = agg.orderBy(F.col("impressions").desc(), F.col("srch_destination_id").asc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("impressions").desc(), F.col("srch_destination_id"))))
    return ranked.select("srch_destination_id", "rank", "impressions", "bookings")


TOP_DESTINATIONS_SQL = f"""WITH {CLEAN_LABELLED_SQL},
a AS (SELECT srch_destination_id, {_RATES} FROM clean GROUP BY ALL)
SELECT srch_destination_id, (row_number() OVER (ORDER BY impressions DESC, srch_destination_id))::INT AS rank, impressions,
       bookings
FROM a ORDER BY impressions DESC, srch_destination_id LIMIT 20"""
