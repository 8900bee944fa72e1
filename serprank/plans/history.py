"""Jobs that relate each shown property to other searches: its record so far, how booked it is, and what its price means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serprank.functions.calendar import parse_time
from serprank.operators.history import sums_before
from serprank.operators.ordered import group_quantiles
from serprank.operators.stays import booked_nights, nights_met, shared_nights, stay_days
from serprank.plans.common import CLEAN_LABELLED_SQL, CLEAN_UNLABELLED_SQL, labelled, unlabelled
from serprank.session import saved


def _both_logs(spark: SparkSession, folder: str, columns: list[str], outcomes: list[str]) -> DataFrame:
    """The given columns of both logs, exact repeats once per log, tagged ``is_test``; outcomes are NULL on unlabelled rows."""
    train = labelled(spark, folder).select(F.lit(False).alias("is_test"), *columns, *outcomes)
    test = unlabelled(spark, folder).select(F.lit(True).alias("is_test"), *columns)
    return saved(train.unionByName(test, allowMissingColumns=True), "both-logs")


def property_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """The click and booking record of every shown property, over all destinations and in this one, as known when the search was made.

    Only labelled rows of earlier seconds count, so no row sees its own or later outcomes.
    """
    rows = _both_logs(spark, folder, ["srch_id", "prop_id", "srch_destination_id", "date_time"], ["click_bool", "booking_bool"])
    rows = rows.withColumn("date_time", parse_time())
    past = rows.where("not is_test").select(
        "prop_id", "srch_destination_id", "date_time", F.lit(1).alias("shown"),
        (F.col("click_bool") == 1).cast("int").alias("clicked"), (F.col("booking_bool") == 1).cast("int").alias("booked"))
    out, columns = rows, []
    for level, keys in (("prop", ["prop_id"]), ("pair", ["prop_id", "srch_destination_id"])):
        shown, clicked, booked = f"{level}_impressions", f"{level}_clicks", f"{level}_bookings"
        out = sums_before(out, past, keys, "date_time", ["shown", "clicked", "booked"], [shown, clicked, booked])
        columns += [F.col(shown), F.try_divide(F.col(clicked), F.col(shown)).alias(f"{level}_click_rate"),
                    F.try_divide(F.col(booked), F.col(shown)).alias(f"{level}_booking_rate")]
    return out.select("is_test", "srch_id", "prop_id", *columns)


_HISTORY = """(SELECT {key}, date_time::TIMESTAMP AS t, sum(count(*)) OVER w AS n, sum(count_if(click_bool = 1)) OVER w AS c,
          sum(count_if(booking_bool = 1)) OVER w AS b
   FROM clean GROUP BY {key}, t WINDOW w AS (PARTITION BY {key} ORDER BY t))"""

PROPERTY_HISTORY_FEATURES_SQL = f"""WITH {CLEAN_LABELLED_SQL}, {CLEAN_UNLABELLED_SQL},
r AS (SELECT false AS is_test, srch_id, prop_id, srch_destination_id, date_time::TIMESTAMP AS t FROM clean
      UNION ALL SELECT true, srch_id, prop_id, srch_destination_id, date_time::TIMESTAMP FROM clean_test),
p AS {_HISTORY.format(key="prop_id")},
d AS {_HISTORY.format(key="prop_id, srch_destination_id")}
SELECT r.is_test, r.srch_id, r.prop_id,
       coalesce(p.n, 0)::BIGINT AS prop_impressions, (p.c / p.n)::DOUBLE AS prop_click_rate, (p.b / p.n)::DOUBLE AS prop_booking_rate,
       coalesce(d.n, 0)::BIGINT AS pair_impressions, (d.c / d.n)::DOUBLE AS pair_click_rate, (d.b / d.n)::DOUBLE AS pair_booking_rate
FROM r ASOF LEFT JOIN p ON r.prop_id = p.prop_id AND r.t > p.t
ASOF LEFT JOIN d ON r.prop_id = d.prop_id AND r.srch_destination_id = d.srch_destination_id AND r.t > d.t"""


def booking_congestion(spark: SparkSession, folder: str) -> DataFrame:
    """How many nights of other searches' bookings fall on the days of year that a search asks for, for each shown property and its destination."""
    keys = {"prop_id": "prop_congestion", "srch_destination_id": "dest_congestion"}
    rows = _both_logs(spark, folder, ["srch_id", *keys, "date_time", "srch_booking_window", "srch_length_of_stay"], ["booking_bool"])
    arrival = F.date_add(F.to_date(parse_time()), F.col("srch_booking_window"))
    rows = rows.withColumn("days", stay_days(arrival, F.col("srch_length_of_stay")))
    bookings = rows.where("not is_test and booking_bool = 1").select("srch_id", *keys, "days")
    # A search's own bookings; unlabelled ids denote other searches.
    own = bookings.where("srch_id is not null").groupBy(F.col("srch_id").alias("own_id")).agg(F.collect_list(F.struct(*keys, "days")).alias("own"))
    out = rows.join(own, (F.col("srch_id") == F.col("own_id")) & ~F.col("is_test"), "left")
    for key, name in keys.items():
        same = F.expr(f"transform(filter(own, x -> x.{key} = {key}), x -> x.days)")
        out = out.join(booked_nights(bookings, key, "days"), key, "left")
        met = nights_met(F.col("days"), F.col("nights_until")) - shared_nights(F.col("days"), same)
        out = out.withColumn(name, met).drop("nights_until")
    return out.select("is_test", "srch_id", "prop_id", *keys.values())


BOOKING_CONGESTION_SQL = f"""WITH {CLEAN_LABELLED_SQL}, {CLEAN_UNLABELLED_SQL},
l AS (SELECT false AS is_test, srch_id, prop_id, srch_destination_id, date_time, srch_booking_window, srch_length_of_stay, booking_bool FROM clean
      UNION ALL SELECT true, srch_id, prop_id, srch_destination_id, date_time, srch_booking_window, srch_length_of_stay, 0 FROM clean_test),
r AS (SELECT *, row_number() OVER () AS id, date_time::TIMESTAMP::DATE + srch_booking_window AS arrival FROM l),
n AS (SELECT *, dayofyear(arrival + k::INT) AS day FROM (SELECT *, unnest(range(greatest(srch_length_of_stay, 0))) AS k FROM r)),
b AS (SELECT * FROM n WHERE booking_bool = 1),
p AS (SELECT prop_id, day, count(*) AS c FROM b GROUP BY ALL),
d AS (SELECT srch_destination_id, day, count(*) AS c FROM b GROUP BY ALL),
po AS (SELECT srch_id, prop_id, day, count(*) AS c FROM b GROUP BY ALL),
dd AS (SELECT srch_id, srch_destination_id, day, count(*) AS c FROM b GROUP BY ALL),
s AS (SELECT id, sum(coalesce(p.c, 0) - coalesce(po.c, 0)) AS pc, sum(coalesce(d.c, 0) - coalesce(dd.c, 0)) AS dc
      FROM n LEFT JOIN p USING (prop_id, day) LEFT JOIN d USING (srch_destination_id, day)
      LEFT JOIN po ON NOT n.is_test AND po.srch_id = n.srch_id AND po.prop_id = n.prop_id AND po.day = n.day
      LEFT JOIN dd ON NOT n.is_test AND dd.srch_id = n.srch_id AND dd.srch_destination_id = n.srch_destination_id AND dd.day = n.day
      GROUP BY id)
SELECT is_test, srch_id, prop_id, coalesce(pc, 0)::BIGINT AS prop_congestion, coalesce(dc, 0)::BIGINT AS dest_congestion FROM r LEFT JOIN s USING (id)"""

# From this ratio of two-night to one-night prices on, a country's prices are for the whole stay.
WHOLE_STAY_RATIO = 1.5


def price_per_night_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every displayed price as a nightly one.

    Some visitor countries are shown the price of the whole stay. There the same
    property costs about twice as much for two nights as for one; the median over a
    country's properties decides.
    """
    country, length = "visitor_location_country_id", "srch_length_of_stay"
    rows = _both_logs(spark, folder, ["srch_id", "prop_id", country, length, "price_usd"], [])
    price = F.when(F.col("price_usd") > 0, F.col("price_usd"))
    short = rows.where(F.col(length).isin(1, 2)).withColumn("price", price)
    medians = group_quantiles(short, [country, "prop_id", length], "price", [0.5], ["median"])
    ratios = medians.groupBy(country, "prop_id").agg(
        (F.max(F.when(F.col(length) == 2, F.col("median"))) / F.max(F.when(F.col(length) == 1, F.col("median")))).alias("ratio"))
    found = group_quantiles(ratios, [country], "ratio", [0.5], ["ratio"]).select(
        country, F.when(F.col("ratio") >= WHOLE_STAY_RATIO, "stay").otherwise("night").alias("convention"))
    nightly = F.when(F.col("convention") == "night", price).when((F.col("convention") == "stay") & (F.col(length) >= 1), price / F.col(length))
    return rows.join(found, country, "left").select(
        "is_test", "srch_id", "prop_id", country, F.coalesce("convention", F.lit("unknown")).alias("convention"), nightly.alias("price_night"))


PRICE_PER_NIGHT_LOG_SQL = f"""WITH {CLEAN_LABELLED_SQL}, {CLEAN_UNLABELLED_SQL},
r AS (SELECT false AS is_test, srch_id, prop_id, visitor_location_country_id AS v, srch_length_of_stay AS s, price_usd FROM clean
      UNION ALL SELECT true, srch_id, prop_id, visitor_location_country_id, srch_length_of_stay, price_usd FROM clean_test),
m AS (SELECT v, prop_id, median(price_usd) FILTER (s = 2) / median(price_usd) FILTER (s = 1) AS ratio FROM r WHERE price_usd > 0 GROUP BY v, prop_id),
c AS (SELECT v, CASE WHEN median(ratio) >= 1.5 THEN 'stay' ELSE 'night' END AS convention FROM m WHERE ratio IS NOT NULL GROUP BY v)
SELECT is_test, srch_id, prop_id, v AS visitor_location_country_id, coalesce(convention, 'unknown') AS convention,
       CASE WHEN price_usd > 0 AND convention = 'night' THEN price_usd
            WHEN price_usd > 0 AND convention = 'stay' AND s >= 1 THEN price_usd / s END AS price_night
FROM r LEFT JOIN c USING (v)"""
