"""Audits of the logs: duplicate keys, inconsistent attributes, id shifts and overlaps between logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serprank.operators import audit, sets
from serprank.operators.ordered import group_quantiles
from serprank.plans.common import (
    CLEAN_LABELLED_SQL,
    CLEAN_UNLABELLED_SQL,
    labelled,
    labelled_raw,
    unlabelled,
    unlabelled_raw,
)
from serprank.session import scratch_path
from serprank.sources import logs


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """(search, property), (search, position) and whole rows that occur more than once, repeats included."""
    return audit.duplicate_keys(logs.search_log(spark, folder))


DUPLICATE_KEYS_SQL = """
SELECT 'search_property' AS "check", srch_id, prop_id::BIGINT AS value, count(*) AS rows FROM search_log GROUP BY srch_id, prop_id HAVING count(*) > 1
UNION ALL
SELECT 'search_position', srch_id, position::BIGINT, count(*) FROM search_log GROUP BY srch_id, position HAVING count(*) > 1
UNION ALL
SELECT 'whole_row', srch_id, prop_id::BIGINT, max(c) FROM (SELECT srch_id, prop_id, count(*) AS c FROM search_log
  GROUP BY """ + ", ".join(logs.LABELLED_SCHEMA.fieldNames()) + """ HAVING count(*) > 1)
GROUP BY srch_id, prop_id"""


def varying_random_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Searches, in either log, whose random-order flag is not constant."""
    both = logs.search_log(spark, folder).select(F.lit("labelled").alias("log"), "srch_id", "random_bool").unionByName(
        logs.test_log(spark, folder).select(F.lit("unlabelled").alias("log"), "srch_id", "random_bool")
    )
    return audit.varying_within(both, ["log", "srch_id"], "random_bool")


VARYING_RANDOM_FLAG_SQL = """SELECT log, srch_id, min(random_bool) AS min_value, max(random_bool) AS max_value
FROM (SELECT 'labelled' AS log, srch_id, random_bool FROM search_log
      UNION ALL SELECT 'unlabelled', srch_id, random_bool FROM test_log)
GROUP BY log, srch_id HAVING min(random_bool) <> max(random_bool)"""


def attribute_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Properties whose stars or country differ between the logs or within one."""
    return audit.attribute_consistency(
        logs.search_log(spark, folder), logs.test_log(spark, folder), "prop_id", ["prop_starrating", "prop_country_id"]
    )


ATTRIBUTE_CONSISTENCY_SQL = """WITH
a AS (SELECT prop_id, 'prop_starrating' AS attribute, list_sort(list(DISTINCT prop_starrating)) AS train_values FROM search_log GROUP BY prop_id
      UNION ALL SELECT prop_id, 'prop_country_id', list_sort(list(DISTINCT prop_country_id)) FROM search_log GROUP BY prop_id),
b AS (SELECT prop_id, 'prop_starrating' AS attribute, list_sort(list(DISTINCT prop_starrating)) AS test_values FROM test_log GROUP BY prop_id
      UNION ALL SELECT prop_id, 'prop_country_id', list_sort(list(DISTINCT prop_country_id)) FROM test_log GROUP BY prop_id)
SELECT prop_id, attribute, train_values, test_values FROM a JOIN b USING (prop_id, attribute)
WHERE train_values <> test_values OR len(train_values) > 1 OR len(test_values) > 1"""


def booking_without_click(spark: SparkSession, folder: str) -> DataFrame:
    """Searches with a booking but no click, with their booked rows (repeats counted)."""
    return audit.implication_violations(logs.search_log(spark, folder))


BOOKING_WITHOUT_CLICK_SQL = """SELECT srch_id, count_if(booking_bool = 1) AS bookings FROM search_log GROUP BY srch_id
HAVING max(booking_bool) = 1 AND max(click_bool) <> 1"""


def shifted_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Checks that shifting unlabelled ids past the largest labelled id makes the id sets disjoint."""
    train = logs.search_log(spark, folder)
    test = logs.test_log(spark, folder)
    offset = sets.id_offset(train)
    collisions = sets.shifted_collisions(train, test, offset).agg(F.count(F.lit(1)).alias("collisions"))
    lab = train.select("srch_id").distinct().agg(F.count(F.lit(1)).alias("labelled_searches"))
    unl = test.agg(F.count_distinct("srch_id").alias("unlabelled_searches"), (F.min("srch_id") + F.lit(offset)).alias("min_shifted"))
    row = collisions.first()[0], lab.first()[0], unl.first()
    return spark.createDataFrame(
        [(offset, row[2]["min_shifted"], row[0], row[1], row[2]["unlabelled_searches"])],
        "offset long, min_shifted long, collisions long, labelled_searches long, unlabelled_searches long",
    )


SHIFTED_ID_COLLISIONS_SQL = """WITH o AS (SELECT max(srch_id) AS off FROM search_log)
SELECT off AS "offset", (SELECT min(srch_id) FROM test_log) + off AS min_shifted,
       (SELECT count(DISTINCT t.srch_id + off) FROM test_log t WHERE t.srch_id + off IN (SELECT srch_id FROM search_log)) AS collisions,
       (SELECT count(DISTINCT srch_id) FROM search_log) AS labelled_searches,
       (SELECT count(DISTINCT srch_id) FROM test_log) AS unlabelled_searches
FROM o"""


def mixed_review_missingness(spark: SparkSession, folder: str) -> DataFrame:
    """Properties whose review score is present on some rows and missing (NULL or NaN) on others."""
    return audit.mixed_missingness(labelled_raw(spark, folder), "prop_id", "prop_review_score")


MIXED_REVIEW_MISSINGNESS_SQL = """WITH r AS (SELECT prop_id, CASE WHEN isnan(prop_review_score) THEN NULL ELSE prop_review_score END AS s FROM search_log)
SELECT prop_id, count(s) AS present_rows, count_if(s IS NULL) AS missing_rows FROM r GROUP BY prop_id
HAVING count(s) > 0 AND count_if(s IS NULL) > 0"""


def label_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Missing outcome labels per display mode and position, all rows counted."""
    return audit.label_completeness(logs.search_log(spark, folder))


LABEL_COMPLETENESS_SQL = """SELECT random_bool, position, count(*) AS rows, count_if(click_bool IS NULL) AS click_missing,
       count_if(booking_bool IS NULL) AS booking_missing, count(click_bool) = count(booking_bool) AS equal_counts
FROM search_log GROUP BY random_bool, position"""


def position_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of searches whose positions cannot fit their list."""
    return audit.position_anomalies(logs.search_log(spark, folder))


POSITION_ANOMALIES_SQL = """WITH c AS (SELECT *, count(*) OVER (PARTITION BY srch_id) AS list_length FROM search_log),
l AS (
  SELECT *, max((position > list_length)::INT) OVER (PARTITION BY srch_id) AS beyond,
         max((position = 5)::INT) OVER (PARTITION BY srch_id) AS slot FROM c)
SELECT srch_id, prop_id, position, list_length, CASE WHEN beyond = 1 THEN 'beyond_length' ELSE 'slot5_of_5' END AS reason,
       click_bool, booking_bool
FROM l WHERE beyond = 1 OR (list_length = 5 AND slot = 1)"""


def train_test_key_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """For property, destination, search and site ids: distinct values per log, in both, and in one only."""
    cols = ["prop_id", "srch_destination_id", "srch_id", "site_id"]
    return sets.key_overlap(logs.search_log(spark, folder), logs.test_log(spark, folder), cols)


def _overlap_sql(col: str) -> str:
    return (
        f"SELECT '{col}' AS \"column\", (SELECT count(DISTINCT {col}) FROM search_log)::BIGINT AS in_train, "
        f"(SELECT count(DISTINCT {col}) FROM test_log)::BIGINT AS in_test, "
        f"(SELECT count(*) FROM (SELECT DISTINCT {col} FROM search_log INTERSECT SELECT DISTINCT {col} FROM test_log)) AS in_both, "
        f"(SELECT count(*) FROM (SELECT DISTINCT {col} FROM test_log EXCEPT SELECT DISTINCT {col} FROM search_log)) AS test_only, "
        f"(SELECT count(*) FROM (SELECT DISTINCT {col} FROM search_log EXCEPT SELECT DISTINCT {col} FROM test_log)) AS train_only"
    )


TRAIN_TEST_KEY_OVERLAP_SQL = "\nUNION ALL\n".join(_overlap_sql(c) for c in ["prop_id", "srch_destination_id", "srch_id", "site_id"])


def cold_start_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of distinct unlabelled keys never seen in the labelled log: property, destination, pair."""
    return sets.cold_start_rate(logs.search_log(spark, folder), logs.test_log(spark, folder))


COLD_START_RATE_SQL = """
SELECT 'prop_id' AS key, count(*) FILTER (WHERE prop_id NOT IN (SELECT prop_id FROM search_log)) AS unseen, count(*) AS total,
       count(*) FILTER (WHERE prop_id NOT IN (SELECT prop_id FROM search_log)) / count(*) AS share
FROM (SELECT DISTINCT prop_id FROM test_log)
UNION ALL
SELECT 'srch_destination_id', count(*) FILTER (WHERE d NOT IN (SELECT srch_destination_id FROM search_log)), count(*),
       count(*) FILTER (WHERE d NOT IN (SELECT srch_destination_id FROM search_log)) / count(*)
FROM (SELECT DISTINCT srch_destination_id AS d FROM test_log)
UNION ALL
SELECT 'prop_dest', count(*) FILTER (WHERE s.prop_id IS NULL), count(*), count(*) FILTER (WHERE s.prop_id IS NULL) / count(*)
FROM (SELECT DISTINCT prop_id, srch_destination_id FROM test_log) t
LEFT JOIN (SELECT DISTINCT prop_id, srch_destination_id FROM search_log) s USING (prop_id, srch_destination_id)"""


def unseen_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (property, destination) pairs of the unlabelled log never seen in the labelled log."""
    keys = ["prop_id", "srch_destination_id"]
    return sets.keys_only_in(logs.test_log(spark, folder), logs.search_log(spark, folder), keys)


UNSEEN_PAIRS_SQL = """SELECT DISTINCT prop_id, srch_destination_id FROM test_log
EXCEPT SELECT DISTINCT prop_id, srch_destination_id FROM search_log"""


def shared_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Properties in both logs with their row counts in each (exact repeats once)."""
    return sets.shared_keys(labelled(spark, folder), unlabelled(spark, folder), "prop_id")


SHARED_PROPERTIES_SQL = f"""WITH {CLEAN_LABELLED_SQL}, {CLEAN_UNLABELLED_SQL}
SELECT prop_id, a.train_rows, b.test_rows FROM
  (SELECT prop_id, count(*) AS train_rows FROM clean GROUP BY prop_id) a
  JOIN (SELECT prop_id, count(*) AS test_rows FROM clean_test GROUP BY prop_id) b USING (prop_id)"""


def destination_stats_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, interpolated median, sample std and count of price per destination in each log.

    The median is exact and skew-safe: a destination holding a tenth of all rows
    is spread over many tasks by range partitions instead of one buffer.
    """
    cols = ["srch_destination_id", "price_usd"]
    both = labelled(spark, folder).select(F.lit("labelled").alias("log"), *cols).unionByName(
        unlabelled(spark, folder).select(F.lit("unlabelled").alias("log"), *cols)
    )
    keys = ["log", "srch_destination_id"]
    moments = both.groupBy(*keys).agg(
        F.avg("price_usd").alias("mean"), F.stddev_samp("price_usd").alias("std"), F.count("price_usd").alias("count")
    )
    medians = group_quantiles(both, keys, "price_usd", [0.5], ["median"]).drop("n")
    return moments.join(medians, keys, "left").select(*keys, "mean", "median", "std", "count")


DESTINATION_STATS_COMPARISON_SQL = f"""WITH {CLEAN_LABELLED_SQL}, {CLEAN_UNLABELLED_SQL},
u AS (SELECT 'labelled' AS log, srch_destination_id, price_usd FROM clean
      UNION ALL SELECT 'unlabelled', srch_destination_id, price_usd FROM clean_test)
SELECT log, srch_destination_id, avg(price_usd) AS mean, quantile_cont(price_usd, 0.5) AS median,
       stddev_samp(price_usd) AS std, count(price_usd) AS count
FROM u GROUP BY log, srch_destination_id"""


def stacked_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Both logs in one table: unlabelled ids shifted past the labelled ones, rows tagged ``is_test``."""
    stacked = sets.stack_datasets(logs.search_log(spark, folder), logs.test_log(spark, folder))
    return stacked.select("srch_id", "prop_id", "is_test", "position", "click_bool", "booking_bool")


STACKED_LOGS_SQL = """WITH o AS (SELECT max(srch_id) AS off FROM search_log)
SELECT srch_id, prop_id, false AS is_test, position, click_bool, booking_bool FROM search_log
UNION ALL
SELECT srch_id + (SELECT off FROM o), prop_id, true, NULL::INT, NULL::INT, NULL::INT FROM test_log"""


def test_overlap_audit(spark: SparkSession, folder: str, offset: int = 50_000_000_000, output: str | None = None) -> DataFrame:
    """Unlabelled (search, property) pairs that the public labelled copy also holds once its ids
    are shifted back, with the public position, click and booking.

    The matches are saved as a table under ``matched`` (an audit of leakage between
    the public copy and the set to be ranked, never a training input), the matched
    and unmatched pair counts under ``counts``; the matches are read back.
    """
    test = unlabelled_raw(spark, folder)
    matched = sets.overlap_audit(test, logs.public_log(spark, folder), offset)
    path = output or scratch_path(spark, "test_overlap_audit")
    matched.write.mode("errorifexists").parquet(f"{path}/matched")
    saved = spark.read.parquet(f"{path}/matched")
    sets.overlap_counts(test, saved).write.mode("errorifexists").parquet(f"{path}/counts")
    return saved


TEST_OVERLAP_AUDIT_SQL = """SELECT srch_id, prop_id, position, click_bool, booking_bool FROM (
  SELECT srch_id - 50000000000 AS srch_id, prop_id, position, click_bool, booking_bool,
         row_number() OVER (PARTITION BY srch_id, prop_id
                            ORDER BY position NULLS FIRST, click_bool NULLS FIRST, booking_bool NULLS FIRST) AS n
  FROM public_log) p
WHERE n = 1 AND EXISTS (SELECT 1 FROM test_log t WHERE t.srch_id = p.srch_id AND t.prop_id = p.prop_id)"""
