"""Shuffles carry only the columns that a job needs, and wide rows move few times."""

import re

import pytest
from pyspark.sql import functions as F

from serprank.functions import cleaning
from serprank.functions.cleaning import distinct_rows
from serprank.operators.ordered import running_sums
from serprank.plans import audits, eda, features, significance
from serprank.plans.common import labelled


def exchanges(df, column):
    """How many shuffles of the plan carry a column."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        text = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    blocks = re.findall(r"^\(\d+\) Exchange\n(Input .*)$", text, re.M)
    assert blocks
    return sum(column + "#" in block for block in blocks)


@pytest.fixture
def large(spark):
    """Plans joins as for tables too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_distinct_rows_tells_rows_apart_by_every_value(spark):
    rows = [(1, None, 0.0, "a"), (None, 1, 0.0, "a"), (1, None, -0.0, "a"), (1, None, 0.0, None), (1, None, None, "a"), (1, None, 0.0, "a")]
    got = distinct_rows(spark.createDataFrame(rows, "a int, b int, x double, s string"))
    assert got.columns == ["a", "b", "x", "s"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted({r: 0 for r in rows if str(r[2]) != "-0.0"}, key=str)


def segments(spark, folder):
    return significance.segment_performance(labelled(spark, folder))


JOBS = {
    "competitor_rate_matrix": eda.competitor_rate_matrix,
    "global_rates": eda.global_rates,
    "item_exposure": eda.item_exposure,
    "rates_by_competitor_counts": eda.rates_by_competitor_counts,
    "rates_by_list_length": eda.rates_by_list_length,
    "rates_by_missing_flags": eda.rates_by_missing_flags,
    "rates_by_random_flag": eda.rates_by_random_flag,
    "rates_by_visitor_country": eda.rates_by_visitor_country,
    "top_destinations": eda.top_destinations,
    "outcome_histograms": eda.outcome_histograms,
    "position_encodings": lambda spark, folder: features.fit_position_encodings(labelled(spark, folder)),
    "booking_window_histogram": eda.booking_window_histogram,
    "rates_by_discount_bucket": eda.rates_by_discount_bucket,
    "rates_by_review_score": eda.rates_by_review_score,
    "segment_binomial_tests": segments,
    "pvalue_quantiles": segments,
    "destination_stats_comparison": audits.destination_stats_comparison,
}


@pytest.mark.parametrize("name", JOBS)
def test_repeats_are_dropped_without_moving_whole_rows(spark, sf0001, name):
    assert exchanges(JOBS[name](spark, sf0001), "gross_bookings_usd") == 0


def test_tasks_that_look_for_copies_do_not_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 100)
    kept = distinct_rows(spark.range(0, 5000, 1, 1).select((F.col("id") % 4000).alias("a"), F.lit(None).cast("int").alias("b")))
    sizes = [r["count"] for r in kept.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4000 and max(sizes) <= 200


BOUNDED = [
    "global_rates",
    "item_exposure",
    "rates_by_competitor_counts",
    "rates_by_list_length",
    "rates_by_missing_flags",
    "rates_by_random_flag",
    "rates_by_visitor_country",
    "top_destinations",
    "outcome_histograms",
    "position_encodings",
    "booking_window_histogram",
    "pvalue_quantiles",
    "rates_by_discount_bucket",
    "rates_by_review_score",
    "segment_binomial_tests",
]


@pytest.mark.parametrize("name", BOUNDED)
def test_a_larger_log_is_dealt_to_more_tasks(spark, sf0001, monkeypatch, name):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 100)
    plan = JOBS[name](spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    tasks = {int(n) for n in re.findall(r"hashpartitioning\(_hash1#\d+L, _hash2#\d+L, (\d+)\)", plan)}
    assert tasks and min(tasks) >= labelled(spark, sf0001).count() / 100


def test_running_sums_join_no_rows_by_shuffle(spark, large):
    df = spark.range(100).select((F.col("id") % 3).alias("k"), "id", F.lit(1).alias("one"))
    sums = running_sums(df, ["k"], ["id"], ["one"], partitions=7)
    assert "SortMergeJoin" not in sums._jdf.queryExecution().executedPlan().toString()
    assert {(r.k, r.id): r.cum_one for r in sums.collect()} == {(i % 3, i): i // 3 + 1 for i in range(100)}


def test_significant_segments_are_computed_once(spark, sf0001):
    assert "Exchange" not in significance.significant_segments(spark, sf0001)._jdf.queryExecution().executedPlan().toString()


def test_joined_features_move_wide_rows_three_times(spark, sf0001, large):
    assert exchanges(features.joined_features_frame(spark, sf0001), "promotion_flag") <= 3


def test_final_features_move_wide_rows_twice_per_log(spark, sf0001, large):
    joined = features.joined_features(spark, sf0001)
    for part in features.build_final_features(joined, 0):
        assert exchanges(part, "promotion_flag") <= 2
