import os
import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from serprank.operators import history as asof
from serprank.operators import stays
from serprank.operators.drift import distribution_distances
from serprank.operators.rates import width_histogram
from serprank.plans import comparison, eda, history, properties
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (history.property_history_features, history.PROPERTY_HISTORY_FEATURES_SQL),
    (history.booking_congestion, history.BOOKING_CONGESTION_SQL),
    (history.price_per_night_log, history.PRICE_PER_NIGHT_LOG_SQL),
    (comparison.train_test_drift, comparison.TRAIN_TEST_DRIFT_SQL),
    (properties.same_property_effects, properties.SAME_PROPERTY_EFFECTS_SQL),
    (properties.co_clicked_properties, properties.CO_CLICKED_PROPERTIES_SQL),
    (properties.imputed_review_scores, properties.IMPUTED_REVIEW_SCORES_SQL),
    (eda.outcome_histograms, eda.OUTCOME_HISTOGRAMS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    folder = os.path.join(data_root(), folder)
    assert_same(job(spark, folder), sql, folder)


def test_sums_before_match_every_pair(spark):
    rng = random.Random(1)
    start = datetime(2026, 1, 1)
    # Half of all rows share one key; many share a second; keys and times may be missing.
    rows = [(i, rng.choice([7, 7, 7, 1, 2, None]), start + timedelta(seconds=rng.randrange(40)) if rng.random() < 0.95 else None, rng.randrange(5)) for i in range(400)]
    df = spark.createDataFrame(rows, "id int, k int, t timestamp_ntz, v int")
    past = df.where("id % 3 > 0")
    got = {r.id: r.before for r in asof.sums_before(df, past, ["k"], "t", ["v"], ["before"]).collect()}
    seen = [r for r in rows if r[0] % 3 > 0 and r[1] is not None and r[2] is not None]
    assert got == {i: sum(r[3] for r in seen if r[1] == k and t is not None and r[2] < t) for i, k, t, _ in rows}


def test_later_searches_change_no_earlier_row(spark):
    rows = [(1, 5, datetime(2026, 1, d), 1) for d in range(1, 9)]
    df = spark.createDataFrame(rows, "id int, k int, t timestamp_ntz, v int")
    early = df.where("t < '2026-01-05'")
    both = [sorted(map(tuple, asof.sums_before(early, past, ["k"], "t", ["v"], ["before"]).collect())) for past in (early, df)]
    assert both[0] == both[1] and [r[-1] for r in both[0]] == [0, 1, 2, 3]


def test_nights_met_match_counting_each_night(spark):
    rng = random.Random(2)
    first = date(2023, 12, 1)  # with a leap year
    made = [(i, rng.choice([1, 1, 2]), first + timedelta(days=rng.randrange(500)), rng.choice([0, 1, 3, 40, 800])) for i in range(80)] + [(80, 1, None, 3), (81, 9, first, 2)]
    rows = spark.createDataFrame(made, "id int, k int, arrival date, nights int").withColumn("days", stays.stay_days(F.col("arrival"), F.col("nights")))
    bookings = rows.where("id < 40")
    few = bookings.where("id < 3 and k = 1").agg(F.collect_list("days").alias("few"))
    out = rows.join(stays.booked_nights(bookings, "k", "days"), "k", "left").crossJoin(few)
    got = {r.id: (r.met, r.shared) for r in out.select(
        "id", stays.nights_met(F.col("days"), F.col("nights_until")).alias("met"), stays.shared_nights(F.col("days"), F.col("few")).alias("shared")).collect()}

    days = {r[0]: Counter((r[2] + timedelta(days=n)).timetuple().tm_yday for n in range(r[3])) if r[2] else Counter() for r in made}

    def met(row, others):
        return sum(n * days[o[0]][d] for o in others for d, n in days[row[0]].items())

    assert got == {r[0]: (met(r, [o for o in made[:40] if o[1] == r[1]]), met(r, [o for o in made[:3] if o[1] == 1])) for r in made}


def test_distances_of_known_distributions(spark):
    schema = "x double, same int, none double, id long"
    a = spark.createDataFrame([(1.0, 1, None, 1), (2.0, 2, None, 1), (None, 3, None, 2), (4.0, 4, None, 3)], schema)
    b = spark.createDataFrame([(4.0, 1, 1.0, 1), (4.0, 2, 2.0, 9), (5.0, 3, None, 9), (9.0, 4, 3.0, None)], schema)
    for left, right, missing in ((a, b, (0.25, 0.0)), (b, a, (0.0, 0.25))):
        got = {r["column"]: r for r in distribution_distances(left, right, ["x", "same", "none"], ["id"]).collect()}
        assert (got["x"].a_missing, got["x"].b_missing) == missing
        # Up to 2, the first table has two of its three values and the second none.
        assert got["x"].distance == pytest.approx(2 / 3) and got["same"].distance == 0 and got["none"].distance is None
        assert got["id"].distance == pytest.approx((abs(2 / 4 - 1 / 3) + 1 / 4 + 1 / 4 + 2 / 3) / 2) and got["id"].measure == "total_variation"
    nothing = distribution_distances(a.limit(0), b.limit(0), ["x"], ["id"]).collect()
    assert sorted(r["column"] for r in nothing) == ["id", "x"] and all(r.distance is None and r.a_missing is None for r in nothing)


def test_bins_start_at_decimal_numbers(spark):
    rows = spark.createDataFrame([(0.3, 1), (0.7, 0), (0.29999, 0), (0.0, 0), (-0.05, 1), (None, 1), (0.31, 0)], "x double, booking_bool int")
    got = width_histogram(rows, {"x": (F.col("x"), "0.1"), "five": (F.col("x") * 10, "5")}).collect()
    assert sorted((r.bin, r.bin_start, r.rows, r.bookings) for r in got if r.attribute == "x") == [(-1, -0.1, 1, 1), (0, 0.0, 1, 0), (2, 0.2, 1, 0), (3, 0.3, 2, 1), (7, 0.7, 1, 0)]
    assert sorted((r.bin, r.rows) for r in got if r.attribute == "five") == [(-1, 1), (0, 4), (1, 1)]
