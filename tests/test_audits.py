import pytest

from serprank.plans import audits, profile
from tests.oracle import assert_same, duck

CASES = [
    (audits.duplicate_keys, audits.DUPLICATE_KEYS_SQL),
    (audits.varying_random_flag, audits.VARYING_RANDOM_FLAG_SQL),
    (audits.attribute_consistency, audits.ATTRIBUTE_CONSISTENCY_SQL),
    (audits.booking_without_click, audits.BOOKING_WITHOUT_CLICK_SQL),
    (audits.shifted_id_collisions, audits.SHIFTED_ID_COLLISIONS_SQL),
    (audits.mixed_review_missingness, audits.MIXED_REVIEW_MISSINGNESS_SQL),
    (audits.label_completeness, audits.LABEL_COMPLETENESS_SQL),
    (audits.position_anomalies, audits.POSITION_ANOMALIES_SQL),
    (audits.train_test_key_overlap, audits.TRAIN_TEST_KEY_OVERLAP_SQL),
    (audits.cold_start_rate, audits.COLD_START_RATE_SQL),
    (audits.unseen_pairs, audits.UNSEEN_PAIRS_SQL),
    (audits.shared_properties, audits.SHARED_PROPERTIES_SQL),
    (audits.destination_stats_comparison, audits.DESTINATION_STATS_COMPARISON_SQL),
    (audits.stacked_logs, audits.STACKED_LOGS_SQL),
    (audits.test_overlap_audit, audits.TEST_OVERLAP_AUDIT_SQL),
    (profile.log_profile, profile.LOG_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def test_approx_distinct_within_bounds(spark, sf001):
    got = {r["column"]: r["approx_distinct"] for r in profile.approx_distinct_counts(spark, sf001).collect()}
    con = duck(sf001)
    cols = [c for c in got]
    for c in cols:
        expr = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c.endswith(("score", "usd", "price", "diff", "distance", "starrating", "score1", "score2")) and c not in ("prop_starrating",) else c
        try:
            exact = con.execute(f"SELECT count(DISTINCT {expr}) FROM search_log").fetchone()[0]
        except Exception:
            exact = con.execute(f"SELECT count(DISTINCT {c}) FROM search_log").fetchone()[0]
        if exact <= 100:
            assert got[c] == exact, c
        else:
            assert abs(got[c] - exact) <= 0.05 * exact, c


def test_approx_medians_within_rank_bounds(spark, sf001):
    got = profile.approx_group_medians(spark, sf001).toPandas()
    con = duck(sf001)
    want = con.execute("""
    WITH u AS (SELECT DISTINCT * FROM search_log), v AS (SELECT DISTINCT * FROM test_log),
    b AS (SELECT srch_destination_id, prop_starrating, ln(nullif(price_usd, 0)) AS lp, prop_location_score1 AS l FROM u
          UNION ALL SELECT srch_destination_id, prop_starrating, ln(nullif(price_usd, 0)), prop_location_score1 FROM v)
    SELECT srch_destination_id, prop_starrating, count(*) AS rows, quantile_cont(lp, 0.49) AS lp_lo, quantile_cont(lp, 0.51) AS lp_hi,
           quantile_cont(l, 0.49) AS l_lo, quantile_cont(l, 0.51) AS l_hi
    FROM b GROUP BY GROUPING SETS ((srch_destination_id, prop_starrating), (srch_destination_id))""").df()
    merged = got.merge(want, on=["srch_destination_id", "prop_starrating"], how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    assert (merged["rows_x"] == merged["rows_y"]).all()
    eps = 1e-12
    ok_lp = merged["med_log_price"].isna() & merged["lp_lo"].isna() | (
        (merged["med_log_price"] >= merged["lp_lo"] - eps) & (merged["med_log_price"] <= merged["lp_hi"] + eps))
    ok_l = (merged["med_location1"] >= merged["l_lo"] - eps) & (merged["med_location1"] <= merged["l_hi"] + eps)
    assert ok_lp.all() and ok_l.all()
