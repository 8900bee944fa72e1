import pytest

from serprank.plans import eda
from tests.oracle import assert_same

CASES = [
    (eda.global_rates, eda.GLOBAL_RATES_SQL),
    (eda.rates_by_random_flag, eda.RATES_BY_RANDOM_FLAG_SQL),
    (eda.rates_by_competitor_counts, eda.RATES_BY_COMPETITOR_COUNTS_SQL),
    (eda.competitor_rate_matrix, eda.COMPETITOR_RATE_MATRIX_SQL),
    (eda.rates_by_discount_bucket, eda.RATES_BY_DISCOUNT_BUCKET_SQL),
    (eda.rates_by_review_score, eda.RATES_BY_REVIEW_SCORE_SQL),
    (eda.rates_by_missing_flags, eda.RATES_BY_MISSING_FLAGS_SQL),
    (eda.rates_by_visitor_country, eda.RATES_BY_VISITOR_COUNTRY_SQL),
    (eda.search_funnel, eda.SEARCH_FUNNEL_SQL),
    (eda.random_search_share, eda.RANDOM_SEARCH_SHARE_SQL),
    (eda.position_bias, eda.POSITION_BIAS_SQL),
    (eda.position_given_outcome, eda.POSITION_GIVEN_OUTCOME_SQL),
    (eda.rates_by_list_length, eda.RATES_BY_LIST_LENGTH_SQL),
    (eda.item_exposure, eda.ITEM_EXPOSURE_SQL),
    (eda.list_size_distribution, eda.LIST_SIZE_DISTRIBUTION_SQL),
    (eda.clicks_per_booked_search, eda.CLICKS_PER_BOOKED_SEARCH_SQL),
    (eda.booking_window_histogram, eda.BOOKING_WINDOW_HISTOGRAM_SQL),
    (eda.calendar_day_histogram, eda.CALENDAR_DAY_HISTOGRAM_SQL),
    (eda.price_per_night_matrix, eda.PRICE_PER_NIGHT_MATRIX_SQL),
    (eda.historical_price_base_check, eda.HISTORICAL_PRICE_BASE_CHECK_SQL),
    (eda.destination_country_fanout, eda.DESTINATION_COUNTRY_FANOUT_SQL),
    (eda.property_destination_counts, eda.PROPERTY_DESTINATION_COUNTS_SQL),
    (eda.history_coverage, eda.HISTORY_COVERAGE_SQL),
    (eda.top_destinations, eda.TOP_DESTINATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)
