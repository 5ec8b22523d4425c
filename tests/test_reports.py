"""Report queries against their equivalent SQL on generated tables."""

import pytest

from theftlens.plans import reports as q
from tests.conftest import assert_same_bag

CASES = [
    (q.thefts_by_model, q.THEFTS_BY_MODEL_SQL),
    (q.thefts_by_state, q.THEFTS_BY_STATE_SQL),
    (q.top_stolen_models, q.TOP_STOLEN_MODELS_SQL),
    (q.top_stolen_states, q.TOP_STOLEN_STATES_SQL),
    (q.top_models_per_state, q.TOP_MODELS_PER_STATE_SQL),
    (q.distinct_make_models, q.DISTINCT_MAKE_MODELS_SQL),
    (q.vehicle_age_profile, q.VEHICLE_AGE_PROFILE_SQL),
    (q.late_report_rows, q.LATE_REPORT_ROWS_SQL),
    (q.normalized_model_totals, q.NORMALIZED_MODEL_TOTALS_SQL),
    (q.thefts_lenient_cast, q.THEFTS_LENIENT_CAST_SQL),
    (q.thefts_cast_failures, q.THEFTS_CAST_FAILURES_SQL),
    (q.reports_for_state, q.REPORTS_FOR_STATE_SQL),
    (q.reports_matching_keywords, q.REPORTS_MATCHING_KEYWORDS_SQL),
    (q.report_dedup, q.REPORT_DEDUP_SQL),
    (q.report_key_violations, q.REPORT_KEY_VIOLATIONS_SQL),
    (q.composite_key_collisions, q.COMPOSITE_KEY_COLLISIONS_SQL),
    (q.state_rank_recompute, q.STATE_RANK_RECOMPUTE_SQL),
    (q.rank_consistency_check, q.RANK_CONSISTENCY_CHECK_SQL),
    (q.report_profile, q.REPORT_PROFILE_SQL),
    (q.report_delivery_lag, q.REPORT_DELIVERY_LAG_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same_bag(fn(spark, sf001), sql, sf001)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, fn, sql):
    assert_same_bag(fn(spark, odd), sql, odd)


def test_top_models_order(spark, sf001):
    rows = q.top_stolen_models(spark, sf001).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    totals = [r.total_thefts for r in rows]
    assert totals == sorted(totals, reverse=True)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_list_coverage(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_bag(q.report_list_coverage(spark, data_dir), q.REPORT_LIST_COVERAGE_SQL, data_dir)


@pytest.mark.parametrize("fn,sql", [(q.missing_report_years, q.MISSING_REPORT_YEARS_SQL),
                                    (q.model_rank_movement, q.MODEL_RANK_MOVEMENT_SQL)],
                         ids=["missing_report_years", "model_rank_movement"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_added_queries(spark, request, which, fn, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_bag(fn(spark, data_dir), sql, data_dir)
