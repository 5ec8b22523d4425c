"""Origin queries against their equivalent SQL."""

import pytest

from theftlens.plans import origins as q
from tests.conftest import assert_same_bag

CASES = [
    (q.model_origin_enrichment, q.MODEL_ORIGIN_ENRICHMENT_SQL),
    (q.reports_with_origin, q.REPORTS_WITH_ORIGIN_SQL),
    (q.country_theft_totals, q.COUNTRY_THEFT_TOTALS_SQL),
    (q.country_model_variety, q.COUNTRY_MODEL_VARIETY_SQL),
    (q.top_origin_country_by_thefts, q.TOP_ORIGIN_COUNTRY_BY_THEFTS_SQL),
    (q.top_origin_country_by_models, q.TOP_ORIGIN_COUNTRY_BY_MODELS_SQL),
    (q.top_models_per_country, q.TOP_MODELS_PER_COUNTRY_SQL),
    (q.country_share_by_state, q.COUNTRY_SHARE_BY_STATE_SQL),
    (q.yearly_theft_trend, q.YEARLY_THEFT_TREND_SQL),
    (q.unknown_origin_models, q.UNKNOWN_ORIGIN_MODELS_SQL),
    (q.longest_brand_match_origin, q.LONGEST_BRAND_MATCH_ORIGIN_SQL),
    (q.country_keyword_counts, q.COUNTRY_KEYWORD_COUNTS_SQL),
    (q.reconcile_counts, q.RECONCILE_COUNTS_SQL),
    (q.keyword_join_mismatch_rows, q.KEYWORD_JOIN_MISMATCH_ROWS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same_bag(fn(spark, sf001), sql, sf001)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, fn, sql):
    assert_same_bag(fn(spark, odd), sql, odd)


def test_each_model_once(spark, sf001):
    df = q.model_origin_enrichment(spark, sf001)
    assert df.count() == df.select("make_model").distinct().count()


def test_facts_join_catalog_by_broadcast(spark, sf001):
    plan = q.reports_with_origin(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_keyword_counts_of_any_reports(spark, request, which):
    from theftlens.operators import keywords as kw
    from theftlens.sources.tables import read_table
    data_dir = request.getfixturevalue(which)
    reports = read_table(spark, data_dir, "theft_reports", ["make_model"])
    brands = read_table(spark, data_dir, "car_brands")
    assert_same_bag(kw.keyword_counts(reports, brands), q.COUNTRY_KEYWORD_COUNTS_SQL, data_dir)


def test_keyword_join_on_made_up_names(spark):
    from theftlens.operators import keywords as kw
    # made-up catalog with an empty keyword, a keyword longer than some names, and '%'
    brands = spark.createDataFrame(
        [(1, "ab", "X"), (2, "", "Y"), (3, "longer than", "Z"), (4, "5%", "W")],
        "brand_id long, car_brand string, country_of_origin string")
    models = spark.createDataFrame([("xABy",), ("a",), ("50%",), ("5% off",), (None,)],
                                   "make_model string")
    got = {(r.make_model, r.country_of_origin) for r in kw.model_keyword_matches(models, brands).collect()}
    assert got == {("xABy", "X"), ("xABy", "Y"), ("a", "Y"), ("50%", "Y"), ("5% off", "Y"),
                   ("5% off", "W")}
