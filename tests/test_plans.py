"""Plan properties: native expressions only, pruned scans, top-k without a full sort."""

import pytest

from theftlens.plans import corrections, origins, reports


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_keeps_sort_next_to_limit(spark, sf0001):
    plan = _plan(reports.top_stolen_models(spark, sf0001))
    assert "TakeOrderedAndProject" in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(reports.thefts_by_state(spark, sf0001))
    assert "ReadSchema: struct<state:string,thefts:string>" in plan


def test_state_filter_reaches_the_scan(spark, sf0001):
    df = reports.reports_for_state(spark, sf0001, "Nowhere")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(state), EqualTo(state,Nowhere)]" in plan


def test_facts_are_not_shuffled_for_their_origin(spark, sf0001):
    plan = _plan(origins.reports_with_origin(spark, sf0001))
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning(make_model" not in plan


def test_small_corrections_are_broadcast(spark, sf0001):
    plan = _plan(corrections.corrections_upsert_merge(spark, sf0001))
    assert "SortMergeJoin" not in plan
    assert "BroadcastHashJoin" in plan
