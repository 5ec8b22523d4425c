"""Rows of a large table that can't match stay where they are."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import broadcasting
from theftlens.operators import history, merge
from theftlens.operators.candidates import split
from theftlens.plans import history as copies
from theftlens.plans import pages, reports

KEYS = ["a", "b"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_rows(df) -> list[int]:
    """Rows that each exchange of a plan wrote when it ran."""
    found, todo = [], [df._jdf.queryExecution().executedPlan()]
    while todo:
        node = todo.pop()
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            todo.append(node.executedPlan())
        elif name.endswith("QueryStageExec"):
            todo.append(node.plan())
        elif name == "ShuffleExchangeExec":
            found.append(node.metrics().apply("shuffleRecordsWritten").value())
        children = node.children()
        todo += [children.apply(k) for k in range(children.size())]
    return found


def test_split_loses_no_partner(spark):
    rows = spark.range(20_000).select(
        "id", F.when(F.col("id") % 7 > 0, F.col("id").cast("string")).alias("a"), (F.col("id") % 5).cast("int").alias("b"))
    others = rows.filter("id % 50 = 0").select(*KEYS)
    wanted = {tuple(r) for r in others.collect()}
    may, never = [x.collect() for x in split(rows, others, KEYS)]
    assert sorted(r.id for r in may + never) == list(range(20_000))
    assert not any((r.a, r.b) in wanted for r in never)
    partners = sum((r.a, r.b) in wanted for r in may)
    assert len(may) - partners < 50
    assert [x.count() for x in split(rows, others.limit(0), KEYS)] == [0, 20_000]
    # Keys that are equal as numbers match in spite of their types.
    assert split(rows, others.withColumn("b", F.col("b").cast("long")).select("b"), ["b"])[0].count() == 20_000


@pytest.mark.parametrize("mode", [merge.UPDATE, merge.UPSERT])
def test_merge_moves_only_facts_that_may_be_corrected(spark, mode):
    facts = spark.range(1000).select("id", F.col("id").cast("string").alias("a"), F.lit(1).alias("b"), F.lit(0).alias("v"))
    fixes = spark.createDataFrame([("5", 1, 9), ("x", None, 8)], "a string, b int, v int")
    with broadcasting(spark, False):
        fixed = merge.merge(facts, fixes, KEYS, ["v"], mode)
        assert "LeftAnti, BuildRight" in plan(fixed)
        changed = {tuple(r) for r in fixed.filter("v > 0").collect()}
        assert changed == {(5, "5", 1, 9)} | ({(None, "x", None, 8)} if mode == merge.UPSERT else set())
        assert fixed.count() == 1000 + (mode == merge.UPSERT)


def test_history_moves_only_facts_that_may_be_corrected_or_come_again(spark):
    t = [datetime(2020, 1, d) for d in range(1, 5)]
    facts = spark.createDataFrame([(1, "x", 1, t[0]), (2, "y", 1, t[1]), (2, "y", 1, t[1]), (3, "z", 1, t[2])],
                                  "report_id long, a string, v int, loaded_at timestamp")
    fixes = spark.createDataFrame([(1, "x", 2, t[3])], "correction_id long, a string, v int, submitted_at timestamp")
    with broadcasting(spark, False):
        found = history.versions(facts, fixes, ["a"], ["v"])
        assert plan(found).count("LeftAnti, BuildRight") >= 2
        assert sorted((r.report_id, r.v, r.valid_from, r.valid_to) for r in found.collect() if r.report_id > 1) == [
            (2, 1, t[1], None), (3, 1, t[2], None)]
        assert {(r.v, r.valid_from, r.valid_to) for r in found.filter("report_id = 1").collect()} == {
            (1, t[0], t[3]), (2, t[3], None)}


def test_copy_keeps_untouched_rows_in_place(spark):
    row = "change string, report_id long, state string, rank int, make_model string, model_year int, report_year int, thefts int"
    found = spark.createDataFrame([("update", 1, "s", 1, "m", 1, 1, 7), ("delete", 2, "s", 1, "m", 1, 1, 5)], row)
    copy = spark.createDataFrame([("", i, "s", 1, "m", 1, 1, 5) for i in range(4)], row).drop("change")
    with broadcasting(spark, False):
        new = copies.apply_changes(copy, found)
        assert "LeftAnti, BuildRight" in plan(new)
        assert sorted((r.report_id, r.thefts) for r in new.collect()) == [(0, 5), (1, 7), (3, 5)]


def test_profile_repeats_no_rows(spark):
    df = spark.createDataFrame([("é", 1), ("ab", None), ("ab", 1), (None, 2)], "`a.b` string, n int")
    found = reports.profile(df)
    assert "Expand" not in plan(found)
    assert [tuple(r) for r in found.sort("column_name").collect()] == [("a.b", 3, 1, 2, 1, 2), ("n", 3, 1, 2, None, None)]
    assert [tuple(r)[1:4] for r in reports.profile(df.limit(0)).collect()] == [(0, 0, 0)] * 2


def test_dedup_compares_only_ids_that_come_again(spark, tmp_path):
    rows = spark.range(50).select(
        F.when(F.col("id") < 40, F.col("id")).otherwise(F.col("id") - 10).alias("report_id"), F.lit("s").alias("state"),
        F.lit(1).alias("rank"), F.lit("m").alias("make_model"), F.lit(1).alias("model_year"), F.lit("1").alias("thefts"),
        F.lit(1).alias("report_year"), F.lit("f").alias("source_file"), F.lit(datetime(2020, 1, 1)).alias("loaded_at"))
    rows.write.parquet(f"{tmp_path}/theft_reports.parquet")
    found = reports.report_dedup(spark, str(tmp_path))
    assert "LeftAnti, BuildRight" in plan(found)
    assert sorted(r.report_id for r in found.collect()) == list(range(40))


@pytest.mark.parametrize("size", [1, 7, 100])
def test_only_the_ends_of_pages_are_grouped(spark, size):
    rows = [("s" if i % 3 else "t", 2000 + i % 2, i * 40_000) for i in range(50)]
    listing = spark.createDataFrame(rows + rows[:5], "state string, report_year int, report_id long")
    found = pages.page_index(listing, size)
    want = sorted(rows)
    want = [want[k:k + size] for k in range(0, len(want), size)]
    assert [(r.page, tuple(r)[1:4], tuple(r)[4:7], r.page_rows) for r in found.sort("page").collect()] == [
        (k, p[0], p[-1], len(p)) for k, p in enumerate(want)]


def test_near_matches_move_only_facts_beside_a_lost_correction(spark):
    # Every fact has a name that some lost correction means; only fact 5 has the other key too.
    facts = spark.range(1000).select(F.when(F.col("id") >= 0, "Ab").otherwise("x").alias("a"), F.col("id").cast("int").alias("b"))
    fixes = spark.createDataFrame([(1, "ab ", 5), (2, "Ab", 7), (3, None, 9)], "correction_id long, a string, b int")
    with broadcasting(spark, False):
        found = merge.near_matches(facts, fixes, KEYS, ["a"])
        assert [tuple(r) for r in found.collect()] == [(1, "Ab", 5, 1)]
        sizes = shuffled_rows(found)
    assert sizes and max(sizes) < 50
