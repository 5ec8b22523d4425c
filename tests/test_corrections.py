"""Correction merges and audits against their equivalent SQL, plus merge laws."""

import pytest
from pyspark.sql import functions as F

from theftlens.plans import corrections as q
from tests.conftest import assert_same_bag, broadcasting

CASES = [
    (q.corrections_update_merge, q.CORRECTIONS_UPDATE_MERGE_SQL),
    (q.corrections_upsert_merge, q.CORRECTIONS_UPSERT_MERGE_SQL),
    (q.corrections_latest_upsert, q.CORRECTIONS_LATEST_UPSERT_SQL),
    (q.corrections_as_of, q.CORRECTIONS_AS_OF_SQL),
    (q.correction_audit_log, q.CORRECTION_AUDIT_LOG_SQL),
    (q.merge_summary, q.MERGE_SUMMARY_SQL),
    (q.correction_key_conflicts, q.CORRECTION_KEY_CONFLICTS_SQL),
    (q.correction_late_arrivals, q.CORRECTION_LATE_ARRIVALS_SQL),
    (q.corrections_typed_load, q.CORRECTIONS_TYPED_LOAD_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same_bag(fn(spark, sf001), sql, sf001)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, fn, sql):
    assert_same_bag(fn(spark, odd), sql, odd)


@pytest.mark.parametrize("mode,sql", [("update", q.CORRECTIONS_UPDATE_MERGE_SQL),
                                      ("upsert", q.CORRECTIONS_UPSERT_MERGE_SQL)])
@pytest.mark.parametrize("on", [True, False])
def test_merge_with_and_without_broadcasting(spark, odd, mode, sql, on):
    from theftlens.operators import merge as m
    from theftlens.sources.tables import REPORT_KEY, read_table
    base = read_table(spark, odd, "theft_reports", q.CORRECTED)
    fixes = read_table(spark, odd, "theft_corrections")
    with broadcasting(spark, on):
        merged = m.merge(base, fixes, REPORT_KEY, q.VALUES, mode)
        assert_same_bag(merged.withColumn("thefts", F.expr(
            "try_cast(regexp_extract(thefts, '^\\\\s*([+-]?[0-9]+)(\\\\.[0-9]*)?\\\\s*$', 1) as int)")),
            sql, odd)


def _made_up(spark):
    # made-up report rows and corrections covering the merge edge cases
    base = spark.createDataFrame([
        (1, "A", 1, "m x", 2000, 2010, "10"), (2, "A", 2, "m y", 2001, 2010, "9"),
        (3, "a_b", 3, "c", 2000, 2010, "8"), (4, "a", 4, "b_c", 2000, 2010, "7"),
        (5, None, 5, "m z", 2000, 2010, "6"), (6, "A", 6, "m w", None, 2010, "5")],
        "report_id long, state string, rank int, make_model string, model_year int, "
        "report_year int, thefts string")
    fixes = spark.createDataFrame([
        (10, "A", None, "m x", 2000, 2010, "12"), (11, "A", 9, "m y", 2001, 2010, None),
        (12, None, None, "m z", 2000, 2010, "oops"), (13, "N", 1, "new", 2000, 2010, "3"),
        (14, "N", 2, "new", 2000, 2010, "4"), (15, "A", None, "m w", None, 2010, "1,5")],
        "correction_id long, state string, rank int, make_model string, model_year int, "
        "report_year int, thefts string")
    return base, fixes


def test_merge_edge_cases(spark):
    from theftlens.operators import merge as m
    from theftlens.sources.tables import REPORT_KEY
    base, fixes = _made_up(spark)
    for mode in ("update", "upsert"):
        got = q._cast(m.merge(base, fixes, REPORT_KEY, q.VALUES, mode))
        rows = {(r.report_id, r.state, r.make_model): (r.rank, r.thefts) for r in got.collect()}
        assert rows[(1, "A", "m x")] == (1, 12)
        assert rows[(2, "A", "m y")] == (9, 9)
        assert rows[(3, "a_b", "c")] == (3, 8)
        assert rows[(4, "a", "b_c")] == (4, 7)
        assert rows[(5, None, "m z")] == (5, None)
        assert rows[(6, "A", "m w")] == (6, None)
        inserted = got.where("report_id IS NULL").count()
        assert inserted == (0 if mode == "update" else 2)
        assert got.count() == 6 + inserted


def test_upsert_twice_changes_nothing_with_unique_keys(spark):
    from theftlens.operators import merge as m
    from theftlens.sources.tables import REPORT_KEY
    base, fixes = _made_up(spark)
    fixes = fixes.where("correction_id <> 14")
    once = m.merge(base, fixes, REPORT_KEY, q.VALUES, "upsert")
    twice = m.merge(once, fixes, REPORT_KEY, q.VALUES, "upsert")
    assert sorted(once.collect(), key=str) == sorted(twice.collect(), key=str)


def test_latest_upsert_ignores_arrival_order(spark, sf001):
    from theftlens.sources.tables import read_table
    base = read_table(spark, sf001, "theft_reports", q.CORRECTED)
    fixes = read_table(spark, sf001, "theft_corrections")
    a = q.latest_upsert(base, fixes)
    b = q.latest_upsert(base, fixes.orderBy(F.rand(7)).repartition(5))
    assert a.count() == base.count() + a.where("report_id IS NULL").count()
    assert sorted(a.collect(), key=str) == sorted(b.collect(), key=str)


def test_late_arrivals_brute_force(spark):
    import datetime as dt
    import random

    from theftlens.operators import merge as m
    rnd = random.Random(3)
    base = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(400):  # made-up corrections: few keys, clustered times, ties
        key = rnd.choice([("A", "m"), ("A", None), (None, None), ("B", "m")])
        when = base + dt.timedelta(hours=rnd.choice([0, 1, 5, 30, 31, 80]),
                                   seconds=rnd.choice([0, 0, 1]))
        rows.append((i, key[0], key[1], when))
    df = spark.createDataFrame(rows, "correction_id long, state string, make_model string, "
                                     "submitted_at timestamp")
    expected = {}
    for cid, s, mm, t in rows:
        earlier_later = [o for o, s2, m2, t2 in rows if (s2, m2) == (s, mm) and o < cid and t2 > t]
        if earlier_later:
            expected[cid] = min(earlier_later)
    for bucket in (1, 3600, 86_400, 10**9):
        got = {r.correction_id: r.overtaken_by
               for r in m.overtaken(df, ["state", "make_model"], bucket_seconds=bucket).collect()}
        assert got == expected, bucket


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_upsert_is_update_plus_unmatched(spark, request, which):
    data_dir = request.getfixturevalue(which)
    update = q.corrections_update_merge(spark, data_dir)
    upsert = q.corrections_upsert_merge(spark, data_dir)
    unmatched = q.correction_audit_log(spark, data_dir).where("outcome = 'inserted'").count()
    assert upsert.count() == update.count() + unmatched
    assert upsert.where("report_id IS NULL").count() == unmatched
    assert upsert.where("report_id IS NOT NULL").exceptAll(update).count() == 0
