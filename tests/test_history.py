"""Versions of the corrected reports: against SQL, against the table at many moments, and by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_bag
from theftlens.functions import lenient_int
from theftlens.operators import history
from theftlens.plans import corrections, history as plans
from theftlens.sources.tables import REPORT_KEY


@pytest.mark.parametrize("fn,sql", [
    (plans.corrected_report_history, plans.CORRECTED_REPORT_HISTORY_SQL),
    (plans.corrected_copy_sync_job, plans.CORRECTED_COPY_SYNC_JOB_SQL)], ids=["history", "sync"])
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_bag(fn(spark, data_dir), sql, data_dir)


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_any_past_moment_can_be_read(spark, odd):
    versions = plans.corrected_report_history(spark, odd)
    submitted = spark.read.parquet(f"{odd}/theft_corrections.parquet").select("submitted_at")
    some = [r[0].replace(tzinfo=dt.timezone.utc) for r in submitted.orderBy(F.xxhash64("submitted_at")).limit(4).collect()]
    for moment in [*some, dt.datetime(1990, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)]:
        assert same_rows(plans.at(versions, moment), corrections.corrections_as_of(spark, odd, moment).distinct())


def day(n):
    return dt.datetime(2020, 1, n, tzinfo=dt.timezone.utc)


def test_versions_by_hand(spark):
    # made-up rows: a copy, a correction before its report, one without effect, one that can't be read
    reports = spark.createDataFrame([
        (1, "A", "m", None, 2010, 5, "7", day(3)), (1, "A", "m", None, 2010, 5, "7", day(3)),
        (2, "B", "m", 2000, 2010, 1, "12.", day(5))],
        "report_id long, state string, make_model string, model_year int, report_year int, rank int, "
        "thefts string, loaded_at timestamp")
    fixes = spark.createDataFrame([
        (10, "A", "m", None, 2010, None, " 7 ", day(4)), (11, "A", "m", None, 2010, 6, None, day(6)),
        (12, "B", "m", 2000, 2010, None, "9", day(2)), (13, "B", "m", 2000, 2010, 1, "oops", day(8)),
        (14, "C", "new", 2000, 2010, None, None, day(1)), (15, "C", "new", 2000, 2010, None, "3", day(9))],
        "correction_id long, state string, make_model string, model_year int, report_year int, rank int, "
        "thefts string, submitted_at timestamp")
    found = history.versions(reports, fixes, REPORT_KEY, ["rank", "thefts"], {"thefts": lenient_int})
    got = {(r.report_id, r.state, r.rank, r.thefts, r.valid_from.day, r.valid_to and r.valid_to.day) for r in found.collect()}
    assert got == {
        (1, "A", 5, 7, 3, 6), (1, "A", 6, 7, 6, None),
        (None, "B", None, 9, 2, 5), (2, "B", 1, 9, 5, 8), (2, "B", 1, None, 8, None),
        (None, "C", None, None, 1, 9), (None, "C", None, 3, 9, None)}
    assert found.count() == len(got)


def test_syncing_a_copy(spark, odd):
    versions = plans.corrected_report_history(spark, odd)
    first, between, last = (dt.datetime(y, 4, 1, tzinfo=dt.timezone.utc) for y in (2012, 2015, 2100))
    copy = plans.at(versions, first)
    whole = plans.changes(versions, first, last)
    synced = plans.apply_changes(copy, whole)
    assert same_rows(synced, plans.at(versions, last))
    assert same_rows(plans.apply_changes(synced, whole), synced)
    assert plans.changes(versions, between, between).isEmpty()
    halfway = plans.apply_changes(copy, plans.changes(versions, first, between))
    assert same_rows(plans.apply_changes(halfway, plans.changes(versions, between, last)), synced)
    with pytest.raises(ValueError):
        plans.corrected_copy_sync_job(spark, odd, before=last, after=first)
