"""Laws the queries promise, checked on the generated tables and on made-up rows."""

import unicodedata

import pytest
from pyspark.sql import functions as F

from theftlens.functions import model_key
from theftlens.plans import corrections, origins, reports


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_shares_sum_to_one(spark, request, which):
    data_dir = request.getfixturevalue(which)
    shares = origins.country_share_by_state(spark, data_dir)
    per_state = shares.groupBy("state").agg(
        F.sum("share").alias("s"), F.count_if(F.col("country_thefts").isNull()).alias("nulls"),
        F.max("state_thefts").alias("t"))
    bad = per_state.where("nulls = 0 AND t <> 0 AND abs(s - 1) > 1e-9")
    assert bad.count() == 0


def test_model_key_folds_variants(spark):
    # made-up spellings of one model name
    names = ["Škarov Tern", unicodedata.normalize("NFD", "Škarov Tern"), "  škarov   TERN ",
             "ŠKAROV\tTern"]
    df = spark.createDataFrame([(n,) for n in names], "m string")
    assert {r.k for r in df.select(model_key("m").alias("k")).collect()} == {"škarov tern"}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rows_with_origin_keep_every_named_row(spark, request, which):
    data_dir = request.getfixturevalue(which)
    named = spark.read.parquet(f"{data_dir}/theft_reports.parquet").where("make_model IS NOT NULL")
    assert origins.reports_with_origin(spark, data_dir).count() == named.count()


def test_as_of_bounds(spark, sf001):
    import datetime as dt
    late = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    early = dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)
    full = corrections.corrections_latest_upsert(spark, sf001)
    assert corrections.corrections_as_of(spark, sf001, late).exceptAll(full).count() == 0
    assert corrections.corrections_as_of(spark, sf001, late).count() == full.count()
    assert corrections.corrections_as_of(spark, sf001, early).count() == 0


def test_summary_outcomes_add_up(spark, sf001):
    summary = {r.outcome: r.corrections for r in corrections.merge_summary(spark, sf001).collect()}
    assert set(summary) == {"updated", "unchanged", "inserted"}
    assert sum(summary.values()) == spark.read.parquet(f"{sf001}/theft_corrections.parquet").count()


def test_top_models_agree_with_totals(spark, sf001):
    top = [r.make_model for r in reports.top_stolen_models(spark, sf001).orderBy("position").collect()]
    totals = reports.thefts_by_model(spark, sf001).orderBy(
        F.desc_nulls_last("total_thefts"), F.asc_nulls_first("make_model")).limit(5).collect()
    assert top == [r.make_model for r in totals]
