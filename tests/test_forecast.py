"""Forecasts of yearly thefts: held-out accuracy, and rows built by hand."""

import math

import pytest
from pyspark.sql import functions as F

from theftlens.plans import forecast
from theftlens.sources.tables import read_table


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_better_than_the_latest_year(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = forecast.state_theft_forecast(spark, data_dir).collect()
    totals = forecast.yearly_totals(read_table(spark, data_dir, "theft_reports"))
    latest = totals.agg(F.max("report_year")).first()[0]
    before = {r.state: r.t for r in totals.where(F.col("report_year") < latest).groupBy("state")
              .agg(F.max_by("thefts", "report_year").alias("t")).collect()}
    both = [r for r in rows if r.actual_thefts and r.test_forecast]
    own = sum(abs(math.log(r.test_forecast / r.actual_thefts)) for r in both)
    plain = sum(abs(math.log(before[r.state] / r.actual_thefts)) for r in both)
    assert own <= 0.9 * plain
    assert all(r.next_forecast > 0 for r in rows) and len(rows) == totals.select("state").distinct().count()


def test_steady_and_changing_states(spark):
    # made-up totals
    steady = [("A", 2000 + y, 100 + 10 * (-1) ** y) for y in range(12)]
    growing = [("B", 2000 + y, 2 ** y) for y in range(12)]
    schema = "state string, report_year int, thefts bigint"
    assert forecast.forecast(spark.createDataFrame(steady, schema)).first().forecast == pytest.approx(99.5, abs=0.2)
    assert forecast.forecast(spark.createDataFrame(growing, schema)).first().forecast == pytest.approx(2 ** 11)
    assert forecast.forecast(spark.createDataFrame([], schema)).collect() == []


def test_copies_and_empty_totals(spark):
    rows = [(1, "A", 2010, "12."), (1, "A", 2010, "12."), (2, "A", 2010, "n/a"), (3, "B", 2010, "0"), (4, "A", 2011, "-3")]
    table = spark.createDataFrame(rows, "report_id long, state string, report_year int, thefts string")
    assert [tuple(r) for r in forecast.yearly_totals(table).collect()] == [("A", 2010, 12)]
