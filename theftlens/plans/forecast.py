"""Forecasts of each jurisdiction's thefts for the coming year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from theftlens.functions import lenient_int
from theftlens.sources.tables import read_table

# How much a new year may count against all earlier ones: 0 is the plain mean, 1 the latest year.
GAINS = (0.0, 0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 1.0)


def yearly_totals(reports: DataFrame) -> DataFrame:
    """Thefts per jurisdiction and report year, copies of a row counted once; only totals above 0."""
    rows = reports.select("report_id", "state", "report_year", lenient_int("thefts").alias("thefts")).distinct()
    return (rows.groupBy("state", "report_year").agg(F.sum("thefts").cast("bigint").alias("thefts"))
            .where("thefts > 0"))


def _smoothed(logs: Column, gain: float) -> Column:
    """Level after the last year, and the sum of errors of each year's forecast from those before.

    The level moves towards each year's value by ``gain``, in the first years by more, so that it
    starts as their mean.
    """
    zero = F.lit(0.0)
    start = F.struct(zero.alias("level"), zero.alias("errors"), zero.alias("years"))
    return F.aggregate(logs, start, lambda s, x: F.struct(
        (s["level"] + (x - s["level"]) * F.greatest(F.lit(gain), 1 / (s["years"] + 1))).alias("level"),
        (s["errors"] + F.when(s["years"] > 0, F.abs(x - s["level"])).otherwise(0.0)).alias("errors"),
        (s["years"] + 1).alias("years")))


def forecast(totals: DataFrame, gains: Sequence[float] = GAINS) -> DataFrame:
    """``state`` and ``forecast``: each state's total expected for the year after those given.

    The gain is learned: it is the one whose forecasts of every past year, from the years before
    it, were nearest over all states.
    """
    series = F.transform(F.array_sort(F.collect_list(F.struct("report_year", "thefts"))), lambda x: F.log(x["thefts"]))
    by_state = totals.groupBy("state").agg(series.alias("logs")).select(
        "state", *[_smoothed(F.col("logs"), g).alias(f"g{k}") for k, g in enumerate(gains)])
    errors = by_state.agg(*[F.sum(f"g{k}.errors") for k in range(len(gains))]).first()
    best = min(range(len(gains)), key=lambda k: (errors[k] or 0.0, k))
    return by_state.select("state", F.exp(f"g{best}.level").alias("forecast"))


def state_theft_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each jurisdiction's thefts in the latest year, their forecast from earlier years, and the next year's."""
    reports = read_table(spark, data_dir, "theft_reports", ["report_id", "state", "report_year", "thefts"])
    latest = reports.agg(F.max("report_year")).first()[0]
    totals = yearly_totals(reports)
    actual = totals.where(F.col("report_year") == latest).select("state", F.col("thefts").alias("actual_thefts"))
    tested = forecast(totals.where(F.col("report_year") < latest)).withColumnRenamed("forecast", "test_forecast")
    coming = forecast(totals).withColumnRenamed("forecast", "next_forecast")
    return (coming.join(actual, "state", "left").join(tested, "state", "left")
            .select("state", "actual_thefts", "test_forecast", "next_forecast"))
