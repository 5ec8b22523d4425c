"""Running theft totals per country of origin and per make-model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from theftlens.functions import lenient_int
from theftlens.operators.origin import with_origin
from theftlens.operators.rankings import by_total_then_key, ranked, top_k
from theftlens.plans.origins import COUNTRY_THEFT_TOTALS_SQL
from theftlens.plans.reports import TOP_STOLEN_MODELS_SQL
from theftlens.session import new_run_dir
from theftlens.sources.tables import read_table
from theftlens.streaming.common import (
    compact,
    latest_per_key,
    log_since_snapshot,
    log_writer,
    run_to_end,
    stream_table,
)


def start_country_totals(reports: DataFrame, brands: DataFrame, output_dir: str,
                         trigger: dict | None = None):
    """Start keeping per-country thefts and rows of a report stream (static catalog)."""
    rows = (reports.where(F.col("make_model").isNotNull())
            .select("make_model", lenient_int("thefts").alias("thefts")))
    totals = (with_origin(rows, brands).groupBy("country_of_origin")
              .agg(F.sum("thefts").cast("bigint").alias("total_thefts"),
                   F.count(F.lit(1)).alias("row_count")))
    return (totals.writeStream.outputMode("update")
            .option("checkpointLocation", f"{output_dir}/_checkpoint")
            .foreachBatch(log_writer(f"{output_dir}/log"))
            .trigger(**(trigger or {"availableNow": True})).start())


COUNTRY_LOG = "country_of_origin string, total_thefts bigint, row_count bigint"
MODEL_LOG = "make_model string, total_thefts bigint"


def _country_fold(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ["country_of_origin"], ["total_thefts", "row_count"])


def _model_fold(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ["make_model"], ["total_thefts"])


def compact_country_totals(spark: SparkSession, output_dir: str) -> int:
    """Snapshot the current country totals so later reads skip the older log."""
    return compact(spark, output_dir, COUNTRY_LOG, _country_fold)


def compact_model_totals(spark: SparkSession, output_dir: str) -> int:
    """Snapshot the current model totals so later reads skip the older log."""
    return compact(spark, output_dir, MODEL_LOG, _model_fold)


def read_country_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current per-country totals, numbered from the most thefts down."""
    current = _country_fold(log_since_snapshot(spark, output_dir, COUNTRY_LOG))
    return ranked(current, by_total_then_key("total_thefts", "country_of_origin")).select(
        "position", "country_of_origin", "total_thefts", "row_count")


def stream_country_totals(spark: SparkSession, data_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    """Consume the report table as a stream and return the current country totals."""
    out = output_dir or new_run_dir(spark, "stream_country_totals")
    brands = read_table(spark, data_dir, "car_brands")
    run_to_end(start_country_totals(stream_table(spark, data_dir, "theft_reports"), brands, out))
    return read_country_totals(spark, out)


def start_model_totals(reports: DataFrame, output_dir: str, trigger: dict | None = None):
    """Start keeping per-make-model thefts of a report stream (NULL model is one group)."""
    totals = (reports.select("make_model", lenient_int("thefts").alias("thefts"))
              .groupBy("make_model").agg(F.sum("thefts").cast("bigint").alias("total_thefts")))
    return (totals.writeStream.outputMode("update")
            .option("checkpointLocation", f"{output_dir}/_checkpoint")
            .foreachBatch(log_writer(f"{output_dir}/log"))
            .trigger(**(trigger or {"availableNow": True})).start())


def read_top_models(spark: SparkSession, output_dir: str, k: int = 5) -> DataFrame:
    """The current k most stolen make-models."""
    current = _model_fold(log_since_snapshot(spark, output_dir, MODEL_LOG))
    return top_k(current, k, by_total_then_key("total_thefts", "make_model", True)).select(
        "position", "make_model", "total_thefts")


def stream_top_models(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Consume the report table as a stream and return the current top five models."""
    out = output_dir or new_run_dir(spark, "stream_top_models")
    run_to_end(start_model_totals(stream_table(spark, data_dir, "theft_reports"), out))
    return read_top_models(spark, out)


STREAM_COUNTRY_TOTALS_SQL = COUNTRY_THEFT_TOTALS_SQL
STREAM_TOP_MODELS_SQL = TOP_STOLEN_MODELS_SQL
