"""Ingest of raw report CSV lines into typed rows and a quarantine."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from theftlens.functions import lenient_int
from theftlens.plans.sql_parts import THEFTS_INT
from theftlens.session import new_run_dir
from theftlens.sources import report_csv
from theftlens.sources.tables import REPORT_KEY, read_table
from theftlens.sources.typed_load import duplicate_keys, null_counts

log = logging.getLogger(__name__)


def ingest(lines: DataFrame, output_dir: str) -> DataFrame:
    """Parse ``lines``, write typed rows, quarantine and per-file counts under ``output_dir``.

    The classification is persisted once and feeds all three outputs.  Returns the typed
    rows as written (``<output_dir>/reports``).
    """
    spark = lines.sparkSession
    classified = report_csv.classify(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report_csv.typed_rows(classified).write.mode("overwrite").parquet(f"{output_dir}/reports")
        report_csv.quarantine(classified).write.mode("overwrite").parquet(
            f"{output_dir}/quarantine")
        summary = report_csv.file_summary(classified, lines)
        summary.write.mode("overwrite").parquet(f"{output_dir}/file_summary")
    finally:
        classified.unpersist()
    log.info("report CSV ingest written to %s", output_dir)
    return spark.read.parquet(f"{output_dir}/reports")


def report_csv_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed report rows parsed from raw CSV lines by header names (quarantine written aside)."""
    lines = read_table(spark, data_dir, "report_csv_lines")
    return ingest(lines, output_dir or new_run_dir(spark, "report_csv_ingest"))


def report_file_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw report file: accepted, blank and quarantined lines by reason."""
    lines = read_table(spark, data_dir, "report_csv_lines")
    return report_csv.file_summary(report_csv.classify(lines), lines)


REQUIRED = ["state", "make_model", "model_year", "rank", "thefts"]
TYPED = ["report_id", "state", "rank", "make_model", "model_year", "report_year", "thefts",
         "loaded_at"]


def report_typed_load(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the reports into a typed table, reporting NULLs in required columns and repeated keys.

    Writes ``reports/`` (the typed rows, every input row kept), ``null_counts/`` and
    ``duplicate_keys/`` under ``output_dir`` and returns the typed rows as written.
    """
    out = output_dir or new_run_dir(spark, "report_typed_load")
    raw = read_table(spark, data_dir, "theft_reports")
    typed = raw.select(*[lenient_int("thefts").alias("thefts") if c == "thefts" else F.col(c)
                         for c in TYPED])
    typed.write.mode("overwrite").parquet(f"{out}/reports")
    table = spark.read.parquet(f"{out}/reports")
    null_counts(table, REQUIRED).write.mode("overwrite").parquet(f"{out}/null_counts")
    duplicate_keys(table, REPORT_KEY).write.mode("overwrite").parquet(f"{out}/duplicate_keys")
    return table


REPORT_TYPED_LOAD_SQL = f"""
SELECT report_id, state, rank, make_model, model_year, report_year, {THEFTS_INT} AS thefts, loaded_at
FROM theft_reports"""
