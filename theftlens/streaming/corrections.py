"""Corrections applied as they arrive, latest submission winning per column.

The stored report table is a base snapshot plus a per-key corrections state kept by the
stream (merge on read).  For each key the state holds, per value column, the max of
(submitted_at, correction_id, value) over non-NULL values, which does not depend on
arrival order; reading applies it to the snapshot as an upsert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from theftlens.operators import merge as m
from theftlens.plans.corrections import CORRECTED, VALUES, corrected
from theftlens.plans.corrections import CORRECTIONS_LATEST_UPSERT_SQL
from theftlens.session import new_run_dir
from theftlens.sources.sinks import has_rows
from theftlens.sources.tables import REPORT_KEY, read_table
from theftlens.streaming.common import (
    compact,
    log_since_snapshot,
    log_writer,
    run_to_end,
    stream_table,
)

_STATE = ", ".join(f"{v} struct<submitted_at timestamp, correction_id bigint, value {t}>"
                   for v, t in (("rank", "int"), ("thefts", "string")))


def store_base(reports: DataFrame, output_dir: str) -> None:
    """Write the report snapshot the stream upserts into (once per output folder).

    A second small table says that the snapshot is whole; one that a stop left half written
    is replaced.
    """
    spark, done = reports.sparkSession, f"{output_dir}/base_written"
    if not has_rows(spark, done):
        reports.select(*CORRECTED).write.mode("overwrite").parquet(f"{output_dir}/base")
        spark.range(1).write.mode("overwrite").parquet(done)


def start_corrections(corrections: DataFrame, output_dir: str, trigger: dict | None = None):
    """Start folding a correction stream into the per-key latest values."""
    state = corrections.groupBy(*REPORT_KEY).agg(*[
        F.max(F.when(F.col(v).isNotNull(),
                     F.struct("submitted_at", "correction_id", F.col(v).alias("value"))))
        .alias(v) for v in VALUES])
    return (state.writeStream.outputMode("update")
            .option("checkpointLocation", f"{output_dir}/_checkpoint")
            .foreachBatch(log_writer(f"{output_dir}/log"))
            .trigger(**(trigger or {"availableNow": True})).start())


_LOG = ("state string, make_model string, model_year int, report_year int, " + _STATE)


def _fold(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*REPORT_KEY).agg(*[F.max(v).alias(v) for v in VALUES])


def compact_corrections(spark: SparkSession, output_dir: str) -> int:
    """Snapshot the per-key correction state so later reads skip the older log."""
    return compact(spark, output_dir, _LOG, _fold)


def read_corrected(spark: SparkSession, output_dir: str) -> DataFrame:
    """The stored report table with every correction consumed so far applied."""
    state = _fold(log_since_snapshot(spark, output_dir, _LOG))
    latest = state.select(*REPORT_KEY, *[F.col(v).getField("value").alias(v) for v in VALUES])
    base = spark.read.parquet(f"{output_dir}/base")
    return corrected(base, latest, m.UPSERT)


def corrections_stream_upsert(spark: SparkSession, data_dir: str,
                              output_dir: str | None = None) -> DataFrame:
    """Store the reports, consume the corrections as a stream, return the upserted table."""
    out = output_dir or new_run_dir(spark, "corrections_stream_upsert")
    store_base(read_table(spark, data_dir, "theft_reports", CORRECTED), out)
    run_to_end(start_corrections(stream_table(spark, data_dir, "theft_corrections"), out))
    return read_corrected(spark, out)


CORRECTIONS_STREAM_UPSERT_SQL = CORRECTIONS_LATEST_UPSERT_SQL
