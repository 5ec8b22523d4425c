"""Raw report CSV lines ingested as they arrive.

Copies of a (file_name, line_no) are dropped by Spark's streaming deduplication.  Each micro-batch
joins its lines, and those that waited, with the headers stored so far; lines whose file has a
header are parsed by the same expressions as in the batch ingest and logged once, with their
outcome.  The others are stored as waiting, outside the stream's state, until the header comes or
``close_ingest`` declares the input complete.  A micro-batch that is run again replaces its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from theftlens.session import new_run_dir
from theftlens.sources import report_csv, sinks
from theftlens.streaming.common import BATCH, log_writer, read_log, run_to_end, stream_table

_LINE = "file_name string, line_no bigint, line string"
_CLASSIFIED = (f"{_LINE}, outcome string, state string, rank int, make_model string, model_year int, thefts int, "
               "report_year int")
CLOSING_BATCH = -1  # under which lines are logged that never got a header


def _waiting(output_dir: str, batch_id: int) -> str:
    return f"{output_dir}/waiting/{BATCH}={batch_id}"


def start_ingest(lines: DataFrame, output_dir: str, trigger: dict | None = None):
    """Start logging typed rows and quarantined lines of a raw-line stream."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The batch is read several times, so it is stored first.
        arrived = sinks.stage(batch, f"{output_dir}/_arrived")
        log_writer(f"{output_dir}/headers")(report_csv.header_lines(arrived), batch_id)
        headers = read_log(spark, f"{output_dir}/headers", "file_name string, header string")
        data = arrived.where("line_no <> 1")
        if sinks.has_rows(spark, _waiting(output_dir, batch_id - 1)):
            data = data.unionByName(spark.read.parquet(_waiting(output_dir, batch_id - 1)))
        known = data.join(headers.groupBy("file_name").agg(F.min("header").alias("header")), "file_name", "left")
        log_writer(f"{output_dir}/lines", report_csv.classify_with_header)(known.where("header is not null"), batch_id)
        (known.where("header is null").select("file_name", "line_no", "line")
         .write.mode("overwrite").parquet(_waiting(output_dir, batch_id)))

    return (lines.dropDuplicates(["file_name", "line_no"]).writeStream.outputMode("append")
            .option("checkpointLocation", f"{output_dir}/_checkpoint")
            .foreachBatch(write)
            .trigger(**(trigger or {"availableNow": True})).start())


def close_ingest(spark: SparkSession, output_dir: str) -> None:
    """Declare the input complete: lines of files without a header go to the quarantine.

    Closing again changes nothing.
    """
    waiting = read_pending(spark, output_dir).withColumn("header", F.lit(None).cast("string"))
    log_writer(f"{output_dir}/lines", report_csv.classify_with_header)(waiting, CLOSING_BATCH)


def _classified(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_log(spark, f"{output_dir}/lines", _CLASSIFIED).drop(BATCH)


def read_typed(spark: SparkSession, output_dir: str) -> DataFrame:
    """Typed report rows ingested so far."""
    return report_csv.typed_rows(_classified(spark, output_dir))


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Quarantined lines so far, with their reason."""
    return report_csv.quarantine(_classified(spark, output_dir))


def read_pending(spark: SparkSession, output_dir: str) -> DataFrame:
    """Lines still waiting for their file's header."""
    held = read_log(spark, f"{output_dir}/waiting", _LINE).drop(BATCH).dropDuplicates(["file_name", "line_no"])
    return held.join(_classified(spark, output_dir), ["file_name", "line_no"], "left_anti")


def read_file_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Per file, the accepted, blank and quarantined lines ingested so far."""
    outcomes = {"accepted_lines": "accepted", "blank_lines": "blank", **{r: r for r in report_csv.REASONS}}
    return _classified(spark, output_dir).groupBy("file_name").agg(*[
        F.count_if(F.col("outcome") == outcome).alias(name) for name, outcome in outcomes.items()])


def report_csv_stream_ingest(spark: SparkSession, data_dir: str,
                             output_dir: str | None = None) -> DataFrame:
    """Consume the raw line table as a stream, to its end; return the typed rows ingested."""
    out = output_dir or new_run_dir(spark, "report_csv_stream_ingest")
    run_to_end(start_ingest(stream_table(spark, data_dir, "report_csv_lines"), out))
    close_ingest(spark, out)
    return read_typed(spark, out).select(*report_csv.TYPED_COLUMNS)
