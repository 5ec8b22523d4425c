"""Stream sources, the batch-log sink and folding the log back into a table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from theftlens.sources.sinks import has_rows
from theftlens.sources.tables import SCHEMAS, bind

BATCH = "batch_id"


def stream_files(spark: SparkSession, path: str, table: str,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``path`` (a folder or a glob) as rows of ``table``.

    Columns are bound by name to the table's declared schema.
    """
    schema: StructType = SCHEMAS[table]
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return bind(reader.parquet(path), schema)


def stream_table(spark: SparkSession, data_dir: str, table: str,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``<data_dir>/<table>.parquet``, a single file or a folder of files."""
    return stream_files(spark, f"{data_dir.rstrip('/')}/{{{table}.parquet}}", table,
                        files_per_trigger)


def log_writer(path: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each micro-batch to ``path/batch_id=<n>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare else batch
        (rows.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH).parquet(path))
    return write


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to consume everything, raising its error if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest_per_key(log: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per key, the values of the row from the highest batch (the current running result)."""
    best = log.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(BATCH)).alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in columns])


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The log at ``path``; empty with ``schema`` when no batch has been written yet."""
    if has_rows(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], f"{schema}, {BATCH} bigint")


UPTO = "upto"


def _latest_snapshot(spark: SparkSession, output_dir: str) -> tuple[DataFrame | None, int]:
    if not has_rows(spark, f"{output_dir}/snapshots"):
        return None, -1
    snaps = spark.read.parquet(f"{output_dir}/snapshots")
    upto = snaps.agg(F.max(UPTO)).first()[0]
    if upto is None:
        return None, -1
    return snaps.where(F.col(UPTO) == upto).drop(UPTO), int(upto)


def log_since_snapshot(spark: SparkSession, output_dir: str, schema: str) -> DataFrame:
    """The latest snapshot (as rows of its last batch) plus every later log batch.

    Readers fold this instead of the whole log, so their work is bounded by the batches
    written since the last ``compact``.
    """
    log = read_log(spark, f"{output_dir}/log", schema)
    snap, upto = _latest_snapshot(spark, output_dir)
    newer = log.where(F.col(BATCH) > upto)
    if snap is None:
        return newer
    return snap.withColumn(BATCH, F.lit(upto).cast("bigint")).unionByName(newer)


def compact(spark: SparkSession, output_dir: str, schema: str,
            fold: Callable[[DataFrame], DataFrame]) -> int:
    """Write the folded state up to the last logged batch as a new snapshot.

    ``fold`` turns log rows into current rows with the log's columns.  Older batches stay
    on disk but are no longer read.  Returns the batch the snapshot covers, or -1.
    """
    rows = log_since_snapshot(spark, output_dir, schema)
    upto = rows.agg(F.max(BATCH)).first()[0]
    if upto is None:
        return -1
    (fold(rows).withColumn(UPTO, F.lit(int(upto)).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(UPTO).parquet(f"{output_dir}/snapshots"))
    return int(upto)
