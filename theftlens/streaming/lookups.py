"""The latest successful answer per brand, kept current from the lookup log stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from theftlens.functions import fold
from theftlens.functions.lookup_json import with_parsed_body
from theftlens.plans.lookups import LATEST_BRAND_ORIGIN_SQL
from theftlens.session import new_run_dir
from theftlens.streaming.common import (
    compact,
    log_since_snapshot,
    log_writer,
    run_to_end,
    stream_table,
)


def start_latest_answers(lookups: DataFrame, output_dir: str, trigger: dict | None = None):
    """Start folding a lookup-log stream into each brand's latest successful answer.

    The running value is the ``max`` of (requested_at, lookup_id, country), so an answer
    that arrives late never replaces one requested later.
    """
    ok = (with_parsed_body(lookups.select("lookup_id", "brand_query", "requested_at",
                                          "status_code", "body"), out="p")
          .where(F.col("p.lookup_error").isNull()))
    best = ok.groupBy(fold("brand_query").alias("brand_key")).agg(
        F.max(F.struct("requested_at", "lookup_id", F.col("p.country_of_origin")
                       .alias("country_of_origin"))).alias("b"))
    return (best.writeStream.outputMode("update")
            .option("checkpointLocation", f"{output_dir}/_checkpoint")
            .foreachBatch(log_writer(f"{output_dir}/log"))
            .trigger(**(trigger or {"availableNow": True})).start())


ANSWER_LOG = ("brand_key string, b struct<requested_at timestamp, lookup_id bigint, "
              "country_of_origin string>")


def _fold(rows: DataFrame) -> DataFrame:
    return rows.groupBy("brand_key").agg(F.max("b").alias("b"))


def compact_latest_answers(spark: SparkSession, output_dir: str) -> int:
    """Snapshot the current answers so later reads skip the older log."""
    return compact(spark, output_dir, ANSWER_LOG, _fold)


def read_latest_answers(spark: SparkSession, output_dir: str) -> DataFrame:
    """Each brand's latest successful answer so far."""
    best = _fold(log_since_snapshot(spark, output_dir, ANSWER_LOG))
    return best.select("brand_key", "b.country_of_origin", "b.lookup_id", "b.requested_at")


def stream_latest_brand_origin(spark: SparkSession, data_dir: str,
                               output_dir: str | None = None) -> DataFrame:
    """Consume the lookup log as a stream and return each brand's latest answer."""
    out = output_dir or new_run_dir(spark, "stream_latest_brand_origin")
    run_to_end(start_latest_answers(stream_table(spark, data_dir, "brand_lookups"), out))
    return read_latest_answers(spark, out)


STREAM_LATEST_BRAND_ORIGIN_SQL = LATEST_BRAND_ORIGIN_SQL
