"""Queries that apply, audit and check corrections to the reports."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from theftlens.functions import lenient_int
from theftlens.operators import merge as m
from theftlens.plans.sql_parts import THEFTS_INT, folded_text_sql, lenient_int_sql
from theftlens.session import new_run_dir
from theftlens.sources.tables import REPORT_KEY, read_table

VALUES = ["rank", "thefts"]
CORRECTED = ["report_id", "state", "rank", "make_model", "model_year", "report_year", "thefts"]


def _base(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "theft_reports", CORRECTED)


def _corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "theft_corrections")


def _cast(df: DataFrame) -> DataFrame:
    return df.withColumn("thefts", lenient_int("thefts"))


def corrected(base: DataFrame, corrections: DataFrame, mode: str) -> DataFrame:
    """The report table with corrections merged, then thefts read leniently."""
    return _cast(m.merge(base, corrections, REPORT_KEY, VALUES, mode)).select(*CORRECTED)


def corrections_update_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrections applied to matching report rows; unmatched corrections dropped."""
    return corrected(_base(spark, data_dir), _corrections(spark, data_dir), m.UPDATE)


_MATCH = " AND ".join(f"b.{k} IS NOT DISTINCT FROM c.{k}" for k in REPORT_KEY)

CORRECTIONS_UPDATE_MERGE_SQL = f"""
SELECT b.report_id, b.state, coalesce(c.rank, b.rank) AS rank, b.make_model, b.model_year, b.report_year,
       {lenient_int_sql('coalesce(c.thefts, b.thefts)')} AS thefts
FROM theft_reports b LEFT JOIN theft_corrections c ON {_MATCH}"""


def corrections_upsert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrections applied to matching rows; unmatched corrections inserted as rows."""
    return corrected(_base(spark, data_dir), _corrections(spark, data_dir), m.UPSERT)


CORRECTIONS_UPSERT_MERGE_SQL = CORRECTIONS_UPDATE_MERGE_SQL + f"""
UNION ALL
SELECT NULL, c.state, c.rank, c.make_model, c.model_year, c.report_year, {lenient_int_sql('c.thefts')}
FROM theft_corrections c WHERE NOT EXISTS (SELECT 1 FROM theft_reports b WHERE {_MATCH})"""


def latest_upsert(base: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert of each key's latest non-NULL value per column, one row per base row or key."""
    latest = m.latest_per_key(corrections, REPORT_KEY, VALUES)
    return corrected(base, latest, m.UPSERT)


def corrections_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert where each report key takes its latest submitted value per column."""
    return latest_upsert(_base(spark, data_dir), _corrections(spark, data_dir))


def latest_sql(report_filter: str = "TRUE", correction_filter: str = "TRUE") -> str:
    return f"""
WITH c AS (
  SELECT state, make_model, model_year, report_year,
         arg_max(rank, (submitted_at, correction_id)) FILTER (WHERE rank IS NOT NULL) AS rank,
         arg_max(thefts, (submitted_at, correction_id)) FILTER (WHERE thefts IS NOT NULL) AS thefts
  FROM theft_corrections WHERE {correction_filter} GROUP BY ALL
), b AS (SELECT * FROM theft_reports WHERE {report_filter})
SELECT b.report_id, b.state, coalesce(c.rank, b.rank) AS rank, b.make_model, b.model_year, b.report_year,
       {lenient_int_sql('coalesce(c.thefts, b.thefts)')} AS thefts
FROM b LEFT JOIN c ON {_MATCH}
UNION ALL
SELECT NULL, c.state, c.rank, c.make_model, c.model_year, c.report_year, {lenient_int_sql('c.thefts')}
FROM c WHERE NOT EXISTS (SELECT 1 FROM b WHERE {_MATCH})"""


CORRECTIONS_LATEST_UPSERT_SQL = latest_sql()

DEFAULT_AS_OF = datetime(2015, 1, 1, tzinfo=timezone.utc)


def corrections_as_of(spark: SparkSession, data_dir: str,
                      as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The corrected table as it stood at ``as_of``: rows loaded and corrections submitted by then."""
    ts = F.lit(as_of).cast("timestamp")
    base = read_table(spark, data_dir, "theft_reports", CORRECTED + ["loaded_at"]).where(
        F.col("loaded_at") <= ts).drop("loaded_at")
    corrections = _corrections(spark, data_dir).where(F.col("submitted_at") <= ts)
    return latest_upsert(base, corrections)


CORRECTIONS_AS_OF_SQL = latest_sql(
    "loaded_at <= TIMESTAMPTZ '2015-01-01 00:00:00+00'",
    "submitted_at <= TIMESTAMPTZ '2015-01-01 00:00:00+00'")


def correction_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each correction with the report rows it matches and its outcome."""
    return m.audit(_base(spark, data_dir), _corrections(spark, data_dir), REPORT_KEY, VALUES)


CORRECTION_AUDIT_LOG_SQL = f"""
SELECT c.correction_id, count(b.report_id) AS matched_rows,
       CASE WHEN count(b.report_id) = 0 THEN 'inserted'
            WHEN bool_and((c.rank IS NULL OR c.rank IS NOT DISTINCT FROM b.rank)
                      AND (c.thefts IS NULL OR c.thefts IS NOT DISTINCT FROM b.thefts)) THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM theft_corrections c LEFT JOIN theft_reports b ON {_MATCH}
GROUP BY c.correction_id"""


def merge_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrections and matched report rows per merge outcome, all three outcomes listed."""
    return m.outcome_summary(correction_audit_log(spark, data_dir))


MERGE_SUMMARY_SQL = f"""
WITH a AS ({CORRECTION_AUDIT_LOG_SQL}),
o AS (SELECT * FROM (VALUES ('updated'), ('unchanged'), ('inserted')) t(outcome))
SELECT o.outcome, count(a.correction_id) AS corrections, CAST(coalesce(sum(a.matched_rows), 0) AS BIGINT) AS report_rows
FROM o LEFT JOIN a ON a.outcome = o.outcome GROUP BY o.outcome"""


def correction_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report keys with two or more corrections, their time span and distinct counts."""
    c = _corrections(spark, data_dir)
    return (c.groupBy(*REPORT_KEY)
            .agg(F.count(F.lit(1)).alias("corrections"),
                 F.min("submitted_at").alias("first_submitted_at"),
                 F.max("submitted_at").alias("last_submitted_at"),
                 F.count_distinct("thefts").alias("distinct_thefts"))
            .where(F.col("corrections") >= 2))


CORRECTION_KEY_CONFLICTS_SQL = """
SELECT state, make_model, model_year, report_year, count(*) AS corrections,
       min(submitted_at) AS first_submitted_at, max(submitted_at) AS last_submitted_at,
       count(DISTINCT thefts) AS distinct_thefts
FROM theft_corrections GROUP BY ALL HAVING count(*) >= 2"""


def correction_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrections overtaken by a later-submitted one that arrived earlier."""
    return m.overtaken(_corrections(spark, data_dir), REPORT_KEY)


CORRECTION_LATE_ARRIVALS_SQL = f"""
SELECT c.correction_id, c.submitted_at, min(o.correction_id) AS overtaken_by
FROM theft_corrections c JOIN theft_corrections o
  ON {_MATCH.replace('b.', 'o.')} AND o.correction_id < c.correction_id AND o.submitted_at > c.submitted_at
GROUP BY c.correction_id, c.submitted_at"""


def typed_corrections(corrections: DataFrame) -> DataFrame:
    """Corrections with thefts as an integer and a flag for unreadable counts."""
    return corrections.select(
        "correction_id", "state", "rank", "make_model", "model_year", "report_year",
        lenient_int("thefts").alias("thefts"),
        (F.col("thefts").isNotNull() & lenient_int("thefts").isNull()).alias("thefts_malformed"),
        "submitted_at")


def corrections_typed_load(spark: SparkSession, data_dir: str,
                           output_dir: str | None = None) -> DataFrame:
    """Load corrections into a typed table, reporting how many counts are unreadable.

    Writes ``corrections/`` (the typed table) and ``malformed_counts/`` under ``output_dir``
    (a new run folder by default) and returns the typed table as written.
    """
    out = output_dir or new_run_dir(spark, "corrections_typed_load")
    typed = typed_corrections(_corrections(spark, data_dir))
    typed.write.mode("overwrite").parquet(f"{out}/corrections")
    table = spark.read.parquet(f"{out}/corrections")
    table.agg(F.count_if("thefts_malformed").alias("malformed")).write.mode("overwrite").parquet(
        f"{out}/malformed_counts")
    return table


CORRECTIONS_TYPED_LOAD_SQL = f"""
SELECT correction_id, state, rank, make_model, model_year, report_year, {THEFTS_INT} AS thefts,
       (thefts IS NOT NULL AND {THEFTS_INT} IS NULL) AS thefts_malformed, submitted_at
FROM theft_corrections"""


KEY_TEXTS = ["state", "make_model"]


def near_matches(reports: DataFrame, corrections: DataFrame) -> DataFrame:
    """Corrections that match no report exactly, with the report keys that differ in spelling only."""
    return m.near_matches(reports, corrections, REPORT_KEY, KEY_TEXTS).select(
        "correction_id", F.col("state").alias("report_state"), F.col("make_model").alias("report_make_model"),
        "model_year", "report_year", F.col("rows").alias("report_rows"))


def correction_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrections that miss a report only by case, spacing or Unicode form, and the keys they mean."""
    return near_matches(_base(spark, data_dir), _corrections(spark, data_dir))


CORRECTION_NEAR_MATCHES_SQL = f"""
WITH lost AS (SELECT * FROM theft_corrections c
              WHERE NOT EXISTS (SELECT 1 FROM theft_reports b WHERE {_MATCH})),
keys AS (SELECT state, make_model, model_year, report_year, count(*) AS report_rows
         FROM theft_reports GROUP BY ALL)
SELECT c.correction_id, b.state AS report_state, b.make_model AS report_make_model, b.model_year, b.report_year,
       b.report_rows
FROM lost c JOIN keys b
  ON {folded_text_sql('b.state')} IS NOT DISTINCT FROM {folded_text_sql('c.state')}
 AND {folded_text_sql('b.make_model')} IS NOT DISTINCT FROM {folded_text_sql('c.make_model')}
 AND b.model_year IS NOT DISTINCT FROM c.model_year AND b.report_year IS NOT DISTINCT FROM c.report_year"""
