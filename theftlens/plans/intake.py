"""Whole runs on what arrives: raw report files, and submitted corrections; and the lists made anew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from theftlens.functions import lenient_int
from theftlens.operators import merge as m
from theftlens.operators.rankings import top_k_per_group
from theftlens.plans import jobs
from theftlens.plans.corrections import (
    CORRECTED,
    CORRECTION_NEAR_MATCHES_SQL,
    CORRECTIONS_LATEST_UPSERT_SQL,
    VALUES,
    corrected,
    latest_sql,
    latest_upsert,
    near_matches,
)
from theftlens.plans.ingest import ingest
from theftlens.plans.sql_parts import THEFTS_INT
from theftlens.session import new_run_dir
from theftlens.sources import sinks
from theftlens.sources.tables import REPORT_KEY, read_table


def merge_files(reports: DataFrame, rows: DataFrame, stage_dir: str | None = None) -> DataFrame:
    """``reports`` with new report rows merged in by key.

    Of several new rows with one key, the last non-NULL rank and count by file name and line hold.
    They replace the stored ones of every row with the key; a key that is new adds one row.
    With ``stage_dir`` the new values of each key are stored there first, so they are found once.
    """
    latest = m.latest_per_key(rows.withColumn("thefts", F.col("thefts").cast("string")), REPORT_KEY, VALUES,
                              order=("file_name", "line_no"))
    if stage_dir:
        latest = sinks.stage(latest, stage_dir)
    return corrected(reports.withColumn("thefts", F.col("thefts").cast("string")), latest, m.UPSERT)


def report_files_merge_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse raw report files, merge their rows into the stored reports, and rank the result.

    Writes ``merged/`` (CSV with header), ``quarantine/`` (lines that don't fit, with the reason),
    ``reports/`` and ``file_summary/`` (see ``ingest``) and ``rankings/`` under ``output_dir``, a
    new run folder by default; earlier outputs there are replaced.  Returns the merged table.
    """
    out = output_dir or new_run_dir(spark, "report_files_merge_job")
    rows = ingest(read_table(spark, data_dir, "report_csv_lines"), out)
    reports = read_table(spark, data_dir, "theft_reports", CORRECTED)
    merged = sinks.stage(merge_files(reports, rows, f"{out}/_latest"), f"{out}/_merged")
    sinks.write_csv(merged, f"{out}/merged")
    jobs.rank_table(merged, read_table(spark, data_dir, "car_brands"), out)
    return merged


def faulty_corrections(reports: DataFrame, corrections: DataFrame) -> DataFrame:
    """``corrections`` with ``reason``: why a correction can't be trusted, NULL for a sound one.

    'missing_key' (a key column is NULL), 'bad_count' (a count that isn't a number) or 'near_match'
    (no report has its key, but one has it in another spelling), by the first that holds.
    """
    missing = F.lit(False)
    for k in REPORT_KEY:
        missing = missing | F.col(k).isNull()
    near = near_matches(reports, corrections).select(F.col("correction_id").alias("_near")).distinct()
    reason = (F.when(missing, "missing_key")
              .when(F.col("thefts").isNotNull() & lenient_int("thefts").isNull(), "bad_count")
              .when(F.col("_near").isNotNull(), "near_match"))
    return (corrections.join(near, F.col("correction_id") == F.col("_near"), "left")
            .select(*corrections.columns, reason.alias("reason")))


def correction_intake_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Set faulty corrections aside and upsert the sound ones; returns the corrected reports.

    Writes ``corrected/`` (CSV with header), ``faulty/`` (all columns and the reason) and
    ``reasons/`` (corrections per reason, NULL for sound ones) under ``output_dir``, a new run
    folder by default; earlier outputs there are replaced.
    """
    out = output_dir or new_run_dir(spark, "correction_intake_job")
    reports = read_table(spark, data_dir, "theft_reports", CORRECTED)
    checked = sinks.stage(faulty_corrections(reports, read_table(spark, data_dir, "theft_corrections")),
                          f"{out}/_checked")
    sinks.stage(checked.where("reason is not null"), f"{out}/faulty")
    sinks.stage(checked.groupBy("reason").agg(F.count(F.lit(1)).alias("corrections")), f"{out}/reasons")
    fixed = sinks.stage(latest_upsert(reports, checked.where("reason is null").drop("reason")), f"{out}/_corrected")
    sinks.write_csv(fixed, f"{out}/corrected")
    return fixed


CORRECTION_INTAKE_JOB_SQL = latest_sql(correction_filter=f"""
  state IS NOT NULL AND make_model IS NOT NULL AND model_year IS NOT NULL AND report_year IS NOT NULL
  AND (thefts IS NULL OR {THEFTS_INT} IS NOT NULL)
  AND correction_id NOT IN (SELECT correction_id FROM ({CORRECTION_NEAR_MATCHES_SQL}))""")

LIST_LENGTH = 10
# The column names of the files in which jurisdictions deliver their lists.
LIST_HEADER = {"state": "State", "rank": "Rank", "make_model": "Make_Model", "model_year": "Model_Year",
               "thefts": "Thefts"}


def top_lists(fixed: DataFrame, length: int = LIST_LENGTH) -> DataFrame:
    """Each jurisdiction's yearly list of the most stolen models, ranked by the counts given.

    Rows without a state, year, model or count are left out.  Ties for the last places go to the
    lower model name, then to the lower model year, NULL first; equal counts share a rank, and the
    next count has the next integer.
    """
    named = fixed.dropna(subset=["state", "report_year", "make_model", "thefts"])
    listed = top_k_per_group(named, ["state", "report_year"], length,
                             [F.desc("thefts"), F.asc("make_model"), F.asc_nulls_first("model_year")])
    rank = F.expr("dense_rank() over (partition by state, report_year order by thefts desc)")
    return listed.withColumn("rank", rank).select("report_year", *LIST_HEADER)


def corrected_top10_lists(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The yearly top-ten lists made anew from the corrected reports, in the form of the report files.

    Writes one CSV file per report year to ``lists/`` under ``output_dir`` (a new run folder by
    default), in place of the lists of an earlier run.
    """
    out = output_dir or new_run_dir(spark, "corrected_top10_lists")
    reports = read_table(spark, data_dir, "theft_reports", CORRECTED)
    # Copies of a report row are equal; inserted rows have distinct keys.  A list's rows are brought
    # together once, for the copies and the ranks.
    fixed = (latest_upsert(reports, read_table(spark, data_dir, "theft_corrections"))
             .repartition("state", "report_year").distinct())
    lists = sinks.stage(top_lists(fixed), f"{out}/_lists")
    sinks.write_lists(lists.withColumnsRenamed(LIST_HEADER), f"{out}/lists", "report_year", ["State", "Rank", "Make_Model"])
    return lists


CORRECTED_TOP10_LISTS_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM ({CORRECTIONS_LATEST_UPSERT_SQL})),
n AS (
  SELECT *, row_number() OVER (PARTITION BY state, report_year
                               ORDER BY thefts DESC, make_model, model_year NULLS FIRST) AS place
  FROM f WHERE state IS NOT NULL AND report_year IS NOT NULL AND make_model IS NOT NULL AND thefts IS NOT NULL
)
SELECT report_year, state,
       CAST(dense_rank() OVER (PARTITION BY state, report_year ORDER BY thefts DESC) AS INTEGER) AS rank,
       make_model, model_year, thefts
FROM n WHERE place <= 10"""
