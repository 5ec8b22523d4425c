"""The corrected reports through time: their dated versions, and stored copies kept up to date."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from theftlens.functions import lenient_int, null_safe_match
from theftlens.operators import history
from theftlens.operators.candidates import split
from theftlens.plans.corrections import CORRECTED, VALUES
from theftlens.plans.sql_parts import lenient_int_sql
from theftlens.session import new_run_dir
from theftlens.sources import sinks
from theftlens.sources.tables import REPORT_KEY, read_table

HISTORY = [*CORRECTED, "valid_from", "valid_to"]


def corrected_report_history(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every version of every row of the corrected reports, with the span in which it holds.

    The table is written to ``history/`` under ``output_dir`` (a new run folder by default);
    ``at`` reads the state of any past moment from it.
    """
    reports = read_table(spark, data_dir, "theft_reports", [*CORRECTED, "loaded_at"])
    corrections = read_table(spark, data_dir, "theft_corrections")
    found = history.versions(reports, corrections, REPORT_KEY, VALUES, {"thefts": lenient_int})
    out = output_dir or new_run_dir(spark, "corrected_report_history")
    return sinks.stage(found.select(*HISTORY), f"{out}/history")


def at(versions: DataFrame, moment: datetime) -> DataFrame:
    """The corrected reports as they stood at ``moment``, copies counted once."""
    ts = F.lit(moment).cast("timestamp")
    return versions.filter((F.col("valid_from") <= ts) & (F.col("valid_to").isNull() | (F.col("valid_to") > ts))
                           ).select(*CORRECTED)


_SAME = " AND ".join(f"{{0}}.{k} IS NOT DISTINCT FROM {{1}}.{k}" for k in REPORT_KEY)
_AS_OF = """arg_max(c.{0}, (c.submitted_at, c.correction_id))
           FILTER (WHERE c.{0} IS NOT NULL AND c.submitted_at <= m.t)"""

CORRECTED_REPORT_HISTORY_SQL = f"""
WITH r AS (SELECT DISTINCT report_id, state, rank, make_model, model_year, report_year, thefts, loaded_at
           FROM theft_reports),
moments AS (
  SELECT DISTINCT r.*, greatest(r.loaded_at, coalesce(c.submitted_at, r.loaded_at)) AS t
  FROM r LEFT JOIN theft_corrections c ON {_SAME.format('r', 'c')}
  UNION SELECT r.*, loaded_at FROM r
  UNION SELECT DISTINCT NULL, state, NULL, make_model, model_year, report_year, NULL, NULL, submitted_at
  FROM theft_corrections c
  WHERE NOT EXISTS (SELECT 1 FROM r WHERE {_SAME.format('r', 'c')} AND r.loaded_at <= c.submitted_at)
), shown AS (
  SELECT m.report_id, m.state, m.make_model, m.model_year, m.report_year, m.t,
         coalesce({_AS_OF.format('rank')}, m.rank) AS rank,
         {lenient_int_sql(f"coalesce({_AS_OF.format('thefts')}, m.thefts)")} AS thefts
  FROM moments m LEFT JOIN theft_corrections c ON {_SAME.format('m', 'c')}
  GROUP BY m.report_id, m.state, m.make_model, m.model_year, m.report_year, m.t, m.rank, m.thefts
), changes AS (
  SELECT *, row_number() OVER w = 1 OR lag(rank) OVER w IS DISTINCT FROM rank
            OR lag(thefts) OVER w IS DISTINCT FROM thefts AS changed
  FROM shown WINDOW w AS (PARTITION BY report_id, state, make_model, model_year, report_year ORDER BY t)
), kept AS (
  SELECT *, lead(t) OVER (PARTITION BY report_id, state, make_model, model_year, report_year ORDER BY t) AS next_t
  FROM changes WHERE changed
)
SELECT k.report_id, k.state, k.rank, k.make_model, k.model_year, k.report_year, k.thefts, k.t AS valid_from,
       CASE WHEN k.report_id IS NULL
            THEN least(k.next_t, (SELECT min(r.loaded_at) FROM r WHERE {_SAME.format('r', 'k')}))
            ELSE k.next_t END AS valid_to
FROM kept k"""

COPY_FROM = datetime(2015, 4, 1, tzinfo=timezone.utc)
COPY_TO = datetime(9999, 1, 1, tzinfo=timezone.utc)
ROW = ["report_id", *REPORT_KEY]


def changes(versions: DataFrame, before: datetime, after: datetime) -> DataFrame:
    """The rows to insert, update and delete that turn the table at ``before`` into that at ``after``."""
    def holds(moment: datetime):
        ts = F.lit(moment).cast("timestamp")
        return (F.col("valid_from") <= ts) & (F.col("valid_to").isNull() | (F.col("valid_to") > ts))

    def held(moment: datetime):
        return F.max(F.when(holds(moment), F.struct(*VALUES)))

    # A report whose version holds at both moments hasn't changed, and has no other version then.
    same = F.col("report_id").isNotNull() & holds(before) & holds(after)
    both = versions.filter(~same & (holds(before) | holds(after))).groupBy(*ROW).agg(held(before).alias("old"), held(after).alias("new"))
    change = (F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update"))
    values = F.coalesce("new", "old")
    return (both.filter(~F.col("old").eqNullSafe(F.col("new")))
            .select(change.alias("change"), *[values[c].alias(c) if c in VALUES else F.col(c) for c in CORRECTED]))


def apply_changes(copy: DataFrame, found: DataFrame) -> DataFrame:
    """``copy`` with the changes applied; applying them again changes nothing."""
    touched, others = split(copy, found, ROW)
    kept = touched.join(found, null_safe_match(touched, found, ROW), "left_anti")
    return others.unionByName(kept).unionByName(found.filter("change <> 'delete'").select(*copy.columns))


def corrected_copy_sync_job(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                            before: datetime = COPY_FROM, after: datetime = COPY_TO) -> DataFrame:
    """Bring a copy of the corrected reports from ``before`` up to date by its changes alone.

    Writes the copy as it stood (``copy_before/``), the changes (``changes/``) and the copy after
    them (``copy/``) under ``output_dir`` (a new run folder by default); returns the changes.
    """
    if before > after:
        raise ValueError("the copy can't be newer than the moment it is brought to")
    out = output_dir or new_run_dir(spark, "corrected_copy_sync_job")
    versions = corrected_report_history(spark, data_dir, out)
    copy = sinks.stage(at(versions, before), f"{out}/copy_before")
    found = sinks.stage(changes(versions, before, after), f"{out}/changes")
    sinks.stage(apply_changes(copy, found), f"{out}/copy")
    return found


CORRECTED_COPY_SYNC_JOB_SQL = f"""
WITH h AS ({CORRECTED_REPORT_HISTORY_SQL}),
old AS (SELECT * FROM h WHERE valid_from <= TIMESTAMPTZ '2015-04-01 00:00:00+00'
        AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2015-04-01 00:00:00+00')),
new AS (SELECT * FROM h WHERE valid_to IS NULL)
SELECT CASE WHEN o.valid_from IS NULL THEN 'insert'
            WHEN n.valid_from IS NULL THEN 'delete' ELSE 'update' END AS change,
       coalesce(n.report_id, o.report_id) AS report_id, coalesce(n.state, o.state) AS state,
       CASE WHEN n.valid_from IS NULL THEN o.rank ELSE n.rank END AS rank,
       coalesce(n.make_model, o.make_model) AS make_model, coalesce(n.model_year, o.model_year) AS model_year,
       coalesce(n.report_year, o.report_year) AS report_year,
       CASE WHEN n.valid_from IS NULL THEN o.thefts ELSE n.thefts END AS thefts
FROM old o FULL JOIN new n ON o.report_id IS NOT DISTINCT FROM n.report_id AND {_SAME.format('o', 'n')}
WHERE o.valid_from IS NULL OR n.valid_from IS NULL OR o.rank IS DISTINCT FROM n.rank
   OR o.thefts IS DISTINCT FROM n.thefts"""
