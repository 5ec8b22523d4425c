"""Queries over the theft reports alone: totals, rankings, profiles and checks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from theftlens.functions import (
    cast_failure_reason,
    key_label,
    lenient_int,
    model_key,
    null_safe_match,
)
from theftlens.operators.candidates import split
from theftlens.operators.rankings import by_total_then_key, top_k, top_k_per_group, totals
from theftlens.plans.sql_parts import THEFTS_INT, folded_text_sql
from theftlens.sources.tables import REPORT_KEY, read_table


def _reports(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "theft_reports", columns)


# --- totals and top lists ------------------------------------------------------------

def thefts_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total thefts and report rows per exact make_model (NULL is one group)."""
    rows = _reports(spark, data_dir, ["make_model", "thefts"]).select(
        "make_model", lenient_int("thefts").alias("thefts"))
    return totals(rows, ["make_model"])


THEFTS_BY_MODEL_SQL = f"""
SELECT make_model, CAST(sum({THEFTS_INT}) AS BIGINT) AS total_thefts, count(*) AS report_rows
FROM theft_reports GROUP BY make_model"""


def thefts_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total thefts and report rows per jurisdiction."""
    rows = _reports(spark, data_dir, ["state", "thefts"]).select(
        "state", lenient_int("thefts").alias("thefts"))
    return totals(rows, ["state"])


THEFTS_BY_STATE_SQL = f"""
SELECT state, CAST(sum({THEFTS_INT}) AS BIGINT) AS total_thefts, count(*) AS report_rows
FROM theft_reports GROUP BY state"""


def top_stolen_models(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k make-models with the most thefts; ties by name, a NULL model first."""
    ranked = top_k(thefts_by_model(spark, data_dir), k,
                   by_total_then_key("total_thefts", "make_model", null_key_first=True))
    return ranked.select("position", "make_model", "total_thefts")


TOP_STOLEN_MODELS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_thefts DESC NULLS LAST, make_model ASC NULLS FIRST) AS INTEGER) AS position,
       make_model, total_thefts
FROM ({THEFTS_BY_MODEL_SQL}) t
ORDER BY total_thefts DESC NULLS LAST, make_model ASC NULLS FIRST LIMIT 5"""


def top_stolen_states(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k jurisdictions with the most thefts; ties by name."""
    ranked = top_k(thefts_by_state(spark, data_dir), k,
                   by_total_then_key("total_thefts", "state"))
    return ranked.select("position", "state", "total_thefts")


TOP_STOLEN_STATES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_thefts DESC NULLS LAST, state ASC) AS INTEGER) AS position,
       state, total_thefts
FROM ({THEFTS_BY_STATE_SQL}) t
ORDER BY total_thefts DESC NULLS LAST, state ASC LIMIT 5"""


def top_models_per_state(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k most stolen make-models of each jurisdiction over all years."""
    rows = (_reports(spark, data_dir, ["state", "make_model", "thefts"])
            .where(F.col("make_model").isNotNull())
            .select("state", "make_model", lenient_int("thefts").alias("thefts")))
    per_model = totals(rows, ["state", "make_model"], rows=None)
    return top_k_per_group(per_model, ["state"], k,
                           by_total_then_key("total_thefts", "make_model")).select(
        "state", "position", "make_model", "total_thefts")


TOP_MODELS_PER_STATE_SQL = f"""
SELECT state, position, make_model, total_thefts FROM (
  SELECT state, make_model, total_thefts,
         CAST(row_number() OVER (PARTITION BY state ORDER BY total_thefts DESC NULLS LAST, make_model) AS INTEGER) AS position
  FROM (SELECT state, make_model, CAST(sum({THEFTS_INT}) AS BIGINT) AS total_thefts
        FROM theft_reports WHERE make_model IS NOT NULL GROUP BY 1, 2) a
) WHERE position <= 3"""


def distinct_make_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct make_model values, compared exactly; NULL once if present."""
    return _reports(spark, data_dir, ["make_model"]).distinct()


DISTINCT_MAKE_MODELS_SQL = "SELECT DISTINCT make_model FROM theft_reports"


def vehicle_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thefts and rows by vehicle age (report year minus model year)."""
    rows = (_reports(spark, data_dir, ["model_year", "report_year", "thefts"])
            .where(F.col("model_year").isNotNull())
            .select((F.col("report_year") - F.col("model_year")).cast("int").alias("age"),
                    lenient_int("thefts").alias("thefts")))
    return totals(rows, ["age"]).select("age", "report_rows", "total_thefts")


VEHICLE_AGE_PROFILE_SQL = f"""
SELECT CAST(report_year - model_year AS INTEGER) AS age, count(*) AS report_rows,
       CAST(sum({THEFTS_INT}) AS BIGINT) AS total_thefts
FROM theft_reports WHERE model_year IS NOT NULL GROUP BY 1"""


def late_report_rows(spark: SparkSession, data_dir: str, days: int = 120) -> DataFrame:
    """Per source file: rows, rows loaded after Jan 1 of the next year plus ``days``, last load."""
    r = _reports(spark, data_dir, ["source_file", "report_year", "loaded_at"])
    # In microseconds, so that a day has 24 hours in every session time zone.
    deadline = F.unix_micros(F.expr("make_timestamp(report_year + 1, 1, 1, 0, 0, 0, 'UTC')")) \
        + F.lit(int(days) * 86_400_000_000)
    return r.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.count_if(F.unix_micros("loaded_at") > deadline).alias("late_rows"),
        F.max("loaded_at").alias("last_loaded_at"))


LATE_REPORT_ROWS_SQL = """
SELECT source_file, count(*) AS report_rows,
       count(*) FILTER (WHERE epoch_us(loaded_at) >
           epoch_us(make_timestamp(report_year + 1, 1, 1, 0, 0, 0)) + CAST(120 AS BIGINT) * 86400000000) AS late_rows,
       max(loaded_at) AS last_loaded_at
FROM theft_reports GROUP BY source_file"""


def normalized_model_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per model name after folding case, spacing and Unicode form.

    Rows are first combined per raw name (map-side), so the Unicode normalisation runs
    once per distinct name rather than once per row.
    """
    per_raw = (_reports(spark, data_dir, ["make_model", "thefts"])
               .where(F.col("make_model").isNotNull())
               .select("make_model", lenient_int("thefts").alias("thefts"))
               .groupBy("make_model")
               .agg(F.count(F.lit(1)).alias("rows"), F.sum("thefts").alias("thefts")))
    return (per_raw.withColumn("model_key", model_key("make_model"))
            .groupBy("model_key")
            .agg(F.count(F.lit(1)).alias("variants"),
                 F.sum("rows").cast("bigint").alias("report_rows"),
                 F.sum("thefts").cast("bigint").alias("total_thefts")))


NORMALIZED_MODEL_TOTALS_SQL = f"""
SELECT {folded_text_sql('make_model')} AS model_key,
       count(DISTINCT make_model) AS variants, count(*) AS report_rows,
       CAST(sum({THEFTS_INT}) AS BIGINT) AS total_thefts
FROM theft_reports WHERE make_model IS NOT NULL GROUP BY 1"""


# --- the lenient cast --------------------------------------------------------------------

def thefts_lenient_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each distinct theft-count text reads as an integer, with its row count."""
    per_text = (_reports(spark, data_dir, ["thefts"]).groupBy("thefts")
                .agg(F.count(F.lit(1)).alias("report_rows")))
    return per_text.select(F.col("thefts").alias("thefts_text"),
                           lenient_int("thefts").alias("thefts_int"), "report_rows")


THEFTS_LENIENT_CAST_SQL = f"""
SELECT thefts AS thefts_text, {THEFTS_INT} AS thefts_int, count(*) AS report_rows
FROM theft_reports GROUP BY thefts"""


def thefts_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose theft count is present but unreadable, with the reason."""
    r = _reports(spark, data_dir, ["report_id", "thefts"])
    return (r.select("report_id", "thefts", cast_failure_reason("thefts").alias("reason"))
            .where(F.col("reason").isNotNull()))


THEFTS_CAST_FAILURES_SQL = f"""
SELECT report_id, thefts,
       CASE WHEN regexp_replace(thefts, '^\\s+|\\s+$', '', 'g') = '' THEN 'empty'
            WHEN regexp_matches(thefts, '^\\s*([+-]?[0-9]+)(\\.[0-9]*)?\\s*$') THEN 'out_of_range'
            ELSE 'not_a_number' END AS reason
FROM theft_reports WHERE thefts IS NOT NULL AND {THEFTS_INT} IS NULL"""


# --- selections ---------------------------------------------------------------------------

REPORT_VIEW = ["report_id", "state", "rank", "make_model", "model_year", "report_year", "thefts"]


def reports_for_state(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Report rows of one jurisdiction, exact name; by default the state of the lowest report_id."""
    r = _reports(spark, data_dir, REPORT_VIEW)
    if state is not None:
        return r.where(F.col("state") == F.lit(state))
    first = r.agg(F.min_by("state", "report_id").alias("state"))
    return r.join(F.broadcast(first), "state").select(*REPORT_VIEW)


REPORTS_FOR_STATE_SQL = """
SELECT report_id, state, rank, make_model, model_year, report_year, thefts
FROM theft_reports WHERE state = (SELECT arg_min(state, report_id) FROM theft_reports)"""

DEFAULT_KEYWORDS = ("Grey Harrow", "kestrel", "Ember & Ash", "50%")


def contains_any(column: str, keywords: Sequence[str]):
    """Lower-cased ``column`` contains any lower-cased keyword as a literal substring."""
    if not keywords:
        return F.lit(False)
    text = F.lower(F.col(column))
    return reduce(lambda a, b: a | b, [text.contains(F.lower(F.lit(k))) for k in keywords])


def reports_matching_keywords(spark: SparkSession, data_dir: str,
                              keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Rows whose model mentions any keyword, ignoring case; each row at most once."""
    r = _reports(spark, data_dir, ["report_id", "state", "make_model", "report_year"])
    return r.where(F.coalesce(contains_any("make_model", keywords), F.lit(False)))


REPORTS_MATCHING_KEYWORDS_SQL = """
SELECT report_id, state, make_model, report_year FROM theft_reports
WHERE contains(lower(make_model), lower('Grey Harrow')) OR contains(lower(make_model), lower('kestrel'))
   OR contains(lower(make_model), lower('Ember & Ash')) OR contains(lower(make_model), lower('50%'))"""


def report_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reports without re-delivered rows.

    Copies are identical.  Only reports whose id may come again are compared; the others stay
    where they are.
    """
    reports = _reports(spark, data_dir)
    repeated = reports.groupBy("report_id").count().filter("count > 1")
    copies, single = split(reports, repeated, ["report_id"])
    return single.unionByName(copies.distinct())


REPORT_DEDUP_SQL = "SELECT DISTINCT * FROM theft_reports"


# --- key checks ---------------------------------------------------------------------------

def report_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural keys held by more than one row, with re-delivery and conflict counts.

    Repeated keys are found with one plain count per key; only their rows go on to the
    distinct counts, so the full table is never expanded once per distinct aggregate.
    """
    r = _reports(spark, data_dir, REPORT_KEY + ["report_id", "thefts"])
    repeated = (r.groupBy(*REPORT_KEY).agg(F.count(F.lit(1)).alias("row_count"))
                .where(F.col("row_count") > 1))
    rows = r.join(repeated, null_safe_match(r, repeated, REPORT_KEY), "left_semi")
    return (rows.groupBy(*REPORT_KEY)
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("report_id").alias("distinct_report_ids"),
                 F.count_distinct("thefts").alias("distinct_thefts")))


REPORT_KEY_VIOLATIONS_SQL = """
SELECT state, make_model, model_year, report_year, count(*) AS row_count,
       count(DISTINCT report_id) AS distinct_report_ids, count(DISTINCT thefts) AS distinct_thefts
FROM theft_reports GROUP BY ALL HAVING count(*) > 1"""


def composite_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined key labels shared by several distinct natural keys."""
    keys = _reports(spark, data_dir, REPORT_KEY).distinct()
    return (keys.groupBy(key_label(REPORT_KEY).alias("key_label"))
            .agg(F.count(F.lit(1)).alias("distinct_keys"))
            .where(F.col("distinct_keys") > 1))


COMPOSITE_KEY_COLLISIONS_SQL = """
SELECT concat_ws('_', state, make_model, CAST(model_year AS VARCHAR), CAST(report_year AS VARCHAR)) AS key_label,
       count(*) AS distinct_keys
FROM (SELECT DISTINCT state, make_model, model_year, report_year FROM theft_reports)
GROUP BY 1 HAVING count(*) > 1"""


# --- rank recomputation --------------------------------------------------------------------

def state_rank_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of thefts (highest first) within each jurisdiction's yearly list.

    The rank is computed over the distinct (state, year, count) levels, then joined back,
    so a very large jurisdiction never has to be sorted row by row in one task.
    """
    rows = _reports(spark, data_dir, ["report_id", "state", "report_year", "make_model",
                                      "thefts", "rank"]).select(
        "report_id", "state", "report_year", "make_model",
        lenient_int("thefts").alias("thefts"), F.col("rank").alias("stored_rank"))
    levels = (rows.where(F.col("thefts").isNotNull())
              .select("state", "report_year", "thefts").distinct())
    levels = levels.withColumn("new_rank", F.dense_rank().over(
        Window.partitionBy("state", "report_year").orderBy(F.desc("thefts"))).cast("int"))
    return (rows.join(levels, ["state", "report_year", "thefts"], "left")
            .select("report_id", "state", "report_year", "make_model", "thefts",
                    "stored_rank", "new_rank"))


STATE_RANK_RECOMPUTE_SQL = f"""
WITH r AS (SELECT report_id, state, report_year, make_model, {THEFTS_INT} AS thefts, rank AS stored_rank FROM theft_reports)
SELECT report_id, state, report_year, make_model, thefts, stored_rank,
       CASE WHEN thefts IS NULL THEN NULL ELSE CAST(dense_rank() OVER (PARTITION BY state, report_year, thefts IS NULL ORDER BY thefts DESC) AS INTEGER) END AS new_rank
FROM r"""


def rank_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose printed rank is missing or differs from the recomputed one."""
    ranks = state_rank_recompute(spark, data_dir)
    return (ranks.where(F.col("new_rank").isNotNull()
                        & ~F.col("stored_rank").eqNullSafe(F.col("new_rank")))
            .select("report_id", "state", "report_year", "stored_rank", "new_rank"))


RANK_CONSISTENCY_CHECK_SQL = f"""
SELECT report_id, state, report_year, stored_rank, new_rank FROM ({STATE_RANK_RECOMPUTE_SQL})
WHERE new_rank IS NOT NULL AND stored_rank IS DISTINCT FROM new_rank"""


# --- profile -----------------------------------------------------------------------------

def profile(df: DataFrame) -> DataFrame:
    """Per column: non-null and null counts, exact distinct values, text length range.

    Each column is read and grouped by its own values, so no row is repeated for each column.
    """
    parts = []
    for field in df.schema.fields:
        values = df.groupBy(F.col(f"`{field.name}`").alias("value")).agg(F.count(F.lit(1)).alias("n"))
        length = F.length("value") if field.dataType.typeName() == "string" else F.lit(None).cast("int")
        parts.append(values.agg(
            F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("non_null"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
            F.count("value").alias("distinct_values"), F.min(length).alias("min_length"), F.max(length).alias("max_length"),
        ).select(F.lit(field.name).alias("column_name"), "*"))
    return reduce(DataFrame.unionAll, parts)


def report_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every column of the theft reports."""
    return profile(_reports(spark, data_dir))


def _profile_sql(table: str, columns: Sequence[str], strings: set[str]) -> str:
    parts = []
    for c in columns:
        length = (f"CAST(min(length({c})) AS INTEGER) AS min_length, "
                  f"CAST(max(length({c})) AS INTEGER) AS max_length"
                  if c in strings else
                  "CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length")
        parts.append(f"SELECT '{c}' AS column_name, count({c}) AS non_null, "
                     f"count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_values, "
                     f"{length} FROM {table}")
    return "\nUNION ALL ".join(parts)


REPORT_PROFILE_SQL = _profile_sql(
    "theft_reports",
    ["report_id", "state", "rank", "make_model", "model_year", "thefts", "report_year",
     "source_file", "loaded_at"],
    {"state", "make_model", "thefts", "source_file"})


def report_list_coverage(spark: SparkSession, data_dir: str, list_size: int = 10) -> DataFrame:
    """Per jurisdiction and report year: how full its top list is.

    ``listed_rows``: rows, repeats included; ``distinct_models``: distinct non-null
    make_models; ``max_rank``: highest printed rank; ``complete``: exactly ``list_size``
    distinct models.  Short or over-long lists point at lost or doubled report files.
    """
    r = _reports(spark, data_dir, ["state", "report_year", "make_model", "rank"])
    return (r.groupBy("state", "report_year")
            .agg(F.count(F.lit(1)).alias("listed_rows"),
                 F.count_distinct("make_model").alias("distinct_models"),
                 F.max("rank").alias("max_rank"))
            .withColumn("complete", F.col("distinct_models") == F.lit(list_size)))


REPORT_LIST_COVERAGE_SQL = """
SELECT state, report_year, count(*) AS listed_rows, count(DISTINCT make_model) AS distinct_models,
       max(rank) AS max_rank, count(DISTINCT make_model) = 10 AS complete
FROM theft_reports GROUP BY state, report_year"""


def missing_report_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per jurisdiction, the years between its first and last report year with no rows.

    The set of years a jurisdiction reported is bounded by the span of report years, so
    it is gathered per jurisdiction and compared with the full range.
    """
    years = (_reports(spark, data_dir, ["state", "report_year"])
             .groupBy("state")
             .agg(F.collect_set("report_year").alias("_seen"),
                  F.min("report_year").alias("first_year"),
                  F.max("report_year").alias("last_year")))
    gaps = F.array_except(F.sequence("first_year", "last_year"), F.col("_seen"))
    return years.select("state", "first_year", "last_year",
                        F.explode(gaps).alias("missing_year"))


MISSING_REPORT_YEARS_SQL = """
WITH s AS (SELECT state, min(report_year) AS first_year, max(report_year) AS last_year
           FROM theft_reports GROUP BY state),
y AS (SELECT state, first_year, last_year, unnest(range(first_year, last_year + 1)) AS missing_year FROM s)
SELECT state, first_year, last_year, missing_year FROM y
WHERE NOT EXISTS (SELECT 1 FROM theft_reports r WHERE r.state = y.state AND r.report_year = y.missing_year)"""


def model_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each model's recomputed rank in a jurisdiction from one year to the next.

    Uses the best (lowest) recomputed rank of the model in each yearly list; one row per
    jurisdiction, model and year whose previous year also lists the model.  ``movement``
    is positive when the model climbed.
    """
    ranks = (state_rank_recompute(spark, data_dir)
             .where(F.col("new_rank").isNotNull() & F.col("make_model").isNotNull())
             .groupBy("state", "make_model", "report_year")
             .agg(F.min("new_rank").alias("rank")))
    previous = F.min("rank").over(
        Window.partitionBy("state", "make_model").orderBy("report_year").rangeBetween(-1, -1))
    return (ranks.select("state", "make_model", "report_year", "rank",
                         previous.alias("previous_rank"))
            .where(F.col("previous_rank").isNotNull())
            .withColumn("movement", (F.col("previous_rank") - F.col("rank")).cast("int")))


MODEL_RANK_MOVEMENT_SQL = f"""
WITH r AS ({STATE_RANK_RECOMPUTE_SQL}),
m AS (SELECT state, make_model, report_year, min(new_rank) AS rank FROM r
      WHERE new_rank IS NOT NULL AND make_model IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.state, a.make_model, a.report_year, a.rank, b.rank AS previous_rank,
       CAST(b.rank - a.rank AS INTEGER) AS movement
FROM m a JOIN m b ON a.state = b.state AND a.make_model = b.make_model AND b.report_year = a.report_year - 1"""


def report_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per jurisdiction and report year: days from the year's end to its first and last loaded row.

    The year ends at midnight UTC in every session; a row loaded before has a negative lag.
    """
    loaded = (_reports(spark, data_dir, ["state", "report_year", "loaded_at"])
              .groupBy("state", "report_year")
              .agg(F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at")))
    end = F.unix_date(F.make_date(F.col("report_year") + 1, F.lit(1), F.lit(1)))
    return loaded.select("*", *[(F.unix_micros(f"{x}_loaded_at") / 86_400_000_000 - end).alias(f"{x}_lag_days")
                                for x in ("first", "last")])


REPORT_DELIVERY_LAG_SQL = """
SELECT state, report_year, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       epoch_us(min(loaded_at)) / 86400000000 - epoch_us(make_timestamp(report_year + 1, 1, 1, 0, 0, 0)) / 86400000000 AS first_lag_days,
       epoch_us(max(loaded_at)) / 86400000000 - epoch_us(make_timestamp(report_year + 1, 1, 1, 0, 0, 0)) / 86400000000 AS last_lag_days
FROM theft_reports GROUP BY state, report_year"""
