"""Queries that attach a country of origin to reported models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from theftlens.functions import first_token
from theftlens.operators import origin
from theftlens.operators.keywords import keyword_counts, model_keyword_matches
from theftlens.operators.rankings import by_total_then_key, ranked, top_k_per_group, totals
from theftlens.plans.sql_parts import MODEL_ORIGIN_CTE, REPORTS_WITH_ORIGIN_CTE
from theftlens.sources.tables import read_table


def _brands(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "car_brands")


def model_origin_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct reported make-model with the country of its first-word brand."""
    reports = read_table(spark, data_dir, "theft_reports", ["make_model"])
    return origin.model_origin(reports, _brands(spark, data_dir))


MODEL_ORIGIN_ENRICHMENT_SQL = f"WITH {MODEL_ORIGIN_CTE} SELECT * FROM model_origin"


def reports_with_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report row with a make_model, thefts as integers, plus its country of origin."""
    reports = read_table(spark, data_dir, "theft_reports",
                         ["report_id", "state", "make_model", "model_year", "report_year", "thefts"])
    return origin.reports_with_origin(reports, _brands(spark, data_dir))


REPORTS_WITH_ORIGIN_SQL = f"WITH {REPORTS_WITH_ORIGIN_CTE} SELECT * FROM reports_with_origin"


def country_theft_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thefts and rows per country, numbered from the most thefts down."""
    per_country = totals(reports_with_origin(spark, data_dir), ["country_of_origin"],
                         rows="row_count")
    return ranked(per_country, by_total_then_key("total_thefts", "country_of_origin")).select(
        "position", "country_of_origin", "total_thefts", "row_count")


COUNTRY_THEFT_TOTALS_SQL = f"""WITH {REPORTS_WITH_ORIGIN_CTE}
SELECT CAST(row_number() OVER (ORDER BY total_thefts DESC NULLS LAST, country_of_origin) AS INTEGER) AS position,
       country_of_origin, total_thefts, row_count
FROM (SELECT country_of_origin, CAST(sum(thefts) AS BIGINT) AS total_thefts, count(*) AS row_count
      FROM reports_with_origin GROUP BY 1)"""


def country_model_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct make-models per country, numbered from the most down."""
    per_country = (reports_with_origin(spark, data_dir).groupBy("country_of_origin")
                   .agg(F.count_distinct("make_model").alias("distinct_models")))
    return ranked(per_country, by_total_then_key("distinct_models", "country_of_origin")).select(
        "position", "country_of_origin", "distinct_models")


COUNTRY_MODEL_VARIETY_SQL = f"""WITH {REPORTS_WITH_ORIGIN_CTE}
SELECT CAST(row_number() OVER (ORDER BY distinct_models DESC, country_of_origin) AS INTEGER) AS position,
       country_of_origin, distinct_models
FROM (SELECT country_of_origin, count(DISTINCT make_model) AS distinct_models
      FROM reports_with_origin GROUP BY 1)"""


def top_origin_country_by_thefts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country whose models account for the most thefts."""
    return (country_theft_totals(spark, data_dir).where(F.col("position") == 1)
            .select("country_of_origin", "total_thefts", "row_count"))


TOP_ORIGIN_COUNTRY_BY_THEFTS_SQL = (
    f"SELECT country_of_origin, total_thefts, row_count FROM ({COUNTRY_THEFT_TOTALS_SQL}) "
    "WHERE position = 1")


def top_origin_country_by_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country with the most distinct stolen make-models."""
    return (country_model_variety(spark, data_dir).where(F.col("position") == 1)
            .select("country_of_origin", "distinct_models"))


TOP_ORIGIN_COUNTRY_BY_MODELS_SQL = (
    f"SELECT country_of_origin, distinct_models FROM ({COUNTRY_MODEL_VARIETY_SQL}) "
    "WHERE position = 1")


def top_models_per_country(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most stolen make-models of each country of origin."""
    per_model = totals(reports_with_origin(spark, data_dir),
                       ["country_of_origin", "make_model"], rows=None)
    return top_k_per_group(per_model, ["country_of_origin"], k,
                           by_total_then_key("total_thefts", "make_model")).select(
        "country_of_origin", "position", "make_model", "total_thefts")


TOP_MODELS_PER_COUNTRY_SQL = f"""WITH {REPORTS_WITH_ORIGIN_CTE}
SELECT country_of_origin, position, make_model, total_thefts FROM (
  SELECT country_of_origin, make_model, total_thefts,
         CAST(row_number() OVER (PARTITION BY country_of_origin ORDER BY total_thefts DESC NULLS LAST, make_model) AS INTEGER) AS position
  FROM (SELECT country_of_origin, make_model, CAST(sum(thefts) AS BIGINT) AS total_thefts
        FROM reports_with_origin GROUP BY 1, 2)
) WHERE position <= 5"""


def country_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each jurisdiction's thefts split by country of origin, with the share of each."""
    per_pair = totals(reports_with_origin(spark, data_dir), ["state", "country_of_origin"],
                      total="country_thefts", rows=None)
    state_total = F.sum("country_thefts").over(Window.partitionBy("state")).cast("bigint")
    return (per_pair.withColumn("state_thefts", state_total)
            .withColumn("share", F.when(F.col("state_thefts") != 0,
                                        F.col("country_thefts") / F.col("state_thefts")))
            .select("state", "country_of_origin", "country_thefts", "state_thefts", "share"))


COUNTRY_SHARE_BY_STATE_SQL = f"""WITH {REPORTS_WITH_ORIGIN_CTE},
pairs AS (SELECT state, country_of_origin, CAST(sum(thefts) AS BIGINT) AS country_thefts
          FROM reports_with_origin GROUP BY 1, 2),
states AS (SELECT state, CAST(sum(thefts) AS BIGINT) AS state_thefts FROM reports_with_origin GROUP BY 1)
SELECT p.state, p.country_of_origin, p.country_thefts, s.state_thefts,
       CASE WHEN s.state_thefts <> 0 THEN p.country_thefts / s.state_thefts END AS share
FROM pairs p JOIN states s USING (state)"""


def yearly_theft_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thefts per report year and country, with the change from the year before."""
    per_year = totals(reports_with_origin(spark, data_dir),
                      ["report_year", "country_of_origin"], rows=None)
    previous = F.sum("total_thefts").over(
        Window.partitionBy("country_of_origin").orderBy("report_year").rangeBetween(-1, -1))
    return per_year.select("report_year", "country_of_origin", "total_thefts",
                           (F.col("total_thefts") - previous).cast("bigint").alias("change"))


YEARLY_THEFT_TREND_SQL = f"""WITH {REPORTS_WITH_ORIGIN_CTE},
y AS (SELECT report_year, country_of_origin, CAST(sum(thefts) AS BIGINT) AS total_thefts
      FROM reports_with_origin GROUP BY 1, 2)
SELECT a.report_year, a.country_of_origin, a.total_thefts, a.total_thefts - b.total_thefts AS change
FROM y a LEFT JOIN y b ON a.country_of_origin = b.country_of_origin AND b.report_year = a.report_year - 1"""


def unknown_origin_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models whose brand is not in the catalog, with their rows and thefts."""
    unknown = reports_with_origin(spark, data_dir).where(
        F.col("country_of_origin") == origin.UNKNOWN)
    return (totals(unknown, ["make_model"])
            .select("make_model", first_token("make_model").alias("brand_token"),
                    "report_rows", "total_thefts"))


UNKNOWN_ORIGIN_MODELS_SQL = f"""WITH {REPORTS_WITH_ORIGIN_CTE}
SELECT make_model, split_part(make_model, ' ', 1) AS brand_token, count(*) AS report_rows,
       CAST(sum(thefts) AS BIGINT) AS total_thefts
FROM reports_with_origin WHERE country_of_origin = 'Unknown' GROUP BY make_model"""


def longest_brand_match_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin of each distinct model by the longest catalog brand that starts its name."""
    models = (read_table(spark, data_dir, "theft_reports", ["make_model"])
              .where(F.col("make_model").isNotNull()).distinct())
    return origin.longest_brand_match(models, _brands(spark, data_dir))


LONGEST_BRAND_MATCH_ORIGIN_SQL = """
WITH models AS (SELECT DISTINCT make_model FROM theft_reports WHERE make_model IS NOT NULL),
fits AS (
  SELECT m.make_model, b.car_brand, b.country_of_origin,
         row_number() OVER (PARTITION BY m.make_model ORDER BY length(b.car_brand) DESC, b.brand_id) AS rn
  FROM models m JOIN car_brands b
    ON lower(m.make_model) = lower(b.car_brand) OR starts_with(lower(m.make_model), lower(b.car_brand) || ' ')
)
SELECT m.make_model, f.car_brand AS matched_brand, coalesce(f.country_of_origin, 'Unknown') AS country_of_origin
FROM models m LEFT JOIN fits f ON f.make_model = m.make_model AND f.rn = 1"""


def country_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog country: its keyword count and the report rows mentioning any keyword."""
    reports = read_table(spark, data_dir, "theft_reports", ["make_model"])
    return keyword_counts(reports, _brands(spark, data_dir))


COUNTRY_KEYWORD_COUNTS_SQL = """
WITH kw AS (SELECT DISTINCT country_of_origin, car_brand FROM car_brands),
countries AS (SELECT country_of_origin, count(*) AS keywords FROM kw GROUP BY 1),
hits AS (
  SELECT k.country_of_origin, count(DISTINCT r.rid) AS matched_rows
  FROM (SELECT row_number() OVER () AS rid, make_model FROM theft_reports) r
  JOIN kw k ON contains(lower(r.make_model), lower(k.car_brand))
  GROUP BY 1)
SELECT c.country_of_origin, c.keywords, coalesce(h.matched_rows, 0) AS matched_rows
FROM countries c LEFT JOIN hits h USING (country_of_origin)"""


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per country found by the origin join beside rows found by keyword search."""
    join_rows = (reports_with_origin(spark, data_dir).groupBy("country_of_origin")
                 .agg(F.count(F.lit(1)).alias("join_rows")))
    keyword_rows = country_keyword_counts(spark, data_dir).select(
        "country_of_origin", F.col("matched_rows").alias("keyword_rows"))
    return (join_rows.join(keyword_rows, "country_of_origin", "full")
            .select("country_of_origin", "join_rows", "keyword_rows",
                    (F.col("keyword_rows") - F.col("join_rows")).alias("difference")))


RECONCILE_COUNTS_SQL = f"""WITH {REPORTS_WITH_ORIGIN_CTE},
j AS (SELECT country_of_origin, count(*) AS join_rows FROM reports_with_origin GROUP BY 1),
k AS (SELECT country_of_origin, matched_rows AS keyword_rows FROM ({COUNTRY_KEYWORD_COUNTS_SQL}))
SELECT coalesce(j.country_of_origin, k.country_of_origin) AS country_of_origin, j.join_rows, k.keyword_rows,
       k.keyword_rows - j.join_rows AS difference
FROM j FULL OUTER JOIN k ON j.country_of_origin = k.country_of_origin"""


def keyword_join_mismatch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows that keyword search puts in a country other than their origin's."""
    brands = _brands(spark, data_dir)
    rows = (read_table(spark, data_dir, "theft_reports", ["report_id", "make_model"])
            .where(F.col("make_model").isNotNull()))
    with_country = origin.with_origin(rows, brands, out="join_country")
    matches = model_keyword_matches(rows, brands).withColumnRenamed("country_of_origin", "keyword_country")
    return (with_country.join(matches, "make_model")
            .select("report_id", "make_model", "join_country", "keyword_country")
            .where(F.col("keyword_country") != F.col("join_country")))


KEYWORD_JOIN_MISMATCH_ROWS_SQL = f"""WITH {REPORTS_WITH_ORIGIN_CTE},
kw AS (SELECT DISTINCT country_of_origin, car_brand FROM car_brands)
SELECT report_id, make_model, join_country, keyword_country FROM (
  SELECT DISTINCT r.rid, r.report_id, r.make_model, r.country_of_origin AS join_country,
         k.country_of_origin AS keyword_country
  FROM (SELECT row_number() OVER () AS rid, * FROM reports_with_origin) r
  JOIN kw k ON contains(lower(r.make_model), lower(k.car_brand))
) WHERE keyword_country <> join_country"""


def origin_guess_for_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """A proposed country, with method and confidence, for each model of unknown origin."""
    from theftlens.operators.guess import guess_origins
    brands = _brands(spark, data_dir)
    countries = sorted(r[0] for r in brands.select("country_of_origin").distinct().collect())
    reports = read_table(spark, data_dir, "theft_reports", ["make_model", "state"])
    return guess_origins(reports, brands, countries)


def catalog_alias_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched brand tokens that a normalised or wildcard catalog match would resolve."""
    from theftlens.operators.guess import alias_candidates
    reports = read_table(spark, data_dir, "theft_reports", ["make_model"])
    return alias_candidates(reports, _brands(spark, data_dir))
