"""SQL fragments shared by the equivalent SQL of the queries (DuckDB dialect)."""


def lenient_int_sql(expr: str) -> str:
    """The lenient integer rule in SQL: trim, optional sign, digits, optional fraction."""
    return (f"TRY_CAST(regexp_extract({expr}, '^\\s*([+-]?[0-9]+)(\\.[0-9]*)?\\s*$', 1)"
            " AS INTEGER)")


def folded_text_sql(expr: str) -> str:
    """A name in SQL without differences of case, spacing and Unicode form."""
    trimmed = f"regexp_replace(nfc_normalize({expr}), '^\\s+|\\s+$', '', 'g')"
    return f"lower(regexp_replace({trimmed}, '\\s+', ' ', 'g'))"


THEFTS_INT = lenient_int_sql("thefts")

# One row per distinct non-null make_model with its country of origin (first word,
# lower-cased, matched to the lowest brand_id of the folded catalog).
MODEL_ORIGIN_CTE = """
folded AS (
  SELECT lower(car_brand) AS brand_key, arg_min(country_of_origin, brand_id) AS country_of_origin
  FROM car_brands GROUP BY 1
), model_origin AS (
  SELECT m.make_model, coalesce(f.country_of_origin, 'Unknown') AS country_of_origin
  FROM (SELECT DISTINCT make_model FROM theft_reports WHERE make_model IS NOT NULL) m
  LEFT JOIN folded f ON lower(split_part(m.make_model, ' ', 1)) = f.brand_key
)"""

REPORTS_WITH_ORIGIN_CTE = MODEL_ORIGIN_CTE + f""", reports_with_origin AS (
  SELECT r.report_id, r.state, r.make_model, r.model_year, r.report_year,
         {lenient_int_sql('r.thefts')} AS thefts, o.country_of_origin
  FROM theft_reports r JOIN model_origin o ON r.make_model = o.make_model
)"""
