"""Brand catalog queries: listing, searches, paging, load checks and quality flags.

Searches compare whole names after lower-casing both sides; nothing is trimmed and
accents are not folded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from theftlens.functions import fold, trim_ws
from theftlens.session import new_run_dir
from theftlens.sources.tables import read_table

CATALOG = ["brand_id", "car_brand", "country_of_origin"]


def _brands(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "car_brands")


def brand_catalog_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole catalog, values unchanged."""
    return _brands(spark, data_dir)


BRAND_CATALOG_LISTING_SQL = "SELECT brand_id, car_brand, country_of_origin FROM car_brands"


def search(catalog: DataFrame, column: str, value: str) -> DataFrame:
    """Catalog rows whose ``column`` equals ``value`` when both are lower-cased."""
    return catalog.where(fold(column) == F.lower(F.lit(value)))


def brand_origin_search(spark: SparkSession, data_dir: str, brand: str = "kestrel") -> DataFrame:
    """Every catalog row of a brand name, ignoring case; repeats and conflicts included."""
    return search(_brands(spark, data_dir), "car_brand", brand)


BRAND_ORIGIN_SEARCH_SQL = (
    "SELECT brand_id, car_brand, country_of_origin FROM car_brands "
    "WHERE lower(car_brand) = lower('kestrel')")


def search_all(catalog: DataFrame, column: str, names: DataFrame, name: str) -> DataFrame:
    """Catalog rows whose ``column`` equals at least one ``name`` of a table, ignoring case.

    The names are reduced to distinct ones first, so a name asked for very often costs no more.
    """
    wanted = names.select(fold(name).alias("_name")).distinct()
    return catalog.join(wanted, fold(column) == F.col("_name"), "left_semi")


def brand_list_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog rows of every brand that the catalog service was ever asked for."""
    asked = read_table(spark, data_dir, "brand_lookups", ["brand_query"])
    return search_all(_brands(spark, data_dir), "car_brand", asked, "brand_query")


BRAND_LIST_SEARCH_SQL = """
SELECT brand_id, car_brand, country_of_origin FROM car_brands
WHERE lower(car_brand) IN (SELECT lower(brand_query) FROM brand_lookups)"""


def country_brand_search(spark: SparkSession, data_dir: str, country: str = "arvenia") -> DataFrame:
    """The catalog brands of one country, ignoring case."""
    return search(_brands(spark, data_dir), "country_of_origin", country)


COUNTRY_BRAND_SEARCH_SQL = (
    "SELECT brand_id, car_brand, country_of_origin FROM car_brands "
    "WHERE lower(country_of_origin) = lower('arvenia')")


def page(df: DataFrame, order: list, size: int, number: int) -> DataFrame:
    """Rows ``number*size+1`` to ``number*size+size`` of ``df`` in ``order``, with position.

    The limit sits next to the sort, so only ``(number+1)*size`` rows per partition are
    kept; for pages far into a large table, filter on the sort key instead.
    """
    if size < 1 or number < 0:
        raise ValueError("page size must be at least 1 and page number at least 0")
    start = number * size
    window = df.orderBy(*order).offset(start).limit(size)
    return window.withColumn(
        "position", (F.row_number().over(Window.orderBy(*order)) + F.lit(start)).cast("int"))


def country_brand_page(spark: SparkSession, data_dir: str, country: str = "Arvenia",
                       size: int = 2, number: int = 0) -> DataFrame:
    """One page of a country's brands, by name then id, counting pages from 0."""
    found = search(_brands(spark, data_dir), "country_of_origin", country)
    return page(found, [F.col("car_brand"), F.col("brand_id")], size, number).select(
        "position", *CATALOG)


COUNTRY_BRAND_PAGE_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY car_brand, brand_id) AS INTEGER) AS position, brand_id, car_brand, country_of_origin
  FROM car_brands WHERE lower(country_of_origin) = lower('Arvenia')
) WHERE position BETWEEN 1 AND 2"""


def flag_catalog(brands: DataFrame) -> DataFrame:
    """Catalog rows with ``brand_key``, ``is_first`` and ``conflicting`` flags.

    ``brand_key`` is the lower-cased name; the lowest ``brand_id`` of a key is first;
    a key is conflicting when its rows name more than one country.
    """
    key = Window.partitionBy("brand_key")
    return (brands.withColumn("brand_key", fold("car_brand"))
            .withColumn("is_first", F.col("brand_id") == F.min("brand_id").over(key))
            .withColumn("conflicting",
                        F.size(F.collect_set("country_of_origin").over(key)) > 1))


def brand_catalog_load(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the catalog: fail on a missing brand or country, report repeated names, flag rows.

    Names listed more than once, with their rows, are written to ``repeated_names/`` under
    ``output_dir`` (a new run folder by default).
    """
    brands = _brands(spark, data_dir)
    nulls = brands.agg(F.count_if(F.col("car_brand").isNull()).alias("b"),
                       F.count_if(F.col("country_of_origin").isNull()).alias("c")).first()
    if nulls.b or nulls.c:
        raise ValueError(f"catalog rows without a brand: {nulls.b}, without a country: {nulls.c}")
    flagged = flag_catalog(brands)
    repeated = (flagged.groupBy("brand_key").agg(F.count(F.lit(1)).alias("rows"))
                .where(F.col("rows") > 1))
    out = output_dir or new_run_dir(spark, "brand_catalog_load")
    repeated.write.mode("overwrite").parquet(f"{out}/repeated_names")
    return flagged.select(*CATALOG, "brand_key", "is_first", "conflicting")


BRAND_CATALOG_LOAD_SQL = """
SELECT brand_id, car_brand, country_of_origin, lower(car_brand) AS brand_key,
       brand_id = min(brand_id) OVER (PARTITION BY lower(car_brand)) AS is_first,
       count(DISTINCT country_of_origin) OVER (PARTITION BY lower(car_brand)) > 1 AS conflicting
FROM car_brands"""


def brand_catalog_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows with untrimmed, repeated, conflicting or damaged names, issues sorted."""
    brands = _brands(spark, data_dir)
    key = Window.partitionBy("name_key")
    flagged = (brands.withColumn("name_key", F.lower(trim_ws("car_brand")))
               .withColumn("_rows", F.count(F.lit(1)).over(key))
               .withColumn("_countries", F.size(F.collect_set("country_of_origin").over(key))))
    issues = F.array(
        F.when(F.col("_countries") > 1, F.lit("conflicting_country")),
        F.when(F.col("car_brand").rlike(r"[^\p{L} -]"), F.lit("not_letters")),
        F.when(F.col("_rows") > 1, F.lit("repeated")),
        F.when(F.col("car_brand") != trim_ws("car_brand"), F.lit("untrimmed")))
    return (flagged.select("brand_id", "car_brand",
                           F.filter(issues, lambda x: x.isNotNull()).alias("issues"))
            .where(F.size("issues") > 0))


BRAND_CATALOG_QUALITY_SQL = """
WITH f AS (
  SELECT brand_id, car_brand,
         count(*) OVER (PARTITION BY lower(regexp_replace(car_brand, '^\\s+|\\s+$', '', 'g'))) AS n,
         count(DISTINCT country_of_origin) OVER (PARTITION BY lower(regexp_replace(car_brand, '^\\s+|\\s+$', '', 'g'))) AS k
  FROM car_brands
), i AS (
  SELECT brand_id, car_brand, list_filter([
      CASE WHEN k > 1 THEN 'conflicting_country' END,
      CASE WHEN regexp_matches(car_brand, '[^\\p{L} -]') THEN 'not_letters' END,
      CASE WHEN n > 1 THEN 'repeated' END,
      CASE WHEN car_brand <> regexp_replace(car_brand, '^\\s+|\\s+$', '', 'g') THEN 'untrimmed' END], lambda x: x IS NOT NULL) AS issues
  FROM f)
SELECT * FROM i WHERE len(issues) > 0"""
