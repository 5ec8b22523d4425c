"""Brand catalog dimension and country-of-origin enrichment.

A model's brand is the text before its first space, matched to the catalog after lower
casing both sides.  The catalog is reduced to one row per folded brand name (lowest
``brand_id`` wins), so the join never multiplies rows.  The reduced catalog is a small
dimension; Spark broadcasts it when its measured size is under the broadcast threshold
and falls back to a shuffled join otherwise.

Because the origin is a function of the model text alone, fact rows get their country
straight from the catalog join, without a shuffle of the facts on the (skewed) model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from theftlens.functions import first_token, fold, lenient_int

UNKNOWN = "Unknown"


def folded_catalog(brands: DataFrame) -> DataFrame:
    """One row per lower-cased brand name: ``brand_key, country_of_origin``."""
    return (brands.groupBy(fold("car_brand").alias("brand_key"))
            .agg(F.min_by("country_of_origin", "brand_id").alias("country_of_origin")))


def with_origin(df: DataFrame, brands: DataFrame, model: str = "make_model",
                out: str = "country_of_origin", default: str = UNKNOWN) -> DataFrame:
    """Add ``out``: the country of the row's brand token, ``default`` on a miss."""
    catalog = folded_catalog(brands).withColumnRenamed("country_of_origin", "_origin")
    keyed = df.withColumn("brand_key", fold(first_token(model)))
    return (keyed.join(catalog, "brand_key", "left")
            .withColumn(out, F.coalesce(F.col("_origin"), F.lit(default)))
            .drop("brand_key", "_origin"))


def model_origin(reports: DataFrame, brands: DataFrame) -> DataFrame:
    """One row per distinct non-null make_model with its country of origin.

    The folded catalog is joined straight to the distinct models, so the reports are read once.
    """
    models = reports.select("make_model").where(F.col("make_model").isNotNull()).distinct()
    return with_origin(models, brands).select("make_model", "country_of_origin")


def remote_model_origin(reports: DataFrame, fetch, retries: int = 2,
                        partitions: int | None = None) -> DataFrame:
    """As ``model_origin``, asking a live catalog service once per distinct brand token.

    ``fetch(token) -> body`` performs one call.  Output adds ``lookup_error``; a model
    whose lookup failed has a NULL country.
    """
    from theftlens.operators.lookups import remote_lookup
    models = (reports.select("make_model").where(F.col("make_model").isNotNull()).distinct()
              .withColumn("brand_key", fold(first_token("make_model"))))
    answers = remote_lookup(models.select("brand_key"), "brand_key", fetch, retries=retries,
                            partitions=partitions)
    return models.join(answers, "brand_key", "left").select(
        "make_model", "country_of_origin", "lookup_error")


def reports_with_origin(reports: DataFrame, brands: DataFrame) -> DataFrame:
    """Report rows with a make_model, thefts read leniently, and their country of origin."""
    rows = (reports.where(F.col("make_model").isNotNull())
            .select("report_id", "state", "make_model", "model_year", "report_year",
                    lenient_int("thefts").alias("thefts")))
    return with_origin(rows, brands)


def longest_brand_match(models: DataFrame, brands: DataFrame) -> DataFrame:
    """Origin by the longest catalog brand that starts the model name.

    A brand fits when the lower-cased model equals it or starts with it followed by a
    space.  The candidates of a model are its prefixes that end before a space (and the
    whole name), so matching is an equi-join on the prefix, not a scan of all brands.
    Ties on length go to the lowest ``brand_id``; no fit gives NULL and 'Unknown'.
    """
    tokens = F.split(fold("make_model"), " ", -1)
    prefixes = F.transform(F.sequence(F.lit(1), F.size(tokens)),
                           lambda i: F.array_join(F.slice(tokens, 1, i), " "))
    candidates = models.select("make_model", F.explode(prefixes).alias("brand_key"))
    catalog = brands.select(fold("car_brand").alias("brand_key"), "car_brand", "brand_id",
                            "country_of_origin")
    best = (candidates.join(catalog, "brand_key")
            .groupBy("make_model")
            .agg(F.max_by(F.struct("car_brand", "country_of_origin"),
                          F.struct(F.length("car_brand"), -F.col("brand_id"))).alias("m")))
    return (models.join(best, "make_model", "left")
            .select("make_model", F.col("m.car_brand").alias("matched_brand"),
                    F.coalesce(F.col("m.country_of_origin"), F.lit(UNKNOWN))
                    .alias("country_of_origin")))
