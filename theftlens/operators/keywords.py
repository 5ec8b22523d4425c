"""Keyword search of model names by catalog country.

A country's keywords are its catalog brand names as stored.  A model matches a country
when its lower-cased text contains any lower-cased keyword as a literal substring.

Every substring of each distinct model name whose length some keyword has is generated and
equi-joined with the keywords, so the work grows with the names, not with the product of
names and keywords, and a catalog of any size takes the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def model_keyword_matches(models: DataFrame, brands: DataFrame) -> DataFrame:
    """Distinct ``make_model, country_of_origin`` pairs where the name mentions a keyword.

    Substrings of the lower-cased name are generated for each length that some keyword
    has, then equi-joined with the lower-cased keywords.  Only the distinct keyword
    lengths (a few small integers) and the countries with an empty keyword, which
    matches every non-NULL name, are read on the driver.
    """
    keywords = (brands.where(F.col("country_of_origin").isNotNull() & F.col("car_brand").isNotNull())
                .select("country_of_origin", F.lower("car_brand").alias("kw")).distinct())
    lengths = sorted(r[0] for r in keywords.select(F.length("kw")).distinct().collect())
    empty_for = sorted(r[0] for r in keywords.where(F.col("kw") == "")
                       .select("country_of_origin").distinct().collect())
    names = (models.select("make_model").where(F.col("make_model").isNotNull()).distinct()
             .withColumn("_text", F.lower("make_model")))
    positions = F.sequence(F.lit(1), F.greatest(F.length("_text"), F.lit(1)))

    def of_length(n: int):
        cut = F.transform(positions, lambda i: F.substring(F.col("_text"), i, F.lit(n)))
        return F.filter(cut, lambda x: F.length(x) == n)

    pieces = [of_length(n) for n in lengths if n > 0]
    if pieces:
        substrings = names.select("make_model", F.explode(F.array_distinct(
            F.flatten(F.array(*pieces)))).alias("kw"))
        hits = substrings.join(keywords.where(F.length("kw") > 0), "kw").select(
            "make_model", "country_of_origin")
    else:
        hits = names.select("make_model", F.lit(None).cast("string").alias("country_of_origin")) \
            .where(F.lit(False))
    if empty_for:
        everything = names.select("make_model", F.explode(F.array(*[F.lit(c) for c in empty_for]))
                                  .alias("country_of_origin"))
        hits = hits.unionByName(everything)
    return hits.distinct()


def keyword_counts(reports: DataFrame, brands: DataFrame) -> DataFrame:
    """Per catalog country: number of keywords and of report rows that mention one."""
    per_model = reports.groupBy("make_model").agg(F.count(F.lit(1)).alias("rows"))
    matched = (model_keyword_matches(per_model, brands).join(per_model, "make_model")
               .groupBy("country_of_origin").agg(F.sum("rows").alias("matched_rows")))
    countries = (brands.where(F.col("country_of_origin").isNotNull() & F.col("car_brand").isNotNull())
                 .groupBy("country_of_origin")
                 .agg(F.count_distinct("car_brand").alias("keywords")))
    return (countries.join(matched, "country_of_origin", "left")
            .select("country_of_origin", "keywords",
                    F.coalesce(F.col("matched_rows"), F.lit(0)).cast("bigint").alias("matched_rows")))
