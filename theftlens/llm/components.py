"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from theftlens.session import shared_dir


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for linked nodes but the roots.

    ``links`` has the columns ``a`` and ``b``.  Every round hangs each node's neighbours under
    the smallest of them, first the larger ones and then the smaller ones, until only stars
    remain; the number of rounds grows with the logarithm of the graph's diameter.  A round's
    result is written to the shared checkpoint folder, so a lost executor costs one round.
    """
    shared_dir(links.sparkSession)
    stars = links.filter("a <> b").select("a", "b").distinct().checkpoint()
    before = None
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = (both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                  .distinct())
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        stars = (larger.join(smallest, "a")
                 .select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                         F.col("m").alias("b"))
                 .distinct().checkpoint())
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
