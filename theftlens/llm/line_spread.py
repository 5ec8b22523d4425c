"""Removal of boilerplate lines: lines that stand on many different sites.

A HyperLogLog sketch per line hash counts the distinct sites that hold the line; sketches
merge in the aggregation, so a line on billions of pages needs one small sketch per task.
Lines whose estimate lies near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SITES = 3
MIN_WORDS = 4
# Sketches of 2**10 registers have a standard error of about 3 %; the band is over six of them.
_LOG_REGISTERS = 10
_BAND = 0.2


def _bare(line: Column) -> Column:
    """The line without surrounding white space of any kind."""
    return F.btrim(line, F.lit(" \t\n\x0b\f\r"))


def _line_hashes(text: Column, min_words: int) -> Column:
    """Hashes of the distinct lines with enough words, surrounding white space left out."""
    lines = F.transform(F.split(text, "\n", -1), lambda x: _bare(x))
    long_enough = F.filter(lines, lambda x: x.rlike(r"^\S+(\s+\S+){%d}" % (min_words - 1)))
    return F.array_distinct(F.transform(long_enough, lambda x: F.xxhash64(x)))


def spread_lines(docs: DataFrame, sites: int = SITES, min_words: int = MIN_WORDS, *,
                 text: str = "text", site: str = "source", key: str = "doc_id") -> DataFrame:
    """``line`` (hash) and ``first`` (smallest key holding it) of lines on ``sites`` sites or more.

    A null site is no site.
    """
    held = docs.select(F.col(key).alias("key"), F.col(site).alias("site"),
                       F.explode(_line_hashes(F.col(text), min_words)).alias("line"))
    rough = (held.groupBy("line")
             .agg(F.hll_sketch_agg("site", F.lit(_LOG_REGISTERS)).alias("sketch"),
                  F.min("key").alias("first"))
             .select("line", "first", F.hll_sketch_estimate("sketch").alias("about"))
             .filter(F.col("about") >= sites * (1 - _BAND)))
    near = F.col("about") <= sites * (1 + _BAND)
    exact = (held.join(rough.filter(near).select("line"), "line", "left_semi")
             .groupBy("line").agg(F.countDistinct("site").alias("n"), F.min("key").alias("first"))
             .filter(F.col("n") >= sites).select("line", "first"))
    return rough.filter(~near).select("line", "first").unionByName(exact)


def remove_spread_lines(docs: DataFrame, sites: int = SITES, min_words: int = MIN_WORDS, *,
                        text: str = "text", site: str = "source", key: str = "doc_id",
                        removed: str | None = None) -> DataFrame:
    """The documents without lines that stand on ``sites`` different sites or more.

    The document with the smallest key keeps such a line, so no content is lost from the
    corpus.  Lines of fewer than ``min_words`` words are left alone.  All rows stay; a text
    may become empty, a null text stays null, and a row without a key keeps its text.
    ``removed`` names an added column with the number of lines taken out.
    """
    held = docs.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.explode(_line_hashes(F.col(text), min_words)).alias("line"))
    drop = (held.join(spread_lines(docs, sites, min_words, text=text, site=site, key=key), "line")
            .filter(F.col("_key") != F.col("first"))
            .groupBy("_key").agg(F.collect_set("line").alias("_drop")))
    lines = F.split(F.col(f"_row.{text}"), "\n", -1)
    left = F.filter(lines, lambda x: ~F.array_contains("_drop", F.xxhash64(_bare(x))))
    new_text = F.when(F.col("_drop").isNull(), F.col(f"_row.{text}")).otherwise(
        F.array_join(left, "\n"))
    out = [new_text.alias(c) if c == text else F.col(f"_row.`{c}`") for c in docs.columns]
    if removed:
        out.append(F.when(F.col("_drop").isNull(), 0).otherwise(
            F.size(lines) - F.size(left)).cast("long").alias(removed))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    return rows.join(drop, F.col(f"_row.{key}") == F.col("_key"), "left").select(*out)
