"""Reproducible shuffle of a table into shards.

Every row gets a global row number, and a keyed permutation of the row numbers gives its
place in the shuffled order.  Shard and slot follow from the place by arithmetic, so any
worker can compute which row stands where without a shuffle order stored anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

ROUNDS = 6
_WALKS = 64


def permute(number: Column, total: Column, seed: int) -> Column:
    """The place of row ``number`` (0 to ``total`` - 1) in the order shuffled by ``seed``.

    A Feistel network over pairs (left, right) with left < a, right < b and a * b just over
    ``total`` is one to one.  A result outside the range is sent through it again until it
    falls inside (cycle walking).  Fewer than a pairs lie outside, so 64 walks are always
    enough up to 4,096 rows; beyond, one more would be needed with a chance below
    64 ** -64, and the row is then refused with an error, not misplaced.
    """
    a = F.ceil(F.sqrt(total.cast("double"))).cast("long")
    b = F.ceil(total / a).cast("long")

    def step(value: Column) -> Column:
        left, right = F.floor(value / b).cast("long"), F.pmod(value, b)
        state = F.struct(left.alias("l"), right.alias("r"))

        def one(s: Column, i: Column) -> Column:
            l = F.pmod(s["l"] + F.pmod(F.xxhash64(F.lit(seed), i, s["r"]), a), a)
            r = F.pmod(s["r"] + F.pmod(F.xxhash64(F.lit(~seed), i, l), b), b)
            return F.struct(l.alias("l"), r.alias("r"))

        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), state, one,
                           lambda s: s["l"] * b + s["r"])

    walked = F.aggregate(F.sequence(F.lit(1), F.lit(_WALKS)), step(number),
                         lambda value, _: F.when(value < total, value).otherwise(step(value)))
    return F.when(walked < total, walked).otherwise(
        F.raise_error(F.lit("the permutation left the range of row numbers")).cast("long"))


def number_rows(df: DataFrame, key: list[str], name: str, total: str,
                groups: int = 4096) -> DataFrame:
    """Add the global row number (from 0) as ``name`` and the number of rows as ``total``.

    Rows are dealt into ``groups`` by a hash of the ``key`` columns and numbered by key
    within their group; a group starts after the rows of all earlier ones.  Only the group
    sizes meet in one task.  Rows with equal keys may swap numbers; keys that fill a large
    part of the table should be widened by further columns.
    """
    hashed = F.pmod(F.xxhash64(*[F.col(f"`{k}`") for k in key]), F.lit(groups)).alias("g")
    sizes = df.select(hashed).groupBy("g").agg(F.count("*").alias("n"))
    starts = sizes.agg(F.collect_list(F.struct("g", "n")).alias("s"), F.sum("n").alias("all"))
    before = F.aggregate(
        F.array_sort("s"), F.struct(F.lit(0).cast("long").alias("sum"),
                                    F.array().cast("array<struct<g:bigint,start:bigint>>").alias("out")),
        lambda acc, x: F.struct(
            (acc["sum"] + x["n"]).alias("sum"),
            F.concat(acc["out"], F.array(F.struct(x["g"].alias("g"), acc["sum"].alias("start")))).alias("out")),
        lambda acc: acc["out"])
    starts = starts.select(F.explode(before).alias("x"), "all").select(
        F.col("x.g").alias("_group"), F.col("x.start").alias("_start"), F.col("all").alias("_all"))
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("_row")
    own = F.row_number().over(W.partitionBy("_group").orderBy(*[F.col(f"_row.`{k}`") for k in key]))
    return (df.select(row, hashed.alias("_group"))
            .withColumn("_own", own)
            .join(F.broadcast(starts), "_group")  # one row for each group
            .select("_row.*", (F.col("_start") + F.col("_own") - 1).alias(name),
                    F.col("_all").alias(total)))


def shard(df: DataFrame, key: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0) to every row.

    Shard sizes differ by one row at most.  Existing columns of these names are replaced.
    Null keys are keys like others, repeated rows get places of their own, and an empty
    table stays empty.
    """
    kept = df.drop("shard", "slot", "_number", "_total")
    placed = number_rows(kept, key, "_number", "_total").withColumn(
        "_number", permute(F.col("_number"), F.col("_total"), seed))
    return placed.select(*[f"`{c}`" for c in kept.columns], F.pmod("_number", F.lit(shards)).cast("int").alias("shard"),
                         F.floor(F.col("_number") / shards).cast("long").alias("slot"))


def write_shards(df: DataFrame, path: str) -> None:
    """Write a table that has ``shard`` and ``slot`` as one folder per shard, in slot order."""
    (df.repartition("shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
