"""Grouped totals and rankings.

Totals use Spark's partial aggregation, so a hot key is combined on the map side before
the shuffle.  Top-k keeps the sort next to the limit (``TakeOrderedAndProject``), and
numbering happens only on the k survivors, never with a window over the whole input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def totals(df: DataFrame, by: Sequence[str], measure: str = "thefts",
           total: str = "total_thefts", rows: str | None = "report_rows") -> DataFrame:
    """Sum of ``measure`` per group (NULLs skipped, NULL when all are NULL) and row count."""
    aggs = [F.sum(measure).cast("bigint").alias(total)]
    if rows:
        aggs.append(F.count(F.lit(1)).alias(rows))
    return df.groupBy(*by).agg(*aggs)


def top_k(df: DataFrame, k: int, order: Sequence[Column], position: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``position``.

    ``order`` must be a total order so the result does not depend on partitioning.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], k: int, order: Sequence[Column],
                    position: str = "position") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1 within the group.

    Meant for pre-aggregated input, where a group holds one row per distinct item.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(position, F.row_number().over(w).cast("int"))
            .where(F.col(position) <= k))


def ranked(df: DataFrame, order: Sequence[Column], position: str = "position") -> DataFrame:
    """Number every row of a small result in ``order``.

    The window has no partition key, so the input must be bounded (one row per country,
    per catalog entry, ...), never a fact table.
    """
    return df.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def by_total_then_key(total: str, key: str, null_key_first: bool = False) -> list[Column]:
    """Highest total first, NULL totals last, ties by key in code-point order."""
    key_order = F.asc_nulls_first(key) if null_key_first else F.asc(key)
    return [F.desc_nulls_last(total), key_order]


def position_changes(before: DataFrame, after: DataFrame, keys: Sequence[str],
                     value: str) -> DataFrame:
    """Entries of two rankings side by side: positions, values and the kind of change.

    ``before`` and ``after`` hold ``*keys, position, value`` for small results (one row
    per ranked entry).  Keys match null-safely.  ``change`` is 'entered' (only after),
    'left' (only before), 'moved' (other position) or 'unchanged' (same position; the
    value may still differ).
    """
    b = before.select(*keys, F.col("position").alias("position_before"),
                      F.col(value).alias("value_before"))
    a = after.select(*[F.col(k).alias(f"_a_{k}") for k in keys],
                     F.col("position").alias("position_after"),
                     F.col(value).alias("value_after"))
    match = None
    for k in keys:
        cond = F.col(k).eqNullSafe(F.col(f"_a_{k}"))
        match = cond if match is None else match & cond
    joined = b.join(a, match, "full")
    # A side's position is never NULL, so a NULL position tells the missing side.
    change = (F.when(F.col("position_before").isNull(), F.lit("entered"))
              .when(F.col("position_after").isNull(), F.lit("left"))
              .when(F.col("position_before") != F.col("position_after"), F.lit("moved"))
              .otherwise(F.lit("unchanged")))
    return joined.select(
        *[F.when(F.col("position_before").isNotNull(), F.col(k)).otherwise(F.col(f"_a_{k}"))
          .alias(k) for k in keys],
        "position_before", "position_after", "value_before", "value_after",
        change.alias("change"))
