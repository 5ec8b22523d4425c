"""Bounded-memory summaries.

``heavy_hitters`` is a weighted Misra-Gries summary: each task folds its rows into at
most ``k`` counters, the summaries are merged by key in parallel, and a final reduction
keeps the ``k`` largest.  Every estimate is a lower bound of the true weight, short by at most
``W / (k + 1)``, where ``W`` is the total positive weight; memory per task is O(k)
however many distinct items the data holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _reduce(counters: dict, k: int) -> dict:
    if len(counters) <= k:
        return counters
    cut = sorted(counters.values(), reverse=True)[k]
    return {item: w - cut for item, w in counters.items() if w - cut > 0}


def heavy_hitters(df: DataFrame, item: str, weight: str, k: int = 199) -> DataFrame:
    """``item, estimate`` for at most ``k`` items, plus the exact total positive weight.

    Returns a DataFrame with columns ``item`` (string), ``estimate`` (bigint) and
    ``total`` (bigint, the same on every row).  Rows with a NULL item or a NULL or
    non-positive weight are left out of the summary.
    """
    rows = df.select(F.col(item).alias("item"), F.col(weight).cast("bigint").alias("w")).where(
        F.col("item").isNotNull() & (F.col("w") > 0))

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict = {}
        total = 0
        for batch in batches:
            total += int(batch["w"].sum())
            for it, w in batch.groupby("item", sort=False)["w"].sum().items():
                counters[it] = counters.get(it, 0) + int(w)
            if len(counters) > 4 * k:
                counters = _reduce(counters, k)
        counters = _reduce(counters, k)
        out = pd.DataFrame({"item": list(counters), "w": list(counters.values()),
                            "is_total": False})
        yield pd.concat([out, pd.DataFrame({"item": [None], "w": [total], "is_total": [True]})])

    partial = rows.mapInPandas(summarise, "item string, w bigint, is_total boolean")
    # The tasks' counters are added up item by item, spread over tasks by item.  Only the k + 1
    # largest matter; each of those tasks passes on no more, so none ever meets all counters.
    merged = (partial.groupBy("is_total", "item").agg(F.sum("w").alias("w"))
              .orderBy(F.desc("is_total"), F.desc("w"), "item").limit(k + 2))
    everything = Window.partitionBy()
    numbered = merged.withColumn(
        "_n", F.row_number().over(Window.partitionBy("is_total").orderBy(F.desc("w"), "item")))
    cut = F.coalesce(F.max(F.when(~F.col("is_total") & (F.col("_n") == k + 1), F.col("w")))
                     .over(everything), F.lit(0))
    total = F.coalesce(F.max(F.when(F.col("is_total"), F.col("w"))).over(everything), F.lit(0))
    return (numbered.select("item", "is_total", (F.col("w") - cut).alias("estimate"),
                            total.alias("total"))
            .where(~F.col("is_total") & (F.col("estimate") > 0))
            .select("item", F.col("estimate").cast("bigint"), F.col("total").cast("bigint")))
