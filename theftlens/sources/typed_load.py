"""Typed loads with required columns and a natural key.

Rows that break a rule are kept; the load reports them.  Both checks are single
aggregations that Spark combines map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """``column_name`` and ``nulls`` for each required column, from one aggregation."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
    return counts.unpivot([], list(required), "column_name", "nulls")


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Natural keys (compared exactly, NULL as a value) held by more than one row."""
    return (df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))
