"""Dated versions of a corrected table.

Facts have an id and the moment they were loaded, corrections a key and the moment they were
submitted.  At any moment each loaded fact shows its key's latest non-NULL corrected values, and
each corrected key without a loaded fact is a row of its own.  ``versions`` gives every such row
once for each span of time in which its values stay the same.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from theftlens.functions import null_safe_match
from theftlens.operators.candidates import split

Read = Callable[[Column], Column]


def correction_states(corrections: DataFrame, keys: Sequence[str], values: Sequence[str],
                      at: str = "submitted_at", order: str = "correction_id") -> DataFrame:
    """Per key, what its corrections say from each moment on: ``keys, values, since, until``.

    A value is the last non-NULL one so far; ``until`` is NULL for the state that still holds.
    Corrections of one moment are combined first, and a moment that changes nothing is left out.
    """
    moments = corrections.groupBy(*keys, at).agg(*[
        F.max(F.when(F.col(v).isNotNull(), F.struct(F.col(order), F.col(v).alias("value"))))
        .getField("value").alias(v) for v in values])
    by_time = Window.partitionBy(*keys).orderBy(at)
    so_far = moments.select(*keys, F.col(at).alias("since"),
                            *[F.last(v, ignorenulls=True).over(by_time).alias(v) for v in values])
    return spans(so_far, keys, values, "since", "until")


def spans(rows: DataFrame, ids: Sequence[str], values: Sequence[str], since: str, until: str) -> DataFrame:
    """The rows of each id that differ from the row before, each with the moment of the next one.

    Rows of one moment must be equal, so copies of a row fall away as well.
    """
    by_time = Window.partitionBy(*ids).orderBy(since)
    now = F.struct(*[F.col(v) for v in values])
    changed = F.row_number().over(by_time) == 1
    return (rows.withColumn("_changed", changed | ~now.eqNullSafe(F.lag(now).over(by_time)))
            .filter("_changed").drop("_changed")
            .withColumn(until, F.lead(since).over(by_time)))


def versions(facts: DataFrame, corrections: DataFrame, keys: Sequence[str], values: Sequence[str],
             read: dict[str, Read] | None = None, id_col: str = "report_id",
             loaded: str = "loaded_at") -> DataFrame:
    """``id_col``, keys, values, ``valid_from`` and ``valid_to`` of every version of every row.

    ``valid_to`` is excluded, and NULL for a version that still holds.  ``read`` turns the text of
    a value into what is shown; texts that read alike make no new version.  Rows with equal ids
    are copies and count once.  A corrected key without a loaded fact has a NULL id; it ends when
    a fact with its key is loaded.
    """
    shown = {v: (read or {}).get(v, lambda c: c) for v in values}
    states = correction_states(corrections, keys, values).select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], *[F.col(v).alias(f"_v_{v}") for v in values], "since", "until")
    match = F.lit(True)
    for k in keys:
        match = match & F.col(k).eqNullSafe(F.col(f"_k_{k}"))

    # Before its key's first correction a fact shows its own values.
    first = F.min("since").over(Window.partitionBy(*[f"_k_{k}" for k in keys]))
    unchanged = F.struct(*[F.lit(None).cast(corrections.schema[v].dataType).alias(f"_v_{v}") for v in values],
                         F.lit(None).cast("timestamp").alias("since"), F.col("since").alias("until"))
    state = F.struct(*[F.col(f"_v_{v}") for v in values], F.col("since"), F.col("until"))
    timeline = states.withColumn("_first", first).select(
        *[f"_k_{k}" for k in keys],
        F.inline(F.when(F.col("since") == F.col("_first"), F.array(unchanged, state)).otherwise(F.array(state))))
    current = match & (F.col("until").isNull() | (F.col("until") > F.col(loaded)))
    touched, others = split(facts, corrections, keys)
    changed = touched.join(timeline, current, "left").select(
        id_col, *keys, *[shown[v](F.coalesce(f"_v_{v}", v)).alias(v) for v in values],
        F.greatest("since", loaded).alias("valid_from"))
    # A fact without corrections has one version, and only those that come more than once are compared.
    repeated = others.groupBy(id_col).count().filter("count > 1")
    copies, single = split(others.select(id_col, *keys, *[shown[v](F.col(v)).alias(v) for v in values],
                                         F.col(loaded).alias("valid_from")), repeated, [id_col])
    kept = (spans(changed, [id_col], values, "valid_from", "valid_to")
            .unionByName(spans(copies, [id_col], values, "valid_from", "valid_to"))
            .unionByName(single.withColumn("valid_to", F.lit(None).cast("timestamp"))))

    corrected = corrections.select(*keys).distinct()
    arrivals = (touched.join(corrected, null_safe_match(touched, corrected, keys), "left_semi")
                .groupBy(*keys).agg(F.min(loaded).alias("_loaded")))
    inserted = states.join(arrivals, match, "left").filter("_loaded is null or since < _loaded").select(
        *[F.col(f"_k_{k}").alias(k) for k in keys], *[shown[v](F.col(f"_v_{v}")).alias(v) for v in values],
        F.col("since").alias("valid_from"), "_loaded")
    ended = spans(inserted, keys, values, "valid_from", "valid_to").select(
        F.lit(None).cast(facts.schema[id_col].dataType).alias(id_col), *keys, *values, "valid_from",
        F.least("valid_to", "_loaded").alias("valid_to"))
    return kept.unionByName(ended)
