"""Keyed merges of corrections into a fact table.

Rows match when every key column is equal or NULL on both sides.  Spark chooses how to join
from the sizes it knows in bytes: small corrections are broadcast, large ones are joined by a
shuffle on the key.  Facts that can't have a correction stay where they are in both cases.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from theftlens.functions import model_key, null_safe_match
from theftlens.operators.candidates import split

UPDATE = "update"
UPSERT = "upsert"


def _match(keys: Sequence[str]):
    cond = None
    for k in keys:
        eq = F.col(k).eqNullSafe(F.col(f"_ck_{k}"))
        cond = eq if cond is None else cond & eq
    return cond


def merge(base: DataFrame, corrections: DataFrame, keys: Sequence[str],
          values: Sequence[str], mode: str = UPSERT) -> DataFrame:
    """Apply corrections to ``base``; non-NULL corrected values win per column.

    Each base row pairs with every matching correction (two corrections for one key give
    two rows) or stands alone.  In ``update`` mode unmatched corrections are dropped; in
    ``upsert`` mode each becomes a row of its own, with NULL in the other base columns.
    Output columns are those of ``base``, in its order.
    """
    if mode not in (UPDATE, UPSERT):
        raise ValueError(f"mode must be {UPDATE!r} or {UPSERT!r}")
    missing = [c for c in list(keys) + list(values) if c not in corrections.columns]
    if missing:
        raise ValueError(f"corrections lack columns {missing}")
    # Correction columns get names of their own, so base and corrections may share lineage.
    c = corrections.select(*[F.col(k).alias(f"_ck_{k}") for k in keys],
                           *[F.col(v).alias(f"_cv_{v}") for v in values])
    touched, others = split(base, corrections, keys)
    joined = touched.join(c, _match(keys), "left")
    updated = joined.select(*[
        (F.coalesce(F.col(f"_cv_{n}"), F.col(n)).alias(n) if n in values else F.col(n))
        for n in base.columns]).unionByName(others)
    if mode == UPDATE:
        return updated
    hit_keys = (touched.select(*keys)
                .join(c.select(*[f"_ck_{k}" for k in keys]), _match(keys), "left_semi")
                .distinct())
    unmatched = c.join(hit_keys, _match(keys), "left_anti")
    inserted = unmatched.select(*[
        F.col(f"_ck_{n}").alias(n) if n in keys
        else F.col(f"_cv_{n}").alias(n) if n in values
        else F.lit(None).cast(base.schema[n].dataType).alias(n)
        for n in base.columns])
    return updated.unionByName(inserted)


def latest_per_key(corrections: DataFrame, keys: Sequence[str], values: Sequence[str],
                   order: Sequence[str] = ("submitted_at", "correction_id")) -> DataFrame:
    """One row per key: for each value column, its last non-NULL value in ``order``.

    ``max`` of a struct led by the ordering columns is combined map-side, so the result
    does not depend on arrival order and a key with very many corrections stays cheap.
    """
    aggs = [
        F.max(F.when(F.col(v).isNotNull(), F.struct(*[F.col(o) for o in order],
                                                     F.col(v).alias("value"))))
        .getField("value").alias(v)
        for v in values]
    return corrections.groupBy(*keys).agg(*aggs)


def audit(base: DataFrame, corrections: DataFrame, keys: Sequence[str],
          values: Sequence[str], id_col: str = "correction_id") -> DataFrame:
    """Per correction: matching base rows and whether it updates, keeps or inserts.

    'inserted' when nothing matches; 'unchanged' when every matching row already holds
    each non-NULL corrected value (a NULL base value counts as different); else 'updated'.
    Base rows are first combined per (key, values), so repeated rows cost nothing extra.
    """
    c = corrections.select(id_col, *keys, *[F.col(v).alias(f"_c_{v}") for v in values])
    # Only facts whose key has a correction matter; drop the rest before they are combined.
    wanted = c.select(*keys)
    touched, _ = split(base, wanted, keys)
    relevant = touched.join(wanted, null_safe_match(touched, wanted, keys), "left_semi")
    levels = relevant.groupBy(*keys, *values).agg(F.count(F.lit(1)).alias("_n"))
    joined = c.join(levels, null_safe_match(c, levels, keys), "left")
    same = F.lit(True)
    for v in values:
        same = same & (F.col(f"_c_{v}").isNull() | F.col(f"_c_{v}").eqNullSafe(levels[v]))
    per = joined.groupBy(c[id_col]).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("matched_rows"),
        F.bool_and(F.when(F.col("_n").isNotNull(), same)).alias("_same"))
    return per.select(
        id_col, "matched_rows",
        F.when(F.col("matched_rows") == 0, F.lit("inserted"))
        .when(F.col("_same"), F.lit("unchanged"))
        .otherwise(F.lit("updated")).alias("outcome"))


OUTCOMES = ("updated", "unchanged", "inserted")


def outcome_summary(audit_log: DataFrame) -> DataFrame:
    """Exactly one row per outcome with its corrections and matched report rows."""
    sums = audit_log.agg(*[
        agg for o in OUTCOMES for agg in (
            F.count_if(F.col("outcome") == o).alias(f"c_{o}"),
            F.coalesce(F.sum(F.when(F.col("outcome") == o, F.col("matched_rows"))),
                       F.lit(0)).cast("bigint").alias(f"r_{o}"))])
    entries = [F.struct(F.lit(o).alias("outcome"), F.col(f"c_{o}").alias("corrections"),
                        F.col(f"r_{o}").alias("report_rows")) for o in OUTCOMES]
    return sums.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def overtaken(corrections: DataFrame, keys: Sequence[str], id_col: str = "correction_id",
              time_col: str = "submitted_at", bucket_seconds: int = 3600) -> DataFrame:
    """Corrections that arrived after a later-submitted correction of the same key.

    ``overtaken_by`` is the lowest id among corrections of the key submitted strictly
    later; the correction is overtaken when that id is lower than its own.  The minimum
    is split by time bucket (an hour by default): a running minimum within the
    correction's own (key, bucket), ordered by time, and a running minimum of per-bucket
    minima over the key's later buckets.  No window ever spans more than one bucket of
    one key's corrections, or one row per non-empty bucket.
    """
    micros = F.unix_micros(F.col(time_col))
    rows = corrections.select(*keys, id_col, time_col,
                              (-micros).alias("_neg_t"),
                              (-F.floor(micros / F.lit(bucket_seconds * 1_000_000))).alias("_neg_bucket"))
    later_in_bucket = F.min(id_col).over(
        Window.partitionBy(*keys, "_neg_bucket").orderBy("_neg_t")
        .rangeBetween(Window.unboundedPreceding, -1))
    buckets = rows.groupBy(*keys, "_neg_bucket").agg(F.min(id_col).alias("_bucket_min"))
    later_buckets = buckets.select(
        *keys, "_neg_bucket",
        F.min("_bucket_min").over(Window.partitionBy(*keys).orderBy("_neg_bucket")
                                  .rangeBetween(Window.unboundedPreceding, -1)).alias("_later"))
    per_row = rows.select(*keys, id_col, time_col, "_neg_bucket",
                          later_in_bucket.alias("_same_bucket"))
    joined = per_row.join(later_buckets,
                          null_safe_match(per_row, later_buckets, [*keys, "_neg_bucket"]))
    first = F.least(F.col("_same_bucket"), F.col("_later"))
    return (joined.select(per_row[id_col], per_row[time_col], first.alias("overtaken_by"))
            .where(F.col("overtaken_by") < F.col(id_col)))


def unmatched(base: DataFrame, corrections: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Corrections whose key no base row has.

    Base keys that have no correction are dropped before the rest is compared.
    """
    wanted = corrections.select(*keys)
    touched, _ = split(base.select(*keys), wanted, keys)
    found = touched.join(wanted, null_safe_match(touched, wanted, keys), "left_semi").distinct()
    return corrections.join(found, null_safe_match(corrections, found, keys), "left_anti")


def near_matches(base: DataFrame, corrections: DataFrame, keys: Sequence[str], texts: Sequence[str],
                 id_col: str = "correction_id") -> DataFrame:
    """Base keys that a correction without an exact match probably means.

    The ``texts`` among the keys are compared by ``model_key`` (case, spacing, Unicode form), the
    others exactly, NULL with NULL.  One row per correction and distinct exact key of the base:
    ``id_col``, the base's keys and ``rows``, its number of base rows.  Each distinct text is
    folded once, and only base rows with the folded key of some correction are counted.
    """
    others = [k for k in keys if k not in texts]
    lost = unmatched(base, corrections, keys).select(
        id_col, *[model_key(k).alias(f"_f_{k}") for k in texts], *[F.col(k).alias(f"_f_{k}") for k in others])
    folded = base.select(*keys)
    for k in texts:
        names = base.select(F.col(k).alias("_name")).distinct().withColumn(f"_f_{k}", model_key("_name"))
        wanted = lost.select(f"_f_{k}").distinct()
        names = names.join(wanted, null_safe_match(names, wanted, [f"_f_{k}"]), "left_semi")
        # Only rows with such a name beside the other keys of the same correction have to move.
        spelled = lost.join(names, null_safe_match(lost, names, [f"_f_{k}"])).select(
            F.col("_name").alias(k), *[F.col(f"_f_{o}").alias(o) for o in others])
        folded, _ = split(folded, spelled, [k, *others])
        folded = folded.join(names, F.col(k).eqNullSafe(F.col("_name"))).drop("_name")
    folded = folded.select("*", *[F.col(k).alias(f"_f_{k}") for k in others])
    both = [f"_f_{k}" for k in keys]
    wanted = lost.select(*both)
    folded, _ = split(folded, wanted, both)
    counted = (folded.join(wanted, null_safe_match(folded, wanted, both), "left_semi")
               .groupBy(*keys, *both).agg(F.count(F.lit(1)).alias("rows")))
    return lost.join(counted, null_safe_match(lost, counted, both)).select(id_col, *keys, "rows")
