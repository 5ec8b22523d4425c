"""Rows that may have a partner in another table, told from those that can't, without a shuffle.

Only rows that may match need to be joined.  When few rows of a large table have a partner, the
others never have to move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The other table's keys are hashed to this many bits, at most 32 MB, which every task gets without the empty parts.
_BITS = 1 << 28
_MAP_BITS = 1 << 15  # the bits of one map that ``bitmap_construct_agg`` makes
_PART_BYTES = 64


def _place(rows: DataFrame, keys: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *[rows[k] for k in keys]).bitwiseAND(F.lit(_BITS - 1))


def split(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those that may have their keys in ``others``, and those that don't.

    NULL counts as equal to NULL.  The second part is certain; the first holds every row with a
    partner and some without, few while ``others`` has fewer keys than there are bits.  Keys of
    different types aren't looked at.
    """
    alike = [k for k in keys if rows.schema[k].dataType == others.schema[k].dataType]
    place = _place(others, alike)
    maps = (others.select(F.floor(place / _MAP_BITS).alias("_map"), (place % _MAP_BITS).alias("_bit"))
            .groupBy("_map").agg(F.bitmap_construct_agg("_bit").alias("_bits")))
    parts = _MAP_BITS // 8 // _PART_BYTES
    maps = maps.select(F.col("_map"), F.col("_bits"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("_k")).select(
        (F.col("_map") * parts + F.col("_k")).alias("_part"),
        F.substring("_bits", F.col("_k") * _PART_BYTES + 1, F.lit(_PART_BYTES)).alias("_bits")).where(
        F.col("_bits") != F.lit(bytes(_PART_BYTES)))
    place = _place(rows, alike)
    at = F.floor(place / 8) % _PART_BYTES
    byte = F.ascii(F.decode(F.substring(F.col("_bits"), at.cast("int") + 1, F.lit(1)), "ISO-8859-1"))
    found = (F.floor(place / (8 * _PART_BYTES)) == F.col("_part")) & (F.getbit(byte, (place % 8).cast("int")) == 1)
    return rows.join(F.broadcast(maps), found, "left_semi"), rows.join(F.broadcast(maps), found, "left_anti")
