"""Document fingerprints whose difference shows how much two versions share.

A text is the set of its paragraph digests (long paragraphs are cut after sentences, and long
sentences at places that their words decide).  Its fingerprint is an invertible Bloom lookup
sketch of the set: each digest is added to one cell in each third of the cells, and a cell holds
the number of its digests and the XOR of them and of their check values.  Sketches of two
versions subtract, common digests cancel, and the differing ones are recovered by peeling cells
that hold a single digest.  Pairs that can't be peeled to the end are sketched again, larger.
Cells are rows, so a long text is nothing special; all cells of a text stay in one partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from theftlens.session import shared_dir

LEAST_CELLS = 16  # in a third of a sketch
_ROUNDS = 4
_LARGER = 8  # times the cells after a failure
_TASK_DIGESTS = 100_000  # digests that a task sketches; each fills three cells
_MOST_TASKS = 50_000  # from here on tasks grow, and spill
_GROUP_ROWS = 2000
_SEGMENTS = 128
_LONG = 200  # characters of a sentence that is cut no further
_MOST = 100  # characters of a piece of a longer one
# Words end after any sign; a few letters and digits also end one, so that long codes have several.
_WORD_END = r"(?<=[^A-Za-z0-9]|[qxzQXZT07])"


def _pieces(sentence: Column) -> Column:
    """A sentence cut after every word whose hash is a multiple of sixteen, or after ``_MOST`` characters.

    The words decide, so an edit changes the pieces beside it and leaves the others.
    """
    marked = F.transform(F.split(sentence, _WORD_END, -1), lambda x: F.when(
        F.pmod(F.xxhash64(x), F.lit(16)) == 0, F.concat(x, F.lit("\n"))).otherwise(x))
    return F.regexp_extract_all(F.array_join(marked, ""), F.lit(r"[^\n]{1,%d}" % _MOST), F.lit(0))


def digests(text: Column) -> Column:
    """The distinct digests of a text's paragraphs, sentences and pieces of long sentences."""
    parts = F.filter(F.split(text, r"\n|(?<=[.!?|;:])\s+", -1), lambda x: x != "")
    parts = F.flatten(F.transform(parts, lambda x: F.when(F.char_length(x) > _LONG, _pieces(x)).otherwise(F.array(x))))
    return F.array_distinct(F.transform(parts, lambda x: F.xxhash64(x)))


def _check(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit("check"))


def _signed(digest: Column, sign: int) -> Column:
    return F.struct(digest.alias("d"), F.lit(sign).cast("long").alias("n"))


def _place(digest: Column, third: int, cells: Column) -> Column:
    """A digest's cell in a third; halving a sketch keeps the place modulo the cells left."""
    return F.pmod(F.xxhash64(digest, F.lit(third)), cells)


def _cells(count: Column) -> Column:
    """Cells in each third for so many digests: a power of two, at least four thirds of them."""
    return F.greatest(F.lit(LEAST_CELLS), F.pow(F.lit(2), F.ceil(F.log2(F.greatest(count, F.lit(1)) * 4 / 3)))).cast("long")


def _filled(items: DataFrame, keys: list[str]) -> DataFrame:
    """The cells that the signed digests ``d``, ``n`` of each sketch fill; those that cancel out are left out."""
    placed = items.filter("d is not null").select(*keys, "n", "d", _check(F.col("d")).alias("c"), F.explode(F.array(*[
        F.struct(F.lit(k).alias("third"), _place(F.col("d"), k, F.col("cells")).alias("place")) for k in range(3)])).alias("at"))
    return _summed(placed.select(*keys, "at.*", "n", "d", "c"), keys)


def _summed(parts: DataFrame, keys: list[str]) -> DataFrame:
    return (parts.groupBy(*keys, "third", "place")
            .agg(F.sum("n").alias("n"), F.bit_xor("d").alias("d"), F.bit_xor("c").alias("c"))
            .filter("n <> 0 or d <> 0 or c <> 0"))


def _peeled(cells: DataFrame, keys: list[str], third: int) -> DataFrame:
    """Take every digest that is alone in a cell of one third out of all its cells.

    Within a third each digest has one cell, so none is taken twice.  A row with ``third`` 3
    counts the digests taken.
    """
    zero = F.lit(0).cast("long")
    single = (F.col("third") == third) & (F.abs("n") == 1) & (F.col("c") == _check(F.col("d")))

    def part(third: Column, place: Column, n: Column, d: Column, c: Column) -> Column:
        return F.struct(third.alias("third"), place.alias("place"), n.alias("n"), d.alias("d"), c.alias("c"))

    taken = [part(F.lit(k), _place(F.col("d"), k, F.col("cells")), -F.col("n"), F.col("d"), F.col("c"))
             for k in range(3) if k != third]
    taken.append(part(F.lit(3), zero, F.lit(1).cast("long"), zero, zero))
    same = F.array(part(*[F.col(x) for x in ("third", "place", "n", "d", "c")]))
    return _summed(cells.select(*keys, F.explode(F.when(single, F.array(*taken)).otherwise(same)).alias("x"))
                   .select(*keys, "x.*"), keys)


def _dealt(df: DataFrame, rows: list[str], lists: list[str]) -> DataFrame:
    """The lists dealt out by row, into tasks whose cells fit into memory."""
    count = df.agg(F.sum(sum((F.size(c) for c in lists), F.lit(0).cast("long")))).first()[0] or 0
    return df.select(*rows, *dict.fromkeys(lists)).repartition(min(_MOST_TASKS, count // _TASK_DIGESTS + 1), *rows)


def fingerprints(df: DataFrame, rows: list[str], lists: dict[str, str]) -> DataFrame:
    """``rows`` and the sketch of each list of digests as text, named by the keys of ``lists``.

    The text is the number of cells in a third, then every filled cell: third, place, number of
    digests, and the XOR of digests and of check values in hexadecimal.
    """
    own = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.col(c).alias("list")) for name, c in lists.items()]))
    keys = [*rows, "name", "cells"]
    named = _dealt(df, rows, [*lists.values()]).select(*rows, own.alias("x")).select(*rows, "x.*", _cells(F.size("x.list")).alias("cells"))
    cells = _filled(named.select(*keys, F.lit(1).cast("long").alias("n"), F.explode("list").alias("d")), keys)
    said = F.concat_ws(".", "third", "place", "n", F.hex("d"), F.hex("c"))
    return cells.groupBy(*rows).agg(*[
        F.concat_ws(" ", F.max(F.when(F.col("name") == name, F.col("cells"))).cast("string"), F.array_sort(
            F.collect_list(F.when(F.col("name") == name, said)))).alias(name) for name in lists])


def _again(pairs: DataFrame, found: DataFrame, rows: list[str]) -> DataFrame:
    """The pairs that ``found`` has digests left for.

    They are looked up by ``rows`` alone, as the lists were dealt out, so only names are shuffled.
    """
    failed = found.filter("left > 0").groupBy(*rows).agg(F.collect_set("name").alias("failed"))
    return pairs.join(failed, rows).filter(F.array_contains("failed", F.col("name"))).drop("failed")


def _distances(pairs: DataFrame, rows: list[str]) -> DataFrame:
    """``rows``, ``name`` and ``apart``, the number of digests in only one list of each pair.

    Pairs without a difference may be missing.
    """
    keys, larger, done = [*rows, "name", "cells"], 1, []
    while True:
        size = _cells(F.greatest(F.size("own"), F.size("other"))) * larger
        signed = F.concat(F.transform("own", lambda x: _signed(x, 1)), F.transform("other", lambda x: _signed(x, -1)))
        cells = _filled(pairs.select(*rows, "name", size.alias("cells"), F.explode(signed).alias("x"))
                        .select(*keys, "x.*"), keys)
        for turn in range(3 * _ROUNDS):
            cells = _peeled(cells, keys, turn % 3)
        found = (cells.groupBy(*rows, "name")
                 .agg(F.sum(F.when(F.col("third") == 3, F.col("n")).otherwise(0)).alias("apart"),
                      F.count_if(F.col("third") < 3).alias("left")).checkpoint())
        done.append(found.filter("left = 0").drop("left"))
        if found.filter("left > 0").isEmpty():
            return reduce(DataFrame.unionByName, done)
        pairs, larger = _again(pairs, found, rows), larger * _LARGER


def likeness(df: DataFrame, rows: list[str], own: str, others: dict[str, str]) -> DataFrame:
    """``rows`` and the shared part of all digests (0 to 1) of ``own`` and each other list.

    ``others`` maps the name of a result to the list compared.  ``rows`` identify a row.
    The lists are dealt out by them once, so that no cell is shuffled.  The sketches have the size of the
    larger fingerprint.  Lists without any digest are alike.
    """
    shared_dir(df.sparkSession)
    lists = _dealt(df, rows, [x for other in others.values() for x in (own, other)])
    pairs = lists.select(*rows, F.col(own).alias("own"), F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"), F.col(c).alias("other")) for name, c in others.items()])).alias("x")
    ).select(*rows, "own", "x.*")
    found = _distances(pairs, rows).groupBy(*rows).agg(*[
        F.max(F.when(F.col("name") == name, F.col("apart"))).alias(name) for name in others])
    # Only the sizes of the lists meet what was found.
    sizes = df.select(*rows, F.struct(*[(F.size(own) + F.size(other)).alias(name) for name, other in others.items()]).alias("total"))

    def shared(name: str) -> Column:
        total, apart = F.col(f"total.{name}"), F.coalesce(F.col(f"found.{name}"), F.lit(0))
        return F.when(total == 0, 1.0).otherwise((total - apart) / (total + apart)).alias(name)

    return sizes.join(found.alias("found"), rows, "left").select(*rows, *[shared(name) for name in others])


def _ranges(rows: DataFrame) -> Column:
    """A number for each range of keys with about ``_GROUP_ROWS`` rows, growing with the key.

    Quantiles cut the keys into segments of equally many rows, and each segment is cut evenly, so
    outlying keys and clusters of keys fill no range.
    """
    shares = [k / _SEGMENTS for k in range(_SEGMENTS + 1)]
    borders, count = rows.agg(F.percentile_approx("key", shares, 20 * _SEGMENTS), F.count("*")).first()
    if not borders:
        return F.lit(0).cast("long")
    inner = sorted(set(borders[1:-1]))
    lows = F.lit([borders[0], *inner]).cast("array<bigint>")
    highs = F.lit([*inner, borders[-1]]).cast("array<bigint>")
    at = F.size(F.filter(F.lit(inner or [borders[0]]).cast("array<bigint>"), lambda b: b <= F.col("key")))
    at = at if inner else F.lit(0)
    parts = max(1, count // _SEGMENTS // _GROUP_ROWS)
    low, high = F.get(lows, at), F.get(highs, at)
    share = (F.col("key") - low).cast("double") / F.greatest(high - low, F.lit(1)).cast("double")
    within = F.least(F.greatest(F.floor(share * parts), F.lit(0)), F.lit(parts - 1))
    return F.coalesce(at.cast("long") * parts + within, F.lit(-1).cast("long"))


def with_next(docs: DataFrame, key: str = "doc_id", text: str = "text", made: dict[str, Column] | None = None) -> DataFrame:
    """``key``, ``text``, the columns ``made``, ``next`` (text and ``made`` of the next row) and ``part``.

    ``made`` are expressions over the column ``text``, worked out once for each row after the
    texts were shuffled.

    The next row is that with the next key; after the last comes the first.  Rows are dealt into
    ranges of keys (``part``); the first row of a range is also sent to the range before.  Null
    keys come first, and rows with equal keys follow each other by the hash of their text.
    """
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.withColumn("part", _ranges(docs.select(F.col(key).cast("bigint").alias("key"))))
    first = F.struct("key", F.xxhash64("text").alias("h"))
    firsts = rows.groupBy("part").agg(F.min_by(F.struct("key", "text"), first).alias("first"))
    # One row without a text for each range.
    ranges = rows.select("part").distinct().select(
        "part", F.coalesce(F.lag("part").over(W.orderBy("part")), F.max("part").over(W.partitionBy())).alias("before"))
    border = firsts.join(ranges, "part").select("first.*", F.col("before").alias("part"), F.lit(1).alias("border"))
    made = made or {}
    both = rows.withColumn("border", F.lit(0)).unionByName(border).repartition("part").withColumns(made)
    following = W.partitionBy("part").orderBy("border", "key", F.xxhash64("text"))
    return (both.select("*", F.lead(F.struct("text", *made)).over(following).alias("next"),
                        F.row_number().over(following).alias("row"))
            .filter("border = 0")
            .select("part", "row", F.col("key").alias(key), F.col("text").alias(text), *made, "next"))
