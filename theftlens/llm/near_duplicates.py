"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document is the set of its word shingles.  Equal sets are taken together first.  Each tree
of the forest sorts the signatures by another run of their values: documents with a long
common prefix stand side by side in a region.  Regions with too many different documents
are split by each of the other trees in turn, so documents that meet in several trees still
meet.  Within a region, documents whose signatures agree well are linked, and the groups that
arise are then checked on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from theftlens.llm import words
from theftlens.llm.components import components
from theftlens.session import shared_dir

SHINGLE = 5
PERCENT = 80
TREES = 24
PREFIX = 4  # values of a tree's common prefix
VALUES = TREES * PREFIX
# Share of equal signature values from which documents are compared in full: nearly five
# standard errors below a similarity of 0.8.
_AGREE = 0.6
_REGION_ROWS = 4096  # rows up to which all pairs of a region are compared
_SPLIT_TREES = 3  # rows that share the prefixes of so many trees aren't split further
_TASK_SETS = 1 << 18  # different documents of one region that a task takes
_GROUP_SETS = 2000
_ODD = np.random.default_rng(11).integers(0, 1 << 32, VALUES, dtype=np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles of ``width`` words.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    data, offsets = words.utf8(texts)
    data = words.lower(data)
    starts, ends, text = words.spans(data, offsets)
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    word = words.hashes(data, starts, ends)
    rolled = [word]
    for k in range(1, min(width, max(len(word), 1))):
        rolled.append(words.mix(rolled[-1][:-1] * np.uint64(3) + word[k:]))
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        size = min(width, b - a)
        sets.append(np.unique(rolled[size - 1][a:b - size + 1]) if size else word[:0])
    return sets


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """For each non-empty set the smallest value under each of the forest's permutations."""
    begins = np.cumsum([0, *[len(s) for s in sets[:-1]]])
    flat = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    return np.column_stack([np.minimum.reduceat(flat * odd, begins) for odd in _ODD])


def sketch(docs: DataFrame, width: int, key: str, text: str) -> DataFrame:
    """``key``, set size, set digest, tree regions and short signature of each row."""
    def scan(batches):
        for batch in words.slices(batches, most=1 << 20):
            sets = shingle_sets(batch.column("text"), width)
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            digest = np.zeros(len(sets), np.int64)
            regions = np.zeros((len(sets), TREES), np.int64)
            short = np.zeros((len(sets), VALUES), np.uint8)
            if len(full):
                some = [sets[i] for i in full]
                digest[full] = [int(words.mix(s).sum().view(np.int64)) for s in some]
                values = _signatures(some)
                parts = values.reshape(len(full), TREES, PREFIX).astype(np.uint64)
                region = np.broadcast_to(np.arange(TREES, dtype=np.uint64), parts.shape[:2]).copy()
                for k in range(PREFIX):
                    region = words.mix(region * np.uint64(3) + parts[:, :, k])
                regions[full] = region.view(np.int64)
                short[full] = (values >> np.uint32(24)) ^ (values & np.uint32(255))
            lists = pa.ListArray.from_arrays(np.arange(0, len(sets) * TREES + 1, TREES, dtype=np.int32),
                                             pa.array(regions.reshape(-1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(sizes, pa.int64()), pa.array(digest, mask=sizes == 0), lists,
                 pa.array([x.tobytes() for x in short], pa.binary())],
                ["key", "size", "digest", "regions", "short"])

    return docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text")).mapInArrow(
        scan, "key bigint, size bigint, digest bigint, regions array<bigint>, short binary")


def join_alike(count: int, alike: Callable[[int], np.ndarray],
               group: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect the same items as all pairs would for which ``alike`` holds.

    Items that are connected already are not compared again: those of the largest group get no
    turn, so a group of copies takes one pass, not one for each pair.  ``group`` holds numbers
    of groups known before and is brought up to date.
    """
    group = np.arange(count) if group is None else group
    links, waiting, largest, i = [], np.ones(count, bool), -1, 0
    while True:
        waiting[i] = False
        near = np.flatnonzero((group != group[i]) & alike(i))
        if len(near):
            others, first = np.unique(group[near], return_index=True)
            links += [(i, int(j)) for j in near[first]]
            joined = np.zeros(int(group.max()) + 1, bool)
            joined[others] = True
            group[joined[group]] = group[i]
        if len(near) or largest < 0:
            largest = int(np.bincount(group).argmax())
        left = waiting & (group != largest)
        i = int(left.argmax())
        if not left[i]:
            return links


def join_region(short: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Links between the rows of a region that have ``least`` signature values in common.

    Too many rows are split by each tree in turn, and the parts again, until they are small or
    share the prefixes of ``_SPLIT_TREES`` trees; then all their pairs are compared.
    """
    trees = np.ascontiguousarray(short).view(np.uint32)  # the short values of a tree's prefix
    group, links = np.arange(len(short)), []

    def compare(rows: np.ndarray, first: int) -> None:
        nonlocal group
        numbers, own = np.unique(group[rows], return_inverse=True)
        if len(numbers) == 1:
            return
        if len(rows) > _REGION_ROWS:
            differ = (trees[rows] != trees[rows[0]]).any(axis=0)
            if TREES - differ.sum() < _SPLIT_TREES:
                for tree in np.flatnonzero(differ[first:]) + first:
                    order = rows[np.argsort(trees[rows, tree], kind="stable")]
                    value = trees[order, tree]
                    bounds = np.concatenate([[0], np.flatnonzero(value[1:] != value[:-1]) + 1, [len(order)]])
                    for k in np.flatnonzero(np.diff(bounds) > 1):
                        compare(order[bounds[k]:bounds[k + 1]], tree + 1)
                return
        signs = short[rows]
        found = join_alike(len(rows), lambda i: (signs == signs[i]).sum(axis=1) >= least, own)
        if found:
            links.extend((int(rows[i]), int(rows[j])) for i, j in found)
            renamed = np.arange(len(group))
            renamed[group[rows]] = numbers[own]
            group = renamed[group]

    compare(np.arange(len(short)), 0)
    return links


def _runs(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Tables in which no run of equal ``column`` values is cut, from sorted batches."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch.column(column).to_numpy()
        changes = np.flatnonzero(values[1:] != values[:-1]) + 1
        start = 0
        if kept and len(values) and kept[-1].column(column)[-1].as_py() != values[0]:
            yield pa.Table.from_batches(kept)
            kept = []
        if len(changes):
            start = int(changes[-1])
            yield pa.Table.from_batches([*kept, batch.slice(0, start)])
            kept = []
        if batch.num_rows > start:
            kept.append(batch.slice(start))
    if kept:
        yield pa.Table.from_batches(kept)


def _link_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the documents of each region whose signatures agree."""
    least = int(_AGREE * VALUES)
    for table in _runs(batches, "region"):
        table = table.combine_chunks()
        region, digest = table["region"].to_numpy(), table["digest"].to_numpy()
        short = np.frombuffer(b"".join(table["short"].to_pylist()), np.uint8).reshape(-1, VALUES)
        bounds = np.concatenate([[0], np.flatnonzero(region[1:] != region[:-1]) + 1, [len(region)]])
        sizes = np.diff(bounds)
        pairs = bounds[:-1][sizes == 2]
        good = pairs[(short[pairs] == short[pairs + 1]).sum(axis=1) >= least]
        links = [np.column_stack([digest[good], digest[good + 1]])]
        for low, size in zip(bounds[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            own = short[low:low + size]
            found = (join_region(own, least) if size > _REGION_ROWS else
                     join_alike(size, lambda i: (own == own[i]).sum(axis=1) >= least))
            if found:
                links.append(digest[low + np.array(found)])
        links = np.concatenate(links)
        yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])


def _link_sets(width: int, percent: int):
    """Links between the texts of each group that are similar enough on their full sets."""
    def scan(batches):
        for table in _runs(batches, "part"):
            part = table["part"].combine_chunks().to_numpy()
            bounds = np.concatenate([[0], np.flatnonzero(part[1:] != part[:-1]) + 1, [len(part)]])
            links = []
            for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                own = table.slice(low, high - low)
                sets = [s for batch in words.slices(iter(own.to_batches()))
                        for s in shingle_sets(batch.column("text"), width)]
                # Two rows may share an id: only the text that belongs to the digest counts.
                digest = own["digest"].to_numpy()
                right = [k for k, s in enumerate(sets) if int(words.mix(s).sum().view(np.int64)) == digest[k]]
                if len(right) < 2:
                    continue
                sets, digest = [sets[k] for k in right], digest[right]
                sizes = np.array([len(s) for s in sets])
                begins = np.cumsum(sizes) - sizes
                number = np.unique(np.concatenate(sets), return_inverse=True)[1].reshape(-1)
                mark = np.zeros(int(number.max()) + 1, bool)

                def alike(i: int) -> np.ndarray:
                    mine = number[begins[i]:begins[i] + sizes[i]]
                    mark[mine] = True
                    both = np.add.reduceat(mark[number], begins, dtype=np.int64)
                    mark[mine] = False
                    return 100 * both >= percent * (sizes + sizes[i] - both)

                found = join_alike(len(sets), alike)
                links += [(digest[i], digest[j]) for i, j in found]
            a, b = np.array(links, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
    return scan


def _forest(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """``digest``, ``short`` and ``region`` of each set, once for every region in which it is compared.

    A region with more different sets than a task takes is left out; its sets meet in the
    regions that two such trees have in common.
    """
    forest = sets.select("digest", "short", F.explode("regions").alias("region"))
    busy = (rows.filter("size > 0").select(F.explode("regions").alias("region"))
            .groupBy("region").count().filter(F.col("count") > _TASK_SETS).select("region").checkpoint())
    if busy.isEmpty():
        return forest
    # Copies of a text count once.
    crowded = (forest.select("region").join(F.broadcast(busy), "region").groupBy("region").count()
               .filter(F.col("count") > _TASK_SETS).select("region").checkpoint())
    many = forest.join(F.broadcast(crowded), "region", "left_semi")
    both = (many.join(many.select("digest", F.col("region").alias("other")), "digest").filter("region < other")
            .select("digest", "short", F.xxhash64("region", "other").alias("region")))
    return forest.join(F.broadcast(crowded), "region", "left_anti").select("digest", "short", "region").union(both)


def near_duplicates(docs: DataFrame, width: int = SHINGLE, percent: int = PERCENT, *,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every document.

    Documents are linked if their shingle sets share at least ``percent`` hundredths of their
    union; the component's id is the smallest key that links lead to.  Texts without words
    are linked with nothing and keep their own key.  Rows that repeat a key are compared by
    their own texts, and a null key never names a component that has another.
    """
    shared_dir(docs.sparkSession)
    rows = sketch(docs, width, key, text).checkpoint()
    sets = (rows.filter("size > 0").groupBy("digest")
            .agg(F.min("key").alias("first"), F.any_value("regions").alias("regions"),
                 F.any_value("short").alias("short")))
    links = (_forest(rows, sets).repartition("region").sortWithinPartitions("region", "digest")
             .mapInArrow(_link_regions, "a bigint, b bigint"))
    groups = components(links)
    members = groups.union(groups.select("root", "root").distinct()).toDF("digest", "group")
    sizes = members.groupBy("group").agg(F.ceil(F.count("*") / _GROUP_SETS).alias("blocks"))
    block = F.pmod("digest", F.col("blocks"))
    # A group of several blocks is compared block by block; a text goes to every pair with its block.
    parts = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                        lambda x: F.xxhash64("group", F.least(x, block), F.greatest(x, block)))
    named = members.join(sizes, "group").join(sets.select("digest", "first"), "digest").select(
        "digest", "first", F.explode(parts).alias("part"))
    texts = docs.select(F.col(key).cast("bigint").alias("first"), F.col(text).alias("text"))
    checked = (texts.join(named, "first").select("part", "digest", "text")
               .repartition("part").sortWithinPartitions("part", "digest")
               .mapInArrow(_link_sets(width, percent), "a bigint, b bigint"))
    found = components(checked)
    roots = (rows.filter("size > 0").select("digest", "key").join(found, F.col("digest") == F.col("node"), "left")
             .select("key", "digest", F.coalesce("root", "digest").alias("root")))
    names = roots.groupBy("root").agg(F.min("key").alias("component_id"))
    by_set = roots.select("digest", "root").distinct().join(names, "root").select("digest", "component_id")
    return (rows.select("key", "size", "digest").join(by_set, "digest", "left")
            .select(F.col("key").alias(key), F.col("size").alias("n_shingles"),
                    F.when(F.col("size") == 0, F.col("key")).otherwise(F.col("component_id")).alias("component_id")))


def keep_one(docs: DataFrame, width: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """The documents without near-duplicates: of each component the one with the smallest id.

    Of several rows with that id one stays; rows without an id all stay.
    """
    found = near_duplicates(docs.select("doc_id", "text"), width, percent)
    kept = found.filter("doc_id = component_id").select(F.col("doc_id").alias("_kept")).distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    same = W.partitionBy("_row.doc_id").orderBy(F.xxhash64("_row.text"))
    return (rows.join(kept, F.col("_row.doc_id") == F.col("_kept"), "left")
            .filter("_kept is not null or _row.doc_id is null")
            .withColumn("_number", F.row_number().over(same))
            .filter("_number = 1 or _kept is null").select("_row.*"))
