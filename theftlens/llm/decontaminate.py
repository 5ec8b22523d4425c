"""Search of documents for passages of benchmark items (Wu-Manber over words).

Benchmark items are cut into windows of consecutive words.  The search looks at the last
two words of the place where a window could end: a shift table says how far the next
possible end lies, most places are skipped, and where the shift is zero the bucket of
windows with those last words is compared word by word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from theftlens.llm import words

WINDOW = 10
BLOCK_BYTES = 16 << 20  # benchmark text that one search table holds
_SHIFT_BITS = 18

# Letters, digits and every character outside ASCII belong to words.
_INSIDE = np.zeros(256, bool)
_INSIDE[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes, word starts and ends in them, and the first word of each text."""
    data, offsets = words.utf8(texts)
    data = words.lower(data)
    starts, ends, text = words.spans(data, offsets, _INSIDE)
    return data, starts, ends, np.searchsorted(text, np.arange(len(texts) + 1))


def _ends(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of the last ``width`` words (one or two) at each word."""
    if width == 1:
        return hashes
    out = np.zeros_like(hashes)
    out[1:] = words.mix(hashes[:-1] * np.uint64(3) + hashes[1:])
    return out


class Search:
    """Shift table and suffix buckets for windows of one length."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.block = min(2, length)
        self.shift = np.full(1 << _SHIFT_BITS, length - self.block + 1, np.uint8)
        self.buckets: dict[int, dict[bytes, list[tuple[list[bytes], set[str]]]]] = {}

    def add(self, window: list[bytes], ends: np.ndarray, item: str) -> None:
        """``ends`` are the hashes of the last words at each word of ``window``."""
        for k in range(self.block - 1, self.length):
            slot = int(ends[k]) >> (64 - _SHIFT_BITS)
            self.shift[slot] = min(self.shift[slot], self.length - 1 - k)
        same = self.buckets.setdefault(int(ends[-1]), {}).setdefault(window[0], [])
        for known, items in same:
            if known == window:
                items.add(item)
                return
        same.append((window, {item}))

    def find(self, shifts: bytes, ends: np.ndarray, word, first: int, stop: int,
             ) -> Iterator[tuple[int, set[str]]]:
        """First word and items of every window between the words ``first`` and ``stop``."""
        at, back = first + self.length - 1, self.length - 1
        while at < stop:
            step = shifts[at]
            if step:
                at += step
                continue
            bucket = self.buckets.get(int(ends[at]))
            if bucket:
                for window, items in bucket.get(word(at - back), ()):
                    if all(word(at - back + k) == window[k] for k in range(1, self.length)):
                        yield at - back, items
            at += 1


def build(items: list[tuple[str, str]], window: int) -> list[Search]:
    """One search per window length; items shorter than ``window`` are one window."""
    found: dict[int, Search] = {}
    for item, text in items:
        data, starts, ends, _ = split_words(pa.array([text]))
        if not len(starts):
            continue
        hashes = words.hashes(data, starts, ends)
        parts = [data[a:b].tobytes() for a, b in zip(starts, ends)]
        length = min(window, len(parts))
        search = found.setdefault(length, Search(length))
        last = _ends(hashes, search.block)
        for k in range(len(parts) - length + 1):
            search.add(parts[k:k + length], last[k:k + length], item)
    return list(found.values())


def _scan(batch: pa.RecordBatch, text: str, searches: list[Search], known: bool) -> pa.RecordBatch:
    data, starts, ends, first = split_words(batch.column(text))
    hashes = words.hashes(data, starts, ends)
    tables = []
    for s in searches:
        last = _ends(hashes, s.block)
        tables.append((s, s.shift[last >> np.uint64(64 - _SHIFT_BITS)].tobytes(), last))

    def word(k: int) -> bytes:
        return data[starts[k]:ends[k]].tobytes()

    hits = batch.column("hits").to_pylist() if known else [[]] * batch.num_rows
    items = batch.column("items").to_pylist() if known else [[]] * batch.num_rows
    for row in range(batch.num_rows):
        low, high = int(first[row]), int(first[row + 1])
        spans, names = [tuple(x.values()) for x in hits[row]], set(items[row])
        for search, shifts, last in tables:
            for at, of in search.find(shifts, last, word, low, high):
                spans.append((at - low, at - low + search.length))
                names |= of
        merged: list[list[int]] = []
        for a, b in sorted(spans):
            if merged and a <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], b)
            else:
                merged.append([a, b])
        hits[row] = [{"start": a, "end": b} for a, b in merged]
        items[row] = sorted(names)
    columns = {n: batch.column(n) for n in batch.schema.names}
    columns |= {"n_words": pa.array(np.diff(first), pa.int64()),
                "hits": pa.array(hits, _HITS), "items": pa.array(items, pa.list_(pa.string()))}
    return pa.RecordBatch.from_pydict(columns)


_HITS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_ADDED = [
    StructField("n_words", LongType()),
    StructField("hits", ArrayType(StructType([StructField("start", LongType()),
                                              StructField("end", LongType())]))),
    StructField("items", ArrayType(StringType())),
]


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, *,
                  text: str = "text", item: str = "item_id", item_text: str = "text",
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``n_words``, ``hits`` (merged word ranges) and ``items`` (sorted ids) to documents.

    Words are runs of ASCII letters and digits and of other characters outside ASCII, with
    A-Z in lower case.  A benchmark item with fewer than ``window`` words is searched as a
    whole; one without words is never found.  A null text has no words, and existing columns
    with the added names are replaced.  Items without an id count as one with an empty id.  The benchmark is searched in blocks of
    ``block_bytes``, so the table sent to each task stays bounded however long it is.
    """
    names = [f.name for f in _ADDED]
    out = docs.drop(*names)
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("id"),
                             F.col(item_text).alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    plain = out.schema.fields
    for b in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == b)
        tables = docs.sparkSession.sparkContext.broadcast(
            build([(r.id, r.text) for r in part.collect()], window))

        def scan(batches, tables=tables, known=b > 0):
            for batch in words.slices(batches, text):
                yield _scan(batch, text, tables.value, known)

        out = out.mapInArrow(scan, StructType([*plain, *_ADDED]))
    return out


LEAST_WORDS = 5


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                        least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents that hold no passage of a benchmark item, with their own columns.

    Passages of fewer than ``least_words`` words don't count, so that an item of one common word
    doesn't remove every document that has it.
    """
    own = {c: f"_own_{c}" for c in docs.columns if c in [f.name for f in _ADDED]}
    found = find_passages(docs.withColumnsRenamed(own), benchmark, window)
    clean = ~F.exists("hits", lambda x: x["end"] - x["start"] >= least_words)
    return found.filter(clean).select(*[F.col(f"`{own.get(c, c)}`").alias(c) for c in docs.columns])
