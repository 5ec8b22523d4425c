"""Runs of periodically repeated words in texts, and texts without the repetitions.

A run is a stretch of words in which words ``period`` apart are identical; it is repeated at
least ``REPEATS`` times and no neighbouring word would extend it.  Crawled pages and generated
texts hold such loops ("buy now buy now buy now buy now").

A run of period p overlaps with itself, shifted by p words, in at least (REPEATS - 1) * p words.
For each range of lags from q to 2q - 1, all word sequences of the least guaranteed overlap are
indexed; an occurrence and the next one in the same text, at such a lag, are a seed on the
diagonal of that lag.  A seed is extended word by word both ways.  A table holds how far each
lag's diagonal is covered already, so no stretch is extended twice.  The indexed sequences are at
least half as long again as the lag, so the next occurrence is always one period away, and the
work grows with the number of words times its logarithm, not with the pairs of occurrences.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from theftlens.llm import words

REPEATS = 4
LEAST_WORDS = 6

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _agree(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading items two arrays have in common."""
    done, step, size = 0, 16, min(len(a), len(b))
    while done < size:
        same = a[done:min(done + step, size)] == b[done:min(done + step, size)]
        if not same.all():
            return done + int(same.argmin())
        done, step = done + len(same), step * 2
    return size


def find(word: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in a sequence of word numbers, by start, then period."""
    word = word.astype(np.int64)
    runs, covered, count = [], {}, len(word)

    def pairs(values: np.ndarray, offset: int) -> np.ndarray:
        """One value for each two values ``offset`` apart."""
        return values[:-offset] * (count + 1) + values[offset:]

    def numbered(values: np.ndarray) -> np.ndarray:
        return np.unique(values, return_inverse=True)[1].reshape(-1)

    if count < LEAST_WORDS:
        return runs
    low, size = 1, 4  # lags from low to 2 * low - 1; block numbers the sequences of size words
    block = numbered(pairs(numbered(pairs(word, 1)), 2))
    while REPEATS * low <= count and len(block) > low:
        # Two overlapping blocks make 5, 6, 12, 24, ... words: the overlap that these lags guarantee.
        gram = pairs(block, low)
        order = np.argsort(gram, kind="stable")
        again = gram[order[1:]] == gram[order[:-1]]
        if not again.any():
            break
        first, lag = order[:-1][again], np.diff(order)[again]
        wanted = (lag >= low) & (lag < 2 * low)
        first, lag = first[wanted], lag[wanted]
        by_place = np.argsort(first, kind="stable")
        for i, q in zip(first[by_place].tolist(), lag[by_place].tolist()):
            if i < covered.get(q, 0):
                continue
            start = i - _agree(word[:i][::-1], word[q:i + q][::-1])
            end = i + q + _agree(word[i:], word[i + q:])
            covered[q] = end - q
            if end - start >= max(LEAST_WORDS, REPEATS * q):
                runs.append((start, end - start, q))
        low *= 2
        if low > 2:
            if len(block) <= size:
                break
            block, size = numbered(pairs(block, size)), size * 2
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _scan(batches):
    for batch in words.slices(batches):
        runs, collapsed = [], []
        for text in batch.column("text").cast(pa.large_binary()):
            own = (text.as_py() or b"").split()  # at the space and the control characters 9 to 13
            found = find(pa.array(own, pa.binary()).dictionary_encode().indices.to_numpy()) if own else []
            kept = np.ones(len(own), bool)
            for start, length, period in found:
                kept[start + period:start + length] = False
            runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
            collapsed.append(b" ".join(own if kept.all() else compress(own, kept.tolist())))
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.array(runs, _RUNS),
             pa.array(collapsed, pa.binary()).cast(pa.string())], ["key", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``runs`` (start, length and period in words, from 0) and ``collapsed`` of each row.

    ``collapsed`` is the text with one space between words, without the words that a run holds
    after its first period.  Words are separated by spaces and the control characters 9 to 13 and
    compared exactly.  A null or blank text has no runs and collapses to the empty text; repeated
    rows each give a row; other columns are left out.  An empty table gives an empty result.
    """
    return (docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
            .mapInArrow(_scan, f"key {docs.schema[key].dataType.simpleString()}, "
                               "runs array<struct<start bigint, length bigint, period bigint>>, collapsed string")
            .withColumnRenamed("key", key))
