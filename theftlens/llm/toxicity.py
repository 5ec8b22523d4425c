"""Toxicity classifier: FTRL-proximal logistic regression over hashed word n-grams.

A text's features are its distinct words, word stems of several lengths, neighbouring word
pairs and pairs with one word between, hashed into a fixed number of slots.  Every slot has
its own learning rate, and an L1 penalty leaves few slots with a weight, so the model that is
sent to the tasks stays small.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from theftlens.llm import words
from theftlens.llm.decontaminate import split_words

BITS = 20
MAX_ROWS = 16_000  # labelled rows that the model is fitted on, chosen by hash
_STEM_BYTES = (4, 5, 6, 7)  # words that share a root but not an ending share a stem


def features(texts: pa.Array, bits: int = BITS) -> list[np.ndarray]:
    """The distinct feature slots of each text."""
    data, starts, ends, first = split_words(texts)
    word = words.hashes(data, starts, ends)
    stems = [words.hashes(data, starts, np.minimum(ends, starts + size)) for size in _STEM_BYTES]
    shift = np.uint64(64 - bits)
    word_slot = word >> shift
    stem_slots = [words.mix(stem + np.uint64(1)) >> shift for stem in stems]
    pair_slot = words.mix(word[:-1] * np.uint64(3) + word[1:]) >> shift
    skip_slot = words.mix(word[:-2] * np.uint64(5) + word[2:]) >> shift
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        slots = np.concatenate([word_slot[a:b], *[x[a:b] for x in stem_slots], pair_slot[a:max(a, b - 1)],
                                skip_slot[a:max(a, b - 2)]])
        out.append(np.unique(slots).astype(np.int32))
    return out


def fit(rows: list[tuple[np.ndarray, float]], bits: int = BITS, *, alpha: float = 3.0,
        beta: float = 1.0, l1: float = 5.0, l2: float = 0.1, passes: int = 8) -> np.ndarray:
    """Weights of all slots, the last one for the constant, learned row by row."""
    size = 1 << bits
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    order = np.random.default_rng(0)
    strength = np.full(size + 1, l1)
    strength[size] = 0.0

    def weights(at) -> np.ndarray:
        over = np.abs(z[at]) - strength[at]
        return np.where(over > 0, -np.sign(z[at]) * over / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0)

    for _ in range(passes):
        for k in order.permutation(len(rows)):
            slots, label = rows[k]
            at = np.append(slots, size)
            w = weights(at)
            slope = _logistic(w.sum()) - label
            sigma = (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / alpha
            z[at] += slope - sigma * w
            n[at] += slope * slope
    return weights(slice(None))


def _logistic(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))


def train(docs: DataFrame, labels: DataFrame, *, bits: int = BITS, max_rows: int = MAX_ROWS,
          key: str = "doc_id", text: str = "text", label: str = "toxic") -> np.ndarray:
    """Fit the weights on at most about ``max_rows`` labelled documents.

    Rows without a key or label are left out; a document labelled more than once counts as
    toxic if any label says so.  Without labelled rows every weight is zero.
    """
    known = (labels.select(F.col(key).alias("k"), F.col(label).cast("double").alias("y"))
             .dropna().groupBy("k").agg(F.max("y").alias("y")))
    share = max_rows / max(known.count(), 1)
    chosen = known.filter(F.pmod(F.xxhash64("k", F.lit("fit")), F.lit(1 << 20)) < share * (1 << 20))
    rows = docs.select(F.col(key).alias("k"), F.col(text).alias("text")).join(chosen, "k")

    def slots(batches):
        for batch in words.slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("k"), pa.array(features(batch.column("text"), bits), pa.list_(pa.int32())),
                 batch.column("y")], ["k", "slots", "y"])

    def learn(batches):
        seen = []
        for batch in batches:
            seen += zip(batch.column("k").to_pylist(),
                        [np.array(x.values) for x in batch.column("slots")],
                        batch.column("y").to_pylist())
        seen.sort(key=lambda row: row[0])
        weights = fit([row[1:] for row in seen], bits)
        at = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(weights[at])], ["at", "w"])

    found = (rows.mapInArrow(slots, "k bigint, slots array<int>, y double").repartition(1)
             .mapInArrow(learn, "at bigint, w double").toPandas())
    weights = np.zeros((1 << bits) + 1)
    weights[found["at"].to_numpy(int)] = found["w"]
    return weights


def score(docs: DataFrame, weights: np.ndarray, *, bits: int = BITS, text: str = "text",
          name: str = "toxicity") -> DataFrame:
    """Add the probability (0 to 1) that a text is toxic as ``name``; null counts as empty."""
    out = docs.drop(name)
    at = np.flatnonzero(weights)
    sparse = docs.sparkSession.sparkContext.broadcast((at, weights[at]))

    def scan(batches):
        own = np.zeros((1 << bits) + 1)
        own[sparse.value[0]] = sparse.value[1]
        for batch in words.slices(batches, text):
            sums = [own[x].sum() + own[-1] for x in features(batch.column(text), bits)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_logistic(np.array(sums, float)))],
                                             [*batch.schema.names, name])

    return out.mapInArrow(scan, StructType([*out.schema.fields, StructField(name, DoubleType())]))


def remove_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that the classifier, learned from ``labels``, scores below ``threshold``."""
    name = "_toxicity" + max(docs.columns, key=len)  # longer than any column's own name
    scored = score(docs, train(docs, labels), name=name)
    return scored.filter(F.col(f"`{name}`") < threshold).select(*[f"`{c}`" for c in docs.columns])
