"""Packing of tokenised documents into fixed-length sequences with little padding.

Documents are cut into pieces of at most one sequence.  Pieces are dealt at random into
groups, and each group is packed on its own: longest piece first, into the first sequence
with room for it.  A tournament tree over the sequences' free room finds that sequence in
logarithmic time.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from theftlens.llm import subwords, words

LENGTH = 2048
END = 1
GROUP_ROWS = 20_000

_PIECE = "key bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


def first_fit(sizes: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each size, placed in descending order into the first bin with room."""
    leaves = 1 << max(0, (len(sizes) - 1).bit_length())
    free = [room] * (2 * leaves)  # each inner node holds the most room below it
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for k in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[k]), 1
        while node < leaves:
            node *= 2
            if free[node] < size:
                node += 1
        bins[k], offsets[k] = node - leaves, room - free[node]
        free[node] -= size
        while node > 1:
            node //= 2
            most = max(free[2 * node], free[2 * node + 1])
            if free[node] == most:
                break
            free[node] = most
    return bins, offsets


def pieces(docs: DataFrame, vocabulary: str, length: int = LENGTH, *, key: str = "doc_id",
           text: str = "text", keep_ids: bool = False) -> DataFrame:
    """Tokenise documents, add the end id, and cut them into pieces of at most ``length``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = _PIECE + (", ids array<int>" if keep_ids else "")

    def cut(batches):
        encode = subwords.encoder(shared.value).encode
        for batch in words.slices(batches):
            data, offsets = words.utf8(batch.column("text"))
            starts, ends, doc = words.spans(data, offsets)
            _, first, number = np.unique(words.hashes(data, starts, ends), return_index=True,
                                         return_inverse=True)
            ids, begins = encode(data, starts[first], ends[first])
            ids, begins = subwords.gather(ids, begins, number.reshape(-1))
            edges = begins[np.searchsorted(doc, np.arange(batch.num_rows + 1))]
            out = []
            for k, name in enumerate(batch.column("key").to_pylist()):
                own = np.append(ids[edges[k]:edges[k + 1]], END).astype("<u4")
                for at in range(0, len(own), length):
                    part = own[at:at + length]
                    out.append((name, at, len(part), zlib.crc32(part.tobytes()), len(own), part))
            columns = list(zip(*out))
            arrays = [pa.array(c, pa.int64()) for c in columns[:5]]
            if keep_ids:
                arrays.append(pa.array(columns[5], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(arrays, [x.split()[0] for x in schema.split(", ")])

    return docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text")).mapInArrow(
        cut, schema)


def pack(docs: DataFrame, vocabulary: str, length: int = LENGTH, *, group_rows: int = GROUP_ROWS,
         key: str = "doc_id", text: str = "text", keep_ids: bool = False) -> DataFrame:
    """One row per piece with its sequence (``sequence_id``) and place there (``offset``).

    ``start`` counts the document's ids before the piece, ``doc_tokens`` all of its ids with
    the end id, and ``ids_crc32`` is the checksum of the piece's ids as little-endian 32-bit
    values.  An empty or null text is one end id; rows without a key are packed like others.
    ``keep_ids`` adds the ids themselves.
    """
    groups = max(1, math.ceil(docs.count() / group_rows))
    parts = pieces(docs, vocabulary, length, key=key, text=text, keep_ids=keep_ids)
    dealt = parts.withColumn("group", F.pmod(F.xxhash64("key", "start", "ids_crc32"), F.lit(groups)))

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")])
        bins, offsets = first_fit(table["length"].to_numpy(), length)
        ids = table["group"].to_numpy() * (1 << 32) + bins
        return table.drop_columns("group").append_column("sequence_id", pa.array(ids)).append_column(
            "offset", pa.array(offsets))

    schema = StructType([*parts.schema.fields, StructField("sequence_id", LongType()),
                         StructField("offset", LongType())])
    return dealt.groupBy("group").applyInArrow(place, schema).withColumnRenamed("key", key)
