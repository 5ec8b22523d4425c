"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Tasks that read Arrow batches use these helpers instead of building one Python string per
word: a batch is cut into slices of a few megabytes, words are found by comparing bytes,
and each word becomes a 64-bit hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 22
_LONG_WORD = 64

# Bytes that separate words: the space and the control characters 9 to 13.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Rows of ``batches`` in pieces of about ``most`` text bytes; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = utf8(batch.column(column))
        begin = 0
        while begin < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[begin] + most, "right")) - 1
            end = min(max(end, begin + 1), batch.num_rows)
            yield batch.slice(begin, end - begin)
            begin = end


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of these texts alone and the offsets of each text in them; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = NOT_SPACE,
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end and text number of every word, a longest run of ``inside`` bytes."""
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = inside[data]
    here = word[1:-1]
    first, last = here & ~word[:-2], here & ~word[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] |= here[cuts]
    last[cuts - 1] |= here[cuts - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(offsets, starts, "right") - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits; one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes (FNV-1a; BLAKE2 for words over 64 bytes)."""
    length = np.minimum(ends - starts, _LONG_WORD + 1).astype(np.uint8)
    order = np.argsort(length, kind="stable")[::-1]
    begin = starts[order]
    longer = len(length) - np.cumsum(np.bincount(length, minlength=_LONG_WORD + 2))
    value = np.full(len(length), 0xCBF29CE484222325, np.uint64)
    for k in range(_LONG_WORD):
        n = int(longer[k])
        if not n:
            break
        part = value[:n]
        part ^= data[begin[:n] + k]
        part *= np.uint64(0x100000001B3)
    for i in range(int(longer[_LONG_WORD])):
        word = data[begin[i]:ends[order[i]]].tobytes()
        value[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    out = np.empty_like(value)
    out[order] = value
    return mix(out)
