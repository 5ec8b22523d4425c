"""Links between vectors of one label whose cosine reaches a bound, by an exact metric range join.

The angle between vectors is a metric, so the triangle inequality holds.  Some vectors of each
label are its pivots, and every vector has its home in the cell of the nearest one.  A vector
can only be near one that lives in another cell if its angle to that cell's pivot is at most

* the angle to its own pivot plus twice the range, and
* the cell's radius plus the range;

it is sent to those cells as a guest.  Each cell then compares its own vectors with all that came,
without any other cell.  A cell with many vectors is cut into units of at most ``_UNIT`` of them,
which see the same guests, so a task holds one unit and lets the guests pass in small blocks.
Equal vectors are taken together first and count with their number.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from theftlens.llm.components import components
from theftlens.session import shared_dir

CELL = 2048  # vectors of a label for each pivot
_PIVOTS = 4096  # pivots of all labels together at most, so that every task can hold them
_UNIT = 1 << 14
_BLOCK = 256
_SLACK = 1e-6  # radians by which rounding may change an angle, with ample room


def _rows(column: pa.Array, width: str) -> list[np.ndarray | None]:
    """The vectors that have a direction; None for the others."""
    own = []
    for value in column:
        vector = value.values.to_numpy(zero_copy_only=False).astype(width) if value.is_valid else None
        fine = vector is not None and len(vector) and np.isfinite(vector).all() and vector.any()
        own.append(vector if fine else None)
    return own


def _scan(width: str):
    """A 64-bit name for each label and vector, and the vector's bytes."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [None if v is None else (v + 0.0).tobytes() for v in _rows(batch.column("vector"), width)]
            labels = batch.column("label").to_pylist()
            codes = [None if label is None else code for label, code in zip(labels, codes)]
            nodes = [None if code is None else int.from_bytes(
                hashlib.blake2b(f"{label}:".encode() + code, digest_size=8).digest(), "little", signed=True)
                for label, code in zip(labels, codes)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("label"), pa.array(nodes, pa.int64()),
                 pa.array(codes, pa.binary())], ["key", "label", "node", "code"])
    return scan


def _unit_vectors(codes: list[bytes], width: str) -> np.ndarray:
    """Vectors of one length, scaled to length 1 in double precision."""
    vectors = np.frombuffer(b"".join(codes), width).reshape(len(codes), -1).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _angles(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(vectors @ pivots.T, -1.0, 1.0))


def _by_label(batch: pa.RecordBatch) -> Iterator[tuple[object, np.ndarray]]:
    """The rows of each kind: label and number of bytes."""
    kinds: dict[object, list[int]] = {}
    for i, kind in enumerate(batch.column("kind").to_pylist()):
        kinds.setdefault(kind, []).append(i)
    yield from ((kind, np.array(rows)) for kind, rows in kinds.items())


def _homes(pivots: dict[str, np.ndarray], width: str):
    """The nearest pivot of each vector and the angle to it; a kind without pivots is one cell."""
    def scan(batches):
        for batch in batches:
            home, angle = np.zeros(batch.num_rows, np.int32), np.full(batch.num_rows, math.pi)
            for kind, rows in _by_label(batch):
                if kind in pivots:
                    codes = batch.column("code").take(pa.array(rows)).to_pylist()
                    found = _angles(_unit_vectors(codes, width), pivots[kind])
                    home[rows], angle[rows] = found.argmin(axis=1), found.min(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("kind", "node", "first", "copies", "code")), pa.array(home),
                 pa.array(angle)], ["kind", "node", "first", "copies", "code", "home", "angle"])
    return scan


def _visits(pivots: dict[str, np.ndarray], radius: dict[tuple[str, int], float], reach: float, width: str):
    """For each vector the other cells that may hold a vector in reach."""
    def scan(batches):
        for batch in batches:
            cells: list[np.ndarray] = [np.zeros(0, np.int32)] * batch.num_rows
            home, angle = batch.column("home").to_numpy(), batch.column("angle").to_numpy()
            for kind, rows in _by_label(batch):
                if kind not in pivots:
                    continue
                codes = batch.column("code").take(pa.array(rows)).to_pylist()
                found = _angles(_unit_vectors(codes, width), pivots[kind])
                far = np.array([radius.get((kind, i), -math.inf) for i in range(len(pivots[kind]))])
                near = found <= np.minimum(angle[rows, None] + 2 * reach, far + reach) + _SLACK
                near[np.arange(len(rows)), home[rows]] = False
                for row, cell in zip(rows.tolist(), near):
                    cells[row] = np.flatnonzero(cell).astype(np.int32)
            visits = pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *map(len, cells)]), pa.int32()),
                pa.array(np.concatenate([*cells, np.zeros(0, np.int32)])))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("kind", "node", "copies", "code", "home")), visits],
                ["kind", "node", "copies", "code", "home", "visits"])
    return scan


class _Unit:
    """The vectors of one unit, with what is known of their links so far."""

    def __init__(self, rows: list[pa.RecordBatch], least: float, width: str):
        table = pa.Table.from_batches(rows)
        self.node = table["node"].to_numpy()
        self.exact = _unit_vectors(table["code"].to_pylist(), width)
        self.rough = self.exact.astype(np.float32)
        self.links = np.zeros(len(self.node), np.int64)
        self.group = np.arange(len(self.node))
        self.least, self.width = least, width
        # More than single precision can be wrong by for vectors of this many components.
        self.doubt = (self.exact.shape[1] + 8) * 2.0 ** -23

    def roots(self) -> np.ndarray:
        """The smallest row of each row's group; groups hang under smaller rows only."""
        while (self.group != (above := self.group[self.group])).any():
            self.group = above
        return self.group

    def meet(self, guests: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Count the links with these vectors; returns each linked guest with one of its partners."""
        node, copies = guests.column("node").to_numpy(), guests.column("copies").to_numpy()
        exact = _unit_vectors(guests.column("code").to_pylist(), self.width)
        cosine = exact.astype(np.float32) @ self.rough.T
        linked = cosine >= self.least
        guest, own = np.nonzero(np.abs(cosine - self.least) <= self.doubt)
        for k in range(0, len(guest), 1 << 14):
            g, o = guest[k:k + (1 << 14)], own[k:k + (1 << 14)]
            linked[g, o] = np.einsum("ij,ij->i", exact[g], self.exact[o]) >= self.least
        some = np.flatnonzero(linked.any(axis=1))
        linked = linked[some]
        self.links += copies[some] @ linked
        for row in linked[linked.sum(axis=1) > 1]:
            found = np.unique(self.roots()[row])
            self.group[found] = found[0]
        return node[some], self.node[linked.argmax(axis=1)]


def _join(least: float, width: str):
    """``a``, ``b`` and ``links``: links that connect all linked vectors, and each vector's number of links."""
    def result(a, b, links) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                                           pa.array(links, pa.int64())], ["a", "b", "links"])

    def finished(unit: _Unit) -> pa.RecordBatch:
        return result(unit.node, unit.node[unit.roots()], unit.links)

    def scan(batches):
        # Each unit's own vectors come first, then all that it is compared with.
        name, rows, unit = None, [], None
        for batch in batches:
            names, guest = batch.column("unit").to_numpy(), batch.column("guest").to_numpy()
            cuts = np.flatnonzero((names[1:] != names[:-1]) | (guest[1:] != guest[:-1])) + 1
            for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                if low == high:
                    continue
                if names[low] != name:
                    if unit:
                        yield finished(unit)
                    name, rows, unit = names[low], [], None
                if not guest[low]:
                    rows.append(batch.slice(low, high - low))
                    continue
                if not rows:
                    continue
                unit = unit or _Unit(rows, least, width)
                for at in range(low, high, _BLOCK):
                    a, b = unit.meet(batch.slice(at, min(_BLOCK, high - at)))
                    yield result(a, b, np.zeros(len(a), np.int64))
        if unit:
            yield finished(unit)
    return scan


def _pivots(sets: DataFrame, cell: int, width: str) -> dict[str, np.ndarray]:
    """Random vectors of each kind as its pivots: one for every ``cell`` vectors, ``_PIVOTS`` in all at most."""
    kinds = sets.groupBy("kind").count().filter(F.col("count") > cell)
    total = kinds.agg(F.sum("count")).first()[0]
    if not total:
        return {}
    each = max(cell, math.ceil(total / _PIVOTS))
    # Names are random, so a range of names is a random choice.
    sample = (sets.join(F.broadcast(kinds.filter(F.col("count") > each)), "kind")
              .filter(F.abs(F.col("node") / 2.0 ** 63) < 1 / F.lit(each)).select("kind", "code"))
    found: dict[str, list[bytes]] = {}
    for row in sample.limit(2 * _PIVOTS).collect():
        found.setdefault(row.kind, []).append(bytes(row.code))
    return {kind: _unit_vectors(codes, width) for kind, codes in found.items()}


def embedding_links(vectors: DataFrame, least: float = 0.93, cell: int = CELL, *, key: str = "vec_id",
                    vector: str = "embedding", label: str = "label") -> DataFrame:
    """``key``, ``n_links`` and ``component_id`` of every row.

    Rows are linked if their labels are equal and the cosine of their vectors, in double precision,
    is at least ``least`` (above 0).  ``n_links`` counts the other rows linked with a row,
    ``component_id`` is the smallest key that links lead to.  A row with a null label, or with a
    vector that is null, empty, zero or holds a null or non-finite component, is linked with
    nothing, as are vectors of different lengths.  Rows that repeat a key each give a row; other
    columns are left out.  An empty table gives an empty result.
    """
    shared_dir(vectors.sparkSession)
    width = "<f4" if vectors.schema[vector].dataType.elementType == FloatType() else "<f8"
    label_type = vectors.schema[label].dataType.simpleString()
    rows = vectors.select(F.col(f"`{key}`").cast("bigint").alias("key"), F.col(f"`{label}`").alias("label"),
                          F.col(f"`{vector}`").alias("vector")).mapInArrow(
        _scan(width), f"key bigint, label {label_type}, node bigint, code binary")
    kind = F.concat_ws(":", F.octet_length("code").cast("string"), F.col("label").cast("string"))
    sets = (rows.filter("node is not null").groupBy("node")
            .agg(F.min("key").alias("first"), F.count("*").alias("copies"), F.any_value("code").alias("code"),
                 F.any_value(kind).alias("kind")).select("kind", "node", "first", "copies", "code").checkpoint())
    pivots = _pivots(sets, cell, width)
    homes = sets.mapInArrow(_homes(pivots, width), "kind string, node bigint, first bigint, copies bigint, "
                            "code binary, home int, angle double")
    sizes = homes.groupBy("kind", "home").agg(F.max("angle").alias("radius"), F.ceil(F.count("*") / _UNIT)
                                              .cast("int").alias("units")).checkpoint()
    named = sizes.filter(F.col("kind").isin(list(pivots))) if pivots else sizes.limit(0)
    radius = {(r.kind, r.home): r.radius for r in named.collect()}
    placed = homes.mapInArrow(_visits(pivots, radius, math.acos(least), width),
                              "kind string, node bigint, copies bigint, code binary, home int, visits array<int>")
    # A vector lives in one unit of its own cell, and is a guest of all units of the cells in reach.
    cells = sizes.select("kind", F.col("home").alias("cell"), "units")
    stays = F.array(F.struct(F.col("home").alias("cell"), F.lit(0).alias("guest")))
    comes = F.transform(F.concat("visits", F.array("home")), lambda c: F.struct(c.alias("cell"), F.lit(1).alias("guest")))
    part = F.when(F.col("guest") == 1, F.sequence(F.lit(0), F.col("units") - 1)).otherwise(
        F.array(F.pmod("node", "units").cast("int")))
    dealt = (placed.select("kind", "node", "copies", "code", F.inline(F.concat(stays, comes)))
             .join(cells, ["kind", "cell"])
             .select("kind", "cell", "guest", "node", "copies", "code", F.explode(part).alias("part")))
    links = (dealt.select(F.xxhash64("kind", "cell", "part").alias("unit"), "guest", "node", "copies", "code")
             .repartition("unit").sortWithinPartitions("unit", "guest")
             .mapInArrow(_join(least, width), "a bigint, b bigint, links bigint").checkpoint())
    counts = links.groupBy("a").agg((F.sum("links") - 1).alias("n_links")).withColumnRenamed("a", "node")
    groups = components(links.select("a", "b"))
    members = (sets.select("node", "first").join(groups, "node", "left")
               .select("node", "first", F.coalesce("root", "node").alias("root")))
    names = members.groupBy("root").agg(F.min("first").alias("component_id"))
    known = members.join(names, "root").join(counts, "node").select("node", "n_links", "component_id")
    return (rows.select("key", "node").join(known, "node", "left")
            .select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"),
                    F.coalesce("component_id", "key").alias("component_id")))
