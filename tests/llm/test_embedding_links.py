"""Links between vectors against all pairs in double precision."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from theftlens.llm import embedding_links as el


def by_hand(rows, least):
    """Number of links and smallest id of the component of each (id, vector, label)."""
    def usable(v, label):
        return label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)

    n = len(rows)
    near = np.zeros((n, n), bool)
    for i, (_, v, label) in enumerate(rows):
        for j, (_, w, other) in enumerate(rows):
            if i != j and label == other and usable(v, label) and usable(w, other) and len(v) == len(w):
                a, b = np.float32(v).astype(float), np.float32(w).astype(float)
                near[i, j] = a @ b / np.sqrt((a @ a) * (b @ b)) >= least
    root = list(range(n))
    changed = True
    while changed:
        changed = False
        for i in range(n):
            least_root = min([root[i], *(root[j] for j in np.flatnonzero(near[i]))])
            changed |= least_root != root[i]
            root[i] = least_root
    return [(rows[i][0], int(near[i].sum()), min(rows[j][0] for j in range(n) if root[j] == root[i]))
            for i in range(n)]


def made_up(rng, count, size):
    """Vectors in clusters of several widths, copies, scaled copies and rows without a direction."""
    centres = rng.normal(size=(12, size))
    rows = []
    for i in range(count):
        v = centres[rng.integers(12)] + rng.normal(size=size) * rng.choice([0.02, 0.25, 0.4, 2.0])
        rows.append([float(np.float32(x)) for x in v])
    for i in range(0, count, 9):
        rows[i] = rows[7]
    rows[11] = [3.0 * x for x in rows[10]]
    rows[12], rows[13], rows[14] = None, [], [0.0] * size
    rows[15], rows[16] = [None, *rows[15][1:]], [float("nan"), *rows[16][1:]]
    rows[17] = rows[17][:-1]
    labels = [None if i % 31 == 0 else i % 3 // 2 for i in range(count)]
    return [(1000 - i, v, label) for i, (v, label) in enumerate(zip(rows, labels))]


@pytest.mark.parametrize(("cell", "unit"), [(10_000, 1 << 14), (20, 1 << 14), (40, 16)])
def test_all_links_are_found(spark, monkeypatch, cell, unit):
    monkeypatch.setattr(el, "_UNIT", unit)
    rows = made_up(np.random.default_rng(5), 400, 6)
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id bigint, embedding array<float>, label int, node int")
    found = el.embedding_links(table, 0.93, cell)
    assert sorted(map(tuple, found.collect())) == sorted(by_hand(rows, 0.93))


def test_no_rows(spark):
    table = spark.createDataFrame([], "vec_id bigint, embedding array<double>, label string")
    assert el.embedding_links(table).collect() == []


def test_cells_prune(spark):
    """Far clusters aren't compared with one another."""
    pivots = {"8:0": np.eye(4)}
    near = np.eye(4, dtype="<f4") + np.float32(0.01)
    batch = pa.RecordBatch.from_arrays(
        [pa.array(["8:0"] * 4), pa.array(range(4), pa.int64()), pa.array([1] * 4, pa.int64()),
         pa.array([v.tobytes() for v in near]), pa.array(range(4), pa.int32()), pa.array([0.02] * 4)],
        ["kind", "node", "copies", "code", "home", "angle"])
    out = next(el._visits(pivots, {("8:0", i): 0.02 for i in range(4)}, 0.3, "<f4")([batch]))
    assert out.column("visits").to_pylist() == [[]] * 4
