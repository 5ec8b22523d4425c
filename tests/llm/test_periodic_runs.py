"""Periodic runs against a search of every period at every place."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from theftlens.llm import periodic_runs


def by_hand(words):
    """Maximal stretches with their smallest period, at least four periods and six words long."""
    found, n = [], len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            if words[i] != words[i + q]:
                i += 1
                continue
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            own = words[start:start + length]
            smaller = any(own[p:] == own[:-p] for p in range(1, q))
            if length >= max(6, 4 * q) and not smaller:
                found.append((start, length, q))
    return sorted(found, key=lambda r: (r[0], r[2]))


def by_hand_collapsed(words):
    gone = {i for s, n, q in by_hand(words) for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=9), st.integers(1, 7)), max_size=6))
def test_all_runs_are_found(parts):
    words = [w for own, times in parts for w in own * times]
    assert periodic_runs.find(np.array(words, np.int64)) == by_hand(words)


def test_long_periods():
    rng = np.random.default_rng(3)
    for period in (50, 64, 129, 500):
        own = rng.integers(0, 40, period).tolist()
        words = rng.integers(0, 40, 77).tolist() + own * 4 + own[:9] + [99]
        assert periodic_runs.find(np.array(words)) == by_hand(words)


def test_texts(spark):
    loop = "buy now " * 5
    rows = [(1, f"So\t{loop}or never"), (2, None), (3, " \n"), (4, "a b c"), (4, "a b c"),
            (5, "é " * 7 + "É"), (6, "x y " * 40_000 + "end")]
    docs = spark.createDataFrame([(*r, "other") for r in rows], "doc_id bigint, text string, runs string")
    found = sorted(periodic_runs.periodic_runs(docs).collect(), key=lambda r: (r.doc_id, r.collapsed))
    assert [r.doc_id for r in found] == [1, 2, 3, 4, 4, 5, 6]
    for row, (_, text) in zip(found, rows):
        words = (text or "").split()
        if len(words) < 1000:
            assert [tuple(r) for r in row.runs] == by_hand(words)
            assert row.collapsed == by_hand_collapsed(words)
    assert found[0].collapsed == "So buy now or never"
    assert found[-1].collapsed == "x y end" and found[-1].runs[0].length == 80_000
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0
