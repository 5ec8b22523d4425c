"""Merges against a plain-Python statement of their rules on generated rows."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.conftest import broadcasting
from theftlens.operators import merge as m

KEYS = ["state", "make_model"]
VALUES = ["rank", "thefts"]
BASE_SCHEMA = "report_id long, state string, make_model string, rank int, thefts string"
FIX_SCHEMA = ("correction_id long, state string, make_model string, rank int, thefts string, "
              "submitted_at timestamp")

key_part = st.sampled_from([None, "a", "b", "a_b"])
value_rank = st.one_of(st.none(), st.integers(1, 3))
value_text = st.one_of(st.none(), st.sampled_from(["1", "2", "x"]))
base_rows = st.lists(st.tuples(key_part, key_part, value_rank, value_text), max_size=8)
fix_rows = st.lists(st.tuples(key_part, key_part, value_rank, value_text, st.integers(0, 3)),
                    max_size=6)
T0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def _expected_pairwise(base, fixes, upsert):
    out = []
    matched = set()
    for b in base:
        hits = [(i, f) for i, f in enumerate(fixes) if (f[1], f[2]) == (b[1], b[2])]
        if not hits:
            out.append(b)
        for i, f in hits:
            matched.add(i)
            out.append((b[0], b[1], b[2], f[3] if f[3] is not None else b[3],
                        f[4] if f[4] is not None else b[4]))
    if upsert:
        out += [(None, f[1], f[2], f[3], f[4]) for i, f in enumerate(fixes) if i not in matched]
    return sorted(out, key=repr)


def _expected_latest(base, fixes):
    groups = {}
    for f in fixes:
        groups.setdefault((f[1], f[2]), []).append(f)
    latest = {}
    for key, fs in groups.items():
        fs = sorted(fs, key=lambda f: (f[5], f[0]))
        rank = [f[3] for f in fs if f[3] is not None]
        text = [f[4] for f in fs if f[4] is not None]
        latest[key] = (rank[-1] if rank else None, text[-1] if text else None)
    out = []
    for b in base:
        if (b[1], b[2]) in latest:
            r, t = latest[(b[1], b[2])]
            out.append((b[0], b[1], b[2], r if r is not None else b[3], t if t is not None else b[4]))
        else:
            out.append(b)
    present = {(b[1], b[2]) for b in base}
    out += [(None, k[0], k[1], v[0], v[1]) for k, v in latest.items() if k not in present]
    return sorted(out, key=repr)


@settings(max_examples=25, deadline=None)
@given(base_rows, fix_rows, st.booleans())
def test_merges_match_rules(spark, base, fixes, on):
    with broadcasting(spark, on):
        _check_merges(spark, base, fixes)


def _check_merges(spark, base, fixes):
    b = [(i, *r) for i, r in enumerate(base)]
    f = [(100 + i, r[0], r[1], r[2], r[3], T0 + dt.timedelta(days=r[4])) for i, r in enumerate(fixes)]
    bdf = spark.createDataFrame(b, BASE_SCHEMA)
    fdf = spark.createDataFrame(f, FIX_SCHEMA)
    for mode, upsert in (("update", False), ("upsert", True)):
        got = sorted((tuple(r) for r in m.merge(bdf, fdf, KEYS, VALUES, mode)
                      .collect()), key=repr)
        assert got == _expected_pairwise(b, f, upsert)
    latest = m.latest_per_key(fdf, KEYS, VALUES)
    got = sorted((tuple(r) for r in m.merge(bdf, latest, KEYS, VALUES, "upsert")
                  .collect()), key=repr)
    assert got == _expected_latest(b, f)
