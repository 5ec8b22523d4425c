"""Catalog, lookup-log and approximate queries."""

import math

import pytest
from theftlens.plans import catalog as c
from theftlens.plans import reports


def test_pages_cover_search_once(spark, sf001):
    found = c.country_brand_search(spark, sf001, "arvenia").count()
    seen = []
    for number in range(found + 1):
        seen += [r.brand_id for r in c.country_brand_page(spark, sf001, "ARVENIA", 3, number).collect()]
    assert len(seen) == found == len(set(seen))
    assert c.country_brand_page(spark, sf001, "Arvenia", 2, 999).count() == 0


def _exact_rank_bounds(values, q):
    values = sorted(values)
    n = len(values)
    lo = min(max(math.floor((q - 0.01) * n), 1), n)
    hi = min(max(math.ceil((q + 0.01) * n), 1), n)
    return values[lo - 1], values[hi - 1]


def _cache_replay(asks, ttl):
    """Plain-Python replay of an answer cache that forgets a brand idle for over ``ttl``."""
    out = {}
    for key in {a[0].lower() for a in asks}:
        mine = sorted((t, i, ok) for b, i, t, ok in asks if b.lower() == key)
        cached, prev, hits, avoided, sessions = False, None, 0, 0, 0
        for t, _, ok in mine:
            if prev is None or t - prev > ttl:
                sessions += 1
                cached = False
            if cached:
                hits += 1
                avoided += not ok
            else:
                cached = ok
            prev = t
        out[key] = (len(mine), hits, len(mine) - hits, avoided, sessions)
    return out
