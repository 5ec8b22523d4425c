"""Repairs of conversations against a search of all edits.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import re
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from theftlens.llm import conversation_repair as cr


def apply(turns, letters):
    """The repaired turns and the cost of edits, or None if they break a rule."""
    out, cost, rows = [], 0, iter(turns)

    def expected():
        return "user" if not out or out[-1][0][:1] in "sa" else "assistant"

    for edit in letters:
        cost += {"K": 0, "R": 2, "D": 3, "I": 2}[edit]
        if edit == "I":
            out.append((expected(), ""))
            continue
        role, text, fault = next(rows)
        if edit == "D":
            continue
        if fault in ("blank", "duplicate"):
            return None
        cost += fault == "truncated"
        out.append((role if edit == "K" else expected(), text))
    fine = re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in out))
    return (cost, letters, out) if fine else None


def by_hand(turns):
    """The cheapest of all edits with up to two insertions at each place."""
    inserts = ["", "I", "II"]
    found = []
    for edits in product("KRD", repeat=len(turns)):
        for more in product(inserts, repeat=len(turns) + 1):
            way = apply(turns, "".join(i + e for i, e in zip(more, edits)) + more[-1])
            if way:
                found.append(way)
    return min(found, key=lambda way: way[:2])


def repaired(turns):
    repair = cr.Repair()
    for role, _, fault in turns:
        repair.add(cr._symbol(role, fault))
    return repair.edits()


TURN = st.tuples(st.sampled_from(["system", "user", "assistant", "tool", ""]), st.just("x"),
                 st.sampled_from([None, None, "blank", "duplicate", "truncated"]))


@settings(max_examples=60, deadline=None)
@given(st.lists(TURN, max_size=4))
def test_short_conversations(turns):
    assert repaired(turns) == by_hand(turns)[:2]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(TURN, st.integers(1, 20)), max_size=8))
def test_long_runs(parts):
    """Powers of a run's matrix give what single steps give."""
    turns = [turn for turn, times in parts for _ in range(times)]
    ways = {0: (0, "")}
    for role, _, fault in turns:
        after = {}
        for state, (cost, letters) in ways.items():
            for end, (more, own) in cr._one_turn(cr._symbol(role, fault), state):
                way = (cost + more, letters + own)
                after[end] = min(after.get(end, way), way)
        ways = after
    expected = min((cost + 2 * len(cr._TAIL[state]), letters + cr._TAIL[state])
                   for state, (cost, letters) in ways.items())
    assert repaired(turns) == expected
    assert apply(turns, expected[1])[0] == expected[0]


def test_tables(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."), (1, 5, "user", "And"),
            (2, 0, "user", "Yes."), (2, 0, "user", "Yes."), (2, None, "assistant", "No.\t"), (2, 9, None, None),
            (3, 1, "user", " \n"), (None, 0, "user", "Alone!")]
    table = spark.createDataFrame([(*r, 7) for r in rows], "conv_id bigint, turn bigint, role string, text string, audit int")
    found = {r.conv_id: r for r in cr.repair_report(table).collect()}
    ordered = {
        1: [("system", "Be brief.", None), ("user", "Hi?", None), ("assistant", "Hello.", None), ("user", "And", "truncated")],
        2: [("assistant", "No.\t", None), ("user", "Yes.", None), ("user", "Yes.", "duplicate"), ("", "", "blank")],
        3: [("user", " \n", "blank")], None: [("user", "Alone!", None)]}
    assert set(found) == set(ordered)
    texts = {}
    for r in cr.repaired_turns(table).collect():
        texts.setdefault(r.conv_id, []).append((r.turn, r.role, r.text))
    for name, turns in ordered.items():
        cost, letters, out = by_hand(turns)
        row = found[name]
        assert (row.cost, row.audit) == (cost, letters)
        joined = "\n".join(f"{role}:{text}" for role, text in out)
        assert row.repaired_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert sorted(texts.get(name, [])) == [(k, *turn) for k, turn in enumerate(out)]
        for fault in ("blank", "duplicate", "truncated"):
            assert row[fault] == sum(t[2] == fault for t in turns)
    assert [found[k].gaps for k in (1, 2, 3)] == [2, 8, 0]
    assert [found[k].illegal for k in (1, 2, 3)] == [0, 2, 0]
    assert cr.repair_report(table.limit(0)).collect() == []


def test_long_conversation(spark):
    """A conversation of many turns is edited turn by turn."""
    table = spark.range(60_000).selectExpr("1L as conv_id", "id as turn", "if(id % 3 = 0, 'user', 'assistant') as role",
                                           "concat('Turn ', id, '.') as text")
    row = cr.repair_report(table).first()
    assert len(row.audit.replace("I", "")) == 60_000 and row.cost == 40_000
