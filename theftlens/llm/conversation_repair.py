"""The cheapest edits that make conversations well-formed for chat training.

A well-formed conversation is empty, or has an optional system turn and then user and assistant
turns by turns, the assistant's last.  Turns can be kept, given another role, deleted, or
inserted without text; blank turns and repetitions of an earlier turn must go.

The edits are found by dynamic programming over four states (nothing yet, after the system turn,
after a user turn, after an assistant turn).  What one turn does to them is a min-plus matrix that
depends only on the turn's role and fault.  Equal consecutive turns form a run; a run of n turns
takes the matrix's binary powers, which are cached, so about log n steps.  Each step remembers
its choices in three bytes, and the edits are unrolled from them at the end.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1  # of a truncated turn that stays

_EMPTY, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {_EMPTY: ("user", _USER), _SYSTEM: ("user", _USER), _USER: ("assistant", _ASSISTANT),
         _ASSISTANT: ("user", _USER)}
_TAIL = {_EMPTY: "", _SYSTEM: INSERT * 2, _USER: INSERT, _ASSISTANT: ""}
_BATCH_BYTES = 1 << 22

Way = tuple[int, str]  # cost and edits; of equal costs the edits that come first as text


class Repair:
    """Finds the cheapest edits of one conversation after another."""

    def __init__(self) -> None:
        self._numbers: dict[tuple[str, int], int] = {}
        self._matrices: list[list[dict[int, Way]]] = []
        self.start()

    def start(self) -> None:
        """Begin a conversation."""
        self._best = {_EMPTY: (0, 0)}  # cost and place among the states' edits in text order
        self._chosen, self._steps = bytearray(), array("L")
        self._run, self._length = "", 0

    def add(self, symbol: str) -> None:
        """The next turn: the first letter of its role, with ``t`` if truncated; ``D`` if it must go."""
        if symbol != self._run:
            self._finish_run()
            self._run = symbol
        self._length += 1

    def edits(self) -> Way:
        """The cost and letters of the cheapest edits; of several the first in ASCII order."""
        self._finish_run()
        total, _, state = min((cost + COST[INSERT] * len(_TAIL[state]), place, state)
                              for state, (cost, place) in self._best.items())
        parts = [_TAIL[state]]
        for number, chosen in zip(reversed(self._steps), reversed(self._chosen)):
            before = chosen >> 2 * state & 3
            parts.append(self._matrices[number][before][state][1])
            state = before
        return total, "".join(reversed(parts))

    def _finish_run(self) -> None:
        for power in range(self._length.bit_length()):
            if self._length >> power & 1:
                self._advance(self._power(self._run, power))
        self._length = 0

    def _advance(self, number: int) -> None:
        matrix, best = self._matrices[number], {}
        # Edits that lead to different states differ before either ends, so the order of the
        # edits so far decides between equal costs.
        for before, (cost, place) in self._best.items():
            for after, (more, letters) in matrix[before].items():
                way = (cost + more, place, letters, before)
                best[after] = min(best.get(after, way), way)
        order = sorted(best, key=lambda state: best[state][1:3])
        self._steps.append(number)
        self._chosen.append(sum(way[3] << 2 * state for state, way in best.items()))
        self._best = {state: (best[state][0], place) for place, state in enumerate(order)}

    def _power(self, symbol: str, power: int) -> int:
        """The number of the matrix for 2 ** ``power`` turns."""
        if (symbol, power) not in self._numbers:
            if power:
                half = self._matrices[self._power(symbol, power - 1)]
                ways = [[(end, (a + b, first + second)) for middle, (a, first) in row.items()
                         for end, (b, second) in half[middle].items()] for row in half]
            else:
                ways = [list(_one_turn(symbol, state)) for state in range(4)]
            matrix: list[dict[int, Way]] = [{} for _ in ways]
            for row, found in zip(matrix, ways):
                for end, way in found:
                    row[end] = min(row.get(end, way), way)
            self._matrices.append(matrix)
            self._numbers[symbol, power] = len(self._matrices) - 1
        return self._numbers[symbol, power]


def _one_turn(symbol: str, state: int) -> Iterator[tuple[int, Way]]:
    """What can be done with a turn in ``state``, with up to two insertions before it."""
    for inserted in range(3):
        cost, letters = inserted * COST[INSERT], INSERT * inserted
        yield state, (cost + COST[DELETE], letters + DELETE)
        if symbol != DELETE:
            cost += TRUNCATED_COST * symbol.endswith("t")
            role, after = _NEXT[state]
            yield after, (cost + COST[REROLE], letters + REROLE)
            if symbol[0] == role[0]:
                yield after, (cost, letters + KEEP)
            elif symbol[0] == "s" and state == _EMPTY:
                yield _SYSTEM, (cost, letters + KEEP)
        state = _NEXT[state][1]


class _Editor:
    """Applies edits to the turns of a conversation in order."""

    def __init__(self, letters: str) -> None:
        self.letters, self.at, self.state = letters, 0, _EMPTY

    def _next(self) -> str:
        role, self.state = _NEXT[self.state]
        return role

    def inserted(self) -> Iterator[tuple[str, str]]:
        """The turns inserted at this place."""
        while self.letters[self.at:self.at + 1] == INSERT:
            self.at += 1
            yield self._next(), ""

    def turn(self, role: str, text: str) -> Iterator[tuple[str, str]]:
        """What becomes of the next turn, after the insertions before it."""
        yield from self.inserted()
        edit = self.letters[self.at]
        self.at += 1
        if edit == REROLE:
            yield self._next(), text
        elif edit == KEEP:
            if role[0] == "s":
                self.state = _SYSTEM
            else:
                self._next()
            yield role, text


def _symbol(role: str, fault: str | None) -> str:
    if fault in ("blank", "duplicate"):
        return DELETE
    initial = role[:1] if role[:1] in ("s", "u", "a") else "-"
    return initial + "t" if fault == "truncated" else initial


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """``(conversation, role, text)`` of each repaired turn; ``(conversation, facts)`` after the last.

    Each conversation's turns come twice, first without their texts to find the edits, then with
    them; no more than one turn's text is held.
    """
    repair, name, facts, editor = Repair(), None, None, None
    for batch in batches:
        for key, again, turn, role, fault, text in zip(*(c.to_pylist() for c in batch.columns)):
            if facts is None or key != name:
                if facts is not None:
                    yield from ((name, *t) for t in editor.inserted())
                    yield name, facts
                name, editor, initial, last, first = key, None, None, None, None
                facts = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal"), 0)
                repair.start()
            if again:
                if editor is None:
                    facts["cost"], facts["audit"] = repair.edits()
                    editor = _Editor(facts["audit"])
                yield from ((name, *t) for t in editor.turn(role, text))
                continue
            repair.add(_symbol(role, fault))
            if fault:
                facts[fault] += 1
            if initial is not None and initial + role[:1] not in ("su", "ua", "au"):
                facts["illegal"] += 1
            initial = role[:1]
            if turn is not None and turn != last:
                facts["gaps"] += 0 if last is None else turn - last - 1
                last = turn
    if facts is not None:
        yield from ((name, *t) for t in editor.inserted())
        yield name, facts


def _twice(turns: DataFrame, key: str) -> DataFrame:
    """Each conversation's turns in order with their faults, first without texts, then with them."""
    rows = turns.select(F.col(f"`{key}`").alias("key"), F.col("turn").cast("bigint").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    in_order = Window.partitionBy("key").orderBy(F.asc_nulls_first("turn"), "role", "text")
    copies = Window.partitionBy("key", "role", "text").orderBy("place")
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
             .when(F.row_number().over(copies) > 1, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    found = rows.withColumn("place", F.row_number().over(in_order)).withColumn("fault", fault)
    both = F.array(F.struct(F.lit(False).alias("again"), F.lit(None).cast("string").alias("text")),
                   F.struct(F.lit(True).alias("again"), F.col("text").alias("text")))
    return (found.select("key", "turn", "role", "fault", "place", F.inline(both))
            .sortWithinPartitions("key", "again", "place")
            .select("key", "again", "turn", "role", "fault", "text"))


def _output(columns: str, rows_of: Callable[[Iterator[tuple]], Iterator[tuple]]):
    """A task that gives the rows made from the repaired turns, with the key in front."""
    kinds = {"bigint": pa.int64(), "string": pa.string()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = next(batches, None)
        if start is None:
            return
        schema = pa.schema([("key", start.column("key").type),
                            *((name, kinds[kind]) for name, kind in map(str.split, columns.split(",")))])
        rows, size = [], 0

        def written() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)], schema=schema)

        for row in rows_of(_repaired(chain([start], batches))):
            rows.append(row)
            size += 100 + sum(len(value) for value in row if isinstance(value, str))
            if size > _BATCH_BYTES:
                yield written()
                rows, size = [], 0
        if rows:
            yield written()
    return scan


def _reports(found: Iterator[tuple]) -> Iterator[tuple]:
    digest, between = hashlib.sha256(), ""
    for name, *turn in found:
        if len(turn) == 2:
            digest.update((between + ":".join(turn)).encode())
            between = "\n"
        else:
            yield name, *turn[0].values(), digest.hexdigest()
            digest, between = hashlib.sha256(), ""


def _numbered(found: Iterator[tuple]) -> Iterator[tuple]:
    number = 0
    for name, *turn in found:
        if len(turn) == 2:
            yield name, number, *turn
            number += 1
        else:
            number = 0


def repair_report(turns: DataFrame, *, key: str = "conv_id") -> DataFrame:
    """Faults and cheapest repair of each conversation; ``turns`` has ``key, turn, role, text``.

    * ``gaps``: turn numbers missing between the smallest and the largest
    * ``blank``, ``duplicate`` (an earlier turn has its role and text), ``truncated`` (doesn't end
      in ``.``, ``!`` or ``?``): turns by their first fault
    * ``illegal``: neighbouring turns whose roles may not follow each other
    * ``cost`` and ``audit``: the edits, one letter each (K keep, R other role, D delete, I insert)
    * ``repaired_sha256``: of the repaired conversation's lines ``role:text``

    Turns go by number, null first, then by role and text.  A null text is blank and a null role
    is none that may stay.  Conversations without rows have no row here; an empty table gives an
    empty result; other columns are left out.  One task reads a conversation, turn by turn.
    """
    columns = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
               "audit string, repaired_sha256 string")
    return (_twice(turns, key)
            .mapInArrow(_output(columns, _reports), f"key {turns.schema[key].dataType.simpleString()}, {columns}")
            .withColumnRenamed("key", key))


def repaired_turns(turns: DataFrame, *, key: str = "conv_id") -> DataFrame:
    """The turns of the repaired conversations: ``key``, ``turn`` (from 0), ``role`` and ``text``.

    Order, nulls and other columns are treated as in ``repair_report``.  A conversation of which
    nothing stays has no row.
    """
    columns = "turn bigint, role string, text string"
    return (_twice(turns, key)
            .mapInArrow(_output(columns, _numbered), f"key {turns.schema[key].dataType.simpleString()}, {columns}")
            .withColumnRenamed("key", key))
