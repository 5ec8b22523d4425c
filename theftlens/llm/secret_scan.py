"""Search for credentials with one automaton for all rules.

The rules' regular expressions are compiled together: subset construction gives one
deterministic automaton, which is minimised and stored as a flat transition array.  One
pass over a text's bytes tells whether any rule can match; only such texts, a small part of
a corpus, are then searched for the exact spans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from theftlens.llm import words


class Rule(NamedTuple):
    """A match is ``head`` and then the longest run of ``body``, kept from ``least`` bytes on.

    ``head`` is a regular expression, taken as long as possible, and ``body`` a class of
    ASCII characters in brackets.
    """

    kind: str
    head: str
    body: str
    least: int


RULES = (
    Rule("assign", r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?",
         "[A-Za-z0-9+/_.=-]", 6),
    Rule("access", "AKIA", "[A-Z0-9]", 16),
    Rule("hex", "", "[0-9a-f]", 24),
    Rule("private_key", r"-----BEGIN\x20(RSA\x20|EC\x20|DSA\x20|OPENSSH\x20|ENCRYPTED\x20)?PRIVATE\x20KEY-----",
         r"[A-Za-z0-9+/=\x0A\x0D\x20]", 32),
    Rule("code_host", "(ghp|gho|ghu|ghs|ghr)_", "[A-Za-z0-9]", 36),
    Rule("chat", "xox(a|b|p|r|s)-", "[A-Za-z0-9-]", 20),
    Rule("web_token", "eyJ", "[A-Za-z0-9_.-]", 40),
)
_SURE = 4  # body bytes after a rule's head from which a text is searched for exact spans

Build = Callable[["Graph", int], int]


class Graph:
    """A nondeterministic automaton: byte edges and free edges between numbered states."""

    def __init__(self) -> None:
        self.edges: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.edges.append([])
        self.free.append([])
        return len(self.edges) - 1

    def closure(self, states: set[int]) -> frozenset[int]:
        todo = list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in states:
                    states.add(s)
                    todo.append(s)
        return frozenset(states)


def _one(chars: frozenset[int]) -> Build:
    def build(graph: Graph, start: int) -> int:
        end = graph.state()
        graph.edges[start].append((chars, end))
        return end
    return build


def _sequence(parts: list[Build]) -> Build:
    def build(graph: Graph, start: int) -> int:
        for part in parts:
            start = part(graph, start)
        return start
    return build


def _either(parts: list[Build]) -> Build:
    def build(graph: Graph, start: int) -> int:
        end = graph.state()
        for part in parts:
            graph.free[part(graph, start)].append(end)
        return end
    return build


def _repeat(part: Build) -> Build:
    def build(graph: Graph, start: int) -> int:
        loop = graph.state()
        graph.free[start].append(loop)
        graph.free[part(graph, loop)].append(loop)
        end = graph.state()
        graph.free[loop].append(end)
        return end
    return build


def parse(pattern: str) -> Build:
    """Compile ASCII literals, ``\\xHH``, classes, groups, ``(?i:``, ``|``, ``?``, ``*``, ``+``."""
    at = 0

    def char() -> int:
        nonlocal at
        c = pattern[at]
        at += 1
        if c == "\\":
            c = pattern[at]
            at += 1
            if c == "x":
                at += 2
                return int(pattern[at - 2:at], 16)
        return ord(c)

    def atom(fold: bool) -> Build:
        nonlocal at
        if pattern[at] == "(":
            inner = pattern.startswith("(?i:", at)
            at += 4 if inner else 1
            out = choice(fold or inner)
            at += 1
            return out
        chars = set()
        if pattern[at] == "[":
            at += 1
            while pattern[at] != "]":
                first = last = char()
                if pattern[at] == "-" and pattern[at + 1] != "]":
                    at += 1
                    last = char()
                chars.update(range(first, last + 1))
            at += 1
        else:
            chars.add(char())
        if fold:
            chars = {ord(y) for x in chars for y in (chr(x).lower(), chr(x).upper())}
        return _one(frozenset(chars))

    def choice(fold: bool) -> Build:
        nonlocal at
        options: list[list[Build]] = [[]]
        while at < len(pattern) and pattern[at] != ")":
            if pattern[at] == "|":
                at += 1
                options.append([])
                continue
            part = atom(fold)
            sign = pattern[at] if at < len(pattern) else ""
            if sign and sign in "?*+":
                at += 1
                part = {"?": _either([part, _sequence([])]), "*": _repeat(part),
                        "+": _sequence([part, _repeat(part)])}[sign]
            options[-1].append(part)
        return _either([_sequence(x) for x in options]) if len(options) > 1 else _sequence(options[0])

    return choice(False)


class Automaton(NamedTuple):
    """``moves[state + classes[byte]]`` is the next state; states count in steps of a row."""

    classes: bytes
    moves: list[int]
    start: int
    accepts: frozenset[int]
    dead: frozenset[int]  # states from which no match can follow


def compile_rules(parts: list[Build], anywhere: bool) -> Automaton:
    """One minimal automaton for all ``parts``.

    With ``anywhere`` a match may begin at any byte and the accepting state is never left;
    otherwise matches begin at the first byte.
    """
    graph = Graph()
    root = graph.state()
    ends = {part(graph, root) for part in parts}
    begin = graph.closure({root})
    masks = {chars for state in graph.edges for chars, _ in state}
    kinds: dict[tuple[bool, ...], int] = {}
    classes = bytes(kinds.setdefault(tuple(b in m for m in masks), len(kinds)) for b in range(256))
    sample = [classes.index(k) for k in range(len(kinds))]
    final = frozenset([-1])
    numbers, table, accepting, todo = {begin: 0}, [], [], [begin]
    for states in todo:
        done = states is final or bool(states & ends)
        accepting.append(done)
        row = []
        for byte in sample:
            if anywhere and done:
                after = states
            else:
                after = graph.closure({t for s in states for chars, t in graph.edges[s] if byte in chars})
                if anywhere:
                    after = final if after & ends else after | begin
            if after not in numbers:
                numbers[after] = len(numbers)
                todo.append(after)
            row.append(numbers[after])
        table.append(row)
    moves, group = np.array(table), np.array(accepting, np.int64)
    while True:  # states stay together while all their moves lead to the same groups
        keys = np.column_stack([group, group[moves]])
        _, first, new = np.unique(keys, axis=0, return_index=True, return_inverse=True)
        new = new.reshape(-1)
        if len(first) == len(np.unique(group)):
            break
        group = new
    width, accept = len(kinds), np.array(accepting)
    after = new[moves[first]]
    dead = np.flatnonzero((after == np.arange(len(after))[:, None]).all(axis=1) & ~accept[first])
    return Automaton(classes, (after * width).reshape(-1).tolist(), int(new[0]) * width,
                     frozenset((new[accept] * width).tolist()), frozenset((dead * width).tolist()))


class Scanner:
    """All rules compiled for both passes."""

    def __init__(self, rules: tuple[Rule, ...]) -> None:
        self.rules = rules
        self.any = compile_rules([_sequence([parse(r.head), *[parse(r.body)] * (min(r.least, _SURE) if r.head else r.least)])
                                  for r in rules], anywhere=True)
        self.heads = [compile_rules([parse(r.head)], anywhere=False) for r in rules]
        self.bodies = [_firsts(compile_rules([parse(r.body)], anywhere=False)) for r in rules]
        self.firsts = [body if head.start in head.accepts else _firsts(head)
                       for head, body in zip(self.heads, self.bodies)]

    def hit(self, data: bytes) -> bool:
        """Whether any rule may match somewhere, in one pass over the bytes."""
        moves, state = self.any.moves, self.any.start
        for c in data.translate(self.any.classes):
            state = moves[state + c]
        return state in self.any.accepts

    def spans(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        """Start, rule number and end (in bytes) of the leftmost matches of each rule."""
        for k, (rule, head, body, firsts) in enumerate(
                zip(self.rules, self.heads, self.bodies, self.firsts)):
            at, size = 0, len(data)
            while at < size:
                if data[at] not in firsts:
                    at += 1
                    continue
                run = _longest(head, data, at)
                end = run
                while 0 <= end < size and data[end] in body:
                    end += 1
                if end <= run:
                    at += 1
                    continue
                if end - run >= rule.least:
                    yield at, k, end
                at = end


def _firsts(auto: Automaton) -> frozenset[int]:
    """The bytes with which a match can begin."""
    return frozenset(b for b in range(256)
                     if auto.moves[auto.start + auto.classes[b]] not in auto.dead)


def _longest(auto: Automaton, data: bytes, at: int) -> int:
    """The end of the longest match that begins at ``at``, or -1."""
    state, best = auto.start, at if auto.start in auto.accepts else -1
    while at < len(data) and state not in auto.dead:
        state = auto.moves[state + auto.classes[data[at]]]
        at += 1
        if state in auto.accepts:
            best = at
    return best


_FOUND = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, *, text: str = "text") -> DataFrame:
    """Add ``secrets``: kind, start and end of each match, in characters, by start and rule order.

    Matches of one rule don't overlap and are taken from the left; those of different rules
    may overlap.  An empty or null text has none.  An existing ``secrets`` column is replaced.
    """
    out = docs.drop("secrets")
    scanner = docs.sparkSession.sparkContext.broadcast(Scanner(rules))

    def scan(batches):
        own = scanner.value
        for batch in words.slices(batches, text):
            data, offsets = words.utf8(batch.column(text))
            raw = data.tobytes()
            found = []
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                piece = raw[a:b]
                found.append([])
                if own.hit(piece):
                    at, first = 0, 0  # a place in bytes, and the same in characters
                    for start, rule, end in sorted(own.spans(piece)):
                        first += len(piece[at:start].decode())
                        at = start
                        found[-1].append({"kind": own.rules[rule].kind, "start": first,
                                          "end": first + end - start})
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, _FOUND)],
                                             [*batch.schema.names, "secrets"])

    kind = StructType([StructField("kind", StringType()), StructField("start", LongType()),
                       StructField("end", LongType())])
    return out.mapInArrow(scan, StructType([*out.schema.fields, StructField("secrets", ArrayType(kind))]))
