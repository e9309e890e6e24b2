"""Several regular expressions compiled into one minimal deterministic automaton over bytes.

The syntax is literals, escapes (``\\.``, ``\\x20``), classes, groups, ``|``, ``? * +`` and
``{m}``, ``{m,}``, ``{m,n}``; a leading ``(?i)`` makes ASCII letters match in either case.
Expressions become one nondeterministic automaton, subset construction makes it
deterministic, and states that no input can tell apart are merged. What is left is an
array: next state by state and class of byte.
"""

from __future__ import annotations

import numpy as np

LANES = 2048  # stretches of a text that are scanned side by side


class _Parser:
    """Trees of ("set", bytes), ("cat", parts), ("alt", parts) and ("rep", part, least, most)."""

    def __init__(self, pattern: str):
        self.fold = pattern.startswith("(?i)")
        self.text, self.at = pattern[4 * self.fold:], 0

    def peek(self) -> str:
        return self.text[self.at:self.at + 1]

    def take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def byte(self) -> int:
        c = self.take()
        if c == "\\":
            c = self.take()
            if c == "x":
                self.at += 2
                return int(self.text[self.at - 2:self.at], 16)
            c = {"n": "\n", "r": "\r", "t": "\t"}.get(c, c)
        return ord(c)

    def leaf(self, values: set[int]) -> tuple:
        if self.fold:
            values = {ord(f(chr(v))) if v < 128 else v for v in values for f in (str.lower, str.upper)}
        return "set", frozenset(values)

    def members(self) -> set[int]:
        inverted = self.peek() == "^"
        self.at += inverted
        values: set[int] = set()
        while self.peek() != "]":
            low = high = self.byte()
            if self.peek() == "-" and self.text[self.at + 1] != "]":
                self.at += 1
                high = self.byte()
            values.update(range(low, high + 1))
        self.at += 1
        return set(range(255)) - values if inverted else values

    def atom(self) -> tuple:
        if self.peek() == "(":
            self.at += 1
            inner = self.choice()
            self.at += 1
            return inner
        if self.peek() == "[":
            self.at += 1
            return self.leaf(self.members())
        return self.leaf({self.byte()})

    def choice(self) -> tuple:
        options, parts = [], []
        while self.peek() not in ("", ")"):
            if self.peek() == "|":
                self.at += 1
                options.append(("cat", parts))
                parts = []
                continue
            part = self.atom()
            while self.peek() and self.peek() in "?*+{":
                mark = self.take()
                if mark == "{":
                    end = self.text.index("}", self.at)
                    least, comma, most = self.text[self.at:end].partition(",")
                    self.at = end + 1
                    part = "rep", part, int(least), int(most or least) if most or not comma else None
                else:
                    part = "rep", part, int(mark == "+"), 1 if mark == "?" else None
            parts.append(part)
        return "alt", [*options, ("cat", parts)]


class Automaton:
    """The minimal automaton of some expressions, each known by its number.

    ``anywhere`` lets a match begin at any byte, ``backwards`` matches the reversed text.
    ``labels[state]`` has bit r set when a match of expression r ends in that state. States
    with a label come last, from ``first_label`` on.
    """

    def __init__(self, patterns: list[str], anywhere: bool = False, backwards: bool = False):
        self._empty: list[list[int]] = []
        self._edges: list[list[tuple[frozenset, int]]] = []
        begin, finals = self._node(), {}
        for r, pattern in enumerate(patterns):
            first, last = self._build(_Parser(pattern).choice(), backwards)
            self._empty[begin].append(first)
            finals[last] = r
        self._determine(begin, finals, anywhere)
        self._minimise()

    def _node(self) -> int:
        self._empty.append([])
        self._edges.append([])
        return len(self._empty) - 1

    def _build(self, tree: tuple, backwards: bool) -> tuple[int, int]:
        kind, first = tree[0], self._node()
        last = first
        if kind == "set":
            last = self._node()
            self._edges[first].append((tree[1], last))
        elif kind == "cat":
            for part in reversed(tree[1]) if backwards else tree[1]:
                a, b = self._build(part, backwards)
                self._empty[last].append(a)
                last = b
        elif kind == "alt":
            last = self._node()
            for part in tree[1]:
                a, b = self._build(part, backwards)
                self._empty[first].append(a)
                self._empty[b].append(last)
        else:
            _, part, least, most = tree
            for _ in range(least):
                a, b = self._build(part, backwards)
                self._empty[last].append(a)
                last = b
            end = self._node()
            self._empty[last].append(end)
            for _ in range(1 if most is None else most - least):
                a, b = self._build(part, backwards)
                self._empty[last].append(a)
                self._empty[b].append(end)
                if most is None:
                    self._empty[b].append(a)
                last = b
            last = end
        return first, last

    def _closure(self, nodes: set[int]) -> frozenset[int]:
        found, todo = set(nodes), list(nodes)
        while todo:
            for n in self._empty[todo.pop()]:
                if n not in found:
                    found.add(n)
                    todo.append(n)
        return frozenset(found)

    def _determine(self, begin: int, finals: dict[int, int], anywhere: bool) -> None:
        """Subset construction over classes of bytes that no expression tells apart."""
        sets = list({s for edges in self._edges for s, _ in edges})
        kinds: dict[tuple, int] = {}
        self.classes = np.array([kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256)], np.uint8)
        members = [[k for sign, k in kinds.items() if sign[i]] for i in range(len(sets))]
        of_set = dict(zip(sets, members))
        start = self._closure({begin})
        known, todo, rows = {start: 0}, [start], []
        while todo:
            state, targets = todo.pop(), [set() for _ in kinds]
            for n in state:
                for s, to in self._edges[n]:
                    for k in of_set[s]:
                        targets[k].add(to)
            row = []
            for t in targets:
                t = self._closure(t) | start if anywhere else self._closure(t)
                if t not in known:
                    known[t] = len(known)
                    todo.append(t)
                row.append(known[t])
            rows.append((known[state], row))
        self.table = np.array([row for _, row in sorted(rows)], np.int64)
        self.labels = np.array([sum(1 << r for n, r in finals.items() if n in state) for state in known], np.int64)

    def _minimise(self) -> None:
        """Merge states until each differs from all others by label or by where it leads."""
        _, block = np.unique(self.labels, return_inverse=True)
        while True:
            _, lead, finer = np.unique(np.column_stack((block, block[self.table])), axis=0,
                                       return_index=True, return_inverse=True)
            if len(lead) == block.max() + 1:
                break
            block = finer.ravel()
        _, lead = np.unique(block, return_index=True)
        order = np.argsort(self.labels[lead] != 0, kind="stable")
        place = np.empty(len(lead), np.int64)
        place[order] = np.arange(len(lead))
        self.table = place[block[self.table[lead[order]]]]
        self.labels = self.labels[lead[order]]
        self.start = int(place[block[0]])
        self.first_label = int(np.searchsorted(self.labels != 0, True))

    def states(self, data: np.ndarray) -> np.ndarray:
        """The state after each byte.

        Stretches of the text run side by side. A stretch begins in the start state; where the
        one before ends in another, it is run again until both runs agree.
        """
        n_classes = self.table.shape[1]
        steps = -(-len(data) // LANES)
        lanes = np.full(LANES * steps, self.classes[255], np.uint8)
        lanes[:len(data)] = self.classes[data]
        lanes = np.ascontiguousarray(lanes.reshape(LANES, steps).T)
        step = (self.table * n_classes).ravel()
        out = np.empty((steps, LANES), np.int64)
        state = np.full(LANES, self.start * n_classes)
        for t in range(steps):
            np.take(step, state + lanes[t], out=out[t], mode="clip")
            state = out[t]
        began = np.full(LANES, self.start * n_classes)
        while steps:
            enter = np.append(self.start * n_classes, out[-1, :-1])
            wrong = np.flatnonzero(enter != began)
            if not len(wrong):
                break
            began, state = enter, enter[wrong]
            for t in range(steps):
                state = step[state + lanes[t, wrong]]
                differ = state != out[t, wrong]
                wrong, state = wrong[differ], state[differ]
                if not len(wrong):
                    break
                out[t, wrong] = state
        return (out.T.ravel()[:len(data)]) // n_classes
