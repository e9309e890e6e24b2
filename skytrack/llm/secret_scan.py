"""Find credentials in texts with one automaton for all rules.

All rules are compiled together (``automaton``). One pass over the bytes of a text, from its
end to its start, marks every place where a match of any rule begins. Only from those
places is a second automaton followed forwards, to the longest match. Per rule, matches
are leftmost and do not overlap; matches of different rules may.

A rule may ask more of a match than its pattern does, such as a least length. A match that
falls short is dropped, and the search goes on behind it.

Null and empty texts hold no secrets. Every row gives one result row.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrack.llm.automaton import Automaton
from skytrack.llm.words import chunks, utf8
from skytrack.tables import read_table

BOUNDARY = b"\xff"  # never part of UTF-8 text, so no match crosses it


class Rule(NamedTuple):
    """A kind of secret. A match of ``pattern`` counts if it also matches ``full`` as a whole."""

    kind: str
    pattern: str
    full: str


def _at_least(kind: str, head: str, tail: str, least: int) -> Rule:
    """``head`` followed by a run of ``tail``, which must be ``least`` long."""
    return Rule(kind, f"{head}{tail}+", f"{head}{tail}{{{least},}}")


_ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
_KEY_BLOCK = r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY-----[A-Za-z0-9+/=\x20\r\n]*"
_SIGNED = r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"
_LOGIN_URL = r"[a-z][a-z0-9+]*://[A-Za-z0-9._~%-]+:[A-Za-z0-9._~%!$&*+=-]+@[A-Za-z0-9.-]+"

#: Values assigned to a telling name, cloud access keys and long hexadecimal strings come first.
#: The others are the published formats of access tokens, key files, signed tokens and logins in addresses.
RULES = [
    _at_least("assign", _ASSIGN, "[A-Za-z0-9+/_.=-]", 6),
    _at_least("access", "AKIA", "[A-Z0-9]", 16),
    Rule("hex", "[0-9a-f]{24,}", "[0-9a-f]{24,}"),
    Rule("private_key", _KEY_BLOCK, _KEY_BLOCK),
    _at_least("code_host", "gh[pousr]_", "[A-Za-z0-9]", 36),
    _at_least("chat", "xox[abeoprs]-", "[A-Za-z0-9-]", 20),
    _at_least("maps", "AIza", "[A-Za-z0-9_-]", 35),
    _at_least("payment", "[rs]k_live_", "[A-Za-z0-9]", 16),
    Rule("signed_token", _SIGNED, _SIGNED),
    Rule("login_url", _LOGIN_URL, _LOGIN_URL),
]
BASE = ["assign", "access", "hex"]

_SPANS = T.ArrayType(T.StructType().add("kind", "string").add("start", "long").add("end", "long"))
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


class SecretScanner:
    """The compiled rules."""

    def __init__(self, rules: list[Rule]):
        self.kinds = [r.kind for r in rules]
        self.begins = Automaton([r.pattern for r in rules], anywhere=True, backwards=True)
        self.follow = Automaton([r.pattern for r in rules] + [r.full for r in rules])
        self._next, self._labels = self.follow.table.tolist(), self.follow.labels.tolist()
        # A state that leads only to itself and has no label cannot match any more.
        self._dead = next((s for s, row in enumerate(self._next) if set(row) == {s} and not self._labels[s]), -1)

    def _longest(self, data: bytes, at: int, rule: int) -> tuple[int, bool]:
        """End of the longest match of a rule from here, and whether it counts."""
        state, end, label = self.follow.start, at, 0
        while at < len(data):
            state = self._next[state][data[at]]
            if state == self._dead:
                break
            at += 1
            if self._labels[state] >> rule & 1:
                end, label = at, self._labels[state]
        return end, bool(label >> (rule + len(self.kinds)) & 1)

    def spans(self, texts: list[bytes]) -> list[list[tuple[str, int, int]]]:
        """(kind, start, end) of each text's secrets in code points, by start and rule."""
        joined = BOUNDARY.join(texts) + BOUNDARY
        data = np.frombuffer(joined, np.uint8)
        states = self.begins.states(data[::-1])[::-1]
        begins = np.flatnonzero(states >= self.begins.first_label)
        found: list[list] = [[] for _ in texts]
        if not len(begins):
            return found
        labels = self.begins.labels[states[begins]]
        classes = joined.translate(self.follow.classes.tobytes())
        hits = []
        for rule in range(len(self.kinds)):
            starts, i = begins[labels >> rule & 1 == 1].tolist(), 0
            while i < len(starts):
                end, counts = self._longest(classes, starts[i], rule)
                if counts:
                    hits.append((starts[i], rule, end))
                i = bisect_left(starts, end, i + 1)
        characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        offsets = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
        for start, rule, end in sorted(hits):
            text = int(np.searchsorted(offsets, start, "right")) - 1
            first = characters[offsets[text]]
            found[text].append((self.kinds[rule], int(characters[start] - first), int(characters[end] - first)))
        return found


def find_secrets(df: DataFrame, text_col: str = "text", keep: list[str] | None = None,
                 rules: list[Rule] = RULES) -> DataFrame:
    """Every row as struct ``row`` (columns ``keep``, by default all) with the ``spans`` of its secrets:
    kind, start and end (exclusive) in code points, by start, then in the order of the rules."""
    scanner = SecretScanner(rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in chunks(utf8(batch.column(1))):
                spans = [[dict(zip(("kind", "start", "end"), s)) for s in found] for found in scanner.spans(texts)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.array(spans, _SPAN_TYPE)],
                                                 names=["row", "spans"])

    row = F.struct(*[F.col(f"`{c}`") for c in (df.columns if keep is None else keep)]).alias("row")
    docs = df.select(row, F.col(f"`{text_col}`").cast("string").alias("text"))
    return docs.mapInArrow(run, docs.select("row").schema.add("spans", _SPANS))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and places."""
    found = find_secrets(read_table(spark, tables_dir, "documents"), keep=["doc_id"])

    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(BASE))
    return found.select("row.doc_id", *[count(k) for k in BASE], F.sha2(places(base), 256).alias("base_sha256"),
                        places(F.col("spans")).alias("spans"))
