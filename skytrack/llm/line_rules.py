"""Line-first cleaning: judge every line, drop the failures, then judge what is left.

Whole-document filters throw away good prose because of one menu, and keep a page
of menus because it is long. Here punctuation, navigation and boilerplate rules look
at single lines. Lines that fail are removed, and a document goes only when too large
a share of its characters went with them, or when base measures of the whole text
(too few words, too much repetition) fail it.

Every row gives one result row. Null and empty texts have no words and are rejected;
repeated rows are judged alike; other columns pass through untouched.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrack.llm.words import SHINGLE, Words, chunks, utf8
from skytrack.tables import read_table

SYMBOLS = b"#*$%&|<>"

# Separators between the entries of a menu or a breadcrumb trail.
_MENU_MARK = re.compile(r"(?:^|\s)(?:\||>|»|›|·|•|::)(?=\s|$)")
_SYMBOL_WORD = re.compile(r"[#*$%&<>@^~=_+\\]{2,}(?=\s|$)")
_SHOUT = re.compile(r"[!?]{2,}(?=\s|$)")
# Phrases of page furniture; they fail a line only when it is short enough to hold little else.
_BOILERPLATE = re.compile(
    r"all rights reserved|cookie (?:policy|settings)|accept (?:all )?cookies|privacy policy|"
    r"terms (?:of use|of service|and conditions)|javascript (?:is|must be) (?:enabled|disabled)|"
    r"enable javascript|sign up for|subscribe to our|log ?in to|click here|read more|"
    r"share (?:this|on)|skip to (?:main )?content|lorem ipsum|^copyright (?:\(c\)|©|\d)", re.I)


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules.

    max_marks: largest share of a line's words that may be menu separators, trailing
    symbol runs or repeated exclamation marks. boilerplate_words: a line with a
    boilerplate phrase fails when it has at most so many words. max_lost: largest share
    of a document's word characters that its removed lines may hold. min_words and
    max_repeat_pct: base measures of the whole text.
    """

    max_marks: float = 0.2
    boilerplate_words: int = 12
    max_lost: float = 0.4
    min_words: int = 10
    max_repeat_pct: int = 20

    def fails(self, line: str) -> str | None:
        """The rule a line fails, or None. Lines without words never fail."""
        n = len(line.split())
        if not n:
            return None
        if len(_MENU_MARK.findall(line)) > self.max_marks * n:
            return "navigation"
        if len(_SYMBOL_WORD.findall(line)) + len(_SHOUT.findall(line)) > self.max_marks * n:
            return "punctuation"
        if n <= self.boilerplate_words and _BOILERPLATE.search(line):
            return "boilerplate"
        return None


STATS = [("n_words", T.LongType()), ("word_chars", T.LongType()), ("n_symbols", T.LongType()),
         ("n_dup_lines", T.LongType()), ("n_repeat_words", T.LongType()),
         ("base_failed", T.BooleanType()), ("kept", T.BooleanType()),
         ("n_failed_lines", T.LongType()), ("lost_chars", T.LongType())]


def _word_chars(words: Words) -> np.ndarray:
    """Code points inside words, per text: bytes that neither continue one nor separate."""
    lead = (words.data & 0xC0) != 0x80
    lead &= ~np.isin(words.data, np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8))
    return np.add.reduceat(lead, words.offsets[:-1], dtype=np.int64)


def repeated_words(words: Words, size: int = SHINGLE) -> np.ndarray:
    """Per text, the words inside any ``size``-word window found twice or more in it."""
    counts = words.counts()
    n = len(words.hashes)
    out = np.zeros(len(counts), np.int64)
    runs, first = words.shingles(size)
    long_enough = counts >= size
    owner = np.repeat(np.arange(len(counts)), np.diff(first))
    keep = long_enough[owner]
    at = words.first[owner] + np.arange(len(runs)) - first[owner]
    # The text's number enters the hash, so windows of different texts never meet.
    keys = runs[keep] ^ (owner[keep].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    starts = at[keep][twice]
    delta = np.bincount(starts, minlength=n + size) - np.bincount(starts + size, minlength=n + size)
    covered = np.concatenate(([0], np.cumsum(np.cumsum(delta)[:n] > 0)))
    out[:] = np.diff(covered[words.first])
    return out


def _clean(text: str, rules: LineRules) -> tuple[int, int, int, str]:
    """(duplicate lines, failed lines, characters in their words, text without them)."""
    seen, dup, failed, lost, left = set(), 0, 0, 0, []
    for line in text.split("\n"):
        if line.strip(" \t\x0b\x0c\r"):
            if line in seen:
                dup += 1
            seen.add(line)
            if rules.fails(line):
                failed += 1
                lost += sum(map(len, line.split()))
                continue
        left.append(line)
    return dup, failed, lost, "\n".join(left) if failed else text


def clean_lines(df: DataFrame, text_col: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """Every row as struct ``row``, its measures and verdict, and ``clean_text`` without failed lines."""
    schema = T.StructType([T.StructField("row", df.schema), T.StructField("clean_text", T.StringType())]
                          + [T.StructField(n, t) for n, t in STATS])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch.column(1))
            for at, part in chunks(texts):
                words = Words(part, lower=False)
                n_words, chars, repeat = words.counts(), _word_chars(words), repeated_words(words)
                lines = [_clean(t.decode("utf-8", "replace"), rules) for t in part]
                dup, failed, lost = (np.array([x[i] for x in lines], np.int64) for i in range(3))
                symbols = np.add.reduceat(np.isin(words.data, np.frombuffer(SYMBOLS, np.uint8)),
                                          words.offsets[:-1], dtype=np.int64)
                base = (n_words < rules.min_words) | (100 * repeat > rules.max_repeat_pct * n_words)
                kept = ~base & (lost <= rules.max_lost * chars)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)), pa.array([x[3] for x in lines], pa.string())]
                    + [pa.array(x) for x in (n_words.astype(np.int64), chars, symbols, dup, repeat,
                                             base, kept, failed, lost)],
                    names=schema.names)

    packed = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"),
                       F.col(f"`{text_col}`").cast("string").alias("text"))
    return packed.mapInArrow(judge, schema)


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and the keep-or-reject verdict of every document."""
    judged = clean_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.select("row.doc_id", *[n for n, _ in STATS])
