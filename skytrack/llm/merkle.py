"""Document fingerprints: Merkle trees over paragraphs and sections.

Lines are paragraphs; long ones are cut after sentences. Sections are runs of paragraphs
that end at a paragraph whose own hash says so, so an edit moves no border beyond its
own section. Each section hashes its paragraphs' hashes, and the root hashes the sections'.
Equal roots mean equal texts; otherwise only sections with differing hashes are opened,
which locates the edit.

A paragraph's leaves are phrases of a few words. Where one ends depends on its words alone, so texts of any length share
the phrases that an edit left whole, and the share of phrases in common is how alike two texts are.

A fingerprint is the tree as text: ``root:section=paragraph,paragraph;section=...``, where a paragraph is its phrases'
hashes in a row. Phrases cover the white space after their words. Null and empty texts have one empty phrase.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytrack.llm.words import utf8
from skytrack.tables import read_table

SECTION = 8  # paragraphs in a section, on average
LEAF = 6  # hex digits of a phrase's hash
_PARAGRAPH = re.compile(r"[^\n]{1,160}?(?:[.!?;|]\s|\n|$)|[^\n]{1,160}(?:\s|$)|[^\n]{1,160}|\n", re.S)
# A phrase ends, from its second word on, after a word whose last byte is odd. Long words, and scripts without
# spaces, count as several words.
_ODD = re.escape(bytes(range(1, 256, 2)))
_PHRASE = re.compile(rb"\s*+\S{1,12}+\s*+(?:\S{1,12}+(?<![" + _ODD + rb"])\s*+)*+(?:\S{1,12}+\s*+)?+|\s++")


def _hash(data: bytes, size: int) -> str:
    return hashlib.blake2b(data, digest_size=size).hexdigest()


def paragraphs(text: str) -> list[str]:
    """The text in order, cut after lines and, within long lines, after sentences or words."""
    return _PARAGRAPH.findall(text) or [""]


def phrases(paragraph: str) -> list[bytes]:
    """The paragraph's bytes in order, cut after about every third word."""
    return _PHRASE.findall(paragraph.encode("utf-8", "surrogatepass")) or [b""]


def fingerprint(text: str) -> str:
    sections, inner = [], []
    for p in paragraphs(text):
        inner.append("".join(["%06x" % (crc32(x) & 0xFFFFFF) for x in phrases(p)]))
        if crc32(inner[-1].encode()) % SECTION == 0:
            sections.append(",".join(inner))
            inner = []
    if inner:
        sections.append(",".join(inner))
    branches = [_hash(s.encode(), 6) for s in sections]
    # The root covers the text itself too, so short phrase hashes cannot make texts equal.
    root = _hash(",".join(branches).encode() + hashlib.sha256(text.encode("utf-8", "surrogatepass")).digest(), 16)
    return root + ":" + ";".join(f"{b}={s}" for b, s in zip(branches, sections))


def _tree(print_: str) -> tuple[str, list[tuple[str, str]]]:
    root, _, rest = print_.partition(":")
    return root, [(b, s) for b, _, s in (x.partition("=") for x in rest.split(";"))]


def _leaves(section: str) -> list[str]:
    row = section.replace(",", "")
    return [row[i:i + LEAF] for i in range(0, len(row), LEAF)]


def likeness(a: str, b: str) -> float:
    """Share of phrases in common, 0 to 1; equal branches are not opened."""
    (root_a, one), (root_b, two) = _tree(a), _tree(b)
    if root_a == root_b:
        return 1.0
    same = Counter(x for x, _ in one) & Counter(x for x, _ in two)
    common = total = 0
    left = []
    for tree in (one, two):
        skip, leaves = same.copy(), []
        for branch, section in tree:
            n = (len(section) - section.count(",")) // LEAF
            total += n
            if skip[branch] > 0:
                skip[branch] -= 1
                common += n
            else:
                leaves += _leaves(section)
        left.append(Counter(leaves))
    return (common + 2 * (left[0] & left[1]).total()) / total


def changed_paragraphs(old: str, new: str) -> list[int]:
    """Positions of the new text's paragraphs that lie in differing sections and are not in the old text."""
    (_, one), (_, two) = _tree(old), _tree(new)
    branches = {b for b, _ in one}
    known = {p for _, s in one for p in s.split(",")}
    out, at = [], 0
    for branch, section in two:
        inner = section.split(",")
        if branch not in branches:
            out += [at + i for i, p in enumerate(inner) if p not in known]
        at += len(inner)
    return out


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by as many first characters of another."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


_RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by range and falling id; each is compared with the one after it.

    The last row of a range is a copy of the next range's first, there only to be compared with.
    """
    names = [c.split()[0] for c in _RESULT.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    before = None
    for batch in batches:
        rows = []
        for part, i, text, guest in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                        utf8(batch.column(2)), batch.column(3).to_pylist()):
            text = text.decode("utf-8", "replace")
            now = (part, i, text, guest, fingerprint(text))
            if before is not None and before[0] == part and not before[3]:
                changed = edited(before[2], text)
                mark = fingerprint(changed)
                rows.append((before[1], len(before[2]), hashlib.sha256(changed.encode()).hexdigest(), before[4], mark,
                             likeness(before[4], mark), likeness(before[4], now[4])))
            before = now
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def _range_number(value, cuts: list[int]) -> F.Column:
    """How many of the sorted cuts are at most the value; looks into one block of cuts only."""
    block = max(1, int(len(cuts) ** 0.5))
    blocks = [cuts[i:i + block] for i in range(0, len(cuts), block)]
    if not blocks:
        return F.lit(0)

    def at_most(values) -> F.Column:
        return F.size(F.filter(values, lambda c: c <= value))

    def longs(values: list[int]) -> F.Column:
        return F.array(*[F.lit(v).cast("long") for v in values])

    full = F.greatest(at_most(longs([b[0] for b in blocks])) - 1, F.lit(0))
    return full * block + at_most(F.get(F.array(*map(longs, blocks)), full))


def compare_with_next(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", rows_per_range: int = 2000,
                      max_ranges: int = 1 << 14) -> DataFrame:
    """Fingerprints of every text and of its edited form, with their likeness and that to the next text.

    The next text is the one with the next smaller id (equal ids by text; null ids last); the last one's next
    is the first. Ranges of ids are compared in parallel; how many there are does not change the result.
    """
    docs = df.select(F.col(f"`{id_col}`").cast("long").alias("id"),
                     F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
    ranges = min(docs.count() // rows_per_range + 1, max_ranges)
    steps = [i / ranges for i in range(1, ranges)]
    cuts = sorted({int(x) for x in docs.approxQuantile("id", steps, 0.1 / ranges)}) if steps else []
    # Ranges count from the largest ids down; equal ids stay together.
    part = F.when(F.col("id").isNull(), F.lit(len(cuts) + 1)).otherwise(len(cuts) - _range_number(F.col("id"), cuts))
    docs = docs.withColumn("part", part.cast("int"))
    # One row per range: its first document also ends the range before it.
    order = Window.orderBy("part")  # of range numbers alone
    before = docs.select("part").distinct().select(
        "part", F.coalesce(F.lag("part").over(order), F.max("part").over(Window.partitionBy())).alias("before"))
    firsts = docs.groupBy("part").agg(F.max(F.struct("id", "text")).alias("first")).join(F.broadcast(before), "part")
    ends = firsts.select(F.col("before").alias("part"), "first.id", "first.text", F.lit(True).alias("guest"))
    rows = docs.select("part", "id", "text", F.lit(False).alias("guest")).union(ends)
    return (rows.repartition("part").sortWithinPartitions("part", "guest", F.col("id").desc_nulls_last(), F.col("text").desc())
            .mapInArrow(_compare, _RESULT))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and measure how it tells an edit from another text."""
    return compare_with_next(read_table(spark, tables_dir, "documents"))
