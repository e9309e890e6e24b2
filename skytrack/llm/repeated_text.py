"""Remove text that the corpus has already shown, down to single bytes.

Every byte covered by a string of ``length`` bytes that also starts earlier in the corpus
(a smaller id, or the same document further left) goes. Strings never cross documents and
are judged on the input, not on what is left of it.

The corpus is cut by prefix-free parsing. Each string of ``length`` bytes has a trigger,
the smallest rolling hash inside it, and strings in a row with the same trigger form a
phrase. Phrases overlap by one string less a byte, so every string lies in exactly one
phrase, and equal strings have equal triggers wherever they stand. That makes the work
local to a trigger:

1. count the triggers; a phrase whose trigger nobody else has holds no repeated string;
2. gather the dictionary, the distinct phrases of each remaining trigger. A phrase seen
   before is removed whole. Where a trigger has several phrases, their suffixes are grouped
   by their first ``length`` bytes, the only part of a suffix order that the rule depends
   on, and all but the earliest in corpus order are removed;
3. hand the removed ranges back to the documents.

A trigger with very many occurrences is resolved string by string instead of phrase by
phrase, spread over all buckets by the strings' hashes; the result is the same.

Null texts count as empty. Texts shorter than ``length`` are never changed. Rows that
repeat an id count as separate documents in the order of their texts; rows without an id
come first. Exact copies vanish except the first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrack.llm.words import RangeHasher, chunks, gram_hashes, mix, utf8
from skytrack.tables import read_table

LENGTH = 100
GRAM = 32  # bytes under the rolling hash
GROUP_BYTES = 8 << 20
BUCKET_BYTES = 8 << 20  # text of the corpus per bucket of triggers
TEXT_BYTES = 1 << 19  # dictionary text hashed together
HOT_TRIGGER = 50_000

_ENTRY = "bucket int, part int, kind int, a binary, b binary, c binary, d binary"
_NAMES = [c.split()[0] for c in _ENTRY.split(", ")]
_SHARED, _HOT, _PHRASES, _STRINGS, _RANGES = range(5)


def _sliding(op, x: np.ndarray, width: int) -> np.ndarray:
    """op over every ``width`` neighbours, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = op(x[:-step], x[step:])
        done += step
    return x


class Phrases:
    """Phrases of some texts: trigger, text number, first string and number of strings."""

    def __init__(self, texts: list[bytes], length: int, repeats: bool = False):
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.offsets = np.concatenate(([0], np.cumsum([len(t) for t in texts]))).astype(np.int64)
        if len(self.data) < length:
            self.trigger = np.zeros(0, np.uint64)
            self.owner = self.start = self.count = np.zeros(0, np.int64)
            self.inner = np.zeros(0, bool)
            return
        gram = min(GRAM, length)
        width = length - gram + 1
        grams = gram_hashes(self.data, gram)
        least = _sliding(np.minimum, grams, width)
        inside = np.zeros(len(self.data) + 1, np.int8)
        sizes = np.diff(self.offsets)
        long = sizes >= length
        np.add.at(inside, self.offsets[:-1][long], 1)
        np.add.at(inside, self.offsets[1:][long] - length + 1, -1)
        inside = np.cumsum(inside, dtype=np.int8)[:len(least)].astype(bool)
        new = np.ones(len(least), bool)
        new[1:] = (least[1:] != least[:-1]) | ~inside[:-1]
        starts_of_text = self.offsets[:-1][long]
        new[starts_of_text] = True
        at = np.flatnonzero(new & inside)
        ends = np.searchsorted(np.flatnonzero(new | ~inside), at, "right")
        stops = np.append(np.flatnonzero(new | ~inside), len(least))[ends]
        # Smallest hashes lie close together; mixed again, they spread evenly over the buckets.
        self.trigger, self.start, self.count = mix(least[at]), at, stops - at
        self.owner = np.searchsorted(self.offsets, at, "right") - 1
        if repeats:
            # A phrase with its trigger twice may repeat a string within itself.
            padded = np.concatenate((np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)))
            chosen = np.flatnonzero(grams == _sliding(np.maximum, padded, width))
            close = (grams[chosen][1:] == grams[chosen][:-1]) & (np.diff(chosen) <= width)
            first = chosen[:-1][close]
            second = chosen[1:][close]
            hit = np.searchsorted(first, at)
            hit_ok = hit < len(first)
            self.inner = np.zeros(len(at), bool)
            if len(first):
                hit = np.minimum(hit, len(first) - 1)
                self.inner = hit_ok & (second[hit] <= stops - 1 + width - 1)


def _entry(bucket, part, kind, a=b"", b=b"", c=b"", d=b"") -> tuple:
    return (int(bucket), int(part), kind,
            *(x if isinstance(x, bytes) else x.tobytes() for x in (a, b, c, d)))


def _table(rows: list[tuple]) -> pa.Table:
    types = [pa.int32()] * 3 + [pa.binary()] * 4
    columns = zip(*rows) if rows else [()] * len(types)
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=_NAMES)


def _split(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(key, positions) for every distinct key."""
    order = np.argsort(keys, kind="stable")
    values, starts = np.unique(keys[order], return_index=True)
    yield from zip(values.tolist(), np.split(order, starts[1:]))


def _triggers(bits: int, length: int):
    """Each batch's triggers to their buckets, with the document groups that hold them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            parts = batch.column(0).to_numpy()
            for at, texts in chunks(utf8(batch.column(1))):
                p = Phrases(texts, length)
                held.append((p.trigger, parts[at + p.owner].astype(np.uint32)))
                size += len(p.trigger)
                if size > 1_000_000:
                    yield from flush(held)
                    held, size = [], 0
        yield from flush(held)

    def flush(held: list) -> Iterator[pa.RecordBatch]:
        if held:
            trigger, part = (np.concatenate(x) for x in zip(*held))
            order = np.lexsort((part, trigger))
            trigger, part = trigger[order], part[order]
            new = np.append(True, (trigger[1:] != trigger[:-1]) | (part[1:] != part[:-1]))[:len(order)]
            at = np.flatnonzero(new)
            count = np.minimum(np.diff(np.append(at, len(order))), 65535).astype(np.uint16)
            trigger, part = trigger[at], part[at]
            yield from _table([_entry(b, -1, _SHARED, trigger[i], part[i], count[i])
                               for b, i in _split(trigger >> np.uint64(64 - bits))]).to_batches()
    return run


def _shared(hot: int):
    """One bucket: tell each document group which of its triggers occur elsewhere too."""
    def run(table: pa.Table) -> pa.Table:
        trigger, part, count = (np.concatenate([np.frombuffer(x, t) for x in table[c].to_pylist()])
                                for c, t in (("a", np.uint64), ("b", np.uint32), ("c", np.uint16)))
        _, where = np.unique(trigger, return_inverse=True)
        total = np.bincount(where, count)[where]
        rows = []
        for kind, pick in ((_SHARED, (total > 1) & (total <= hot)), (_HOT, total > hot)):
            t, p = trigger[pick], part[pick]
            rows += [_entry(-1, g, kind, t[i]) for g, i in _split(p)]
        return _table(rows)
    return run


def _ordered(docs: pa.Table) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """A group's documents in corpus order: row numbers, texts and sort keys (ids)."""
    ids = np.array([-1 << 63 if i is None else i for i in docs["id"].to_pylist()], np.int64)
    texts = utf8(docs["text"].combine_chunks()) if docs.num_rows else []
    order = np.array(sorted(range(len(ids)), key=lambda i: (ids[i], texts[i])), np.int64)
    return order, [texts[i] for i in order], ids[order]


def _dictionary(bits: int, length: int):
    """One document group: its distinct phrases with a shared trigger, and ranges it can settle."""
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return _table([])
        part = docs["part"][0].as_py()
        _, texts, ids = _ordered(docs)
        kinds, blobs = answers["kind"].to_pylist(), answers["a"].to_pylist()
        shared, hot = (np.unique(np.concatenate([np.zeros(0, np.uint64)] + [
            np.frombuffer(x, np.uint64) for x, k in zip(blobs, kinds) if k == kind])) for kind in (_SHARED, _HOT))
        rows = []
        for at, some in chunks(texts):
            p = Phrases(some, length, repeats=True)
            often = np.isin(p.trigger, hot)
            pick = np.flatnonzero((np.isin(p.trigger, shared) | p.inner) & ~often)
            start, count = p.start[pick], p.count[pick]
            doc = at + p.owner[pick]
            local = start - p.offsets[p.owner[pick]]
            for b, i in _split(p.trigger[pick] >> np.uint64(64 - bits)):
                text = b"".join([p.data[s:s + c + length - 1].tobytes() for s, c in zip(start[i], count[i])])
                where = np.stack([ids[doc[i]], doc[i], local[i], count[i], p.inner[pick][i]])
                rows.append(_entry(b, part, _PHRASES, p.trigger[pick][i], where.astype(np.int64), text))
            if often.any():
                n = p.count[often]
                first = np.repeat(p.start[often] - np.cumsum(n) + n, n) + np.arange(n.sum())
                owner = np.repeat(p.owner[often], n)
                strings = RangeHasher(p.data)(first, first + length)
                where = np.stack([ids[at + owner], at + owner, first - p.offsets[owner]])
                # Only the first of equal strings can be the corpus's first; the rest are repeats.
                _, lead = np.unique(strings, return_index=True)
                late = np.ones(len(strings), bool)
                late[lead] = False
                rows.append(_entry(-1, part, _RANGES, np.stack(
                    [where[1][late], where[2][late], where[2][late] + length]).astype(np.int64)))
                strings, where = strings[lead], where[:, lead]
                rows += [_entry(b, part, _STRINGS, strings[i], where[:, i].astype(np.int64))
                         for b, i in _split(strings >> np.uint64(64 - bits))]
        return _table(rows)
    return run


def _later(values: np.ndarray, *order: np.ndarray) -> np.ndarray:
    """Which rows hold a value that another row, earlier in the order, holds too."""
    rank = np.lexsort((*reversed(order), values))
    late = np.zeros(len(values), bool)
    late[rank[1:]] = values[rank][1:] == values[rank][:-1]
    return late


def _repeats(length: int):
    """One bucket: the ranges that repeat something earlier, for each document group."""
    def run(table: pa.Table) -> pa.Table:
        if table["bucket"][0].as_py() < 0:
            return table
        found = []
        for kind in (_PHRASES, _STRINGS):
            rows = table.filter(pc.equal(table["kind"], kind)).to_pylist()
            if not rows:
                continue
            keys = np.concatenate([np.frombuffer(r["a"], np.uint64) for r in rows])
            where = np.concatenate([np.frombuffer(r["b"], np.int64).reshape(-1, len(r["a"]) // 8) for r in rows], axis=1)
            part = np.repeat([r["part"] for r in rows], [len(r["a"]) // 8 for r in rows])
            if kind == _STRINGS:
                late = _later(keys, where[0], part, where[1], where[2])
                found.append(np.stack([part, where[1], where[2], where[2] + length])[:, late])
                continue
            ids, doc, start, count, inner = where
            texts, phrase = [], []
            for r in rows:
                n = np.frombuffer(r["b"], np.int64).reshape(5, -1)[3] + length - 1
                ends = np.cumsum(n)
                for at, some in _runs(n, TEXT_BYTES):
                    base = ends[at] - n[at]
                    hasher = RangeHasher(np.frombuffer(r["c"], np.uint8)[base:ends[some - 1]])
                    phrase.append(hasher(ends[at:some] - n[at:some] - base, ends[at:some] - base))
                texts += [(r["c"], e - k, e) for e, k in zip(ends.tolist(), n.tolist())]
            late = _later(np.concatenate(phrase) ^ keys, ids, part, doc, start)
            found.append(np.stack([part, doc, start, start + count + length - 1])[:, late])
            # Triggers with several distinct phrases: compare their strings one by one.
            lead = np.flatnonzero(~late)
            _, at, several = np.unique(keys[lead], return_inverse=True, return_counts=True)
            lead = lead[(several[at] > 1) | (inner[lead] > 0)]
            place = np.empty(len(keys), np.int64)
            place[np.lexsort((start, doc, part, ids))] = np.arange(len(keys))
            for some in _whole_triggers(keys, lead, count):
                some = some[np.argsort(place[some])]  # so that the strings come in corpus order
                strings = np.empty(int(count[some].sum()), np.uint64)
                done = 0
                for lo, hi in _runs(count[some] + length - 1, TEXT_BYTES):
                    n = count[some[lo:hi]]
                    hasher = RangeHasher(np.frombuffer(b"".join([t[x:y] for t, x, y in (texts[j] for j in some[lo:hi])]), np.uint8))
                    first = np.arange(n.sum()) + np.repeat(np.arange(len(n)) * (length - 1), n)
                    strings[done:done + len(first)] = hasher(first, first + length)
                    done += len(first)
                order = np.argsort(strings, kind="stable")
                same = strings[order]
                again = np.sort(order[1:][same[1:] == same[:-1]])
                ends = np.cumsum(count[some])
                phrase = np.searchsorted(ends, again, "right")
                i, step = some[phrase], again - (ends - count[some])[phrase]
                found.append(np.stack(_merged_parts(part[i], doc[i], start[i] + step, start[i] + step + length)))
        if not found:
            return _table([])
        found = np.concatenate(found, axis=1)
        return _table([_entry(-1, g, _RANGES, np.stack(_merged(*found[1:, i]))) for g, i in _split(found[0])])
    return run


def _runs(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Neighbours with about ``limit`` together, as (from, to)."""
    total, first = np.cumsum(sizes), 0
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(total, total[first] - sizes[first] + limit, "right")))
        yield first, last
        first = last


def _merged_parts(part: np.ndarray, *ranges: np.ndarray) -> tuple[np.ndarray, ...]:
    """``_merged`` for several document groups at once, to keep only few ranges."""
    if not len(part):
        return part, *ranges
    merged = [(g, _merged(*(r[i] for r in ranges))) for g, i in _split(part)]
    return (np.concatenate([np.full(len(m[0]), g) for g, m in merged]),
            *(np.concatenate([m[k] for _, m in merged]) for k in range(3)))


def _whole_triggers(keys: np.ndarray, lead: np.ndarray, count: np.ndarray,
                    limit: int = 250_000) -> Iterator[np.ndarray]:
    """Phrases by whole triggers, with about ``limit`` strings at a time."""
    lead = lead[np.argsort(keys[lead], kind="stable")]
    total, first = np.cumsum(count[lead]), 0
    while first < len(lead):
        base = total[first] - count[lead[first]]
        last = max(first, int(np.searchsorted(total, base + limit, "right")) - 1)
        last = int(np.searchsorted(keys[lead], keys[lead[last]], "right"))
        yield lead[first:last]
        first = last


def _merged(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges joined where they overlap or touch."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    # Lift each document above the one before, so that one running maximum serves all.
    lift = doc * (int(end.max(initial=0)) + 2)
    reach = np.maximum.accumulate(end + lift)
    new = np.append(True, (start + lift)[1:] > reach[:-1])[:len(doc)]
    at = np.flatnonzero(new)
    return doc[at], start[at], (reach - lift)[np.append(at[1:], len(doc)) - 1] if len(at) else end[:0]


def _removed(schema: pa.Schema):
    """One document group: apply the ranges."""
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return schema.empty_table()
        order, texts, _ = _ordered(docs)
        ranges = [np.frombuffer(a, np.int64).reshape(3, -1) for a in answers["a"].to_pylist()]
        doc, start, end = _merged(*np.concatenate([np.zeros((3, 0), np.int64), *ranges], axis=1))
        cuts = np.searchsorted(doc, np.arange(len(texts) + 1))
        kept, gone = [], np.zeros(len(texts), np.int64)
        for i, t in enumerate(texts):
            a, b = cuts[i], cuts[i + 1]
            if a < b:
                edges = [0, *np.stack([start[a:b], end[a:b]], axis=1).ravel().tolist(), len(t)]
                gone[i] = (end[a:b] - start[a:b]).sum()
                t = b"".join(t[x:y] for x, y in zip(edges[::2], edges[1::2]))
            kept.append(t)
        columns = {"n_bytes": [len(t) for t in texts], "n_removed": gone, "n_spans": np.diff(cuts),
                   "kept_sha256": [hashlib.sha256(t).hexdigest() for t in kept],
                   "kept_text": [t.decode("utf-8", "ignore") for t in kept] if "kept_text" in schema.names else None}
        rows = docs["row"].combine_chunks().take(pa.array(order))
        return pa.table([rows, *(pa.array(columns[n], schema.field(n).type) for n in schema.names[1:])], schema=schema)
    return run


def remove_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: list[str] | None = None,
                   length: int = LENGTH, with_text: bool = True, hot_trigger: int = HOT_TRIGGER) -> DataFrame:
    """Every row as struct ``row`` (columns ``keep``, by default all but the text) with its text's size,
    removed bytes, removed runs, the SHA-256 of what is left and, on request, the text that is left.

    Cuts fall between bytes; a character cut in half is left out of ``kept_text``. Triggers with more
    than ``hot_trigger`` occurrences are resolved string by string.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    keep = [c for c in df.columns if c != text_col] if keep is None else keep
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    total = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    groups = int(total // GROUP_BYTES) + 1
    # A bucket's part of the dictionary stays the same size on larger input.
    bits = max(6, int(total // BUCKET_BYTES).bit_length())
    docs = df.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
                     F.col(f"`{id_col}`").cast("long").alias("id"), text.alias("text"))
    docs = docs.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int"))
    by_part = docs.groupBy("part")
    shared = (docs.select("part", "text").mapInArrow(_triggers(bits, length), _ENTRY)
              .groupBy("bucket").applyInArrow(_shared(hot_trigger), _ENTRY))
    phrases = by_part.cogroup(shared.groupBy("part")).applyInArrow(_dictionary(bits, length), _ENTRY)
    side = F.when(F.col("bucket") < 0, -1 - F.pmod("part", F.lit(1 << bits))).otherwise(F.col("bucket")).cast("int")
    ranges = phrases.withColumn("bucket", side).groupBy("bucket").applyInArrow(_repeats(length), _ENTRY)
    names = "n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept_text string" * with_text
    schema = docs.select("row").schema
    for field in names.split(", "):
        schema = schema.add(*field.split())
    return by_part.cogroup(ranges.groupBy("part")).applyInArrow(_removed(to_arrow_schema(schema)), schema)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once repeated passages are gone."""
    left = remove_repeats(read_table(spark, tables_dir, "documents"), keep=["doc_id"], with_text=False)
    return left.select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
