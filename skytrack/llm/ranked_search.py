"""The best-matching documents for each query item, by weighted terms.

A term is a run of ASCII letters and digits and of characters beyond ASCII; A-Z count as
lower case. A document scores, for each of the item's terms, the term's rarity times a
share that grows with its occurrences and shrinks with the document's length.

1. Every document becomes a vector of the terms that any item asks for, with their counts.
   Document frequencies and the mean length come from these vectors.
2. A batch of vectors, restricted to one item's terms in order of frequency, forms an
   FP-tree: documents that hold the same frequent terms share a path. Each branch knows the
   largest count of every term and the smallest length factor below it, which bounds the
   score of all its documents. A depth-first search takes the better branch first and leaves
   out branches that cannot beat the k-th best score so far.
3. The best k of every partition are merged.

Items are read in blocks of bounded size, one pass over the vectors each, so that neither the driver
nor a task holds all terms of a large set of items. Rows of one item count as one text. Null
texts have no terms. Documents without an id count in the statistics but are not ranked.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytrack.llm.words import utf8
from skytrack.session import stored
from skytrack.tables import read_table

TOP = 50
LEAF = 32  # documents that a branch no longer divides
BLOCK_BYTES = 4 << 20  # text of the items searched in one pass
CELLS = 4_000_000  # documents times terms in one tree

_TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def terms(text: bytes) -> list[bytes]:
    return _TERM.findall(text.lower())


def _item_blocks(items: DataFrame, item_col: str, text_col: str) -> Iterator[dict[int, set[bytes]]]:
    """The terms of each item, in blocks of about ``BLOCK_BYTES`` of text."""
    rows = items.select(F.col(f"`{item_col}`").cast("long").alias("item"), F.col(f"`{text_col}`").cast("string").alias("text"))
    block, size = {}, 0
    for item, text in rows.where("item is not null and text is not null").orderBy("item").toLocalIterator():
        if size > BLOCK_BYTES and item not in block:
            yield block
            block, size = {}, 0
        block.setdefault(item, set()).update(terms(text.encode()))
        size += len(text)
    if block:
        yield block


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per document with a term: id, number of terms, and the vocabulary's terms in it with their counts."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        for batch in batches:
            ids, sizes, numbers, counts = [], [], [], []
            for i, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                words = terms(text)
                if words:
                    found = Counter(map(number, words))
                    found.pop(None, None)
                    ids.append(i)
                    sizes.append(len(words))
                    numbers.append(np.fromiter(found.keys(), np.int32, len(found)))
                    counts.append(np.fromiter(found.values(), np.int32, len(found)))
            lists = [pa.ListArray.from_arrays(np.cumsum([0, *map(len, x)], dtype=np.int32),
                                              np.concatenate([np.zeros(0, np.int32), *x])) for x in (numbers, counts)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), *lists],
                                             names=["doc_id", "n_terms", "terms", "counts"])

    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_terms long, terms array<int>, counts array<int>")


class _Best:
    """The k best (score, id) of one item so far."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids, self.least = k, np.zeros(0, np.int64), np.zeros(0, np.int64), 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        scores, ids = np.append(self.scores, scores[good]), np.append(self.ids, ids[good])
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.k:
            self.least = max(1, int(self.scores[-1]))


def _scores(counts: np.ndarray, length_factor: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One score per row: the sum of weight times saturated count."""
    share = 1_000_000_000 * counts // np.maximum(1000 * counts + 20 * length_factor[:, None], 1)
    return share @ weights


class FrequentTermTree:
    """Documents of one batch by the item terms they hold, the most frequent term first.

    ``nodes`` lists branches before what is below them: first and last document, and the
    position of the second branch (0 for a leaf; the first branch comes right after).
    ``bounds`` holds the largest score possible below each.
    """

    def __init__(self, counts: np.ndarray, ids: np.ndarray, length_factor: np.ndarray, weights: np.ndarray):
        frequent = np.argsort(-np.count_nonzero(counts, axis=0), kind="stable")
        counts, self.weights = counts[:, frequent], weights[frequent]
        held = np.packbits(counts > 0, axis=1)
        order = np.lexsort(held.T[::-1])
        self.counts, self.ids, self.length_factor = counts[order], ids[order], length_factor[order]
        held = self.counts > 0
        self.nodes: list[list[int]] = []
        todo = [(0, len(order), -1)]
        while todo:
            low, high, above = todo.pop()
            if above >= 0:
                self.nodes[above][2] = len(self.nodes)
            split = low
            if high - low > LEAF:
                differ = held[low] != held[high - 1]
                term = int(differ.argmax())
                if differ[term]:  # documents with the same terms stay together
                    split = low + int(np.searchsorted(held[low:high, term], True))
            self.nodes.append([low, high, 0])
            if split > low:
                todo += [(split, high, len(self.nodes) - 1), (low, split, -1)]
        leaves = [i for i, n in enumerate(self.nodes) if not n[2]]
        first = [self.nodes[i][0] for i in leaves]
        at_leaf = _scores(np.maximum.reduceat(self.counts, first), np.minimum.reduceat(self.length_factor, first), self.weights)
        self.bounds = [0] * len(self.nodes)
        for i, bound in zip(leaves, at_leaf.tolist()):
            self.bounds[i] = bound
        for i in range(len(self.nodes) - 1, -1, -1):
            if self.nodes[i][2]:
                self.bounds[i] = max(self.bounds[i + 1], self.bounds[self.nodes[i][2]])

    def search(self, best: _Best) -> None:
        """Depth first, the better branch first; branches below the k-th best score are left out."""
        todo = [0]
        while todo:
            i = todo.pop()
            if self.bounds[i] < best.least:
                continue
            low, high, second = self.nodes[i]
            if second:
                todo += sorted((i + 1, second), key=self.bounds.__getitem__)
            else:
                best.add(_scores(self.counts[low:high], self.length_factor[low:high], self.weights), self.ids[low:high])


def _search(items: list[tuple[int, np.ndarray, np.ndarray]], n_docs: int, n_terms: int, k: int):
    """Partitions of term vectors -> their best k documents for each item (number, terms, weights)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(k) for _ in items]
        for batch in batches:
            ids, sizes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            factor = 50 + 50 * sizes * n_docs // n_terms
            numbers, counts = (batch.column(c).flatten().to_numpy() for c in (2, 3))
            owners = np.repeat(np.arange(len(ids)), np.diff(batch.column(2).offsets.to_numpy()))
            order = np.argsort(numbers, kind="stable")
            numbers, counts, owners = numbers[order], counts[order], owners[order]
            for (_, asked, weights), found in zip(items, best):
                starts, ends = np.searchsorted(numbers, asked), np.searchsorted(numbers, asked, "right")
                at = np.concatenate([np.arange(a, b) for a, b in zip(starts, ends)])
                if not len(at):
                    continue
                columns = np.repeat(np.arange(len(asked)), ends - starts)
                docs = np.flatnonzero(np.bincount(owners[at], minlength=len(ids)))
                rows = np.searchsorted(docs, owners[at])
                step = max(1, CELLS // len(asked))
                for low in range(0, len(docs), step):
                    some = docs[low:low + step]
                    here = (rows >= low) & (rows < low + step)
                    table = np.zeros((len(some), len(asked)), np.int64)
                    table[rows[here] - low, columns[here]] = counts[at[here]]
                    FrequentTermTree(table, ids[some], factor[some], weights).search(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat([i for i, _, _ in items], [len(b.ids) for b in best]), pa.int64()),
             pa.array(np.concatenate([b.ids for b in best])), pa.array(np.concatenate([b.scores for b in best]))],
            names=["item_id", "doc_id", "score"])
    return run


def search_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     item_col: str = "item_id", item_text_col: str = "text", k: int = TOP) -> DataFrame:
    """item_id, rank (from 1), doc_id, score: each item's k best documents with a score above 0.

    Equal scores are ranked by ascending id.
    """
    found = []
    for block in _item_blocks(items, item_col, item_text_col):
        vocabulary = {t: i for i, t in enumerate(sorted(set().union(*block.values())))}
        vectors = stored(term_vectors(docs, vocabulary, id_col, text_col), "term-vectors")
        n_docs, n_terms = vectors.agg(F.count("*"), F.sum("n_terms")).first()
        frequency = np.zeros(len(vocabulary), np.int64)
        for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            frequency[term] = n  # at most one row per term of the block
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in frequency], np.int64)
        asked = [(i, np.array(sorted(map(vocabulary.get, words)), np.int64)) for i, words in block.items() if words]
        if n_docs and asked:
            searching = _search([(i, a, weights[a]) for i, a in asked], n_docs, n_terms, k)
            found.append(vectors.where("doc_id is not null").mapInArrow(searching, "item_id long, doc_id long, score long"))
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents closest to each benchmark item, to find passages that leaked into the corpus."""
    return search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
