"""Quality classifier: a factorisation machine over words, structure and size.

A text is a sparse vector: its words hashed to columns, plus measures of its structure
(shares of symbols, capitals, digits, marks, repetition) and its length. The machine adds
to a linear score the interaction of every pair of columns, each column being a short
vector, and needs only linear time for it: the pairwise sum is half the difference between
the square of the summed vectors and the sum of their squares.

Labels are learnt from a bounded sample (``max_rows``) of labelled documents outside the
held-out fold; every document is scored on its whole text. Null and empty texts get the
score of a text without words; repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrack.llm.line_rules import repeated_words
from skytrack.llm.words import Words, chunks, utf8
from skytrack.tables import read_table

HASHED = 1 << 15
RANK = 8
MAX_ROWS = 8000
THRESHOLD = 0.3

_CLASSES = {"symbols": b"#*$%&<>@^~=_+\\", "bars": b"|", "marks": b"!?", "stops": b".,;:", "digits": b"0123456789",
            "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "breaks": b"\n"}
N_STRUCTURE = len(_CLASSES) + 6


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(columns, values, where each text's begin)."""
    words = Words(texts, lower=True)
    n = np.maximum(words.counts(), 1)
    raw = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    size = np.diff(words.offsets)
    structure = [np.add.reduceat(np.isin(raw, np.frombuffer(c, np.uint8)), words.offsets[:-1], dtype=np.int64) / n
                 for c in _CLASSES.values()]
    text = np.repeat(np.arange(len(texts)), words.counts())
    cells, times = np.unique(text * HASHED + (words.hashes % np.uint64(HASHED)).astype(np.int64), return_counts=True)
    owner = cells // HASHED
    distinct = np.bincount(owner, minlength=len(texts))
    structure += [repeated_words(words) / n, distinct / n, size / n / 10, np.log1p(size) / 10,
                  words.counts() < 10, np.ones(len(texts))]
    values = np.log1p(times)
    norm = np.sqrt(np.bincount(owner, values ** 2, minlength=len(texts)))
    structure = np.minimum(np.stack(structure, axis=1), 3)
    # Each text: its structure columns, then its words.
    first = np.concatenate(([0], np.cumsum(distinct + N_STRUCTURE)))
    columns, out = np.empty(first[-1], np.int32), np.empty(first[-1], np.float32)
    at = first[:-1, None] + np.arange(N_STRUCTURE)
    columns[at], out[at] = HASHED + np.arange(N_STRUCTURE), structure
    at = np.arange(len(cells)) + N_STRUCTURE * (owner + 1)
    columns[at], out[at] = cells % HASHED, values / norm[owner]
    return columns, out, first


class FactorisationMachine:
    """Weights ``w`` and vectors ``v`` per column."""

    def __init__(self, seed: int = 3):
        self.w = np.zeros(HASHED + N_STRUCTURE, np.float32)
        self.v = np.random.default_rng(seed).normal(0, 0.05, (HASHED + N_STRUCTURE, RANK)).astype(np.float32)

    def margins(self, columns: np.ndarray, values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score before the logistic, and the summed vectors, of each text."""
        terms = self.v[columns] * values[:, None]
        total = np.add.reduceat(terms, first[:-1])
        pairs = (total ** 2).sum(axis=1) - np.add.reduceat((terms ** 2).sum(axis=1), first[:-1])
        return np.add.reduceat(self.w[columns] * values, first[:-1]) + pairs / 2, total

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 12, batch: int = 64,
            rate: float = 0.1, decay: float = 1e-5, seed: int = 5) -> "FactorisationMachine":
        """Logistic loss, by gradient steps scaled per column (Adagrad)."""
        rng = np.random.default_rng(seed)
        seen_w, seen_v = np.full_like(self.w, 1e-3), np.full_like(self.v, 1e-3)
        for _ in range(epochs):
            order = rng.permutation(len(rows))
            for at in range(0, len(order), batch):
                some = [rows[i] for i in order[at:at + batch]]
                sizes = np.array([len(r[0]) for r in some])
                first = np.concatenate(([0], np.cumsum(sizes)))
                columns, values = (np.concatenate([r[k] for r in some]) for k in (0, 1))
                margin, total = self.margins(columns, values, first)
                error = (1 / (1 + np.exp(-margin)) - [r[2] for r in some]) / len(some)
                step = np.repeat(error, sizes) * values
                used, where = np.unique(columns, return_inverse=True)
                grad_w = np.bincount(where, step) + decay * self.w[used]
                inner = np.repeat(total, sizes, axis=0) - self.v[columns] * values[:, None]
                grad_v = np.stack([np.bincount(where, step * inner[:, f]) for f in range(RANK)], axis=1)
                grad_v += decay * self.v[used]
                seen_w[used] += grad_w ** 2
                seen_v[used] += grad_v ** 2
                self.w[used] -= rate * grad_w / np.sqrt(seen_w[used])
                self.v[used] -= rate / 2 * grad_v / np.sqrt(seen_v[used])
        return self


def train(labelled: DataFrame) -> FactorisationMachine:
    """Fit on rows ``text``, ``label``; the caller bounds how many there are."""
    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in chunks(utf8(batch.column(0))):
                columns, values, first = features(texts)
                cut = list(zip(first[:-1], first[1:]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[a:b].tobytes() for a, b in cut], pa.binary()) for x in (columns, values)]
                    + [batch.column(1).slice(at, len(texts))], names=["columns", "values", "label"])

    rows = (labelled.select(F.col("text").cast("string"), F.col("label").cast("int"))
            .mapInArrow(vectors, "columns binary, values binary, label int").collect())
    rows = sorted((bytes(r[0]), bytes(r[1]), r[2]) for r in rows)  # the same order in every run
    return FactorisationMachine().fit([(np.frombuffer(c, np.int32), np.frombuffer(v, np.float32), y) for c, v, y in rows])


def score_quality(df: DataFrame, model: FactorisationMachine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score): how likely each whole text is a good one."""
    shared = df.sparkSession.sparkContext.broadcast(model)  # of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in chunks(utf8(batch.column(1))):
                margin, _ = shared.value.margins(*features(texts))
                score = 1 / (1 + np.exp(-margin.astype(np.float64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.array(score)],
                                                 names=["doc_id", "score"])

    return df.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"),
                     F.col(f"`{text_col}`").cast("string").alias("text")).mapInArrow(run, "doc_id long, score double")


def fold(id_col, folds: int) -> F.Column:
    """A stable fold number from an id."""
    return F.crc32(id_col.cast("string")) % folds


def document_quality(spark: SparkSession, tables_dir: str, max_rows: int = MAX_ROWS) -> DataFrame:
    """Quality score and verdict of every document; a fifth of the ids is never learnt from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    sample = (read_table(spark, tables_dir, "labels").where(F.col("quality").isNotNull() & (fold(F.col("doc_id"), 5) != 0))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).select("doc_id", F.col("quality").alias("label")))
    model = train(docs.join(F.broadcast(sample), "doc_id").select("text", "label"))
    return score_quality(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
