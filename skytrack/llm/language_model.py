"""Score texts with a log-bilinear language model.

Word counts come from all training texts. The most frequent words are classes of their
own, all others share one. Each class has a vector as context and one as target; the score
of a class after another is the product of their vectors through a matrix, plus a bias. The
vectors are trained in numpy by noise-contrastive estimation on the counts of all adjacent
class pairs in the training texts: true pairs against noise drawn from the class
frequencies, whose expectation is summed instead of sampled. One batched matrix product
over all contexts then gives normalised log-probabilities. A word of the shared class is
further charged its smoothed share of that class, so probabilities sum to 1 over all words
and the unseen one.

A token is a word (A-Z lower-cased) or the end of a text. Null and empty texts consist of
their end. Repeated rows count, and are scored, each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrack.llm.quality_model import fold
from skytrack.llm.words import Words, chunks, utf8
from skytrack.session import stored
from skytrack.tables import read_table

HEAD = 1022  # words with a class of their own
OTHER, END = HEAD, HEAD + 1  # END also stands before the first word
CLASSES = HEAD + 2
GROUP_BYTES = 8 << 20

_COUNTS = "bucket int, part int, words binary, counts binary"


def _count_table(rows: list[tuple]) -> pa.Table:
    columns = zip(*rows) if rows else [()] * 4
    types = (pa.int32(), pa.int32(), pa.binary(), pa.binary())
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=[c.split()[0] for c in _COUNTS.split(", ")])


def _distinct_words(docs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distinct word hashes, which of them each word is, words per text) of a group of documents."""
    texts = utf8(docs["text"].combine_chunks())
    parts = [Words(some, lower=True) for _, some in chunks(texts)]
    words, where = np.unique(np.concatenate([p.hashes for p in parts]), return_inverse=True)
    return words, where, np.concatenate([p.counts() for p in parts])


def _group_counts(bits: int):
    """One document group: how often each of its words occurs in its training texts."""
    def run(docs: pa.Table) -> pa.Table:
        words, where, sizes = _distinct_words(docs)
        train = docs["train"].to_numpy(zero_copy_only=False)
        counts = np.bincount(where, np.repeat(train, sizes), minlength=len(words)).astype(np.uint32)
        cuts = np.searchsorted(words >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
        part = docs["part"][0].as_py()
        return _count_table([(b, part, words[x:y].tobytes(), counts[x:y].tobytes())
                             for b, (x, y) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())) if x < y])
    return run


def _corpus_counts(table: pa.Table) -> pa.Table:
    """One bucket: corpus counts for each group's words; row -1 has the most frequent words, row -2 totals."""
    words = [np.frombuffer(x, np.uint64) for x in table["words"].to_pylist()]
    counts = np.concatenate([np.frombuffer(x, np.uint32) for x in table["counts"].to_pylist()])
    values, where = np.unique(np.concatenate(words), return_inverse=True)
    total = np.bincount(where, counts).astype(np.int64)
    answers = np.split(total[where], np.cumsum([len(w) for w in words])[:-1])
    bucket = table["bucket"][0].as_py()
    rows = [(bucket, part, None, a.tobytes()) for part, a in zip(table["part"].to_pylist(), answers)]
    top = np.lexsort((values, -total))[:HEAD]
    top = top[total[top] > 0]
    rows.append((bucket, -1, values[top].tobytes(), total[top].tobytes()))
    rows.append((bucket, -2, None, np.array([total.sum(), (total > 0).sum()]).tobytes()))
    return _count_table(rows)


class Vocabulary:
    """The words with a class of their own."""

    def __init__(self, words: np.ndarray):
        self.order = np.argsort(words)
        self.sorted = words[self.order]

    def classes(self, words: np.ndarray) -> np.ndarray:
        if not len(self.sorted):
            return np.full(len(words), OTHER)
        at = np.minimum(np.searchsorted(self.sorted, words), len(self.sorted) - 1)
        return np.where(self.sorted[at] == words, self.order[at], OTHER)


def class_pairs(classes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(context, class, text) of every token, texts' ends included."""
    text = np.repeat(np.arange(len(sizes)), sizes + 1)
    ends = np.cumsum(sizes + 1) - 1
    now = np.full(len(text), END)
    inner = np.ones(len(text), bool)
    inner[ends] = False
    now[inner] = classes
    return np.concatenate(([END], now[:-1])), now, text


def _pair_counts(vocabulary: Vocabulary):
    """Counts of adjacent classes in one task's training texts, in slices of the table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            for _, texts in chunks(utf8(batch.column(0))):
                words = Words(texts, lower=True)
                before, now, _ = class_pairs(vocabulary.classes(words.hashes), words.counts())
                cells, n = np.unique(before * CLASSES + now, return_counts=True)
                table[cells] += n
        yield from _count_table([(i, 0, None, part.tobytes()) for i, part in enumerate(np.split(table, 64))]).to_batches()
    return run


def _added(table: pa.Table) -> pa.Table:
    total = 0
    for x in table["counts"].to_pylist():
        total = total + np.frombuffer(x, np.int64)
    return _count_table([(table["bucket"][0].as_py(), 0, None, total.tobytes())])


def train_log_bilinear(pairs: np.ndarray, rank: int = 32, steps: int = 250, noise: int = 8, rate: float = 0.03,
                       seed: int = 11) -> np.ndarray:
    """log10 P(class | context) from counts ``pairs[context, class]``; every row sums to 1."""
    rng = np.random.default_rng(seed)
    n = len(pairs)
    total = max(1, pairs.sum())
    frequency = ((pairs.sum(axis=0) + 1) / (pairs.sum() + n)).astype(np.float32)
    pairs = pairs + 20 * frequency  # rare contexts lean on the class frequencies
    true = (pairs / total).astype(np.float32)
    drawn = noise * true.sum(axis=1, keepdims=True) * frequency
    shift = np.log(noise * frequency)
    params = [rng.normal(0, 0.1, (n, rank)).astype(np.float32), np.eye(rank, dtype=np.float32),
              rng.normal(0, 0.1, (n, rank)).astype(np.float32), np.log(frequency)]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1):
        context, matrix, target, bias = params
        predicted = context @ matrix
        is_true = 1 / (1 + np.exp(np.minimum(shift - (predicted @ target.T + bias), 80)))
        slope = (true + drawn) * is_true - true
        back = slope @ target
        grads = [back @ matrix.T, context.T @ back, slope.T @ predicted, slope.sum(axis=0)]
        for i, g in enumerate(grads):  # Adam
            first[i] += 0.1 * (g - first[i])
            second[i] += 0.01 * (g * g - second[i])
            scale = np.sqrt(second[i] / (1 - 0.99 ** step)) + 1e-9
            params[i] = params[i] - rate * (1 - step / (steps + 1)) * first[i] / (1 - 0.9 ** step) / scale
    context, matrix, target, bias = params
    scores = ((context @ matrix) @ target.T + bias).astype(np.float64)
    scores -= scores.max(axis=1, keepdims=True)
    return (scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))) / np.log(10)


def _scores(vocabulary: Vocabulary, table: np.ndarray, totals: dict[str, int], schema: list[str]):
    """One document group: score each text."""
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return pa.table([pa.array([], t) for t in types], names=schema)
        words, where, sizes = _distinct_words(docs)
        parts = sorted(zip(answers["bucket"].to_pylist(), answers["counts"].to_pylist()))
        counts = np.concatenate([np.zeros(0, np.int64)] + [np.frombuffer(c, np.int64) for _, c in parts])
        before, now, text = class_pairs(vocabulary.classes(words)[where], sizes)
        count = np.full(len(now), totals["texts"])
        ends = np.cumsum(sizes + 1) - 1
        inner = np.ones(len(now), bool)
        inner[ends] = False
        count[inner] = counts[where]
        seen = np.log10(count + 1.0)
        n = len(sizes)
        base = np.bincount(text, seen, minlength=n) - (sizes + 1) * np.log10(totals["tokens"] + totals["distinct"] + 1)
        score = table[before, now] + np.where(now == OTHER, seen - np.log10(totals["other"]), 0)
        columns = [docs["id"], docs["train"], pa.array(sizes + 1), pa.array(np.bincount(text, count > 0, minlength=n).astype(np.int64)),
                   pa.array(base), pa.array(np.bincount(text, score, minlength=n))]
        return pa.table([c.cast(t) for c, t in zip(columns, types)], names=schema)

    types = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    return run


def score_texts(df: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the rows where ``train`` holds and score all rows.

    Returns doc_id, train, n_tokens, n_known (tokens that training texts hold), train_tokens, base_score (log10
    probability by smoothed word frequencies alone) and score (by the model).
    """
    docs = df.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.coalesce(train, F.lit(False)).alias("train"),
                     F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
    size, texts = docs.agg(F.sum(F.octet_length("text")), F.count_if("train")).first()
    bits = max(6, int((size or 0) // GROUP_BYTES).bit_length())  # a bucket of words stays the same size on larger input
    docs = docs.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(int((size or 0) // GROUP_BYTES) + 1)).cast("int"))
    counts = stored(docs.groupBy("part").applyInArrow(_group_counts(bits), _COUNTS)
                    .groupBy("bucket").applyInArrow(_corpus_counts, _COUNTS), "word-counts")

    # A fixed number of words per bucket, and two sums.
    top = counts.where("part = -1").select("words", "counts").collect()
    words, often = (np.concatenate([np.zeros(0, t)] + [np.frombuffer(r[i], t) for r in top])
                    for i, t in ((0, np.uint64), (1, np.int64)))
    order = np.lexsort((words, -often))[:HEAD]
    vocabulary = Vocabulary(words[order])
    sums = sum((np.frombuffer(r[0], np.int64) for r in counts.where("part = -2").select("counts").collect()),
               np.zeros(2, np.int64))
    totals = {"texts": texts, "tokens": int(sums[0]) + texts, "distinct": int(sums[1]) + (texts > 0),
              "other": int(sums[0] - often[order].sum() + sums[1] - len(order)) + 1}

    slices = (docs.where("train").select("text").mapInArrow(_pair_counts(vocabulary), _COUNTS)
              .withColumn("part", (F.rand(1) * 64).cast("int")).groupBy("bucket", "part").applyInArrow(_added, _COUNTS)
              .groupBy("bucket").applyInArrow(_added, _COUNTS).collect())
    pairs = np.zeros((64, CLASSES * CLASSES // 64), np.int64)
    for r in slices:
        pairs[r["bucket"]] = np.frombuffer(r["counts"], np.int64)
    table = train_log_bilinear(pairs.reshape(CLASSES, CLASSES))

    names = ["doc_id", "train", "n_tokens", "n_known", "base_score", "score"]
    scored = docs.groupBy("part").cogroup(counts.where("part >= 0").groupBy("part")).applyInArrow(
        _scores(vocabulary, table.astype(np.float32), totals, names),
        "doc_id long, train boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select(*names[:4], F.lit(totals["tokens"]).cast("long").alias("train_tokens"), *names[4:])


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document; a seventh of the ids is never learnt from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_texts(docs, fold(F.col("doc_id"), 7) != 2)
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
