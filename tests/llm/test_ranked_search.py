"""Ranked search against scoring every document in plain Python."""

import math
import random
import re
from collections import Counter

import numpy as np

from skytrack.llm import ranked_search
from skytrack.llm.ranked_search import FrequentTermTree, _Best, _scores, search_documents

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def by_scan(docs, items, k):
    vectors = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    vectors = [(i, c, c.total()) for i, c in vectors if c]
    n_docs, total = len(vectors), sum(n for _, _, n in vectors)
    frequency, out = Counter(t for _, c, _ in vectors for t in c), []
    texts = {}
    for item, text in items:
        texts[item] = f"{texts.get(item, '')} {text or ''}"
    for item, text in texts.items():
        asked, scores = set(TERM.findall(text.translate(LOWER))), []
        for i, counts, n in vectors:
            m = 50 + 50 * n * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 20 * m)) for t in asked if counts[t])
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def corpus(n):
    rng = random.Random(11)
    words = [f"w{i}" for i in range(300)] + ["Été", "été", "WORD", "word", "x_y", "a-b", "\x7f"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.choice([1, 5, 40, 200])))) for i in range(n)]
    docs += [(n + i, docs[7][1]) for i in range(80)]  # many equal scores
    docs += [(n + 100, None), (n + 101, ""), (n + 102, "... --"), (None, docs[3][1]), (n + 103, "word " * 300_000)]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(12)] + [(20, docs[7][1]), (21, None), (22, "nowhere"), (0, "w5")]
    return docs, items


def test_equals_full_scan(spark):
    docs, items = corpus(1500)
    documents = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    found = search_documents(documents, spark.createDataFrame(items, "item_id long, text string"), k=20)
    assert sorted(map(tuple, found.collect())) == by_scan(docs, items, 20)


def test_items_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 200)
    monkeypatch.setattr(ranked_search, "CELLS", 500)
    docs, items = corpus(150)
    found = search_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                             spark.createDataFrame(items, "item_id long, text string"), k=5)
    assert sorted(map(tuple, found.collect())) == by_scan(docs, items, 5)


def test_search_skips_branches_and_loses_nothing():
    rng = np.random.default_rng(2)
    counts = np.where(rng.random((4000, 12)) < 0.3, rng.integers(1, 5, (4000, 12)), 0)
    factor, weights = rng.integers(50, 200, 4000), rng.integers(1, 9000, 12)
    tree, best, visited = FrequentTermTree(counts, np.arange(4000), factor, weights), _Best(10), []
    add = best.add
    best.add = lambda scores, ids: (visited.append(len(ids)), add(scores, ids))
    tree.search(best)
    scores = _scores(counts, factor, weights)
    assert best.ids.tolist() == np.lexsort((np.arange(4000), -scores))[:10].tolist()
    assert sum(visited) < 2000


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([(1, "a b")], f"{c} long, text string") for c in ("doc_id", "item_id"))
    assert search_documents(docs.limit(0), items).count() == 0
    assert search_documents(docs, items.limit(0)).count() == 0
    assert search_documents(docs.withColumn("score", docs.text), items).count() == 1
