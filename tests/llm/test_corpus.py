"""Corpus-wide operators against brute force. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from skytrack.llm.overlap_join import near_duplicate_groups
from skytrack.llm.packing import default_tokenizer, pack_pieces, token_pieces
from skytrack.llm.packing_plan import plan_packing
from skytrack.llm.repeated_text import remove_repeats
from skytrack.llm.source_mix import cycled_weights, mix_sources
from skytrack.llm.warc_bundles import read_archive, store_uri, write_archive

SCHEMA = "doc_id long, text string, source string, id string, n int"


def _corpus(seed=1):
    """Prose with families of near copies, one of them large, exact copies and odd rows."""
    rnd = random.Random(seed)
    vocabulary = ["".join(rnd.choice("abcdefghij") for _ in range(rnd.randint(2, 8))) for _ in range(600)]
    shared = " ".join(rnd.choices(vocabulary, k=25))
    rows = []
    for family, size in enumerate([90, 12, 5, 3, 2] + [1] * 40):
        base = rnd.choices(vocabulary, k=rnd.randint(30, 160))
        for _ in range(size):
            words = list(base)
            for _ in range(rnd.choice([0, 0, 1, 2, 4]) if size > 1 else 0):
                words[rnd.randrange(len(words))] = rnd.choice(vocabulary)
            rows.append(" ".join(words) + ("\n" + shared if family % 3 == 0 else ""))
    rows += [None, "", "  \n", "one two", "One two", "ab" * 400, "q" * 99, "q" * 100, "q" * 101, "é" * 300]
    rnd.shuffle(rows)
    return [(i * 3, t, rnd.choice(["b", "a", "c", "", None]), "x", 1) for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def corpus(spark):
    rows = _corpus()
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.mark.parametrize("block_shingles", [2_000_000, 1_500])
def test_near_duplicates_equal_brute_force(corpus, block_shingles):
    rows, df = corpus
    sets = {}
    for i, text, *_ in rows:
        words = (text or "").lower().encode().split()
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            if b < a and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                group[max(x, y)] = min(x, y)
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in near_duplicate_groups(df, block_shingles=block_shingles).collect()}
    assert got == {i: (len(s), find(i)) for i, s in sets.items()}


def test_documents_without_an_id_stay(spark):
    texts = [(1, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f"), (None, "one two"), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in texts],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    got = Counter(tuple(r) for r in near_duplicate_groups(docs).collect())
    assert got == Counter([(1, 2, 1), (2, 2, 1), (None, 2, None), (None, 1, None), (None, 0, None)])
    kept = corpus_pipeline.near_duplicates(spark, docs, "").collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([texts[0], *texts[2:]])


@pytest.mark.parametrize("hot_trigger", [200_000, 3])
def test_repeats_equal_brute_force(corpus, hot_trigger):
    rows, df = corpus
    seen, expected = set(), {}
    for i, text, *_ in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = True
            seen.add(data[at:at + 100])
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        spans = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
        expected[i] = (len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    got = {r.row.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
           for r in remove_repeats(df, hot_trigger=hot_trigger).collect()}
    assert got == expected


def test_regular_words_do_not_collide(spark):
    # Two words of 1,024 letters that differ everywhere, built so that simple polynomial hashes agree.
    a, b = "a", "b"
    for _ in range(10):
        a, b = a + b, b + a
    docs = spark.createDataFrame([(1, a), (2, b), (3, a)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()} == {1: 1, 2: 2, 3: 1}


def test_every_source_has_a_slot(spark):
    rows = [(i, "w " * 400, "large") for i in range(60)] + [(99, "only", "small"), (100, None, "none")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(df, cycled_weights(df), slots=64).where("words > 0").collect()
    assert {r.row.source for r in mixed} == {"large", "small"} and all(r.slot is not None for r in mixed)
    # A source's stream follows its slots.
    stream = [r.slot for r in sorted((r for r in mixed if r.row.source == "large"), key=lambda r: (r["pass"], r.slot))]
    assert stream == sorted(stream) and len(set(stream)) > 30


def test_mix_meets_its_targets(corpus):
    rows, df = corpus
    mixed = mix_sources(df, cycled_weights(df))
    got = mixed.collect()
    assert sorted(r.row.doc_id for r in got if r["pass"] == 0) == sorted(r[0] for r in rows)
    sizes, taken, target = Counter(), Counter(), {}
    for r in got:
        source = r.row.source
        taken[source] += r.words
        target[source] = r.target
        if r["pass"] == 0:
            sizes[source] += r.size
            assert r.taken <= 3 * r.size
    assert abs(sum(target.values()) - sum(sizes.values())) < 1e-6 * sum(sizes.values())
    for s in sizes:
        assert abs(taken[s] - target[s]) <= 1 and target[s] <= 3 * sizes[s]
    free = {s: target[s] / w for s, w in zip(["", "a", "b", "c", None], [5, 2, 1, 5, 2]) if target[s] < 3 * sizes[s] - 1e-6}
    assert max(free.values()) - min(free.values()) < 1e-6 * max(free.values())
    again = mix_sources(df.repartition(2), cycled_weights(df)).collect()
    assert sorted((r.row.doc_id, r["pass"], r.words, r.slot) for r in got) == sorted(
        (r.row.doc_id, r["pass"], r.words, r.slot) for r in again)


def test_packing_keeps_every_token(corpus):
    from tokenizers import Tokenizer

    rows, df = corpus
    tokenizer = Tokenizer.from_file(default_tokenizer())
    pieces = pack_pieces(token_pieces(df, default_tokenizer(), capacity=256, with_tokens=True), capacity=256).collect()
    texts, sequences = defaultdict(dict), defaultdict(list)
    for p in pieces:
        texts[p.doc_id][p.piece] = np.frombuffer(p.tokens, np.uint32).tolist()
        sequences[p.sequence_id].append((p.offset, p.length))
    for i, text, *_ in rows:
        ids = [t for _, piece in sorted(texts[i].items()) for t in piece]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= 1.05 * -(-sum(p.length for p in pieces) // 256)


def test_added_tokens_are_read_as_written(spark, monkeypatch):
    from tokenizers import Tokenizer

    from skytrack.llm import packing

    monkeypatch.setattr(packing, "CACHED_WORDS", 3)
    tokenizer = Tokenizer.from_file(default_tokenizer())
    texts = ["<|ENDOFTEXT|>", "<|endoftext|>", "One <|EndOfText|> two", "x<|startoftext|>Y, Two", "one ONE İx it's 42nd!!", "<| a |>"]
    words = packing.WordTokens(tokenizer.to_str())
    for _ in range(2):
        got = [np.frombuffer(ids, np.uint32).tolist() for ids in words.texts([t.encode() for t in texts])]
        assert got == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert len(words.known) < 60


def test_words_are_encoded_without_their_punctuation(monkeypatch):
    from tokenizers import Tokenizer

    from skytrack.llm import packing

    tokenizer = Tokenizer.from_file(default_tokenizer())
    words, encoded = packing.WordTokens(tokenizer.to_str()), []
    encode = words._encode
    monkeypatch.setattr(words, "_encode", lambda text: encoded.append(text) or encode(text))
    text = "Été. été, (été) mill! mill? größe*** ÉTÉ%% größe."
    assert np.frombuffer(next(words.texts([text.encode()])), np.uint32).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert not [e for e in encoded if "t" in e and e[-1] in ".,*%"]


@pytest.mark.parametrize("n", [0, 1, 7, 3000])
def test_plan_places_every_length_once(n):
    lengths = np.minimum(np.random.default_rng(n).lognormal(5, 1.3, n).astype(int) + 1, 1024)
    counts = np.bincount(lengths, minlength=1025)
    rules = plan_packing(counts, 1024)
    placed = np.zeros(1025, int)
    np.add.at(placed, rules[:, 0], rules[:, 2])
    assert (placed == counts).all()


def test_archive_round_trip(spark, tmp_path):
    rows = [(1, "http://a.example/", "<p>one</p>"), (2, "http://b.example/\r\nX: y", None), (3, None, "<p>one</p>"),
            (4, "u", "é" * 700_000), (4, "u", "é" * 700_000), (5, "v", ""), (None, "w", "<p>one</p>"), (7, "z", "é\r\n\r\nWARC/1.1")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    index = write_archive(pages, str(tmp_path))
    got = Counter((r.page_id, r.record_type, r.refers_to, r.html) for r in read_archive(index, str(tmp_path)).collect())
    assert got == Counter([
        (1, "revisit", 3, None), (3, "response", None, "<p>one</p>"), (None, "revisit", 3, None), (2, "revisit", 5, None),
        (5, "response", None, ""), (4, "response", None, "é" * 700_000), (4, "response", None, "é" * 700_000),
        (7, "response", None, "é\r\n\r\nWARC/1.1")])
    records = {r.record_id: r for r in read_archive(index, str(tmp_path)).collect()}
    for r in records.values():  # a revisit's target is found through the index
        target = index.where(index.record_id == (r.refers_record or r.record_id))
        found = read_archive(target, str(tmp_path)).collect()
        assert found and all((f.record_type, f.page_id) == ("response", r.refers_to or r.page_id) for f in found)


def test_schemes_of_common_stores():
    folders = ["file:/tmp/a", "file:///tmp/a", "dbfs:/mnt/a", "s3a://bucket/a", "hdfs://host:9000/a"]
    assert [store_uri(f) for f in folders] == [
        "file:///tmp/a", "file:///tmp/a", "file:///dbfs/mnt/a", "s3://bucket/a", "hdfs://host:9000/a"]


def test_empty_tables(spark, tmp_path):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_groups(empty).isEmpty()
    assert remove_repeats(empty).isEmpty()
    assert mix_sources(empty, cycled_weights(empty)).isEmpty()
    assert pack_pieces(token_pieces(empty, default_tokenizer())).isEmpty()
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archive(write_archive(pages, str(tmp_path)), str(tmp_path)).isEmpty()


def test_pipeline_stages(spark, tmp_path):
    rng = random.Random(3)

    def prose(n):
        return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n)) + "."

    passage, one = prose(40), prose(80)
    texts = {1: one, 2: one + " End.", 3: prose(60) + "\n" + passage, 4: prose(50) + "\n" + passage, 5: "too short",
             6: None, 7: "Home | About | Contact | Help\n" + prose(70)}
    texts |= {i: prose(60) for i in range(10, 30)}
    rows = [(i, t, "en", "web" if i % 2 else "books", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    seen = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, str(tmp_path)).collect(), docs.schema)
        assert docs.where("n_chars <> char_length(text)").isEmpty(), name
        seen.append({r.doc_id: r.text for r in docs.collect()})
    rules, near, repeats, mixed = seen
    assert set(texts) - set(rules) == {5, 6} and rules[7] == texts[7].partition("\n")[2]
    assert set(rules) - set(near) == {2}
    assert set(repeats) == set(near) and passage in repeats[3] and passage not in repeats[4]
    assert set(mixed) <= set(repeats)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.agg({"length": "sum"}).first()[0] > 0
    assert packed.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 4096").isEmpty()
