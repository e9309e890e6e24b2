"""Per-document operators against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytrack.llm import language_model, license_scan, line_rules, merkle, quality_model
from skytrack.llm.words import Words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "The river rose in spring and the mill stood still until the water fell again in June."
ODD = [
    (1, PROSE), (2, None), (3, ""), (4, " \n\t "), (5, "one two"), (6, PROSE), (7, "Ünï côde " * 40),
    (8, "\n".join(["Home | News | About | Contact", PROSE, PROSE])), (9, "buy!! now!! " * 30),
    (10, "long " * 30_000), (11, "\n\n" + PROSE + "\nReleased under the MIT License.\n"), (12, "x" * 200_000),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, "en", 1, "s") for i, t in ODD],
                                 "doc_id long, text string, lang string, n_words int, row string").repartition(3)


def _words(text):
    return WORD.findall(text or "")


def test_equal_words_hash_alike_and_different_ones_do_not():
    texts = [(t or "").encode() for _, t in ODD]
    words = Words(texts, lower=False)
    seen = {}
    for i, t in enumerate(texts):
        hashes = words.hashes[words.first[i]:words.first[i + 1]].tolist()
        plain = re.findall(rb"[^\x20\x09-\x0D]+", t)
        assert len(hashes) == len(plain)
        for w, h in zip(plain, hashes):
            assert seen.setdefault(w, h) == h
    assert len(set(seen.values())) == len(seen)


def test_line_measures_and_verdicts(odd):
    got = {r.row.doc_id: r for r in line_rules.clean_lines(odd).collect()}
    assert len(got) == len(ODD)
    for i, text in ODD:
        words, text = _words(text), text or ""
        runs = Counter(tuple(words[j:j + 5]) for j in range(len(words) - 4))
        covered = {k for j in range(len(words) - 4) if runs[tuple(words[j:j + 5])] > 1 for k in range(j, j + 5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    assert got[1].kept and got[1].clean_text == PROSE
    assert not got[9].kept and not got[2].kept
    assert got[8].clean_text == PROSE + "\n" + PROSE


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert line_rules.clean_lines(empty).isEmpty()
    assert merkle.compare_with_next(empty).isEmpty()
    assert language_model.score_texts(empty, F.lit(True)).isEmpty()


def test_fingerprints_tell_edits(odd):
    got = {r.doc_id: r for r in merkle.compare_with_next(odd, rows_per_range=3).collect()}
    rows = sorted(((i, t or "") for i, t in ODD), reverse=True)
    for k, (i, text) in enumerate(rows):
        following = rows[(k + 1) % len(rows)][1]
        half = len(text) // 2
        changed = text[:len(text) - half] + following[:half]
        assert got[i].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert (got[i].edited_fingerprint == got[i].fingerprint) == (changed == text)
        assert 0 <= got[i].near_edited <= 1
    assert got[1].fingerprint == got[6].fingerprint
    lines = [f"Paragraph {n} tells its own story." for n in range(60)]
    old = merkle.fingerprint("\n".join(lines))
    lines[41] = "Somebody rewrote this one."
    new = merkle.fingerprint("\n".join(lines))
    assert merkle.changed_paragraphs(old, new) == [41]
    assert 0.9 < merkle.likeness(old, new) < 1


def test_short_texts_keep_what_half_an_edit_leaves():
    other = "Nobody counted how many boats had left before noon, since all bells were silent."
    for text in (PROSE, PROSE[:60], PROSE.replace(" ", "  ")):
        mark = merkle.fingerprint(text)
        assert merkle.likeness(mark, merkle.fingerprint(merkle.edited(text, other))) > 0.2
        assert merkle.likeness(mark, merkle.fingerprint(other)) == 0


def _made_up_text(rng, n_chars):
    words = (rng.choice(["al", "bor", "cedi", "dunam", "ewolka", "fi"]) + str(rng.randrange(900)) for _ in range(n_chars // 4 + 1))
    return "".join(w + rng.choice([" ", " ", " ", ". ", "\n"]) for w in words)[:n_chars]


def test_likeness_is_the_share_of_phrases_in_common():
    rng = random.Random(8)
    for size in (0, 1, 30, 400, 5000):
        text = _made_up_text(rng, size)
        assert b"".join(x for p in merkle.paragraphs(text) for x in merkle.phrases(p)) == text.encode()
        for other in (merkle.edited(text, _made_up_text(rng, size)), text[size // 3:] + text, text[:size // 2], "", text):
            a, b = (Counter(x for p in merkle.paragraphs(t) for x in merkle.phrases(p)) for t in (text, other))
            expected = 2 * (a & b).total() / (a.total() + b.total())
            assert merkle.likeness(merkle.fingerprint(text), merkle.fingerprint(other)) == pytest.approx(expected)


def test_half_an_edit_counts_as_half_at_any_length():
    rng = random.Random(9)
    for size in (200, 400, 630, 650, 1500, 6000):
        near = [merkle.likeness(merkle.fingerprint(t), merkle.fingerprint(merkle.edited(t, _made_up_text(rng, size))))
                for t in (_made_up_text(rng, size) for _ in range(40))]
        assert 0.42 < sum(near) / len(near) < 0.55


def test_license_notices(odd):
    got = odd.select("doc_id", license_scan.license_matches(F.col("text")).alias("m")).collect()
    found = {r.doc_id: [m.license for m in r.m or []] for r in got}
    assert found[11] == ["MIT"] and not any(v for i, v in found.items() if i != 11)


def _licenses(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select(
        "i", license_scan.license_matches(F.col("text")).alias("m")).collect()
    return [[(m.license, round(m.dice, 2)) for m in r.m] for r in sorted(rows)]


def test_full_licenses_and_headers_wrapped_and_unwrapped(spark):
    known = [*license_scan.FULL_TEXTS.items(), *license_scan.HEADERS.items()]
    wrapped = [textwrap.fill(t, 60) for _, t in known]
    unwrapped = [" ".join(t.split()) for _, t in known]
    inside = [f"{PROSE}\n{PROSE} {t} {PROSE}" for t in unwrapped]
    for (name, _), *found in zip(known, *[_licenses(spark, texts) for texts in (wrapped, unwrapped, inside)]):
        assert (name, 1.0) in found[0] and (name, 1.0) in found[1]
        assert {n for n, _ in found[2]} == {name}  # the line around it may be the passage that counts


def test_notices_that_share_their_line(spark):
    # Made-up notices.
    found = _licenses(spark, ["Copyright 2024 Acme. Released under the MIT License.",
                              f"{PROSE} The mill is released under the BSD 3-Clause License, as is the river. {PROSE}",
                              "Released under the MIT License.", PROSE])
    assert found == [[("MIT", 1.0)], [("BSD-3-Clause", 1.0)], [("MIT", 1.0)], []]


def test_long_license_without_its_longest_word_pairs(spark):
    # A made-up licence. Every other of its long words is changed where it stands in a longer text.
    words = [f"longestword{i:02}" for i in range(13)] + [f"w{i}" for i in range(80)]
    changed = ["mill" if i < 13 and i % 2 else w for i, w in enumerate(words)]
    text = " ".join([PROSE] * 10 + changed + [PROSE] * 10)
    matches = spark.createDataFrame([(text,)], "text string").select(
        license_scan.license_matches(F.col("text"), {"A": [" ".join(words)]})).first()[0]
    assert [(m.license, m.passage) for m in matches] == [("A", " ".join(changed))]


def test_each_notice_of_a_line_counts_once(spark):
    # Made-up notices, the last one with a word changed.
    templates = {"A": ["one two three four five six seven"], "B": ["red green blue grey"]}
    line = "x x one two three four five six seven red green blue grey y z or two three four five six seven x x"
    matches = spark.createDataFrame([(line,)], "text string").select(license_scan.license_matches(F.col("text"), templates)).first()[0]
    assert sorted((m.license, m.passage) for m in matches) == [
        ("A", "one two three four five six seven"), ("A", "or two three four five six seven"), ("B", "red green blue grey")]


def test_interactions_in_linear_time_equal_the_sum_over_pairs():
    model = quality_model.FactorisationMachine()
    model.w = np.random.default_rng(1).normal(size=len(model.w)).astype(np.float32)
    columns, values, first = quality_model.features([PROSE.encode(), b"", b"a b"])
    margins, _ = model.margins(columns, values, first)
    for m, a, b in zip(margins, first[:-1], first[1:]):
        c, x = columns[a:b], values[a:b].astype(float)
        pairs = sum(model.v[c[i]] @ model.v[c[j]] * x[i] * x[j] for i in range(len(c)) for j in range(i))
        assert math.isclose(m, model.w[c] @ x + pairs, rel_tol=1e-3, abs_tol=1e-4)


def test_quality_on_held_out_labels(spark, tables_dir):
    scored = quality_model.document_quality(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held = scored.where("held_out").join(labels, "doc_id").where("quality is not null")
    right, n = held.agg(F.count_if(F.col("predicted") == F.col("quality")), F.count("*")).first()
    assert right > 0.95 * n


def test_scores_add_up_to_the_models_probabilities(spark, monkeypatch):
    """Every token's class given the one before it, and a word of the shared class its share of that class."""
    train, trained, rng = language_model.train_log_bilinear, [], random.Random(3)
    monkeypatch.setattr(language_model, "train_log_bilinear", lambda pairs: trained.append(train(pairs)) or trained[-1])
    # More words than classes, so that some share one; counts differ, so that the frequent words are known.
    counts = {f"w{i}": 3 if i < language_model.HEAD else 1 for i in range(language_model.HEAD + 40)}
    words = [w for w, n in counts.items() for _ in range(n)]
    rng.shuffle(words)
    texts = [" ".join(words[i:i + 50]) for i in range(0, len(words), 50)] + ["w1 unseen w2", "", "w1050"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    learnt = len(texts) - 3
    got = {r.doc_id: r.score for r in language_model.score_texts(df, F.col("doc_id") < learnt).collect()}
    table = trained[0]

    hashes = {w: int(Words([w.encode()], lower=True).hashes[0]) for t in texts for w in t.split()}
    head = sorted((w for w in counts if counts[w] == 3), key=hashes.get)  # equal counts go by hash
    classes = {w: i for i, w in enumerate(head)}
    shared = sum(n + 1 for n in counts.values() if n == 1) + 1  # smoothed counts of its words and of the unseen one
    for i, text in enumerate(texts):
        before, expected = language_model.END, 0.0
        for w in [*text.split(), None]:
            now = language_model.END if w is None else classes.get(w, language_model.OTHER)
            expected += table[before, now]
            if now == language_model.OTHER:
                expected += math.log10((counts.get(w, 0) + 1) / shared)
            before = now
        assert got[i] == pytest.approx(expected, abs=1e-3)


def test_language_model(odd):
    got = {r.doc_id: r for r in language_model.score_texts(odd, F.col("doc_id") != 6).collect()}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    docs = {i: [*_words((t or "").translate(lower)), None] for i, t in ODD}
    counts = Counter(w for i, d in docs.items() if i != 6 for w in d)
    n, v = sum(counts.values()), len(counts)
    for i, d in docs.items():
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(d), sum(w in counts for w in d), n)
        assert math.isclose(got[i].base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in d), rel_tol=1e-9)
    pairs = np.random.default_rng(0).poisson(0.5, (30, 30)) + 40 * np.eye(30, dtype=int)
    table = language_model.train_log_bilinear(pairs)
    assert np.allclose((10 ** table).sum(axis=1), 1)
    assert (table.argmax(axis=1) == np.arange(30)).mean() > 0.9
    assert zlib.crc32(b"12") % 7 == odd.select((language_model.fold(F.lit(12), 7))).first()[0]
