"""Find licence notices, file headers and full licence texts by their word pairs.

A passage and a template are as alike as the Dice coefficient of their sets of adjacent word
pairs, after lower-casing and dropping punctuation: twice the shared pairs over all pairs. Two
sets can reach a likeness t only if the smaller has at least t / (2 - t) of the larger's
size. The same bound applies to their lengths in characters.

Passages are a text's lines, its blocks between blank lines, the whole text, and windows
as long as a template, so that a notice is found inside a sentence or a longer text too. A
window is laid where the text holds an anchor, one of the template's longest word pairs, in the
place that the anchor has in the template. A template has so many anchors that no passage can be
like it without one of them. Windows are laid only for templates of which the text holds enough
pairs; most texts are done after one look at theirs. Of windows that overlap, the best counts, and a window
inside a passage already found for the same licence does not count again.

Everything is one expression per row, without a shuffle. Null and empty texts match
nothing; of equally good templates the first in code point order is named.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrack.tables import read_table

MIN_DICE = 0.75

LONG = 250  # word pairs; only texts of some length can hold a longer template
NEAR = [16, 64, 256, 1024, 4096]  # how many windows may start within another, in steps


def _gnu_header(name: str, version: str) -> str:
    return (f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
            f"published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
            "later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
            "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the "
            f"{name} for more details. You should have received a copy of the {name} along with this program. If not, "
            "see <https://www.gnu.org/licenses/>.")


# Licence id -> wordings of its usual notices.
NOTICES = {
    "AGPL-3.0": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Affero General Public License, version 3.",
                 "This work is licensed under the GNU Affero General Public License, version 3."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License."],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License."],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related rights to this work."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}

# Licence id -> the header that it asks for in every source file.
HEADERS = {
    "AGPL-3.0": _gnu_header("GNU Affero General Public License", "3"),
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                  "compliance with the License. You may obtain a copy of the License at "
                  "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                  "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
                  "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
                  "permissions and limitations under the License.",
    "GPL-2.0": _gnu_header("GNU General Public License", "2"),
    "GPL-3.0": _gnu_header("GNU General Public License", "3"),
    "LGPL-2.1": _gnu_header("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu_header("GNU Lesser General Public License", "3"),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
               "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
}

# Licence id -> its full text.
FULL_TEXTS = {p.stem: p.read_text("utf-8") for p in sorted((Path(__file__).parent / "licenses").glob("*.txt"))}


def _all_templates() -> dict[str, list[str]]:
    """Notices, file headers, full texts, and the first paragraph of permissions that fit in a few."""
    found = {name: list(texts) for name, texts in NOTICES.items()}
    for name, text in [*HEADERS.items(), *FULL_TEXTS.items()]:
        found.setdefault(name, []).append(text)
    found["MIT"].append(FULL_TEXTS["MIT"].split("\n\n")[0])
    return found


TEMPLATES = _all_templates()


_BREAK = r"[^\p{L}\p{N}]+"


class _Template:
    """A wording's word pairs, and the anchors with their places in it."""

    def __init__(self, name: str, text: str, ratio: float):
        words = re.findall(r"[^\W_]+", text.lower())
        pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
        often = Counter(pairs)
        self.name, self.length, self.n_words, self.n_pairs = name, len(text), len(words), len(often)
        self.pairs = _strings(sorted(often))
        enough = len(often) - math.ceil(ratio * len(often)) + 1  # a passage that is alike has one of so many
        chosen = sorted(often, key=lambda p: (often[p] > 1, -len(p), p))[:enough]
        self.anchors = {p: pairs.index(p) for p in chosen}


def _strings(values: list[str]) -> Column:
    """A constant array; one literal, however many values."""
    return F.split(F.lit("|".join(values)), r"\|")


def _words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(text), _BREAK, " ")), " ")


def _word_pairs(words: Column) -> Column:
    return F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1),
                      lambda a, b: F.concat_ws(" ", a, b))


def _held_templates(pairs: Column, known: list[_Template], ratio: float) -> Column:
    """The templates of which a text holds enough pairs for a passage that is alike: (first, anchors, n).

    ``first`` and ``anchors`` tell which of all templates' anchors are its own, ``n`` its words.
    """
    entries, first = {}, 1
    for t in known:
        held = F.size(F.array_intersect(pairs, t.pairs)) >= t.n_pairs * ratio
        entries[t] = F.when((F.size(pairs) >= t.n_pairs * ratio) & held, F.struct(
            F.lit(first).alias("first"), F.lit(len(t.anchors)).alias("anchors"), F.lit(t.n_words).alias("n")))
        first += len(t.anchors)
    short = [t for t in known if t.n_pairs <= LONG]
    anchors = _strings(sorted({a for t in short for a in t.anchors}))
    long = [entries[t] for t in known if t.n_pairs > LONG]
    found = F.when(F.arrays_overlap(pairs, anchors), F.array(*[entries[t] for t in short], *long))
    if long:
        shortest = min(t.n_pairs for t in known if t.n_pairs > LONG)
        found = found.when(F.size(pairs) >= shortest * ratio, F.array(*long))
    return F.filter(found, lambda t: t.isNotNull())


def _windows(text: Column, known: list[_Template]) -> Column:
    """Where templates could lie in the text, by the anchors that it holds: (at, passage, words, pairs)."""
    anchors = _strings([a for t in known for a in t.anchors])
    offsets = _strings([str(o) for t in known for o in t.anchors.values()]).cast("array<int>")

    def spans(t: Column) -> Column:
        own = F.slice(anchors, t["first"], t["anchors"])
        hits = F.filter(F.transform(text["pairs"], lambda p, i: F.struct(F.array_position(own, p).cast("int").alias("k"), i.alias("i"))),
                        lambda h: h["k"] > 0)
        return F.transform(hits, lambda h: F.struct(
            F.greatest(h["i"] - F.get(offsets, t["first"] + h["k"] - 2), F.lit(0)).alias("at"), t["n"].alias("n")))

    return F.transform(F.array_distinct(F.flatten(F.transform(text["held"], lambda t: F.array_distinct(spans(t))))), lambda s: F.struct(
        s["at"].alias("at"), F.array_join(F.slice(text["words"], s["at"] + 1, s["n"]), " ").alias("passage"),
        F.slice(text["words"], s["at"] + 1, s["n"]).alias("words"),
        F.array_distinct(F.slice(text["pairs"], s["at"] + 1, s["n"] - 1)).alias("pairs")))


def _best_windows(found: Column) -> Column:
    """Drop windows that a better one overlaps, if it covers half of them or names the same licence."""
    def beaten(w: Column, v: Column) -> Column:
        w_end, v_end = w["at"] + w["n"], v["at"] + v["n"]
        shared = F.least(w_end, v_end) - F.greatest(w["at"], v["at"])
        better = F.struct(v["best"]["worse"], -v["n"], v["at"]) < F.struct(w["best"]["worse"], -w["n"], w["at"])
        return better & (shared > 0) & ((2 * shared >= w["n"]) | (v["best"]["license"] == w["best"]["license"]))

    def near(ws: Column) -> Column:
        """In order of their starts, no two windows further apart than this overlap."""
        enough = F.filter(F.array(*map(F.lit, NEAR)), lambda k: F.size(F.filter(
            ws, lambda w, i: F.get(ws, i + k)["at"] < w["at"] + w["n"])) == 0)
        return F.coalesce(F.get(enough, F.lit(0)), F.size(ws))

    sorted_windows = F.transform(F.array(F.array_sort(found)), lambda ws: F.struct(ws.alias("all"), near(ws).alias("near")))
    return F.transform(sorted_windows, lambda s: F.filter(s["all"], lambda w, i: ~F.exists(
        F.slice(s["all"], F.greatest(i + 1 - s["near"], F.lit(1)), 2 * s["near"] + 1), lambda v: beaten(w, v))))[0]


def license_matches(text: Column, templates: dict[str, list[str]] = TEMPLATES, min_dice: float = MIN_DICE) -> Column:
    """Array of (dice, license, passage) for every passage that matches a template, best template each.

    Windows inside longer passages are given as lower-case words without punctuation.
    """
    ratio = min_dice / (2 - min_dice)
    known = [_Template(name, t, ratio) for name, texts in sorted(templates.items()) for t in texts]
    fewest = min(t.n_pairs for t in known) * ratio

    def score(passage: Column, t: _Template) -> Column:
        pairs = passage["pairs"]
        able = (F.size(pairs).between(t.n_pairs * ratio, t.n_pairs / ratio)
                & F.length(passage["passage"]).between(t.length * ratio, t.length / ratio))
        dice = F.when(able, 2.0 * F.size(F.array_intersect(pairs, t.pairs)) / (F.size(pairs) + t.n_pairs))
        return F.struct((-F.coalesce(dice, F.lit(0.0))).alias("worse"), F.lit(t.name).alias("license"))

    def matching(passages: Column, at) -> Column:
        best = F.transform(passages, lambda p: F.struct(
            at(p).alias("at"), F.size(p["words"]).alias("n"), F.array_min(F.array(*[score(p, t) for t in known])).alias("best"),
            p["passage"].alias("passage"), F.array_join(p["words"], " ").alias("plain")))
        return F.filter(best, lambda m: -m["best"]["worse"] >= min_dice)

    def parts(whole: Column) -> Column:
        passages = F.filter(
            F.concat(F.split(whole, "\n"), F.split(whole, r"\n[ \t\r]*\n"), F.array(whole)),
            lambda p: F.length(p).between(min(t.length for t in known) * ratio, max(t.length for t in known) / ratio))
        worded = F.transform(F.array_distinct(passages), lambda p: F.struct(p.alias("passage"), _words(p).alias("words")))
        return F.transform(F.filter(worded, lambda p: F.size(p["words"]) > fewest), lambda p: F.struct(
            p["passage"].alias("passage"), p["words"].alias("words"), F.array_distinct(_word_pairs(p["words"])).alias("pairs")))

    def together(found: Column) -> Column:
        inner = F.filter(found["windows"], lambda w: ~F.exists(found["parts"], lambda p: (
            (p["best"]["license"] == w["best"]["license"])
            & F.contains(F.concat(F.lit(" "), p["plain"], F.lit(" ")), F.concat(F.lit(" "), w["plain"], F.lit(" "))))))
        return F.array_distinct(F.transform(F.concat(found["parts"], inner), lambda m: F.struct(
            (-m["best"]["worse"]).alias("dice"), m["best"]["license"].alias("license"), m["passage"].alias("passage"))))

    # One-element arrays name a value that later steps use several times.
    paired = F.transform(F.array(_words(text)), lambda w: F.struct(w.alias("words"), _word_pairs(w).alias("pairs")))
    anchored = F.filter(F.transform(paired, lambda t: F.struct(
        t["words"].alias("words"), t["pairs"].alias("pairs"), _held_templates(t["pairs"], known, ratio).alias("held"))),
        lambda t: F.size(t["held"]) > 0)
    found = F.transform(anchored, lambda t: F.struct(
        matching(parts(text), lambda p: F.lit(0)).alias("parts"),
        _best_windows(matching(_windows(t, known), lambda p: p["at"])).alias("windows")))
    return F.flatten(F.transform(found, together))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the licences its text names and the best match."""
    found = read_table(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce(license_matches(F.col("text")), F.array()).alias("found"))
    best = F.array_min(F.transform("found", lambda m: F.struct((-m["dice"]).alias("worse"), m["license"].alias("license"))))
    return found.select("doc_id", F.size("found").alias("n_matches"),
                        F.array_sort(F.array_distinct(F.col("found.license"))).alias("licenses"),
                        best["license"].alias("best_license"), (-best["worse"]).alias("best_dice"))
