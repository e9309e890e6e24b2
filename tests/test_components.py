"""Connected components against union-find."""

from __future__ import annotations

import random

from skytrack.operators.graph import connected_components
from skytrack.plans.music_reports import same_recordings


def by_union(edges):
    up = {}

    def find(x):
        up.setdefault(x, x)
        while up[x] != x:
            x = up[x]
        return x

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        up[b] = a
    return {x: find(x) for x in list(up)}


def test_equals_union_find(spark):
    rng = random.Random(8)
    chain = [(f"n{i:04d}", f"n{i + 1:04d}") for i in range(200)]
    edges = chain + [(f"m{rng.randrange(300):03d}", f"m{rng.randrange(300):03d}") for _ in range(160)]
    edges = [e for e in edges if e[0] != e[1]]
    rng.shuffle(edges)
    found = connected_components(spark.createDataFrame(edges + edges[:9], "a string, b string")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == by_union(edges)


def test_titles_chain_through_a_song_with_several_tracks(spark):
    # Made-up tracks: S2 has two titles and ties S1 to S3; blank and null titles tie nothing.
    rows = [("S1", "A", "Blue Moon"), ("S2", "A", " blue MOON "), ("S2", "A", "Red Sun"), ("S3", "A", "red sun\t"),
            ("S4", "B", "Blue Moon"), ("S5", "A", "  "), ("S6", "A", " "), ("S7", "A", None), ("S8", "A", None), ("S9", "A", "Blue  Moon")]
    found = same_recordings(spark.createDataFrame(rows, "song_id string, artist_id string, title string"))
    assert sorted(map(tuple, found.collect())) == [("S1", "S1"), ("S2", "S1"), ("S3", "S1")]
