"""Bin packing by lengths alone: which documents share a sequence.

How documents pack depends only on how many there are of each length, a table with at
most ``capacity`` rows however large the corpus. The plan assigns ranks: "the documents
of length 700 with ranks 20 to 90 go to sequences 5 to 75, at offset 1300".
"""

from __future__ import annotations

import numpy as np


class _Plan:
    def __init__(self, capacity: int):
        self.capacity, self.rules, self.next = capacity, [], 0
        self.free: dict[int, list[tuple[int, int]]] = {}  # free space -> (first sequence, how many)
        self.sizes = 0  # bit s is set when some sequence has s free

    def open(self, n: int) -> int:
        self.next += n
        return self.next - n

    def leave(self, space: int, first: int, n: int) -> None:
        if space and n:
            self.free.setdefault(space, []).append((first, n))
            self.sizes |= 1 << space

    def tightest(self, length: int) -> tuple[int, int, int] | None:
        fits = self.sizes >> length
        if not fits:
            return None
        space = length + (fits & -fits).bit_length() - 1
        first, n = self.free[space].pop()
        if not self.free[space]:
            self.sizes &= ~(1 << space)
        return space, first, n


def _groups(counts: np.ndarray, smallest: int, n_groups: int) -> list[list[list[int]]]:
    """Long lengths, longest first, in groups of equal cardinality: runs of [length, rank, count]."""
    total = int(counts[smallest:].sum())
    size = max(1, -(-total // n_groups))
    groups, room = [], 0
    for length in range(len(counts) - 1, smallest - 1, -1):
        rank, left = 0, int(counts[length])
        while left:
            if not room:
                groups.append([])
                room = size
            n = min(left, room)
            groups[-1].append([length, rank, n])
            rank, left, room = rank + n, left - n, room - n
    return groups


def _fullest(sizes: list[int], left: list[int], first: int, capacity: int) -> list[int]:
    """Group ``first`` plus the groups that fill a sequence best, by subset sums over rounded sizes."""
    room = capacity - sizes[first]
    came = np.full(room + 1, -1)
    came[0] = len(sizes)
    for g in range(first, len(sizes)):
        for _ in range(min(left[g] - (g == first), room // sizes[g])):
            new = (came[:-sizes[g]] >= 0) & (came[sizes[g]:] < 0)
            if not new.any():
                break
            # Only sums reached before this copy may grow by it, so no group is overdrawn.
            came[sizes[g]:][new] = g
        if came[room] >= 0:
            break
    at, chosen = int(np.flatnonzero(came >= 0)[-1]), [first]
    while at:
        chosen.append(int(came[at]))
        at -= sizes[chosen[-1]]
    return chosen


def _take(runs: list[list[int]], n: int) -> list[tuple[int, int, int]]:
    """The next ``n`` documents of a group."""
    out = []
    while n:
        length, rank, count = runs[0]
        k = min(n, count)
        out.append((length, rank, k))
        n -= k
        if k == count:
            runs.pop(0)
        else:
            runs[0] = [length, rank + k, count - k]
    return out


def plan_packing(counts: np.ndarray, capacity: int, n_groups: int = 128, small_share: int = 8) -> np.ndarray:
    """Rules (length, first rank, how many, first sequence, offset), sorted, for ``counts[length]`` documents.

    Linear grouping: lengths above ``capacity / small_share`` are split into ``n_groups``
    groups of equal cardinality and rounded up to the longest of their group. Few sizes
    remain, for which the fullest configurations are found and used as often as they last.
    Then the actual documents take their places, and the small ones go, longest first, where
    they fit best in the space really left.
    """
    plan, counts = _Plan(capacity), np.asarray(counts, np.int64)
    smallest = capacity // small_share + 1
    groups = _groups(counts, smallest, n_groups)
    sizes, left = [g[0][0] for g in groups], [sum(r[2] for r in g) for g in groups]
    for first in range(len(groups)):
        while left[first]:
            chosen = _fullest(sizes, left, first, capacity)
            times = min(left[g] // chosen.count(g) for g in set(chosen))
            start = plan.open(times)
            places = []
            for g in chosen:
                left[g] -= times
                places.append(_take(groups[g], times))
            # Cut the sequences where any place changes length; each cut has one set of offsets.
            edges = sorted({0, *(int(e) for p in places for e in np.cumsum([r[2] for r in p]))})
            at = [[0, 0] for _ in places]
            for lo, hi in zip(edges[:-1], edges[1:]):
                offset = 0
                for p, spot in zip(places, at):
                    length, rank, count = p[spot[0]]
                    plan.rules.append((length, rank + spot[1], hi - lo, start + lo, offset))
                    offset += length
                    spot[1] += hi - lo
                    if spot[1] == count:
                        spot[:] = [spot[0] + 1, 0]
                plan.leave(capacity - offset, start + lo, hi - lo)
    for length in range(min(smallest, len(counts)) - 1, 0, -1):
        rank, n = 0, int(counts[length])
        while rank < n:
            found = plan.tightest(length)
            if found is None:
                new = -(-(n - rank) // (capacity // length))
                plan.leave(capacity, plan.open(new), new)
                continue
            space, first, many = found
            k = min(many, n - rank)
            plan.rules.append((length, rank, k, first, capacity - space))
            plan.leave(space - length, first, k)
            plan.leave(space, first + k, many - k)
            rank += k
    return np.array(sorted(plan.rules), np.int64).reshape(-1, 5)
