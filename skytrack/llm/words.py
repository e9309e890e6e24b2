"""Vectorised word, shingle and byte-range hashes over batches of texts.

A word is a run of bytes other than space and the control characters 0x09-0x0D.
Texts arrive as UTF-8 bytes and are hashed together: one pass over a joined buffer
replaces a Python loop over words. Equal words get equal 64-bit hashes in every
task and every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEPARATORS = b" \t\n\x0b\x0c\r"
SHINGLE = 5
CHUNK_BYTES = 1 << 19  # texts hashed together; bounds the temporary arrays

_IS_SEP = np.zeros(256, bool)
_IS_SEP[list(SEPARATORS)] = True
_PRIME = (1 << 31) - 1
_BASES = (1_103_515_245, 1_812_433_253)  # two hashes modulo the prime, taken together
_STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                   0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3],
                  np.uint64)
_powers: dict[int, np.ndarray] = {}


def _blocks(n: int, size: int = 1 << 13) -> Iterator[tuple[int, int]]:
    """Stretches short enough for their arrays to stay in the processor's cache."""
    return ((a, min(a + size, n)) for a in range(0, n, size))


def _reduced(x: np.ndarray) -> np.ndarray:
    """x modulo the prime 2**31 - 1, for x below 2**63."""
    x = (x & np.uint64(_PRIME)) + (x >> np.uint64(31))
    x = (x & np.uint64(_PRIME)) + (x >> np.uint64(31))
    return np.where(x == np.uint64(_PRIME), np.uint64(0), x)


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo the prime, kept for the next call."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table, size = np.ones(1, np.uint64), max(n, CHUNK_BYTES + 1)
        while len(table) < size:
            step = np.uint64(pow(base, len(table), _PRIME))
            table = np.concatenate((table, _reduced(table[:size - len(table)] * step)))
        if size <= 4 * CHUNK_BYTES:  # one very long text must not hold memory for good
            _powers[base] = table
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


class RangeHasher:
    """Hashes of any byte range of a buffer, equal for equal bytes wherever they stand.

    Ranges are polynomials in their bytes modulo a prime, at two points, so different texts
    meet by chance only, however regular they are.
    """

    def __init__(self, data: np.ndarray):
        self._sums, self._inverse = [], []
        for base in _BASES:
            powers, sums = _power_table(base, len(data) + 1), np.zeros(len(data) + 1, np.uint64)
            for a, b in _blocks(len(data)):
                values = data[a:b].astype(np.uint64)
                values += np.uint64(1)
                values *= powers[a:b]
                sums[a + 1:b + 1] = _reduced(values)
            np.cumsum(sums, out=sums)
            self._sums.append(sums)
            self._inverse.append(_power_table(pow(base, -1, _PRIME), len(data) + 1))

    def _joined(self, ranges) -> np.ndarray:
        high, low = (_reduced(((total & np.uint64(_PRIME)) + (total >> np.uint64(31))) * inverse) for total, inverse in ranges)
        high <<= np.uint64(31)
        high |= low
        return mix(high)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._joined((s[ends] - s[starts], i[starts]) for s, i in zip(self._sums, self._inverse))


def gram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from every position that has so many, for short lengths.

    Quick, for choosing places in a text; equal hashes alone don't prove equal bytes.
    """
    out = np.empty(len(data) - length + 1, np.uint64)
    for a, b in _blocks(len(out)):
        h, done = data[a:b + length - 1].astype(np.uint64) + np.uint64(1), 1
        while done < length:
            step = min(done, length - done)
            h = h[:-step] * _STEPS[done.bit_length() % len(_STEPS)] + h[step:]
            done += step
        out[a:b] = mix(h)
    return out


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as bytes; null counts as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def chunks(texts: list[bytes], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(index of the first text, texts) with at most ``limit`` bytes unless one text is longer."""
    first, size = 0, 0
    for i, t in enumerate(texts):
        if size and size + len(t) > limit:
            yield first, texts[first:i]
            first, size = i, 0
        size += len(t) + 1
    if first < len(texts):
        yield first, texts[first:]


class Words:
    """The words of some texts: hashes, and where each text's words begin.

    ``first[i]:first[i + 1]`` are the words of text i. ``lower`` lower-cases A-Z.
    """

    def __init__(self, texts: list[bytes], lower: bool):
        joined = b"\n".join(texts) + b"\n"
        if lower:
            joined = joined.lower()
        data = np.frombuffer(joined, np.uint8)
        edge = np.empty(len(data) + 1, bool)
        sep = _IS_SEP[data]
        edge[0] = not sep[0]
        np.not_equal(sep[1:], sep[:-1], out=edge[1:-1])
        edge[-1] = not sep[-1]
        edges = np.flatnonzero(edge)
        self.data, self.starts, self.ends = data, edges[0::2], edges[1::2]
        self.offsets = np.zeros(len(texts) + 1, np.int64)
        np.cumsum([len(t) + 1 for t in texts], out=self.offsets[1:])
        self.first = np.searchsorted(self.starts, self.offsets)
        self.hashes = self._hash()

    def _hash(self) -> np.ndarray:
        out = np.empty(len(self.starts), np.uint64)
        lo = 0
        while lo < len(out):  # a very long text is hashed in several spans of whole words
            base = self.starts[lo]
            hi = max(lo + 1, int(np.searchsorted(self.ends, base + CHUNK_BYTES, "right")))
            span = RangeHasher(self.data[base:self.ends[hi - 1]])
            out[lo:hi] = span(self.starts[lo:hi] - base, self.ends[lo:hi] - base)
            lo = hi
        return out

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def shingles(self, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the runs of ``size`` words inside each text, and where each text's begin.

        A text with fewer words, but at least one, has its whole sequence as one run.
        """
        words, counts = self.hashes, self.counts()
        n = len(words)
        runs = np.full(n, size, np.uint64)
        runs *= _STEPS[-1]
        for j in range(min(size, n)):
            runs[:n - j] += words[j:] * _STEPS[j]
        left = np.repeat(self.first[1:], counts) - np.arange(n)  # words from here to the text's end
        valid = left >= size
        for i in np.flatnonzero((counts > 0) & (counts < size)):
            at, c = self.first[i], int(counts[i])
            runs[at] = np.append(words[at:at + c] * _STEPS[:c], _STEPS[-1:] * c).sum(dtype=np.uint64)
            valid[at] = True
        first = np.concatenate(([0], np.cumsum(valid)))[self.first]
        return mix(runs[valid]), first


def distinct_per_text(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each text's hashes and drop repeats; returns them and where each text's begin."""
    hashes = hashes.copy()
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[first[:-1][first[:-1] < len(hashes)]] = True
    return hashes[new], np.concatenate(([0], np.cumsum(new)))[first]
