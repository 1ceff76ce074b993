"""Hashes of word shingles, and the circulant MinHash of a set of them, with numpy."""

from __future__ import annotations

import numpy as np

MIX_A, MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
FACTOR = 0x9E3779B97F4A7C15
SLICE = 4096


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, one to one."""
    x = (x ^ (x >> np.uint64(30))) * MIX_A
    x = (x ^ (x >> np.uint64(27))) * MIX_B
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Distinct shingles of a text as sorted 64-bit hashes.

    Words are runs of bytes outside white space (0x20, 0x09-0x0D) with A-Z lower-cased. A text
    with fewer words than a shingle has its whole word sequence as the only one; a text without
    words has none.
    """

    def __init__(self, words: int):
        self.words = words
        self.space = np.zeros(256, dtype=bool)
        self.space[[0x20, *range(0x09, 0x0E)]] = True
        self.values = mixed(np.arange(1, 257, dtype=np.uint64))
        self.powers = self.inverse = np.ones(1, dtype=np.uint64)

    def _grow(self, length: int) -> None:
        if len(self.powers) < length:
            size = max(length, 2 * len(self.powers), 1 << 16)

            def series(factor: int) -> np.ndarray:
                steps = np.full(size, factor, dtype=np.uint64)
                steps[0] = 1
                return np.multiply.accumulate(steps)

            self.powers, self.inverse = series(FACTOR), series(pow(FACTOR, -1, 1 << 64))

    def word_hashes(self, text: str) -> np.ndarray:
        data = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), dtype=np.uint8)
        self._grow(len(data) + 1)
        inside = np.concatenate(([False], ~self.space[data], [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.values[data] * self.powers[: len(data)], out=sums[1:])
        self.found = sums, starts, ends
        return self._hashes(starts, ends)

    def _hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums = self.found[0]
        return mixed((sums[ends] - sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))

    def beginnings(self, length: int) -> np.ndarray:
        """Hashes of the first bytes of the last text's words that are at least that long."""
        _, starts, ends = self.found
        starts = starts[ends - starts >= length]
        return self._hashes(starts, starts + length)

    def shingles(self, text: str | None) -> np.ndarray:
        hashes = self.word_hashes(text or "")
        count = min(len(hashes), self.words)
        if not count:
            return hashes
        joined = np.full(len(hashes) - count + 1, count, dtype=np.uint64)
        for k in range(count):
            joined = mixed(joined + hashes[k : len(hashes) - count + 1 + k])
        return np.unique(joined)


def circulant_minhash(shingles: np.ndarray, length: int) -> np.ndarray:
    """``length`` minima of one permutation of 32-bit numbers, shifted by one place each time.

    A first permutation, the mixing of the hashes themselves, breaks up any structure.
    """
    least = np.full(length, 0xFFFFFFFF, dtype=np.uint32)
    shifts = np.arange(length, dtype=np.uint32)[:, None]
    places = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(places), SLICE):
        x = places[None, at : at + SLICE] + shifts
        x *= np.uint32(0x85EBCA6B)
        x ^= x >> np.uint32(15)
        x *= np.uint32(0xC2B2AE35)
        x ^= x >> np.uint32(16)
        np.minimum(least, x.min(axis=1), out=least)
    return least


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for every ``rows`` coordinates; different bands never share keys by design."""
    bands = signature.reshape(-1, rows).astype(np.uint64)
    keys = np.arange(len(bands), dtype=np.uint64) * MIX_A
    for k in range(rows):
        keys = mixed(keys + bands[:, k])
    return keys.view(np.int64)
