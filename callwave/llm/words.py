"""Words of many texts as NumPy arrays, read straight from Arrow string buffers.

A word is a run of bytes without white space (space, tab, line feed, vertical tab, form feed,
carriage return). Words and word sequences are compared by 64-bit hashes: polynomials over bytes
and over word hashes, which prefix sums evaluate for every position at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: ASCII capitals to small letters, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_SLICE = 1 << 20
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_STEP = 0x9E3779B97F4A7C15
_WORD_STEP = 0xD6E8FEB86659FD93


@dataclass
class Words:
    """Word hashes of all texts in order; the words of text i are first[i] up to first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def room(self) -> np.ndarray:
        """For each word, how many words its text has from it on, itself included."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.hashes))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts. Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        parts = [text_bytes(c) for c in column.chunks]
        if len(parts) == 1:
            return parts[0]
        lengths = np.concatenate([np.zeros(0, np.int64), *(np.diff(first) for _, first in parts)])
        return np.concatenate([np.zeros(0, np.uint8), *(data for data, _ in parts)]), ends_of(lengths)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, starts, data = column.buffers()
    first = np.frombuffer(starts, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[first[0] : first[-1]], first - first[0]


def slices(batches: Iterable[pa.RecordBatch], rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that arrays over all their words stay small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def ends_of(lengths: np.ndarray) -> np.ndarray:
    """0 and the running totals of ``lengths``."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the differences between hashes over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x9FB21C651E98DF25)
    return h ^ (h >> np.uint64(32))


def _powers(step: int, n: int, cache: dict[int, tuple[np.ndarray, np.ndarray]] = {}) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers, modulo 2 ** 64, of an odd number and of its inverse."""
    if step not in cache or len(cache[step][0]) < n:
        def row(x: int) -> np.ndarray:
            steps = np.full(max(n, 1), x, np.uint64)
            steps[0] = 1
            return np.multiply.accumulate(steps)

        cache[step] = row(step), row(pow(step, -1, 1 << 64))
    up, down = cache[step]
    return up[:n], down[:n]


def _running(values: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = _powers(step, len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return total, down


def words(column: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """Hash every word of every text. ``lower`` first turns ASCII capitals into small letters."""
    data, first = text_bytes(column)
    edge = np.zeros(len(data) + 1, bool)
    edge[first] = True
    hashes, starts, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while at < len(data):
        end = min(at + _SLICE, len(data))
        while end < len(data):  # cut between words, however long one is
            cuts = np.flatnonzero(SPACE[data[at:end]] | edge[at + 1 : end + 1])
            if len(cuts):
                end = at + int(cuts[-1]) + 1
                break
            end = min(end + _SLICE, len(data))
        part = LOWER[data[at:end]] if lower else data[at:end]
        letter = ~SPACE[part]
        before = np.concatenate([[False], letter[:-1]]) & ~edge[at:end]
        after = np.concatenate([letter[1:], [False]]) & ~edge[at + 1 : end + 1]
        s, e = np.flatnonzero(letter & ~before), np.flatnonzero(letter & ~after) + 1
        total, down = _running(_BYTE_VALUES[part], _BYTE_STEP)
        hashes.append(mixed((total[e] - total[s]) * down[s]))
        starts.append(s + at)
        at = end
    return Words(np.concatenate(hashes), np.searchsorted(np.concatenate(starts), first).astype(np.int64))


def sequences(w: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n words from each position on, and whether they lie in one text."""
    fits = w.room() >= n
    if len(w.hashes) < n:
        return np.zeros(len(w.hashes), np.uint64), fits
    total, down = _running(w.hashes, _WORD_STEP)
    out = np.zeros(len(w.hashes), np.uint64)
    out[: len(w.hashes) - n + 1] = mixed((total[n:] - total[:-n]) * down[: len(w.hashes) - n + 1] + np.uint64(n))
    return out, fits


def covered(starts: np.ndarray, n: int) -> np.ndarray:
    """Mark the n positions from each marked start on."""
    change = np.zeros(len(starts) + n, np.int32)
    change[: len(starts)] += starts
    change[n:] -= starts
    return np.cumsum(change)[: len(starts)] > 0
