"""Counts over whole texts, for all rows of an Arrow batch at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from callwave.llm.words import SPACE, covered, mixed, sequences, text_bytes, words

_PIECE = 1 << 20


@dataclass
class TextCounts:
    """One value for each text; ``bytes_`` has a column for each byte value."""

    bytes_: np.ndarray
    n_words: np.ndarray
    n_distinct_words: np.ndarray
    n_repeat_words: np.ndarray

    def of(self, chars: str) -> np.ndarray:
        """How many of the given ASCII characters each text has."""
        return self.bytes_[:, [ord(c) for c in chars]].sum(1)

    @property
    def n_chars(self) -> np.ndarray:
        return self.bytes_.sum(1) - self.bytes_[:, 0x80:0xC0].sum(1)  # without continuation bytes

    @property
    def word_chars(self) -> np.ndarray:
        return self.n_chars - self.bytes_[:, SPACE].sum(1)


def _repeats(hashes: np.ndarray) -> np.ndarray:
    """Which positions hold a value that another position holds too."""
    order = np.argsort(hashes)
    same = np.zeros(len(hashes) + 1, bool)
    same[1:-1] = hashes[order][1:] == hashes[order][:-1]
    out = np.zeros(len(hashes), bool)
    out[order] = same[1:] | same[:-1]
    return out


def text_counts(column: pa.Array | pa.ChunkedArray) -> TextCounts:
    """Count bytes, words, distinct words, and the words in three-word sequences that a text has
    more than once. Null counts as empty."""
    data, first = text_bytes(column)
    table = np.zeros((len(first) - 1, 256), np.int64)
    for i, (start, end) in enumerate(zip(first[:-1], first[1:], strict=True)):
        for at in range(start, end, _PIECE):
            table[i] += np.bincount(data[at : min(at + _PIECE, end)], minlength=256)
    w = words(column)
    owner, n = w.owner(), len(w.counts)
    own = mixed(owner.astype(np.uint64) + np.uint64(1))
    distinct = np.unique(w.hashes ^ own, return_index=True)[1]
    triples, fits = sequences(w, 3)
    at = np.flatnonzero(fits)
    starts = np.zeros(len(triples), bool)
    starts[at[_repeats(triples[at] ^ own[at])]] = True
    return TextCounts(table, w.counts, np.bincount(owner[distinct], minlength=n), np.bincount(owner[covered(starts, 3)], minlength=n))
