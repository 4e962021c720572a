"""Sets of word shingles as 64-bit hashes, computed for many texts at once with numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

# ASCII letters are lower-cased, blanks become 0.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[0x20, *range(0x09, 0x0E)]] = 0
_FOLD[0] = 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """The blank-separated words of a batch of texts.

    ``starts`` and ``stops`` are byte positions in ``data``, all texts in a row; ``ends``
    says where each text ends. NULL texts have no bytes.
    """

    def __init__(self, texts: pa.Array):
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        self.ends = np.cumsum(sizes)
        self.begins = self.ends - sizes
        self.data = np.frombuffer(b"".join(t.as_buffer() for t in texts if t.is_valid), np.uint8)
        inside = _FOLD[self.data] > 0
        edge = np.zeros(len(inside) + 1, bool)
        edge[0] = True
        edge[self.ends] = True  # a word never reaches into the next text
        self.starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
        self.stops = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
        self.counts = np.searchsorted(self.starts, self.ends) - np.searchsorted(self.starts, self.begins)

    def hashes(self) -> np.ndarray:
        """Hash of every word, ASCII letters lower-cased.

        It is the word's value as a polynomial over 64-bit integers, taken from running
        sums over the whole batch, then scrambled.
        """
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        powers = np.full(len(self.data), _BASE)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_FOLD[self.data] * powers)))
        values = (total[self.stops] - total[self.starts]) * _inverse_powers(self.starts)
        return mix(values + (self.stops - self.starts).astype(np.uint64))


def _inverse_powers(exponents: np.ndarray) -> np.ndarray:
    powers = np.full(int(exponents[-1]) + 1 if len(exponents) else 1, _INVERSE)
    powers[0] = 1
    return np.multiply.accumulate(powers)[exponents]


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of all runs of ``words`` words, for each text.

    A text of fewer words is one shingle of all its words; one without words has none.
    """
    found = Words(texts)
    hashes, counts = found.hashes(), found.counts
    rolled = np.zeros(len(hashes), np.uint64)
    for step in range(words):
        rolled[:len(hashes) - step] = rolled[:len(hashes) - step] * _BASE + hashes[step:]
    rolled = mix(rolled)
    sets, start = [], 0
    for count in counts.tolist():
        if count >= words:
            sets.append(np.unique(rolled[start:start + count - words + 1]))
        elif count:
            short = np.uint64(count)
            for value in hashes[start:start + count]:
                short = np.multiply(short, _BASE) + value
            sets.append(mix(np.array([short], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
        start += count
    return sets
