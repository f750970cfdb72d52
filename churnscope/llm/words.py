"""Words of whole texts as arrays of hashes, computed over a batch at once.

Words are runs of bytes other than the six ASCII white-space characters. Hashes
are polynomials modulo 2^64, so the hash of any window of words follows from
two running sums.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_MASK = (1 << 64) - 1
#: Odd multipliers of the two polynomials, of bytes in a word and of words in a window.
_BYTE, _WORD = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random-looking value for each byte.
_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_WORD))
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base^0 ... base^n modulo 2^64."""
    if base not in _POWERS or len(_POWERS[base]) <= n:
        size = max(1 << 16, 1 << int(n).bit_length())
        steps = np.full(size + 1, base, np.uint64)
        steps[0] = 1
        _POWERS[base] = np.multiply.accumulate(steps)
    return _POWERS[base]


def _ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of values[start:end] for each range."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _powers(base, n)[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(pow(base, -1, 1 << 64), n)[starts])


@dataclass
class Words:
    """Words of several texts, one text after another.

    hashes: one per word; begins, ends: its bytes in `data`; first: the number
    of the first word of each text, and one entry more for the end.
    """

    data: np.ndarray
    hashes: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def text_of_words(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each window of `size` words of one text."""
        last = np.repeat(self.first[1:], np.diff(self.first))
        starts = np.flatnonzero(np.arange(len(self.hashes)) + size <= last)
        return starts, _ranges(self.hashes, starts, starts + size, _WORD)

    def whole(self, seed: int = 0) -> np.ndarray:
        """A hash of each text's sequence of words."""
        return _ranges(mix(self.hashes + np.uint64(seed)), self.first[:-1], self.first[1:], _WORD)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each text begins (one entry more
    for the end). Null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]] if offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def words(texts: pa.Array, lower: bool = False) -> Words:
    """Split whole texts into words; `lower` lower-cases A to Z first."""
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~SPACE[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    before[offsets] = False  # a text begins a word of its own
    begins = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(data, _ranges(_VALUES[data], begins, ends, _BYTE), begins, ends, np.searchsorted(begins, offsets))
