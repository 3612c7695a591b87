"""Hash the words and word shingles of a batch of texts with numpy.

Words are runs of characters other than space and the five control characters
from tab to carriage return. ``A``-``Z`` are folded to lower case; no other
character is. Everything works on the UTF-8 bytes of a whole batch at a time,
in slabs of a few megabytes cut between words, so memory stays bounded by the
slab (or by a single longer word), not by the longest text.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np

SLAB_BYTES = 1 << 20
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_SEPARATOR = b"\n"
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)


def _byte_values() -> np.ndarray:
    """A fixed 64-bit value for each byte; upper-case ASCII letters take their lower-case value."""
    values = mix(np.arange(1, 257, dtype=np.uint64))
    values[65:91] = values[97:123]
    return values


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values (the finaliser of splitmix64), so that nearby inputs look unrelated."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUES = _byte_values()


def _slab_hashes(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets and hashes of the words of one byte block."""
    inside = ~_SPACE[block]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, np.empty(0, dtype=np.uint64)
    lengths = ends - starts
    letters = block[inside]
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(len(letters), dtype=np.int64) - np.repeat(firsts, lengths)
    powers = np.full(int(lengths.max()), _BASE, dtype=np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    sums = np.add.reduceat(_VALUES[letters] * powers[place], firsts)
    return starts, mix(sums + lengths.astype(np.uint64))


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of ``texts`` in order, and the word offsets of each text.

    Text ``i`` owns ``hashes[offsets[i]:offsets[i + 1]]``; null and blank texts own none.
    """
    encoded = [(t or "").encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(_SEPARATOR.join([*encoded, b""]), dtype=np.uint8)
    firsts = np.cumsum([0, *(len(e) + 1 for e in encoded)])
    starts, hashes, low = [], [], 0
    while low < len(data):
        high = min(low + SLAB_BYTES, len(data))
        while high < len(data) and not _SPACE[data[high - 1]]:
            step = np.flatnonzero(_SPACE[data[high : high + SLAB_BYTES]])
            high = high + int(step[0]) + 1 if len(step) else min(high + SLAB_BYTES, len(data))
        at, found = _slab_hashes(data[low:high])
        starts.append(at + low)
        hashes.append(found)
        low = high
    if not starts:
        return np.empty(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), firsts)


def shingle_sets(texts: Sequence[str | None], width: int = 5) -> Iterable[np.ndarray]:
    """For each text the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words gives one hash of its whole word sequence; a text
    without words gives an empty array.
    """
    hashes, offsets = word_hashes(texts)
    n = max(0, len(hashes) - width + 1)
    rolled = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        rolled = rolled * _BASE + hashes[k : k + n]
    rolled = mix(rolled)
    for low, high in zip(offsets[:-1], offsets[1:], strict=True):
        if high - low >= width:
            yield np.unique(rolled[low : high - width + 1])
        elif high > low:
            whole = np.uint64(high - low)
            with np.errstate(over="ignore"):
                for h in hashes[low:high]:
                    whole = whole * _BASE + h
            yield mix(np.array([whole], dtype=np.uint64))
        else:
            yield np.empty(0, dtype=np.uint64)
