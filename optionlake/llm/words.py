"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes.

A batch of texts is one byte array with row offsets.  Words are found and
hashed without a Python object per word; only distinct new words are ever
turned into strings, through :class:`WordMemo`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# Bytes handled at once; bounds the working arrays (a longer single text is one slice).
SLICE_BYTES = 1 << 19

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_powers = {_MULTIPLIER: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}

# Bytes that separate words: space and the controls \t to \r.
SPACE = np.zeros(256, np.uint8)
SPACE[[0x20, *range(0x09, 0x0E)]] = 1
# A-Z to a-z, every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    got = _powers.get(base, np.ones(1, np.uint64))
    while len(got) < n:
        step = np.uint64(pow(base, len(got), 1 << 64))
        got = np.concatenate([got, got * step])
    _powers[base] = got
    return got[:n]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive rows; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + size, "right")) - 1)
        yield lo, raw[at[lo] : at[hi]], at[lo : hi + 1] - at[lo]
        lo = hi


def spans(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the number of words before each row.

    Words are runs of non-space bytes inside one row.  ``kinds`` gives the class
    of each byte of ``data``; a word then also ends where two classes from 1 up
    meet (class 0 joins anything).
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = SPACE[data] == 0
    fresh = np.ones(len(data), bool)
    fresh[1:] = ~inside[:-1]
    if kinds is not None:
        fresh[1:] |= (kinds[1:] != kinds[:-1]) & (kinds[1:] > 0) & (kinds[:-1] > 0)
    fresh[offsets[:-1][offsets[:-1] < len(data)]] = True
    begin = fresh & inside
    end = inside.copy()
    end[:-1] &= ~inside[1:] | fresh[1:]
    starts = np.flatnonzero(begin)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit value for each 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, the same wherever the span lies."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_MULTIPLIER, len(data)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(_INVERSE, len(data))[starts])


class WordMemo:
    """Numbers distinct words; ``learn`` is told the strings of each batch of new ones.

    At most about ``most`` words are remembered; then the memo starts afresh,
    and so must whatever ``learn`` keeps: it gets ``first`` = 0 again.
    """

    def __init__(self, learn: Callable[[list[str], int], None], most: int = 1_500_000):
        self.learn, self.most, self.known = learn, most, {}

    def numbers(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        keys, first, back = np.unique(hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) + len(keys) > self.most:
            self.known = {}
        known, keys = self.known, keys.tolist()
        found = list(map(known.get, keys))
        new = [i for i, n in enumerate(found) if n is None]
        if new:
            raw, at, n = data.tobytes(), first[new], len(known)
            self.learn([raw[s:e].decode("utf-8", "replace") for s, e in zip(starts[at].tolist(), ends[at].tolist())], n)
            for n, i in enumerate(new, n):
                known[keys[i]] = found[i] = n
        return np.array(found, np.int64)[back]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indices start .. start+length-1 of each range, one after another."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - before, lengths)


def spaced(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The words with one space after each, and where each begins (with one place past the last)."""
    lengths = ends - starts
    at = np.concatenate([[0], np.cumsum(lengths + 1)])
    out = np.full(int(at[-1]), 0x20, np.uint8)
    out[ranges(at[:-1], lengths)] = data[ranges(starts, lengths)]
    return out.tobytes(), at


def rolling(hashed: np.ndarray, n: int) -> np.ndarray:
    """A hash of each n consecutive values; one for each start."""
    if len(hashed) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashed) + 1, np.uint64)
    np.cumsum(hashed * powers(_MULTIPLIER, len(hashed)), out=total[1:])
    return mix((total[n:] - total[:-n]) * powers(_INVERSE, len(hashed))[: len(hashed) - n + 1])
