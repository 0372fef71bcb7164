"""Vectorised word scanning over Arrow string columns.

Words are maximal runs of bytes other than space and ``\\t \\n \\v \\f \\r``. Every word,
and every window of consecutive words, gets a 64-bit hash from prefix sums of a
polynomial, so the cost is a few numpy passes over the bytes whatever the number of
words. Long texts are scanned in blocks, which keeps the temporary arrays small.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
CHUNK_BYTES = 2 << 20
CHUNK_TEXTS = 1000
_MULTIPLIER = 0x9E3779B97F4A7C15
_POWERS: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values (every input bit reaches every output bit)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the odd multiplier modulo 2**64 and their inverses."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, base in (("up", _MULTIPLIER), ("down", pow(_MULTIPLIER, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Order-sensitive hash of ``values[s:e]`` for each pair of bounds."""
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Words:
    """The words of some texts: byte range, text number and hash of each word;
    ``bounds[i]:bounds[i + 1]`` are the words of text ``i``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every window of ``size`` words inside one text."""
        n = len(self.starts) - size + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        first = np.flatnonzero(self.text[:n] == self.text[size - 1:])
        parts = []
        for lo in range(0, n, BLOCK_BYTES):
            some = first[np.searchsorted(first, lo):np.searchsorted(first, lo + BLOCK_BYTES)] - lo
            parts.append(range_hashes(self.hashes[lo:lo + BLOCK_BYTES + size - 1], some, some + size))
        return first, np.concatenate(parts)


def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)) | np.uint64(1)


def space_table() -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[[9, 10, 11, 12, 13, 32]] = True
    return table


def scan(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Words of the texts ``data[offsets[i]:offsets[i + 1]]``; ``lower`` folds A-Z in the hashes."""
    values = _byte_values()
    if lower:
        values[65:91] = values[97:123]
    is_space = space_table()
    starts, ends, hashes = [], [], []
    lo, n = 0, len(data)
    while lo < n:
        hi = min(n, lo + BLOCK_BYTES)
        while hi < n and not is_space[data[hi - 1]]:  # never cut a word
            more = np.flatnonzero(is_space[data[hi:hi + BLOCK_BYTES]])
            hi = hi + int(more[0]) + 1 if len(more) else min(n, hi + BLOCK_BYTES)
        part = data[lo:hi]
        inside = ~is_space[part]
        cuts = offsets[np.searchsorted(offsets, lo):np.searchsorted(offsets, hi)] - lo
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        first[cuts] = inside[cuts]
        last[:-1] &= ~inside[1:]
        last[cuts[cuts > 0] - 1] = inside[cuts[cuts > 0] - 1]
        s, e = np.flatnonzero(first), np.flatnonzero(last) + 1
        hashes.append(range_hashes(values[part], s, e))
        starts.append(s + lo)
        ends.append(e + lo)
        lo = hi
    start = np.concatenate(starts) if starts else np.empty(0, np.int64)
    bounds = np.searchsorted(start, offsets)
    return Words(data, offsets, start, np.concatenate(ends) if ends else start,
                 np.repeat(np.arange(len(offsets) - 1), np.diff(bounds)),
                 np.concatenate(hashes) if hashes else np.empty(0, np.uint64), bounds)


def text_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES, max_texts: int = CHUNK_TEXTS):
    """Split a string column into runs of whole texts: yields (first, last + 1, bytes, offsets).

    A null text counts as empty. A chunk exceeds ``max_bytes`` only for one longer text.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.empty(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = int(np.searchsorted(offsets, offsets[lo] + max_bytes, side="right")) - 1
        hi = max(lo + 1, min(hi, lo + max_texts, len(texts)))
        yield lo, hi, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi
