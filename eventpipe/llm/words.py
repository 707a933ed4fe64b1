"""Words of whole batches of texts as flat numpy arrays.

A word is a run of bytes other than ASCII white space (space and 0x09-0x0D),
which in UTF-8 is the same as a run of such characters.  A batch of texts is
cut into slices of bounded size, and each slice is tokenised and hashed by a
few vectorised passes over its bytes instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that one vectorised pass handles; a longer text is a slice of its own.
SLICE_BYTES = 1 << 19

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that any bits of a hash can be used alone."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), _BASE if kind == "up" else _BASE_INVERSE)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps)
    return _powers[kind][:n]


@dataclass
class Words:
    """Words of some texts.

    Word ``i`` is ``data[start[i]:end[i]]``.  Text ``t`` is
    ``data[bounds[t]:bounds[t + 1]]`` and has words ``first[t]`` to ``first[t + 1]``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    bounds: np.ndarray
    sums: np.ndarray

    def __post_init__(self) -> None:
        self.hash = self.spans(self.start, self.end)

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from ``start`` to ``end``, equal for equal bytes wherever they stand."""
        return mix((self.sums[end] - self.sums[start]) * _power("down", len(self.data) + 1)[start])

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words that stay in one text, and the bounds of each text's runs."""
        counts = np.maximum(np.diff(self.first) - (n - 1), 0)
        bounds = np.concatenate([[0], np.cumsum(counts)])
        total = max(len(self.hash) - n + 1, 0)
        mixed = np.zeros(total, dtype=np.uint64)
        for k in range(n):
            mixed = mixed * _BASE + self.hash[k : k + total]
        at = np.arange(bounds[-1]) + np.repeat(self.first[:-1] - bounds[:-1], counts)
        return mix(mixed[at]), bounds


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and each text's bounds in them; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8), bounds


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a string column whose texts have up to ``most`` bytes together, or one longer text."""
    _, bounds = text_buffers(texts)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(bounds, bounds[row] + most, side="right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield row, stop
        row = stop


def words_of(texts: pa.Array, lower: bool = True, breaks: bytes = b"") -> Words:
    """Find and hash the words of all ``texts``, with A-Z lower-cased before hashing if ``lower``.

    With ``breaks``, texts are cut after these ASCII characters, which belong to
    no word, and each cut counts as a text of its own.
    """
    data, bounds = text_buffers(texts)
    base, bounds = bounds[0] if len(bounds) else 0, bounds - (bounds[0] if len(bounds) else 0)
    data = data[base : base + bounds[-1]]
    inside = ~_SPACE[data]
    if breaks:
        cuts = np.isin(np.arange(256), list(breaks))[data]
        inside &= ~cuts
        bounds = np.union1d(bounds, np.flatnonzero(cuts) + 1)
    # A word starts where the byte before is white space or belongs to another text.
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[_LOWER[data] if lower else data] * _power("up", len(data)), out=sums[1:])
    return Words(data, start, end, np.searchsorted(start, bounds), bounds, sums)
