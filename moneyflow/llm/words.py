"""Words of many texts at once, as 64-bit hashes computed over the batch's bytes without a loop over words.

Words are runs of bytes other than the six ASCII white-space characters, lower-cased in A-Z only. White space is
a single byte in UTF-8, so bytes give the same words as characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)
END = np.uint64(0x5851F42D4C957F2D)  # the end of a text, as a word

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, remembered."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 16), base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.multiply.accumulate(known)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (the finaliser of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """``hashes`` of all words; text i has those from ``bounds[i]`` to ``bounds[i + 1]``. ``starts`` and ``ends``
    are their places in ``data``, the bytes of all texts as they came."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, block: int = 1 << 20) -> np.ndarray:
    """A polynomial hash of each span of bytes from running sums, block by block so that memory stays small."""
    out, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        at = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, at + block, "right")))
        part = data[at:ends[last - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(part)), out=sums[1:])
        s, e = starts[first:last] - at, ends[first:last] - at
        out[first:last] = (sums[e] - sums[s]) * powers(INVERSE, len(part))[s] + (e - s).astype(np.uint64)
        first = last
    return mix(out)


def words(texts: pa.Array) -> Words:
    """The words of a string column; a null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offsets[0]:offsets[-1]] if buffer and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    solid = ~SPACE[data]
    begins, stops = solid.copy(), solid.copy()
    edge = np.zeros(len(data) + 1, bool)  # a text's end parts words, too
    edge[offsets] = True
    begins[1:] &= ~solid[:-1] | edge[1:-1]
    stops[:-1] &= ~solid[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, starts, ends, hash_spans(LOWER[data], starts, ends), np.searchsorted(starts, offsets))


def in_parts(batch: pa.RecordBatch, column: str = "text", most_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about so many bytes of text at most; a longer text has a slice of its own."""
    lengths = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), np.int64)
    start, total = 0, np.concatenate([[0], np.cumsum(lengths)])
    while start < len(batch):
        end = max(start + 1, int(np.searchsorted(total, total[start] + most_bytes, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end
