"""Words of UTF-8 text as NumPy arrays, for a batch of documents at a time.

Everything here runs inside a Spark task on one slice of an Arrow batch, so
memory depends on the slice size and on the longest single document only.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])

_RANDOM = np.random.default_rng(20240501)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS = {}


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``; document ``d`` owns words ``first[d]:first[d + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def slices(batch: pa.RecordBatch, text: str | int, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows with at most ``max_bytes`` of text each (a longer text stands alone)."""
    if batch.num_rows == 0:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes.astype(np.int64))
    row = 0
    while row < batch.num_rows:
        done = total[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(total, done + max_bytes, side="right")))
        yield batch.slice(row, end - row)
        row = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes one after the other, and where each begins (nulls count as empty)."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Maximal runs of bytes that aren't ``separators``; no word reaches from one document into the next."""
    inside = ~separators[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    before = edges[edges > 0] - 1
    stops[before] = inside[before]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    size = max(1 << 20, 1 << (n - 1).bit_length())
    if size not in _POWERS:
        _POWERS.clear()
        inverse = pow(_BASE, -1, 2**64)
        _POWERS[size] = tuple(np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size, b, np.uint64)]))
                              for b in (_BASE, inverse))
    return _POWERS[size]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    out = np.empty(len(words.starts), np.uint64)
    a = 0
    while a < len(out):
        b = max(a + 1, int(np.searchsorted(words.ends, words.starts[a] + (1 << 20), side="right")))
        lo, hi = words.starts[a], words.ends[b - 1]
        up, down = _powers(int(hi - lo))
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[words.data[lo:hi]] * up[:hi - lo], out=sums[1:])
        s, e = words.starts[a:b] - lo, words.ends[a:b] - lo
        out[a:b] = (sums[e] - sums[s]) * down[s]
        a = b
    return mix(out)


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """For each position with enough words after it, a 64-bit hash of the next ``length`` word hashes in order."""
    n = max(0, len(hashes) - length + 1)
    out = np.zeros(n, np.uint64)
    for j in range(length):
        out = out * np.uint64(_BASE) + hashes[j:j + n]
    return mix(out)


def pack_integers(values: np.ndarray) -> bytes:
    """Differences stored byte plane by byte plane, which general compressors shrink well."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return steps.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpack_integers(data: bytes, dtype: type) -> np.ndarray:
    """The inverse of :func:`pack_integers`."""
    width = np.dtype(dtype).itemsize
    planes = np.frombuffer(data, np.uint8).reshape(width, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(dtype).ravel(), dtype=dtype)
