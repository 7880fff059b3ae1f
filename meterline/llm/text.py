"""Vectorised text kernels: words, spans and their 64-bit hashes straight from Arrow buffers.

Texts are handled as one UTF-8 byte buffer per chunk of rows, so that splitting and hashing cost
a few numpy passes instead of Python work per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time; one longer text makes one longer chunk.
CHUNK_BYTES = 2_000_000
CHUNK_ROWS = 1 << 16

#: The white space that separates words: space and the control characters 0x09 to 0x0D.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Everything in ASCII but letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

#: Lower case for A to Z only.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_WORD = (1 << 64) - 1


def chunks(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of `batch` of about `limit` text bytes, each with its bytes and its rows' offsets; null texts are empty."""
    texts = batch.column(column).cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = min(at + CHUNK_ROWS, max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1))
        yield batch.slice(at, to - at), data[ends[at] : ends[to]], ends[at : to + 1] - ends[at]
        at = to


def spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every maximal run of bytes that aren't separators, within each row."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    first, last = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cut = cuts[inside[cuts] & inside[cuts + 1]]  # a run that goes on from one row into the next
    first[cut] = True
    last[cut] = True
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    ahead, back = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    ahead[0] = back[0] = 1
    return np.multiply.accumulate(ahead), np.multiply.accumulate(back)


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly; another seed gives another order of the same values."""
    x = x ^ np.uint64((seed * 0xD1342543DE82EF95 + 0x2545F4914F6CDD1D) & _WORD)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


class Hasher:
    """64-bit hashes of any byte ranges of one buffer, from a running polynomial sum."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(16, int(len(data)).bit_length())
        ahead, self._back = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * ahead[: len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._back[starts])


def shingles(hashes: np.ndarray, rows: np.ndarray, n_rows: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of `width` consecutive words; a row with fewer words gives its whole sequence as one."""
    counts = np.bincount(rows, minlength=n_rows)
    firsts = np.cumsum(counts) - counts
    lengths = np.minimum(counts, width)
    many = np.where(counts > 0, counts - lengths + 1, 0)
    of = np.repeat(np.arange(n_rows), many)
    at = np.arange(len(of)) - np.repeat(np.cumsum(many) - many, many) + firsts[of]
    out = np.zeros(len(of), np.uint64)
    for k in range(width):
        there = lengths[of] > k
        out[there] = mixed(out[there] * np.uint64(0x9FB21C651E98DF25) + hashes[at[there] + k], k + 1)
    return of, out


def distinct(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's different values, by row and value; rows are below CHUNK_ROWS, values keep their upper 48 bits."""
    packed = np.sort((rows.astype(np.uint64) << np.uint64(48)) | (values >> np.uint64(16)))
    packed = packed[np.concatenate([[True], packed[1:] != packed[:-1]])] if len(packed) else packed
    return (packed >> np.uint64(48)).astype(np.int64), packed & np.uint64((1 << 48) - 1)
