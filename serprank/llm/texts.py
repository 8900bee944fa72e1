"""Whole texts as arrays inside a task: words, hashes and word windows of many documents at once.

Tasks receive texts as Arrow batches. The functions here look at the UTF-8 bytes
of a few documents together, so that no Python loop runs over words. Every class
of characters used by the operators is decided by single bytes: all bytes of a
character outside ASCII are 128 or more.

Hashes are 64 bits wide. Two different words, or windows, count as equal with
probability 2**-64 or so.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Texts are handled in groups of about this many bytes; a longer text forms a group of its own.
GROUP_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))


def byte_class(spans: Iterable[tuple[int, int]]) -> np.ndarray:
    """A lookup table that is true for bytes in any of the inclusive spans."""
    table = np.zeros(256, bool)
    for low, high in spans:
        table[low : high + 1] = True
    return table


# Words are runs of anything but ASCII white space (space, tab to carriage return).
WORD_BYTES = ~byte_class([(0x20, 0x20), (0x09, 0x0D)])
# Terms are runs of ASCII letters and digits and of all characters outside ASCII.
TERM_BYTES = byte_class([(0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits (a fixed permutation)."""
    h = h ^ (h >> np.uint64(33))
    h = h * _MIX[0]
    h ^= h >> np.uint64(33)
    h *= _MIX[1]
    h ^= h >> np.uint64(33)
    return h


_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
# Keeps the first 0 to 8 bytes of a little-endian integer.
_FIRST_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
# Byte ranges up to this length are hashed together, eight bytes a step; longer ones one by one.
_SHORT = 64


@dataclass
class Texts:
    """Some documents' bytes end to end; document i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Maximal runs of bytes in a class, never across documents: starts, ends, and each document's first run."""
        first, last = self.offsets[:-1], self.offsets[1:]
        filled = last > first
        member = inside[self.data]
        before = np.concatenate(([False], member[:-1])) if len(member) else member
        after = np.concatenate((member[1:], [False])) if len(member) else member
        before[first[filled]] = False
        after[last[filled] - 1] = False
        starts = np.flatnonzero(member & ~before)
        ends = np.flatnonzero(member & ~after) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of each byte range; with fold_case, A-Z count as a-z."""
        data = np.zeros(len(self.data) + 8, np.uint8)
        data[:-8] = _FOLD[self.data] if fold_case else self.data
        eight = np.ndarray(len(self.data) + 1, "<u8", data, strides=(1,))  # the eight bytes from each position on
        length = ends - starts
        out = length.astype(np.uint64) * _BASE
        short = np.flatnonzero(length <= _SHORT)
        done = 0
        while len(short):
            left = np.minimum(length[short] - done, 8)
            out[short] = mix(out[short] ^ (eight[starts[short] + done] & _FIRST_BYTES[left]))
            done += 8
            short = short[length[short] > done]
        for i in np.flatnonzero(length > _SHORT):
            out[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]].data)
        return out

    def counts(self, inside: np.ndarray) -> np.ndarray:
        """Bytes of a class in each document."""
        sums = np.concatenate(([0], np.cumsum(inside[self.data])))
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


def from_array(column: pa.Array) -> Texts:
    """Nulls count as empty texts."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def groups(batches: Iterable[pa.RecordBatch], column: str, size: int = GROUP_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Slices of the batches whose texts hold about ``size`` bytes, with those texts."""
    for batch in batches:
        whole = from_array(batch.column(column))
        start = 0
        while start < len(whole):
            end = int(np.searchsorted(whole.offsets, whole.offsets[start] + size, "right")) - 1
            end = min(max(end, start + 1), len(whole))
            offsets = whole.offsets[start : end + 1]
            yield batch.slice(start, end - start), Texts(whole.data[offsets[0] : offsets[-1]], offsets - offsets[0])
            start = end


def owners(bounds: np.ndarray) -> np.ndarray:
    """The document of each item, when document i owns items bounds[i] to bounds[i + 1]."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def windows(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of ``width`` consecutive words within a document: its hash, its first word, and each document's first window.

    Documents with fewer words have none.
    """
    n = np.maximum(np.diff(bounds) - width + 1, 0)
    own = np.concatenate(([0], np.cumsum(n)))
    if not own[-1]:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), own
    combined = hashes[: len(hashes) - width + 1].copy()
    for k in range(1, width):
        combined *= _BASE
        combined += hashes[k : len(hashes) - width + 1 + k]
    first = np.arange(own[-1]) + np.repeat(bounds[:-1] - own[:-1], n)
    return mix(combined[first]), first, own

