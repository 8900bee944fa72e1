"""A wavelet matrix: a sequence of token ids as bit-planes that answer questions without being unpacked.

The distinct ids are numbered, and each plane holds one bit of every number, the
highest first. Behind each plane the sequence is sorted by that bit, keeping the
order among equals, so that the ones and zeros before a position lead to the
position in the next plane. A count of ones for every 512 bits makes such a step
take constant time.

Layout, little-endian: length and number of distinct ids (two 64-bit integers),
the distinct ids in ascending order (32 bits each, padded to 64), then for each plane its counts
(32 bits for every 512 bits and one more, padded to 64) and its bits.
"""

from __future__ import annotations

import numpy as np

_WORDS = 8  # 64-bit words for each stored count


def _padded(data: bytes) -> bytes:
    return data + bytes(-len(data) % 8)


def build(tokens: np.ndarray) -> bytes:
    """The file of a sequence of non-negative ids below 2 ** 32."""
    used = np.bincount(tokens) if len(tokens) and tokens.max() < 1 << 24 else None
    ids = (np.unique(tokens) if used is None else np.flatnonzero(used)).astype(np.uint32)
    if used is None:
        rest = np.searchsorted(ids, tokens).astype(np.uint32)
    else:
        number = np.zeros(len(used), np.uint32)
        number[ids] = np.arange(len(ids), dtype=np.uint32)
        rest = number[tokens]
    if len(ids) <= 1 << 16:
        rest = rest.astype(np.uint16)
    parts = [np.array([len(tokens), len(ids)], np.uint64).tobytes(), _padded(ids.tobytes())]
    for bit in reversed(range(max(len(ids) - 1, 0).bit_length())):
        ones = (rest >> bit & 1).astype(bool)
        words = np.zeros(-(-len(rest) // 512) * _WORDS, np.uint64)
        packed = np.packbits(ones, bitorder="little")
        words.view(np.uint8)[: len(packed)] = packed
        counts = np.concatenate(([0], np.cumsum(np.bitwise_count(words).reshape(-1, _WORDS).sum(1, dtype=np.int64))))
        parts += [_padded(counts.astype(np.uint32).tobytes()), words.tobytes()]
        rest = np.concatenate((rest[~ones], rest[ones]))
    return b"".join(parts)


class Wavelet:
    """Reads a file of ``build``; the planes stay as they are."""

    def __init__(self, data: bytes):
        self.length, distinct = (int(x) for x in np.frombuffer(data, np.uint64, 2))
        at = 16
        self.ids = np.frombuffer(data, np.uint32, distinct, at)
        at += -(-distinct // 2) * 8
        blocks = -(-self.length // 512)
        self.planes: list[tuple[np.ndarray, np.ndarray, int]] = []
        for _ in range(max(distinct - 1, 0).bit_length()):
            counts = np.frombuffer(data, np.uint32, blocks + 1, at)
            at += -(-(blocks + 1) // 2) * 8
            words = np.frombuffer(data, np.uint64, blocks * _WORDS, at)
            at += words.nbytes
            self.planes.append((counts, words, self.length - int(counts[-1])))

    def __len__(self) -> int:
        return self.length

    def _ones(self, plane: int, at: np.ndarray) -> np.ndarray:
        """Ones of a plane before each position."""
        counts, words, _ = self.planes[plane]
        block = at >> 9
        out = counts[block].astype(np.int64)
        for k in range(_WORDS):
            left = np.clip(at - (block << 9) - 64 * k, 0, 64)
            some = left > 0
            word = words[np.minimum(block * _WORDS + k, len(words) - 1)]
            # Shifted in two steps, as a shift by 64 is undefined.
            cut = np.where(some, word << (64 - np.maximum(left, 1)).astype(np.uint64), np.uint64(0))
            out += np.bitwise_count(cut)
        return out

    def access(self, at: np.ndarray) -> np.ndarray:
        """The ids at the given positions."""
        at = np.asarray(at, np.int64)
        number = np.zeros(len(at), np.int64)
        for k, (_, words, zeros) in enumerate(self.planes):
            one = (words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)
            before = self._ones(k, at)
            at = np.where(one, zeros + before, at - before)
            number = number << 1 | one
        return self.ids[number]

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of an id among positions start to end stand behind the last plane."""
        number = int(np.searchsorted(self.ids, token))
        if number == len(self.ids) or self.ids[number] != token:
            return 0, 0
        span = np.array([start, end], np.int64)
        for k, (_, _, zeros) in enumerate(self.planes):
            ones = self._ones(k, span)
            span = zeros + ones if number >> (len(self.planes) - 1 - k) & 1 else span - ones
        return int(span[0]), int(span[1])

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often an id occurs among positions start to end."""
        low, high = self._range(token, start, self.length if end is None else end)
        return high - low

    def find(self, token: int, start: int = 0, end: int | None = None) -> np.ndarray:
        """The positions of an id among positions start to end, ascending: each occurrence is followed back through the planes."""
        low, high = self._range(token, start, self.length if end is None else end)
        at = np.arange(low, high)
        for k in reversed(range(len(self.planes))):
            zeros = self.planes[k][2]
            at = self._select(k, at - zeros, True) if len(at) and at[0] >= zeros else self._select(k, at, False)
        return at

    def _select(self, plane: int, which: np.ndarray, one: bool) -> np.ndarray:
        """The positions of the given ones, or zeros, of a plane, counted from 0: a binary search over the counts before a position."""
        low, high = np.zeros(len(which), np.int64), np.full(len(which), self.length)
        while (open_ := low < high).any():
            middle = (low + high) >> 1
            ones = self._ones(plane, middle + 1)
            enough = (ones if one else middle + 1 - ones) > which
            high = np.where(open_ & enough, middle, high)
            low = np.where(open_ & ~enough, middle + 1, low)
        return low

    def tokens(self) -> np.ndarray:
        """The whole sequence. It is put back plane by plane, from the last to the first."""
        number = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for k in reversed(range(len(self.planes))):
            _, words, zeros = self.planes[k]
            ones = np.unpackbits(words.view(np.uint8), count=self.length, bitorder="little").astype(bool)
            before = np.empty_like(number)
            before[~ones] = number[:zeros]
            before[ones] = number[zeros:] | number.dtype.type(1 << (len(self.planes) - 1 - k))
            number = before
        return self.ids[number] if self.length else np.zeros(0, np.uint32)
