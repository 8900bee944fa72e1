"""Removes passages that occur more than once in a corpus, wherever they stand.

A word goes if it lies in a window of ``width`` words whose sequence also starts
anywhere else, in another document or the same one. Windows are judged on the
texts as they come, so every copy goes, the first included.

Repeats are found level by level. The search starts with short windows. Those that
occur once alone rule out every passage around them; what is left is extended to
windows of twice the length, until the width is reached or nothing is left.
Short of the full width, a few windows speak for all: of the short windows in
each passage only the one with the smallest hash is counted, which is the same in
each copy of the passage. On the last level every window left is counted, known by
the hashes of its two halves (128 bits).

Documents with the same text share one entry in all this. Words are runs of
anything but ASCII white space; documents without text have none.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serprank.llm import texts
from serprank.llm.tables import append, stored, table
from serprank.session import ship_package

WIDTH = 35
# The first level has windows of 13 to 24 words, or of the full width if that is less.
_SHORT = 24
# A mark is the place of a window times this number, plus its level.
_LEVELS = 64
_KEY = ["_key", "_key2"]
_BASE = 0x9E3779B97F4A7C15


def _lengths(width: int) -> list[int]:
    """The lengths of all levels, each at most twice the one before."""
    out = [width]
    while out[0] > _SHORT:
        out.insert(0, (out[0] + 1) // 2)
    return out


def _windows(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the window from each word on. Windows that reach past the last word mean nothing."""

    def combined(length: int) -> np.ndarray:
        if length == 1:
            return words
        half = combined(length // 2)
        out = half * np.uint64(pow(_BASE, length // 2, 1 << 64))
        out[: -(length // 2)] += half[length // 2 :]
        if length % 2:
            out *= np.uint64(_BASE)
            out[: 1 - length] += words[length - 1 :]
        return out

    return texts.mix(combined(length))


def _over(values: np.ndarray, run: int, choose: np.ufunc) -> np.ndarray:
    """The smallest or largest of each value and the ``run`` - 1 behind it."""
    done = 1
    while done < run:
        step = min(done, run - done)
        values = np.append(choose(values[:-step], values[step:]), values[-step:])
        done += step
    return values


class _Passages:
    """Which passages of some texts may still be repeated: ``open`` tells it of the passage from each word on."""

    def __init__(self, words: np.ndarray, bounds: np.ndarray, width: int):
        self.words, self.width = words, width
        last = np.repeat(bounds[1:], np.diff(bounds))
        self.open = np.arange(len(words)) + width <= last

    def _smallest(self, length: int, alone: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Every window of a level, and the smallest in each passage. The lowest bit says whether a window occurs once alone."""
        windows = _windows(self.words, length) & ~np.uint64(1)
        if alone is not None:
            windows[alone] |= np.uint64(1)
        return windows, _over(windows, self.width - length + 1, np.minimum)

    def close(self, length: int, alone: np.ndarray) -> None:
        """Rules out passages by the windows that occur once alone."""
        if self.open.any():
            self.open &= self._smallest(length, alone)[1] & np.uint64(1) == 0

    def candidates(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The windows to count on a level: where they start, and two hashes each."""
        if not self.open.any():
            return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        if length == self.width:
            at, half = np.flatnonzero(self.open), (length + 1) // 2
            halves = _windows(self.words, half)
            return at, halves[at], halves[at + length - half]
        windows, low = self._smallest(length)
        low[~self.open] = 0
        at = np.flatnonzero(_over(low[::-1], self.width - length + 1, np.maximum)[::-1] == windows)
        return at, windows[at], np.zeros(len(at), np.uint64)


def _judged(rows: pa.RecordBatch, group: texts.Texts, width: int, levels: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, _Passages]:
    """The words of a group of texts, and its passages after the levels whose windows are marked in the rows."""
    starts, ends, bounds = group.runs(texts.WORD_BYTES)
    passages = _Passages(group.hashes(starts, ends), bounds, width)
    if levels:
        marks = rows.column("_marks")
        owner = np.repeat(np.arange(len(group)), pc.fill_null(pc.list_value_length(marks), 0).to_numpy(zero_copy_only=False))
        marks = marks.flatten().to_numpy()
        for k, length in enumerate(levels):
            own = marks % _LEVELS == k
            passages.close(length, bounds[owner[own]] + marks[own] // _LEVELS)
    return starts, ends, bounds, passages


def _alone(docs: DataFrame, width: int, levels: list[int], length: int) -> DataFrame:
    """Marks of a level's windows that occur once alone, as one list for each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, group in texts.groups(batches, "text"):
            _, _, bounds, passages = _judged(rows, group, width, levels)
            at, first, second = passages.candidates(length)
            owner = np.searchsorted(bounds, at, "right") - 1
            keys = [rows.column(k).take(pa.array(owner)) for k in _KEY]
            columns = [pa.array(first.view(np.int64)), pa.array(second.view(np.int64)), *keys, pa.array(at - bounds[owner])]
            yield pa.RecordBatch.from_arrays(columns, ["first", "second", *_KEY, "place"])

    windows = docs.mapInArrow(run, f"first long, second long, {_KEY[0]} long, {_KEY[1]} long, place long")
    # Where the count is 1, the smallest values are those of the only window.
    counted = windows.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n"), *(F.min(c).alias(c) for c in [*_KEY, "place"])).where("n = 1")
    mark = F.col("place") * _LEVELS + len(levels)
    return counted.groupBy(*_KEY).agg(F.collect_list(mark).alias("_marks"))


def without_repeats(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Adds to each document n_words, n_removed, ``removed`` (word ranges, end exclusive) and ``kept``, its other words joined by spaces.

    Columns of these names are replaced. Repeated rows repeat each other's text.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    docs = docs.drop("n_words", "n_removed", "removed", "kept").withColumns({_KEY[0]: F.xxhash64(text), _KEY[1]: F.xxhash64(F.lit(1), text)})
    found: list[DataFrame] = []

    def marked(rows: DataFrame) -> DataFrame:
        if not found:
            return rows
        marks = reduce(DataFrame.union, found).groupBy(*_KEY).agg(F.flatten(F.collect_list("_marks")).alias("_marks"))
        return rows.join(marks.hint("merge"), _KEY, "left")

    levels = _lengths(width)
    for k, length in enumerate(levels):
        found.append(stored(_alone(marked(docs.select("text", *_KEY)), width, levels[:k], length), "single-windows"))

    def remove(rows: pa.RecordBatch, group: texts.Texts) -> list[pa.Array]:
        starts, ends, bounds, passages = _judged(rows, group, width, levels)
        steps = np.zeros(len(starts) + 1, np.int64)
        repeated = np.flatnonzero(passages.open)
        np.add.at(steps, repeated, 1)
        np.add.at(steps, repeated + width, -1)
        gone = np.cumsum(steps)[:-1] > 0
        before = np.concatenate(([0], np.cumsum(gone)))
        n_removed = before[bounds[1:]] - before[bounds[:-1]]
        return [pa.array(np.diff(bounds)), pa.array(n_removed), _ranges(gone, bounds), _joined(group, starts[~gone], ends[~gone], bounds - before[bounds])]

    out = append(marked(docs), "n_words long, n_removed long, removed array<struct<first:int,end:int>>, kept string", remove, drop_text=False)
    return out.drop(*_KEY, "_marks")


def _ranges(inside: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Runs of marked words in each text, counted from its first word."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[bounds] = True
    before, after = np.append(False, inside), np.append(inside, False)
    firsts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    own = np.searchsorted(firsts, bounds)
    start = np.repeat(bounds[:-1], np.diff(own))
    runs = pa.StructArray.from_arrays([pa.array(firsts - start, pa.int32()), pa.array(ends - start, pa.int32())], ["first", "end"])
    return pa.ListArray.from_arrays(pa.array(own, pa.int32()), runs)


def _joined(group: texts.Texts, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Each text's words, joined by single spaces."""
    size = ends - starts + 1
    done = np.concatenate(([0], np.cumsum(size)))
    out = np.append(group.data, np.uint8(32))[np.arange(done[-1]) + np.repeat(starts - done[:-1], size)]
    out[done[1:] - 1] = 32
    edges = done[bounds]
    return pa.array([out[a : max(a, b - 1)].tobytes().decode() for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.string())


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in repeated passages, and a digest of its text without them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
