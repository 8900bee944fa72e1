"""Finds benchmark text in documents by winnowing.

A text's fingerprints are hashes of five consecutive words: of every six such
hashes in a row, the smallest. Two texts that share ten words in a row therefore
share a fingerprint inside them. Documents and benchmark items are joined on
their fingerprints, and each hit is extended to both sides, word by word, to see
whether it lies in ten equal words.

Benchmark items of fewer than ten words are looked up whole.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from serprank.llm import texts
from serprank.llm.tables import append, key_filter, passes, stored, table

SPAN = 10
GRAM = 5
# A hit's surroundings: so many words to either side can complete a span around a fingerprint.
MARGIN = SPAN - GRAM
_HITS = "array<struct<print:long, width:int, place:int, around:array<long>>>"


def winnowed(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which hashes are the smallest of any six in a row within their document; equal ones are all kept."""
    run = SPAN - GRAM + 1
    keep = np.zeros(len(grams), bool)
    whole = np.maximum(np.diff(bounds) - run + 1, 0)
    own = np.concatenate(([0], np.cumsum(whole)))
    first = np.arange(own[-1]) + np.repeat(bounds[:-1] - own[:-1], whole)
    if len(first):
        low = reduce(np.minimum, [grams[first + k] for k in range(run)])
        for k in range(run):
            keep[first[grams[first + k] == low] + k] = True
    return keep


def _fingerprints(docs: DataFrame, short: list[int], bits: np.ndarray | None, items: bool) -> DataFrame:
    """Replaces the text by n_words and its fingerprints with their surroundings.

    ``short`` has the lengths of short items. For items, a short one is its own
    fingerprint; documents get one for each run of such a length. ``bits`` drops
    fingerprints that no item has.
    """
    held = docs.sparkSession.sparkContext.broadcast(bits)
    edge = -2 if items else -1  # stands for the words before the start and behind the end; never equal

    def find(rows: pa.RecordBatch, group: texts.Texts) -> list[pa.Array]:
        starts, ends, bounds = group.runs(texts.TERM_BYTES)
        words, n = group.hashes(starts, ends, fold_case=True), np.diff(bounds)
        found = []
        for width in [0, *short]:  # 0: winnowed fingerprints
            prints, first, own = texts.windows(words, bounds, width or GRAM)
            owner = texts.owners(own)
            keep = np.ones(len(prints), bool) if width else winnowed(prints, own)
            if width and items:
                keep = n[owner] == width
            if held.value is not None:
                keep[keep] = passes(held.value, prints[keep])
            found.append((owner[keep], prints[keep], np.full(keep.sum(), width), first[keep]))
        owner, prints, width, first = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(owner, kind="stable")
        owner, prints, width, first = owner[order], prints[order], width[order], first[order]
        at = first[:, None] + np.arange(-MARGIN, SPAN)
        inside = (at >= bounds[owner][:, None]) & (at < bounds[owner + 1][:, None])
        around = np.full(at.shape, edge, np.int64)
        around[inside] = words.view(np.int64)[at[inside]]
        around = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * at.shape[1], pa.int32()), pa.array(around.ravel()))
        parts = [pa.array(prints.view(np.int64)), pa.array(width, pa.int32()), pa.array(first - bounds[owner], pa.int32()), around]
        hits = pa.StructArray.from_arrays(parts, ["print", "width", "place", "around"])
        return [pa.array(n, pa.int64()), pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(group) + 1)), pa.int32()), hits)]

    return append(docs, f"n_words long, hits {_HITS}", find)


def _reach(step: int) -> Column:
    """How many words next to the fingerprint are equal on both sides, going left (-1) or right (1)."""
    out = F.lit(0)
    for k in range(MARGIN, 0, -1):
        at = MARGIN - k if step < 0 else MARGIN + GRAM - 1 + k
        out = F.when(F.col("around")[at] == F.col("item_around")[at], 1 + out).otherwise(0)
    return out


def matched(docs: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Returns the documents (row, their columns but the text, n_words) and their matches (row, item_id, first, end in words).

    Null texts have no words. Items without words match nothing. Repeated rows
    are judged separately, and a row of either table may lack its id.
    """
    items = stored(_fingerprints(benchmark.select("item_id", "text"), list(range(1, SPAN)), None, items=True), "benchmark-prints")
    short = [r[0] for r in items.where(F.col("n_words").between(1, SPAN - 1)).select("n_words").distinct().collect()]
    items = items.select("item_id", F.explode("hits").alias("hit")).select("item_id", "hit.*").withColumnRenamed("around", "item_around")
    found = _fingerprints(docs.withColumn("row", F.monotonically_increasing_id()), sorted(short), key_filter(items, "print"), items=False)
    found = stored(found, "document-prints")
    hits = found.select("row", F.explode("hits").alias("hit")).select("row", "hit.*")
    pairs = hits.join(items.drop("place"), ["print", "width"])
    left, right = _reach(-1), _reach(1)
    whole = F.col("width") > 0
    pairs = pairs.select(
        "row", "item_id",
        F.when(whole, F.col("place")).otherwise(F.col("place") - left).alias("first"),
        F.when(whole, F.col("place") + F.col("width")).otherwise(F.col("place") + GRAM + right).alias("end"),
        F.col("width"),
    )
    return found.drop("hits"), pairs.where((F.col("width") > 0) | (F.col("end") - F.col("first") >= SPAN)).drop("width").distinct()


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its words stand in benchmark passages, and of which items."""
    found, hits = matched(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    before = Window.partitionBy("row").orderBy("first", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = hits.select("row", "first", "end").distinct().withColumn("done", F.coalesce(F.max("end").over(before), F.lit(0)))
    words = spans.groupBy("row").agg(F.sum(F.greatest(F.col("end") - F.greatest("first", "done"), F.lit(0))).alias("n_hit"))
    items = hits.groupBy("row").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    ids = F.coalesce(F.array_join(F.array_sort("items"), ","), F.lit(""))
    out = found.join(words, "row", "left").join(items, "row", "left")
    return out.select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.when(F.col("items").isNull(), 0).otherwise(F.size("items")).cast("long").alias("n_items"),
        F.sha2(ids.cast("binary"), 256).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated"),
    )


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without benchmark passages, with all their columns."""
    key = F.xxhash64("doc_id", "text")
    found, hits = matched(docs.select(key.alias("_key"), "text"), benchmark)
    dirty = found.join(hits.select("row").distinct(), "row", "left_semi").select("_key").distinct()
    return docs.withColumn("_key", key).join(dirty, "_key", "left_anti").select(*docs.columns)
