"""Groups documents whose sets of five-word shingles have a Jaccard similarity of at least 0.75.

1. Every text becomes the sorted set of its shingles' hashes. Equal sets are one
   node from here on, so copies cost nothing further.
2. Each node goes to 24 tiles, each named by two minimum hashes. Two linked sets
   miss each other in one tile with probability 1 - 0.75**2, in all of them
   with less than 3e-9.
3. Within a tile, only sets of comparable size are compared, by 512-bit bitmaps:
   the bits in which two bitmaps differ are a lower bound of the elements in
   which the sets differ, so they bound the overlap from above.
4. Pairs that pass are verified by intersecting the sorted hashes. A tile first
   names just enough pairs to hold its candidates together. Only where one of
   these turns out to be no link, it names all pairs that could still matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serprank.llm import texts
from serprank.llm.components import components
from serprank.llm.tables import append, key_filter, passes, stored, table
from serprank.session import ship_package

SHINGLE = 5
TILES = 24
BITS = 512
_FACTORS = texts.mix(np.arange(1, 2 * TILES + 1, dtype=np.uint64)) | np.uint64(1)
# Tiles up to this many sets are compared all together, larger ones set by set.
_SMALL = 32


def _shingles(group: texts.Texts) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; a text of one to four words is one shingle."""
    starts, ends, bounds = group.runs(texts.WORD_BYTES)
    words, n = group.hashes(starts, ends, fold_case=True), np.diff(bounds)
    grams, _, own = texts.windows(words, bounds, SHINGLE)
    out = [np.unique(grams[own[i] : own[i + 1]]) for i in range(len(group))]
    for i in np.flatnonzero((n > 0) & (n < SHINGLE)):
        few = words[bounds[i] : bounds[i + 1]]
        out[i] = texts.windows(few, np.array([0, len(few)]), len(few))[0]
    return out


def _signed(rows: pa.RecordBatch, group: texts.Texts) -> list[pa.Array]:
    """n_shingles, node (digest of the set), bitmap and tile keys."""
    sets = _shingles(group)
    n = np.array([len(s) for s in sets])
    nodes = [xxhash.xxh3_128_digest(s.data) if len(s) else None for s in sets]
    owner = np.repeat(np.arange(len(sets)), n)
    values = np.concatenate(sets)
    odd = np.bincount(owner * BITS + (values >> np.uint64(64 - 9)).astype(np.int64), minlength=len(sets) * BITS) & 1
    bitmaps = np.packbits(odd.astype(bool).reshape(-1, BITS), axis=1)
    keys = np.zeros((len(sets), TILES), np.uint64)
    full = np.flatnonzero(n)
    if len(full):
        first = (np.cumsum(n) - n)[full]
        for k in range(TILES):
            a, b = (np.minimum.reduceat(values * f, first) for f in _FACTORS[2 * k : 2 * k + 2])
            keys[full, k] = texts.mix(texts.mix(a) + b + np.uint64(k))
    counts = np.where(n > 0, TILES, 0)
    tiles = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), pa.array(keys[full].ravel().view(np.int64)))
    return [pa.array(n, pa.int64()), pa.array(nodes, pa.binary()), pa.array([b.tobytes() for b in bitmaps], pa.binary()), tiles]


def _near(n: np.ndarray, bitmaps: np.ndarray, i: np.ndarray | int, j: np.ndarray) -> np.ndarray:
    """Which pairs of sets may be linked. Links have 7 * |a & b| >= 3 * (|a| + |b|), so at most a seventh of |a| + |b| differs."""
    sizes = np.minimum(n[i], n[j]) * 4 >= np.maximum(n[i], n[j]) * 3
    differ = np.bitwise_count(bitmaps[i] ^ bitmaps[j]).sum(-1, dtype=np.int64)
    return sizes & (7 * differ <= n[i] + n[j])


def _held_together(n: np.ndarray, bitmaps: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Candidate pairs of one large tile that form a forest: each set is reached once, from a set it may be linked with."""
    left = np.arange(len(n))
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            i = queue.pop()
            hit = _near(n, bitmaps, i, left)
            if hit.any():
                yield i, left[hit]
                queue.extend(left[hit])
                left = left[~hit]


def _pairs(tiles: DataFrame, labelled: bool) -> DataFrame:
    """Candidate pairs (tile, a, b) of each tile: a forest, or with labels every pair whose labels differ.

    Input: tile, node, n_shingles, bitmap (and label). A tile's rows come one
    after the other; a tile is held in memory as a few numbers a row.
    """
    ship_package(tiles.sparkSession)

    def compare(batch: pa.Table) -> Iterator[pa.RecordBatch]:
        key, n = batch["tile"].to_numpy(), batch["n_shingles"].to_numpy()
        bitmaps = np.frombuffer(b"".join(batch["bitmap"].to_pylist()), np.uint64).reshape(len(n), -1)
        label = np.unique(np.array(batch["label"].to_pylist(), object), return_inverse=True)[1] if labelled else np.arange(len(n))
        edge = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1], [True])))
        size = np.diff(edge)
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        small = np.repeat(size <= _SMALL, size) if not labelled else np.ones(len(n), bool)
        ends = np.repeat(edge[1:], size)
        at, step = np.flatnonzero(small), 1
        while len(at := at[at + step < ends[at]]):
            hit = at[label[at] != label[at + step]]
            hit = hit[_near(n, bitmaps, hit, hit + step)]
            left.append(hit)
            right.append(hit + step)
            step += 1
        for k in np.flatnonzero(size > _SMALL) if not labelled else []:
            part = slice(edge[k], edge[k + 1])
            for i, hits in _held_together(n[part], bitmaps[part]):
                left.append(np.full(len(hits), edge[k] + i))
                right.append(edge[k] + hits)
        a, b = np.concatenate(left), np.concatenate(right)
        if len(a):
            nodes = batch["node"].combine_chunks()
            yield pa.RecordBatch.from_arrays([pa.array(key[a]), nodes.take(pa.array(a)), nodes.take(pa.array(b))], ["tile", "a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            key = batch.column("tile").to_numpy()
            # All but the last tile of the batch are complete.
            cut = int(np.searchsorted(key, key[-1])) if len(key) else 0
            if cut:
                yield from compare(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield from compare(pa.Table.from_batches(held))

    return tiles.mapInArrow(run, "tile long, a binary, b binary")


def _verified(pairs: DataFrame, docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs a, b with ``linked``: whether their sorted hashes intersect enough. ``nodes`` has a document's key for each node."""
    needed = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct().join(nodes, "node")
    needed = stored(needed, "compared-nodes")
    held = docs.sparkSession.sparkContext.broadcast(key_filter(needed, "key"))

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(passes(held.value, batch.column("key").to_numpy())))
            for rows, group in texts.groups([batch], "text"):
                yield pa.RecordBatch.from_arrays([rows.column("key"), pa.array([s.tobytes() for s in _shingles(group)], pa.binary())], ["key", "hashes"])

    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate((x, y)), kind="stable")
                same = int((both[1:] == both[:-1]).sum())
                out.append(100 * same >= 75 * (len(both) - same))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(out, pa.bool_())], ["a", "b", "linked"])

    sets = docs.mapInArrow(shingled, "key long, hashes binary").dropDuplicates(["key"])
    sets = stored(needed.join(sets, "key").select("node", "hashes"), "compared-sets")
    x = sets.select(F.col("node").alias("a"), F.col("hashes").alias("x"))
    y = sets.select(F.col("node").alias("b"), F.col("hashes").alias("y"))
    return stored(pairs.select("a", "b").distinct().join(x, "a").join(y, "b").mapInArrow(intersect, "a binary, b binary, linked boolean"), "verified")


def grouped(docs: DataFrame) -> DataFrame:
    """Each document's n_shingles, node (digest of its set) and component_id, the smallest doc_id among all documents it is linked to, directly or not.

    A document without words has no shingles and only its own id. Repeated rows
    are linked. A row without id takes part; its component has the smallest id
    of the others, or null. As ids may be missing or repeated, ``component``, the
    smallest node, tells components apart; it is null without words.
    """
    docs = docs.select("doc_id", "text").withColumn("key", F.xxhash64("doc_id", "text"))
    signed = stored(append(docs.withColumn("row", F.monotonically_increasing_id()), "n_shingles long, node binary, bitmap binary, tiles array<long>", _signed), "signatures")
    nodes = signed.where("node is not null").groupBy("node").agg(F.min("row").alias("row"), F.min("doc_id").alias("low_id"))
    nodes = stored(nodes, "nodes")
    sets = stored(signed.join(nodes.select("row"), "row", "left_semi").select("row", "key", "node", "n_shingles", "bitmap", "tiles"), "sets")
    # Most tiles hold a single set. Only numbers travel to find that out; bitmaps follow to the others.
    places = sets.select(F.explode("tiles").alias("tile"), "row")
    shared = places.groupBy("tile").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    shared = stored(places.join(shared, "tile", "left_semi"), "shared-tiles")
    tiles = shared.join(sets.select("row", "node", "n_shingles", "bitmap"), "row").drop("row")
    named = stored(_pairs(tiles.repartition("tile").sortWithinPartitions("tile", "n_shingles"), labelled=False), "pairs")
    keys = sets.select("node", "key")
    verified = _verified(named, docs.select("key", "text"), keys)
    links = verified.where("linked").select("a", "b")
    labels = stored(components(links), "labels")
    # Tiles with a pair that is no link: there the sets on both sides may be linked through other pairs.
    broken = named.join(verified.where("not linked"), ["a", "b"]).select("tile").distinct()
    again = shared.join(broken, "tile", "left_semi").join(sets.select("row", "node", "n_shingles", "bitmap"), "row").drop("row").join(labels, "node", "left").withColumn("label", F.coalesce("component", "node")).drop("component")
    more = _pairs(again.repartition("tile").sortWithinPartitions("tile", "n_shingles"), labelled=True)
    more = stored(more.select("a", "b").distinct().join(verified.select("a", "b"), ["a", "b"], "left_anti"), "more-pairs")
    if not more.isEmpty():
        links = links.union(_verified(more, docs.select("key", "text"), keys).where("linked").select("a", "b"))
        labels = stored(components(links), "labels")
    members = nodes.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = members.groupBy("component").agg(F.min("low_id").alias("component_id"))
    members = members.join(lowest, "component").select("node", "component", "component_id")
    out = signed.select("doc_id", "key", "n_shingles", "node").join(members, "node", "left")
    component_id = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select("doc_id", "n_shingles", component_id.alias("component_id"), "key", "node", "component")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document's shingle set and the group of near copies it belongs to."""
    return grouped(table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One document of each group, that with the smallest doc_id, with all its columns. Texts without words all stay; repeated rows stay once."""
    found = grouped(docs)
    alone = F.when(F.col("node").isNull(), F.col("key"))
    kept = found.groupBy("component", alone.alias("alone")).agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("low")).select("low.key")
    kept = kept.withColumnRenamed("key", "_key")
    return docs.withColumn("_key", F.xxhash64("doc_id", "text")).join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)
