"""Mixes sources to target weights, in fixed-length blocks of words.

Each source is one long stream of words, cut into blocks of equal length. The
output is a number of shards. Every source gets as many slots as its target
needs, a multinomial draw deals them to the shards, and slot ``i`` of a source
holds block ``permutation(i)`` of that source. A pass over a permutation uses
every block once before any block comes again, so no document is repeated more
often than its source as a whole, rounded up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from serprank.llm import texts
from serprank.llm.tables import append, stored, table
from serprank.session import ship_package

BLOCK_WORDS = 128
SHARD_WORDS = 1 << 20
MAX_REPEATS = 3
# A source is placed in pieces of about this many documents, so that a source with most of the rows spreads over tasks.
CHUNK_DOCS = 20_000


def repeating_weights(sources: Sequence[str | None]) -> list[float]:
    """Weights 1, 2, 3, 1, 2, ... for sources in code point order, null last."""
    order = sorted(range(len(sources)), key=lambda i: (sources[i] is None, sources[i] or ""))
    weights = [0.0] * len(sources)
    for place, i in enumerate(order):
        weights[i] = float(place % 3 + 1)
    return weights


def targets(sizes: Sequence[int], weights: Sequence[float], max_repeats: float = MAX_REPEATS) -> list[float]:
    """Shares the sum of all sizes by weight, none above ``max_repeats`` times its size; the excess goes to the others by weight."""
    out, left = [0.0] * len(sizes), float(sum(sizes))
    # The sources that reach their cap first are those with the smallest size for their weight.
    order = sorted(range(len(sizes)), key=lambda i: sizes[i] / weights[i])
    weight = float(sum(weights))
    for i in order:
        out[i] = min(max_repeats * sizes[i], left * weights[i] / weight) if weight else 0.0
        left, weight = left - out[i], weight - weights[i]
    return out


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """A keyed pseudorandom permutation of 0..n-1: a four-round Feistel network, repeated for values that fall outside."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for k in range(4):
            salt = np.uint64((key * 4 + k + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
            left, right = right, left ^ (texts.mix(right + salt) & mask)
        out[todo] = left << half | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def _sized(rows: pa.RecordBatch, group: texts.Texts) -> list[pa.Array]:
    _, _, bounds = group.runs(texts.WORD_BYTES)
    whole = group.hashes(group.offsets[:-1], group.offsets[1:])
    return [pa.array(np.diff(bounds), pa.int64()), pa.array(whole.view(np.int64))]


def placed(docs: DataFrame, keep_text: bool = False) -> DataFrame:
    """Adds ``size`` (words) and ``start``: the words of the same source that come before the document."""
    sized = append(docs.select("doc_id", "source", "text", *[c for c in ("lang", "n_chars") if keep_text]), "size long, tie long", _sized, drop_text=not keep_text)
    chunks = sized.select("doc_id").count() // CHUNK_DOCS + 1
    sized = sized.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "tie"), F.lit(chunks)))
    within = Window.partitionBy("source", "chunk").orderBy("doc_id", "tie").rowsBetween(Window.unboundedPreceding, -1)
    totals = sized.groupBy("source", "chunk").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.col("source").alias("s"), F.col("chunk").alias("c"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    sized = sized.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
    joined = sized.join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("chunk") == F.col("c")))
    return joined.withColumn("start", F.col("start") + F.col("offset")).drop("s", "c", "offset", "chunk", "tie")


def drawn_blocks(spark: SparkSession, plan: DataFrame, shards: int, seed: int) -> DataFrame:
    """One row per slot of the mix: source_no, shard, slot, pass (0 for a block's first use), block.

    ``plan`` has a row per source: source_no, blocks, slots.
    """
    ship_package(spark)

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                counts = np.random.default_rng([seed, row.source_no]).multinomial(row.slots, np.full(shards, 1 / shards))
                yield pd.DataFrame({"source_no": row.source_no, "blocks": row.blocks, "shard": np.arange(shards), "first": np.cumsum(counts) - counts, "count": counts})[counts > 0]

    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                slot = np.arange(row.first, row.first + row.count_)
                lap, index = np.divmod(slot, row.blocks)
                block = np.empty(len(slot), np.int64)
                for p in np.unique(lap):
                    block[lap == p] = permuted(index[lap == p], row.blocks, (seed * 1_000_003 + row.source_no) * 1_000_003 + int(p))
                yield pd.DataFrame({"source_no": row.source_no, "shard": row.shard, "slot": slot, "pass": lap, "block": block})

    dealt = plan.mapInPandas(deal, "source_no long, blocks long, shard long, first long, count long")
    # A few rows stand for many slots, so the number of tasks can't follow from their size.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = dealt.withColumnRenamed("count", "count_").repartition(partitions, "source_no", "shard")
    return dealt.mapInPandas(fill, "source_no long, shard long, slot long, pass long, block long")


def mix(docs: DataFrame, weigh: Callable[[Sequence[str | None]], Sequence[float]] = repeating_weights, seed: int = 1,
        block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, keep_text: bool = False) -> tuple[DataFrame, DataFrame]:
    """Mixes a corpus: returns its documents with their place and target, and the pieces of them that the mix takes.

    documents: doc_id, source, size, start, source_no, source_size, target (and text, lang, n_chars with keep_text).
    pieces: source_no, start (of the document), shard, slot, pass, word_from, word_to (within the document).

    ``weigh`` gives each source its weight. A null source is a source of its own.
    Documents without words, null texts included, take no part and have no piece.
    Repeated rows are separate documents. An empty table gives two empty tables.
    The driver holds one row per source, as the weights do.
    """
    spark = docs.sparkSession
    documents = stored(placed(docs, keep_text), "mix-documents")
    sums = documents.groupBy("source").agg(F.sum("size").alias("n")).collect()
    sums = sorted(sums, key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes, names = [int(r["n"]) for r in sums], [r["source"] for r in sums]
    wanted = targets(sizes, list(weigh(names)))
    plan = []
    for no, (size, target) in enumerate(zip(sizes, wanted, strict=True)):
        blocks = -(-size // block_words)
        slots = min(round(target * blocks / size), MAX_REPEATS * blocks) if size else 0
        plan.append((no, names[no], size, float(target), blocks, slots))
    plan = spark.createDataFrame(plan, "source_no long, s string, source_size long, target double, blocks long, slots long")
    documents = documents.join(F.broadcast(plan.drop("blocks", "slots")), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    taken = drawn_blocks(spark, plan.where("slots > 0").select("source_no", "blocks", "slots"), max(1, -(-sum(sizes) // shard_words)), seed)
    end = F.col("start") + F.col("size")
    pieces = documents.where("size > 0").select("source_no", "start", "size", F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))).alias("block"))
    first = F.col("block") * block_words
    pieces = pieces.join(taken.hint("merge"), ["source_no", "block"]).select(
        "source_no", "start", "shard", "slot", "pass",
        F.greatest(first - F.col("start"), F.lit(0)).alias("word_from"),
        F.least(first + block_words - F.col("start"), "size").alias("word_to"),
    )
    return documents, pieces


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of the whole corpus takes, with its source's size and target."""
    documents, pieces = mix(table(spark, folder, "documents"))
    taken = pieces.groupBy("source_no", "start").agg(F.sum(F.col("word_to") - F.col("word_from")).alias("taken"))
    # Only documents with words have a place of their own in their source.
    found = documents.join(taken.withColumn("size_", F.lit(True)), (documents.source_no == taken.source_no) & (documents.start == taken.start) & (F.col("size") > 0), "left")
    return found.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), documents.source)


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents: for each pass over its source, the parts of a document that the mix takes, with its other columns.

    A document that a pass takes whole keeps its exact text; otherwise the parts
    follow each other as they stand in the text.
    """
    documents, pieces = mix(docs, keep_text=True)
    parts = pieces.groupBy("source_no", "start", "pass").agg(F.sort_array(F.collect_list(F.struct("word_from", "word_to"))).alias("parts"))
    rows = documents.where("size > 0").join(parts, ["source_no", "start"])

    def cut(rows: pa.RecordBatch, group: texts.Texts) -> list[pa.Array]:
        starts, _, bounds = group.runs(texts.WORD_BYTES)
        out = []
        for i, part in enumerate(rows.column("parts").to_pylist()):
            first, n = bounds[i], bounds[i + 1] - bounds[i]
            # A part reaches to where the next word starts; the first and last take the text's edges.
            edges = np.concatenate(([group.offsets[i]], starts[first + 1 : first + n], [group.offsets[i + 1]]))
            out.append(b"".join(group.data[edges[p["word_from"]] : edges[p["word_to"]]].tobytes() for p in part).decode())
        return [pa.array(out, pa.string())]

    kept = rows.select("doc_id", "text", "lang", "source", "parts")
    mixed = append(kept, "mixed string", cut).select("doc_id", F.col("mixed").alias("text"), "lang", "source")
    return mixed.withColumn("n_chars", F.length("text").cast("long"))
