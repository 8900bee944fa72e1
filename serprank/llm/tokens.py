"""Encodes a corpus as token ids, stored as one wavelet matrix per shard.

Documents are laid end to end in ascending order of their ids, each followed by
an end id. A shard holds whole documents, about a million tokens.

Texts hold the same words over and over. A byte-level tokenizer never joins
characters across the start of a run of spaces, so a text is cut there, and each
distinct piece is encoded once while it is remembered.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from serprank.llm import texts
from serprank.llm.tables import table
from serprank.llm.wavelet import Wavelet, build
from serprank.session import scratch_path, ship_package

SHARD_TOKENS = 1 << 20
END_ID = 2
_SLOTS = 1 << 21
_LETTER = texts.byte_class([(0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A)])
# Marks that end a word; an apostrophe may not, and a bar may belong to a special token.
_MARK = texts.byte_class([(0x21, 0x26), (0x28, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7B), (0x7D, 0x7E)])


class PieceEncoder:
    """A tokenizer that remembers the ids of pieces in a table of fixed size; a new piece takes the place of an old one."""

    def __init__(self, path: str, end_id: int):
        self.tokenizer = Tokenizer.from_file(path)
        self.end_id = end_id
        # Each character of a byte-level token stands for one byte.
        self.widths = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, number in self.tokenizer.get_vocab().items():
            self.widths[number] = len(token)
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(_SLOTS, np.uint64)
        self.entry = np.zeros(_SLOTS, np.int64)
        # Entry 0 is the end id.
        self.starts, self.lengths, self.ids, self.used = np.zeros(1, np.int64), np.ones(1, np.int64), np.full(1 << 16, self.end_id, np.uint32), 1

    def _learn(self, group: texts.Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Encodes distinct pieces and returns their entries."""
        data, last = group.data, ends - 1
        second = data[np.minimum(starts + 1, last)]
        # A space and a visible character in front, a visible one behind: such pieces can be encoded in one go.
        plain = (data[starts] == 0x20) & (second > 0x20) & (second < 0x80) & (ends - starts > 1) & (data[last] > 0x20) & (data[last] < 0x80)
        order = np.concatenate((np.flatnonzero(plain), np.flatnonzero(~plain)))
        pieces = [data[a:b].tobytes() for a, b in zip(starts[order].tolist(), ends[order].tolist(), strict=True)]
        many = int(plain.sum())
        joined = np.array(self.tokenizer.encode(b"".join(pieces[:many]).decode(), add_special_tokens=False).ids, np.uint32)
        places = np.concatenate(([0], np.cumsum(self.widths[joined])))
        edges = np.concatenate(([0], np.cumsum(ends[order[:many]] - starts[order[:many]])))
        cuts = np.searchsorted(places, edges)
        if (places[cuts] != edges).any():
            raise ValueError("the tokenizer joins characters across a space; it cannot be used by pieces")
        rest = [e.ids for e in self.tokenizer.encode_batch_fast([p.decode() for p in pieces[many:]], add_special_tokens=False)]
        lengths = np.concatenate((np.diff(cuts), np.fromiter(map(len, rest), np.int64, len(rest))))
        fresh = np.concatenate((joined, np.fromiter((t for ids in rest for t in ids), np.uint32)))
        while self.used + len(fresh) > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros_like(self.ids)))
        self.ids[self.used : self.used + len(fresh)] = fresh
        entries = np.empty(len(order), np.int64)
        entries[order] = len(self.starts) + np.arange(len(order))
        self.starts = np.concatenate((self.starts, self.used + np.cumsum(lengths) - lengths))
        self.lengths = np.concatenate((self.lengths, lengths))
        self.used += len(fresh)
        return entries

    def encode(self, group: texts.Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, with an end id behind each, and each text's number of ids."""
        if len(self.starts) > 2 * _SLOTS:
            self._forget()
        starts, ends, bounds = _pieces(group)
        hashes = group.hashes(starts, ends)
        slot = (hashes >> np.uint64(64 - 21)).astype(np.int64)
        entries = self.entry[slot]
        new = np.flatnonzero(self.known[slot] != hashes)
        if len(new):
            _, first, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            first = new[first]
            learned = self._learn(group, starts[first], ends[first])
            entries[new] = learned[which]
            # Of pieces that share a slot the last one written stays, in both arrays.
            self.entry[slot[first]], self.known[slot[first]] = learned, hashes[first]
        entries = np.insert(entries, bounds[1:], 0)
        lengths = self.lengths[entries]
        sums = np.concatenate(([0], np.cumsum(lengths)))
        ids = self.ids[np.repeat(self.starts[entries] - sums[:-1], lengths) + np.arange(sums[-1])]
        edges = sums[bounds + np.arange(len(bounds))]
        return ids, np.diff(edges)


def _pieces(group: texts.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cuts each text where the tokenizer's own words end for sure: before a space behind a visible character, and before a mark behind a letter."""
    data = group.data
    space = np.flatnonzero(data == 0x20)
    space = space[space >= 3]
    one, two, three = data[space - 1], data[space - 2], data[space - 3]
    # ASCII, or a character of two or three bytes from blocks without spaces.
    plain = (one > 0x20) & (one < 0x80) | (one >= 0x80) & ((two >= 0xC3) & (two < 0xE0) | (two >= 0x80) & (two < 0xC0) & (three >= 0xE4) & (three < 0xEF))
    full = group.offsets[:-1][np.diff(group.offsets) > 0]
    # Behind a letter or digit, a mark other than an apostrophe starts a piece of its own, too.
    mark = np.flatnonzero(_MARK[data[1:]] & _LETTER[data[:-1]]) + 1
    first = np.zeros(len(data), bool)
    for places in (full, space[plain], mark):
        first[places] = True
    starts = np.flatnonzero(first)
    return starts, np.append(starts[1:], len(data))[: len(starts)], np.searchsorted(starts, group.offsets)


_encoders: dict[tuple[str, int], PieceEncoder] = {}


def encoder(path: str, end_id: int) -> PieceEncoder:
    """The encoder of a Python worker, kept between its tasks."""
    if (path, end_id) not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders[path, end_id] = PieceEncoder(path, end_id)
    return _encoders[path, end_id]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS) -> None:
    """Writes doc_id and text as shards: part, shard (both ascending with doc_id), doc_ids, lengths and data, the wavelet matrix.

    ``tokenizer`` is the file's path on every worker. Null texts are empty: just
    the end id. Rows without doc_id come first, repeated rows one after the other.
    """
    ship_package(docs.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, end_id).encode
        held: list[np.ndarray] = []
        ids: list = []
        lengths: list[int] = []
        shard = 0

        def full() -> pa.RecordBatch:
            row = [[shard], [ids], [lengths], [build(np.concatenate(held))]]
            kinds = [pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(row, kinds, strict=True)], ["shard", "doc_ids", "lengths", "data"])

        for rows, group in texts.groups(batches, "text", 1 << 20):
            tokens, n = encode(group)
            held.append(tokens)
            ids += rows.column("doc_id").to_pylist()
            lengths += n.tolist()
            if sum(map(len, held)) >= shard_tokens:
                yield full()
                held, ids, lengths, shard = [], [], [], shard + 1
        if held:
            yield full()

    order = F.asc_nulls_first("doc_id")
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(order).sortWithinPartitions(order, "text")
    packed = ordered.mapInArrow(pack, "shard int, doc_ids array<long>, lengths array<long>, data binary")
    packed.withColumn("part", F.spark_partition_id()).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per document, in the files' order: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 (of its ids as 32-bit integers)."""
    ship_package(spark)
    shards = spark.read.parquet(path)
    sizes = shards.select("part", "shard", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    # Running sums within each part, then over the parts, of which there are as many as tasks wrote.
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("part").alias("p"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("shard_start", F.coalesce(F.sum("n").over(within), F.lit(0))).join(parts, F.col("part") == F.col("p"))
    starts = sizes.select(F.col("part").alias("p"), F.col("shard").alias("s"), (F.col("part_start") + F.col("shard_start")).alias("first"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, shard, ids, lengths, data in zip(*(batch.column(c) for c in ("part", "shard", "doc_ids", "lengths", "data")), strict=True):
                tokens = Wavelet(data.as_buffer()).tokens()
                n = lengths.values.to_numpy()
                ends = np.cumsum(n)
                sums = [zlib.crc32(tokens[b - k : b].data) for b, k in zip(ends.tolist(), n.tolist(), strict=True)]
                columns = [pa.array(np.full(len(n), x.as_py(), np.int32)) for x in (part, shard)]
                yield pa.RecordBatch.from_arrays([*columns, ids.values, pa.array(ends - n), lengths.values, pa.array(sums, pa.int64())], ["part", "shard", "doc_id", "at", "n_tokens", "ids_crc32"])

    read = shards.mapInArrow(unpack, "part int, shard int, doc_id long, at long, n_tokens long, ids_crc32 long")
    read = read.join(starts, (F.col("part") == F.col("p")) & (F.col("shard") == F.col("s")))
    return read.select("doc_id", (F.col("first") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def tokenizer_path() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Writes the documents as token shards and describes each document as the files have it."""
    path = scratch_path(docs.sparkSession, "tokens")
    write_tokens(docs, path, tokenizer or tokenizer_path())
    return read_tokens(docs.sparkSession, path)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts, places and checksums of all documents, read back from their shards."""
    return encoded_documents(table(spark, folder, "documents"))
