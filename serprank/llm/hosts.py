"""Quality rules with a verdict on hosts.

A document's own counts decide some rules at once. Others are judged per host: a
host most of whose documents fail is left out as a whole. The failure rate of a
host with few documents says little, so it is drawn towards the rates of all
hosts, by a beta prior whose two parameters are fitted to these rates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serprank.llm import texts
from serprank.llm.tables import append, stored, table

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
LINE_BYTES = ~texts.byte_class([(0x0A, 0x0A)])
# The first byte of a character, of words only: bytes 128 to 191 continue one.
WORD_CHARACTERS = texts.WORD_BYTES & ~texts.byte_class([(0x80, 0xBF)])
REPEAT_WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
MOST_FAILING = 0.5


def _repeated_words(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per document, the words inside a window of five words that the document has twice or more."""
    grams, first, own = texts.windows(hashes, bounds, REPEAT_WINDOW)
    n = np.diff(bounds)
    if not len(grams):
        return np.zeros(len(n), np.int64)
    key = texts.mix(grams + texts.owners(own).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(key), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    # +1 where a repeated window starts, -1 behind its end; a word is covered where the sum is positive.
    edge = np.zeros(len(hashes) + 1, np.int64)
    edge[first[twice]] += 1
    edge[first[twice] + REPEAT_WINDOW] -= 1
    covered = np.concatenate(([0], np.cumsum(np.cumsum(edge[:-1]) > 0)))
    return covered[bounds[1:]] - covered[bounds[:-1]]


def _repeated_lines(group: texts.Texts, words: np.ndarray) -> np.ndarray:
    """Per document, the lines with a word that equal an earlier line."""
    starts, ends, bounds = group.runs(LINE_BYTES)
    full = np.searchsorted(words, ends) > np.searchsorted(words, starts)
    owner = texts.owners(bounds)[full]
    key = np.stack([owner.astype(np.uint64), group.hashes(starts[full], ends[full])], 1)
    distinct = np.unique(key, axis=0)[:, 0].astype(np.int64) if len(key) else owner
    n = len(group)
    return np.bincount(owner, minlength=n) - np.bincount(distinct, minlength=n)


def _measured(rows: pa.RecordBatch, group: texts.Texts) -> list[pa.Array]:
    starts, ends, bounds = group.runs(texts.WORD_BYTES)
    repeated = _repeated_words(group.hashes(starts, ends), bounds)
    out = [np.diff(bounds), group.counts(WORD_CHARACTERS), group.counts(SYMBOLS), _repeated_lines(group, starts), repeated]
    return [pa.array(x, pa.int64()) for x in out]


def measured(docs: DataFrame) -> DataFrame:
    """Replaces the text by its counts: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, and the verdict of the base rules."""
    out = append(docs, "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long", _measured)
    return out.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))


def rules() -> list:
    """The further rules of a document; a host answers for those that break any of them, or a base rule."""
    return [
        10 * F.col("n_symbols") > F.col("n_words"),  # more than a symbol in ten words
        20 * F.col("n_dup_lines") > F.col("n_words"),  # many lines said again
        (F.col("word_chars") < 3 * F.col("n_words")) | (F.col("word_chars") > 12 * F.col("n_words")),  # words unlike a language's
    ]


def host_rates(docs: DataFrame) -> DataFrame:
    """Per host: documents, failures and the shrunken failure rate. Input: host and failed.

    The prior has the mean and spread of the hosts' own rates (method of
    moments, each host weighing by its documents). If the rates spread no more
    than chance allows, the prior outweighs every host and all get the mean. It
    never counts less than one document.
    """
    hosts = docs.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("failed").cast("long")).alias("k"))
    squares = F.sum(F.col("n").cast("double") * F.col("n"))
    between = F.sum(F.col("k").cast("double") * F.col("k") / F.col("n"))
    n, k, count, squares, between = hosts.agg(F.sum("n"), F.sum("k"), F.count(F.lit(1)), squares, between).first()
    if not n:
        return hosts.withColumn("rate", F.lit(None).cast("double"))
    mean = k / n
    within = mean * (1 - mean)
    # The share of a document's variance that its host explains, between 0 and 1.
    explained = between - n * mean * mean - (count - 1) * within
    possible = within * (n - squares / n - (count - 1))
    shared = min(max(explained / possible if possible > 0 else 0.0, 1e-6), 0.5)
    strength = 1 / shared - 1
    return hosts.withColumn("rate", (F.col("k") + mean * strength) / (F.col("n") + strength))


def judged(docs: DataFrame) -> DataFrame:
    """Adds to each document its counts, its host's rate and ``kept``.

    A document stays unless a base rule fails or its host's shrunken failure
    rate is above one half. The host is the one of a URL in ``source``, else
    ``source`` itself; rows with a null source share a host. Null texts have no words
    and fail. Repeated rows count as often as they occur.
    """
    host = F.coalesce(F.regexp_extract("source", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit(""))
    named = docs.select("doc_id", "text", F.when(host != "", F.lower(host)).otherwise(F.col("source")).alias("host"))
    failed = F.col("base_failed")
    for rule in rules():
        failed = failed | rule
    counted = stored(measured(named).withColumn("failed", failed), "rule-counts")
    hosts = host_rates(counted).select(F.col("host").alias("h"), F.col("rate").alias("host_rate"))
    out = counted.join(hosts, F.col("host").eqNullSafe(F.col("h")), "left").drop("h")
    return out.withColumn("kept", ~F.col("base_failed") & (F.col("host_rate") <= MOST_FAILING))


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, rule verdict and host verdict of every document."""
    return judged(table(spark, folder, "documents")).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate")
