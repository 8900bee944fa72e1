"""Text quality by compression: a text resembles the examples whose dictionary compresses it better.

Two zstandard dictionaries hold excerpts of good and of bad labelled texts. Every
text is compressed with both, in pieces short enough for the dictionary to
matter. The difference of the two sizes, normalised by the compressed and by the
plain size, and the compression ratio go through a logistic calibration into a
score from 0 (bad) to 1 (good).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from serprank.llm import texts
from serprank.llm.tables import append, table

LEVEL = 6
PIECE_BYTES = 4096


@dataclass
class CompressionModel:
    """Dictionaries of bad and good examples, and the calibration's coefficients (constant first)."""

    dictionaries: tuple[bytes, bytes]
    weights: list[float]


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, use: Column, per_class: int) -> DataFrame:
    """A fixed pseudorandom sample of labelled documents, at most ``per_class`` of each label: doc_id, text, label, place."""
    picked = None
    for value in (0, 1):
        rows = labels.where(use & (F.col(label) == value)).select(F.col("doc_id").alias("id"), F.lit(value).alias("label"), F.xxhash64("doc_id").alias("place"))
        rows = rows.orderBy("place", "id").limit(per_class)
        picked = rows if picked is None else picked.unionByName(rows)
    # At most 2 * per_class rows of three numbers.
    return docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("id")).drop("id")


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False)


def _measured(docs: DataFrame, dictionaries: tuple[bytes, bytes]) -> DataFrame:
    """Replaces the text by its measures: bad minus good size over the larger, compression ratio, the difference over the plain size."""
    held = docs.sparkSession.sparkContext.broadcast(dictionaries)
    state: list[zstandard.ZstdCompressor] = []

    def measure(rows: pa.RecordBatch, group: texts.Texts) -> list[pa.Array]:
        if not state:
            state.extend(_compressor(d) for d in held.value)
        out = np.zeros((3, len(group)))
        for i in range(len(group)):
            data = group.data[group.offsets[i] : group.offsets[i + 1]]
            bad, good = (sum(len(c.compress(data[k : k + PIECE_BYTES])) for k in range(0, len(data), PIECE_BYTES)) for c in state)
            if len(data):
                out[:, i] = (bad - good) / max(bad, good), min(bad, good) / len(data), (bad - good) / len(data)
        return [pa.array(x) for x in out]

    return append(docs, "gap double, ratio double, gap_per_byte double", measure)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 30) -> list[float]:
    """Logistic regression by Newton's method; the constant comes first."""
    x = np.column_stack([np.ones(len(x)), x])
    b = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        curve = np.maximum(p * (1 - p), 1e-6)
        b += np.linalg.solve((x * curve[:, None]).T @ x + penalty * np.eye(len(b)), x.T @ (y - p) - penalty * b)
    return b.tolist()


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", use: Column | None = None,
          examples: int = 512, excerpt_bytes: int = 512, calibration: int = 4000) -> CompressionModel:
    """Builds both dictionaries and the calibration from a bounded sample of the labelled rows for which ``use`` holds.

    Per class, ``examples`` documents give an excerpt of ``excerpt_bytes`` to its
    dictionary, and up to ``calibration`` others are compressed whole for the
    calibration. Each of these counts for its class's share of all labelled rows.
    Without examples of both classes every text gets the same score, the
    smoothed share of good ones.
    """
    use = F.lit(True) if use is None else use
    counts = {r[0]: r[1] for r in labels.where(use & F.col(label).isin(0, 1)).groupBy(label).count().collect()}
    good, bad = counts.get(1, 0), counts.get(0, 0)
    constant = float(np.log((good + 1) / (bad + 1)))
    if min(good, bad) < 2:
        return CompressionModel((b"", b""), [constant, 0.0, 0.0, 0.0])
    # With few labelled rows, half of them go to the dictionaries.
    shares = {v: min(examples, counts[v] // 2) for v in (0, 1)}
    sample = labelled_sample(docs, labels, label, use, examples + calibration)
    numbered = sample.withColumn("no", F.row_number().over(Window.partitionBy("label").orderBy("place", "doc_id", "text")))
    first = F.when(F.col("label") == 1, shares[1]).otherwise(shares[0])
    middle = F.greatest(F.floor((F.length("text") - excerpt_bytes) / 2), F.lit(0)).cast("int") + 1
    excerpts = numbered.where(F.col("no") <= first).select("label", "no", F.col("text").substr(middle, F.lit(excerpt_bytes)).alias("part"))
    parts: tuple[list[bytes], list[bytes]] = ([], [])
    for row in excerpts.orderBy("label", "no").collect():
        parts[row["label"]].append((row["part"] or "").encode()[:excerpt_bytes])
    dictionaries = (b"\n".join(parts[0]), b"\n".join(parts[1]))
    if min(map(len, dictionaries)) < 8:
        return CompressionModel((b"", b""), [constant, 0.0, 0.0, 0.0])
    rest = _measured(numbered.where(F.col("no") > first).select("text", "label"), dictionaries).toPandas()
    y = rest["label"].to_numpy(float)
    weights = fit_logistic(rest[["gap", "ratio", "gap_per_byte"]].to_numpy(), y)
    # The sample may hold more of the rarer class than the corpus does.
    weights[0] += constant - float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    return CompressionModel(dictionaries, weights)


def scored(docs: DataFrame, model: CompressionModel, drop_text: bool = True) -> DataFrame:
    """Adds ``score``: the estimated probability that a text is good. Empty and null texts get the score of their zero measures."""
    kept = docs if drop_text else docs.withColumn("text_", F.col("text"))
    if model.dictionaries == (b"", b""):
        return kept.drop("text").withColumn("score", F.lit(1 / (1 + np.exp(-model.weights[0])))).withColumnsRenamed({"text_": "text"})
    measured = _measured(kept, model.dictionaries)
    odds = F.lit(model.weights[0])
    for w, c in zip(model.weights[1:], ("gap", "ratio", "gap_per_byte"), strict=True):
        odds = odds + F.lit(w) * F.col(c)
    return measured.withColumn("score", 1 / (1 + F.exp(-odds))).drop("gap", "ratio", "gap_per_byte").withColumnsRenamed({"text_": "text"})


def held_out(folds: int, fold: int) -> Column:
    """Documents kept from training: a checksum of the id picks the fold."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document for quality; a third of the labelled rows is held out from training."""
    docs, test = table(spark, folder, "documents"), held_out(3, 1)
    model = train(docs, table(spark, folder, "labels"), use=~test)
    out = scored(docs.select("doc_id", "text"), model)
    return out.select("doc_id", test.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score 0.5 or more, with all their columns, whatever their names."""
    model = train(docs.select("doc_id", "text"), labels)
    numbered = docs.toDF(*[f"_{i}" for i in range(len(docs.columns))])
    found = scored(numbered.withColumn("text", F.col(f"_{docs.columns.index('text')}")), model).where("score >= 0.5")
    return found.select(*numbered.columns).toDF(*docs.columns)
