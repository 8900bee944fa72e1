"""Reading a corpus folder, storing intermediate tables, and adding columns computed from whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serprank.llm import texts
from serprank.session import scratch_path, ship_package


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes a table under the session's shared folder and reads it back: later steps neither recompute it nor lose it with an executor."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def key_filter(keys: DataFrame, column: str) -> np.ndarray:
    """A filter for 64-bit hashes in two megabytes, however many keys there are: bit ``h >> 40`` is set for each key.

    It lets every key pass and stops nearly all else while there are few of them.
    """
    top = keys.select(F.shiftrightunsigned(column, 40).alias("top"))
    words = top.groupBy(F.shiftright("top", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(top & 63 as int)))").alias("bits"))
    out = np.zeros(1 << 18, np.int64)
    found = words.toPandas()  # at most 2 ** 18 rows
    out[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return out.view(np.uint64)


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes get through a key filter."""
    top = hashes.view(np.uint64) >> np.uint64(40)
    return bits[top >> np.uint64(6)] >> (top & np.uint64(63)) & np.uint64(1) > 0


def append(docs: DataFrame, fields: str, compute: Callable[[pa.RecordBatch, texts.Texts], list[pa.Array]],
           text: str = "text", drop_text: bool = True) -> DataFrame:
    """Adds the columns named in ``fields`` (DDL), computed per group of rows from their texts; a null text counts as empty.

    ``compute`` returns one Arrow array per field, each with a value for every row.
    """
    ship_package(docs.sparkSession)
    keep = [c for c in docs.columns if not (drop_text and c == text)]
    schema = ", ".join([f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep] + [fields])
    names = keep + [f.split()[0] for f in _split_fields(fields)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, group in texts.groups(batches, text):
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in keep), *compute(rows, group)], names)

    return docs.mapInArrow(run, schema)


def _split_fields(fields: str) -> list[str]:
    """Splits DDL at its top-level commas."""
    parts, depth = [""], 0
    for ch in fields:
        depth += (ch in "<(") - (ch in ">)")
        if ch == "," and depth == 0:
            parts.append("")
        else:
            parts[-1] += ch
    return [p.strip() for p in parts]
