"""Feature tables and submissions on disk."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from serprank.session import ship_package


def write_features(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Saves a feature table: Parquet by default (optionally partitioned), or gzip-compressed CSV with a header."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.option("header", True).option("compression", "gzip").csv(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")


def read_features(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Loads a feature table written by ``write_features``; CSV needs the schema to keep types."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        reader = spark.read.option("header", True)
        reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
        return reader.csv(path)
    raise ValueError(f"unsupported format {fmt!r}")


def import_zipped_csv(spark: SparkSession, path: str, output: str, schema: T.StructType) -> DataFrame:
    """Turns a folder of zip archives into a typed Parquet table at ``output``, which must not exist yet, and reads it back.

    Every file in an archive is comma-separated text with a header; columns are
    matched by name, and others, such as a column of line numbers, are left out.
    Empty fields, NULL and NaN are missing values. Integers may be written with a decimal
    point (3.0). An archive can't be split, so one task reads it, a block of lines at a time;
    Spark reads archives of up to 2 GB.
    """
    ship_package(spark)
    target = to_arrow_schema(schema)
    # Integers are read as text, which keeps all digits of those with a decimal point.
    types = {f.name: pa.string() if pa.types.is_integer(f.type) else f.type for f in target}
    options = csv.ConvertOptions(column_types=types, include_columns=target.names, null_values=["", "NULL", "NaN", "nan"], strings_can_be_null=True)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                with zipfile.ZipFile(io.BytesIO(content.as_buffer())) as archive:
                    for name in archive.namelist():
                        with archive.open(name) as text:
                            for rows in csv.open_csv(text, convert_options=options):
                                columns = [pc.replace_substring_regex(c, r"\.0*$", "") if pa.types.is_integer(f.type) else c for c, f in zip(rows.columns, target, strict=True)]
                                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, target, strict=True)], schema=target)

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path).select("content")
    archives.mapInArrow(read, schema).write.mode("errorifexists").parquet(output)
    return spark.read.schema(schema).parquet(output)
