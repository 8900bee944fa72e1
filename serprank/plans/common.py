"""Shared loading steps of the query jobs, and the matching DuckDB views used as test oracles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from serprank.functions.cleaning import clean_log, nan_to_null
from serprank.sources import logs


def labelled(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled log with NaN as NULL and exact repeats once."""
    return clean_log(logs.search_log(spark, folder))


def labelled_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled log as received (repeats kept), NaN as NULL."""
    return nan_to_null(logs.search_log(spark, folder))


def unlabelled(spark: SparkSession, folder: str) -> DataFrame:
    return clean_log(logs.test_log(spark, folder))


def unlabelled_raw(spark: SparkSession, folder: str) -> DataFrame:
    return nan_to_null(logs.test_log(spark, folder))


def _nan_free_select(schema: T.StructType, table: str, distinct: bool) -> str:
    doubles = [f.name for f in schema.fields if isinstance(f.dataType, T.DoubleType)]
    replaced = ",\n    ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in doubles)
    return f"SELECT {'DISTINCT ' if distinct else ''}* REPLACE (\n    {replaced})\n  FROM {table}"


# DuckDB common table expressions: each log with NaN as NULL, with exact repeats once (clean*) or kept (raw*).
CLEAN_LABELLED_SQL = f"clean AS (\n  {_nan_free_select(logs.LABELLED_SCHEMA, 'search_log', True)})"
RAW_LABELLED_SQL = f"raw AS (\n  {_nan_free_select(logs.LABELLED_SCHEMA, 'search_log', False)})"
CLEAN_UNLABELLED_SQL = f"clean_test AS (\n  {_nan_free_select(logs.UNLABELLED_SCHEMA, 'test_log', True)})"
RAW_UNLABELLED_SQL = f"raw_test AS (\n  {_nan_free_select(logs.UNLABELLED_SCHEMA, 'test_log', False)})"
