"""Ranked results: order within each query, top-k, group sizes and the submission file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_results(df: DataFrame, query: str = "srch_id", item: str = "prop_id", score: str = "score",
                 name: str = "rank") -> DataFrame:
    """1-based rank per query, best score first, missing scores last, ties to the lower item id."""
    w = Window.partitionBy(query).orderBy(F.col(score).desc_nulls_last(), F.col(item).asc())
    return df.select(query, item, F.row_number().over(w).alias(name))


def write_submission(ranked: DataFrame, path: str, query: str = "srch_id", item: str = "prop_id", rank: str = "rank") -> None:
    """Writes ``query,item`` with a header, ordered by query and then rank.

    Range partitioning on the query key keeps each query in one part file and the
    part files in key order, so reading them in name order gives the ranking.
    """
    ordered = ranked.repartitionByRange(query).sortWithinPartitions(query, rank)
    ordered.select(query, item).write.mode("errorifexists").option("header", True).csv(path)


def query_groups(df: DataFrame, query: str = "srch_id", item: str = "prop_id") -> DataFrame:
    """Distinct items per query: the group-size vector a listwise ranker needs."""
    return df.select(query, item).distinct().groupBy(query).agg(F.count(F.lit(1)).alias("group_size"))
