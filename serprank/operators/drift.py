"""How far the columns of two tables differ in distribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serprank.operators.ordered import running_sums
from serprank.session import saved


def distribution_distances(a: DataFrame, b: DataFrame, numbers: Sequence[str], codes: Sequence[str]) -> DataFrame:
    """Per column: measure, the share of missing values in either table (``a_missing``, ``b_missing``), and the distance of the values present.

    Codes have no order; their distance is the total variation: half the sum of the
    differences between a value's shares. Numbers have the Kolmogorov-Smirnov distance: the
    largest difference between the shares of values up to any v. The distance is NULL
    if either table has no value.

    Both tables are read once. Each column is counted by value before anything is
    ordered, and the counts are ordered by range partitions, so no column is gathered in a task.
    """
    spark = a.sparkSession

    def cells(df: DataFrame, own: str) -> DataFrame:
        none = F.lit(None)
        columns = [F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("number"), none.cast("long").alias("code")) for c in numbers]
        columns += [F.struct(F.lit(c).alias("column"), none.cast("double").alias("number"), F.col(c).cast("long").alias("code")) for c in codes]
        counted = df.select(F.inline(F.array(*columns))).groupBy("column", "number", "code").agg(F.count(F.lit(1)).alias("rows"))
        return counted.select("column", "number", "code", *[(F.col("rows") if side == own else F.lit(0).cast("long")).alias(side) for side in ("a", "b")])

    counts = cells(a, "a").union(cells(b, "b")).groupBy("column", "number", "code").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    counts = saved(counts, "value-counts")
    present = F.col("number").isNotNull() | F.col("code").isNotNull()
    # One row per column from here on.
    totals = counts.groupBy("column").agg(
        *[F.sum(side).alias(f"{side}_rows") for side in ("a", "b")], *[F.sum(F.when(present, F.col(side))).alias(f"{side}_present") for side in ("a", "b")])
    ordered = running_sums(counts.where("number is not null").select("column", "number", "a", "b"), ["column"], ["number"], ["a", "b"])

    def gap(x: str, y: str):
        return F.abs(F.try_divide(F.col(x), "a_present") - F.try_divide(F.col(y), "b_present"))

    largest = ordered.join(F.broadcast(totals), "column").groupBy("column").agg(F.max(gap("cum_a", "cum_b")).alias("distance"))
    halves = counts.where("code is not null").join(F.broadcast(totals), "column").groupBy("column").agg((F.sum(gap("a", "b")) / 2).alias("distance"))
    measures = [(c, "kolmogorov_smirnov") for c in numbers] + [(c, "total_variation") for c in codes]
    out = spark.createDataFrame(measures, "column string, measure string").join(totals, "column", "left").join(largest.union(halves), "column", "left")
    missing = [(1 - F.try_divide(F.coalesce(f"{s}_present", F.lit(0)), F.col(f"{s}_rows"))).alias(f"{s}_missing") for s in ("a", "b")]
    return out.select("column", "measure", *missing, "distance")
