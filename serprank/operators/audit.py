"""Data-quality checks that return their violations as tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, query: str = "srch_id", item: str = "prop_id", position: str = "position") -> DataFrame:
    """Keys seen more than once: (search, item), (search, position) and whole rows.

    One row per (check, search, value). For whole rows the value is the item of a
    row that occurs several times and ``rows`` its number of copies (the largest,
    should two different rows of one (search, item) both be copied).
    """
    by_item = (
        df.groupBy(query, item).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
        .select(F.lit("search_property").alias("check"), query, F.col(item).cast("long").alias("value"), "rows")
    )
    by_position = (
        df.groupBy(query, position).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
        .select(F.lit("search_position").alias("check"), query, F.col(position).cast("long").alias("value"), "rows")
    )
    whole = (
        df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
        .groupBy(query, item).agg(F.max("rows").alias("rows"))
        .select(F.lit("whole_row").alias("check"), query, F.col(item).cast("long").alias("value"), "rows")
    )
    return by_item.unionByName(by_position).unionByName(whole)


def varying_within(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Groups in which a column takes more than one value, with its smallest and largest value."""
    return (
        df.groupBy(*keys)
        .agg(F.min(col).alias("min_value"), F.max(col).alias("max_value"))
        .where(F.col("min_value") != F.col("max_value"))
    )


def attribute_consistency(a: DataFrame, b: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Keys present in both tables whose value sets for an attribute differ, or hold several values.

    Distinct (key, attribute, value) triples are formed first, so each set is as
    small as the attribute's vocabulary.
    """

    def value_sets(df: DataFrame, side: str) -> DataFrame:
        long = df.select(key, *[F.col(c).cast("int").alias(c) for c in cols]).unpivot([key], list(cols), "attribute", "value")
        return (
            long.where(F.col("value").isNotNull())
            .distinct()
            .groupBy(key, "attribute")
            .agg(F.array_sort(F.collect_list("value")).alias(side))
        )

    left = value_sets(a, "train_values")
    right = value_sets(b, "test_values")
    both = left.join(right, [key, "attribute"], "inner")
    return both.where(
        (F.col("train_values") != F.col("test_values")) | (F.size("train_values") > 1) | (F.size("test_values") > 1)
    )


def implication_violations(df: DataFrame, key: str = "srch_id", a: str = "booking_bool", b: str = "click_bool") -> DataFrame:
    """Groups where some row has ``a`` = 1 but no row has ``b`` = 1; counts the ``a`` rows."""
    agg = df.groupBy(key).agg(
        F.max(a).alias("_a"),
        F.max(b).alias("_b"),
        F.count_if(F.col(a) == 1).alias("bookings"),
    )
    return agg.where((F.col("_a") == 1) & (F.coalesce(F.col("_b"), F.lit(0)) != 1)).select(key, "bookings")


def mixed_missingness(df: DataFrame, key: str = "prop_id", col: str = "prop_review_score") -> DataFrame:
    """Keys whose column is present on some rows and missing on others."""
    agg = df.groupBy(key).agg(
        F.count(col).alias("present_rows"),
        F.count_if(F.col(col).isNull()).alias("missing_rows"),
    )
    return agg.where((F.col("present_rows") > 0) & (F.col("missing_rows") > 0))


def label_completeness(df: DataFrame, by: Sequence[str] = ("random_bool", "position")) -> DataFrame:
    """Missing labels per cell, and whether click and booking are present on the same number of rows."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("click_bool").isNull()).alias("click_missing"),
        F.count_if(F.col("booking_bool").isNull()).alias("booking_missing"),
        (F.count("click_bool") == F.count("booking_bool")).alias("equal_counts"),
    )


def position_anomalies(df: DataFrame, slot: int = 5, size: int = 5, query: str = "srch_id") -> DataFrame:
    """All rows of searches with a position beyond the list length, or a given slot in a list of a given size."""
    w = Window.partitionBy(query)
    flagged = df.withColumn("list_length", F.count(F.lit(1)).over(w)).withColumns(
        {
            "_beyond": F.max((F.col("position") > F.col("list_length")).cast("int")).over(w),
            "_slot": F.max((F.col("position") == slot).cast("int")).over(w),
        }
    )
    beyond = F.col("_beyond") == 1
    slot_hit = (F.col("list_length") == size) & (F.col("_slot") == 1)
    return flagged.where(beyond | slot_hit).select(
        query,
        "prop_id",
        "position",
        "list_length",
        F.when(beyond, F.lit("beyond_length")).otherwise(F.lit(f"slot{slot}_of_{size}")).alias("reason"),
        "click_bool",
        "booking_bool",
    )
