"""Outcome rates, distributions and histograms over impression logs.

All are hash aggregates: partial counts per task, one small shuffle of partial
results, final merge. Normalisations run as windows over the already aggregated
(small) table, never over rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serprank.functions.competitors import best_discount, competitor_counts, round_half_even
from serprank.functions.cleaning import below_or_false


def outcome_sums(click: str = "click_bool", booking: str = "booking_bool") -> list[Column]:
    return [
        F.count(F.lit(1)).alias("impressions"),
        F.sum(F.col(click)).cast("long").alias("clicks"),
        F.sum(F.col(booking)).cast("long").alias("bookings"),
    ]


def with_rates(agg: DataFrame) -> DataFrame:
    return agg.withColumns(
        {
            "click_rate": F.try_divide(F.col("clicks").cast("double"), F.col("impressions")),
            "booking_rate": F.try_divide(F.col("bookings").cast("double"), F.col("impressions")),
        }
    )


def rate_by(df: DataFrame, keys: Sequence[str | Column], click: str = "click_bool", booking: str = "booking_bool") -> DataFrame:
    """Impressions, clicks, bookings and click and booking rates per key combination."""
    return with_rates(df.groupBy(*keys).agg(*outcome_sums(click, booking)))


def global_rates(df: DataFrame) -> DataFrame:
    return with_rates(df.agg(*outcome_sums()))


def share_within(count_col: str, partition: Sequence[str]) -> Column:
    """count / total count over the partition of an aggregated table."""
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return F.try_divide(F.col(count_col).cast("double"), F.sum(count_col).over(w))


def position_bias(df: DataFrame, mode: str = "random_bool", position: str = "position") -> DataFrame:
    """Rates per (display mode, position), also divided by the sum of rates of that mode."""
    agg = rate_by(df, [mode, position])
    w = Window.partitionBy(mode)
    return agg.withColumns(
        {
            "click_rate_norm": F.try_divide(F.col("click_rate"), F.nullif(F.sum("click_rate").over(w), F.lit(0.0))),
            "booking_rate_norm": F.try_divide(F.col("booking_rate"), F.nullif(F.sum("booking_rate").over(w), F.lit(0.0))),
        }
    )


def position_given_outcome(df: DataFrame, mode: str = "random_bool", position: str = "position") -> DataFrame:
    """P(position | click) and P(position | booking), within each display mode and over both."""
    agg = df.groupBy(mode, position).agg(
        F.count_if(F.col("click_bool") == 1).alias("click"),
        F.count_if(F.col("booking_bool") == 1).alias("booking"),
    )
    long = agg.unpivot([mode, position], ["click", "booking"], "outcome", "rows").where(F.col("rows") > 0)
    return long.select(
        "outcome",
        mode,
        position,
        F.col("rows").cast("long").alias("rows"),
        share_within("rows", ["outcome", mode]).alias("share"),
        share_within("rows", ["outcome"]).alias("share_all"),
    )


def histogram(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Discrete histogram: rows per value (and group), with the share within each group."""
    agg = df.groupBy(*by, col).agg(F.count(F.lit(1)).alias("rows"))
    return agg.withColumn("share", share_within("rows", list(by)))


def width_histogram(df: DataFrame, values: dict[str, tuple[Column, str]], hit: str = "booking_bool") -> DataFrame:
    """Rows and rate of ``hit`` per bin of several values at once, given as {attribute: (value, width)}; missing values are left out.

    Bin k holds k * width <= value < (k + 1) * width. A value counts as the decimal
    number it is written as, so 0.3 opens bin 3 of width 0.1.
    """
    bins = []
    for name, (value, width) in values.items():
        # Dividing decimals would round; the width's inverse is a short decimal too.
        scaled = value.cast("decimal(30,18)") * F.lit(1 / Decimal(width))
        bins.append(F.struct(F.lit(name).alias("attribute"), F.floor(scaled).cast("int").alias("bin"), F.lit(Decimal(width)).cast("decimal(10,4)").alias("width")))
    rows = df.select(F.col(hit), F.inline(F.array(*bins))).where("bin is not null")
    counted = rows.groupBy("attribute", "bin", "width").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(hit) == 1).alias("bookings"))
    return counted.select("attribute", "bin", (F.col("bin") * F.col("width")).cast("double").alias("bin_start"), "rows", "bookings",
                          (F.col("bookings") / F.col("rows")).alias("booking_rate"))


def competitor_rates(df: DataFrame, min_count: int | None = None) -> DataFrame:
    """Rates by number of known and of cheaper-and-available competitors; optionally cells above min_count."""
    counts = competitor_counts()
    agg = rate_by(df, [counts["comp_known_cnt"].alias("comp_known_cnt"), counts["comp_better_cnt"].alias("comp_better_cnt")])
    if min_count is not None:
        agg = agg.where(F.col("impressions") > min_count)
    return agg


def discount_bucket(divisor: float = 50.0, digits: int = 1) -> Column:
    return round_half_even(best_discount() / F.lit(divisor), digits)


def missing_flags() -> dict[str, Column]:
    return {
        "review_missing": F.col("prop_review_score").isNull(),
        "loc2_missing": F.col("prop_location_score2").isNull(),
        "affinity_missing": F.col("srch_query_affinity_score").isNull(),
        "score_is_zero": below_or_false("prop_review_score", 0.1),
    }


def search_outcomes(df: DataFrame, query: str = "srch_id", mode: str = "random_bool") -> DataFrame:
    """One row per search: display mode (its maximum), whether any row was booked or clicked, and clicks."""
    return df.groupBy(query).agg(
        F.max(mode).alias(mode),
        F.max("booking_bool").alias("any_booking"),
        F.max("click_bool").alias("any_click"),
        F.sum("click_bool").cast("long").alias("clicks"),
    )


def search_funnel(df: DataFrame, query: str = "srch_id", mode: str = "random_bool") -> DataFrame:
    """Share of searches booked, clicked without booking, or with no click, per display mode."""
    per = search_outcomes(df, query, mode)
    outcome = (
        F.when(F.col("any_booking") == 1, F.lit("booked")).when(F.col("any_click") == 1, F.lit("clicked")).otherwise(F.lit("none"))
    )
    agg = per.groupBy(mode, outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("searches"))
    return agg.withColumn("share", share_within("searches", [mode]))


def search_share(df: DataFrame, flag: str = "random_bool", query: str = "srch_id") -> DataFrame:
    """Distinct searches per flag value and their share of all distinct searches.

    Distinct (flag, search) pairs are formed first, so the count per flag value is a
    plain count over a pre-aggregated table.
    """
    pairs = df.select(flag, query).distinct()
    # Mark one pair per search so the distinct search total comes out of the same aggregate.
    first = F.row_number().over(Window.partitionBy(query).orderBy(F.col(flag).asc_nulls_first())) == 1
    per_flag = pairs.withColumn("_is_first", first).groupBy(flag).agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_if("_is_first").alias("_first"),
    )
    total = F.sum("_first").over(Window.partitionBy())
    return per_flag.select(flag, "searches", (F.col("searches") / total).alias("share"))


def list_sizes(df: DataFrame, query: str = "srch_id", item: str = "prop_id", mode: str = "random_bool") -> DataFrame:
    """Per search: number of distinct items and the display mode, the largest where it varies."""
    items = df.groupBy(query, item).agg(F.max(mode).alias(mode))
    return items.groupBy(query).agg(F.count(item).alias("list_size"), F.max(mode).alias(mode))


def list_size_distribution(df: DataFrame, query: str = "srch_id", item: str = "prop_id", mode: str = "random_bool") -> DataFrame:
    """Searches per display mode and number of distinct items. Repeated rows change nothing."""
    return list_sizes(df, query, item, mode).groupBy(mode, "list_size").agg(F.count(F.lit(1)).alias("searches"))


def clicks_per_booked_search(df: DataFrame, query: str = "srch_id") -> DataFrame:
    per = search_outcomes(df, query)
    return per.where(F.col("any_booking") == 1).groupBy("clicks").agg(F.count(F.lit(1)).alias("searches"))


def rates_by_list_length(df: DataFrame, query: str = "srch_id", mode: str = "random_bool", position: str = "position") -> DataFrame:
    """Impressions and rates per (mode, list length, position); the list length is the search's row count."""
    lengths = df.withColumn("list_length", F.count(F.lit(1)).over(Window.partitionBy(query)))
    return rate_by(lengths, [mode, "list_length", position]).drop("clicks", "bookings")


def item_exposure(df: DataFrame, query: str = "srch_id", item: str = "prop_id", top: int = 5) -> DataFrame:
    """Per item: share of showings at position <= top, ln(showings), mean length of its lists."""
    lengths = df.withColumn("_len", F.count(F.lit(1)).over(Window.partitionBy(query)))
    return lengths.groupBy(item).agg(
        F.avg((F.col("position") <= top).cast("double")).alias(f"top{top}_share"),
        F.ln(F.count(F.lit(1)).cast("double")).alias("log_appearance_count"),
        F.avg(F.col("_len").cast("double")).alias("avg_res_len"),
    )
