"""How many nights are booked on each day of the year, and how many of them meet a given stay.

A stay is a handful of ranges of days (one for each calendar year it touches), so
no night becomes a row of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAYS = 366


def stay_days(arrival: Column, nights: Column) -> Column:
    """The nights' days of year as ranges {first, last}, one per calendar year; none for fewer than one night."""
    last = F.date_add(arrival, nights - 1)

    def in_year(year: Column) -> Column:
        first_day = F.when(year == F.year(arrival), F.dayofyear(arrival)).otherwise(1)
        last_day = F.when(year == F.year(last), F.dayofyear(last)).otherwise(F.dayofyear(F.make_date(year, F.lit(12), F.lit(31))))
        return F.struct(first_day.alias("first"), last_day.alias("last"))

    return F.when(arrival.isNotNull() & (nights >= 1), F.transform(F.sequence(F.year(arrival), F.year(last)), in_year)).otherwise(F.array())


def booked_nights(bookings: DataFrame, key: str, days: str) -> DataFrame:
    """Per key ``nights_until``: entry d is the number of booked nights on days of year up to d.

    A booking adds a mark where a range starts and one behind its end; a key has at
    most one sum of marks for each day, however many bookings it has.
    """
    ranges = bookings.where(F.col(key).isNotNull()).select(key, F.inline(days))
    marks = ranges.select(key, F.inline(F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("change")), F.struct((F.col("last") + 1).alias("day"), F.lit(-1).alias("change")))))
    changes = marks.groupBy(key, "day").agg(F.sum("change").alias("change"))
    by_day = changes.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("day", "change"))).alias("changes"))
    until = F.expr(f"""aggregate(sequence(1, {DAYS}), named_struct('booked', 0L, 'until', array(0L)),
        (s, day) -> named_struct('booked', s.booked + coalesce(changes[day], 0L),
                                 'until', concat(s.until, array(element_at(s.until, -1) + s.booked + coalesce(changes[day], 0L)))),
        s -> s.until)""")
    return by_day.select(key, until.alias("nights_until"))


def nights_met(days: Column, nights_until: Column) -> Column:
    """Booked nights on the days of a stay."""
    met = F.aggregate(days, F.lit(0).cast("long"), lambda total, r: total + F.get(nights_until, r["last"]) - F.get(nights_until, r["first"] - 1))
    return F.coalesce(met, F.lit(0))


def shared_nights(days: Column, others: Column) -> Column:
    """The same for a few single bookings, given as an array of their ranges."""

    def overlap(total: Column, pair: Column) -> Column:
        return total + F.greatest(F.lit(0), F.least(pair["a"]["last"], pair["b"]["last"]) - F.greatest(pair["a"]["first"], pair["b"]["first"]) + 1)

    pairs = F.flatten(F.transform(days, lambda a: F.transform(F.flatten(others), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    return F.coalesce(F.aggregate(pairs, F.lit(0).cast("long"), overlap), F.lit(0))
