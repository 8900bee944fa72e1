"""What was known about a key at an earlier time."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serprank.operators.ordered import running_sums


def sums_before(df: DataFrame, past: DataFrame, keys: Sequence[str], time: str, values: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Adds to each row the sums of ``values`` over the rows of ``past`` with the same keys and a strictly earlier time.

    Rows of the same time don't see each other. Without earlier rows, or with a
    NULL key or time, a sum is 0. The past is first summed per key and moment; running
    sums over range partitions then spread a frequent key over many tasks.
    """
    known = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in [*keys, time]])
    moments = df.where(known).select(*keys, time).withColumns({v: F.lit(0).cast("long") for v in values})
    events = past.where(known).select(*keys, time, *[F.col(v).cast("long").alias(v) for v in values])
    steps = events.unionByName(moments).groupBy(*keys, time).agg(*[F.coalesce(F.sum(v), F.lit(0)).alias(v) for v in values])
    sums = running_sums(steps, keys, [time], values)
    before = sums.select(*keys, time, *[(F.col(f"cum_{v}") - F.col(v)).alias(n) for v, n in zip(values, names, strict=True)])
    return df.join(before, [*keys, time], "left").withColumns({n: F.coalesce(n, F.lit(0)) for n in names})
