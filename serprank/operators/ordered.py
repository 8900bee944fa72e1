"""Order statistics without gathering a group into one task.

A window ``partitionBy(group).orderBy(x)`` sends a whole group to one task: fine
for a search of a few dozen rows, fatal for a destination holding a tenth of
the log or for a global ranking. These operators instead range-partition the
rows on (group, order), so a large group spreads over many tasks, compute
running sums inside each partition, and add the totals of the earlier
partitions of the same group. The partitioned table is checkpointed once so
every later step sees the same partition layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serprank.session import checkpoint

_PID = "_pid"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def running_sums(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], values: Sequence[str],
                 partitions: int | None = None) -> DataFrame:
    """Adds ``cum_<v>``: the inclusive running sum of each value column per group of ``keys`` in ``order``.

    Rows should be unique in (keys, order); ties get running sums in an arbitrary
    but fixed order. Works the same for a group of ten rows or of a billion. Rows
    with a NULL key are left out.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order_cols = _cols(order)
    key_cols = [F.col(k) for k in keys]
    for k in key_cols:
        df = df.where(k.isNotNull())
    ranged = df.repartitionByRange(n, *key_cols, *order_cols).withColumn(_PID, F.spark_partition_id())
    ranged = checkpoint(ranged)
    local_w = Window.partitionBy(_PID, *keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumns({f"_loc_{v}": F.sum(v).over(local_w) for v in values})
    # Only the first and last group of a partition can go on in another one, so only these need the totals of earlier partitions.
    parts = ranged
    if keys:
        ends = ranged.groupBy(_PID).agg(F.min(F.struct(*keys)).alias("_first"), F.max(F.struct(*keys)).alias("_last"))
        ends = ends.select(F.explode(F.array("_first", "_last")).alias("_end")).select("_end.*").distinct()
        parts = ranged.join(F.broadcast(ends), list(keys), "left_semi")
    totals = parts.groupBy(_PID, *keys).agg(*[F.sum(v).alias(f"_tot_{v}") for v in values])
    before = Window.partitionBy(*keys).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_PID, *keys, *[F.sum(f"_tot_{v}").over(before).alias(f"_off_{v}") for v in values])
    joined = local.join(F.broadcast(offsets), [_PID, *keys], "left")
    out = joined.withColumns({f"cum_{v}": F.col(f"_loc_{v}") + F.coalesce(F.col(f"_off_{v}"), F.lit(0)) for v in values})
    return out.drop(_PID, *[f"_loc_{v}" for v in values], *[f"_off_{v}" for v in values])


def global_row_number(df: DataFrame, order: Sequence[str | Column], name: str = "row_number", keys: Sequence[str] = ()) -> DataFrame:
    """1-based row number in ``order`` (within each group of ``keys``), computed by range partitions."""
    counted = running_sums(df.withColumn("_one", F.lit(1).cast("long")), keys, order, ["_one"])
    return counted.withColumnRenamed("cum__one", name).drop("_one")


def group_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                    names: Sequence[str] | None = None, weight: str | None = None) -> DataFrame:
    """Exact quantiles of ``value`` per group, interpolated linearly at position (n - 1) * q.

    NULLs are skipped. Values are first counted per distinct (group, value), so
    repeated values cost one row; the counted table is ordered by range
    partitions (see ``running_sums``), and each quantile is read off the two
    order statistics around its position. Returns one row per group with
    ``n`` and one column per probability. With ``weight`` the input is already
    counted: one row per distinct (group, value) holding its multiplicity.
    """
    names = list(names) if names is not None else [f"q{int(round(p * 100)):02d}" for p in probs]
    if not keys:
        df = df.withColumn("_all", F.lit(0))
        return group_quantiles(df, ["_all"], value, probs, names, weight).drop("_all")
    if weight is None:
        counted = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_w"))
    else:
        counted = df.where(F.col(value).isNotNull()).select(*keys, value, F.col(weight).cast("long").alias("_w"))
    cum = running_sums(counted, keys, [value], ["_w"])
    cum = cum.withColumn("_start", F.col("cum__w") - F.col("_w"))  # 0-based rank of the first copy
    sizes = cum.groupBy(*keys).agg(F.sum("_w").alias("n"))
    # Two order statistics per probability: floor and floor + 1 of (n - 1) * q.
    targets = sizes.select(
        *keys,
        "n",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("_q"), F.lit(float(p)).alias("_p"), F.lit(j).alias("_side"))
                    for i, p in enumerate(probs)
                    for j in (0, 1)
                ]
            )
        ).alias("_t"),
    ).select(*keys, "n", "_t.*")
    pos = (F.col("n") - 1) * F.col("_p")
    targets = targets.withColumns({"_frac": pos - F.floor(pos), "_rank": F.least(F.floor(pos) + F.col("_side"), F.col("n") - 1)})
    # Rename the probe side's keys so the self-derived join cannot confuse the two sides.
    probe = targets.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "n", "_q", "_side", "_frac", "_rank")
    side = cum.select(*keys, F.col(value).alias("_v"), "_start", "cum__w")
    cond = [probe[f"_k_{k}"].eqNullSafe(side[k]) for k in keys] + [
        side["_start"] <= probe["_rank"],
        probe["_rank"] < side["cum__w"],
    ]
    hit = probe.join(side, cond, "inner").select(
        *[F.col(f"_k_{k}").alias(k) for k in keys], "n", "_q", "_side", "_frac", "_v"
    )
    per_q = hit.groupBy(*keys, "n", "_q").agg(
        F.max(F.when(F.col("_side") == 0, F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("_side") == 1, F.col("_v"))).alias("_hi"),
        F.first("_frac").alias("_frac"),
    )
    per_q = per_q.withColumn("_val", F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo")))
    exact = F.when(F.col("_frac") == 0, F.col("_lo")).otherwise(F.col("_val"))
    wide = per_q.groupBy(*keys, "n").agg(*[F.max(F.when(F.col("_q") == i, exact)).alias(nm) for i, nm in enumerate(names)])
    return wide
