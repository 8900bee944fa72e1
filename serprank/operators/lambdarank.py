"""LambdaRank gradients inside each query (Burges, 2010).

For a pair with label i above label j, at least one of them ranked within the
truncation depth T: rho = 1 / (1 + exp(s_i - s_j)) and
delta = |gain_i - gain_j| * |1/log2(1 + rank_i) - 1/log2(1 + rank_j)| / idealDCG@T.
i gains rho * delta, j loses it, and both weights grow by rho * (1 - rho) * delta.

Only pairs touching the top T are formed: each query's top T rows travel as one
array row joined to the query's rows, so the work is at most T pairs per row
and a long list never turns into all of its pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_GAINS = (0.0, 1.0, 5.0)


def label_gain(label: str, gains: Sequence[float]) -> F.Column:
    expr = F.lit(float(gains[-1]))
    for lvl in range(len(gains) - 2, -1, -1):
        expr = F.when(F.col(label) == lvl, F.lit(float(gains[lvl]))).otherwise(expr)
    return expr


def ideal_dcg(counts: DataFrame, query: str, levels: int, gains: Sequence[float], truncation: int) -> DataFrame:
    """Ideal DCG@T from the number of rows per label in each query (no sort needed)."""
    # Rows of the best label fill ranks 1..c_top, the next label the following ranks, and so on.
    expr = F.lit(0.0)
    start = F.lit(1)
    for lvl in range(levels - 1, 0, -1):
        c = F.col(f"_c{lvl}")
        end = F.least(start + c - 1, F.lit(truncation))
        part = F.when(
            (c > 0) & (start <= truncation),
            F.aggregate(F.sequence(start, end), F.lit(0.0), lambda acc, r: acc + F.lit(1.0) / F.log2(r + 1)),
        ).otherwise(F.lit(0.0))
        expr = expr + F.lit(float(gains[lvl])) * part
        start = start + c
    return counts.select(query, expr.alias("_idcg"))


def lambda_gradients(
    df: DataFrame,
    query: str = "srch_id",
    item: str = "prop_id",
    label: str = "label",
    score: str = "score",
    gains: Sequence[float] = DEFAULT_GAINS,
    truncation: int = 11,
) -> DataFrame:
    """Per-row LambdaRank ``gradient`` and ``weight`` under the current scores.

    Ranks are by score, best first, ties to the lower item id. Gradients sum to
    zero within each query. Rows without any valid pair get zeros.
    """
    levels = len(gains)
    ranked = df.select(query, item, F.col(label).cast("int").alias("_l"), F.col(score).cast("double").alias("_s"))
    ranked = ranked.withColumns(
        {
            "_rank": F.row_number().over(Window.partitionBy(query).orderBy(F.col("_s").desc(), F.col(item).asc())),
            "_g": label_gain("_l", gains),
        }
    )
    counts = ranked.groupBy(query).agg(*[F.count_if(F.col("_l") == lvl).alias(f"_c{lvl}") for lvl in range(levels)])
    idcg = ideal_dcg(counts, query, levels, gains, truncation)
    top = ranked.where(F.col("_rank") <= truncation).groupBy(query).agg(
        F.collect_list(F.struct(F.col(item).alias("i"), "_l", "_s", "_rank", "_g")).alias("_top")
    )
    # One row per query (its top T rows and ideal DCG) meets every row of the query.
    per_query = top.join(idcg, query, "inner")
    rows = ranked.join(per_query, query, "inner")
    pairs = rows.select(query, item, "_l", "_s", "_rank", "_g", "_idcg", F.explode("_top").alias("t"))
    # Each unordered pair once: the top row t with a row outside the top, or the better ranked of two top rows.
    pairs = pairs.where(
        (F.col("t._l") != F.col("_l")) & ((F.col("_rank") > truncation) | (F.col("t._rank") < F.col("_rank")))
    )
    t_high = F.col("t._l") > F.col("_l")
    s_hi = F.when(t_high, F.col("t._s")).otherwise(F.col("_s"))
    s_lo = F.when(t_high, F.col("_s")).otherwise(F.col("t._s"))
    rho = F.lit(1.0) / (F.lit(1.0) + F.exp(s_hi - s_lo))
    delta = (
        F.abs(F.col("t._g") - F.col("_g"))
        * F.abs(F.lit(1.0) / F.log2(F.col("t._rank") + 1) - F.lit(1.0) / F.log2(F.col("_rank") + 1))
        / F.col("_idcg")
    )
    pairs = pairs.withColumns({"_rho": rho, "_delta": delta, "_t_high": t_high})
    lam = F.col("_rho") * F.col("_delta")
    w = F.col("_rho") * (F.lit(1.0) - F.col("_rho")) * F.col("_delta")
    contributions = pairs.select(
        F.explode(
            F.array(
                F.struct(F.col(query).alias("q"), F.col(item).alias("i"), F.when(F.col("_t_high"), -lam).otherwise(lam).alias("g"), w.alias("w")),
                F.struct(F.col(query).alias("q"), F.col("t.i").alias("i"), F.when(F.col("_t_high"), lam).otherwise(-lam).alias("g"), w.alias("w")),
            )
        ).alias("c")
    ).select("c.*")
    sums = contributions.groupBy("q", "i").agg(F.sum("g").alias("gradient"), F.sum("w").alias("weight"))
    sums = sums.withColumnsRenamed({"q": query, "i": item})
    out = df.select(query, item).join(sums, [query, item], "left")
    return out.select(query, item, F.coalesce("gradient", F.lit(0.0)).alias("gradient"), F.coalesce("weight", F.lit(0.0)).alias("weight"))
