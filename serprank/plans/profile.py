"""Column profiles of a log: types, missing values, distinct counts and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from serprank.functions.cleaning import nan_to_null
from serprank.operators.ordered import group_quantiles
from serprank.plans.common import labelled, unlabelled
from serprank.sources import logs

_NUMERIC = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType)


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column, in table order: type, counts, distinct values, moments, quartiles, outliers.

    Exact throughout. Moments come from one scan; distinct values and quartiles
    from one long (column, value) table counted per distinct value, whose order
    statistics are found by range partitions, so no column is ever gathered into
    one task. Quartiles interpolate linearly at (n - 1) * q; outliers lie more
    than 1.5 IQR outside the quartiles.
    """
    fields = df.schema.fields
    numeric = [f.name for f in fields if isinstance(f.dataType, _NUMERIC)]
    other = [f.name for f in fields if f.name not in numeric]
    moments = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(c).alias(f"nn_{i}") for i, c in enumerate(df.columns)],
        *[F.avg(c).alias(f"mean_{c}") for c in numeric],
        *[F.stddev_samp(c).alias(f"std_{c}") for c in numeric],
        *[F.min(c).cast("double").alias(f"min_{c}") for c in numeric],
        *[F.max(c).cast("double").alias(f"max_{c}") for c in numeric],
    )
    rows = []
    for i, f in enumerate(fields):
        c = f.name
        is_num = c in numeric
        rows.append(
            F.struct(
                F.lit(i).alias("ordinal"),
                F.lit(c).alias("column"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col("_rows").alias("rows"),
                F.col(f"nn_{i}").alias("non_null"),
                (F.col(f"mean_{c}") if is_num else F.lit(None).cast("double")).alias("mean"),
                (F.col(f"std_{c}") if is_num else F.lit(None).cast("double")).alias("std"),
                (F.col(f"min_{c}") if is_num else F.lit(None).cast("double")).alias("min"),
                (F.col(f"max_{c}") if is_num else F.lit(None).cast("double")).alias("max"),
            )
        )
    per_column = moments.select(F.explode(F.array(*rows)).alias("r")).select("r.*")

    long = df.select(*[F.col(c).cast("double").alias(c) for c in numeric]).unpivot([], numeric, "column", "value")
    counted = long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("w"))
    quartiles = group_quantiles(counted, ["column"], "value", [0.25, 0.5, 0.75], ["q25", "median", "q75"], weight="w")
    bounds = quartiles.select(
        "column", "q25", "median", "q75",
        (F.col("q25") - 1.5 * (F.col("q75") - F.col("q25"))).alias("_lo"),
        (F.col("q75") + 1.5 * (F.col("q75") - F.col("q25"))).alias("_hi"),
    )
    outside = (F.col("value") < F.col("_lo")) | (F.col("value") > F.col("_hi"))
    tails = counted.join(F.broadcast(bounds.select("column", "_lo", "_hi")), "column", "inner").groupBy("column").agg(
        F.count(F.lit(1)).alias("distinct"),
        F.coalesce(F.sum(F.when(outside, F.col("w"))), F.lit(0)).cast("long").alias("outlier_count"),
    )
    distinct_other = [
        df.select(c).where(F.col(c).isNotNull()).distinct().agg(F.count(F.lit(1)).alias("distinct")).withColumn("column", F.lit(c))
        for c in other
    ]
    distinct = tails
    for d in distinct_other:
        distinct = distinct.unionByName(d.withColumn("outlier_count", F.lit(None).cast("long")))
    out = (
        per_column.join(distinct, "column", "left")
        .join(bounds.select("column", "q25", "median", "q75"), "column", "left")
        .withColumns(
            {
                "missing": F.col("rows") - F.col("non_null"),
                "distinct": F.coalesce(F.col("distinct"), F.lit(0)).cast("long"),
                "outlier_count": F.when(F.col("data_type").isin("string"), F.lit(None).cast("long")).otherwise(
                    F.coalesce(F.col("outlier_count"), F.lit(0))
                ),
            }
        )
        .withColumn("missing_pct", F.try_divide(F.col("missing") * 100.0, F.col("rows")))
    )
    return out.orderBy("ordinal").select(
        "column", "data_type", "rows", "non_null", "missing", "missing_pct", "distinct",
        "mean", "std", "min", "q25", "median", "q75", "max", "outlier_count",
    )


def log_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every column of the labelled log as received (repeats included, NaN as missing)."""
    return profile_columns(nan_to_null(logs.search_log(spark, folder)))


def _profile_sql() -> str:
    schema = logs.LABELLED_SCHEMA
    parts = []
    for i, f in enumerate(schema.fields):
        c = f.name
        v = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if isinstance(f.dataType, T.DoubleType) else c
        if isinstance(f.dataType, T.StringType):
            parts.append(
                f"SELECT {i} AS ordinal, '{c}' AS \"column\", 'string' AS data_type, count(*) AS rows, count({c}) AS non_null, "
                f"count(DISTINCT {c}) AS \"distinct\", NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, "
                f"NULL::DOUBLE AS q25, NULL::DOUBLE AS median, NULL::DOUBLE AS q75, NULL::DOUBLE AS max, NULL::BIGINT AS outlier_count "
                f"FROM search_log"
            )
            continue
        kind = f.dataType.simpleString()
        parts.append(
            f"SELECT {i} AS ordinal, '{c}' AS \"column\", '{kind}' AS data_type, count(*) AS rows, count(v) AS non_null, "
            f"count(DISTINCT v) AS \"distinct\", avg(v) AS mean, stddev_samp(v) AS std, min(v)::DOUBLE AS min, "
            f"quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75, max(v)::DOUBLE AS max, "
            f"(SELECT count(*) FROM (SELECT {v} AS x FROM search_log) WHERE x < q.q25 - 1.5 * (q.q75 - q.q25) OR x > q.q75 + 1.5 * (q.q75 - q.q25)) AS outlier_count "
            f"FROM (SELECT {v}::DOUBLE AS v FROM search_log), "
            f"(SELECT quantile_cont({v}, 0.25) AS q25, quantile_cont({v}, 0.75) AS q75 FROM search_log) q GROUP BY q.q25, q.q75"
        )
    union = "\nUNION ALL\n".join(parts)
    return (
        f"SELECT \"column\", data_type, rows, non_null, rows - non_null AS missing, 100.0 * (rows - non_null) / rows AS missing_pct, "
        f"\"distinct\", mean, std, min, q25, median, q75, max, coalesce(outlier_count, CASE WHEN data_type = 'string' THEN NULL ELSE 0 END) AS outlier_count "
        f"FROM ({union}) ORDER BY ordinal"
    )


# Column profile of the labelled log, one SELECT per column.
LOG_PROFILE_SQL = _profile_sql()


def approx_distinct(df: DataFrame, rsd: float = 0.01, exact_below: int = 150) -> DataFrame:
    """Approximate distinct non-null values per column, exact for small vocabularies.

    Every column is hashed to 64 bits and unpivoted into one (column, hash)
    table, so a single HyperLogLog++ sketch per column group runs in the hash
    aggregate (relative error ``rsd``). Columns estimated at ``exact_below``
    values or fewer are then counted exactly with bounded sets, so small counts
    carry no sketch error.
    """
    cols = df.columns
    hashed = df.select(
        *[F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c))).alias(c) for c in cols]
    ).unpivot([], cols, "column", "h")
    sketch = hashed.where(F.col("h").isNotNull()).groupBy("column").agg(F.approx_count_distinct("h", rsd).alias("n"))
    estimates = {c: 0 for c in cols}
    estimates.update({r["column"]: r["n"] for r in sketch.collect()})
    small = [c for c in cols if estimates[c] <= exact_below]
    exact = {}
    if small:
        row = df.agg(*[F.size(F.collect_set(c)).alias(c) for c in small]).first().asDict()
        exact = {c: int(row[c]) for c in small}
    spark = df.sparkSession
    data = [(c, int(exact.get(c, estimates[c]))) for c in cols]
    return spark.createDataFrame(data, "column string, approx_distinct long")


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct values of every labelled-log column (NaN excluded)."""
    return approx_distinct(nan_to_null(logs.search_log(spark, folder)))


def approx_group_medians(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median log price and location score per destination and per (destination, stars).

    ``percentile_approx`` keeps a mergeable sketch per group, so partial
    aggregates merge without collecting a busy destination into one buffer; its
    rank error is at most 1 / accuracy. Row counts are exact.
    """
    cols = ["srch_destination_id", "prop_starrating", "price_usd", "prop_location_score1"]
    both = labelled(spark, folder).select(*cols).unionByName(unlabelled(spark, folder).select(*cols))
    both = both.withColumn("_lp", F.ln(F.nullif(F.col("price_usd"), F.lit(0.0))))
    def middle(c: str):
        # The mean of the sketch's values just at and just above rank n / 2: for groups the
        # sketch holds whole this is the interpolated median, otherwise within its rank error.
        both_sides = F.percentile_approx(c, [0.5, 0.5 + 1e-9], accuracy)
        return (both_sides[0] + both_sides[1]) / 2

    aggs = [
        F.count(F.lit(1)).alias("rows"),
        middle("_lp").alias("med_log_price"),
        middle("prop_location_score1").alias("med_location1"),
    ]
    by_star = both.groupBy("srch_destination_id", "prop_starrating").agg(*aggs)
    by_dest = both.groupBy("srch_destination_id").agg(*aggs).withColumn("prop_starrating", F.lit(None).cast("int"))
    return by_star.unionByName(by_dest).select("srch_destination_id", "prop_starrating", "rows", "med_log_price", "med_location1")
