"""Feature pipelines: from raw logs to model-ready predictors.

Stage one (``joined_features``) stacks both logs, cleans them, derives calendar,
price and history columns, attaches group row counts and 48 group-relative
columns. Stage two (``final_features``) adds labels, the price rank, competitor
summaries and position encodings fitted on the labelled rows, and selects the 59
predictors. Both are single lazy plans; stage two reads stage one's written
table so it starts from a cut lineage.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from serprank.functions.calendar import date_parts, midstay_date, parse_time
from serprank.functions.cleaning import composite_key, drop_columns, nan_to_null, reduce_precision, relevance_labels, zero_to_null
from serprank.functions.competitors import competitor_counts
from serprank.operators.groups import FeatureBundle, GroupSpec, rank_within
from serprank.operators.ordered import global_row_number
from serprank.operators.ranking import query_groups
from serprank.operators.sets import id_offset, stack_datasets
from serprank.plans.common import labelled
from serprank.session import checkpoint, scratch_path
from serprank.sources import logs

Q, D, P, S = "srch_id", "srch_destination_id", "prop_id", "prop_starrating"

# The 17 group-relative specifications of stage one (transforms std, med, d unless given).
GROUP_SPECS = [
    GroupSpec("prop_starrating_w0", (D,)),
    GroupSpec("prop_starrating_w0", (Q,)),
    GroupSpec("prop_review_score", (D,)),
    GroupSpec("prop_review_score", (D, S)),
    GroupSpec("prop_review_score", (Q,)),
    GroupSpec("prop_location_score1", (D,)),
    GroupSpec("prop_location_score1", (D, S)),
    GroupSpec("prop_location_score1", (Q,)),
    GroupSpec("prop_location_score2", (D,)),
    GroupSpec("prop_location_score2", (D, S)),
    GroupSpec("prop_location_score2", (Q,)),
    GroupSpec("price_hist_logdiff", (Q,)),
    GroupSpec("visitor_hist_adr_usd_logdiff", (Q,), ("d",)),
    GroupSpec("price_usd", (Q,)),
    GroupSpec("price_usd", (Q, S)),
    GroupSpec("srch_query_affinity_score", (Q,), ("std", "d")),
    GroupSpec("srch_res_count", (P,), ("med", "std", "z")),
]

# Destination-level deviations that stage one replaces by their sum with the search-level one.
COMBINED_DEVIATIONS = [
    ("prop_starrating_w0_d_srch_destination_id", "prop_starrating_w0_d_srch_id"),
    ("prop_review_score_d_srch_destination_id", "prop_review_score_d_srch_id"),
    ("prop_review_score_d_srch_destination_id__prop_starrating", "prop_review_score_d_srch_id"),
    ("prop_location_score1_d_srch_destination_id", "prop_location_score1_d_srch_id"),
    ("prop_location_score1_d_srch_destination_id__prop_starrating", "prop_location_score1_d_srch_id"),
    ("prop_location_score2_d_srch_destination_id", "prop_location_score2_d_srch_id"),
    ("prop_location_score2_d_srch_destination_id__prop_starrating", "prop_location_score2_d_srch_id"),
]

# The 59 predictors of stage two, in table order.
PREDICTORS = [
    "site_id", "visitor_hist_starrating", "prop_country_id", "prop_starrating", "prop_review_score", "prop_brand_bool",
    "prop_location_score1", "prop_location_score2", "prop_log_historical_price", "price_usd_rank", "promotion_flag",
    "srch_length_of_stay", "srch_booking_window", "srch_adults_count", "srch_children_count", "srch_query_affinity_score",
    "random_bool", "midstay_week", "midstay_dayofweek", "hist_starrating_diff", "price_hist_logdiff",
    "visitor_hist_adr_usd_logdiff", "prop_count_per_srch_dest", "srch_dest_count_per_prop", "price_usd_std_srch_id",
    "price_usd_med_srch_id", "price_usd_d_srch_id", "price_usd_d_srch_id__prop_starrating", "price_hist_logdiff_d_srch_id",
    "visitor_hist_adr_usd_logdiff_d_srch_id", "comp_known_cnt", "comp_better_worse",
    "prop_starrating_w0_std_srch_destination_id", "prop_starrating_w0_d_srch_destination_id",
    "prop_starrating_w0_std_srch_id", "prop_starrating_w0_d_srch_id", "prop_review_score_std_srch_destination_id",
    "prop_review_score_d_srch_destination_id", "prop_review_score_std_srch_id", "prop_review_score_d_srch_id",
    "prop_location_score1_std_srch_destination_id", "prop_location_score1_d_srch_destination_id",
    "prop_location_score1_std_srch_destination_id__prop_starrating",
    "prop_location_score1_med_srch_destination_id__prop_starrating",
    "prop_location_score1_d_srch_destination_id__prop_starrating", "prop_location_score1_std_srch_id",
    "prop_location_score1_d_srch_id", "prop_location_score2_d_srch_destination_id",
    "prop_location_score2_d_srch_destination_id__prop_starrating", "prop_location_score2_std_srch_id",
    "prop_location_score2_d_srch_id", "srch_query_affinity_score_d_srch_id", "tg_std_position_srch_prop_id",
    "tg_avg_position_srch_prop_id", "log_appearance_count_srch_prop_id", "avg_res_len_srch_prop_id", "tg_avg_position_prop_id",
    "log_appearance_count_prop_id", "avg_res_len_prop_id",
]
CATEGORICAL = ["site_id", "prop_brand_bool", "promotion_flag", "random_bool"]


# ---------------------------------------------------------------- row-level features


def calendar_columns(df: DataFrame) -> DataFrame:
    """Calendar parts of the search time (``booking_*``) and of the mid-stay date (``midstay_*``)."""
    stamp = parse_time("date_time")
    return df.withColumns({**date_parts(F.to_date(stamp), "booking"), **date_parts(midstay_date(stamp), "midstay")})


def history_columns(df: DataFrame) -> DataFrame:
    """Log price and the gaps to the property's and the visitor's price and star history.

    Expects ``zero_to_null`` first, so a 0 price or history is unknown; ``price_usd``
    becomes its natural log, and every later price feature is in log space.
    """
    lp = F.ln(F.col("price_usd"))
    return df.withColumns(
        {
            "price_usd": lp,
            "price_hist_logdiff": lp - F.col("prop_log_historical_price"),
            "visitor_hist_adr_usd_logdiff": lp - F.ln(F.col("visitor_hist_adr_usd")),
            "hist_starrating_diff": F.col("visitor_hist_starrating") - F.col("prop_starrating"),
            "same_country": F.coalesce(F.col("prop_country_id") == F.col("visitor_location_country_id"), F.lit(False)),
        }
    )


def combine_deviations(df: DataFrame, pairs=COMBINED_DEVIATIONS, mode: str = "sum") -> DataFrame:
    """Replaces each destination-level deviation by its sum with (or difference from) the search-level one."""
    sign = 1.0 if mode == "sum" else -1.0
    return df.withColumns({a: F.col(a) + F.lit(sign) * F.col(b) for a, b in pairs})


def build_joined_features(train: DataFrame, test: DataFrame, exact: bool = True) -> DataFrame:
    """Stage one: 116 columns over both logs stacked, keyed by shifted ``srch_id`` and ``prop_id``."""
    stacked = stack_datasets(nan_to_null(train), nan_to_null(test))
    df = zero_to_null(stacked)
    df = drop_columns(df, ["gross_bookings_usd", "orig_destination_distance"])
    df = history_columns(calendar_columns(df)).drop("date_time")
    df = df.withColumn("srch_res_count", F.count(F.lit(1)).over(Window.partitionBy(Q)))
    counts = {"prop_count_per_srch_dest": D, "srch_dest_count_per_prop": P}
    df = FeatureBundle(GROUP_SPECS, Q).apply(df, exact=exact, counts=counts)
    return combine_deviations(df).select(P, D, *[c for c in df.columns if c not in (P, D)])


def joined_features_frame(spark: SparkSession, folder: str) -> DataFrame:
    return build_joined_features(logs.search_log(spark, folder), logs.test_log(spark, folder))


def joined_features(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Builds stage one over both logs, writes it partitioned by ``is_test`` and reads it back."""
    path = output or scratch_path(spark, "joined_features")
    joined_features_frame(spark, folder).write.mode("errorifexists").partitionBy("is_test").parquet(path)
    # Partition values are read back as text; restore the boolean tag.
    return spark.read.parquet(path).withColumn("is_test", F.col("is_test").cast("boolean"))


# ---------------------------------------------------------------- position encodings


def fit_position_encodings(train: DataFrame, query: str = Q, item: str = P, dest: str = D, mode: str = "random_bool") -> DataFrame:
    """Per item and per (item, destination): position mean, sample std and ln(count) over ranked rows
    (``mode`` = 0), and the mean list length over all rows; one lookup table with a ``level`` column."""
    rows = train.withColumn("_len", F.count(F.lit(1)).over(Window.partitionBy(query)))
    ranked = F.col(mode) == 0
    pos = F.when(ranked, F.col("position").cast("double"))
    aggs = [
        F.avg(pos).alias("avg_position"),
        F.stddev_samp(pos).alias("std_position"),
        F.ln(F.nullif(F.count_if(ranked), F.lit(0)).cast("double")).alias("log_appearance_count"),
        F.avg(F.col("_len").cast("double")).alias("avg_res_len"),
    ]
    by_item = rows.groupBy(item).agg(*aggs).select(
        F.lit("prop").alias("level"), item, F.lit(None).cast("long").alias(dest),
        "avg_position", "std_position", "log_appearance_count", "avg_res_len",
    )
    by_pair = rows.groupBy(item, dest).agg(*aggs).select(
        F.lit("prop_dest").alias("level"), item, dest, "avg_position", "std_position", "log_appearance_count", "avg_res_len"
    )
    return by_item.unionByName(by_pair)


def position_lookup(df: DataFrame, encodings: DataFrame, item: str = P, dest: str = D) -> DataFrame:
    """Both encoding levels for each (item, destination) of ``df``; unseen keys get NULL."""
    by_item = encodings.where(F.col("level") == "prop").select(
        item,
        F.col("avg_position").alias("tg_avg_position_prop_id"),
        F.col("std_position").alias("tg_std_position_prop_id"),
        F.col("log_appearance_count").alias("log_appearance_count_prop_id"),
        F.col("avg_res_len").alias("avg_res_len_prop_id"),
    )
    by_pair = encodings.where(F.col("level") == "prop_dest").select(
        item,
        dest,
        F.col("avg_position").alias("tg_avg_position_srch_prop_id"),
        F.col("std_position").alias("tg_std_position_srch_prop_id"),
        F.col("log_appearance_count").alias("log_appearance_count_srch_prop_id"),
        F.col("avg_res_len").alias("avg_res_len_srch_prop_id"),
    )
    return df.select(item, dest).distinct().join(by_item, item, "left").join(by_pair, [item, dest], "left")


def join_lookup(df: DataFrame, lookup: DataFrame, keys: Sequence[str] = (P, D)) -> DataFrame:
    """Adds the columns of a table with one row per key; a NULL in a key is a value like others."""
    renamed = lookup.withColumnsRenamed({k: f"_key_{k}" for k in keys})
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys])
    return df.join(renamed, same, "left").drop(*[f"_key_{k}" for k in keys])


def apply_position_encodings(df: DataFrame, encodings: DataFrame, item: str = P, dest: str = D) -> DataFrame:
    """Adds both encoding levels; unseen keys get NULL. The rows, which may be wide, are joined only once."""
    return join_lookup(df, position_lookup(df, encodings, item, dest), (item, dest))


def mask_unshared_keys(df: DataFrame, other: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """NULLs ``cols`` on rows whose key is absent from ``other``, so fitting rows show the gaps scoring rows will."""
    marker = other.select(*keys).distinct().withColumn("_shared", F.lit(True))
    joined = df.join(marker, keys, "left")
    return joined.withColumns({c: F.when(F.col("_shared"), F.col(c)) for c in cols}).drop("_shared")


def position_encodings(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Fits the position lookup tables on the labelled log (exact repeats once), writes and reads them back."""
    enc = fit_position_encodings(labelled(spark, folder))
    path = output or scratch_path(spark, "position_encodings")
    enc.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


POSITION_ENCODINGS_SQL = """WITH clean AS (SELECT DISTINCT * FROM search_log),
r AS (SELECT *, count(*) OVER (PARTITION BY srch_id) AS len FROM clean),
a AS (SELECT 'prop' AS level, prop_id, NULL::BIGINT AS srch_destination_id,
             avg(CASE WHEN random_bool = 0 THEN position END) AS avg_position,
             stddev_samp(CASE WHEN random_bool = 0 THEN position END) AS std_position,
             ln(nullif(count_if(random_bool = 0), 0)) AS log_appearance_count, avg(len) AS avg_res_len
      FROM r GROUP BY prop_id
      UNION ALL
      SELECT 'prop_dest', prop_id, srch_destination_id,
             avg(CASE WHEN random_bool = 0 THEN position END), stddev_samp(CASE WHEN random_bool = 0 THEN position END),
             ln(nullif(count_if(random_bool = 0), 0)), avg(len)
      FROM r GROUP BY prop_id, srch_destination_id)
SELECT * FROM a"""


def encode_out_of_fold(rows: DataFrame, folds: int = 5, query: str = Q) -> DataFrame:
    """Adds position encodings that draw on no row's own search, nor on searches outside ``split`` = 'train'.

    Training searches get encodings fitted on the other folds of training searches,
    all others get those fitted on all training searches.
    """
    fold = F.when(F.col("split") == "train", F.pmod(F.xxhash64(F.lit("fold"), F.col(query)), F.lit(folds))).otherwise(folds)
    rows = rows.withColumn("_fold", fold)
    train = rows.where("split = 'train'")
    parts = [apply_position_encodings(rows.where(F.col("_fold") == f), fit_position_encodings(train.where(F.col("_fold") != f))) for f in range(folds + 1)]
    return reduce(DataFrame.unionByName, parts).drop("_fold")


def order_categories(rows: DataFrame, cols: Sequence[str] = tuple(CATEGORICAL), target: str = "relevance") -> DataFrame:
    """Replaces each category by its place among all, by the mean target of its training rows.

    A tree that cuts this order separates categories as well as if it tried all
    their subsets. Categories without training rows become NULL.
    """
    for c in cols:
        means = rows.where("split = 'train'").groupBy(c).agg(F.avg(target).alias("_mean"))  # a row per category
        places = means.select(F.col(c).alias("_category"), F.row_number().over(Window.orderBy("_mean", c)).alias("_place"))
        rows = rows.join(places, F.col(c) == F.col("_category"), "left").withColumn(c, F.col("_place")).drop("_category", "_place")
    return rows


# ---------------------------------------------------------------- stage two

_MASKED_PROP = ["tg_avg_position_prop_id", "tg_std_position_prop_id", "log_appearance_count_prop_id"]
_MASKED_PAIR = ["tg_avg_position_srch_prop_id", "tg_std_position_srch_prop_id", "log_appearance_count_srch_prop_id"]


def build_final_features(joined: DataFrame, offset: int) -> tuple[DataFrame, DataFrame]:
    """Stage two from stage one's table: (labelled, unlabelled) frames of keys, labels and 59 predictors."""
    df = joined.withColumn("prop_srch_dest_id", composite_key(P, D))
    df = rank_within(df, [Q], ["price_usd"])
    df = df.withColumns({k: v for k, v in competitor_counts().items() if k in ("comp_known_cnt", "comp_better_worse")})
    train = df.where(~F.col("is_test"))
    test = df.where(F.col("is_test")).withColumn(Q, F.col(Q) - F.lit(offset))
    train = relevance_labels(train)
    enc = fit_position_encodings(train)
    # Mask fitting rows whose property (or pair) never occurs in the scoring set.
    lookup = mask_unshared_keys(position_lookup(train, enc), test, [P], _MASKED_PROP)
    train = join_lookup(train, mask_unshared_keys(lookup, test, [P, D], _MASKED_PAIR))
    test = apply_position_encodings(test, enc)
    keys = [Q, P, "prop_srch_dest_id"]
    train_out = train.select(*keys, "click_bool", "booking_bool", *PREDICTORS)
    test_out = test.select(*keys, *PREDICTORS)
    return train_out, test_out


def final_features_frame(spark: SparkSession, folder: str) -> DataFrame:
    train = logs.search_log(spark, folder)
    # Stage one is cut off by a reliable checkpoint, as the written table does in ``final_features``.
    joined = checkpoint(build_joined_features(train, logs.test_log(spark, folder)))
    lab, unl = build_final_features(joined, id_offset(train))
    return lab.unionByName(unl.withColumns({"click_bool": F.lit(None).cast("int"), "booking_bool": F.lit(None).cast("int")}))


def final_features(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Stage two: writes labelled and unlabelled predictor tables and returns both, tagged ``is_test``."""
    base = output or scratch_path(spark, "final_features")
    joined = joined_features(spark, folder, f"{base}/joined")
    lab, unl = build_final_features(joined, id_offset(logs.search_log(spark, folder)))
    lab.write.mode("errorifexists").parquet(f"{base}/labelled")
    unl.write.mode("errorifexists").parquet(f"{base}/unlabelled")
    a = spark.read.parquet(f"{base}/labelled").withColumn("is_test", F.lit(False))
    b = spark.read.parquet(f"{base}/unlabelled").withColumn("is_test", F.lit(True))
    return a.unionByName(b, allowMissingColumns=True)


# ---------------------------------------------------------------- single-feature queries


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar parts of the search time and the mid-stay date for every labelled row."""
    df = calendar_columns(logs.search_log(spark, folder))
    return df.select(Q, P, *[f"{p}_{part}" for p in ("booking", "midstay") for part in ("week", "month", "dayofyear", "dayofweek")])


CALENDAR_FEATURES_SQL = """WITH t AS (SELECT srch_id, prop_id, date_time::TIMESTAMP AS ts,
       (date_time::TIMESTAMP::DATE + srch_booking_window + (srch_length_of_stay // 2)) AS m FROM search_log)
SELECT srch_id, prop_id, weekofyear(ts)::INT AS booking_week, month(ts)::INT AS booking_month, dayofyear(ts)::INT AS booking_dayofyear,
       (isodow(ts) - 1)::INT AS booking_dayofweek, weekofyear(m)::INT AS midstay_week, month(m)::INT AS midstay_month,
       dayofyear(m)::INT AS midstay_dayofyear, (isodow(m) - 1)::INT AS midstay_dayofweek
FROM t"""


def price_deviation_features(spark: SparkSession, folder: str) -> DataFrame:
    """Log price against its search median and its search-and-star median, with the search's std."""
    stacked = stack_datasets(logs.search_log(spark, folder), logs.test_log(spark, folder))
    df = stacked.withColumn("price_usd", F.ln(F.nullif(F.col("price_usd"), F.lit(0.0))))
    specs = [GroupSpec("price_usd", (Q,), ("med", "std", "d")), GroupSpec("price_usd", (Q, S), ("d",))]
    out = FeatureBundle(specs, Q).apply(df)
    return out.select(
        Q, P, "is_test", "price_usd_med_srch_id", "price_usd_std_srch_id", "price_usd_d_srch_id", "price_usd_d_srch_id__prop_starrating"
    )


PRICE_DEVIATION_FEATURES_SQL = """WITH o AS (SELECT max(srch_id) AS off FROM search_log),
s AS (SELECT srch_id, prop_id, prop_starrating, false AS is_test, ln(nullif(price_usd, 0)) AS lp FROM search_log
      UNION ALL SELECT srch_id + (SELECT off FROM o), prop_id, prop_starrating, true, ln(nullif(price_usd, 0)) FROM test_log)
SELECT srch_id, prop_id, is_test, median(lp) OVER (PARTITION BY srch_id) AS price_usd_med_srch_id,
       stddev_samp(lp) OVER (PARTITION BY srch_id) AS price_usd_std_srch_id,
       lp - median(lp) OVER (PARTITION BY srch_id) AS price_usd_d_srch_id,
       lp - median(lp) OVER (PARTITION BY srch_id, prop_starrating) AS price_usd_d_srch_id__prop_starrating
FROM s"""


def price_rank_within_search(spark: SparkSession, folder: str) -> DataFrame:
    """Rank of each row's price within its search, lowest first; ties share the lowest rank."""
    df = rank_within(logs.search_log(spark, folder), [Q], ["price_usd"])
    return df.select(Q, P, "price_usd", "price_usd_rank")


PRICE_RANK_WITHIN_SEARCH_SQL = """SELECT srch_id, prop_id, price_usd,
       CASE WHEN price_usd IS NOT NULL THEN rank() OVER (PARTITION BY srch_id ORDER BY price_usd ASC NULLS LAST) END::INT AS price_usd_rank
FROM search_log"""


def competitor_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per row: known competitors, cheaper ones, better minus worse, and the sum of rates."""
    df = logs.search_log(spark, folder)
    return df.select(Q, P, *[v.alias(k) for k, v in competitor_counts().items()])


def _comp_sql() -> str:
    known = [f"(comp{i}_rate IS NOT NULL AND comp{i}_inv IS NOT NULL)" for i in range(1, 9)]
    better = [f"({k} AND comp{i}_rate = -1 AND comp{i}_inv <= 0)" for i, k in enumerate(known, 1)]
    worse = [f"({k} AND comp{i}_rate = 1 AND comp{i}_inv >= 0)" for i, k in enumerate(known, 1)]

    def cnt(xs):
        return " + ".join(f"{x}::INT" for x in xs)

    return (
        f"SELECT srch_id, prop_id, ({cnt(known)})::INT AS comp_known_cnt, ({cnt(better)})::INT AS comp_better_cnt, "
        f"({cnt(better)} - ({cnt(worse)}))::INT AS comp_better_worse, "
        f"({' + '.join(f'coalesce(comp{i}_rate, 0)' for i in range(1, 9))})::INT AS comp_rate_sum FROM search_log"
    )


COMPETITOR_SUMMARY_SQL = _comp_sql()


def half_precision_copy(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Writes the labelled log with every double rounded to IEEE half precision, and reads it back."""
    path = output or scratch_path(spark, "half_precision_copy")
    reduce_precision(logs.search_log(spark, folder)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def split_by_query(spark: SparkSession, folder: str, fractions=(0.85, 0.10), seed: int = 124) -> DataFrame:
    """Assigns every labelled search whole to train, valid or test, by a seeded hash order and exact counts."""
    return assign_splits(logs.search_log(spark, folder), fractions, seed)


def assign_splits(df: DataFrame, fractions=(0.85, 0.10), seed: int = 124, query: str = Q,
                  names=("train", "valid", "test")) -> DataFrame:
    """Searches ordered by a seeded 64-bit hash (ties by id) and cut at floor(f * N) searches per part.

    The order is the same on any cluster layout; the global position comes from
    range-partitioned running counts, so no single task sees every search.
    """
    ids = df.select(query).distinct()
    n = ids.count()
    ordered = global_row_number(ids.withColumn("_h", F.xxhash64(F.lit(seed), F.col(query))), ["_h", query], "_pos")
    cuts, total = [], 0
    for f in fractions:
        total += int(f * n)
        cuts.append(total)
    label = F.lit(names[len(fractions)])
    for cut, name in reversed(list(zip(cuts, names))):
        label = F.when(F.col("_pos") <= cut, F.lit(name)).otherwise(label)
    return ordered.select(query, label.alias("split"))


def query_group_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct properties per labelled search: the group vector of a listwise ranker."""
    return query_groups(logs.search_log(spark, folder))


QUERY_GROUP_SIZES_SQL = "SELECT srch_id, count(DISTINCT prop_id) AS group_size FROM search_log GROUP BY srch_id"


def sample_rows(df: DataFrame, n: int, seed: int = 42, keys=(Q, P)) -> DataFrame:
    """A seeded sample of n distinct keys: the n smallest seeded hashes, the same on any layout.

    Keys are drawn first (a top-n over distinct keys, so no task holds more than n
    of them), then their rows are fetched with a broadcast of those at most n keys.
    A key listed with different rows keeps its smallest row over all columns, so
    the sample does not depend on how the table is split.
    """
    key_cols = list(keys)
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in key_cols])
    chosen = df.select(*key_cols).distinct().withColumn("_h", h).orderBy("_h", *key_cols).limit(n).drop("_h")
    rows = df.join(F.broadcast(chosen), key_cols, "left_semi")
    first = Window.partitionBy(*key_cols).orderBy(*[F.col(c).asc_nulls_first() for c in df.columns])
    return rows.withColumn("_r", F.row_number().over(first)).where(F.col("_r") == 1).drop("_r")


def seeded_row_sample(spark: SparkSession, folder: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """1,000 distinct unlabelled (search, property) rows drawn by seeded hash, as used for explanation."""
    return sample_rows(logs.test_log(spark, folder), n, seed)
