"""Fixed schemas and readers for impression logs and their companion tables.

Schemas are declared up front instead of inferred, so every job sees the same
types whatever the file format, and Parquet scans can prune columns and push
filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from serprank.functions.calendar import parse_time
from serprank.functions.cleaning import nan_to_null

N_COMPETITORS = 8

# Columns of the labelled log in file order: search context, property, row and outcome columns.
_HEAD = [
    ("srch_id", T.LongType()),
    ("date_time", T.StringType()),
    ("site_id", T.IntegerType()),
    ("visitor_location_country_id", T.IntegerType()),
    ("visitor_hist_starrating", T.DoubleType()),
    ("visitor_hist_adr_usd", T.DoubleType()),
    ("prop_country_id", T.IntegerType()),
    ("prop_id", T.LongType()),
    ("prop_starrating", T.IntegerType()),
    ("prop_review_score", T.DoubleType()),
    ("prop_brand_bool", T.IntegerType()),
    ("prop_location_score1", T.DoubleType()),
    ("prop_location_score2", T.DoubleType()),
    ("prop_log_historical_price", T.DoubleType()),
    ("position", T.IntegerType()),
    ("price_usd", T.DoubleType()),
    ("promotion_flag", T.IntegerType()),
    ("srch_destination_id", T.LongType()),
    ("srch_length_of_stay", T.IntegerType()),
    ("srch_booking_window", T.IntegerType()),
    ("srch_adults_count", T.IntegerType()),
    ("srch_children_count", T.IntegerType()),
    ("srch_room_count", T.IntegerType()),
    ("srch_saturday_night_bool", T.IntegerType()),
    ("srch_query_affinity_score", T.DoubleType()),
    ("orig_destination_distance", T.DoubleType()),
    ("random_bool", T.IntegerType()),
]
_COMPETITORS = [
    field
    for i in range(1, N_COMPETITORS + 1)
    for field in (
        (f"comp{i}_rate", T.IntegerType()),
        (f"comp{i}_inv", T.IntegerType()),
        (f"comp{i}_rate_percent_diff", T.DoubleType()),
    )
]
_OUTCOMES = [
    ("click_bool", T.IntegerType()),
    ("gross_bookings_usd", T.DoubleType()),
    ("booking_bool", T.IntegerType()),
]
OUTCOME_COLUMNS = ["position", "click_bool", "gross_bookings_usd", "booking_bool"]

LABELLED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in _HEAD + _COMPETITORS + _OUTCOMES])
UNLABELLED_SCHEMA = T.StructType([f for f in LABELLED_SCHEMA.fields if f.name not in OUTCOME_COLUMNS])

MODEL_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("srch_id", T.LongType()),
        T.StructField("prop_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("prob_none", T.DoubleType()),
        T.StructField("prob_click", T.DoubleType()),
        T.StructField("prob_book", T.DoubleType()),
    ]
)

TREE_NODES_SCHEMA = T.StructType(
    [
        T.StructField("tree_id", T.IntegerType()),
        T.StructField("node_id", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("missing_left", T.BooleanType()),
        T.StructField("left_child", T.IntegerType()),
        T.StructField("right_child", T.IntegerType()),
        T.StructField("leaf_value", T.DoubleType()),
        T.StructField("split_gain", T.DoubleType()),
        T.StructField("cover", T.LongType()),
    ]
)

SCHEMAS = {
    "search_log": LABELLED_SCHEMA,
    "public_log": LABELLED_SCHEMA,
    "test_log": UNLABELLED_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
    "ranker_trees": TREE_NODES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Location of a named table inside a data folder (one Parquet file or folder per table)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads a named table of a data folder with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_impressions(
    spark: SparkSession,
    path: str,
    labelled: bool = True,
    fmt: str = "parquet",
    null_value: str = "NULL",
) -> DataFrame:
    """Reads an impression log with a fixed schema.

    CSV files need a header row; ``null_value`` is the token that marks a missing
    field (empty fields are missing too). Columns are matched by name.
    """
    schema = LABELLED_SCHEMA if labelled else UNLABELLED_SCHEMA
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return (
            spark.read.schema(schema)
            .option("header", True)
            .option("nullValue", null_value)
            .option("enforceSchema", False)
            .option("mode", "FAILFAST")
            .csv(path)
        )
    raise ValueError(f"unsupported format {fmt!r}")


def import_csv(spark: SparkSession, path: str, output: str, labelled: bool = True) -> DataFrame:
    """Turns a log's comma-separated text into a typed Parquet table at ``output``, which must not exist yet, and reads it back.

    Missing fields may be empty, NULL or NaN; 0 stays 0. ``date_time`` becomes a
    timestamp without zone, whatever the session's time zone and whether a ``T`` or a
    space stands between date and time. A field that doesn't fit its type stops the job.
    """
    text = nan_to_null(read_impressions(spark, path, labelled, fmt="csv"))
    typed = text.withColumn("date_time", parse_time())
    typed.write.mode("errorifexists").parquet(output)
    return spark.read.schema(typed.schema).parquet(output)


def search_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "search_log")


def test_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "test_log")


def public_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "public_log")


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_scores")


def ranker_trees(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ranker_trees")
