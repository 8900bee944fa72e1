"""Scoring and explaining the stored ranking ensemble on the unlabelled log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from serprank.operators import trees
from serprank.plans.features import sample_rows
from serprank.sources import logs

KEYS = ["srch_id", "prop_id"]


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    # Rows equal in (srch_id, prop_id) are copies, so one per pair keeps every distinct row.
    return logs.test_log(spark, folder).dropDuplicates(KEYS)


def score_with_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Ensemble score of every distinct unlabelled (search, property) row."""
    scored = trees.score_with_trees(_rows(spark, folder), logs.ranker_trees(spark, folder))
    return scored.select(*KEYS, "score")


def tree_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Split count and total gain per feature of the stored ensemble, top 20 by gain."""
    return trees.feature_importance(logs.ranker_trees(spark, folder), top=20)


TREE_FEATURE_IMPORTANCE_SQL = """SELECT feature, count(*) AS splits, sum(split_gain) AS total_gain,
       (row_number() OVER (ORDER BY sum(split_gain) DESC, feature))::INT AS rank
FROM ranker_trees WHERE feature IS NOT NULL GROUP BY feature ORDER BY total_gain DESC, feature LIMIT 20"""


def tree_shap_values(spark: SparkSession, folder: str) -> DataFrame:
    """Exact Shapley contributions of the stored ensemble for every distinct unlabelled row and used feature."""
    return _tree_shap_long(spark, folder).drop("value")


def _tree_shap_long(spark: SparkSession, folder: str) -> DataFrame:
    return trees.shap_values(_rows(spark, folder), logs.ranker_trees(spark, folder), KEYS)


def shap_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean absolute and signed contribution and value correlation per feature, top 20."""
    return trees.shap_summary(_tree_shap_long(spark, folder)).select("feature", "mean_abs_phi", "mean_phi", "corr", "rank")


def sample_shap_values(spark: SparkSession, folder: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Contributions on the seeded 1,000-row explanation sample."""
    sample = sample_rows(logs.test_log(spark, folder), n, seed, KEYS)
    return trees.shap_values(sample, logs.ranker_trees(spark, folder), KEYS)
