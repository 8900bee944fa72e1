"""Property neighbours: exact and approximate kNN joins, neighbour regression and its grid search."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serprank.operators.knn import approximate_knn_join, knn_join, knn_predict, standardize
from serprank.plans.common import labelled
from serprank.session import saved
from serprank.sources import logs

ATTRIBUTES = ["prop_starrating", "prop_review_score", "prop_location_score1", "prop_location_score2", "prop_log_historical_price"]


def property_vectors(search_log: DataFrame) -> DataFrame:
    """Per property: the median of each attribute over its rows (NULLs skipped), standardised.

    Properties with any missing attribute are left out. Medians use the
    percentile aggregate, whose buffer holds one count per distinct value; a
    property's attributes take few distinct values, so even a very busy property
    stays small.
    """
    med = search_log.groupBy("prop_id").agg(*[F.median(F.col(c).cast("double")).alias(c) for c in ATTRIBUTES])
    complete = med.where(" AND ".join(f"{c} IS NOT NULL" for c in ATTRIBUTES))
    return standardize(complete, ATTRIBUTES)


def exact_knn_join(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Five nearest other properties of every property, exact, ties to the lower id."""
    vecs = property_vectors(logs.search_log(spark, folder))
    return knn_join(vecs, vecs, "prop_id", ATTRIBUTES, k=k, exclude_self=True)


def approx_knn_join(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Five near properties of every property, at a fixed cost per property, for inputs too large for the exact search."""
    vecs = property_vectors(logs.search_log(spark, folder))
    return approximate_knn_join(vecs, vecs, "prop_id", ATTRIBUTES, k=k, exclude_self=True)


def booking_rates(search_log: DataFrame) -> DataFrame:
    return search_log.groupBy("prop_id").agg((F.sum("booking_bool") / F.count(F.lit(1))).alias("booking_rate"))


def knn_booking_rate(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Each property's booking rate predicted from its five nearest properties, uniform and distance weighted."""
    vecs = property_vectors(logs.search_log(spark, folder))
    rates = booking_rates(labelled(spark, folder))
    nb = knn_join(vecs, vecs, "prop_id", ATTRIBUTES, k=k, exclude_self=True)
    pred = knn_predict(nb, rates, "prop_id", "booking_rate")
    return vecs.select("prop_id").join(rates, "prop_id", "inner").join(pred, "prop_id", "inner").select(
        "prop_id", "booking_rate", "pred_uniform", "pred_distance"
    )


def knn_grid_search(spark: SparkSession, folder: str, ks=(3, 5, 7), folds: int = 5, seed: int = 11) -> DataFrame:
    """Five-fold search over k and uniform or distance weights for the booking-rate neighbour model.

    Properties are assigned to folds by a seeded hash; one neighbour search at the
    largest k predicts every property from the other folds, every setting is scored by
    R² over all folds, and the best setting is refit on all properties (its in-sample
    R² is reported beside it).
    """
    vecs = property_vectors(logs.search_log(spark, folder))
    rates = booking_rates(labelled(spark, folder))
    fold = F.pmod(F.xxhash64(F.lit(seed), "prop_id"), F.lit(folds))
    data = saved(vecs.join(rates, "prop_id", "inner").withColumn("_fold", fold), "rated-properties")
    near = saved(knn_join(data, data, "prop_id", ATTRIBUTES, k=max(ks), exclude_self=False, apart="_fold"), "other-folds")
    preds = reduce(DataFrame.unionByName, [knn_predict(near, data, "prop_id", "booking_rate", k).withColumn("k", F.lit(k)) for k in ks])
    truth = data.select("prop_id", "booking_rate")
    long = preds.join(truth, "prop_id").unpivot(["prop_id", "k", "booking_rate"], ["pred_uniform", "pred_distance"], "weights", "pred")
    long = long.withColumn("weights", F.when(F.col("weights") == "pred_uniform", "uniform").otherwise("distance"))
    mean_y = truth.agg(F.avg("booking_rate")).first()[0]
    grid = long.groupBy("k", "weights").agg(
        F.avg((F.col("pred") - F.col("booking_rate")) ** 2).alias("mse"),
        (F.lit(1.0) - F.sum((F.col("pred") - F.col("booking_rate")) ** 2) / F.sum((F.col("booking_rate") - F.lit(mean_y)) ** 2)).alias("r2"),
    )
    grid = saved(grid, "settings")
    best = grid.orderBy(F.col("r2").desc(), "k", "weights").first()
    nb_all = knn_join(data, data, "prop_id", ATTRIBUTES, k=best["k"], exclude_self=True)
    refit = knn_predict(nb_all, data, "prop_id", "booking_rate").join(truth, "prop_id")
    col = "pred_uniform" if best["weights"] == "uniform" else "pred_distance"
    refit_r2 = refit.agg(
        (F.lit(1.0) - F.sum((F.col(col) - F.col("booking_rate")) ** 2) / F.sum((F.col("booking_rate") - F.lit(mean_y)) ** 2)).alias("r")
    ).first()["r"]
    return grid.withColumns(
        {
            "best": (F.col("k") == best["k"]) & (F.col("weights") == best["weights"]),
            "refit_r2": F.when((F.col("k") == best["k"]) & (F.col("weights") == best["weights"]), F.lit(refit_r2)),
        }
    )
