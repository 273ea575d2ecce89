"""Customer segmentation by purchased product category."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    map_keys,
    posexplode,
)

from tillhouse.functions.labels import UNKNOWN
from tillhouse.operators.lookup import lookup
from tillhouse.operators.star import Star
from tillhouse.sources.scratch import materialize

_MAX_STARTS = 10

# Limits the size of the dense feature vectors, which have one dimension per category.
MAX_CATEGORIES = 1024


def cluster_customers(star: Star, clusters: int = 6, seed: int = 0) -> DataFrame:
    """Cluster buyers with k-means on their profile: the share of their purchases in each category.

    ``distance`` is the Euclidean distance from a buyer's profile to their cluster's centroid.
    """
    category_counts = materialize(
        star.sales("index_group_name")
        .groupBy(
            "customer_id", coalesce("index_group_name", lit(UNKNOWN)).alias("category")
        )
        .count()
        .groupBy("customer_id")
        .agg(
            F.sum("count").alias("units"),
            expr("map_from_entries(collect_list((category, count)))").alias("bought"),
        )
    )
    # The categories define the feature dimensions, so every task needs the full list.
    category_rows = (
        category_counts.select(explode(map_keys("bought")))
        .distinct()
        .take(MAX_CATEGORIES + 1)
    )
    if len(category_rows) > MAX_CATEGORIES:
        raise ValueError(
            f"customers can be clustered over at most {MAX_CATEGORIES} categories"
        )
    categories = lit(sorted(name for (name,) in category_rows)).cast("array<string>")
    buyers = category_counts.withColumn("categories", categories).selectExpr(
        "customer_id",
        "units",
        "transform(categories, name -> coalesce(bought[name], 0) / units) AS profile",
    )
    profiles = materialize(buyers.groupBy("profile").agg(count("*").alias("weight")))
    assignments = _assign_clusters(profiles, clusters, seed)

    centroids = (
        assignments.select(
            "cluster_no", "weight", posexplode("profile").alias("axis", "share")
        )
        .groupBy("cluster_no", "axis")
        .agg(expr("sum(share * weight) / sum(weight)").alias("share"))
        .groupBy("cluster_no")
        .agg(expr("sort_array(collect_list((axis, share))).share").alias("mean"))
    )
    squared_diffs = "zip_with(profile, mean, (own, usual) -> pow(own - usual, 2))"
    # Broadcast the centroids, which have only one row per cluster.
    distances = assignments.join(broadcast(centroids), "cluster_no").selectExpr(
        "profile",
        "cluster_no",
        f"sqrt(aggregate({squared_diffs}, 0D, (sum, x) -> sum + x)) AS distance",
    )
    clustered = lookup(
        buyers, materialize(distances), ["profile"], spread_by=["customer_id"]
    )
    return clustered.drop("profile")


def _assign_clusters(profiles: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Assign a ``cluster_no`` to each distinct, weighted profile, with no empty clusters."""
    sample_profiles = sorted(row.profile for row in profiles.take(clusters + 1))
    if len(sample_profiles) <= clusters:
        profile_array = lit(sample_profiles).cast("array<array<double>>")
        position = array_position(profile_array, col("profile")).cast("int")
        return profiles.withColumn("cluster_no", position - 1)

    features_df = profiles.withColumn("features", array_to_vector("profile"))
    estimator = KMeans(
        k=clusters, weightCol="weight", predictionCol="cluster_no", maxIter=100
    )
    # K-means occasionally produces an empty cluster, so retry with a different seed.
    for attempt_seed in range(seed, seed + _MAX_STARTS):
        model = estimator.setSeed(attempt_seed).fit(features_df)
        assignments = materialize(model.transform(features_df).drop("features"))
        if assignments.select("cluster_no").distinct().count() == clusters:
            return assignments
    raise RuntimeError(f"{_MAX_STARTS} starts of k-means all left a cluster empty")
