"""Grouping regular pickup addresses by their time-of-day pattern."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    get,
    isnotnull,
    lit,
    transform,
)

from curbline.functions.text import is_non_empty
from curbline.sources.tables import write_table
from curbline.sources.workspace import materialize

_HOURS = range(24)
_MAX_ITERATIONS = 100


def build_hourly_profiles(records: DataFrame, min_pickups: int) -> DataFrame:
    """Compute each address's share of pickups per hour of day as a 24-element ``profile``.

    Addresses with fewer than ``min_pickups`` timestamped pickups are excluded.
    """
    hourly_counts = array(*[count_if(col("hour") == hour) for hour in _HOURS])
    return (
        records.where(isnotnull("datetime") & is_non_empty("street_address"))
        .withColumn("hour", F.hour("datetime"))
        .groupBy("street_address", "city")
        .agg(F.count("*").alias("pickups"), hourly_counts.alias("profile"))
        .where(col("pickups") >= min_pickups)
        .withColumn(
            "profile", transform("profile", lambda count: count / col("pickups"))
        )
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int, seed: int, output_path: str
) -> DataFrame:
    """Assign each address a k-means ``cluster_no`` and write each cluster's size and mean profile."""
    features_df = materialize(profiles).withColumn(
        "features", array_to_vector(col("profile"))
    )
    num_clusters = features_df.select("profile").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        clustered_df = features_df.withColumn("cluster_no", lit(0))
    else:
        k_means = KMeans(
            predictionCol="cluster_no",
            k=num_clusters,
            seed=seed,
            maxIter=_MAX_ITERATIONS,
        )
        clustered_df = k_means.fit(features_df).transform(features_df)
    mean_profile = array(*[avg(get("profile", hour)) for hour in _HOURS])
    summary_df = clustered_df.groupBy("cluster_no").agg(
        F.count("*").alias("addresses"), mean_profile.alias("mean_profile")
    )
    write_table(summary_df, f"{output_path}/clusters")
    return clustered_df.drop("profile", "features")
