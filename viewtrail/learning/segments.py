"""Cluster viewers into segments by their distribution of watched categories."""

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    collect_list,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform,
    zip_with,
)

from viewtrail.functions.measures import or_zero
from viewtrail.learning.mixes import category_counts
from viewtrail.operators.joins import lookup_join, repartition_for_compute
from viewtrail.sources.scratch import materialize

NUM_SEGMENTS = 8

_MAX_ITERATIONS = 50
_CONVERGENCE_TOLERANCE = 0.002


def segment_viewers(
    history: DataFrame,
    users: DataFrame,
    videos: DataFrame,
    categories: DataFrame,
    num_segments: int = NUM_SEGMENTS,
    seed: int = 0,
) -> DataFrame:
    """Return each viewer's k-means ``segment`` and squared ``distance`` from its centroid."""
    category_shares = materialize(
        _compute_category_shares(history, users, videos, categories), "mixes"
    )
    first_row = category_shares.first()
    if first_row is None:
        return category_shares.drop("mix").withColumns(
            {"segment": lit(0), "distance": lit(0.0)}
        )
    # K-means initialization samples rows by position, so sort them for reproducible results.
    sorted_shares = repartition_for_compute(
        category_shares, "user_id"
    ).sortWithinPartitions("user_id")
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=_MAX_ITERATIONS,
        tol=_CONVERGENCE_TOLERANCE,
        predictionCol="segment",
    )
    features = {"features": array_to_vector("mix")}
    model = kmeans.fit(sorted_shares.withColumns(features))
    if model.summary.numIter >= _MAX_ITERATIONS:
        warnings.warn(
            f"the segments did not settle in {_MAX_ITERATIONS} steps", RuntimeWarning
        )
    assignments = model.transform(category_shares.withColumns(features))

    mean_shares = array(*(avg(col("mix")[i]) for i in range(len(first_row["mix"]))))
    centroids = assignments.groupBy("segment").agg(mean_shares.alias("centre"))
    squared_diffs = zip_with(
        "mix", "centre", lambda share, mean_share: (share - mean_share) ** 2
    )
    distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x).alias(
        "distance"
    )
    # Safe to broadcast: there are at most ``num_segments`` centroids.
    return assignments.join(broadcast(centroids), "segment").select(
        "user_id", "video_count", "segment", distance
    )


def _compute_category_shares(
    history: DataFrame, users: DataFrame, videos: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return each listed category's share of a user's distinct videos, ordered by category name."""
    valid_videos = lookup_join(videos, categories, "category", "semi")
    category_names = categories.agg(sort_array(collect_list("category"))).scalar()
    counts = map_from_entries(collect_list(struct("category", "videos"))).alias(
        "counts"
    )
    shares = transform(
        "names", lambda name: or_zero(col("counts")[name]) / col("video_count")
    )
    return (
        category_counts(history, users.select("user_id"), valid_videos)
        .groupBy("user_id")
        .agg(F.sum("videos").alias("video_count"), counts)
        .withColumn("names", category_names)
        .select("user_id", "video_count", shares.alias("mix"))
    )
