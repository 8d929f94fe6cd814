"""Per-user counts of watched videos by category."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from viewtrail.functions.viewing import as_views, aggregate_user_video_pairs
from viewtrail.operators.joins import lookup_join


def category_counts(
    history: DataFrame, users: DataFrame, videos: DataFrame
) -> DataFrame:
    """Count distinct videos watched per user and category, and join the columns of ``users``."""
    video_categories = videos.select("video_id", "category").dropna()
    return (
        lookup_join(
            aggregate_user_video_pairs(history),
            video_categories,
            "video_id",
            "inner",
            probe=as_views(history),
        )
        .groupBy("user_id", "category")
        .agg(count("*").alias("videos"))
        .join(users, "user_id")
    )
