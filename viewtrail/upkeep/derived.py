"""Build the denormalized history for ad hoc reports and the user-video pairs for model labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from viewtrail import schemas
from viewtrail.functions.measures import sum_columns
from viewtrail.functions.viewing import as_views, sum_minutes_watched
from viewtrail.operators.joins import (
    KeySample,
    salted_merge_join,
    lookup_join,
    repartition_for_compute,
    estimate_task_count,
)
from viewtrail.sources.files import join_path
from viewtrail.sources.formats import read_table, write_by_month, write_parquet

USER_DETAILS = (
    "first",
    "last",
    "age",
    "gender",
    "occupation",
    "location",
    "resolution_preference",
    "interest",
)
VIDEO_DETAILS = (
    "title",
    "country",
    "duration_bucket",
    "duration",
    "category",
    "max_available_resolution",
    "posted_on",
)


def enrich_history(
    history: DataFrame, users: DataFrame, videos: DataFrame, categories: DataFrame
) -> DataFrame:
    """Add user, video and category attributes to every history row, with nulls where unmatched.

    Both joins use bounded task sizes, so the wide rows can be sorted by month in memory. They
    also cluster views by user and then by video, so repeated strings compress well. Videos are
    joined last to avoid shuffling their titles with the views.
    """
    views = as_views(history.select(*schemas.VIEW.names))
    sample = KeySample(views, "user_id", "video_id")
    user_dim = users.select("user_id", *USER_DETAILS, *_prefix_shared_columns("user"))
    video_dim = videos.select(
        "video_id", *VIDEO_DETAILS, *_prefix_shared_columns("video")
    )
    with_users = salted_merge_join(
        views, user_dim, "user_id", sample.tasks, probe=sample
    )
    enriched_videos = lookup_join(video_dim, categories, "category")
    return salted_merge_join(
        with_users, enriched_videos, "video_id", sample.tasks, probe=sample
    ).select(
        col("user_id").alias("wh_user_id"),
        col("video_id").alias("wh_video_id"),
        "view_date",
        "view_duration",
        *user_dim.columns[1:],
        *video_dim.columns[1:],
        "target_age",
        "sd",
    )


def aggregate_watched_pairs(history: DataFrame) -> DataFrame:
    """Aggregate view count, distinct days, first and last view, and minutes per user and video.

    There are nearly as many pairs as views, so rows are repartitioned across enough tasks before
    grouping. Pre-aggregating by day also spreads a skewed pair across those tasks.
    """
    pair_keys = ["wh_user_id", "wh_video_id"]
    num_tasks = estimate_task_count(history.sparkSession, history.count())
    daily_totals = (
        repartition_for_compute(
            history.dropna(subset=pair_keys), *pair_keys, "view_date", tasks=num_tasks
        )
        .groupBy(*pair_keys, "view_date")
        .agg(count("*").alias("view_count"), sum_minutes_watched().alias("minutes"))
    )
    return (
        repartition_for_compute(daily_totals, *pair_keys, tasks=num_tasks)
        .groupBy(*pair_keys)
        .agg(
            *sum_columns("view_count"),
            count("view_date").alias("view_days"),
            F.min("view_date").alias("first_view"),
            F.max("view_date").alias("last_view"),
            *sum_columns("minutes"),
        )
    )


def run_enrichment(
    spark: SparkSession,
    categories_path: str,
    users_path: str,
    videos_path: str,
    history_path: str,
    output_dir: str,
) -> DataFrame:
    """Write the enriched history to ``enriched_history``, partitioned by month."""
    enriched = enrich_history(
        read_table(spark, history_path, schemas.VIEW),
        read_table(spark, users_path, schemas.USER),
        read_table(spark, videos_path, schemas.VIDEO),
        read_table(spark, categories_path, schemas.CATEGORY),
    )
    return write_by_month(
        enriched, join_path(output_dir, "enriched_history"), compression="zstd"
    )


def run_pair_build(
    spark: SparkSession, history_path: str, output_dir: str
) -> DataFrame:
    """Write one row per user and watched video to ``watched_pairs``."""
    pairs = aggregate_watched_pairs(read_table(spark, history_path, schemas.VIEW))
    return write_parquet(pairs, join_path(output_dir, "watched_pairs"))


def _prefix_shared_columns(prefix: str) -> list[Column]:
    """Prefix the columns shared by users and videos to avoid name collisions."""
    return [col(name).alias(f"{prefix}_{name}") for name in ("lat", "long", "url")]
