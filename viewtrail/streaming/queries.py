"""Entry points that run each streaming job over the available files in a site's data directory."""

from pyspark.sql import DataFrame, SparkSession

from viewtrail.sources.scratch import create_scratch_folder
from viewtrail.sources.site import Site
from viewtrail.streaming import activity, counting, intake, monitoring


def stream_clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each raw user line."""
    lines = Site(spark, data_dir).user_lines
    return intake.run_user_stream(
        spark, lines.path, create_scratch_folder(spark, "stream")
    )


def stream_upsert_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue after upserting all incoming video rows."""
    site = Site(spark, data_dir)
    input_paths = site.videos.path, site.video_rows.path
    return intake.run_video_stream(
        spark, *input_paths, create_scratch_folder(spark, "stream")
    )


def stream_dedupe_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated views."""
    history = Site(spark, data_dir).history
    return intake.run_view_stream(
        spark, history.path, create_scratch_folder(spark, "stream")
    )


def stream_daily_category_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views, late views and minutes watched per day and category."""
    site = Site(spark, data_dir)
    input_paths = site.videos.path, site.history.path
    return activity.run_daily_stream(
        spark, *input_paths, create_scratch_folder(spark, "stream")
    )


def stream_trending_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten videos in each two-week sliding window."""
    history = Site(spark, data_dir).history
    return activity.run_chart_stream(
        spark, history.path, create_scratch_folder(spark, "stream")
    )


def stream_viewing_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's streaks of consecutive viewing days."""
    history = Site(spark, data_dir).history
    return activity.run_streak_stream(
        spark, history.path, create_scratch_folder(spark, "stream")
    )


def stream_nb_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watch model's counts and log probabilities for each user's watched videos."""
    site = Site(spark, data_dir)
    input_paths = site.users.path, site.videos.path, site.history.path
    return counting.run_count_stream(
        spark, *input_paths, create_scratch_folder(spark, "stream")
    )


def stream_nb_online_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watch model's recall per load day, scoring views before training on them."""
    site = Site(spark, data_dir)
    input_paths = site.users.path, site.videos.path, site.history.path
    return monitoring.run_recall_stream(
        spark, *input_paths, create_scratch_folder(spark, "stream")
    )
