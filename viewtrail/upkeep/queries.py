"""Run the table maintenance jobs on scratch copies of the tables in a site's data directory."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from viewtrail.functions.viewing import timestamp_literal
from viewtrail.sources.files import join_path, exists
from viewtrail.sources.scratch import create_scratch_folder
from viewtrail.sources.site import Site
from viewtrail.upkeep import backfill, daily, derived, upserts

INCREMENT_START = datetime.datetime(2022, 1, 1)


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming users and return the table with the ``action`` taken for each row."""
    site = Site(spark, data_dir)
    input_paths = site.users.path, site.user_lines.path
    return upserts.run_user_upsert(
        spark, *input_paths, create_scratch_folder(spark, "users")
    )


def upsert_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming videos and return the catalogue with the ``action`` taken for each row."""
    site = Site(spark, data_dir)
    input_paths = site.videos.path, site.video_rows.path
    return upserts.run_video_upsert(
        spark, *input_paths, create_scratch_folder(spark, "videos")
    )


def append_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill incoming views into the history and return a summary per day."""
    site = Site(spark, data_dir)
    input_paths = site.history.path, site.history_lines.path
    return backfill.run_backfill(
        spark, *input_paths, create_scratch_folder(spark, "backfill")
    )


def incremental_daily_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily views per video from data loaded before 2022, then apply the rest incrementally.

    The history is first written as these two load partitions in a single pass.
    """
    is_incremental = col("loaded_at") >= timestamp_literal(INCREMENT_START)
    history = Site(spark, data_dir).history.read()
    staging_dir = create_scratch_folder(spark, "loads")
    table_dir = create_scratch_folder(spark, "daily_views")
    views = history.select(
        "view_date", "wh_video_id", is_incremental.cast("int").alias("load")
    )
    views.write.mode("append").parquet(staging_dir, partitionBy="load")
    if exists(spark, initial_load_path := join_path(staging_dir, "load=0")):
        daily.run_daily_update(spark, initial_load_path, table_dir)
    return daily.run_daily_update(spark, staging_dir, table_dir)


def enriched_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history enriched with user, video and category attributes."""
    site = Site(spark, data_dir)
    input_paths = (
        site.categories.path,
        site.users.path,
        site.videos.path,
        site.history.path,
    )
    return derived.run_enrichment(
        spark, *input_paths, create_scratch_folder(spark, "derived")
    )


def watched_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user and watched video."""
    history = Site(spark, data_dir).history
    return derived.run_pair_build(
        spark, history.path, create_scratch_folder(spark, "derived")
    )
