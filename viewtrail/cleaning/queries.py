"""Queries that run the cleaning jobs and audits against a site's data directory."""

from pyspark.sql import DataFrame, SparkSession

from viewtrail.cleaning import audits, users, videos, views
from viewtrail.sources.scratch import create_scratch_folder
from viewtrail.sources.site import Site


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed records for the raw user lines that pass validation."""
    source = Site(spark, data_dir).user_lines
    return users.run_user_cleaning(
        spark, source.path, create_scratch_folder(spark, "clean")
    )


def clean_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed records for the raw video rows that pass validation."""
    source = Site(spark, data_dir).video_rows
    return videos.run_video_cleaning(
        spark, source.path, create_scratch_folder(spark, "clean")
    )


def user_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined user lines, each with its first failed rule."""
    source = Site(spark, data_dir).user_lines
    return users.run_user_quarantine(
        spark, source.path, create_scratch_folder(spark, "rejects")
    )


def video_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined video rows, each with its first failed rule and missing fields."""
    source = Site(spark, data_dir).video_rows
    rejected = videos.run_video_quarantine(
        spark, source.path, create_scratch_folder(spark, "rejects")
    )
    return rejected.select("row_id", "rule", "missing_fields", "video_id", "url")


def user_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the user lines that violate each rule, per batch."""
    return users.count_rule_violations(Site(spark, data_dir).user_lines.read())


def load_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw history lines into typed views, flagging malformed lines."""
    source = Site(spark, data_dir).history_lines
    return views.run_history_load(
        spark, source.path, create_scratch_folder(spark, "history_load")
    )


def duration_bucket_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogued videos with a missing or mismatched duration or duration bucket."""
    return audits.find_duration_mismatches(Site(spark, data_dir).videos.read())


def quota_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users whose quota is missing or inconsistent."""
    site = Site(spark, data_dir)
    return audits.find_quota_violations(site.users.read(), site.quotas.read())


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the history rows that fail each integrity check, per load date."""
    site = Site(spark, data_dir)
    return audits.audit_history(
        site.history.read(), site.users.read(), site.videos.read()
    )
