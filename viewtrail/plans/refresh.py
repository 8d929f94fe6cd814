"""Merge all deliveries into the base tables and republish the reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from viewtrail.cleaning.users import USER_URL_PREFIX, run_user_quarantine
from viewtrail.cleaning.videos import VIDEO_URL_PREFIX, run_video_quarantine
from viewtrail.plans.stages import StageTracker, Stage
from viewtrail.reports.publishing import read_reports, run_reports
from viewtrail.session import run_concurrently
from viewtrail.sources.files import join_path
from viewtrail.upkeep.backfill import history_table, run_backfill
from viewtrail.upkeep.upserts import run_user_upsert, run_video_upsert


def run_delivery_refresh(
    spark: SparkSession,
    categories_path: str,
    users_path: str,
    videos_path: str,
    history_path: str,
    user_lines_path: str,
    video_rows_path: str,
    history_lines_path: str,
    output_dir: str,
    *,
    user_url_mark: str = USER_URL_PREFIX,
    video_url_mark: str = VIDEO_URL_PREFIX,
) -> DataFrame:
    """Merge the deliveries into copies of the base tables and republish the ten reports.

    The copies are ``users``, ``videos`` and ``history``, each with its own quarantine output. A
    rerun recomputes only what a new delivery has made stale. Returns the report rows with their
    ``previous_position`` and ``previous_count``, computed from the original tables.
    """
    out_dir = str(output_dir)
    before_dir = join_path(output_dir, "before")
    users_dir = join_path(out_dir, "users")
    videos_dir = join_path(out_dir, "videos")
    user_opts = {"url_mark": user_url_mark}
    video_opts = {"url_mark": video_url_mark}

    def make_stage(
        name: str, job, inputs: tuple[str, ...], output: str, **options
    ) -> Stage:
        return Stage(name, job, (*inputs, output), options, inputs=inputs)

    base_paths = categories_path, users_path, videos_path, history_path
    independent_stages = [
        make_stage(
            "users",
            run_user_upsert,
            (users_path, user_lines_path),
            users_dir,
            **user_opts,
        ),
        make_stage(
            "videos",
            run_video_upsert,
            (videos_path, video_rows_path),
            videos_dir,
            **video_opts,
        ),
        make_stage(
            "history", run_backfill, (history_path, history_lines_path), out_dir
        ),
        make_stage(
            "user_quarantine",
            run_user_quarantine,
            (user_lines_path,),
            out_dir,
            **user_opts,
        ),
        make_stage(
            "video_quarantine",
            run_video_quarantine,
            (video_rows_path,),
            out_dir,
            **video_opts,
        ),
        make_stage("before", run_reports, base_paths, before_dir),
    ]
    tracker = StageTracker(spark, out_dir)
    run_concurrently(
        spark, *(partial(tracker.resume, stage) for stage in independent_stages)
    )
    report_paths = (
        categories_path,
        users_dir,
        videos_dir,
        history_table(spark, out_dir).path,
        out_dir,
    )
    upstream = "users", "videos", "history"
    tracker.resume(
        Stage(
            "reports",
            run_reports,
            report_paths,
            after=upstream,
            inputs=(categories_path,),
        )
    )
    return _join_previous_lines(
        read_reports(spark, out_dir), read_reports(spark, before_dir)
    )


def _join_previous_lines(current: DataFrame, previous: DataFrame) -> DataFrame:
    renamed = previous.toDF(
        "old_report", "previous_position", "old_label", "previous_count"
    )
    condition = (col("report") == col("old_report")) & col("label").eqNullSafe(
        col("old_label")
    )
    return current.join(renamed, condition, "left").drop("old_report", "old_label")
