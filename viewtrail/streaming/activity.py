"""Streaming aggregations for daily totals, top-video charts and viewing streaks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, desc

from viewtrail.functions.measures import null_as_false, sum_columns
from viewtrail.functions.viewing import as_views, is_late, sum_minutes_watched
from viewtrail.operators.joins import filter_by_keys, lookup_join
from viewtrail.operators.ranking import top_per_group
from viewtrail.operators.stacking import union_by_name
from viewtrail.schemas import DATE, DOUBLE, INT, LONG, TEXT, VIDEO, build_schema
from viewtrail.sources.arrivals import LandingSource
from viewtrail.sources.files import join_path
from viewtrail.sources.folds import MergeSpec
from viewtrail.sources.formats import read_table
from viewtrail.sources.scratch import materialize
from viewtrail.sources.versioned import VersionedTable
from viewtrail.streaming.running import Pace, run_stream

DAILY_TOTAL = build_schema(
    view_date=DATE, category=TEXT, view_count=LONG, late_views=LONG, minutes=DOUBLE
)
CHART_ENTRY = build_schema(
    window_start=DATE, position=INT, video_id=LONG, view_count=LONG
)
STREAK = build_schema(
    user_id=LONG, start_date=DATE, end_date=DATE, day_count=INT, view_count=LONG
)

# Windows are aligned to the epoch (Thursday, 1 January 1970); this offset starts them on Mondays.
_MONDAY_OFFSET = "4 days"
_STREAK_MERGE_SPEC = MergeSpec(STREAK.names[:-1], cancelled_by="view_count")


def run_daily_stream(
    spark: SparkSession,
    videos_path: str,
    history_path: str,
    output_dir: str,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain views and minutes per day and category in ``daily``; late rows update past days."""
    merge_spec = MergeSpec(["view_date", "category"])
    table = VersionedTable(
        spark, join_path(output_dir, "daily"), DAILY_TOTAL, merge_spec
    )

    def commit_batch(batch_df: DataFrame, tag: str) -> None:
        categories = read_table(spark, videos_path, VIDEO).select(
            "video_id", "category"
        )
        enriched_views = lookup_join(
            as_views(batch_df, "view_date"), categories, "video_id"
        )
        batch_totals = enriched_views.groupBy("view_date", "category").agg(
            count("*").alias("view_count"),
            count_if(is_late()).alias("late_views"),
            sum_minutes_watched().alias("minutes"),
        )
        table.append(batch_totals, tag)

    history_stream = LandingSource(spark, history_path, pace.files_per_batch).views()
    run_stream(history_stream, commit_batch, output_dir, pace)
    return table.read()


def run_chart_stream(
    spark: SparkSession,
    history_path: str,
    output_dir: str,
    *,
    size: int = 10,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the most viewed videos per two-week window, sliding weekly, in ``charts``.

    Counts only increase, so re-ranking needs just the previous chart and the updated counts.
    """
    table = VersionedTable(spark, join_path(output_dir, "charts"), CHART_ENTRY)
    history_stream = LandingSource(spark, history_path, pace.files_per_batch).views()
    window = F.window(
        col("view_date").cast("timestamp_ntz"), "14 days", "7 days", _MONDAY_OFFSET
    )
    counts = (
        as_views(history_stream, "user_id", "video_id", "view_date")
        .select(window["start"].cast("date").alias("window_start"), "video_id")
        .groupBy("window_start", "video_id")
        .agg(count("*").alias("view_count"))
    )

    def get_top_videos(df: DataFrame) -> DataFrame:
        return top_per_group(
            df, ["window_start"], [desc("view_count"), "video_id"], size
        )

    def commit_batch(updated_counts: DataFrame, tag: str) -> None:
        candidates = union_by_name(
            table.read(), get_top_videos(updated_counts)
        ).groupBy("window_start", "video_id")
        table.replace(
            get_top_videos(candidates.agg(F.max("view_count").alias("view_count"))), tag
        )

    run_stream(counts, commit_batch, output_dir, pace)
    return table.read()


def run_streak_stream(
    spark: SparkSession, history_path: str, output_dir: str, *, pace: Pace = Pace()
) -> DataFrame:
    """Maintain each user's streaks of consecutive viewing days in ``streaks``.

    Each batch writes only the changes: new streaks, and retractions (rows with negated counts)
    for the streaks they extend or merge.
    """
    table = VersionedTable(
        spark, join_path(output_dir, "streaks"), STREAK, _STREAK_MERGE_SPEC
    )

    def commit_batch(batch_df: DataFrame, tag: str) -> None:
        by_user_day = as_views(batch_df, "user_id", "view_date").groupBy(
            "user_id", "view_date"
        )
        daily_counts = materialize(
            by_user_day.agg(count("*").alias("view_count")), "viewing_days"
        )
        active_users = daily_counts.select("user_id").distinct()
        existing = table.read(lambda streaks: filter_by_keys(streaks, active_users))
        spans = daily_counts.withColumns(
            dict.fromkeys(["start_date", "end_date"], col("view_date"))
        )
        retractions = existing.withColumn("view_count", -col("view_count"))
        table.append(
            _STREAK_MERGE_SPEC(
                union_by_name(
                    merge_streaks(union_by_name(existing, spans)), retractions
                )
            ),
            tag,
        )

    history_stream = LandingSource(spark, history_path, pace.files_per_batch).views()
    run_stream(history_stream, commit_batch, output_dir, pace)
    return table.read()


def merge_streaks(spans: DataFrame) -> DataFrame:
    """Merge each user's overlapping or adjacent date ranges. Assumes few per user and day."""
    user_window = Window.partitionBy("user_id").orderBy("start_date", "end_date")
    max_prior_end = F.max("end_date").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    after_gap = null_as_false(datediff("start_date", max_prior_end) > 1).cast("int")
    return (
        spans.withColumn("after_gap", after_gap)
        .withColumn("streak", F.sum("after_gap").over(user_window))
        .groupBy("user_id", "streak")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            *sum_columns("view_count"),
        )
        .withColumn("day_count", datediff("end_date", "start_date") + 1)
        .select(*STREAK.names)
    )
