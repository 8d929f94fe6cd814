"""Daily, weekly and monthly audience trends.

Every window runs over data already reduced to one row per key and period, so partition size
is bounded by the number of periods, even for very active users or viral videos.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    months_between,
    sequence,
    unix_date,
    when,
)

from viewtrail.functions.measures import or_zero, sum_if
from viewtrail.functions.viewing import as_views, view_month, view_week
from viewtrail.operators.joins import (
    lookup_join,
    repartition_for_compute,
    estimate_task_count,
)
from viewtrail.operators.ranking import top_per_group


def rank_weekly_videos(
    history: DataFrame, users: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top videos by viewers per location and week, with the previous week's rank."""
    num_tasks = estimate_task_count(history.sparkSession, history.count())
    viewers_with_location = lookup_join(
        _deduplicate_weekly_viewers(history, num_tasks),
        users.select("user_id", "location").dropna(),
        "user_id",
        "inner",
        probe=as_views(history, "user_id"),
        tasks=num_tasks,
    )
    group_keys = ["location", "week_start"]
    counts = _count_viewers_by(
        viewers_with_location, [*group_keys, "video_id"], num_tasks
    )
    ranked = top_per_group(counts, group_keys, [desc("viewers"), "video_id"], top_n)
    window = Window.partitionBy("location", "video_id").orderBy("week_start")
    ranked_prev_week = datediff("week_start", lag("week_start").over(window)) == 7
    prev_rank = when(ranked_prev_week, lag("position").over(window)).alias(
        "previous_position"
    )
    return ranked.select(
        "location", "week_start", "position", "video_id", "viewers", prev_rank
    )


def find_rising_videos(
    history: DataFrame, weeks: int = 4, min_growth: float = 3
) -> DataFrame:
    """Find weeks when a video's viewer count spikes above its mean over the prior ``weeks``."""
    num_tasks = estimate_task_count(history.sparkSession, history.count())
    counts = _count_viewers_by(
        _deduplicate_weekly_viewers(history, num_tasks),
        ["video_id", "week_start"],
        num_tasks,
    )
    window = Window.partitionBy("video_id").orderBy(unix_date("week_start"))
    baseline = (
        or_zero(F.sum("viewers").over(window.rangeBetween(-7 * weeks, -7))) / weeks
    )
    return (
        repartition_for_compute(counts, "video_id", tasks=num_tasks)
        .withColumn("baseline", baseline)
        .withColumn("growth", col("viewers") / (col("baseline") + 1))
        .filter(col("growth") >= min_growth)
    )


def count_active_viewers(
    history: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Count daily viewers, new viewers and rolling active viewers for each of ``window_days``.

    A user is counted once per rolling window, by their latest visit in it. Visits are aggregated
    by date and days until the next visit, so only that small aggregate is exploded across dates.
    """
    visits = (
        as_views(history, "user_id", "view_date")
        .select("user_id", "view_date")
        .distinct()
    )
    user_window = Window.partitionBy("user_id").orderBy("view_date")
    days_to_next_visit = datediff(lead("view_date").over(user_window), "view_date")
    visit_counts = (
        visits.select(
            "view_date",
            least(days_to_next_visit, lit(max(window_days))).alias("latest_for"),
            lag("view_date").over(user_window).isNull().alias("is_first"),
        )
        .groupBy("view_date", "latest_for")
        .agg(count("*").alias("users"), count_if("is_first").alias("new_users"))
    )
    days_ago = col("days_ago")
    return (
        visit_counts.withColumn(
            "days_ago", explode(sequence(lit(0), col("latest_for") - 1))
        )
        .groupBy(date_add("view_date", days_ago).alias("view_date"))
        .agg(
            sum_if(days_ago == 0, "users").alias("daily_viewers"),
            *(
                sum_if(days_ago < days, "users").alias(f"viewers_{days}d")
                for days in window_days
            ),
            sum_if(days_ago == 0, "new_users").alias("new_viewers"),
        )
        .filter(col("daily_viewers") > 0)
    )


def compute_cohort_retention(history: DataFrame) -> DataFrame:
    """Compute monthly retention, with users grouped into cohorts by month of first view."""
    views = as_views(history, "user_id", "view_date")
    user_months = views.select("user_id", view_month().alias("month")).distinct()
    counts = (
        user_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("user_id"))
        )
        .withColumn("months_since", months_between("month", "cohort_month").cast("int"))
        .groupBy("cohort_month", "months_since")
        .agg(count("*").alias("active_users"))
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return counts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_users",
        (col("active_users") / cohort_size).alias("retention"),
    )


def _deduplicate_weekly_viewers(history: DataFrame, num_tasks: int) -> DataFrame:
    """Deduplicate by user, video and week, repartitioning first because duplicates are rare."""
    views = as_views(history, "user_id", "video_id", "view_date")
    weekly_views = views.select("user_id", "video_id", view_week().alias("week_start"))
    return repartition_for_compute(
        weekly_views, *weekly_views.columns, tasks=num_tasks
    ).distinct()


def _count_viewers_by(
    viewers: DataFrame, keys: Sequence[str], num_tasks: int
) -> DataFrame:
    return (
        repartition_for_compute(viewers, *keys, tasks=num_tasks)
        .groupBy(*keys)
        .agg(count("*").alias("viewers"))
    )
