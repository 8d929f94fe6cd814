"""Recommend the unwatched videos with the highest affinity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from viewtrail.affinity import rule
from viewtrail.affinity.selections import (
    explode_video_selections,
    build_matching_selections,
)
from viewtrail.functions.measures import or_zero, sum_columns
from viewtrail.functions.viewing import aggregate_user_video_pairs
from viewtrail.operators.joins import (
    KeySample,
    lookup_join,
    repartition_for_compute,
    estimate_task_count,
)
from viewtrail.operators.lists import RankedLists
from viewtrail.operators.pairs import GroupedHistory
from viewtrail.operators.ranking import top_per_group
from viewtrail.session import run_concurrently
from viewtrail.sources.scratch import materialize


def top_unwatched(
    history: DataFrame | GroupedHistory,
    users: DataFrame,
    videos: DataFrame,
    categories: DataFrame,
    limit: int = 10,
) -> DataFrame:
    """Return each user's top ``limit`` unwatched videos, breaking ties by lowest video id.

    A selection gives a lower bound on its videos' scores, and only its first unwatched videos by
    id can qualify at that score. If a selection has at least ``limit`` unwatched videos, all
    lower-scoring selections are pruned. Cost therefore scales with the history and the users,
    not with users times videos.
    """
    catalogue = videos.select("video_id", *rule.VIDEO_MATCH_COLUMNS)
    video_lists, (watched, tasks, probe), user_selections = run_concurrently(
        users.sparkSession,
        lambda: RankedLists(
            explode_video_selections(catalogue), "selection", ["video_id"]
        ),
        lambda: _watched(history),
        lambda: build_matching_selections(
            users.select("user_id", *rule.USER_MATCH_COLUMNS), categories
        ),
    )
    user_selections = video_lists.locate(
        user_selections.select("user_id", "selection", rule.tenths().alias("tenths"))
    )
    watched_counts = _count_watched_per_selection(watched, catalogue, tasks, probe)
    scan_depth = limit + or_zero("watched")
    score_threshold = when(col("list_size") >= scan_depth, col("tenths"))
    candidate_selections = (
        repartition_for_compute(
            user_selections.join(watched_counts, ["user_id", "selection"], "left"),
            "user_id",
            tasks=tasks,
        )
        .withColumn(
            "least", or_zero(F.max(score_threshold).over(Window.partitionBy("user_id")))
        )
        .filter(col("tenths") >= col("least"))
    )
    candidates = (
        repartition_for_compute(
            video_lists.heads(candidate_selections, scan_depth, "user_id", "tenths"),
            "user_id",
            "video_id",
            tasks=tasks,
        )
        .groupBy("user_id", "video_id")
        .agg(F.max("tenths").alias("tenths"))
        .join(watched, ["user_id", "video_id"], "anti")
    )
    recommendations = top_per_group(
        candidates, ["user_id"], [desc("tenths"), "video_id"], limit
    )
    return recommendations.select(
        "user_id", "position", "video_id", (col("tenths") / 10).alias("score")
    )


def _watched(
    history: DataFrame | GroupedHistory,
) -> tuple[DataFrame, int, KeySample | None]:
    """Return the materialized user-video pairs, their task count, and a key sample if available."""
    if isinstance(history, GroupedHistory):
        return history.pairs.drop("view_count"), history.sample.tasks, history.sample
    tasks = estimate_task_count(history.sparkSession, history.count())
    partitioned_history = repartition_for_compute(
        history, "wh_user_id", "wh_video_id", tasks=tasks
    )
    return (
        materialize(
            aggregate_user_video_pairs(partitioned_history).drop("view_count"),
            "watched",
        ),
        tasks,
        None,
    )


def _count_watched_per_selection(
    watched: DataFrame, catalogue: DataFrame, tasks: int, probe: KeySample | None
) -> DataFrame:
    enriched_pairs = lookup_join(watched, catalogue, "video_id", "inner", probe, tasks)
    grouped_pairs = repartition_for_compute(
        enriched_pairs, "user_id", *rule.VIDEO_MATCH_COLUMNS, tasks=tasks
    ).groupBy("user_id", *rule.VIDEO_MATCH_COLUMNS)
    partial_counts = explode_video_selections(
        grouped_pairs.agg(count("*").alias("watched"))
    )
    keys = "user_id", "selection"
    return (
        repartition_for_compute(partial_counts, *keys, tasks=tasks)
        .groupBy(*keys)
        .agg(*sum_columns("watched"))
    )
