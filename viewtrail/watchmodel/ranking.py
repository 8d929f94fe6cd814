"""Rank test videos per user to produce top-N recommendations and measure ranking quality.

Margins are compared to nine decimal places.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    floor,
    get,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from viewtrail.functions.measures import to_fixed_point, or_zero, total, sum_columns
from viewtrail.operators.lists import RankedLists
from viewtrail.operators.ranges import count_below
from viewtrail.operators.ranking import top_per_group
from viewtrail.session import run_concurrently
from viewtrail.sources.scratch import materialize
from viewtrail.watchmodel.scoring import score_feature_groups
from viewtrail.watchmodel.trial import Experiment

_BINS_PER_UNIT = 8
_TIE_TOLERANCE = 2e-9


def recommend_top_unwatched(experiment: Experiment, limit: int = 10) -> DataFrame:
    """Return each user's top ``limit`` unwatched test videos by margin, breaking ties by lower id.

    A coarse histogram of each user's margins gives a threshold with enough videos above it. Only
    the first videos of each feature group above that threshold are fetched and sorted.
    """
    video_lists, top_groups = run_concurrently(
        experiment.spark,
        lambda: RankedLists(experiment.videos, "kind_id", ["video_id"]),
        lambda: materialize(
            _select_top_feature_groups(experiment, limit), "best_kinds"
        ),
    )
    candidates = video_lists.heads(
        video_lists.locate(top_groups), col("depth"), "user_id", "mark"
    )
    unwatched = candidates.join(experiment.watched, ["user_id", "video_id"], "anti")
    top_videos = top_per_group(
        unwatched, ["user_id"], [desc("mark"), "video_id"], limit
    )
    return top_videos.select(
        "user_id", "position", "video_id", (col("mark") / 1e9).alias("margin")
    )


def compute_user_auc(experiment: Experiment) -> DataFrame:
    """Compute per-user AUC: the probability that a watched test video outranks an unwatched one.

    Ties count as half. Each feature group's margin is looked up in the user's sorted array of
    distinct watched margins, which has at most one entry per group. This avoids both enumerating
    video pairs and sorting all margins.
    """
    fixed_point_margin = to_fixed_point(col("margin")).alias("mark")
    margin_counts = materialize(
        _build_cumulative_margin_counts(
            experiment.watched_margins(experiment.users), fixed_point_margin
        ),
        "ladders",
    )
    max_array_size = margin_counts.agg(or_zero(F.max(size("ladder")))).first()[0]
    users_with_margins = experiment.users.join(margin_counts, "user_id").withColumn(
        "marks", col("ladder.mark")
    )
    scored = score_feature_groups(users_with_margins, experiment.kinds).select(
        "*", fixed_point_margin
    )
    entry = get("ladder", "passed")
    watched_above = entry["reached"] - when(
        entry["mark"] == col("mark"), entry["tied"] / 2
    ).otherwise(0)
    pairwise_wins = (
        count_below(scored, "marks", "mark", max_array_size, "passed")
        .groupBy("user_id")
        .agg(total(watched_above * col("videos")).alias("wins"))
    )
    watched_count = or_zero("watched")
    unwatched_count = (
        experiment.kinds.agg(*sum_columns("videos")).scalar() - watched_count
    )
    # Watched videos were also compared with each other, so subtract 0.5 per such comparison.
    auc = try_divide(
        col("wins") - watched_count / 2 * watched_count,
        watched_count.cast("double") * unwatched_count,
    )
    user_stats = experiment.users.join(margin_counts, "user_id", "left").join(
        pairwise_wins, "user_id", "left"
    )
    return user_stats.select(
        "user_id",
        watched_count.alias("watched"),
        unwatched_count.alias("unwatched"),
        auc.alias("auc"),
    )


def _build_cumulative_margin_counts(
    watched: DataFrame, fixed_point_margin: Column
) -> DataFrame:
    """Collect each user's distinct watched margins in ascending order.

    Each entry counts the watched videos at that margin (``tied``) and at or above it (``reached``).
    """
    descending_window = Window.partitionBy("user_id").orderBy(desc("mark"))
    sorted_counts = sort_array(collect_list(struct("mark", "tied", "reached")))
    return (
        watched.groupBy("user_id", fixed_point_margin)
        .agg(count("*").alias("tied"))
        .withColumn("reached", F.sum("tied").over(descending_window))
        .groupBy("user_id")
        .agg(F.sum("tied").alias("watched"), sorted_counts.alias("ladder"))
    )


def _select_top_feature_groups(experiment: Experiment, limit: int) -> DataFrame:
    """Select the groups containing each user's top ``depth`` (``limit`` + watched count) videos."""
    watched_counts = experiment.watched.groupBy("user_id").agg(
        count("*").alias("watched")
    )
    users = experiment.users.join(watched_counts, "user_id", "left").withColumn(
        "depth", limit + or_zero("watched")
    )
    margin_bin = (floor(col("margin") * _BINS_PER_UNIT) / _BINS_PER_UNIT).alias("step")
    descending_window = Window.partitionBy("user_id").orderBy(desc("step"))
    thresholds = (
        score_feature_groups(users, experiment.kinds)
        .groupBy("user_id", "depth", margin_bin)
        .agg(*sum_columns("videos"))
        .withColumn("reached", F.sum("videos").over(descending_window))
        .filter(col("reached") >= col("depth"))
        .groupBy("user_id")
        .agg((F.max("step") - _TIE_TOLERANCE).alias("floor"))
    )
    min_margin = coalesce("floor", lit(-math.inf))
    users_with_thresholds = users.join(
        materialize(thresholds, "floors"), "user_id", "left"
    )
    top_groups = score_feature_groups(
        users_with_thresholds, experiment.kinds, min_margin
    ).filter(col("margin") >= min_margin)
    return top_groups.select(
        "user_id", "depth", "kind_id", to_fixed_point(col("margin")).alias("mark")
    )
