"""Recommend videos by collaborative filtering over peer groups.

Peers share a location and a most-watched category. A video's score is the number of the user's
peers who watched it, smoothed with a global popularity prior to reduce noise in small groups.
These neighbourhoods need only an aggregation, avoiding a nearest-neighbour search.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    lit,
    max_by,
    struct,
    to_json,
    when,
)

from viewtrail.functions.measures import null_as_false, or_zero, row_count
from viewtrail.functions.viewing import as_views
from viewtrail.operators.joins import (
    lookup_join,
    repartition_for_compute,
    estimate_task_count,
    with_user_and_video,
)
from viewtrail.operators.lists import RankedLists
from viewtrail.operators.ranking import top_per_group
from viewtrail.operators.stacking import union_by_name
from viewtrail.sources.scratch import materialize, materialize_all

SMOOTHING_PSEUDOCOUNT = 10

_GLOBAL_PEER_GROUP = "everyone"


def recommend_from_peers(
    history: DataFrame,
    users: DataFrame,
    videos: DataFrame,
    holdout_start: datetime.date,
    limit: int = 10,
) -> DataFrame:
    """Return each user's top ``limit`` unwatched videos as of ``holdout_start``.

    ``hit`` flags those watched in the holdout period. Globally popular videos backfill short lists.
    """
    num_tasks = estimate_task_count(history.sparkSession, history.count())
    pairs = materialize(
        _build_train_test_pairs(history, users, videos, holdout_start, num_tasks),
        "pairs",
    )
    train_pairs = pairs.filter("early")
    members, viewer_counts = materialize_all(
        members=_assign_peer_groups(train_pairs),
        viewers=train_pairs.groupBy("video_id").agg(count("*").alias("viewers")),
    )
    scores = materialize(
        _score_videos_by_group(train_pairs, members, viewer_counts, num_tasks),
        "peer_scores",
    )
    ranked_lists = RankedLists(scores, "peers", [desc("score"), "video_id"])

    depth = limit + col("watched")
    fallback_group = when(col("list_size") < depth, _GLOBAL_PEER_GROUP)
    source_groups = explode(array("peers", fallback_group)).alias("peers")
    requests = ranked_lists.locate(
        ranked_lists.locate(members).select("user_id", "watched", source_groups)
    )
    candidates = (
        repartition_for_compute(
            ranked_lists.heads(requests, depth, "user_id"),
            "user_id",
            "video_id",
            tasks=num_tasks,
        )
        .groupBy("user_id", "video_id")
        .agg(F.max("score").alias("score"))
        .join(pairs, ["user_id", "video_id"], "left")
        .filter(~null_as_false(col("early")))
    )
    recommendations = top_per_group(
        candidates, ["user_id"], [desc("score"), "video_id"], limit
    )
    hit = null_as_false(col("late")).alias("hit")
    return recommendations.select("user_id", "position", "video_id", "score", hit)


def _build_train_test_pairs(
    history: DataFrame,
    users: DataFrame,
    videos: DataFrame,
    holdout_start: datetime.date,
    num_tasks: int,
) -> DataFrame:
    """Flag known user-video pairs as watched in training (``early``) and holdout (``late``)."""
    views = as_views(history, "user_id", "video_id", "view_date")
    partitioned_views = repartition_for_compute(
        views, "user_id", "video_id", tasks=num_tasks
    )
    pairs = partitioned_views.groupBy("user_id", "video_id").agg(
        (F.min("view_date") < holdout_start).alias("early"),
        (F.max("view_date") >= holdout_start).alias("late"),
    )
    dimensions = users.select("user_id", "location"), videos.select(
        "video_id", "category"
    )
    return with_user_and_video(
        pairs, *dimensions, "inner", probe=views, tasks=num_tasks
    )


def _assign_peer_groups(train_pairs: DataFrame) -> DataFrame:
    """Return each user's peer group key (``peers``) and distinct video count (``watched``)."""
    top_category = max_by("category", struct("count", "category"))
    return (
        train_pairs.groupBy("user_id", "location", "category")
        .count()
        .groupBy("user_id", "location")
        .agg(top_category.alias("favourite"), F.sum("count").alias("watched"))
        .select(
            "user_id", to_json(array("location", "favourite")).alias("peers"), "watched"
        )
    )


def _score_videos_by_group(
    train_pairs: DataFrame, members: DataFrame, viewer_counts: DataFrame, num_tasks: int
) -> DataFrame:
    """Score each video for every peer group that watched it and for the global fallback group."""
    prior = SMOOTHING_PSEUDOCOUNT * col("viewers") / row_count(members)
    pairs_with_group = lookup_join(
        train_pairs, members, "user_id", "inner", tasks=num_tasks
    )
    keys = "peers", "video_id"
    peer_counts = (
        repartition_for_compute(pairs_with_group, *keys, tasks=num_tasks)
        .groupBy(*keys)
        .count()
    )
    combined_counts = union_by_name(
        lookup_join(
            peer_counts,
            viewer_counts,
            "video_id",
            "inner",
            probe=train_pairs,
            tasks=num_tasks,
        ),
        viewer_counts.withColumn("peers", lit(_GLOBAL_PEER_GROUP)),
    )
    return combined_counts.select(
        "peers", "video_id", (or_zero("count") + prior).alias("score")
    )
