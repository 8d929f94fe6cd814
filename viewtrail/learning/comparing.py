"""Evaluate three recommenders offline against a temporal holdout of the watch history."""

import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc_nulls_last,
    explode,
    isnotnull,
    least,
    lit,
    try_divide,
    when,
)

from viewtrail.affinity import recommending
from viewtrail.functions.measures import total, sum_columns
from viewtrail.functions.viewing import as_views, aggregate_user_video_pairs
from viewtrail.operators.joins import (
    KeySample,
    lookup_join,
    repartition_for_compute,
    estimate_task_count,
    with_user_and_video,
)
from viewtrail.operators.pairs import GroupedHistory
from viewtrail.operators.ranges import explode_range
from viewtrail.operators.ranking import number_rows, top_per_group
from viewtrail.operators.stacking import union_by_name
from viewtrail.session import run_concurrently, setting
from viewtrail.sources.formats import write_parquet
from viewtrail.sources.scratch import create_scratch_folder, materialize
from viewtrail.watchmodel import ranking
from viewtrail.watchmodel.examples import TrainingData
from viewtrail.watchmodel.trial import Experiment

_PAIR_KEYS = ["user_id", "video_id"]


def compare_recommenders(
    history: DataFrame,
    users: DataFrame,
    videos: DataFrame,
    categories: DataFrame,
    holdout_start: datetime.date,
    limit: int = 10,
) -> DataFrame:
    """Return one row of metrics each for the affinity rules, watch model and popularity baseline.

    Each method recommends ``limit`` videos per user, based on views of known users and videos
    dated before ``holdout_start``. A user's targets are the videos they first watched on or after
    that date. All users with both training history and targets are evaluated, even if a method
    has no recommendations for them.
    """
    dated_views = as_views(history, "view_date").select(*_PAIR_KEYS, "view_date")
    sample = KeySample(dated_views, *_PAIR_KEYS)
    known_ids = users.select("user_id"), videos.select("video_id")
    pairs = _build_known_pairs(dated_views, *known_ids, holdout_start, sample)
    counts_per_user = pairs.groupBy("user_id").agg(
        count_if("is_past").alias("watched"), count_if(~col("is_past")).alias("targets")
    )
    eval_users = materialize(
        counts_per_user.filter(least("watched", "targets") > 0), "judged_users"
    )
    eval_profiles = materialize(
        users.join(eval_users, "user_id", "semi"), "judged_profiles"
    )
    train_history = GroupedHistory(pairs.filter("is_past").drop("is_past"), sample)
    methods = {
        "affinity": partial(
            recommending.top_unwatched,
            train_history,
            eval_profiles,
            videos,
            categories,
            limit,
        ),
        "watch_model": lambda: ranking.recommend_top_unwatched(
            Experiment(TrainingData(train_history, eval_profiles, videos)), limit
        ),
        "popular": partial(
            _recommend_most_viewed, train_history, eval_users, videos, limit
        ),
    }
    results = zip(methods, run_concurrently(history.sparkSession, *methods.values()))
    tagged_results = (
        df.select(lit(name).alias("method"), *_PAIR_KEYS, "position")
        for name, df in results
    )
    targets = pairs.filter(~col("is_past")).drop("view_count")
    recommendations = materialize(
        union_by_name(*tagged_results).join(targets, _PAIR_KEYS, "left"), "picks"
    )
    return _compute_metrics(
        recommendations.withColumn("is_hit", isnotnull("is_past")),
        eval_users,
        list(methods),
    )


def _build_known_pairs(
    views: DataFrame,
    users: DataFrame,
    videos: DataFrame,
    holdout_start: datetime.date,
    sample: KeySample,
) -> DataFrame:
    """Return pairs of known users and videos with their ``view_count`` before ``holdout_start``.

    The output is partitioned by ``is_past`` because most steps read only the training split or
    only the holdout split.
    """
    flagged_views = views.withColumn("is_past", col("view_date") < holdout_start)
    partitioned_views = repartition_for_compute(
        flagged_views, *_PAIR_KEYS, tasks=sample.tasks
    )
    pair_counts = aggregate_user_video_pairs(
        partitioned_views, count_if("is_past").alias("past_views")
    )
    pairs = pair_counts.select(*_PAIR_KEYS, col("past_views").alias("view_count"))
    known_pairs = with_user_and_video(
        pairs, users, videos, "semi", sample, sample.tasks
    )
    flagged_pairs = known_pairs.withColumn("is_past", col("view_count") > 0)
    # Allow more concurrent writers than partition values so tasks can skip sorting by partition.
    with setting(views.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "3"):
        return write_parquet(
            flagged_pairs,
            create_scratch_folder(views.sparkSession, "pairs"),
            ["is_past"],
        )


def _recommend_most_viewed(
    past: GroupedHistory, judged: DataFrame, videos: DataFrame, limit: int
) -> DataFrame:
    """Recommend the most popular videos that each user has not watched.

    Only the global top ``watched`` + ``limit`` videos are needed as candidates for each user.
    """
    watched_pairs = past.pairs
    candidates_per_user = col("watched") + limit
    total_candidates = judged.agg(total(candidates_per_user)).first()[0]
    num_tasks = max(
        past.sample.tasks, estimate_task_count(judged.sparkSession, total_candidates)
    )
    viewer_counts = watched_pairs.groupBy("video_id").count()
    video_popularity = videos.select("video_id").join(viewer_counts, "video_id", "left")
    ranked_videos = number_rows(
        video_popularity, [desc_nulls_last("count"), "video_id"], "place"
    ).drop("count")
    candidate_ranks = explode_range(judged, lit(0), candidates_per_user, "place")
    candidates = lookup_join(
        candidate_ranks, ranked_videos, "place", "inner", tasks=num_tasks
    )
    unwatched = repartition_for_compute(candidates, *_PAIR_KEYS, tasks=num_tasks).join(
        watched_pairs, _PAIR_KEYS, "anti"
    )
    return top_per_group(unwatched, ["user_id"], ["place"], limit)


def _compute_metrics(
    picks: DataFrame, judged: DataFrame, methods: list[str]
) -> DataFrame:
    user_metrics = picks.groupBy("user_id", "method").agg(
        count("*").alias("picks"),
        count_if("is_hit").alias("hits"),
        F.min(when(col("is_hit"), col("position"))).alias("first_hit"),
    )
    all_methods = picks.sparkSession.range(1).select(
        explode(lit(methods)).alias("method")
    )
    recommended_videos = picks.select("method", "video_id").distinct()
    user_count = lit(judged.count()).cast("long")
    return (
        union_by_name(
            user_metrics.join(judged, "user_id"), recommended_videos, all_methods
        )
        .groupBy("method")
        .agg(
            user_count.alias("judged_users"),
            *sum_columns("picks", "hits"),
            count("video_id").alias("distinct_videos"),
            try_divide(count("first_hit"), user_count).alias("hit_rate"),
            try_divide(total(col("hits") / col("targets")), user_count).alias(
                "mean_recall"
            ),
            try_divide(total(1 / col("first_hit")), user_count).alias(
                "mean_reciprocal_rank"
            ),
        )
    )
