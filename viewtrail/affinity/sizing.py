"""Exact counts over all user-video pairs, in time linear in users plus videos.

Scores depend only on the user profile (``taste``: interest, location, age) and the video group
(``shelf``: country, category). Both sides are pre-aggregated, and only their counts are joined.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from viewtrail.affinity import rule
from viewtrail.affinity.selections import (
    explode_video_selections,
    build_signed_selections,
)
from viewtrail.functions.measures import or_zero, total, sum_if, sum_columns
from viewtrail.operators.joins import lookup_join
from viewtrail.sources.scratch import materialize


def bucket_supply(
    users: DataFrame, videos: DataFrame, categories: DataFrame, quotas: DataFrame
) -> DataFrame:
    """Return the video count, quota and shortfall for each user and bucket."""
    profile_key = struct(*rule.USER_MATCH_COLUMNS).alias("taste")
    bucket_sizes = (
        _compute_signed_selection_sizes(users, videos, categories)
        .groupBy(profile_key, rule.weight_bucket().alias("weight_bucket"))
        .agg(F.sum(_signed_count("videos")).alias("video_count"))
    )
    bucket_quotas = rule.with_bucket_quotas(
        users.select("user_id", profile_key), quotas
    )
    quotas_with_sizes = lookup_join(
        bucket_quotas,
        materialize(bucket_sizes, "bucket_supply"),
        ["taste", "weight_bucket"],
    )
    shortfall = greatest(col("quota") - or_zero("video_count"), lit(0))
    return quotas_with_sizes.select(
        "user_id",
        "weight_bucket",
        or_zero("video_count").alias("video_count"),
        "quota",
        when(isnotnull("quota"), shortfall).alias("shortfall"),
    )


def compute_video_audiences(
    users: DataFrame, videos: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return each video's user count per bucket and its mean score over all users."""
    bucket = rule.weight_bucket()
    count_columns = [f"{name}_users" for name in rule.BUCKET_MIN_SCORES]
    selection_audiences = (
        build_signed_selections(_count_users_by_profile(users), categories)
        .groupBy("selection")
        .agg(
            *(
                sum_if(bucket == name, _signed_count("users")).alias(f"{name}_users")
                for name in rule.BUCKET_MIN_SCORES
            ),
            total(rule.tenths() * _signed_count("users")).alias("tenths"),
        )
    )
    group_key = struct(*rule.VIDEO_MATCH_COLUMNS).alias("shelf")
    group_selections = explode_video_selections(
        videos.select(*rule.VIDEO_MATCH_COLUMNS).distinct().select("*", group_key)
    )
    partial_audiences = lookup_join(
        group_selections,
        materialize(selection_audiences, "selection_audiences"),
        "selection",
    )
    audiences = materialize(
        partial_audiences.groupBy("shelf").agg(*sum_columns(*count_columns, "tenths")),
        "audiences",
    )
    mean_score = try_divide("tenths", 10 * sum(map(col, count_columns))).alias(
        "mean_score"
    )
    return lookup_join(videos.select("video_id", group_key), audiences, "shelf").select(
        "video_id", *reversed(count_columns), mean_score
    )


def count_pairs_by_match(
    users: DataFrame, videos: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return the ``pair_count`` for each combination of match flags that occurs."""
    return (
        _compute_signed_selection_sizes(users, videos, categories)
        .groupBy(*rule.MATCH_WEIGHTS_TENTHS)
        .agg(F.sum(_signed_count("videos") * col("users")).alias("pair_count"))
        .filter(col("pair_count") > 0)
    )


def _count_users_by_profile(users: DataFrame) -> DataFrame:
    return users.groupBy(*rule.USER_MATCH_COLUMNS).agg(count("*").alias("users"))


def _signed_count(count_column: str) -> Column:
    return col("sign") * col(count_column)


def _compute_signed_selection_sizes(
    users: DataFrame, videos: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return signed selections with counts of ``users`` per profile and ``videos`` per selection."""
    videos_by_selection = explode_video_selections(
        videos.select(*rule.VIDEO_MATCH_COLUMNS)
    ).groupBy("selection")
    selection_sizes = materialize(
        videos_by_selection.agg(count("*").alias("videos")), "selection_sizes"
    )
    return lookup_join(
        build_signed_selections(_count_users_by_profile(users), categories),
        selection_sizes,
        "selection",
        "inner",
    )
