"""Rules for affinity scoring, bucketing and expected view duration.

Scores are computed in integer tenths, so that 0.4 + 0.1 ties with 0.5 exactly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, lower, struct, when

from viewtrail.functions.measures import null_as_false
from viewtrail.functions.viewing import as_views, aggregate_user_video_pairs
from viewtrail.operators.ages import is_in_age_range
from viewtrail.operators.joins import lookup_join, with_user_and_video

# Weight of each match flag and minimum score of each bucket, both in tenths.
MATCH_WEIGHTS_TENTHS = {"interest_match": 5, "location_match": 4, "age_match": 1}
BUCKET_MIN_SCORES = {"high": 5, "mid": 2, "low": 0}

# These duration buckets use the user's tolerance as the completion rate; others use the default.
LONG_BUCKETS = ("lengthy", "tiring")
DEFAULT_COMPLETION_RATE = 0.8

USER_MATCH_COLUMNS = ("interest", "location", "age")
VIDEO_MATCH_COLUMNS = ("country", "category")


def tenths() -> Column:
    """Compute the affinity score, in tenths, from the three match columns."""
    return sum(
        col(match).cast("int") * weight
        for match, weight in MATCH_WEIGHTS_TENTHS.items()
    )


def weight_bucket() -> Column:
    """Derive the affinity bucket from the three match columns."""
    score = tenths()
    return coalesce(
        *(
            when(score >= min_score, name)
            for name, min_score in BUCKET_MIN_SCORES.items()
        )
    )


def is_long(long_buckets: Sequence[str] = LONG_BUCKETS) -> Column:
    """Check whether the video's lowercased ``duration_bucket`` is in ``long_buckets``."""
    return null_as_false(lower("duration_bucket").isin(list(long_buckets)))


def expected_minutes(is_long_video: Column) -> Column:
    """Scale ``duration`` by ``toleration_level`` for long videos, otherwise by the default rate."""
    return col("duration") * when(is_long_video, col("toleration_level")).otherwise(
        DEFAULT_COMPLETION_RATE
    )


def with_bucket_quotas(users: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return one row per user and ``weight_bucket``, with its ``quota`` (null if missing)."""
    bucket_structs = (
        struct(
            lit(name).alias("weight_bucket"), col(f"views_from_{name}").alias("quota")
        )
        for name in BUCKET_MIN_SCORES
    )
    joined = users.join(quotas, "user_id", "left")
    return joined.select(*users.columns, inline(array(*bucket_structs)))


def build_matched_pairs(
    history: DataFrame, users: DataFrame, videos: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return watched pairs of known users and videos, with ``view_count`` and the match flags."""
    pairs = with_user_and_video(
        aggregate_user_video_pairs(history),
        users.select("user_id", *USER_MATCH_COLUMNS),
        videos.select("video_id", *VIDEO_MATCH_COLUMNS),
        "inner",
        probe=as_views(history),
    )
    return lookup_join(pairs, categories, "category", probe=videos).select(
        "user_id",
        "video_id",
        "view_count",
        null_as_false(col("interest") == col("category")).alias("interest_match"),
        null_as_false(col("location") == col("country")).alias("location_match"),
        null_as_false(is_in_age_range()).alias("age_match"),
    )
