"""Prepare the catalogue for the watch model: train/test split, feature encoding and grouping.

Videos with the same four feature values form a *feature group* and get the same score. The number
of groups stays small as the catalogue grows, so large tables carry only the group's ``kind_id``.
"""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    raise_error,
    when,
    xxhash64,
)

from viewtrail.functions.measures import null_as_false, sum_if
from viewtrail.functions.structs import struct_of
from viewtrail.functions.viewing import timestamp_literal
from viewtrail.operators.joins import lookup_join

# The video attributes used as features, and the inclusive posting time cutoff for training videos.
FEATURES = ("country", "duration_bucket", "category", "max_available_resolution")
SPLIT_TIME = datetime.datetime(2020, 9, 13, 12, 26, 40)

FEATURE_VALUE_KEYS = ("feature", "feature_value")


def split_catalogue(
    videos: DataFrame, split_time: datetime.datetime = SPLIT_TIME
) -> DataFrame:
    """Return each video's features, group id and split flags; undated videos are in neither set."""
    is_train = col("posted_on") <= timestamp_literal(split_time)
    return videos.select(
        "video_id",
        *FEATURES,
        xxhash64(*map(isnull, FEATURES), *FEATURES).alias("kind_id"),
        null_as_false(is_train).alias("is_train"),
        null_as_false(~is_train).alias("is_test"),
    )


def explode_features(df: DataFrame) -> DataFrame:
    """Explode the feature columns into ``feature`` and ``feature_value`` rows, keeping nulls.

    Avoids ``unpivot``, which loses partitioning information and would cause another shuffle.
    """
    feature_structs = (
        struct_of(feature=name, feature_value=col(name)) for name in FEATURES
    )
    return df.select(*df.drop(*FEATURES).columns, inline(array(*feature_structs)))


def build_vocabulary(catalogue: DataFrame) -> DataFrame:
    """Return each feature value with its ``code``, ``train_videos`` count and per-feature totals.

    Each feature's values are indexed from 1; null is encoded as 0.
    """
    feature_window = Window.partitionBy("feature")
    count_exprs = count("*").alias("videos"), count_if("is_train").alias("train_videos")
    value_counts = (
        explode_features(catalogue).groupBy(*FEATURE_VALUE_KEYS).agg(*count_exprs)
    )
    return value_counts.select(
        *FEATURE_VALUE_KEYS,
        count("feature_value")
        .over(feature_window.orderBy("feature_value"))
        .alias("code"),
        "train_videos",
        count("feature_value").over(feature_window).alias("distinct_values"),
        F.sum("videos").over(feature_window).alias("all_videos"),
        F.sum("train_videos").over(feature_window).alias("all_train_videos"),
    )


def build_feature_groups(
    catalogue: DataFrame, vocabulary: DataFrame, lookup_column: str = "code"
) -> DataFrame:
    """Return each group's features, test video count and vocabulary ``lookup_column`` per feature.

    Out-of-vocabulary values map to 0, as nulls do. The group id is a hash, so the job fails
    on a hash collision rather than merging two groups.
    """
    groups = catalogue.groupBy("kind_id", *FEATURES).agg(
        count_if("is_test").alias("videos")
    )
    agg_exprs = []
    for feature in FEATURES:
        matches_feature = col("feature") == feature
        value = F.max(when(matches_feature, col("feature_value")))
        agg_exprs += [
            value.alias(feature),
            sum_if(matches_feature, lookup_column).alias(f"{feature}_{lookup_column}"),
        ]
    collision_error = raise_error("two kinds of video have the same id")
    video_count = when(count("*") == len(FEATURES), F.max("videos")).otherwise(
        collision_error
    )
    joined = lookup_join(explode_features(groups), vocabulary, FEATURE_VALUE_KEYS)
    return joined.groupBy("kind_id").agg(video_count.alias("videos"), *agg_exprs)
