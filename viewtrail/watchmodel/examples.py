"""Prepare watched and unwatched examples for the training and test splits.

Negative examples are never materialized: they are the training videos minus the watched ones.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, log, try_divide

from viewtrail.functions.measures import or_zero, row_count
from viewtrail.functions.viewing import as_views
from viewtrail.operators.joins import lookup_join
from viewtrail.operators.pairs import GroupedHistory
from viewtrail.session import run_concurrently
from viewtrail.sources.scratch import materialize
from viewtrail.watchmodel.catalogue import (
    FEATURES,
    SPLIT_TIME,
    build_feature_groups,
    build_vocabulary,
    split_catalogue,
)


def build_profiled_pairs(
    history: DataFrame | GroupedHistory, users: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Return ``view_count`` per profiled user and video id, with the feature group and split flags.

    Null and unmatched video ids are kept with a null ``kind_id``, as they count toward the prior.
    """
    if isinstance(history, GroupedHistory):
        views, pairs = history.sample, history.pairs
    else:
        views = as_views(history, "user_id")
        pairs = views.groupBy("user_id", "video_id").agg(count("*").alias("view_count"))
    enriched_pairs = lookup_join(
        pairs, catalogue.drop(*FEATURES), "video_id", probe=views
    )
    return lookup_join(
        enriched_pairs, users.select("user_id"), "user_id", "semi", probe=views
    )


def prior_columns(
    catalogue_size: Column, view_count: Column | str = "view_count"
) -> dict[str, Column]:
    """Return columns for the ratio of a user's views to catalogue size and both class log priors."""
    view_fraction = try_divide(view_count, catalogue_size)
    return {
        "frac": view_fraction,
        "frac_watched": log(view_fraction),
        "frac_not": log(1 - view_fraction),
    }


def compute_user_priors(history: DataFrame, videos: DataFrame) -> DataFrame:
    """Compute the priors for every user id in the history, including those without a profile."""
    views_by_user = history.dropna(subset="wh_user_id").groupBy("wh_user_id")
    return views_by_user.agg(count("*").alias("view_count")).withColumns(
        prior_columns(row_count(videos))
    )


def compute_split_sizes(
    history: DataFrame, users: DataFrame, videos: DataFrame
) -> DataFrame:
    """Count each user's watched and unwatched videos in the training and test splits."""
    catalogue = split_catalogue(videos)
    splits = ("train", "test")
    watched_counts = (
        build_profiled_pairs(history, users, catalogue)
        .groupBy("user_id")
        .agg(*(count_if(f"is_{split}").alias(split) for split in splits))
    )
    size_columns = []
    for split in splits:
        unwatched_count = row_count(catalogue.filter(f"is_{split}")) - or_zero(split)
        size_columns += [
            or_zero(split).alias(f"{split}_watched"),
            unwatched_count.alias(f"{split}_unwatched"),
        ]
    return users.join(watched_counts, "user_id", "left").select(
        "user_id", *size_columns
    )


class TrainingData:
    """Prepared training inputs: ``catalogue``, ``vocabulary``, ``kinds`` and ``pairs``.

    ``kinds`` holds the feature groups. Pairs are stored clustered by user, so most per-user
    aggregation happens before the shuffle. Rebalancing splits a skewed user across several files.
    """

    def __init__(
        self,
        history: DataFrame | GroupedHistory,
        users: DataFrame,
        videos: DataFrame,
        split_time: datetime.datetime = SPLIT_TIME,
    ):
        self.catalogue = split_catalogue(videos, split_time)

        def materialize_feature_tables() -> tuple[DataFrame, DataFrame]:
            vocabulary = materialize(build_vocabulary(self.catalogue), "vocabulary")
            return vocabulary, materialize(
                build_feature_groups(self.catalogue, vocabulary), "kinds"
            )

        def materialize_pairs() -> DataFrame:
            pairs = build_profiled_pairs(history, users, self.catalogue).hint(
                "rebalance", "user_id"
            )
            return materialize(pairs.sortWithinPartitions("user_id"), "pairs")

        (self.vocabulary, self.kinds), self.pairs = run_concurrently(
            videos.sparkSession, materialize_feature_tables, materialize_pairs
        )
