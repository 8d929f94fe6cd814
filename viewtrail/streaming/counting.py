"""Train the watch model incrementally. It is count-based, so each batch only adds to the counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log, monotonically_increasing_id, struct

from viewtrail.functions.viewing import as_views
from viewtrail.operators.joins import (
    BROADCAST_ROWS,
    KeySample,
    lookup_join,
    with_user_and_video,
)
from viewtrail.schemas import LONG, TEXT, USER, VIDEO, build_schema
from viewtrail.session import fits_broadcast
from viewtrail.sources.arrivals import LandingSource
from viewtrail.sources.files import join_path
from viewtrail.sources.folds import MergeSpec
from viewtrail.sources.formats import read_table
from viewtrail.sources.scratch import materialize
from viewtrail.sources.versioned import VersionedTable
from viewtrail.streaming.running import Pace, deduplicate_stream, run_stream
from viewtrail.watchmodel.catalogue import (
    FEATURES,
    FEATURE_VALUE_KEYS,
    explode_features,
)

VALUE_COUNT = build_schema(
    user_id=LONG, feature=TEXT, feature_value=TEXT, watched_count=LONG
)


def run_count_stream(
    spark: SparkSession,
    users_path: str,
    videos_path: str,
    history_path: str,
    output_dir: str,
    *,
    smoothing: float = 1.0,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each user's count of distinct watched videos per feature value in ``counts``.

    Returns the counts with the user's total and the log probability of each value.
    """
    merge_spec = MergeSpec(["user_id", *FEATURE_VALUE_KEYS])
    table = VersionedTable(
        spark, join_path(output_dir, "counts"), VALUE_COUNT, merge_spec
    )

    def commit_batch(new_pairs: DataFrame, tag: str) -> None:
        user_features = _features_by_user(
            materialize(new_pairs, "new_pairs"),
            read_table(spark, users_path, USER).select("user_id"),
            read_table(spark, videos_path, VIDEO).select("video_id", *FEATURES),
        )
        grouped = explode_features(user_features).groupBy(
            "user_id", *FEATURE_VALUE_KEYS
        )
        table.append(grouped.agg(count("*").alias("watched_count")), tag)

    history_stream = LandingSource(spark, history_path, pace.files_per_batch).views()
    pair_keys = ("user_id", "video_id")
    run_stream(
        deduplicate_stream(as_views(history_stream, *pair_keys), pair_keys),
        commit_batch,
        output_dir,
        pace,
    )

    # Null feature values are stored too, so each feature's counts sum to the user's total.
    total = F.sum("watched_count").over(Window.partitionBy("user_id", "feature"))
    probability = (col("watched_count") + smoothing) / col("watched_total")
    counts = (
        table.read().withColumn("watched_total", total).dropna(subset="feature_value")
    )
    return counts.withColumn("p_watch", log(probability))


def _features_by_user(
    pairs: DataFrame, users: DataFrame, videos: DataFrame
) -> DataFrame:
    """Return the user ID and video features of each matched pair, partitioned by user.

    If the feature groups fit in a broadcast, pairs are shuffled with a group ID, not four strings.
    """
    sample = KeySample(pairs, "user_id", "video_id")

    def enrich_pairs(video_attributes: DataFrame) -> DataFrame:
        return with_user_and_video(
            pairs, users, video_attributes, "inner", sample, sample.tasks, by_user=True
        )

    # Unlike separate columns, a struct join key compares its fields null-safely.
    features = struct(*FEATURES).alias("features")
    group_id = monotonically_increasing_id().alias("kind")
    feature_groups = materialize(
        videos.select(*FEATURES).distinct().select(features, group_id), "kinds"
    )
    if not fits_broadcast(feature_groups, BROADCAST_ROWS):
        return enrich_pairs(videos).drop("video_id")
    encoded_videos = lookup_join(
        videos.select("video_id", features), feature_groups, "features", "inner"
    )
    encoded_pairs = enrich_pairs(
        materialize(encoded_videos.drop("features"), "video_kinds")
    )
    return lookup_join(encoded_pairs, feature_groups, "kind", "inner").select(
        "user_id", "features.*"
    )
