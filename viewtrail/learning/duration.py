"""Predict how many minutes a user will watch a video."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit, log, when

from viewtrail.affinity.rule import is_long
from viewtrail.functions.measures import null_as_false, or_zero
from viewtrail.functions.viewing import as_views
from viewtrail.learning.regression import fit_linear
from viewtrail.operators.joins import with_user_and_video


def predict_durations(
    history: DataFrame,
    users: DataFrame,
    videos: DataFrame,
    holdout_start: datetime.date,
) -> DataFrame:
    """Return predicted and actual minutes for each user-video pair in the holdout period.

    The fraction of a video watched is regressed on user and video features, using only views
    before ``holdout_start``. Views longer than their video are ignored.
    """
    valid_videos = videos.filter(col("duration") > 0).withColumn("is_long", is_long())
    tolerance = col("toleration_level")
    is_long_video = col("is_long")
    features = {
        "is_long": is_long_video,
        "log_duration": log("duration"),
        "patience": or_zero(when(is_long_video & tolerance.between(0, 1), tolerance)),
        "patience_unknown": is_long_video & ~null_as_false(tolerance.between(0, 1)),
        "interest_match": null_as_false(col("interest") == col("category")),
        "location_match": null_as_false(col("location") == col("country")),
    }

    def build_examples(views: DataFrame) -> DataFrame:
        enriched_views = with_user_and_video(
            views.select("user_id", "video_id", "view_duration"),
            users.select("user_id", "toleration_level", "interest", "location"),
            valid_videos.select(
                "video_id", "duration", "is_long", "category", "country"
            ),
            "inner",
        )
        valid_views = enriched_views.filter(
            col("view_duration").between(0, col("duration"))
        )
        return valid_views.withColumns(
            {**features, "share": col("view_duration") / col("duration")}
        )

    views = as_views(history)
    is_train = col("view_date") < holdout_start
    predicted_share = fit_linear(
        build_examples(views.filter(is_train)), list(features), "share"
    )
    predicted_minutes = least(greatest(predicted_share, lit(0.0)), lit(1.0)) * col(
        "duration"
    )
    return (
        build_examples(views.filter(~is_train))
        .groupBy("user_id", "video_id")
        .agg(
            count("*").alias("view_count"),
            avg("view_duration").alias("actual_minutes"),
            F.max(predicted_minutes).alias("predicted_minutes"),
        )
    )
