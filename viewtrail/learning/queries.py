"""Queries that train and evaluate the models on a site's data directory."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from viewtrail.learning import comparing, duration, forecast, interest, peers, segments
from viewtrail.sources.site import Site

# Holdout cutoffs for the views, users and forecast month excluded from training.
VIEWS_HELD_OUT_FROM = datetime.date(2021, 11, 1)
USERS_HELD_OUT_FROM = datetime.datetime(2017, 1, 1)
FORECAST_MONTH = datetime.date(2022, 2, 1)


def viewer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster viewers into eight segments by their distribution of watched categories."""
    site = Site(spark, data_dir)
    return segments.segment_viewers(*site.viewing(), site.categories.read())


def collaborative_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten videos per user from their peer group, evaluated on holdout views."""
    return peers.recommend_from_peers(
        *Site(spark, data_dir).viewing(), VIEWS_HELD_OUT_FROM
    )


def predict_view_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual minutes watched for the holdout views."""
    return duration.predict_durations(
        *Site(spark, data_dir).viewing(), VIEWS_HELD_OUT_FROM
    )


def infer_user_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout user's declared interest and the one inferred from their views."""
    return interest.infer_interests(
        *Site(spark, data_dir).viewing(), USERS_HELD_OUT_FROM
    )


def forecast_video_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's predicted and actual views for February 2022."""
    site = Site(spark, data_dir)
    return forecast.forecast_views(
        site.history.read(), site.videos.read(), FORECAST_MONTH
    )


def compare_recommenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the affinity rules, watch model and popularity baseline on holdout views."""
    site = Site(spark, data_dir)
    tables = *site.viewing(), site.categories.read()
    return comparing.compare_recommenders(*tables, VIEWS_HELD_OUT_FROM)
