"""Evaluate the heuristic affinity, quota, age and duration rules against observed views."""

import warnings

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    lower,
    map_from_arrays,
    stddev_pop,
    try_divide,
    when,
)

from viewtrail.affinity import rule
from viewtrail.affinity.sizing import count_pairs_by_match
from viewtrail.functions.measures import or_zero, sum_if, sum_columns
from viewtrail.functions.viewing import as_views, has_valid_duration
from viewtrail.operators.ages import is_in_age_range
from viewtrail.operators.joins import lookup_join, with_user_and_video
from viewtrail.operators.stacking import union_by_name, sum_by

HIGH_TOLERANCE = 0.5

_NEWTON_STEPS = 100
_NEWTON_TOLERANCE = 1e-12


def compute_watch_rates(
    history: DataFrame, users: DataFrame, videos: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return the fraction of user-video pairs watched for each of up to eight match combinations."""
    watched = rule.build_matched_pairs(history, users, videos, categories).groupBy(
        *rule.MATCH_WEIGHTS_TENTHS
    )
    pair_counts = union_by_name(
        count_pairs_by_match(users, videos, categories),
        watched.agg(count("*").alias("watched_pairs")),
    ).transform(sum_by(*rule.MATCH_WEIGHTS_TENTHS))
    global_window = Window.partitionBy()
    overall_rate = F.sum("watched_pairs").over(global_window) / F.sum(
        "pair_count"
    ).over(global_window)
    rate = col("watched_pairs") / col("pair_count")
    return pair_counts.withColumns(
        {"watch_rate": rate, "lift": try_divide(rate, overall_rate)}
    )


def fit_affinity_weights(watch_rates: DataFrame) -> DataFrame:
    """Fit a logistic regression on the three match flags, using ``compute_watch_rates`` output.

    The eight counts are sufficient statistics, so this is the exact fit over all pairs.
    """
    terms = ["intercept", *rule.MATCH_WEIGHTS_TENTHS]
    rows = watch_rates.select(
        lit(1), *rule.MATCH_WEIGHTS_TENTHS, "pair_count", "watched_pairs"
    ).collect()
    matrix = np.array(rows, dtype=float).reshape(-1, len(terms) + 2)
    weights = _fit_logistic(matrix[:, :-2], matrix[:, -2], matrix[:, -1])
    weight_map = map_from_arrays(lit(terms), lit(weights.tolist()))
    return watch_rates.sparkSession.range(1).select(
        explode(weight_map).alias("term", "weight")
    )


def compute_quota_fulfilment(
    history: DataFrame,
    users: DataFrame,
    videos: DataFrame,
    categories: DataFrame,
    quotas: DataFrame,
) -> DataFrame:
    """Compare the number of videos watched with the quota for each user and weight bucket."""
    watched = (
        rule.build_matched_pairs(history, users, videos, categories)
        .groupBy("user_id", rule.weight_bucket().alias("weight_bucket"))
        .agg(*sum_columns("view_count"), count("*").alias("watched_videos"))
    )
    bucket_quotas = rule.with_bucket_quotas(users.select("user_id"), quotas)
    return bucket_quotas.join(watched, ["user_id", "weight_bucket"], "left").select(
        "user_id",
        "weight_bucket",
        or_zero("view_count").alias("view_count"),
        or_zero("watched_videos").alias("watched_videos"),
        "quota",
        when(col("quota") > 0, or_zero("watched_videos") / col("quota")).alias(
            "fulfilment"
        ),
    )


def compute_observed_quotas(
    history: DataFrame, users: DataFrame, videos: DataFrame, categories: DataFrame
) -> DataFrame:
    """Build a quota table from the number of distinct videos each viewer watched per bucket."""
    pairs = rule.build_matched_pairs(history, users, videos, categories)
    bucket = rule.weight_bucket()
    bucket_names = reversed(rule.BUCKET_MIN_SCORES)
    return pairs.groupBy("user_id").agg(
        count("*").cast("int").alias("views_req_for_user"),
        *(
            count_if(bucket == name).cast("int").alias(f"views_from_{name}")
            for name in bucket_names
        ),
    )


def compute_domestic_share_by_bias(
    history: DataFrame, users: DataFrame, videos: DataFrame
) -> DataFrame:
    """Return the mean share of domestic views for each 0.1-wide ``location_bias`` band.

    Viewers are weighted equally, so one high-volume shared account cannot dominate a band.
    """
    views = as_views(history, "user_id").select("user_id", "video_id")
    view_countries = lookup_join(
        views, videos.select("video_id", "country").dropna(), "video_id", "inner"
    )
    bias_band = (least(floor(col("location_bias") * 10), lit(9)) / 10).alias(
        "bias_band"
    )
    valid_users = users.filter(
        col("location_bias").between(0, 1) & isnotnull("location")
    )
    domestic_share = sum_if(col("country") == col("location"), "count") / F.sum("count")
    return (
        view_countries.groupBy("user_id", "country")
        .count()
        .join(valid_users, "user_id")
        .groupBy("user_id", bias_band)
        .agg(domestic_share.alias("home_share"))
        .groupBy("bias_band")
        .agg(count("*").alias("viewers"), avg("home_share").alias("mean_home_share"))
    )


def evaluate_duration_rule(
    history: DataFrame, users: DataFrame, videos: DataFrame
) -> DataFrame:
    """Compare expected and actual minutes watched by tolerance level and duration bucket."""
    tolerance = col("toleration_level")
    tolerance_bucket = when(tolerance < HIGH_TOLERANCE, "low").otherwise("high")
    views = with_user_and_video(
        as_views(history)
        .filter(has_valid_duration())
        .select("user_id", "video_id", "view_duration"),
        users.filter(tolerance.between(0, 1)).select("user_id", tolerance),
        videos.select(
            "video_id",
            "duration",
            lower("duration_bucket").alias("duration_bucket"),
            rule.is_long().alias("is_long"),
        ).dropna(),
        "inner",
    )
    expected = rule.expected_minutes(col("is_long"))
    return views.groupBy(
        tolerance_bucket.alias("toleration_bucket"), "duration_bucket"
    ).agg(
        count("*").alias("view_count"),
        avg(expected).alias("mean_expected"),
        avg("view_duration").alias("mean_actual"),
        avg(F.abs(expected - col("view_duration"))).alias("mean_abs_error"),
    )


def compare_category_ages(
    history: DataFrame, users: DataFrame, videos: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compare each category's target age range with the ages of its distinct viewers."""
    views = as_views(history, "user_id").select("user_id", "video_id")
    catalogue = videos.select("video_id", "category").dropna()
    viewers = (
        lookup_join(views, catalogue, "video_id", "inner")
        .select("user_id", "category")
        .distinct()
    )
    viewer_ages = lookup_join(
        viewers, users.select("user_id", "age").dropna(), "user_id", "inner", views
    )
    age_stats = (
        lookup_join(viewer_ages, categories, "category", "inner", probe=catalogue)
        .groupBy("category")
        .agg(
            count("*").alias("viewers"),
            avg("age").alias("mean_age"),
            stddev_pop("age").alias("sd_age"),
            avg(is_in_age_range(1).cast("int")).alias("share_within_sd"),
            avg(is_in_age_range(2).cast("int")).alias("share_within_two_sd"),
        )
    )
    return categories.join(age_stats, "category", "left").withColumn(
        "viewers", or_zero("viewers")
    )


def _fit_logistic(
    design_matrix: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Fit maximum-likelihood weights by Newton's method, capping each step at one unit of log odds."""
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = design_matrix.T @ (successes - trials * probs)
        neg_hessian = design_matrix.T * (trials * probs * (1 - probs)) @ design_matrix
        step = np.linalg.lstsq(neg_hessian, gradient)[0]
        step_size = np.abs(design_matrix @ step).max(initial=0)
        weights += step / max(step_size, 1)
        if step_size < _NEWTON_TOLERANCE:
            return weights
    warnings.warn(
        f"the weights did not settle in {_NEWTON_STEPS} steps", RuntimeWarning
    )
    return weights
