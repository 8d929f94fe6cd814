"""Estimate reach, quantiles and heavy hitters with Spark's sketch aggregates.

Each task aggregates its rows in bounded memory and only the sketches are shuffled, so large or
skewed groups are not a problem.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from viewtrail import schemas
from viewtrail.functions.measures import sum_columns
from viewtrail.functions.viewing import as_views, has_valid_duration, view_month
from viewtrail.operators.joins import lookup_join
from viewtrail.sources.files import join_path
from viewtrail.sources.formats import read_table, write_parquet

# 2**15 registers keep a sketch within 32 KiB, with a standard error of 0.6%.
REACH_PRECISION = 15
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_RANK_ERROR = 0.001


def reach_summaries(history: DataFrame, videos: DataFrame) -> DataFrame:
    """Compute the view count and a HyperLogLog ``sketch`` of viewers per category and month."""
    views = as_views(history, "user_id", "view_date").select(
        "user_id", "video_id", "view_date"
    )
    return (
        lookup_join(
            views, videos.select("video_id", "category").dropna(), "video_id", "inner"
        )
        .groupBy("category", view_month().alias("month"))
        .agg(
            count("*").alias("view_count"),
            hll_sketch_agg("user_id", REACH_PRECISION).alias("sketch"),
        )
    )


def reach(summaries: DataFrame, period: Column) -> DataFrame:
    """Roll up views and estimated viewers by category and ``period``, any function of ``month``."""
    approx_viewers = hll_sketch_estimate(hll_union_agg("sketch")).alias(
        "approx_viewers"
    )
    return summaries.groupBy("category", period.alias("month")).agg(
        *sum_columns("view_count"), approx_viewers
    )


def run_reach_build(
    spark: SparkSession, videos_path: str, history_path: str, output_dir: str
) -> DataFrame:
    """Write viewer sketches per category and month to ``reach_summaries``.

    Returns the monthly reach, plus the overall reach in rows with a null month.
    """
    summaries = reach_summaries(
        read_table(spark, history_path, schemas.VIEW),
        read_table(spark, videos_path, schemas.VIDEO),
    )
    saved_summaries = write_parquet(summaries, join_path(output_dir, "reach_summaries"))
    return reach(saved_summaries, col("month")).unionByName(
        reach(saved_summaries, lit(None).cast("date"))
    )


def estimate_duration_quantiles(history: DataFrame, videos: DataFrame) -> DataFrame:
    """Estimate view duration quantiles per category and duration bucket."""
    valid_views = (
        as_views(history)
        .filter(has_valid_duration())
        .select("video_id", "view_duration")
    )
    video_attributes = videos.select("video_id", "category", "duration_bucket")
    accuracy = math.ceil(1 / QUANTILE_RANK_ERROR)
    estimates = percentile_approx("view_duration", list(QUANTILES.values()), accuracy)
    return (
        lookup_join(valid_views, video_attributes, "video_id", "inner")
        .groupBy("category", "duration_bucket")
        .agg(
            count("*").alias("view_count"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def find_heavy_hitter_videos(history: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find all videos with at least ``min_share`` of a month's views, and none below half of that.

    The frequent-items sketch has an error of at most 3.5 * monthly views / number of counters.
    The counter count keeps that error below a quarter of the ``min_share`` threshold.
    """
    num_counters = math.ceil(16 / min_share)
    num_candidates = math.ceil(2 / min_share)
    top_k = call_function(
        "approx_top_k", col("video_id"), lit(num_candidates), lit(num_counters)
    )
    views_by_month = as_views(history, "video_id", "view_date").groupBy(
        view_month().alias("month")
    )
    return (
        views_by_month.agg(count("*").alias("month_views"), top_k.alias("top"))
        .select("month", "month_views", inline("top").alias("video_id", "approx_views"))
        .filter(col("approx_views") >= 0.75 * min_share * col("month_views"))
        .select("month", "video_id", "month_views", "approx_views")
    )
