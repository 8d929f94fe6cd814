"""Generate an experiment's watch history from each user's quota per affinity bucket.

Videos are indexed by country and category (``shelf``), so each bucket of a user profile
(``taste``) maps to a few contiguous index ranges. Each view samples an offset in its bucket and
looks up the video by index. Cost scales with the views generated, not with users times videos.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    expr,
    floor,
    lead,
    least,
    lit,
    stack,
    struct,
    when,
)

from viewtrail import schemas
from viewtrail.affinity import rule
from viewtrail.affinity.sampling import SAMPLE_SEED, write_samples
from viewtrail.affinity.selections import explode_matching_categories
from viewtrail.functions.draws import random_index, random_bits, standard_normal
from viewtrail.functions.measures import null_as_false
from viewtrail.operators.joins import lookup_join
from viewtrail.operators.lists import RankedLists
from viewtrail.operators.ranges import explode_range
from viewtrail.operators.stacking import union_by_name
from viewtrail.session import run_concurrently
from viewtrail.sources.experiment import Experiment
from viewtrail.sources.formats import read_table, write_csv
from viewtrail.sources.scratch import materialize

# View dates are the base date plus a normally distributed offset in days.
BASE_DATE = datetime.date(2021, 1, 20)
MEAN_OFFSET_DAYS = 100
STDDEV_OFFSET_DAYS = 10

_BUCKET_KEYS = ("taste", "weight_bucket")
_VIEW_KEYS = ("user_id", "weight_bucket", "slot")


def generate_history(
    users: DataFrame,
    videos: DataFrame,
    categories: DataFrame,
    quotas: DataFrame,
    seed: int = SAMPLE_SEED,
    fill_quota: bool = False,
    long_buckets: Sequence[str] = rule.LONG_BUCKETS,
) -> DataFrame:
    """Sample distinct videos per user and bucket, and assign each view a date and a duration.

    Each bucket yields ``quota - 1`` views, or ``quota`` with ``fill_quota``, capped at its video
    count. The result is deterministic for a given seed, regardless of partitioning.
    """
    profile_key = struct(*rule.USER_MATCH_COLUMNS).alias("taste")
    profiles = (
        users.select(*rule.USER_MATCH_COLUMNS).distinct().select("*", profile_key)
    )
    keyed_videos = videos.select(
        struct(*rule.VIDEO_MATCH_COLUMNS).alias("shelf"),
        "video_id",
        "duration",
        rule.is_long(long_buckets).alias("is_long"),
    )
    video_lists, matching_categories = run_concurrently(
        users.sparkSession,
        lambda: RankedLists(
            keyed_videos, "shelf", [random_bits(seed, "shelf", "video_id")]
        ),
        lambda: explode_matching_categories(profiles, categories),
    )
    bucket_ranges = materialize(
        _build_bucket_ranges(profiles, matching_categories, video_lists.extents),
        "stretches",
    )
    bucket_quotas = rule.with_bucket_quotas(
        users.select("user_id", "toleration_level", profile_key), quotas
    )
    target_views = col("quota").cast("long") - (0 if fill_quota else 1)
    sampled_views = video_lists.fetch(
        video_lists.settled(
            _sample_video_numbers(bucket_quotas, target_views, bucket_ranges, seed)
        )
    )
    offset_days = floor(
        MEAN_OFFSET_DAYS
        + STDDEV_OFFSET_DAYS * standard_normal(seed, "view_date", *_VIEW_KEYS)
    )
    return sampled_views.select(
        col("user_id").alias("wh_user_id"),
        "weight_bucket",
        col("slot").cast("int"),
        col("video_id").alias("wh_video_id"),
        date_add(lit(BASE_DATE), offset_days.cast("int")).alias("view_date"),
        rule.expected_minutes(col("is_long")).alias("view_duration"),
    )


def run_history_generation(
    spark: SparkSession,
    categories_path: str,
    users_path: str,
    videos_path: str,
    quotas_path: str,
    experiment_dir: str,
    *,
    user_fraction: float = 1.0,
    video_fraction: float = 1.0,
    seed: int = SAMPLE_SEED,
    fill_quota: bool = False,
    long_buckets: Sequence[str] = rule.LONG_BUCKETS,
) -> DataFrame:
    """Sample users and videos into an experiment folder and write their generated history to ``wh``.

    For videos in ``long_buckets``, the completion rate is the user's ``toleration_level``. The
    returned views also include ``weight_bucket`` and ``slot``.
    """
    experiment = Experiment(experiment_dir)
    users, videos = write_samples(
        spark, users_path, videos_path, experiment, user_fraction, video_fraction, seed
    )
    categories = read_table(spark, categories_path, schemas.CATEGORY)
    quotas = read_table(spark, quotas_path, schemas.QUOTA)
    history = generate_history(
        users, videos, categories, quotas, seed, fill_quota, long_buckets
    )
    views = materialize(history, "views")
    write_csv(views.select(*schemas.VIEW.names), experiment.history)
    return views


def _build_bucket_ranges(
    profiles: DataFrame, matching_categories: DataFrame, extents: DataFrame
) -> DataFrame:
    """Split the video index into contiguous ranges per profile, each within a single bucket.

    High-scoring (country, category) groups form the high bucket. Remaining videos are mid if they
    are from the user's country and low otherwise. ``supply`` is the bucket's video count, and
    ``before`` is the number of videos in its preceding ranges.
    """
    stop = (col("list_start") + col("list_size")).alias("stop")
    group_ranges = extents.select("shelf.*", col("list_start").alias("start"), stop)
    country_ranges = group_ranges.groupBy(col("country").alias("location")).agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )
    full_range = {"start": lit(0), "stop": group_ranges.agg(F.max("stop")).scalar()}
    high_ranges = (
        lookup_join(matching_categories, group_ranges, "category", "inner")
        .withColumn("location_match", null_as_false(col("location") == col("country")))
        .filter(rule.weight_bucket() == "high")
    )
    boundaries = union_by_name(
        _explode_range_boundaries(profiles.withColumns(full_range), "low"),
        _explode_range_boundaries(
            lookup_join(profiles, country_ranges, "location", "inner"), "mid"
        ),
        _explode_range_boundaries(high_ranges, "high"),
    )
    profile_window = Window.partitionBy("taste").orderBy("start")
    active_buckets = (
        when(F.sum(name).over(profile_window) > 0, name)
        for name in rule.BUCKET_MIN_SCORES
    )
    bucket_ranges = boundaries.select(
        "taste",
        coalesce(*active_buckets).alias("weight_bucket"),
        "start",
        (lead("start").over(profile_window) - col("start")).alias("length"),
    ).filter(col("length") > 0)
    bucket_window = Window.partitionBy(*_BUCKET_KEYS)
    preceding_count = F.sum("length").over(bucket_window.orderBy("start")) - col(
        "length"
    )
    return bucket_ranges.withColumns(
        {"before": preceding_count, "supply": F.sum("length").over(bucket_window)}
    )


def _explode_range_boundaries(ranges: DataFrame, bucket_name: str) -> DataFrame:
    """Emit two rows per range, with the ``bucket_name`` column 1 at its start and -1 at its stop."""
    boundaries = stack(lit(2), "start", lit(1), "stop", lit(-1)).alias(
        "start", bucket_name
    )
    return ranges.withColumn("start", col("start").cast("long")).select(
        "taste", boundaries
    )


def _sample_video_numbers(
    bucket_quotas: DataFrame, target_views: Column, bucket_ranges: DataFrame, seed: int
) -> DataFrame:
    """Return one row per view to generate, with the sampled video's index in ``number``."""
    bucket_sizes = bucket_ranges.filter(col("before") == 0).select(
        *_BUCKET_KEYS, "supply"
    )
    active_quotas = bucket_quotas.filter(target_views > 0)
    sample_sizes = lookup_join(active_quotas, bucket_sizes, _BUCKET_KEYS, "inner")
    sample_sizes = sample_sizes.withColumn("picks", least(target_views, "supply")).drop(
        "quota"
    )
    slots = explode_range(sample_sizes, lit(1), col("picks") + 1, "slot")
    sampled_offsets = slots.withColumn("place", _sample_bucket_offset(seed)).drop(
        "supply", "picks"
    )
    offset_in_range = col("place") - col("before")
    return (
        lookup_join(
            sampled_offsets, bucket_ranges, _BUCKET_KEYS, "inner", probe=active_quotas
        )
        .filter((offset_in_range >= 0) & (offset_in_range < col("length")))
        .select(
            *_VIEW_KEYS,
            "toleration_level",
            (col("start") + offset_in_range).alias("number"),
        )
    )


def _sample_bucket_offset(seed: int) -> Column:
    """Sample an offset that is unique among the user's slots in the bucket.

    Uses stratified sampling with one stratum per slot. A random circular shift per user and
    bucket gives every video the same selection probability.
    """
    stratum = col("slot") - 1
    base_size = expr("supply div picks")
    remainder = expr("supply % picks")
    offset_in_stratum = random_index(
        base_size + (stratum < remainder).cast("int"), seed, "place", *_VIEW_KEYS
    )
    shift = random_index(col("supply"), seed, "turn", "user_id", "weight_bucket")
    return (
        stratum * base_size + least(stratum, remainder) + offset_in_stratum + shift
    ) % col("supply")
