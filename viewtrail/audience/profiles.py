"""Per-user and per-video summary metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from viewtrail.functions.measures import or_zero, sum_if, sum_columns
from viewtrail.functions.viewing import (
    as_views,
    has_valid_duration,
    sum_minutes_watched,
)
from viewtrail.operators.joins import lookup_join
from viewtrail.operators.medians import exact_median


def user_profiles(history: DataFrame, users: DataFrame, videos: DataFrame) -> DataFrame:
    """Compute each user's viewing totals, top category, and domestic and interest view shares."""
    views = as_views(history, "user_id")
    pairs = views.groupBy("user_id", "video_id").agg(
        count("*").alias("view_count"), sum_minutes_watched().alias("minutes")
    )
    catalogue = videos.select("video_id", "category", "country")
    enriched_pairs = lookup_join(pairs, catalogue, "video_id", probe=views)
    per_category_country = enriched_pairs.groupBy("user_id", "category", "country").agg(
        *sum_columns("view_count", "minutes"),
        count("video_id").alias("distinct_videos"),
    )
    user_attributes = users.select("user_id", "location", "interest")
    measures = sum_columns("view_count", "distinct_videos", "minutes")
    per_category = (
        lookup_join(
            per_category_country, user_attributes, "user_id", "inner", probe=views
        )
        .groupBy("user_id", "interest", "category")
        .agg(*measures, *_count_attribute_matches("country", "location", "home"))
    )
    category_sort_key = when(
        isnotnull("category"), struct(-col("view_count"), "category")
    )
    per_user = per_category.groupBy("user_id").agg(
        *measures,
        *sum_columns("home_views", "home_comparable"),
        *_count_attribute_matches("category", "interest", "interest"),
        F.min(category_sort_key)["category"].alias("top_category"),
    )
    activity = views.groupBy("user_id").agg(
        count_distinct("view_date").alias("active_days"),
        F.max("view_date").alias("last_view"),
    )
    summaries = user_attributes.join(per_user, "user_id", "left").join(
        activity, "user_id", "left"
    )
    zero_fill_columns = ("view_count", "distinct_videos", "active_days", "minutes")
    return summaries.select(
        "user_id",
        *(or_zero(name).alias(name) for name in zero_fill_columns),
        "last_view",
        "top_category",
        try_divide("home_views", "home_comparable").alias("home_share"),
        try_divide("interest_views", "interest_comparable").alias("interest_share"),
    )


def compute_video_engagement(history: DataFrame, videos: DataFrame) -> DataFrame:
    """Compute each video's reach, returning viewers, median minutes and mean completion rate."""
    catalogue = videos.select("video_id", "duration")
    views = as_views(history, "video_id").drop("loaded_at")
    completion = when(
        has_valid_duration() & (col("duration") > 0),
        least(try_divide("view_duration", "duration"), lit(1.0)),
    )
    per_viewer = (
        lookup_join(views, catalogue, "video_id", "inner")
        .groupBy("video_id", "user_id")
        .agg(
            count("*").alias("view_count"),
            (F.max("view_date") > F.min("view_date")).alias("returned"),
            F.sum(completion).alias("completed"),
            count(completion).alias("measured"),
        )
    )
    per_video = per_viewer.groupBy("video_id").agg(
        *sum_columns("view_count", "completed", "measured"),
        count("user_id").alias("viewers"),
        count_if(isnotnull("user_id") & col("returned")).alias("returning_viewers"),
    )
    medians = exact_median(
        views.filter(has_valid_duration()), "video_id", "view_duration"
    )
    summaries = catalogue.join(per_video, "video_id", "left").join(
        medians, "video_id", "left"
    )
    return summaries.select(
        "video_id",
        *(
            or_zero(name).alias(name)
            for name in ("view_count", "viewers", "returning_viewers")
        ),
        col("median").alias("median_minutes"),
        try_divide("completed", "measured").alias("mean_completion"),
    )


def _count_attribute_matches(
    video_column: str, user_column: str, prefix: str
) -> list[Column]:
    """Count the views where the two columns are equal, and those where both are non-null."""
    is_match = col(video_column) == col(user_column)
    return [
        sum_if(is_match, "view_count").alias(f"{prefix}_views"),
        sum_if(is_match.isNotNull(), "view_count").alias(f"{prefix}_comparable"),
    ]
