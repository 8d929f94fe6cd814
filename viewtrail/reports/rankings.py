"""The ten report rankings, ordered by ``position``. Ties are broken by label, nulls last."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    broadcast,
    col,
    date_format,
    desc,
    isnotnull,
)

from viewtrail.operators.ranking import top_rows
from viewtrail.reports.counts import ViewCounts


def busiest_users(counts: ViewCounts, limit: int = 10) -> DataFrame:
    """Return the top users by views with a non-null video id, including name and location."""
    videos_watched = col("video_views").alias("number_of_videos_watched")
    user_counts = counts.user_views.filter(isnotnull("user_id")).select(
        "user_id", videos_watched
    )
    return _top_ids_with_details(
        user_counts, counts.users.select("user_id", "first", "last", "location"), limit
    )


def locations(counts: ViewCounts) -> DataFrame:
    """Rank viewer countries by views. ``number_of_users`` counts views, not distinct users."""
    return _rank_by_views(counts.per_user, "location", "views", "number_of_users")


def favourite_local_categories(counts: ViewCounts, limit: int = 5) -> DataFrame:
    """Return the categories most viewed by users in ``counts.location``."""
    viewed_videos = counts.per_audience.filter(col("location_views") > 0)
    return _rank_by_views(
        viewed_videos, "category", "location_views", "view_count", limit
    )


def duration_buckets(counts: ViewCounts, limit: int = 4) -> DataFrame:
    """Return the most viewed duration buckets. ``user_count`` counts views, not distinct users."""
    videos = counts.per_video.withColumnRenamed("duration_bucket", "video_duration")
    return _rank_by_views(videos, "video_duration", "views", "user_count", limit)


def recent_hits(counts: ViewCounts, limit: int = 10) -> DataFrame:
    """Return the most viewed videos since the start of ``counts.year``, with their titles."""
    viewed_videos = counts.video_views.filter(
        isnotnull("video_id") & (col("recent_rows") > 0)
    )
    video_counts = viewed_videos.select(
        "video_id", col("recent_views").alias("view_count")
    )
    return _top_ids_with_details(
        video_counts, counts.videos.select("video_id", "title"), limit
    )


def resolutions(counts: ViewCounts, limit: int = 3) -> DataFrame:
    """Return the top resolution preferences. ``user_count`` counts views, not distinct users."""
    return _rank_by_views(
        counts.per_user, "resolution_preference", "views", "user_count", limit
    )


def neglected_categories(counts: ViewCounts, limit: int = 5) -> DataFrame:
    """Return the least viewed categories for ``counts.gender``, excluding zero counts."""
    viewed_videos = counts.per_audience.filter(col("gender_views") > 0)
    return _rank_by_views(
        viewed_videos, "category", "gender_views", "view_count", limit, rising=True
    )


def months(counts: ViewCounts) -> DataFrame:
    """Rank the months of ``counts.year`` by views, breaking ties by earliest month."""
    return top_rows(counts.per_month, [desc("views"), "first_day"], 12).select(
        "position",
        date_format("first_day", "MMMM").alias("month"),
        col("views").alias("view_count"),
    )


def categories(counts: ViewCounts) -> DataFrame:
    """Rank all viewed categories by views. ``number_of_users`` counts views, not distinct users."""
    return _rank_by_views(counts.per_video, "category", "views", "number_of_users")


def occupations(counts: ViewCounts) -> DataFrame:
    """Rank viewer occupations by views."""
    return _rank_by_views(counts.per_user, "occupation", "views", "view_count")


def _top_ids_with_details(
    counts: DataFrame, details: DataFrame, limit: int
) -> DataFrame:
    """Return the top ids by count with their details. Only the top rows are broadcast."""
    key, measure = counts.columns
    sort_cols = [desc(measure), key]
    top_counts = counts.orderBy(*sort_cols).limit(limit)
    top_details = details.join(broadcast(top_counts), key, "semi")
    enriched = top_counts.join(broadcast(top_details), key, "left")
    return top_rows(enriched.select(*details.columns, measure), sort_cols, limit)


def _rank_by_views(
    counts: DataFrame,
    label_col: str,
    views_col: str,
    measure_col: str,
    limit: int | None = None,
    rising: bool = False,
) -> DataFrame:
    """Rank ``label_col`` values by the sum of ``views_col``, aliased as ``measure_col``."""
    totals = counts.groupBy(label_col).agg(F.sum(views_col).alias(measure_col))
    measure_order = asc(measure_col) if rising else desc(measure_col)
    return top_rows(totals, [measure_order, asc_nulls_last(label_col)], limit)
