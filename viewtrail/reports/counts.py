"""View count aggregates used by the standard reports.

Watch history is aggregated by user or video before joining dimension attributes. Both sides of
those joins then have one row per key, which avoids skew from heavy users and viral videos.
"""

import datetime
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    posexplode,
    when,
)

from viewtrail.functions.measures import sum_columns
from viewtrail.functions.viewing import as_views, view_month
from viewtrail.operators.joins import lookup_join
from viewtrail.sources.scratch import materialize_all


@dataclass
class ViewCounts:
    """Lazily built aggregates of ``history``. A view is a row with a non-null user id.

    ``year`` sets the period of the monthly and top-video reports. ``location`` and ``gender``
    are exact-match filters for the two audience segments that have their own category report.
    """

    history: DataFrame
    users: DataFrame
    videos: DataFrame
    year: int = 2021
    location: str = "US"
    gender: str = "F"

    @cached_property
    def user_views(self) -> DataFrame:
        """Total views and views with a non-null video id, per user id (including null)."""
        return (
            as_views(self.history)
            .groupBy("user_id")
            .agg(
                count("user_id").alias("views"), count("video_id").alias("video_views")
            )
        )

    @cached_property
    def per_user(self) -> DataFrame:
        """``user_views`` joined with the user attributes that reports group by."""
        user_attrs = self.users.select(
            "user_id", "location", "resolution_preference", "occupation"
        )
        return self.user_views.join(user_attrs, "user_id", "left")

    @cached_property
    def video_views(self) -> DataFrame:
        """Total views, plus rows and views from ``year`` onward, per video id (including null).

        ``monthly`` is an array of view counts by month of ``year``, null for months with no rows.
        """
        is_recent = col("view_date") >= datetime.date(self.year, 1, 1)
        is_view = isnotnull("user_id")
        months = (datetime.date(self.year, month, 1) for month in range(1, 13))
        monthly_views = (
            F.sum(when(col("month") == month, is_view.cast("int"))) for month in months
        )
        return (
            as_views(self.history)
            .withColumn("month", view_month())
            .groupBy("video_id")
            .agg(
                count("user_id").alias("views"),
                count_if(is_recent).alias("recent_rows"),
                count_if(is_recent & is_view).alias("recent_views"),
                array(*monthly_views).alias("monthly"),
            )
        )

    @cached_property
    def per_video(self) -> DataFrame:
        """``video_views`` joined with the video attributes that reports group by."""
        video_attrs = self.videos.select("video_id", "category", "duration_bucket")
        return self.video_views.join(video_attrs, "video_id", "left")

    @cached_property
    def per_audience(self) -> DataFrame:
        """Views from the ``location`` and ``gender`` segments per video id, with its category."""
        audience = self.users.select(
            "user_id",
            (col("location") == self.location).alias("in_location"),
            (col("gender") == self.gender).alias("of_gender"),
        ).filter(col("in_location") | col("of_gender"))
        views = as_views(self.history, "user_id").select("user_id", "video_id")
        counts = (
            lookup_join(views, audience, "user_id", "inner")
            .groupBy("video_id")
            .agg(
                count_if("in_location").alias("location_views"),
                count_if("of_gender").alias("gender_views"),
            )
        )
        return counts.join(
            self.videos.select("video_id", "category"), "video_id", "left"
        )

    @cached_property
    def per_month(self) -> DataFrame:
        """View counts per month of ``year``, omitting months with no rows."""
        date_range = datetime.date(self.year, 1, 1), datetime.date(self.year, 12, 31)
        return (
            self.history.filter(col("view_date").between(*date_range))
            .groupBy(view_month().alias("first_day"))
            .agg(count("wh_user_id").alias("views"))
        )

    def store(self) -> None:
        """Materialize the aggregates shared by several reports to avoid recomputing them."""
        self.per_user, self.per_video, self.per_audience = materialize_all(
            user_views=self.per_user,
            video_views=self.per_video,
            audience_views=self.per_audience,
        )
        self.user_views, self.video_views = self.per_user, self.per_video
        monthly_views = self.per_video.select(
            posexplode("monthly").alias("earlier", "views")
        ).dropna()
        first_day = add_months(lit(datetime.date(self.year, 1, 1)), "earlier")
        self.per_month = monthly_views.groupBy(first_day.alias("first_day")).agg(
            *sum_columns("views")
        )
