"""Entry points that run the audience analyses on a site's data folder."""

from pyspark.sql import DataFrame, SparkSession

from viewtrail.audience import breakdowns, profiles, trends
from viewtrail.sources.scratch import create_scratch_folder
from viewtrail.sources.site import Site


def distinct_viewers_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct viewers and views for each dimension of the standard reports."""
    return breakdowns.count_viewers_by_dimension(*Site(spark, data_dir).viewing())


def category_share_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of views by gender."""
    return breakdowns.compute_category_shares_by_gender(
        *Site(spark, data_dir).viewing()
    )


def views_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views, viewers and minutes by location, category and month, with all subtotals."""
    site = Site(spark, data_dir)
    input_paths = site.users.path, site.videos.path, site.history.path
    return breakdowns.run_cube_build(
        spark, *input_paths, create_scratch_folder(spark, "cube")
    )


def user_viewing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a viewing profile for each user."""
    return profiles.user_profiles(*Site(spark, data_dir).viewing())


def video_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's reach, returning viewers and completion rate."""
    site = Site(spark, data_dir)
    return profiles.compute_video_engagement(site.history.read(), site.videos.read())


def weekly_trending_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten videos for each week and location."""
    site = Site(spark, data_dir)
    return trends.rank_weekly_videos(site.history.read(), site.users.read())


def rising_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weeks in which a video's audience at least triples."""
    return trends.find_rising_videos(Site(spark, data_dir).history.read())


def rolling_active_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active viewers over rolling 1-, 7- and 28-day windows for each day."""
    return trends.count_active_viewers(Site(spark, data_dir).history.read())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly viewer retention for each first-view cohort."""
    return trends.compute_cohort_retention(Site(spark, data_dir).history.read())
