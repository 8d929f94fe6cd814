"""Publish the standard reports from a site's data directory, individually or all together."""

from pyspark.sql import DataFrame, SparkSession

from viewtrail.reports import publishing
from viewtrail.reports.counts import ViewCounts
from viewtrail.sources.scratch import create_scratch_folder
from viewtrail.sources.site import Site


def statistical_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined rows of all ten reports."""
    site = Site(spark, data_dir)
    input_paths = (
        site.categories.path,
        site.users.path,
        site.videos.path,
        site.history.path,
    )
    return publishing.run_reports(
        spark, *input_paths, create_scratch_folder(spark, "reports")
    )


def top_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten users with the most views."""
    return _publish(publishing.BUSIEST_USERS, spark, data_dir)


def views_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank viewer countries by view count."""
    return _publish(publishing.LOCATIONS, spark, data_dir)


def top_us_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five categories most viewed by US users."""
    return _publish(publishing.LOCAL_CATEGORIES, spark, data_dir)


def top_duration_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four most viewed duration buckets."""
    return _publish(publishing.LENGTHS, spark, data_dir)


def top_videos_since_2021(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed videos since the start of 2021."""
    return _publish(publishing.RECENT_HITS, spark, data_dir)


def top_resolutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three resolution preferences with the most views."""
    return _publish(publishing.RESOLUTIONS, spark, data_dir)


def least_viewed_categories_female(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five categories least viewed by users with gender F."""
    return _publish(publishing.NEGLECTED_CATEGORIES, spark, data_dir)


def views_by_month_2021(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the months of 2021 by view count."""
    return _publish(publishing.MONTHS, spark, data_dir)


def views_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all viewed categories by view count."""
    return _publish(publishing.CATEGORIES, spark, data_dir)


def views_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank viewer occupations by view count."""
    return _publish(publishing.OCCUPATIONS, spark, data_dir)


def _publish(
    report: publishing.Report, spark: SparkSession, data_dir: str
) -> DataFrame:
    site = Site(spark, data_dir)
    counts = ViewCounts(site.history.read(), site.users.read(), site.videos.read())
    return report.publish(counts, create_scratch_folder(spark, "reports"))
