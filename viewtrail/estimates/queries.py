"""Entry points that run the approximate queries on a site's data directory."""

from pyspark.sql import DataFrame, SparkSession

from viewtrail.estimates import preview, sketches
from viewtrail.sources.scratch import create_scratch_folder
from viewtrail.sources.site import Site


def approx_viewer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct viewers of each category, per month and overall."""
    site = Site(spark, data_dir)
    input_paths = site.videos.path, site.history.path
    return sketches.run_reach_build(
        spark, *input_paths, create_scratch_folder(spark, "reach")
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of view duration."""
    site = Site(spark, data_dir)
    return sketches.estimate_duration_quantiles(site.history.read(), site.videos.read())


def approx_heavy_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's heavy-hitter videos with their estimated view counts."""
    return sketches.find_heavy_hitter_videos(Site(spark, data_dir).history.read())


def sampled_category_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate views per category from a sample of 10,000 history rows."""
    site = Site(spark, data_dir)
    return preview.preview_categories(site.history.read(), site.videos.read())
