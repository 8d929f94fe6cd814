"""Entry points that run the dimension builds on a site's data directory."""

from pyspark.sql import DataFrame, SparkSession

from viewtrail.dimensions import categories, interests, quotas
from viewtrail.sources.scratch import create_scratch_folder
from viewtrail.sources.site import Site


def build_category_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension of published categories with their codes and target audiences."""
    site = Site(spark, data_dir)
    input_paths = site.category_documents.path, site.categories.path
    return categories.run_category_build(
        spark, *input_paths, create_scratch_folder(spark, "dimensions")
    )


def build_user_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each user's requested views across affinity buckets using the default shares."""
    site = Site(spark, data_dir)
    input_paths = site.users.path, site.quotas.path
    return quotas.run_quota_build(
        spark, *input_paths, create_scratch_folder(spark, "dimensions")
    )


def draw_user_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each user's requested views across affinity buckets using random per-user shares."""
    site = Site(spark, data_dir)
    return quotas.split_at_random(
        quotas.get_requested_views(site.users.read(), site.quotas.read())
    )


def assign_user_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user an interest sampled from the categories that match their age."""
    site = Site(spark, data_dir)
    return interests.assign_interests(site.users.read(), site.categories.read())
