"""Named queries that run the pipelines on the tables and deliveries in a site's data directory."""

from pyspark.sql import DataFrame, SparkSession

from viewtrail.plans.end_to_end import run_end_to_end
from viewtrail.plans.refresh import run_delivery_refresh
from viewtrail.plans.seeding import run_seeded_experiment
from viewtrail.sources.scratch import create_scratch_folder
from viewtrail.sources.site import Site


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on a 5% sample of users and videos and return each output's row count."""
    return run_end_to_end(
        spark, create_scratch_folder(spark, "run"), input_dir=data_dir
    )


def seed_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's generated interest, quotas and view count, treating no video as long."""
    site = Site(spark, data_dir)
    experiment_dir = create_scratch_folder(spark, "experiment")
    inputs = site.users.path, site.videos.path, site.categories.path
    return run_seeded_experiment(spark, *inputs, experiment_dir, long_buckets=())


def delivery_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all deliveries and return the ten reports' rows with previous positions and counts."""
    site = Site(spark, data_dir)
    base_tables = site.categories, site.users, site.videos, site.history
    inputs = *base_tables, site.user_lines, site.video_rows, site.history_lines
    paths = (table.path for table in inputs)
    return run_delivery_refresh(spark, *paths, create_scratch_folder(spark, "refresh"))
