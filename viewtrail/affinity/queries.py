"""Entry points that run the affinity jobs on a site's data folder."""

from pyspark.sql import DataFrame, SparkSession

from viewtrail.affinity import calibrating, generating, recommending, sampling, sizing
from viewtrail.sources.scratch import create_scratch_folder
from viewtrail.sources.site import Site


def experiment_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 5% sample of the users and of the videos, and return the sampled ids."""
    site = Site(spark, data_dir)
    input_paths = site.users.path, site.videos.path
    return sampling.run_sampling(
        spark, *input_paths, create_scratch_folder(spark, "experiment")
    )


def generate_watch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a quota-based watch history from all users and videos."""
    site = Site(spark, data_dir)
    input_paths = (
        site.categories.path,
        site.users.path,
        site.videos.path,
        site.quotas.path,
    )
    return generating.run_history_generation(
        spark, *input_paths, create_scratch_folder(spark, "experiment")
    )


def affinity_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the video count and quota shortfall for each user and bucket."""
    site = Site(spark, data_dir)
    tables = site.users, site.videos, site.categories, site.quotas
    return sizing.bucket_supply(*(table.read() for table in tables))


def affinity_video_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's potential audience by bucket."""
    site = Site(spark, data_dir)
    return sizing.compute_video_audiences(
        site.users.read(), site.videos.read(), site.categories.read()
    )


def affinity_top_unwatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten unwatched videos by affinity score."""
    site = Site(spark, data_dir)
    return recommending.top_unwatched(*site.viewing(), site.categories.read())


def affinity_watch_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed watch rate of user-video pairs for each combination of match flags."""
    site = Site(spark, data_dir)
    return calibrating.compute_watch_rates(*site.viewing(), site.categories.read())


def learn_affinity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each match flag's contribution to the log odds of watching."""
    return calibrating.fit_affinity_weights(affinity_watch_rates(spark, data_dir))


def quota_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's viewing in each bucket with their quota."""
    site = Site(spark, data_dir)
    return calibrating.compute_quota_fulfilment(
        *site.viewing(), site.categories.read(), site.quotas.read()
    )


def observed_user_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive quotas from observed views, for generating a similar synthetic history."""
    site = Site(spark, data_dir)
    return calibrating.compute_observed_quotas(*site.viewing(), site.categories.read())


def location_bias_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare users' stated location bias with their observed share of domestic views."""
    return calibrating.compute_domestic_share_by_bias(*Site(spark, data_dir).viewing())


def expected_view_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well the tolerance rule predicts minutes watched."""
    return calibrating.evaluate_duration_rule(*Site(spark, data_dir).viewing())


def category_age_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's target age range with its viewers' ages."""
    site = Site(spark, data_dir)
    return calibrating.compare_category_ages(*site.viewing(), site.categories.read())
