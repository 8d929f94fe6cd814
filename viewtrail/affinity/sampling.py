"""Sample users and videos for an experiment and write them to its folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from viewtrail import schemas
from viewtrail.operators.sampling import sample_by_key
from viewtrail.session import run_concurrently
from viewtrail.sources.experiment import Experiment
from viewtrail.sources.files import check_input_outside_output
from viewtrail.sources.formats import read_table, write_csv

SAMPLE_FRACTION = 0.05
SAMPLE_SEED = 1


def write_samples(
    spark: SparkSession,
    users_path: str,
    videos_path: str,
    experiment: Experiment,
    user_fraction: float,
    video_fraction: float,
    seed: int,
) -> list[DataFrame]:
    """Write user and video samples with all their columns, and return both as written."""
    check_input_outside_output(spark, users_path, experiment.users)
    check_input_outside_output(spark, videos_path, experiment.videos)
    users = read_table(spark, users_path, schemas.USER)
    videos = read_table(spark, videos_path, schemas.VIDEO)
    user_sample = sample_by_key(users, "user_id", user_fraction, seed)
    video_sample = sample_by_key(videos, "video_id", video_fraction, seed)
    return run_concurrently(
        spark,
        partial(write_csv, user_sample, experiment.users),
        partial(write_csv, video_sample, experiment.videos),
    )


def run_sampling(
    spark: SparkSession,
    users_path: str,
    videos_path: str,
    experiment_dir: str,
    *,
    user_fraction: float = SAMPLE_FRACTION,
    video_fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Write reproducible samples as CSV to ``user`` and ``video``, and return the sampled ids."""
    experiment = Experiment(experiment_dir)
    users, videos = write_samples(
        spark, users_path, videos_path, experiment, user_fraction, video_fraction, seed
    )
    return _select_entity_ids(users, "user").unionByName(
        _select_entity_ids(videos, "video")
    )


def _select_entity_ids(df: DataFrame, entity: str) -> DataFrame:
    return df.select(lit(entity).alias("entity"), col(f"{entity}_id").alias("id"))
