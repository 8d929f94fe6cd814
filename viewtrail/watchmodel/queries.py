"""Run the watch model's jobs and experiments on a site's data directory."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtrail.sources.scratch import create_scratch_folder
from viewtrail.sources.site import Site
from viewtrail.watchmodel import ranking
from viewtrail.watchmodel.catalogue import FEATURES
from viewtrail.watchmodel.examples import TrainingData, compute_split_sizes
from viewtrail.watchmodel.settings import TrainingConfig
from viewtrail.watchmodel.training import kept_pairs
from viewtrail.watchmodel.trial import Experiment

THRESHOLDS = range(-2, 11)
SMOOTHINGS = (0.0, 0.5, 1.0, 10.0)
KEEP_FRACTIONS = (0.25, 0.5, 0.75, 1.0)


def nb_split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's watched and unwatched examples in the training and test splits."""
    return compute_split_sizes(*Site(spark, data_dir).viewing())


def nb_top_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten unwatched test videos by margin."""
    return ranking.recommend_top_unwatched(
        Experiment(_load_training_data(spark, data_dir))
    )


def nb_user_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's ROC AUC on the test videos."""
    return ranking.compute_user_auc(Experiment(_load_training_data(spark, data_dir)))


def _load_training_data(spark: SparkSession, data_dir: str) -> TrainingData:
    return TrainingData(*Site(spark, data_dir).viewing())
