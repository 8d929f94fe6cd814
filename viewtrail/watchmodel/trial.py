"""Bundle a trained model with the test set used to evaluate it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from viewtrail.operators.joins import lookup_join
from viewtrail.sources.scratch import materialize
from viewtrail.watchmodel.examples import TrainingData
from viewtrail.watchmodel.scoring import margin, filter_users_with_prior
from viewtrail.watchmodel.settings import TrainingConfig
from viewtrail.watchmodel.training import train


class Experiment:
    """A model trained on ``training_data`` for each config in ``settings``, with its test set.

    ``weights`` covers all users with history; ``users`` is the subset for whom a margin can be
    computed. ``watched`` holds the user-video pairs from the watch history that are in the test set.
    """

    def __init__(
        self,
        training_data: TrainingData,
        settings: Sequence[TrainingConfig] = (TrainingConfig(),),
        measures: Sequence[str] = ("margin",),
    ):
        self.spark = training_data.pairs.sparkSession
        self.settings = settings
        self._pairs = training_data.pairs
        self.kinds = training_data.kinds
        self.videos = training_data.catalogue.filter("is_test").select(
            "kind_id", "video_id"
        )
        self.watched = training_data.pairs.filter("is_test").select(
            "user_id", "kind_id", "video_id"
        )
        self.weights = materialize(train(training_data, settings, measures), "weights")
        self.users = filter_users_with_prior(self.weights)

    def with_kind(self, df: DataFrame) -> DataFrame:
        """Add the ``kinds`` columns to ``df`` with an inner join on ``kind_id``."""
        return lookup_join(df, self.kinds, "kind_id", "inner")

    def watched_margins(self, users: DataFrame) -> DataFrame:
        """For each row of ``users``, compute the ``margin`` of the test videos that user watched."""
        watched_features = lookup_join(
            self.watched, self.kinds, "kind_id", "inner", probe=self._pairs
        )
        pairs = lookup_join(
            watched_features, users, "user_id", "inner", probe=self.watched
        )
        return pairs.withColumn("margin", margin())
